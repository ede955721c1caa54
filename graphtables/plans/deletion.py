"""Removing deleted accounts from every table that names them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import keep, new_state_dir
from ..sources.committed import CommittedTables
from ..sources.tables import fingerprint, read_table

# The columns that name an account, by table.
NAMED_IN = {"follows": ("src", "dst"), "invites": ("inviter_id", "invitee_id"), "follow_events": ("src", "dst")}

PURGE_DELETED_ACCOUNTS_SQL = " UNION ALL ".join(f"""SELECT '{table}' AS table_name, count(*) AS rows_before,
    count(*) FILTER (WHERE one_gone OR other_gone) AS rows_removed, count(*) FILTER (WHERE NOT (one_gone OR other_gone)) AS rows_kept,
    (SELECT count(*) FROM (SELECT {one} AS id FROM {table} UNION SELECT {other} FROM {table})
     WHERE id IS NOT NULL AND id NOT IN (SELECT user_id FROM people WHERE user_id IS NOT NULL)) AS deleted_accounts
FROM (SELECT {one} IS NOT NULL AND {one} NOT IN (SELECT user_id FROM people WHERE user_id IS NOT NULL) AS one_gone,
             {other} IS NOT NULL AND {other} NOT IN (SELECT user_id FROM people WHERE user_id IS NOT NULL) AS other_gone FROM {table})"""
                                                for table, (one, other) in NAMED_IN.items())


def purge(people: DataFrame, tables: dict[str, DataFrame], table_dir: str) -> CommittedTables:
    """Write ``tables`` (named as in :data:`NAMED_IN`) without the rows that name an account missing in ``people``.

    All cleaned tables appear below ``table_dir`` at once, with ``deleted (table_name, id)``, the accounts whose
    rows went.  Purging the same tables again changes nothing.
    """
    kept = CommittedTables(people.sparkSession, table_dir)

    def cleaned() -> dict[str, DataFrame]:
        # Each id is looked up once, not once for each of its rows.
        named = reduce(DataFrame.union, [
            table.select(F.lit(name).alias("table_name"), F.explode(F.array(*NAMED_IN[name])).alias("id")).distinct()
            for name, table in tables.items()])
        deleted = keep(named.join(people.select(F.col("user_id").alias("id")), "id", "left_anti")
                       .where("id is not null").select("table_name", "id"), "deleted-accounts")
        return {"deleted": deleted} | {name: without(deleted, name) for name in tables}

    def without(deleted: DataFrame, name: str) -> DataFrame:
        table, gone = tables[name], deleted.where(F.col("table_name") == name).select(F.col("id").alias("_gone"))
        for column in NAMED_IN[name]:
            table = table.join(gone, F.col(column) == F.col("_gone"), "left_anti")
        return table

    kept.write([fingerprint(people.select("user_id").distinct()), *[[name, *fingerprint(t)] for name, t in tables.items()]], cleaned)
    return kept


def purge_deleted_accounts(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Write the follow, invitation and event tables without deleted accounts; report what went from each.

    By default the cleaned tables go to a fresh folder below the checkpoint folder.
    """
    tables = {name: read_table(spark, data_dir, name) for name in NAMED_IN}
    kept = purge(read_table(spark, data_dir, "people", ["user_id"]), tables, table_dir or new_state_dir(spark, "purged"))

    def rows(table: DataFrame, name: str, column: str) -> DataFrame:
        return table.agg(F.count("*").alias(column)).withColumn("table_name", F.lit(name))

    counts = reduce(DataFrame.union, [
        rows(table, name, "rows_before").join(rows(kept.read(name), name, "rows_kept"), "table_name") for name, table in tables.items()])
    accounts = kept.read("deleted").groupBy("table_name").agg(F.count("*").alias("n"))
    return counts.join(accounts, "table_name", "left").select(
        "table_name", "rows_before", (F.col("rows_before") - F.col("rows_kept")).alias("rows_removed"), "rows_kept",
        F.coalesce("n", F.lit(0)).alias("deleted_accounts"))
