"""Reading the service's Parquet tables.

Every table is one Parquet dataset named ``<name>.parquet`` inside a data folder.  Readers
select the columns they need right away, so the scan's ``ReadSchema`` holds only those.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def table_path(data_dir: str, name: str) -> str:
    if "://" in data_dir:
        return data_dir.rstrip("/") + f"/{name}.parquet"
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str, columns: list[str] | None = None) -> DataFrame:
    df = spark.read.parquet(table_path(data_dir, name))
    return df.select(*columns) if columns else df


def fingerprint(table: DataFrame) -> list[int]:
    """Row count and checksum of a table, the same in any order of its rows."""
    row = table.agg(F.count("*"), F.coalesce(F.sum(F.xxhash64(*table.columns) % (1 << 31)), F.lit(0))).first()
    return [row[0], row[1]]


PEOPLE_COLUMNS = ["user_id", "name", "age", "sex", "city", "joined_at"]
FOLLOWS_COLUMNS = ["src", "dst", "weight", "followed_at"]
INVITES_COLUMNS = ["inviter_id", "invitee_id", "reward_points", "channel", "invited_at"]
LINE_COLUMNS = ["file_name", "line_no", "line"]
EVENT_COLUMNS = ["event_id", "src", "dst", "action", "weight", "event_time", "ingest_time"]
