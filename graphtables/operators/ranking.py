"""Ordering helpers that stay distributed at any size.

* :func:`with_position` numbers every row of a total order without a global window (which
  would move all rows into one task): rows are range-partitioned and sorted, each partition
  numbers its own rows, and a per-partition offset (one small row per partition) is added.  The
  numbered rows are written first, so that a lost executor cannot renumber them.
* :func:`top_k_per_group` keeps the first ``k`` rows of each group with ``row_number`` and a
  filter; Spark plans that as a window group limit that runs on the map side before the
  shuffle (at most ``k`` rows per group leave each task), so a group holding a third of all
  rows never reaches one task whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import keep

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row number in its low 33 bits


def with_position(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """Add a 1-based ``name`` column following ``order``, which must be a total order."""
    spark = df.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = df.repartitionByRange(parts, *order).sortWithinPartitions(*order)
    tagged = keep(ordered.select("*", F.spark_partition_id().alias("_pid"),
                                 F.monotonically_increasing_id().alias("_mid")), "positions")
    counts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select("_pid", (F.sum("_n").over(Window.orderBy("_pid")) - F.col("_n")).alias("_off"))
    local = F.col("_mid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))
    out = tagged.join(F.broadcast(offsets), "_pid").withColumn(name, (F.col("_off") + local + 1).cast("bigint"))
    return out.drop("_pid", "_mid", "_off")


def top_k_per_group(df: DataFrame, group: str, order: list[Column], k: int, name: str = "position") -> DataFrame:
    """The first ``k`` rows of each ``group`` by ``order`` with their 1-based position.

    Rows with a null group are left out.  ``order`` must be a total order within a group.
    """
    w = Window.partitionBy(group).orderBy(*order)
    rows = df.where(F.col(group).isNotNull())
    return rows.withColumn(name, F.row_number().over(w).cast("bigint")).where(F.col(name) <= k)
