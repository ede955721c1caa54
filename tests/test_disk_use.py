"""Shuffle files of tables that are written whole go at once.  The rows are made up for the tests."""

import time

import pytest
from pyspark.sql import functions as F

from graphtables.operators.rounds import RoundStore
from graphtables.session import keep


def shuffle_files(spark):
    found = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
    return {name for name in found.mkString("\n").split("\n") if "/shuffle_" in name}


@pytest.mark.parametrize("write", [lambda df: keep(df, "counted"),
                                   lambda df: RoundStore(df.sparkSession, "counted").commit(0, "counts", df)])
def test_a_written_table_leaves_no_shuffle_files(spark, write):
    before = shuffle_files(spark)
    write(spark.range(10_000).repartition(5, "id").groupBy((F.col("id") % 100).alias("key")).count())
    until = time.time() + 20
    while (left := shuffle_files(spark) - before) and time.time() < until:
        time.sleep(0.2)
    assert not left
