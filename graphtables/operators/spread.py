"""Edges cached for loops, with the edges of much-linked vertices dealt over several partitions.

A loop sends something along the edges of a few vertices in every round.  Edges stay cached by
their sending vertex and in its order, so only those vertices are shuffled and sorted.  An account with a tenth of all edges
would fill one partition and keep one task busy in every round; its edges are dealt into shares
instead, and it is sent once to each of its shares.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

SHARES = "_shares"
SHARE = "_share"


class SpreadEdges:
    """``edges`` with a ``src`` and a ``dst`` column, cached until :meth:`close`.

    A partition holds at most about ``1 / pieces`` of all edges of one vertex above its other rows;
    by default there are four pieces for each shuffle partition.  At most ``pieces`` vertices can have
    more edges than that, so the table of dealt vertices is small at any size.

    With ``packed``, a row of the cache holds all ``dst`` of its vertex or share.  A round with few senders
    then looks through as many rows as there are vertices, not edges.
    """

    def __init__(self, edges: DataFrame, pieces: int | None = None, packed: bool = False):
        spark = edges.sparkSession
        parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
        pieces = pieces or 4 * parts
        seen = Observation()
        counts = edges.groupBy("src").agg(F.count("*").alias("n")).observe(seen, F.sum("n").alias("rows"))
        most = counts.orderBy(F.desc("n")).limit(pieces).collect()
        limit = -(-(seen.get["rows"] or 0) // pieces)
        hot = [(src, -(-n // limit)) for src, n in most if n > limit]
        self._hot = None
        self._keys = ["src"]
        if hot:
            self._hot = F.broadcast(spark.createDataFrame(hot, f"src {edges.schema['src'].dataType.simpleString()}, {SHARES} int"))
            self._keys = ["src", SHARE]
            edges = edges.join(self._hot, "src", "left").withColumn(
                SHARE, F.pmod(F.xxhash64("dst"), F.coalesce(SHARES, F.lit(1))).cast("int")).drop(SHARES)
        edges = edges.repartition(parts, *self._keys)
        self._packed = packed
        if packed:
            edges = edges.groupBy(*self._keys).agg(F.collect_list("dst").alias("dst"))
        self.edges = edges.sortWithinPartitions(*self._keys).persist(StorageLevel.MEMORY_AND_DISK)

    def leaving(self, senders: DataFrame, few: bool = False) -> DataFrame:
        """Every edge of the senders (one row for each ``src``) with the columns of both.

        ``few`` senders are sent to every partition instead of being shuffled and sorted.
        """
        if self._hot is not None:
            senders = senders.join(self._hot, "src", "left").withColumn(
                SHARE, F.explode(F.sequence(F.lit(0), F.coalesce(SHARES, F.lit(1)) - 1))).drop(SHARES)
        found = (F.broadcast(senders) if few else senders).join(self.edges, self._keys).drop(SHARE)
        return found.withColumn("dst", F.explode("dst")) if self._packed else found

    def close(self) -> None:
        self.edges.unpersist()

    def __enter__(self) -> SpreadEdges:
        return self

    def __exit__(self, *exc) -> None:
        self.close()
