"""The loop behind components and least-cost paths: lowest labels that spread along edges.

Vertices send a label along their edges, a vertex keeps the lowest label
that reaches it, and only those whose label dropped send again.  A round writes the dropped labels
alone; every few rounds they are folded into a full table, so looking up the current labels
reads one full table and a few small ones.  A stopped job goes on from its last written round.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .rounds import RoundStore
from .spread import SpreadEdges

COMPACT_EVERY = 4  # rounds after which dropped labels are folded into a full table


def label_store(edges: DataFrame, job: str, state_dir: str | None, params: dict | None = None,
                metrics: dict | None = None) -> RoundStore:
    """The round store of one such loop; ``metrics`` belong to further tables that the job keeps in it."""
    sizes = {"drops": {"size": F.lit(True)}, "labels": {"size": F.lit(True)}}
    return RoundStore(edges.sparkSession, job, state_dir, params or {}, sizes | (metrics or {}), edges)


def lowest_labels(spread: SpreadEdges, seeds: DataFrame, store: RoundStore, offer: Column | None = None,
                  max_rounds: int | None = None) -> DataFrame:
    """``(id, label)`` for every vertex that a seed reaches: the lowest label offered to it.

    ``offer`` is what an edge makes of its sender's ``label``, by default the same.  Raises if labels
    still drop after ``max_rounds``.
    """
    full, r = store.last_round("labels"), store.last_round("drops")
    if full is None or r is None:
        full = r = 0
        store.commit(0, "labels", seeds.select("id", "label"))
        store.commit(0, "drops", store.read("labels", 0))
    while store.stats("drops", r)["size"]:
        if max_rounds is not None and r >= max_rounds:
            raise RuntimeError(f"labels still drop after {max_rounds} rounds")
        if r - full >= COMPACT_EVERY:
            store.commit(r, "labels", _current_labels(store, full, r))
            full = r
        senders = store.read("drops", r).select(F.col("id").alias("src"), "label")
        offers = (spread.leaving(senders).select(F.col("dst").alias("id"), (F.col("label") if offer is None else offer).alias("offer"))
                  .groupBy("id").agg(F.min("offer").alias("offer")))
        known = _current_labels(store, full, r)
        lowered = offers.join(known, "id", "left").where("label is null or offer < label").select(
            "id", F.col("offer").alias("label"))
        r += 1
        store.commit(r, "drops", lowered)
    return _current_labels(store, full, r)


def _current_labels(store: RoundStore, full: int, last: int) -> DataFrame:
    """Labels after round ``last``: the full table of round ``full``, lowered by later drops."""
    labels = store.read("labels", full)
    for r in range(full + 1, last + 1):
        labels = labels.unionByName(store.read("drops", r))
    return labels if last == full else labels.groupBy("id").agg(F.min("label").alias("label"))
