"""A vertex-program loop with user-supplied send, merge and update rules.

The rules are Spark Columns, so the whole program stays in generated JVM code:

* ``init``: state columns computed from the vertex attributes.
* ``initial_message``: optional; applied to every vertex by ``update`` before round 1.
* ``send``: evaluated per edge from an active source; may use ``src_<state>``,
  ``dst_<state>`` and the edge's own columns.  A null result sends nothing.
* ``merge``: an aggregate function (``F.min``, ``F.sum``, ...) combining the messages that
  reach one vertex; it runs partially on the map side.
* ``accept``: optional; whether a vertex takes its merged message ``msg``, given its own state.  With it,
  ``send`` must not use ``dst_<state>``: messages are merged first, so a vertex that receives
  millions of them is joined once instead of once for each edge.
* ``update``: new state columns from the old state and the merged message ``msg``.

Round 1 lets every vertex send; afterwards only the vertices that received a message in the
previous round send, along their out-edges.  The loop stops when no message is sent.  A round cap, if
given, returns the state reached with a warning that names the vertices still sending.  Each round's state table is committed to the round
store, so a stopped run resumes from the last committed round.
"""

from __future__ import annotations

import warnings
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..graph import Graph
from .rounds import RoundStore
from .spread import SpreadEdges

ACTIVE = "_active"


def pregel(graph: Graph, init: dict[str, Column], send: Column, merge: Callable[[Column], Column],
           update: dict[str, Column], initial_message: Column | None = None, max_rounds: int | None = None,
           edge_columns: list[str] | None = None, state_dir: str | None = None,
           job: str = "vertex-program", accept: Column | None = None) -> DataFrame:
    """Run the program and return ``(id, <state columns>)``."""
    spark = graph.edges.sparkSession
    state_cols = list(init)
    ecols = edge_columns or []
    edges = SpreadEdges(graph.edges.select("src", "dst", *ecols))
    program = {"init": init, "send": send, "update": update, "initial": initial_message, "accept": accept}
    store = RoundStore(spark, job, state_dir, {"program": str(program)}, {"state": {"active": F.col(ACTIVE)}}, graph.edges)

    def apply_update(df: DataFrame) -> DataFrame:
        # Evaluate all rules on the old values, then replace the state columns together.
        return df.select("id", *[F.when(F.col("msg").isNotNull(), update.get(c, F.col(c))).otherwise(F.col(c)).alias(c)
                                 for c in state_cols], F.col(ACTIVE))

    try:
        r = store.last_round("state")
        if r is None:
            state = graph.vertices.select("id", *[expr.alias(c) for c, expr in init.items()])
            if initial_message is not None:
                state = apply_update(state.withColumn("msg", initial_message).withColumn(ACTIVE, F.lit(True)))
            else:
                state = state.withColumn(ACTIVE, F.lit(True))
            r, active = 0, store.commit(0, "state", state)["active"]
        else:
            active = store.stats("state", r)["active"]
        while active > 0 and (max_rounds is None or r < max_rounds):
            state = store.read("state", r)
            src_side = state.where(F.col(ACTIVE)).select(F.col("id").alias("src"), *[F.col(c).alias(f"src_{c}") for c in state_cols])
            sent = edges.leaving(src_side)
            if accept is None:
                sent = sent.join(state.select(F.col("id").alias("dst"), *[F.col(c).alias(f"dst_{c}") for c in state_cols]), "dst")
            msgs = (sent.select(F.col("dst").alias("id"), send.alias("msg")).where(F.col("msg").isNotNull())
                    .groupBy("id").agg(merge(F.col("msg")).alias("msg")))
            joined = state.drop(ACTIVE).join(msgs, "id", "left")
            if accept is not None:
                joined = joined.withColumn("msg", F.when(accept, F.col("msg")))
            joined = joined.withColumn(ACTIVE, F.col("msg").isNotNull())
            r += 1
            active = store.commit(r, "state", apply_update(joined))["active"]
    finally:
        edges.close()
    if active:
        warnings.warn(f"{job} stopped after {r} rounds with {active} vertices still sending", stacklevel=2)
    last = store.last_round("state")
    if last is None:
        return graph.vertices.select("id", *[expr.alias(c) for c, expr in init.items()])
    return store.read("state", last).select("id", *state_cols)
