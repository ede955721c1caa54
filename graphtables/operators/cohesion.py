"""How closely a vertex's surroundings hang together: triangles and core numbers.

Both take edges as links without direction; repeated edges and self-loops do not count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F

from ..graph import Graph
from ..session import keep
from .rounds import RoundStore
from .spread import SpreadEdges

FEW = 1 << 18  # rows up to which a round's messages are sent to every partition instead of being shuffled


def undirected_links(edges: DataFrame) -> DataFrame:
    """Every linked pair of different vertices once, as ``a < b``."""
    return edges.where("src != dst").select(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b")).distinct()


def triangle_counts(graph: Graph) -> DataFrame:
    """``(id, neighbours, triangles, clustering)`` for every vertex.

    ``clustering`` is the share of the pairs of neighbours that are linked, null with fewer than two
    neighbours.

    Every link is directed from the vertex with fewer neighbours to the one with more (ties by id), and
    a triangle is found at its first vertex only.  No vertex then has more links out than the square
    root of twice the number of links, so an account with millions of followers forms no pairs of them.
    """
    links = keep(undirected_links(graph.edges), "links")
    degrees = keep(links.select(F.explode(F.array("a", "b")).alias("id")).groupBy("id").agg(F.count("*").alias("neighbours")),
                   "link-degrees")
    ranked = (links.join(degrees.select(F.col("id").alias("a"), F.col("neighbours").alias("n_a")), "a")
              .join(degrees.select(F.col("id").alias("b"), F.col("neighbours").alias("n_b")), "b"))
    low, high = F.struct(F.col("n_a").alias("n"), F.col("a").alias("id")), F.struct(F.col("n_b").alias("n"), F.col("b").alias("id"))
    upward = keep(ranked.select(F.least(low, high).alias("low"), F.greatest(low, high).alias("high")), "upward-links")

    first = upward.select("low", F.col("high").alias("middle"))
    wedges = first.join(upward, "low").where(F.col("middle") < F.col("high")).select(
        F.col("low.id").alias("x"), F.col("middle.id").alias("y"), F.col("high.id").alias("z"))
    closing = upward.select(F.col("low.id").alias("y"), F.col("high.id").alias("z"))
    corners = wedges.join(closing, ["y", "z"]).select(F.explode(F.array("x", "y", "z")).alias("id"))
    triangles = corners.groupBy("id").agg(F.count("*").alias("triangles"))

    counts = (graph.vertices.select("id").join(degrees, "id", "left").join(triangles, "id", "left")
              .select("id", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("neighbours", "triangles")]))
    pairs = F.col("neighbours") * (F.col("neighbours") - 1) / 2
    return counts.withColumn("clustering", F.when(F.col("neighbours") > 1, F.col("triangles") / pairs))


def _settled(values: DataFrame) -> DataFrame:
    """``(id, h, held)`` from ``(id, value)`` of every neighbour: the greatest ``h`` such that ``h`` neighbours or more have ``h`` or more.

    ``held`` is how many these are.
    """
    at_least = F.sum("n").over(Window.partitionBy("id").orderBy(F.desc("value")))
    counted = values.groupBy("id", "value").agg(F.count("*").alias("n")).select("id", F.struct(
        F.least("value", at_least).alias("h"), at_least.alias("held")).alias("best"))
    return counted.groupBy("id").agg(F.max("best").alias("best")).select("id", "best.*")


def core_numbers(graph: Graph, state_dir: str | None = None) -> DataFrame:
    """``(id, core)``: the greatest ``k`` for which the vertex lies in a set whose members all have ``k`` links inside it.

    Every vertex starts with its number of neighbours.  In each round it falls to the largest ``h`` such
    that ``h`` neighbours have ``h`` or more, until nothing falls; these values are the core numbers.

    Every vertex also knows how many neighbours hold it up, having its own value or more.  Those that fall
    below it are taken off, and only a vertex held by too few looks at its neighbours again.  An account with
    millions of followers is held by far more than it needs, so late rounds do not read its links.
    A stopped job goes on from its last written round.
    """
    links = undirected_links(graph.edges)
    both_ways = links.select(F.inline(F.array(F.struct(F.col("a").alias("src"), F.col("b").alias("dst")),
                                              F.struct(F.col("b").alias("src"), F.col("a").alias("dst")))))
    store = RoundStore(graph.edges.sparkSession, "core-numbers", state_dir, {},
                       {"cores": {"told": F.when(F.col("core") < F.col("was"), F.col("links"))}}, graph.edges.select("src", "dst"))
    with SpreadEdges(both_ways, packed=True) as spread:
        r = store.last_round("cores")
        if r is None:
            r = 0
            links = F.sum(F.size("dst"))
            store.commit(0, "cores", spread.edges.groupBy(F.col("src").alias("id")).agg(
                links.alias("core"), F.lit(0).cast("bigint").alias("held"), links.alias("was"), links.alias("links")))
        if r == 0:
            r = 1
            degrees = store.read("cores", 0)
            first = _settled(spread.leaving(degrees.select(F.col("id").alias("src"), F.col("core").alias("value")))
                             .select(F.col("dst").alias("id"), "value"))
            store.commit(1, "cores", degrees.select("id", "was", "links").join(first, "id").select(
                "id", F.col("h").alias("core"), "held", "was", "links"))
        while told := store.stats("cores", r)["told"]:
            cores = store.read("cores", r)
            fell = cores.where("core < was").select(F.col("id").alias("src"), F.col("core").alias("now"), "was")
            news = spread.leaving(fell, told <= FEW).select(F.col("dst").alias("id"), "now", F.col("was").alias("before"))
            seen = Observation()
            loose = F.col("held") < F.col("core")
            touched = keep(
                cores.select("id", "core", "held", "links").join(F.broadcast(news) if told <= FEW else news, "id")
                .where("now < core and before >= core").groupBy("id", "core", "links", "held").agg(F.count("*").alias("lost"))
                .select("id", "core", "links", (F.col("held") - F.col("lost")).alias("held"))
                .observe(seen, F.count("*").alias("rows"), F.sum(F.when(loose, F.col("links"))).alias("asked")), "core-touched")
            rows, asked = seen.get["rows"], seen.get["asked"] or 0
            again = spread.leaving(touched.where(loose).select(F.col("id").alias("src"), "core"), asked <= FEW)
            values = (cores.select(F.col("id").alias("dst"), F.col("core").alias("other"))
                      .join(F.broadcast(again) if asked <= FEW else again, "dst")
                      .select(F.col("src").alias("id"), F.least("core", "other").alias("value")))
            changed = touched.where(~loose).select("id", F.col("core").alias("h"), F.col("held").alias("holding")).unionByName(
                _settled(values.repartition("id") if asked <= FEW else values).withColumnRenamed("held", "holding"))
            r += 1
            store.commit(r, "cores", cores.join(F.broadcast(changed) if rows <= FEW else changed, "id", "left").select(
                "id", F.coalesce("h", "core").alias("core"), F.coalesce("holding", "held").alias("held"), F.col("core").alias("was"), "links"))
    return graph.vertices.select("id").join(store.read("cores", r).select("id", "core"), "id", "left").select(
        "id", F.coalesce("core", F.lit(0)).cast("bigint").alias("core"))
