"""Grouping embedding vectors around centroids with Spark's own array functions.

Vectors are turned into integers once, so that every distance and every mean is exact and a run
gives the same clusters on any number of executors.  A round computes the distances to all
centroids, which stand in the plan as one literal array, and adds up every component per cluster;
only one row for each cluster goes to the driver.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .storage import keep

LARGEST = 1 << 27  # larger components count as this, which keeps squared distances within 64 bits


@dataclass(frozen=True)
class Clusters:
    """``members`` holds ``vec_id, cluster, distance`` (squared); centroid ``n`` has number ``n``."""

    members: DataFrame
    centroids: list[list[int]]


def _whole_vectors(vectors: DataFrame, id_col: str, vector_col: str, size: int, scale: int) -> DataFrame:
    """``vec_id, vector, square``: whole components and the sum of their squares."""
    def whole(x: Column) -> Column:
        return F.floor(F.greatest(F.lit(-LARGEST), F.least(F.lit(LARGEST), x.cast("double") * scale))).cast("bigint")

    finite = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.where((F.size(vector_col) == size) & finite).select(
        F.col(id_col).alias("vec_id"), F.transform(vector_col, whole).alias("vector")).withColumn(
        "square", F.aggregate("vector", F.lit(0).cast("bigint"), lambda total, x: total + x * x))


def _literal(rows: list[list[int]]) -> Column:
    return F.expr(f"array({', '.join('array(' + ', '.join(f'{x}L' for x in row) + ')' for row in rows)})")


def _nearest(centroids: list[list[int]], largest: int) -> Column:
    """``distance, cluster`` of the nearest centroid, ties to the smaller number.

    The distance is the sum of both squares less twice the scalar product.  No product exceeds
    ``bound``, given the largest component, so the components of several centroids share one
    64-bit integer, each in bits of its own, and one pass over a vector gives several products.
    """
    size = len(centroids[0])
    bound = size * max(largest, 1) ** 2
    bits = (2 * bound).bit_length()
    lanes = max(1, 62 // bits)
    groups = [centroids[i:i + lanes] for i in range(0, len(centroids), lanes)]
    packed = [[sum(c[i] << bits * lane for lane, c in enumerate(group)) for i in range(size)] for group in groups]
    shift = sum(bound << bits * lane for lane in range(lanes))  # makes every product positive

    def products(centroid: Column) -> Column:
        total = F.aggregate(F.zip_with("vector", centroid, lambda x, c: x * c), F.lit(shift).cast("bigint"),
                            lambda total, product: total + product)
        # An array of one element, so that the total is computed once for all its parts.
        return F.flatten(F.transform(F.array(total), lambda t: F.array(
            *[F.shiftright(t, bits * lane).bitwiseAND((1 << bits) - 1) - bound for lane in range(lanes)])))

    squares = F.get(_literal([[sum(x * x for x in c) for c in centroids]]), F.lit(0))
    found = F.slice(F.flatten(F.transform(_literal(packed), products)), 1, len(centroids))
    return F.array_min(F.transform(found, lambda product, number: F.struct(
        (F.col("square") + F.get(squares, number) - 2 * product).alias("distance"), number.alias("cluster"))))


def cluster_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", size: int = 64,
                    clusters: int = 16, rounds: int = 3, scale: int = 64, seed: int = 1) -> Clusters:
    """Group vectors by squared Euclidean distance in ``rounds`` rounds of assigning and averaging.

    Only vectors of ``size`` finite components take part; each component counts as
    ``floor(scale * x)``.  The first centroids are the vectors with the smallest SHA-256 of
    ``seed:id``, in that order (a null id reads as empty text, equal ids go by their vectors).  A centroid
    becomes the floored mean of its vectors; one without vectors stays where it is.  Repeated rows
    count each time.  With fewer vectors than ``clusters`` there are as many centroids as
    vectors, and an empty table gives no members.
    """
    whole = keep(_whole_vectors(vectors, id_col, vector_col, size, scale), "whole-vectors")
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    centroids = [row.vector for row in whole.orderBy(drawn, "vector").limit(clusters).collect()]
    if not centroids:
        return Clusters(whole.select("vec_id", F.lit(0).alias("cluster"), F.lit(0).cast("bigint").alias("distance")), [])
    largest = whole.agg(F.max(F.greatest(F.array_max("vector"), -F.array_min("vector")))).first()[0]
    for _ in range(rounds):
        sums = (whole.select(_nearest(centroids, largest)["cluster"].alias("cluster"), "vector").groupBy("cluster")
                .agg(F.count("*"), *[F.sum(F.get("vector", F.lit(i))) for i in range(size)]).collect())
        for cluster, count, *totals in sums:
            centroids[cluster] = [total // count for total in totals]
    members = whole.select("vec_id", _nearest(centroids, largest).alias("nearest")).select("vec_id", "nearest.cluster", "nearest.distance")
    return Clusters(keep(members, "cluster-members"), centroids)


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cluster of every embedding, how far it lies from the centre, and how tight its cluster is."""
    found = cluster_vectors(read_table(spark, data_dir, "embeddings"))
    inertia = {row.cluster: row.inertia for row in
               found.members.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    digests = [hashlib.sha256(",".join(map(str, centroid)).encode()).hexdigest() for centroid in found.centroids]
    # One row for each cluster, so the joined table is small whatever the number of vectors.
    clusters = spark.createDataFrame([(n, inertia[n], sum(inertia.values()), digests[n]) for n in inertia],
                                     "cluster int, cluster_inertia bigint, inertia bigint, centroid_sha256 string")
    return found.members.join(F.broadcast(clusters), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
