"""Drawing the documents that read most like a target collection.

Words and word pairs are counted in hashed buckets over the whole corpus and over the target.  A
bucket's gain is the logarithm of how much more frequent it is in the target, a document's weight
the mean gain of its features.  Random noise from a Gumbel distribution turns the highest scores
into a weighted draw without replacement.

The lowest score that is drawn is found without sorting the corpus.  Every partition reports the
median of its remaining scores; the median of these medians, weighted by how many scores remain,
has at least a quarter of them on either side, so every round discards a guaranteed fraction.
Only the drawn documents are sorted.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.ranking import with_position
from ..sources.tables import read_table
from .storage import keep

BUCKETS = 10_000
# Letters, digits and all characters beyond ASCII belong to words, A-Z counting as a-z.
WORD_BYTES = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32
                   for c in range(256))
KEY = ["loss", "id", "row"]  # the order in which documents are drawn, smallest first


def _buckets(text: bytes, buckets: int) -> tuple[int, np.ndarray]:
    """Number of words, and the bucket of every word and every pair of neighbouring words."""
    words = text.translate(WORD_BYTES).split()
    single = list(map(crc32, words))
    pairs = map(crc32, map(b" ".__add__, words[1:]), single)  # goes on from the first word's checksum
    return len(words), np.array([*single, *pairs], dtype=np.int64) % buckets


def _bytes(text_col: str) -> Column:
    return F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text")


def feature_counts(docs: DataFrame, text_col: str = "text", buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all texts fall into each bucket; ``buckets`` rows reach the driver."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(buckets, np.int64)
        for batch in batches:
            for text in batch.column("text"):
                counts += np.bincount(_buckets(text.as_py(), buckets)[1], minlength=buckets)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["bucket", "n"])

    rows = (docs.select(_bytes(text_col)).mapInArrow(count, "bucket bigint, n bigint")
            .groupBy("bucket").agg(F.sum("n")).collect())
    counts = np.zeros(buckets, np.int64)
    for bucket, n in rows:
        counts[bucket] = n
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the logarithm of each bucket's share in the target over its share in the corpus."""
    n, in_corpus, in_target = len(corpus), float(corpus.sum()), float(target.sum())
    return np.array([math.floor(1000 * math.log((t + 1.0) * (in_corpus + n) / ((s + 1.0) * (in_target + n))))
                     for s, t in zip(corpus.tolist(), target.tolist())], dtype=np.int64)


def importance_scores(docs: DataFrame, target: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      target_text_col: str = "text", buckets: int = BUCKETS, seed: int = 7) -> DataFrame:
    """``doc_id, n_words, n_features, weight, score`` for every document.

    Null and empty texts have no features and weight 0.  The noise depends on ``seed`` and the id
    alone, so repeated rows score alike, and a null id reads as empty text.
    """
    gains = bucket_gains(feature_counts(docs, text_col, buckets), feature_counts(target, target_text_col, buckets))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column("text"):
                words, found = _buckets(text.as_py(), buckets)
                rows.append((words, len(found), int(gains[found].sum()) // max(len(found), 1)))
            columns = list(zip(*rows)) or [(), (), ()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *[pa.array(c, pa.int64()) for c in columns]],
                                             ["doc_id", "n_words", "n_features", "weight"])

    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(drawn, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    return (docs.select(F.col(id_col).alias("doc_id"), _bytes(text_col))
            .mapInArrow(weigh, "doc_id bigint, n_words bigint, n_features bigint, weight bigint")
            .withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(uniform)))))


def _after(keys: np.ndarray, key: tuple) -> np.ndarray:
    """Which columns of ``keys`` come after ``key``, compared part by part."""
    later = np.zeros(keys.shape[1], bool)
    for part, value in zip(keys[::-1], key[::-1]):
        later = (part > value) | ((part == value) & later)
    return later


def _medians(keys: DataFrame, pivot: tuple | None) -> list[tuple[int, int, tuple]]:
    """``later, size, key``: number and median of every partition's keys, up to the pivot and after it."""
    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [np.array([batch.column(c).to_numpy() for c in KEY]) for batch in batches]
        here = np.concatenate([np.zeros((len(KEY), 0), np.int64), *parts], axis=1)
        later = _after(here, pivot) if pivot else np.zeros(here.shape[1], bool)
        rows = []
        for side in (0, 1):
            half = here[:, later == side]
            size = half.shape[1]
            if size:
                rows.append((side, size, *half[:, np.lexsort(half[::-1])[(size - 1) // 2]].tolist()))
        columns = list(zip(*rows)) or [()] * 5
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["later", "size", *KEY])

    schema = ", ".join(f"{c} bigint" for c in ["later", "size", *KEY])
    return [(row[0], row[1], tuple(row[2:])) for row in keys.mapInArrow(report, schema).collect()]


def _weighted_median(medians: list[tuple[int, int, tuple]]) -> tuple:
    total, seen = sum(size for _, size, _ in medians), 0
    for _, size, key in sorted(medians, key=lambda m: m[2]):
        seen += size
        if 2 * seen >= total:
            return key
    raise ValueError("no keys are left")


def cutoff_key(keys: DataFrame, wanted: int) -> tuple:
    """The key at place ``wanted``, from 1, of a table with the distinct keys ``loss, id, row``.

    Only a count and two medians for each partition reach the driver.  The keys that are left are
    written anew whenever seven eighths have gone, so all rounds together read a few times the table.
    """
    medians = _medians(keys, None)
    stored = sum(size for _, size, _ in medians)
    while True:
        pivot = _weighted_median(medians)
        medians = _medians(keys, pivot)
        early = sum(size for later, size, _ in medians if not later)
        if early == wanted:
            return pivot
        later = wanted > early
        keys = keys.where(F.struct(*KEY) > _struct(pivot) if later else F.struct(*KEY) <= _struct(pivot))
        wanted -= early if later else 0
        medians = [m for m in medians if m[0] == later]
        left = sum(size for _, size, _ in medians)
        if 8 * left < stored:
            keys, stored = keep(keys, "importance-keys"), left


def _struct(key: tuple) -> Column:
    return F.struct(*[F.lit(value).cast("bigint").alias(name) for name, value in zip(KEY, key)])


def draw_highest(scored: DataFrame, percent: int = 25, min_words: int = 20) -> DataFrame:
    """All rows of ``scored`` with ``rank``: 1 for the highest score, null for rows not drawn.

    ``percent`` of the documents of at least ``min_words`` words are drawn, rounded down.  Ties go to
    the smaller id (null comes last); rows that share an id as well are drawn in any order.
    """
    rows = keep(scored.select(
        "*", (-F.col("score")).alias("loss"), F.coalesce("doc_id", F.lit(2**63 - 1)).alias("id"),
        F.monotonically_increasing_id().alias("row")), "importance-scores")
    long_enough = F.col("n_words") >= min_words
    wanted = rows.where(long_enough).count() * percent // 100
    drawn = F.lit(False)
    if wanted:
        drawn = long_enough & (F.struct(*KEY) <= _struct(cutoff_key(rows.where(long_enough).select(*KEY), wanted)))
    ranked = with_position(rows.where(drawn), [F.col(c) for c in KEY], "rank")
    return ranked.unionByName(rows.where(~drawn).withColumn("rank", F.lit(None).cast("bigint"))).drop(*KEY)


def resample(docs: DataFrame, target: DataFrame, percent: int = 25, min_words: int = 20, id_col: str = "doc_id",
             text_col: str = "text", target_text_col: str = "text") -> DataFrame:
    """The drawn documents, all columns kept.  Rows that share an id stay or go together."""
    scored = importance_scores(docs, target, id_col, text_col, target_text_col)
    drawn = draw_highest(scored, percent, min_words).where("rank is not null")
    return docs.join(drawn, docs[id_col].eqNullSafe(drawn["doc_id"]), "left_semi")


def documents_like_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's likeness to the benchmark texts, and its place in a weighted draw of a quarter."""
    scored = importance_scores(read_table(spark, data_dir, "documents", ["doc_id", "text"]), read_table(spark, data_dir, "benchmark"))
    return draw_highest(scored).select("doc_id", "n_features", "weight", "score", "rank")
