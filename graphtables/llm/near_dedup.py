"""Near-duplicate documents by ProbMinHash signatures, banding and verification.

A document is the weighted set of its word shingles.  In ProbMinHash every shingle sends arrivals of
a Poisson process, whose rate is its weight, to random registers; a register keeps the shingle that
arrives first.  Two documents agree in a register with the probability Jaccard of their weights.  A
shingle stops as soon as its next arrival comes after the last register's first one.

Documents that agree in a whole band of registers are candidates.  Within a band, each is first
compared with the one that meets most others in all bands: an original is found that way among its
edited copies, and large groups settle without forming their pairs.  Candidates that this leaves in
different classes are then all compared with each other, block by block.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .classes import linked_classes
from .hashing import mix, shingles, word_hashes
from .storage import keep, texts

SHINGLE_WORDS = 5
SIMILARITY = 0.8
REGISTERS = 64
BAND = 4  # registers of a band; 16 bands find a pair of similarity 0.8 in all but 2 of 10,000 cases
BLOCK = 256  # texts on either side of a block of comparisons
COLUMNS = 4096  # shingles that are compared at a time


def signature(elements: np.ndarray, weights: np.ndarray, registers: int = REGISTERS) -> np.ndarray:
    """The shingle that arrives first at each register."""
    first, winner = np.full(registers, np.inf), np.zeros(registers, np.uint64)
    time, arrivals = np.zeros(len(elements)), 0
    while len(elements):
        # A few shingles need many arrivals to reach every register, many need one or two.
        count = max(1, 6 * registers // len(elements))
        draws = mix(elements[:, None] + np.arange(arrivals + 1, arrivals + count + 1, dtype=np.uint64) * np.uint64(0xD1B54A32D192ED03))
        waits = -np.log1p(-((draws >> np.uint64(11)) * 2.0 ** -53)) / weights[:, None]
        times = time[:, None] + np.cumsum(waits, axis=1)
        register = (mix(draws) % np.uint64(registers)).astype(np.intp)
        np.minimum.at(first, register, times)
        row, column = np.nonzero(times == first[register])
        winner[register[row, column]] = elements[row]
        time, arrivals = times[:, -1], arrivals + count
        go_on = time < first.max()
        elements, weights, time = elements[go_on], weights[go_on], time[go_on]
    return winner


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        digests, bands, sets = [], [], []
        for value in batch.column("text"):
            words = word_hashes(value.as_py())[0]
            found = shingles(words, SHINGLE_WORDS)
            digests.append(hashlib.blake2b(words.tobytes(), digest_size=16).digest() if len(words) else None)
            if len(found):
                kept = signature(*np.unique(found, return_counts=True)).reshape(-1, BAND)
                # Folding a band's shingles into one number; the place makes it differ between bands.
                folded = np.arange(len(kept), dtype=np.uint64)
                for column in kept.T:
                    folded = mix(folded + column)
                bands.append(folded.view(np.int64))
            else:
                bands.append(np.empty(0, np.int64))
            sets.append(np.sort((found >> np.uint64(32)).astype(np.uint32)).tobytes())
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(digests, pa.binary()), pa.array(bands, pa.list_(pa.int64())), pa.array(sets, pa.binary())],
            ["doc_id", "digest", "bands", "shingles"])


def _similarity(a: bytes, b: bytes) -> float:
    """Jaccard similarity of two sorted multisets of shingles."""
    left, right = np.frombuffer(a, np.uint32), np.frombuffer(b, np.uint32)
    merged = np.concatenate([left, right])
    values, inverse = np.unique(merged, return_inverse=True)
    x = np.bincount(inverse[:len(left)], minlength=len(values))
    y = np.bincount(inverse[len(left):], minlength=len(values))
    return float(np.minimum(x, y).sum() / max(np.maximum(x, y).sum(), 1))


def _verified(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs ``(a, b)`` whose shingle sets are similar enough."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            similar = pa.array([_similarity(x, y) >= SIMILARITY for x, y in
                                zip(batch.column("left").to_pylist(), batch.column("right").to_pylist())], pa.bool_())
            yield batch.select(["a", "b"]).filter(similar)

    return (pairs.join(sets.select(F.col("row_id").alias("a"), F.col("shingles").alias("left")), "a")
            .join(sets.select(F.col("row_id").alias("b"), F.col("shingles").alias("right")), "b")
            .select("a", "b", "left", "right").mapInArrow(compare, "a bigint, b bigint"))


def _elements(value: bytes) -> np.ndarray:
    """A sorted multiset of shingles as a set: every repetition is an element of its own."""
    found = np.frombuffer(value, np.uint32).astype(np.uint64)
    return (found << np.uint64(32)) + (np.arange(len(found)) - np.searchsorted(found, found)).astype(np.uint64)


def _shared(lefts: list[np.ndarray], rights: list[np.ndarray]) -> np.ndarray:
    """How many elements each left set has in common with each right set."""
    left, right = np.concatenate(lefts), np.concatenate(rights)
    common = np.intersect1d(left, right)
    total = np.zeros((len(lefts), len(rights)), np.int64)
    sides = []
    for sets, joined in ((lefts, left), (rights, right)):
        row, use = np.repeat(np.arange(len(sets)), [len(s) for s in sets]), np.isin(joined, common)
        column, row = np.searchsorted(common, joined[use]), row[use]
        order = np.argsort(column, kind="stable")
        sides.append((len(sets), column[order], row[order]))
    for start in range(0, len(common), COLUMNS):
        tables = []
        for n, column, row in sides:
            a, b = np.searchsorted(column, (start, start + COLUMNS))
            tables.append(np.zeros((n, min(COLUMNS, len(common) - start)), np.float32))
            tables[-1][row[a:b], column[a:b] - start] = 1
        total += (tables[0] @ tables[1].T).astype(np.int64)
    return total


def _class_links(block: pa.Table) -> pa.Table:
    """The pairs of classes of which two texts of a block are similar enough."""
    first = np.array(block.column("first").to_pylist(), bool)
    roots = block.column("root").to_numpy()
    sets = [_elements(value) for value in block.column("shingles").to_pylist()]
    lefts, rights = [s for s, f in zip(sets, first) if f], [s for s, f in zip(sets, first) if not f]
    a = b = np.empty(0, np.int64)
    if lefts and rights:
        both = _shared(lefts, rights)
        either = np.array([len(s) for s in lefts])[:, None] + np.array([len(s) for s in rights]) - both
        i, j = np.nonzero((both / np.maximum(either, 1) >= SIMILARITY) & (roots[first][:, None] != roots[~first]))
        a, b = np.unique(np.stack([roots[first][i], roots[~first][j]]), axis=1)
    return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})


def _links_between_classes(met: DataFrame, roots: DataFrame, sets: DataFrame) -> DataFrame:
    """Links ``(a, b)`` of the classes that hold similar texts of a shared bucket.

    In each bucket the texts outside its largest class are compared with all others.  Both sides are
    cut into blocks, and every pair of blocks is a group of its own, so no task grows with a bucket.
    """
    members = met.join(roots.toDF("row_id", "root"), "row_id", "left").select("bucket", "row_id", F.coalesce("root", "row_id").alias("root"))
    mixed = (members.groupBy("bucket", "root").agg(F.count("*").alias("n"))
             .groupBy("bucket").agg(F.max(F.struct("n", "root")).alias("largest"), F.sum("n").alias("n")).where("n > largest.n")
             .select("bucket", F.col("largest.root").alias("main"), F.ceil((F.col("n") - F.col("largest.n")) / BLOCK).alias("lefts"),
                     F.ceil(F.col("n") / BLOCK).alias("rights")))
    members = keep(members.join(mixed, "bucket"), "near-dedup-apart")

    def side(rows: DataFrame, own: str, other: str, first: bool) -> DataFrame:
        block = {own: F.pmod(F.xxhash64("row_id"), F.col(own)), other: F.explode(F.sequence(F.lit(0).cast("bigint"), F.col(other) - 1))}
        return rows.select("bucket", "row_id", "root", F.lit(first).alias("first"), block["lefts"].alias("left"), block["rights"].alias("right"))

    return (side(members.where("root != main"), "lefts", "rights", True).unionByName(side(members, "rights", "lefts", False))
            .join(sets, "row_id").groupBy("bucket", "left", "right").applyInArrow(_class_links, "a bigint, b bigint").distinct())


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, class_id, class_size, kept`` for every document.

    Documents of one class are linked by shingle similarities of at least 0.8; ``class_id`` is the
    smallest id and only one row of it is kept.  Texts that differ in case and punctuation alone are
    copies and join their class without being compared one by one.  Null texts and those without
    words are alike to nothing and stay, each as its own class, as are rows with unique texts.
    """
    signed = keep(texts(docs, id_col, text_col).mapInArrow(
        _sign, "doc_id bigint, digest binary, bands array<bigint>, shingles binary")
        .withColumn("row_id", F.monotonically_increasing_id()), "near-dedup")

    # Copies stand behind the first row of their text.
    copies = signed.where("digest is not null").groupBy("digest").agg(F.min("row_id").alias("row_id"))
    firsts = keep(copies.select("row_id").join(signed.select("row_id", F.posexplode("bands").alias("band", "bucket")), "row_id"),
                  "near-dedup-bands")
    crowds = firsts.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    met = firsts.join(crowds, "bucket").select("row_id", "bucket", "n")
    met = keep(met.join(met.groupBy("row_id").agg(F.sum("n").alias("company")), "row_id"), "near-dedup-met")
    hubs = met.groupBy("bucket").agg(F.max(F.struct("company", (-F.col("row_id")).alias("row")))["row"].alias("hub"))
    near = met.join(hubs, "bucket").select(F.col("row_id").alias("a"), (-F.col("hub")).alias("b")).where("a != b").distinct()

    sets = signed.select("row_id", "shingles")
    links = keep(_verified(near, sets), "near-dedup-links")
    roots = linked_classes(links)
    between = keep(_links_between_classes(met.select("row_id", "bucket"), roots, sets), "near-dedup-between")
    roots = linked_classes(links.unionByName(between))

    members = (signed.select("doc_id", "row_id", "digest").join(copies.withColumnRenamed("row_id", "first"), "digest", "left")
               .join(roots.toDF("first", "root"), "first", "left")
               .select("doc_id", "row_id", F.coalesce("root", "first", "row_id").alias("root")))
    best = members.groupBy("root").agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row_id")).alias("best"), F.count("*").alias("class_size"))
    return members.join(best, "root").select(
        "doc_id", F.col("best.doc_id").alias("class_id"), "class_size", (F.col("row_id") == F.col("best.row_id")).alias("kept"))


def without_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents, all columns kept, with one document of each class of near copies.

    Rows that share the kept document's id stay with it, and so do rows without an id.
    """
    dropped = near_duplicates(docs, id_col, text_col).where("not kept and doc_id != class_id").select(
        F.col("doc_id").alias("_dropped")).distinct()
    return docs.join(dropped, docs[id_col] == dropped["_dropped"], "left_anti")


def document_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of near copies that every document belongs to, and the one that stays."""
    return near_duplicates(read_table(spark, data_dir, "documents", ["doc_id", "text"]))
