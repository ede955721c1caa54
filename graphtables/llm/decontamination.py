"""Finding benchmark items in training texts by greedy string tiling.

Runs of five words that a document shares with an item are the seeds that pair them.  For such a
pair the longest matches are marked as tiles again and again, none overlapping another, found by
comparing running Karp-Rabin hashes of ever shorter windows.  An item leaks when tiles cover enough
of its words, in whatever order its passages stand in the document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .hashing import shingles, word_hashes
from .storage import texts

SEED_WORDS = 5  # also the shortest tile
COVERAGE = 0.5  # share of an item's words in tiles from which on it counts as leaked
BLOCK_CHARACTERS = 20_000_000  # of benchmark text that a task holds at once


def least_share(n_words: int, coverage: float = COVERAGE) -> float:
    """Share of an item's words that must lie in tiles.

    One common phrase covers half of a short item, so up to ten words nearly all must be found; the
    share then falls evenly and reaches 0.5 at fifteen words.
    """
    return max(coverage, min(0.9, 0.9 - 0.08 * (n_words - 10)) if n_words < 15 else 0.0)


def tiled_words(item: np.ndarray, text: np.ndarray, shortest: int = SEED_WORDS) -> int:
    """How many words of ``item`` lie in tiles shared with ``text``; both are word hashes."""
    free_item, free_text = np.ones(len(item), bool), np.ones(len(text), bool)
    size = min(len(item), len(text))
    while size >= shortest:
        found = []
        ours, theirs = shingles(item, size), shingles(text, size)
        order = np.argsort(theirs, kind="stable")
        low, high = (np.searchsorted(theirs[order], ours, side) for side in ("left", "right"))
        for i in np.flatnonzero(high > low):
            for j in order[low[i]:high[i]]:
                if free_item[i:i + size].all() and free_text[j:j + size].all():
                    longest = min(len(item) - i, len(text) - j)
                    same = (item[i:i + longest] == text[j:j + longest]) & free_item[i:i + longest] & free_text[j:j + longest]
                    found.append((-(longest if same.all() else int(same.argmin())), i, j))
        marked = False
        for length, i, j in sorted(found):
            if free_item[i:i - length].all() and free_text[j:j - length].all():
                free_item[i:i - length] = free_text[j:j - length] = False
                marked = True
        # What a tile has cut off others may still hold matches of this size.
        if not marked:
            size = size // 2 if size >= 2 * shortest else shortest if size > shortest else 0
    return int((~free_item).sum())


class Items:
    """Benchmark items as word hashes, with an index from their seeds."""

    def __init__(self, rows: list[tuple[int, str]]):
        self.ids = [item_id for item_id, _ in rows]
        self.words = [word_hashes(text)[0] for _, text in rows]
        seeds = [shingles(w, SEED_WORDS) if len(w) >= SEED_WORDS else w[:0] for w in self.words]
        owners = np.repeat(np.arange(len(rows)), [len(s) for s in seeds])
        joined = np.concatenate([*seeds, np.empty(0, np.uint64)])
        order = np.argsort(joined, kind="stable")
        self.seeds, self.owners = joined[order], owners[order]
        # A bit for each possible end of a seed's hash rules most words out at once.
        self.may_match = np.zeros(1 << 22, bool)
        self.may_match[(self.seeds & np.uint64((1 << 22) - 1)).astype(np.intp)] = True

    def leaks(self, text: str, coverage: float) -> list[tuple[int, float]]:
        """``(item_id, share of its words in tiles)`` of the items that the text leaks."""
        words = word_hashes(text)[0]
        if len(words) < SEED_WORDS:
            return []
        seeds = shingles(words, SEED_WORDS)
        seeds = np.unique(seeds[self.may_match[(seeds & np.uint64((1 << 22) - 1)).astype(np.intp)]])
        low, high = (np.searchsorted(self.seeds, seeds, side) for side in ("left", "right"))
        found = []
        for k in sorted({int(k) for a, b in zip(low, high) for k in self.owners[a:b]}):
            share = tiled_words(self.words[k], words) / len(self.words[k])
            if share >= least_share(len(self.words[k]), coverage):
                found.append((self.ids[k], share))
        return found


def _blocks(benchmark: DataFrame, id_col: str, text_col: str) -> Iterator[Broadcast]:
    """The items in blocks of bounded size, each shared with all tasks."""
    spark = benchmark.sparkSession
    items = texts(benchmark, id_col, text_col)
    total = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = total // BLOCK_CHARACTERS + 1
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block)
        yield spark.sparkContext.broadcast([tuple(row) for row in part.collect()])


_ITEMS: list[tuple[list, Items]] = []


def _items(shared: Broadcast) -> Items:
    """The indexed items of a block, kept from task to task of a Python worker."""
    rows = shared.value
    if not _ITEMS or _ITEMS[0][0] is not rows:
        _ITEMS[:] = [(rows, Items(rows))]
    return _ITEMS[0][1]


def leaked_items(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 item_id_col: str = "item_id", item_text_col: str = "text", coverage: float = COVERAGE) -> DataFrame:
    """``doc_id, item_id, coverage`` for every benchmark item that a document leaks.

    Case and punctuation do not matter.  Null and empty texts leak nothing, and items of fewer than
    five words are too short to tell a leak from chance: ``unchecked_items`` lists them.
    """
    found = []
    for shared in _blocks(benchmark, item_id_col, item_text_col):
        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            items = _items(shared)
            for batch in batches:
                rows = [(doc_id, *leak) for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text"))
                        for leak in items.leaks(text.as_py(), coverage)]
                columns = list(zip(*rows)) or [(), (), ()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.float64()))],
                    ["doc_id", "item_id", "coverage"])

        found.append(texts(docs, id_col, text_col).mapInArrow(search, "doc_id bigint, item_id bigint, coverage double"))
    result = found[0]
    for more in found[1:]:
        result = result.unionByName(more)
    return result


def unchecked_items(benchmark: DataFrame, id_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """``item_id`` of the items that are too short to be searched for."""
    def select(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            short = pa.array([len(word_hashes(text.as_py())[0]) < SEED_WORDS for text in batch.column("text")], pa.bool_())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").filter(short)], ["item_id"])

    return texts(benchmark, id_col, text_col).mapInArrow(select, "item_id bigint")


def without_leaks(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", item_id_col: str = "item_id",
                  item_text_col: str = "text", coverage: float = COVERAGE) -> DataFrame:
    """The documents, all columns kept, that leak no benchmark item."""
    for shared in _blocks(benchmark, item_id_col, item_text_col):
        def clean(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            items = _items(shared)
            for batch in batches:
                yield batch.filter(pa.array([not items.leaks(text.as_py() or "", coverage) for text in batch.column(text_col)], pa.bool_()))

        docs = docs.mapInArrow(clean, docs.schema)
    return docs


def document_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents contain which benchmark items."""
    return leaked_items(read_table(spark, data_dir, "documents", ["doc_id", "text"]), read_table(spark, data_dir, "benchmark"))
