"""Removing long byte strings that an earlier document already holds, by distributed suffix sorting.

Every 50-byte string has an anchor, the run of bytes in it with the smallest hash, so equal strings
have equal anchors wherever they stand.  Documents are packed into slices.  Each slice first
announces short hashes of its anchors; only where an anchor occurs elsewhere too does text travel:
strings that follow one another under the same anchor go as one short stretch to the anchor's
bucket.  There the suffixes that start in the stretches are sorted as in deep-shallow sorting:
multikey passes over a few bytes at a time, in which every suffix that stands alone drops out, down
to the depth of 50 bytes at which the strings are equal.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .hashing import BASE, INVERSE, mix, mix_bytes, powers
from .storage import keep, texts

LENGTH = 50  # bytes from which on a repeated string is removed
ANCHOR = 24  # bytes of an anchor
CHOICES = LENGTH - ANCHOR + 1  # anchors to choose from in one string
SLICE_BYTES = 4 << 20  # text that a task works on at once
BUCKET_BYTES = 4 << 20  # text for which there is one bucket

# What a stretch is: its anchor's hash, document, slice, first string's place there and number of strings.
STRETCH = np.dtype([("anchor", "u8"), ("doc", "i8"), ("slice", "i8"), ("start", "i8"), ("count", "i4")])
RANGE = np.dtype([("slice", "i8"), ("start", "i8"), ("end", "i8")])


def _pack(*arrays: np.ndarray) -> bytes:
    data = [a.tobytes() for a in arrays]
    return zstandard.compress(np.array([len(arrays), *map(len, data)], "i8").tobytes() + b"".join(data), 1)


def _unpack(packed: bytes) -> list[bytes]:
    data = zstandard.decompress(packed)
    count = int(np.frombuffer(data[:8], "i8")[0])
    ends = np.cumsum([8 * (count + 1), *np.frombuffer(data[8:8 * (count + 1)], "i8")])
    return [data[a:b] for a, b in zip(ends, ends[1:])]


def _positions(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The places ``start, start + 1, ...`` of every stretch, one after another."""
    return np.arange(int(sizes.sum())) + np.repeat(starts - (np.cumsum(sizes) - sizes), sizes)


def _piece_hashes(data: np.ndarray) -> Callable[[np.ndarray | slice, np.ndarray | slice], np.ndarray]:
    """Gives the hashes of any pieces of the data, named by their first and end places."""
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix_bytes(data) * powers(BASE, len(data)), dtype=np.uint64)])
    return lambda start, end: mix((sums[end] - sums[start]) * powers(INVERSE, len(data))[start])


def _repeats(doc: np.ndarray, whole: np.ndarray) -> np.ndarray:
    """Which stretches equal, by the hash of their whole text, one of a smaller document."""
    _, same = np.unique(whole, return_inverse=True)
    smallest = np.full(len(whole), np.iinfo(np.int64).max)
    np.minimum.at(smallest, same, doc)
    return doc > smallest[same]


def stretches(slice_id: int, ids: np.ndarray, sizes: np.ndarray, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Stretches of the strings in a slice's joined documents, and the ranges that repeat a smaller
    document of the same slice.

    Of equal stretches in a slice only the smallest document's go on, so that a passage found in
    very many documents reaches its bucket once per slice.
    """
    offsets = np.cumsum(sizes) - sizes
    owner = np.repeat(np.arange(len(sizes)), np.maximum(sizes - LENGTH + 1, 0))
    places = _positions(offsets, np.maximum(sizes - LENGTH + 1, 0))
    if not len(places):
        return np.empty(0, STRETCH), np.empty(0, RANGE)
    hashes = _piece_hashes(data)
    runs = hashes(slice(0, len(data) - ANCHOR + 1), slice(ANCHOR, None))
    # Smallest hash with its place, over 1, 2, 4, ... and at last all choices; the leftmost of equals.
    best, width = (runs & np.uint64(0xFFFFFFFF << 32)) | np.arange(len(runs), dtype=np.uint64), 1
    while width < CHOICES:
        step = min(width, CHOICES - width)
        best = np.minimum(best[:-step], best[step:])
        width += step
    anchor = (best[places] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    first = np.flatnonzero((np.diff(anchor, prepend=-1) != 0) | (np.diff(owner, prepend=-1) != 0))
    counts = np.diff(first, append=len(places))
    begin, rows = places[first], np.empty(len(first), STRETCH)
    rows["anchor"], rows["doc"] = runs[anchor[first]], ids[owner[first]]
    rows["slice"], rows["start"], rows["count"] = slice_id, begin, counts

    later = _repeats(rows["doc"], hashes(begin, begin + counts + LENGTH - 1))
    return rows[~later], _ranges(rows["slice"][later], rows["start"][later], rows["count"][later])


def _ranges(slices: np.ndarray, start: np.ndarray, count: np.ndarray) -> np.ndarray:
    """Byte ranges that strings cover, touching and overlapping ones joined."""
    order = np.lexsort((start, slices))
    slices, start, end = slices[order], start[order], (start + count + LENGTH - 1)[order]
    # No range holds another, so ends rise with the starts of a slice.
    new = np.ones(len(slices), bool)
    new[1:] = (slices[1:] != slices[:-1]) | (start[1:] > end[:-1])
    first, last = np.flatnonzero(new), np.flatnonzero(np.append(new[1:], True)) if len(slices) else np.flatnonzero(new)
    found = np.empty(len(first), RANGE)
    found["slice"], found["start"], found["end"] = slices[first], start[first], end[last]
    return found


def repeated_strings(rows: np.ndarray, data: np.ndarray) -> np.ndarray:
    """Ranges of all strings in a bucket's stretches that also start in a smaller document."""
    sizes = rows["count"].astype(np.int64) + LENGTH - 1
    begin = np.cumsum(sizes) - sizes
    # Stretches that repeat as a whole need no sorting.
    equal = _repeats(rows["doc"], _piece_hashes(data)(begin, begin + sizes))
    known = _ranges(rows["slice"][equal], rows["start"][equal], rows["count"][equal])
    _, group, times = np.unique(np.where(equal, 0, rows["anchor"]), return_inverse=True, return_counts=True)
    shared = np.flatnonzero((times[group] > 1) & ~equal)
    counts = rows["count"][shared].astype(np.int64)
    suffix, stretch, group = _positions(begin[shared], counts), np.repeat(shared, counts), np.repeat(group[shared], counts)
    if not len(suffix):
        return known
    letters = np.lib.stride_tricks.sliding_window_view(data, 8)
    for depth in [*range(0, LENGTH - 8, 8), LENGTH - 8]:
        symbols = np.ascontiguousarray(letters[suffix + depth]).view(">u8").ravel().astype(np.uint64)
        order = np.lexsort((symbols, group))
        symbols, ordered = symbols[order], group[order]
        new = np.ones(len(order), bool)
        new[1:] = (symbols[1:] != symbols[:-1]) | (ordered[1:] != ordered[:-1])
        sizes_of = np.diff(np.flatnonzero(new), append=len(order))
        group = np.repeat(np.arange(len(sizes_of)), sizes_of)
        together = np.repeat(sizes_of > 1, sizes_of)
        suffix, stretch, group = suffix[order][together], stretch[order][together], group[together]
        if not len(suffix):
            return known
    doc = rows["doc"][stretch]
    smallest = np.minimum.reduceat(doc, np.flatnonzero(np.diff(group, prepend=-1)))
    later = doc > np.repeat(smallest, np.diff(np.flatnonzero(np.diff(group, prepend=-1)), append=len(group)))
    start = rows["start"][stretch] + suffix - begin[stretch]
    return np.concatenate([known, _ranges(rows["slice"][stretch[later]], start[later], np.ones(int(later.sum()), np.int64))])


def _by_part(part: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    order = np.argsort(part, kind="stable")
    edges = np.flatnonzero(np.diff(part[order], prepend=-1))
    for a, b in zip(edges, np.append(edges[1:], len(order))):
        yield int(part[order[a]]), order[a:b]


def _table(rows: list[tuple], *columns: tuple[str, pa.DataType]) -> pa.Table:
    values = list(zip(*rows)) or [()] * len(columns)
    return pa.table([pa.array(v, kind) for v, (_, kind) in zip(values, columns)], [name for name, _ in columns])


PART, SLICE, PACKED = ("part", pa.int32()), ("slice", pa.int64()), ("packed", pa.binary())


def _join_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents packed into slices: ids, sizes and joined bytes."""
    ids, documents, size = [], [], 0

    def packed() -> pa.RecordBatch:
        joined = np.frombuffer(b"".join(documents), np.uint8)
        row = (len(joined), _pack(np.array(ids, "i8"), np.array([len(d) for d in documents], "i8"), joined))
        return _table([row], ("n_bytes", pa.int64()), PACKED).to_batches()[0]

    for batch in batches:
        for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
            ids.append(doc_id)
            documents.append(text.as_py().encode("utf-8"))
            size += len(documents[-1])
            if size >= SLICE_BYTES:
                yield packed()
                ids, documents, size = [], [], 0
    if ids:
        yield packed()


def _documents(packed: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    ids, sizes, data = _unpack(packed)
    return np.frombuffer(ids, "i8"), np.frombuffer(sizes, "i8"), np.frombuffer(data, np.uint8)


def _short(anchors: np.ndarray) -> np.ndarray:
    """Half of each hash: enough to tell the anchors of one bucket apart, as the text decides in the end."""
    return (anchors >> np.uint64(32)).astype(np.uint32)


def _buckets(rows: np.ndarray, parts: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Every bucket that a slice's stretches belong to, with their places and short anchor hashes."""
    for part, at in _by_part((mix(rows["anchor"]) % np.uint64(parts)).astype(np.int64)):
        yield part, at, _short(rows["anchor"][at])


def _pack_stretches(rows: np.ndarray, text: np.ndarray, known: np.ndarray) -> bytes:
    """Stretches column by column, which compresses better, with their text and known ranges."""
    return _pack(text, known, _short(rows["anchor"]), *(rows[name] for name in STRETCH.names[1:]))


def _unpack_stretches(packed: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    text, known, *columns = (b"".join(p) for p in zip(*map(_unpack, packed)))
    columns = [np.frombuffer(c, kind) for c, kind in zip(columns, ("u4", "i8", "i8", "i8", "i4"))]
    rows = np.empty(len(columns[0]), STRETCH)
    for name, column in zip(STRETCH.names, columns):
        rows[name] = column
    return rows, np.frombuffer(text, np.uint8), np.frombuffer(known, RANGE)


def _shared_anchors(slices: DataFrame, parts: int) -> DataFrame:
    """``slice, shared``: for each bucket, which of the slice's sorted anchor hashes occur more than once."""
    def announce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for slice_id, packed in zip(batch.column("slice").to_pylist(), batch.column("packed")):
                rows, _ = stretches(slice_id, *_documents(packed.as_py()))
                yield from _table([(part, slice_id, np.sort(short).tobytes()) for part, _, short in _buckets(rows, parts)],
                                  PART, SLICE, PACKED).to_batches()

    def compare(table: pa.Table) -> pa.Table:
        hashes = [np.frombuffer(h, np.uint32) for h in table.column("packed").to_pylist()]
        _, same, times = np.unique(np.concatenate(hashes), return_inverse=True, return_counts=True)
        flags = np.split(times[same] > 1, np.cumsum([len(h) for h in hashes])[:-1])
        return _table([(part, slice_id, np.packbits(f).tobytes()) for part, slice_id, f in
                       zip(table.column("part").to_pylist(), table.column("slice").to_pylist(), flags) if f.any()], PART, SLICE, PACKED)

    kind = "part int, slice bigint, packed binary"
    return (slices.select("slice", "packed").mapInArrow(announce, kind).groupBy("part").applyInArrow(compare, kind)
            .groupBy("slice").agg(F.collect_list(F.struct("part", "packed")).alias("shared")))


def repeated_ranges(slices: DataFrame, parts: int) -> DataFrame:
    """``slice, ranges``: packed ranges of the slice's bytes that repeat a smaller document."""
    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for slice_id, packed, shared in zip(batch.column("slice").to_pylist(), batch.column("packed"), batch.column("shared")):
                documents = _documents(packed.as_py())
                rows, known = stretches(slice_id, *documents)
                flags = {answer["part"]: answer["packed"] for answer in shared.as_py() or []}
                out = [(slice_id % parts, _pack_stretches(rows[:0], documents[2][:0], known))] if len(known) else []
                for part, at, short in _buckets(rows, parts):
                    if part in flags:
                        again = np.unpackbits(np.frombuffer(flags[part], np.uint8))[np.searchsorted(np.sort(short), short)] == 1
                        chosen = rows[at[again]]
                        text = documents[2][_positions(chosen["start"], chosen["count"].astype(np.int64) + LENGTH - 1)]
                        out.append((part, _pack_stretches(chosen, text, known[:0])))
                yield from _table(out, PART, PACKED).to_batches()

    def sort(table: pa.Table) -> pa.Table:
        rows, data, known = _unpack_stretches(table.column("packed").to_pylist())
        found = np.concatenate([known, repeated_strings(rows, data)])
        _, number = np.unique(found["slice"], return_inverse=True)
        return _table([(int(found["slice"][at[0]]), _pack(found[at])) for _, at in _by_part(number)], SLICE, PACKED)

    shared = keep(_shared_anchors(slices, parts), "repeated-anchors")
    return (slices.join(shared, "slice", "left").select("slice", "packed", "shared").mapInArrow(send, "part int, packed binary")
            .groupBy("part").applyInArrow(sort, "slice bigint, packed binary")
            .groupBy("slice").agg(F.collect_list("packed").alias("ranges")))


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for packed, ranges in zip(batch.column("packed"), batch.column("ranges")):
            ids, sizes, data = _documents(packed.as_py())
            found = np.frombuffer(b"".join(_unpack(r)[0] for r in ranges.as_py() or []), RANGE)
            depth = np.zeros(len(data) + 1, np.int32)
            np.add.at(depth, found["start"], 1)
            np.add.at(depth, found["end"], -1)
            gone, rows = np.cumsum(depth)[:-1] > 0, []
            for doc_id, start, end in zip(ids.tolist(), np.cumsum(sizes) - sizes, np.cumsum(sizes)):
                own = gone[start:end]
                spans = int(np.count_nonzero(np.diff(own.astype(np.int8), prepend=0) == 1))
                rows.append((doc_id, len(own), int(own.sum()), spans, data[start:end][~own].tobytes()))
            yield from _table(rows, *((name, pa.int64()) for name in ("doc_id", "n_bytes", "n_removed", "n_spans")),
                              ("kept_bytes", pa.binary())).to_batches()


def without_repeated_strings(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept_bytes`` for every document.

    Every byte that belongs to a 50-byte string which also starts in a document with a smaller id is
    removed; strings are judged on the input.  Null texts count as empty, a null id as the largest,
    and rows with the same id do not repeat each other.
    """
    documents = texts(docs, id_col, text_col).withColumn("doc_id", F.coalesce("doc_id", F.lit(2**63 - 1)))
    slices = keep(documents.mapInArrow(_join_documents, "n_bytes bigint, packed binary")
                  .withColumn("slice", F.monotonically_increasing_id()), "repeated-slices")
    parts = int((slices.agg(F.sum("n_bytes")).first()[0] or 0) // BUCKET_BYTES + 1)
    found = keep(repeated_ranges(slices, parts), "repeated-ranges")
    return slices.join(found, "slice", "left").select("packed", "ranges").mapInArrow(
        _remove, "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_bytes binary")


def document_repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document repeats earlier documents, with a digest of what remains."""
    return without_repeated_strings(read_table(spark, data_dir, "documents", ["doc_id", "text"])).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept_bytes", 256).alias("kept_sha256"))
