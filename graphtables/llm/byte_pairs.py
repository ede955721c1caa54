"""Byte-pair encoding and decoding of whole texts by dynamic programming over prefixes.

Every prefix of a piece of text has exactly one encoding, so it also has one last token.  For each
prefix an Aho-Corasick automaton over the vocabulary gives the tokens that end there; the one that
is compatible with the last token of the prefix before it is stored.  Following the stored tokens
back from the end emits the ids, in time linear in the text, however long the piece.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from ..sources.tables import read_table
from .characters import find_all
from .storage import texts

# The word split of byte-level vocabularies, with {L}, {N} and {S} for letters, numbers and white space.
SPLIT = r"'(?:[stmd]|re|ve|ll)| ?[{L}]+| ?[{N}]+| ?[^{S}{L}{N}]+|[{S}]+(?![^{S}])|[{S}]+"

NEVER = 1 << 60  # merge rank of a token that no merge takes up


def _byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in a byte-level vocabulary file."""
    shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class BytePairCodec:
    """Encoder and decoder for a byte-level vocabulary file in the ``tokenizers`` JSON format.

    ``max_pieces`` bounds the memory of known pieces (words mostly repeat); a full memory is
    emptied and fills again.
    """

    def __init__(self, vocabulary: str, max_pieces: int = 1_000_000):
        spec = json.loads(vocabulary)
        letters = _byte_letters()
        names = spec["model"]["vocab"]
        self.bytes_of = {i: bytes(letters[c] for c in name) for name, i in names.items()
                         if all(c in letters for c in name)}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.bytes_of |= {i: text.encode() for text, i in self.special.items()}
        self.special_split = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None

        self.merge_rank: dict[tuple[int, int], int] = {}
        self.parts: dict[int, tuple[int, int, int]] = {}
        for rank, merge in enumerate(spec["model"]["merges"]):
            left, right = merge if isinstance(merge, list) else merge.split(" ")
            whole = names[left + right]
            self.merge_rank[names[left], names[right]] = rank
            self.parts.setdefault(whole, (names[left], names[right], rank))

        self.matches = ahocorasick.Automaton()
        for name, i in names.items():
            if i in self.parts or len(self.bytes_of.get(i, b"")) == 1:
                data = self.bytes_of[i]
                self.matches.add_word(data.decode("latin-1"), (len(data), i, i.to_bytes(4, "little")))
        self.matches.make_automaton()

        self.split = find_all(SPLIT)
        self.max_pieces = max_pieces
        self.known: dict[str, bytes] = {}
        self.right_edges: dict[int, list[tuple[int, int]]] = {}
        self.left_edges: dict[int, list[tuple[int, int]]] = {}
        self.compatible_pairs: dict[tuple[int, int], bool] = {}

        size = max(self.bytes_of) + 1
        lengths = np.array([len(self.bytes_of.get(i, b"")) for i in range(size)], dtype=np.int64)
        self.lengths, self.starts = lengths, np.cumsum(lengths) - lengths
        self.letters = np.frombuffer(b"".join(self.bytes_of.get(i, b"") for i in range(size)), dtype=np.uint8)

    def _edge(self, token: int, side: int) -> list[tuple[int, int]]:
        """The tokens that once stood at one edge of ``token``, each with the rank of the merge
        that took it up; ``side`` 1 is the right edge and 0 the left."""
        edge = [(token, NEVER)]
        while token in self.parts:
            rank = self.parts[token][2]
            token = self.parts[token][side]
            edge.append((token, rank))
        return edge

    def compatible(self, left: int, right: int) -> bool:
        """Whether the two tokens stay apart when their bytes are encoded together.

        They merge across their border if a mergeable pair of edge tokens meets there: its merge
        comes before the left one is taken up from the left (of equal merges the leftmost goes
        first) and not after the right one is taken up.
        """
        known = self.compatible_pairs.get((left, right))
        if known is None:
            if len(self.compatible_pairs) > 2_000_000:
                self.compatible_pairs.clear()
            lefts = self.right_edges.get(left) or self.right_edges.setdefault(left, self._edge(left, 1))
            rights = self.left_edges.get(right) or self.left_edges.setdefault(right, self._edge(right, 0))
            known = self.compatible_pairs[left, right] = not any(
                (rank := self.merge_rank.get((a, b))) is not None and rank < until_a and rank <= until_b
                for a, until_a in lefts for b, until_b in rights)
        return known

    def encode_piece(self, piece: str) -> bytes:
        """The ids of one piece, four bytes each: the last token of every prefix, then the way back."""
        data = piece.encode("utf-8").decode("latin-1")
        last = [None] * (len(data) + 1)
        pairs = self.compatible_pairs
        for end, found in self.matches.iter(data):
            end += 1
            if last[end] is None:
                start = end - found[0]
                if start:
                    pair = last[start][1], found[1]
                    fits = pairs.get(pair)
                    if not (self.compatible(*pair) if fits is None else fits):
                        continue
                last[end] = found
        ids, at = [], len(data)
        while at:
            length, _, packed = last[at]
            ids.append(packed)
            at -= length
        ids.reverse()
        return b"".join(ids)

    def _learn(self, piece: str) -> bytes:
        ids = self.encode_piece(piece)
        if len(piece) <= 64:
            if len(self.known) >= self.max_pieces:
                self.known.clear()
            self.known[piece] = ids
        return ids

    def encode(self, text: str) -> np.ndarray:
        """The ids of a text; a special token's own text becomes that token."""
        encoded: list[bytes] = []
        for part in self.special_split.split(text) if self.special_split else [text]:
            if part in self.special:
                encoded.append(self.special[part].to_bytes(4, "little"))
                continue
            pieces = self.split(part)
            found = list(map(self.known.get, pieces))
            if None in found:
                found = [self._learn(piece) if ids is None else ids for piece, ids in zip(pieces, found)]
            encoded += found
        return np.frombuffer(b"".join(encoded), dtype="<u4")

    def decode(self, ids: np.ndarray) -> str:
        """The text of the ids, special tokens included; broken UTF-8 shows as U+FFFD."""
        lengths = self.lengths[ids]
        first = np.cumsum(lengths) - lengths
        where = np.arange(int(lengths.sum())) + np.repeat(self.starts[ids] - first, lengths)
        return self.letters[where].tobytes().decode("utf-8", errors="replace")


def read_vocabulary(path: str) -> str:
    """The vocabulary file's text (about 1.5 MB), read where the job is started."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def default_vocabulary() -> str:
    """``byte_bpe_50k.json`` in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _with_codec(spark: SparkSession, vocabulary_path: str, columns):
    """A function for ``mapInArrow`` that applies ``columns(codec, texts)`` to each batch."""
    shared = spark.sparkContext.broadcast(read_vocabulary(vocabulary_path))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(shared.value)
        for batch in batches:
            made = columns(codec, batch.column("text"))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *made.values()], ["doc_id", *made])

    return run


_CODECS: dict[int, BytePairCodec] = {}


def _codec(vocabulary: str) -> BytePairCodec:
    """One codec per Python worker, kept with its known pieces from task to task."""
    key = hash(vocabulary)
    if key not in _CODECS:
        _CODECS[key] = BytePairCodec(vocabulary)
    return _CODECS[key]


def encode_documents(docs: DataFrame, vocabulary_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, n_tokens, ids, intact`` for every document; null and empty texts have no ids.

    ``intact`` tells whether the ids decode to the very same text.
    """
    def columns(codec, column):
        texts_ = [t.as_py() for t in column]
        ids = [codec.encode(text) for text in texts_]
        return {"n_tokens": pa.array(map(len, ids), pa.int64()),
                "ids": pa.array([i.view(np.int32) for i in ids], pa.list_(pa.int32())),
                "intact": pa.array([codec.decode(i) == text for i, text in zip(ids, texts_)], pa.bool_())}

    return texts(docs, id_col, text_col).mapInArrow(
        _with_codec(docs.sparkSession, vocabulary_path, columns),
        "doc_id bigint, n_tokens bigint, ids array<int>, intact boolean")


def decode_documents(encoded: DataFrame, vocabulary_path: str, id_col: str = "doc_id", ids_col: str = "ids") -> DataFrame:
    """``doc_id, text`` for every row of token ids; null ids give an empty text."""
    def columns(codec, column):
        return {"text": pa.array([codec.decode(np.array(i.as_py() or [], dtype=np.int64)) for i in column], pa.string())}

    rows = encoded.selectExpr(f"`{id_col}` as doc_id", f"`{ids_col}` as text")
    return rows.mapInArrow(_with_codec(encoded.sparkSession, vocabulary_path, columns), "doc_id bigint, text string")


def token_digests(docs: DataFrame, vocabulary_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode and decode every whole text in one pass and return digests of both.

    ``doc_id, n_tokens, ids_sha256, decoded_sha256``: the ids are hashed as little-endian unsigned
    32-bit integers, the decoded text as UTF-8.  Null texts count as empty; repeated rows give
    repeated results; an empty table gives an empty result.
    """
    def columns(codec, column):
        counts, ids_hash, text_hash = [], [], []
        for text in column:
            ids = codec.encode(text.as_py())
            counts.append(len(ids))
            ids_hash.append(hashlib.sha256(ids.tobytes()).hexdigest())
            text_hash.append(hashlib.sha256(codec.decode(ids).encode("utf-8")).hexdigest())
        return {"n_tokens": pa.array(counts, pa.int64()), "ids_sha256": pa.array(ids_hash, pa.string()),
                "decoded_sha256": pa.array(text_hash, pa.string())}

    return texts(docs, id_col, text_col).mapInArrow(
        _with_codec(docs.sparkSession, vocabulary_path, columns),
        "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string")


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and digests of every document, for checking an encoded corpus against its source."""
    return token_digests(read_table(spark, data_dir, "documents"), default_vocabulary())
