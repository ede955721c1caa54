"""Language identification with segmentation-marginalised unigram models.

Every language has a probability for each piece of a fixed public vocabulary.  A word's probability
in a language is the sum over all ways to cut it into pieces, found by a forward pass over its
letters; a text's is the product over its words.  The piece probabilities come from labelled texts
by expectation maximisation: posterior piece counts over all segmentations, summed by Spark.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .characters import find_all
from .storage import keep, texts

# A run of letters; a longer one is scored in stretches, so that no probability underflows.
WORD = "[{L}]{1,48}"
START = "▁"  # marks a word's beginning in the vocabulary
UNKNOWN = 1e-6  # probability of a letter as a piece of its own when a language never showed it
UNDECIDED = "und"
SLICE = 256  # texts whose new words are scored together


def vocabulary_pieces(path: str) -> list[str]:
    """The lower-case letter pieces of a ``sentencepiece`` model file."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces = (model.id_to_piece(i) for i in range(model.get_piece_size()))
    return sorted({p.lower() for p in pieces if p.removeprefix(START).isalpha()})


def default_vocabulary() -> str:
    """``piece_bpe_32k.model`` in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


class Lattice:
    """All ways to cut a batch of words into pieces, as arrays with one entry per usable piece."""

    def __init__(self, pieces: list[str]):
        self.unknown = len(pieces)  # the number of the piece that any single letter may be
        nodes: dict[tuple[int, str], int] = {}
        ends: dict[int, int] = {}
        for number, piece in enumerate(pieces):
            node = 0
            for letter in piece:
                node = nodes.setdefault((node, letter), len(nodes) + 1)
            ends[node] = number
        steps = sorted(((node << 21) + ord(letter), child) for (node, letter), child in nodes.items()) or [(-1, 0)]
        self.steps, self.children = np.array(steps, dtype=np.int64).T.copy()
        self.piece_at = np.full(len(nodes) + 1, -1, dtype=np.int64)
        self.piece_at[list(ends)] = list(ends.values())

    def cut(self, words: list[str]) -> None:
        """Find the pieces at every letter of the words by walking the vocabulary's trie."""
        letters = np.frombuffer("".join(START + w for w in words).encode("utf-32-le"), dtype=np.uint32).astype(np.int64)
        lengths = np.array([len(w) + 1 for w in words])
        self.word = np.repeat(np.arange(len(words)), lengths)
        place = np.arange(len(letters)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        left = lengths[self.word] - place
        starts, sizes, found = [], [], []
        at, node, depth = np.arange(len(letters)), np.zeros(len(letters), dtype=np.int64), 0
        while len(at):
            wanted = (node << 21) + letters[at + depth]
            step = np.minimum(np.searchsorted(self.steps, wanted), len(self.steps) - 1)
            known = self.steps[step] == wanted
            node, depth = np.where(known, self.children[step], 0), depth + 1
            piece = np.where(known, self.piece_at[node], -1)
            if depth == 1:
                piece[piece < 0] = self.unknown
            use = piece >= 0
            starts.append(at[use])
            sizes.append(np.full(int(use.sum()), depth))
            found.append(piece[use])
            go_on = known & (left[at] > depth)
            at, node = at[go_on], node[go_on]
        start, size, piece = map(np.concatenate, (starts, sizes, found))
        # Pieces in order of where they end; of one end and size, a word has one at most.
        end = place[start] + size
        order = np.lexsort((size, end))
        start, size, end = start[order], size[order], end[order]
        self.piece, self.piece_word = piece[order], self.word[start]
        self.source = start + self.piece_word  # every word has one more border than letters
        self.target = self.source + size
        self.groups = np.flatnonzero(np.diff(end * 64 + size, prepend=-1, append=-1))
        self.last = np.cumsum(lengths + 1) - 1
        self.first = self.last - lengths

    def forward(self, chances: np.ndarray) -> np.ndarray:
        """Probability up to every border, summed over all segmentations; ``chances`` by piece entry."""
        sums = np.zeros((self.last[-1] + 1, *chances.shape[1:]))
        sums[self.first] = 1.0
        for a, b in zip(self.groups[:-1], self.groups[1:]):
            sums[self.target[a:b]] += sums[self.source[a:b]] * chances[a:b]
        return sums

    def backward(self, chances: np.ndarray) -> np.ndarray:
        """Probability from every border to the word's end."""
        sums = np.zeros(self.last[-1] + 1)
        sums[self.last] = 1.0
        # By falling end, every piece that starts at a border has been added before it is needed.
        for a, b in zip(self.groups[-2::-1], self.groups[:0:-1]):
            sums[self.source[a:b]] += sums[self.target[a:b]] * chances[a:b]
        return sums


class Unigrams:
    """Scores texts with piece probabilities, one column per language.

    ``max_words`` bounds the memory of scored words, to about 100 MB by default and in every Python worker; a full
    memory is emptied and fills again.
    """

    def __init__(self, pieces: list[str], chances: np.ndarray, max_words: int = 250_000):
        self.lattice, self.max_words = Lattice(pieces), max_words
        self.chances = np.vstack([chances, np.full(chances.shape[1], UNKNOWN)])
        self.find_words = find_all(WORD)
        self.known: dict[str, bytes] = {}

    def words(self, words: list[str]) -> np.ndarray:
        """Log-probability of every word in every language."""
        self.lattice.cut(words)
        return np.log(self.lattice.forward(self.chances[self.lattice.piece])[self.lattice.last])

    def texts(self, texts: list[str]) -> list[np.ndarray | None]:
        """Log-probability of every text in every language; None for one without any letter."""
        if len(self.known) >= self.max_words:
            self.known.clear()
        split = [self.find_words(text.lower()) for text in texts]
        found = [list(map(self.known.get, words)) for words in split]
        if new := sorted({w for words, scores in zip(split, found) if None in scores
                          for w, score in zip(words, scores) if score is None}):
            self.known.update(zip(new, (row.tobytes() for row in self.words(new).astype(np.float32))))
            found = [[self.known[w] if score is None else score for w, score in zip(words, scores)]
                     if None in scores else scores for words, scores in zip(split, found)]
        return [np.frombuffer(b"".join(scores), dtype=np.float32).reshape(-1, self.chances.shape[1])
                .sum(axis=0, dtype=np.float64) if scores else None for scores in found]


def learn(labelled: DataFrame, pieces: list[str], fit_docs: int = 2000, rounds: int = 2) -> pd.DataFrame:
    """Piece probabilities (rows) by language (columns), learned from ``text`` and ``lang``.

    Of every language about ``fit_docs`` distinct texts, drawn by their hash, are used, and all of them
    where it has no more; so no language is missed for being rare.  What reaches the driver is one
    sum per piece and language.
    """
    spark = labelled.sparkSession
    rows = labelled.where("lang is not null and text is not null").select("text", "lang", F.xxhash64("text").alias("draw"))
    sizes = rows.select("lang", "draw").distinct().groupBy("lang").agg(F.count("*").alias("size"))
    sample = (rows.join(F.broadcast(sizes), "lang").where(F.pmod("draw", F.lit(1 << 40)) / 2.0 ** 40 * F.col("size") < fit_docs)
              .dropDuplicates(["lang", "draw"]))
    words = keep(
        sample.select("lang", F.explode(F.regexp_extract_all(F.lower("text"), F.lit(r"(\p{L}{1,48})"), F.lit(1))).alias("word"))
        .groupBy("lang", "word").agg(F.count("*").alias("n")), "language-words")
    languages = sorted(r["lang"] for r in words.select("lang").distinct().collect())
    chances = pd.DataFrame(1 / (len(pieces) + 1), index=pieces, columns=languages)

    for _ in range(rounds if languages else 0):
        shared = spark.sparkContext.broadcast(chances)

        def count_pieces(frames: Iterator[pd.DataFrame], shared=shared) -> Iterator[pd.DataFrame]:
            table = shared.value
            model = Unigrams(list(table.index), table.to_numpy())
            lattice = model.lattice
            for frame in frames:
                lattice.cut(list(frame["word"]))
                language = table.columns.get_indexer(frame["lang"])[lattice.piece_word]
                chance = model.chances[lattice.piece, language]
                before, after = lattice.forward(chance), lattice.backward(chance)
                uses = before[lattice.source] * chance * after[lattice.target] / before[lattice.last][lattice.piece_word]
                counted = np.zeros(model.chances.shape)
                np.add.at(counted, (lattice.piece, language), uses * frame["n"].to_numpy()[lattice.piece_word])
                piece, column = np.nonzero(counted[:-1])
                yield pd.DataFrame({"piece": table.index[piece], "lang": table.columns[column], "uses": counted[piece, column]})

        counted = (words.mapInPandas(count_pieces, "piece string, lang string, uses double")
                   .groupBy("piece", "lang").agg(F.sum("uses").alias("uses")).toPandas())
        chances = counted.pivot(index="piece", columns="lang", values="uses").reindex(columns=languages).fillna(0.0) + 0.01
        chances /= chances.sum()
    return chances


def _judge(model: Unigrams | None, names: list[str], column: pa.Array) -> tuple[list[str], list[float]]:
    """The likeliest language of every text and its posterior probability."""
    predicted, scores = [], []
    for at in range(0, len(column), SLICE):
        batch = [text or "" for text in column.slice(at, SLICE).to_pylist()]
        for logs in model.texts(batch) if model else [None] * len(batch):
            if logs is None:
                predicted.append(UNDECIDED)
                scores.append(0.0)
            else:
                best = int(logs.argmax())
                predicted.append(names[best])
                scores.append(float(1 / np.exp(logs - logs[best]).sum()))
    return predicted, scores


def identify(docs: DataFrame, chances: pd.DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, lang_pred, score`` for every document, from its whole text alone.

    ``score`` is the language's posterior probability, all languages being equally likely at first.
    A null text or one without letters, or a model without languages, gives ``und`` and 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(chances)
    key, names = uuid.uuid4().hex, list(chances.columns)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = _model(key, shared) if names else None
        for batch in batches:
            predicted, scores = _judge(model, names, batch.column("text"))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(predicted, pa.string()), pa.array(scores, pa.float64())],
                ["doc_id", "lang_pred", "score"])

    return texts(docs, id_col, text_col).mapInArrow(predict, "doc_id bigint, lang_pred string, score double")


def with_known_language(docs: DataFrame, chances: pd.DataFrame, text_col: str = "text", least_score: float = 0.5) -> DataFrame:
    """The documents, all columns kept, that are likelier in one language than in all others together.

    Null texts and texts without letters go.
    """
    shared = docs.sparkSession.sparkContext.broadcast(chances)
    key, names = uuid.uuid4().hex, list(chances.columns)

    def select(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = _model(key, shared) if names else None
        for batch in batches:
            scores = _judge(model, names, batch.column(text_col))[1]
            yield batch.filter(pa.array([score >= least_score for score in scores], pa.bool_()))

    return docs.mapInArrow(select, docs.schema)


_MODELS: dict[str, Unigrams] = {}


def _model(key: str, shared: Broadcast) -> Unigrams:
    """The model of one run, kept with its scored words from task to task of a Python worker."""
    if key not in _MODELS:
        _MODELS.clear()
        _MODELS[key] = Unigrams(list(shared.value.index), shared.value.to_numpy())
    return _MODELS[key]


def held_out(doc_id: str = "doc_id"):
    """Whether a document is kept from training: a quarter of all, by the checksum of the id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, with the quarter on which the accuracy can be measured."""
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text", "lang"])
    chances = learn(docs.where(~held_out()), vocabulary_pieces(default_vocabulary()))
    return identify(docs, chances).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
