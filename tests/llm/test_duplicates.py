"""Duplicate finders against brute force.  All texts are made up for the tests."""

import hashlib
import random

import numpy as np
import pytest

from graphtables.llm import decontamination, exact_dedup, near_dedup, substring_dedup
from graphtables.llm.classes import linked_classes

SCHEMA = "doc_id bigint, text string, kept int, digest string, key string, part string, line string"


def table(spark, texts):
    """Documents with further columns whose names operators use themselves."""
    return spark.createDataFrame([(i, t, 1, "d", "k", "p", "l") for i, t in texts], SCHEMA)


def words(seed, n, vocabulary=400):
    draw = random.Random(seed)
    return [f"w{draw.randrange(vocabulary)}" for _ in range(n)]


@pytest.fixture(scope="module")
def corpus():
    base = words(1, 300)
    edited = base[:100] + ["new"] + base[101:]
    rows = [" ".join(base), " ".join(edited), " ".join(base), None, "", " \t", "Über", " ".join(words(2, 4000)),
            "\n".join([" ".join(words(3, 12)), "short line", " ".join(words(4, 9)), " ".join(words(3, 12)), "short line"]),
            "\n".join([" ".join(words(4, 9) + ["extra"]), " ".join(words(5, 30))])]
    return list(enumerate(rows, start=10))


def test_exact_duplicates(spark, corpus):
    rows = [*corpus, (3, "a  b"), (2, "ab"), (1, "a b"), (1, "a b"), (None, "a b")]
    got = exact_dedup.exact_duplicates(table(spark, rows), filter_blocks=2).collect()
    assert len(got) == len(rows)
    same = [r for r in got if r.text_sha256 == hashlib.sha256(b"ab").hexdigest()]
    assert [(r.keep_id, r.group_size) for r in same] == [(3, 5)] * 5 and [r.doc_id for r in same if r.kept] == [3]
    empty = [r for r in got if r.text_sha256 == hashlib.sha256(b"").hexdigest()]
    assert {r.doc_id: r.kept for r in empty} == {13: False, 14: False, 15: True}


def test_near_duplicates(spark, corpus):
    got = {r.doc_id: r for r in near_dedup.near_duplicates(table(spark, corpus)).collect()}
    assert {i: r.class_id for i, r in got.items() if r.class_id != i} == {11: 10, 12: 10}
    assert {i for i, r in got.items() if not r.kept} == {11, 12}
    left = near_dedup.without_near_duplicates(table(spark, corpus))
    assert left.columns == ["doc_id", "text", "kept", "digest", "key", "part", "line"]
    assert {r.doc_id for r in left.collect()} == {i for i, _ in corpus} - {11, 12}


def test_an_original_joins_its_edited_copies(spark):
    base, draw = words(21, 300, 10**6), random.Random(22)

    def edited(text, changes):
        places = draw.sample(range(len(text)), changes)
        return [f"new{draw.randrange(10**9)}" if k in places else word for k, word in enumerate(text)]

    copies = [" ".join(edited(base, 5)) for _ in range(120)]
    rows = list(enumerate([*copies[:70], " ".join(base), *copies[70:]]))
    assert {r.class_id for r in near_dedup.near_duplicates(table(spark, rows)).collect()} == {0}


def test_near_duplicate_classes_match_all_pairs(spark):
    draw, texts = random.Random(23), []
    for group in range(4):  # every text is an edited copy of any earlier one of its group
        grown = [words(30 + group, 150, 10**6)]
        for _ in range(40):
            text = list(draw.choice(grown))
            for k in draw.sample(range(150), draw.choice([2, 4, 9])):
                text[k] = f"new{draw.randrange(10**9)}"
            grown.append(text)
        texts += grown
    draw.shuffle(texts)
    runs = [{tuple(t[k:k + 5]) for k in range(len(t) - 4)} for t in texts]
    want = list(range(len(texts)))
    for b in range(len(texts)):
        for a in range(b):
            if len(runs[a] & runs[b]) >= 0.8 * len(runs[a] | runs[b]):
                low, high = sorted((want[a], want[b]))
                want = [low if c == high else c for c in want]
    got = near_dedup.near_duplicates(table(spark, enumerate(map(" ".join, texts)))).collect()
    assert {r.doc_id: r.class_id for r in got} == dict(enumerate(want)) and len(set(want)) > 8


def test_signatures_estimate_similarity():
    draw = np.random.default_rng(5)
    agree = []
    for _ in range(60):
        a = draw.integers(1, 2**63, 200).astype(np.uint64)
        b = np.concatenate([a[:160], draw.integers(1, 2**63, 40).astype(np.uint64)])
        agree.append(np.mean(near_dedup.signature(a, np.ones(200)) == near_dedup.signature(b, np.ones(200))))
    assert abs(np.mean(agree) - 160 / 240) < 0.03


def test_repeated_strings(spark, corpus):
    got = {r.doc_id: r for r in substring_dedup.without_repeated_strings(table(spark, corpus)).collect()}
    seen = set()
    for doc_id, text in corpus:
        data = (text or "").encode()
        strings = [data[p:p + 50] for p in range(len(data) - 49)]
        gone = {q for p, s in enumerate(strings) if s in seen for q in range(p, p + 50)}
        assert got[doc_id].kept_bytes == bytes(b for q, b in enumerate(data) if q not in gone)
        assert (got[doc_id].n_bytes, got[doc_id].n_removed) == (len(data), len(gone))
        seen.update(strings)


def test_rows_with_one_id_repeat_only_smaller_ids(spark):
    text = " ".join(words(5, 40))
    docs = table(spark, [(2, "ü" + text), (1, text), (1, "again " + text), (None, text)]).repartition(3)
    got = sorted((r.doc_id, r.kept_bytes.decode()) for r in substring_dedup.without_repeated_strings(docs).collect())
    assert got == [(1, "again " + text), (1, text), (2, "ü"), (2**63 - 1, "")]


def test_leaks_in_any_order(spark, corpus):
    item = words(8, 40)
    docs = [*corpus, (1, " ".join(["x", *item[20:], "y", "z", *item[:20]])), (2, " ".join(item[:12])), (3, " ".join(item).upper())]
    benchmark = spark.createDataFrame([(7, " ".join(item)), (8, None), (9, "a b")], "item_id bigint, text string")
    got = decontamination.leaked_items(table(spark, docs), benchmark).collect()
    assert sorted((r.doc_id, r.item_id, r.coverage) for r in got) == [(1, 7, 1.0), (3, 7, 1.0)]
    left = decontamination.without_leaks(table(spark, docs), benchmark)
    assert {r.doc_id for r in left.collect()} == {i for i, _ in docs} - {1, 3}


def test_a_common_phrase_is_no_leak_of_a_short_item(spark):
    benchmark = spark.createDataFrame([(1, "What is the capital of France?"), (2, "Who?"), (3, None)], "item_id bigint, text string")
    docs = table(spark, [(1, "So what is the capital of Peru, they asked."), (2, "Q: what is the capital of France")])
    assert [(r.doc_id, r.item_id) for r in decontamination.leaked_items(docs, benchmark).collect()] == [(2, 1)]
    assert {r.item_id for r in decontamination.unchecked_items(benchmark).collect()} == {2, 3}


def test_linked_classes(spark):
    links = [(k, k + 1) for k in range(1, 40)] + [(60, 50), (70, 60), (50, 70), (80, 80)]
    got = dict(linked_classes(spark.createDataFrame(links, "a bigint, b bigint")).collect())
    assert got == {k: 1 for k in range(1, 41)} | {50: 50, 60: 50, 70: 50}


@pytest.mark.parametrize("run", [
    exact_dedup.exact_duplicates, near_dedup.near_duplicates, near_dedup.without_near_duplicates,
    substring_dedup.without_repeated_strings,
    lambda docs: decontamination.leaked_items(docs, docs.selectExpr("doc_id as item_id", "text"))])
def test_empty_table(spark, run):
    assert run(table(spark, [])).collect() == []
