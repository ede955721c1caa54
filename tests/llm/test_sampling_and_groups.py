"""Importance sampling, licence scans and centroid clusters against plain Python.  All rows are made up for the tests."""

import hashlib
import math
import random
import re
from collections import Counter
from zlib import crc32

import numpy as np
import pytest

from graphtables.llm import centroids, importance_sampling, license_scan

WORDS = re.compile("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
SCHEMA = "doc_id bigint, text string, score int, row int, id string, label string"


def table(spark, rows):
    """Documents with further columns whose names operators use themselves."""
    return spark.createDataFrame([(i, t, 1, 2, "i", "l") for i, t in rows], SCHEMA)


def words_of(text):
    return WORDS.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(5)
    rows = [(i, " ".join(f"w{draw.randrange(60)}" for _ in range(draw.randrange(10, 60)))) for i in range(80)]
    copies = [(i + 200, rows[0][1]) for i in range(20)]
    return [*rows, *copies, (7, rows[7][1]), (7, rows[7][1]), (None, rows[3][1]), (300, None), (301, ""), (302, "Ünï-CODE, 1a?"),
            (303, "w1 W2 " * 5000)]


def scores_by_hand(texts, target):
    def features(text):
        words = words_of(text)
        return words + [f"{a} {b}" for a, b in zip(words, words[1:])]

    def counts(rows):
        return Counter(crc32(f.encode()) % 10000 for text in rows for f in features(text))

    corpus, wanted = counts(t for _, t in texts), counts(target)
    size, wanted_size = sum(corpus.values()), sum(wanted.values())
    result = []
    for doc_id, text in texts:
        gains = [math.floor(1000 * math.log((wanted[b] + 1) * (size + 10000) / ((corpus[b] + 1) * (wanted_size + 10000))))
                 for b in (crc32(f.encode()) % 10000 for f in features(text))]
        weight = sum(gains) // len(gains) if gains else 0
        h = int(hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        noise = math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))
        result.append((doc_id, len(words_of(text)), len(gains), weight, weight + noise))
    return result


def order(row):
    return tuple((x is None, x or 0) for x in row)


def test_importance_scores_and_draw(spark, texts):
    target = ["w1 w2 w3 w4", None, "", "w1 w2 w1 w2"]
    scored = importance_sampling.importance_scores(
        table(spark, texts), spark.createDataFrame([(t,) for t in target], "text string"))
    want = scores_by_hand(texts, target)
    assert sorted(map(tuple, scored.collect()), key=order) == sorted(want, key=order)

    ranked = importance_sampling.draw_highest(scored, 25, 20).collect()
    drawn = sorted((r for r in ranked if r["rank"]), key=lambda r: r["rank"])
    candidates = sorted((r for r in want if r[1] >= 20), key=lambda r: (-r[4], r[0] is None, r[0] or 0))
    first = candidates[:len(candidates) * 25 // 100]
    assert len(ranked) == len(texts)
    assert [(r["rank"], r.doc_id) for r in drawn] == [(n, r[0]) for n, r in enumerate(first, 1)]


def test_every_cutoff_is_exact(spark):
    draw = random.Random(8)
    keys = [(draw.randrange(5), draw.randrange(9), row) for row in range(300)]
    stored = spark.createDataFrame(keys, "loss bigint, id bigint, row bigint").repartition(7)
    for place in (1, 2, 149, 299, 300):
        assert importance_sampling.cutoff_key(stored, place) == sorted(keys)[place - 1]


def test_resample_keeps_columns_and_takes_empty_tables(spark, texts):
    docs, target = table(spark, texts), spark.createDataFrame([("w1 w2",)], "text string")
    left = importance_sampling.resample(docs, target)
    assert left.columns == docs.columns and 0 < left.count() < len(texts)
    assert importance_sampling.resample(docs.limit(0), target.limit(0)).count() == 0


def test_license_templates():
    template = license_scan.Template.compile("x", "A [[b [[c]]]] d e {{2}} f")

    def places(text):
        words = text.encode().split()
        return list(template.places(b" " + b" ".join(words) + b" ", words))

    assert places("a d e f") == [(0, 3)] and places("z a b c d e y z f f") == [(1, 8)]
    assert places("a b d e f a d e y f") == [(0, 4), (5, 9)]
    assert places("a c d e f") == places("a d e x y z f") == places("a d e") == places("d e f") == []
    with pytest.raises(ValueError):
        license_scan.Template.compile("x", "[[only optional]] {{3}}")


def test_license_places(spark):
    mit = dict(license_scan.TEMPLATES)["mit"].replace("{{12}}", "the authors or copyright holders")
    full = re.sub(r"\[\[.*?\]\]", "", mit)
    rows = [(1, "It is\nreleased under the MIT-License. " + full), (2, full.replace("free of charge", "for a fee")), (3, None), (4, ""),
            (5, "word " * 20000 + "CC-BY-NC, cc by nc"), (5, "Under the MIT License"), (None, "GNU General Public License, version 3"),
            (6, "The GNU General Public License, as published in version 3")]
    found = license_scan.license_places(table(spark, rows)).collect()
    labels = [(r.doc_id, sorted((p.label, p.first, p["last"]) for p in r.places)) for r in found]
    n = len(words_of(full))
    assert sorted(labels, key=order) == sorted([
        (1, [("mit", 3, 6), ("mit", 7, 6 + n)]), (2, []), (3, []), (4, []), (5, [("cc-by-nc", 20000, 20002), ("cc-by-nc", 20003, 20005)]),
        (5, [("mit", 0, 3)]), (None, [("gpl-3", 0, 5)]), (6, [])], key=order)
    assert license_scan.license_places(table(spark, rows).limit(0)).count() == 0


def clusters_by_hand(vectors, clusters=16, rounds=3):
    ids, whole = [i for i, _ in vectors], np.floor(64 * np.array([v for _, v in vectors], dtype=float)).astype(int)
    first = sorted(range(len(ids)), key=lambda n: (hashlib.sha256(f"1:{ids[n]}".encode()).hexdigest(), whole[n].tolist()))
    centres = whole[first[:clusters]]
    for step in range(rounds + 1):
        distances = ((whole[:, None] - centres[None]) ** 2).sum(axis=2)
        nearest = distances.argmin(axis=1)
        if step < rounds:
            centres = np.array([whole[nearest == k].sum(axis=0) // max((nearest == k).sum(), 1) if (nearest == k).any() else c
                                for k, c in enumerate(centres)])
    return sorted(zip(ids, nearest.tolist(), distances.min(axis=1).tolist())), centres.tolist()


@pytest.mark.parametrize("spread", [0.3, 50.0, 20000.0])
def test_clusters(spark, spread):
    draw = np.random.default_rng(4)
    good = [(i, (draw.normal(0, spread, 64) + (i % 5) * spread).tolist()) for i in range(150)]
    good += [(i + 500, good[3][1]) for i in range(30)] + [good[9], good[9]]
    odd = [(900, None), (901, []), (902, [0.5] * 63), (903, [0.5] * 63 + [None]), (904, [0.5] * 63 + [float("nan")]),
           (905, [0.5] * 63 + [float("-inf")])]
    table_ = spark.createDataFrame(good + odd, "vec_id bigint, embedding array<double>").selectExpr("*", "1 as vector", "2 as cluster")
    found = centroids.cluster_vectors(table_)
    members, centres = clusters_by_hand(good)
    assert found.centroids == centres and sorted(map(tuple, found.members.collect())) == members


def test_clusters_of_few_vectors(spark):
    few = spark.createDataFrame([(None, [1.0, 2.0]), (1, [1e300, 0.0])], "vec_id bigint, embedding array<double>")
    found = centroids.cluster_vectors(few, size=2)
    assert len(found.centroids) == 2 and [r.distance for r in found.members.collect()] == [0, 0]
    assert centroids.cluster_vectors(few.limit(0), size=2).members.count() == 0
