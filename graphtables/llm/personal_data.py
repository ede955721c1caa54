"""Finding personal data and credentials in texts.

Fixed patterns give the certain spans (e-mail and IP addresses, card and phone numbers).  Beside
them high-recall generators propose further, overlapping spans: strings that may be keys, tokens or
passwords, and grouped numbers that may be phone or account numbers.  Boosted trees score every
proposal by its format and its surroundings, and a threshold calibrated on held-out proposals
selects the ones to redact.  The trees learn from proposals whose surroundings settle the matter
(a credential's name right before it, a known key prefix, a check digit).
"""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .storage import keep, texts

Span = tuple[int, int]

LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# The lookbehinds change no match: a match ends before a non-digit, so the next starts a new run.
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]+\.[0-9]+\.[0-9]+")
CARD = re.compile(r"(?<![0-9])[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

WORD_WITH_DIGIT = re.compile(r"(?<!\S)[^\s0-9]*+[0-9]\S*+")
CAPITALS = re.compile(r"(?<![A-Z0-9])[A-Z][A-Z0-9]{15,}+")
KEY_RUNS = (re.compile(r"[A-Za-z0-9]{10,}"), re.compile(r"[A-Za-z0-9_/+.-]{10,}"))
NUMBER = re.compile(r"(?<![0-9+])\(?[0-9](?:[ ().-]{0,2}[0-9]){7,18}(?![0-9])")

# Names that announce a credential or a number, and prefixes that key issuers give their keys.
CREDENTIAL_NAME = re.compile(r"(?:key|token|secret|passw(?:or)?d|pwd|credential|auth)\W{0,2}\s?[=:]\s?[\"']?$", re.I)
NUMBER_NAME = re.compile(r"(?:phone|tel|mobile|fax|call|ssn|iban|account|card)\W{0,3}$", re.I)
KEY_PREFIX = re.compile(r"AKIA[A-Z0-9]{16}$|ASIA[A-Z0-9]{16}$|gh[pousr]_|xox[abp]-|AIza")

KINDS = ("email", "ip", "card", "phone", "number", "secret")
CONTEXT = 24  # characters before a proposal that the features look at


def emails(text: str) -> Iterator[Span]:
    """Addresses from left to right, found from their ``@`` so that long runs cost linear time."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in LOCAL_PART:
            start -= 1
        found = DOMAIN.match(text, at) if start < at else None
        if found:
            done = found.end()
            yield start, done
        at = text.find("@", max(at + 1, done))


def _luhn(digits: str) -> bool:
    doubled = (int(d) * 2 for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def _digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def certain_spans(text: str) -> dict[str, list[Span]]:
    """The spans of the fixed patterns by kind; a match that fails its check is dropped."""
    return {
        "email": list(emails(text)),
        "ip": [m.span() for m in IP.finditer(text)
               if all(len(p := part.lstrip("0")) < 4 and int(p or 0) <= 255 for part in m[0].split("."))],
        "card": [m.span() for m in CARD.finditer(text)
                 if m.end() - m.start() >= 16 and 16 <= len(d := _digits(m[0])) <= 19 and _luhn(d)],
        "phone": [m.span() for m in PHONE.finditer(text) if 8 <= len(_digits(m[0])) <= 15] if "+" in text else [],
    }


def proposals(text: str) -> set[tuple[str, int, int]]:
    """Possible credentials and grouped numbers, overlapping where their borders are uncertain."""
    found = {("secret", *m.span()) for m in CAPITALS.finditer(text)}
    for word in WORD_WITH_DIGIT.finditer(text):
        for run in KEY_RUNS:
            for m in run.finditer(text, *word.span()):
                if re.search("[0-9]", m[0]) and re.search("[A-Za-z]", m[0]):
                    found.add(("secret", m.start(), m.end()))
    found |= {("number", *m.span()) for m in NUMBER.finditer(text)}
    return found


def features(text: str, kind: str, start: int, end: int) -> list[float]:
    """Format and surroundings of one proposal as numbers."""
    value, before = text[start:end], text[max(0, start - CONTEXT):start]
    n, counts = len(value), Counter(value)
    digits = sum(map(str.isdigit, value))
    return [
        float(kind == "secret"), float(n), digits / n, sum(map(str.isupper, value)) / n,
        sum(c in "0123456789abcdef" for c in value) / n,
        -sum(k / n * math.log2(k / n) for k in counts.values()), len(counts) / n,
        float(sum(a.isdigit() != b.isdigit() for a, b in zip(value, value[1:]))) / n,
        float(sum(not c.isalnum() for c in value)), float(digits),
        float(bool(CREDENTIAL_NAME.search(before))), float(bool(NUMBER_NAME.search(before))),
        float(bool(KEY_PREFIX.match(value))), float(before[-1:] in "\"'=:"), float(text[end:end + 1] in "\"'"),
    ]


def _settled(row: list[float], value: str) -> float:
    """1 where name, prefix or check digit show personal data, else 0."""
    return float(bool(row[10] or row[12] or (row[0] == 0 and (row[11] or 16 <= row[9] <= 19 and _luhn(_digits(value))))))


SCANNED = ("doc_id bigint, n_email bigint, n_ip bigint, n_card bigint, n_phone bigint, base_sha256 string, "
           "base string, proposed array<struct<kind:string,start:int,end:int,features:array<double>,label:double>>")


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    proposed_type = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()),
                                        ("features", pa.list_(pa.float64())), ("label", pa.float64())]))
    for batch in batches:
        rows = []
        for value in batch.column("text"):
            text = value.as_py()
            certain = certain_spans(text)
            base = ",".join(f"{kind}:{a}:{b}" for kind, spans in certain.items() for a, b in spans)
            taken = [span for spans in certain.values() for span in spans]
            proposed = []
            for kind, a, b in sorted(proposals(text)):
                if not any(a < d and c < b for c, d in taken):
                    row = features(text, kind, a, b)
                    proposed.append({"kind": kind, "start": a, "end": b, "features": row,
                                     "label": _settled(row, text[a:b])})
            rows.append((*map(len, certain.values()), hashlib.sha256(base.encode()).hexdigest(), base, proposed))
        columns = list(zip(*rows)) or [[]] * 7
        types = [pa.int64()] * 4 + [pa.string()] * 2 + [proposed_type]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), *(pa.array(c, t) for c, t in zip(columns, types))],
            ["doc_id", "n_email", "n_ip", "n_card", "n_phone", "base_sha256", "base", "proposed"])


def _scored(proposed: DataFrame, precision: float) -> DataFrame:
    """Proposals with their ``score`` and whether it reaches the calibrated threshold.

    The trees are fitted on four fifths of all proposals, chosen by hash; the others are held out to
    find the lowest threshold with the wanted precision.  With only one class to learn from, nothing
    is selected.
    """
    examples = proposed.select(array_to_vector("features").alias("features"), "label",
                               (F.pmod(F.xxhash64("row_id", "start", "end"), F.lit(5)) == 0).alias("held_out"))
    classes = {r["label"] for r in examples.where("not held_out").select("label").distinct().collect()}
    if len(classes) < 2:
        return proposed.select("*", F.lit(0.0).alias("score")).where(F.lit(False))
    model = GBTClassifier(maxIter=10, maxDepth=4, stepSize=0.3, seed=7).fit(examples.where("not held_out"))

    def score(df: DataFrame) -> DataFrame:
        return model.transform(df).withColumn("score", vector_to_array("probability")[1])

    bins = (score(examples.where("held_out")).groupBy(F.floor(F.col("score") * 50).alias("bin"))
            .agg(F.sum("label").alias("right"), F.count("*").alias("all")).orderBy(F.desc("bin")).collect())
    threshold, right, total = 1.0, 0.0, 0
    for row in bins:
        right, total = right + row["right"], total + row["all"]
        if right >= precision * total:
            threshold = row["bin"] / 50
    return score(proposed.withColumn("features", array_to_vector("features"))).where(F.col("score") >= max(threshold, 0.5))


def personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", precision: float = 0.99) -> DataFrame:
    """Per document the number of certain spans of each kind and all spans to redact.

    ``n_email, n_ip, n_card, n_phone`` count the certain spans, ``base_sha256`` digests them and
    ``spans`` lists all spans as ``kind:start:end`` in code points, end exclusive, by kind and start.
    Of overlapping proposals the best scored one counts, and none may overlap a certain span.
    Null and empty texts have no spans; repeated rows are judged one by one.
    """
    scanned = keep(texts(docs, id_col, text_col).mapInArrow(_scan, SCANNED)
                   .withColumn("row_id", F.monotonically_increasing_id()), "personal-data")
    proposed = scanned.select("row_id", F.inline("proposed"))
    chosen = _scored(proposed, precision)
    # Spans of one document by falling score; each is taken unless it overlaps one taken before.
    best_first = F.sort_array(F.collect_list(F.struct(
        F.col("score"), (F.col("end") - F.col("start")).alias("size"), "kind", "start", "end")), asc=False)
    none_taken = F.expr("cast(array() as array<struct<score:double,size:int,kind:string,start:int,end:int>>)")
    added = chosen.groupBy("row_id").agg(F.aggregate(best_first, none_taken, lambda taken, x: F.when(
        F.exists(taken, lambda t: (t["start"] < x["end"]) & (x["start"] < t["end"])), taken,
    ).otherwise(F.concat(taken, F.array(x)))).alias("added")).select(
        "row_id", F.array_join(F.transform(
            F.array_sort(F.transform("added", lambda x: F.struct(x["kind"], x["start"], x["end"]))),
            lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",").alias("more"))
    return scanned.join(added, "row_id", "left").select(
        "doc_id", "n_email", "n_ip", "n_card", "n_phone", "base_sha256",
        F.concat_ws(",", F.when(F.col("base") != "", F.col("base")), "more").alias("spans"))


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where personal data and credentials stand in every document, for redaction before training."""
    return personal_data(read_table(spark, data_dir, "documents"))
