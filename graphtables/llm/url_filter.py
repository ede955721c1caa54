"""Allowing or blocking web pages by their URL.

A short, hand-kept list of host and path rules decides first.  Every other URL is judged by
gradient-boosted trees on lexical features: lengths, depth, digit ratio, entropy, parameter counts
and how often hosts under the same suffix are unwanted.  The trees learn from labelled URLs.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .storage import keep

# Rules of this crawl: host and path, with the verdict for the host, its subdomains and that path.
CRAWL_RULES = {
    "com/": "allow",
    "example.com/en/": "block",
    "www.example.com/en/": "allow",
    "net/es/": "block",
    "net/fr/": "block",
}

# Words in a host name that mark a site as unwanted; they label the URLs the trees learn from.
UNWANTED_WORDS = ["adult", "ads", "bet", "bets", "casino", "loans", "pills", "porn", "spam", "xxx"]

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)(.*)$"


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the path, A-Z in lower case; else empty."""
    return F.coalesce(F.translate(F.regexp_extract(url, PARTS, 1), UPPER, LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``; else empty."""
    return F.coalesce(F.regexp_extract(url, PARTS, 2), F.lit(""))


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule that fits, or null."""
    fits = []
    for rule in sorted(rules, key=lambda r: (-len(r), r)):
        site, slash, start = rule.partition("/")
        on_site = (host == site) | host.endswith("." + site)
        fits.append(F.when(on_site & path.startswith(slash + start), F.lit(rule)))
    return F.coalesce(*fits) if fits else F.lit(None).cast("string")


def _entropy(text: Column) -> Column:
    """Shannon entropy of the characters, in bits."""
    letters = F.filter(F.split(text, ""), lambda c: c != "")
    size = F.greatest(F.size(letters), F.lit(1)).cast("double")

    def part(letter: Column) -> Column:
        share = F.size(F.filter(letters, lambda c: c == letter)) / size
        return -share * F.log2(share)

    return F.aggregate(F.array_distinct(letters), F.lit(0.0), lambda total, c: total + part(c))


def _count(text: Column, pattern: str) -> Column:
    return F.regexp_count(text, F.lit(pattern)).cast("double")


def _with_features(urls: DataFrame) -> DataFrame:
    host, path, rest = F.col("host"), F.col("path"), F.coalesce(F.regexp_extract("url", PARTS, 3), F.lit(""))
    length = F.coalesce(F.length("url"), F.lit(0)).cast("double")
    return urls.withColumns({
        "suffix": F.substring_index(host, ".", -1),
        "f_length": length,
        "f_host_length": F.length(host).cast("double"),
        "f_host_depth": _count(host, r"\."),
        "f_host_hyphens": _count(host, "-"),
        "f_host_digits": _count(host, "[0-9]"),
        "f_host_entropy": _entropy(F.substring(host, 1, 253)),  # the longest host name that DNS allows
        "f_path_depth": _count(path, "/"),
        "f_digit_ratio": F.coalesce(_count(F.col("url"), "[0-9]"), F.lit(0.0)) / F.greatest(length, F.lit(1.0)),
        "f_parameters": _count(rest, "="),
    })


FEATURES = ["f_length", "f_host_length", "f_host_depth", "f_host_hyphens", "f_host_digits", "f_host_entropy",
            "f_path_depth", "f_digit_ratio", "f_parameters", "f_suffix_unwanted"]


def url_verdicts(pages: DataFrame, labelled: DataFrame, rules: dict[str, str], id_col: str = "page_id",
                 url_col: str = "url", fit_rows: int = 20_000) -> DataFrame:
    """One row per page: its id, ``host, path, rule, verdict`` and the trees' ``unwanted`` score.

    ``labelled`` has ``url`` and ``unwanted`` (0 or 1); at most ``fit_rows`` of its rows, drawn by
    hash, train the trees, so the suffix statistics joined back have at most as many rows.  A URL
    without a host names no source and is blocked.  With only one class to learn from, every URL
    that no rule fits gets that class.
    """
    def parsed(df: DataFrame) -> DataFrame:
        return df.withColumns({"host": host_of(F.col("url")), "path": path_of(F.col("url"))})

    sample = keep(_with_features(parsed(
        labelled.select("url", F.col("unwanted").cast("double").alias("label")).where("url is not null and label is not null")
        .orderBy(F.xxhash64("url"), "url").limit(fit_rows))), "url-sample")
    classes = [r["label"] for r in sample.select("label").distinct().collect()]
    suffixes = sample.groupBy("suffix").agg(((F.sum("label") + 1) / (F.count("*") + 2)).alias("f_suffix_unwanted"))

    def assembled(df: DataFrame) -> DataFrame:
        joined = df.join(F.broadcast(suffixes), "suffix", "left").fillna({"f_suffix_unwanted": 0.5})
        return VectorAssembler(inputCols=FEATURES, outputCol="features").transform(joined)

    judged = assembled(_with_features(parsed(pages.select(F.col(id_col).alias("page_id"), F.col(url_col).alias("url")))))
    if len(classes) == 2:
        model = GBTClassifier(maxIter=10, maxDepth=4, stepSize=0.3, seed=7).fit(assembled(sample))
        judged = model.transform(judged).withColumnRenamed("prediction", "unwanted")
    else:
        judged = judged.withColumn("unwanted", F.lit(classes[0] if classes else 0.0))
    return judged.withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules)).select(
        "page_id", "host", "path", "rule",
        F.coalesce(*[F.when(F.col("rule") == rule, F.lit(verdict)) for rule, verdict in rules.items()],
                   F.when((F.col("host") == "") | (F.col("unwanted") == 1), F.lit("block")), F.lit("allow")).alias("verdict"),
        "unwanted")


def labelled_by_host_words(pages: DataFrame, words: list[str]) -> DataFrame:
    """Distinct URLs labelled ``unwanted`` when a whole word of the host name is listed."""
    named = F.split(host_of(F.col("url")), "[^a-z0-9]+")
    return pages.select("url").where("url is not null").distinct().select(
        "url", F.arrays_overlap(named, F.array(*map(F.lit, words))).cast("int").alias("unwanted"))


def page_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which crawled pages to fetch and keep, judged by URL alone."""
    pages = read_table(spark, data_dir, "pages", ["page_id", "url"])
    return url_verdicts(pages, labelled_by_host_words(pages, UNWANTED_WORDS), CRAWL_RULES)


PAGE_URL_RULES_SQL = r"""
with p as (
    select page_id, translate(coalesce(regexp_extract(url, '(?s)^.*?://([^/?#]*)', 1), ''),
                              'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') as host,
           coalesce(regexp_extract(url, '(?s)^.*?://[^/?#]*([^?#]*)', 1), '') as path
    from pages)
select page_id, host, path, case
    when ('.' || host) like '%.www.example.com' and path like '/en/%' then 'www.example.com/en/'
    when ('.' || host) like '%.example.com' and path like '/en/%' then 'example.com/en/'
    when ('.' || host) like '%.net' and path like '/es/%' then 'net/es/'
    when ('.' || host) like '%.net' and path like '/fr/%' then 'net/fr/'
    when ('.' || host) like '%.com' and path like '/%' then 'com/' end as rule
from p
"""
