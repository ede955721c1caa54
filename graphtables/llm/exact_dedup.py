"""Exact duplicate documents by two-pass Bloom filtering.

The first pass over the hashes marks, in a blocked Bloom filter of fixed size, every bit that two
or more documents set.  In the second pass a document all of whose bits are marked is possibly
repeated; only such rows are shuffled and grouped by their full digest.  All others are certain
to be unique and pass straight through.  Texts are read once: everything after the first scan
works on digests of a few dozen bytes per document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .storage import keep, texts

# ASCII white space, removed before texts are compared.
WHITE_SPACE = " \t\n\x0b\x0c\r"

BLOCK_BITS = 32768  # one bitmap of Spark's bitmap functions
PROBES = (8, 24)  # digits of the digest from which the bit numbers within a block are taken


def _digits(start: int, length: int) -> Column:
    return F.conv(F.substring("text_sha256", start, length), 16, 10).cast("bigint")


def _bit(offset: str) -> Column:
    byte = F.conv(F.hex(F.substring(F.col("repeated"), (F.col(offset) / 8).cast("int") + 1, F.lit(1))), 16, 10)
    return F.call_function("getbit", byte.cast("int"), (F.col(offset) % 8).cast("int")) == 1


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     filter_blocks: int = 2048) -> DataFrame:
    """One row per document: ``doc_id, keep_id, group_size, kept, text_sha256``.

    Texts are equal when they agree after removing ASCII white space.  Of equal texts the longest
    original (in code points) stays, then the smallest id, then one arbitrary row of a repeated id.
    Null texts count as empty and equal each other; a null id loses every tie.  An empty table
    gives an empty result.

    ``filter_blocks`` bounds the broadcast filter (4 KB per block).  A corpus too large for it only
    sends more rows through the shuffle; the result stays the same.
    """
    digests = keep(
        texts(docs, id_col, text_col).select(
            "doc_id",
            F.monotonically_increasing_id().alias("row_id"),
            F.length("text").cast("bigint").alias("n_chars"),
            F.sha2(F.translate("text", WHITE_SPACE, ""), 256).alias("text_sha256"),
        ),
        "exact-dedup",
    ).withColumns({
        "block": _digits(1, 7) % filter_blocks,
        "bit_a": _digits(PROBES[0], 4) % BLOCK_BITS,
        "bit_b": _digits(PROBES[1], 4) % BLOCK_BITS,
    })

    marked = (
        digests.select("block", F.explode(F.array_distinct(F.array("bit_a", "bit_b"))).alias("bit"))
        .groupBy("block", "bit").agg(F.count("*").alias("n")).where("n > 1")
        .groupBy("block").agg(F.bitmap_construct_agg("bit").alias("repeated"))
    )
    checked = digests.join(F.broadcast(marked), "block", "left").withColumn(
        "suspect", F.coalesce(_bit("bit_a") & _bit("bit_b"), F.lit(False)))

    unique = checked.where(~F.col("suspect")).select(
        "doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("bigint").alias("group_size"),
        F.lit(True).alias("kept"), "text_sha256")

    suspects = checked.where("suspect").select("doc_id", "row_id", "n_chars", "text_sha256")
    order = F.struct(-F.col("n_chars"), F.col("doc_id").isNull(), "doc_id", "row_id")
    groups = suspects.groupBy("text_sha256").agg(F.min(order).alias("best"), F.count("*").alias("group_size"))
    grouped = suspects.join(groups, "text_sha256").select(
        "doc_id", F.col("best.doc_id").alias("keep_id"), "group_size",
        (F.col("row_id") == F.col("best.row_id")).alias("kept"), "text_sha256")
    return unique.unionByName(grouped)


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents repeat another document's text, and which copy of each text stays."""
    return exact_duplicates(read_table(spark, data_dir, "documents"))


DOCUMENT_COPIES_SQL = r"""
with d as (
    select doc_id, length(coalesce(text, '')) as n,
           sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g')) as h
    from documents)
select doc_id, first_value(doc_id) over w as keep_id, count(*) over (partition by h) as group_size,
       doc_id = first_value(doc_id) over w as kept, h as text_sha256
from d window w as (partition by h order by n desc, doc_id)
"""
