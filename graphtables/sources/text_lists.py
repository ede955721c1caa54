"""Edge-list and ``id,name`` text exports.

The exports arrive as lines ``(file_name, line_no, line)``, either from a table of raw lines
or from text files read with :func:`read_text_lines`.  Parsing is a projection plus a
filter: no shuffle, and every line is checked whole.

Edge lists: each line is trimmed of blanks and tabs; empty lines and ``#`` comments are
skipped; the rest split on runs of blanks and tabs, and the first two fields must be base-10
integers that fit in BIGINT.  Extra fields are ignored.  Every good line is one edge with
attribute 1, so repeated lines and self-loops stay.

Name lists: each line is trimmed; empty lines are skipped; the rest split on ``,``.  Field 1,
trimmed, must be a BIGINT integer and field 2 must be non-empty; extra fields are ignored.
The name is field 2 as it stands after the line trim.

Malformed lines go to a quarantine table with their location, text and reason.  By default a
parse fails on malformed lines; ``mode="drop"`` leaves them out instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import is_bigint_text, trim_blanks
from .committed import CommittedTables
from .tables import fingerprint

FAIL = "fail"
DROP = "drop"


class MalformedLineError(ValueError):
    """Raised in fail mode; names the first malformed line."""


def read_text_lines(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Lines of text files as ``(file_name, line_no, line)``.

    Each file is read whole by one task (``wholetext``) so that line numbers are exact; the
    split into lines is a Spark expression.  Files therefore must fit one task's memory, which
    holds for exported edge-list parts.
    """
    files = spark.read.text(paths, wholetext=True).select(F.col("_metadata.file_path").alias("file_name"), F.col("value"))
    # A final newline does not start another line; a carriage return before it is dropped.
    body = F.regexp_replace(F.col("value"), r"\r?\n$", "")
    lines = files.select("file_name", F.posexplode(F.split(body, r"\r?\n")).alias("pos", "line"))
    return lines.select("file_name", (F.col("pos") + 1).cast("bigint").alias("line_no"), "line")


def _edge_fields(lines: DataFrame) -> DataFrame:
    trimmed = trim_blanks(F.col("line"))
    fields = F.split(trimmed, r"[ \t]+")
    return lines.select("file_name", "line_no", "line", trimmed.alias("_t"), fields.alias("_f"))


def _classify_edges(lines: DataFrame) -> DataFrame:
    f = _edge_fields(lines)
    skip = (F.col("_t") == "") | F.col("_t").startswith("#")
    first, second = F.get(F.col("_f"), 0), F.get(F.col("_f"), 1)
    reason = (F.when(skip, F.lit(None))
              .when(F.size("_f") < 2, F.lit("fields"))
              .when(~(is_bigint_text(first) & is_bigint_text(second)), F.lit("number")))
    return f.select("file_name", "line_no", "line", skip.alias("_skip"), reason.alias("reason"),
                    first.alias("_a"), second.alias("_b"))


def edge_list_quarantine(lines: DataFrame) -> DataFrame:
    """Malformed edge-list lines: ``(file_name, line_no, line, reason)``, reason 'fields' or 'number'."""
    c = _classify_edges(lines)
    return c.where(F.col("reason").isNotNull()).select("file_name", "line_no", "line", "reason")


def parse_edge_list(lines: DataFrame, mode: str = FAIL) -> DataFrame:
    """Edges ``(file_name, line_no, src, dst, attr)`` from edge-list lines; ``attr`` is 1."""
    c = _classify_edges(lines)
    if mode == FAIL:
        _fail_on_first(c)
    good = c.where(~F.col("_skip") & F.col("reason").isNull())
    return good.select("file_name", "line_no", F.col("_a").cast("bigint").alias("src"),
                       F.col("_b").cast("bigint").alias("dst"), F.lit(1).alias("attr"))


def _name_fields(lines: DataFrame) -> DataFrame:
    trimmed = trim_blanks(F.col("line"))
    parts = F.split(trimmed, ",", -1)
    id_text = trim_blanks(F.get(parts, 0))
    name = F.get(parts, 1)
    skip = trimmed == ""
    reason = (F.when(skip, F.lit(None))
              .when(F.size(parts) < 2, F.lit("fields"))
              .when(~is_bigint_text(id_text), F.lit("number"))
              .when(F.coalesce(name, F.lit("")) == "", F.lit("name")))
    return lines.select("file_name", "line_no", "line", skip.alias("_skip"), reason.alias("reason"),
                        id_text.alias("_id"), name.alias("_name"))


def name_list_quarantine(lines: DataFrame) -> DataFrame:
    """Malformed name-list lines: ``(file_name, line_no, line, reason)``."""
    c = _name_fields(lines)
    return c.where(F.col("reason").isNotNull()).select("file_name", "line_no", "line", "reason")


def parse_name_list(lines: DataFrame, mode: str = FAIL) -> DataFrame:
    """Names ``(file_name, line_no, id, name)`` from ``id,name`` lines; an id may repeat."""
    c = _name_fields(lines)
    if mode == FAIL:
        _fail_on_first(c)
    good = c.where(~F.col("_skip") & F.col("reason").isNull())
    return good.select("file_name", "line_no", F.col("_id").cast("bigint").alias("id"), F.col("_name").alias("name"))


def _fail_on_first(classified: DataFrame) -> None:
    """Raise naming the first malformed line (by file and line number), if there is one.

    One aggregate row reaches the driver, however many lines there are.
    """
    bad = classified.where(F.col("reason").isNotNull()).agg(
        F.min(F.struct("file_name", "line_no", "line", "reason")).alias("first")).collect()[0]["first"]
    if bad is not None:
        raise MalformedLineError(
            f"malformed line {bad['file_name']}:{bad['line_no']} ({bad['reason']}): {bad['line']!r}")


def load_text_exports(edge_lines: DataFrame, name_lines: DataFrame, table_dir: str, mode: str = FAIL) -> CommittedTables:
    """Load both kinds of exports into the tables ``edges``, ``names``, ``malformed`` and ``report``.

    All four change together, and loading the same lines again leaves them as they are.  In fail mode a
    malformed line raises before anything is written; in drop mode it goes to ``malformed``
    with its file, line number, text and reason.  ``report`` says for each file how many lines were loaded,
    skipped and malformed.
    """
    classified = {"edges": _classify_edges(edge_lines), "names": _name_fields(name_lines)}
    if mode == FAIL:
        for lines in classified.values():
            _fail_on_first(lines)

    def tables() -> dict[str, DataFrame]:
        lines = [c.select(F.lit(source).alias("source"), "file_name", "line_no", "line", "_skip", "reason")
                 for source, c in classified.items()]
        both = lines[0].unionByName(lines[1])
        malformed = F.col("reason").isNotNull()
        return {
            "edges": parse_edge_list(edge_lines, DROP),
            "names": parse_name_list(name_lines, DROP),
            "malformed": both.where(malformed).drop("_skip"),
            "report": both.groupBy("source", "file_name").agg(
                F.count("*").alias("lines"), F.count_if(~malformed & ~F.col("_skip")).alias("loaded"),
                F.count_if("_skip").alias("skipped"), F.count_if(malformed).alias("malformed")),
        }

    loaded = CommittedTables(edge_lines.sparkSession, table_dir)
    loaded.write([fingerprint(edge_lines), fingerprint(name_lines)], tables)
    return loaded


def vertices_of_edge_list(edges: DataFrame) -> DataFrame:
    """The vertex set of a parsed edge list, each with attribute 1."""
    ids = edges.select(F.explode(F.array("src", "dst")).alias("id")).distinct()
    return ids.withColumn("attr", F.lit(1))
