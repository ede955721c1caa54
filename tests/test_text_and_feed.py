"""Text export parsing and follow-feed cleaning on hand-made lines and on the test tables."""

import pytest
from pyspark.sql import functions as F

from graphtables.plans import text_exports
from graphtables.sources import text_lists as tl

from .compare import assert_same
from .fixtures import lines_frame

def test_edge_line_rules(spark):
    # Made-up export lines covering each rule.
    lines = ["# note", "", "   ", "1\t2", " 1  2 x", "7", "a b", "12a 34", "1,2", "3 4 1",
             "9223372036854775807 1", "9223372036854775808 1"]
    df = lines_frame(spark, lines)
    good = [(r.line_no, r.src, r.dst) for r in tl.parse_edge_list(df, tl.DROP).orderBy("line_no").collect()]
    assert good == [(4, 1, 2), (5, 1, 2), (10, 3, 4), (11, 9223372036854775807, 1)]
    bad = {r.line_no: r.reason for r in tl.edge_list_quarantine(df).collect()}
    assert bad == {6: "fields", 7: "number", 8: "number", 9: "fields", 12: "number"}
    with pytest.raises(tl.MalformedLineError, match="f.txt:6"):
        tl.parse_edge_list(df, tl.FAIL)


def test_name_line_rules(spark):
    # Made-up export lines covering each rule.
    lines = ["1,Mike", " 2 ,Nancy Ann ", "3,a,b", "4,", "x5,Bo", "6", "", "7, Lee"]
    df = lines_frame(spark, lines)
    good = [(r.id, r.name) for r in tl.parse_name_list(df, tl.DROP).orderBy("line_no").collect()]
    assert good == [(1, "Mike"), (2, "Nancy Ann"), (3, "a"), (7, " Lee")]
    bad = {r.line_no: r.reason for r in tl.name_list_quarantine(df).collect()}
    assert bad == {4: "name", 5: "number", 6: "fields"}
    with pytest.raises(tl.MalformedLineError):
        tl.parse_name_list(df, tl.FAIL)


def test_read_text_lines_numbers_lines(spark, tmp_path):
    path = tmp_path / "edges.txt"
    path.write_text("1 2\n# c\n\n3 4\n")
    lines = tl.read_text_lines(spark, str(path)).orderBy("line_no").collect()
    assert [(r.line_no, r.line) for r in lines] == [(1, "1 2"), (2, "# c"), (3, ""), (4, "3 4")]


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_parsers_match_sql(spark, request, which):
    d = request.getfixturevalue(which)
    assert_same(text_exports.edge_list_quarantine(spark, d), d, text_exports.EDGE_LIST_QUARANTINE_SQL)
    assert_same(text_exports.parse_edge_list(spark, d), d, text_exports.PARSE_EDGE_LIST_SQL)
    assert_same(text_exports.parse_name_list(spark, d), d, text_exports.PARSE_NAME_LIST_SQL)
    assert_same(text_exports.name_list_quarantine(spark, d), d, text_exports.NAME_LIST_QUARANTINE_SQL)
    assert_same(text_exports.rename_users_from_name_list(spark, d), d, text_exports.RENAME_USERS_FROM_NAME_LIST_SQL)
    assert_same(text_exports.name_list_conflicts(spark, d), d, text_exports.NAME_LIST_CONFLICTS_SQL)


def test_integer_text_allows_no_line_end(spark):
    from graphtables.functions.columns import is_bigint_text

    df = spark.createDataFrame([("12",), ("12\r",), ("12\n",)], "t string")
    assert [r[0] for r in df.select(is_bigint_text(F.col("t"))).collect()] == [True, False, False]


def test_hours_are_cut_in_utc(spark):
    from graphtables.functions.columns import utc_hour

    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        micros = spark.range(1).select(F.unix_micros(utc_hour(F.timestamp_micros(F.lit(7_300_000_000))))).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert micros == 7_200_000_000
