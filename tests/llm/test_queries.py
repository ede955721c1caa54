"""Queries over the test tables against the SQL beside them."""

from graphtables.llm import exact_dedup, url_filter

from ..compare import assert_same


def test_document_copies(spark, odd_dir):
    assert_same(exact_dedup.document_copies(spark, odd_dir), odd_dir, exact_dedup.DOCUMENT_COPIES_SQL)


def test_page_url_rules(spark, odd_dir):
    assert_same(url_filter.page_url_verdicts(spark, odd_dir), odd_dir, url_filter.PAGE_URL_RULES_SQL,
                ["page_id", "host", "path", "rule"])
