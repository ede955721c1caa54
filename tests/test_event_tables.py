"""Jobs that write tables, and reports on the order of events.  Small feeds are made up for the tests."""

import datetime as dt
import os
import uuid

import pytest

from graphtables.plans import invites, text_exports
from graphtables.sources import text_lists
from graphtables.sources.committed import CommittedTables

from .compare import assert_same


def fresh(spark):
    return os.path.join(spark.sparkContext.getCheckpointDir(), f"tables-{uuid.uuid4().hex[:12]}")


def written(folder):
    return sorted(os.path.join(path, name) for path, _, names in os.walk(folder) for name in names)


@pytest.mark.parametrize("job, sql", [
    
    (invites.invite_rewards_by_month, invites.INVITE_REWARDS_BY_MONTH_SQL),
    (text_exports.load_text_exports, text_exports.LOAD_TEXT_EXPORTS_SQL)])
def test_against_sql(spark, odd_dir, job, sql):
    assert_same(job(spark, odd_dir), odd_dir, sql)


def test_a_stopped_and_repeated_load_leaves_the_same_tables(spark, monkeypatch):
    lines = "file_name string, line_no bigint, line string"
    edges = spark.createDataFrame([("e", 1, "1 2"), ("e", 2, "# note"), ("e", 3, "1"), ("e", 4, "2 3 \r")], lines)
    names = spark.createDataFrame([("n", 1, "1,Ann"), ("n", 2, ""), ("n", 3, "x,Bo")], lines)
    folder = fresh(spark)
    with pytest.raises(text_lists.MalformedLineError):
        text_lists.load_text_exports(edges, names, folder)
    assert not written(folder)

    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        def stop(*_):
            raise InterruptedError
        patched.setattr("graphtables.sources.committed.json.dumps", stop)  # after all tables, before they count
        text_lists.load_text_exports(edges, names, folder, text_lists.DROP)
    assert CommittedTables(spark, folder).read("edges") is None

    loaded = text_lists.load_text_exports(edges, names, folder, text_lists.DROP)
    assert [(r.src, r.dst) for r in loaded.read("edges").orderBy("line_no").collect()] == [(1, 2), (2, 3)]
    assert [r.name for r in loaded.read("names").collect()] == ["Ann"]
    assert sorted((r.file_name, r.line_no, r.reason) for r in loaded.read("malformed").collect()) == [("e", 3, "fields"), ("n", 3, "number")]
    assert sorted(map(tuple, loaded.read("report").collect())) == [("edges", "e", 4, 2, 1, 1), ("names", "n", 3, 1, 1, 1)]
    before = written(folder)
    text_lists.load_text_exports(edges, names, folder, text_lists.DROP)
    assert written(folder) == before
