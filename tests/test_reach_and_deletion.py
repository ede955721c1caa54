"""Campaign seeds, degrees of separation, surges, attribution and deletion.  Small graphs and feeds are made up for the tests."""

import datetime as dt
import os
import random
import uuid

import pytest
from graphtables.plans import deletion, invites
from graphtables.sources.committed import CommittedTables
from graphtables.sources.tables import read_table

from .compare import assert_same


def distinct_links(edges):
    return {(a, b) for a, b in edges if a != b}


def pairs_by_hops(edges):
    """Exact pairs within 1, 2, 3, ... steps, by a search from every vertex."""
    after = {}
    for a, b in distinct_links(edges):
        after.setdefault(a, set()).add(b)
    levels = {}
    for start in after:
        seen, front, hops = {start}, {start}, 0
        while front:
            front = {b for a in front for b in after.get(a, ())} - seen
            seen, hops = seen | front, hops + 1
            levels[hops] = levels.get(hops, 0) + len(front)
    totals = [sum(levels[h] for h in range(1, top + 1)) for top in sorted(levels)]
    return [n for i, n in enumerate(totals) if i == 0 or n > totals[i - 1]]


def picked(edges, k):
    audiences, reached, picks = {}, set(), []
    for a, b in distinct_links(edges):
        audiences.setdefault(b, set()).add(a)
    while len(picks) < k:
        new, best = max(((len(users - reached), -b) for b, users in audiences.items()), default=(0, 0))
        if not new:
            break
        reached |= audiences[-best]
        picks.append((len(picks) + 1, -best, new, len(reached)))
    return picks


def follow_rows(spark, data_dir):
    return [tuple(row) for row in read_table(spark, data_dir, "follows", ["src", "dst"]).collect()]


@pytest.mark.parametrize("job, sql", [
    (invites.signup_invite_attribution, invites.SIGNUP_INVITE_ATTRIBUTION_SQL),
    (deletion.purge_deleted_accounts, deletion.PURGE_DELETED_ACCOUNTS_SQL)])
def test_against_sql(spark, odd_dir, small_dir, job, sql):
    for data_dir in (odd_dir, small_dir):
        assert_same(job(spark, data_dir), data_dir, sql)


def test_purging_again_removes_nothing(spark, odd_dir):
    folder = os.path.join(spark.sparkContext.getCheckpointDir(), f"purged-{uuid.uuid4().hex[:12]}")
    report = sorted(deletion.purge_deleted_accounts(spark, odd_dir, folder).collect())
    first = CommittedTables(spark, folder)
    assert sorted(deletion.purge_deleted_accounts(spark, odd_dir, folder).collect()) == report and first.newest()["version"] == 1
    people = read_table(spark, odd_dir, "people", ["user_id"])
    again = deletion.purge(people, {name: first.read(name) for name in deletion.NAMED_IN}, folder + "-again")
    assert again.read("deleted").count() == 0
    for name in deletion.NAMED_IN:
        assert again.read(name).count() == first.read(name).count() > 0
