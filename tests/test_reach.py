"""Greedy site order against a plain loop over user sets, in one task and in rounds."""

import random

import pytest

from feedyard.operators.reach import incremental_reach
from feedyard.plans import media
from feedyard.sources.tables import FeedTables
from tests.conftest import data_dir

SCHEMA = "grp int, site int, user string"


def plain_order(rows):
    """(group, site, position, site users, new users, reached users) picked one after another."""
    out = []
    for grp in {g for g, _, _ in rows}:
        users = {}
        for g, site, user in rows:
            if g == grp:
                users.setdefault(site, set()).add(user)
        reached, left = set(), dict(users)
        while left:
            site = min(left, key=lambda s: (-len(left[s] - reached), s))
            new = left.pop(site) - reached
            reached |= new
            out.append((grp, site, len(users) - len(left), len(users[site]), len(new), len(reached)))
    return sorted(out)


@pytest.mark.parametrize("limits", [{}, {"task_entries": 60, "leading": 3}, {"task_entries": 0, "leading": 1}])
def test_order_equals_plain_picks(spark, limits):
    rng = random.Random(11)
    # group 1 is the largest; sites of group 2 tie; site 0 and group 0 count like any other
    rows = [(1, int(rng.paretovariate(0.6)) % 15, f"u{rng.randrange(300)}") for _ in range(900)]
    rows += [(2, site, f"u{site // 2}") for site in range(8)] + [(0, 0, "u1"), (0, 0, "u1"), (0, 5, "u1")]
    odd = [(None, 1, "u1"), (1, None, "u2"), (1, 77, None)]
    got = incremental_reach(spark.createDataFrame(rows + odd, SCHEMA), **limits)
    assert sorted(map(tuple, got.collect())) == plain_order(rows)


def test_nothing_seen(spark):
    assert incremental_reach(spark.createDataFrame([], SCHEMA)).collect() == []


def test_stored_impressions(spark):
    folder = f"{data_dir()}/sf0.01"
    events = FeedTables(spark, folder).std_events.filter("EventTypeID = 1").select("AdvertiserID", "SiteID", "UserID").collect()
    expect = plain_order([tuple(r) for r in events if r["UserID"] != media.OPTED_OUT_USER])
    assert sorted(map(tuple, media.site_incremental_reach(spark, folder).collect())) == expect
