"""Path attribution against plain solutions of the same chain; rerouting twice; versions with gaps."""

import datetime as dt
import random

import numpy as np

from feedyard.plans import media, rerouting
from feedyard.operators.dimensions import dimension_versions
from feedyard.sources.tables import FeedTables
from feedyard.sources.warehouse import Warehouse
from tests.conftest import data_dir
from tests.feeds import LINES_SCHEMA, file_lines

START = dt.datetime(2026, 1, 1)


def paths_of(events, conversions):
    """(sites, converted) of every path of one advertiser, user by user."""
    out = []
    for user in {e[1] for e in events} | {c[1] for c in conversions}:
        rows = [(t, 0, event, site) for _, u, t, event, site in events if u == user] + [(t, 1, "", None) for _, u, t in conversions if u == user]
        sites = []
        for _, end, _, site in sorted(rows, key=lambda r: r[:3]):
            if end:
                out.append((sites, True))
                sites = []
            else:
                sites = sites + [site]
        out.append((sites, False))
    return [(s, c) for s, c in out if s]


def chance(paths, removed=None):
    """Probability to convert, by solving the chain with every move into `removed` lost."""
    moves = {}
    for sites, converted in paths:
        states = ["start", *sites, "converted" if converted else "lost"]
        for a, b in zip(states, states[1:]):
            moves.setdefault(a, []).append(b)
    names = list(moves)
    a, b = np.eye(len(names)), np.zeros(len(names))
    for i, x in enumerate(names):
        for y in moves[x]:
            if y == "converted":
                b[i] += 1 / len(moves[x])
            elif y != "lost" and y != removed:
                a[i, names.index(y)] -= 1 / len(moves[x])
    return np.linalg.solve(a, b)[names.index("start")]


def test_credits_equal_chains_solved_without_each_site(spark, scratch_dir):
    rng = random.Random(4)
    events, conversions = [], []
    for i in range(400):
        adv, user = rng.choice([1, 2, 3]), f"u{rng.randrange(25)}"
        events.append((adv, user, START + dt.timedelta(hours=rng.randrange(60)), f"e{i}", rng.randrange(6)))
        if i % 4 == 0 and adv != 3:  # advertiser 3 has no conversions
            conversions.append((adv, f"u{rng.randrange(27)}", START + dt.timedelta(hours=rng.randrange(60))))
    conversions.append((None, "u1", START))
    events.append((1, media.OPTED_OUT_USER, START, "e", 99))
    schema = "AdvertiserID int, UserID string, EventDate timestamp_ntz, EventID string, SiteID int"
    spark.createDataFrame(events, schema).selectExpr("*", "'Std_A' AS advertiser_table").write.parquet(f"{scratch_dir}/std_events.parquet")
    spark.createDataFrame(conversions, "AdvertiserID int, UserID string, ConversionDate timestamp_ntz").write.parquet(f"{scratch_dir}/conv_events.parquet")
    got = {(r["AdvertiserID"], r["SiteID"]): (r["removal_effect"], r["credit"]) for r in media.site_path_attribution(spark, scratch_dir).collect()}
    expect = {}
    for adv in (1, 2):
        paths = paths_of([e for e in events if e[0] == adv and e[1] != media.OPTED_OUT_USER], [c for c in conversions if c[0] == adv])
        effects = {s: 1 - chance(paths, s) / chance(paths) for s in {s for sites, _ in paths for s in sites}}
        total = sum(c for _, c in paths)
        expect |= {(adv, s): (e, e / sum(effects.values()) * total) for s, e in effects.items()}
        assert abs(sum(c for (a, _), (_, c) in got.items() if a == adv) - total) < 1e-6
    assert got.keys() == expect.keys()
    assert all(np.allclose(got[k], expect[k]) for k in expect)


def test_rerouting_again_moves_nothing(spark, scratch_dir):
    t = FeedTables(spark, f"{data_dir()}/sf0.01")
    wh = Warehouse(spark, scratch_dir, seed=t)
    moved = rerouting.reroute(wh, t.match_lines)
    assert moved.filter("former_table <> advertiser_table").count() > 0
    stored = wh.facts("std_events")
    assert stored.count() == moved.count() == stored.selectExpr("advertiser_table", "lower(rtrim(EventID))", "EventDate").distinct().count()
    again = rerouting.reroute(wh, t.match_lines)
    assert again.count() == moved.count() and again.filter("former_table <> advertiser_table").isEmpty()


def test_versions_span_gaps_and_undated_snapshots(spark):
    def snapshot(date, *rows):
        return file_lines(f"MM_CLD_Match_SitesMatchFile{date}.csv", ["SiteID,SiteName", *rows])

    lines = snapshot("", "1,Old", "2,B") + snapshot("_260101", "1,Old") + snapshot("_260102", "2,B") + snapshot("_260103", "1,New", "1,Newer", "2,C")
    lines += snapshot("_260104", "1,Old", "2,C")
    got = dimension_versions(spark.createDataFrame(lines, LINES_SCHEMA)).orderBy("id_value", "valid_from").collect()
    day = lambda n: dt.date(2026, 1, n)
    assert [(r["id_value"], r["valid_from"], r["valid_to"], r["fields"][1]) for r in got] == [
        ("1", None, day(3), "Old"),
        ("1", day(3), day(4), "Newer"),
        ("1", day(4), None, "Old"),
        ("2", None, day(3), "B"),
        ("2", day(3), None, "C"),
    ]
