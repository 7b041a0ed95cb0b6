"""Bucketed per-user operators against brute-force Python on made-up rows with ties and gaps."""

import datetime as dt
import random
import time

import pytest
from pyspark.sql import functions as F

from feedyard.operators.timeline import buckets_in_order, latest_before, sessions, window_counts
from feedyard.plans import stored

BASE = dt.datetime(2024, 1, 1)


def make_events(seed=7, n=400):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        user = rnd.choice(["u-hot"] * 5 + ["u-1", "u-2", "u-3"])
        t = BASE + dt.timedelta(seconds=rnd.choice([0, 1799, 1800, 1801, 3600, 7200]) * rnd.randint(0, 40))
        rows.append((user, t, rnd.choice([1, 2, 3]), rnd.choice([7, 8]), f"e-{i % 50}"))
    return rows


def test_sessions_match_brute_force(spark):
    rows = make_events()
    df = spark.createDataFrame(rows, "UserID string, EventDate timestamp_ntz, EventTypeID int, AdvertiserID int, EventID string")
    got = sorted(tuple(r) for r in sessions(df).collect())
    by_user = {}
    for u, t, ty, adv, _ in rows:
        by_user.setdefault(u, []).append((t, ty, adv))
    expect = []
    for u, evs in by_user.items():
        evs.sort()
        groups, cur = [], [evs[0]]
        for e in evs[1:]:
            if (e[0] - cur[-1][0]).total_seconds() > 1800:
                groups.append(cur)
                cur = [e]
            else:
                cur.append(e)
        groups.append(cur)
        for g in groups:
            expect.append((u, g[0][0], g[-1][0], len(g), sum(1 for e in g if e[1] == 2), len({e[2] for e in g})))
    assert got == sorted(expect)


def test_latest_before_and_window_counts_match_brute_force(spark):
    rows = make_events(seed=11)
    # one event per key and time, as latest_before requires
    uniq = {}
    for u, t, ty, adv, eid in rows:
        uniq[(u, adv, t)] = (u, adv, t, ty, eid)
    events = spark.createDataFrame(list(uniq.values()), "UserID string, AdvertiserID int, EventDate timestamp_ntz, EventTypeID int, EventID string")
    rnd = random.Random(3)
    probes_rows = [
        (f"c-{i}", rnd.choice(["u-hot", "u-1", "u-9"]), rnd.choice([7, 8]), BASE + dt.timedelta(seconds=rnd.randint(0, 40 * 7200)))
        for i in range(60)
    ]
    probes_rows += [("c-exact", "u-hot", 7, next(t for (u, a, t) in uniq if u == "u-hot" and a == 7))]
    probes = spark.createDataFrame(probes_rows, "__probe_id string, UserID string, AdvertiserID int, __probe_time timestamp_ntz")
    payload = F.struct(F.col("EventDate").alias("__t"), F.col("EventID").alias("id"))
    got = {r["__probe_id"]: (r["__match"]["__t"] if r["__match"] else None) for r in latest_before(events, probes, ["UserID", "AdvertiserID"], "EventDate", payload).collect()}
    lookback = 86400
    counted = {
        r["__probe_id"]: (r["n1"], r["n2"], r["first_time"])
        for r in window_counts(
            events, probes, ["UserID", "AdvertiserID"], "EventDate",
            {"n1": F.col("EventTypeID") == 1, "n2": F.col("EventTypeID") == 2}, lookback, bucket_seconds=7200,
        ).collect()
    }
    for pid, u, adv, pt in probes_rows:
        mine = [v for v in uniq.values() if v[0] == u and v[1] == adv]
        before = [v[2] for v in mine if v[2] <= pt]
        assert got[pid] == (max(before) if before else None), pid
        inside = [v for v in mine if pt - dt.timedelta(seconds=lookback) <= v[2] <= pt]
        expect = (sum(1 for v in inside if v[3] == 1), sum(1 for v in inside if v[3] == 2), min((v[2] for v in inside), default=None))
        assert counted[pid] == expect, pid


def test_windows_of_a_hot_user_hold_buckets_not_conversions(spark):
    # one user ID, such as the opted-out one, holds all events and conversions
    at = "TIMESTAMP_NTZ '2026-01-01 00:00:00' + make_interval(0, 0, 0, 0, 0, 0, id * 60)"
    events = spark.range(3000).selectExpr("'u' AS UserID", "7 AS AdvertiserID", f"{at} AS EventDate", "1 AS EventTypeID")
    probes = spark.range(3000).selectExpr("CAST(id AS STRING) AS __probe_id", "'u' AS UserID", "7 AS AdvertiserID", f"{at} AS __probe_time")
    keys, payload = ["UserID", "AdvertiserID"], F.struct(F.col("EventDate").alias("__t"))
    latest = latest_before(events, probes, keys, "EventDate", payload)
    paths = window_counts(events, probes, keys, "EventDate", {"n": F.lit(1)}, 3600)
    assert latest.join(probes, "__probe_id").filter("__match.__t = __probe_time").count() == 3000
    assert paths.filter("n = least(CAST(__probe_id AS INT), 60) + 1").count() == 3000
    hours = [df.selectExpr(*keys, f"date_part('hour', {at}) AS __b", "1 AS n") for df, at in ((events, "EventDate"), (probes, "__probe_time"))]
    assert buckets_in_order(hours[0].distinct(), hours[1], keys).count() == 2 * 24


@pytest.mark.parametrize("zone", ["Asia/Tokyo", "America/Los_Angeles"])
def test_conversion_paths_do_not_depend_on_the_machines_time_zone(spark, scratch_dir, monkeypatch, zone):
    at = dt.datetime(2026, 3, 31, 12)
    touches = [(5, 6, at - dt.timedelta(days=30) + dt.timedelta(hours=1), 1), (5, 6, at - dt.timedelta(hours=1), 2)]
    events = spark.createDataFrame(touches, "UserID long, AdvertiserID long, EventDate timestamp_ntz, EventTypeID int")
    events.write.parquet(scratch_dir + "/std_events.parquet")
    conversions = spark.createDataFrame([("c", 5, 6, at)], "ConversionID string, UserID long, AdvertiserID long, ConversionDate timestamp_ntz")
    conversions.write.parquet(scratch_dir + "/conv_events.parquet")
    with monkeypatch.context() as m:
        m.setenv("TZ", zone)
        time.tzset()
        found = [(r["impressions"], r["clicks"]) for r in stored.conversion_paths(spark, scratch_dir).collect()]
    time.tzset()
    assert found == [(1, 1)]
