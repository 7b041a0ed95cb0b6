"""Per-user time-ordered operators that stay balanced when one user holds a large share of rows.

The store carries an opted-out user ID shared by a tenth of all events, and one advertiser with
a quarter of them, so a window partitioned by user alone would put a tenth of the data in one
task.  These operators cut time into fixed buckets: per-bucket work is an aggregate (combined
map-side) or a window over one user's bucket, and only small per-bucket summaries are ordered
per user.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def epoch_seconds(c: str) -> Column:
    """Seconds since 1970 of a timestamp_ntz column, with no time zone involved."""
    return F.expr(f"timestampdiff(SECOND, {EPOCH}, `{c}`)")


def sessions(events: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """Sessions of each UserID: maximal runs where each event is at most `gap_seconds` after the last.

    Events fall into buckets `gap_seconds` wide; two events in one bucket are less than the gap
    apart, so a bucket never splits a session and reduces to one summary row by aggregation.
    Only the bucket summaries of a user are ordered by a window.  Distinct advertisers per
    session come from (user, bucket, advertiser) triples joined to their session, never from a
    collected list.
    """
    ev = events.select(
        "UserID",
        "EventDate",
        "EventTypeID",
        "AdvertiserID",
        F.floor(epoch_seconds("EventDate") / gap_seconds).alias("__b"),
    )
    buckets = ev.groupBy("UserID", "__b").agg(
        F.min("EventDate").alias("__start"),
        F.max("EventDate").alias("__end"),
        F.count(F.lit(1)).alias("__events"),
        F.count(F.when(F.col("EventTypeID") == 2, 1)).alias("__clicks"),
    )
    w = Window.partitionBy("UserID").orderBy("__b")
    gap = F.expr(f"timestampdiff(SECOND, lag(__end) OVER (PARTITION BY UserID ORDER BY __b), __start)")
    marked = buckets.withColumn("__new", F.when(gap.isNull() | (gap > gap_seconds), 1).otherwise(0))
    marked = marked.withColumn("__sid", F.sum("__new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    per_session = marked.groupBy("UserID", "__sid").agg(
        F.min("__start").alias("session_start"),
        F.max("__end").alias("session_end"),
        F.sum("__events").alias("events"),
        F.sum("__clicks").alias("clicks"),
    )
    bucket_session = marked.select("UserID", "__b", "__sid")
    adv = ev.filter(F.col("AdvertiserID").isNotNull()).select("UserID", "__b", "AdvertiserID").distinct()
    adv = adv.join(bucket_session, ["UserID", "__b"]).select("UserID", "__sid", "AdvertiserID").distinct()
    adv_counts = adv.groupBy("UserID", "__sid").agg(F.count(F.lit(1)).alias("advertisers"))
    out = per_session.join(adv_counts, ["UserID", "__sid"], "left")
    return out.select(
        "UserID",
        "session_start",
        "session_end",
        F.col("events").cast("bigint").alias("events"),
        F.col("clicks").cast("bigint").alias("clicks"),
        F.coalesce("advertisers", F.lit(0)).cast("bigint").alias("advertisers"),
    )


def buckets_in_order(summary: DataFrame, probes: DataFrame, keys: list[str]) -> DataFrame:
    """What a window over a key has to order: its bucket summaries, and a mark (`__o` = 0) for each bucket with probes.

    Their number depends on the time covered, not on how many events or probes a key has.  Marks have
    nulls in the summaries' other columns and sort before their bucket's summary by `__o`.
    """
    marks = probes.select(*keys, "__b").distinct().withColumn("__o", F.lit(0))
    return summary.withColumn("__o", F.lit(1)).unionByName(marks, allowMissingColumns=True)


def latest_before(
    events: DataFrame,
    probes: DataFrame,
    keys: list[str],
    time_col: str,
    payload: Column,
    bucket_seconds: int = 3600,
) -> DataFrame:
    """As-of join: for each probe, the largest event `payload` with event time <= probe time.

    `events` has `keys`, `time_col` and the columns of `payload` (a struct whose first field is
    the event time, so struct order is time order; ties must already be resolved so payloads
    are unique per key and time).  `probes` has `__probe_id`, `keys` and `__probe_time`.
    The answer is the latest event in the probe's own bucket (a running max over one key's
    bucket) or else the latest bucket summary before it (a running max over one key's bucket
    summaries).  No probe is paired with every event of its key, and a key's buckets are ordered
    without its probes, so a key that holds most events and probes fills no task.
    """
    ev = events.select(*keys, F.floor(epoch_seconds(time_col) / bucket_seconds).alias("__b"), payload.alias("__p"))
    pr = probes.select("__probe_id", *keys, "__probe_time")
    pr = pr.withColumn("__b", F.floor(epoch_seconds("__probe_time") / bucket_seconds))

    # within the probe's bucket: events at the probe's time or earlier come first
    ev_rows = ev.select(*keys, "__b", F.col("__p.__t").alias("__t"), F.lit(0).alias("__o"), "__p", F.lit(None).cast("string").alias("__probe_id"))
    pr_rows = pr.select(*keys, "__b", F.col("__probe_time").alias("__t"), F.lit(1).alias("__o"), F.lit(None).cast(ev.schema["__p"].dataType).alias("__p"), "__probe_id")
    w_in = Window.partitionBy(*keys, "__b").orderBy("__t", "__o").rowsBetween(Window.unboundedPreceding, 0)
    inside = ev_rows.unionByName(pr_rows).withColumn("__best", F.max("__p").over(w_in))
    inside = inside.filter(F.col("__o") == 1).select("__probe_id", *keys, "__b", F.col("__best").alias("__in"))

    # earlier buckets: per-bucket maxima, ordered per key; a bucket with probes sees only those before it
    summary = ev.groupBy(*keys, "__b").agg(F.max("__p").alias("__p"))
    w_prior = Window.partitionBy(*keys).orderBy("__b", "__o").rowsBetween(Window.unboundedPreceding, 0)
    prior = buckets_in_order(summary, pr, keys).withColumn("__best", F.max("__p").over(w_prior))
    prior = prior.filter(F.col("__o") == 0).select(*keys, "__b", F.col("__best").alias("__before"))

    return inside.join(prior, [*keys, "__b"], "left").select(
        "__probe_id", F.coalesce("__in", "__before").alias("__match")
    )


def window_counts(
    events: DataFrame,
    probes: DataFrame,
    keys: list[str],
    time_col: str,
    counts: dict[str, Column],
    lookback_seconds: int,
    bucket_seconds: int = 86400,
) -> DataFrame:
    """For each probe, event counts with time in [probe - lookback, probe] and the earliest such time.

    Counts are differences of running totals at the two ends of the range; a running total is
    the sum over earlier buckets (running sum over per-key bucket summaries) plus a running sum
    inside the bucket.  The earliest event in range is the first event at or after the lower end
    (same bucket, else the first later bucket), kept when it is not after the probe.  A key's buckets
    are ordered without its probes.
    `counts` maps output names to 0/1 indicator columns over `events`.
    """
    names = list(counts)
    ev = events.select(*keys, F.col(time_col).alias("__t"), *[c.cast("bigint").alias(n) for n, c in counts.items()])
    ev = ev.groupBy(*keys, "__t").agg(*[F.sum(n).alias(n) for n in names])
    ev = ev.withColumn("__b", F.floor(epoch_seconds("__t") / bucket_seconds))

    hi = probes.select("__probe_id", *keys, F.col("__probe_time").alias("__t"), F.lit("hi").alias("__end"))
    lo = probes.select(
        "__probe_id", *keys, F.expr(f"__probe_time - INTERVAL {lookback_seconds} SECONDS").alias("__t"), F.lit("lo").alias("__end")
    )
    pr = hi.unionByName(lo).withColumn("__b", F.floor(epoch_seconds("__t") / bucket_seconds))
    # order at equal times: lower ends before events (events there are in range), upper ends after
    pr = pr.withColumn("__o", F.when(F.col("__end") == "lo", 0).otherwise(2))

    zero = {n: F.lit(0).cast("bigint") for n in names}
    ev_rows = ev.select(
        *keys, "__b", "__t", F.lit(1).alias("__o"), *names, F.col("__t").alias("__et"),
        F.lit(None).cast("string").alias("__probe_id"), F.lit(None).cast("string").alias("__end"),
    )
    pr_rows = pr.select(
        *keys, "__b", "__t", "__o", *[zero[n].alias(n) for n in names], F.lit(None).cast(ev.schema["__t"].dataType).alias("__et"),
        "__probe_id", "__end",
    )
    part = Window.partitionBy(*keys, "__b").orderBy("__t", "__o")
    inside = ev_rows.unionByName(pr_rows)
    inside = inside.select(
        "__probe_id", "__end", *keys, "__b",
        *[F.sum(n).over(part.rowsBetween(Window.unboundedPreceding, 0)).alias(f"__in_{n}") for n in names],
        F.min("__et").over(part.rowsBetween(0, Window.unboundedFollowing)).alias("__next_in"),
    ).filter(F.col("__probe_id").isNotNull())

    summary = ev.groupBy(*keys, "__b").agg(*[F.sum(n).alias(n) for n in names], F.min("__t").alias("__et"))
    # before: buckets strictly earlier (a mark sorts first in its bucket); after: strictly later
    pw = Window.partitionBy(*keys).orderBy("__b", "__o")
    p_after = Window.partitionBy(*keys).orderBy(F.col("__b").desc(), F.col("__o").asc())
    prior = buckets_in_order(summary, pr, keys).select(
        *keys, "__b", "__o",
        *[F.sum(n).over(pw.rowsBetween(Window.unboundedPreceding, 0)).alias(f"__pre_{n}") for n in names],
        F.min("__et").over(p_after.rowsBetween(Window.unboundedPreceding, 0)).alias("__next_after"),
    ).filter(F.col("__o") == 0)

    ends = inside.join(prior, [*keys, "__b"], "left")
    ends = ends.select(
        "__probe_id", "__end",
        *[(F.col(f"__in_{n}") + F.coalesce(F.col(f"__pre_{n}"), F.lit(0))).alias(n) for n in names],
        F.coalesce("__next_in", "__next_after").alias("__next"),
    )
    h = ends.filter(F.col("__end") == "hi").select("__probe_id", *[F.col(n).alias(f"__hi_{n}") for n in names])
    l_ = ends.filter(F.col("__end") == "lo").select("__probe_id", *[F.col(n).alias(f"__lo_{n}") for n in names], "__next")
    out = h.join(l_, "__probe_id")
    probe_t = probes.select("__probe_id", "__probe_time")
    out = out.join(probe_t, "__probe_id")
    return out.select(
        "__probe_id",
        *[(F.col(f"__hi_{n}") - F.col(f"__lo_{n}")).alias(n) for n in names],
        F.when(F.col("__next") <= F.col("__probe_time"), F.col("__next")).alias("first_time"),
    )
