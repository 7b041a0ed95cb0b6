"""Media planning over stored events and conversions: which sites and how many impressions lead to conversions."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedyard.operators.reach import incremental_reach
from feedyard.plans.stored import OPTED_OUT_USER
from feedyard.sources.tables import FeedTables

# States of a path besides its sites.
START, CONVERTED, LOST = "start", "converted", "lost"


def path_moves(events: DataFrame, conversions: DataFrame) -> DataFrame:
    """How often users' paths lead from one state to the next: (AdvertiserID, origin, target, moves).

    A path is made of the sites on which a user met an advertiser since the last conversion; it
    ends in a conversion or is lost.  States are SiteIDs as text, `start`, `converted` and `lost`.
    Events precede conversions of the same time.  Conversions without an event before them make no path.
    """
    keys = ["AdvertiserID", "UserID"]
    steps = events.select(*keys, F.col("EventDate").alias("t"), F.lit(0).alias("conversion"), "EventID", "advertiser_table", "SiteID")
    ends = conversions.filter("AdvertiserID IS NOT NULL").select(*keys, F.col("ConversionDate").alias("t"), F.lit(1).alias("conversion"))
    rows = steps.unionByName(ends, allowMissingColumns=True).filter(F.col("UserID") != OPTED_OUT_USER)
    order = Window.partitionBy(*keys).orderBy("t", "conversion", "EventID", "advertiser_table")
    # a row without a site is a conversion, or lies outside the user's rows
    before, after = F.lag("SiteID").over(order), F.lead("conversion").over(order)
    site = F.col("SiteID").cast("string")
    placed = rows.select("AdvertiserID", "conversion", site.alias("site"), before.cast("string").alias("before"), after.alias("after"))
    arrived = placed.select(
        "AdvertiserID",
        F.when(F.col("conversion") == 0, F.coalesce("before", F.lit(START))).otherwise(F.col("before")).alias("origin"),
        F.when(F.col("conversion") == 0, F.col("site")).otherwise(F.lit(CONVERTED)).alias("target"),
    ).filter("origin IS NOT NULL")
    lost = placed.filter("conversion = 0 AND after IS NULL").select("AdvertiserID", F.col("site").alias("origin"), F.lit(LOST).alias("target"))
    return arrived.unionByName(lost).groupBy("AdvertiserID", "origin", "target").agg(F.count(F.lit(1)).alias("moves"))


def removal_effects(moves: pd.DataFrame) -> pd.DataFrame:
    """Share of one advertiser's conversions that each site's removal would cost, and its credit.

    The paths are taken as an absorbing Markov chain.  With N the expected visits of each state,
    and c each state's chance to convert, the chance from the start falls by N[start, s] / N[s, s] x c[s]
    if every move into site s is lost: the probability to come by s at all, times what follows from there.
    """
    sites = sorted(set(moves["origin"]) - {START}, key=int)
    place = {START: 0} | {s: i for i, s in enumerate(sites, 1)}
    step, converts = np.zeros((len(place), len(place))), np.zeros(len(place))
    total = moves.groupby("origin")["moves"].sum()
    for origin, target, n in moves[["origin", "target", "moves"]].itertuples(index=False):
        if target in place:
            step[place[origin], place[target]] = n / total[origin]
        elif target == CONVERTED:
            converts[place[origin]] = n / total[origin]
    visits = np.linalg.inv(np.eye(len(place)) - step)
    chance = visits @ converts
    paths = moves.loc[moves["target"] == CONVERTED, "moves"].sum()
    if not paths:
        return pd.DataFrame({"AdvertiserID": [], "SiteID": [], "removal_effect": [], "credit": []})
    effect = visits[0, 1:] / np.diag(visits)[1:] * chance[1:] / chance[0]
    return pd.DataFrame(
        {
            "AdvertiserID": moves["AdvertiserID"].iloc[0],
            "SiteID": [int(s) for s in sites],
            "removal_effect": effect,
            "credit": effect / effect.sum() * paths,
        }
    )


def site_path_attribution(spark: SparkSession, folder: str) -> DataFrame:
    """Share each advertiser's conversions among the sites on users' paths by what each site's removal would cost.

    Users' rows are ordered where they are; what one task gets of an advertiser is one number for
    each pair of its sites, however many users it has.
    """
    t = FeedTables(spark, folder)
    moves = path_moves(t.std_events, t.conv_events)
    return moves.groupBy("AdvertiserID").applyInPandas(removal_effects, "AdvertiserID int, SiteID int, removal_effect double, credit double")


def conversion_by_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """Per advertiser and number of impressions k: users who saw at least k, and those who converted after exactly k.

    Impressions after a user's first conversion do not count; shows from where on more impressions no longer pay.
    """
    t = FeedTables(spark, folder)
    keys = ["AdvertiserID", "UserID"]
    first = t.conv_events.filter("AdvertiserID IS NOT NULL").groupBy(*keys).agg(F.min("ConversionDate").alias("first"))
    seen = t.std_events.filter((F.col("EventTypeID") == 1) & (F.col("UserID") != OPTED_OUT_USER))
    # combined for each user and second before the join, so repeated impressions are not shuffled one by one
    seen = seen.groupBy(*keys, "EventDate").agg(F.count(F.lit(1)).alias("n")).join(first, keys, "left")
    users = seen.filter("first IS NULL OR EventDate <= first").groupBy(*keys).agg(F.sum("n").alias("impressions"), F.max("first").alias("first"))
    counts = users.groupBy("AdvertiserID", "impressions").agg(F.count(F.lit(1)).alias("users"), F.count("first").alias("converted"))
    every = counts.groupBy("AdvertiserID").agg(F.explode(F.sequence(F.lit(1).cast("bigint"), F.max("impressions"))).alias("impressions"))
    more = Window.partitionBy("AdvertiserID").orderBy(F.desc("impressions"))
    out = every.join(counts, ["AdvertiserID", "impressions"], "left")
    return out.select(
        "AdvertiserID",
        "impressions",
        F.sum(F.coalesce("users", F.lit(0))).over(more).alias("reached_users"),
        F.coalesce("converted", F.lit(0)).alias("converted_users"),
    ).withColumn("conversion_rate", F.col("converted_users") / F.col("reached_users"))


def site_incremental_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Media plan per advertiser: its sites in the order in which each next one adds the most users not reached yet.

    Users are those who saw an impression on the site; the opted-out ID, which many users share, is left out.
    """
    seen = FeedTables(spark, folder).std_events.filter((F.col("EventTypeID") == 1) & (F.col("UserID") != OPTED_OUT_USER))
    plan = incremental_reach(seen.select(F.col("AdvertiserID").alias("grp"), F.col("SiteID").alias("site"), F.col("UserID").alias("user")))
    return plan.withColumnsRenamed({"grp": "AdvertiserID", "site": "SiteID"})


# Reference SQL (DuckDB dialect).
CONVERSION_BY_FREQUENCY_SQL = f"""
WITH first AS (SELECT AdvertiserID, UserID, min(ConversionDate) AS first FROM conv_events WHERE AdvertiserID IS NOT NULL GROUP BY ALL),
users AS (
  SELECT s.AdvertiserID, s.UserID, count(*) AS k, any_value(f.first) AS first
  FROM std_events s LEFT JOIN first f ON f.AdvertiserID = s.AdvertiserID AND f.UserID = s.UserID
  WHERE s.EventTypeID = 1 AND s.UserID <> '{OPTED_OUT_USER}' AND (f.first IS NULL OR s.EventDate <= f.first)
  GROUP BY ALL),
every AS (SELECT AdvertiserID, unnest(generate_series(1, max(k))) AS impressions FROM users GROUP BY AdvertiserID)
SELECT e.AdvertiserID, e.impressions, count(*) AS reached_users,
       count(*) FILTER (WHERE u.k = e.impressions AND u.first IS NOT NULL) AS converted_users,
       count(*) FILTER (WHERE u.k = e.impressions AND u.first IS NOT NULL) / count(*) AS conversion_rate
FROM every e JOIN users u ON u.AdvertiserID = e.AdvertiserID AND u.k >= e.impressions
GROUP BY ALL
"""
