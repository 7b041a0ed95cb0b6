"""Accounting laws over the sample tables, and the shape of the load plan."""

import os

from pyspark.sql import functions as F

from feedyard.operators import facts
from feedyard.operators.dimensions import advertiser_map
from feedyard.operators.files import unrecorded
from feedyard.plans import feeds, stored
from feedyard.sources.tables import FeedTables
from tests.conftest import data_dir


def folder():
    return os.path.join(data_dir(), "sf0.01")


def test_valid_plus_rejected_is_every_standard_data_line(spark):
    valid = feeds.parse_standard_lines(spark, folder()).groupBy("file_name").count()
    rejected = feeds.feed_line_rejects(spark, folder()).filter("kind = 'Standard'").groupBy("file_name").count()
    lines = spark.read.parquet(os.path.join(folder(), "feed_lines.parquet"))
    data = lines.filter("line_no > 0 AND contains(file_name, 'Standard') AND NOT contains(file_name, 'test')").groupBy("file_name").count()
    total = valid.unionByName(rejected).groupBy("file_name").agg(F.sum("count").alias("n"))
    diff = data.join(total, "file_name", "left").filter(F.coalesce("n", F.lit(0)) != F.col("count"))
    assert diff.count() == 0


def test_frequency_distribution_balances_impressions(spark):
    dist = stored.frequency_distribution(spark, folder()).groupBy("advertiser_table").agg(
        F.sum(F.col("impressions") * F.col("users")).alias("n")
    )
    std = spark.read.parquet(os.path.join(folder(), "std_events.parquet")).filter("EventTypeID = 1")
    expect = std.groupBy("advertiser_table").agg(F.count(F.lit(1)).alias("n"))
    assert sorted(dist.collect()) == sorted(expect.collect())


def test_load_plan_shape(spark):
    t = FeedTables(spark, folder())
    routed = facts.standard_rows(unrecorded(t.feed_lines, t.processed_files), advertiser_map(t.match_lines))
    plan = facts.new_standard_rows(routed, t.std_events)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan  # headers and the advertiser map are broadcast
    assert "WindowGroupLimit" in plan  # first-wins is limited before the shuffle
    assert "EvalPython" not in plan and "PythonUDTF" not in plan  # no Python on the load path


def test_approximate_reach_is_within_five_percent(spark):
    approx = stored.approx_campaign_reach_daily(spark, folder()).withColumnRenamed("impressions", "approx_impressions")
    exact = stored.campaign_reach_daily(spark, folder())
    joined = approx.join(exact, ["CampaignID", "event_date"], "full_outer")
    bad = joined.filter(
        F.col("reach").isNull()
        | F.col("approx_reach").isNull()
        | (F.abs(F.col("approx_reach") - F.col("reach")) > F.greatest(F.lit(1.0), F.col("reach") * 0.05))
        | (F.col("impressions") != F.col("approx_impressions"))
    )
    assert bad.count() == 0


def test_approximate_quantiles_are_values_near_the_exact_rank(spark):
    import math

    q = {r["AdvertiserID"]: r for r in stored.approx_revenue_quantiles(spark, folder()).collect()}
    conv = spark.read.parquet(os.path.join(folder(), "conv_events.parquet")).filter("Revenue IS NOT NULL")
    groups = {}
    for r in conv.select("AdvertiserID", "Revenue").collect():
        groups.setdefault(r["AdvertiserID"], []).append(float(r["Revenue"]))
    assert set(groups) == set(q)
    for adv, values in groups.items():
        values.sort()
        n = len(values)
        assert q[adv]["conversions"] == n
        slack = max(1, math.ceil(0.01 * n))
        for col, p in (("p50", 0.5), ("p90", 0.9)):
            target = max(1, math.ceil(p * n))
            ranks = [i + 1 for i, v in enumerate(values) if v == q[adv][col]]
            assert ranks and min(abs(r - target) for r in ranks) <= slack, (adv, col)
