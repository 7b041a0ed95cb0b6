"""Reports over the stored fact tables: delivery, reach, frequency, users, conversions, rich media.

All are aggregations Spark combines map-side before its shuffle; the opted-out user ID (a tenth
of all rows) and the largest advertiser (a quarter) therefore never gather in one task except
as already-combined partial results.  User-ordered work goes through `operators.timeline`.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedyard.functions.text import url_host
from feedyard.operators.dimensions import dimension_lookup
from feedyard.plans.dimensions import dimension_lookup_sql
from feedyard.operators.graph import connected_components
from feedyard.operators.joins import bounded_broadcast, prefilter
from feedyard.operators.timeline import latest_before, sessions, window_counts
from feedyard.schemas import STD_COLUMNS
from feedyard.sources.tables import FeedTables

OPTED_OUT_USER = "00000000-0000-0000-0000-000000000000"
UNKNOWN_IP = "0.0.0.0"



def _impression():
    return F.col("EventTypeID") == 1


def _click():
    return F.col("EventTypeID") == 2


def _ratio(num: str, den: str):
    return F.when(F.col(den) != 0, F.col(num).cast("double") / F.col(den).cast("double"))


def standard_view(spark: SparkSession, folder: str, advertiser_table: str | None = None) -> DataFrame:
    """All advertisers' stored Standard events with the eleven feed columns (optionally one table)."""
    std = FeedTables(spark, folder).std_events
    if advertiser_table is not None:
        std = std.filter(F.col("advertiser_table") == advertiser_table)
    return std.select(*STD_COLUMNS)


def stored_daily_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Impressions, clicks, other events and distinct users per advertiser table and day."""
    std = FeedTables(spark, folder).std_events
    return std.groupBy("advertiser_table", "event_date").agg(
        F.count(F.when(_impression(), 1)).alias("impressions"),
        F.count(F.when(_click(), 1)).alias("clicks"),
        F.count(F.when(~F.col("EventTypeID").isin(1, 2), 1)).alias("other_events"),
        F.count_distinct("UserID").alias("users"),
    )


def campaign_reach_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Impressions, exact reach (distinct users) and average frequency per campaign and day."""
    std = FeedTables(spark, folder).std_events.filter(_impression())
    g = std.groupBy("CampaignID", "event_date").agg(
        F.count(F.lit(1)).alias("impressions"), F.count_distinct("UserID").alias("reach")
    )
    return g.withColumn("frequency", _ratio("impressions", "reach"))


def approx_campaign_reach_daily(spark: SparkSession, folder: str, rsd: float = 0.01) -> DataFrame:
    """Reach per campaign and day from a HyperLogLog++ sketch (relative standard deviation `rsd`)."""
    std = FeedTables(spark, folder).std_events.filter(_impression())
    return std.groupBy("CampaignID", "event_date").agg(
        F.count(F.lit(1)).alias("impressions"), F.approx_count_distinct("UserID", rsd).alias("approx_reach")
    )


def frequency_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Per advertiser table, how many users saw exactly n impressions, for each n that occurs."""
    std = FeedTables(spark, folder).std_events.filter(_impression())
    per_user = std.groupBy("advertiser_table", "UserID").agg(F.count(F.lit(1)).alias("impressions"))
    return per_user.groupBy("advertiser_table", "impressions").agg(F.count(F.lit(1)).alias("users"))


def high_frequency_users(spark: SparkSession, folder: str, threshold: int = 50) -> DataFrame:
    """Users with at least `threshold` events in one hour; distinct counts only for those hours."""
    hour = F.expr("make_timestamp_ntz(year(EventDate), month(EventDate), day(EventDate), hour(EventDate), 0, 0)")
    std = FeedTables(spark, folder).std_events.withColumn("hour", hour)
    heavy = std.groupBy("UserID", "hour").agg(
        F.count(F.lit(1)).alias("events"), F.count(F.when(_click(), 1)).alias("clicks")
    ).filter(F.col("events") >= threshold)
    rows = std.join(heavy.select("UserID", "hour"), ["UserID", "hour"], "left_semi")
    distinct = rows.groupBy("UserID", "hour").agg(
        F.count_distinct("AdvertiserID").alias("advertisers"), F.count_distinct("IP").alias("ips")
    )
    return heavy.join(distinct, ["UserID", "hour"]).select("UserID", "hour", "events", "clicks", "advertisers", "ips")


def user_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Each user's events cut into sessions at gaps of more than 30 minutes (skew-safe buckets)."""
    return sessions(FeedTables(spark, folder).std_events)


def new_vs_returning_users(spark: SparkSession, folder: str) -> DataFrame:
    """Users per advertiser and day, split by whether that day is their first with the advertiser."""
    std = FeedTables(spark, folder).std_events
    days = std.select("AdvertiserID", "UserID", "event_date").distinct()
    # one row per user and active day, so a user's window holds at most one row per day
    first = F.min("event_date").over(Window.partitionBy("AdvertiserID", "UserID"))
    days = days.withColumn("__new", F.col("event_date") == first)
    g = days.groupBy("AdvertiserID", "event_date").agg(
        F.count(F.lit(1)).alias("users"), F.count(F.when(F.col("__new"), 1)).alias("new_users")
    )
    return g.withColumn("returning_users", F.col("users") - F.col("new_users"))


def audience_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Users shared by each pair of advertisers.

    Users are first grouped by their set of advertisers; pairs are enumerated once per distinct
    set (weighted by its user count), not once per user, so the hot IDs and large audiences
    never multiply rows.
    """
    std = FeedTables(spark, folder).std_events.filter(F.col("UserID") != OPTED_OUT_USER)
    pairs = std.select("AdvertiserID", "UserID").distinct()
    totals = pairs.groupBy("AdvertiserID").agg(F.count(F.lit(1)).alias("users"))
    sets = pairs.groupBy("UserID").agg(F.array_sort(F.collect_list("AdvertiserID")).alias("__set"))
    sets = sets.filter(F.size("__set") > 1).groupBy("__set").agg(F.count(F.lit(1)).alias("__n"))
    expanded = sets.selectExpr(
        "__n",
        "explode(flatten(transform(__set, (a, i) -> transform(slice(__set, i + 2, size(__set)), b -> named_struct('a', a, 'b', b))))) AS __pair",
    ).filter(F.col("__pair").isNotNull())
    shared = expanded.groupBy(F.col("__pair.a").alias("advertiser_a"), F.col("__pair.b").alias("advertiser_b")).agg(
        F.sum("__n").alias("shared_users")
    )
    ta = totals.select(F.col("AdvertiserID").alias("advertiser_a"), F.col("users").alias("users_a"))
    tb = totals.select(F.col("AdvertiserID").alias("advertiser_b"), F.col("users").alias("users_b"))
    return shared.join(ta, "advertiser_a").join(tb, "advertiser_b").select(
        "advertiser_a", "advertiser_b", F.col("shared_users").cast("bigint").alias("shared_users"), "users_a", "users_b"
    )


def shared_ip_users(spark: SparkSession, folder: str, threshold: int = 20) -> DataFrame:
    """IP addresses used by at least `threshold` distinct users on one day."""
    std = FeedTables(spark, folder).std_events
    g = std.groupBy("IP", "event_date").agg(F.count_distinct("UserID").alias("users"), F.count(F.lit(1)).alias("events"))
    return g.filter(F.col("users") >= threshold)


def user_ip_components(spark: SparkSession, folder: str) -> DataFrame:
    """Users linked through shared IPs, directly or by chains; the smallest user ID names the group."""
    std = FeedTables(spark, folder).std_events
    edges = std.filter((F.col("UserID") != OPTED_OUT_USER) & (F.col("IP") != UNKNOWN_IP)).select("UserID", "IP").distinct()
    labels = connected_components(spark, edges, "UserID", "IP")
    users = labels.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_users"))
    ips = edges.join(labels, "UserID").select("group_id", "IP").distinct().groupBy("group_id").agg(
        F.count(F.lit(1)).alias("group_ips")
    )
    return labels.join(users, "group_id").join(ips, "group_id").select("UserID", "group_id", "group_users", "group_ips")


def last_touch_attribution(spark: SparkSession, folder: str) -> DataFrame:
    """Each conversion's latest earlier Standard event of the same user and advertiser."""
    t = FeedTables(spark, folder)
    keys = ["UserID", "AdvertiserID"]
    conv = t.conv_events.select("ConversionID", "UserID", "AdvertiserID", "ConversionDate", "WinnerEntityID")
    probes = conv.filter(F.col("AdvertiserID").isNotNull()).select(
        F.col("ConversionID").alias("__probe_id"), *keys, F.col("ConversionDate").alias("__probe_time")
    )
    # ties at one time: higher EventTypeID, then smaller EventID, then smaller advertiser_table
    per_time = prefilter(t.std_events, probes, keys).groupBy(*keys, "EventDate", "EventTypeID").agg(
        F.min(F.struct("EventID", "advertiser_table", "EntityID")).alias("__pick")
    )
    payload = F.struct(
        F.col("EventDate").alias("__t"), F.col("EventTypeID").alias("type"), F.col("__pick").alias("pick")
    )
    matched = latest_before(per_time, probes, keys, "EventDate", payload)
    out = conv.join(matched, conv["ConversionID"] == matched["__probe_id"], "left")
    m = F.col("__match")
    entity = m["pick"]["EntityID"]
    return out.select(
        "ConversionID",
        m["pick"]["EventID"].alias("touch_event_id"),
        m["__t"].alias("touch_date"),
        m["type"].alias("touch_type"),
        entity.alias("touch_entity"),
        F.when(m.isNotNull(), F.coalesce(entity.cast("string") == F.col("WinnerEntityID"), F.lit(False))).alias(
            "matches_winner"
        ),
    )


def conversion_paths(spark: SparkSession, folder: str, days: int = 30) -> DataFrame:
    """Per conversion: the user's impressions and clicks for the advertiser in the prior `days` days."""
    t = FeedTables(spark, folder)
    keys = ["UserID", "AdvertiserID"]
    conv = t.conv_events.select("ConversionID", "UserID", "AdvertiserID", "ConversionDate")
    probes = conv.filter(F.col("AdvertiserID").isNotNull()).select(
        F.col("ConversionID").alias("__probe_id"), *keys, F.col("ConversionDate").alias("__probe_time")
    )
    counts = {"impressions": _impression().cast("int"), "clicks": _click().cast("int")}
    first, last = probes.agg(F.min("__probe_time"), F.max("__probe_time")).first()
    events = t.std_events
    if first is not None:
        # written out, for F.lit would shift the bounds by this machine's time zone
        start, end = (F.expr(f"TIMESTAMP_NTZ '{t.isoformat(sep=' ')}'") for t in (first - dt.timedelta(days=days), last))
        events = events.filter(F.col("EventDate").between(start, end))
    events = prefilter(events, probes, keys)
    found = window_counts(events, probes, keys, "EventDate", counts, days * 86400)
    out = conv.join(found, conv["ConversionID"] == found["__probe_id"], "left")
    return out.select(
        "ConversionID",
        F.coalesce("impressions", F.lit(0)).cast("bigint").alias("impressions"),
        F.coalesce("clicks", F.lit(0)).cast("bigint").alias("clicks"),
        F.col("first_time").alias("first_touch"),
    )


def _ads(match_lines: DataFrame) -> DataFrame:
    ads = dimension_lookup(match_lines, "Ads", ["AdName", "AdFormat"])
    return bounded_broadcast(ads, F.length("id_value") + F.coalesce(F.length("AdName"), F.lit(0)) + 16)


def revenue_by_winning_ad(spark: SparkSession, folder: str) -> DataFrame:
    """Conversions and revenue per ad the ad server credited, with the ad's current name and format."""
    t = FeedTables(spark, folder)
    conv = t.conv_events.withColumn("__w", F.trim("WinnerEntityID")).filter(F.col("__w").rlike(r"^\d+\z"))
    # an ID too long for the column names no ad
    conv = conv.withColumn("WinnerEntityID", F.col("__w").try_cast("bigint")).filter("WinnerEntityID IS NOT NULL")
    g = conv.groupBy("WinnerEntityID").agg(F.count(F.lit(1)).alias("conversions"), F.sum("Revenue").alias("revenue"))
    ads = _ads(t.match_lines)
    out = g.join(ads, g["WinnerEntityID"].cast("string") == ads["id_value"], "left")
    return out.select(
        "WinnerEntityID", "conversions", F.col("revenue").cast("decimal(29,4)").alias("revenue"), "AdName", "AdFormat"
    )


def conversion_rate_by_campaign(spark: SparkSession, folder: str) -> DataFrame:
    """Clicks and conversions per campaign and their ratio (null without clicks)."""
    t = FeedTables(spark, folder)
    clicks = t.std_events.filter(_click()).groupBy("CampaignID").agg(F.count(F.lit(1)).alias("clicks"))
    c = t.conv_events.withColumn("__c", F.trim("CampaignID"))
    c = c.filter(F.col("__c").rlike(r"^[+-]?\d+\z")).withColumn("__id", F.col("__c").try_cast("int"))
    conv = c.filter(F.col("__id").isNotNull()).groupBy(F.col("__id").alias("CampaignID")).agg(
        F.count(F.lit(1)).alias("conversions")
    )
    out = clicks.join(conv, "CampaignID", "full_outer").select(
        "CampaignID",
        F.coalesce("clicks", F.lit(0)).alias("clicks"),
        F.coalesce("conversions", F.lit(0)).alias("conversions"),
    )
    return out.withColumn("conversion_rate", _ratio("conversions", "clicks"))


def approx_revenue_quantiles(spark: SparkSession, folder: str, accuracy: int = 10000) -> DataFrame:
    """Median and 90th percentile of revenue per advertiser from a Greenwald-Khanna summary."""
    conv = FeedTables(spark, folder).conv_events.filter(F.col("Revenue").isNotNull())
    g = conv.groupBy("AdvertiserID").agg(
        F.count(F.lit(1)).alias("conversions"),
        F.percentile_approx(F.col("Revenue").cast("double"), [0.5, 0.9], accuracy).alias("__q"),
    )
    return g.select("AdvertiserID", "conversions", F.col("__q")[0].alias("p50"), F.col("__q")[1].alias("p90"))


def ad_format_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Impressions, clicks and click-through rate per current ad format and day."""
    t = FeedTables(spark, folder)
    ads = _ads(t.match_lines).select("id_value", "AdFormat")
    std = t.std_events.select("EntityID", "EventTypeID", "event_date")
    rows = std.join(ads, std["EntityID"].cast("string") == ads["id_value"], "left")
    g = rows.groupBy("AdFormat", "event_date").agg(
        F.count(F.when(_impression(), 1)).alias("impressions"), F.count(F.when(_click(), 1)).alias("clicks")
    )
    return g.withColumn("ctr", _ratio("clicks", "impressions"))


def rich_impression_link(spark: SparkSession, folder: str) -> DataFrame:
    """Per advertiser, the share of rich-media interactions whose event is a stored Standard event of the same user."""
    t = FeedTables(spark, folder)
    rich = t.rich_events.select("AdvertiserID", "UserID", F.lower(F.rtrim("EventID")).alias("__e"))
    std = t.std_events.select("UserID", F.lower(F.rtrim("EventID")).alias("__e"))
    keys = prefilter(std, rich, ["UserID", "__e"]).distinct().withColumn("__linked", F.lit(True))
    rows = rich.join(keys, ["UserID", "__e"], "left")
    g = rows.groupBy("AdvertiserID").agg(
        F.count(F.lit(1)).alias("interactions"), F.count(F.when(F.col("__linked"), 1)).alias("linked")
    )
    return g.withColumn("link_rate", _ratio("linked", "interactions"))


def campaign_site_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Impressions, clicks and click-through rate per campaign, site and day."""
    std = FeedTables(spark, folder).std_events
    g = std.groupBy("CampaignID", "SiteID", "event_date").agg(
        F.count(F.when(_impression(), 1)).alias("impressions"), F.count(F.when(_click(), 1)).alias("clicks")
    )
    return g.withColumn("ctr", _ratio("clicks", "impressions"))


def conversion_revenue_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Conversions, revenue, quantity and converting users per advertiser and conversion day."""
    conv = FeedTables(spark, folder).conv_events
    return conv.groupBy("AdvertiserID", F.to_date("ConversionDate").alias("conversion_date")).agg(
        F.count(F.lit(1)).alias("conversions"),
        F.sum("Revenue").cast("decimal(29,4)").alias("revenue"),
        F.sum("Quantity").cast("bigint").alias("quantity"),
        F.count_distinct("UserID").alias("users"),
    )


def _duration():
    """Seconds from InteractionDuration when its trimmed text is a decimal number, else null."""
    d = F.trim("InteractionDuration")
    return F.when(d.rlike(r"^\d+(\.\d+)?$"), d.try_cast("double"))


def rich_engagement_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Rich-media interactions, users and seconds spent per advertiser, day and interaction type."""
    rich = FeedTables(spark, folder).rich_events
    return rich.groupBy("AdvertiserID", F.to_date("InteractionDate").alias("interaction_date"), "EventTypeID").agg(
        F.count(F.lit(1)).alias("interactions"),
        F.count_distinct("UserID").alias("users"),
        F.sum(_duration()).alias("duration_seconds"),
    )


def video_asset_engagement(spark: SparkSession, folder: str) -> DataFrame:
    """Interactions, users, advertisers, seconds spent and active period per video asset."""
    rich = FeedTables(spark, folder).rich_events.filter(F.col("VideoAssetID").isNotNull() & (F.col("VideoAssetID") != ""))
    return rich.groupBy("VideoAssetID").agg(
        F.count(F.lit(1)).alias("interactions"),
        F.count_distinct("UserID").alias("users"),
        F.count_distinct("AdvertiserID").alias("advertisers"),
        F.sum(_duration()).alias("duration_seconds"),
        F.min("InteractionDate").alias("first_seen"),
        F.max("InteractionDate").alias("last_seen"),
    )


def top_referrer_hosts(spark: SparkSession, folder: str, top: int = 10) -> DataFrame:
    """The `top` referring hosts per advertiser table by stored events (ties by host name)."""
    std = FeedTables(spark, folder).std_events.filter(F.col("Referrer").contains("://"))
    hosts = std.select("advertiser_table", url_host("Referrer").alias("host")).filter(F.col("host") != "")
    g = hosts.groupBy("advertiser_table", "host").agg(F.count(F.lit(1)).alias("events"))
    w = Window.partitionBy("advertiser_table").orderBy(F.col("events").desc(), F.col("host").asc())
    ranked = g.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= top)
    return ranked.select("advertiser_table", F.col("rank").cast("int").alias("rank"), "host", "events")


def enrich_standard_names(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored Standard event with the current campaign, site, placement and ad names."""
    t = FeedTables(spark, folder)
    std = t.std_events.select("advertiser_table", "EventID", "EventDate", "CampaignID", "SiteID", "PlacementID", "EntityID")
    lookups = [
        ("Campaigns", "CampaignID", ["CampaignName"]),
        ("Sites", "SiteID", ["SiteName"]),
        ("Placements", "PlacementID", ["PlacementName"]),
        ("Ads", "EntityID", ["AdName", "AdFormat"]),
    ]
    out = std
    for table, id_col, wanted in lookups:
        dim = dimension_lookup(t.match_lines, table, wanted)
        size_expr = F.length("id_value") + sum((F.coalesce(F.length(w), F.lit(0)) for w in wanted), F.lit(16))
        dim = bounded_broadcast(dim, size_expr).withColumnRenamed("id_value", f"__id_{table}")
        out = out.join(dim, out[id_col].cast("string") == dim[f"__id_{table}"], "left")
    return out.select("advertiser_table", "EventID", "EventDate", "CampaignName", "SiteName", "PlacementName", "AdName", "AdFormat")


# Reference SQL (DuckDB dialect) stating what each report returns, over tables registered
# under their own names.  Tests compare the jobs above with these.

STANDARD_VIEW_SQL = """
SELECT UserID, EventID, EventTypeID, EventDate, CampaignID, SiteID, EntityID, PlacementID, IP, AdvertiserID, Referrer
FROM std_events
"""

STORED_DAILY_COUNTS_SQL = """
SELECT advertiser_table, event_date,
       count(*) FILTER (WHERE EventTypeID = 1) AS impressions,
       count(*) FILTER (WHERE EventTypeID = 2) AS clicks,
       count(*) FILTER (WHERE EventTypeID NOT IN (1, 2)) AS other_events,
       count(DISTINCT UserID) AS users
FROM std_events GROUP BY advertiser_table, event_date
"""

CAMPAIGN_REACH_DAILY_SQL = """
SELECT CampaignID, event_date, count(*) AS impressions, count(DISTINCT UserID) AS reach,
       count(*)::DOUBLE / count(DISTINCT UserID) AS frequency
FROM std_events WHERE EventTypeID = 1 GROUP BY CampaignID, event_date
"""

FREQUENCY_DISTRIBUTION_SQL = """
SELECT advertiser_table, n AS impressions, count(*) AS users
FROM (SELECT advertiser_table, UserID, count(*) AS n FROM std_events WHERE EventTypeID = 1 GROUP BY 1, 2)
GROUP BY 1, 2
"""

HIGH_FREQUENCY_USERS_SQL = """
SELECT UserID, date_trunc('hour', EventDate) AS hour, count(*) AS events,
       count(*) FILTER (WHERE EventTypeID = 2) AS clicks,
       count(DISTINCT AdvertiserID) AS advertisers, count(DISTINCT IP) AS ips
FROM std_events GROUP BY 1, 2 HAVING count(*) >= 50
"""

USER_SESSIONS_SQL = """
WITH e AS (
  SELECT UserID, EventDate, EventTypeID, AdvertiserID,
         CASE WHEN lag(EventDate) OVER w IS NULL
                OR date_diff('second', lag(EventDate) OVER w, EventDate) > 1800 THEN 1 ELSE 0 END AS starts
  FROM std_events WINDOW w AS (PARTITION BY UserID ORDER BY EventDate)),
s AS (SELECT *, sum(starts) OVER (PARTITION BY UserID ORDER BY EventDate, starts DESC ROWS UNBOUNDED PRECEDING) AS sid FROM e)
SELECT UserID, min(EventDate) AS session_start, max(EventDate) AS session_end, count(*) AS events,
       count(*) FILTER (WHERE EventTypeID = 2) AS clicks, count(DISTINCT AdvertiserID) AS advertisers
FROM s GROUP BY UserID, sid
"""

NEW_VS_RETURNING_USERS_SQL = """
WITH d AS (SELECT DISTINCT AdvertiserID, UserID, event_date FROM std_events),
f AS (SELECT AdvertiserID, UserID, min(event_date) AS first_day FROM d GROUP BY 1, 2)
SELECT d.AdvertiserID, d.event_date, count(*) AS users,
       count(*) FILTER (WHERE d.event_date = f.first_day) AS new_users,
       count(*) FILTER (WHERE d.event_date <> f.first_day) AS returning_users
FROM d JOIN f USING (AdvertiserID, UserID) GROUP BY 1, 2
"""

AUDIENCE_OVERLAP_SQL = """
WITH p AS (SELECT DISTINCT AdvertiserID, UserID FROM std_events
           WHERE UserID <> '00000000-0000-0000-0000-000000000000'),
t AS (SELECT AdvertiserID, count(*) AS users FROM p GROUP BY 1)
SELECT a.AdvertiserID AS advertiser_a, b.AdvertiserID AS advertiser_b, count(*) AS shared_users,
       any_value(ta.users) AS users_a, any_value(tb.users) AS users_b
FROM p a JOIN p b ON a.UserID = b.UserID AND a.AdvertiserID < b.AdvertiserID
JOIN t ta ON ta.AdvertiserID = a.AdvertiserID JOIN t tb ON tb.AdvertiserID = b.AdvertiserID
GROUP BY 1, 2
"""

SHARED_IP_USERS_SQL = """
SELECT IP, event_date, count(DISTINCT UserID) AS users, count(*) AS events
FROM std_events GROUP BY 1, 2 HAVING count(DISTINCT UserID) >= 20
"""

LAST_TOUCH_ATTRIBUTION_SQL = """
WITH m AS (
  SELECT c.ConversionID, s.EventID, s.EventDate, s.EventTypeID, s.EntityID,
         row_number() OVER (PARTITION BY c.ConversionID
                            ORDER BY s.EventDate DESC, s.EventTypeID DESC, s.EventID, s.advertiser_table) AS rn
  FROM conv_events c JOIN std_events s
    ON s.UserID = c.UserID AND s.AdvertiserID = c.AdvertiserID AND s.EventDate <= c.ConversionDate)
SELECT c.ConversionID, m.EventID AS touch_event_id, m.EventDate AS touch_date, m.EventTypeID AS touch_type,
       m.EntityID AS touch_entity,
       CASE WHEN m.ConversionID IS NULL THEN NULL
            ELSE coalesce(CAST(m.EntityID AS VARCHAR) = c.WinnerEntityID, false) END AS matches_winner
FROM conv_events c LEFT JOIN m ON m.ConversionID = c.ConversionID AND m.rn = 1
"""

CONVERSION_PATHS_SQL = """
SELECT c.ConversionID,
       count(s.EventID) FILTER (WHERE s.EventTypeID = 1) AS impressions,
       count(s.EventID) FILTER (WHERE s.EventTypeID = 2) AS clicks,
       min(s.EventDate) AS first_touch
FROM conv_events c LEFT JOIN std_events s
  ON s.UserID = c.UserID AND s.AdvertiserID = c.AdvertiserID
 AND s.EventDate BETWEEN c.ConversionDate - INTERVAL 30 DAY AND c.ConversionDate
GROUP BY c.ConversionID
"""

CONVERSION_RATE_BY_CAMPAIGN_SQL = """
WITH k AS (SELECT CampaignID, count(*) AS clicks FROM std_events WHERE EventTypeID = 2 GROUP BY 1),
v AS (SELECT TRY_CAST(trim(CampaignID) AS INTEGER) AS CampaignID, count(*) AS conversions FROM conv_events
      WHERE regexp_full_match(trim(CampaignID), '[+-]?[0-9]+') AND TRY_CAST(trim(CampaignID) AS INTEGER) IS NOT NULL
      GROUP BY 1)
SELECT coalesce(k.CampaignID, v.CampaignID) AS CampaignID, coalesce(clicks, 0) AS clicks,
       coalesce(conversions, 0) AS conversions,
       CASE WHEN coalesce(clicks, 0) = 0 THEN NULL ELSE coalesce(conversions, 0)::DOUBLE / clicks END AS conversion_rate
FROM k FULL OUTER JOIN v ON k.CampaignID = v.CampaignID
"""

RICH_IMPRESSION_LINK_SQL = """
WITH k AS (SELECT DISTINCT UserID, lower(rtrim(EventID)) AS e FROM std_events)
SELECT r.AdvertiserID, count(*) AS interactions, count(k.e) AS linked, count(k.e)::DOUBLE / count(*) AS link_rate
FROM rich_events r LEFT JOIN k ON k.UserID = r.UserID AND k.e = lower(rtrim(r.EventID))
GROUP BY 1
"""

CAMPAIGN_SITE_DAILY_SQL = """
SELECT CampaignID, SiteID, event_date,
       count(*) FILTER (WHERE EventTypeID = 1) AS impressions, count(*) FILTER (WHERE EventTypeID = 2) AS clicks,
       CASE WHEN count(*) FILTER (WHERE EventTypeID = 1) = 0 THEN NULL
            ELSE (count(*) FILTER (WHERE EventTypeID = 2))::DOUBLE / count(*) FILTER (WHERE EventTypeID = 1) END AS ctr
FROM std_events GROUP BY 1, 2, 3
"""

CONVERSION_REVENUE_DAILY_SQL = """
SELECT AdvertiserID, CAST(ConversionDate AS DATE) AS conversion_date, count(*) AS conversions,
       sum(Revenue) AS revenue, sum(Quantity) AS quantity, count(DISTINCT UserID) AS users
FROM conv_events GROUP BY 1, 2
"""

RICH_ENGAGEMENT_DAILY_SQL = """
SELECT AdvertiserID, CAST(InteractionDate AS DATE) AS interaction_date, EventTypeID, count(*) AS interactions,
       count(DISTINCT UserID) AS users,
       sum(CASE WHEN regexp_full_match(trim(InteractionDuration), '[0-9]+([.][0-9]+)?')
                THEN CAST(trim(InteractionDuration) AS DOUBLE) END) AS duration_seconds
FROM rich_events GROUP BY 1, 2, 3
"""

VIDEO_ASSET_ENGAGEMENT_SQL = """
SELECT VideoAssetID, count(*) AS interactions, count(DISTINCT UserID) AS users,
       count(DISTINCT AdvertiserID) AS advertisers,
       sum(CASE WHEN regexp_full_match(trim(InteractionDuration), '[0-9]+([.][0-9]+)?')
                THEN CAST(trim(InteractionDuration) AS DOUBLE) END) AS duration_seconds,
       min(InteractionDate) AS first_seen, max(InteractionDate) AS last_seen
FROM rich_events WHERE VideoAssetID IS NOT NULL AND VideoAssetID <> '' GROUP BY 1
"""

TOP_REFERRER_HOSTS_SQL = """
WITH h AS (SELECT advertiser_table, lower(regexp_extract(Referrer, '://([^/#]*)', 1)) AS host
           FROM std_events WHERE contains(Referrer, '://')),
g AS (SELECT advertiser_table, host, count(*) AS events FROM h WHERE host <> '' GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY advertiser_table ORDER BY events DESC, host) AS rank FROM g)
SELECT advertiser_table, CAST(rank AS INTEGER) AS rank, host, events FROM r WHERE rank <= 10
"""

AD_FORMAT_DAILY_SQL = f"""
WITH ads AS ({dimension_lookup_sql("Ads", ["AdName", "AdFormat"])})
SELECT ads.AdFormat, s.event_date,
       count(*) FILTER (WHERE s.EventTypeID = 1) AS impressions, count(*) FILTER (WHERE s.EventTypeID = 2) AS clicks,
       CASE WHEN count(*) FILTER (WHERE s.EventTypeID = 1) = 0 THEN NULL
            ELSE (count(*) FILTER (WHERE s.EventTypeID = 2))::DOUBLE / count(*) FILTER (WHERE s.EventTypeID = 1) END AS ctr
FROM std_events s LEFT JOIN ads ON ads.id_value = CAST(s.EntityID AS VARCHAR)
GROUP BY 1, 2
"""

REVENUE_BY_WINNING_AD_SQL = f"""
WITH ads AS ({dimension_lookup_sql("Ads", ["AdName", "AdFormat"])}),
c AS (SELECT CAST(trim(WinnerEntityID) AS DECIMAL(38,0))::BIGINT AS WinnerEntityID, Revenue FROM conv_events
      WHERE regexp_full_match(trim(WinnerEntityID), '[0-9]+')),
g AS (SELECT WinnerEntityID, count(*) AS conversions, sum(Revenue) AS revenue FROM c GROUP BY 1)
SELECT g.WinnerEntityID, g.conversions, CAST(g.revenue AS DECIMAL(29,4)) AS revenue, ads.AdName, ads.AdFormat
FROM g LEFT JOIN ads ON ads.id_value = CAST(g.WinnerEntityID AS VARCHAR)
"""

ENRICH_STANDARD_NAMES_SQL = f"""
WITH c AS ({dimension_lookup_sql("Campaigns", ["CampaignName"])}),
si AS ({dimension_lookup_sql("Sites", ["SiteName"])}),
p AS ({dimension_lookup_sql("Placements", ["PlacementName"])}),
a AS ({dimension_lookup_sql("Ads", ["AdName", "AdFormat"])})
SELECT s.advertiser_table, s.EventID, s.EventDate, c.CampaignName, si.SiteName, p.PlacementName, a.AdName, a.AdFormat
FROM std_events s
LEFT JOIN c ON c.id_value = CAST(s.CampaignID AS VARCHAR)
LEFT JOIN si ON si.id_value = CAST(s.SiteID AS VARCHAR)
LEFT JOIN p ON p.id_value = CAST(s.PlacementID AS VARCHAR)
LEFT JOIN a ON a.id_value = CAST(s.EntityID AS VARCHAR)
"""
