"""Bring stored Standard events back to their advertiser's current table.

An advertiser's rows are stored under the name it had when they were loaded.  After a rename, or when
the dimension that names an advertiser arrives late, its history lies under several tables, and an event
that was delivered again since then is stored twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedyard.operators import dimensions as dims
from feedyard.operators.facts import key_columns, route_by_advertiser
from feedyard.plans.dimensions import ADVERTISER_MAP_SQL
from feedyard.schemas import STANDARD
from feedyard.session import ensure_checkpoint_dir
from feedyard.sources.tables import FeedTables
from feedyard.sources.warehouse import Warehouse, scratch_warehouse


def rerouted_rows(stored: DataFrame, amap: DataFrame) -> DataFrame:
    """`stored` Standard rows under their current advertiser_table, one for each key, with the `former_table`.

    Of rows that meet under one key, one that already stood in that table is kept, else the one with
    the smaller former table, then the smaller EventID.
    """
    former = stored.withColumnRenamed("advertiser_table", "former_table")
    routed = route_by_advertiser(former, amap).drop("is_fallback")
    moved = F.col("former_table") != F.col("advertiser_table")
    order = Window.partitionBy(*key_columns(STANDARD)).orderBy(moved, "former_table", "EventID")
    kept = routed.withColumn("__nth", F.row_number().over(order)).filter(F.col("__nth") == 1)
    return kept.select(*STANDARD.names, "advertiser_table", "event_date", "former_table")


def reroute(wh: Warehouse, match_lines: DataFrame) -> DataFrame:
    """Rewrite the warehouse's Standard table by the current advertiser dimension; returns its rows with `former_table`.

    Reads go on with the old table until the new one is complete.  A second run moves and drops nothing.
    """
    ensure_checkpoint_dir(wh.spark)
    rows = rerouted_rows(wh.facts("std_events"), dims.advertiser_map(match_lines)).checkpoint()
    wh.replace("std_events", rows.drop("former_table"))
    return rows


def reroute_stored_events(spark: SparkSession, folder: str) -> DataFrame:
    """Rewrite the folder's Standard table in a fresh warehouse, each event under its advertiser's current name."""
    t = FeedTables(spark, folder)
    return reroute(scratch_warehouse(spark, t), t.match_lines)


# Reference SQL (DuckDB dialect).
REROUTE_STORED_EVENTS_SQL = f"""
WITH amap AS ({ADVERTISER_MAP_SQL}),
r AS (
  SELECT s.* EXCLUDE (advertiser_table), s.advertiser_table AS former_table,
         coalesce(a.advertiser_table, (SELECT advertiser_table FROM amap WHERE AdvertiserID = 0), 'Std_Unknown') AS new_table
  FROM std_events s LEFT JOIN amap a USING (AdvertiserID)),
k AS (
  SELECT *, row_number() OVER (PARTITION BY new_table, lower(rtrim(EventID, ' ')), EventDate
                               ORDER BY former_table <> new_table, former_table, EventID) AS nth FROM r)
SELECT UserID, EventID, EventTypeID, EventDate, CampaignID, SiteID, EntityID, PlacementID, IP, AdvertiserID, Referrer,
       new_table AS advertiser_table, event_date, former_table
FROM k WHERE nth = 1
"""
