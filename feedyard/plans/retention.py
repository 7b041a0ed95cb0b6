"""Retention: Standard days older than the window, and raw landing files older than it.

A day partition is dropped when its upper bound is before as_of - 180 days, so rows dated
before as_of - 181 days go (a day partition is bounded by the next day, so Standard days are kept one day longer than
raw files).  Conversion and rich-media facts never expire.  Dropping is a retention mark
in the warehouse that every read applies as a partition filter; raw files are only listed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedyard.plans.files import AS_OF, EXPIRED_FEED_FILES_SQL, RETENTION_DAYS, expired_files
from feedyard.session import ensure_checkpoint_dir
from feedyard.sources.tables import FeedTables
from feedyard.sources.warehouse import Warehouse, scratch_warehouse


def keep_from(as_of: dt.date, days: int = RETENTION_DAYS) -> dt.date:
    """First Standard day that stays."""
    return as_of - dt.timedelta(days=days + 1)


def expired_days(std: DataFrame, as_of: dt.date, days: int = RETENTION_DAYS) -> DataFrame:
    """Days with rows that the retention rule drops, with their row counts."""
    old = std.filter(F.col("event_date") < F.lit(keep_from(as_of, days)))
    return old.groupBy("event_date").agg(F.count(F.lit(1)).alias("rows"))


def expire_partitions(spark: SparkSession, folder: str, as_of: dt.date = AS_OF, days: int = RETENTION_DAYS) -> DataFrame:
    """Drop the Standard days that the retention rule gives up at as_of; the days, with their row counts.

    They are dropped in a fresh warehouse over the stored tables.
    """
    wh = scratch_warehouse(spark, FeedTables(spark, folder))
    dropped = expired_days(wh.facts("std_events"), as_of, days).checkpoint()
    wh.mark_retention("std_events", keep_from(as_of, days), as_of)
    return dropped


def cleanup_items(std: DataFrame, landing: DataFrame, as_of: dt.date, days: int = RETENTION_DAYS) -> DataFrame:
    """The retention run's items: expired Standard days and expired raw landing files."""
    parts = expired_days(std, as_of, days).select(
        F.lit("partition").alias("item_kind"), F.date_format("event_date", "yyyy-MM-dd").alias("item")
    )
    files = expired_files(landing, as_of, days).select(F.lit("file").alias("item_kind"), F.col("path").alias("item"))
    return parts.unionByName(files)


def cleanup_job(spark: SparkSession, folder: str, as_of: dt.date = AS_OF, days: int = RETENTION_DAYS) -> DataFrame:
    """Run the retention rule in a fresh warehouse over the stored tables; the days it dropped and the raw files it lists."""
    t = FeedTables(spark, folder)
    return run_cleanup(scratch_warehouse(spark, t), t.landing_files, as_of, days)


def run_cleanup(wh: Warehouse, landing: DataFrame, as_of: dt.date = AS_OF, days: int = RETENTION_DAYS) -> DataFrame:
    """Expire old Standard days in the warehouse and return what the run dropped and lists.

    The items are computed before the mark is written, so the returned list names the days
    this run drops.  Raw files are listed in `expired_files` for the landing storage's own deletion.
    """
    ensure_checkpoint_dir(wh.spark)
    items = cleanup_items(wh.facts("std_events"), landing, as_of, days).checkpoint()
    wh.mark_retention("std_events", keep_from(as_of, days), as_of)
    wh.append_file_list("expired_files", expired_files(landing, as_of, days))
    return items


# Reference SQL (DuckDB dialect) for the retention run at as_of 2027-01-01 with 180 days.

EXPIRE_PARTITIONS_SQL = """
SELECT event_date, count(*) AS rows FROM std_events WHERE event_date < DATE '2026-07-04' GROUP BY 1
"""

CLEANUP_JOB_SQL = f"""
SELECT 'partition' AS item_kind, strftime(event_date, '%Y-%m-%d') AS item
FROM std_events WHERE event_date < DATE '2026-07-04' GROUP BY event_date
UNION ALL
SELECT 'file' AS item_kind, path AS item FROM ({EXPIRED_FEED_FILES_SQL})
"""
