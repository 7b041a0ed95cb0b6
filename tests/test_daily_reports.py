"""Reports about daily runs over a small landing folder.  All feed rows are made up for the tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from feedyard.plans import daily
from feedyard.schemas import CONVERSION, STANDARD
from feedyard.sources.tables import FeedTables
from feedyard.sources.warehouse import scratch_warehouse
from tests.feeds import feed, file_lines, write_folder


@pytest.fixture()
def folder(spark, scratch_dir):
    event = lambda e, day: {"EventID": e, "AdvertiserID": "7", "EventDate": f"12/{day}/2026 1:00:00 AM"}
    lines = file_lines("MM_CLD_Standard_1_261202_01.csv", feed(STANDARD, event("e-1", 1), event("e-2", 1), event("e-3", 2)))
    lines += file_lines("MM_CLD_Standard_1_261203_01.csv", feed(STANDARD, event("E-2", 1), event("e-4", 1), event("e-5", 2)))
    lines += file_lines("MM_CLD_Standard_1_undated.csv", feed(STANDARD, event("e-6", 2), event("e-5", 2)))
    lines += file_lines("MM_CLD_Conversion_1_261202.csv", feed(CONVERSION, {"ConversionID": "c-1", "Revenue": "2.5"}))
    stored = {"EventID": "'e-1'", "EventDate": "TIMESTAMP_NTZ '2026-12-01 01:00:00'", "event_date": "DATE '2026-12-01'"}
    stored |= {"advertiser_table": "'Std_Acme_Co'", "AdvertiserID": "7", "EventTypeID": "2"}
    write_folder(spark, scratch_dir, lines, [], [], {"std_events": stored})
    return scratch_dir


def day(n):
    return dt.date(2026, 12, n)


def test_days_that_late_rows_change(spark, folder):
    got = {(r["run_date"], r["event_date"]): (r["new_rows"], r["rows_before"]) for r in daily.late_row_backfill_days(spark, folder).collect()}
    assert got == {(day(2), day(1)): (1, 1), (day(3), day(1)): (1, 2), (day(3), day(2)): (1, 1), (None, day(2)): (1, 2)}


def test_report_after_the_update(spark, folder):
    got = {(r["AdvertiserID"], r["day"]): tuple(r)[2:7] + (r["revenue"] and float(r["revenue"]),) for r in daily.update_and_report(spark, folder).collect()}
    # name, impressions, clicks, interactions, conversions, revenue
    assert got == {
        (7, day(1)): ("Acme Co", 2, 1, 0, 0, None),
        (7, day(2)): ("Acme Co", 3, 0, 0, 0, None),
        (1, day(1)): (None, 0, 0, 0, 1, 2.5),
    }


def test_pending_lines_of_one_folder_file_are_parsed_by_several_tasks(spark, folder):
    t = FeedTables(spark, folder)
    t.feed_lines.coalesce(1).write.parquet(f"{folder}/one")
    landing = daily.Landing.from_tables(t)
    landing.feed_lines = spark.read.parquet(f"{folder}/one")
    lines = daily.plan_daily_update(landing, scratch_warehouse(spark, t), stage=True).event_lines
    assert lines.count() == landing.feed_lines.count()
    assert lines.select(F.input_file_name()).distinct().count() > 1
