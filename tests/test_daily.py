"""The daily run into a warehouse: order of steps, reruns, a stop part-way, archives, retention."""

import datetime as dt
import io
import os
import zipfile

from pyspark.sql import functions as F

from feedyard.plans.daily import Landing, run_daily_update
from feedyard.plans.dimensions import load_dimensions
from feedyard.plans.retention import run_cleanup
from feedyard.sources.tables import FeedTables
from feedyard.sources.warehouse import Warehouse
from tests.feeds import ADV_HEADER, ADV_ROWS, LINES_SCHEMA, STD_HEADER, STD_ROWS, file_lines

STD = "MM_CLD_Standard_1_240105_01.csv"
STD2 = "MM_CLD_Standard_1_240105_02.csv"
ADV = "MM_CLD_Match_AdvertisersMatchFile_240101.csv"
RICH_HEADER = "EventID,UserID,EventTypeID,InteractionID,InteractionDuration,VideoAssetID,InteractionDate,EntityID,PlacementID,SiteID,CampaignID,BrandID,AdvertiserID,AccountID,PCP"
RICH_ROW = "r-1,u-1,5,i-1,12,va-1,1/6/2024 1:00:00 AM,3,4,5,6,7,7,1,p"
T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
AS_OF = dt.date(2024, 1, 10)


def _zip(members: dict[str, str]) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        for name, text in members.items():
            zf.writestr(name, text)
    return buf.getvalue()


def build_landing(spark, folder):
    """A landing folder with a Standard file, its redelivery, a dimension file and two zips."""
    redelivered = [STD_ROWS[0].replace("192.0.2.1", "0.0.0.0"), "u-9,e-9,2,1/4/2024 11:00:00 PM,1,2,3,4,10.0.0.9,7,http://x/"]
    feed = file_lines(STD, [STD_HEADER] + STD_ROWS) + file_lines(STD2, [STD_HEADER] + redelivered)
    match = file_lines(ADV, [ADV_HEADER] + ADV_ROWS)
    good_zip = _zip({"MM_CLD_Rich_1_240106_01.csv": "\r\n".join([RICH_HEADER, RICH_ROW]) + "\r\n"})
    archives = [("MM_CLD_Rich_1_240106.zip", bytearray(good_zip)), ("MM_CLD_Rich_1_240107.zip", bytearray(b"not a zip"))]
    names = [STD, STD2, ADV, "MM_CLD_Rich_1_240106.zip", "MM_CLD_Rich_1_240107.zip", "MM_CLD_Standard_1_240108_01.csv"]
    sizes = [1000, 300, 100, len(good_zip), 9, 0]
    listing = [(f"/landing/{n}", n, s, T0) for n, s in zip(names, sizes)]
    spark.createDataFrame(feed, LINES_SCHEMA).write.parquet(f"{folder}/feed_lines.parquet")
    spark.createDataFrame(match, LINES_SCHEMA).write.parquet(f"{folder}/match_lines.parquet")
    spark.createDataFrame(archives, "archive_name string, content binary").write.parquet(f"{folder}/feed_archives.parquet")
    spark.createDataFrame(listing, "path string, file_name string, length bigint, modified timestamp").write.parquet(
        f"{folder}/landing_files.parquet"
    )
    return Landing.from_tables(FeedTables(spark, folder))


def counts(wh):
    return {t: wh.facts(t).count() for t in ("std_events", "conv_events", "rich_events")} | {
        "ledger": wh.ledger().count(),
        "rejects": wh.rejects().count(),
    }


def test_run_records_and_stores(spark, scratch_dir):
    landing = build_landing(spark, os.path.join(scratch_dir, "in"))
    wh = Warehouse(spark, os.path.join(scratch_dir, "wh"))
    recorded = {r["filename"]: (r["kind"], r["status"]) for r in run_daily_update(spark, landing, wh, as_of=AS_OF).collect()}
    assert recorded == {
        STD: ("Standard", "loaded"),
        STD2: ("Standard", "loaded"),
        ADV: ("Match", "loaded"),
        "MM_CLD_Rich_1_240106.zip": ("Rich", "loaded"),
        "MM_CLD_Rich_1_240106_01.csv": ("Rich", "loaded"),
    }
    c = counts(wh)
    # rows 1 and 3 of the first file, the new event of the redelivery; row 1's copy is dropped
    assert c["std_events"] == 3 and c["rich_events"] == 1 and c["rejects"] == 2
    std = wh.facts("std_events")
    assert sorted(r["advertiser_table"] for r in std.collect()) == ["Std_Acme_Co", "Std_Acme_Co", "Std_Other"]
    assert os.path.isdir(os.path.join(scratch_dir, "wh", "std_events", "event_date=2024-01-05"))
    assert wh.dimension("Advertisers").count() == 2


def test_second_run_adds_nothing(spark, scratch_dir):
    landing = build_landing(spark, os.path.join(scratch_dir, "in"))
    wh = Warehouse(spark, os.path.join(scratch_dir, "wh"))
    run_daily_update(spark, landing, wh, as_of=AS_OF).count()
    before = counts(wh) | {"dims": wh.dimension("Advertisers").count()}
    assert run_daily_update(spark, landing, wh, as_of=AS_OF).count() == 0
    assert counts(wh) | {"dims": wh.dimension("Advertisers").count()} == before


def test_stop_after_facts_then_resume(spark, scratch_dir):
    landing = build_landing(spark, os.path.join(scratch_dir, "in"))
    once = Warehouse(spark, os.path.join(scratch_dir, "once"))
    run_daily_update(spark, landing, once, as_of=AS_OF).count()
    twice = Warehouse(spark, os.path.join(scratch_dir, "twice"))
    run_daily_update(spark, landing, twice, as_of=AS_OF, phases=("dimensions", "facts")).count()
    assert twice.ledger().count() == 0
    run_daily_update(spark, landing, twice, as_of=AS_OF).count()
    assert counts(twice) == counts(once)
    cols = ["UserID", "EventID", "EventDate", "advertiser_table"]
    assert sorted(twice.facts("std_events").select(cols).collect()) == sorted(once.facts("std_events").select(cols).collect())


def test_retention_keeps_the_boundary_day(spark, scratch_dir):
    landing = build_landing(spark, os.path.join(scratch_dir, "in"))
    wh = Warehouse(spark, os.path.join(scratch_dir, "wh"))
    run_daily_update(spark, landing, wh, as_of=AS_OF, phases=("dimensions", "facts", "ledger")).count()
    # 2024-07-13 minus 181 days is 2024-01-14; 2024-07-14 keeps 2024-01-15 onward
    items = run_cleanup(wh, landing.files, dt.date(2024, 7, 13)).collect()
    assert ("partition", "2024-01-04") in [(r["item_kind"], r["item"]) for r in items]
    assert wh.facts("std_events").count() == 0
    assert wh.facts("rich_events").count() == 1
    listed = {r["file_name"] for r in wh.file_list("expired_files").collect()}
    assert STD in listed and listed == {r["item"].rsplit("/", 1)[1] for r in items if r["item_kind"] == "file"}


def test_unreadable_archive_stays_pending(spark, scratch_dir):
    landing = build_landing(spark, os.path.join(scratch_dir, "in"))
    wh = Warehouse(spark, os.path.join(scratch_dir, "wh"))
    run_daily_update(spark, landing, wh, as_of=AS_OF).count()
    names = {r["filename"] for r in wh.ledger().collect()}
    assert "MM_CLD_Rich_1_240107.zip" not in names
    # the next run meets it again and reports it once
    run_daily_update(spark, landing, wh, as_of=AS_OF).count()
    refused = wh.file_list("refused_files").collect()
    assert [(r["archive_name"], r["member_name"]) for r in refused] == [("MM_CLD_Rich_1_240107.zip", None)]
    assert "not a readable zip" in refused[0]["reason"]
    assert "MM_CLD_Standard_1_240108_01.csv" not in names  # zero bytes: fetched again later


def test_dimension_load_creates_tables_and_records_files(spark, scratch_dir):
    bad, empty = "MM_CLD_Match_SitesMatchFile_240101.csv", "MM_CLD_Match_AdsMatchFile_240101.csv"
    lines = file_lines(ADV, [ADV_HEADER] + ADV_ROWS) + file_lines(bad, ["SiteID,SiteName", '1,"News, daily"']) + file_lines(empty, ["ID,AdName"])
    match_lines = spark.createDataFrame(lines, LINES_SCHEMA)
    wh = Warehouse(spark, os.path.join(scratch_dir, "wh"))
    assert load_dimensions(wh, match_lines).count() == 8
    assert [tuple(r) for r in wh.dimension("Advertisers").select("AdvertiserID", "AdvertiserName").orderBy("AdvertiserID").collect()] == [("0", "Other"), ("7", "Acme Co")]
    assert wh.dimension("Sites") is None and wh.dimension("Ads") is None
    assert {r["filename"]: r["status"] for r in wh.ledger().collect()} == {ADV: "loaded", bad: "rejected", empty: "loaded"}
    assert load_dimensions(wh, match_lines).isEmpty() and wh.dimension("Advertisers").count() == 2
