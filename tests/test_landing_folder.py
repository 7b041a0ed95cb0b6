"""A landing folder on disk reads into the same line tables, and a daily run over it loads it."""

import datetime as dt
import io
import os
import zipfile

import pytest

from feedyard.plans.daily import Landing, run_daily_update
from feedyard.sources.landing import read_feed_files
from feedyard.sources.warehouse import Warehouse
from tests.feeds import ADV_HEADER, ADV_ROWS, STD_HEADER, STD_ROWS

RICH_HEADER = "EventID,UserID,EventTypeID,InteractionID,InteractionDuration,VideoAssetID,InteractionDate,EntityID,PlacementID,SiteID,CampaignID,BrandID,AdvertiserID,AccountID,PCP"
RICH_ROW = "r-1,u-1,5,i-1,12,va-1,1/6/2024 1:00:00 AM,3,4,5,6,7,7,1,p"


def write_folder(root):
    os.makedirs(root)
    with open(os.path.join(root, "MM_CLD_Standard_1_240105_01.csv"), "w", newline="") as f:
        f.write("\r\n".join([STD_HEADER] + STD_ROWS) + "\r\n")
    with open(os.path.join(root, "MM_CLD_Match_AdvertisersMatchFile_240101.csv"), "w", newline="") as f:
        f.write("\n".join([ADV_HEADER] + ADV_ROWS) + "\n")
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        zf.writestr("MM_CLD_Rich_1_240106_01.csv", "\r\n".join([RICH_HEADER, RICH_ROW]) + "\r\n")
    with open(os.path.join(root, "MM_CLD_Rich_1_240106.zip"), "wb") as f:
        f.write(buf.getvalue())
    with open(os.path.join(root, "MM_CLD_Standard_1_240105_01.csv.done"), "w"):
        pass


def test_line_numbers_across_splits(spark, scratch_dir):
    path = os.path.join(scratch_dir, "big_240105.csv")
    lines = [f"line {i}," + "x" * (i % 50) for i in range(20000)]
    with open(path, "w", newline="") as f:
        f.write("\r\n".join(lines) + "\r\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
    try:
        got = read_feed_files(spark, path)
        rows = {r["line_no"]: r["line"] for r in got.collect()}
        # read again in other splits, the lines cannot be numbered
        spark.conf.set("spark.sql.files.maxPartitionBytes", "100000")
        with pytest.raises(Exception, match="split differently"):
            got.alias("again").collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert len(rows) == len(lines)
    assert all(rows[i] == lines[i] + "\r" for i in range(len(lines)))


def test_daily_run_over_a_folder(spark, scratch_dir):
    root = os.path.join(scratch_dir, "landing")
    write_folder(root)
    landing = Landing.from_folder(spark, root)
    wh = Warehouse(spark, os.path.join(scratch_dir, "wh"))
    recorded = {r["filename"] for r in run_daily_update(spark, landing, wh, as_of=dt.date(2024, 1, 10)).collect()}
    assert recorded == {
        "MM_CLD_Standard_1_240105_01.csv",
        "MM_CLD_Match_AdvertisersMatchFile_240101.csv",
        "MM_CLD_Rich_1_240106.zip",
        "MM_CLD_Rich_1_240106_01.csv",
    }
    assert wh.facts("std_events").count() == 2
    assert wh.facts("rich_events").count() == 1

    # a second run over the unchanged folder reads no event text and records nothing
    again = Landing.from_folder(spark, root, wh.ledger())
    assert again.feed_lines.isEmpty() and again.archives.isEmpty()
    assert again.match_lines.count() == 1 + len(ADV_ROWS)
    assert run_daily_update(spark, again, wh, as_of=dt.date(2024, 1, 11)).isEmpty()
    assert wh.facts("std_events").count() == 2
