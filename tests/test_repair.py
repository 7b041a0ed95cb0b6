"""Rows of recorded files that the store lacks come back once.  All feed rows are made up for the tests."""

import io
import zipfile

from feedyard.plans import repair
from feedyard.schemas import CONVERSION, RICH, STANDARD
from feedyard.sources.tables import FeedTables
from feedyard.sources.warehouse import Warehouse
from tests.conftest import data_dir
from tests.feeds import feed, file_lines, write_folder

A, B, C = (f"MM_CLD_Standard_1_26120{n}_01.csv" for n in (1, 2, 3))
CONV, RICH_FILE = "MM_CLD_Conversion_1_261201.csv", "MM_CLD_Rich_1_261201_01.csv"
ZIPS = ["MM_CLD_Rich_1_261201.zip", "MM_CLD_Rich_1_261202.zip", "MM_CLD_Rich_1_261203.zip", "MM_CLD_Rich_1_261204.zip"]


def zipped(lines, name=RICH_FILE):
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        zf.writestr(name, "\n".join(lines) + "\n")
    return bytearray(buf.getvalue())


def report_of(df):
    return {(r["archive_name"], r["file_name"]): tuple(r)[3:] for r in df.collect()}


def test_missing_rows_come_back_once(spark, scratch_dir):
    event = lambda e, **more: {"EventID": e, "AdvertiserID": "7"} | more
    old = event("e-0", EventDate="7/3/2026 11:00:00 PM")
    lines = file_lines(A, feed(STANDARD, event("e-1"), event("e-2"), event("e-2"), old))
    lines += file_lines(B, feed(STANDARD, event("E-2 "), event("e-3", AdvertiserID="99"), event("e-4", AdvertiserID="x")))
    lines += file_lines(C, feed(STANDARD, event("e-5")))  # not recorded
    lines += file_lines(CONV, feed(CONVERSION, {"ConversionID": "c-1"}, {"ConversionID": "c-2"}, {"ConversionID": "C-2"}))
    lines += file_lines("MM_CLD_Standard_1_261204_01.csv", feed(STANDARD))
    rich = lambda e: {"EventID": e}
    archives = [
        (ZIPS[0], zipped(feed(RICH, rich("r-1"), rich("r-2")))),
        (ZIPS[1], zipped(feed(RICH, rich("r-2"), rich("r-3")))),
        (ZIPS[2], zipped(feed(RICH, rich("r-4")), "MM_CLD_Rich_1_261203_01.csv")),  # neither archive nor member is recorded
        (ZIPS[3], bytearray(b"not a zip")),
    ]
    # the first archive is recorded itself, the second by its member's name
    names = [A, B, CONV, "MM_CLD_Standard_1_261204_01.csv", ZIPS[0], ZIPS[3], RICH_FILE]
    stored = {
        "std_events": {"EventID": "'e-1'", "EventDate": "TIMESTAMP_NTZ '2026-12-01 01:00:00'", "event_date": "DATE '2026-12-01'", "advertiser_table": "'Std_Former'"},
        "conv_events": {"ConversionID": "'c-1'"},
    }
    write_folder(spark, scratch_dir, lines, archives, names, stored)

    t = FeedTables(spark, scratch_dir)
    wh = Warehouse(spark, f"{scratch_dir}/warehouse", seed=t)
    again = lambda: report_of(repair.repair(wh, t.feed_lines, t.match_lines, t.feed_archives))
    # valid, expired, present, repeated, restored
    assert again() == {
        (None, A): (4, 1, 1, 1, 1),
        (None, B): (2, 0, 0, 1, 1),
        (None, CONV): (3, 0, 1, 1, 1),
        (None, "MM_CLD_Standard_1_261204_01.csv"): (0, 0, 0, 0, 0),
        (ZIPS[0], RICH_FILE): (2, 0, 0, 0, 2),
        (ZIPS[1], RICH_FILE): (2, 0, 0, 1, 1),
    }
    events = {(r["EventID"], r["advertiser_table"]) for r in wh.facts("std_events").collect()}
    assert events == {("e-1", "Std_Former"), ("e-2", "Std_Acme_Co"), ("e-3", "Std_Other")}
    assert wh.facts("conv_events").count() == 2 and wh.facts("rich_events").count() == 3
    assert wh.ledger().count() == len(names)
    assert all(r[-1] == 0 and sum(r[1:]) == r[0] for r in again().values())


def test_counts_of_stored_tables(spark, scratch_dir):
    t = FeedTables(spark, f"{data_dir()}/sf0.01")
    wh = Warehouse(spark, scratch_dir, seed=t)
    tables = ("std_events", "conv_events", "rich_events")
    before = {n: wh.facts(n).count() for n in tables}
    first = repair.repair(wh, t.feed_lines, t.match_lines, t.feed_archives).collect()
    assert all(r["valid_rows"] == r["expired"] + r["present"] + r["repeated"] + r["restored"] for r in first)
    restored = sum(r["restored"] for r in first)
    assert restored > 0 and sum(wh.facts(n).count() - before[n] for n in tables) == restored
    second = repair.repair(wh, t.feed_lines, t.match_lines, t.feed_archives)
    assert second.selectExpr("sum(restored)").first()[0] == 0
