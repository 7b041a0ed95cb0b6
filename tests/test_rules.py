"""Rules that ordinary deliveries rarely touch, with hand-written rows."""

import datetime as dt
import io
import zipfile

from pyspark.sql import functions as F

from feedyard.functions.coerce import leading_decimal, parse_feed_timestamp
from feedyard.operators import facts
from feedyard.operators.joins import prefilter
from feedyard.plans import stored
from feedyard.plans.daily import Landing, late_row_backfill_days, run_daily_update
from feedyard.schemas import CONVERSION, STANDARD
from feedyard.sources.archives import archive_lines
from feedyard.sources.warehouse import FACT_SCHEMAS, Warehouse

HEADER = "UserID,EventID,EventTypeID,EventDate,CampaignID,SiteID,EntityID,PlacementID,IP,AdvertiserID,Referrer"
SWAPPED = HEADER.replace("SiteID,EntityID", "EntityID,SiteID")


def zipped(members: dict[str, str]) -> bytes:
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as z:
        for name, text in members.items():
            z.writestr(name, text)
    return out.getvalue()


def test_events_stored_over_thousands_of_days_are_not_new(spark):
    rows = spark.range(3000).select(
        F.lit("u").alias("UserID"),
        F.concat(F.lit("e"), "id").alias("EventID"),
        F.lit(1).cast("tinyint").alias("EventTypeID"),
        F.expr("CAST(date_add(DATE'2015-01-01', CAST(id AS INT)) AS TIMESTAMP_NTZ)").alias("EventDate"),
        *[F.lit(1).alias(c) for c in ("CampaignID", "SiteID", "EntityID", "PlacementID")],
        F.lit("192.0.2.1").alias("IP"),
        F.lit(7).alias("AdvertiserID"),
        F.lit("").alias("Referrer"),
        F.lit("Std_A").alias("advertiser_table"),
    ).withColumn("event_date", F.to_date("EventDate"))
    batch = rows.withColumns({"file_name": F.lit("f"), "line_no": F.lit(1)})
    assert facts.new_standard_rows(batch, rows).count() == 0
    assert facts.new_standard_rows(batch, rows.limit(0)).count() == 3000
    assert facts.mark_new(batch, rows, STANDARD).filter("is_new").count() == 0


def test_times_and_amounts_at_the_edge(spark):
    rows = spark.createDataFrame(
        [("1/5/2024 3:00:00 PM", "999999999999999.95"), ("1/5/2024 3:00:00 PM\r", "-1e3"), ("x", "9" * 40)], "t string, v string"
    )
    got = rows.select(parse_feed_timestamp("t"), leading_decimal("v").cast("string")).collect()
    assert [r[0] for r in got] == [dt.datetime(2024, 1, 5, 15), None, None]
    assert [r[1] for r in got] == ["999999999999999.9500", "-1.0000", "999999999999999.9999"]


def test_first_rows_are_marked_without_ranking_a_keys_rows(spark):
    # made-up conversions, most of them without an ID
    rows = [("b.csv", i, "") for i in range(1, 50)] + [("a.csv", 7, " "), ("a.csv", 9, "x"), ("b.csv", 60, "X"), ("b.csv", 61, "y")]
    batch = spark.createDataFrame(rows, "file_name string, line_no long, ConversionID string")
    marked = facts.mark_new(batch, batch.filter("ConversionID = 'y'"), CONVERSION)
    assert marked.count() == len(rows)
    assert sorted((r["file_name"], r["line_no"]) for r in marked.filter("is_new").collect()) == [("a.csv", 7), ("a.csv", 9)]
    assert "Window" not in marked._jdf.queryExecution().toString()


def test_damaged_archives_give_a_reason_and_good_ones_their_lines(spark):
    good = zipped({"a.csv": "h\nx" * 50, "empty.csv": ""})
    damaged = bytearray(good)
    damaged[40:60] = bytes(20)
    locked = bytearray(good)
    for at in range(len(locked) - 4):  # mark all members as encrypted
        if locked[at : at + 4] == b"PK\x01\x02":
            locked[at + 8] |= 1
        if locked[at : at + 4] == b"PK\x03\x04":
            locked[at + 6] |= 1
    rows = [("good.zip", good), ("damaged.zip", bytes(damaged)), ("locked.zip", bytes(locked)), ("none.zip", None)]
    got = archive_lines(spark.createDataFrame([(n, c and bytearray(c)) for n, c in rows], "archive_name string, content binary"))
    found = {r[0]: r[1:] for r in got.groupBy("archive_name").agg(F.count("line"), F.count("error")).collect()}
    assert found == {"good.zip": (51, 0), "damaged.zip": (0, 1), "locked.zip": (0, 1), "none.zip": (0, 1)}


def test_members_load_by_their_archives_kind_once_and_reports_read_the_result(spark, scratch_dir):
    # made-up events; both archives hold a part_1.csv, with columns in another order
    one = f"{HEADER}\nu,e1,1,12/30/2026 1:00:00 AM,1,22,33,4,192.0.2.1,7,http://a\n"
    two = f"{SWAPPED}\nu,e2,1,12/30/2026 2:00:00 AM,1,33,22,4,192.0.2.1,7,http://a\n"
    old = f"{HEADER}\nu,e3,2,1/2/2026 2:00:00 AM,1,22,33,4,192.0.2.1,7,http://a\n"
    archives = {
        "MM_CLD_Standard_1_261230_01.zip": zipped({"x/part_1.csv": one, "part_2.csv": old, "nothing.csv": ""}),
        "MM_CLD_Standard_1_261230_02.zip": zipped({"part_1.csv": two, "part_3.csv": two}),
    }
    lines = "file_name string, line_no bigint, line string"
    files = [(f"/in/{n}", n, len(c), dt.datetime(2026, 12, 30)) for n, c in archives.items()]
    landing = Landing(
        spark.createDataFrame(files, "path string, file_name string, length bigint, modified timestamp"),
        spark.createDataFrame([], lines),
        spark.createDataFrame([], lines),
        spark.createDataFrame([(n, bytearray(c)) for n, c in archives.items()], "archive_name string, content binary"),
    )
    wh = Warehouse(spark, scratch_dir + "/wh")
    recorded = {r["filename"]: (r["kind"], r["status"]) for r in run_daily_update(spark, landing, wh).collect()}
    assert recorded == dict.fromkeys(
        [*archives, "part_1.csv", "part_2.csv", "part_3.csv", "nothing.csv"], ("Standard", "loaded")
    )
    view = stored.standard_view(spark, wh.root).collect()
    assert sorted((r["EventID"], r["SiteID"], r["EntityID"]) for r in view) == [("e1", 22, 33), ("e2", 22, 33)]
    assert stored.stored_daily_counts(spark, wh.root).count() >= 1  # the expired day is gone


def test_a_run_adds_few_files_to_a_day(spark, scratch_dir):
    wh = Warehouse(spark, scratch_dir + "/files")
    rows = spark.range(0, 4000, 1, 64).withColumn("day", F.col("id") % 3)
    columns = {f.name: F.lit("1").cast(f.dataType) for f in FACT_SCHEMAS["std_events"] if f.dataType.simpleString() not in ("date", "timestamp_ntz")}
    day = F.expr("date_add(DATE'2026-12-01', CAST(day AS INT))")
    rows = rows.withColumns({**columns, "event_date": day, "EventDate": day.cast("timestamp_ntz")}).select(*FACT_SCHEMAS["std_events"].names)
    wh.append("std_events", rows)
    assert spark.read.parquet(wh.path("std_events")).select(F.input_file_name()).distinct().count() <= 3 * 2


def test_a_replaced_table_is_read_once_it_is_complete(spark, scratch_dir):
    wh = Warehouse(spark, scratch_dir + "/replaced")
    fields = {f.name: f.dataType for f in FACT_SCHEMAS["std_events"]}
    row = spark.range(1).select(*[F.lit("2026-12-01" if "ate" in n else "1").cast(t).alias(n) for n, t in fields.items()])
    wh.append("std_events", row)
    row.unionByName(row).write.partitionBy("event_date").parquet(wh.root + "/std_events-20260101")  # a reload that stopped
    assert wh.facts("std_events").count() == 1
    wh.replace("std_events", row.unionByName(row).unionByName(row))
    assert wh.facts("std_events").count() == 3
    assert stored.standard_view(spark, wh.root).count() == 3


def test_late_rows_count_for_the_first_delivery_that_has_them(spark, scratch_dir):
    # made-up deliveries: e1 comes twice, e2 is stored already, e3 is of its own delivery's day
    lines = []
    for day, events in (("261229", [("e1", "12/28/2026"), ("e2", "12/28/2026"), ("e3", "12/29/2026")]), ("261230", [("E1 ", "12/28/2026"), ("e4", "12/28/2026")])):
        name = f"MM_CLD_Standard_1_{day}_01.csv"
        lines.append((name, 0, HEADER))
        lines += [(name, i, f"u,{e},1,{d} 1:00:00 AM,1,2,3,4,192.0.2.1,7,http://a") for i, (e, d) in enumerate(events, 1)]
    names = sorted({n for n, _, _ in lines})
    text = "file_name string, line_no bigint, line string"
    tables = {
        "feed_lines": spark.createDataFrame(lines, text),
        "match_lines": spark.createDataFrame([], text),
        "feed_archives": spark.createDataFrame([], "archive_name string, content binary"),
        "landing_files": spark.createDataFrame([("/" + n, n, 9, dt.datetime(2026, 12, 30)) for n in names], "path string, file_name string, length bigint, modified timestamp"),
        "processed_files": spark.createDataFrame([], "filename string, ts timestamp"),
    }
    empty = {k: spark.createDataFrame([], FACT_SCHEMAS[k]) for k in ("conv_events", "rich_events")}
    for name, table in {**tables, **empty}.items():
        table.write.parquet(f"{scratch_dir}/late/{name}.parquet")
    one = spark.range(1).selectExpr(
        "'u' UserID", "'e2' EventID", "1Y EventTypeID", "TIMESTAMP_NTZ'2026-12-28 01:00:00' EventDate", "1 CampaignID", "2 SiteID",
        "3 EntityID", "4 PlacementID", "'x' IP", "7 AdvertiserID", "'' Referrer", "'Std_Unknown' advertiser_table", "DATE'2026-12-28' event_date",
    )
    one.write.parquet(f"{scratch_dir}/late/std_events.parquet")
    got = sorted(tuple(r) for r in late_row_backfill_days(spark, scratch_dir + "/late").collect())
    late = dt.date(2026, 12, 28)
    assert got == [(dt.date(2026, 12, 29), late, 1, 1), (dt.date(2026, 12, 30), late, 1, 2)]


def test_rows_without_a_wanted_key_go_before_any_shuffle(spark):
    rows = spark.createDataFrame([("a", 1), ("a", 2), ("b", 1), (None, 1)], "u string, n int")
    kept = prefilter(rows, spark.createDataFrame([("a", 1), ("a", 1), (None, 1), ("b", 2)], "u string, n int"), ["u", "n"])
    assert [tuple(r) for r in kept.collect()] == [("a", 1)]
