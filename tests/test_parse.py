"""Header-bound parsing, routing and first-wins de-duplication on a small Standard file."""

import datetime as dt

from feedyard.operators import dimensions, facts
from feedyard.operators.parse import parse_feed
from feedyard.schemas import CONVERSION, STANDARD
from tests.feeds import ADV_HEADER, ADV_ROWS, LINES_SCHEMA, STD_HEADER, STD_ROWS, file_lines, reorder

STD = "MM_CLD_Standard_1_240105_01.csv"
ADV = "MM_CLD_Match_AdvertisersMatchFile_240101.csv"


def lines_df(spark, rows):
    return spark.createDataFrame(rows, LINES_SCHEMA)


def test_reasons_and_values(spark):
    parsed = parse_feed(lines_df(spark, file_lines(STD, [STD_HEADER] + STD_ROWS)), STANDARD)
    got = {r["line_no"]: r for r in parsed.collect()}
    assert [got[i]["reason"] for i in range(1, 6)] == [None, None, None, "bad_timestamp", "too_many_fields"]
    assert got[1]["Referrer"] == "http://example.com/a"
    assert got[1]["EventDate"] == dt.datetime(2024, 1, 5)
    assert got[3]["Referrer"] == "http://example.com/on"
    assert got[3]["SiteID"] == 0


def test_column_order_and_line_ends_do_not_matter(spark):
    order = [10, 3, 0, 9, 1, 2, 4, 5, 6, 7, 8]
    a = parse_feed(lines_df(spark, file_lines(STD, [STD_HEADER] + STD_ROWS)), STANDARD)
    b = parse_feed(lines_df(spark, file_lines(STD, reorder(STD_HEADER, STD_ROWS, order), crlf=False)), STANDARD)
    assert sorted(a.select("line_no", "reason").collect()) == sorted(b.select("line_no", "reason").collect())
    cols = ["line_no"] + STANDARD.names
    valid_a = a.filter("reason IS NULL").select(cols).collect()
    assert sorted(valid_a) == sorted(b.filter("reason IS NULL").select(cols).collect())
    assert len(valid_a) == 3


def test_short_row_missing_only_an_unused_column_is_accepted(spark):
    header = STD_HEADER + ",BrowserID"
    rows = ["u-1,e-1,1,1/5/2024 1:00:00 AM,1,2,3,4,10.0.0.1,7,http://x/"]
    parsed = parse_feed(lines_df(spark, file_lines(STD, [header] + rows)), STANDARD)
    assert parsed.first()["reason"] is None


def test_missing_column_and_bad_advertiser(spark):
    header = STD_HEADER.replace(",Referrer", "")
    rows = ["u-1,e-1,1,1/5/2024 1:00:00 AM,1,2,3,4,10.0.0.1,7"]
    assert parse_feed(lines_df(spark, file_lines(STD, [header] + rows)), STANDARD).first()["reason"] == "missing_field"
    rows = ["u-1,e-1,1,1/5/2024 1:00:00 AM,1,2,3,4,10.0.0.1,7x,http://x/"]
    assert parse_feed(lines_df(spark, file_lines(STD, [STD_HEADER] + rows)), STANDARD).first()["reason"] == "bad_advertiser"


def test_routing_and_first_wins(spark):
    lines = lines_df(spark, file_lines(STD, [STD_HEADER] + STD_ROWS))
    amap = dimensions.advertiser_map(lines_df(spark, file_lines(ADV, [ADV_HEADER] + ADV_ROWS)))
    new = facts.new_standard_rows(facts.standard_rows(lines, amap), None).collect()
    by_line = {r["line_no"]: r for r in new}
    assert set(by_line) == {1, 3}
    assert by_line[1]["advertiser_table"] == "Std_Acme_Co"
    assert by_line[3]["advertiser_table"] == "Std_Other"
    assert by_line[3]["AdvertiserID"] == 99


def test_fallback_without_advertiser_zero(spark):
    lines = lines_df(spark, file_lines(STD, [STD_HEADER] + STD_ROWS[2:3]))
    amap = dimensions.advertiser_map(lines_df(spark, file_lines(ADV, [ADV_HEADER] + ADV_ROWS[1:])))
    assert facts.standard_rows(lines, amap).first()["advertiser_table"] == "Std_Unknown"


def test_event_id_case_and_trailing_blank_are_one_key(spark):
    rows = [
        "u-1,E-1,1,1/5/2024 1:00:00 AM,1,2,3,4,10.0.0.1,7,",
        "u-1,e-1 ,1,1/5/2024 1:00:00 AM,1,2,3,4,10.0.0.1,7,",
        "u-1,e-1,1,1/5/2024 1:00:01 AM,1,2,3,4,10.0.0.1,7,",
    ]
    lines = lines_df(spark, file_lines(STD, [STD_HEADER] + rows))
    amap = dimensions.advertiser_map(lines_df(spark, file_lines(ADV, [ADV_HEADER] + ADV_ROWS)))
    new = facts.new_standard_rows(facts.standard_rows(lines, amap), None)
    assert sorted(r["line_no"] for r in new.collect()) == [1, 3]


def test_stored_key_blocks_a_later_delivery(spark):
    header = ",".join(CONVERSION.names)
    base = ["u-1", "c-1", "1/5/2024 1:00:00 AM"] + ["x"] * 18
    first = ",".join(base[:5] + ["10.5"] + base[6:])
    again = ",".join(base[:5] + ["99"] + base[6:])
    day1 = lines_df(spark, file_lines("MM_CLD_Conversion_1_240105_01.csv", [header, first]))
    day2 = lines_df(spark, file_lines("MM_CLD_Conversion_1_240106_01.csv", [header, again.replace("c-1", "C-1")]))
    stored = facts.new_kind_rows(facts.kind_rows(day1, CONVERSION), None, CONVERSION).drop("file_name", "line_no")
    assert facts.new_kind_rows(facts.kind_rows(day2, CONVERSION), stored, CONVERSION).count() == 0


def test_malformed_match_file_is_refused_whole(spark):
    sites = "MM_CLD_Match_SitesMatchFile_240101.csv"
    rows = file_lines(sites, ["SiteID,SiteName", '"1","Fine"', '"2","Acme, Inc"'])
    empty = []
    lines = lines_df(spark, rows + empty)
    refused = dimensions.rejected_match_files(lines).collect()
    assert [(r["file_name"], r["bad_lines"], r["first_bad_line"]) for r in refused] == [(sites, 1, 2)]
    assert dimensions.match_rows_long(lines).count() == 0


def test_match_column_types_use_the_id_prefix(spark):
    lines = lines_df(spark, file_lines("MM_CLD_Match_AdsMatchFile_240101.csv", ["ID,AdvertiserID,Name", '"5","7","x"']))
    types = [r["column_type"] for r in dimensions.match_table_schemas(lines).orderBy("position").collect()]
    assert types == ["int", "string", "string"]


def test_latest_advertiser_name_wins(spark):
    old = file_lines("MM_CLD_Match_AdvertisersMatchFile_240101.csv", [ADV_HEADER, '"7","Old","1","Net"'])
    new = file_lines("MM_CLD_Match_AdvertisersMatchFile_240201.csv", [ADV_HEADER, '"7","New Name","1","Net"'])
    amap = dimensions.advertiser_map(lines_df(spark, old + new)).collect()
    assert [(r["AdvertiserID"], r["advertiser_table"]) for r in amap] == [(7, "Std_New_Name")]
    renames = dimensions.advertiser_renames(lines_df(spark, old + new)).collect()
    assert [(r["first_name"], r["last_name"], r["names"]) for r in renames] == [("Old", "New Name", 2)]
