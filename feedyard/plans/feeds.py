"""Jobs over the raw feed text: parsing, rejects, routing, header checks and feed reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedyard.operators import facts
from feedyard.operators.dimensions import advertiser_map as build_advertiser_map
from feedyard.schemas import CONVERSION, RICH, STANDARD
from feedyard.session import ensure_checkpoint_dir
from feedyard.sources.tables import FeedTables
from feedyard.sources.warehouse import Warehouse, scratch_warehouse


def parse_standard_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every valid Standard data line typed into the stored columns, bound by its file's header."""
    t = FeedTables(spark, folder)
    parsed = facts.standard_parsed(t.feed_lines)
    return parsed.filter(F.col("reason").isNull()).select(
        "file_name", "line_no", *STANDARD.names, F.to_date("EventDate").alias("event_date")
    )


def feed_line_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Every event feed line the loaders refuse, with the first rule it breaks."""
    return facts.all_rejects(FeedTables(spark, folder).feed_lines)


def quarantine_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Data-quality summary of the quarantine: per kind and reason, lines, files and the first example."""
    rejects = facts.all_rejects(FeedTables(spark, folder).feed_lines)
    first = F.min_by(F.struct("file_name", "line_no", "line"), F.struct("file_name", "line_no"))
    g = rejects.groupBy("kind", "reason").agg(
        F.count(F.lit(1)).alias("lines"), F.count_distinct("file_name").alias("files"), first.alias("__first")
    )
    return g.select(
        "kind",
        "reason",
        "lines",
        "files",
        F.col("__first.file_name").alias("first_file"),
        F.col("__first.line_no").alias("first_line_no"),
        F.col("__first.line").alias("example_line"),
    )


def rebuilt_standard_rows(t: FeedTables) -> DataFrame:
    """Rows of the Standard table as every Standard file gives them, ignoring the ledger and the store."""
    routed = facts.standard_rows(t.feed_lines, build_advertiser_map(t.match_lines))
    return facts.new_standard_rows(routed, None)


def reload_standard(t: FeedTables, wh: Warehouse) -> DataFrame:
    """Replace the warehouse's Standard table by one rebuilt from every Standard file; returns its rows.

    Reads use the old table until the new one is complete, so a reload that stops halfway changes nothing.
    """
    ensure_checkpoint_dir(t.spark)
    rows = rebuilt_standard_rows(t).checkpoint()
    wh.replace("std_events", rows.drop("file_name", "line_no"))
    return rows


def full_reload_standard(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the Standard table into a fresh warehouse and return its rows with their source lines."""
    t = FeedTables(spark, folder)
    return reload_standard(t, scratch_warehouse(spark, t))


def daily_advertiser_events(spark: SparkSession, folder: str) -> DataFrame:
    """Impressions, clicks and other events per advertiser table and day, from the raw feed."""
    rows = rebuilt_standard_rows(FeedTables(spark, folder))
    return rows.groupBy("advertiser_table", "event_date").agg(
        F.count(F.when(F.col("EventTypeID") == 1, 1)).alias("impressions"),
        F.count(F.when(F.col("EventTypeID") == 2, 1)).alias("clicks"),
        F.count(F.when(~F.col("EventTypeID").isin(1, 2), 1)).alias("other_events"),
    )


# Reference SQL (DuckDB dialect) for the Standard parse and the raw-feed daily counts, written
# independently of the Spark expressions above, over tables registered under their names.

def duck_int_sql(v: str, lo: int, hi: int, t: str) -> str:
    prefix = f"trim(regexp_extract({v}, '^\\s*[+-]?[0-9]*([.][0-9]?)?', 0))"
    return f"CAST(least(greatest(coalesce(round(TRY_CAST({prefix} AS DOUBLE)), 0), {lo}), {hi}) AS {t})"


def _duck_decimal(v: str) -> str:
    prefix = f"trim(regexp_extract({v}, '^\\s*[+-]?[0-9]*([.][0-9]{{0,5}})?', 0))"
    m = f"TRY_CAST({prefix} AS DOUBLE)"
    return (
        f"CASE WHEN {m} IS NULL THEN CAST(0 AS DECIMAL(19,4)) WHEN {m} >= 1e15 THEN CAST(999999999999999.9999 AS DECIMAL(19,4)) "
        f"WHEN {m} <= -1e15 THEN CAST(-999999999999999.9999 AS DECIMAL(19,4)) "
        f"ELSE CAST(round(TRY_CAST({prefix} AS DECIMAL(38,5)), 4) AS DECIMAL(19,4)) END"
    )


def _duck_ts(v: str) -> str:
    parts = f"regexp_extract_all({v}, '[0-9]+')"
    return (
        f"CASE WHEN regexp_full_match({v}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}} [0-9]{{1,2}}:[0-9]{{1,2}}:[0-9]{{1,2}} [AaPp][Mm]') "
        f"AND CAST({parts}[4] AS INT) BETWEEN 1 AND 12 AND CAST({parts}[5] AS INT) < 60 AND CAST({parts}[6] AS INT) < 60 "
        f"THEN TRY_CAST(printf('%04d-%02d-%02d %02d:%02d:%02d', CAST({parts}[3] AS INT), CAST({parts}[1] AS INT), "
        f"CAST({parts}[2] AS INT), CAST({parts}[4] AS INT) % 12 + CASE WHEN upper(right({v}, 2)) = 'PM' THEN 12 ELSE 0 END, "
        f"CAST({parts}[5] AS INT), CAST({parts}[6] AS INT)) AS TIMESTAMP) END"
    )


_DUCK_TYPES = {"tinyint": "TINYINT", "int": "INTEGER"}
KIND_FILES_SQL = {
    "Standard": "contains(file_name, 'Standard')",
    "Rich": "NOT contains(file_name, 'Standard') AND contains(file_name, 'Rich') AND suffix(file_name, 'csv')",
    "Conversion": "NOT contains(file_name, 'Standard') AND NOT contains(file_name, 'Rich') "
    "AND contains(file_name, 'Conversion') AND suffix(file_name, 'csv')",
}
APOSTROPHE_SQL = "''''"  # the SQL literal holding one apostrophe


def duck_parse_sql(kind, valid_only: bool, raw_fields: bool = False) -> str:
    """DuckDB statement typing the data lines of one feed kind: the rejected lines with their
    reason, or (with `valid_only`) the valid rows with file_name, line_no and the stored columns."""
    names = kind.names
    raw = ",\n       ".join(
        f"CASE WHEN list_position(header, '{n}') > 0 AND list_position(header, '{n}') <= len(fields) "
        f"THEN fields[list_position(header, '{n}')] END AS r_{n}"
        for n in names
    )
    typed = []
    for c in kind.columns:
        v = f"r_{c.name}"
        if c.kind == "string":
            e = f"left({v}, {c.width})"
        elif c.kind == "referrer":
            e = f"left(regexp_extract(replace({v}, {APOSTROPHE_SQL}, ''), '^[^?;]*', 0), {c.width})"
        elif c.kind == "int":
            e = duck_int_sql(v, c.lo, c.hi, _DUCK_TYPES[c.spark_type.simpleString()])
        elif c.kind == "decimal":
            e = _duck_decimal(v)
        else:
            e = _duck_ts(v)
        typed.append(f"{e} AS {c.name}")
    missing = " OR ".join(f"r_{n} IS NULL" for n in names)
    text = f"replace(d.clean, {APOSTROPHE_SQL}, '')" if kind.strip_all_apostrophes else "d.clean"
    adv = (
        "WHEN NOT coalesce(regexp_full_match(r_AdvertiserID, '\\s*[+-]?[0-9]+\\s*'), false) THEN 'bad_advertiser' "
        if kind.check_advertiser
        else ""
    )
    reason = (
        "CASE WHEN too_many THEN 'too_many_fields' WHEN missing THEN 'missing_field' "
        f"WHEN {kind.time_column} IS NULL THEN 'bad_timestamp' {adv}END"
    )
    out_cols = "file_name, line_no, " + ", ".join(names)
    if raw_fields:
        out_cols += ", " + ", ".join(f"r_{n}" for n in names)
    tail = (
        f"SELECT {out_cols} FROM t WHERE reason IS NULL"
        if valid_only
        else f"SELECT file_name, line_no, '{kind.name}' AS kind, line, reason FROM t WHERE reason IS NOT NULL"
    )
    return f"""
WITH f AS (
  SELECT file_name, line_no, line,
         CASE WHEN suffix(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS clean
  FROM feed_lines
  WHERE NOT (suffix(file_name, 'done') OR file_name = 'info' OR contains(file_name, 'test'))
    AND NOT contains(file_name, 'Match') AND {KIND_FILES_SQL[kind.name]}),
h AS (SELECT file_name, string_split(regexp_replace(clean, '^\\x{{FEFF}}', ''), ',') AS header FROM f WHERE line_no = 0),
d AS (SELECT f.* FROM f WHERE line_no > 0),
s AS (SELECT d.file_name, d.line_no, d.line, string_split({text}, ',') AS fields, h.header
      FROM d LEFT JOIN h USING (file_name)),
r AS (SELECT file_name, line_no, line, coalesce(len(fields) > len(header), false) AS too_many,
       {raw}
      FROM s),
v AS (SELECT *, ({missing}) AS missing, {", ".join(typed)} FROM r),
t AS (SELECT *, {reason} AS reason FROM v)
{tail}
"""


def _duck_parse_standard() -> str:
    base = duck_parse_sql(STANDARD, valid_only=True)
    return f"SELECT *, CAST(EventDate AS DATE) AS event_date FROM ({base})"


PARSE_STANDARD_LINES_SQL = _duck_parse_standard()

def kept_standard_sql(pending_only: bool) -> str:
    """Rows a Standard load keeps: parsed, routed by the newest advertiser row, first per key;
    for a pending-only load, files not in the ledger and keys not already stored."""
    pending = "WHERE file_name NOT IN (SELECT filename FROM processed_files)" if pending_only else ""
    stored = (
        "AND NOT EXISTS (SELECT 1 FROM std_events s WHERE s.advertiser_table = firsts.advertiser_table "
        "AND lower(rtrim(s.EventID)) = lower(rtrim(firsts.EventID)) AND s.EventDate = firsts.EventDate)"
        if pending_only
        else ""
    )
    return f"""
WITH p AS (SELECT * FROM ({PARSE_STANDARD_LINES_SQL}) {pending}),
m AS (
  SELECT file_name, line_no, string_split(replace(replace(replace(regexp_replace(line, '\\r$', ''),
         chr(65279), ''), '"', ''), chr(8482), ''), ',') AS fields
  FROM match_lines
  WHERE prefix(file_name, 'MM') AND NOT contains(file_name, 'CityMatchFile') AND contains(file_name, 'Match')
    AND NOT (suffix(file_name, 'done') OR contains(file_name, 'test'))
    AND regexp_replace(replace(file_name, 'MM_CLD_Match_', ''), 'Match[fF]ile.*', '') = 'Advertisers'),
mh AS (SELECT file_name, fields AS header FROM m WHERE line_no = 0),
md AS (SELECT m.file_name, m.line_no, m.fields, mh.header FROM m JOIN mh USING (file_name) WHERE m.line_no > 0),
ok AS (SELECT file_name FROM md GROUP BY 1 HAVING bool_and(len(fields) = len(header))),
a AS (
  SELECT TRY_CAST(trim(fields[list_position(header, 'AdvertiserID')]) AS INTEGER) AS AdvertiserID,
         left(fields[list_position(header, 'AdvertiserName')], 255) AS name, file_name, line_no
  FROM md WHERE file_name IN (SELECT file_name FROM ok)
    AND regexp_full_match(trim(fields[list_position(header, 'AdvertiserID')]), '[+-]?[0-9]+')),
amap AS (SELECT AdvertiserID, 'Std_' || replace(arg_max(name, (file_name, line_no)), ' ', '_') AS advertiser_table
         FROM a WHERE AdvertiserID IS NOT NULL GROUP BY 1),
routed AS (
  SELECT p.*, coalesce(amap.advertiser_table,
                       (SELECT advertiser_table FROM amap WHERE AdvertiserID = 0), 'Std_Unknown') AS advertiser_table
  FROM p LEFT JOIN amap USING (AdvertiserID)),
firsts AS (
  SELECT *, row_number() OVER (PARTITION BY advertiser_table, lower(rtrim(EventID)), EventDate
                               ORDER BY file_name, line_no) AS rn
  FROM routed)
SELECT UserID, EventID, EventTypeID, EventDate, CampaignID, SiteID, EntityID, PlacementID, IP, AdvertiserID,
       Referrer, advertiser_table, event_date, file_name, line_no
FROM firsts WHERE rn = 1 {stored}
"""


FULL_RELOAD_STANDARD_SQL = kept_standard_sql(pending_only=False)

FEED_LINE_REJECTS_SQL = " UNION ALL ".join(
    f"({duck_parse_sql(k, valid_only=False)})" for k in (STANDARD, CONVERSION, RICH)
)

DAILY_ADVERTISER_EVENTS_SQL = f"""
SELECT advertiser_table, event_date,
       count(*) FILTER (WHERE EventTypeID = 1) AS impressions,
       count(*) FILTER (WHERE EventTypeID = 2) AS clicks,
       count(*) FILTER (WHERE EventTypeID NOT IN (1, 2)) AS other_events
FROM ({FULL_RELOAD_STANDARD_SQL}) GROUP BY 1, 2
"""

QUARANTINE_SUMMARY_SQL = f"""
SELECT kind, reason, count(*) AS lines, count(DISTINCT file_name) AS files,
       arg_min(file_name, (file_name, line_no)) AS first_file, arg_min(line_no, (file_name, line_no)) AS first_line_no,
       arg_min(line, (file_name, line_no)) AS example_line
FROM ({FEED_LINE_REJECTS_SQL}) GROUP BY 1, 2
"""
