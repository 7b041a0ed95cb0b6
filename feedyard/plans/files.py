"""Jobs over the landing-folder listing, the processed-files ledger and the zip deliveries."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedyard.functions.sql import lit
from feedyard.functions.text import drop_trailing_cr_sql
from feedyard.operators.files import classify_files, unrecorded, with_file_date
from feedyard.schemas import CONVERSION, FEED_KINDS, RICH, STANDARD
from feedyard.session import ensure_checkpoint_dir
from feedyard.sources.archives import archive_inventory_rows, archive_lines, refused_files
from feedyard.sources.tables import FeedTables
from feedyard.sources.warehouse import scratch_warehouse

RETENTION_DAYS = 180
AS_OF = dt.date(2027, 1, 1)


def classify_feed_files(spark: SparkSession, folder: str) -> DataFrame:
    """Each landing file's feed kind and whether its loader picks it up."""
    files = FeedTables(spark, folder).landing_files
    return classify_files(files).select("path", "file_name", "kind", "loadable")


def pending_files(landing: DataFrame, ledger: DataFrame) -> DataFrame:
    """Loadable landing files whose name the ledger does not hold."""
    loadable = classify_files(landing).filter("loadable")
    return unrecorded(loadable, ledger)


def pending_feed_files(spark: SparkSession, folder: str) -> DataFrame:
    """Loadable landing files whose name the processed-files ledger does not hold."""
    t = FeedTables(spark, folder)
    return pending_files(t.landing_files, t.processed_files).select("path", "file_name", "kind")


def feed_file_dates(spark: SparkSession, folder: str) -> DataFrame:
    """The delivery date each landing file's name carries, in either naming style."""
    return with_file_date(FeedTables(spark, folder).landing_files).select("path", "file_name", "file_date")


def expired_files(landing: DataFrame, as_of: dt.date, days: int = RETENTION_DAYS) -> DataFrame:
    """Files dated strictly before as_of - days, loaded or not; undated files never expire."""
    cutoff = as_of - dt.timedelta(days=days)
    return with_file_date(landing).filter(F.col("file_date") < F.lit(cutoff)).select("path", "file_name", "file_date")


def expired_feed_files(spark: SparkSession, folder: str, as_of: dt.date = AS_OF, days: int = RETENTION_DAYS) -> DataFrame:
    """Landing files dated before as_of minus the retention days, loaded or not (nothing is deleted)."""
    return expired_files(FeedTables(spark, folder).landing_files, as_of, days)


def ledger_status_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every daily run that met a file name and the status it got there, to audit skipped and stopped files.

    A resumed run may log a name several times; its latest entry counts.  Recorded names that no run met have
    one row without a run.
    """
    log = FeedTables(spark, folder).run_log
    starts = log.groupBy("run_id").agg(F.min("logged").alias("run_start"))
    met = log.groupBy("filename", "run_id").agg(
        F.max_by("status", F.struct("logged", "entry_id")).alias("status"), F.count("*").alias("entries")
    )
    runs = Window.partitionBy("filename").orderBy("run_start", "run_id")
    met = met.join(starts, "run_id").withColumn("previous_status", F.lag("status").over(runs))
    ledger = FeedTables(spark, folder).processed_files.select("filename", F.col("ts").alias("recorded"))
    history = met.join(ledger, "filename", "full_outer").withColumn("entries", F.coalesce("entries", F.lit(0)))
    return history.select("filename", "run_id", "run_start", "status", "entries", "previous_status", "recorded")


def landing_daily_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Files, bytes and empty files per delivery date and kind in the landing folder."""
    files = with_file_date(classify_files(FeedTables(spark, folder).landing_files))
    files = files.filter(F.col("file_date").isNotNull() & F.col("kind").isNotNull())
    return files.groupBy("file_date", "kind").agg(
        F.count(F.lit(1)).alias("files"),
        F.sum("length").cast("bigint").alias("bytes"),
        F.count(F.when(F.col("length") == 0, 1)).alias("empty_files"),
        F.max("modified").alias("last_modified"),
    )


def changed_ledgered_files(spark: SparkSession, folder: str) -> DataFrame:
    """Landing files modified after their name was recorded; such files are never reloaded."""
    t = FeedTables(spark, folder)
    ledger = t.processed_files.select(F.col("filename").alias("file_name"), F.col("ts").alias("recorded"))
    joined = t.landing_files.join(ledger, "file_name", "inner")
    return joined.filter(F.col("modified") > F.col("recorded")).select("path", "file_name", "modified", "recorded")


def readable_members(archives: DataFrame) -> DataFrame:
    """Base names of the members of readable archives."""
    inv = archive_inventory_rows(archives)
    return inv.filter(F.col("readable") & F.col("member_name").isNotNull()).select(
        "archive_name", "member_name"
    )


def ledger_orphans(spark: SparkSession, folder: str) -> DataFrame:
    """Ledger rows naming a file that is neither in the landing folder nor inside a readable archive."""
    t = FeedTables(spark, folder)
    present = t.landing_files.select(F.col("file_name").alias("name")).unionByName(
        readable_members(t.feed_archives).select(F.col("member_name").alias("name"))
    ).distinct()
    ledger = t.processed_files.select("filename", "ts")
    return ledger.join(present, ledger["filename"] == present["name"], "left_anti")


def archive_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Per zip delivery: readable, member count, line count and kind."""
    archives = FeedTables(spark, folder).feed_archives
    inv = archive_inventory_rows(archives)
    summary = inv.groupBy("archive_name").agg(
        F.bool_and("readable").alias("readable"),
        F.coalesce(F.max("members"), F.lit(0)).cast("int").alias("members"),
        F.coalesce(F.sum("lines"), F.lit(0)).cast("bigint").alias("lines"),
    )
    # archive kinds come from the name alone, excluded names included
    kind_expr = F.expr(
        "CASE " + " ".join(f"WHEN contains(archive_name, '{k}') THEN '{k}'" for k in ("Match", "Standard", "Rich", "Conversion")) + " END"
    )
    return summary.select("archive_name", "readable", "members", "lines", kind_expr.alias("kind"))


def expand(archives: DataFrame, ledger: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(lines of pending readable archives' unrecorded members, what was left out with reasons).

    What was left out is a member, or a whole unreadable archive where member_name is null.  Each
    archive is opened once.
    """
    ensure_checkpoint_dir(archives.sparkSession)
    lines = archive_lines(unrecorded(archives, ledger, "archive_name")).checkpoint()
    good = lines.filter(F.col("error").isNull() & F.col("line_no").isNotNull()).drop("error")
    good = unrecorded(good, ledger, "member_name")
    return good.select("archive_name", "member_name", "line_no", "line"), refused_files(lines)


def expand_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Feed lines of the members of pending, readable zip deliveries.

    What cannot be read is reported in the `refused_files` of a fresh warehouse, and stays pending.
    """
    t = FeedTables(spark, folder)
    wh = scratch_warehouse(spark, t)
    lines, refused = expand(t.feed_archives, wh.ledger())
    wh.append_file_list("refused_files", refused)
    return lines


def required_columns_sql(kind: str) -> str:
    """SQL array literal of a feed kind's stored column names, in stored order."""
    return "array(" + ", ".join(lit(n) for n in FEED_KINDS[kind].names) + ")"


def feed_header_check(spark: SparkSession, folder: str) -> DataFrame:
    """Each event file's header against its kind's columns: missing, extra, reordered, BOM, CRLF."""
    lines = FeedTables(spark, folder).feed_lines
    heads = classify_files(lines.filter(F.col("line_no") == 0)).filter(F.col("kind").isin(*FEED_KINDS))
    required = "CASE " + " ".join(f"WHEN kind = '{k}' THEN {required_columns_sql(k)}" for k in FEED_KINDS) + " END"
    bom = "﻿"
    heads = heads.selectExpr(
        "file_name",
        "kind",
        f"startswith(line, {lit(bom)}) AS bom",
        f"endswith(line, {lit(chr(13))}) AS crlf",
        f"split(regexp_replace({drop_trailing_cr_sql('line')}, {lit('^' + bom)}, ''), ',', -1) AS header",
        f"{required} AS req",
    )
    return heads.selectExpr(
        "file_name",
        "kind",
        "bom",
        "crlf",
        "filter(req, c -> NOT array_contains(header, c)) AS missing_columns",
        "filter(header, c -> NOT array_contains(req, c)) AS extra_columns",
        "filter(header, c -> array_contains(req, c)) <> filter(req, c -> array_contains(header, c)) AS reordered",
    )


# Reference SQL (DuckDB dialect) for the listing jobs, over tables registered under their names.

_KIND_SQL = """CASE WHEN suffix(file_name, 'done') OR file_name = 'info' OR contains(file_name, 'test') THEN NULL
            WHEN contains(file_name, 'Match') THEN 'Match' WHEN contains(file_name, 'Standard') THEN 'Standard'
            WHEN contains(file_name, 'Rich') THEN 'Rich' WHEN contains(file_name, 'Conversion') THEN 'Conversion' END"""
_LOADABLE_SQL = """coalesce(kind IS NOT NULL AND (suffix(file_name, 'zip')
            OR (kind = 'Match' AND prefix(file_name, 'MM') AND NOT contains(file_name, 'CityMatchFile'))
            OR kind = 'Standard' OR (kind IN ('Rich', 'Conversion') AND suffix(file_name, 'csv'))), false)"""
FILE_DATE_SQL = """TRY_CAST(try_strptime('20' || CASE
              WHEN regexp_matches(replace(replace(file_name, '.csv', ''), '.zip', ''), '_[0-9]{6}$')
                THEN right(replace(replace(file_name, '.csv', ''), '.zip', ''), 6)
              WHEN regexp_matches(replace(replace(file_name, '.csv', ''), '.zip', ''), '[0-9]{6}_[0-9]{2}$')
                THEN left(right(replace(replace(file_name, '.csv', ''), '.zip', ''), 9), 6) END, '%Y%m%d') AS DATE)"""

CLASSIFY_FEED_FILES_SQL = f"""
WITH k AS (SELECT path, file_name, {_KIND_SQL} AS kind FROM landing_files)
SELECT path, file_name, kind, {_LOADABLE_SQL} AS loadable FROM k
"""

PENDING_FEED_FILES_SQL = f"""
WITH k AS (SELECT path, file_name, {_KIND_SQL} AS kind FROM landing_files)
SELECT path, file_name, kind FROM k
WHERE {_LOADABLE_SQL} AND file_name NOT IN (SELECT filename FROM processed_files)
"""

FEED_FILE_DATES_SQL = f"SELECT path, file_name, {FILE_DATE_SQL} AS file_date FROM landing_files"

EXPIRED_FEED_FILES_SQL = f"""
SELECT path, file_name, file_date FROM (SELECT path, file_name, {FILE_DATE_SQL} AS file_date FROM landing_files)
WHERE file_date < DATE '2026-07-05'
"""

LANDING_DAILY_VOLUME_SQL = f"""
WITH k AS (SELECT *, {_KIND_SQL} AS kind, {FILE_DATE_SQL} AS file_date FROM landing_files)
SELECT file_date, kind, count(*) AS files, sum(length) AS bytes, count(*) FILTER (WHERE length = 0) AS empty_files,
       max(modified) AS last_modified
FROM k WHERE file_date IS NOT NULL AND kind IS NOT NULL GROUP BY 1, 2
"""

LEDGER_STATUS_HISTORY_SQL = """
WITH s AS (SELECT run_id, min(logged) AS run_start FROM run_log GROUP BY run_id),
m AS (SELECT filename, run_id, count(*) AS entries, arg_max(status, (logged, entry_id)) AS status FROM run_log GROUP BY ALL),
h AS (SELECT m.*, run_start, lag(status) OVER (PARTITION BY filename ORDER BY run_start, run_id) AS previous_status
      FROM m JOIN s USING (run_id))
SELECT coalesce(h.filename, p.filename) AS filename, run_id, run_start, status, coalesce(entries, 0) AS entries,
       previous_status, p.ts AS recorded
FROM h FULL JOIN processed_files p ON p.filename = h.filename
"""

CHANGED_LEDGERED_FILES_SQL = """
SELECT l.path, l.file_name, l.modified, p.ts AS recorded
FROM landing_files l JOIN processed_files p ON p.filename = l.file_name WHERE l.modified > p.ts
"""

FEED_HEADER_CHECK_SQL = f"""
WITH k AS (SELECT file_name, line, {_KIND_SQL} AS kind FROM feed_lines WHERE line_no = 0),
h AS (
  SELECT file_name, kind, prefix(line, chr(65279)) AS bom, suffix(line, chr(13)) AS crlf,
         string_split(regexp_replace(CASE WHEN suffix(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END,
                                     '^\\x{{FEFF}}', ''), ',') AS header,
         CASE kind
           WHEN 'Standard' THEN {[c for c in STANDARD.names]}
           WHEN 'Conversion' THEN {[c for c in CONVERSION.names]}
           WHEN 'Rich' THEN {[c for c in RICH.names]} END AS req
  FROM k WHERE kind IN ('Standard', 'Conversion', 'Rich'))
SELECT file_name, kind, bom, crlf,
       list_filter(req, lambda c: NOT list_contains(header, c)) AS missing_columns,
       list_filter(header, lambda c: NOT list_contains(req, c)) AS extra_columns,
       list_filter(header, lambda c: list_contains(req, c)) <> list_filter(req, lambda c: list_contains(header, c)) AS reordered
FROM h
"""
