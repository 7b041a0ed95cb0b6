"""Jobs over the dimension ("Match") files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedyard.operators import dimensions as dims
from feedyard.operators.files import unrecorded
from feedyard.plans.feeds import duck_int_sql
from feedyard.plans.files import FILE_DATE_SQL
from feedyard.session import ensure_checkpoint_dir
from feedyard.sources.tables import FeedTables
from feedyard.sources.warehouse import Warehouse, scratch_warehouse


def advertiser_map(spark: SparkSession, folder: str) -> DataFrame:
    """Advertiser ID to its newest name and Standard table, from every advertiser dimension file."""
    return dims.advertiser_map(FeedTables(spark, folder).match_lines)


def match_table_schemas(spark: SparkSession, folder: str) -> DataFrame:
    """Table name and per-column type of every loadable dimension file, from its header."""
    return dims.match_table_schemas(FeedTables(spark, folder).match_lines)


def latest_match_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The newest line per dimension table and first-field value, across all snapshots."""
    return dims.latest_match_rows(FeedTables(spark, folder).match_lines)


def dimension_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of every dimension entry with the period it held, so that old events can take the names of their time."""
    return dims.dimension_versions(FeedTables(spark, folder).match_lines)


def rejected_match_files(spark: SparkSession, folder: str) -> DataFrame:
    """Dimension files refused whole because some line's field count differs from the header's."""
    return dims.rejected_match_files(FeedTables(spark, folder).match_lines)


def advertiser_renames(spark: SparkSession, folder: str) -> DataFrame:
    """Advertisers whose name changed between snapshots, with first and last name."""
    return dims.advertiser_renames(FeedTables(spark, folder).match_lines)


def append_dimensions(wh: Warehouse, rows_long: DataFrame) -> None:
    """Write each dimension table wide, typed by its header; files already stored are skipped."""
    # one row per dimension table and column: a handful per run, fetched once
    layouts = (
        rows_long.groupBy("table_name", "column_name")
        .agg(F.max("column_type").alias("column_type"), F.min("position").alias("p"))
        .orderBy("table_name", "p")
        .collect()
    )
    tables: dict[str, list] = {}
    for r in layouts:
        tables.setdefault(r["table_name"], []).append(r)
    # the rows of all tables are put together in one shuffle
    cells = F.map_from_entries(F.collect_list(F.struct("column_name", "value")))
    wide = rows_long.groupBy("table_name", "file_name", "line_no").agg(cells.alias("cells")).checkpoint()
    for table, cols in tables.items():
        part = wide.filter(F.col("table_name") == table)
        stored = wh.dimension(table)
        if stored is not None:
            part = part.join(stored.select("file_name").distinct(), "file_name", "left_anti")
        values = [
            F.col("cells")[c["column_name"]].cast(c["column_type"]).alias(c["column_name"]) for c in cols
        ]
        wh.append_dimension(table, part.select("file_name", "line_no", *values))


def load_dimensions(wh: Warehouse, match_lines: DataFrame) -> DataFrame:
    """Load the dimension files that the ledger lacks into one table each; returns the loaded cells.

    A table is created when its first rows arrive, so an empty file creates none.  Files are recorded
    after their rows, as `loaded`, or as `rejected` if a line does not fit the header.
    """
    ensure_checkpoint_dir(wh.spark)
    pending = unrecorded(dims.loadable_match_lines(match_lines), wh.ledger()).checkpoint()
    cells = dims.match_rows_long(pending).checkpoint()
    append_dimensions(wh, cells)
    refused = dims.rejected_match_files(pending).select("file_name", F.lit("rejected").alias("refused"))
    files = pending.select("file_name").distinct().join(refused, "file_name", "left")
    wh.append(
        "processed_files",
        files.select(
            F.col("file_name").alias("filename"),
            F.current_timestamp().alias("ts"),
            F.lit("Match").alias("kind"),
            F.coalesce("refused", F.lit("loaded")).alias("status"),
        ),
    )
    return cells


def load_match_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Load the pending dimension files into a fresh warehouse; the cells it appended, one row per line and column."""
    t = FeedTables(spark, folder)
    return load_dimensions(scratch_warehouse(spark, t), t.match_lines)


# Reference SQL (DuckDB dialect) for the dimension jobs, over tables registered under their names.

_MATCH_LINES_SQL = """
SELECT file_name, line_no,
       string_split(replace(replace(replace(CASE WHEN suffix(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END,
                    chr(65279), ''), '"', ''), chr(8482), ''), ',') AS fields,
       regexp_replace(replace(file_name, 'MM_CLD_Match_', ''), 'Match[fF]ile.*', '') AS table_name
FROM match_lines
WHERE prefix(file_name, 'MM') AND NOT contains(file_name, 'CityMatchFile') AND contains(file_name, 'Match')
  AND NOT (suffix(file_name, 'done') OR contains(file_name, 'test') OR file_name = 'info')
"""

_ACCEPTED_SQL = f"""
WITH m AS ({_MATCH_LINES_SQL}),
h AS (SELECT file_name, fields AS header FROM m WHERE line_no = 0),
d AS (SELECT m.*, h.header FROM m JOIN h USING (file_name) WHERE m.line_no > 0),
ok AS (SELECT file_name FROM d GROUP BY 1 HAVING bool_and(len(fields) = len(header)))
SELECT * FROM d WHERE file_name IN (SELECT file_name FROM ok)
"""

MATCH_TABLE_SCHEMAS_SQL = f"""
WITH m AS ({_MATCH_LINES_SQL})
SELECT file_name, table_name, CAST(generate_subscripts(fields, 1) AS INTEGER) AS position, unnest(fields) AS column_name,
       CASE WHEN prefix(unnest(fields), 'ID') THEN 'int' ELSE 'string' END AS column_type
FROM m WHERE line_no = 0
"""

REJECTED_MATCH_FILES_SQL = f"""
WITH m AS ({_MATCH_LINES_SQL}),
h AS (SELECT file_name, fields AS header FROM m WHERE line_no = 0)
SELECT m.file_name, any_value(m.table_name) AS table_name, count(*) AS bad_lines, min(m.line_no) AS first_bad_line
FROM m JOIN h USING (file_name) WHERE m.line_no > 0 AND len(m.fields) <> len(h.header)
GROUP BY 1
"""

LATEST_MATCH_ROWS_SQL = f"""
SELECT table_name, fields[1] AS id_value, arg_max(file_name, (file_name, line_no)) AS file_name,
       arg_max(line_no, (file_name, line_no)) AS line_no, arg_max(fields, (file_name, line_no)) AS fields
FROM ({_ACCEPTED_SQL}) GROUP BY 1, 2
"""

DIMENSION_HISTORY_SQL = f"""
WITH held AS (
  SELECT table_name, fields[1] AS id_value, {FILE_DATE_SQL} AS snapshot, arg_max(fields, (file_name, line_no)) AS fields
  FROM ({_ACCEPTED_SQL}) GROUP BY ALL),
changed AS (
  SELECT *, lag(fields) OVER (PARTITION BY table_name, id_value ORDER BY snapshot NULLS FIRST) AS before FROM held
  QUALIFY before IS NULL OR before <> fields)
SELECT table_name, id_value, snapshot AS valid_from,
       lead(snapshot) OVER (PARTITION BY table_name, id_value ORDER BY snapshot NULLS FIRST) AS valid_to, fields
FROM changed
"""

_ADVERTISER_ROWS_SQL = f"""
SELECT TRY_CAST(trim(fields[list_position(header, 'AdvertiserID')]) AS INTEGER) AS AdvertiserID,
       left(fields[list_position(header, 'AdvertiserName')], 255) AS AdvertiserName, file_name, line_no
FROM ({_ACCEPTED_SQL})
WHERE table_name = 'Advertisers' AND regexp_full_match(trim(fields[list_position(header, 'AdvertiserID')]), '[+-]?[0-9]+')
  AND TRY_CAST(trim(fields[list_position(header, 'AdvertiserID')]) AS INTEGER) IS NOT NULL
"""

ADVERTISER_MAP_SQL = f"""
SELECT AdvertiserID, arg_max(AdvertiserName, (file_name, line_no)) AS AdvertiserName,
       'Std_' || replace(arg_max(AdvertiserName, (file_name, line_no)), ' ', '_') AS advertiser_table
FROM ({_ADVERTISER_ROWS_SQL}) GROUP BY 1
"""

ADVERTISER_RENAMES_SQL = f"""
SELECT AdvertiserID, arg_min(AdvertiserName, (file_name, line_no)) AS first_name,
       arg_max(AdvertiserName, (file_name, line_no)) AS last_name, count(DISTINCT AdvertiserName) AS names
FROM ({_ADVERTISER_ROWS_SQL}) GROUP BY 1 HAVING count(DISTINCT AdvertiserName) > 1
"""


def dimension_lookup_sql(table: str, wanted: list[str]) -> str:
    """Current row per id_value of one dimension table, named columns bound by their file's header."""
    cols = ", ".join(
        f"CASE WHEN list_position(h.fields, '{w}') > 0 THEN l.fields[list_position(h.fields, '{w}')] END AS {w}" for w in wanted
    )
    return f"""
SELECT l.id_value, {cols}
FROM ({LATEST_MATCH_ROWS_SQL}) l
JOIN (SELECT file_name, fields FROM ({_MATCH_LINES_SQL}) WHERE line_no = 0) h USING (file_name)
WHERE l.table_name = '{table}'
"""


def _load_match_tables_sql() -> str:
    value = duck_int_sql("fields[pos]", -2147483648, 2147483647, "BIGINT")
    return f"""
WITH a AS (SELECT * FROM ({_ACCEPTED_SQL}) WHERE file_name NOT IN (SELECT filename FROM processed_files)),
e AS (SELECT table_name, file_name, line_no, fields, header, generate_subscripts(fields, 1) AS pos FROM a)
SELECT table_name, file_name, line_no, CAST(pos AS INTEGER) AS position, header[pos] AS column_name,
       CASE WHEN prefix(header[pos], 'ID') THEN 'int' ELSE 'string' END AS column_type,
       CASE WHEN prefix(header[pos], 'ID') THEN CAST({value} AS VARCHAR) ELSE left(fields[pos], 255) END AS value
FROM e
"""


LOAD_MATCH_TABLES_SQL = _load_match_tables_sql()
