"""Dimension ("Match") files: ID-to-name tables whose schema comes from each file's header.

Values are quoted, may carry a byte-order mark or the trade-mark sign, and are split on every
comma, so a quoted comma breaks a row; such a file is refused whole.  A column is an integer
when its name starts with 'ID' (case-sensitive), otherwise text of at most 255 characters.
Dimension files are few and small next to the event feeds, but every step here is still a
DataFrame transformation so no file passes through the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedyard.functions.coerce import leading_integer_sql
from feedyard.functions.text import (
    advertiser_table_name,
    clean_match_text_sql,
    drop_trailing_cr_sql,
    match_table_name_sql,
)
from feedyard.operators.files import loadable_of_kind, with_file_date
from feedyard.operators.joins import DEFAULT_BROADCAST_BYTES, bounded_broadcast
from feedyard.schemas import INT32

TEXT_WIDTH = 255
FALLBACK_TABLE = "Std_Unknown"


def loadable_match_lines(match_lines: DataFrame) -> DataFrame:
    """Lines of dimension files the loader reads: names starting 'MM', not City files."""
    return loadable_of_kind(match_lines, "Match")


def _split(match_lines: DataFrame) -> DataFrame:
    clean = clean_match_text_sql(drop_trailing_cr_sql("line"))
    return match_lines.selectExpr(
        "*", f"split({clean}, ',', -1) AS fields", f"{match_table_name_sql('file_name')} AS table_name"
    )


def match_headers(match_lines: DataFrame) -> DataFrame:
    """One row per loadable file: file_name, table_name, header (cleaned column names)."""
    heads = _split(loadable_match_lines(match_lines)).filter(F.col("line_no") == 0)
    return heads.select("file_name", "table_name", F.col("fields").alias("header"))


def column_type(name: str = "column_name"):
    return F.when(F.col(name).startswith("ID"), F.lit("int")).otherwise(F.lit("string"))


def match_table_schemas(match_lines: DataFrame) -> DataFrame:
    """Table name and one (position, column_name, column_type) per header field of each file."""
    heads = match_headers(match_lines)
    return heads.select(
        "file_name", "table_name", F.posexplode("header").alias("pos", "column_name")
    ).select(
        "file_name",
        "table_name",
        (F.col("pos") + 1).cast("int").alias("position"),
        "column_name",
        column_type().alias("column_type"),
    )


def match_data_lines(match_lines: DataFrame, max_broadcast_bytes: int = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """Data lines of loadable files with their file's header and a `fits` flag."""
    heads = match_headers(match_lines).withColumn("__bytes", F.length(F.array_join("header", ",")))
    heads = bounded_broadcast(heads, F.col("__bytes"), max_broadcast_bytes).drop("__bytes", "table_name")
    data = _split(loadable_match_lines(match_lines)).filter(F.col("line_no") > 0)
    joined = data.join(heads, "file_name", "inner")
    return joined.withColumn("fits", F.size("fields") == F.size("header"))


def rejected_match_files(match_lines: DataFrame) -> DataFrame:
    """Files refused whole because some data line's field count differs from the header's."""
    data = match_data_lines(match_lines)
    return (
        data.groupBy("file_name", "table_name")
        .agg(
            F.count(F.when(~F.col("fits"), 1)).alias("bad_lines"),
            F.min(F.when(~F.col("fits"), F.col("line_no"))).alias("first_bad_line"),
        )
        .filter(F.col("bad_lines") > 0)
    )


def accepted_match_lines(match_lines: DataFrame) -> DataFrame:
    """Data lines of files that load: every line fits the header.

    The verdict is a per-file aggregate joined back on file_name (a window over a whole file
    would put each file in one task; the aggregate combines map-side instead).
    """
    data = match_data_lines(match_lines)
    bad_files = data.groupBy("file_name").agg(F.min(F.col("fits").cast("int")).alias("__all_fit"))
    bad_files = bad_files.filter(F.col("__all_fit") == 0).select("file_name")
    return data.join(bad_files, "file_name", "left_anti")


def match_rows_long(match_lines: DataFrame) -> DataFrame:
    """One row per accepted data line and column: the values a dimension table stores, as text."""
    data = accepted_match_lines(match_lines)
    cells = data.select(
        "table_name",
        "file_name",
        "line_no",
        F.posexplode(F.arrays_zip(F.col("header").alias("h"), F.col("fields").alias("v"))).alias("pos", "cell"),
    )
    value = (
        "CASE WHEN startswith(cell.h, 'ID') THEN "
        f"CAST({leading_integer_sql('cell.v', INT32[0], INT32[1], 'BIGINT')} AS STRING) "
        f"ELSE substring(cell.v, 1, {TEXT_WIDTH}) END"
    )
    return cells.selectExpr(
        "table_name",
        "file_name",
        "line_no",
        "CAST(pos + 1 AS INT) AS position",
        "cell.h AS column_name",
        "CASE WHEN startswith(cell.h, 'ID') THEN 'int' ELSE 'string' END AS column_type",
        f"{value} AS value",
    )


def latest_match_rows(match_lines: DataFrame) -> DataFrame:
    """Newest line per table and first-field value, across all snapshots of each dimension."""
    data = accepted_match_lines(match_lines).withColumn("id_value", F.element_at("fields", 1))
    order = F.struct("file_name", "line_no")
    latest = data.groupBy("table_name", "id_value").agg(
        F.max_by(F.struct("file_name", "line_no", "fields"), order).alias("r")
    )
    return latest.select("table_name", "id_value", "r.file_name", "r.line_no", "r.fields")


def dimension_versions(match_lines: DataFrame) -> DataFrame:
    """Versions of each dimension entry: (table_name, id_value, valid_from, valid_to, fields).

    A version begins with the first snapshot (by the date in the file's name) in which the entry has
    other fields than in its snapshot before, and holds until the next one begins; valid_to is exclusive, null for the
    last version.  Files without a date are one snapshot before all others.  Snapshots that lack
    the entry neither end nor begin a version.
    """
    data = with_file_date(accepted_match_lines(match_lines)).withColumn("id_value", F.element_at("fields", 1))
    held = data.groupBy("table_name", "id_value", "file_date").agg(F.max_by("fields", F.struct("file_name", "line_no")).alias("fields"))
    order = Window.partitionBy("table_name", "id_value").orderBy(F.asc_nulls_first("file_date"))
    changed = held.withColumn("__before", F.lag("fields").over(order)).filter("__before IS NULL OR __before <> fields")
    return changed.select(
        "table_name", "id_value", F.col("file_date").alias("valid_from"), F.lead("file_date").over(order).alias("valid_to"), "fields"
    )


def dimension_lookup(match_lines: DataFrame, table: str, wanted: list[str]) -> DataFrame:
    """Current row per id_value of one dimension table, with named columns bound by header.

    Each latest row is bound through the header of the file it came from; a column the header
    lacks is null.
    """
    latest = latest_match_rows(match_lines).filter(F.col("table_name") == table)
    heads = match_headers(match_lines).select("file_name", "header")
    bound = latest.join(heads, "file_name", "left")
    cols = []
    for w in wanted:
        p = F.array_position("header", w).cast("int")
        cols.append(F.when(p > 0, F.try_element_at("fields", p)).alias(w))
    return bound.select("id_value", *cols)


def advertiser_rows(match_lines: DataFrame) -> DataFrame:
    """Advertiser dimension rows with an integer AdvertiserID, bound by header name, with order."""
    data = accepted_match_lines(match_lines).filter(F.col("table_name") == "Advertisers")
    p_id = F.array_position("header", "AdvertiserID").cast("int")
    p_name = F.array_position("header", "AdvertiserName").cast("int")
    id_text = F.trim(F.when(p_id > 0, F.try_element_at("fields", p_id)))
    rows = data.select(
        "file_name",
        "line_no",
        id_text.alias("__id"),
        F.substring(F.when(p_name > 0, F.try_element_at("fields", p_name)), 1, TEXT_WIDTH).alias("AdvertiserName"),
    )
    rows = rows.filter(F.col("__id").rlike(r"^[+-]?\d+\z"))
    return rows.select(F.col("__id").try_cast("int").alias("AdvertiserID"), "AdvertiserName", "file_name", "line_no").filter(
        F.col("AdvertiserID").isNotNull()
    )


def advertiser_map(match_lines: DataFrame) -> DataFrame:
    """AdvertiserID -> current AdvertiserName and its Standard table; the latest row wins."""
    rows = advertiser_rows(match_lines)
    latest = rows.groupBy("AdvertiserID").agg(
        F.max_by("AdvertiserName", F.struct("file_name", "line_no")).alias("AdvertiserName")
    )
    return latest.select(
        "AdvertiserID", "AdvertiserName", advertiser_table_name("AdvertiserName").alias("advertiser_table")
    )


def advertiser_renames(match_lines: DataFrame) -> DataFrame:
    """Advertisers whose name changed between snapshots (each rename starts a new Standard table)."""
    rows = advertiser_rows(match_lines)
    order = F.struct("file_name", "line_no")
    return (
        rows.groupBy("AdvertiserID")
        .agg(
            F.min_by("AdvertiserName", order).alias("first_name"),
            F.max_by("AdvertiserName", order).alias("last_name"),
            F.count_distinct("AdvertiserName").alias("names"),
        )
        .filter(F.col("names") > 1)
    )
