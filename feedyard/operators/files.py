"""Feed file selection: kinds, loadability, the processed-files ledger and file dates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedyard.functions.sql import ident
from feedyard.functions.text import feed_file_date_sql
from feedyard.operators.joins import bounded_broadcast
from feedyard.schemas import KIND_ORDER


def excluded_name_sql(x: str) -> str:
    """Marker files ('...done'), the 'info' listing and anything containing 'test' (case-sensitive)."""
    return f"(endswith({x}, 'done') OR {x} = 'info' OR contains({x}, 'test'))"


def feed_kind_sql(x: str) -> str:
    """First of Match, Standard, Rich, Conversion that the name contains; null for excluded names."""
    whens = " ".join(f"WHEN contains({x}, '{k}') THEN '{k}'" for k in KIND_ORDER)
    return f"CASE WHEN {excluded_name_sql(x)} THEN CAST(NULL AS STRING) {whens} END"


def loadable_sql(x: str, kind: str) -> str:
    """Whether a file of this kind is picked up by its loader (archives of any kind)."""
    plain = (
        f"CASE WHEN {kind} = 'Match' THEN startswith({x}, 'MM') AND NOT contains({x}, 'CityMatchFile') "
        f"WHEN {kind} = 'Standard' THEN true "
        f"WHEN {kind} IN ('Rich', 'Conversion') THEN endswith({x}, 'csv') ELSE false END"
    )
    return f"coalesce({kind} IS NOT NULL AND (endswith({x}, 'zip') OR {plain}), false)"


def feed_kind(name: str = "file_name"):
    return F.expr(feed_kind_sql(ident(name)))


def classify_files(files: DataFrame, name_col: str = "file_name") -> DataFrame:
    """Add `kind` and `loadable` to a listing of files."""
    n = ident(name_col)
    return files.withColumn("kind", F.expr(feed_kind_sql(n))).withColumn("loadable", F.expr(loadable_sql(n, "kind")))


def loadable_of_kind(df: DataFrame, kind: str, name_col: str = "file_name") -> DataFrame:
    """Rows whose file name is a loadable file of `kind`."""
    n = ident(name_col)
    k = feed_kind_sql(n)
    return df.filter(F.expr(f"{k} = '{kind}' AND {loadable_sql(n, repr(kind))}"))


def unrecorded(files: DataFrame, ledger: DataFrame, name_col: str = "file_name") -> DataFrame:
    """Files whose base name is not in the ledger (exact, case-sensitive).

    The ledger grows by one row per delivered file, so this is an anti join that Spark
    broadcasts or shuffles by its own size statistics.
    """
    names = ledger.select(F.col("filename").alias("__recorded")).distinct()
    return files.join(names, F.col(name_col) == F.col("__recorded"), "left_anti")


def unrecorded_lines(lines: DataFrame, ledger: DataFrame) -> DataFrame:
    """Lines of the files that the ledger lacks.

    Only the files' names meet the ledger; the lines stay where they were read, and no task gets a whole file.
    """
    names = unrecorded(lines.select("file_name").distinct(), ledger)
    return lines.join(bounded_broadcast(names, F.length("file_name")), "file_name", "left_semi")


def with_file_date(files: DataFrame, name_col: str = "file_name") -> DataFrame:
    return files.withColumn("file_date", F.expr(feed_file_date_sql(ident(name_col))))
