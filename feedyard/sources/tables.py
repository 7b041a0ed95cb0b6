"""Read the landing-folder extracts and stored tables of one warehouse folder.

A folder holds one Parquet table per name: `feed_lines` and `match_lines` (file_name,
line_no, line), `feed_archives` (archive_name, content), `landing_files` (the folder listing),
`processed_files` (the ledger) and the stored facts `std_events`, `conv_events`,
`rich_events`.  The root of a warehouse can be read the
same way once a daily run has stored its facts there.  Tables are read lazily; filters and projections reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TABLE_NAMES = (
    "feed_lines",
    "match_lines",
    "feed_archives",
    "landing_files",
    "processed_files",
    "run_log",
    "std_events",
    "conv_events",
    "rich_events",
)


SWITCHES = "switches"


def hadoop_path(spark: SparkSession, path: str):
    """(file system, path) of the storage that Spark reads `path` from."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), found


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, found = hadoop_path(spark, path)
    return fs.exists(found)


def switched_folder(spark: SparkSession, root: str, table: str) -> str | None:
    """Folder that the latest switch of a warehouse table names, None if it was never replaced.

    A switch is an empty file `<table>=<number>=<folder>`; it appears at once or not at all.
    """
    fs, marks = hadoop_path(spark, f"{root}/{SWITCHES}")
    if not fs.exists(marks):
        return None
    names = [f.getPath().getName().split("=") for f in fs.listStatus(marks)]
    found = max(((int(n), folder) for t, n, folder in (x for x in names if len(x) == 3) if t == table), default=None)
    return found and found[1]


class FeedTables:
    """Lazy access to the tables of a folder (`<folder>/<name>.parquet`)."""

    def __init__(self, spark: SparkSession, folder: str, suffix: str = ".parquet"):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.suffix = suffix

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}{self.suffix}"

    def read(self, name: str) -> DataFrame:
        """The folder's table, or the one a warehouse in that folder has stored, without expired days."""
        stored = f"{self.folder}/{switched_folder(self.spark, self.folder, name) or name}"
        if path_exists(self.spark, self.path(name)) or not path_exists(self.spark, stored):
            return self.spark.read.parquet(self.path(name))
        table, marks = self.spark.read.parquet(stored), f"{self.folder}/retention"
        if name == "std_events" and path_exists(self.spark, marks):
            keep_from = self.spark.read.parquet(marks).filter(F.col("table_name") == name).agg(F.max("keep_from")).first()[0]
            if keep_from is not None:
                table = table.filter(F.col("event_date") >= F.lit(keep_from))
        return table

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLE_NAMES:
            return self.read(name)
        raise AttributeError(name)
