"""The warehouse: Parquet tables under one root, optionally layered over a read-only seed.

Tables (directories under `root`):

- `std_events`      Standard facts, partitioned by `event_date`
- `conv_events`     Conversion facts
- `rich_events`     Rich-media facts
- `match_<Table>`   one dimension table per match-file family, schema from the header
- `processed_files` the ledger: filename, ts, kind, status
- `rejects`         quarantined feed lines: file_name, line_no, kind, line, reason
- `ingested`        feed lines that a stream has loaded: kind, file_name, line_no
- `refused_files`   archives and members that could not be loaded, with the reason
- `expired_files`   raw landing files that the retention rule gives up, for the storage to delete
- `keys/<table>`    stored keys in hash buckets (see `feedyard.sources.keys`)
- `retention`       expiry marks: table_name, keep_from, as_of
- `switches`        names of the folders that replaced a table's own

A seed folder (`FeedTables`) holds tables an earlier system wrote; reads return the seed's rows
together with this root's appended rows, and writes only ever go to this root.  Nothing is
ever deleted: retention is a mark that every read of `std_events` applies as a day filter,
which prunes whole `event_date` partitions at the scan.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, StructField, StructType, TimestampType

from feedyard.operators.files import with_file_date
from feedyard.schemas import CONVERSION, RICH, STANDARD
from feedyard.session import ensure_checkpoint_dir
from feedyard.sources.tables import SWITCHES, FeedTables, hadoop_path, path_exists, switched_folder

LEDGER_SCHEMA = StructType(
    [
        StructField("filename", StringType()),
        StructField("ts", TimestampType()),
        StructField("kind", StringType()),
        StructField("status", StringType()),
    ]
)
# tables of feed lines, partitioned by `delivered`, the date in the lines' file name
SOURCE_LINE_SCHEMAS = {
    "rejects": "file_name string, line_no bigint, kind string, line string, reason string, delivered date",
    "ingested": "kind string, file_name string, line_no bigint, delivered date",
}
# lists of files; their first two columns tell the rows apart
FILE_LIST_SCHEMAS = {
    "refused_files": "archive_name string, member_name string, reason string",
    "expired_files": "path string, file_name string, file_date date",
}
RETENTION_SCHEMA = StructType(
    [StructField("table_name", StringType()), StructField("keep_from", DateType()), StructField("as_of", DateType())]
)


def _fact_schema(kind, extra: list[StructField]) -> StructType:
    return StructType([StructField(c.name, c.spark_type) for c in kind.columns] + extra)


FACT_SCHEMAS = {
    "std_events": _fact_schema(
        STANDARD, [StructField("advertiser_table", StringType()), StructField("event_date", DateType())]
    ),
    "conv_events": _fact_schema(CONVERSION, []),
    "rich_events": _fact_schema(RICH, []),
}


class Warehouse:
    def __init__(self, spark: SparkSession, root: str, seed: FeedTables | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.seed = seed

    def path(self, table: str) -> str:
        return f"{self.root}/{switched_folder(self.spark, self.root, table) or table}"

    def exists(self, table: str) -> bool:
        return path_exists(self.spark, self.path(table))

    def _own(self, table: str, schema) -> DataFrame:
        if self.exists(table):
            return self.spark.read.schema(schema).parquet(self.path(table)) if schema is not None else self.spark.read.parquet(
                self.path(table)
            )
        return self.spark.createDataFrame([], schema)

    def facts(self, table: str) -> DataFrame:
        """A fact table: seed rows (if any) plus appended rows; std_events minus expired days."""
        schema = FACT_SCHEMAS[table]
        own = self._own(table, schema).select(*schema.names)
        if self.seed is not None and switched_folder(self.spark, self.root, table) is None:
            own = self.seed.read(table).select(*schema.names).unionByName(own)
        if table == "std_events":
            keep_from = self.keep_from("std_events")
            if keep_from is not None:
                own = own.filter(F.col("event_date") >= F.lit(keep_from))
        return own

    def ledger(self) -> DataFrame:
        own = self._own("processed_files", LEDGER_SCHEMA)
        if self.seed is not None:
            seed = self.seed.processed_files.select(
                "filename", "ts", F.lit(None).cast("string").alias("kind"), F.lit(None).cast("string").alias("status")
            )
            own = seed.unionByName(own)
        return own

    def rejects(self) -> DataFrame:
        return self.source_lines("rejects")

    def source_lines(self, table: str, files: DataFrame | None = None) -> DataFrame:
        """Rows of `rejects` or `ingested`; given `files` (file_name), only of days on which these were delivered."""
        rows = self._own(table, SOURCE_LINE_SCHEMAS[table])
        if files is not None and self.exists(table):
            # a year has 366 delivery dates
            days = [r[0] for r in with_file_date(files.select("file_name")).select("file_date").distinct().collect()]
            wanted = F.col("delivered").isin([d for d in days if d is not None])
            rows = rows.filter(wanted | F.col("delivered").isNull() if None in days else wanted)
        return rows.drop("delivered")

    def file_list(self, table: str) -> DataFrame:
        """Rows of `refused_files` or `expired_files`."""
        return self._own(table, FILE_LIST_SCHEMAS[table])

    def keep_from(self, table: str) -> dt.date | None:
        if not self.exists("retention"):
            return None
        row = self._own("retention", RETENTION_SCHEMA).filter(F.col("table_name") == table).agg(F.max("keep_from")).first()
        return row[0]

    def dimension(self, table: str) -> DataFrame | None:
        name = f"match_{table}"
        # files differ in their columns; a column that a later file added is null in earlier rows
        return self.spark.read.option("mergeSchema", "true").parquet(self.path(name)) if self.exists(name) else None

    # --- writes (append only) ---

    def replace(self, table: str, df: DataFrame) -> None:
        """Write `df` as the table's new content; reads go on with the old one until it is complete.

        The new rows go to a folder of their own, and a switch names it once they are all there.  The old
        folder stays for the storage's own lifecycle rules.
        """
        number = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%d%H%M%S%f")
        folder = f"{table}-{number}"
        self._write(table, df, f"{self.root}/{folder}")
        fs, mark = hadoop_path(self.spark, f"{self.root}/{SWITCHES}/{table}={number}={folder}")
        fs.create(mark, False).close()

    def append(self, table: str, df: DataFrame) -> None:
        self._write(table, df, self.path(table))

    def append_source_lines(self, table: str, rows: DataFrame, files: DataFrame) -> None:
        """Append `rows` to `rejects` or `ingested` where it lacks their file and line.

        `files` (file_name) names at least the files of `rows`.
        """
        held = self.source_lines(table, files).select("file_name", "line_no")
        self.append(table, rows.join(held, ["file_name", "line_no"], "left_anti"))

    def append_file_list(self, table: str, rows: DataFrame) -> None:
        """Append `rows` to `refused_files` or `expired_files` where it lacks them."""
        held = self.file_list(table)
        same = [rows[c].eqNullSafe(held[c]) for c in held.columns[:2]]
        self.append(table, rows.select(*held.columns).join(held, same, "left_anti"))

    def _write(self, table: str, df: DataFrame, path: str) -> None:
        writer = df.write.mode("append")
        if table == "std_events":
            # rows are gathered by day, small days together in one task and large days split over
            # several, so a run adds few files per day; within a day they are sorted by advertiser,
            # so Parquet min/max statistics skip other advertisers
            df = df.hint("rebalance", "event_date").sortWithinPartitions("event_date", "advertiser_table")
            writer = df.write.mode("append").option("maxRecordsPerFile", 5_000_000).partitionBy("event_date")
        elif table in SOURCE_LINE_SCHEMAS:
            df = with_file_date(df).withColumnRenamed("file_date", "delivered").hint("rebalance", "delivered")
            writer = df.write.mode("append").partitionBy("delivered")
        writer.parquet(path)

    def append_dimension(self, table: str, df: DataFrame) -> None:
        df.write.mode("append").parquet(self.path(f"match_{table}"))

    def mark_retention(self, table: str, keep_from: dt.date, as_of: dt.date) -> None:
        row = self.spark.createDataFrame([(table, keep_from, as_of)], RETENTION_SCHEMA)
        row.write.mode("append").parquet(self.path("retention"))


def scratch_warehouse(spark: SparkSession, seed: FeedTables) -> Warehouse:
    """A fresh warehouse in the shared checkpoint folder that continues the seed's stored tables."""
    return Warehouse(spark, f"{ensure_checkpoint_dir(spark).rstrip('/')}/warehouse-{uuid.uuid4().hex}", seed=seed)
