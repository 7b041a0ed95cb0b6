"""Streaming ingestion of feed lines as files arrive.

The source is a folder into which whole feed files are dropped as Parquet line tables
(file_name, line_no, line); a file is never split across micro-batches because each drop is
one or more complete files.  Every micro-batch runs the same batch operators as the daily job
inside `foreachBatch`.  There is no watermark and no age limit: late rows are loaded like any
other.  De-duplication state lives in the stored tables themselves, not in bounded streaming
state, and every append is insert-if-absent, so replaying a micro-batch after a failure adds
nothing twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedyard.operators import dimensions as dims
from feedyard.operators import facts
from feedyard.operators.files import unrecorded
from feedyard.schemas import CONVERSION, RICH, STANDARD
from feedyard.session import ensure_checkpoint_dir, staged
from feedyard.sources.keys import StoredKeys
from feedyard.sources.warehouse import Warehouse

LINE_SCHEMA = "file_name string, line_no bigint, line string"
# files may arrive with old modification times; none is skipped for its age
NO_AGE_LIMIT = "36500d"


def read_line_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(LINE_SCHEMA).option("maxFileAge", NO_AGE_LIMIT)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def ingest_batch(batch: DataFrame, wh: Warehouse, match_lines: DataFrame, run_ts) -> None:
    """Load one micro-batch of feed lines into the warehouse: facts, quarantine, then the ledger."""
    ensure_checkpoint_dir(wh.spark)
    lines = unrecorded(batch, wh.ledger()).persist()
    try:
        amap = dims.advertiser_map(match_lines)
        parsed = {k.name: staged(facts.parsed_kind(lines, k)) for k in (STANDARD, CONVERSION, RICH)}
        std = facts.new_standard_rows(facts.standard_rows(lines, amap, parsed["Standard"]), wh.facts("std_events"))
        stored_keys = StoredKeys(wh, "conv_events", CONVERSION)
        conv = facts.new_keyed_rows(facts.kind_rows(lines, CONVERSION, parsed["Conversion"]), stored_keys.read(), CONVERSION)
        rich = facts.new_kind_rows(facts.kind_rows(lines, RICH, parsed["Rich"]), wh.facts("rich_events"), RICH)
        for table, rows, kind in (("conv_events", conv, CONVERSION), ("rich_events", rich, RICH), ("std_events", std, STANDARD)):
            rows = staged(rows)  # fixed before its own writes change the store
            # the source positions are recorded before the rows, so a replay after a stop in
            # between still reports them (the facts then drop out as already stored)
            done = rows.select(F.lit(kind.name).alias("kind"), "file_name", "line_no")
            wh.append_source_lines("ingested", done, lines)
            wh.append(table, rows.drop("file_name", "line_no"))
            if kind is CONVERSION:
                stored_keys.append(rows)
        wh.append_source_lines("rejects", facts.all_rejects(lines, parsed), lines)
        files = lines.select(F.col("file_name").alias("filename")).distinct()
        files = files.join(wh.ledger().select("filename"), "filename", "left_anti")
        wh.append(
            "processed_files",
            files.select("filename", F.lit(run_ts).alias("ts"), F.lit(None).cast("string").alias("kind"), F.lit("loaded").alias("status")),
        )
    finally:
        lines.unpersist()


def start_incremental_ingest(
    stream: DataFrame, wh: Warehouse, match_lines: DataFrame, checkpoint: str, run_ts, available_now: bool = True
) -> StreamingQuery:
    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        lambda df, _id: ingest_batch(df, wh, match_lines, run_ts)
    )
    return (writer.trigger(availableNow=True) if available_now else writer).start()


SEEN_SCHEMA = "advertiser_table string, __k_EventID string, EventDate timestamp_ntz, EventTypeID tinyint, event_date date"


def count_batch(batch: DataFrame, state_root: str, match_lines: DataFrame, batch_id: int) -> None:
    """Add one micro-batch's first-seen Standard events to the key table and publish touched days.

    The key table is partitioned by day and only the batch's days are read, so the check does
    not grow with the history the stream has seen.
    """
    spark = batch.sparkSession
    seen_path = f"{state_root}/seen_events"
    routed = facts.standard_rows(batch, dims.advertiser_map(match_lines))
    first = facts.first_per_key(routed, STANDARD).persist()
    keys = ["advertiser_table", "__k_EventID", "EventDate"]
    try:
        seen = facts.stored_in_batch_days(first, _read_or_empty(spark, seen_path, SEEN_SCHEMA), STANDARD)
        new = first.select(*keys, "EventTypeID", "event_date").join(seen.select(*keys), keys, "left_anti")
        new.write.mode("append").partitionBy("event_date").parquet(seen_path)
        days = [r[0] for r in first.select("event_date").distinct().collect()]
        touched = _read_or_empty(spark, seen_path, SEEN_SCHEMA).filter(F.col("event_date").isin(days))
        daily_totals(touched).withColumn("batch_id", F.lit(batch_id)).write.mode("append").parquet(f"{state_root}/updates")
    finally:
        first.unpersist()


def daily_totals(seen: DataFrame) -> DataFrame:
    return seen.groupBy("advertiser_table", "event_date").agg(
        F.count(F.when(F.col("EventTypeID") == 1, 1)).alias("impressions"),
        F.count(F.when(F.col("EventTypeID") == 2, 1)).alias("clicks"),
        F.count(F.when(~F.col("EventTypeID").isin(1, 2), 1)).alias("other_events"),
    )


def start_daily_counts(
    stream: DataFrame, state_root: str, match_lines: DataFrame, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        lambda df, i: count_batch(df, state_root, match_lines, i)
    )
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def current_daily_counts(spark: SparkSession, state_root: str) -> DataFrame:
    """Counts per advertiser table and day over every event the stream has seen."""
    return daily_totals(_read_or_empty(spark, f"{state_root}/seen_events", SEEN_SCHEMA))


def start_feed_rejects(stream: DataFrame, wh: Warehouse, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Quarantine the rejected lines of arriving files in the warehouse's `rejects`."""
    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        lambda df, _id: wh.append_source_lines("rejects", facts.all_rejects(df), df)
    )
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def _read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(p):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)
