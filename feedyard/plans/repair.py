"""Restore rows of recorded event files that never reached the store.

The ledger names a file once it was loaded, and no later load reads it again.  Rows that were lost on
the way, in a batch that failed for example, stay missing until this repair compares the files with the store.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedyard.operators import facts
from feedyard.operators.dimensions import advertiser_map
from feedyard.operators.files import classify_files
from feedyard.operators.joins import bounded_broadcast
from feedyard.plans.files import AS_OF
from feedyard.plans.loads import FACT_TABLES
from feedyard.plans.retention import keep_from
from feedyard.schemas import CONVERSION, FEED_KINDS, RICH, STANDARD, FeedKind
from feedyard.session import ensure_checkpoint_dir, staged
from feedyard.sources.archives import archive_lines, whole_archives
from feedyard.sources.keys import StoredKeys
from feedyard.sources.tables import FeedTables
from feedyard.sources.warehouse import Warehouse, scratch_warehouse

# An event may be stored under a name its advertiser had before, so the table is no part of its key here.
STANDARD_ANYWHERE = replace(STANDARD, key=("EventID", "EventDate"))

# A source is a plain file, or an archive's member, named `<member><NUL><archive>`: one file name may
# come in several archives, and such names sort by member, plain file first, then by archive.
SOURCE_SQL = "concat_ws(char(0), file_name, archive_name)"


def recorded_sources(feed_lines: DataFrame, archives: DataFrame, ledger: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(source, archive_name, file_name, kind) of recorded event files, and their lines.

    An archive's member is recorded if the ledger names it or its archive; it has its archive's kind.  The
    lines have the source's name as `file_name`.
    """
    names = ledger.select(F.col("filename").alias("file_name")).distinct()
    kinds = F.col("loadable") & F.col("kind").isin(*FEED_KINDS)
    plain = feed_lines.select("file_name").distinct().join(names, "file_name", "left_semi")
    plain = classify_files(plain).filter(kinds).selectExpr("CAST(NULL AS STRING) AS archive_name", "file_name", "kind")

    wanted = classify_files(archives, "archive_name").filter(kinds)
    unpacked, _ = whole_archives(staged(archive_lines(wanted)))  # each archive is opened once
    unpacked = unpacked.filter("error IS NULL AND member_name IS NOT NULL").withColumnRenamed("member_name", "file_name")
    members = unpacked.select("archive_name", "file_name").distinct()
    by_archive = members.join(names.withColumnRenamed("file_name", "archive_name"), "archive_name", "left_semi")
    members = members.join(names, "file_name", "left_semi").select(*members.columns).union(by_archive.select(*members.columns)).distinct()
    members = classify_files(members, "archive_name").select("archive_name", "file_name", "kind")

    sources = plain.union(members).selectExpr(f"{SOURCE_SQL} AS source", "*").checkpoint()
    read = sources.select(F.col("source").alias("file_name"), F.col("kind").alias("feed_kind"))
    lines = feed_lines.select("file_name", "line_no", "line").union(
        unpacked.filter("line_no IS NOT NULL").selectExpr(f"{SOURCE_SQL} AS file_name", "line_no", "line")
    )
    return sources, lines.join(bounded_broadcast(read, F.length("file_name")), "file_name")


def missing_rows(rows: DataFrame, stored_keys: DataFrame, kind: FeedKind) -> tuple[DataFrame, DataFrame]:
    """(rows whose key is not stored, the first of each key; per file_name how many rows are present, repeated, restored)."""
    keyed = rows.select("*", *facts.key_columns(kind))
    keys = [f"__k_{k}" for k in kind.key]
    # combined for each key and file before the shuffle, so a key that very many rows share fills no task
    held = keyed.groupBy(*keys, "file_name").agg(F.count(F.lit(1)).alias("n"), F.min("line_no").alias("line_no"))
    first = held.groupBy(*keys).agg(F.min(F.struct("file_name", "line_no")).alias("at"))
    first = first.join(stored_keys.distinct().withColumn("present", F.lit(True)), keys, "left")
    marked = held.join(first, keys)
    new = F.col("present").isNull() & (F.col("at.file_name") == F.col("file_name"))
    counts = marked.groupBy("file_name").agg(
        F.sum(F.when(F.col("present"), F.col("n")).otherwise(0)).alias("present"),
        F.sum(F.when(F.col("present"), 0).otherwise(F.col("n") - new.cast("int"))).alias("repeated"),
        F.count_if(new).alias("restored"),
    )
    missing = first.filter("present IS NULL").select(*keys, "at.*")
    return keyed.join(missing, [*keys, "file_name", "line_no"], "left_semi").select(*rows.columns), counts


def repair(wh: Warehouse, feed_lines: DataFrame, match_lines: DataFrame, archives: DataFrame, as_of: dt.date = AS_OF) -> DataFrame:
    """Append the rows of recorded event files that the warehouse lacks; returns what became of each file's valid rows.

    Rows are typed and routed as by a load.  Of a file's `valid_rows`, `expired` ones are of Standard days that
    retention drops at `as_of`, `present` ones are stored already, `repeated` ones have the key of an earlier
    row, and `restored` ones were appended.  Stored rows and the ledger stay as they are; a second run restores nothing.
    """
    ensure_checkpoint_dir(wh.spark)
    sources, lines = recorded_sources(feed_lines, archives, wh.ledger())
    reports, restored = [], {}
    for kind in (STANDARD_ANYWHERE, CONVERSION, RICH):
        table = FACT_TABLES[kind.name]
        if kind is STANDARD_ANYWHERE:
            rows = facts.standard_rows(lines, advertiser_map(match_lines), facts.parsed_kind(lines, kind)).drop("is_fallback")
            expired = F.col("event_date") < F.lit(keep_from(as_of))
        else:
            rows, expired = facts.kind_rows(lines, kind), F.lit(False)
        rows = staged(rows.withColumn("expired", expired))
        live = rows.filter("NOT expired").drop("expired")
        if kind is CONVERSION:
            stored = StoredKeys(wh, table, kind).read()
        else:
            stored = facts.stored_in_batch_days(live, wh.facts(table), kind).select(*facts.key_columns(kind))
        missing, counts = missing_rows(live, stored, kind)
        valid = rows.groupBy("file_name").agg(F.count(F.lit(1)).alias("valid_rows"), F.count_if("expired").alias("expired"))
        # both are fixed before the first write changes the store
        reports.append(valid.join(counts, "file_name", "left").checkpoint())
        restored[table] = staged(missing)
    for table, rows in restored.items():
        wh.append(table, rows.drop("file_name", "line_no"))
        if table == FACT_TABLES[CONVERSION.name]:
            StoredKeys(wh, table, CONVERSION).append(rows)
    report = reduce(DataFrame.unionByName, reports).withColumnRenamed("file_name", "source")
    numbers = ["valid_rows", "expired", "present", "repeated", "restored"]
    return sources.join(report, "source", "left").select(
        "archive_name", "file_name", "kind", *(F.coalesce(n, F.lit(0)).cast("bigint").alias(n) for n in numbers)
    )


def repair_recorded_files(spark: SparkSession, folder: str) -> DataFrame:
    """Repair the folder's stored tables in a fresh warehouse; per recorded event file, what became of its rows."""
    t = FeedTables(spark, folder)
    return repair(scratch_warehouse(spark, t), t.feed_lines, t.match_lines, t.feed_archives)
