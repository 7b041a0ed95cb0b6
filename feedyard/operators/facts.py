"""Event fact loads: routing by advertiser, first-delivery-wins de-duplication, insert-if-absent.

A row's key compares its text key columns ignoring case and trailing spaces (a case-insensitive
collation with trailing blanks ignored), so 'E-1' and 'e-1 ' are one event.  Among new rows the first in
(file_name, line_no) order wins: a `row_number() = 1` window, which Spark plans with a partial
per-partition group limit before the shuffle.  Rows whose key is already stored are dropped by
an anti join; for keys that include a time only the stored rows inside the batch's time range
are read, so a daily load never scans the whole history of the Standard table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedyard.operators.dimensions import FALLBACK_TABLE
from feedyard.operators.joins import DEFAULT_BROADCAST_BYTES, measured
from feedyard.operators.parse import files_of_kind, parse_feed, rejected_lines, valid_rows
from feedyard.schemas import CONVERSION, RICH, STANDARD, FeedKind

SOURCE = ["file_name", "line_no"]
STANDARD_OUTPUT = STANDARD.names + ["advertiser_table", "event_date"] + SOURCE


def key_columns(kind: FeedKind) -> list[Column]:
    """Comparison key of a feed kind: folded text columns, the rest as stored."""
    out = []
    for k in kind.key:
        c = F.col(k)
        out.append((F.lower(F.rtrim(c)) if k in kind.folded_key else c).alias(f"__k_{k}"))
    return out


def route_by_advertiser(rows: DataFrame, amap: DataFrame) -> DataFrame:
    """Attach each row's advertiser_table by AdvertiserID; unknown IDs take the fallback table.

    A routed row keeps its own AdvertiserID.  `is_fallback` marks rows the map did not name.
    The advertiser map has one row per advertiser; it is broadcast after a size check.
    """
    small = amap.select("AdvertiserID", F.col("advertiser_table").alias("__table"))
    size, _, (fallback,) = measured(
        small, F.length("__table") + 4, F.max(F.when(F.col("AdvertiserID") == 0, F.col("__table"))).alias("fb")
    )
    fallback = fallback if fallback is not None else FALLBACK_TABLE
    if size <= DEFAULT_BROADCAST_BYTES:
        small = F.broadcast(small)
    routed = rows.join(small, "AdvertiserID", "left")
    return routed.withColumn("is_fallback", F.col("__table").isNull()).withColumn(
        "advertiser_table", F.coalesce(F.col("__table"), F.lit(fallback))
    ).drop("__table")


def first_per_key(rows: DataFrame, kind: FeedKind) -> DataFrame:
    """Keep the first row per key in (file_name, line_no) order."""
    keyed = rows.select("*", *key_columns(kind))
    keys = [f"__k_{k}" for k in kind.key]
    w = Window.partitionBy(*keys).orderBy("file_name", "line_no")
    return keyed.withColumn("__rn", F.row_number().over(w)).filter(F.col("__rn") == 1).drop("__rn")


# Up to this many distinct batch days are listed exactly in the partition filter.
MAX_LISTED_DAYS = 1000


def stored_in_batch_days(batch: DataFrame, stored: DataFrame, kind: FeedKind) -> DataFrame:
    """Stored rows that could collide with the batch: for time-keyed kinds, only the batch's days.

    The batch's first and last day and its distinct days come from one aggregate over the whole
    batch.  Few days are listed exactly, so one far-off late row does not widen the read to every
    day in between; many days are covered by the range from the first to the last.  On the
    day-partitioned Standard table the filter prunes whole partitions.
    """
    if kind.time_column not in kind.key:
        return stored
    # distinct dates are few whatever the batch's size: a year has 366
    seen = batch.select(F.to_date(kind.time_column).alias("d")).distinct().agg(F.min("d"), F.max("d"), F.collect_set("d"))
    lo, hi, days = seen.first()
    if lo is None:
        return stored.limit(0)
    t = F.col(kind.time_column)
    # a range on the time column reaches the Parquet scan as a pushed filter
    start = F.expr(f"TIMESTAMP_NTZ '{lo.isoformat()} 00:00:00'")
    end = F.expr(f"TIMESTAMP_NTZ '{(hi + dt.timedelta(days=1)).isoformat()} 00:00:00'")
    kept = stored.filter((t >= start) & (t < end))
    part = F.col("event_date") if "event_date" in stored.columns else F.to_date(kind.time_column)
    if len(days) <= MAX_LISTED_DAYS:
        return kept.filter(part.isin(days))
    return kept.filter(part.between(F.lit(lo), F.lit(hi)))


def mark_new(rows: DataFrame, stored: DataFrame | None, kind: FeedKind) -> DataFrame:
    """Keep every row and flag `is_new`: first of its key and absent from the store.

    Used by the per-file audits, which must count the rows a load drops as well as those it keeps.
    """
    keyed = rows.select("*", *key_columns(kind))
    keys = [f"__k_{k}" for k in kind.key]
    # an aggregate combines before its shuffle, so a key that very many rows share fills no task
    new = keyed.groupBy(*keys).agg(F.min(F.struct("file_name", "line_no")).alias("__at"))
    if stored is not None:
        stored_keys = stored_in_batch_days(keyed, stored, kind).select(*key_columns(kind)).distinct()
        new = new.join(stored_keys, keys, "left_anti")
    new = new.select(*(F.col(k).alias(f"{k}_new") for k in keys), F.col("__at.*"), F.lit(True).alias("__new"))
    new = new.withColumnsRenamed({"file_name": "file_name_new", "line_no": "line_no_new"})
    same = [F.col(c).eqNullSafe(F.col(f"{c}_new")) for c in (*keys, "file_name", "line_no")]
    return keyed.join(new, same, "left").select(*keyed.columns, F.col("__new").isNotNull().alias("is_new"))


def drop_stored(batch: DataFrame, stored: DataFrame, kind: FeedKind) -> DataFrame:
    """Remove batch rows whose key is already in `stored` (insert-if-absent)."""
    keys = [f"__k_{k}" for k in kind.key]
    if not all(k in batch.columns for k in keys):
        batch = batch.select("*", *key_columns(kind))
    stored_keys = stored_in_batch_days(batch, stored, kind).select(*key_columns(kind)).distinct()
    return batch.join(stored_keys, keys, "left_anti")


def standard_parsed(feed_lines: DataFrame) -> DataFrame:
    """Every data line of the Standard files, typed, with its reject reason (null when valid)."""
    return parse_feed(files_of_kind(feed_lines, "Standard"), STANDARD)


def standard_rows(feed_lines: DataFrame, amap: DataFrame, parsed: DataFrame | None = None) -> DataFrame:
    """Valid Standard rows routed to their advertiser table, before de-duplication.

    `parsed` may carry an already parsed (and staged) Standard frame to reuse.
    """
    parsed = parsed if parsed is not None else standard_parsed(feed_lines)
    rows = valid_rows(parsed, STANDARD)
    return route_by_advertiser(rows, amap).withColumn("event_date", F.to_date("EventDate"))


def new_standard_rows(routed: DataFrame, stored: DataFrame | None) -> DataFrame:
    """Routed rows to append: first per key, then absent from the store."""
    first = first_per_key(routed, STANDARD)
    if stored is not None:
        first = drop_stored(first, stored, STANDARD)
    return first.select(*STANDARD_OUTPUT)


def parsed_kind(feed_lines: DataFrame, kind: FeedKind) -> DataFrame:
    return parse_feed(files_of_kind(feed_lines, kind.name), kind)


def kind_rows(feed_lines: DataFrame, kind: FeedKind, parsed: DataFrame | None = None) -> DataFrame:
    """Valid typed rows of one non-Standard kind, before de-duplication."""
    parsed = parsed if parsed is not None else parsed_kind(feed_lines, kind)
    return valid_rows(parsed, kind)


def new_keyed_rows(rows: DataFrame, stored_keys: DataFrame, kind: FeedKind) -> DataFrame:
    """Rows to append, given the keys of all stored rows (columns as `key_columns` names them)."""
    first = first_per_key(rows, kind).join(stored_keys, [f"__k_{k}" for k in kind.key], "left_anti")
    return first.select(*kind.names, *SOURCE)


def new_kind_rows(rows: DataFrame, stored: DataFrame | None, kind: FeedKind) -> DataFrame:
    """Rows to append, given the stored rows themselves; for keys with a time only the batch's days are read."""
    first = first_per_key(rows, kind)
    if stored is not None:
        first = drop_stored(first, stored, kind)
    return first.select(*kind.names, *SOURCE)


def all_rejects(feed_lines: DataFrame, parsed: dict[str, DataFrame] | None = None) -> DataFrame:
    """Rejected data lines of every Standard, Conversion and Rich file, with reasons."""
    parsed = parsed or {}
    parts = [
        rejected_lines(parsed[k.name] if k.name in parsed else parse_feed(files_of_kind(feed_lines, k.name), k))
        for k in (STANDARD, CONVERSION, RICH)
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
