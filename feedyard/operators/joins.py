"""Join helpers that broadcast a side only after measuring it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A side is broadcast only when its measured size is under this many bytes.
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024


def bounded_broadcast(small: DataFrame, row_bytes: Column, max_bytes: int = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """Return `small` with a broadcast hint if its measured size is within `max_bytes`.

    `row_bytes` estimates one row's size (for example the length of its text); the sum over all
    rows plus a fixed per-row overhead is compared with the bound.  Beyond it the frame is
    returned unchanged, so the join falls back to a shuffled join that scales with the data.
    """
    stats = small.agg(F.count(F.lit(1)).alias("n"), F.coalesce(F.sum(row_bytes), F.lit(0)).alias("b")).first()
    estimated = int(stats["b"]) + 64 * int(stats["n"])
    return F.broadcast(small) if estimated <= max_bytes else small


def measured(small: DataFrame, row_bytes: Column, *extra: Column):
    """One pass over `small`: (estimated bytes, row count, values of the `extra` aggregates)."""
    row = small.agg(
        F.count(F.lit(1)).alias("__n"), F.coalesce(F.sum(row_bytes), F.lit(0)).alias("__b"), *extra
    ).first()
    return int(row["__b"]) + 64 * int(row["__n"]), int(row["__n"]), list(row)[2:]


def prefilter(rows: DataFrame, wanted: DataFrame, keys: list[str]) -> DataFrame:
    """`rows` whose `keys` occur in `wanted`, dropped at the scan before anything is shuffled.

    For a large table of which a later step ignores all other rows.  Where the wanted keys are too
    many to send to every task, `rows` come back as they are and that step drops them itself.
    """
    distinct = wanted.select(*keys).distinct()
    size, _, _ = measured(distinct, F.length(F.concat_ws("", *keys)))
    return rows.join(F.broadcast(distinct), keys, "left_semi") if size <= DEFAULT_BROADCAST_BYTES else rows


def spread(df: DataFrame) -> DataFrame:
    """Use every core on CPU-heavy work over a scan that yields few partitions.

    A small input (a few Parquet row groups) becomes a handful of tasks however many cores
    there are; it is then redistributed round-robin, which costs a shuffle only as large as that
    small input.  A large input already yields at least as many splits as the cluster has
    cores and is left as the scan produced it, with no shuffle.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df
