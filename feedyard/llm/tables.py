"""Reading a folder's corpus tables and staging intermediate results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedyard.session import ensure_checkpoint_dir


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table `<folder>/<name>.parquet`, lazily."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def stage(df: DataFrame) -> DataFrame:
    """Write `df` to the cluster's shared checkpoint folder and go on from there.

    The written copy survives lost executors and is read, not recomputed, by later steps.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()
