"""Read a landing folder of delivered files into the tables the loaders take.

- `read_feed_files`: text files -> (file_name, line_no, line).  The text source splits big files
  across tasks; a line's number is its split's offset (lines in earlier splits of the same
  file, from a small per-split count) plus its position inside the split.  No window over a
  whole file is needed, so a large delivery never lands in one task.  Lines are cut at LF only,
  so CRLF files keep their trailing CR as delivered.
- `list_landing`: the listing (path, file_name, length, modified) from file metadata only.
- `read_archives`: zip files as (archive_name, content), one row per archive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedyard.operators.joins import bounded_broadcast
from feedyard.session import ensure_checkpoint_dir


SPLITS = "spark.sql.files.minPartitionNum"


def _base_name(path_col: str = "path"):
    return F.element_at(F.split(F.col(path_col), "/"), -1)


def read_feed_files(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Lines of the given text files with their base file name and 0-based line number.

    The files are read once to count the lines of each split, and again whenever the result is used; their
    text is never copied.  Should a later read split the files differently, it fails with a
    message instead of giving wrong numbers.
    """
    if spark.conf.get(SPLITS, None) is None:
        # the default follows the number of running executors, which may change between the reads
        spark.conf.set(SPLITS, str(spark.sparkContext.defaultParallelism))
    raw = (
        spark.read.option("lineSep", "\n")
        .text(paths)
        .select(
            F.col("value").alias("line"),
            F.col("_metadata.file_name").alias("file_name"),
            F.col("_metadata.file_block_start").alias("__block"),
            F.monotonically_increasing_id().alias("__id"),
        )
    )
    ensure_checkpoint_dir(spark)
    # one row for each split; its lines have successive ids, from __first on
    blocks = raw.groupBy("file_name", "__block").agg(F.count(F.lit(1)).alias("__n"), F.min("__id").alias("__first"))
    offsets = blocks.checkpoint().selectExpr(
        "file_name",
        "__block",
        "__first",
        "__n",
        "coalesce(sum(__n) OVER (PARTITION BY file_name ORDER BY __block ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS __offset",
    )
    offsets = bounded_broadcast(offsets, F.length("file_name") + 32)
    lines = raw.join(offsets, ["file_name", "__block"], "left").withColumn("__place", F.col("__id") - F.col("__first"))
    # in a split that was cut or placed differently, some line lies outside the counted ones
    counted = F.col("__place").between(0, F.col("__n") - 1)
    moved = F.raise_error(F.lit("feed files were split differently than when their lines were counted; read them again"))
    line_no = F.when(counted, F.col("__offset") + F.col("__place")).otherwise(moved.cast("bigint"))
    return lines.select("file_name", line_no.alias("line_no"), "line")


def list_landing(spark: SparkSession, folder: str) -> DataFrame:
    """path, file_name, length, modified for every file under `folder` (content is not read)."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder)
    return files.select(
        F.col("path"), _base_name().alias("file_name"), F.col("length"), F.col("modificationTime").alias("modified")
    )


def read_archives(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """One row per zip file: archive_name (base name) and its bytes."""
    files = spark.read.format("binaryFile").load(paths)
    return files.select(_base_name().alias("archive_name"), "content")
