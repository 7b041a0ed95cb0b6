"""Zip deliveries: unpack archives held as binary rows into feed lines.

A zip cannot be split, so each archive is one row and one unit of parallelism; a Python UDTF
opens it with `zipfile` on an executor and streams its members' lines out.  An archive is
first verified whole (every member's CRC), so a damaged archive yields no lines at all, only a
row naming the problem.  Lines are cut at LF exactly as the text source cuts plain files: a
trailing CR is kept and a final empty piece is not a line.

The UDTF classes are built inside functions, with their helpers as static methods, so Spark
ships them to the Python workers by value: executors need only PySpark, not this package.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import udtf


def _zip_helpers():
    """Reading helpers, defined per call so that they travel with the UDTFs."""

    class Zip:

        @staticmethod
        def open_verified(content):
            """Open a zip and check every member; returns (ZipFile, None) or (None, reason)."""
            import io
            import zipfile

            if content is None:
                return None, "no content"
            try:
                zf = zipfile.ZipFile(io.BytesIO(bytes(content)))
                bad = zf.testzip()
            except Exception as e:  # damage shows as many kinds of error: bad headers, streams, passwords
                return None, f"not a readable zip: {type(e).__name__}: {e}"
            if bad is not None:
                return None, f"member fails its checksum: {bad}"
            return zf, None

        @staticmethod
        def members(zf):
            """All files of the archive."""
            return [info for info in zf.infolist() if not info.is_dir()]

        @staticmethod
        def base_name(name: str) -> str:
            return name.rsplit("/", 1)[-1]

        @staticmethod
        def lines(zf, info):
            """The member's lines, read as a stream."""
            with zf.open(info) as member:
                for line in member:
                    yield line.removesuffix(b"\n").decode("utf-8", errors="replace")

    return Zip


def _zip_lines_udtf():
    z = _zip_helpers()

    class ZipLines:
        """One row per line of every member, one without a line for an empty member, one with `error` for an unreadable archive.

        Files are known by their base names, so of several members with the same one only the first is
        read; each other one gives a row with its full name and an `error`.
        """

        def eval(self, content: bytes):
            zf, error = z.open_verified(content)
            if zf is None:
                yield None, None, None, error
                return
            seen = set()
            for info in z.members(zf):
                name = z.base_name(info.filename)
                if name in seen:
                    yield info.filename, None, None, "an earlier member has the same base name"
                    continue
                seen.add(name)
                i = -1
                for i, line in enumerate(z.lines(zf, info)):
                    yield name, i, line, None
                if i < 0:
                    yield name, None, None, None

    return udtf(ZipLines, returnType="member_name string, line_no bigint, line string, error string")


def _zip_inventory_udtf():
    z = _zip_helpers()

    class ZipInventory:
        """One row per member (its line count), or one row for an archive that cannot be read."""

        def eval(self, content: bytes):
            zf, error = z.open_verified(content)
            if zf is None:
                yield False, 0, 0, None, error
                return
            members = z.members(zf)
            if not members:
                yield True, 0, 0, None, None
                return
            for info in members:
                yield True, len(members), sum(1 for _ in z.lines(zf, info)), z.base_name(info.filename), None

    return udtf(ZipInventory, returnType="readable boolean, members int, lines bigint, member_name string, error string")


def _dealt(archives: DataFrame) -> DataFrame:
    """Archive rows over all cores: they are few and small before they are unpacked, so a scan puts them in one task."""
    return archives.select("archive_name", "content").repartition(archives.sparkSession.sparkContext.defaultParallelism)


def archive_lines(archives: DataFrame) -> DataFrame:
    """archive_name, member_name, line_no, line, error for every archive row.

    An `error` without a member_name concerns the whole archive, else only that member.
    """
    zip_lines = _zip_lines_udtf()
    return _dealt(archives).lateralJoin(zip_lines(F.col("content").outer())).drop("content")


def refused_files(lines: DataFrame) -> DataFrame:
    """archive_name, member_name (null for a whole archive) and reason of everything that was left out."""
    left_out = lines.filter("error IS NOT NULL").groupBy("archive_name", "member_name")
    return left_out.agg({"error": "min"}).toDF("archive_name", "member_name", "reason")


def whole_archives(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(lines of archives without damage, archive_name and reason of the damaged ones)."""
    bad = refused_files(lines).filter("member_name IS NULL").drop("member_name")
    return lines.join(bad.select("archive_name"), "archive_name", "left_anti"), bad


def archive_inventory_rows(archives: DataFrame) -> DataFrame:
    zip_inventory = _zip_inventory_udtf()
    return _dealt(archives).lateralJoin(zip_inventory(F.col("content").outer())).drop("content")


def register(spark: SparkSession) -> None:
    """Make the UDTFs callable from SQL as zip_lines(content) and zip_inventory(content)."""
    spark.udtf.register("zip_lines", _zip_lines_udtf())
    spark.udtf.register("zip_inventory", _zip_inventory_udtf())
