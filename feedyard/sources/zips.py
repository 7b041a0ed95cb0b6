"""Read zip deliveries from storage member by member, as a Spark data source.

`read_zip_lines(spark, paths)` gives the lines of all members.  Only an archive's directory is read when the
job is planned; each member is then a task of its own that fetches just that member's bytes and
unpacks them as a stream.  So one large archive is read by many tasks, and none holds it whole.

Archives must lie in storage that PyArrow can open (local or mounted folders, S3, GCS, HDFS).
For others, `feedyard.sources.landing.read_archives` has Spark fetch each archive as one row.

The classes are built inside a function, so Spark ships them to the Python workers by value and
executors need only PySpark and PyArrow, not this package.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

FORMAT = "zip_lines"
SCHEMA = "archive_name string, member_name string, line_no bigint, line string, error string"


def zip_source() -> type[DataSource]:
    def open_file(path: str):
        import re

        from pyarrow import fs

        # Spark writes file:/a, PyArrow reads file:///a
        store, name = fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", path) if ":" in path else f"file://{path}")
        return store.open_input_file(name)

    def base_name(path: str) -> str:
        return path.rstrip("/").rsplit("/", 1)[-1]

    class Member(InputPartition):
        """One member of an archive; `note` is what to report instead of lines."""

        def __init__(self, path: str, member: str | None, note: str | None = None):
            self.path, self.member, self.note = path, member, note

    class Reader(DataSourceReader):
        def __init__(self, paths: list[str]):
            self.paths = paths

        def partitions(self) -> list[Member]:
            import zipfile

            found = []
            for path in self.paths:
                try:
                    with open_file(path) as f, zipfile.ZipFile(f) as archive:
                        members = [m.filename for m in archive.infolist() if not m.is_dir()]
                except Exception as e:  # damage shows as many kinds of error
                    found.append(Member(path, None, f"not a readable zip: {type(e).__name__}: {e}"))
                    continue
                seen = set()
                for member in members:
                    name = base_name(member)
                    found.append(Member(path, member, "an earlier member has the same base name" if name in seen else None))
                    seen.add(name)
            return found

        def read(self, part: Member):
            import zipfile

            archive_name = base_name(part.path)
            if part.note is not None:
                yield archive_name, part.member, None, None, part.note
                return
            name, i = base_name(part.member), -1
            try:
                with open_file(part.path) as f, zipfile.ZipFile(f) as archive, archive.open(part.member) as lines:
                    for i, line in enumerate(lines):
                        yield archive_name, name, i, line.removesuffix(b"\n").decode("utf-8", errors="replace"), None
            except Exception as e:  # a damaged member spoils its archive
                yield archive_name, None, None, None, f"member {name} cannot be read: {type(e).__name__}: {e}"
                return
            if i < 0:
                yield archive_name, name, None, None, None

    class ZipLines(DataSource):
        @classmethod
        def name(cls) -> str:
            return FORMAT

        def schema(self) -> str:
            return SCHEMA

        def reader(self, schema) -> DataSourceReader:
            return Reader(json.loads(self.options["paths"]))

    return ZipLines


def read_zip_lines(spark: SparkSession, paths: list[str]) -> DataFrame:
    """archive_name, member_name, line_no, line, error for the zips at `paths`.

    The same rows as `feedyard.sources.archives.archive_lines`, except that a member found damaged while it is
    read gives an `error` without a member_name after some lines; `feedyard.sources.archives.whole_archives` leaves those lines out.
    """
    spark.dataSource.register(zip_source())
    return spark.read.format(FORMAT).option("paths", json.dumps(paths)).load()
