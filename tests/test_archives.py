"""Zip deliveries: lines cut as the text source cuts them; damaged archives yield only a reason."""

import io
import zipfile

from feedyard.sources.archives import archive_inventory_rows, archive_lines, refused_files, whole_archives
from feedyard.sources.zips import read_zip_lines


def _zip(members):
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", compression=zipfile.ZIP_DEFLATED) as zf:
        for name, text in members.items():
            zf.writestr(name, text)
    return buf.getvalue()


def test_lines_members_and_damage(spark):
    good = _zip({"dir/a.csv": "h1,h2\r\n1,2\r\n", "b.csv": "x\ny", "empty.csv": ""})
    cut = good[: len(good) // 2]
    rows = [("good.zip", bytearray(good)), ("cut.zip", bytearray(cut)), ("junk.zip", bytearray(b"made-up junk bytes"))]
    df = spark.createDataFrame(rows, "archive_name string, content binary")
    lines = archive_lines(df).collect()
    got = sorted((r["archive_name"], r["member_name"], r["line_no"], r["line"]) for r in lines if r["error"] is None)  # an empty member is named
    assert got == [
        ("good.zip", "a.csv", 0, "h1,h2\r"),
        ("good.zip", "a.csv", 1, "1,2\r"),
        ("good.zip", "b.csv", 0, "x"),
        ("good.zip", "b.csv", 1, "y"),
        ("good.zip", "empty.csv", None, None),
    ]
    errors = {r["archive_name"] for r in lines if r["error"] is not None}
    assert errors == {"cut.zip", "junk.zip"}
    inv = {(r["archive_name"], r["member_name"]): (r["readable"], r["members"], r["lines"]) for r in archive_inventory_rows(df).collect()}
    assert inv[("good.zip", "a.csv")] == (True, 3, 2)
    assert inv[("good.zip", "empty.csv")] == (True, 3, 0)
    assert inv[("junk.zip", None)] == (False, 0, 0)


def test_members_are_read_from_storage_by_tasks_of_their_own(spark, scratch_dir):
    text = "".join(f"line {i},é\r\n" for i in range(5000))
    good = _zip({"dir/a.csv": text, "b.csv": "x\ny", "empty.csv": "", "other/b.csv": "again"})
    damaged = bytearray(_zip({"fine.csv": "kept\n" * 100, "spoilt.csv": text}))
    damaged[len(damaged) // 2] ^= 255  # in the middle of the second member's data
    files = {"good.zip": good, "damaged.zip": bytes(damaged), "junk.zip": b"made-up junk bytes"}
    for name, content in files.items():
        with open(f"{scratch_dir}/{name}", "wb") as f:
            f.write(content)
    lines = read_zip_lines(spark, [f"{scratch_dir}/good.zip", *(f"file:{scratch_dir}/{n}" for n in ("damaged.zip", "junk.zip", "gone.zip"))])
    # four members, two more, and one task for each archive that does not open
    assert lines.rdd.getNumPartitions() == 8
    whole, bad = whole_archives(lines)
    table = spark.createDataFrame([(n, bytearray(c)) for n, c in files.items()], "archive_name string, content binary")
    assert sorted(whole.collect(), key=str) == sorted(archive_lines(table).filter("archive_name = 'good.zip'").collect(), key=str)
    assert {r["archive_name"] for r in bad.collect()} == {"damaged.zip", "junk.zip", "gone.zip"}
    left_out = {(r["archive_name"], r["member_name"]): r["reason"] for r in refused_files(lines).collect()}
    assert left_out["good.zip", "other/b.csv"] == "an earlier member has the same base name"
    assert "spoilt.csv" in left_out["damaged.zip", None]


def test_members_with_one_base_name_are_all_counted_and_named(spark):
    twice = _zip({"day1/data.csv": "a\nb\n", "day2/data.csv": "c\nd\ne\n"})
    df = spark.createDataFrame([("twice.zip", bytearray(twice))], "archive_name string, content binary")
    assert [(r["members"], r["lines"]) for r in archive_inventory_rows(df).collect()] == [(2, 2), (2, 3)]
    lines = archive_lines(df).collect()
    assert [(r["member_name"], r["line"]) for r in lines if r["error"] is None] == [("data.csv", "a"), ("data.csv", "b")]
    assert [(r["member_name"], r["line"]) for r in lines if r["error"]] == [("day2/data.csv", None)]
