"""Jobs without reference SQL, against plain-Python computations over the sample tables."""

import io
import os
import zipfile

from feedyard.plans import files, stored
from tests.conftest import data_dir


def folder():
    return os.path.join(data_dir(), "sf0.01")


def test_user_ip_components(spark):
    rows = spark.read.parquet(os.path.join(folder(), "std_events.parquet")).select("UserID", "IP").distinct().collect()
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    edges = [(r["UserID"], r["IP"]) for r in rows if r["UserID"] != stored.OPTED_OUT_USER and r["IP"] != stored.UNKNOWN_IP]
    for u, ip in edges:
        a, b = find(("u", u)), find(("i", ip))
        if a != b:
            parent[a] = b
    members = {}
    for u, ip in edges:
        members.setdefault(find(("u", u)), set()).add(("u", u))
        members.setdefault(find(("u", u)), set()).add(("i", ip))
    expect = {}
    for group in members.values():
        users = sorted(n for t, n in group if t == "u")
        ips = [n for t, n in group if t == "i"]
        for u in users:
            expect[u] = (users[0], len(users), len(ips))
    got = {r["UserID"]: (r["group_id"], r["group_users"], r["group_ips"]) for r in stored.user_ip_components(spark, folder()).collect()}
    assert got == expect


def _python_inventory(archives):
    out = {}
    for r in archives:
        try:
            zf = zipfile.ZipFile(io.BytesIO(bytes(r["content"])))
            if zf.testzip() is not None:
                raise zipfile.BadZipFile
            names = [i for i in zf.infolist() if not i.is_dir()]
            lines = {}
            for i in names:
                pieces = zf.read(i).decode("utf-8", errors="replace").split("\n")
                if pieces and pieces[-1] == "":
                    pieces.pop()
                lines[i.filename.rsplit("/", 1)[-1]] = pieces
            out[r["archive_name"]] = lines
        except (zipfile.BadZipFile, EOFError, ValueError):
            out[r["archive_name"]] = None
    return out


def test_archive_jobs(spark):
    archives = spark.read.parquet(os.path.join(folder(), "feed_archives.parquet")).collect()
    ledger = {r["filename"] for r in spark.read.parquet(os.path.join(folder(), "processed_files.parquet")).collect()}
    inv = _python_inventory(archives)
    got = {r["archive_name"]: (r["readable"], r["members"], r["lines"]) for r in files.archive_inventory(spark, folder()).collect()}
    assert got == {a: (m is not None, len(m or {}), sum(len(v) for v in (m or {}).values())) for a, m in inv.items()}
    expanded = sorted(tuple(r) for r in files.expand_archives(spark, folder()).collect())
    expect = sorted(
        (a, name, i, line)
        for a, m in inv.items()
        if m is not None and a not in ledger
        for name, lines in m.items()
        if name not in ledger
        for i, line in enumerate(lines)
    )
    assert expanded == expect
    landing = {r["file_name"] for r in spark.read.parquet(os.path.join(folder(), "landing_files.parquet")).collect()}
    members = {name for m in inv.values() if m for name in m}
    orphans = {r["filename"] for r in files.ledger_orphans(spark, folder()).collect()}
    assert orphans == {n for n in ledger if n not in landing and n not in members}


def test_daily_update_records(spark):
    import duckdb

    from feedyard.plans import daily
    from feedyard.plans import dimensions as dim_sql
    from tests.compare import TABLES

    con = duckdb.connect()
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder()}/{t}.parquet')")
    pending = con.sql(
        f"SELECT p.file_name, p.kind FROM ({files.PENDING_FEED_FILES_SQL}) p JOIN landing_files l USING (path) WHERE l.length > 0"
    ).fetchall()
    feed_names = {r[0] for r in con.sql("SELECT DISTINCT file_name FROM feed_lines").fetchall()}
    match_names = {r[0] for r in con.sql("SELECT DISTINCT file_name FROM match_lines").fetchall()}
    refused = {r[0] for r in con.sql(f"SELECT file_name FROM ({dim_sql.REJECTED_MATCH_FILES_SQL})").fetchall()}
    ledger = {r[0] for r in con.sql("SELECT filename FROM processed_files").fetchall()}
    archives = {r["archive_name"]: r for r in spark.read.parquet(os.path.join(folder(), "feed_archives.parquet")).collect()}
    inv = _python_inventory(list(archives.values()))
    expect = {}
    for name, kind in pending:
        if name.endswith("zip"):
            if name in inv and inv[name] is not None:
                expect[name] = (kind, "loaded")
                for member in inv[name]:
                    if member not in ledger:
                        expect.setdefault(member, (kind, "loaded"))
        elif kind == "Match" and name in match_names:
            expect[name] = (kind, "rejected" if name in refused else "loaded")
        elif kind != "Match" and name in feed_names:
            expect[name] = (kind, "loaded")
    got = {r["filename"]: (r["kind"], r["status"]) for r in daily.daily_update(spark, folder()).collect()}
    assert got == expect
