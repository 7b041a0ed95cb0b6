"""Small feed files built by the tests.  All IDs, names and URLs are made up for the tests."""

from __future__ import annotations

from feedyard.sources.warehouse import FACT_SCHEMAS

STD_HEADER = "UserID,EventID,EventTypeID,EventDate,CampaignID,SiteID,EntityID,PlacementID,IP,AdvertiserID,Referrer"
STD_ROWS = [
    "u-1,e-1,1,1/5/2024 12:00:00 AM,10,20,30,40,192.0.2.1,7,http://example.com/a?x=1",
    "u-1,e-1,2,1/5/2024 12:00:00 AM,10,20,30,40,192.0.2.2,7,http://example.com/b",
    "u-2,e-1,1,1/5/2024 12:00:00 AM,10,,30,40,192.0.2.3,99,http://example.com/o'n;s=1",
    "u-3,e-3,1,2/30/2024 1:00:00 AM,10,20,30,40,192.0.2.4,7,",
    "u-4,e-4,1,1/5/2024 3:04:05 PM,10,20,30,40,192.0.2.5,7,http://example.com/a,b",
]
ADV_HEADER = "﻿AdvertiserID,AdvertiserName,AccountID,AccountName"
ADV_ROWS = ['"0","Other","1","Net"', '"7","Acme Co","1","Net"']


def file_lines(name: str, lines: list[str], crlf: bool = True) -> list[tuple]:
    end = "\r" if crlf else ""
    return [(name, i, line + end) for i, line in enumerate(lines)]


def reorder(header: str, rows: list[str], order: list[int]) -> list[str]:
    """The same file with its columns in another order."""
    out = []
    for line in [header] + rows:
        fields = line.split(",")
        if len(fields) != len(header.split(",")):
            out.append(line)
            continue
        out.append(",".join(fields[i] for i in order))
    return out


LINES_SCHEMA = "file_name string, line_no bigint, line string"
TIMES = {"EventDate", "ConversionDate", "InteractionDate"}


def feed(kind, *rows: dict[str, str]) -> list[str]:
    """A file's lines: its header, then rows with the given fields; other fields are 1, times an hour of 1 December 2026."""
    lines = [",".join(kind.names)]
    for row in rows:
        lines.append(",".join(row.get(n, "12/1/2026 1:00:00 AM" if n in TIMES else "1") for n in kind.names))
    return lines


def write_folder(spark, folder: str, lines: list[tuple], archives: list[tuple], recorded: list[str], stored: dict[str, dict[str, str]]) -> None:
    """A folder of tables with these feed lines, archives and ledger names, and at most one row in each stored table.

    `stored` has that row's columns as SQL; the others are null.
    """
    names = sorted({line[0] for line in lines} | {a[0] for a in archives})
    tables = {
        "feed_lines": spark.createDataFrame(lines, LINES_SCHEMA),
        "match_lines": spark.createDataFrame(file_lines("MM_CLD_Match_AdvertisersMatchFile_240101.csv", [ADV_HEADER] + ADV_ROWS), LINES_SCHEMA),
        "feed_archives": spark.createDataFrame(archives, "archive_name string, content binary"),
        "processed_files": spark.createDataFrame([(n,) for n in recorded], "filename string").selectExpr("filename", "current_timestamp() AS ts"),
        "landing_files": spark.createDataFrame([(n,) for n in names], "file_name string").selectExpr(
            "concat('/landing/', file_name) AS path", "file_name", "1L AS length", "current_timestamp() AS modified"
        ),
    }
    for name, schema in FACT_SCHEMAS.items():
        values = stored.get(name)
        columns = [f"CAST({(values or {}).get(f.name, 'NULL')} AS {f.dataType.simpleString()}) AS {f.name}" for f in schema]
        tables[name] = spark.range(1 if values else 0).selectExpr(*columns)
    for name, table in tables.items():
        table.write.parquet(f"{folder}/{name}.parquet")
