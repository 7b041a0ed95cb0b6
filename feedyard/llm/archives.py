"""Convert legacy ARC web archives to WARC files, and read WARC files.

An ARC archive begins with a version block whose last line names the fields of the header line
that stands before each record: version 1 has five, version 2 ten, and the last one is always the
length of what follows.  The converter reads each record by those fields and its declared length,
and gives it what WARC asks for: an identifier (the same whenever the same table of archives is converted), a
timestamp, a record type, and SHA-1 digests of its block and its payload.

Payloads that occur more than once are stored once: the first record is a response, the others
are revisits that name it.  Which is first follows from digests alone; payloads are never grouped,
so a page saved a million times does not meet in one task.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Response header that numbers the records of a crawl; of equal payloads the lowest is kept.
NUMBER_HEADER = "X-Record-Number"
# WARC files are kept small enough for one task to hold one as a whole.
RECORDS_PER_FILE = 2_000

ARC_RECORDS = (
    "id string, number long, url string, ip string, date string, media string, head binary, payload binary, "
    "payload_digest string"
)
WARC_RECORDS = (
    "id string, record_type string, url string, date string, number long, payload_bytes long, "
    "payload_digest string, refers_to_id string, payload binary"
)


def sha1(data: bytes) -> str:
    """SHA-1 in base32, 32 characters."""
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def unzipped(data: bytes) -> bytes:
    """Content of a gzip file of one or many members; other data as it is."""
    if data[:2] != b"\x1f\x8b":
        return data
    parts = []
    while data[:2] == b"\x1f\x8b":
        member = zlib.decompressobj(31)
        parts.append(member.decompress(data))
        data = member.unused_data
    return b"".join(parts)


def arc_records(archive: bytes) -> Iterator[tuple[int, dict[str, str], bytes]]:
    """(offset, header fields, content) of each record after the version block.

    Reading ends where a header line does not have the archive's fields or its record is cut short.
    """
    names, at = ["url", "ip-address", "archive-date", "content-type", "length"], 0
    while at < len(archive):
        stop = archive.find(b"\n", at)
        if stop < 0:
            return
        line = archive[at:stop].decode("utf-8", "replace").strip()
        if not line:  # between records
            at = stop + 1
            continue
        # only the URL, the first field, may hold blanks
        values = line.rsplit(" ", len(names) - 1)
        if len(values) != len(names) or not values[-1].isdigit():
            return
        content = archive[stop + 1 : stop + 1 + int(values[-1])]
        if len(content) < int(values[-1]):
            return
        if at == 0 and line.startswith("filedesc:"):
            names = content.decode("utf-8", "replace").strip().splitlines()[-1].lower().split(" ")
            names[-1] = "length"
        else:
            yield at, dict(zip(names, values, strict=True)), content
        at = stop + 1 + len(content)


def http_parts(content: bytes) -> tuple[bytes, bytes]:
    """Header (with its empty line) and body of a saved HTTP response; without one, all is body."""
    if not content.startswith(b"HTTP/"):
        return b"", content
    end = re.search(rb"\r?\n\r?\n", content)
    return (content[: end.end()], content[end.end() :]) if end else (content, b"")


def header_number(head: bytes, name: str) -> int | None:
    found = re.search(rb"(?im)^" + re.escape(name.encode()) + rb":[ \t]*(-?\d+)[ \t]*\r?$", head)
    return int(found[1]) if found else None


def read_arc(archives: DataFrame, number_header: str = NUMBER_HEADER) -> DataFrame:
    """Records of `archives` (archive_name, content), plain or gzipped, with WARC identifiers and dates.

    An archive that the table holds twice is read twice, and its records get identifiers of their own.
    """

    def records(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        columns = [c.split()[0] for c in ARC_RECORDS.split(", ")]
        for batch in batches:
            for name, content, row in zip(batch["archive_name"], batch["content"], batch["row"], strict=True):
                rows = []
                for offset, fields, block in arc_records(unzipped(bytes(content or b""))):
                    head, payload = http_parts(block)
                    d = re.sub(r"\D", "", fields.get("archive-date", "")).ljust(14, "0")
                    rows.append(
                        (
                            f"urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{name}#{row}#{offset}')}",
                            header_number(head, number_header),
                            fields.get("url", ""),
                            fields.get("ip-address", ""),
                            f"{d[:4]}-{d[4:6]}-{d[6:8]}T{d[8:10]}:{d[10:12]}:{d[12:14]}Z",
                            fields.get("content-type", ""),
                            head,
                            payload,
                            sha1(payload),
                        )
                    )
                yield pd.DataFrame(rows, columns=columns).astype({"number": "Int64"})

    rows = archives.select("archive_name", "content", F.monotonically_increasing_id().alias("row"))
    return rows.mapInPandas(records, ARC_RECORDS)


def warc_record(r: dict) -> bytes:
    """One WARC record up to the first of the two line ends that follow its block."""
    http, revisit = bool(r["head"]), r["refers_to_id"] is not None
    kind = "revisit" if revisit else "response" if http else "resource"
    block = r["head"] if revisit else r["head"] + r["payload"]
    media = "application/http; msgtype=response" if http else r["media"] or "application/octet-stream"
    lines = [
        "WARC/1.1",
        f"WARC-Type: {kind}",
        f"WARC-Record-ID: <{r['id']}>",
        f"WARC-Date: {r['date']}",
        f"WARC-Target-URI: {r['url']}",
        f"WARC-IP-Address: {r['ip']}" if r["ip"] not in ("", "0.0.0.0") else "",
        f"WARC-Payload-Digest: sha1:{r['payload_digest']}",
        f"WARC-Block-Digest: sha1:{sha1(block)}",
        f"WARC-Refers-To: <{r['refers_to_id']}>" if revisit else "",
        "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest" if revisit else "",
        f"Content-Type: {media}",
        f"Content-Length: {len(block)}",
    ]
    return "\r\n".join(x for x in lines if x).encode() + b"\r\n\r\n" + block + b"\r\n"


def write_warc(records: DataFrame, path: str) -> None:
    """Write `records` as gzipped WARC files into the new folder `path`.

    Of records with equal payloads the one with the lowest number (ties: the lowest id) is stored in full;
    a record without a number only if none of them has one.
    """
    slim = records.select("id", "number", "payload_digest")
    order = F.struct(F.col("number").isNull().alias("unnumbered"), "number", "id")
    first = slim.groupBy("payload_digest").agg(F.min(order).alias("first"))
    revisits = slim.join(first, "payload_digest").filter("id <> first.id")
    marked = records.join(revisits.select("id", F.col("first.id").alias("refers_to_id")), "id", "left")

    def written(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            batch["refers_to_id"] = batch["refers_to_id"].astype(object).where(batch["refers_to_id"].notna(), None)
            yield pd.DataFrame({"record": [warc_record(r) for r in batch.to_dict("records")]})

    text = marked.mapInPandas(written, "record binary").select(F.col("record").cast("string"))
    writer = text.write.option("lineSep", "\r\n").option("compression", "gzip")
    writer.option("maxRecordsPerFile", RECORDS_PER_FILE).text(path)


def warc_records(archive: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """(header fields in lower case, block) of each record, by its declared length."""
    at = 0
    while (end := archive.find(b"\r\n\r\n", at)) >= 0:
        lines = archive[at:end].decode("utf-8", "replace").split("\r\n")
        fields = {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in lines[1:])}
        stop = end + 4 + int(fields["content-length"])
        yield fields, archive[end + 4 : stop]
        at = stop + 4


def read_warc(files: DataFrame, number_header: str = NUMBER_HEADER) -> DataFrame:
    """Records of WARC `files` (content); a revisit keeps its payload's digest and length but not its bytes.

    Raises if a stored block or payload does not have the digest that its header declares.
    """

    def records(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        columns = [c.split()[0] for c in WARC_RECORDS.split(", ")]
        for batch in batches:
            for content in batch["content"]:
                rows = []
                for fields, block in warc_records(unzipped(bytes(content))):
                    revisit = fields["warc-type"] == "revisit"
                    head, payload = http_parts(block) if "http" in fields["content-type"] else (b"", block)
                    digest = fields["warc-payload-digest"].removeprefix("sha1:")
                    if f"sha1:{sha1(block)}" != fields["warc-block-digest"] or not revisit and sha1(payload) != digest:
                        raise ValueError(f"record {fields['warc-record-id']} is damaged")
                    size = header_number(head, "Content-Length") if revisit else len(payload)
                    rows.append(
                        (
                            fields["warc-record-id"].strip("<>"),
                            fields["warc-type"],
                            fields["warc-target-uri"],
                            fields["warc-date"],
                            header_number(head, number_header),
                            size,
                            digest,
                            fields["warc-refers-to"].strip("<>") if revisit else None,
                            None if revisit else payload,
                        )
                    )
                yield pd.DataFrame(rows, columns=columns).astype({"number": "Int64", "payload_bytes": "Int64"})

    return files.select("content").mapInPandas(records, WARC_RECORDS)


def convert_archives(archives: DataFrame, path: str) -> DataFrame:
    """Convert ARC `archives` (archive_name, content) to WARC files under the new folder `path` and read them back.

    Returns (number, url, date, payload_bytes, payload_digest, record_type, refers_to); refers_to is the number of
    the record that holds a revisit's payload.
    """
    write_warc(read_arc(archives), path)
    files = archives.sparkSession.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path)
    found = read_warc(files).drop("payload")
    holders = found.filter("record_type <> 'revisit'").select(F.col("id").alias("refers_to_id"), F.col("number").alias("refers_to"))
    wanted = found.filter("record_type = 'revisit'").select("refers_to_id").distinct()
    return found.join(holders.join(wanted, "refers_to_id", "left_semi"), "refers_to_id", "left").select(
        "number", "url", "date", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )
