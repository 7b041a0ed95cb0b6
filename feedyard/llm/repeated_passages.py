"""Remove passages that an earlier document already has, found by hashes of all windows of 13 words.

A window is a copy if a document with a smaller id has it too; copied windows that touch or overlap
make up one passage, whichever documents they come from.  Windows are compared in blocks spread over
the cluster by content: a block holds the text around one anchor, the five-word run with the lowest
hash nearby.  Every window belongs to the block of the lowest run inside it.  Equal windows have
equal anchors, so a window needs to be looked up in one block only, and since each window has a
block, also those across the border of two blocks, no passage is cut short at a border.

Only hashes of windows travel, grouped by block, a few for each anchor.  A text around an anchor
that occurs again within a batch of documents is settled there, so a passage that a third of the
corpus shares reaches its block once for each batch and not once for each document.  A short phrase
with other text around it each time is not settled so, and its block would grow with the corpus.
Crowded blocks are therefore found first and divided further by the windows themselves, which keeps
equal windows together.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedyard.llm.tables import read_table

WINDOW = 13
ANCHOR = 5
# Lowest-hash runs are chosen among the runs of one window, so a window always has an anchor.
RUNS = WINDOW - ANCHOR + 1
# A block with more rows than about this many is divided.
BLOCK_ROWS = 1 << 17
# One row in so many is counted to find these blocks: all of one text in so many, or some of a text with
# more characters than LONG.  The count decides where windows are compared, never which.
COUNTED = 16
LONG = 1 << 16
# Longer texts are hashed in slices of about this many bytes.
SLICE = 4_000_000

BASE = 0x9E3779B97F4A7C15
KNOWN_POWERS: dict[int, np.ndarray] = {}
WHITE = np.zeros(256, dtype=bool)
WHITE[[9, 10, 11, 12, 13, 32]] = True
BLANK = re.compile(rb"[\x09-\x0d\x20]")
LOOKUPS = pa.schema([("block", pa.int64()), ("doc_id", pa.int64()), ("place", pa.int64()), ("windows", pa.binary())])
COPIES = pa.schema([("doc_id", pa.int64()), ("place", pa.int64()), ("copied", pa.int64())])


def powers(base: int, n: int) -> np.ndarray:
    """base ** 0 ... base ** (n - 1) modulo 2 ** 64."""
    if len(KNOWN_POWERS.get(base, ())) < n:
        found = np.full(max(n, 1 << 16), base, dtype=np.uint64)
        found[0] = 1
        KNOWN_POWERS[base] = np.multiply.accumulate(found)
    return KNOWN_POWERS[base][:n]


def mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


def word_hashes(text: bytes) -> np.ndarray:
    """64-bit hash of each word, words being separated by ASCII white space."""
    found, at = [], 0
    while at < len(text):
        stop = BLANK.search(text, at + SLICE) if len(text) - at > SLICE else None
        stop = stop.end() if stop else len(text)
        data = np.frombuffer(text, dtype=np.uint8, count=stop - at, offset=at)
        edges = np.flatnonzero(np.diff(WHITE[data], prepend=True, append=True))
        begin, end = edges[::2], edges[1::2]
        sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers(BASE, len(data)), out=sums[1:])
        found.append((sums[end] - sums[begin]) * powers(pow(BASE, -1, 1 << 64), len(data) + 1)[begin])
        at = stop
    return mixed(np.concatenate(found)) if found else np.zeros(0, np.uint64)


def runs(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of `size` words."""
    n = len(words) - size + 1
    total = np.zeros(n, dtype=np.uint64)
    for i in range(size):
        total = total * np.uint64(BASE) + words[i : i + n]
    return mixed(total)


def anchored(text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray] | None:
    """(hash of each anchor, its first window, hashes of all windows), None under 13 words."""
    words = word_hashes(text.encode("utf-8", "replace"))
    if len(words) < WINDOW:
        return None
    low = runs(words, ANCHOR)
    lowest = np.lib.stride_tricks.sliding_window_view(low, RUNS).argmin(axis=1) + np.arange(len(words) - WINDOW + 1)
    first = np.flatnonzero(np.diff(lowest, prepend=-1))
    return low[lowest[first]], first, runs(words, WINDOW)


def counted_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of the anchors in a batch and how many of the counted rows each has."""
    for batch in batches:
        blocks = [np.zeros(0, np.uint64)]
        for key, text in zip(*(batch.column(i).to_pylist() for i in (1, 2)), strict=True):
            if found := anchored(text):
                anchor, first, _ = found
                if len(text) > LONG:
                    anchor = anchor[mixed((first ^ key << 32).view(np.uint64)) % np.uint64(COUNTED) == 0]
                blocks.append(anchor)
        block, n = np.unique(np.concatenate(blocks), return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(block.view(np.int64)), pa.array(n.astype(np.int64))], names=["block", "n"])


def crowded_blocks(rows: DataFrame) -> np.ndarray:
    """Blocks with more than about BLOCK_ROWS rows, in order; `rows` has doc_id, key and text."""
    some = rows.filter((F.length("text") > LONG) | (F.pmod(F.xxhash64("doc_id", "key"), F.lit(COUNTED)) == 0))
    counts = some.mapInArrow(counted_blocks, "block long, n long").groupBy("block").agg(F.sum("n").alias("n"))
    found = counts.filter(F.col("n") * COUNTED > BLOCK_ROWS).select("block").collect()
    return np.sort(np.array([r[0] for r in found], dtype=np.int64).view(np.uint64))


def settled_rows(block: np.ndarray, doc: np.ndarray, hashes: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Whether another row of the same block has the same windows and a smaller doc_id."""
    same = mixed(block + np.add.reduceat(hashes * np.uint64(2 * BASE + 1 & (1 << 64) - 1), np.cumsum(size) - size))
    order = np.lexsort((doc, same))
    fresh = np.flatnonzero(np.diff(same[order].view(np.int64), prepend=~same[order][:1].view(np.int64)) != 0)
    smallest = np.repeat(doc[order][fresh], np.diff(fresh, append=len(order)))
    settled = np.zeros(len(doc), dtype=bool)
    settled[order] = doc[order] > smallest
    return settled


def lookups(batches: Iterator[pa.RecordBatch], crowded: np.ndarray) -> Iterator[pa.RecordBatch]:
    """One row for each anchor of each document: its block, and the hashes of its windows.

    Where another document of the batch with a smaller id has the same windows, the row says so instead: its
    `windows` is one byte, their number, and it goes to any block.  What is left for a `crowded` block becomes
    one row for each window, in a block of that window's own.
    """
    for batch in batches:
        blocks, docs, places, windows, sizes = [], [], [], [], []
        for doc_id, key, text in zip(*(batch.column(i).to_pylist() for i in range(3)), strict=True):
            if found := anchored(text):
                anchor, first, hashes = found
                blocks.append(anchor)
                docs.append(np.full(len(anchor), doc_id))
                places.append(key << 32 | first)
                windows.append(hashes)
                sizes.append(np.diff(first, append=len(hashes)))
        if not blocks:
            continue
        block, doc, place = np.concatenate(blocks), np.concatenate(docs), np.concatenate(places)
        hashes, size = np.concatenate(windows), np.concatenate(sizes)
        settled = settled_rows(block, doc, hashes, size)
        divided = ~settled & np.isin(block, crowded)
        if divided.any():
            owner = np.repeat(np.arange(len(doc)), size)
            nth = np.arange(len(owner)) - np.repeat(np.cumsum(size) - size, size)
            single = divided[owner]
            row, window = owner[single], hashes[single]
            own_block, ones = mixed(block[row] + mixed(window)), np.ones(len(row), dtype=size.dtype)
            settled = np.concatenate([settled[~divided], settled_rows(own_block, doc[row], window, ones)])
            block = np.concatenate([block[~divided], own_block])
            place = np.concatenate([place[~divided], place[row] + nth[single]])
            doc, size = np.concatenate([doc[~divided], doc[row]]), np.concatenate([size[~divided], ones])
            hashes = np.concatenate([hashes[~single], window])
        # bytes of all rows in one buffer: four for each window, or the number of windows
        width = np.where(settled, 1, 4 * size)
        ends = np.concatenate([[0], np.cumsum(width)])
        data = np.empty(ends[-1], dtype=np.uint8)
        kept = np.repeat(~settled, size)
        data[np.repeat(~settled, width)] = hashes[kept].astype("<u4").view(np.uint8)
        data[ends[:-1][settled]] = size[settled]
        block = np.where(settled, mixed((doc ^ place << 20).view(np.uint64)), block).view(np.int64)
        for i in range(0, len(doc), 1 << 16):
            n = min(1 << 16, len(doc) - i)
            part = ends[i : i + n + 1]
            binary = pa.Array.from_buffers(
                pa.binary(), n, [None, pa.py_buffer((part - part[0]).astype(np.int32)), pa.py_buffer(data[part[0] : part[-1]])]
            )
            rows = [pa.array(x[i : i + n]) for x in (block, doc, place)]
            yield pa.RecordBatch.from_arrays([*rows, binary], schema=LOOKUPS)


def copied_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Bits of the windows at each place that a document with a smaller id has too.

    Rows come ordered by block and doc_id, so the first row with a window is the earliest document that has it.
    What the last block of a batch has seen is carried into the next batch.
    """
    seen_block, seen_window, seen_doc = 0, np.zeros(0, np.uint32), np.zeros(0, np.int64)
    for batch in batches:
        if not batch.num_rows:
            continue
        block, doc, place = (batch.column(i).to_numpy() for i in range(3))
        binary = batch.column(3)
        ends = np.frombuffer(binary.buffers()[1], dtype=np.int32)[binary.offset : binary.offset + len(binary) + 1]
        data = np.frombuffer(binary.buffers()[2] or b"", dtype=np.uint8)
        width = np.diff(ends)
        settled = np.flatnonzero(width == 1)
        bits = (np.int64(1) << data[ends[settled]].astype(np.int64)) - 1
        # a block with one row has nothing to compare, unless it may go on in another batch
        near = np.concatenate([[block[0] == seen_block], block[1:] == block[:-1]])
        near = (near | np.append(near[1:], True)) & (width > 1)
        rows = np.flatnonzero(near)
        count = width[rows] // 4
        owner = np.repeat(rows, count)
        nth = np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)
        at = ends[owner].astype(np.int64) + 4 * nth
        window = sum(data[at + i].astype(np.uint32) << np.uint32(8 * i) for i in range(4)) if len(at) else np.zeros(0, np.uint32)
        old = len(seen_window) if block[0] == seen_block else 0
        all_block = np.concatenate([np.full(old, seen_block), block[owner]])
        all_window = np.concatenate([seen_window[:old], window])
        all_doc = np.concatenate([seen_doc[:old], doc[owner]])
        order = np.lexsort((all_doc, all_window, all_block))
        b, w, d = all_block[order], all_window[order], all_doc[order]
        fresh = np.ones(len(order), dtype=bool)
        fresh[1:] = (b[1:] != b[:-1]) | (w[1:] != w[:-1])
        head = np.flatnonzero(fresh)
        copied = np.zeros(len(order), dtype=bool)
        copied[order] = d > np.repeat(d[head], np.diff(head, append=len(order)))
        flags = np.zeros(len(block), dtype=np.int64)
        np.bitwise_or.at(flags, owner, copied[old:].astype(np.int64) << nth)
        flags[settled] = bits
        last = head[b[head] == block[-1]]
        seen_block, seen_window, seen_doc = block[-1], w[last], d[last]
        out = np.flatnonzero(flags)
        yield pa.RecordBatch.from_arrays([pa.array(x[out]) for x in (doc, place, flags)], schema=COPIES)


def text_key(text: str = "text"):
    """Tells apart rows that share a doc_id: 31 bits of the text's hash."""
    return F.xxhash64(text).bitwiseAND((1 << 31) - 1)


def all_lookups(docs: DataFrame) -> DataFrame:
    """Rows of `lookups` for all documents that have an id and a text."""
    rows = docs.filter("doc_id IS NOT NULL AND text IS NOT NULL")
    rows = rows.select(F.col("doc_id").cast("long"), text_key().alias("key"), "text")
    crowded = docs.sparkSession.sparkContext.broadcast(crowded_blocks(rows))
    return rows.mapInArrow(lambda batches: lookups(batches, crowded.value), "block long, doc_id long, place long, windows binary")


def copied_places(docs: DataFrame) -> DataFrame:
    """For each document with copied windows: (doc_id, key, places).

    A place is (first word << RUNS) with a bit for each of the windows from there on that are copies.
    """
    spread = all_lookups(docs).repartition("block")
    found = spread.sortWithinPartitions("block", "doc_id").mapInArrow(copied_windows, "doc_id long, place long, copied long")
    place = F.shiftleft(F.col("place").bitwiseAND((1 << 32) - 1), RUNS) + F.col("copied")
    return found.groupBy("doc_id", F.shiftright("place", 32).alias("key")).agg(F.collect_list(place).alias("places"))


def factors(places: np.ndarray | None, n_words: int) -> list[tuple[int, int]]:
    """Copied stretches of a document, as (first word, word after the last), in order and apart."""
    if places is None or not len(places):
        return []
    places = np.asarray(places, dtype=np.int64)
    bits = places[:, None] >> np.arange(RUNS) & 1
    row, nth = np.nonzero(bits)
    edge = np.zeros(n_words + 1, dtype=np.int64)
    start = np.unique((places >> RUNS)[row] + nth)
    np.add.at(edge, start, 1)
    np.add.at(edge, start + WINDOW, -1)
    inside = np.cumsum(edge) > 0
    ends = np.flatnonzero(np.diff(inside.astype(np.int8), prepend=0, append=0))
    return list(zip(ends[::2].tolist(), ends[1::2].tolist(), strict=True))


def without_copies(docs: DataFrame) -> DataFrame:
    """Add what is left of each text of `docs` (doc_id, text, ...) without passages of earlier documents.

    Adds n_words, n_removed, kept (the remaining words, one blank apart) and spans (first word, word after the
    last).  A passage is removed where 13 or more words in a row also stand in a document with a smaller doc_id;
    rows with the same doc_id do not count as earlier.  A null text has no words; rows with a null doc_id are
    left whole and nothing is removed on their account.
    """
    places = copied_places(docs).select(F.col("doc_id").alias("__doc"), F.col("key").alias("__key"), "places")
    same = (F.col("doc_id").cast("long") == F.col("__doc")) & (text_key() == F.col("__key"))
    joined = docs.select(F.struct(*docs.columns).alias("document"), "doc_id", "text").join(places, same, "left")

    @F.pandas_udf("n_words long, n_removed long, kept string, spans array<struct<start:long,stop:long>>")
    def rest(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for texts, found in batches:
            rows = []
            for text, copied in zip(texts, found, strict=True):
                words = (text or "").encode("utf-8", "replace").split()
                kept, at, spans = [], 0, factors(copied, len(words))
                for start, stop in spans:
                    kept += words[at:start]
                    at = stop
                kept += words[at:]
                spans = [{"start": a, "stop": b} for a, b in spans]
                rows.append((len(words), len(words) - len(kept), b" ".join(kept).decode(), spans))
            yield pd.DataFrame(rows, columns=["n_words", "n_removed", "kept", "spans"])

    return joined.withColumn("rest", rest("text", "places")).select("document.*", "rest.*")


def documents_without_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Words, removed words and digest of the remaining text of every document."""
    left = without_copies(read_table(spark, folder, "documents").select("doc_id", "text"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"), "spans")
