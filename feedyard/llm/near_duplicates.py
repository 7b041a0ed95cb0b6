"""Near duplicates by SimHash fingerprints and multi-index hashing.

A document's 64-bit fingerprint has each bit that is set in over half of its shingles' hashes,
so texts that share most shingles differ in few bits.  Documents whose fingerprints differ in at
most three bits are linked, and linked documents form components.

Finding the links: three differing bits over two 32-bit halves leave at most one in one of
them.  Every distinct fingerprint is stored in a table under each of its halves, and looks up
each half together with the 32 values one bit away; what it meets is checked on all 64 bits.
Any corpus size keeps the 66 lookups a fingerprint, and no pair beyond the limit is missed.

Copies cost nothing extra: equal fingerprints are one entry, however many documents have them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedyard.llm.tables import read_table, stage
from feedyard.operators.graph import connected_components

SHINGLE_WORDS = 3
MAX_BITS = 3
HASH_SEED = 42


def fingerprint(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """64-bit SimHash of a text as a signed integer.

    Words are separated by ASCII white space, A-Z count as a-z, shingles are weighted by how often
    they occur.  A text with fewer words than a shingle is one shingle; without words it is 0.
    """
    found = (text or "").encode("utf-8", "replace").lower().split()
    if not found:
        return 0
    if len(found) < words:
        shingles = [b" ".join(found)]
    else:
        shingles = map(b" ".join, zip(*(found[i:] for i in range(words)), strict=False))
    hashes = np.array([xxhash.xxh64_intdigest(s, HASH_SEED) for s in shingles], dtype="<u8")
    counts = np.zeros(64, dtype=np.int64)
    for i in range(0, len(hashes), 4096):
        bits = np.unpackbits(hashes[i : i + 4096].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.uint16)
    packed = np.packbits(counts * 2 > len(hashes), bitorder="little")
    return int(packed.view("<i8")[0])


def with_fingerprints(docs: DataFrame, text: str = "text", out: str = "fp", words: int = SHINGLE_WORDS) -> DataFrame:
    """Add each whole text's fingerprint as a signed 64-bit integer."""

    @F.pandas_udf("long")
    def prints(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([fingerprint(t, words) for t in batch], dtype="int64")

    return docs.withColumn(out, prints(F.col(text)))


def close_pairs(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Pairs (a, b), a < b, of the distinct values in `prints` (fp) that differ in at most `max_bits` bits."""
    if not 0 <= max_bits <= 3:
        raise ValueError("two halves with one differing bit each cover at most 3 bits")
    # the half's value with its place in bit 32, so that both halves share one key column
    halves = "array(shiftrightunsigned(fp, 32), (fp & 4294967295L) | 4294967296L)"
    ball = "transform(sequence(-1, 31), i -> IF(i < 0, half, half ^ shiftleft(1L, i)))"
    table = prints.select("fp", F.explode(F.expr(halves)).alias("key")).alias("t")
    lookups = prints.select("fp", F.explode(F.expr(f"flatten(transform({halves}, half -> {ball}))")).alias("key"))
    found = lookups.alias("q").join(
        table,
        (F.col("q.key") == F.col("t.key"))
        & (F.col("q.fp") < F.col("t.fp"))
        & (F.bit_count(F.col("q.fp").bitwiseXOR(F.col("t.fp"))) <= max_bits),
    )
    return found.select(F.col("q.fp").alias("a"), F.col("t.fp").alias("b")).distinct()


def linked_rows(docs: DataFrame, words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One row (doc_id, text_hash, fp, group_id, component_id) for each row of `docs` (doc_id, text).

    group_id is a fingerprint that stands for the component; components that share their smallest
    doc_id have different ones.
    """
    prints = with_fingerprints(docs, words=words).select("doc_id", F.xxhash64("text").alias("text_hash"), "fp")
    prints = stage(prints)
    distinct = prints.groupBy("fp").agg(F.min("doc_id").alias("first"))
    links = stage(close_pairs(distinct, max_bits))
    ends = links.select(F.explode(F.array("a", "b")).alias("fp"), F.struct("a", "b").alias("link"))
    groups = connected_components(docs.sparkSession, ends, "fp", "link")
    labelled = distinct.join(groups, "fp", "left").withColumn("group_id", F.coalesce("group_id", "fp"))
    smallest = labelled.groupBy("group_id").agg(F.min("first").alias("component_id"))
    components = labelled.join(smallest, "group_id").select("fp", "group_id", "component_id")
    return prints.join(components, "fp", "left").select("doc_id", "text_hash", "fp", "group_id", "component_id")


def near_duplicate_components(docs: DataFrame, words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One row (doc_id, fp, component_id) for each row of `docs` (doc_id, text).

    component_id is the smallest doc_id that links lead to, the row's own included.  Null doc_ids
    are never the smallest; a component of null ids alone has a null component_id.  Repeated rows
    each give a row.
    """
    return linked_rows(docs, words, max_bits).select("doc_id", "fp", "component_id")


def keep_one_of_each(docs: DataFrame, words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """`docs` (doc_id, text, ...) with one document left of each component: the one with the smallest doc_id.

    Of several rows with that doc_id in one component one is kept; texts of one doc_id that are not
    linked stay, each for its own component.  Rows with a null doc_id stay: nothing tells them apart
    from one another.
    """
    rows = linked_rows(docs.select("doc_id", "text"), words, max_bits)
    first = rows.filter("doc_id = component_id").groupBy("doc_id", "group_id").agg(F.min("text_hash").alias("__hash"))
    named = docs.filter("doc_id IS NOT NULL").withColumn("__hash", F.xxhash64("text"))
    kept = named.join(first.select("doc_id", "__hash").distinct(), ["doc_id", "__hash"], "left_semi")
    kept = kept.dropDuplicates(["doc_id", "__hash"]).select(*docs.columns)
    return kept.unionByName(docs.filter("doc_id IS NULL"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint (16 hex digits) and near-duplicate component of every document."""
    found = near_duplicate_components(read_table(spark, folder, "documents").select("doc_id", "text"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")
