"""Rank all documents for each item by the words they share, without indexing the documents.

Reversed search: the items are few and small, the documents many and large, so the index holds the
items.  Each task gets the inverted index (term -> items that contain it) and streams its
documents' term counts through it; every item keeps a bounded heap of its best documents so far.  At
the end the tasks' heaps are merged.  No document is shuffled or indexed; what leaves a task is at most
`top` rows an item, however many documents it read.

Scores are BM25 with k1 = 0.8 and b = 0.9 in whole numbers, so they do not depend on the order of
additions.  A first pass over the documents counts them, their terms, and the documents that hold
each of the items' terms.

A term is a run of ASCII letters and digits and any characters beyond ASCII; A-Z count as a-z.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedyard.llm.tables import read_table

TOP = 10
# Items are searched in blocks whose texts have about this many bytes; a block's index is sent to all tasks.
BLOCK_BYTES = 8_000_000
# Heaps of one item are merged in up to this many groups first, so no task gets those of all tasks.
MERGE_GROUPS = 64

RANKED = "item long, doc_id long, score long"
TO_TERMS = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)
)


def terms(text: str | None) -> list[bytes]:
    """All terms of a whole text, in order, with repeats."""
    return (text or "").encode().translate(TO_TERMS).split()


def weight(documents: int, holding: int) -> int:
    """How much a term says that `holding` of all `documents` contain, in thousandths."""
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * holding + 1)))


class ItemIndex:
    """Inverted index of a block of items: for each term, the places of the items that hold it."""

    def __init__(self, items: list[Iterable[bytes]]):
        postings: dict[bytes, list[int]] = {}
        for place, held in enumerate(items):
            for term in set(held):
                postings.setdefault(term, []).append(place)
        self.size = len(items)
        self.number = {term: i for i, term in enumerate(postings)}
        self.begin = np.cumsum([0, *map(len, postings.values())])
        self.items = np.array([place for held in postings.values() for place in held], dtype=np.int64)

    def counts(self, found: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Numbers of the index's terms among `found`, and how often each occurs."""
        held = Counter(map(self.number.get, found))
        held.pop(None, None)
        return np.fromiter(held.keys(), np.int64, len(held)), np.fromiter(held.values(), np.int64, len(held))

    def scores(self, numbers: np.ndarray, values: np.ndarray) -> np.ndarray:
        """Sum of the terms' `values` for each item."""
        begin, length = self.begin[numbers], self.begin[numbers + 1] - self.begin[numbers]
        ends = np.cumsum(length)
        places = self.items[np.arange(ends[-1] if len(ends) else 0) + np.repeat(begin - ends + length, length)]
        total = np.zeros(self.size, dtype=np.int64)
        np.add.at(total, places, np.repeat(values, length))
        return total


def corpus_counts(docs: DataFrame, index: ItemIndex) -> tuple[int, int, np.ndarray]:
    """Documents with any term, the number of all their terms, and for each indexed term the documents holding it."""
    shared = docs.sparkSession.sparkContext.broadcast(index)

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        index = shared.value
        documents, length, holding = 0, 0, np.zeros(len(index.number), dtype=np.int64)
        for batch in batches:
            for text in batch["text"]:
                found = terms(text)
                documents += bool(found)
                length += len(found)
                holding[[i for i in map(index.number.get, set(found)) if i is not None]] += 1
        held = np.flatnonzero(holding)
        yield pd.DataFrame({"term": [-2, -1, *held], "n": [documents, length, *holding[held]]})

    parts = docs.select("text").mapInPandas(counted, "term long, n long")
    # one row for each term of the block
    total = {row["term"]: row["n"] for row in parts.groupBy("term").agg(F.sum("n").alias("n")).collect()}
    holding = np.array([total.get(i, 0) for i in range(len(index.number))], dtype=np.int64)
    return total.get(-2, 0), total.get(-1, 0), holding


def best_of_block(docs: DataFrame, index: ItemIndex, top: int) -> DataFrame:
    """The `top` best documents of each task for each item of the block: (item, doc_id, score)."""
    documents, length, holding = corpus_counts(docs, index)
    weights = np.array([weight(documents, n) for n in holding.tolist()], dtype=np.int64)
    shared = docs.sparkSession.sparkContext.broadcast((index, weights))

    def searched(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        index, weights = shared.value
        heaps: list[list[tuple[int, float]]] = [[] for _ in range(index.size)]
        least = np.ones(index.size, dtype=np.int64)  # what an item's next document must score
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].astype(object), batch["text"], strict=True):
                found = terms(text)
                numbers, times = index.counts(found)
                if not len(numbers):
                    continue
                norm = 100 - 90 + 90 * len(found) * documents // length
                scores = index.scores(numbers, weights[numbers] * (10**9 * times // (1000 * times + 8 * norm)))
                # the smaller id wins a tie, a null id loses it
                order = -math.inf if pd.isna(doc_id) else -doc_id
                for place in np.flatnonzero(scores >= least).tolist():
                    heap, entry = heaps[place], (int(scores[place]), order)
                    if len(heap) < top:
                        heapq.heappush(heap, entry)
                    else:
                        heapq.heappushpop(heap, entry)
                    if len(heap) == top:
                        least[place] = heap[0][0]
        rows = [
            (place, None if order == -math.inf else -order, score)
            for place, heap in enumerate(heaps)
            for score, order in heap
        ]
        yield pd.DataFrame(rows, columns=["item", "doc_id", "score"]).astype({"doc_id": "Int64"})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(searched, RANKED)


def rank_documents(docs: DataFrame, items: DataFrame, top: int = TOP, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """The `top` documents of `docs` (doc_id, text) for each item of `items` (item_id, text).

    One row (item_id, rank, doc_id, score) for each, best first; equal scores are ordered by
    doc_id, null ids last.  Only scores above 0 count, so an item may have fewer rows, or none if no
    document shares a term with it.  Rows of `items` with one item_id, null included, are one item
    with the terms of all their texts.  Repeated rows of `docs` count as documents of their own.
    """
    spark = docs.sparkSession
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + size // block_bytes
    ranked = spark.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    for b in range(blocks):
        part = items.filter(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == b)
        texts: dict[int | None, set[bytes]] = {}
        for item_id, text in part.select(F.col("item_id").cast("long"), "text").toLocalIterator():
            texts.setdefault(item_id, set()).update(terms(text))
        if not texts:
            continue
        ids = spark.createDataFrame(list(enumerate(texts)), "item long, item_id long")
        best = best_of_block(docs, ItemIndex(list(texts.values())), top)
        order = [F.desc("score"), F.asc_nulls_last("doc_id")]
        group = F.spark_partition_id() % MERGE_GROUPS
        some = best.withColumn("group", group).withColumn(
            "rank", F.row_number().over(Window.partitionBy("item", "group").orderBy(*order))
        )
        merged = some.filter(F.col("rank") <= top).withColumn(
            "rank", F.row_number().over(Window.partitionBy("item").orderBy(*order))
        )
        found = merged.filter(F.col("rank") <= top).join(F.broadcast(ids), "item")
        ranked = ranked.unionByName(found.select("item_id", "rank", "doc_id", "score"))
    return ranked


def documents_for_items(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that share most with each benchmark item."""
    return rank_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
