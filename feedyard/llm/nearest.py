"""Nearest neighbours by inner product with randomly rotated one-bit codes (RaBitQ).

Every vector is turned by one random rotation and kept as the signs of its coordinates, 64 to a
word, with its length and how well the signs point its way.  An inner product with a query, whose
coordinates are rounded to a few bits, then takes a handful of bit counts, and comes with a bound
on its error.  Only vectors that could still be among the nearest by that bound are compared in
full, on their original values, so the scores returned are exact.

Queries are searched in blocks against all vectors: each task holds one bounded block of queries
and streams its share of the vectors past it, keeping only the best found so far.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedyard.llm.tables import read_table, stage

NEIGHBOURS = 20
# Width of the error bound; a vector's true value lies outside it about once in ten thousand.
CONFIDENCE = 4.0
QUERY_BITS = 6
QUERIES_PER_BLOCK = 4096
# A task streams about this many vectors past its queries.
VECTORS_PER_TASK = 16384
STEP = 2048
FOUND = "query_id long, vec_id long, score double"


def rotation(size: int, seed: int = 11) -> np.ndarray:
    """Random orthogonal matrix; `size` is a multiple of 64."""
    q, r = np.linalg.qr(np.random.default_rng(seed).normal(size=(size, size)))
    return q * np.sign(np.diag(r))


class Codes:
    """Packed signs of rotated vectors with their lengths and alignments."""

    def __init__(self, vectors: np.ndarray, turn: np.ndarray):
        self.length = np.sqrt((vectors * vectors).sum(axis=1))
        turned = (vectors / self.length[:, None]) @ turn[: vectors.shape[1]]
        self.bits = np.packbits(turned > 0, axis=1, bitorder="little").view(np.uint64)
        # inner product of the unit vector with its own signs / sqrt(size)
        self.align = np.maximum(np.abs(turned).sum(axis=1) / math.sqrt(len(turn)), 1e-6)
        self.error = np.sqrt(np.maximum(1 - self.align**2, 0)) / self.align * CONFIDENCE / math.sqrt(len(turn) - 1)


class Query:
    """A rotated unit query as bit planes of rounded coordinates."""

    def __init__(self, vector: np.ndarray, turn: np.ndarray):
        turned = (vector / np.sqrt(vector @ vector)) @ turn[: len(vector)]
        self.low = turned.min()
        self.step = max((turned.max() - self.low) / (2**QUERY_BITS - 1), 1e-12)
        levels = np.rint((turned - self.low) / self.step).astype(np.uint64)
        self.planes = [np.packbits((levels >> np.uint64(b)) & np.uint64(1) == 1, bitorder="little").view(np.uint64) for b in range(QUERY_BITS)]
        self.total = float(levels.sum()) * self.step + len(turn) * self.low

    def cosines(self, codes: Codes) -> np.ndarray:
        """Estimated cosines with all coded vectors."""
        ones = np.bitwise_count(codes.bits).sum(axis=1, dtype=np.int64)
        weighted = sum(np.bitwise_count(codes.bits & p).sum(axis=1, dtype=np.int64) << b for b, p in enumerate(self.planes))
        plus = weighted * self.step + ones * self.low
        size = codes.bits.shape[1] * 64
        return (2 * plus - self.total) / math.sqrt(size) / codes.align

    def rounding(self, codes: Codes) -> np.ndarray:
        """Largest likely effect of rounding the query's coordinates."""
        return self.step / 2 * CONFIDENCE / math.sqrt(3) / codes.align


def search_block(ids: np.ndarray, vectors: np.ndarray, batches: Iterator[tuple[np.ndarray, np.ndarray]], k: int):
    """The k best (vec_id, score) for each query vector among all batches of (ids, vectors)."""
    turn = rotation(-(-vectors.shape[1] // 64) * 64)
    queries = [Query(v, turn) for v in vectors]
    lengths = np.sqrt((vectors * vectors).sum(axis=1))
    best = [(np.zeros(0, np.int64), np.zeros(0)) for _ in ids]
    for found_ids, found in batches:
        codes = Codes(found, turn)
        for i, q in enumerate(queries):
            estimate = q.cosines(codes) * codes.length * lengths[i]
            bound = (codes.error + q.rounding(codes)) * codes.length * lengths[i]
            at_least = best[i][1][-1] if len(best[i][1]) == k else -np.inf
            if len(found) > k + 1:  # the query itself may be among them
                lower = estimate - bound
                at_least = max(at_least, np.partition(lower, len(lower) - k - 1)[len(lower) - k - 1])
            near = np.flatnonzero((estimate + bound >= at_least) & (found_ids != ids[i]))
            if len(near):
                scores = np.concatenate([best[i][1], (found[near] * vectors[i]).sum(axis=1)])
                both = np.concatenate([best[i][0], found_ids[near]])
                order = np.lexsort((both, -scores))[:k]
                best[i] = both[order], scores[order]
    return best


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: not null, empty or zero, and all components finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest(vectors: DataFrame, is_query: Column, k: int = NEIGHBOURS) -> DataFrame:
    """The k nearest of `vectors` (vec_id, embedding) to each of them for which `is_query` holds.

    Returns (query_id, rank, vec_id, score), nearest first, ties to the smaller vec_id; a query is not its own
    neighbour.  Vectors without a direction, with a null id or with another number of components than most take
    no part.  Rows with the same vec_id are all searched, each for itself; asked for is the smallest of their vectors.
    """
    valid = vectors.filter(usable(F.col("embedding")) & F.col("vec_id").isNotNull())
    valid = valid.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"))
    valid = stage(valid.withColumn("is_query", is_query))
    sizes = valid.groupBy(F.size("embedding").alias("size")).agg(F.count("*").alias("n"), F.count_if("is_query").alias("queries"))
    common = sizes.orderBy(F.desc("n"), "size").first()
    if common is None:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    valid = valid.filter(F.size("embedding") == common["size"])
    blocks, parts = -(-common["queries"] // QUERIES_PER_BLOCK) or 1, -(-common["n"] // VECTORS_PER_TASK)
    # a lane is one block of queries with one part of the vectors; both are hashed over the lanes
    block, part = F.pmod(F.xxhash64("vec_id"), F.lit(blocks)), F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(parts))
    queries = valid.filter("is_query").groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
    asked = queries.select(
        F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"), block.alias("block"), F.lit(0).alias("role"), "vec_id", "embedding"
    )
    searched = valid.select(
        part.alias("part"), F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"), F.lit(1).alias("role"), "vec_id", "embedding"
    )
    lanes = asked.select("part", "block", "role", "vec_id", "embedding").unionByName(searched.withColumn("part", F.col("part").cast("int")))
    lanes = lanes.withColumn("lane", (F.col("part") * blocks + F.col("block")).cast("int"))
    lanes = lanes.repartition(int(blocks * parts), "lane").sortWithinPartitions("lane", "role", "vec_id")

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for runs in lane_runs(batches):
            ids, queries = next(runs)
            if not len(ids):
                continue
            best = search_block(ids, queries, runs, k)
            counts = [len(b[0]) for b in best]
            yield pd.DataFrame(
                {
                    "query_id": np.repeat(ids, counts),
                    "vec_id": np.concatenate([b[0] for b in best]),
                    "score": np.concatenate([b[1] for b in best]),
                }
            )

    found = lanes.select("lane", "role", "vec_id", "embedding").mapInPandas(search, FOUND)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
    return ranked.select("query_id", F.col("rank").cast("int"), "vec_id", "score")


def lane_runs(batches: Iterator[pd.DataFrame]) -> Iterator[Iterator[tuple[np.ndarray, np.ndarray]]]:
    """Split sorted rows into lanes; each lane gives its queries at once, then its vectors in steps."""
    pending = (part for batch in batches for _, part in batch.groupby(["lane", "role"], sort=True))
    part = next(pending, None)

    def arrays(frames: list[pd.DataFrame]) -> tuple[np.ndarray, np.ndarray]:
        if not frames:
            return np.zeros(0, np.int64), np.zeros((0, 1))
        return np.concatenate([f["vec_id"] for f in frames]), np.concatenate([np.stack(f["embedding"]) for f in frames])

    while part is not None:
        lane = part["lane"].iloc[0]

        def run(lane=lane):
            nonlocal part
            queries = []
            while part is not None and part["lane"].iloc[0] == lane and part["role"].iloc[0] == 0:
                queries.append(part)
                part = next(pending, None)
            yield arrays(queries)
            while part is not None and part["lane"].iloc[0] == lane:
                for i in range(0, len(part), STEP):
                    yield arrays([part.iloc[i : i + STEP]])
                part = next(pending, None)

        current = run()
        yield current
        for _ in current:  # what a lane without queries left unread
            pass


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest embeddings of every embedding whose vec_id is divisible by 20."""
    return nearest(read_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)
