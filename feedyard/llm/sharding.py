"""Divide a corpus into shards of nearly equal bytes by a k-d tree over its metadata.

The tree is built from the top: every node is cut across the dimension in which its documents
spread widest, at the weighted median of their sizes (or at the share of its shards, if they
are an odd number), until each leaf holds one shard's bytes.  Documents of a shard are thereby
alike in language, source, size and age.

All nodes of a level are cut together.  A weighted median comes from a histogram of bytes over
each node's range, repeated inside the bucket where the median lies until that bucket is small;
each pass is one aggregation that returns a row per node.  The tree itself is a nested CASE
expression, so no pass shuffles documents.  Only built-in functions are used.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedyard.llm.tables import read_table, stage

SHARDS = 40
BUCKETS = 2048
# A cut may miss its share by this part of a shard, or by one document.
TOLERANCE = 0.002
# Rows are numbered in runs of this many, so that no shard's rows meet in one task.
RUN_BITS = 14


@dataclass
class Node:
    shards: int
    dimension: str | None = None
    cut: int = 0
    children: list[Node] = field(default_factory=list)


def order_key(position: Column, row: Column) -> Column:
    """Integer order of a position from 0 to 1; equal positions are told apart by a hash of the row."""
    level = F.floor(F.least(F.greatest(F.coalesce(position, F.lit(0.0)), F.lit(0.0)), F.lit(1.0)) * (2**31 - 1))
    return level.cast("long") * (1 << 31) + F.xxhash64(row).bitwiseAND((1 << 31) - 1)


def hashed_position(c: Column) -> Column:
    """Position of a text value: equal values meet, null is 0."""
    return F.pmod(F.xxhash64(c), F.lit(1 << 30)) / float(1 << 30)


def branches(root: Node, leaf) -> Column:
    """The tree as an expression that gives `leaf(node)` for the node a row belongs to."""
    if not root.children:
        return leaf(root)
    low, high = root.children
    return F.when(F.col(root.dimension) <= F.lit(root.cut), branches(low, leaf)).otherwise(branches(high, leaf))


def leaves(root: Node) -> list[Node]:
    return [x for child in root.children for x in leaves(child)] if root.children else [root]


def build_tree(rows: DataFrame, dimensions: list[str], shards: int) -> Node:
    """Cut `rows` (size and an order key per dimension) into `shards` leaves of nearly equal size."""
    root = Node(shards)
    while open_nodes := [x for x in leaves(root) if x.shards > 1]:
        number = {id(x): i for i, x in enumerate(open_nodes)}
        numbered = rows.withColumn("node", branches(root, lambda x: F.lit(number.get(id(x)))).cast("int"))
        numbered = numbered.filter("node IS NOT NULL")
        spans = [f(d).alias(f"{n}_{d}") for d in dimensions for n, f in (("lo", F.min), ("hi", F.max))]
        state = {}
        for r in numbered.groupBy("node").agg(F.sum("size").alias("size"), F.count("*").alias("n"), *spans).collect():
            widest = max(dimensions, key=lambda d, r=r: r[f"hi_{d}"] - r[f"lo_{d}"])
            share = r["size"] * (open_nodes[r["node"]].shards // 2) / open_nodes[r["node"]].shards
            # bytes before the range that is searched, the range, and whether it may shrink further
            state[r["node"]] = {"of": widest, "share": share, "size": r["size"], "before": 0, "lo": r[f"lo_{widest}"], "hi": r[f"hi_{widest}"], "open": r["n"] > 1}
        for i, x in enumerate(open_nodes):
            if i not in state:  # no documents: one leaf is as good as several
                x.shards = 1
        while searched := {i: s for i, s in state.items() if s["open"]}:
            # at most one row per shard
            ranges = rows.sparkSession.sql(
                "SELECT * FROM VALUES "
                + ", ".join(
                    f"({i}, {dimensions.index(s['of'])}, {s['lo']}L, {s['hi']}L, {s['share'] - s['before']}D)"
                    for i, s in searched.items()
                )
                + " AS ranges(node, dimension, lo, hi, rest)"
            )
            keyed = numbered.join(F.broadcast(ranges), "node").withColumn("k", F.array(*dimensions)[F.col("dimension")])
            bucket = F.expr(f"(k - lo) DIV ((hi - lo) DIV {BUCKETS} + 1)").alias("bucket")
            histogram = keyed.filter("k BETWEEN lo AND hi").groupBy("node", "rest", bucket)
            histogram = histogram.agg(F.sum("size").alias("size"), F.min("k").alias("lo"), F.max("k").alias("hi"))
            upto = F.sum("size").over(Window.partitionBy("node").orderBy("bucket"))
            crossed = histogram.withColumn("upto", upto).filter("upto >= rest AND upto - size < rest")
            for r in crossed.collect():
                s = state[r["node"]]
                s |= {"before": s["before"] + r["upto"] - r["size"], "lo": r["lo"], "hi": r["hi"], "bucket": r["size"]}
                s["open"] = r["lo"] < r["hi"] and r["size"] > TOLERANCE * s["size"] / open_nodes[r["node"]].shards
        for i, s in state.items():
            x, bucket = open_nodes[i], s.get("bucket", s["size"])
            # the last bucket goes to the side that leaves the shares closer
            into = abs(s["before"] + bucket - s["share"]) <= abs(s["before"] - s["share"])
            x.dimension, x.cut = s["of"], s["hi"] if into else s["lo"] - 1
            below = (s["before"] + bucket * into) / max(s["size"], 1)
            low = min(max(round(x.shards * below), 1), x.shards - 1)
            x.children = [Node(low), Node(x.shards - low)]
    return root


def with_slots(rows: DataFrame) -> DataFrame:
    """Number each shard's rows from 0 without gaps, in the order of `row`."""
    runs = rows.withColumn("run", F.shiftright("row", RUN_BITS))
    sizes = runs.groupBy("shard", "run").agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy("shard").orderBy("run")) - F.col("n")
    starts = sizes.select("shard", "run", before.alias("start"))
    place = F.row_number().over(Window.partitionBy("shard", "run").orderBy("row")) - 1
    return runs.withColumn("place", place).join(starts, ["shard", "run"]).withColumn("slot", F.col("start") + F.col("place"))


def shard_documents(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Shard and slot of each row of `docs` (doc_id, text, lang, source).

    Returns (doc_id, size, text_crc32, shard, slot); size is the text's UTF-8 bytes plus 16, a null
    text counts as empty.  Every row is placed, repeated rows and null ids too.  With fewer
    documents than shards some shards stay empty.
    """
    text = F.coalesce("text", F.lit(""))
    bounds = docs.agg(F.min("doc_id"), F.max("doc_id")).first()
    low, high = bounds[0] or 0, bounds[1] or 0
    # rows get a number before they are written, so it stays theirs
    numbered = docs.withColumn("row", F.monotonically_increasing_id())
    size = (F.octet_length(text) + 16).cast("long")
    rows = stage(
        numbered.select(
            "doc_id",
            "row",
            size.alias("size"),
            F.crc32(text).alias("text_crc32"),
            order_key(hashed_position(F.col("lang")), F.col("row")).alias("by_lang"),
            order_key(hashed_position(F.col("source")), F.col("row")).alias("by_source"),
            order_key(F.log2(size) / 32, F.col("row")).alias("by_size"),
            order_key((F.col("doc_id") - low) / float(max(high - low, 1)), F.col("row")).alias("by_id"),
        )
    )
    tree = build_tree(rows, ["by_lang", "by_source", "by_size", "by_id"], shards)
    number = {id(x): i for i, x in enumerate(leaves(tree))}
    placed = rows.withColumn("shard", branches(tree, lambda x: F.lit(number[id(x)])))
    return with_slots(placed).select("doc_id", "size", "text_crc32", F.col("shard").cast("int"), F.col("slot").cast("long"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 40 shards of nearly equal bytes."""
    return with_law(shard_documents(read_table(spark, folder, "documents")))


def with_law(placed: DataFrame) -> DataFrame:
    """Add what the shards keep equal (`bytes`); adding a shard moves documents freely, so none is forecast."""
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
