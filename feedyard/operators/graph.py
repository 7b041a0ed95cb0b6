"""Connected components of a bipartite graph (for example users linked through shared IPs).

Min-label propagation with pointer jumping: each round sends every node's label to its
neighbours' neighbours through the middle nodes (two aggregations, combined map-side, so a
hub node with millions of edges costs one partial minimum per task), then replaces each label
by its label's label.  Once a large component has converged all its nodes share one label, so
labels that many nodes have are looked up in a small broadcast table and only the rest are
shuffled.  Rounds repeat until no label changes; each round's labels are checkpointed to the
cluster's checkpoint folder, which cuts the lineage and survives the loss of executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedyard.session import ensure_checkpoint_dir

# A label on more than this share of all nodes is joined by broadcast; there are at most 1 / share.
COMMON_SHARE = 0.001


def _labels_of_labels(labels: DataFrame, node: str) -> DataFrame:
    """Replace each node's label by the label of that label (itself a node)."""
    uses = labels.groupBy("label").agg(F.count(F.lit(1)).alias("__uses"))
    known = labels.select(F.col(node).alias("__t"), F.col("label").alias("__next"))
    threshold = max(labels.count() * COMMON_SHARE, 1000)
    # at most 1 / COMMON_SHARE rows, whatever the graph's size
    common = uses.filter(F.col("__uses") > threshold).select("label").join(known, F.col("label") == F.col("__t"))
    marked = labels.join(F.broadcast(common.select("label", F.col("__next").alias("__common"))), "label", "left")
    done = marked.filter("__common IS NOT NULL").select(node, F.least("label", "__common").alias("label"))
    rest = marked.filter("__common IS NULL").join(known, F.col("label") == F.col("__t"))
    return done.unionByName(rest.select(node, F.least("label", "__next").alias("label")))


def connected_components(spark: SparkSession, edges: DataFrame, node: str, via: str) -> DataFrame:
    """Label every `node` with the smallest `node` value of its component (nodes joined via `via`).

    `edges` holds (node, via) pairs.  Returns (node, group_id).
    """
    ensure_checkpoint_dir(spark)
    edges = edges.select(node, via).distinct().checkpoint()
    labels = edges.select(node, F.col(node).alias("label")).distinct()
    while True:
        via_label = edges.join(labels, node).groupBy(via).agg(F.min("label").alias("label"))
        spread = edges.join(via_label, via).groupBy(node).agg(F.min("label").alias("label")).checkpoint()
        jumped = _labels_of_labels(spread, node).checkpoint()
        changed = jumped.alias("n").join(labels.alias("o"), node).filter(F.col("n.label") != F.col("o.label"))
        if changed.isEmpty():
            return jumped.select(node, F.col("label").alias("group_id"))
        labels = jumped
