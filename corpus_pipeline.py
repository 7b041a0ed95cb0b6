"""Prepare a training corpus from `documents`: filter, de-duplicate, decontaminate, mix, shard.

Each stage takes (spark, documents, folder) and returns the documents it keeps, with their
columns; the last one returns where each kept document goes.  `run` writes every stage's result to
the cluster's shared checkpoint folder and reads it back for the next stage, so a stage that is
interrupted starts from its predecessor's files.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedyard.llm import decontamination, mixing, near_duplicates, sharding, toxicity
from feedyard.llm.tables import read_table
from feedyard.session import ensure_checkpoint_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out documents whose toxicity score is 0.5 or more."""
    model = toxicity.train(docs, read_table(spark, folder, "labels"))
    return toxicity.score(docs, model, out="__toxic").filter(F.col("__toxic") < 0.5).drop("__toxic")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first document of each group of near duplicates."""
    return near_duplicates.keep_one_of_each(docs)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out documents that contain a benchmark item."""
    return decontamination.drop_contaminated(docs, read_table(spark, folder, "benchmark"))


def mix_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat documents of scarce languages until the languages have their target shares."""
    return mixing.mix(docs, read_table(spark, folder, "labels"))


def assign_shards(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Shard and slot of every document left."""
    return sharding.shard_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_copies),
    ("language mix", mix_languages),
    ("shards", assign_shards),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents and return the last one's result."""
    target = f"{ensure_checkpoint_dir(spark).rstrip('/')}/corpus-{uuid.uuid4().hex}"
    docs = read_table(spark, folder, "documents")
    for i, (_, apply) in enumerate(STAGES):
        path = f"{target}/{i}"
        apply(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
