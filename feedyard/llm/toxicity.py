"""Toxicity scores from subword-bag embeddings and a linear softmax, trained jointly.

A word is the bag of its character n-grams (3 to 5 bytes, word edges included); each n-gram has
a small learned vector, so a misspelling or an inflection never seen in training still shares
most of its vectors with the words it resembles.  A passage of a few consecutive words is the
average of its words' vectors, and a linear softmax gives the passage's probability of being
toxic.  A document is as toxic as its most toxic passage: a single insult in a long text would
vanish in an average over the whole of it.

Training (`fit`) runs in numpy on a bounded sample of labelled documents.  Labels belong to
documents, not passages, so training first treats a whole document as one passage, then
repeatedly picks each document's most toxic passage under the current model and fits on those.
Scoring (`score`) reads every whole text, a batch at a time, with the model in the tasks.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedyard.llm.tables import read_table

# Labelled documents used for training, at most, by label (0 clean, 1 toxic).
SAMPLE_SIZES = {0: 5000, 1: 2000}
# Fewer are used where their texts together are longer than this, which bounds the memory of training.
TRAINING_CHARS = 40_000_000
BUCKET_BITS = 17
DIMENSIONS = 4
# Pull of n-gram vectors towards zero, so that n-grams seen once or twice say little.
DECAY = 3e-6
PASSAGE_WORDS = 4
NGRAM_SIZES = (3, 4, 5)
# Weight of all toxic documents together in the training loss; below a half, so that text
# unlike anything seen in training counts as clean.
TOXIC_SHARE = 0.1
# Texts are scored in groups of about this many bytes, which bounds a task's memory.
CHUNK_BYTES = 2_000_000

WORD_BYTE = np.zeros(256, dtype=bool)
WORD_BYTE[[*b"0123456789abcdefghijklmnopqrstuvwxyz"]] = True
WORD_BYTE[128:] = True
WORDS = re.compile(rb"[0-9a-z\x80-\xff]+")


@dataclass
class ToxicityModel:
    """n-gram vectors (buckets x dimensions), softmax weights (dimensions x 2) and biases."""

    vectors: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def ngram_logits(self) -> np.ndarray:
        """What each n-gram adds to the toxic-minus-clean logit; averaging is linear."""
        return (self.vectors @ (self.weights[:, 1] - self.weights[:, 0])).astype(np.float32)

    def offset(self) -> float:
        return float(self.bias[1] - self.bias[0])


def word_starts(data: np.ndarray) -> np.ndarray:
    """Positions of the first byte of each word; `data` begins and ends with a separator."""
    inside = WORD_BYTE[data]
    return np.flatnonzero(inside[1:] & ~inside[:-1]) + 1


def ngrams(data: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram size: the bucket of the n-gram at every position, and whether it is one.

    An n-gram may begin or end on the separator beside a word but never spans two words.
    """
    inside = WORD_BYTE[data]
    codes = np.where(inside, data, 32).astype(np.uint32)
    n = len(data)
    hashed = codes[:-1] * np.uint32(0x01000193) + codes[1:]
    valid = inside[1:].copy()
    for size in range(3, max(NGRAM_SIZES) + 1):
        width = max(n - size + 1, 0)
        hashed = hashed[:width] * np.uint32(0x01000193) + codes[size - 1 :]
        if size > 3:
            valid = valid[:width] & inside[size - 2 : size - 2 + width]
        else:
            valid = valid[:width]
        if size in NGRAM_SIZES:
            mixed = (hashed ^ (hashed >> np.uint32(15))) * np.uint32(0x9E3779B1)
            yield mixed >> np.uint32(32 - BUCKET_BITS), valid


def word_logits(data: np.ndarray, starts: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Average n-gram logit of each word."""
    total = np.zeros(len(data), dtype=np.float32)
    count = np.zeros(len(data), dtype=np.uint8)
    for bucket, valid in ngrams(data):
        total[: len(bucket)] += table[bucket] * valid
        count[: len(bucket)] += valid
    edges = starts - 1
    return np.add.reduceat(total, edges) / np.maximum(np.add.reduceat(count, edges, dtype=np.int64), 1)


def sliced_word_logits(data: np.ndarray, starts: np.ndarray, table: np.ndarray) -> np.ndarray:
    """`word_logits` of a text of any length, a slice of whole words at a time."""
    cuts = np.unique([*np.searchsorted(starts, range(0, len(data), CHUNK_BYTES)), len(starts)])
    edges = np.append(starts - 1, len(data) - 1)  # the separators before the words and after the last one
    parts = [
        word_logits(data[edges[a] : edges[b] + 1], starts[a:b] - edges[a], table)
        for a, b in zip(cuts[:-1], cuts[1:], strict=True)
    ]
    return np.concatenate(parts)


def best_passages(logits: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Highest passage average of each text, and where the passage begins.

    `first` holds the index of each text's first word, then the number of words.  A text with
    fewer than `size` words is one shorter passage; one without words has average 0.
    """
    sums = np.concatenate([[0.0], np.cumsum(logits, dtype=np.float64)])
    best, where = np.zeros(len(first) - 1), np.array(first[:-1])
    for i, (a, b) in enumerate(zip(first[:-1], first[1:], strict=True)):
        if b - a > size:
            means = sums[a + size : b + 1] - sums[a : b + 1 - size]
            k = int(means.argmax())
            best[i], where[i] = means[k] / size, a + k
        elif b > a:
            best[i] = (sums[b] - sums[a]) / (b - a)
    return best, where


def joined(texts: Iterable[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Lower-cased UTF-8 of all texts with a separator around each, and where each begins."""
    parts = [(t or "").lower().encode("utf-8", "replace") for t in texts]
    begins = np.cumsum([1, *(len(p) + 1 for p in parts)])
    return np.frombuffer(b"\n" + b"\n".join(parts) + b"\n", dtype=np.uint8), begins


def score_texts(texts: list[str | None], table: np.ndarray, offset: float) -> np.ndarray:
    """Probability of each text's most toxic passage."""
    data, begins = joined(texts)
    starts = word_starts(data)
    if not len(starts):
        return np.full(len(texts), 1 / (1 + np.exp(-offset)))
    logits = sliced_word_logits(data, starts, table)
    best, _ = best_passages(logits, np.searchsorted(starts, begins), PASSAGE_WORDS)
    return 1 / (1 + np.exp(-np.clip(best + offset, -50, 50)))


def untrained() -> ToxicityModel:
    """Model for which every text is clean, with the score that toxic documents weigh in training."""
    bias = np.log([1 - TOXIC_SHARE, TOXIC_SHARE])
    return ToxicityModel(np.zeros((1 << BUCKET_BITS, DIMENSIONS)), np.zeros((DIMENSIONS, 2)), bias)


def fit(texts: list[str | None], toxic: np.ndarray, rounds: int = 100, seed: int = 7) -> ToxicityModel:
    """Train n-gram vectors and softmax together on whole documents and their labels.

    Without words, or without a clean document to tell toxic ones from, every text counts as clean.
    """
    rng = np.random.default_rng(seed)
    vocabulary: dict[bytes, int] = {}
    words, first = [], [0]
    for t in texts:
        found = WORDS.findall((t or "").lower().encode("utf-8", "replace"))
        words.append(np.array([vocabulary.setdefault(w, len(vocabulary)) for w in found], dtype=np.int32))
        first.append(first[-1] + len(found))
    tokens, first = np.concatenate([*words, np.zeros(0, np.int32)]), np.array(first)
    y = np.asarray(toxic, dtype=np.int64)
    if not len(tokens) or y.all():
        return untrained()
    model = ToxicityModel(
        rng.normal(0, 0.1, (1 << BUCKET_BITS, DIMENSIONS)), rng.normal(0, 0.1, (DIMENSIONS, 2)), np.zeros(2)
    )
    # n-grams of the distinct words: bag i is grams[at[i]:at[i + 1]]
    data = np.frombuffer(b" " + b" ".join(vocabulary) + b" ", dtype=np.uint8)
    starts = word_starts(data)
    owner, gram = [], []
    for bucket, valid in ngrams(data):
        at = np.flatnonzero(valid)
        owner.append((np.searchsorted(starts, at + 1, side="right") - 1).astype(np.int32))
        gram.append(bucket[at].astype(np.int32))
    owner, gram = np.concatenate(owner), np.concatenate(gram)
    order = np.argsort(owner, kind="stable")
    owner, gram = owner[order], gram[order]
    del order
    at = np.searchsorted(owner, np.arange(len(vocabulary) + 1))
    sizes = np.maximum(np.diff(at), 1)
    state = [(np.zeros_like(p), np.zeros_like(p)) for p in (model.vectors, model.weights, model.bias)]
    share = np.where(y == 1, TOXIC_SHARE / max(y.sum(), 1), (1 - TOXIC_SHARE) / max((y == 0).sum(), 1))

    def step(k: int, doc: np.ndarray, token: np.ndarray, weight: np.ndarray) -> None:
        """One Adam step; token j makes up the share weight[j] of the average of document doc[j]."""
        used, word = np.unique(token, return_inverse=True)
        length = at[used + 1] - at[used]
        j = np.repeat(np.arange(len(used)), length)
        g = gram[np.arange(len(j)) + np.repeat(at[used] - np.cumsum(length) + length, length)]
        part = 1 / sizes[used[j]]
        grads = np.zeros_like(model.vectors)
        bag = np.empty((len(y), DIMENSIONS))
        for c in range(DIMENSIONS):
            in_word = np.bincount(j, part * model.vectors[g, c], len(used))
            bag[:, c] = np.bincount(doc, weight * in_word[word], len(y))
        z = bag @ model.weights + model.bias
        p = np.exp(z - z.max(axis=1, keepdims=True))
        p /= p.sum(axis=1, keepdims=True)
        p[np.arange(len(y)), y] -= 1
        p *= share[:, None]
        back = p @ model.weights.T
        for c in range(DIMENSIONS):
            to_word = np.bincount(word, weight * back[doc, c], len(used))
            grads[:, c] = np.bincount(g, part * to_word[j], 1 << BUCKET_BITS)
        found = (grads + DECAY * model.vectors, bag.T @ p, p.sum(axis=0))
        for param, grad, (m, v) in zip((model.vectors, model.weights, model.bias), found, state, strict=True):
            m *= 0.9
            m += 0.1 * grad
            v *= 0.99
            v += 0.01 * grad * grad
            param -= 0.05 * (m / (1 - 0.9**k)) / (np.sqrt(v / (1 - 0.99**k)) + 1e-6)

    every = np.repeat(np.arange(len(y)), np.diff(first))
    whole = 1 / np.maximum(np.diff(first), 1)[every]
    warm = rounds // 10
    for k in range(1, warm + 1):
        step(k, every, tokens, whole)
    for k in range(warm + 1, rounds + 1):
        logits = (np.bincount(owner, model.ngram_logits()[gram], len(vocabulary)) / sizes)[tokens]
        _, where = best_passages(logits, first, PASSAGE_WORDS)
        length = np.minimum(first[1:] - where, PASSAGE_WORDS)
        doc = np.repeat(np.arange(len(y)), length)
        nth = np.arange(len(doc)) - np.repeat(np.cumsum(length) - length, length)
        step(k, doc, tokens[where[doc] + nth], 1 / length[doc])
    return model


def labelled_sample(docs: DataFrame, labels: DataFrame, sizes: dict[int, int] = SAMPLE_SIZES) -> DataFrame:
    """At most `sizes[label]` labelled documents of each label, picked by a hash of doc_id.

    Labels other than 0 and 1, null ids and documents without a label take no part.
    """
    picked = None
    for value, size in sizes.items():
        part = (
            labels.filter((F.col("toxic") == value) & F.col("doc_id").isNotNull())
            .groupBy("doc_id")
            .agg(F.max("toxic").alias("toxic"))
            .orderBy(F.xxhash64("doc_id"), "doc_id")
            .limit(size)
        )
        picked = part if picked is None else picked.unionByName(part)
    # bounded by the sample's rows, two numbers each
    return docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id")


def train(docs: DataFrame, labels: DataFrame, sizes: dict[int, int] = SAMPLE_SIZES) -> ToxicityModel:
    """Fit on a bounded sample of the documents that `labels` (doc_id, toxic) covers, whole and of any length.

    The sample is fitted in one task, which keeps it off the driver; only the model comes back.
    If `labels` covers no document, every text counts as clean.
    """

    def fitted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        texts, toxic, size = [], [], 0
        for batch in batches:
            for text, label in zip(batch["text"], batch["toxic"], strict=True):
                if text and size < TRAINING_CHARS:
                    texts.append(text)
                    toxic.append(label)
                    size += len(text)
        model = fit(texts, np.array(toxic, dtype=np.int64))
        parts = (model.vectors, model.weights, model.bias)
        yield pd.DataFrame([[p.tobytes() for p in parts]], columns=["vectors", "weights", "bias"])

    # in the order of a hash, so that a limit on the texts' length leaves out long and short ones alike
    sample = labelled_sample(docs, labels, sizes).repartition(1).sortWithinPartitions(F.xxhash64("doc_id"), "text")
    row = sample.mapInPandas(fitted, "vectors binary, weights binary, bias binary").first()
    if row is None:  # Spark starts no task for an empty sample
        return untrained()
    vectors, weights, bias = (np.frombuffer(p) for p in row)
    return ToxicityModel(vectors.reshape(-1, DIMENSIONS), weights.reshape(DIMENSIONS, 2), bias)


def score(docs: DataFrame, model: ToxicityModel, text: str = "text", out: str = "score") -> DataFrame:
    """Add the toxicity score (0 to 1) of every whole text; null and empty texts get the bias alone."""
    shared = docs.sparkSession.sparkContext.broadcast((model.ngram_logits(), model.offset()))

    @F.pandas_udf("double")
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        table, offset = shared.value
        for batch in batches:
            texts, found, group, size = batch.tolist(), [], [], 0
            for t in texts:
                group.append(t)
                size += len(t or "")
                if size >= CHUNK_BYTES:
                    found.append(score_texts(group, table, offset))
                    group, size = [], 0
            found.append(score_texts(group, table, offset))
            yield pd.Series(np.concatenate(found))

    return docs.withColumn(out, scored(F.col(text)))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document; documents of one fifth of the ids are held out of training.

    Returns (doc_id, held_out, score, predicted).  Rows with a null doc_id are scored and not held out.
    """
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    labels = read_table(spark, folder, "labels").select("doc_id", "toxic").filter(~held_out)
    model = train(docs, labels)
    return score(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )
