"""Predict the language of texts from hashed subwords, and say when the answer is not to be trusted.

A text is the average of small vectors, one for each of its subwords (3 or 4 bytes of a word, its
edges included), found through a hash, so no word list is needed and unseen words share the vectors
of their parts.  A linear softmax over the average gives each language's probability.

Vectors and softmax are trained together by stochastic gradient descent (`fit`) on a bounded sample
of documents of known language: each with its whole text and with one short excerpt, so that
short texts are learnt too.  A fifth of the sample is kept from training and calibrates the result:
probabilities are sharpened or softened to fit it, and the acceptance threshold is the
lowest probability at which the accepted answers are right often enough.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedyard.llm.tables import read_table
from feedyard.operators.joins import bounded_broadcast

# Documents used for training and calibration, at most; languages get equal shares as far as they have documents.
SAMPLE_DOCUMENTS = 6000
EXCERPT_CHARS = 60
BUCKET_BITS = 15
DIMENSIONS = 8
SUBWORD_SIZES = (3, 4)
EPOCHS = 5
LEARNING_RATE = 20.0
# Share of accepted answers that must be right on the calibration documents.
PRECISION = 0.99
# Long texts are hashed in slices of this many bytes, which bounds a task's memory.
SLICE_BYTES = 1 << 20

UNKNOWN = "und"
LETTER_BYTES = np.zeros(256, dtype=np.uint32)
LETTER_BYTES[97:123], LETTER_BYTES[128:] = np.arange(97, 123), np.arange(128, 256)


@dataclass
class LanguageModel:
    """What each subword adds to each language's logit on average, and the acceptance threshold."""

    languages: list[str]
    logits: np.ndarray
    bias: np.ndarray
    threshold: float

    def probabilities(self, shares: np.ndarray) -> np.ndarray:
        return softmax(shares @ self.logits + self.bias)


def softmax(z: np.ndarray) -> np.ndarray:
    p = np.exp(z - z.max(axis=-1, keepdims=True))
    return p / p.sum(axis=-1, keepdims=True)


def subword_shares(text: str) -> np.ndarray:
    """How large a share of a whole text's subwords falls into each bucket; all 0 without subwords."""
    codes = LETTER_BYTES[np.frombuffer(f" {text.lower()} ".encode(), dtype=np.uint8)]
    total = np.zeros(1 << BUCKET_BITS, dtype=np.int64)
    for begin in range(0, len(codes), SLICE_BYTES):
        for size in SUBWORD_SIZES:
            # a slice looks ahead, so that subwords across its end count, once
            part = codes[begin : begin + SLICE_BYTES + size - 1]
            width = max(len(part) - size + 1, 0)
            hashed, whole = np.zeros(width, dtype=np.uint32), np.ones(width, dtype=bool)
            for k in range(size):
                hashed = hashed * np.uint32(0x01000193) + part[k : k + width]
                if 0 < k < size - 1:  # separators may only stand at the edges
                    whole &= part[k : k + width] > 0
            mixed = (hashed ^ (hashed >> np.uint32(15))) * np.uint32(0x9E3779B1)
            total += np.bincount((mixed >> np.uint32(32 - BUCKET_BITS))[whole], minlength=len(total))
    return total / max(total.sum(), 1)


def fit(buckets: list[np.ndarray], shares: list[np.ndarray], known: list[str], seed: int = 7) -> LanguageModel:
    """Train on texts given by their non-empty `buckets`, the `shares` in them, and their `known` languages."""
    rng = np.random.default_rng(seed)
    languages = sorted(set(known))
    truth = np.searchsorted(languages, known)
    vectors = rng.uniform(-1 / DIMENSIONS, 1 / DIMENSIONS, (1 << BUCKET_BITS, DIMENSIONS))
    weights, bias = np.zeros((DIMENSIONS, len(languages))), np.zeros(len(languages))
    order = rng.permutation(len(known))
    kept, order = order[: len(known) // 5], order[len(known) // 5 :]
    steps = EPOCHS * len(order)
    for step in range(steps):
        if step % len(order) == 0:
            order = rng.permutation(order)
        i = order[step % len(order)]
        rate = 1 - step / steps
        used = vectors[buckets[i]]
        average = shares[i] @ used
        error = softmax(average @ weights + bias)
        error[truth[i]] -= 1
        back = weights @ error
        weights -= 0.5 * rate * np.outer(average, error)
        bias -= 0.01 * rate * error
        vectors[buckets[i]] = used - LEARNING_RATE * rate * np.outer(shares[i], back)
    model = LanguageModel(languages, vectors @ weights, bias, 0.0)
    return calibrated(model, [buckets[i] for i in kept], [shares[i] for i in kept], truth[kept])


def calibrated(
    model: LanguageModel, buckets: list[np.ndarray], shares: list[np.ndarray], truth: np.ndarray
) -> LanguageModel:
    """Scale the logits to fit texts not trained on, and set the acceptance threshold by them."""
    if not len(truth):
        return model
    z = np.array([s @ model.logits[b] + model.bias for b, s in zip(buckets, shares, strict=True)])
    # one more text with a wrong answer, so that probabilities stay below 1 if all answers are right
    wrong = 1 / (len(z) + 2)
    target = np.full(z.shape, wrong / max(z.shape[1] - 1, 1))
    target[np.arange(len(z)), truth] = 1 - wrong
    scales = np.geomspace(0.1, 10, 41)
    loss = [-(target * np.log(softmax(k * z) + 1e-300)).sum() for k in scales]
    scale = scales[int(np.argmin(loss))]
    p = softmax(scale * z)
    order = np.argsort(-p.max(axis=1))
    right = np.cumsum(p.argmax(axis=1)[order] == truth[order]) / np.arange(1, len(z) + 1)
    enough = np.flatnonzero(right >= PRECISION)
    threshold = float(p.max(axis=1)[order][enough[-1]]) if len(enough) else 1.0
    return LanguageModel(model.languages, scale * model.logits, scale * model.bias, threshold)


def labelled_ids(docs: DataFrame, size: int = SAMPLE_DOCUMENTS) -> DataFrame:
    """Ids and languages of at most `size` documents with a text and a language, spread evenly over the languages.

    Which documents of a language are taken is decided by a hash of doc_id, not by their texts.
    """
    known = docs.filter("text IS NOT NULL AND lang IS NOT NULL AND doc_id IS NOT NULL").select("doc_id", "lang")
    # where a language has many documents, only those with low hashes are ranked: about twice as many as can be taken
    place = (F.xxhash64("doc_id").cast("double") + 2.0**63) / 2.0**64
    # the counts go to the documents, which would meet in one task for each language otherwise
    counts = bounded_broadcast(known.groupBy("lang").agg(F.count("*").alias("n")), F.length("lang"))
    few = known.join(counts, "lang").filter(place * F.col("n") < 2 * size)
    nth = F.row_number().over(Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id"))
    ranked = few.select("doc_id", "lang", nth.alias("nth")).filter(F.col("nth") <= size)
    return ranked.orderBy("nth", "lang").limit(size).select("doc_id", "lang")


def train(docs: DataFrame, size: int = SAMPLE_DOCUMENTS) -> LanguageModel:
    """Fit on a sample of `docs` (doc_id, text, lang) with at most `size` documents.

    Tasks reduce each sampled text, whole and of any length, to its subword shares; one task fits
    the model on those, and only the model comes back.  Without any text of known language the
    model has no languages.
    """

    def features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text, lang in zip(batch["doc_id"], batch["text"], batch["lang"], strict=True):
                begin = int(doc_id) % max(len(text) - EXCERPT_CHARS, 1)
                for part in (text, text[begin : begin + EXCERPT_CHARS]):
                    shares = subword_shares(part)
                    found = np.flatnonzero(shares)
                    if len(found):
                        rows.append((lang, found.astype("<i4").tobytes(), shares[found].astype("<f4").tobytes()))
            yield pd.DataFrame(rows, columns=["lang", "buckets", "shares"])

    def fitted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = pd.concat(batches)
        buckets = [np.frombuffer(b, dtype="<i4") for b in rows["buckets"]]
        shares = [np.frombuffer(s, dtype="<f4") for s in rows["shares"]]
        model = fit(buckets, shares, rows["lang"].tolist())
        parts = (model.languages, model.logits.ravel().tobytes(), model.bias.tobytes(), model.threshold)
        yield pd.DataFrame([parts], columns=["languages", "logits", "bias", "threshold"])

    sample = docs.select("doc_id", "text", "lang").join(
        F.broadcast(labelled_ids(docs, size).withColumnRenamed("lang", "known")), "doc_id"
    )
    sample = sample.filter("text IS NOT NULL AND lang = known").drop("known")
    rows = sample.mapInPandas(features, "lang string, buckets binary, shares binary").repartition(1)
    row = rows.sortWithinPartitions("lang", "buckets", "shares").mapInPandas(
        fitted, "languages array<string>, logits binary, bias binary, threshold double"
    )
    found = row.first()
    if found is None:  # Spark starts no task for an empty sample
        return LanguageModel([], np.zeros((1 << BUCKET_BITS, 0)), np.zeros(0), 1.0)
    logits = np.frombuffer(found["logits"]).reshape(-1, len(found["languages"]))
    return LanguageModel(found["languages"], logits, np.frombuffer(found["bias"]), found["threshold"])


def predict(docs: DataFrame, model: LanguageModel, text: str = "text", out: str = "language") -> DataFrame:
    """Add a struct column `out` with the language of each whole text: (lang, score, accepted).

    lang is the most probable language and score its calibrated probability; accepted is false
    where the score is below the model's threshold, as for a language it never saw.  Null texts
    and texts without any letter are `und` with score 0, and so is every text if the model has no
    languages.  A column named `out` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang string, score double, accepted boolean")
    def predicted(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        model = shared.value
        for batch in batches:
            rows = []
            for t in batch:
                if t is None or not model.languages or not any(map(str.isalpha, t)):
                    rows.append((UNKNOWN, 0.0, False))
                    continue
                p = model.probabilities(subword_shares(t))
                best = int(p.argmax())
                rows.append((model.languages[best], float(p[best]), bool(p[best] >= model.threshold)))
            yield pd.DataFrame(rows, columns=["lang", "score", "accepted"])

    return docs.withColumn(out, predicted(F.col(text)))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the language of every document; documents of one third of the ids are held out of training.

    Returns (doc_id, held_out, lang_pred, score, accepted).
    """
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    model = train(docs.filter(~held_out))
    return predict(docs.select("doc_id", "text"), model).select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("language.lang").alias("lang_pred"),
        "language.score",
        "language.accepted",
    )
