"""Mix a corpus to target token shares of domains that documents belong to only in part.

A classifier trained on labelled documents gives every document its probabilities of belonging
to each domain, from its whole text.  A document's rate says how often it occurs in the mix; a
domain's expected tokens are the sum of tokens x probability x rate.  Projected-gradient least
squares finds the rates, none under a minimum, whose expected totals come closest to the
targets: each step is one distributed sum over the documents that returns a total per domain,
and every document can replay the steps on its own, so rates are never gathered or stored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedyard.llm.tables import read_table, stage
from feedyard.operators.joins import bounded_broadcast

# Labelled documents used for training, at most, for each domain.
SAMPLE_PER_DOMAIN = 500
TRIGRAM_BITS = 12
# Token shares of the languages in the mix.
LANGUAGE_SHARES = {"de": 0.2, "en": 0.4, "es": 0.2, "fr": 0.2}


@dataclass
class DomainClassifier:
    """Softmax over a text's frequencies of hashed byte trigrams."""

    domains: list[str]
    weights: np.ndarray
    bias: np.ndarray

    def posteriors(self, texts: list[str | None]) -> np.ndarray:
        if not self.domains:
            return np.zeros((len(texts), 0))
        z = np.stack([trigram_frequencies(t) for t in texts]) @ self.weights + self.bias if texts else np.zeros((0, len(self.domains)))
        p = np.exp(z - z.max(axis=1, keepdims=True)) if len(z) else z
        return p / p.sum(axis=1, keepdims=True)


def trigram_frequencies(text: str | None) -> np.ndarray:
    """Square roots of the shares of a text's hashed byte trigrams; zeros for a text under three bytes."""
    data = np.frombuffer((text or "").lower().encode("utf-8", "replace"), dtype=np.uint8).astype(np.uint32)
    counts = np.zeros(1 << TRIGRAM_BITS)
    for i in range(0, len(data) - 2, 1 << 20):
        part = data[i : i + (1 << 20) + 2]
        code = (part[:-2] << np.uint32(16) | part[1:-1] << np.uint32(8) | part[2:]) * np.uint32(0x9E3779B1)
        counts += np.bincount(code >> np.uint32(32 - TRIGRAM_BITS), minlength=len(counts))
    return np.sqrt(counts / max(counts.sum(), 1)).astype(np.float32)


def fit(x: np.ndarray, domains: list[str], steps: int = 150) -> DomainClassifier:
    """Train the softmax on texts' trigram frequencies by gradient descent with momentum; every domain weighs the same."""
    names = sorted(set(domains))
    y = np.searchsorted(names, domains)
    target = np.eye(len(names), dtype=np.float32)[y]
    share = (1 / (len(names) * np.bincount(y, minlength=len(names))))[y][:, None].astype(np.float32)
    w, b = np.zeros((x.shape[1], len(names)), np.float32), np.zeros(len(names), np.float32)
    vw, vb = np.zeros_like(w), np.zeros_like(b)
    for _ in range(steps):
        z = x @ w + b
        p = np.exp(z - z.max(axis=1, keepdims=True))
        error = (p / p.sum(axis=1, keepdims=True) - target) * share
        vw, vb = 0.9 * vw - 2.0 * (x.T @ error + 1e-4 * w), 0.9 * vb - 2.0 * error.sum(axis=0)
        w, b = w + vw, b + vb
    return DomainClassifier(names, w, b)


def train(docs: DataFrame, labels: DataFrame, domain: str, per_domain: int = SAMPLE_PER_DOMAIN) -> DomainClassifier:
    """Fit on at most `per_domain` documents of each domain, of those whose doc_id is in `labels`.

    `docs` has doc_id, text and the column `domain`; rows where that is null take no part.  The
    sample is picked by a hash of doc_id and fitted in one task, so that only the classifier reaches the
    driver.  Without any such document the classifier knows no domains.
    """
    docs = docs.filter(F.col(domain).isNotNull() & F.col("doc_id").isNotNull()).select("doc_id", "text", F.col(domain).alias("domain"))
    known = docs.select("doc_id", "domain").join(labels.select("doc_id").distinct(), "doc_id", "left_semi")
    # of a domain with many documents only those with low hashes are ranked, about twice as many as are taken
    place = (F.xxhash64("doc_id").cast("double") + 2.0**63) / 2.0**64
    counts = bounded_broadcast(known.groupBy("domain").agg(F.count("*").alias("n")), F.length(F.col("domain").cast("string")))
    few = known.join(counts, "domain").filter(place * F.col("n") < 2 * per_domain)
    nth = F.row_number().over(Window.partitionBy("domain").orderBy(F.xxhash64("doc_id"), "doc_id"))
    picked = few.withColumn("nth", nth).filter(F.col("nth") <= per_domain).select("doc_id", "domain").distinct()

    @F.pandas_udf("binary")
    def frequencies(texts: pd.Series) -> pd.Series:
        return pd.Series([trigram_frequencies(t).tobytes() for t in texts], dtype="object")

    def fitted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sample = sorted((x, d) for batch in batches for x, d in zip(batch["x"], batch["domain"], strict=True))
        if not sample:
            return
        model = fit(np.stack([np.frombuffer(x, dtype=np.float32) for x, _ in sample]), [d for _, d in sample])
        yield pd.DataFrame({"domains": [model.domains], "weights": [model.weights.tobytes()], "bias": [model.bias.tobytes()]})

    # the texts stay where they are; each document sends a few thousand numbers to the one task that fits
    sample = docs.join(F.broadcast(picked), ["doc_id", "domain"]).select(frequencies("text").alias("x"), "domain")
    kind = docs.schema["domain"].dataType.simpleString()
    row = sample.repartition(1).mapInPandas(fitted, f"domains array<{kind}>, weights binary, bias binary").first()
    if row is None:  # an empty sample
        return DomainClassifier([], np.zeros((1 << TRIGRAM_BITS, 0), np.float32), np.zeros(0, np.float32))
    weights, bias = (np.frombuffer(row[c], dtype=np.float32) for c in ("weights", "bias"))
    return DomainClassifier(row["domains"], weights.reshape(-1, len(bias)), bias)


def with_memberships(docs: DataFrame, classifier: DomainClassifier) -> DataFrame:
    """Add `tokens` (words of the whole text) and `membership` (a probability per domain)."""
    shared = docs.sparkSession.sparkContext.broadcast(classifier)

    @F.pandas_udf("tokens long, membership array<double>")
    def memberships(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = batch.tolist()
            tokens = [len((t or "").encode("utf-8", "replace").split()) for t in texts]
            found = [shared.value.posteriors(texts[i : i + 256]) for i in range(0, len(texts), 256)]
            yield pd.DataFrame({"tokens": tokens, "membership": [row for part in found for row in part.tolist()]})

    return docs.withColumn("__m", memberships("text")).select(*docs.columns, "__m.tokens", "__m.membership")


@dataclass
class MixingRates:
    """Steps of the descent; from them every document's rate follows from its memberships."""

    minimum: float
    steps: list[tuple[np.ndarray, float]]

    def replay(self, membership: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(rates, where the next step begins) of documents with these memberships."""
        rate = ahead = np.full(len(membership), max(self.minimum, 1.0))
        for slope, momentum in self.steps:
            new = np.maximum(self.minimum, ahead - membership @ slope)
            rate, ahead = new, new + momentum * (new - rate)
        return rate, ahead

    def column(self, membership: Column) -> Column:
        @F.pandas_udf("double")
        def rates(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            for batch in batches:
                yield pd.Series(self.replay(np.stack(batch.to_numpy()))[0] if len(batch) else [], dtype="float64")

        return rates(membership)


def fit_rates(
    memberships: DataFrame, shares: list[float], minimum: float = 0.0, rounds: int = 60, tolerance: float = 1e-4
) -> MixingRates:
    """Rates for `memberships` (tokens, membership) whose expected domain totals match `shares`.

    The mix has as many tokens as the corpus, or as many more as it takes to give every domain
    its share without a rate under `minimum`.  Stops when no domain is off by more than
    `tolerance` of the mix.
    """
    shares = np.array(shares, dtype=float) / sum(shares)
    k = len(shares)

    def sums(values, width: int) -> np.ndarray:
        """Sum of `values(tokens, membership)` over all documents."""
        columns = [f"v{i}" for i in range(width)]

        def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            total = np.zeros(width)
            for batch in batches:
                if len(batch):
                    total += values(batch["tokens"].to_numpy(dtype=float), np.stack(batch["membership"].to_numpy()))
            yield pd.DataFrame([total], columns=columns)

        parts = memberships.select("tokens", "membership").mapInPandas(partial, ", ".join(f"{c} double" for c in columns))
        return np.array([v or 0.0 for v in parts.agg(*(F.sum(c) for c in columns)).first()])

    moments = sums(lambda n, p: ((p * n[:, None]).T @ np.hstack([p, np.ones((len(p), 1))])).ravel(), k * (k + 1)).reshape(k, k + 1)
    available, corpus = moments[:, k], moments[:, k].sum()
    if not corpus:
        return MixingRates(minimum, [])  # no document has words: all rates stay where they begin
    gram = moments[:, :k] / corpus
    # The most abundant domain's tokens at the minimum rate set the size.  Rates linear in the
    # memberships then meet the shares if the mix is a little larger, for the documents of other
    # domains add to that one too.
    size = minimum * max((a / corpus / s for a, s in zip(available, shares, strict=True) if s), default=1.0)
    linear = np.linalg.lstsq(gram, shares, rcond=None)[0]
    rate = sum(F.col("membership")[i] * float(v) for i, v in enumerate(linear))
    lowest = memberships.filter("tokens > 0").agg(F.min(rate)).first()[0]
    if size < minimum / max(lowest, 1e-9) < 2 * size:
        size = minimum / lowest
    size = max(1.0, size)
    # Errors are weighted by the inverse of the domains' moments, for which a step of 1 is safe and,
    # where no rate is at the minimum, all but reaches the targets at once.
    weight = np.linalg.inv(gram + max(1e-3 * np.trace(gram), 1e-9) * np.eye(k))
    rates, t = MixingRates(minimum, []), 1.0
    for _ in range(rounds):
        both = sums(
            lambda n, p: np.concatenate([(p * n[:, None]).T @ r for r in rates.replay(p)]), 2 * k
        ) / corpus
        if np.abs(both[:k] - size * shares).max() <= tolerance * size:
            break
        after = (1 + (1 + 4 * t * t) ** 0.5) / 2
        rates.steps.append((weight @ (both[k:] - size * shares), (t - 1) / after))
        t = after
    return rates


def copies(rate: Column, key: Column) -> Column:
    """Whole number of copies whose average over documents is `rate`; the same for the same key."""
    return F.floor(rate + F.pmod(F.xxhash64(key, F.lit("copies")), F.lit(1 << 20)) / float(1 << 20)).cast("int")


def language_rates(docs: DataFrame, labels: DataFrame, minimum: float = 1.0) -> tuple[DataFrame, DomainClassifier]:
    """Rates that give the mix its language shares, for `docs` (doc_id, text, lang, ...).

    Returns (document, doc_id, tokens, membership, rate, copies), `document` being the whole row, and
    the classifier, which learns languages from the documents that `labels` (doc_id) covers.  A
    minimum rate of 1 repeats documents of scarce languages and leaves none out.  If no labelled
    document has one of the languages, there is nothing to learn from: every document gets rate 1 and
    one copy, and its membership is empty.
    """
    rows = docs.select(F.struct(*docs.columns).alias("document"), "doc_id", "text", "lang")
    classifier = train(rows.filter(F.col("lang").isin(list(LANGUAGE_SHARES))), labels, "lang")
    scored = with_memberships(rows, classifier)
    shares = [LANGUAGE_SHARES[d] for d in classifier.domains]
    if shares:
        rates = fit_rates(stage(scored.select("tokens", "membership")), shares, minimum)
    else:
        rates = MixingRates(1.0, [])
    rated = scored.drop("text", "lang").withColumn("rate", rates.column(F.col("membership")))
    return rated.withColumn("copies", copies(F.col("rate"), F.col("doc_id"))), classifier


def mix(docs: DataFrame, labels: DataFrame, minimum: float = 1.0) -> DataFrame:
    """`docs` with every row repeated as often as the language shares ask for."""
    rated, _ = language_rates(docs, labels, minimum)
    each = F.explode(F.array_repeat(F.lit(1), F.col("copies")))
    return rated.select("document", each.alias("copy")).select("document.*")


def mixing_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's tokens, language probabilities, and rate and copies in the mix."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    rated, classifier = language_rates(docs, read_table(spark, folder, "labels"))
    named = F.map_from_arrays(F.array(*map(F.lit, classifier.domains)).cast("array<string>"), "membership")
    return rated.select("doc_id", "tokens", named.alias("membership"), "rate", "copies")
