"""Operators on document texts against brute force on small made-up corpora."""

import random

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from feedyard.llm import decontamination, mixing, near_duplicates, repeated_passages, toxicity

DOCS = "doc_id long, text string, lang string, source string, score double, fp long, tokens int, row int"


def corpus(spark, texts, langs=None):
    """Documents with extra columns whose names the operators use themselves."""
    rows = [(i, t, langs[k] if langs else "en", "s", 0.5, 1, 2, 3) for k, (i, t) in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


def words(rng, n, vocabulary=400):
    return [f"w{rng.randrange(vocabulary)}" for _ in range(n)]


@pytest.fixture(scope="module")
def texts():
    """Copies, shared passages, repeated rows, nulls, blanks and one long text."""
    rng = random.Random(3)
    passage, rows = words(rng, 40), []
    for i in range(120):
        own = words(rng, rng.randrange(0, 90))
        if i % 3 == 0:
            at = rng.randrange(len(own) + 1)
            cut = rng.randrange(30)
            own[at:at] = passage[cut : cut + rng.randrange(8, 40)]
        rows.append((i, (" " if i % 2 else "\n\t ").join(own)))
    rows += [(200 + i, rows[i][1]) for i in range(0, 60, 7)] + [rows[6], rows[9], (6, rows[9][1])]
    rows += [(300, None), (301, ""), (302, " \n"), (None, rows[3][1]), (None, None), (303, "the " * 400)]
    rows += [(304, " ".join(words(rng, 30_000) + passage)), (305, "the " * 300 + "end")]
    return rows


@pytest.mark.parametrize("block_rows", [repeated_passages.BLOCK_ROWS, 0])
def test_words_of_earlier_documents_go(spark, texts, monkeypatch, block_rows):
    monkeypatch.setattr(repeated_passages, "BLOCK_ROWS", block_rows)
    docs = corpus(spark, texts).repartition(5)
    got = repeated_passages.without_copies(docs)
    assert got.columns == [*docs.columns, "n_words", "n_removed", "kept", "spans"]
    first = {}
    split = [(i, (t or "").split()) for i, t in texts]
    for i, w in split:
        for k in range(len(w) - 12 if i is not None else 0):
            first[tuple(w[k : k + 13])] = min(i, first.get(tuple(w[k : k + 13]), i))
    expect = []
    for i, w in split:
        gone = set()
        for k in range(len(w) - 12 if i is not None else 0):
            if first[tuple(w[k : k + 13])] < i:
                gone |= set(range(k, k + 13))
        expect.append((i, len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone)))
    rows = [tuple(r) for r in got.select("doc_id", "n_words", "n_removed", "kept").collect()]
    assert sorted(rows, key=str) == sorted(expect, key=str)


def test_common_phrases_do_not_crowd_a_block(spark, monkeypatch):
    rng = random.Random(5)
    phrase = " ".join(words(rng, 10))
    docs = corpus(spark, [(i, " ".join([*words(rng, 15, 10**6), phrase, *words(rng, 15, 10**6)])) for i in range(3000)])

    def largest():
        return repeated_passages.all_lookups(docs).groupBy("block").count().agg(F.max("count")).first()[0]

    assert largest() > 2000
    monkeypatch.setattr(repeated_passages, "BLOCK_ROWS", 500)
    assert largest() <= 500


def test_windows_are_found_across_batches():
    """The earliest document of a window is remembered from one batch of a block to the next."""

    def row(block, doc, codes):
        return block, doc, doc << 32, np.array(codes, "<u4").tobytes()

    rows = [row(1, 5, [7, 8]), row(1, 6, [8, 9]), row(1, 7, [7, 9, 3]), row(2, 1, [7])]
    for cuts in ([4], [1, 2, 3, 4], [2, 4]):
        parts, at = [], 0
        for c in cuts:
            parts.append(pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*rows[at:c], strict=True)], schema=repeated_passages.LOOKUPS))
            at = c
        got = [tuple(r.values()) for b in repeated_passages.copied_windows(iter(parts)) for r in b.to_pylist()]
        assert got == [(6, 6 << 32, 1), (7, 7 << 32, 3)]


def test_fingerprints_and_components(spark, texts):
    def simple(text):
        w = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "").split()
        shingles = [" ".join(w[i : i + 3]) for i in range(len(w) - 2)] or ([" ".join(w)] if w else [])
        h = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        return sum(1 << b for b in range(64) if sum(x >> b & 1 for x in h) * 2 > len(h))

    rng = random.Random(5)
    rows = list(texts)
    for i in range(30):  # a chain of near copies
        w = texts[-2][1].split()[:3000]
        w[100 * i] = "Changed"
        rows.append((400 + i, " ".join(w)))
    rng.shuffle(rows)
    prints = [simple(t) for _, t in rows]
    parent = list(range(len(rows)))

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a in range(len(rows)):
        for b in range(a):
            if (prints[a] ^ prints[b]).bit_count() <= 3:
                parent[root(a)] = root(b)
    least = {}
    for k, (i, _) in enumerate(rows):
        if i is not None:
            least[root(k)] = min(i, least.get(root(k), i))
    expect = sorted(((i, p - (p >> 63 << 64), least.get(root(k))) for k, ((i, _), p) in enumerate(zip(rows, prints, strict=True))), key=str)
    docs = corpus(spark, rows)
    found = near_duplicates.near_duplicate_components(docs.select("doc_id", "text"))
    assert sorted((tuple(r) for r in found.collect()), key=str) == expect
    kept = near_duplicates.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(r[0] for r in kept.filter("doc_id IS NOT NULL").select("doc_id").collect()) == sorted(least.values())


def test_unique_texts_survive_shared_ids(spark):
    rng = random.Random(8)
    a, b, c = (" ".join(words(rng, 60)) for _ in range(3))
    docs = corpus(spark, [(1, a), (6, a), (6, b), (7, b), (7, c), (7, c)])
    kept = near_duplicates.keep_one_of_each(docs).select("doc_id", "text").collect()
    assert sorted(map(tuple, kept)) == sorted([(1, a), (6, b), (7, c)])


def test_close_pairs_equal_all_pairs(spark):
    rng = random.Random(9)
    base = [rng.getrandbits(64) for _ in range(20)]
    values = {b for b in base} | {b ^ sum(1 << rng.randrange(64) for _ in range(k)) & (1 << 64) - 1 for b in base for k in range(6)}
    signed = sorted(v - (v >> 63 << 64) for v in values)
    for bits in (0, 2, 3):
        got = near_duplicates.close_pairs(spark.createDataFrame([(v,) for v in signed], "fp long"), bits)
        expect = {(a, b) for a in signed for b in signed if a < b and ((a ^ b) & (1 << 64) - 1).bit_count() <= bits}
        assert {tuple(r) for r in got.collect()} == expect


def test_benchmark_items_are_found_with_few_edits(spark):
    rng = random.Random(4)
    item = " ".join(words(rng, 40))
    typo = item[:50] + "x" + item[51:90] + item[92:]
    texts = [(1, f"Before. {item.upper()}! After"), (2, "a " + item.replace(" ", ",\n") + " b"), (3, typo), (4, item[:100]), (5, None), (6, "")]
    texts += [(7, " ".join(words(rng, 3000))), (1, item), (None, item)]
    items = spark.createDataFrame([(10, item), (11, item), (12, None), (13, "?!")], "item_id long, text string")
    got = decontamination.find_items(corpus(spark, texts), items).collect()
    expect = [(d, i, e) for d, e in ((1, 0), (1, 0), (2, 0), (3, 3), (None, 0)) for i in (10, 11)]
    assert sorted(((r[0], r[1], r[2]) for r in got), key=str) == sorted(expect, key=str)
    split = decontamination.find_items(corpus(spark, texts), items, block_chars=100)
    assert split.count() == len(expect)
    assert {r[0] for r in decontamination.drop_contaminated(corpus(spark, texts), items).select("doc_id").collect()} == {4, 5, 6, 7, None}


def test_unseen_spellings_of_insults_are_toxic(spark):
    """Invented words stand for insults; test documents use endings that training never shows."""
    rng = random.Random(2)
    rows, labels = [], []
    for i in range(500):
        w = [f"{rng.choice('bdgklm')}{rng.choice('aeiou')}{rng.choice('nrst')}{rng.choice('aeiou')}" for _ in range(rng.randrange(5, 300))]
        if i % 3 == 0:
            w[rng.randrange(len(w))] = "zwoxq" + rng.choice("abcdefgh" if i < 400 else "tuvwxyz")
        rows.append((i, " ".join(w)))
        labels.append((i, int(i % 3 == 0)))
    docs = corpus(spark, rows + [(900, None), (901, ""), (None, "dana")])
    model = toxicity.train(docs, spark.createDataFrame(labels[:400] + [(None, 1), (7, None)], "doc_id long, toxic int"))
    scored = toxicity.score(docs, model, out="toxic")
    assert scored.columns == [*docs.columns, "toxic"]
    found = {r["doc_id"]: r["toxic"] for r in scored.collect()}
    assert sum((found[i] >= 0.5) == y for i, y in labels[400:]) >= 97
    assert found[900] == found[901] and 0 <= found[900] < 0.5


def test_long_toxic_documents_are_learnt(spark):
    """One invented insult in texts of thousands of words."""
    rng = random.Random(9)
    texts = [words(rng, 1500) for _ in range(150)]
    for i in range(0, 150, 3):
        texts[i][rng.randrange(1500)] = "zwoxqar"
    docs = corpus(spark, [(i, " ".join(t)) for i, t in enumerate(texts)])
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(100)], "doc_id long, toxic int")
    scored = toxicity.score(docs, toxicity.train(docs, labels), out="toxic").filter("doc_id >= 100").collect()
    assert sum((r["toxic"] >= 0.5) == (r["doc_id"] % 3 == 0) for r in scored) >= 48


def test_long_texts_are_scored_in_slices(monkeypatch):
    rng = random.Random(10)
    table = np.random.default_rng(1).normal(size=1 << toxicity.BUCKET_BITS).astype(np.float32)
    texts = [" ".join(words(rng, n)) for n in (0, 3, 900, 40)] + [None, "x" * 3000, " y "]
    whole = toxicity.score_texts(texts, table, -1.0)
    monkeypatch.setattr(toxicity, "CHUNK_BYTES", 100)
    assert np.allclose(toxicity.score_texts(texts, table, -1.0), whole)


def test_nothing_is_toxic_without_examples(spark, scratch_dir):
    docs = corpus(spark, [(1, "some words"), (2, "others"), (3, None), (None, "")])
    wordless = corpus(spark, [(1, "..."), (2, "")])
    labels = spark.createDataFrame([(1, 1), (2, 0)], "doc_id long, toxic int")
    cases = {"labels": (docs, labels.limit(0)), "match": (docs, labels.withColumn("doc_id", F.col("doc_id") + 10)), "clean": (docs, labels.limit(1))}
    for name, (known, given) in (cases | {"documents": (docs.limit(0), labels), "words": (wordless, labels)}).items():
        scores = [r[0] for r in toxicity.score(docs, toxicity.train(known, given)).select(F.col("score")).collect()]
        assert len(scores) == 4 and max(scores) < 0.5, name
    labels.limit(0).write.parquet(scratch_dir + "/labels.parquet")
    assert corpus_pipeline.drop_toxic(spark, docs.drop("score"), scratch_dir).count() == 4
    assert corpus_pipeline.drop_toxic(spark, docs.limit(0), scratch_dir).count() == 0


def test_mix_meets_the_shares(spark):
    rng = random.Random(6)
    letters = {"de": "äöüz", "en": "thwy", "es": "ñóíl", "fr": "çèêq"}
    rows, langs = [], []
    for i in range(800):
        lang = "en" if i % 8 < 5 else ("de", "es", "fr")[i % 3]
        rows.append((i, " ".join("".join(rng.choice(letters[lang] + "ae") for _ in range(5)) for _ in range(rng.randrange(20, 60)))))
        langs.append(lang)
    docs = corpus(spark, [*rows, (901, None), (902, ""), (None, "thath")], [*langs, None, "xx", "en"])
    labels = docs.select("doc_id").filter("doc_id % 2 = 0")
    rated, classifier = mixing.language_rates(docs, labels)
    assert rated.filter("rate < 1 OR copies < 1").count() == 0
    totals = np.zeros(4)
    for r in rated.collect():
        totals += r["tokens"] * r["rate"] * np.array(r["membership"])
    assert np.allclose(totals / totals.sum(), [mixing.LANGUAGE_SHARES[d] for d in classifier.domains], atol=0.005)
    mixed = mixing.mix(docs, labels)
    assert mixed.columns == docs.columns and mixed.select("doc_id").distinct().count() == 803


def test_mix_is_the_corpus_without_known_languages(spark, scratch_dir):
    docs = corpus(spark, [(1, "some words"), (2, None), (None, "others")])
    labels = docs.select("doc_id")
    no_language = docs.withColumn("lang", F.lit(None).cast("string"))
    for i, (given, known, n) in enumerate([(docs, labels.limit(0), 3), (no_language, labels, 3), (docs.limit(0), labels, 0)]):
        assert mixing.mix(given, known).count() == n
        folder = f"{scratch_dir}/{i}"
        given.write.parquet(folder + "/documents.parquet")
        known.write.parquet(folder + "/labels.parquet")
        mixing.mixing_rates(spark, folder).write.parquet(folder + "/rates")
        rates = spark.read.parquet(folder + "/rates").collect()
        assert [(r["rate"], r["copies"], r["membership"]) for r in rates] == [(1.0, 1, {})] * n


def test_mix_with_shared_memberships(spark):
    # half of the tokens of each document of the scarce domain count for the abundant one
    rows = [(100, [0.9, 0.1])] * 90 + [(100, [0.5, 0.5])] * 10
    memberships = spark.createDataFrame(rows, "tokens long, membership array<double>")
    rates = mixing.fit_rates(memberships, [0.7, 0.3], minimum=1.0)
    tokens, p = np.array([r[0] for r in rows]), np.array([r[1] for r in rows])
    rate = rates.replay(p)[0]
    totals = (tokens * rate) @ p
    assert len(rates.steps) < 10 and rate.min() >= 1 and np.allclose(totals / totals.sum(), [0.7, 0.3], atol=2e-4)
    wordless = mixing.fit_rates(memberships.withColumn("tokens", F.lit(0).cast("long")), [0.7, 0.3], minimum=1.0)
    assert (wordless.replay(p)[0] == 1).all()


def test_no_documents(spark):
    none = spark.createDataFrame([], DOCS)
    assert repeated_passages.without_copies(none).count() == 0
    assert near_duplicates.keep_one_of_each(none).count() == 0
    assert decontamination.find_items(none, none.select(F.col("doc_id").alias("item_id"), "text")).count() == 0


def test_language_classifier_is_fitted_in_a_task(spark, monkeypatch):
    fit = mixing.fit

    def fit_in_task(x, domains):
        from pyspark import TaskContext

        assert TaskContext.get() is not None, "the sample was gathered outside the tasks"
        return fit(x, domains)

    monkeypatch.setattr(mixing, "fit", fit_in_task)
    # texts made up for the test
    docs = spark.createDataFrame([(1, "the cat and the dog", "en"), (2, "der Hund und die Katze", "de")], "doc_id long, text string, lang string")
    assert mixing.train(docs, docs.select("doc_id"), "lang").domains == ["de", "en"]
    assert mixing.train(docs.limit(0), docs.select("doc_id"), "lang").domains == []
