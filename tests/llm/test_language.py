"""Language prediction: held-out accuracy, rejection of unseen languages, odd rows."""

import random

import numpy as np

from feedyard.llm import language

# Made-up languages: each has its own syllables.
SYLLABLES = {
    "aa": ["lo", "mi", "ra", "ten", "sol", "da"],
    "bb": ["krz", "esch", "ung", "pf", "ein", "üb"],
    "cc": ["eau", "oi", "que", "ç", "ment", "é"],
}


def sentence(rng, lang, words):
    parts = SYLLABLES[lang]
    return " ".join("".join(rng.choices(parts, k=rng.randrange(1, 4))) for _ in range(words))


def documents(spark, seed, size, start=0):
    rng = random.Random(seed)
    rows = [(start + i, sentence(rng, lang, rng.choice([3, 20, 200])), lang)
            for i in range(size) for lang in [rng.choice(list(SYLLABLES))]]
    return rows, spark.createDataFrame(rows, "doc_id long, text string, lang string")


def test_predicts_unseen_documents(spark):
    _, known = documents(spark, 1, 400)
    _, new = documents(spark, 2, 200, start=1000)
    model = language.train(known)
    assert model.languages == ["aa", "bb", "cc"]
    rows = language.predict(new, model).select("lang", "language.*", new["lang"].alias("truth")).collect()
    assert sum(r[1] == r["truth"] for r in rows) >= 0.98 * len(rows)
    assert all(0 <= r["score"] <= 1 for r in rows)
    # a script that no document had
    strange = spark.createDataFrame([(1, "совсем другой язык")], "doc_id long, text string")
    row = language.predict(strange, model).first()["language"]
    assert row["lang"] in model.languages and not row["accepted"]


def test_odd_rows(spark):
    rows, known = documents(spark, 3, 100)
    extra = spark.createDataFrame([(1, None, "aa"), (None, "lomi", "aa"), (7, "", "bb"), (8, "12 !?", None)], known.schema)
    model = language.train(known.unionByName(extra).unionByName(extra))
    texts = spark.createDataFrame([(1, None, 0), (2, "", 1), (3, "12 ½ _", 2), (4, "lomira ten", 3)], "doc_id long, text string, language int")
    found = {r["doc_id"]: r["language"] for r in language.predict(texts, model).collect()}
    assert [found[i]["lang"] for i in (1, 2, 3)] == ["und"] * 3
    assert [found[i]["score"] for i in (1, 2, 3)] == [0.0] * 3
    assert found[4]["lang"] == "aa"


def test_nothing_to_learn_from(spark):
    rows, known = documents(spark, 4, 5)
    model = language.train(known.limit(0))
    assert {tuple(r["language"]) for r in language.predict(known, model).collect()} == {("und", 0.0, False)}
    assert language.predict(known.limit(0), model).count() == 0


def test_long_text_is_the_sum_of_its_slices(monkeypatch):
    text = sentence(random.Random(5), "bb", 3000)
    whole = language.subword_shares(text)
    monkeypatch.setattr(language, "SLICE_BYTES", 1000)
    assert np.allclose(language.subword_shares(text), whole)
    assert abs(whole.sum() - 1) < 1e-9


def test_sample_is_bounded_and_even(spark):
    rows = [(i, "lo mi", "aa" if i % 10 else "bb") for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    taken = language.labelled_ids(docs, 30).groupBy("lang").count().collect()
    assert {r["lang"]: r["count"] for r in taken} == {"aa": 15, "bb": 15}
