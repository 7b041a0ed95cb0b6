"""Reversed search compared with scoring every document for every item."""

import math
import random
import re
from collections import Counter

from feedyard.llm import ranked_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def found_terms(text):
    return TERM.findall((text or "").translate(LOWER))


def plain_ranking(docs, items, top):
    counts = [(doc_id, Counter(found_terms(text))) for doc_id, text in docs]
    n_docs = sum(1 for _, c in counts if c)
    n_terms = sum(c.total() for _, c in counts)
    holding = Counter(t for _, c in counts for t in c)
    wanted = {}
    for item_id, text in items:
        wanted.setdefault(item_id, set()).update(found_terms(text))
    out = []
    for item_id, held in wanted.items():
        scores = []
        for doc_id, c in counts:
            if c:
                norm = 10 + 90 * c.total() * n_docs // n_terms
                score = sum(
                    math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[t] + 1)))
                    * (10**9 * c[t] // (1000 * c[t] + 8 * norm))
                    for t in held & set(c)
                )
                if score:
                    scores.append((-score, doc_id is None, doc_id))
        ranked = sorted(scores, key=lambda s: (s[0], s[1], s[2] or 0))[:top]
        out += [(item_id, rank, doc_id, -score) for rank, (score, _, doc_id) in enumerate(ranked, 1)]
    return out


def in_order(rows):
    return sorted(map(tuple, rows), key=lambda r: (r[0] is None, r[0] or 0, r[1]))


def test_terms():
    text = "Don't STOP-me: Ünï 42x_y z\x7fe"
    assert ranked_search.terms(text) == [t.encode() for t in found_terms(text)]
    assert ranked_search.terms(None) == []


def test_equals_plain_ranking(spark):
    rng = random.Random(5)
    vocabulary = ["the", "The", "Zug", "año", "42", "of", *(f"w{i}" for i in range(30))]
    text = lambda n: " ".join(rng.choices(vocabulary, weights=range(len(vocabulary), 0, -1), k=n))
    docs = [(i, text(rng.choice([0, 1, 5, 60]))) for i in range(300)]
    docs += [(i, docs[7][1]) for i in range(300, 330)]  # ties
    docs += [(5, docs[5][1]), (None, docs[6][1]), (400, None), (401, "?!")]
    items = [(i, text(rng.randrange(1, 9))) for i in range(20)]
    items += [(3, "w29 again"), (None, "w1"), (50, None), (51, "nowhere"), (0, items[0][1])]
    docs_df = spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, item_id string").repartition(5)
    items_df = spark.createDataFrame(items, "item_id long, text string")
    expected = in_order(plain_ranking(docs, items, 10))
    assert in_order(ranked_search.rank_documents(docs_df, items_df).collect()) == expected
    # the same in many blocks of items
    assert in_order(ranked_search.rank_documents(docs_df, items_df, block_bytes=150).collect()) == expected


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert ranked_search.rank_documents(docs.limit(0), items).count() == 0
    assert ranked_search.rank_documents(docs, items.limit(0)).count() == 0
