"""Runs of repeated words, compared with a search over all periods."""

import hashlib
import random

import numpy as np

from feedyard.llm import periodic_runs
from feedyard.llm.periodic_runs import SquareCatchers, runs_and_rest


def all_runs(words):
    """(start, length, period) of every run, straight from the definition."""
    found = []
    for q in range(1, len(words) // 4 + 1):
        i = q
        while i < len(words):
            j = i
            while j < len(words) and words[j] == words[j - q]:
                j += 1
            start, length = i - q, j - i + q
            part = words[start : start + length]
            if length >= max(6, 4 * q) and all(part[r:] != part[:-r] for r in range(1, q)):
                found.append((start, length, q))
            i = max(j, i + 1)
    return sorted(found, key=lambda run: (run[0], run[2]))


def repetitive(rng):
    words = []
    while len(words) < rng.randrange(5, 150):
        unit = [rng.randrange(rng.choice([1, 2, 3])) for _ in range(rng.randrange(1, 12))]
        if rng.random() < 0.3:
            unit = unit * 3 + [rng.randrange(3)]
        words += (unit * 9)[: rng.randrange(1, 8 * len(unit))]
    return words


def test_runs_equal_definition_however_words_arrive():
    rng = random.Random(3)
    for case in range(600):
        words = repetitive(rng) if case % 2 else [rng.randrange(2) for _ in range(rng.randrange(60))]
        catchers, i, most = SquareCatchers(), 0, rng.choice([1, 7, 1000])
        while i < len(words):
            size = rng.randrange(1, most + 1)
            catchers.append(np.array(words[i : i + size]))
            i += size
        assert [tuple(run) for run in catchers.runs().tolist()] == all_runs(words)


def test_periods_longer_than_one_append():
    rng = np.random.default_rng(1)
    unit = rng.integers(0, 50, 30_000)
    words = " ".join(map(str, [*unit] * 4 + ["end"]))
    runs, rest = runs_and_rest(words)
    assert runs.tolist() == [[0, 120_000, 30_000]]
    assert rest == " ".join(map(str, unit)) + " end"


def test_only_ascii_white_space_separates_words():
    runs, rest = runs_and_rest("a b\t\na b " * 3 + "A b")
    assert runs.tolist() == [[0, 6, 1]]
    assert rest == "a b A b"


def test_digests_of_odd_rows(spark):
    rows = [(1, "x y " * 5, "kept"), (1, "x y " * 5, "kept"), (2, None, None), (3, "", "b"), (None, "no runs", "c")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string")
    found = sorted(map(tuple, periodic_runs.run_digests(docs).collect()), key=lambda r: (r[0] is None, r[0]))
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    repeated = (1, 1, 0, 10, 2, 5000, digest("0,10,2\n"), digest("x y"))
    nothing = (0, None, None, None, None, digest(""))
    assert found == [
        repeated,
        repeated,
        (2, *nothing, digest("")),
        (3, *nothing, digest("")),
        (None, *nothing, digest("no runs")),
    ]
    assert periodic_runs.run_digests(docs.limit(0)).count() == 0


def test_strongest_run_by_exact_ratio(spark):
    # 9 words of period 2 (4.5 periods), then 13 of period 3 (4.33), then 9 of period 2 again
    text = " ".join(["a b"] * 4 + ["a"] + ["c d e"] * 4 + ["c"] + ["f g"] * 4 + ["f"])
    row = periodic_runs.run_digests(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert (row.n_runs, row.start, row.length, row.period, row.exponent_milli) == (3, 0, 9, 2, 4500)
