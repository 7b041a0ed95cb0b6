"""Find stretches in which a text repeats itself, such as a sentence that a generator got stuck on.

A run is a stretch of words that keeps repeating its first q words, q being its smallest period,
and that no neighbouring word continues.  Reported are runs of at least four periods and six words.

Online square catching (`SquareCatchers`): words are appended, and the words so far are cut into
blocks of 1, 2, 4, 8, ... words.  Two completed neighbouring blocks of s words are a catcher: it waits
for the same 2s words to come again s to 2s - 1 words later.  For each s exactly one catcher can fire
at an appended word, so each word costs one comparison of suffixes for each power of two.  What is
caught is a square, a stretch of two or more periods.  It is followed word by word in both
directions to the whole run, and later squares of the same run merge into it.  A run of four periods
or more always contains a catcher and its repetition, whatever its place.

Suffixes are compared by hashes, several appended words at once; the words of each caught square are
compared themselves.  Time grows with n log n, memory with n, for a text of n words.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MIN_PERIODS = 4
MIN_WORDS = 6
# Words appended at once, which bounds the memory of the comparisons.
APPENDED_WORDS = 1 << 16

BASE = 0x9E3779B97F4A7C15
FOUND = "starts array<long>, lengths array<long>, periods array<long>, collapsed string"


class Powers:
    """Powers of BASE and of its inverse modulo 2^64, as many as were asked for."""

    def __init__(self):
        self.up = self.down = np.ones(1, dtype=np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            factors = np.ones((2, 2 * n), dtype=np.uint64)
            factors[0, 1:], factors[1, 1:] = BASE, pow(BASE, -1, 1 << 64)
            self.up, self.down = np.multiply.accumulate(factors, axis=1)
        return self.up, self.down


POWERS = Powers()


def cover(since: np.ndarray, first: int, runs: list[tuple[int, int, int]]) -> None:
    """Note in `since`, which begins at word `first`, where runs over its words start."""
    for start, end, _ in runs:
        part = since[max(start - first, 0) : end - first]
        np.minimum(part, start, out=part)


class SquareCatchers:
    """Runs of a growing sequence of word numbers."""

    def __init__(self):
        self.n = 0
        self.words = np.zeros(64, dtype=np.int64)
        self.sums = np.zeros(65, dtype=np.uint64)
        self.ended: list[tuple[int, int, int]] = []  # (start, end, period)
        self.growing: list[tuple[int, int, int]] = []  # those that reach the last word

    def append(self, words: np.ndarray) -> None:
        old, n = self.n, self.n + len(words)
        if n > len(self.words):
            self.words = np.concatenate([self.words[:old], np.zeros(2 * n - old, dtype=np.int64)])
            self.sums = np.concatenate([self.sums[: old + 1], np.zeros(2 * n - old, dtype=np.uint64)])
        up, down = POWERS.upto(n + 1)
        self.words[old:n] = words
        terms = (self.words[old:n].astype(np.uint64) + np.uint64(1)) * up[old:n]
        self.sums[old + 1 : n + 1] = self.sums[old] + np.cumsum(terms, dtype=np.uint64)
        self.n = n
        runs = [(start, self._repeats_until(old, q), q) for start, _, q in self.growing]
        # for each new word: where the longest run over it starts, of those with periods up to s
        since = np.full(n - old, n)
        s = 1
        while 3 * s <= n:
            known = [run for run in runs if s <= run[2] < 2 * s]
            cover(since, old, known)
            caught = self._caught(s, old, down, since)
            cover(since, old, caught)
            runs += caught
            s *= 2
        self.growing = [run for run in runs if run[1] == n]
        self.ended += [run for run in runs if run[1] < n]

    def _caught(self, s: int, old: int, down: np.ndarray, since: np.ndarray) -> list[tuple[int, int, int]]:
        """New runs with a period of s to 2s - 1 words that squares ending in the new words belong to."""
        low, size, sums = max(old + 1, 3 * s), 2 * s, self.sums[: self.n + 1]
        suffixes = (sums[low:] - sums[low - size : -size]) * down[low - size : self.n + 1 - size]
        # a suffix that ends before word e meets the catcher that ends before word (e // s - 1) * s
        ends = slice((low // s - 1) * s, self.n + 1 - s, s)
        begins = slice(ends.start - size, ends.stop - size, s)
        catchers = (sums[ends] - sums[begins]) * down[begins]
        at = np.flatnonzero(suffixes == np.repeat(catchers, s)[low % s :][: len(suffixes)]) + low
        if not len(at):
            return []
        period = s + at % s
        # a square inside a known run of a smaller period is that run again
        new = since[at - 1 - old] > at - size - period
        at, period = at[new], period[new]
        order = np.argsort(period * (self.n + 1) + at)
        at, period = at[order], period[order]
        key = period * (self.n + 1) + at
        runs, k = [], 0
        while k < len(at):
            e, q = int(at[k]), int(period[k])
            start = self._repeats_since(e, q)
            if start > e - size - q:  # equal hashes of different words
                k += 1
                continue
            end = self._repeats_until(e, q)
            runs.append((start, end, q))
            k = int(np.searchsorted(key, q * (self.n + 1) + end, side="right"))
        return runs

    def _repeats_until(self, i: int, q: int) -> int:
        """First place from i on whose word is not the one q words earlier, or the end."""
        size = 64
        while i < self.n:
            stop = min(i + size, self.n)
            differs = self.words[i:stop] != self.words[i - q : stop - q]
            if differs.any():
                return i + int(differs.argmax())
            i, size = stop, 2 * size
        return i

    def _repeats_since(self, e: int, q: int) -> int:
        """Where the stretch with period q that ends before e begins."""
        size = 64
        while e > q:
            begin = max(e - size, q)
            differs = self.words[begin:e] != self.words[begin - q : e - q]
            if differs.any():
                return e - int(differs[::-1].argmax()) - q
            e, size = begin, 2 * size
        return 0

    def runs(self) -> np.ndarray:
        """(start, length, period) of each run so far that is long enough, by start, then period."""
        found = np.array(self.ended + self.growing, dtype=np.int64).reshape(-1, 3)
        found[:, 1] -= found[:, 0]
        found = found[found[:, 1] >= np.maximum(MIN_WORDS, MIN_PERIODS * found[:, 2])]
        return found[np.lexsort((found[:, 2], found[:, 0]))]


def runs_and_rest(text: str | None) -> tuple[np.ndarray, str]:
    """The runs of a text's words, and the words that remain if each run keeps only its first period."""
    words = (text or "").encode().split()
    numbers: dict[bytes, int] = {}
    codes = np.fromiter(map(numbers.setdefault, words, count()), dtype=np.int64, count=len(words))
    catchers = SquareCatchers()
    for i in range(0, len(codes), APPENDED_WORDS):
        catchers.append(codes[i : i + APPENDED_WORDS])
    runs = catchers.runs()
    if len(runs):
        kept = np.ones(len(words), dtype=bool)
        for start, length, period in runs:
            kept[start + period : start + length] = False
        words = [words[i] for i in np.flatnonzero(kept)]
    return runs, b" ".join(words).decode()


def with_runs(docs: DataFrame, text: str = "text", out: str = "repetition") -> DataFrame:
    """Add a struct column `out` with the runs of each whole text and the text without repetition.

    Its fields are the arrays starts (numbers of the runs' first words, from 0), lengths and
    periods, ordered by start, then period, and the string `collapsed`: the text's words, one blank
    apart, without those that repeat a run's first period.  Words are separated by ASCII white
    space and compared exactly.  Null and empty texts have no runs and an empty `collapsed`; every
    row keeps its other columns, repeated rows each get their own result.  A column named `out` is
    replaced.
    """

    @F.pandas_udf(FOUND)
    def found(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [(*runs.T, rest) for runs, rest in map(runs_and_rest, batch)]
            yield pd.DataFrame(rows, columns=["starts", "lengths", "periods", "collapsed"])

    return docs.withColumn(out, found(F.col(text)))


def run_digests(docs: DataFrame) -> DataFrame:
    """For each row of `docs` (doc_id, text): its number of runs, the strongest run, and two digests.

    The strongest run has the most periods (start, length, period and exponent_milli, thousandths of
    periods rounded down; null without a run), at ties the one that starts first, then the shorter
    period.  runs_sha256 covers one line `start,length,period` for each run, collapsed_sha256 the
    text without repetition.
    """
    found = with_runs(docs.select("doc_id", "text")).select("doc_id", "repetition.*")
    runs = found.withColumn(
        "runs", F.expr("transform(starts, (s, i) -> struct(s AS start, lengths[i] AS length, periods[i] AS period))")
    ).withColumn(
        "best",
        F.expr("aggregate(runs, get(runs, 0), (a, b) -> IF(b.length * a.period > a.length * b.period, b, a))"),
    )
    lines = "transform(runs, r -> concat(r.start, ',', r.length, ',', r.period, '\\n'))"
    return runs.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "best.start",
        "best.length",
        "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(F.expr(lines), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
