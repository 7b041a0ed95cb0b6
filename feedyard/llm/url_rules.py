"""Judge URLs by allow and block rules, held in cascades of Bloom filters.

A Bloom filter finds every listed key but also a few others.  When all keys that will ever be
asked for are known, that can be mended for good: a second filter holds the other keys that the
first one lets through, a third the listed keys that the second one catches by mistake, and so on
until no mistake is left.  The cascade then answers exactly for every key of the corpus, takes a
few bits for each listed key, and needs no join with the rules.

A rule is a host and the start of a path.  It fits its host and all subdomains; of the rules that
fit a URL the longest decides.  A URL can only be asked for under a few keys: the last labels of
its host, as many as some rule has, with the start of its path, as long as some rule's.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedyard.llm.tables import read_table, stage

# (verdict, host, start of the path)
RULES = [
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
]
BITS_PER_KEY = 8
HASHES = 3
# A filter is kept as bytes that are also ASCII characters, so it carries seven bits in each.
BYTE_BITS = 7


@dataclass
class Cascade:
    """Filters over listed keys and other keys in turn: (bytes, number of bits)."""

    levels: list[tuple[bytes, int]]

    def contains(self, key: Column) -> Column:
        """Whether the key is listed; exact for the keys the cascade was built over."""
        answer = F.lit(len(self.levels) % 2 == 1)
        for i in range(len(self.levels) - 1, -1, -1):
            answer = F.when(passes(key, i, *self.levels[i]), answer).otherwise(F.lit(i % 2 == 1))
        return answer


def position(key: Column, level: int, nth: int, bits: int) -> Column:
    return F.pmod(F.xxhash64(key, F.lit(level), F.lit(nth)), F.lit(bits))


def passes(key: Column, level: int, data: bytes, bits: int) -> Column:
    """Whether all of the key's bits are set."""
    found = F.lit(True)
    for nth in range(HASHES):
        at = position(key, level, nth, bits)
        byte = F.ascii(F.lit(data).substr((F.floor(at / BYTE_BITS) + 1).cast("int"), F.lit(1)).cast("string"))
        found = found & (F.getbit(byte, (at % BYTE_BITS).cast("int")) == 1)
    return found


def bloom_filter(keys: DataFrame, level: int, count: int) -> tuple[bytes, int]:
    """Set the bits of all `keys` (key); the result has BITS_PER_KEY bits a key."""
    bits = max(count * BITS_PER_KEY, 64)
    at = F.explode(F.array(*(position(F.col("key"), level, nth, bits) for nth in range(HASHES))))
    rows = keys.select(at.alias("at")).groupBy(F.expr(f"at DIV {BYTE_BITS}").alias("byte"))
    data = bytearray(bits // BYTE_BITS + 1)
    for byte, value in rows.agg(F.expr(f"bit_or(shiftleft(1, CAST(at % {BYTE_BITS} AS INT)))")).toLocalIterator():
        data[byte] = value
    return bytes(data), bits


def build_cascade(listed: DataFrame, universe: DataFrame) -> Cascade:
    """Cascade that tells `listed` keys from all others in `universe` (both: key)."""
    inside = stage(listed.select("key").distinct())
    outside, levels = universe.select("key").distinct().join(inside, "key", "left_anti"), []
    while count := inside.count():
        levels.append(bloom_filter(inside, len(levels), count))
        # the next level holds what this one lets through by mistake
        inside, outside = stage(outside.filter(passes(F.col("key"), len(levels) - 1, *levels[-1]))), inside
    return Cascade(levels)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host with A-Z in lower case, and path without query and fragment; empty without `://`."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    url = F.coalesce(url, F.lit(""))
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(F.regexp_extract(url, pattern, 1), upper, upper.lower()), F.regexp_extract(url, pattern, 2)


def keys_of(host: Column, path: Column, rules: list[tuple[str, str, str]]) -> Column:
    """Keys under which a rule that fits could be listed, the longest first."""
    shapes = {(h.count(".") + 1, len(p)) for _, h, p in rules}
    keys = [
        F.when(
            (F.size(F.split(host, r"\.")) >= labels) & (F.length(path) >= length),
            F.concat(F.substring_index(host, ".", -labels), F.substring(path, 1, length)),
        )
        for labels, length in sorted(shapes)
    ]
    by_length = F.transform(F.array_compact(F.array(*keys)), lambda k: F.struct((-F.length(k)).alias("n"), k.alias("key")))
    return F.transform(F.array_sort(by_length), lambda k: k["key"])


def judge_urls(pages: DataFrame, rules: list[tuple[str, str, str]] = RULES, url: str = "url") -> DataFrame:
    """Add host, path, the deciding rule (host and path, else null) and the verdict to each row's URL.

    A URL that no rule fits is on no list and allowed; so is one that is null, empty or without a host.
    """
    judged = pages.withColumns(dict(zip(("host", "path"), host_and_path(F.col(url)), strict=True)))
    judged = judged.withColumn("__keys", keys_of(F.col("host"), F.col("path"), rules))
    universe = judged.select(F.explode("__keys").alias("key")).distinct()
    universe = stage(universe)
    lists = {}
    for verdict in ("allow", "block"):
        keys = [h + p for v, h, p in rules if v == verdict]
        listed = pages.sparkSession.range(1).select(F.explode(F.array(*map(F.lit, keys)).cast("array<string>")).alias("key"))
        lists[verdict] = build_cascade(listed, universe)
    ruled = F.filter("__keys", lambda k: lists["allow"].contains(k) | lists["block"].contains(k))
    judged = judged.withColumn("rule", F.get(ruled, F.lit(0)))
    blocked = F.col("rule").isNotNull() & lists["block"].contains(F.col("rule"))
    return judged.withColumn("verdict", F.when(blocked, "block").otherwise("allow")).drop("__keys")


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every page's URL."""
    judged = judge_urls(read_table(spark, folder, "pages").select("page_id", "url"))
    return judged.select("page_id", "host", "path", "rule", "verdict")
