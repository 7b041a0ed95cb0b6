"""Find documents that contain a benchmark's test items, allowing for small edits.

Pigeonhole matching: an item that occurs with at most k edits, cut into k + 1 pieces, has at
least one piece without any edit.  All pieces of all items are searched in every whole document
in one pass; where one occurs, the place that the item would take is checked with Myers'
bit-parallel edit distance, which advances a whole column of the distance table with a few
operations on one long integer.

Texts are compared by their letters and digits in lower case, words one blank apart, so case,
punctuation and line breaks do not hide a copy and do not use up the edits.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedyard.llm.tables import read_table

# Edits allowed for each character of an item.
ERROR_RATE = 0.05
# Items are searched in blocks of at most about this many characters; a block is sent to all tasks.
BLOCK_CHARS = 8_000_000

TOKEN = re.compile(r"[^\W_]+")
MATCHES = "doc_id long, item_id long, distance int, start int, length int"


def normalized(text: str | None) -> str:
    return " ".join(TOKEN.findall(text or "")).lower()


def pieces(item: str, edits: int) -> list[tuple[int, str]]:
    """Cut `item` into edits + 1 pieces of nearly equal length: (offset, piece)."""
    n, parts = len(item), edits + 1
    cuts = [n * i // parts for i in range(parts + 1)]
    return [(a, item[a:b]) for a, b in zip(cuts, cuts[1:], strict=False)]


def best_match(item: str, text: str, edits: int) -> tuple[int, int] | None:
    """Fewest edits that turn `item` into some part of `text`, and where that part ends (Myers 1999).

    None if it takes more than `edits`.
    """
    m = len(item)
    last, every = 1 << (m - 1), (1 << m) - 1
    at: dict[str, int] = defaultdict(int)
    for i, c in enumerate(item):
        at[c] |= 1 << i
    up, down, distance, best = every, 0, m, None
    for j, c in enumerate(text):
        eq = at.get(c, 0)
        diagonal = (((eq & up) + up) ^ up) | eq | down
        right_up = down | ~(diagonal | up) & every
        right_down = up & diagonal
        if right_up & last:
            distance += 1
        elif right_down & last:
            distance -= 1
        right_up = (right_up << 1) & every
        up = (right_down << 1) & every | ~(diagonal | right_up) & every
        down = right_up & diagonal
        if distance <= edits and (best is None or distance < best[0]):
            best = (distance, j + 1)
    return best


class ItemIndex:
    """All pieces of a block of items in one automaton."""

    def __init__(self, items: list[tuple[int, str]], error_rate: float):
        self.items = [(i, t, int(len(t) * error_rate)) for i, t in items]
        self.automaton = ahocorasick.Automaton()
        where: dict[str, list[tuple[int, int]]] = defaultdict(list)
        for k, (_, t, edits) in enumerate(self.items):
            for offset, piece in pieces(t, edits):
                where[piece].append((k, offset))
        for piece, places in where.items():
            self.automaton.add_word(piece, (len(piece), places))
        self.automaton.make_automaton()

    def search(self, text: str) -> Iterator[tuple[int, int, int, int]]:
        """(item_id, distance, start, length) of the best occurrence of each item in a normalized text."""
        begins: dict[int, set[int]] = defaultdict(set)
        for end, (size, places) in self.automaton.iter(text):
            for k, offset in places:
                begins[k].add(end + 1 - size - offset)
        for k, found in begins.items():
            item_id, item, edits = self.items[k]
            best, done = None, -1
            for begin in sorted(found):
                stop = begin + len(item) + edits
                if stop <= done:
                    continue
                done = stop + edits  # pieces of one occurrence begin within the edits of each other
                low = max(begin - edits, 0)
                match = best_match(item, text[low : done], edits)
                if match and (best is None or match[0] < best[0]):
                    best = (match[0], low + match[1])
                if best and best[0] == 0:
                    break
            if best:
                # the match backwards from its end gives its length
                part = text[max(best[1] - len(item) - edits, 0) : best[1]][::-1]
                length = best_match(item[::-1], part, best[0])[1]
                yield item_id, best[0], best[1] - length, length


def find_items(
    docs: DataFrame, items: DataFrame, error_rate: float = ERROR_RATE, block_chars: int = BLOCK_CHARS
) -> DataFrame:
    """Occurrences of `items` (item_id, text) in the whole texts of `docs` (doc_id, text).

    One row (doc_id, item_id, distance, start, length) for each document and item it contains with
    at most error_rate x its length edits, at the place with the fewest; start and length count
    characters of the normalized text.  Items without letters or digits and null texts match
    nothing; repeated rows each give their rows.
    """
    spark = docs.sparkSession
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = 1 + size // block_chars
    found = None
    for b in range(blocks):
        part = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == b).select("item_id", "text")
        kept = [(i, t) for i, t in ((r[0], normalized(r[1])) for r in part.distinct().toLocalIterator()) if t]
        if not kept:
            continue
        shared = spark.sparkContext.broadcast(kept)

        def search(batches: Iterator[pd.DataFrame], shared=shared) -> Iterator[pd.DataFrame]:
            index = ItemIndex(shared.value, error_rate)
            for batch in batches:
                rows = [
                    (d, *match)
                    for d, t in zip(batch["doc_id"].astype(object), batch["text"], strict=True)
                    if t
                    for match in index.search(normalized(t))
                ]
                out = pd.DataFrame(rows, columns=["doc_id", "item_id", "distance", "start", "length"])
                yield out.astype({"doc_id": "Int64", "item_id": "Int64"})

        part = docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(search, MATCHES)
        found = part if found is None else found.unionByName(part)
    return found if found is not None else spark.createDataFrame([], MATCHES)


def drop_contaminated(docs: DataFrame, items: DataFrame, error_rate: float = ERROR_RATE) -> DataFrame:
    """`docs` without the documents that contain an item.  Rows with a null doc_id stay."""
    hit = find_items(docs, items, error_rate).select("doc_id").distinct()
    return docs.join(hit, "doc_id", "left_anti").select(*docs.columns)


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that contains a benchmark item, with the item, its edits and its place."""
    items = read_table(spark, folder, "benchmark").select("item_id", "text")
    return find_items(read_table(spark, folder, "documents"), items)
