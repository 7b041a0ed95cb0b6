"""Header-bound parsing of feed text into typed rows and rejected lines.

Feed files are comma-separated with no quoting, and line 0 of each file names its columns;
column order differs between files and extra columns may appear.  Lines are therefore
handled as text: each data line is split on every comma and each stored column takes the
field at the position its name has in that file's header.  The per-file header table is tiny
(one row per file), so its column positions are computed once on that side and the header
table is broadcast after a size check; the data lines are never shuffled for parsing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedyard.functions.coerce import (
    is_plain_integer_sql,
    leading_decimal_sql,
    leading_integer_sql,
    parse_feed_timestamp_sql,
)
from feedyard.functions.sql import ident, lit
from feedyard.functions.text import BOM, clean_referrer_sql, drop_trailing_cr_sql, strip_apostrophes_sql, truncate_sql
from feedyard.operators.files import loadable_of_kind
from feedyard.operators.joins import DEFAULT_BROADCAST_BYTES, bounded_broadcast, spread
from feedyard.schemas import FeedKind

REJECT_COLUMNS = ["file_name", "line_no", "kind", "line", "reason"]


def files_of_kind(lines: DataFrame, kind: str) -> DataFrame:
    """Lines of the loadable files of one kind.

    Lines that carry a `feed_kind` (archive members take their archive's) go by that, others by file name.
    """
    if "feed_kind" in lines.columns:
        return lines.filter(F.col("feed_kind") == kind).drop("feed_kind")
    return loadable_of_kind(lines, kind)


def clean_feed_line_sql(line: str = "line", line_no: str = "line_no") -> str:
    """Drop one trailing CR, and a byte-order mark at the start of a file's first line."""
    no_cr = drop_trailing_cr_sql(line)
    return f"CASE WHEN {line_no} = 0 THEN regexp_replace({no_cr}, {lit('^' + BOM)}, '') ELSE {no_cr} END"


def header_positions(lines: DataFrame, names: list[str]) -> DataFrame:
    """One row per file: header width and the 1-based position of each required column (0 if absent)."""
    heads = lines.filter(F.col("line_no") == 0).selectExpr(
        "file_name", f"split({clean_feed_line_sql()}, ',', -1) AS header"
    )
    return heads.selectExpr(
        "file_name",
        "size(header) AS __width",
        *[f"CAST(array_position(header, {lit(n)}) AS INT) AS {ident('__p_' + n)}" for n in names],
        "length(array_join(header, ',')) AS __bytes",
    )


def _typed_sql(c, v: str) -> str:
    if c.kind == "string":
        return truncate_sql(v, c.width)
    if c.kind == "referrer":
        return truncate_sql(clean_referrer_sql(v), c.width)
    if c.kind == "int":
        return leading_integer_sql(v, c.lo, c.hi, c.spark_type.simpleString().upper())
    if c.kind == "decimal":
        return leading_decimal_sql(v)
    return parse_feed_timestamp_sql(v)


def parse_feed(
    lines: DataFrame,
    kind: FeedKind,
    max_broadcast_bytes: int = DEFAULT_BROADCAST_BYTES,
    keep_raw: bool = False,
) -> DataFrame:
    """Type the data lines of `lines` (file_name, line_no, line) as feed `kind`.

    Returns every data line (line_no > 0) with `reason` null for a valid row, or the first
    failing rule: 'too_many_fields', 'missing_field', 'bad_timestamp', 'bad_advertiser'.
    Typed stored columns follow; they are meaningful only where `reason` is null.  With
    `keep_raw`, each column's field text before typing is kept as `__r_<name>`.
    """
    names = kind.names
    heads = header_positions(lines, names)
    heads = bounded_broadcast(heads, F.col("__bytes"), max_broadcast_bytes).drop("__bytes")

    text = clean_feed_line_sql()
    if kind.strip_all_apostrophes:
        text = strip_apostrophes_sql(text)
    data = spread(lines.filter(F.col("line_no") > 0)).selectExpr(
        "file_name", "line_no", "line", f"split({text}, ',', -1) AS __fields"
    )
    joined = data.join(heads, "file_name", "left")

    # Stage 1: the raw field of every stored column (null when absent), computed once.
    raw = [
        f"CASE WHEN {ident('__p_' + n)} > 0 AND {ident('__p_' + n)} <= size(__fields) "
        f"THEN try_element_at(__fields, {ident('__p_' + n)}) END AS {ident('__r_' + n)}"
        for n in names
    ]
    staged = joined.selectExpr(
        "file_name", "line_no", "line", "coalesce(size(__fields) > __width, false) AS __too_many", *raw
    )

    # Stage 2: typed values from the raw fields.
    missing = " OR ".join(f"{ident('__r_' + n)} IS NULL" for n in names)
    extra = [f"{is_plain_integer_sql(ident('__r_AdvertiserID'))} AS __adv_ok"] if kind.check_advertiser else []
    stage2 = staged.selectExpr(
        "file_name",
        "line_no",
        "line",
        "__too_many",
        f"({missing}) AS __missing",
        *([ident("__r_" + n) for n in names] if keep_raw else []),
        *extra,
        *[
            f"CAST({_typed_sql(c, ident('__r_' + c.name))} AS {c.spark_type.simpleString()}) AS {ident(c.name)}"
            for c in kind.columns
        ],
    )

    # Stage 3: the first failing rule.
    adv = "WHEN NOT __adv_ok THEN 'bad_advertiser' " if kind.check_advertiser else ""
    reason = (
        "CASE WHEN __too_many THEN 'too_many_fields' WHEN __missing THEN 'missing_field' "
        f"WHEN {ident(kind.time_column)} IS NULL THEN 'bad_timestamp' {adv}END"
    )
    return stage2.selectExpr(
        "file_name",
        "line_no",
        "line",
        f"{lit(kind.name)} AS kind",
        f"{reason} AS reason",
        *[ident(n) for n in names],
        *([ident("__r_" + n) for n in names] if keep_raw else []),
    )


def valid_rows(parsed: DataFrame, kind: FeedKind) -> DataFrame:
    """Typed rows that passed every rule, with their source file_name and line_no."""
    return parsed.filter(F.col("reason").isNull()).select("file_name", "line_no", *kind.names)


def rejected_lines(parsed: DataFrame) -> DataFrame:
    """Lines refused by the rules, with the original text and the reason."""
    return parsed.filter(F.col("reason").isNotNull()).select(*REJECT_COLUMNS)
