"""Numeric and time coercion of feed text, with lenient MySQL-style conversion.

A numeric column takes the leading decimal number of its text (after blanks), rounded half
away from zero and clamped to the column's range; text without a number becomes 0.  Rounding
half away from zero depends only on the first dropped digit, so only the digits that can affect
the result are extracted: the conversion is exact for any input length and never overflows.

Each rule is Spark SQL text over an input expression (`*_sql`), with a Column wrapper.
"""

from __future__ import annotations

from pyspark.sql import functions as F

from feedyard.functions.sql import ident, lit

# optional blanks and sign, integer digits, at most one fractional digit
INT_PREFIX = r"^\s*[+-]?\d*(?:\.\d?)?"
# the same with up to five fractional digits, enough to round to four places
DEC_PREFIX = r"^\s*[+-]?\d*(?:\.\d{0,5})?"
# the feed's time form: M/d/yyyy h:m:s AM, parts of one or two digits
FEED_TS_PATTERN = r"^\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{1,2}:\d{1,2} [AaPp][Mm]\z"


def leading_integer_sql(x: str, lo: int, hi: int, dtype: str) -> str:
    """Leading decimal number of the text, rounded half away from zero, 0 if none, clamped to [lo, hi].

    The extracted prefix has at most one fractional digit, so its double value is exact
    wherever it lies inside the clamp range.
    """
    prefix = f"trim(regexp_extract({x}, {lit(INT_PREFIX)}, 0))"
    # empty or sign-only text has no number: 0, before clamping (greatest/least skip nulls)
    v = f"coalesce(round(try_cast({prefix} AS DOUBLE), 0), 0D)"
    slow = f"least(greatest({v}, {float(lo)}D), {float(hi)}D)"
    # most fields are plain integers: cast them directly and use the regular expression only
    # for the rest (decimals, trailing junk, empty text, out-of-range values)
    plain = f"try_cast({x} AS BIGINT)"
    return f"CAST(CASE WHEN {plain} IS NOT NULL THEN least(greatest({plain}, {lo}), {hi}) ELSE {slow} END AS {dtype})"


def leading_decimal_sql(x: str, precision: int = 19, scale: int = 4) -> str:
    """Leading decimal number rounded half away from zero to `scale` places, 0 if none, clamped."""
    int_room = precision - scale
    dec = f"DECIMAL({precision},{scale})"
    hi = "9" * int_room + "." + "9" * scale
    prefix = f"trim(regexp_extract({x}, {lit(DEC_PREFIX)}, 0))"
    magnitude = f"try_cast({prefix} AS DOUBLE)"
    exact = f"try_cast(round(try_cast({prefix} AS DECIMAL(38,{scale + 1})), {scale}) AS {dec})"
    # a value whose rounded decimal does not fit lies beyond the range; its double tells the side
    return (
        f"CASE WHEN {magnitude} IS NULL THEN CAST(0 AS {dec}) "
        f"ELSE coalesce({exact}, CAST(CASE WHEN {magnitude} > 0 THEN {lit(hi)} ELSE {lit('-' + hi)} END AS {dec})) END"
    )


def is_plain_integer_sql(x: str) -> str:
    """True when the text is an integer with optional sign and surrounding blanks."""
    return f"coalesce({x} RLIKE {lit(r'^\s*[+-]?\d+\s*\z')}, false)"


def parse_feed_timestamp_sql(x: str) -> str:
    """Parse 'M/d/yyyy h:m:s AM' (parts of one or two digits, 12-hour clock) to timestamp_ntz.

    Anything else, or an impossible time such as 2/30 or 13 PM, gives null.
    """
    # once the whole text has the feed form, its parts lie between plain separators
    def part(y: str, separator: str, i: int) -> str:
        return f"substring_index(substring_index({y}, '{separator}', {i}), '{separator}', -1)"

    def number(y: str) -> str:
        # a shared part may be computed before the form is checked, so it must not fail
        return f"try_cast({y} AS INT)"

    month, day = number(part(x, "/", 1)), number(part(x, "/", 2))
    year = number(part(part(x, "/", 3), " ", 1))
    clock = part(x, " ", 2)
    hour12, minute, second = (number(part(clock, ":", i)) for i in (1, 2, 3))
    hour24 = f"(({hour12} % 12) + CASE WHEN upper(substring({x}, -2, 2)) = 'PM' THEN 12 ELSE 0 END)"
    valid = (
        f"coalesce({x} RLIKE {lit(FEED_TS_PATTERN)}, false) AND {hour12} BETWEEN 1 AND 12 "
        f"AND {minute} BETWEEN 0 AND 59 AND {second} BETWEEN 0 AND 59"
    )
    make = f"try_make_timestamp_ntz({year}, {month}, {day}, {hour24}, {minute}, CAST({second} AS DECIMAL(8,6)))"
    return f"CASE WHEN {valid} THEN {make} END"


def leading_integer(c: str, lo: int, hi: int, dtype: str = "INT"):
    return F.expr(leading_integer_sql(ident(c), lo, hi, dtype))


def leading_decimal(c: str, precision: int = 19, scale: int = 4):
    return F.expr(leading_decimal_sql(ident(c), precision, scale))


def is_plain_integer(c: str):
    return F.expr(is_plain_integer_sql(ident(c)))


def parse_feed_timestamp(c: str):
    return F.expr(parse_feed_timestamp_sql(ident(c)))
