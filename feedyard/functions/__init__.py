"""Column expressions used across the loaders: text cleaning, numeric coercion, time parsing."""

from feedyard.functions.coerce import (
    leading_decimal,
    leading_integer,
    is_plain_integer,
    parse_feed_timestamp,
)
from feedyard.functions.text import (
    advertiser_table_name,
    clean_match_text,
    clean_referrer,
    drop_trailing_cr,
    feed_file_date,
    match_table_name,
    strip_apostrophes,
    truncate,
)

__all__ = [
    "advertiser_table_name",
    "clean_match_text",
    "clean_referrer",
    "drop_trailing_cr",
    "feed_file_date",
    "is_plain_integer",
    "leading_decimal",
    "leading_integer",
    "match_table_name",
    "parse_feed_timestamp",
    "strip_apostrophes",
    "truncate",
]
