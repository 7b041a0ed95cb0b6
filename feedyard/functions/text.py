"""String cleaning for feed fields, dimension text and file names.

Each rule is written as Spark SQL text over an input expression (`*_sql`) and, for direct
use in DataFrame code, as a Column function of the same name without the suffix.
"""

from __future__ import annotations

from pyspark.sql import functions as F

from feedyard.functions.sql import ident, lit

BOM = "﻿"
TRADE_MARK = "™"


def _wrap(fn):
    def column_fn(c: str, *args):
        return F.expr(fn(ident(c), *args))

    column_fn.__doc__ = fn.__doc__
    return column_fn


def drop_trailing_cr_sql(x: str) -> str:
    """Remove one trailing carriage return (CRLF files)."""
    return f"CASE WHEN endswith({x}, {lit(chr(13))}) THEN substring({x}, 1, length({x}) - 1) ELSE {x} END"


def strip_apostrophes_sql(x: str) -> str:
    """Remove every apostrophe."""
    return f"replace({x}, {lit(chr(39))}, '')"


def clean_referrer_sql(x: str) -> str:
    """Drop apostrophes, then cut the URL before its first '?' or ';' (query and parameters)."""
    return f"substring_index(substring_index({strip_apostrophes_sql(x)}, '?', 1), ';', 1)"


def truncate_sql(x: str, width: int) -> str:
    """Keep at most `width` characters, as a fixed-width column stores them."""
    return f"substring({x}, 1, {int(width)})"


def clean_match_text_sql(x: str) -> str:
    """Dimension-file text: drop byte-order marks, double quotes and the trade-mark sign."""
    return f"translate({x}, {lit(BOM + chr(34) + TRADE_MARK)}, '')"


def match_table_name_sql(x: str) -> str:
    """Dimension table name from a file name: 'MM_CLD_Match_SitesMatchFile_240105.csv' -> 'Sites'."""
    return f"regexp_replace(replace({x}, 'MM_CLD_Match_', ''), {lit('Match[fF]ile.*')}, '')"


def advertiser_table_name_sql(x: str) -> str:
    """Standard table of an advertiser: 'Std_' plus the name with spaces turned into '_'."""
    return f"concat('Std_', translate({x}, ' ', '_'))"


def feed_file_date_sql(x: str) -> str:
    """Delivery date in a file name: '..._YYMMDD' or '...YYMMDD_NN' once '.csv'/'.zip' are removed.

    Years are read as 20YY; an impossible date (month 13, day 32) gives null.
    """
    stem = f"replace(replace({x}, '.csv', ''), '.zip', '')"
    digits = (
        f"CASE WHEN {stem} RLIKE {lit('_[0-9]{6}$')} THEN substring({stem}, -6, 6) "
        f"WHEN {stem} RLIKE {lit('[0-9]{6}_[0-9]{2}$')} THEN substring({stem}, -9, 6) END"
    )
    return f"try_to_date(concat('20', {digits}), 'yyyyMMdd')"


def url_host_sql(x: str) -> str:
    """Host of a URL: text after the first '://' up to the next '/', '#' or the end, lower-cased."""
    return f"lower(regexp_extract({x}, {lit('://([^/#]*)')}, 1))"


drop_trailing_cr = _wrap(drop_trailing_cr_sql)
strip_apostrophes = _wrap(strip_apostrophes_sql)
clean_referrer = _wrap(clean_referrer_sql)
truncate = _wrap(truncate_sql)
clean_match_text = _wrap(clean_match_text_sql)
match_table_name = _wrap(match_table_name_sql)
advertiser_table_name = _wrap(advertiser_table_name_sql)
feed_file_date = _wrap(feed_file_date_sql)
url_host = _wrap(url_host_sql)
