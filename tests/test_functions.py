"""Scalar rules: referrer cleaning, feed timestamps, lenient numbers, dimension text, file dates."""

import datetime as dt
import decimal

import pytest
from pyspark.sql import functions as F

from feedyard.functions.coerce import leading_decimal, leading_integer, parse_feed_timestamp
from feedyard.functions.text import clean_match_text, clean_referrer, feed_file_date, match_table_name


def one(spark, value, fn):
    df = spark.createDataFrame([(value,)], "v string")
    return df.select(fn("v").alias("r")).first()["r"]


@pytest.mark.parametrize(
    "text,expected",
    [
        ("http://a/b?x=1;y", "http://a/b"),
        ("http://a/o'n;j=1?z", "http://a/on"),
        ("http://a/#t", "http://a/#t"),
        ("?x", ""),
    ],
)
def test_clean_referrer(spark, text, expected):
    assert one(spark, text, clean_referrer) == expected


@pytest.mark.parametrize(
    "text,expected",
    [
        ("1/5/2024 12:00:00 AM", dt.datetime(2024, 1, 5, 0, 0, 0)),
        ("1/5/2024 12:00:00 PM", dt.datetime(2024, 1, 5, 12, 0, 0)),
        ("01/05/2024 03:04:05 pm", dt.datetime(2024, 1, 5, 15, 4, 5)),
        ("1/5/2024 1:2:3 AM", dt.datetime(2024, 1, 5, 1, 2, 3)),
        ("2/30/2024 1:00:00 AM", None),
        ("1/5/2024 13:00:00 PM", None),
        ("1/5/24 1:00:00 AM", None),
        ("", None),
        ("2024-01-05 01:00:00", None),
        (None, None),
    ],
)
def test_feed_timestamp(spark, text, expected):
    assert one(spark, text, parse_feed_timestamp) == expected


@pytest.mark.parametrize(
    "text,expected",
    [("12abc", 12), ("", 0), ("abc", 0), ("1.5", 2), ("300", 127), ("-300", -128), (" 42", 42), ("-2.5", -3), ("9" * 60, 127), (None, 0)],
)
def test_tinyint(spark, text, expected):
    assert one(spark, text, lambda c: leading_integer(c, -128, 127, "TINYINT")) == expected


@pytest.mark.parametrize(
    "text,expected",
    [
        ("1.23455", "1.2346"),
        ("-1.23455", "-1.2346"),
        ("12.24", "12.2400"),
        ("3.7abc", "3.7000"),
        ("", "0.0000"),
        ("1" * 40, "999999999999999.9999"),
    ],
)
def test_revenue(spark, text, expected):
    assert one(spark, text, leading_decimal) == decimal.Decimal(expected)


def test_clean_match_text(spark):
    assert one(spark, '﻿"7","Acme™ Co"', clean_match_text) == "7,Acme Co"


@pytest.mark.parametrize(
    "name,table",
    [("MM_CLD_Match_AdvertisersMatchFile_240105.csv", "Advertisers"), ("MM_CLD_Match_SitesMatchfile_240105.csv", "Sites")],
)
def test_match_table_name(spark, name, table):
    assert one(spark, name, match_table_name) == table


@pytest.mark.parametrize(
    "name,expected",
    [
        ("x_240105.csv", dt.date(2024, 1, 5)),
        ("x240105_03.zip", dt.date(2024, 1, 5)),
        ("x_20240105_01.csv", dt.date(2024, 1, 5)),
        ("x_240105.csv.zip", dt.date(2024, 1, 5)),
        ("x240105.csv", None),
        ("x_20240105.csv", None),
        ("x_241301.csv", None),
        ("notes.txt", None),
    ],
)
def test_feed_file_date(spark, name, expected):
    assert one(spark, name, feed_file_date) == expected
