"""Stored layouts of the three event feeds and the rules that type their text.

Each feed kind lists its stored columns in stored order with how a field's text becomes the
stored value: a string cut to a width, an integer clamped to a range, a decimal, or the feed's
timestamp.  Widths and ranges follow the MySQL column types the feeds were designed for (char(36), varchar(n),
tinyint, mediumint, int, decimal(19,4), datetime).
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql.types import (
    ByteType,
    DataType,
    DecimalType,
    IntegerType,
    StringType,
    TimestampNTZType,
)

TINYINT = (-128, 127)
MEDIUMINT = (-8388608, 8388607)
INT32 = (-2147483648, 2147483647)


@dataclass(frozen=True)
class Column:
    """One stored column: `kind` is 'string', 'referrer', 'int', 'decimal' or 'timestamp'."""

    name: str
    kind: str
    width: int | None = None
    lo: int | None = None
    hi: int | None = None

    @property
    def spark_type(self) -> DataType:
        if self.kind in ("string", "referrer"):
            return StringType()
        if self.kind == "timestamp":
            return TimestampNTZType()
        if self.kind == "decimal":
            return DecimalType(19, 4)
        if (self.lo, self.hi) == TINYINT:
            return ByteType()
        return IntegerType()


def s(name: str, width: int) -> Column:
    return Column(name, "string", width=width)


def i(name: str, rng: tuple[int, int] = INT32) -> Column:
    return Column(name, "int", lo=rng[0], hi=rng[1])


@dataclass(frozen=True)
class FeedKind:
    """A feed kind: its stored columns, time column, key and cleaning options."""

    name: str
    columns: tuple[Column, ...]
    time_column: str
    key: tuple[str, ...]
    # key columns compared ignoring case and trailing spaces
    folded_key: tuple[str, ...]
    strip_all_apostrophes: bool = False
    check_advertiser: bool = False
    extra_key: tuple[str, ...] = field(default=())

    @property
    def names(self) -> list[str]:
        return [c.name for c in self.columns]


# Impressions and clicks: every field loses its apostrophes; AdvertiserID must be an integer.
STANDARD = FeedKind(
    name="Standard",
    columns=(
        s("UserID", 36),
        s("EventID", 36),
        i("EventTypeID", TINYINT),
        Column("EventDate", "timestamp"),
        i("CampaignID", MEDIUMINT),
        i("SiteID"),
        i("EntityID"),
        i("PlacementID"),
        s("IP", 16),
        i("AdvertiserID", MEDIUMINT),
        Column("Referrer", "referrer", width=255),
    ),
    time_column="EventDate",
    key=("advertiser_table", "EventID", "EventDate"),
    folded_key=("EventID",),
    strip_all_apostrophes=True,
    check_advertiser=True,
)

CONVERSION = FeedKind(
    name="Conversion",
    columns=(
        s("UserID", 36),
        s("ConversionID", 36),
        Column("ConversionDate", "timestamp"),
        s("ConversionTagID", 9),
        i("AdvertiserID"),
        Column("Revenue", "decimal"),
        i("Quantity"),
        s("OrderID", 5),
        Column("Referrer", "referrer", width=255),
        s("IP", 15),
        s("PlacementID", 255),
        s("SiteID", 255),
        s("CampaignID", 255),
        s("AdGroupID", 255),
        s("String1", 255),
        s("String2", 255),
        s("String3", 255),
        s("String4", 255),
        s("String5", 255),
        s("WinnerEntityID", 255),
        i("EventTypeID", TINYINT),
    ),
    time_column="ConversionDate",
    key=("ConversionID",),
    folded_key=("ConversionID",),
)

RICH = FeedKind(
    name="Rich",
    columns=(
        s("EventID", 36),
        s("UserID", 36),
        i("EventTypeID", TINYINT),
        s("InteractionID", 36),
        s("InteractionDuration", 4),
        s("VideoAssetID", 55),
        Column("InteractionDate", "timestamp"),
        i("EntityID"),
        s("PlacementID", 11),
        s("SiteID", 11),
        s("CampaignID", 11),
        s("BrandID", 11),
        i("AdvertiserID"),
        i("AccountID"),
        s("PCP", 55),
    ),
    time_column="InteractionDate",
    key=("EventID", "UserID", "InteractionDate"),
    folded_key=("EventID", "UserID"),
)

FEED_KINDS = {k.name: k for k in (STANDARD, CONVERSION, RICH)}

# Kinds in the order a file name is tested for them.
KIND_ORDER = ("Match", "Standard", "Rich", "Conversion")

STD_COLUMNS = STANDARD.names
