"""Parsers for text values: dates, numbers, locations and UTC calendar days.

Everything here is a built-in Spark expression, so it stays inside whole-stage
code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from rowgate.functions.rules import DATE_SHAPE

US_DATE_SHAPE = r"^[0-9]{2}/[0-9]{2}/[0-9]{4}\z"
INT_TEXT = r"^[+-]?[0-9]+\z"
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
MICROS_PER_DAY = 86_400_000_000


def iso_day(text: Column) -> Column:
    """The day named by text written yyyy-MM-dd, null unless it is a real day."""
    return F.when(text.rlike(DATE_SHAPE), F.try_to_date(text, "yyyy-MM-dd"))


def us_day(text: Column) -> Column:
    """The day named by text written MM/dd/yyyy, null unless it is a real day."""
    return F.when(text.rlike(US_DATE_SHAPE), F.try_to_date(text, "MM/dd/yyyy"))


def sale_day(text: Column) -> Column:
    """Sale date from feed text: space-trimmed, ISO or US layout, real days only."""
    t = F.trim(text)
    return F.coalesce(iso_day(t), us_day(t))


def sale_day_status(text: Column) -> Column:
    """'iso' or 'us' for the layout read, 'null' for a null date, else 'invalid'."""
    t = F.trim(text)
    return (F.when(text.isNull(), F.lit("null"))
            .when(iso_day(t).isNotNull(), F.lit("iso"))
            .when(us_day(t).isNotNull(), F.lit("us"))
            .otherwise(F.lit("invalid")))


def utc_day(ts: Column) -> Column:
    """UTC calendar date of a timestamp, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def parse_int32(text: Column) -> Column:
    """Space-trimmed optional sign and digits within 32 bits, else null."""
    t = F.trim(text)
    return F.when(t.rlike(INT_TEXT), t.try_cast("int"))


def parse_double(text: Column) -> Column:
    """Space-trimmed decimal number (optional sign, exponent) or NaN, else null."""
    t = F.trim(text)
    return (F.when(t == F.lit("NaN"), F.lit(float("nan")))
            .when(t.rlike(DECIMAL_TEXT), t.try_cast("double")))


def is_nan_safe(c: Column) -> Column:
    """True for NaN, false for numbers and null."""
    return F.coalesce(F.isnan(c), F.lit(False))


def number_present(c: Column) -> Column:
    """Non-null and not NaN."""
    return c.isNotNull() & ~F.isnan(c)


# A POINT literal: keyword in any case, optional spaces, then "(lon lat)" with no other spaces.
POINT_TEXT = r"(?i)^POINT *\(([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)) +([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+))\)\z"


def point_parts(text: Column) -> tuple[Column, Column]:
    """(lon, lat) of a trimmed ``POINT (lon lat)`` text, nulls when malformed."""
    t = F.trim(text)
    ok = t.rlike(POINT_TEXT)
    lon = F.when(ok, F.regexp_extract(t, POINT_TEXT, 1).try_cast("double"))
    lat = F.when(ok, F.regexp_extract(t, POINT_TEXT, 2).try_cast("double"))
    return lon, lat
