"""Column layout of the invoice-line feed and the tables built around it."""

from __future__ import annotations

from pyspark.sql import types as T

# The 24 columns of a delivered invoice line, in feed order, with their types.
FEED_COLUMNS: list[tuple[str, str]] = [
    ("invoice_and_item_number", "string"),
    ("date", "string"),
    ("store_number", "int"),
    ("store_name", "string"),
    ("address", "string"),
    ("city", "string"),
    ("zip_code", "double"),
    ("store_location", "string"),
    ("county_number", "int"),
    ("county", "string"),
    ("category", "double"),
    ("category_name", "string"),
    ("vendor_number", "double"),
    ("vendor_name", "string"),
    ("item_number", "int"),
    ("item_description", "string"),
    ("pack", "int"),
    ("bottle_volume_ml", "int"),
    ("state_bottle_cost", "double"),
    ("state_bottle_retail", "double"),
    ("bottles_sold", "int"),
    ("sale_dollars", "double"),
    ("volume_sold_liters", "double"),
    ("volume_sold_gallons", "double"),
]

# Columns the loader adds to every stored line.
LOAD_COLUMNS: list[tuple[str, str]] = [("batch_id", "bigint"), ("loaded_at", "timestamp")]

FEED_NAMES: list[str] = [n for n, _ in FEED_COLUMNS]
LINE_COLUMNS: list[tuple[str, str]] = FEED_COLUMNS + LOAD_COLUMNS
LINE_NAMES: list[str] = [n for n, _ in LINE_COLUMNS]

_TYPES = {
    "string": T.StringType(),
    "int": T.IntegerType(),
    "bigint": T.LongType(),
    "double": T.DoubleType(),
    "timestamp": T.TimestampType(),
    "date": T.DateType(),
    "boolean": T.BooleanType(),
}


def struct_of(columns: list[tuple[str, str]]) -> T.StructType:
    """Nullable StructType for a list of (name, simple type) pairs."""
    return T.StructType([T.StructField(n, _TYPES[t], True) for n, t in columns])


LINE_SCHEMA = struct_of(LINE_COLUMNS)
RAW_FEED_SCHEMA = T.StructType([T.StructField(n, T.StringType(), True) for n in FEED_NAMES])
