"""Column types inferred from text values, the same for all files of a load.

Values are tested in one pass and only counts are compared, so counts of single files add up to those of all files
together: integers in one file and decimals in another make double, and a single other text makes string.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowgate.functions.values import DECIMAL_TEXT, INT_TEXT

_NUMBER_WORD = r"^(NaN|[+-]?Infinity)\z"
#: From the narrowest on; what fits none of them is string.
TYPES = ["int", "bigint", "double", "date", "boolean"]


def type_flags(v: Column) -> list[Column]:
    """Whether a text is a value of each of the types."""
    is_int = v.rlike(INT_TEXT) & v.try_cast("int").isNotNull()
    is_big = v.rlike(INT_TEXT) & v.try_cast("bigint").isNotNull()
    is_dbl = v.rlike(INT_TEXT) | v.rlike(DECIMAL_TEXT) | v.rlike(_NUMBER_WORD)
    is_date = v.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z") & F.try_to_date(v, "yyyy-MM-dd").isNotNull()
    is_bool = F.lower(v).isin("true", "false")
    return [is_int, is_big, is_dbl, is_date, is_bool]


def type_counts(cells: DataFrame, keys: Sequence[str], value: str = "v") -> DataFrame:
    """Per key: values and how many fit each type, as ``values`` and one column per type."""
    return cells.where(F.col(value).isNotNull()).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("values"), *[F.count_if(f).alias(n) for f, n in zip(type_flags(F.col(value)), TYPES, strict=True)])


def narrowest_type() -> Column:
    """The first type that all counted values fit; string if none does or there is no value."""
    found = F.lit("string")
    for n in reversed(TYPES):
        found = F.when((F.col("values") > 0) & (F.col(n) == F.col("values")), F.lit(n)).otherwise(found)
    return found


def column_type_counts(df: DataFrame, columns: Sequence[str], keys: Sequence[str] = ()) -> DataFrame:
    """Type counts per key and column place (from 0) of text columns."""
    return type_counts(df.select(*keys, F.posexplode(F.array(*[F.col(f"`{c}`") for c in columns])).alias("place", "v")), [*keys, "place"])


def typed(df: DataFrame, types: dict[str, str]) -> DataFrame:
    """Text columns cast to the types inferred for them; others as they are."""
    return df.select(*[F.col(f"`{c}`").cast(types.get(c, "string")).alias(c) if types.get(c, "string") != "string" else F.col(f"`{c}`") for c in df.columns])


def infer_columns(df: DataFrame) -> DataFrame:
    """``df`` of text columns with the narrowest type that holds all values of each."""
    if not df.columns:
        return df
    rows = column_type_counts(df, df.columns).select("place", narrowest_type().alias("type")).collect()  # one per column
    return typed(df, {df.columns[r["place"]]: r["type"] for r in rows})
