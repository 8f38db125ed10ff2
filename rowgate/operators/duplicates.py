"""Exact copies and repeated keys.

Whole-row grouping treats nulls as equal and NaN as one value (Spark
normalises floating-point grouping keys).  Per-key selection uses ``max_by``
over a struct, a partial aggregate, so a key with millions of versions is
reduced map-side instead of being sorted in one task.  Rows that certainly stand
alone are neither grouped nor shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowgate.operators.repeats import distinct_rows, split_copies, split_repeated


def duplicate_rows(df: DataFrame, count_col: str = "copies") -> DataFrame:
    """Each distinct row occurring more than once, with its number of occurrences."""
    cols = df.columns
    return (split_copies(df)[1].groupBy(*cols).agg(F.count(F.lit(1)).alias(count_col))
            .where(F.col(count_col) > 1).select(*cols, F.col(count_col).cast("bigint")))


def dedupe_exact(df: DataFrame) -> DataFrame:
    """Each distinct row once; running it twice changes nothing."""
    return distinct_rows(df)


def repeated_key_report(df: DataFrame, key: str, version_cols: Sequence[str],
                        batch_col: str = "batch_id", time_col: str = "loaded_at") -> DataFrame:
    """Keys on more than one row: rows, versions, batches, first and last arrival.

    Only rows of repeated keys reach the distinct counts (semi-join with the
    repeated key set), and each distinct count is a two-level aggregate.
    """
    k = F.col(key)
    keyed = df.where(k.isNotNull())
    base = (keyed.groupBy(key).agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.min(time_col).alias("first_loaded_at"),
        F.max(time_col).alias("last_loaded_at")).where(F.col("rows") > 1))
    rep_rows = keyed.join(base.select(key), on=key, how="left_semi")
    versions = (rep_rows.select(key, *version_cols).distinct()
                .groupBy(key).agg(F.count(F.lit(1)).cast("bigint").alias("versions")))
    batches = (rep_rows.select(key, batch_col).distinct()
               .groupBy(key).agg(F.count(batch_col).cast("bigint").alias("batches")))
    return (base.join(versions, key).join(batches, key)
            .select(key, "rows", "versions", "batches", "first_loaded_at", "last_loaded_at"))


def _one_per_key(df: DataFrame, key: str, order_cols: Sequence[str], pick: Callable[[Column, Column], Column]) -> DataFrame:
    cols = df.columns
    rank = F.struct(*[F.col(c) for c in order_cols])
    alone, others = split_repeated(df.where(F.col(key).isNotNull()), F.xxhash64(key))
    picked = others.groupBy(key).agg(pick(F.struct(*[F.col(c) for c in cols]), rank).alias("__row"))
    return alone.union(picked.select(*[F.col("__row")[c].alias(c) for c in cols]))


def latest_per_key(df: DataFrame, key: str, order_cols: Sequence[str]) -> DataFrame:
    """One row per non-null key: the row with the greatest ``order_cols`` (in order)."""
    return _one_per_key(df, key, order_cols, F.max_by)


def first_per_key(df: DataFrame, key: str, order_cols: Sequence[str]) -> DataFrame:
    """One row per non-null key: the row with the smallest ``order_cols``."""
    return _one_per_key(df, key, order_cols, F.min_by)
