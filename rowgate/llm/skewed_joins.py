"""Dealing rows out by key, and joins in which one key may hold a large share of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Keys with more than one row in so many are few enough to be sent to every task.
HOT_SHARE = 2_000


def meet(rows: DataFrame, keyed: DataFrame, keys: list[str], total: int) -> DataFrame:
    """Inner join with ``keyed``, which has each key once and its number of rows as ``size``.

    ``total`` is the number of rows, or of whatever a key can hold only once. Keys that hold more than its
    2,000th part are broadcast, so their rows stay where they are; all others are shuffled.
    """
    most = total // HOT_SHARE + 1
    hot = F.broadcast(keyed.where(F.col("size") > most))
    cold = rows.join(hot.select(keys), keys, "left_anti").join(keyed.where(F.col("size") <= most), keys)
    return rows.join(hot, keys).unionByName(cold)


def dealt(rows: DataFrame, *keys: str) -> DataFrame:
    """All rows of a key in one task, also after a union.

    Spark drops a repartition by plain columns where all parts of a union are already dealt by them, yet may
    merge the tasks of each part differently. A hash of the columns is always dealt anew.
    """
    return rows.repartition(F.xxhash64(*keys))
