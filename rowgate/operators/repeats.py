"""Set apart the few rows that share a value with others, so that only these are shuffled whole.

Most rows of a feed stand alone: their number comes once and no copy of them exists. Finding repeated numbers or
copies by grouping or joining whole rows would still move every row. Here only hashes are grouped. Those looked for
are kept as marks in a table of bounded size, which every task gets. A row without a mark is certainly not among
them. A marked one may be, and the caller settles that exactly on the marked rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Numbers of 64 bits that hold the marks. With more than some ten million values marked, more rows than needed
#: count as marked, which costs shuffling but changes no result.
WORDS = 1 << 18


def _word(value: Column) -> Column:
    return F.pmod(value, F.lit(WORDS))


def _bits(value: Column) -> Column:
    """Two bits of the word, chosen by parts of the hash that don't choose the word."""
    bit = lambda at: F.call_function("shiftleft", F.lit(1).cast("long"), F.shiftrightunsigned(value, at).bitwiseAND(F.lit(63)).cast("int"))
    return bit(24).bitwiseOR(bit(40))


def split_by_marks(df: DataFrame, value: Column, hashes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows whose ``value`` is certainly not in the one column of ``hashes``, and all others.

    ``value`` is a 64-bit hash of what is compared; where it is null, the row is among the first.
    """
    looked_for = F.col(hashes.columns[0])
    marks = hashes.groupBy(_word(looked_for).alias("__word")).agg(F.bit_or(_bits(looked_for)).alias("__marks"))
    wide = df.withColumn("__value", value).withColumn("__at", _word(F.col("__value")))
    wide = wide.join(F.broadcast(marks), F.col("__at") == F.col("__word"), "left")
    bits = _bits(F.col("__value"))
    marked = F.coalesce(F.col("__marks").bitwiseAND(bits) == bits, F.lit(False))
    return wide.where(~marked).select(*df.columns), wide.where(marked).select(*df.columns)


def split_repeated(df: DataFrame, value: Column) -> tuple[DataFrame, DataFrame]:
    """Rows whose ``value`` (a 64-bit hash) certainly occurs once or is null, and all others."""
    repeated = df.select(value.alias("__hash")).where("__hash IS NOT NULL").groupBy("__hash").agg(F.count("*").alias("__n")).where("__n > 1")
    return split_by_marks(df, value, repeated.select("__hash"))


def split_copies(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows that certainly have no exact copy, and all others. Nulls are equal, and so are NaN, and 0 and -0."""
    return split_repeated(df, F.xxhash64(*df.columns))


def distinct_rows(df: DataFrame) -> DataFrame:
    """Each distinct row once, as ``df.distinct()`` returns it."""
    alone, others = split_copies(df)
    # Grouping turns -0 into 0, so rows that are not grouped get the same.
    plain = [(F.col(n) + F.lit(0).cast(t)).alias(n) if t in ("double", "float") else F.col(n) for n, t in df.dtypes]
    return alone.select(*plain).union(others.distinct())
