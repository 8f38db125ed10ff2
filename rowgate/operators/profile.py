"""Column profiles: exact and sketch-based distinct counts, nulls, quantiles.

Exact distinct counts unpivot every column into (position, typed value)
pairs and aggregate them, so each column's distinct values are counted by a partial
aggregate plus one shuffle of distinct pairs; no multi-distinct ``Expand``
copies the table per column.  The approximate variants keep one HyperLogLog
sketch per column and shuffle only sketches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

NUMERIC = (T.DoubleType, T.FloatType)


def _canonical_text(field: T.StructField) -> Column:
    """Exact text form of a value; NaN one value, 0.0 and -0.0 one value."""
    c = F.col(field.name)
    if isinstance(field.dataType, NUMERIC):
        c = F.when(F.isnan(c), F.lit(float("nan"))).when(c == 0, F.lit(0.0)).otherwise(c)
    return c.cast("string")


_INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.BooleanType)


def _typed_slot(field: T.StructField, position: int) -> Column:
    """(p, s, l, d, t, nn): the value in a slot of its own kind, no text formatting.

    Grouping on the struct treats NaN as one value and 0.0 and -0.0 as one.
    """
    c = F.col(field.name)
    dt = field.dataType
    none = {"s": F.lit(None).cast("string"), "l": F.lit(None).cast("bigint"),
            "d": F.lit(None).cast("double"), "t": F.lit(None).cast("timestamp")}
    if isinstance(dt, T.StringType):
        none["s"] = c
    elif isinstance(dt, _INTEGRAL):
        none["l"] = c.cast("bigint")
    elif isinstance(dt, NUMERIC):
        none["d"] = c.cast("double")
    elif isinstance(dt, T.TimestampType):
        none["t"] = c
    else:
        none["s"] = c.cast("string")
    return F.struct(F.lit(position).alias("p"), *[v.alias(k) for k, v in none.items()],
                    c.isNotNull().alias("nn"))


def column_profile(df: DataFrame) -> DataFrame:
    """Per column: position, column_name, non_null, nulls, distinct_values, blank_strings."""
    fields = df.schema.fields
    counts = [F.count(F.lit(1)).alias("__rows")]
    for i, f in enumerate(fields):
        counts.append(F.count(F.col(f.name)).alias(f"__nn{i}"))
        if isinstance(f.dataType, T.StringType):
            counts.append(F.count_if(F.col(f.name).rlike(r"(?U)^\s*\z")).alias(f"__bl{i}"))
        else:
            counts.append(F.lit(0).alias(f"__bl{i}"))
    one = df.agg(*counts)
    basic = one.select(F.inline(F.array(*[
        F.struct(F.lit(i + 1).alias("position"), F.lit(f.name).alias("column_name"),
                 F.col(f"__nn{i}").cast("bigint").alias("non_null"),
                 (F.col("__rows") - F.col(f"__nn{i}")).cast("bigint").alias("nulls"),
                 F.col(f"__bl{i}").cast("bigint").alias("blank_strings"))
        for i, f in enumerate(fields)])))
    pairs = (df.select(F.explode(F.array(*[_typed_slot(f, i + 1) for i, f in enumerate(fields)]))
                       .alias("e")).select("e.*").where("nn").drop("nn"))
    distinct = pairs.distinct().groupBy("p").agg(F.count(F.lit(1)).alias("distinct_values"))
    out = basic.join(distinct, basic.position == distinct.p, "left")
    return out.select(F.col("position").cast("int"), "column_name", "non_null", "nulls",
                      F.coalesce("distinct_values", F.lit(0)).cast("bigint").alias("distinct_values"),
                      "blank_strings").orderBy("position")


def approx_column_profile(df: DataFrame, lg_k: int = 14) -> DataFrame:
    """Per column: position, column_name, exact nulls and a HyperLogLog distinct estimate.

    Uses mergeable DataSketches HLL sketches (``lg_k`` 14: about 0.8% relative
    standard error), so partial sketches, not values, cross the network.  Each value
    gets a prefix, as the sketch ignores empty strings.
    """
    fields = df.schema.fields
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for i, f in enumerate(fields):
        aggs.append(F.count(F.col(f.name)).alias(f"__nn{i}"))
        aggs.append(F.hll_sketch_estimate(F.hll_sketch_agg(F.concat(F.lit("="), _canonical_text(f)), lg_k)).alias(f"__d{i}"))
    one = df.agg(*aggs)
    return one.select(F.inline(F.array(*[
        F.struct(F.lit(i + 1).alias("position"), F.lit(f.name).alias("column_name"),
                 (F.col("__rows") - F.col(f"__nn{i}")).cast("bigint").alias("nulls"),
                 F.col(f"__d{i}").cast("double").alias("approx_distinct"))
        for i, f in enumerate(fields)])))


def approx_repeated_keys(df: DataFrame, key: str, lg_k: int = 16) -> DataFrame:
    """Exact rows, estimated distinct non-null keys, estimated surplus copies.

    Keys are never shuffled: each task builds an HLL sketch (``lg_k`` 16, about
    0.4% relative standard error) and only sketches are merged.  Each key gets a
    prefix, as the sketch ignores empty strings.
    """
    one = df.agg(F.count(F.lit(1)).alias("rows"), F.count(F.col(key)).alias("__keyed"),
                 F.hll_sketch_estimate(F.hll_sketch_agg(F.concat(F.lit("="), F.col(key).cast("string")), lg_k)).alias("__d"))
    return one.select(F.col("rows").cast("bigint"),
                      F.col("__d").cast("double").alias("approx_distinct_keys"),
                      (F.col("__keyed") - F.col("__d")).cast("double").alias("approx_repeated_rows"))


def approx_quantiles(df: DataFrame, group: str, value: str,
                     fractions: tuple[float, ...] = (0.5, 0.9, 0.99),
                     accuracy: int = 10_000) -> DataFrame:
    """Per group: count of non-null, non-NaN values and approximate percentiles.

    ``percentile_approx`` merges mergeable sketches, so a huge group is
    aggregated in parallel rather than sorted in one task.
    """
    v = F.col(value)
    vals = df.where(v.isNotNull() & ~F.isnan(v))
    agg = vals.groupBy(group).agg(
        F.count(F.lit(1)).cast("bigint").alias("values"),
        F.percentile_approx(v, list(fractions), accuracy).alias("__q"))
    names = [f"p{int(round(q * 100))}" for q in fractions]
    return agg.select(group, "values", *[F.col("__q")[i].alias(n) for i, n in enumerate(names)])


def null_counts_by(df: DataFrame, group: str, columns: list[str]) -> DataFrame:
    """Per group and column: lines, nulls and null_share, from one aggregate."""
    aggs = [F.count(F.lit(1)).alias("__lines")]
    aggs += [F.count_if(F.col(c).isNull()).alias(f"__n{i}") for i, c in enumerate(columns)]
    one = df.groupBy(group).agg(*aggs)
    long = one.select(group, "__lines", F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"__n{i}").alias("nulls"))
        for i, c in enumerate(columns)])))
    return long.select(group, "column_name", F.col("__lines").cast("bigint").alias("lines"),
                       F.col("nulls").cast("bigint"),
                       (F.col("nulls") / F.col("__lines")).alias("null_share"))
