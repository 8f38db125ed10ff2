"""Counting and inspection: row counts, previews, schema reports, reconciliation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def row_count(df: DataFrame) -> DataFrame:
    """One row: ``rows``, all rows counted, copies and all-null rows included."""
    return df.agg(F.count(F.lit(1)).cast("bigint").alias("rows"))


def preview(df: DataFrame, n: int = 5) -> DataFrame:
    """Up to ``n`` rows in no defined order (the first rows Spark reaches)."""
    return df.limit(n)


def schema_report(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Columns of ``df``: position (1-based), column_name, data_type, nullable."""
    rows = [(i, f.name, f.dataType.simpleString(), f.nullable)
            for i, f in enumerate(df.schema.fields, start=1)]
    schema = T.StructType([
        T.StructField("position", T.IntegerType(), False),
        T.StructField("column_name", T.StringType(), False),
        T.StructField("data_type", T.StringType(), False),
        T.StructField("nullable", T.BooleanType(), False),
    ])
    return spark.createDataFrame(rows, schema)
