"""Publish strict-good lines to a Parquet table partitioned by sale month."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowgate.functions import rules as R
from rowgate.functions.values import iso_day
from rowgate.operators import validate as V
from rowgate.sources.parquet_sink import write_partitions


def sale_month(date_text) -> F.Column:
    """First day of the month of the trimmed yyyy-MM-dd date; null when unreadable."""
    return F.trunc(iso_day(F.trim(date_text)), "month")


def publish_by_sale_month(spark: SparkSession, lines: DataFrame, path: str) -> int:
    """Write strict-good lines under ``path`` partitioned by ``sale_month``.

    Only the months present in ``lines`` are replaced; other months keep
    their rows.  Returns the number of rows written.
    """
    good = V.split_strict(lines, R.sales_strict_rules()).good
    return write_partitions(good.withColumn("sale_month", sale_month(F.col("date"))), path,
                            ["sale_month"])


def read_published(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """The partitioned table read back, columns in ``columns`` order."""
    return spark.read.parquet(path).select(*columns)
