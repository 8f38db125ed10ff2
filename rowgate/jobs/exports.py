"""History exports: backfill of the published table, and what they hold that never arrived."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowgate.functions import rules as R
from rowgate.operators import validate as V
from rowgate.plans import backfill
from rowgate.schema import FEED_NAMES
from rowgate.session import new_work_dir
from rowgate.sources.tables import read_table


def export_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the strictly good lines, add what only the exports have, and return the published table."""
    published = new_work_dir(spark, "published")
    good = V.split_strict(read_table(spark, tables_dir, "invoice_lines"), R.sales_strict_rules()).good
    good.select(*FEED_NAMES, F.lit("feed").alias("origin")).write.parquet(published)
    backfill.backfill_exports(spark, read_table(spark, tables_dir, "export_files"), published, new_work_dir(spark, "export_quarantine"))
    return spark.read.parquet(published)


def export_feed_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export records that never arrived, or only with other values."""
    return backfill.export_differences(spark, read_table(spark, tables_dir, "export_files"), read_table(spark, tables_dir, "invoice_lines"))


def export_table_inferred(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load all exports as one table with inferred column types, and describe it."""
    return backfill.load_typed(spark, read_table(spark, tables_dir, "export_files"), new_work_dir(spark, "export_table"))
