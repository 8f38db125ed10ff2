"""Store identity groups, amount anomaly scores and category imputation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowgate.functions.text import compare_key
from rowgate.operators import models as M
from rowgate.operators.components import shared_key_components
from rowgate.session import shared_dir
from rowgate.sources.tables import read_table


def store_identity_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store numbers linked through shared printed addresses, grouped transitively."""
    shared_dir(spark)
    lines = read_table(spark, tables_dir, "invoice_lines")
    key = F.concat_ws("\u0001", compare_key(F.col("address")), compare_key(F.col("city")))
    pairs = (lines.where(F.col("store_number").isNotNull() & F.col("address").isNotNull()
                         & F.col("city").isNotNull())
             .select("store_number", key.alias("address_key")))
    nodes = lines.where(F.col("store_number").isNotNull()).select("store_number")
    comp = shared_key_components(pairs, nodes, "store_number", "address_key")
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).cast("bigint").alias("group_size"))
    return comp.join(sizes, "component").select(
        "store_number", F.col("component").cast("int").alias("group_id"), "group_size")


def amount_anomaly_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each line's amount scored against its item, store and month, learned from the lines."""
    return M.amount_anomaly_scores(read_table(spark, tables_dir, "invoice_lines"),
                                   read_table(spark, tables_dir, "stores"),
                                   read_table(spark, tables_dir, "products"))


def category_imputation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted category_name for every line that lacks one, with the evidence used."""
    lines = read_table(spark, tables_dir, "invoice_lines")
    scored, _ = M.impute_category(lines)
    return scored.where(F.col("category_name").isNull()).select(
        "invoice_and_item_number", "batch_id", "loaded_at", "item_number", "item_description",
        "vendor_number", "bottle_volume_ml", F.col("predicted").alias("predicted_category_name"),
        "basis", "confidence")
