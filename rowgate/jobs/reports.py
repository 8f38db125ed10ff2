"""Profiles, duplicate reports, registry comparisons and batch reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowgate.functions import rules as R
from rowgate.functions.text import clean_text
from rowgate.functions.values import point_parts, sale_day, sale_day_status
from rowgate.operators import batches as B
from rowgate.operators import dependencies, drift
from rowgate.operators import duplicates as D
from rowgate.operators import profile as P
from rowgate.operators import recovery
from rowgate.operators import registry as G
from rowgate.operators import validate as V
from rowgate.schema import FEED_NAMES
from rowgate.session import new_work_dir
from rowgate.sources.parquet_sink import write_parquet
from rowgate.sources.tables import read_table


def _t(spark, d, name):
    return read_table(spark, d, name)


def column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.column_profile(_t(spark, tables_dir, "invoice_lines"))


def approx_column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.approx_column_profile(_t(spark, tables_dir, "invoice_lines"))


def approx_repeated_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.approx_repeated_keys(_t(spark, tables_dir, "invoice_lines"), "invoice_and_item_number")


def approx_amount_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.approx_quantiles(_t(spark, tables_dir, "invoice_lines"), "county_number", "sale_dollars")


def null_rate_by_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.null_counts_by(_t(spark, tables_dir, "invoice_lines"), "batch_id", FEED_NAMES)


def duplicate_row_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.duplicate_rows(_t(spark, tables_dir, "invoice_lines"))


def dedupe_exact_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.dedupe_exact(_t(spark, tables_dir, "invoice_lines"))


def repeated_key_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.repeated_key_report(_t(spark, tables_dir, "invoice_lines"),
                                 "invoice_and_item_number", FEED_NAMES)


def latest_version_per_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.latest_per_key(_t(spark, tables_dir, "invoice_lines"), "invoice_and_item_number",
                            ["loaded_at", "batch_id"])


def check_store_exists(spark: SparkSession, tables_dir: str) -> DataFrame:
    return G.unknown_keys(_t(spark, tables_dir, "invoice_lines"), _t(spark, tables_dir, "stores"),
                          "store_number")


def check_item_exists(spark: SparkSession, tables_dir: str) -> DataFrame:
    return G.unknown_keys(_t(spark, tables_dir, "invoice_lines"), _t(spark, tables_dir, "products"),
                          "item_number")


def store_attribute_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return G.store_attribute_conflicts(_t(spark, tables_dir, "invoice_lines"),
                                       _t(spark, tables_dir, "stores"))


def county_name_repair(spark: SparkSession, tables_dir: str) -> DataFrame:
    return G.county_name_repair(_t(spark, tables_dir, "invoice_lines"), _t(spark, tables_dir, "stores"))


def store_location_fill(spark: SparkSession, tables_dir: str) -> DataFrame:
    return G.store_location_fill(_t(spark, tables_dir, "invoice_lines"), _t(spark, tables_dir, "stores"))


def product_price_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    return G.product_price_drift(_t(spark, tables_dir, "invoice_lines"),
                                 _t(spark, tables_dir, "products"))


def violations_by_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    return B.violations_by_batch(_t(spark, tables_dir, "invoice_lines"))


def violations_by_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    return B.violations_by_store(_t(spark, tables_dir, "invoice_lines"))


def late_arrival_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return B.late_arrival_report(_t(spark, tables_dir, "invoice_lines"))


def daily_load_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return B.daily_load_summary(_t(spark, tables_dir, "invoice_lines"),
                                _t(spark, tables_dir, "load_batches"))


def batch_restart_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    return B.batch_restart_plan(_t(spark, tables_dir, "load_batches"),
                                _t(spark, tables_dir, "invoice_lines"))


def date_normalize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sale-date text read as a real date (ISO or US layout), with the layout found."""
    df = _t(spark, tables_dir, "invoice_lines")
    return df.select("*", sale_day(F.col("date")).alias("sale_date"),
                     sale_day_status(F.col("date")).alias("date_status"))


def store_location_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct POINT texts split into longitude and latitude, with validity."""
    df = _t(spark, tables_dir, "invoice_lines")
    per = (df.where(F.col("store_location").isNotNull()).groupBy("store_location")
           .agg(F.count(F.lit(1)).cast("bigint").alias("lines")))
    lon, lat = point_parts(F.col("store_location"))
    out = per.select("store_location", lon.alias("lon"), lat.alias("lat"), "lines")
    valid = F.coalesce(F.col("lon").between(-180, 180) & F.col("lat").between(-90, 90), F.lit(False))
    return out.select("store_location", "lon", "lat", valid.alias("valid"), "lines")


TEXT_COLUMNS = ["store_name", "address", "city", "county", "category_name", "vendor_name",
                "item_description"]
UPPER_COLUMNS = {"city", "county"}


def normalize_text_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Free-text columns in NFC, single-spaced, trimmed; city and county upper-cased."""
    df = _t(spark, tables_dir, "invoice_lines")
    return df.select(*[clean_text(F.col(c), c in UPPER_COLUMNS).alias(c) if c in TEXT_COLUMNS
                       else F.col(c) for c in df.columns])



def registry_repair_effect(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per strict rule: violations before and after filling locations from the registry.

    lines_rescued counts the lines that are strict-bad as delivered but break
    no rule once the registry fills their location: the part of the
    quarantine a registry repair would empty.
    """
    rules = R.sales_strict_rules()
    lines = _t(spark, tables_dir, "invoice_lines")
    before = V.tag(lines, rules, "__before")
    filled = G.store_location_fill(before, _t(spark, tables_dir, "stores")).drop("location_source")
    after = V.tag(filled, rules, "__after")
    aggs = []
    for i, r in enumerate(rules, start=1):
        aggs.append(F.count_if(F.array_contains("__before", r.name)).alias(f"__b{i}"))
        aggs.append(F.count_if(F.array_contains("__after", r.name)).alias(f"__a{i}"))
    aggs.append(F.count_if((F.size("__before") > 0) & (F.size("__after") == 0)).alias("__rescued"))
    one = after.agg(*aggs)
    return one.select(F.inline(F.array(*[
        F.struct(F.lit(i).cast("int").alias("ordinal"), F.lit(r.name).alias("rule"),
                 F.col(f"__b{i}").cast("bigint").alias("violations_before"),
                 F.col(f"__a{i}").cast("bigint").alias("violations_after"),
                 F.col("__rescued").cast("bigint").alias("lines_rescued"))
        for i, r in enumerate(rules, start=1)])))


def bad_share_by_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per source system of the landing batches: batches, lines, strict-bad lines and share.

    Lines are reduced per batch before they meet the batch table.
    """
    tagged = V.tag(_t(spark, tables_dir, "invoice_lines"), R.sales_strict_rules())
    per_batch = tagged.groupBy("batch_id").agg(F.count(F.lit(1)).alias("__n"),
                                               F.count_if(F.size(V.FAILED) > 0).alias("__bad"))
    src = _t(spark, tables_dir, "load_batches").select("batch_id", "source_system")
    j = per_batch.join(src, "batch_id", "left")
    out = j.groupBy("source_system").agg(F.count(F.lit(1)).cast("bigint").alias("batches"),
                                         F.sum("__n").cast("bigint").alias("lines"),
                                         F.sum("__bad").cast("bigint").alias("bad_lines"))
    return out.select("*", (F.col("bad_lines") / F.col("lines")).alias("bad_share"))


def monthly_feed_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shift of every feed column's values between months of arrival."""
    return drift.monthly_drift(_t(spark, tables_dir, "invoice_lines"), FEED_NAMES)


def column_dependencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which feed columns determine which others, to find quality rules nobody has written yet."""
    return dependencies.column_dependencies(_t(spark, tables_dir, "invoice_lines"), FEED_NAMES)


def unknown_number_repair(spark: SparkSession, tables_dir: str) -> DataFrame:
    return G.unknown_number_repair(*[_t(spark, tables_dir, t) for t in ("invoice_lines", "stores", "products")])


def published_vs_registry_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean-up work per store among the lines that the classic run publishes."""
    good = V.split_compat(_t(spark, tables_dir, "invoice_lines"), R.sales_checks()).good
    return G.registry_differences(good, _t(spark, tables_dir, "stores"))


def quarantine_replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Strictly quarantined lines that registry and date repairs help, with the rules concerned."""
    return G.quarantine_replay(V.tag(_t(spark, tables_dir, "invoice_lines"), R.sales_strict_rules()), _t(spark, tables_dir, "stores"))


def monthly_sales_mart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the monthly sales of strictly good lines as a table that replaces the earlier one; return it."""
    good = V.split_strict(_t(spark, tables_dir, "invoice_lines"), R.sales_strict_rules()).good
    path = new_work_dir(spark, "monthly_sales")
    write_parquet(G.monthly_sales(good, _t(spark, tables_dir, "stores"), _t(spark, tables_dir, "products")), path)
    return spark.read.parquet(path)


def lost_line_recovery(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invoice line numbers that never arrived, with the unnumbered lines that are certainly theirs."""
    return recovery.lost_lines(_t(spark, tables_dir, "invoice_lines"))
