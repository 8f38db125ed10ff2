"""Comparisons of invoice lines with the store and product registries.

Lines are aggregated per registry key before they meet the registry wherever
the answer only needs per-key figures, so the join sees one row per key.
Registries are small reference tables; the planner broadcasts them when their
measured size is under the broadcast threshold and shuffles otherwise.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from rowgate.functions.values import iso_day, sale_day


def unknown_keys(lines: DataFrame, registry: DataFrame, key: str) -> DataFrame:
    """Non-null keys of ``lines`` absent from ``registry``, with their line counts."""
    per_key = (lines.where(F.col(key).isNotNull()).groupBy(key)
               .agg(F.count(F.lit(1)).cast("bigint").alias("lines")))
    known = registry.select(key).where(F.col(key).isNotNull())
    return per_key.join(known, on=key, how="left_anti")


def county_name_repair(lines: DataFrame, stores: DataFrame, out_col: str = "county_fixed") -> DataFrame:
    """Restore county names cut short in the feed from the registry's full names.

    When exactly one full name of the line's county starts with the trimmed
    line value (case ignored) that name is used; a null county takes the
    county's only full name; otherwise the value is kept.
    """
    names = (stores.where(F.col("county").isNotNull() & F.col("county_number").isNotNull())
             .groupBy(F.col("county_number").alias("__cn"))
             .agg(F.collect_set("county").alias("__names")))
    j = lines.join(names, lines.county_number == names.__cn, "left")
    stem = F.lower(F.trim(F.col("county")))
    hits = F.filter(F.col("__names"), lambda n: F.startswith(F.lower(n), stem))
    fixed = (F.when(F.col("county_number").isNull(), F.col("county"))
             .when(F.col("county").isNull(),
                   F.when(F.size(F.col("__names")) == 1, F.col("__names")[0]))
             .when(F.size(hits) == 1, hits[0])
             .otherwise(F.col("county")))
    return j.select(*lines.columns, fixed.alias(out_col))


def store_location_fill(lines: DataFrame, stores: DataFrame,
                        source_col: str = "location_source") -> DataFrame:
    """Fill a null store_location from the registry; say where each value came from."""
    reg = (stores.where(F.col("store_location").isNotNull())
           .select(F.col("store_number").alias("__sn"), F.col("store_location").alias("__loc")))
    j = lines.join(reg, lines.store_number == reg.__sn, "left")
    loc = F.coalesce(F.col("store_location"), F.col("__loc"))
    src = (F.when(F.col("store_location").isNotNull(), F.lit("line"))
           .when(F.col("__loc").isNotNull(), F.lit("registry")))
    cols = [loc.alias(c) if c == "store_location" else F.col(c) for c in lines.columns]
    return j.select(*cols, src.alias(source_col))


def product_price_drift(lines: DataFrame, products: DataFrame, tolerance: float = 0.005) -> DataFrame:
    """Products whose priced lines carry a unit price off the registry price.

    Lines are first reduced to (item, price) counts, so the registry join and
    the drift test see one row per distinct price of an item.
    """
    reg = products.select("item_number", F.col("state_bottle_retail").alias("registry_price"))
    p = F.col("state_bottle_retail")
    per_price = (lines.where(p.isNotNull() & ~F.isnan(p))
                 .groupBy("item_number", "state_bottle_retail").agg(F.count(F.lit(1)).alias("__n")))
    drift = F.abs(p - F.col("registry_price")) > tolerance
    out = per_price.join(reg, "item_number").groupBy("item_number").agg(
        F.sum("__n").cast("bigint").alias("lines"),
        F.coalesce(F.sum(F.when(drift, F.col("__n"))), F.lit(0)).cast("bigint").alias("drifted_lines"),
        F.first("registry_price").alias("registry_price"),
        F.min(p).alias("min_line_price"), F.max(p).alias("max_line_price"))
    return out.where(F.col("drifted_lines") > 0)


def quarantine_replay(lines: DataFrame, stores: DataFrame) -> DataFrame:
    """Quarantined lines that pass a rule they broke, once the registry fills locations and US dates are read.

    ``lines`` carry failed_rules, which splits into passed_rules and remaining_rules. Dates accepted only now are
    rewritten as yyyy-MM-dd.
    """
    filled = store_location_fill(lines.where(F.size("failed_rules") > 0), stores).drop("location_source")
    day = sale_day(F.col("date"))
    fixed = F.array_compact(F.array(F.when(F.col("store_location").isNotNull(), "check_store_location"), F.when(day.isNotNull(), "check_date_format")))
    rewritten = F.when(F.array_contains("failed_rules", "check_date_format") & day.isNotNull(), day.cast("string")).otherwise(F.col("date"))
    out = filled.select("*", F.array_intersect("failed_rules", fixed).alias("passed_rules"), F.array_except("failed_rules", fixed).alias("remaining_rules"))
    return out.where(F.size("passed_rules") > 0).withColumn("date", rewritten).drop("failed_rules")


def monthly_sales(lines: DataFrame, stores: DataFrame, products: DataFrame) -> DataFrame:
    """Lines, stores, bottles, sales and liters by sale month, registered county and registered category.

    Lines are summed per store and item first, so the registries meet few rows. Names that a registry lacks are null.
    """
    present = lambda c: F.coalesce(F.sum(F.when(~F.isnan(c), F.col(c))), F.lit(0.0))
    small = lines.groupBy(F.trunc(iso_day(F.col("date")), "month").alias("sale_month"), "store_number", "item_number").agg(
        F.count("*").alias("lines"), F.sum("bottles_sold").alias("bottles"), present("sale_dollars").alias("sales"), present("volume_sold_liters").alias("liters"))
    named = small.join(stores.select("store_number", "county"), "store_number", "left").join(products.select("item_number", "category_name"), "item_number", "left")
    keys = ["sale_month", "county", "category_name"]
    sums = lambda: [F.sum("lines").alias("lines"), F.coalesce(F.sum("bottles"), F.lit(0)).alias("bottles"), F.sum("sales").alias("sales"), F.sum("liters").alias("liters")]
    per_store = named.groupBy(*keys, "store_number").agg(*sums())
    return per_store.groupBy(*keys).agg(*sums(), F.count("store_number").alias("stores")).select(*keys, "lines", "stores", "bottles", "sales", "liters")
