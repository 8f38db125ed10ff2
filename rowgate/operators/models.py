"""Models learned from the lines themselves: amount anomaly scores, category imputation.

Both are grouped aggregates (mergeable percentile sketches, counts) joined
back to the lines by small per-key tables, so they scale with the data and a
hot store or item is aggregated map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowgate.functions.text import compare_key
from rowgate.functions.values import sale_day

MAD_TO_SIGMA = 1.4826
#: The registry price counts as much as so many lines of the item.
REGISTRY_WEIGHT = 5


def amount_anomaly_scores(lines: DataFrame, stores: DataFrame, products: DataFrame,
                          threshold: float = 3.5) -> DataFrame:
    """Robust score of how unusual each line's amount is for its item, store and month.

    The log unit price (sale_dollars / bottles_sold) is compared with the
    item's median, blended with the registry price, which counts as much as
    ``REGISTRY_WEIGHT`` lines; the median residuals of the store and the
    sale month are removed, and what remains is divided by the item's robust
    spread (1.4826 × median absolute deviation).  Lines without a usable
    amount or quantity get a null score.
    """
    amt, qty = F.col("sale_dollars"), F.col("bottles_sold")
    usable = amt.isNotNull() & ~F.isnan(amt) & (amt > 0) & qty.isNotNull() & (qty > 0)
    base = lines.select("*", F.when(usable, F.log(amt / qty)).alias("__lp"),
                        F.date_trunc("month", sale_day(F.col("date"))).alias("__month"))
    priced = base.where(F.col("__lp").isNotNull())
    item = priced.groupBy("item_number").agg(F.count(F.lit(1)).alias("__n"),
                                             F.percentile_approx("__lp", 0.5, 1000).alias("__med"))
    reg = products.where(F.col("state_bottle_retail") > 0).select(
        "item_number", F.log("state_bottle_retail").alias("__reg"))
    item = (item.join(reg, "item_number", "full")
            .select("item_number", F.coalesce(
                (F.col("__n") * F.col("__med") + REGISTRY_WEIGHT * F.col("__reg")) / (F.col("__n") + REGISTRY_WEIGHT),
                "__med", "__reg").alias("__center")))
    r1 = base.join(item, "item_number", "left").withColumn("__res", F.col("__lp") - F.col("__center"))
    store_eff = (r1.where(F.col("__res").isNotNull()).groupBy("store_number")
                 .agg(F.percentile_approx("__res", 0.5, 1000).alias("__s")))
    month_eff = (r1.where(F.col("__res").isNotNull()).groupBy("__month")
                 .agg(F.percentile_approx("__res", 0.5, 1000).alias("__m")))
    r2 = (r1.join(store_eff, "store_number", "left").join(month_eff, "__month", "left")
          .withColumn("__r", F.col("__res") - F.coalesce("__s", F.lit(0.0)) - F.coalesce("__m", F.lit(0.0))))
    spread = (r2.where(F.col("__r").isNotNull()).groupBy("item_number")
              .agg(F.percentile_approx(F.abs("__r"), 0.5, 1000).alias("__mad")))
    glob = r2.where(F.col("__r").isNotNull()).agg(
        F.percentile_approx(F.abs("__r"), 0.5, 1000).alias("__gmad"))
    r3 = r2.join(spread, "item_number", "left").join(glob, how="left", on=F.lit(True))
    scale = F.greatest(F.coalesce("__mad", "__gmad") * MAD_TO_SIGMA, F.lit(0.01))
    score = F.abs(F.col("__r")) / scale
    expected = qty * F.exp(F.col("__center") + F.coalesce("__s", F.lit(0.0)) + F.coalesce("__m", F.lit(0.0)))
    st = stores.select("store_number", F.col("store_status"))
    return (r3.join(st, "store_number", "left").select(
        "invoice_and_item_number", "batch_id", "loaded_at", "store_number", "store_status",
        "item_number", "date", "bottles_sold", "sale_dollars",
        F.round(expected, 2).alias("expected_amount"), score.alias("score"),
        F.coalesce(score > threshold, F.lit(False)).alias("anomalous")))


def _majority(train: DataFrame, keys: list[str], label: str, level: str) -> DataFrame:
    counts = train.groupBy(*keys, label).agg(F.count(F.lit(1)).alias("__c"))
    return counts.groupBy(*keys).agg(
        F.max_by(label, F.struct("__c", F.col(label))).alias(f"__pred_{level}"),
        (F.max("__c") / F.sum("__c")).alias(f"__conf_{level}"))


def impute_category(lines: DataFrame, label: str = "category_name") -> tuple[DataFrame, DataFrame]:
    """Learn category votes from lines with a known category.

    Returns (model tables joined onto ``lines`` as columns ``predicted`` /
    ``basis`` / ``confidence``, training rows).  Votes are taken, in order of
    preference, by normalised item description, by (vendor, bottle size), by
    vendor, and over all lines.
    """
    desc = compare_key(F.col("item_description")).alias("__desc")
    feats = lines.select("*", desc)
    train = feats.where(F.col(label).isNotNull())
    levels = [("description", ["__desc"]), ("vendor_size", ["vendor_number", "bottle_volume_ml"]),
              ("vendor", ["vendor_number"])]
    out = feats
    for level, keys in levels:
        out = out.join(_majority(train.where(F.col(keys[0]).isNotNull()), keys, label, level), keys, "left")
    glob = (train.groupBy(label).agg(F.count(F.lit(1)).alias("__c"))
            .agg(F.max_by(label, F.struct("__c", F.col(label))).alias("__pred_all"),
                 (F.max("__c") / F.sum("__c")).alias("__conf_all")))
    out = out.join(glob, how="left", on=F.lit(True))
    names = [lv for lv, _ in levels] + ["all"]
    pred = F.coalesce(*[F.col(f"__pred_{n}") for n in names])
    basis = F.coalesce(*[F.when(F.col(f"__pred_{n}").isNotNull(), F.lit(n)) for n in names])
    conf = F.coalesce(*[F.when(F.col(f"__pred_{n}").isNotNull(), F.col(f"__conf_{n}")) for n in names])
    return out.select(*lines.columns, pred.alias("predicted"), basis.alias("basis"),
                      conf.alias("confidence")), train
