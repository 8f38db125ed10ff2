"""Components, sketches, sampling and learned models against brute force or held-out data."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from rowgate.jobs import analytics, checks, reports
from rowgate.operators import models as M
from rowgate.sources.tables import read_table


def test_store_components_match_union_find(spark, sf001):
    lines = read_table(spark, sf001, "invoice_lines").collect()
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_key = {}
    for r in lines:
        s = r["store_number"]
        if s is None:
            continue
        find(s)
        if r["address"] is None or r["city"] is None:
            continue
        k = (" ".join(r["address"].split()).upper(), " ".join(r["city"].split()).upper())
        if k in by_key:
            a, b = find(by_key[k]), find(s)
            if a != b:
                parent[max(a, b)] = min(a, b)
        else:
            by_key[k] = s
    groups = {}
    for s in parent:
        groups.setdefault(find(s), []).append(s)
    want = {s: (min(g), len(g)) for g in groups.values() for s in g}
    got = {r["store_number"]: (r["group_id"], r["group_size"])
           for r in analytics.store_identity_components(spark, sf001).collect()}
    assert got == want


def test_quantiles_within_rank_tolerance(spark, sf001):
    lines = read_table(spark, sf001, "invoice_lines").collect()
    vals = {}
    for r in lines:
        v = r["sale_dollars"]
        if v is not None and not math.isnan(v):
            vals.setdefault(r["county_number"], []).append(v)
    for r in reports.approx_amount_quantiles(spark, sf001).collect():
        xs = sorted(vals[r["county_number"]])
        n = len(xs)
        assert r["values"] == n
        for q, name in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            ks = [i + 1 for i, x in enumerate(xs) if x == r[name]]
            assert any(abs(k - q * n) <= 0.01 * n + 1 for k in ks), (r["county_number"], name)


def test_sketch_estimates_within_bounds(spark, sf001):
    df = read_table(spark, sf001, "invoice_lines")
    exact = {r["position"]: r["distinct_values"] for r in reports.column_profile(spark, sf001).collect()}
    for r in reports.approx_column_profile(spark, sf001).collect():
        e = exact[r["position"]]
        assert abs(r["approx_distinct"] - e) <= 0.05 * e
    one = reports.approx_repeated_keys(spark, sf001).first()
    keys = df.select("invoice_and_item_number").dropna().distinct().count()
    assert one["rows"] == df.count()
    assert abs(one["approx_distinct_keys"] - keys) <= 0.02 * keys


def test_sample_size_is_plausible(spark, sf001):
    tagged = checks.strict_tag_failed_rules(spark, sf001)
    b = tagged.where(F.size("failed_rules") > 0).count()
    n = checks.sample_quarantine_review(spark, sf001, seed=7).count()
    assert abs(n - 0.01 * b) <= 4 * math.sqrt(0.01 * 0.99 * b) + 1


def test_category_imputation_held_out_accuracy(spark, sf001):
    lines = read_table(spark, sf001, "invoice_lines").where(F.col("category_name").isNotNull())
    lines = lines.withColumn("__h", F.xxhash64("invoice_and_item_number", "loaded_at") % 5 == 0)
    truth = lines.select("invoice_and_item_number", "loaded_at", F.col("category_name").alias("truth"), "__h")
    masked = lines.withColumn("category_name", F.when(F.col("__h"), F.lit(None)).otherwise(F.col("category_name")))
    scored, _ = M.impute_category(masked.drop("__h"))
    held = scored.where(F.col("category_name").isNull()).join(
        truth.where("__h"), ["invoice_and_item_number", "loaded_at"])
    acc = held.agg(F.avg((F.col("predicted") == F.col("truth")).cast("double"))).first()[0]
    base = held.groupBy("truth").count().agg(F.max("count") / F.sum("count")).first()[0]
    assert acc > 0.6 and acc > base


def test_planted_amount_anomaly_scores_high(spark, sf001):
    lines = read_table(spark, sf001, "invoice_lines")
    # One made-up line priced a hundred times its usual amount.
    row = lines.where("sale_dollars > 0 AND bottles_sold > 0 AND item_number IS NOT NULL").limit(1)
    odd = row.withColumn("sale_dollars", F.col("sale_dollars") * 100).withColumn(
        "invoice_and_item_number", F.lit("PLANTED"))
    scored = M.amount_anomaly_scores(lines.unionByName(odd), read_table(spark, sf001, "stores"),
                                     read_table(spark, sf001, "products"))
    planted = scored.where(F.col("invoice_and_item_number") == "PLANTED").first()
    assert planted["anomalous"] and planted["score"] > 10
    share = scored.agg(F.avg(F.col("anomalous").cast("double"))).first()[0]
    assert share < 0.2


def test_sample_rows_come_from_the_quarantine_population(spark, sf001):
    from collections import Counter

    population = Counter(repr(tuple(r)) for r in checks.strict_tag_failed_rules(spark, sf001)
                         .where(F.size("failed_rules") > 0).collect())
    sample = Counter(repr(tuple(r)) for r in checks.sample_quarantine_review(spark, sf001, seed=3).collect())
    assert all(population[k] >= n for k, n in sample.items())
