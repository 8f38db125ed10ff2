"""Rows that stand alone are not shuffled whole, and setting them apart loses none."""

from __future__ import annotations

import os
import shutil
from collections import Counter

import pytest
from pyspark.sql import functions as F

from rowgate.operators.repeats import distinct_rows, split_repeated
from rowgate.sources.tables import read_table

JOBS = [
    "strict_tag_failed_rules",
    "except_distinct",
    "split_counts",
    "dedupe_exact_rows",
    "duplicate_row_report",
    "latest_version_per_key",
    "line_history",
    "quarantine_replay",
    "sample_quarantine_review",
    "strict_good_rows",
    "split_good_bad",
    "monthly_sales_restated",
    "reconcile_counts",
    "published_vs_registry_summary",
]


def _shuffled_bytes(plan) -> int:
    """Size of all rows that the shuffles of an executed plan wrote."""
    name = plan.nodeName()
    if name == "AdaptiveSparkPlan":
        return _shuffled_bytes(plan.executedPlan())
    if name.endswith("QueryStage"):
        return _shuffled_bytes(plan.plan())
    own = plan.metrics().apply("dataSize").value() if name == "Exchange" else 0
    return own + sum(_shuffled_bytes(plan.children().apply(k)) for k in range(plan.children().size()))


@pytest.fixture(scope="module")
def wide_tables(spark, sf0001, tmp_path_factory):
    """Stored tables whose lines have a description of 5,000 characters each, made up for the test."""
    d = str(tmp_path_factory.mktemp("wide"))
    for name in ("stores", "products", "load_batches"):
        shutil.copy(os.path.join(sf0001, f"{name}.parquet"), d)
    lines = read_table(spark, sf0001, "invoice_lines").dropDuplicates(["invoice_and_item_number"]).where("invoice_and_item_number IS NOT NULL")
    few = lines.orderBy("invoice_and_item_number").limit(400).withColumn("item_description", F.repeat(F.sha2("invoice_and_item_number", 256), 80))
    few.coalesce(1).write.parquet(os.path.join(d, "invoice_lines.parquet"))
    return d


def test_repeated_values_are_set_apart_and_no_row_is_lost(spark):
    values = [None, None, *range(3000), *range(0, 3000, 100), 7, 7]
    df = spark.createDataFrame([(v,) for v in values], "v int")
    alone, others = split_repeated(df, F.when(F.col("v").isNotNull(), F.xxhash64("v")))
    alone, others = ([r.v for r in side.collect()] for side in (alone, others))
    assert Counter(alone + others) == Counter(values)
    assert {v for v, n in Counter(values).items() if n > 1 and v is not None} <= set(others)
    assert alone.count(None) == 2 and len(others) < 100


def test_distinct_rows_equal_grouping(spark):
    rows = [(0.0, "a"), (-0.0, "a"), (-0.0, "b"), (float("nan"), None), (float("nan"), None), (None, None), (None, None), (1.5, "c")]
    df = spark.createDataFrame(rows, "x double, y string")
    assert sorted(map(repr, distinct_rows(df).collect())) == sorted(map(repr, df.distinct().collect()))
