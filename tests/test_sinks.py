"""Parquet and JDBC sinks: replacement, skip rules, single files, partitions, refusals."""

from __future__ import annotations

import datetime as dt
import os
import uuid

import pytest
from pyspark.sql import functions as F

from rowgate.plans import monthly
from rowgate.sources.tables import read_table


def _rows(spark, values):
    return spark.createDataFrame([(v,) for v in values], "v string")


def _data_files(path):
    return [f for f in os.listdir(path) if f.endswith(".parquet")]


def test_publish_by_month_replaces_only_present_months(spark, workdir, sf0001):
    lines = read_table(spark, sf0001, "invoice_lines")
    p = os.path.join(workdir, "monthly")
    monthly.publish_by_sale_month(spark, lines, p)
    before = spark.read.parquet(p).groupBy("sale_month").count().collect()
    one_month = lines.where(F.col("date").startswith("2023-03-"))
    n = monthly.publish_by_sale_month(spark, one_month.limit(3), p)
    after = {r["sale_month"]: r["count"] for r in spark.read.parquet(p).groupBy("sale_month").count().collect()}
    for r in before:
        if r["sale_month"] != dt.date(2023, 3, 1):
            assert after[r["sale_month"]] == r["count"]
    assert after[dt.date(2023, 3, 1)] == n
