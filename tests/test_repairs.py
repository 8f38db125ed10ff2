"""Cases that once gave wrong results: long chains, overflow, empty strings, runs without files, early stops."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from rowgate.jobs import checks
from rowgate.operators import profile
from rowgate.operators.components import component_labels, shared_key_components
from rowgate.operators.validate import single_rule_report
from rowgate.plans import upsert
from rowgate.sources import landing


def test_a_chain_of_300_stores_is_one_group(spark):
    pairs = spark.range(300).select(F.col("id").alias("store"), F.explode(F.array("id", F.col("id") + 1)).alias("key"))
    got = shared_key_components(pairs, spark.range(301).select(F.col("id").alias("store")), "store", "key").collect()
    assert {r.component for r in got if r.store < 300} == {0} and {r.component for r in got if r.store == 300} == {300}


def test_edges_in_any_direction(spark):
    edges = spark.createDataFrame([(5, 2), (2, 9), (7, 7), (None, 3), (8, 6), (9, 5)], "x long, y long")
    assert {(r.node, r.component) for r in component_labels(edges).collect()} == {(2, 2), (5, 2), (9, 2), (6, 6), (8, 6)}


def test_large_volumes_do_not_overflow(spark):
    line = spark.sql("SELECT 3000 bottles_sold, 750000 bottle_volume_ml, 2250000D volume_sold_liters, 594387D volume_sold_gallons")
    assert single_rule_report(line, checks.volume_consistency_rule()).first().violations == 0


def test_the_empty_string_is_a_value(spark):
    df = spark.createDataFrame([("",), ("a",), (None,)], "x string")
    assert profile.approx_column_profile(df).first().approx_distinct == 2


def test_a_ledger_without_data_files_holds_no_runs(spark, workdir):
    os.makedirs(os.path.join(workdir, "ledger", "run=1", "_temporary"))
    batches = spark.createDataFrame([(1, "committed")], "batch_id long, status string")
    assert upsert.last_run(spark, workdir) == 0
    assert upsert.pending_batches(spark, batches, workdir).count() == 1


def test_refused_files_are_reported(spark, caplog):
    files = spark.createDataFrame([(1, "a.csv", bytearray(b"date\n2024-01-02\n")), (2, "b.txt", bytearray(b"x")), (3, "c.csv", None)], "file_id long, path string, content binary")
    with caplog.at_level("WARNING"):
        assert landing.load_auto(spark, files).count() == 1
    refused = spark.read.parquet(caplog.messages[-1].split(" in ")[-1]).collect()
    assert {(r.file_id, r.status) for r in refused} == {(2, landing.UNSUPPORTED), (3, landing.MISSING)}
