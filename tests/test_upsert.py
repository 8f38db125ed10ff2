"""Restartable batch upsert: equal to a brute-force merge, whatever the run sizes."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from rowgate.functions import rules as R
from rowgate.operators import validate as V
from rowgate.operators.batches import committed
from rowgate.plans import upsert
from rowgate.session import shared_dir
from rowgate.sources.tables import read_table


def _expected(lines, batches):
    ok = batches.where(committed()).select("batch_id")
    rows = lines.join(ok, "batch_id", "left_semi")
    good = V.split_strict(rows, R.sales_row_tests()).good.collect()
    best = {}
    for r in good:
        k = r["invoice_and_item_number"]
        rank = (r["loaded_at"], r["batch_id"])
        if k not in best or rank > best[k][0]:
            best[k] = (rank, r)
    return {k: (v[0]) for k, v in best.items()}


def _state(out):
    return {r["invoice_and_item_number"]: (r["loaded_at"], r["batch_id"]) for r in out.collect()}


def test_upsert_equals_brute_force_in_any_grouping(spark, workdir, sf0001):
    lines = read_table(spark, sf0001, "invoice_lines")
    batches = read_table(spark, sf0001, "load_batches")
    want = _expected(lines, batches)
    one = upsert.apply_all(spark, lines, batches, os.path.join(workdir, "one"))
    assert _state(one) == want
    many = upsert.apply_all(spark, lines, batches, os.path.join(workdir, "many"), batches_per_run=120)
    assert _state(many) == want
    assert many.count() == len(want)


def test_restart_resumes_with_first_unapplied_batch(spark, workdir, sf0001):
    lines = read_table(spark, sf0001, "invoice_lines")
    batches = read_table(spark, sf0001, "load_batches")
    state = os.path.join(workdir, "state")
    assert upsert.apply_run(spark, lines, batches, state, max_batches=50) == 50
    # A stopped run: its snapshot exists but no ledger entry commits it.
    run2 = os.path.join(state, "published", "v=2")
    lines.limit(3).write.parquet(run2)
    applied = spark.read.parquet(os.path.join(state, "ledger")).select("batch_id")
    assert applied.count() == 50
    out = upsert.apply_all(spark, lines, batches, state, batches_per_run=200)
    assert _state(out) == _expected(lines, batches)
    ledger = spark.read.parquet(os.path.join(state, "ledger"))
    assert ledger.count() == ledger.select("batch_id").distinct().count()
    quarantined = spark.read.parquet(os.path.join(state, "quarantine"))
    assert quarantined.where(F.size(V.FAILED) == 0).count() == 0


def test_a_run_reads_the_lines_once_and_leaves_only_its_state(spark, workdir, sf0001, counted):
    batches = read_table(spark, sf0001, "load_batches")
    lines, read = counted(read_table(spark, sf0001, "invoice_lines").coalesce(1))
    everywhere = os.path.join(shared_dir(spark), "rowgate", "stored-once")
    upsert.apply_run(spark, lines, batches, os.path.join(workdir, "state"), max_batches=100)
    assert read.value == read_table(spark, sf0001, "invoice_lines").count()
    assert os.listdir(everywhere.removeprefix("file:")) == []


def test_lines_without_number_copies_and_batches_without_lines(spark, workdir, sf0001):
    batches = read_table(spark, sf0001, "load_batches")
    some = read_table(spark, sf0001, "invoice_lines").limit(200)
    nameless = some.limit(20).withColumn("invoice_and_item_number", F.lit(None).cast("string"))
    lines = some.union(some).union(nameless)
    state = os.path.join(workdir, "state")
    out = upsert.apply_all(spark, lines, batches, state, batches_per_run=250)
    assert _state(out) == _expected(lines, batches) and out.count() == len(_state(out))
    bad = V.split_strict(lines.join(batches.where(committed()), "batch_id", "left_semi"), R.sales_row_tests()).bad
    assert spark.read.parquet(os.path.join(state, "quarantine")).count() == bad.count() > 0
    none = upsert.apply_all(spark, lines.where("batch_id < 0"), batches, os.path.join(workdir, "none"))
    assert none.count() == 0 and none.columns == lines.columns
