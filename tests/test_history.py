"""Line history: independent of how batches are grouped, and untouched by a run that stops half way."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from rowgate.plans import history, upsert
from rowgate.sources.tables import read_table


def _rows(df):
    return sorted(map(repr, df.collect()))


def test_history_is_the_same_for_any_grouping_of_batches(spark, workdir, sf0001):
    lines = read_table(spark, sf0001, "invoice_lines")
    batches = read_table(spark, sf0001, "load_batches")
    # Late batches first: changes arrive between versions that are already there.
    turned = F.when(F.col("batch_id").isNotNull(), 10_000_000 - F.col("batch_id"))
    one = history.build(spark, lines, batches, os.path.join(workdir, "one"))
    many = history.build(spark, lines, batches, os.path.join(workdir, "many"), batches_per_run=150)
    back = history.build(spark, lines.withColumn("batch_id", turned), batches.withColumn("batch_id", turned), os.path.join(workdir, "back"), batches_per_run=150)
    assert _rows(one) == _rows(many) == _rows(back)
    assert one.where("valid_to <= valid_from").count() == 0 and one.where("valid_to IS NOT NULL").count() > 0
    now = upsert.apply_all(spark, lines, batches, os.path.join(workdir, "upsert"))
    assert one.where("valid_to IS NULL").select(history.KEY, "sale_dollars").exceptAll(now.select(history.KEY, "sale_dollars")).count() == 0


def test_a_stopped_run_changes_nothing_and_is_done_again(spark, workdir, sf0001):
    lines = read_table(spark, sf0001, "invoice_lines")
    batches = read_table(spark, sf0001, "load_batches")
    state = os.path.join(workdir, "state")
    history.extend(spark, lines, batches, state, max_batches=100)
    before = _rows(history.versions(spark, state))
    # Rows written by a run that never reached its ledger entry.
    spark.read.parquet(os.path.join(state, "arrivals", "run=1")).limit(5).withColumn("begins", F.lit(False)).write.parquet(os.path.join(state, "arrivals", "run=2"))
    assert _rows(history.versions(spark, state)) == before
    assert _rows(history.build(spark, lines, batches, state)) == _rows(history.build(spark, lines, batches, os.path.join(workdir, "whole")))


def test_a_run_reads_the_lines_once(spark, workdir, sf0001, counted):
    lines, read = counted(read_table(spark, sf0001, "invoice_lines").coalesce(1))
    history.extend(spark, lines, read_table(spark, sf0001, "load_batches"), os.path.join(workdir, "state"), max_batches=100)
    assert read.value == read_table(spark, sf0001, "invoice_lines").count()


def test_copies_and_lines_without_number_change_no_history(spark, workdir, sf0001):
    batches = read_table(spark, sf0001, "load_batches")
    some = read_table(spark, sf0001, "invoice_lines").limit(200)
    odd = some.union(some).union(some.limit(20).withColumn(history.KEY, F.lit(None).cast("string")))
    plain = history.build(spark, some, batches, os.path.join(workdir, "plain"))
    assert _rows(history.build(spark, odd, batches, os.path.join(workdir, "odd"), batches_per_run=300)) == _rows(plain) != []


def test_restated_sales_never_change_closed_months(spark, workdir, sf0001):
    lines = read_table(spark, sf0001, "invoice_lines")
    batches = read_table(spark, sf0001, "load_batches")
    middle = lines.agg(F.percentile(F.unix_seconds("loaded_at"), 0.5)).first()[0]
    early = history.restated_sales(history.build(spark, lines.where(F.unix_seconds("loaded_at") < middle), batches, os.path.join(workdir, "early")))
    last = early.agg(F.max("closing_month")).first()[0]
    whole = history.restated_sales(history.build(spark, lines, batches, os.path.join(workdir, "whole")))
    keep = lambda df: sorted((str(r.closing_month), str(r.sale_month), r.lines, r.new_lines, r.bottles, round(r.sales, 4)) for r in df.where(F.col("closing_month") < last).collect())
    assert keep(early) == keep(whole) != []
