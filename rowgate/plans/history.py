"""Keep every published version of each invoice line with the time it held.

State lies in one folder on shared storage:

* ``arrivals/run=<n>``: for each number that run ``n`` touched, all its rows so far, one per time of arrival, with
  what each began: a run reads earlier rows of its own numbers only and writes only those again;
* ``ledger/run=<n>``: the batches that run ``n`` applied. It is written last and is the commit: a run that fails
  before it leaves the earlier history as it was and is done again under the same number.

Rows that repeat the version before them are kept too, marked as beginning none. A batch that comes late may put a
change between them, so the history doesn't depend on how batches are grouped into runs.
"""

from __future__ import annotations

import logging
import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rowgate.functions import rules as R
from rowgate.functions.values import iso_day, utc_day
from rowgate.operators import validate as V
from rowgate.operators.repeats import split_repeated
from rowgate.plans import upsert
from rowgate.schema import FEED_NAMES
from rowgate.session import shared_dir
from rowgate.sources.parquet_sink import stored_once

log = logging.getLogger(__name__)

KEY = upsert.KEY


def _arrivals(spark: SparkSession, state_dir: str) -> DataFrame | None:
    """What all committed runs wrote, with the number of the run."""
    last = upsert.last_run(spark, state_dir)
    if not last:
        return None
    return spark.read.option("basePath", os.path.join(state_dir, "arrivals")).parquet(
        *[os.path.join(state_dir, "arrivals", f"run={n}") for n in range(1, last + 1)])


def _latest_rows(rows: DataFrame) -> DataFrame:
    """Rows of each number as the last run that touched it left them."""
    newest = rows.groupBy(KEY).agg(F.max("run").alias("run"))
    return rows.join(newest, [KEY, "run"], "left_semi").drop("run")


def extend(spark: SparkSession, lines: DataFrame, batches: DataFrame, state_dir: str, max_batches: int | None = None) -> int:
    """Add up to ``max_batches`` committed batches that the history lacks; return how many there were."""
    shared_dir(spark)
    todo = upsert.pending_batches(spark, batches, state_dir).orderBy("batch_id")
    chosen = (todo.limit(max_batches) if max_batches else todo).checkpoint()
    n = chosen.count()
    if n == 0:
        return 0
    run = upsert.last_run(spark, state_dir) + 1
    good = V.split_strict(lines.join(chosen, "batch_id", "left_semi").select(*lines.columns), R.sales_row_tests()).good
    # Telling repeated numbers from others takes several reads; all lines are searched and tested only once for them.
    with stored_once(good) as good:
        rows = good.select(KEY, "loaded_at", F.struct("batch_id", F.struct(*FEED_NAMES).alias("feed")).alias("row"), F.lit(None).cast("int").alias("run"))
        earlier = _arrivals(spark, state_dir)
        # Most numbers come once, in this run or in an earlier one; only rows of the others need to meet.
        alone, others = split_repeated(rows if earlier is None else rows.unionByName(earlier.select(*rows.columns)), F.xxhash64(KEY))
        first = alone.where("run IS NULL").select(KEY, "loaded_at", "row", F.lit(True).alias("begins"))
        rows = others.where("run IS NULL").drop("run")
        if earlier is not None:
            rows = rows.unionByName(_latest_rows(others.where("run IS NOT NULL")).join(rows.select(KEY).distinct(), KEY, "left_semi"))
        # Of rows that arrived at the same time the greatest counts: by batch, then by the feed columns in their order.
        counted = rows.groupBy(KEY, "loaded_at").agg(F.max("row").alias("row"))
        before = F.lag("row.feed").over(Window.partitionBy(KEY).orderBy("loaded_at"))
        begins = before.isNull() | ~before.eqNullSafe(F.col("row.feed"))
        counted.withColumn("begins", begins).unionByName(first).write.mode("overwrite").parquet(os.path.join(state_dir, "arrivals", f"run={run}"))
    chosen.write.mode("overwrite").parquet(os.path.join(state_dir, "ledger", f"run={run}"))
    log.info("run %d added %d batches", run, n)
    return n


def versions(spark: SparkSession, state_dir: str) -> DataFrame | None:
    """The feed columns of every version, valid_from and valid_to (null while it holds)."""
    rows = _arrivals(spark, state_dir)
    if rows is None:
        return None
    alone, others = split_repeated(rows, F.xxhash64(KEY))
    until = F.lead("loaded_at").over(Window.partitionBy(KEY).orderBy("loaded_at"))
    ended = _latest_rows(others).where("begins").select("loaded_at", "row", until.alias("valid_to"))
    return ended.union(alone.select("loaded_at", "row", F.lit(None).cast("timestamp"))).select(
        "row.feed.*", F.col("loaded_at").alias("valid_from"), "valid_to")


def build(spark: SparkSession, lines: DataFrame, batches: DataFrame, state_dir: str, batches_per_run: int | None = None) -> DataFrame:
    """Extend the history until no committed batch is missing, and return its versions."""
    while extend(spark, lines, batches, state_dir, batches_per_run):
        pass
    found = versions(spark, state_dir)
    if found is None:
        none = F.lit(None).cast("timestamp")
        return lines.where(F.lit(False)).select(*FEED_NAMES, none.alias("valid_from"), none.alias("valid_to"))
    return found


def restated_sales(history: DataFrame) -> DataFrame:
    """Sales per sale month as they stood at the close of each month in which some version began.

    Versions are first summed by sale month and the months in which they began and ended. Only these few sums are
    then repeated for each month that they lasted.
    """
    month = lambda c: F.trunc(utc_day(F.col(c)), "month")
    present = F.coalesce(F.sum(F.when(~F.isnan("sale_dollars"), F.col("sale_dollars"))), F.lit(0.0))
    sums = history.groupBy(F.trunc(iso_day(F.col("date")), "month").alias("sale_month"), month("valid_from").alias("began"), month("valid_to").alias("ended")).agg(
        F.count("*").alias("lines"), F.coalesce(F.sum("bottles_sold"), F.lit(0)).alias("bottles"), present.alias("sales"))
    closing = history.select(month("valid_from").alias("closing_month")).distinct()
    last = closing.agg(F.max("closing_month")).first()[0]
    # A version counts from the month in which it began to the one before it ended.
    until = F.coalesce(F.add_months("ended", -1), F.lit(last).cast("date"))
    held = (sums.where("ended IS NULL OR ended > began").withColumn("closing_month", F.explode(F.sequence("began", until, F.expr("INTERVAL 1 MONTH"))))
            .join(closing, "closing_month"))
    return held.groupBy("closing_month", "sale_month").agg(
        F.sum("lines").alias("lines"), F.sum(F.when(F.col("began") == F.col("closing_month"), F.col("lines")).otherwise(0)).alias("new_lines"),
        F.sum("bottles").alias("bottles"), F.sum("sales").alias("sales"))
