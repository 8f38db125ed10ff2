"""Apply committed landing batches to a keyed published table, restartably.

State lives in one folder on shared storage:

* ``published/v=<n>``: the table after run ``n`` (one row per key);
* ``quarantine``: rejected lines partitioned by ``batch_id``;
* ``ledger/run=<n>``: the batches run ``n`` applied.

A run picks committed batches the ledger does not list (oldest first),
quarantines their bad lines, keeps each key's newest line among the good ones
and snapshot ``n-1`` (``max_by`` over (loaded_at, batch_id), a partial
aggregate, so a hot key is reduced map-side), writes snapshot ``n`` and only then appends the ledger entry.  The ledger entry is the
commit: a run stopped before it leaves nothing the next run trusts, and the
next run redoes it into the same folders.  Keeping the newest version is
associative, so the result does not depend on how batches are grouped.
"""

from __future__ import annotations

import logging
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowgate.functions import rules as R
from rowgate.operators import validate as V
from rowgate.operators.batches import committed
from rowgate.operators.duplicates import latest_per_key
from rowgate.session import path_exists, shared_dir
from rowgate.sources.parquet_sink import stored_once, write_parquet, write_partitions

log = logging.getLogger(__name__)

KEY = "invoice_and_item_number"
ORDER = ["loaded_at", "batch_id"]


def _ledger(spark: SparkSession, state_dir: str) -> DataFrame | None:
    path = os.path.join(state_dir, "ledger")
    if not path_exists(spark, path):
        return None
    # With its schema given, a folder left empty by a stop during the first write reads as no runs.
    return spark.read.schema("batch_id long, run int").parquet(path)


def last_run(spark: SparkSession, state_dir: str) -> int:
    led = _ledger(spark, state_dir)
    if led is None:
        return 0
    v = led.agg(F.max("run")).first()[0]
    return int(v or 0)


def pending_batches(spark: SparkSession, batches: DataFrame, state_dir: str) -> DataFrame:
    """Committed batches not yet applied, as a one-column DataFrame."""
    done = _ledger(spark, state_dir)
    todo = batches.where(committed()).select("batch_id").distinct()
    if done is not None:
        todo = todo.join(done.select("batch_id"), "batch_id", "left_anti")
    return todo


def published(spark: SparkSession, state_dir: str, run: int | None = None) -> DataFrame | None:
    n = last_run(spark, state_dir) if run is None else run
    if n == 0:
        return None
    return spark.read.parquet(os.path.join(state_dir, "published", f"v={n}"))


def apply_run(spark: SparkSession, lines: DataFrame, batches: DataFrame, state_dir: str,
              max_batches: int | None = None) -> int:
    """Apply up to ``max_batches`` pending batches; return how many were applied."""
    shared_dir(spark)
    todo = pending_batches(spark, batches, state_dir).orderBy("batch_id")
    if max_batches:
        todo = todo.limit(max_batches)
    chosen = todo.checkpoint()
    n = chosen.count()
    if n == 0:
        return 0
    run = last_run(spark, state_dir) + 1
    # The quarantine and each step of the merge read the run's rows; all lines are searched for them only once.
    with stored_once(lines.join(chosen, "batch_id", "left_semi").select(*lines.columns)) as rows:
        split = V.split_strict(rows, R.sales_row_tests())
        write_partitions(split.bad, os.path.join(state_dir, "quarantine"), ["batch_id"])
        prev = published(spark, state_dir, run - 1)
        merged = latest_per_key(split.good if prev is None else prev.unionByName(split.good), KEY, ORDER)
        write_parquet(merged, os.path.join(state_dir, "published", f"v={run}"))
    # The ledger folder of this run is the commit point; it is written last.
    chosen.write.mode("overwrite").parquet(os.path.join(state_dir, "ledger", f"run={run}"))
    log.info("run %d applied %d batches", run, n)
    return n


def apply_all(spark: SparkSession, lines: DataFrame, batches: DataFrame, state_dir: str,
              batches_per_run: int | None = None) -> DataFrame:
    """Run until no committed batch is pending; return the published table."""
    while apply_run(spark, lines, batches, state_dir, batches_per_run):
        pass
    out = published(spark, state_dir)
    if out is None:
        return lines.where(F.lit(False))
    return out
