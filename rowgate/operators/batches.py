"""Per-batch, per-day and per-store quality reports over invoice lines.

Each report is a grouped aggregate of per-row flags computed in one
projection; repeated keys come from the validator's key aggregate.  Batch
status lookups join a per-batch aggregate, never the raw lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowgate.functions import rules as R
from rowgate.functions.values import sale_day, utc_day
from rowgate.operators.validate import FAILED, repeated_keys, tag


def committed(status_col: str = "status"):
    """True when a batch status, trimmed and case ignored, is 'committed'."""
    return F.coalesce(F.lower(F.trim(F.col(status_col))) == F.lit("committed"), F.lit(False))


def violations_by_batch(lines: DataFrame, key: str = "invoice_and_item_number") -> DataFrame:
    """Per batch: lines, one count per kind of violation, and bad lines."""
    tests = R.sales_row_tests()
    reps = repeated_keys(lines, [key]).select(key, F.lit(True).alias("__rep"))
    j = lines.join(reps, on=key, how="left")
    rep = F.coalesce(F.col("__rep"), F.lit(False))
    flags = [t.violation for t in tests] + [rep]
    names = ["null_location", "null_key", "bad_date", "negative_amount", "low_quantity", "repeated_key"]
    anybad = F.lit(False)
    for f in flags:
        anybad = anybad | f
    aggs = [F.count(F.lit(1)).cast("bigint").alias("lines")]
    aggs += [F.count_if(f).cast("bigint").alias(n) for f, n in zip(flags, names)]
    aggs.append(F.count_if(anybad).cast("bigint").alias("bad_lines"))
    return j.groupBy("batch_id").agg(*aggs)


def violations_by_store(lines: DataFrame) -> DataFrame:
    """Per store number (null its own group): lines, bad_lines, bad_share."""
    bad = F.lit(False)
    for t in R.sales_row_tests():
        bad = bad | t.violation
    out = lines.groupBy("store_number").agg(F.count(F.lit(1)).alias("lines"),
                                            F.count_if(bad).alias("bad_lines"))
    return out.select("store_number", F.col("lines").cast("bigint"),
                      F.col("bad_lines").cast("bigint"),
                      (F.col("bad_lines") / F.col("lines")).alias("bad_share"))


def with_delay(lines: DataFrame, column: str = "delay_days") -> DataFrame:
    """Add whole days from the sale date to the UTC day of loaded_at (null if undated)."""
    return lines.withColumn(column, F.datediff(utc_day(F.col("loaded_at")), sale_day(F.col("date"))))


def late_arrival_report(lines: DataFrame, late_after_days: int = 7) -> DataFrame:
    """Per batch: lines, dated_lines, late_lines (delay above the limit), max_delay_days."""
    d = F.datediff(utc_day(F.col("loaded_at")), sale_day(F.col("date")))
    return lines.groupBy("batch_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("lines"),
        F.count(d).cast("bigint").alias("dated_lines"),
        F.count_if(d > late_after_days).cast("bigint").alias("late_lines"),
        F.max(d).cast("int").alias("max_delay_days"))


def daily_load_summary(lines: DataFrame, batches: DataFrame) -> DataFrame:
    """Per UTC arrival day: lines, batches, uncommitted batches, strict-bad lines, bad share.

    Lines are first reduced per (day, batch), so the batch-status join sees one
    row per batch and day.
    """
    tagged = tag(lines, R.sales_strict_rules())
    per = (tagged.groupBy(utc_day(F.col("loaded_at")).alias("load_day"), "batch_id")
           .agg(F.count(F.lit(1)).alias("__lines"),
                F.count_if(F.size(FAILED) > 0).alias("__bad")))
    ok = batches.where(committed()).select("batch_id").distinct().withColumn("__ok", F.lit(True))
    j = per.join(ok, "batch_id", "left")
    out = j.groupBy("load_day").agg(
        F.sum("__lines").cast("bigint").alias("lines"),
        F.count("batch_id").cast("bigint").alias("batches"),
        F.count_if(F.col("batch_id").isNotNull() & F.col("__ok").isNull()).cast("bigint")
        .alias("uncommitted_batches"),
        F.sum("__bad").cast("bigint").alias("bad_lines"))
    return out.select("*", (F.col("bad_lines") / F.col("lines")).alias("bad_share"))


def batch_restart_plan(batches: DataFrame, lines: DataFrame) -> DataFrame:
    """Batches that never committed, with the number of lines each holds."""
    counts = lines.groupBy("batch_id").agg(F.count(F.lit(1)).alias("__n"))
    todo = batches.where(~committed())
    return (todo.join(counts, "batch_id", "left")
            .select("batch_id", "status", "attempts", "opened_at",
                    F.coalesce(F.col("__n"), F.lit(0)).cast("bigint").alias("line_count")))
