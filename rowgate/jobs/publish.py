"""Jobs that write: quarantine folders, partitioned tables, database publishes.

Each job writes into fresh folders below the session's shared checkpoint
folder and returns what the sink holds afterwards, read back.  Database jobs
publish into an embedded in-memory Derby database private to this JVM; pass
a :class:`rowgate.sources.jdbc.JdbcTarget` to the plan functions to publish
elsewhere.
"""

from __future__ import annotations

import uuid
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowgate.functions import rules as R
from rowgate.operators import validate as V
from rowgate.plans import classic, history, landing_run, monthly, upsert
from rowgate.schema import LINE_NAMES
from rowgate.session import new_work_dir
from rowgate.sources import jdbc as J
from rowgate.sources.parquet_sink import write_parquet, write_partitions
from rowgate.sources.tables import read_table

PUBLISHED_TABLE = "INVOICE_LINES_PUBLISHED"


def _lines(spark, d):
    return read_table(spark, d, "invoice_lines")


def _derby(table: str = PUBLISHED_TABLE) -> J.JdbcTarget:
    return J.embedded_derby("rowgate_" + uuid.uuid4().hex, table)


def validate_quarantine_only(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine the classic bad rows; return what the quarantine folder holds."""
    path = new_work_dir(spark, "quarantine")
    lines = _lines(spark, tables_dir)
    run = classic.validate_quarantine_only(spark, lines, path)
    if not run.verdicts or all(ok for _, ok in run.verdicts):
        return lines.where(F.lit(False))
    return spark.read.parquet(path)


def parquet_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace a quarantine folder with the classic bad rows; return its contents."""
    path = new_work_dir(spark, "quarantine")
    bad = V.split_compat(_lines(spark, tables_dir), R.sales_checks()).bad
    write_parquet(bad, path)
    return spark.read.parquet(path)


def parquet_single_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The classic bad rows as a quarantine folder with exactly one data file."""
    path = new_work_dir(spark, "quarantine")
    bad = V.split_compat(_lines(spark, tables_dir), R.sales_checks()).bad
    write_parquet(bad, path, single_file=True)
    return spark.read.parquet(path)


def parquet_skip_empty(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine bad lines per batch, writing folders only for batches with bad lines."""
    path = new_work_dir(spark, "quarantine_by_batch")
    lines = _lines(spark, tables_dir)
    bad_cond = V.routing_condition(R.sales_row_tests())
    write_partitions(lines.where(bad_cond), path, ["batch_id"])
    per = lines.groupBy("batch_id").agg(F.count_if(bad_cond).cast("bigint").alias("bad_rows"))
    return per.select("batch_id", "bad_rows", (F.col("bad_rows") > 0).alias("written"))


def publish_by_sale_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Strict-good lines published partitioned by sale month, read back."""
    path = new_work_dir(spark, "published_by_month")
    monthly.publish_by_sale_month(spark, _lines(spark, tables_dir), path)
    return monthly.read_published(spark, path, LINE_NAMES + ["sale_month"])


def _classic_publish(spark, tables_dir):
    target = _derby()
    run = classic.validate_quarantine_publish(spark, _lines(spark, tables_dir),
                                              new_work_dir(spark, "quarantine"), target)
    return run, target


def _kept(spark, df: DataFrame, target: J.JdbcTarget) -> DataFrame:
    """Materialise ``df`` in the shared folder, then drop the job's embedded database."""
    out = df.checkpoint()
    J.drop_embedded(spark, target)
    return out


def validate_quarantine_publish(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The classic run end to end; returns the published good rows."""
    run, target = _classic_publish(spark, tables_dir)
    J.drop_embedded(spark, target)
    return run.good


def jdbc_overwrite(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the classic good rows over a table holding other rows; read the table back."""
    target = _derby()
    stale = spark.createDataFrame([("stale", 1)], "note string, n int")
    J.write_table(spark, stale, target)
    run = classic.validate_quarantine_publish(spark, _lines(spark, tables_dir),
                                              new_work_dir(spark, "quarantine"), target)
    back = J.read_table(spark, target, partition_column="batch_id", num_partitions=spark.sparkContext.defaultParallelism)
    return _kept(spark, back.select(*run.good.columns), target)


def publish_named_schema(spark: SparkSession, tables_dir: str, schema: str = "sales") -> DataFrame:
    """Publish good lines and both registries into a schema of their own, and describe it from the database."""
    target = _derby()
    J.create_schema(spark, target, schema)
    good = V.split_compat(_lines(spark, tables_dir), R.sales_checks()).good
    tables = {"invoice_lines": good, "stores": read_table(spark, tables_dir, "stores"), "products": read_table(spark, tables_dir, "products")}
    for name, rows in tables.items():
        J.write_table(spark, rows, replace(target, table=f"{schema}.{name}"))
    return _kept(spark, J.describe_schema(spark, target, schema, list(tables)), target)


def jdbc_list_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tables of the target schema after the classic publish."""
    _, target = _classic_publish(spark, tables_dir)
    return _kept(spark, J.list_tables(spark, target), target)


def jdbc_describe_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Published columns with their database types beside the source columns and types."""
    run, target = _classic_publish(spark, tables_dir)
    src = spark.createDataFrame(
        [(i, f.name, f.dataType.simpleString()) for i, f in enumerate(run.good.schema.fields, 1)],
        "position int, source_column string, source_type string")
    db = J.describe_table(spark, target)
    out = src.join(db, "position", "full").select(
        "position", "source_column", "source_type", "column_name", "db_type").orderBy("position")
    return _kept(spark, out, target)


def jdbc_read_back(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare the published table with the rows meant to be written, as bags."""
    run, target = _classic_publish(spark, tables_dir)
    expected = J._nan_to_null(run.good)
    back = J.read_table(spark, target, partition_column="batch_id",
                        num_partitions=spark.sparkContext.defaultParallelism).select(*run.good.columns)
    e = expected.agg(F.count(F.lit(1)).alias("expected_rows"))
    r = back.agg(F.count(F.lit(1)).alias("read_rows"))
    missing = expected.exceptAll(back).agg(F.count(F.lit(1)).alias("missing_rows"))
    extra = back.exceptAll(expected).agg(F.count(F.lit(1)).alias("extra_rows"))
    one = F.lit(True)
    out = (e.join(r, how="inner", on=one).join(missing, how="inner", on=one)
           .join(extra, how="inner", on=one)
           .select(*[F.col(c).cast("bigint") for c in
                     ["expected_rows", "read_rows", "missing_rows", "extra_rows"]]))
    return _kept(spark, out, target)


def _landing_run(spark, tables_dir):
    files = read_table(spark, tables_dir, "landing_files")
    target = _derby("LANDED_LINES")
    run = landing_run.landing_to_published(spark, files, new_work_dir(spark, "landing_quarantine"),
                                           target)
    J.drop_embedded(spark, target)
    return run


def landing_to_published(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed files to published lines; returns the good, typed lines."""
    return _landing_run(spark, tables_dir).good


def reconcile_per_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per admitted file: records, published, quarantined and lost rows."""
    return _landing_run(spark, tables_dir).reconciliation


def incremental_batch_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Committed batches applied run by run (a few batches each) to a keyed table."""
    state = new_work_dir(spark, "upsert_state")
    lines = _lines(spark, tables_dir)
    batches = read_table(spark, tables_dir, "load_batches")
    n = upsert.pending_batches(spark, batches, state).count()
    per_run = max(1, -(-n // 4))
    return upsert.apply_all(spark, lines, batches, state, batches_per_run=per_run).select(*LINE_NAMES)


def line_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every published version of each line, from a history that committed batches extend in a few runs."""
    state = new_work_dir(spark, "line_history")
    batches = read_table(spark, tables_dir, "load_batches")
    per_run = max(1, -(-upsert.pending_batches(spark, batches, state).count() // 3))
    return history.build(spark, _lines(spark, tables_dir), batches, state, per_run)


def monthly_sales_restated(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each month's sales as they stood at the close of every later month."""
    versions = history.build(spark, _lines(spark, tables_dir), read_table(spark, tables_dir, "load_batches"), new_work_dir(spark, "line_history"))
    return history.restated_sales(versions)
