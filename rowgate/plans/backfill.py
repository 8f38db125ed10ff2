"""Backfill a published table from history exports, and list where exports and received lines disagree.

Exports are parsed once, in chunks, and kept as typed lines. Their repeated numbers are then found and their
rules judged on columns alone. Reconciliation counts what was really written against the records that the files
hold, before the published table is touched.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowgate.operators import landing_reports as LR
from rowgate.operators import validate as V
from rowgate.operators.inference import TYPES, column_type_counts, narrowest_type, typed
from rowgate.operators.profile import column_profile
from rowgate.operators.repeats import split_by_marks
from rowgate.plans import landing_run as LP
from rowgate.schema import FEED_COLUMNS, FEED_NAMES
from rowgate.session import new_work_dir
from rowgate.sources import landing as L
from rowgate.sources import line_files
from rowgate.sources.parquet_sink import write_parquet

log = logging.getLogger(__name__)

KEY = "invoice_and_item_number"


@dataclass
class Backfill:
    """What became of each file: status, and its records by outcome."""

    files: DataFrame
    added: int


def _kept(spark: SparkSession, df: DataFrame, purpose: str) -> DataFrame:
    path = new_work_dir(spark, purpose)
    df.write.parquet(path)
    return spark.read.parquet(path)


def backfill_exports(spark: SparkSession, files: DataFrame, published_path: str, quarantine_path: str) -> Backfill:
    """Add the good records of ``files`` to the published table where it lacks their number.

    ``published_path`` is a Parquet table of the feed columns and origin, one row per number; its rows stay as
    they are, and added ones get the origin 'export'. Bad records replace what is at ``quarantine_path``. Running
    the same exports again adds nothing. Raises before publishing if a file's records are not all quarantined,
    added or already published.
    """
    admission = L.admission(files)
    for r in admission.where(F.col("status") != L.ADMITTED).groupBy("status").count().collect():
        log.warning("%d files not loaded: %s", r["count"], r["status"])
    chunks = _kept(spark, line_files.cut_files(files), "export-chunks")
    raw = line_files.records(chunks)
    cast = _kept(spark, LR.typed_lines(raw.select("*", F.struct(*FEED_NAMES).alias(LP.RAW)), keep=("file_id", "record_no", LP.RAW)), "export-lines")
    tagged = V.tag(cast, LP.landing_rules())

    write_parquet(LP.quarantine_lines(tagged), quarantine_path)
    published = spark.read.parquet(published_path)
    known = published.select(KEY, F.lit(True).alias("published"))
    good = _kept(spark, LP.good_lines(tagged).join(known, KEY, "left"), "export-good")

    outcome = (spark.read.parquet(quarantine_path).select("file_id", F.lit("quarantined").alias("outcome"))
               .union(good.select("file_id", F.when(F.col("published"), "already_published").otherwise("added"))))
    sides = ["quarantined", "added", "already_published"]
    counts = outcome.groupBy("file_id").agg(*[F.count_if(F.col("outcome") == s).alias(s) for s in sides])
    loaded = chunks.groupBy("file_id").agg(F.sum("records").alias("records"))
    report = _kept(spark, admission.join(loaded, "file_id", "left").join(counts, "file_id", "left").fillna(0, ["records", *sides]), "export-report")
    lost = report.where(F.col("records") != sum((F.col(s) for s in sides), F.lit(0))).count()
    if lost:
        raise RuntimeError(f"reconciliation failed: the records of {lost} files are not all accounted for")
    added = good.where(F.col("published").isNull())
    added.select(*FEED_NAMES, F.lit("export").alias("origin")).write.mode("append").parquet(published_path)
    total = report.agg(F.sum("added")).first()[0] or 0
    log.info("added %d records to %s", total, published_path)
    return Backfill(report, total)


def load_typed(spark: SparkSession, files: DataFrame, path: str) -> DataFrame:
    """Write all records of ``files`` as one table at ``path``, each column typed by its values in all files.

    Returns per feed column: position, column_name, column_type, non_null, distinct_values and deviating_files, the
    files whose own values alone would give another type. No value is lost to its column's type.
    """
    refused = _kept(spark, L.admission(files).where(F.col("status") != L.ADMITTED), "refused-files")
    log.warning("%d files not loaded, with reasons in %s", refused.count(), refused.inputFiles()[:1])
    raw = _kept(spark, line_files.records(line_files.cut_files(files)), "export-text")
    per_file = _kept(spark, column_type_counts(raw, FEED_NAMES, ["file_id"]), "export-types")
    overall = per_file.groupBy("place").agg(*[F.sum(c).alias(c) for c in ("values", *TYPES)]).select("place", narrowest_type().alias("column_type"))
    types = {FEED_NAMES[r["place"]]: r["column_type"] for r in overall.collect()}  # one per column
    typed(raw, types).write.parquet(path)

    deviating = (per_file.select("place", narrowest_type().alias("own")).join(overall, "place").groupBy("place")
                 .agg(F.count_if(F.col("own") != F.col("column_type")).alias("deviating_files")))
    names = spark.createDataFrame([(k, types.get(n, "string")) for k, n in enumerate(FEED_NAMES)], "place int, column_type string")
    profile = column_profile(spark.read.parquet(path).select(*FEED_NAMES))
    return profile.join(names.join(deviating, "place", "left"), F.col("position") == F.col("place") + 1).select(
        "position", "column_name", "column_type", "non_null", "distinct_values", F.coalesce("deviating_files", F.lit(0)).cast("bigint").alias("deviating_files"))


# ---------------------------------------------------------------------------
# Differences between exports and received lines
# ---------------------------------------------------------------------------

#: Stands for a text that does not cast to its column's type; no received value is written this way.
_UNREADABLE = "?"


def _comparable(name: str, kind: str, raw: bool) -> Column:
    """Value of a feed column as text that is equal where the values are: empty text as null, 0 as -0, NaN as NaN."""
    value = F.col(name)
    if kind == "string":
        return F.when(value != "", value)
    number = LR.typed_value(value, kind) if raw else value
    text = (number + F.lit(0.0) if kind == "double" else number).cast("string")
    return F.when(value.isNotNull() & number.isNull(), _UNREADABLE).otherwise(text) if raw else text


def _values(df: DataFrame, keep: list[str], raw: bool) -> DataFrame:
    return df.where(F.col(KEY) != "").select(*keep, F.array(*[_comparable(n, t, raw) for n, t in FEED_COLUMNS]).alias("row"))


def _cells(df: DataFrame) -> DataFrame:
    """One row per column: its place, and whether and what it holds; null is a value like any other."""
    cells = df.select("*", F.posexplode("row").alias("place", "value")).drop("row")
    return cells.select("*", F.col("value").isNull().alias("none"), F.coalesce("value", F.lit("")).alias("text")).drop("value")


def export_differences(spark: SparkSession, files: DataFrame, lines: DataFrame) -> DataFrame:
    """Records of ``files`` that equal no received line of their number, with what differs.

    status is 'missing' where no line has the number. Otherwise it is 'different', and different_columns lists
    the columns, in feed order, whose value no line of the number holds. Records without a number are left out.

    Received versions are compared as sets: first of whole rows, by digests that contain the number, then, for the
    few records left, of single values. Only lines that may have the number of such a record are shuffled whole.
    Distinct rows and values are found before they are shuffled, so a number with very many versions costs no more
    than it has different values.
    """
    raw = line_files.records(line_files.cut_files(files))
    records = _kept(spark, _values(raw, ["file_id", "record_no", KEY], raw=True), "export-values")
    digest = F.unhex(F.sha2(F.to_json("row"), 256)).alias("digest")
    values = _values(lines, [KEY], raw=False)
    place = ["file_id", "record_no"]
    unequal = _kept(spark, records.select(*place, KEY, digest).join(values.select(digest), "digest", "left_anti").drop("digest"), "export-unequal")

    _, near = split_by_marks(values, F.xxhash64(KEY), unequal.select(F.xxhash64(KEY)))
    received = _kept(spark, near.join(unequal.select(KEY).distinct(), KEY, "left_semi").distinct(), "received-values")
    _, apart = split_by_marks(records, F.xxhash64(*place), unequal.select(F.xxhash64(*place)))
    apart = apart.join(unequal.select(*place), place, "left_semi")
    apart = _kept(spark, apart.join(received.select(KEY, F.lit(True).alias("arrived")).distinct(), KEY, "left"), "export-apart")
    other = apart.where("arrived")
    held = _cells(received.join(other.select(KEY).distinct(), KEY, "left_semi")).distinct()
    unmatched = _cells(other.select("file_id", "record_no", KEY, "row")).join(held, [KEY, "place", "none", "text"], "left_anti")
    names = F.array(*[F.lit(n) for n in FEED_NAMES])
    columns = unmatched.groupBy("file_id", "record_no").agg(F.sort_array(F.collect_list("place")).alias("places")).select(
        "file_id", "record_no", F.transform("places", lambda k: F.get(names, k)).alias("different_columns"))
    return apart.join(columns, ["file_id", "record_no"], "left").select(
        "file_id", "record_no", KEY, F.when(F.col("arrived"), "different").otherwise("missing").alias("status"),
        F.coalesce("different_columns", F.array().cast("array<string>")).alias("different_columns"))
