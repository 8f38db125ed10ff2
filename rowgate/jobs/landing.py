"""Jobs over the landing table: admission, dialects, parsing and file reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowgate.operators import landing_reports as LR
from rowgate.sources import landing as L
from rowgate.sources.tables import read_table


def _files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "landing_files")


def file_admission(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each landed file may be loaded, with the first reason it may not."""
    return L.admission(_files(spark, tables_dir))


def file_detect_encoding(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encoding of each admissible file from its first bytes."""
    enc, bom = L.detect_encoding(F.col("content"))
    return L.admitted(_files(spark, tables_dir)).select("file_id", enc.alias("encoding"),
                                                        bom.alias("has_bom"))


def file_detect_delimiter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delimiter of each admissible file from its header line."""
    p = L.parse(spark, _files(spark, tables_dir))
    return p.select("file_id", "delimiter", "hits")


def csv_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every admissible file split as UTF-8 with commas, one row per field."""
    return L.field_rows(L.parse(spark, _files(spark, tables_dir), encoding="UTF-8", delimiter=","))


def csv_scan_encoding(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every admissible file decoded as ISO-8859-1 and split on commas, one row per field."""
    return L.field_rows(L.parse(spark, _files(spark, tables_dir), encoding="ISO-8859-1", delimiter=","))


def csv_scan_delimiter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every admissible file decoded as UTF-8 and split on semicolons, one row per field."""
    return L.field_rows(L.parse(spark, _files(spark, tables_dir), encoding="UTF-8", delimiter=";"))


def csv_load_auto(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Admissible files, each with its own detected dialect, as raw text columns by header name."""
    return L.load_auto(spark, _files(spark, tables_dir))


def csv_infer_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inferred type of every header column of every admissible file."""
    parsed = L.parse(spark, _files(spark, tables_dir))
    heads = parsed.select("file_id", L.split_fields(F.col("records")[0], F.col("delimiter"), empty_as_null=False)
                          .alias("header"))
    types = LR.infer_types(L.record_rows(parsed))
    cols = LR.header_columns(heads)
    out = cols.join(types, ["file_id", "pos"], "left")
    return out.select("file_id", (F.col("pos") + 1).cast("int").alias("position"), "column_name",
                      F.coalesce("inferred_type", F.lit("string")).alias("inferred_type"))


def _headers(spark, tables_dir):
    parsed = L.parse(spark, _files(spark, tables_dir))
    return parsed, parsed.select("file_id", L.split_fields(F.col("records")[0], F.col("delimiter"), empty_as_null=False)
                                 .alias("header"))


def header_drift_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each admissible file's header against the 24 expected feed columns."""
    _, heads = _headers(spark, tables_dir)
    return LR.header_drift(heads)


def ragged_row_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per admissible file: records with fewer or more fields than the header."""
    parsed = L.parse(spark, _files(spark, tables_dir))
    n_head = F.size(L.stored_fields(F.col("records")[0], F.col("delimiter")))
    per_rec = parsed.select("file_id", "delimiter", n_head.alias("header_fields"),
                            F.posexplode_outer("records").alias("record_no", "rec"))
    n = F.size(L.stored_fields(F.col("rec"), F.col("delimiter")))
    data = F.col("record_no") > 0
    return per_rec.groupBy("file_id").agg(
        F.first("header_fields").cast("int").alias("header_fields"),
        F.count_if(data).cast("bigint").alias("records"),
        F.count_if(data & (n < F.col("header_fields"))).cast("bigint").alias("short_records"),
        F.count_if(data & (n > F.col("header_fields"))).cast("bigint").alias("long_records"))


def file_profile_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per landed file: status and, for admitted files, dialect and record counts."""
    files = _files(spark, tables_dir)
    parsed = L.parse(spark, files)
    prof = parsed.select("file_id", "encoding", "delimiter",
                         F.size(L.stored_fields(F.col("records")[0], F.col("delimiter"))).cast("int")
                         .alias("header_fields"),
                         (F.size("records") - 1).cast("bigint").alias("records"))
    adm = L.admission(files).select("file_id", "path", "status")
    return adm.join(prof, "file_id", "left").select(
        "file_id", "path", "status", "encoding", "delimiter", "header_fields", "records")


def uncastable_value_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file and typed column: raw values that do not parse as the column's type."""
    return LR.uncastable_values(L.load_auto(spark, _files(spark, tables_dir)))
