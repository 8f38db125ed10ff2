"""Delimited files on storage read with Spark's CSV reader, dialect detected per file.

``profile_paths`` builds a path table and reads each file's first 10,000 bytes
and its header record, in parallel (``mapInArrow`` with ``pyarrow.fs``).
Admission and encoding follow the same rules as the landing table; the
delimiter is the candidate found most in the whole header record.
``load_csv_auto`` groups admitted files by (encoding, delimiter, header) and
runs one ``spark.read.csv`` per group, so every file is read with its own
dialect and files whose headers list the columns in another order are
aligned by name, not by position.
"""

from __future__ import annotations

import functools
import io
import itertools
import os
import re
from collections.abc import Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rowgate.operators.inference import infer_columns
from rowgate.sources import landing as L

HEAD_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()), T.StructField("size_bytes", T.LongType()),
    T.StructField("modified_at", T.TimestampType()), T.StructField("content", T.BinaryType()),
])

HEADER_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()), T.StructField("size_bytes", T.LongType()),
    T.StructField("status", T.StringType()), T.StructField("encoding", T.StringType()),
    T.StructField("has_bom", T.BooleanType()), T.StructField("delimiter", T.StringType()),
    T.StructField("record", T.StringType()), T.StructField("line_end", T.StringType()),
])
_CODECS = {"UTF-8": "utf-8-sig", "ISO-8859-1": "latin-1", "UTF-16": "utf-16", "UTF-32": "utf-32"}


def _fs(path: str):
    import pyarrow.fs as pafs
    if "://" in path:
        return pafs.FileSystem.from_uri(path)
    return pafs.LocalFileSystem(), os.path.abspath(path)


def expand_paths(paths: Sequence[str]) -> list[str]:
    """Files named by ``paths``; folders are listed recursively (names starting with _ or . skipped)."""
    import pyarrow.fs as pafs
    out: list[str] = []
    for p in paths:
        fs, rel = _fs(p)
        info = fs.get_file_info(rel)
        if info.type == pafs.FileType.Directory:
            for f in fs.get_file_info(pafs.FileSelector(rel, recursive=True)):
                base = os.path.basename(f.path)
                if f.type == pafs.FileType.File and not base.startswith(("_", ".")):
                    out.append(f.path if "://" not in p else p.split("://")[0] + "://" + f.path)
        else:
            out.append(p)
    return out


def _read_heads(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    import pyarrow.fs as pafs
    for b in batches:
        paths, sizes, times, heads = [], [], [], []
        for p in b.column("path").to_pylist():
            fs, rel = _fs(p)
            info = fs.get_file_info(rel)
            paths.append(p)
            if info.type != pafs.FileType.File:
                sizes.append(None)
                times.append(None)
                heads.append(None)
                continue
            sizes.append(info.size)
            times.append(info.mtime)
            with fs.open_input_stream(rel) as f:
                heads.append(f.read(L.HEAD_BYTES))
        yield pa.RecordBatch.from_arrays(
            [pa.array(paths, pa.string()), pa.array(sizes, pa.int64()),
             pa.array(times, pa.timestamp("us", tz="UTC")), pa.array(heads, pa.binary())],
            names=["path", "size_bytes", "modified_at", "content"])


def _first_record(lines: Iterable[str], delimiters: str) -> list[str]:
    """Lines of the first record; a quote at the start of a field opens quoting, and line breaks in it are text."""
    quoted = re.compile(rf'(?:\A|[{re.escape(delimiters)}])"[^"]*(?:""[^"]*)*("|\Z)')
    record, still_open = [], ""
    for line in lines:
        record.append(line)
        ends = [m[1] for m in quoted.finditer(still_open + line)] if still_open or len(record) == 1 else []
        if not ends or ends[-1]:
            break
        still_open = '"'
    return record


def _header_record(lines: Iterator[str]) -> tuple[str, str, str]:
    """Delimiter, text and line end of the header record."""
    seen = _first_record(lines, "".join(L.DELIMITERS))
    outside = "".join("".join(seen).split('"')[::2])
    delimiter = max(L.DELIMITERS, key=outside.count)
    record = "".join(_first_record(itertools.chain(seen, lines), delimiter))
    end = "\r\n" if record.endswith("\r\n") else "\n"
    return delimiter, record.removesuffix(end), end


def _read_headers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for b in batches:
        found = []
        for p, status, encoding in zip(*(b.column(c).to_pylist() for c in ("path", "status", "encoding")), strict=True):
            if status != L.ADMITTED:
                found.append((None, None, None))
                continue
            fs, rel = _fs(p)
            with fs.open_input_stream(rel) as f, io.TextIOWrapper(f, _CODECS[encoding], "replace", "\n") as lines:
                found.append(_header_record(lines))
        yield pa.RecordBatch.from_arrays(
            [*b.columns, *(pa.array([x[k] for x in found], pa.string()) for k in range(3))],
            names=HEADER_SCHEMA.names)


def profile_paths(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """One row per file: path, size_bytes, status, encoding, has_bom, delimiter, header, line_end.

    ``line_end`` is that of the header if names hold line breaks, else null: then the first one in the file tells.

    Each file is read up to the end of its header record, line breaks in quotes
    included; its encoding is told from the first 10,000 bytes.  Status follows the
    loader's refusal order: missing, empty, unsupported (name not ending in
    .csv, any case), admitted.
    """
    files = expand_paths(paths)
    table = spark.createDataFrame([(p,) for p in files], "path string")
    n = max(1, min(len(files), spark.sparkContext.defaultParallelism))
    heads = table.repartition(n).mapInArrow(_read_heads, HEAD_SCHEMA)
    status = L.admission_status(F.col("content"), F.col("path"))
    enc, bom = L.detect_encoding(F.col("content"))
    admitted = status == L.ADMITTED
    dialects = heads.select("path", "size_bytes", status.alias("status"), F.when(admitted, enc).alias("encoding"),
                            F.when(admitted, bom).alias("has_bom"))
    return dialects.mapInArrow(_read_headers, HEADER_SCHEMA).select(
        "path", "size_bytes", "status", "encoding", "has_bom", "delimiter",
        L.split_fields(F.col("record"), F.col("delimiter"), empty_as_null=False).alias("header"),
        F.when(F.col("record").contains("\n"), F.col("line_end")).alias("line_end"))


def spark_charset(encoding: str) -> str:
    """Charset name Spark's CSV reader accepts; ASCII and UTF-8 with a mark read as UTF-8."""
    return L.normalise_charset(encoding)


def read_delimited(spark: SparkSession, paths: Sequence[str] | str, encoding: str = "UTF-8",
                   sep: str = ",", header: bool = True, schema: T.StructType | str | None = None,
                   infer_schema: bool = False, line_end: str | None = None, multi_line: bool = True) -> DataFrame:
    """Read delimited files with one dialect through Spark's CSV reader.

    Quoted fields may hold delimiters, doubled quotes and line breaks
    (``escape='"'``, ``multiLine``).  Values keep their white space.  Pass a
    ``schema`` to skip inference, or ``infer_schema=True`` for a typed read.
    With ``multi_line=False`` every line is a record, and Spark reads one large
    file in many tasks.
    """
    r = (spark.read.option("header", header).option("sep", sep)
         .option("encoding", spark_charset(encoding)).option("escape", '"')
         .option("multiLine", multi_line).option("ignoreLeadingWhiteSpace", False)
         .option("ignoreTrailingWhiteSpace", False))
    if line_end is not None:
        r = r.option("lineSep", line_end)
    if schema is not None:
        r = r.schema(schema)
    else:
        r = r.option("inferSchema", infer_schema)
    return r.csv(list(paths) if not isinstance(paths, str) else paths)


def _has_records_over_lines(spark: SparkSession, paths: Sequence[str]) -> bool:
    """Whether some line holds an odd number of quotes, as it does where a quoted field goes on in the next line."""
    lines = spark.read.text(list(paths))
    return not lines.where(F.length("value") % 2 != F.length(F.replace("value", F.lit('"'), F.lit(""))) % 2).isEmpty()


def load_csv_auto(spark: SparkSession, paths: Sequence[str], infer_schema: bool = False, multi_line: bool | None = None,
                  large_bytes: int = 128 << 20) -> DataFrame:
    """Every admitted file read with its detected dialect, aligned by header name.

    Files sharing (encoding, delimiter, header) are read together; groups are
    combined by column name, columns missing from a group are null.  Refused
    files are left out (see :func:`profile_paths` for their reasons).
    ``infer_schema`` gives each column one type that holds its values in all files.

    ``multi_line`` says whether quoted fields hold line breaks. By default files
    above ``large_bytes`` are scanned for them, in parallel, and read in many
    tasks if there are none; smaller files need one task anyway.
    """
    prof = profile_paths(spark, paths).where(F.col("status") == L.ADMITTED)
    # Only encodings whose line ends are single bytes can be split.
    large = (F.col("size_bytes") > large_bytes) & F.col("encoding").isin("UTF-8", "ISO-8859-1") & F.col("line_end").isNull()
    groups = (prof.groupBy("encoding", "delimiter", "line_end", large.alias("large"), F.array_join("header", "\u0001").alias("h"))
              .agg(F.collect_list("path").alias("paths")).collect())
    if not groups:
        raise ValueError("no admissible delimited file among the given paths")

    def read(g) -> DataFrame:
        over_lines = multi_line if multi_line is not None else not g["large"] or _has_records_over_lines(spark, g["paths"])
        return read_delimited(spark, g["paths"], g["encoding"], g["delimiter"], line_end=g["line_end"], multi_line=over_lines)
    rows = functools.reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), map(read, groups))
    return infer_columns(rows) if infer_schema else rows


def load_csv(spark: SparkSession, path: str, infer_schema: bool = True) -> DataFrame:
    """Load one delimited file after the loader's guards, with its detected dialect.

    Raises FileNotFoundError for a missing path and ValueError for an empty
    file or a name not ending in .csv (any case), tested in that order.
    """
    row = profile_paths(spark, [path]).first()
    if row is None or row["status"] == L.MISSING:
        raise FileNotFoundError(path)
    if row["status"] == L.EMPTY:
        raise ValueError(f"empty file: {path}")
    if row["status"] == L.UNSUPPORTED:
        raise ValueError(f"not a .csv file: {path}")
    return read_delimited(spark, [path], row["encoding"], row["delimiter"], infer_schema=infer_schema, line_end=row["line_end"])
