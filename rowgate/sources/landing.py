"""Landed delimited files: admission, dialect detection and RFC 4180 parsing.

A landing table holds one row per landed file with its bytes in ``content``.
Every step is a built-in Spark expression over that row, so each file is
decoded and split by the executor that holds it, in parallel across files, and
the rest of the plan (joins, aggregates) sees ordinary rows:

* Admission tests presence, size and name in the order the loader refuses.
* Encoding comes from byte-order marks and a UTF-8 validity test of the first
  10,000 bytes; delimiter from counts in the first line outside quotes.
* Records, then fields, are matched by patterns that never backtrack, so a file
  is read once from front to back.  A field is quoted if it starts with a quote.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowgate.schema import FEED_NAMES
from rowgate.session import new_work_dir

log = logging.getLogger(__name__)

HEAD_BYTES = 10_000
# Candidate delimiters in tie-breaking order: comma, semicolon, tab, pipe.
DELIMITERS = [",", ";", "\t", "|"]

MISSING, EMPTY, UNSUPPORTED, ADMITTED = "missing", "empty", "unsupported", "admitted"


# ---------------------------------------------------------------------------
# Admission and detection
# ---------------------------------------------------------------------------

def admission_status(content: Column, path: Column) -> Column:
    """'missing', 'empty', 'unsupported' or 'admitted', tested in that order."""
    return (F.when(content.isNull(), F.lit(MISSING))
            .when(F.octet_length(content) == 0, F.lit(EMPTY))
            .when(~F.coalesce(F.lower(path).endswith(".csv"), F.lit(False)), F.lit(UNSUPPORTED))
            .otherwise(F.lit(ADMITTED)))


def admission(files: DataFrame) -> DataFrame:
    """file_id, path, size (bytes of content) and status for every landed file."""
    return files.select("file_id", "path", F.octet_length("content").cast("bigint").alias("size"),
                        admission_status(F.col("content"), F.col("path")).alias("status"))


def admitted(files: DataFrame) -> DataFrame:
    return files.where(admission_status(F.col("content"), F.col("path")) == ADMITTED)


# Hex of the last k bytes of a UTF-8 sequence cut short at the end of a buffer.
_CUT_UTF8 = {
    1: r"^(C[2-9A-F]|D[0-9A-F]|E[0-9A-F]|F[0-4])$",
    2: r"^(E0[AB][0-9A-F]|E[1-9A-CEF][89AB][0-9A-F]|ED[89][0-9A-F]"
       r"|F0[9AB][0-9A-F]|F[1-3][89AB][0-9A-F]|F48[0-9A-F])$",
    3: r"^(F0[9AB][0-9A-F]|F[1-3][89AB][0-9A-F]|F48[0-9A-F])[89AB][0-9A-F]$",
}


def _valid_utf8_head(content: Column) -> Column:
    """First bytes are UTF-8, allowing one character cut at the very end."""
    head = F.substr(content, F.lit(1), F.lit(HEAD_BYTES))
    n = F.octet_length(head)
    ok = F.is_valid_utf8(head.cast("string"))
    for k, pattern in _CUT_UTF8.items():
        body = F.substr(head, F.lit(1), F.greatest(n - k, F.lit(0)))
        tail = F.hex(F.substr(head, F.greatest(n - k + 1, F.lit(1)), F.lit(k)))
        ok = ok | ((n >= k) & F.is_valid_utf8(body.cast("string")) & tail.rlike(pattern))
    return ok


def detect_encoding(content: Column) -> tuple[Column, Column]:
    """(encoding, has_bom): UTF-32 / UTF-16 by mark, UTF-8 by mark or validity, else ISO-8859-1."""
    h = F.hex(F.substr(content, F.lit(1), F.lit(4)))
    utf32 = h.isin("FFFE0000", "0000FEFF")
    utf16 = F.substr(h, F.lit(1), F.lit(4)).isin("FFFE", "FEFF")
    bom8 = F.substr(h, F.lit(1), F.lit(6)) == "EFBBBF"
    enc = (F.when(utf32, F.lit("UTF-32")).when(utf16, F.lit("UTF-16"))
           .when(bom8 | _valid_utf8_head(content), F.lit("UTF-8"))
           .otherwise(F.lit("ISO-8859-1")))
    return enc, (utf32 | utf16 | bom8)


_CHARSETS = {"UTF8": "UTF-8", "UTF-8": "UTF-8", "ASCII": "UTF-8", "US-ASCII": "UTF-8",
             "UTF-8-SIG": "UTF-8", "LATIN1": "ISO-8859-1", "LATIN-1": "ISO-8859-1",
             "ISO-8859-1": "ISO-8859-1", "UTF-16": "UTF-16", "UTF16": "UTF-16",
             "UTF-32": "UTF-32", "UTF32": "UTF-32"}


def normalise_charset(name: str) -> str:
    """Canonical charset name; ASCII and UTF-8-SIG read as UTF-8."""
    return _CHARSETS.get(name.upper().replace("_", "-"), name)


def _strip_utf8_bom(content: Column) -> Column:
    return F.when(F.hex(F.substr(content, F.lit(1), F.lit(3))) == "EFBBBF",
                  F.substr(content, F.lit(4), F.octet_length(content))).otherwise(content)


def decode_expr(content: Column, encoding: Column | str) -> Column:
    """Text of ``content`` in ``encoding``; invalid bytes become U+FFFD, marks dropped.

    Build it inside :func:`replacing_decoder` so ``decode`` replaces rather
    than fails on malformed UTF-16 or UTF-32 input.
    """
    utf8 = F.make_valid_utf8(_strip_utf8_bom(content).cast("string"))
    if isinstance(encoding, str):
        enc = normalise_charset(encoding)
        if enc == "UTF-8":
            return utf8
        return F.decode(content, enc)
    return (F.when(encoding == "UTF-8", utf8)
            .when(encoding == "ISO-8859-1", F.decode(content, "ISO-8859-1"))
            .when(encoding == "UTF-16", F.decode(content, "UTF-16"))
            .when(encoding == "UTF-32", F.decode(content, "UTF-32")))


@contextmanager
def replacing_decoder(spark: SparkSession) -> Iterator[None]:
    """Analyse plans built inside with ``decode`` replacing malformed input.

    The setting is captured in the analysed expressions, so it is restored on
    exit without changing how the plan later runs.
    """
    key = "spark.sql.legacy.codingErrorAction"
    old = spark.conf.get(key, "false")
    spark.conf.set(key, "true")
    try:
        yield
    finally:
        spark.conf.set(key, old)


def first_line(text: Column) -> Column:
    """Text up to the first LF, without a trailing CR."""
    line = F.substring_index(text, "\n", 1)
    return F.when(line.endswith("\r"), F.substr(line, F.lit(1), F.length(line) - 1)).otherwise(line)


def _outside_quotes(text: Column) -> Column:
    segs = F.split(text, '"', -1)
    return F.array_join(F.filter(segs, lambda s, i: i % 2 == 0), "")


def detect_delimiter(text: Column) -> Column:
    """struct(delimiter, hits): the candidate occurring most in the first line outside quotes."""
    outside = _outside_quotes(first_line(text))
    n = F.length(outside)
    cands = [F.struct((n - F.length(F.replace(outside, F.lit(d), F.lit("")))).cast("int").alias("hits"),
                      F.lit(-i).alias("rank"), F.lit(d).alias("delimiter"))
             for i, d in enumerate(DELIMITERS)]
    best = F.greatest(*cands)
    return F.struct(best["delimiter"].alias("delimiter"), best["hits"].alias("hits"))


# ---------------------------------------------------------------------------
# Records and fields
# ---------------------------------------------------------------------------

def _field(delimiter: Column) -> Column:
    """Pattern of one stored field: a quoted part if it starts with a quote, then text up to delimiter or line end."""
    return F.concat(F.lit(r'(?:"[^"]*+(?:""[^"]*+)*+(?:"|\z))?+(?:[^\Q'), delimiter, F.lit(r'\E\r\n]++|\r(?!\n))*+'))


def split_records(text: Column, delimiter: Column | str) -> Column:
    """Array of records as stored, quotes still in place.

    LF or CRLF outside quotes ends a record; a final line end adds no record.
    """
    d = F.lit(delimiter) if isinstance(delimiter, str) else delimiter
    pattern = F.concat(F.lit(r"\r?\n("), _field(d), F.lit(r"(?:\Q"), d, F.lit(r"\E"), _field(d), F.lit(")*+)"))
    recs = F.regexp_extract_all(F.concat(F.lit("\n"), text), pattern, F.lit(1))
    n = F.size(recs)
    return F.when((n > 1) & (F.element_at(recs, -1) == F.lit("")),
                  F.slice(recs, F.lit(1), n - 1)).otherwise(recs)


def stored_fields(record: Column, delimiter: Column | str) -> Column:
    """Array of a record's fields as stored, quotes still in place."""
    d = F.lit(delimiter) if isinstance(delimiter, str) else delimiter
    return F.regexp_extract_all(F.concat(d, record), F.concat(F.lit(r"\Q"), d, F.lit(r"\E("), _field(d), F.lit(")")), F.lit(1))


def unquote(field: Column) -> Column:
    """Field text without the quotes around it, and doubled quotes inside them made single.

    Only a quote at the start of a field opens quoting; any other is text.
    """
    pattern = r'(?s)\A"([^"]*+(?:""[^"]*+)*+)"?+(.*)\z'
    quoted = F.concat(F.replace(F.regexp_extract(field, pattern, 1), F.lit('""'), F.lit('"')),
                      F.regexp_extract(field, pattern, 2))
    return F.when(field.startswith('"'), quoted).otherwise(field)


def split_fields(record: Column, delimiter: Column | str, empty_as_null: bool = True) -> Column:
    """Array of a record's field values (unquoted); empty values null by default."""
    values = F.transform(stored_fields(record, delimiter), unquote)
    if empty_as_null:
        return F.transform(values, lambda v: F.when(v != F.lit(""), v))
    return values


def spread_files(spark: SparkSession, files: DataFrame) -> DataFrame:
    """Deal files out by id: each row is a whole file, and parsing it is the heavy step."""
    return files.repartition("file_id")


def parse(spark: SparkSession, files: DataFrame, encoding: str | None = None,
          delimiter: str | None = None) -> DataFrame:
    """Admitted files with their dialect and records.

    Columns: file_id, encoding, has_bom, delimiter, hits, records (array of
    stored records, header first).  A fixed ``encoding`` / ``delimiter``
    overrides detection.
    """
    with replacing_decoder(spark):
        base = spread_files(spark, admitted(files))
        enc, bom = detect_encoding(F.col("content"))
        step = base.select("file_id", "content", enc.alias("encoding"), bom.alias("has_bom"))
        if encoding is not None:
            step = step.withColumn("encoding", F.lit(normalise_charset(encoding)))
        text = step.select("file_id", "encoding", "has_bom",
                           decode_expr(F.col("content"), encoding if encoding is not None
                                       else F.col("encoding")).alias("text"))
    if delimiter is not None:
        dl = text.select("*", F.lit(delimiter).alias("delimiter"),
                         F.lit(None).cast("int").alias("hits"))
    else:
        det = detect_delimiter(F.col("text"))
        dl = text.select("*", det["delimiter"].alias("delimiter"), det["hits"].alias("hits"))
    return dl.select("file_id", "encoding", "has_bom", "delimiter", "hits",
                     once_per_row(split_records(F.col("text"), F.col("delimiter"))).alias("records"))


def once_per_row(c: Column) -> Column:
    """Evaluate a per-file expression once per input row.

    Whole-stage code generation defers a projected column until its first use;
    when that use sits inside an explode loop, the whole-file split would run
    again for every record.  Projections evaluate non-deterministic columns
    eagerly, and a guard on the partition id (always true) makes it so.
    """
    return F.when(F.spark_partition_id() >= 0, c)


def field_rows(parsed: DataFrame) -> DataFrame:
    """One row per field: file_id, record_no (0 = header), field_no (1-based), value."""
    recs = parsed.select("file_id", "delimiter", F.posexplode("records").alias("record_no", "rec"))
    return recs.select("file_id", F.col("record_no").cast("bigint"),
                       F.posexplode(split_fields(F.col("rec"), F.col("delimiter"))).alias("field_no", "value")
                       ).select("file_id", "record_no", (F.col("field_no") + 1).cast("int").alias("field_no"),
                                "value")


def record_rows(parsed: DataFrame) -> DataFrame:
    """One row per data record: file_id, record_no (1-based), header, fields."""
    withhead = parsed.select("file_id", "delimiter", "encoding",
                             split_fields(F.col("records")[0], F.col("delimiter"), empty_as_null=False).alias("header"),
                             "records")
    recs = withhead.select("file_id", "delimiter", "header", F.posexplode("records").alias("record_no", "rec"))
    return recs.where(F.col("record_no") > 0).select(
        "file_id", F.col("record_no").cast("bigint"), "header",
        split_fields(F.col("rec"), F.col("delimiter")).alias("fields"))


def align_by_header(records: DataFrame, columns: Sequence[str] = FEED_NAMES) -> DataFrame:
    """Raw text columns matched to header names exactly; missing ones null."""
    def pick(name: str) -> Column:
        pos = F.array_position(F.col("header"), F.lit(name)).cast("int")
        return F.when(pos > 0, F.try_element_at(F.col("fields"), pos)).alias(name)
    return records.select("file_id", "record_no", *[pick(c) for c in columns])


def load_auto(spark: SparkSession, files: DataFrame) -> DataFrame:
    """Every admitted file read with its own detected dialect, as raw text columns.

    Refused files are reported: file_id, path and reason go to a table whose place is logged.
    """
    refused = new_work_dir(spark, "refused-files")
    admission(files).where(F.col("status") != ADMITTED).write.parquet(refused)
    log.warning("%d files refused, with reasons in %s", spark.read.parquet(refused).count(), refused)
    return align_by_header(record_rows(parse(spark, files)))
