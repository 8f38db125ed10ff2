"""Large delimited files in which every line is one record.

A file that lies whole in one row would be parsed by one task. Here that task only cuts it at line ends, into
chunks that know the number of their first record, and the chunks are dealt over all tasks for decoding,
splitting and everything after. Dialects are detected and fields aligned as for landed files, but a quoted field
cannot hold a line break: every LF or CRLF ends a record.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowgate.sources import landing as L

CHUNK_BYTES = 1 << 20

_CHUNKS = pa.schema([("file_id", pa.int64()), ("encoding", pa.string()), ("header", pa.binary()),
                     ("first_record", pa.int64()), ("records", pa.int64()), ("lines", pa.binary())])
#: Encodings whose line ends are single bytes, and how the others are read.
_BYTE_ENCODINGS = ("UTF-8", "ISO-8859-1")


def _line_end(content: memoryview, at: int) -> int:
    """Position of the first line feed from ``at`` on, or the end of the file."""
    while at < len(content):
        found = bytes(content[at:at + (1 << 16)]).find(b"\n")
        if found >= 0:
            return at + found
        at += 1 << 16
    return len(content)


def cut(content: memoryview, chunk_bytes: int) -> Iterator[tuple[int, bytes]]:
    """Number of the first line (0: the header, which stands alone) and lines without the last line end."""
    at = number = 0
    while at < len(content):
        end = _line_end(content, at if number == 0 else min(at + chunk_bytes, len(content)) - 1)
        lines = bytes(content[at:end])
        if end < len(content):
            lines = lines.removesuffix(b"\r")
        yield number, lines
        number += lines.count(b"\n") + 1
        at = end + 1


def cut_files(files: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Chunks of whole lines of every admitted file, dealt over all tasks.

    Columns: file_id, encoding, delimiter, header (field names), first_record (from 1), records and lines (text).
    A file with nothing after its header has no chunk.
    """
    def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                file_id, encoding = batch.column("file_id")[k].as_py(), batch.column("encoding")[k].as_py()
                content = memoryview(batch.column("content")[k].as_buffer())
                if encoding not in _BYTE_ENCODINGS:
                    content, encoding = memoryview(bytes(content).decode(encoding, "replace").encode()), "UTF-8"
                if encoding == "UTF-8" and bytes(content[:3]) == b"\xef\xbb\xbf":
                    content = content[3:]
                header = b""
                for first, lines in cut(content, chunk_bytes):
                    if first == 0:
                        header = lines
                        continue
                    row = file_id, encoding, header, first, lines.count(b"\n") + 1, lines
                    yield pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(row, _CHUNKS, strict=True)], schema=_CHUNKS)

    encoding, _ = L.detect_encoding(F.col("content"))
    parts = L.admitted(files).select("file_id", encoding.alias("encoding"), "content").mapInArrow(
        chunks, "file_id long, encoding string, header binary, first_record long, records long, lines binary")

    def text(c: str):
        return F.when(F.col("encoding") == "UTF-8", F.make_valid_utf8(F.col(c).cast("string"))).otherwise(F.decode(c, "ISO-8859-1"))
    # A stated number of tasks: chunks are small, but parsing them is the heavy step, so tasks are not to be merged.
    tasks = int(files.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (parts.repartition(tasks, "file_id", "first_record").withColumn("header", text("header")).withColumn("lines", text("lines"))
            .withColumn("delimiter", L.detect_delimiter(F.col("header"))["delimiter"])
            .withColumn("header", L.split_fields(F.col("header"), F.col("delimiter"), empty_as_null=False)))


def records(chunks: DataFrame) -> DataFrame:
    """Raw text columns of every record of the chunks, aligned by header name: file_id, record_no and the feed columns."""
    lines = chunks.select("file_id", "first_record", "delimiter", "header", F.posexplode(L.once_per_row(F.split("lines", "\r?\n"))).alias("place", "line"))
    return L.align_by_header(lines.select(
        "file_id", (F.col("first_record") + F.col("place")).alias("record_no"), "header", L.split_fields(F.col("line"), F.col("delimiter")).alias("fields")))
