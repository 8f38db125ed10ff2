"""History exports: cutting at line ends, backfill and comparison with received lines, on files made up for the tests."""

from __future__ import annotations

import csv
import os

import pytest
from pyspark.sql import functions as F

from rowgate.plans import backfill
from rowgate.schema import FEED_COLUMNS, FEED_NAMES, LINE_SCHEMA
from rowgate.sources import line_files

FILES = "file_id long, path string, content binary"


def record(number: str | None, **other: str) -> dict[str, str]:
    """Invented text fields of a line that breaks no rule."""
    fields = {n: "7" if t != "string" else f"{n} é" for n, t in FEED_COLUMNS}
    return fields | {"invoice_and_item_number": number or "", "date": "2024-01-02", "store_location": "POINT (1 2)"} | other


def export(records: list[dict[str, str]], delimiter: str = ",", end: str = "\n", names: list[str] = FEED_NAMES) -> str:
    quoted = lambda v: '"' + v.replace('"', '""') + '"' if set(v) & {delimiter, '"'} else v
    return "".join(delimiter.join(map(quoted, row)) + end for row in [names, *([r[n] for n in names] for r in records)])


@pytest.mark.parametrize("size", [1, 37, 1 << 20])
def test_chunks_hold_whole_lines_and_know_their_numbers(size):
    for content in (b"", b"h", b"h\n", b"h\n\n", b"h\r\na\r\nbb\r\n\r\nc", b"h\n" + b"x" * 90 + b"\ny\r"):
        lines = content.replace(b"\r\n", b"\n").split(b"\n")
        lines = lines[:-1] if lines[-1] == b"" else lines
        found = {}
        for first, chunk in line_files.cut(memoryview(content), size):
            for k, line in enumerate(chunk.replace(b"\r\n", b"\n").split(b"\n")):
                found[first + k] = line
        assert found == dict(enumerate(lines))


def test_records_equal_the_csv_module(spark):
    rows = [record(f"INV-{k}", store_name=v) for k, v in enumerate(['a "b", c', "", " x ", 'say "hi"', "p|q;r\ts", "ü"] * 40)]
    texts = {1: export(rows).encode(), 2: b"\xef\xbb\xbf" + export(rows[:9], "\t", "\r\n", FEED_NAMES[::-1]).encode(), 3: export(rows[:5], ";").encode("latin-1"),
             4: export(rows[:3], "|").encode("utf-16"), 5: export([]).encode()}
    files = spark.createDataFrame([(k, f"f{k}.CSV", t) for k, t in texts.items()] + [(6, "g.txt", b"a,b"), (7, "h.csv", None), (8, "i.csv", b"")], FILES)
    chunks = line_files.cut_files(files, chunk_bytes=500)
    assert chunks.where("file_id = 1").count() > 20
    got = {(r.file_id, r.record_no): tuple(r)[2:] for r in line_files.records(chunks).collect()}
    want = {}
    for k, encoding, delimiter in ((1, "utf-8", ","), (2, "utf-8-sig", "\t"), (3, "latin-1", ";"), (4, "utf-16", "|"), (5, "utf-8", ",")):
        head, *body = csv.reader(texts[k].decode(encoding).splitlines(), delimiter=delimiter)
        want |= {(k, n): tuple(dict(zip(head, row))[c] or None for c in FEED_NAMES) for n, row in enumerate(body, 1)}
    assert got == want


def test_large_files_are_parsed_by_several_tasks(spark):
    text = export([record(f"INV-{k}") for k in range(400)]).encode()
    chunks = line_files.cut_files(spark.createDataFrame([(1, "a.csv", text)], FILES), chunk_bytes=4_000)
    used = line_files.records(chunks).select(F.spark_partition_id().alias("task")).distinct().count()
    assert used > 2


def test_backfill_adds_only_new_good_records_once(spark, workdir):
    table, quarantine = os.path.join(workdir, "published"), os.path.join(workdir, "quarantine")
    have = {n: None for n in FEED_NAMES} | {"invoice_and_item_number": "INV-1", "city": "as it was"}
    spark.createDataFrame([tuple(have.values())], landing_schema()).withColumn("origin", F.lit("feed")).write.parquet(table)
    text = export([record("INV-1"), record("INV-2"), record("INV-3", pack="12 btl"), record("INV-4"), record("INV-4"), record(None), record("INV-5", bottles_sold="0")])
    files = spark.createDataFrame([(1, "a.csv", text.encode()), (2, "b.csv", export([record("INV-6")], ";").encode()), (3, "c.txt", b"x"), (4, "d.csv", export([]).encode())], FILES)
    run = backfill.backfill_exports(spark, files, table, quarantine)
    report = {r.file_id: (r.status, r.records, r.quarantined, r.added, r.already_published) for r in run.files.collect()}
    assert report == {1: ("admitted", 7, 5, 1, 1), 2: ("admitted", 1, 0, 1, 0), 3: ("unsupported", 0, 0, 0, 0), 4: ("admitted", 0, 0, 0, 0)}
    published = {r.invoice_and_item_number: (r.origin, r.city) for r in spark.read.parquet(table).collect()}
    assert published == {"INV-1": ("feed", "as it was"), "INV-2": ("export", "city é"), "INV-6": ("export", "city é")}
    held = {r.record_no: (r.pack, r.failed_rules) for r in spark.read.parquet(quarantine).collect()}
    assert held[3] == ("12 btl", ["check_types"]) and held[4][1] == held[5][1] == ["check_unique_invoice"] and held[6][1] == ["check_invoice_not_null"]
    assert backfill.backfill_exports(spark, files, table, quarantine).added == 0
    assert spark.read.parquet(table).count() == 3


def landing_schema():
    return LINE_SCHEMA.__class__(LINE_SCHEMA.fields[:len(FEED_NAMES)])


def test_differences_are_told_by_column(spark):
    typed = lambda **o: tuple(o.get(n, "7" if t == "string" else 7.0 if t == "double" else 7) for n, t in FEED_COLUMNS)
    lines = [typed(invoice_and_item_number="A", city="x", zip_code=float("nan")), typed(invoice_and_item_number="A", city="", pack=8, zip_code=-0.0)] * 2
    plain = lambda **o: {n: "7" for n in FEED_NAMES} | o
    rows = [plain(invoice_and_item_number="A", city="x", zip_code=" NaN "), plain(invoice_and_item_number="A", city="", pack="+8", zip_code="0.0"),
            plain(invoice_and_item_number="A", city="x", pack="8", zip_code="0"), plain(invoice_and_item_number="A", city="X", pack="N/A", zip_code=""),
            plain(invoice_and_item_number="a", city="x"), plain(invoice_and_item_number="")]
    files = spark.createDataFrame([(1, "a.csv", export([*rows, rows[3]]).encode())], FILES)
    got = {r.record_no: (r.status, r.different_columns) for r in backfill.export_differences(spark, files, spark.createDataFrame(lines, landing_schema())).collect()}
    assert got == {3: ("different", []), 4: ("different", ["city", "zip_code", "pack"]), 5: ("missing", []), 7: ("different", ["city", "zip_code", "pack"])}


def test_column_types_hold_the_values_of_all_files(spark, workdir):
    a = [record("INV-1", pack="1", zip_code="5", county_number="x"), record("INV-2", pack="2", zip_code="", city="7")]
    b = [record("INV-3", pack="2.0", zip_code="NaN", city=""), record("INV-3", pack="N/A", zip_code="-0", city="")]
    files = spark.createDataFrame([(1, "a.csv", export(a).encode()), (2, "b.csv", export(b, ";").encode()), (3, "c.txt", b"x")], FILES)
    path = os.path.join(workdir, "table")
    got = {r.column_name: tuple(r) for r in backfill.load_typed(spark, files, path).collect()}
    assert [got[n][0] for n in FEED_NAMES] == list(range(1, 25))
    assert got["pack"][2:] == ("string", 4, 4, 1) and got["zip_code"][2:] == ("double", 3, 3, 1)
    assert got["city"][2:] == ("string", 2, 2, 0) and got["date"][2:] == ("date", 4, 1, 0) and got["store_number"][2:] == ("int", 4, 1, 0)
    assert spark.read.parquet(path).count() == 4 and dict(spark.read.parquet(path).dtypes)["county_number"] == "string"
