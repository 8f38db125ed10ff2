"""Delimited files on disk: guards, dialect detection and Spark's CSV reader."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from rowgate.sources import delimited as D

# Made-up file contents: the same rows in several dialects and encodings.
TEXT = 'id,name,amount\n1,"Café, ""Central""",3.5\n2,"multi\nline",4\n'
ROWS = [("1", 'Café, "Central"', "3.5"), ("2", "multi\nline", "4")]


def _write(folder, name, data):
    p = os.path.join(folder, name)
    with open(p, "wb") as f:
        f.write(data)
    return p


def test_dialects_read_to_equal_tables(spark, workdir):
    variants = {
        "comma.csv": TEXT.encode(),
        "bom.csv": b"\xef\xbb\xbf" + TEXT.encode(),
        "latin.CSV": TEXT.encode("latin-1"),
        "u16.csv": TEXT.encode("utf-16"),
        "u32.csv": TEXT.encode("utf-32"),
        "semi.csv": TEXT.replace(",", ";").replace('Café; ""Central""', 'Café, ""Central""').encode(),
        "pipe.csv.csv": TEXT.replace(",", "|").replace('Café| ""Central""', 'Café, ""Central""').encode(),
    }
    for name, data in variants.items():
        _write(workdir, name, data)
    prof = {os.path.basename(r["path"]): r for r in D.profile_paths(spark, [workdir]).collect()}
    assert prof["u16.csv"]["encoding"] == "UTF-16" and prof["u32.csv"]["encoding"] == "UTF-32"
    assert prof["latin.CSV"]["encoding"] == "ISO-8859-1"
    assert prof["semi.csv"]["delimiter"] == ";" and prof["pipe.csv.csv"]["delimiter"] == "|"
    assert all(list(r["header"]) == ["id", "name", "amount"] for r in prof.values())
    df = D.load_csv_auto(spark, [workdir])
    got = sorted(tuple(r) for r in df.select("id", "name", "amount").collect())
    assert got == sorted(ROWS * len(variants))


def test_reordered_header_aligns_by_name(spark, workdir):
    _write(workdir, "a.csv", b"x,y\n1,2\n")
    _write(workdir, "b.csv", b"y,x\n3,4\n")
    got = sorted(tuple(r) for r in D.load_csv_auto(spark, [workdir]).select("x", "y").collect())
    assert got == [("1", "2"), ("4", "3")]


def test_headers_align_by_name_beyond_their_first_bytes_and_lines(spark, workdir):
    # Made-up wide headers and names with line breaks; only the last columns change places.
    wide = ",".join(f"column_{k:05}" for k in range(1_000))
    zeros = ",".join("0" * 1_000)
    for folder, first, value, sep in (("wide", wide, zeros, ","), ("lines", '"net\nof ""tax"""', "0", ";")):
        os.makedirs(src := os.path.join(workdir, folder))
        _write(src, "a.csv", f"{first}{sep}x{sep}y\n{value}{sep}1{sep}2\n".encode())
        _write(src, "b.csv", f"{first}{sep}y{sep}x\n{value}{sep}4{sep}3\n".encode())
        _write(src, "c.csv", f"{first}{sep}y{sep}x\r\n{value}{sep}6{sep}5\r\n".encode())
        got = sorted(tuple(r) for r in D.load_csv_auto(spark, [src]).select("x", "y").collect())
        assert got == [("1", "2"), ("3", "4"), ("5", "6")], folder


def test_guards_in_loader_order(spark, workdir):
    empty_txt = _write(workdir, "e.txt", b"")
    txt = _write(workdir, "t.txt", b"a\n1\n")
    empty_csv = _write(workdir, "e.csv", b"")
    with pytest.raises(FileNotFoundError):
        D.load_csv(spark, os.path.join(workdir, "nope.csv"))
    for p in (empty_csv, empty_txt):
        with pytest.raises(ValueError, match="empty"):
            D.load_csv(spark, p)
    with pytest.raises(ValueError, match="csv"):
        D.load_csv(spark, txt)


def test_typed_load_and_header_only(spark, workdir):
    p = _write(workdir, "typed.csv", b"k,n,d\na,1,2.5\nb,2,\n")
    df = D.load_csv(spark, p)
    assert dict(df.dtypes) == {"k": "string", "n": "int", "d": "double"}
    h = _write(workdir, "head.csv", b"k,n\n")
    only = D.load_csv(spark, h, infer_schema=False)
    assert only.columns == ["k", "n"] and only.count() == 0


def test_one_type_for_all_files(spark, workdir):
    _write(workdir, "a.csv", b"k,n,d,x\n1,1,2021-01-02,1\n2,,2021-01-03,\n")
    _write(workdir, "b.csv", b"k;n;d;e\nabc;2.5;2021-02-03;\n")
    df = D.load_csv_auto(spark, [workdir], infer_schema=True)
    assert dict(df.dtypes) == {"k": "string", "n": "double", "d": "date", "x": "int", "e": "string"}
    assert sorted((r.k, r.n) for r in df.where("n IS NOT NULL").collect()) == [("1", 1.0), ("abc", 2.5)]


def test_large_files_are_read_in_many_tasks_unless_records_span_lines(spark, workdir):
    for name, last, tasks in (("plain", '9,"a, ""b"""\r\n', 3), ("breaks", '9,"a\nb"\r\n', 1)):
        os.makedirs(src := os.path.join(workdir, name))
        _write(src, "big.csv", b"\xef\xbb\xbfk,v\r\n" + b"".join(b"%d,text\r\n" % k for k in range(60_000)) + last.encode())
        old = spark.conf.get("spark.sql.files.maxPartitionBytes")
        spark.conf.set("spark.sql.files.maxPartitionBytes", "200k")
        try:
            df = D.load_csv_auto(spark, [src], large_bytes=100_000)
            assert df.select(F.spark_partition_id()).distinct().count() >= tasks
            assert (df.select(F.spark_partition_id()).distinct().count() == 1) == (tasks == 1)
            assert df.columns == ["k", "v"] and df.count() == 60_001 and df.where("v = 'text'").count() == 60_000
        finally:
            spark.conf.set("spark.sql.files.maxPartitionBytes", old)
