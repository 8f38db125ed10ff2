"""Landing files: admission, dialect detection and parsing against a plain-Python reader."""

from __future__ import annotations

import csv
import datetime as dt
import io

import duckdb
import pytest
from pyspark.sql import functions as F

from rowgate.jobs import landing as J
from rowgate.sources import landing as L
from tests import landing_bruteforce as B

SCHEMA = "file_id bigint, path string, size_bytes bigint, modified_at timestamp, batch_id bigint, content binary"


def _files(spark, items):
    now = dt.datetime(2024, 1, 1)
    rows = [(i, p, None if c is None else len(c), now, 1, None if c is None else bytearray(c))
            for i, (p, c) in enumerate(items, start=1)]
    return spark.createDataFrame(rows, SCHEMA)


def _stored(d):
    return duckdb.connect().execute(
        f"select file_id, path, content from '{d}/landing_files.parquet'").fetchall()


@pytest.fixture(params=["sf0.01", "odd"])
def tables(request, sf001, odd_dir):
    return sf001 if request.param == "sf0.01" else odd_dir


def test_admission_order(spark):
    files = _files(spark, [("a.csv", None), ("b.csv", b""), ("c.txt", b""), ("d.txt", b"x"),
                           ("DATA.CSV", b"x"), ("e.csv.csv", b"x")])
    got = [r["status"] for r in L.admission(files).orderBy("file_id").collect()]
    assert got == ["missing", "empty", "empty", "unsupported", "admitted", "admitted"]


def test_encoding_and_delimiter_match_plain_reader(spark, tables):
    ok = [(f, bytes(c)) for f, p, c in _stored(tables) if B.status(c, p) == "admitted"]
    enc = sorted(tuple(r) for r in J.file_detect_encoding(spark, tables).collect())
    assert enc == sorted((f,) + B.encoding(c) for f, c in ok)
    dl = sorted(tuple(r) for r in J.file_detect_delimiter(spark, tables).collect())
    assert dl == sorted((f,) + B.delimiter(B.decode(c, B.encoding(c)[0])) for f, c in ok)


@pytest.mark.parametrize("name,enc,sep", [("csv_scan", "UTF-8", ","),
                                          ("csv_scan_encoding", "ISO-8859-1", ","),
                                          ("csv_scan_delimiter", "UTF-8", ";")])
def test_fixed_dialect_scans_match_plain_reader(spark, tables, name, enc, sep):
    ok = [(f, bytes(c)) for f, p, c in _stored(tables) if B.status(c, p) == "admitted"]
    want = [(f, rn, fn, v) for f, c in ok for rn, rec in enumerate(B.parse_file(c, enc, sep))
            for fn, v in enumerate(rec, start=1)]
    got = [tuple(r) for r in getattr(J, name)(spark, tables).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)


def test_load_auto_matches_plain_reader(spark, tables):
    ok = [(f, bytes(c)) for f, p, c in _stored(tables) if B.status(c, p) == "admitted"]
    want = [r for f, c in ok for r in B.load_auto_rows(f, c)]
    got = [tuple(r) for r in J.csv_load_auto(spark, tables).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)


def test_ragged_and_manifest_counts(spark, tables):
    stored = _stored(tables)
    ok = {f: B.parse_file(bytes(c)) for f, p, c in stored if B.status(c, p) == "admitted"}
    rag = {r["file_id"]: r for r in J.ragged_row_report(spark, tables).collect()}
    for f, recs in ok.items():
        h = len(recs[0])
        assert rag[f]["header_fields"] == h
        assert rag[f]["records"] == len(recs) - 1
        assert rag[f]["short_records"] == sum(1 for r in recs[1:] if len(r) < h)
        assert rag[f]["long_records"] == sum(1 for r in recs[1:] if len(r) > h)
    man = {r["file_id"]: r for r in J.file_profile_manifest(spark, tables).collect()}
    assert set(man) == {f for f, _, _ in stored}
    for f, p, c in stored:
        assert man[f]["status"] == B.status(c, p)
        if f in ok:
            assert man[f]["records"] == len(ok[f]) - 1
        else:
            assert man[f]["encoding"] is None and man[f]["records"] is None


def test_header_drift_matches_plain_reader(spark, tables):
    stored = _stored(tables)
    got = {r["file_id"]: r for r in J.header_drift_report(spark, tables).collect()}
    for f, p, c in stored:
        if B.status(c, p) != "admitted":
            continue
        header = [h if h is not None else "" for h in B.parse_file(bytes(c))[0]]
        present = [x for x in B.FEED if x in header]
        pos = [header.index(x) for x in present]
        assert got[f]["missing_columns"] == [x for x in B.FEED if x not in header]
        assert got[f]["extra_columns"] == [x for x in header if x not in B.FEED]
        assert got[f]["reordered"] == (pos != sorted(pos))


def _infer(values):
    vals = [v for v in values if v not in (None, "")]
    if not vals:
        return "string"
    import re
    def is_int(v, bits):
        return re.fullmatch(r"[+-]?[0-9]+", v) is not None and -(2 ** (bits - 1)) <= int(v) < 2 ** (bits - 1)
    if all(is_int(v, 32) for v in vals):
        return "int"
    if all(is_int(v, 64) for v in vals):
        return "bigint"
    num = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN|[+-]?Infinity"
    if all(re.fullmatch(num, v) for v in vals):
        return "double"
    def is_date(v):
        if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", v):
            return False
        try:
            dt.date.fromisoformat(v)
            return True
        except ValueError:
            return False
    if all(is_date(v) for v in vals):
        return "date"
    if all(v.lower() in ("true", "false") for v in vals):
        return "boolean"
    return "string"


def test_inferred_types_match_plain_rules(spark, tables):
    stored = _stored(tables)
    want = []
    for f, p, c in stored:
        if B.status(c, p) != "admitted":
            continue
        recs = B.parse_file(bytes(c))
        header = recs[0]
        for i, name in enumerate(header):
            col = [r[i] if i < len(r) else None for r in recs[1:]]
            want.append((f, i + 1, name if name is not None else "", _infer(col)))
    got = [tuple(r) for r in J.csv_infer_schema(spark, tables).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)


# Made-up file contents for the dialect and encoding cases below.
HEADER = "id,name,amount\n"
BODY = '1,"Café, ""Central""",3.5\n2,"multi\nline",4\n'


def _texts(spark, items):
    files = _files(spark, items)
    return {r["file_id"]: tuple(tuple(x) for x in r["rows"]) for r in L.record_rows(L.parse(spark, files))
            .groupBy("file_id").agg(F.sort_array(F.collect_list(F.struct("record_no", "fields"))).alias("rows"))
            .select("file_id", F.transform("rows", lambda s: s["fields"]).alias("rows")).collect()}


def test_dialects_and_encodings_give_equal_tables(spark):
    text = HEADER + BODY
    variants = [
        ("utf8.csv", text.encode("utf-8")),
        ("bom.csv", b"\xef\xbb\xbf" + text.encode("utf-8")),
        ("latin.csv", text.encode("latin-1")),
        ("u16.csv", text.encode("utf-16")),
        ("u32.csv", text.encode("utf-32")),
        ("crlf.csv", text.replace("\n", "\r\n").replace("multi\r\nline", "multi\nline").encode("utf-8")),
        ("semi.csv", text.replace(",", ";").replace('Café; ""Central""', 'Café, ""Central""').encode()),
        ("tab.csv", text.replace(",", "\t").replace('Café\t ""Central""', 'Café, ""Central""').encode()),
    ]
    got = _texts(spark, variants)
    expected = (("1", 'Café, "Central"', "3.5"), ("2", "multi\nline", "4"))
    for fid in got:
        assert got[fid] == expected, (variants[fid - 1][0], got[fid])


def test_ascii_head_then_accents_stays_utf8(spark):
    head = ("a,b\n" + "x,y\n" * 3000).encode()
    body = "été,ü\n".encode("utf-8")
    files = _files(spark, [("long.csv", head + body)])
    enc = L.detect_encoding(F.col("content"))[0]
    assert files.select(enc).first()[0] == "UTF-8"
    rows = L.record_rows(L.parse(spark, files)).orderBy(F.desc("record_no")).first()
    assert list(rows["fields"]) == ["été", "ü"]


@pytest.mark.parametrize("char,pad_len", [("é", 9_999), ("€", 9_998), ("€", 9_999)])
def test_character_cut_at_head_boundary_is_still_utf8(spark, char, pad_len):
    pad = b"a,b\n" + b"x" * (pad_len - 5) + b","
    assert len(pad) == pad_len
    files = _files(spark, [("cut.csv", pad + (char + "\n").encode("utf-8"))])
    assert files.select(L.detect_encoding(F.col("content"))[0]).first()[0] == "UTF-8"


def test_invalid_bytes_pick_latin1(spark):
    files = _files(spark, [("l.csv", "a,b\ndéjà,1\n".encode("latin-1"))])
    assert files.select(L.detect_encoding(F.col("content"))[0]).first()[0] == "ISO-8859-1"


def test_delimiter_detection_cases(spark):
    files = _files(spark, [("one.csv", b"amount\n1\n"), ("pipe.csv", b"store name|city name\nA|B\n"),
                           ("quoted.csv", b'"a;b";c;d,e\n')])
    got = [tuple(r) for r in L.parse(spark, files).orderBy("file_id").select("delimiter", "hits").collect()]
    assert got == [(",", 0), ("|", 1), (";", 2)]


def test_header_only_and_blank_lines(spark):
    files = _files(spark, [("h.csv", b"a,b\n"), ("blank.csv", b"a,b\n\n1,2\n")])
    recs = {r["file_id"]: r for r in L.parse(spark, files).select("file_id", F.size("records").alias("n")).collect()}
    assert recs[1]["n"] == 1
    assert recs[2]["n"] == 3
    fields = L.field_rows(L.parse(spark, files)).where("file_id = 2 AND record_no = 1").collect()
    assert [(r["field_no"], r["value"]) for r in fields] == [(1, None)]


def test_reordered_headers_align_by_name(spark):
    a = "invoice_and_item_number,date\nK1,2024-01-01\n".encode()
    b = "date,invoice_and_item_number\n2024-01-02,K2\n".encode()
    got = sorted((r["invoice_and_item_number"], r["date"]) for r in
                 L.load_auto(spark, _files(spark, [("a.csv", a), ("b.csv", b)])).collect())
    assert got == [("K1", "2024-01-01"), ("K2", "2024-01-02")]


def test_stored_files_read_as_the_csv_module_reads_them(spark, tables):
    csv.field_size_limit(1 << 30)
    for name, enc, sep in (("csv_scan", "UTF-8", ","), ("csv_scan_encoding", "ISO-8859-1", ","), ("csv_scan_delimiter", "UTF-8", ";")):
        want = [(f, rn, fn, v or None) for f, p, c in _stored(tables) if B.status(c, p) == "admitted"
                for rn, rec in enumerate(csv.reader(io.StringIO(B.decode(bytes(c), enc), newline=""), delimiter=sep))
                for fn, v in enumerate(rec or [""], start=1)]
        assert sorted(map(tuple, getattr(J, name)(spark, tables).collect()), key=repr) == sorted(want, key=repr)


def test_quotes_inside_fields_and_private_characters_are_text(spark):
    # Invented records: an inch sign, a private-use character, text after a closing quote, an open quote at the end.
    made = 'a,b\r\n5" pipe,x\ue000y\n"q ""z""\n,"tail,\ue001\n"","open\n'.encode()
    got = L.field_rows(L.parse(spark, _files(spark, [("made.csv", made)]))).orderBy("record_no", "field_no").collect()
    assert [(r["record_no"], r["value"]) for r in got] == [
        (0, "a"), (0, "b"), (1, '5" pipe'), (1, "x\ue000y"), (2, 'q "z"\n,tail'), (2, "\ue001"), (3, None), (3, "open\n")]


def test_long_quoted_field(spark):
    long = 'line ""x""\n' * 200_000
    made = f'a,b\n1,"{long}"\n2,c\n'.encode()
    got = L.field_rows(L.parse(spark, _files(spark, [("long.csv", made)]))).where("record_no > 0").orderBy("record_no", "field_no").collect()
    assert [r["value"] for r in got] == ["1", long.replace('""', '"'), "2", "c"]
