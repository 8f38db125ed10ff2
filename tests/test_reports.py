"""Reports without reference SQL, checked by brute force over the stored rows."""

from __future__ import annotations

from rowgate.jobs import checks, publish, reports
from rowgate.schema import LINE_COLUMNS
from rowgate.sources.tables import read_table


def test_latest_version_per_key(spark, odd_dir):
    rows = read_table(spark, odd_dir, "invoice_lines").collect()
    best = {}
    for r in rows:
        k = r["invoice_and_item_number"]
        if k is None:
            continue
        rank = (r["loaded_at"], r["batch_id"])
        if k not in best or rank > best[k]:
            best[k] = rank
    got = reports.latest_version_per_key(spark, odd_dir).collect()
    assert len(got) == len(best)
    assert {r["invoice_and_item_number"]: (r["loaded_at"], r["batch_id"]) for r in got} == best
    by_key = {}
    for r in rows:
        by_key.setdefault(r["invoice_and_item_number"], set()).add(repr(tuple(r)))
    assert all(repr(tuple(r)) in by_key[r["invoice_and_item_number"]] for r in got)


def test_schema_report_lists_stored_columns(spark, sf0001):
    got = [(r["position"], r["column_name"], r["data_type"], r["nullable"])
           for r in checks.schema_report(spark, sf0001).collect()]
    assert got == [(i, n, t, True) for i, (n, t) in enumerate(LINE_COLUMNS, start=1)]


def test_preview_is_a_sub_bag(spark, sf0001):
    got = checks.preview_rows(spark, sf0001).collect()
    rows = {repr(tuple(r)) for r in read_table(spark, sf0001, "invoice_lines").collect()}
    assert len(got) == 5 and all(repr(tuple(r)) in rows for r in got)


def test_published_table_is_listed_and_described(spark, sf0001):
    assert [r[0].upper() for r in publish.jdbc_list_tables(spark, sf0001).collect()] == [
        publish.PUBLISHED_TABLE]
    desc = publish.jdbc_describe_table(spark, sf0001).collect()
    assert [r["source_column"] for r in desc] == [n for n, _ in LINE_COLUMNS]
    assert all(r["column_name"] == r["source_column"] for r in desc)
    back = publish.jdbc_read_back(spark, sf0001).first()
    assert back["read_rows"] == back["expected_rows"] and back["missing_rows"] == back["extra_rows"] == 0


def test_point_parsing_edge_cases(spark):
    from pyspark.sql import functions as F

    from rowgate.functions.values import point_parts

    # Made-up location texts.
    rows = [("POINT (-91.5 41.25)", -91.5, 41.25), ("  point(1 2)  ", 1.0, 2.0), ("POINT ( 1 2)", None, None),
            ("POINT (1,2)", None, None), ("POINT (1 2) x", None, None), ("POINT (.5 -3.)", 0.5, -3.0)]
    df = spark.createDataFrame([(r[0],) for r in rows], "t string")
    lon, lat = point_parts(F.col("t"))
    got = [(r[0], r[1]) for r in df.select(lon, lat).collect()]
    assert got == [(r[1], r[2]) for r in rows]
