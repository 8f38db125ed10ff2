"""Routing of hand-made sales rows: one row per case of the classic and strict splits.

All rows below are made up for the test.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from rowgate.functions import rules as R
from rowgate.operators import validate as V

SCHEMA = ("invoice_and_item_number string, date string, store_location string, "
          "sale_dollars double, bottles_sold int")
P = "POINT (1 1)"
# (key, date, location, amount, bottles, compat side, strict side)
CASES = [
    ("E-01", "2021-03-01", P, 10.0, 2, "good", "good"),
    ("E-02", "2021-03-01", P, 0.0, 1, "good", "good"),
    ("E-03", "2021-03-01", None, 10.0, 2, "bad", "bad"),
    ("E-04", "03/01/2021", P, 10.0, 2, "bad", "bad"),
    ("E-05", "2021-13-45", P, 10.0, 2, "good", "good"),
    ("E-06", "2021-03-01", P, -0.01, 2, "bad", "bad"),
    ("E-07", "2021-03-01", P, 10.0, 0, "bad", "bad"),
    ("E-08", None, P, None, None, "good", "good"),
    ("E-09", "2021-03-01", P, 10.0, 2, "good", "bad"),
    ("E-09", "2021-03-01", P, 20.0, 4, "good", "bad"),
    ("E-10", "2021-03-01", P, 10.0, 2, "good", "bad"),
    ("E-10", "2021-03-01", P, 10.0, 2, "lost", "bad"),
    (None, "2021-03-01", P, 10.0, 2, "bad", "bad"),
    ("E-11", "2021-03-01", None, None, 0, "bad", "bad"),
    ("E-12", "2021-03-01", P, float("nan"), 2, "good", "good"),
]


def _df(spark, rows):
    return spark.createDataFrame([r[:5] for r in rows], SCHEMA)


def test_compat_split_counts(spark):
    s = V.split_compat(_df(spark, CASES), R.sales_checks())
    assert s.good.count() == 8
    assert s.bad.count() == 6
    assert sorted(s.failed) == sorted(["check_store_location", "check_unique_invoice",
                                       "check_date_format", "check_sale_dollars", "check_bottles_sold"])


def test_strict_split_counts_and_no_loss(spark):
    s = V.split_strict(_df(spark, CASES), R.sales_strict_rules())
    assert s.good.count() == 5
    assert s.bad.count() == 10


def test_strict_reasons_are_ordered(spark):
    tagged = V.tag(_df(spark, CASES), R.sales_strict_rules())
    got = {(r[0], tuple(r[1])) for r in tagged.where(F.col("invoice_and_item_number") == "E-11")
           .select("invoice_and_item_number", "failed_rules").collect()}
    assert got == {("E-11", ("check_store_location", "check_bottles_sold"))}


def test_all_pass_keeps_copies_and_bad_is_empty(spark):
    rows = [CASES[0], CASES[12], CASES[12]]
    s = V.split_compat(_df(spark, rows), R.sales_checks())
    assert s.failed == []
    assert s.good.count() == 3
    assert s.bad.count() == 0


def test_null_key_alone_passes_uniqueness(spark):
    s = V.split_compat(_df(spark, [CASES[0], CASES[12]]), R.sales_checks())
    assert s.good.count() == 2
    st = V.split_strict(_df(spark, [CASES[0], CASES[12]]), R.sales_strict_rules())
    assert st.good.count() == 1


def test_only_bad_row_leaves_good_empty(spark):
    s = V.split_compat(_df(spark, [CASES[2]]), R.sales_checks())
    assert s.good.count() == 0 and s.bad.count() == 1


def test_empty_input_passes_with_zero_counts(spark):
    rep = V.report(spark.createDataFrame([], SCHEMA), R.sales_checks()).collect()
    assert [r["ordinal"] for r in rep] == [1, 2, 3, 4, 5]
    assert all(r["passed"] and r["violations"] == 0 and r["checked_rows"] == 0 for r in rep)


def test_trailing_line_break_breaks_date_shape(spark):
    df = spark.createDataFrame([("K", "2021-03-01\n", P, 1.0, 1), ("L", " 2021-03-01", P, 1.0, 1)], SCHEMA)
    rep = V.report(df, [R.matches("date", R.DATE_SHAPE, "d")]).first()
    assert rep["violations"] == 2


def test_text_range_rule_treats_junk_as_violation(spark):
    df = spark.createDataFrame([("1.5",), ("abc",), (None,), ("-2",)], "v string")
    rep = V.report(df, [R.between("v", lo=0, name="v", cast_text=True)]).first()
    assert rep["violations"] == 2


def test_strict_output_revalidates_clean(spark):
    good = V.split_strict(_df(spark, CASES), R.sales_strict_rules()).good
    again = V.split_strict(good, R.sales_strict_rules())
    assert again.bad.count() == 0


@pytest.mark.parametrize("parts", [1, 3, 7])
def test_routing_does_not_depend_on_partitioning(spark, parts):
    base = V.tag(_df(spark, CASES), R.sales_strict_rules()).collect()
    other = V.tag(_df(spark, CASES).repartition(parts), R.sales_strict_rules()).collect()
    key = lambda r: repr(tuple(r))
    assert sorted(map(key, base)) == sorted(map(key, other))


def test_row_local_rules_need_no_shuffle_or_python(spark):
    df = _df(spark, CASES)
    plan = df.where(V.routing_condition(R.sales_row_tests()))._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "Python" not in plan
