"""Laws the jobs promise, checked on made-up rows with nulls, NaN and copies."""

from __future__ import annotations

from pyspark.sql import functions as F

from rowgate.functions import rules as R
from rowgate.operators import duplicates as D
from rowgate.operators import validate as V
from rowgate.sources.tables import read_table

# Made-up rows: exact copies, copies holding NaN and nulls, and a near copy.
ROWS = [("A", 1.0, None), ("A", 1.0, None), ("B", float("nan"), 2), ("B", float("nan"), 2),
        ("C", 3.0, 3), ("C", 3.0, 4), (None, None, None), (None, None, None)]
SCHEMA = "k string, x double, n int"


def test_dedupe_twice_changes_nothing(spark, odd_dir):
    lines = read_table(spark, odd_dir, "invoice_lines")
    once = D.dedupe_exact(lines)
    twice = D.dedupe_exact(once)
    assert once.count() == twice.count()
    assert once.exceptAll(twice).count() == 0


def test_copies_found_with_nan_and_nulls_equal(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    got = sorted(((r["k"] or ""), r["copies"]) for r in D.duplicate_rows(df).collect())
    assert got == [("", 2), ("A", 2), ("B", 2)]
    assert D.dedupe_exact(df).count() == 5


def test_except_distinct_equals_subtract(spark, odd_dir):
    lines = read_table(spark, odd_dir, "invoice_lines")
    rules = R.sales_checks()
    ours = V.except_distinct(lines, V.routing_condition(rules))
    theirs = lines.subtract(V.filter_bad(lines, rules))
    assert ours.count() == theirs.count()
    assert ours.exceptAll(theirs).count() == 0


def test_strict_split_is_a_partition_of_the_input(spark, odd_dir):
    lines = read_table(spark, odd_dir, "invoice_lines")
    s = V.split_strict(lines, R.sales_strict_rules())
    both = s.good.unionByName(s.bad.drop(V.FAILED))
    assert both.count() == lines.count()
    assert both.exceptAll(lines).count() == 0 and lines.exceptAll(both).count() == 0
    assert s.bad.where(F.size(V.FAILED) == 0).count() == 0
