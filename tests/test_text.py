"""Text clean-up against a plain-Python statement of the rule."""

from __future__ import annotations

import re
import unicodedata

from pyspark.sql import functions as F

from rowgate.jobs import reports

WS = re.compile(r"\s+")


def _clean(v, upper):
    if v is None:
        return None
    t = WS.sub(" ", unicodedata.normalize("NFC", v)).strip(" ")
    if upper:
        t = t.upper()
    return t or None


def test_normalize_matches_rule_and_is_idempotent(spark, odd_dir):
    raw = spark.read.parquet(f"{odd_dir}/invoice_lines.parquet")
    out = reports.normalize_text_fields(spark, odd_dir)
    cols = reports.TEXT_COLUMNS
    got = out.select(*cols).collect()
    want = [tuple(_clean(r[c], c in reports.UPPER_COLUMNS) for c in cols) for r in raw.select(*cols).collect()]
    assert sorted(map(repr, (tuple(r) for r in got))) == sorted(map(repr, want))
    again = out.select(*[(F.upper(F.trim(F.regexp_replace(c, r"(?U)\s+", " "))) if c in reports.UPPER_COLUMNS
                          else F.trim(F.regexp_replace(c, r"(?U)\s+", " "))).alias(c) for c in cols])
    assert again.exceptAll(out.select(*cols)).count() == 0
