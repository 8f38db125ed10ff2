"""Quality rules as native Spark column expressions.

A rule yields one *violation* column (true when a row breaks it, never null),
from which both the table verdict and the row routing are derived.  Rules that
depend on other rows (uniqueness) name their key columns; the validator
resolves them with an aggregate over non-null keys joined back to the rows,
which never moves whole rows of one key to a single task.

Each rule also carries the SQL-style *routing test* a compatibility split uses:
a row is routed bad when the test is false (a null test routes nothing).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whole-value date shape: four, two and two digits joined by hyphens.  `\z`
# anchors at the very end, so a trailing line break does not match (Java's `$`
# would accept one).
DATE_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


@dataclass(frozen=True)
class Rule:
    """One named quality rule.

    ``violation`` is a boolean column for row-local rules; ``unique_key`` names
    the key columns of a uniqueness rule instead.  ``routing_test`` is the
    predicate that keeps a row under compatibility routing.
    """

    name: str
    violation: Column | None = None
    routing_test: Column | None = None
    unique_key: tuple[str, ...] = field(default_factory=tuple)

    @property
    def is_unique(self) -> bool:
        return bool(self.unique_key)


def _safe(c: Column) -> Column:
    return F.coalesce(c, F.lit(False))


def not_null(col: str, name: str | None = None) -> Rule:
    """Violated when ``col`` is null.  Empty strings are values, not nulls."""
    c = F.col(col)
    return Rule(name or f"not_null_{col}", _safe(c.isNull()), c.isNotNull())


def unique(*cols: str, name: str | None = None) -> Rule:
    """Violated by every row whose non-null key occurs on more than one row.

    Null keys never violate.  The compatibility routing test is only
    ``key IS NOT NULL``: repeated keys fail the verdict but route good.
    """
    routing = None
    for c in cols:
        t = F.col(c).isNotNull()
        routing = t if routing is None else routing & t
    return Rule(name or "unique_" + "_".join(cols), None, routing, tuple(cols))


def matches(col: str, pattern: str, name: str | None = None) -> Rule:
    """Violated when a non-null ``col`` (as text) does not match ``pattern`` (Java regex)."""
    text = F.col(col).cast("string")
    ok = text.rlike(pattern)
    return Rule(name or f"matches_{col}", _safe(text.isNotNull() & ~ok), ok)


def between(col: str, lo: float | None = None, hi: float | None = None,
            name: str | None = None, cast_text: bool = False) -> Rule:
    """Violated when ``col`` is below ``lo`` or above ``hi`` (inclusive bounds).

    Null never violates.  NaN compares greater than every number in Spark, so
    it passes a lower bound.  With ``cast_text`` a string column is read with
    ``try_cast`` to double and a non-null value that does not cast violates.
    """
    c = F.col(col)
    if cast_text:
        num = F.expr(f"try_cast(`{col}` AS DOUBLE)")
        bad_text = c.isNotNull() & num.isNull()
        c = num
    else:
        bad_text = F.lit(False)
    viol = F.lit(False)
    test = None
    if lo is not None:
        viol = viol | _safe(c < F.lit(lo))
        test = c >= F.lit(lo)
    if hi is not None:
        viol = viol | _safe(c > F.lit(hi))
        test = (c <= F.lit(hi)) if test is None else (test & (c <= F.lit(hi)))
    return Rule(name or f"between_{col}", viol | _safe(bad_text), test)


def satisfies(name: str, sql_predicate: str) -> Rule:
    """Rule from a SQL predicate that good rows satisfy; a null result passes."""
    test = F.expr(sql_predicate)
    return Rule(name, _safe(~test), test)


def violated_when(name: str, condition: Column, routing_test: Column | None = None) -> Rule:
    """Rule from an explicit violation condition (null counts as no violation)."""
    return Rule(name, _safe(condition), routing_test if routing_test is not None else ~condition)


# ---------------------------------------------------------------------------
# Presets for invoice lines
# ---------------------------------------------------------------------------

def sales_checks() -> list[Rule]:
    """The five classic checks of the sales feed, in their declared order."""
    return [
        not_null("store_location", "check_store_location"),
        unique("invoice_and_item_number", name="check_unique_invoice"),
        matches("date", DATE_SHAPE, "check_date_format"),
        between("sale_dollars", lo=0, name="check_sale_dollars"),
        between("bottles_sold", lo=1, name="check_bottles_sold"),
    ]


def sales_row_tests() -> list[Rule]:
    """Row-local tests used when rows are judged alone (no uniqueness)."""
    return [
        not_null("store_location", "check_store_location"),
        not_null("invoice_and_item_number", "check_invoice_not_null"),
        matches("date", DATE_SHAPE, "check_date_format"),
        between("sale_dollars", lo=0, name="check_sale_dollars"),
        between("bottles_sold", lo=1, name="check_bottles_sold"),
    ]


def sales_strict_rules() -> list[Rule]:
    """Strict routing rules: the five checks plus a not-null key rule."""
    return [
        not_null("store_location", "check_store_location"),
        unique("invoice_and_item_number", name="check_unique_invoice"),
        not_null("invoice_and_item_number", "check_invoice_not_null"),
        matches("date", DATE_SHAPE, "check_date_format"),
        between("sale_dollars", lo=0, name="check_sale_dollars"),
        between("bottles_sold", lo=1, name="check_bottles_sold"),
    ]


def row_local(rules: Sequence[Rule]) -> list[Rule]:
    return [r for r in rules if not r.is_unique]
