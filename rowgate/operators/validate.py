"""Apply quality rules to a DataFrame: verdict reports, row tags and splits.

Row-local rules are plain projections (no shuffle).  A uniqueness rule is the
only one that needs other rows: keys are counted with a partial (map-side)
aggregate over non-null keys only, and the repeated keys are joined back to
the rows that may have one; all other rows stay where they are.  The planner
picks a broadcast or a shuffle join from the measured size of that key set, and
adaptive execution splits a skewed key, so one hot key never lands whole in one
task.
"""

from __future__ import annotations

import functools
import operator
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowgate.functions.rules import Rule
from rowgate.operators.repeats import distinct_rows, split_copies, split_repeated

FAILED = "failed_rules"


def _flag_name(rule: Rule) -> str:
    return f"__repeated_{rule.name}"


def _no_nulls(key: Sequence[str]) -> Column:
    return functools.reduce(operator.and_, [F.col(k).isNotNull() for k in key])


def repeated_keys(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Non-null keys on more than one row, with their row count ``rows``."""
    return (df.where(_no_nulls(key)).groupBy(*key).agg(F.count(F.lit(1)).alias("rows"))
            .where(F.col("rows") > 1))


def with_violations(df: DataFrame, rules: Sequence[Rule]) -> tuple[DataFrame, list[Column]]:
    """Resolve uniqueness rules by joining repeated keys back to the rows that may have one.

    Returns the widened DataFrame and one never-null violation column per rule.
    """
    out = df
    cols: list[Column] = []
    for r in rules:
        if r.is_unique:
            flag = _flag_name(r)
            if flag not in out.columns:
                columns = out.columns
                alone, others = split_repeated(out, F.when(_no_nulls(r.unique_key), F.xxhash64(*r.unique_key)))
                reps = repeated_keys(others, r.unique_key).select(*r.unique_key, F.lit(True).alias(flag))
                out = (others.join(reps, on=list(r.unique_key), how="left").select(*columns, flag)
                       .union(alone.select(*columns, F.lit(False).alias(flag))))
            cols.append(F.coalesce(F.col(flag), F.lit(False)))
        else:
            cols.append(r.violation)
    return out, cols


def tag(df: DataFrame, rules: Sequence[Rule], column: str = FAILED) -> DataFrame:
    """Add ``failed_rules``: names of the rules each row breaks, in rule order.

    Every input row is kept, copies included; an empty array means good.
    """
    wide, viols = with_violations(df, rules)
    names = F.array_compact(F.array(*[F.when(v, F.lit(r.name)) for r, v in zip(rules, viols)]))
    return wide.select(*df.columns, names.alias(column))


def report(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """One row per rule in declared order: ordinal, rule, checked_rows, violations, passed.

    All rules share one scan.  With a uniqueness rule, rows are counted per key, and each key carries its
    row-local violations, so only per-key counts are shuffled; a further uniqueness rule takes a scan of its own.
    An empty input passes every rule with zero counts.
    """
    local = [(i, r) for i, r in enumerate(rules, start=1) if not r.is_unique]
    unique = [(i, r) for i, r in enumerate(rules, start=1) if r.is_unique]
    counts = [F.count(F.lit(1)).alias("__n"), *[F.count_if(r.violation).alias(f"__v{i}") for i, r in local]]
    if unique:
        i, first = unique[0]
        per_key = df.groupBy(*first.unique_key).agg(*counts)
        total = lambda c: F.coalesce(F.sum(c), F.lit(0))
        one = per_key.agg(total("__n").alias("__n"), *[total(f"__v{k}").alias(f"__v{k}") for k, _ in local],
                          total(F.when(_repeated(first, "__n"), F.col("__n"))).alias(f"__v{i}"))
    else:
        one = df.agg(*counts)
    rows = F.array(*[F.struct(F.lit(i).alias("ordinal"), F.lit(r.name).alias("rule"), F.col("__n").alias("checked_rows"),
                              F.col(f"__v{i}").alias("violations")) for i, r in local + unique[:1]])
    parts = [one.select(F.inline(rows))]
    for i, r in unique[1:]:
        parts.append(_unique_summary(df, r).select(F.lit(i).alias("ordinal"), F.lit(r.name).alias("rule"), "checked_rows", "violations"))
    out = functools.reduce(DataFrame.unionByName, parts)
    return out.select(F.col("ordinal").cast("int"), "rule",
                      F.col("checked_rows").cast("bigint"),
                      F.col("violations").cast("bigint"),
                      (F.col("violations") == 0).alias("passed")).orderBy("ordinal")


def _repeated(rule: Rule, count: str) -> Column:
    """Whether a key without nulls is on more than one row."""
    return _no_nulls(rule.unique_key) & (F.col(count) > 1)


def _unique_summary(df: DataFrame, rule: Rule) -> DataFrame:
    """checked_rows, violations and repeated_keys of one uniqueness rule."""
    per_key = df.groupBy(*rule.unique_key).agg(F.count(F.lit(1)).alias("__c"))
    rep = _repeated(rule, "__c")
    return per_key.agg(
        F.coalesce(F.sum("__c"), F.lit(0)).cast("bigint").alias("checked_rows"),
        F.coalesce(F.sum(F.when(rep, F.col("__c"))), F.lit(0)).cast("bigint").alias("violations"),
        F.count_if(rep).cast("bigint").alias("repeated_keys"))


def unique_report(df: DataFrame, rule: Rule) -> DataFrame:
    """Verdict of one uniqueness rule, with the number of repeated keys."""
    return _unique_summary(df, rule).select(
        F.lit(rule.name).alias("rule"), "checked_rows", "violations",
        (F.col("violations") == 0).alias("passed"), "repeated_keys")


def single_rule_report(df: DataFrame, rule: Rule) -> DataFrame:
    """Verdict row of one rule: rule, checked_rows, violations, passed."""
    return report(df, [rule]).drop("ordinal")


# ---------------------------------------------------------------------------
# Routing
# ---------------------------------------------------------------------------

@dataclass
class Split:
    """Both sides of a split plus the per-rule verdicts that drove it."""

    good: DataFrame
    bad: DataFrame
    verdicts: list[tuple[str, bool]]

    @property
    def failed(self) -> list[str]:
        return [n for n, ok in self.verdicts if not ok]


def routing_condition(rules: Sequence[Rule]) -> Column:
    """True when some rule's routing test is false; null tests route nothing."""
    conds = [F.coalesce(~r.routing_test, F.lit(False)) for r in rules]
    if not conds:
        return F.lit(False)
    return functools.reduce(operator.or_, conds)


def filter_bad(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Rows some routing test rejects, copies kept (every rule taken as failed)."""
    return df.where(routing_condition(rules))


def except_distinct(df: DataFrame, bad_condition: Column) -> DataFrame:
    """Distinct rows that equal no bad row.

    Whether a row is bad depends only on its own values, so ``df EXCEPT bad``
    equals the distinct rows that are not bad.
    """
    return distinct_rows(df.where(~bad_condition))


def verdicts(df: DataFrame, rules: Sequence[Rule]) -> list[tuple[str, bool]]:
    """Run the report and bring back one (name, passed) pair per rule."""
    rows = report(df, rules).select("rule", "passed").collect()
    return [(r["rule"], bool(r["passed"])) for r in rows]


def split_compat(df: DataFrame, rules: Sequence[Rule],
                 known_verdicts: list[tuple[str, bool]] | None = None) -> Split:
    """Routing of the classic job.

    Only failed checks route rows; a row is bad when one of their routing tests
    is false.  Bad keeps copies; good is the distinct remaining rows.  When no
    check fails, good is the input unchanged and bad is empty.
    """
    v = known_verdicts if known_verdicts is not None else verdicts(df, rules)
    failed = {n for n, ok in v if not ok}
    if not failed:
        return Split(df, df.where(F.lit(False)), v)
    cond = routing_condition([r for r in rules if r.name in failed])
    return Split(except_distinct(df, cond), df.where(cond), v)


def compat_counts(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """good_rows and bad_rows of :func:`split_compat`.

    The distinct good rows carry how often they occur, so the bad side is what they leave of all rows and needs
    no scan of its own. Only rows that may have copies are grouped.
    """
    rows = report(df, rules).select("rule", "passed", "checked_rows").collect()
    total = F.lit(rows[0]["checked_rows"] if rows else df.count()).cast("bigint")
    failed = {r["rule"] for r in rows if not r["passed"]}
    if not failed:
        return df.sparkSession.range(1).select(total.alias("good_rows"), F.lit(0).cast("bigint").alias("bad_rows"))
    alone, others = split_copies(df.where(~routing_condition([r for r in rules if r.name in failed])))
    good = (others.groupBy(*df.columns).agg(F.count("*").alias("__copies")).select("__copies")
            .union(alone.select(F.lit(1).cast("bigint").alias("__copies"))))
    return good.agg(F.count("*").alias("good_rows"), (total - F.coalesce(F.sum("__copies"), F.lit(0))).alias("bad_rows"))


def split_strict(df: DataFrame, rules: Sequence[Rule], column: str = FAILED) -> Split:
    """Every row breaking any rule is bad (tagged with its reasons); no row is lost."""
    tagged = tag(df, rules, column)
    good = tagged.where(F.size(column) == 0).drop(column)
    bad = tagged.where(F.size(column) > 0)
    return Split(good, bad, [])
