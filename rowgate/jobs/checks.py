"""Quality checks, routing and counts over stored invoice lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowgate.functions import rules as R
from rowgate.functions.values import number_present
from rowgate.operators import inspect as I
from rowgate.operators import validate as V
from rowgate.sources.tables import read_table


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "invoice_lines")


def check_not_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines lacking a store location."""
    return V.single_rule_report(_lines(spark, tables_dir), R.sales_checks()[0])


def check_unique(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows whose invoice line number repeats, and how many numbers repeat."""
    return V.unique_report(_lines(spark, tables_dir), R.sales_checks()[1])


def check_regex(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dates not shaped yyyy-MM-dd (shape only, the calendar is not consulted)."""
    return V.single_rule_report(_lines(spark, tables_dir), R.sales_checks()[2])


def check_range_amount(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines with a negative sale amount."""
    return V.single_rule_report(_lines(spark, tables_dir), R.sales_checks()[3])


def check_range_quantity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines selling fewer than one bottle."""
    return V.single_rule_report(_lines(spark, tables_dir), R.sales_checks()[4])


def calendar_date_rule() -> R.Rule:
    """Dates that are not a real Gregorian day written yyyy-MM-dd."""
    d = F.col("date")
    real = F.try_to_date(d, "yyyy-MM-dd")
    return R.violated_when("check_calendar_date",
                           d.isNotNull() & (~d.rlike(R.DATE_SHAPE) | real.isNull()))


def check_calendar_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    return V.single_rule_report(_lines(spark, tables_dir), calendar_date_rule())


def amount_consistency_rule(tolerance: float = 0.01) -> R.Rule:
    """Amount off bottles sold times unit price by more than a cent."""
    b, p, s = F.col("bottles_sold"), F.col("state_bottle_retail"), F.col("sale_dollars")
    known = b.isNotNull() & number_present(p) & number_present(s)
    return R.violated_when("check_amount_consistency",
                           known & (F.abs(s - b * p) > F.lit(tolerance)))


def check_amount_consistency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return V.single_rule_report(_lines(spark, tables_dir), amount_consistency_rule())


def volume_consistency_rule(tolerance: float = 0.01) -> R.Rule:
    """Litres off bottles × bottle size, or gallons off litres × 0.264172."""
    b, ml = F.col("bottles_sold"), F.col("bottle_volume_ml")
    lit_, gal = F.col("volume_sold_liters"), F.col("volume_sold_gallons")
    liters_bad = (b.isNotNull() & ml.isNotNull() & number_present(lit_)
                  & (F.abs(lit_ - b.cast("double") * ml / F.lit(1000.0)) > F.lit(tolerance)))
    gallons_bad = (number_present(lit_) & number_present(gal)
                   & (F.abs(gal - lit_ * F.lit(0.264172)) > F.lit(tolerance)))
    return R.violated_when("check_volume_consistency", liters_bad | gallons_bad)


def check_volume_consistency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return V.single_rule_report(_lines(spark, tables_dir), volume_consistency_rule())


def check_suite_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five classic checks, each judged on the whole input, in declared order."""
    return V.report(_lines(spark, tables_dir), R.sales_checks())


def filter_bad_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows some of the five routing tests rejects, every check taken as failed."""
    return V.filter_bad(_lines(spark, tables_dir), R.sales_checks())


def split_good_bad(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both sides of the classic split, labelled by ``side``."""
    s = V.split_compat(_lines(spark, tables_dir), R.sales_checks())
    return (s.good.withColumn("side", F.lit("good"))
            .unionByName(s.bad.withColumn("side", F.lit("bad"))))


def except_distinct(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct lines equal to no rejected line (all five tests applied)."""
    df = _lines(spark, tables_dir)
    return V.except_distinct(df, V.routing_condition(R.sales_checks()))


def strict_tag_failed_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line with the ordered list of the six strict rules it breaks."""
    return V.tag(_lines(spark, tables_dir), R.sales_strict_rules())


def strict_good_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines breaking none of the six strict rules, copies kept."""
    return V.split_strict(_lines(spark, tables_dir), R.sales_strict_rules()).good


def row_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return I.row_count(_lines(spark, tables_dir))


def split_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Good and bad row counts of the classic split."""
    return V.compat_counts(_lines(spark, tables_dir), R.sales_checks())


def reconcile_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Input, good, bad and lost rows under both routing policies."""
    df = _lines(spark, tables_dir)
    compat = V.compat_counts(df, R.sales_checks()).withColumn("policy", F.lit("compat"))
    tagged = V.tag(df, R.sales_strict_rules())
    strict = tagged.agg(F.count_if(F.size(V.FAILED) == 0).cast("bigint").alias("good_rows"),
                        F.count_if(F.size(V.FAILED) > 0).cast("bigint").alias("bad_rows")
                        ).withColumn("policy", F.lit("strict"))
    n = I.row_count(df).withColumnRenamed("rows", "input_rows")
    both = compat.unionByName(strict).join(n, how="inner", on=F.lit(True))
    return both.select("policy", "input_rows", "good_rows", "bad_rows",
                       (F.col("input_rows") - F.col("good_rows") - F.col("bad_rows"))
                       .cast("bigint").alias("lost_rows"))


def preview_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return I.preview(_lines(spark, tables_dir), 5)


def schema_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return I.schema_report(spark, _lines(spark, tables_dir))


def quarantine_reason_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per strict rule: lines breaking it, and lines breaking only it."""
    rules = R.sales_strict_rules()
    tagged = V.tag(_lines(spark, tables_dir), rules)
    f = F.col(V.FAILED)
    aggs = []
    for i, r in enumerate(rules, start=1):
        aggs.append(F.count_if(F.array_contains(f, r.name)).alias(f"__b{i}"))
        aggs.append(F.count_if((F.size(f) == 1) & (F.get(f, 0) == r.name)).alias(f"__o{i}"))
    one = tagged.agg(*aggs)
    return one.select(F.inline(F.array(*[
        F.struct(F.lit(i).cast("int").alias("ordinal"), F.lit(r.name).alias("rule"),
                 F.col(f"__b{i}").cast("bigint").alias("broken"),
                 F.col(f"__o{i}").cast("bigint").alias("only_reason"))
        for i, r in enumerate(rules, start=1)])))


def sample_quarantine_review(spark: SparkSession, tables_dir: str,
                             fraction: float = 0.01, seed: int | None = None) -> DataFrame:
    """Bernoulli sample of strict-quarantined lines with their reasons, for review."""
    tagged = V.tag(_lines(spark, tables_dir), R.sales_strict_rules())
    return tagged.where(F.size(V.FAILED) > 0).sample(withReplacement=False, fraction=fraction, seed=seed)


def strict_check_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdict of each of the six strict rules, in declared order."""
    return V.report(_lines(spark, tables_dir), R.sales_strict_rules())
