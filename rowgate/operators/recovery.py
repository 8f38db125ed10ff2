"""Find invoice line numbers that never arrived, and lines without a number that may be theirs.

A line without a number is a candidate for the missing numbers of every invoice that has a row of its store and
sale date. Candidates and missing numbers meet only as counts per store and day, never as pairs: a number's only
candidate is the only one of its store and day, and it is unambiguous if just one missing number looks there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowgate.functions.values import sale_day
from rowgate.schema import FEED_NAMES

KEY = "invoice_and_item_number"
NUMBER = r"^INV-[0-9]{11}\z"
PLACE = ["__store", "__day"]


def lost_lines(lines: DataFrame) -> DataFrame:
    """One row per missing number: the feed columns (of its line where that is certain), candidates and status.

    A number is missing if no row has it but its invoice has a higher one; lines count from 001. status is 'lost'
    without candidates, 'restored' with a single one that no other missing number has, else 'ambiguous'.
    Equal lines count as one candidate.
    """
    place = [F.col("store_number").alias("__store"), sale_day(F.col("date")).alias("__day")]
    numbered = lines.where(F.col(KEY).rlike(NUMBER)).select(F.substring(KEY, 1, 12).alias("__invoice"), F.substring(KEY, 13, 3).cast("int").alias("__line"), *place)
    # An invoice has at most 999 lines.
    gaps = numbered.groupBy("__invoice").agg(F.collect_set("__line").alias("have"), F.max("__line").alias("last")).where("last > 0").select(
        "__invoice", F.array_except(F.sequence(F.lit(1), F.col("last")), "have").alias("gaps")).where(F.size("gaps") > 0)
    looked = numbered.dropna(subset=PLACE).select("__invoice", *PLACE).distinct().join(gaps, "__invoice")

    unnumbered = lines.where(F.col(KEY).isNull()).select(*FEED_NAMES, *place).dropna(subset=PLACE).distinct()
    found = unnumbered.groupBy(*PLACE).agg(F.count("*").alias("n"), F.first(F.struct(*FEED_NAMES[1:])).alias("line"))
    wanted = looked.groupBy(*PLACE).agg(F.sum(F.size("gaps")).alias("numbers"))
    # The line itself goes on only from places where it is alone.
    offers = found.join(wanted, PLACE).select(*PLACE, "n", "numbers", F.when(F.col("n") == 1, F.col("line")).alias("line"))
    per_invoice = looked.select("__invoice", *PLACE).join(offers, PLACE).groupBy("__invoice").agg(
        F.sum("n").alias("candidates"), F.max("numbers").alias("numbers"), F.first("line", ignorenulls=True).alias("line"))

    out = gaps.join(per_invoice, "__invoice", "left").select(
        F.explode("gaps").alias("__line"), "__invoice", F.coalesce("candidates", F.lit(0)).cast("bigint").alias("candidates"), "numbers", "line")
    sure = (F.col("candidates") == 1) & (F.col("numbers") == 1)
    status = F.when(F.col("candidates") == 0, "lost").when(sure, "restored").otherwise("ambiguous")
    return out.select(F.concat("__invoice", F.lpad(F.col("__line").cast("string"), 3, "0")).alias(KEY),
                      *[F.when(sure, F.col(f"line.{c}")).alias(c) for c in FEED_NAMES[1:]], "candidates", status.alias("status"))
