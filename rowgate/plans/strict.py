"""Strict run: every row breaking a rule is quarantined with its reasons; nothing is lost.

The rows are tagged once and checkpointed to the shared folder, so the
quarantine write, the publish and the reconciliation read the same rows.
Publishing an empty good side is refused, leaving the target as it was.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowgate.functions import rules as R
from rowgate.operators import validate as V
from rowgate.session import shared_dir
from rowgate.sources import jdbc as J
from rowgate.sources.parquet_sink import write_parquet

log = logging.getLogger(__name__)


@dataclass
class StrictRun:
    input_rows: int
    quarantined: int
    published: int


def publish_strict(spark: SparkSession, lines: DataFrame, quarantine_path: str,
                   target: J.JdbcTarget, rules: Sequence[R.Rule] | None = None) -> StrictRun:
    """Quarantine rows that break any rule (with ``failed_rules``), publish the rest.

    Raises ValueError, before writing anything, when no row is good; raises
    RuntimeError if input rows are not all either published or quarantined.
    """
    shared_dir(spark)
    rules = list(rules or R.sales_strict_rules())
    J.check_connection(spark, target)
    tagged = V.tag(lines, rules).checkpoint()
    counts = tagged.agg(F.count(F.lit(1)).alias("n"),
                        F.count_if(F.size(V.FAILED) == 0).alias("good")).first()
    if counts["good"] == 0:
        raise ValueError(f"refusing to publish an empty good side to {target.table}")
    quarantined = write_parquet(tagged.where(F.size(V.FAILED) > 0), quarantine_path)
    published = J.write_table(spark, tagged.where(F.size(V.FAILED) == 0).drop(V.FAILED), target,
                              allow_empty=False)
    log.info("input rows: %d | published: %d | quarantined: %d", counts["n"], published, quarantined)
    if published + quarantined != counts["n"]:
        raise RuntimeError(f"rows lost: {counts['n']} in, {published} published, {quarantined} quarantined")
    return StrictRun(counts["n"], quarantined, published)
