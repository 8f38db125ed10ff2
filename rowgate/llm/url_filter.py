"""Judge page URLs by a list of host and path rules of any length.

A rule fits its host and every subdomain, for paths that start with the rule's path; of several rules
the one with the longest host, then the longest path, decides. A URL's possible rules are its host's
suffixes combined with the starts of its path. Almost none of them is listed, so each is first looked up
in a blocked Bloom filter: one 512-bit block per key, eight bits set in it. Possible hits go on to an
exact join with the rules, which removes the filter's false positives.

The filter has about 20 bits a rule, is built by Spark from the rules' hashes and takes 2.5 MB for a
million rules; above ``filter_bytes`` it only gets denser, which lets more candidates through to the join
and changes no result. The rules are never sent to every task by force: Spark sees their size.

Null URLs, and those without ``://``, have an empty host and path and fit no rule. Repeated pages are
all returned. Of equal rules with different verdicts, ``block`` holds.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FILTER_BYTES = 64 << 20
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host, with A-Z lower-cased, and path without query and fragment."""
    rest = F.when(F.instr(url, "://") > 0, F.substring(url, F.instr(url, "://") + 3, F.length(url)))
    host = F.translate(F.regexp_extract(rest, r"^([^/?#]*)", 1), _UPPER, _LOWER)
    return F.coalesce(host, F.lit("")), F.coalesce(F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1), F.lit(""))


def _bits(hashes: np.ndarray, blocks: int) -> tuple[np.ndarray, np.ndarray]:
    """Block of each hash, and the eight bits it sets there as eight words of 64."""
    block = (hashes % np.uint64(blocks)).astype(np.int64)
    rest = hashes // np.uint64(blocks)
    shift = np.arange(8, dtype=np.uint64) * np.uint64(5)
    return block, np.uint64(1) << ((rest[:, None] >> shift) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(58))


def bloom_filter(keys: DataFrame, filter_bytes: int = FILTER_BYTES) -> np.ndarray:
    """Blocks of the hashes in the one column of ``keys``; tasks fill parts and Spark merges them."""
    blocks = int(min(max(1, -(-keys.count() * 20 // 512)), filter_bytes // 64))

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at, bits = _bits(batch.column(0).to_numpy().view(np.uint64), blocks)
            yield pa.RecordBatch.from_arrays([pa.array(at)] + [pa.array(bits[:, k].view(np.int64)) for k in range(8)], names=["block", *"abcdefgh"])

    filled = keys.mapInArrow(fill, "block long, " + ", ".join(f"{c} long" for c in "abcdefgh")).groupBy("block").agg(*[F.bit_or(c).alias(c) for c in "abcdefgh"])
    table = np.zeros((blocks, 8), np.uint64)
    for row in filled.toLocalIterator():  # at most filter_bytes in all
        table[row[0]] = np.array(row[1:], np.int64).view(np.uint64)
    return table


def judge(pages: DataFrame, rules: DataFrame, url: str = "url", default: str = "allow", filter_bytes: int = FILTER_BYTES) -> DataFrame:
    """``pages`` with host, path, rule and verdict; ``rules`` has host, path and verdict.

    Columns of ``pages`` that bear one of the new names are replaced. ``default`` is the verdict where
    no rule fits.
    """
    spark = pages.sparkSession
    rules = rules.where("host IS NOT NULL AND path IS NOT NULL").groupBy("host", "path").agg(F.max("verdict").alias("verdict"))
    key = lambda host, path: F.xxhash64(host, path)
    table = spark.sparkContext.broadcast(bloom_filter(rules.select(key(F.col("host"), F.col("path"))), filter_bytes))
    sizes = F.lit([r[0] for r in rules.select(F.length("path").alias("n")).distinct().orderBy("n").collect()] or [0])  # path lengths in use: few

    @F.arrow_udf("array<boolean>")
    def listed(hashes: pa.Array) -> pa.Array:
        flat = hashes.flatten().to_numpy(zero_copy_only=False).view(np.uint64)
        block, bits = _bits(flat, len(table.value))
        return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(hashes.value_lengths().to_numpy(zero_copy_only=False))]).astype(np.int32)),
                                        pa.array((table.value[block] & bits == bits).all(1)))

    kept = [c for c in pages.columns if c not in ("host", "path", "rule", "verdict")]
    host, path = url_parts(F.col(url))
    pages = pages.select(F.struct(*kept).alias("page"), host.alias("host"), path.alias("path"))
    labels = F.split("host", r"\.")
    hosts = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    starts = F.transform(F.filter(sizes, lambda n: n <= F.length("path")), lambda n: F.substring(F.col("path"), F.lit(1), n))
    pairs = F.flatten(F.transform(hosts, lambda h: F.transform(starts, lambda p: F.struct(h.alias("host"), p.alias("path")))))
    # Each distinct host and path is judged once, however many pages share it.
    possible = pages.select("host", "path").distinct().select(F.struct("host", "path").alias("own"), pairs.alias("pairs")).withColumn("hit", listed(F.transform("pairs", lambda x: key(x["host"], x["path"]))))
    possible = possible.select("own", F.explode(F.filter(F.arrays_zip("pairs", "hit"), lambda x: x["hit"])).alias("x")).select("own", "x.pairs.host", "x.pairs.path")
    best = possible.join(rules, ["host", "path"]).groupBy("own.host", "own.path").agg(
        F.max(F.struct(F.length("host").alias("h"), F.length("path").alias("p"), F.concat("host", "path").alias("rule"), "verdict")).alias("best"))
    return pages.join(best, ["host", "path"], "left").select("page.*", "host", "path", F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit(default)).alias("verdict"))
