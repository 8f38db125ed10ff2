"""Group near copies: documents linked when their sets of four-word runs have a Jaccard similarity of 0.8 or more.

1. One permutation: every run is hashed once, and the hash's top bits choose one of 128 bins, which keeps its
   least hash. An empty bin takes the value of the first filled one in a random order of its own (optimal
   densification), so any two documents agree in a bin with the probability of their similarity.
2. Four bins form a band; documents with equal bands share a bucket. Equal sets go on as one.
3. Each bucket is a star: its members are compared on the full sets with one centre, the member that shares most
   buckets with others, not with each other. This connects nearly all of a group of near copies.
4. Members that a star leaves apart are compared with members of other groups, inside tasks and once for all their
   buckets. So every two documents of a bucket are compared, or known to be connected.

A pair at the threshold shares no bucket with a probability of 5e-8. Buckets, copies and stars that hold many rows
are split over tasks. Words are runs of characters other than white space, A-Z lower-cased; a text of fewer than
four words is one run, and one without words (null, empty, blank) is linked with nothing. Rows repeated under
one id are documents of their own. Rows without an id take part; they are kept unless a linked document has an id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowgate.llm import text_arrays as T
from rowgate.llm.skewed_joins import dealt, meet
from rowgate.operators.components import component_labels
from rowgate.session import new_work_dir

WORDS, PERCENT = 4, 80
BIN_BITS, BANDS = 7, 32
BINS = 1 << BIN_BITS
#: Parts over which the members of one star are dealt, and members of a bucket that one side of a task holds.
PARTS, BLOCK = 64, 512

_IS_WORD = np.ones(256, bool)
_IS_WORD[[32, *range(9, 14)]] = False
_rng = np.random.default_rng(13)
#: For each bin, all bins in a random order.
_ORDER = np.argsort(_rng.random((BINS, BINS)), axis=1)
_BAND = _rng.integers(1, 1 << 63, BANDS, dtype=np.uint64)

SKETCH = "doc_id long, text_hash long, n_shingles long, copy1 long, copy2 long, bands array<long>"


def _sets(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Row numbers of texts with words, their distinct runs in ascending order, and where each row's begin."""
    data, offsets = T.text_bytes(column)
    for w in T.words(data, offsets, _IS_WORD):
        runs, first = T.windows(w.hashes, w.rows, WORDS, short=True)
        row = np.searchsorted(w.rows, first, "right") - 1
        order = np.lexsort((runs, row))
        runs, row = runs[order], row[order]
        new = np.ones(len(runs), bool)
        new[1:] = (runs[1:] != runs[:-1]) | (row[1:] != row[:-1])
        runs, row = runs[new], row[new]
        if len(runs):
            begin = np.flatnonzero(np.diff(row, prepend=-1))
            yield row[begin] + w.first, runs, begin


def signatures(runs: np.ndarray, begin: np.ndarray) -> np.ndarray:
    """Least hash in each bin of each row, empty bins densified; runs ascend within a row."""
    row = np.repeat(np.arange(len(begin)), np.diff(np.append(begin, len(runs))))
    at = row * BINS + (runs >> np.uint64(64 - BIN_BITS)).astype(np.int64)
    least = np.flatnonzero(np.diff(at, prepend=-1))
    values, filled = np.zeros(len(begin) * BINS, np.uint64), np.zeros(len(begin) * BINS, bool)
    values[at[least]], filled[at[least]] = runs[least], True
    empty = np.flatnonzero(~filled)
    for step in range(BINS):
        if not len(empty):
            break
        source = empty // BINS * BINS + _ORDER[empty % BINS, step]
        found = filled[source]
        values[empty[found]] = values[source[found]]
        empty = empty[~found]
    return values.reshape(-1, BINS)


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        left = np.ones(batch.num_rows, bool)
        for rows, runs, begin in _sets(batch.column("text")):
            left[rows] = False
            band = signatures(runs, begin).reshape(len(rows), BANDS, -1)
            key = T.mix((band * T.powers(band.shape[2] + 1)[1:]).sum(2, dtype=np.uint64) + _BAND)
            ids = batch.select(["doc_id", "text_hash"]).take(pa.array(rows))
            yield pa.RecordBatch.from_arrays(
                [*ids.columns, pa.array(np.diff(np.append(begin, len(runs)))), pa.array(np.add.reduceat(runs, begin).view(np.int64)),
                 pa.array(np.add.reduceat(T.mix(runs), begin).view(np.int64)), T.ragged(key.view(np.int64).reshape(-1), np.full(len(rows), BANDS), pa.int64())],
                names=["doc_id", "text_hash", "n_shingles", "copy1", "copy2", "bands"])
        none = batch.select(["doc_id", "text_hash"]).take(pa.array(np.flatnonzero(left)))
        yield pa.RecordBatch.from_arrays([*none.columns, pa.array(np.zeros(none.num_rows, np.int64)), *(pa.nulls(none.num_rows, pa.int64()) for _ in range(2)),
                                          pa.nulls(none.num_rows, pa.list_(pa.int64()))], names=["doc_id", "text_hash", "n_shingles", "copy1", "copy2", "bands"])


def _confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links of each centre, which comes before its members."""
    centre = np.zeros(0, np.uint64)
    for batch in batches:
        ids = batch.column("centre").to_numpy(), batch.column("member").fill_null(-1).to_numpy()
        is_centre = batch.column("member").is_null().to_numpy(zero_copy_only=False)
        linked = []
        for rows, runs, begin in _sets(batch.column("text")):
            for row, own in zip(rows.tolist(), np.split(runs, begin[1:]), strict=True):
                if is_centre[row]:
                    centre = own
                    continue
                at = np.minimum(np.searchsorted(centre, own), len(centre) - 1)
                common = int((centre[at] == own).sum())
                if 100 * common >= PERCENT * (len(centre) + len(own) - common):
                    linked.append(row)
        yield pa.RecordBatch.from_arrays([pa.array(ids[0][linked]), pa.array(ids[1][linked])], names=["a", "b"])


def _as_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows, runs, begin in _sets(batch.column("text")):
            length = np.diff(np.append(begin, len(runs)))
            yield pa.RecordBatch.from_arrays([batch.column("node").take(pa.array(rows)), batch.column("bands").take(pa.array(rows)), T.binaries(runs, length)], names=["node", "bands", "runs"])


def _link_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links between members of a bucket that belong to different groups, one for every two groups they join."""
    for bucket in T.grouped(batches, "task"):
        node, group, place, side = (bucket.column(c).to_numpy() for c in ("node", "grp", "place", "side"))
        crossed = bucket.column("low")[0] != bucket.column("high")[0]
        sets = [np.frombuffer(x, np.uint64) for x in bucket.column("runs").to_pylist()]
        bands = np.array(bucket.column("bands").to_pylist(), np.int64)[:, :place[0]]
        size = np.array([len(x) for x in sets])
        begin = np.concatenate([[0], np.cumsum(size)[:-1]])
        known, code = np.unique(np.concatenate(sets), return_inverse=True)
        group, waiting, flag = group.copy(), np.ones(len(node), bool), np.zeros(len(known), np.int32)
        labels, counts = np.unique(group, return_counts=True)
        a, b = [], []
        for k in np.flatnonzero(group != labels[counts.argmax()]):
            waiting[k] = False
            others = waiting & (group != group[k]) & (100 * np.minimum(size, size[k]) >= PERCENT * np.maximum(size, size[k]))
            if crossed:
                others &= side != side[k]
            at = np.flatnonzero(others)
            at = at[~(bands[at] == bands[k]).any(1)]  # pairs are compared in the first bucket that they share
            if not len(at):
                continue
            own = code[begin[k]:begin[k] + size[k]]
            flag[own] = 1
            common = np.add.reduceat(flag[code], begin)[at]
            flag[own] = 0
            at = at[100 * common >= PERCENT * (size[at] + size[k] - common)]
            joined, first = np.unique(group[at], return_index=True)
            a += [node[k]] * len(first)
            b += node[at[first]].tolist()
            group[np.isin(group, joined)] = group[k]
        yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])


def near_copy_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """n_shingles, component_id (least doc_id of all documents connected by links) and kept for every row."""
    spark = docs.sparkSession

    def kept(df: DataFrame) -> DataFrame:
        path = new_work_dir(spark, "minhash-groups")
        df.write.parquet(path)
        return spark.read.parquet(path)

    docs = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"), F.xxhash64(text).alias("text_hash"))
    sketches = kept(docs.mapInArrow(_sketch, SKETCH))
    copy = ["copy1", "copy2"]
    # Each distinct set is a node; numbers given while writing stay as they are written.
    nodes = kept(sketches.where("copy1 IS NOT NULL").groupBy(*copy).agg(
        F.min(F.struct("doc_id", "text_hash")).alias("of"), F.min("doc_id").alias("least"), F.first("n_shingles").alias("n"), F.first("bands").alias("bands"),
        F.count("*").alias("size")).withColumn("node", F.monotonically_increasing_id()))
    total = nodes.count()

    members = nodes.select(F.posexplode("bands").alias("place", "band"), "node", "n")
    shared = members.groupBy("band").agg(F.count("*").alias("size")).where("size > 1")
    members = kept(meet(members, shared, ["band"], total))
    wanted = members.groupBy("node").agg(F.sum("size").alias("met"))
    of = nodes.select("node", "bands", "of.*").join(wanted, "node")
    texts = kept(docs.join(of, docs.doc_id.eqNullSafe(of.doc_id) & (docs.text_hash == of.text_hash)).select("node", "bands", "text"))

    centres = members.join(wanted, "node").groupBy("band").agg(
        F.max(F.struct("met", (-F.col("node")).alias("least"), "n")).alias("c"), F.first("size").alias("size")).select("band", (-F.col("c.least")).alias("centre"), F.col("c.n").alias("m"), "size")
    centres = kept(centres)
    pairs = (meet(members.drop("size"), centres, ["band"], total).where(f"node <> centre AND 100 * least(n, m) >= {PERCENT} * greatest(n, m)")
             .select("centre", F.col("node").alias("member"), F.pmod(F.xxhash64("node"), F.lit(PARTS)).alias("part")).distinct())
    pairs = kept(pairs)
    rows = pairs.join(texts.select(F.col("node").alias("member"), "text"), "member").unionByName(
        pairs.select("centre", "part").distinct().join(texts.select(F.col("node").alias("centre"), "text"), "centre"), allowMissingColumns=True)
    links = dealt(rows.select("centre", "part", "member", "text"), "centre", "part").sortWithinPartitions("centre", "part", "member").mapInArrow(_confirm, "a long, b long")
    groups = kept(component_labels(links))

    # Centres have met all members of their buckets; buckets whose other members are connected are done.
    rest = (members.select("band", "place", "node").join(centres.select("band", F.col("centre").alias("node")), ["band", "node"], "left_anti")
            .join(groups, "node", "left").select("band", "place", "node", F.coalesce("component", "node").alias("grp")))
    rest = kept(rest)
    apart = rest.groupBy("band").agg(F.count("*").alias("size"), F.min("grp").alias("low"), F.max("grp").alias("high")).where("low < high").select("band", "size")
    blocks = F.ceil(F.col("size") / BLOCK).cast("int")
    rest = kept(meet(rest, apart, ["band"], total).select("*", F.pmod(F.xxhash64("node"), blocks).cast("int").alias("side"), F.explode(F.sequence(F.lit(0), blocks - 1)).alias("other"))
                .select("band", "place", "node", "grp", "side", F.least("side", "other").alias("low"), F.greatest("side", "other").alias("high")))
    sets = texts.join(rest.select("node").distinct(), "node").mapInArrow(_as_sets, "node long, bands array<long>, runs binary")
    tasks = dealt(rest.join(sets, "node").withColumn("task", F.xxhash64("band", "low", "high")), "task").sortWithinPartitions("task")
    groups = kept(component_labels(tasks.mapInArrow(_link_groups, "a long, b long").union(groups.select("node", "component"))))

    named = nodes.select(*copy, "size", "node", "least").join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    named = named.join(named.groupBy("component").agg(F.min("least").alias("component_id")), "component")
    found = meet(sketches.where("copy1 IS NOT NULL"), named.select(*copy, "size", "component_id"), copy, total)
    out = found.select("doc_id", "n_shingles", "component_id").unionByName(
        sketches.where("copy1 IS NULL").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id")))
    return out.select(F.col("doc_id").alias(doc_id), "n_shingles", "component_id", F.coalesce(F.col("doc_id") == F.col("component_id"), F.col("component_id").isNull()).alias("kept"))
