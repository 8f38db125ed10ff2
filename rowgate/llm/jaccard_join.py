"""Find near copies: documents whose sets of five-word runs have a Jaccard similarity of 0.8 or more.

1. Each text becomes 128 MinHash values, cut into 32 bands. Documents with the same words in the same
   order count as copies and go on as one, however many there are.
2. Documents that share a band are candidates. Bands that hold the same documents are taken once. Pairs
   are compared a few MinHash values at a time, and dropped as soon as the posterior probability that the
   pair reaches the threshold falls below a tolerance. What remains links documents into groups.
3. Within a group the pairs pass the same test once more, and those left are verified on the exact sets.

Pairs exist only inside a task: it returns each document's number of links and enough of them to connect
what is connected. Bands and groups of any size are split into blocks, of which every two meet in a task
of their own. Two bands of equal documents are missed by a similar pair with a probability of 5e-8 at the
threshold, and pruning drops a pair at the threshold about once in ten million; above it, both are rarer.

Texts without words (null, empty, only marks) have no links. Texts of fewer than five words have one run
of all their words. Rows repeated under one id count as one document with several texts. Rows without an
id are returned once, without a class.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowgate.llm import text_arrays as T
from rowgate.operators.components import component_labels
from rowgate.session import new_work_dir

VALUES, BANDS, STEP = 128, 32, 16
WORDS, THRESHOLD, TOLERANCE = 5, 0.8, 1e-8
#: Documents of a band or a group that one side of a task holds.
BAND_BLOCK, GROUP_BLOCK = 4_096, 256
#: Pairs compared at once.
PAIRS = 1 << 20

_rng = np.random.default_rng(11)
_FLIP = _rng.integers(0, 1 << 63, VALUES, dtype=np.uint64)
_TIMES = _rng.integers(0, 1 << 63, VALUES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def least_matches(threshold: float = THRESHOLD, tolerance: float = TOLERANCE) -> list[tuple[int, int]]:
    """After so many compared values, the fewest matches that keep a pair.

    With every similarity equally likely beforehand, the posterior that it is at least t after m matches
    in n is the chance of at most m successes in n + 1 draws of probability t.
    """
    out = []
    for n in range(STEP, VALUES + 1, STEP):
        chance, m = 0.0, -1
        while chance < tolerance:
            m += 1
            chance += comb(n + 1, m) * threshold**m * (1 - threshold) ** (n + 1 - m)
        out.append((n, m))
    return out


def minhash(runs: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """MinHash values of each row's runs of words; ``rows`` has where each non-empty row begins."""
    return np.stack([np.minimum.reduceat((runs ^ f) * t, rows) for f, t in zip(_FLIP, _TIMES, strict=True)], axis=1) >> np.uint64(32)


def _shingled(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Row numbers with words, their runs of words, and where each row's runs begin."""
    data, offsets = T.text_bytes(column)
    for w in T.words(data, offsets):
        runs, first = T.windows(w.hashes, w.rows, WORDS, short=True)
        begin = np.searchsorted(first, w.rows)
        full = np.flatnonzero(np.diff(begin))
        if len(full):
            yield full + w.first, runs, begin[full]


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows, runs, begin in _shingled(batch.column("text")):
            values = minhash(runs, begin)
            band = values.reshape(len(rows), BANDS, -1)
            key = T.mix((band * T.powers(band.shape[2] + 1)[1:]).sum(2, dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64) * np.uint64(0x632BE59BD9B4E019))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(pa.array(rows)), pa.array(np.add.reduceat(runs, begin).view(np.int64)), pa.array(np.add.reduceat(T.mix(runs), begin).view(np.int64)),
                 T.binaries((values & np.uint64(255)).astype(np.uint8).reshape(-1), np.full(len(rows), VALUES)),
                 T.ragged(key.view(np.int64).reshape(-1), np.full(len(rows), BANDS), pa.int64())],
                names=["id", "copy1", "copy2", "values", "bands"])


def _whole_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rows, sorted by the keys, in parts that hold whole groups, with where each row's group ends."""
    held: list[pa.RecordBatch] = []

    def part(batches: list[pa.RecordBatch]) -> tuple[pa.RecordBatch, np.ndarray]:
        whole = pa.Table.from_batches(batches).combine_chunks().to_batches()[0]
        at = np.stack([whole.column(k).to_numpy() for k in keys])
        ends = np.append(np.flatnonzero((at[:, 1:] != at[:, :-1]).any(0)) + 1, whole.num_rows)
        return whole, np.repeat(ends, np.diff(ends, prepend=0))

    for batch in batches:
        if not batch.num_rows:
            continue
        last = [batch.column(k)[batch.num_rows - 1] for k in keys]
        same = np.logical_and.reduce([batch.column(k).to_numpy() == x.as_py() for k, x in zip(keys, last, strict=True)])
        cut = int(np.argmax(same))
        if cut or held and any(held[-1].column(k)[0] != x for k, x in zip(keys, last, strict=True)):
            if ready := held + [batch.slice(0, cut)] * bool(cut):
                yield part(ready)
            held = []
        held.append(batch.slice(cut))
    if held:
        yield part(held)


def _likely(values: np.ndarray, ends: np.ndarray, side: np.ndarray, crossed: np.ndarray, ids: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of rows of a group that survive the comparison of their MinHash values."""
    tests = least_matches()
    partners = ends - np.arange(len(ends)) - 1
    total = np.concatenate([[0], np.cumsum(partners)])
    first = 0
    while first < len(ends):
        last = max(first + 1, int(np.searchsorted(total, total[first] + PAIRS, "right")) - 1)
        left = np.repeat(np.arange(first, last), partners[first:last])
        right = left + 1 + np.arange(len(left)) - (total[left] - total[first])
        # In a task for two different blocks, only pairs across them are its own.
        own = (~crossed[left] | (side[left] != side[right])) & (ids[left] != ids[right])
        left, right = left[own], right[own]
        match = np.zeros(len(left), np.int16)
        for n, least in tests:
            match += (values[left, n - STEP:n] == values[right, n - STEP:n]).sum(1, dtype=np.int16)
            keep = match >= least
            left, right, match = left[keep], right[keep], match[keep]
        yield left, right
        first = last


def _roots(left: np.ndarray, right: np.ndarray, root: np.ndarray) -> np.ndarray:
    """For each row, the smallest root that links lead to.

    A row that gets a new root leaves its old one behind, so callers hand out each pair of old and new
    root; together these connect whatever the links connect.
    """
    while True:
        new = root.copy()
        np.minimum.at(new, left, root[right])
        np.minimum.at(new, right, root[left])
        if (new == root).all():
            return root
        root = new


def _blocks(df: DataFrame, size: Column, most: int) -> DataFrame:
    """A copy of each row for every block that its own must meet: columns side, low and high."""
    blocks = F.ceil(size / most).cast("int")
    own = F.pmod(F.xxhash64("id"), blocks).cast("int")
    return df.withColumn("side", own).withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1))).select(
        *df.columns, "side", F.least("side", "other").alias("low"), F.greatest("side", "other").alias("high"))


def _link_bands(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows, ends in _whole_groups(batches, ["band", "low", "high"]):
        ids, side, crossed = rows.column("id").to_numpy(), rows.column("side").to_numpy(), rows.column("low").to_numpy() != rows.column("high").to_numpy()
        values = np.frombuffer(b"".join(rows.column("values").to_pylist()), np.uint8).reshape(-1, VALUES)
        root = ids.copy()
        for left, right in _likely(values, ends, side, crossed, ids):
            new = _roots(left, right, root)
            moved = np.flatnonzero(new != root)
            yield pa.RecordBatch.from_arrays([pa.array(root[moved]), pa.array(new[moved])], names=["a", "b"])
            root = new


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The distinct runs of words of each text, with its MinHash values."""
    for batch in batches:
        for rows, runs, begin in _shingled(batch.column("text")):
            values = (minhash(runs, begin) & np.uint64(255)).astype(np.uint8)
            sets = [np.unique(x) for x in np.split(runs, begin[1:])]
            kept = batch.select(["grp", "size", "id", "weight"]).take(pa.array(rows))
            yield pa.RecordBatch.from_arrays([*kept.columns, pa.array([x.tobytes() for x in values], pa.binary()), pa.array([x.tobytes() for x in sets], pa.binary())],
                                             names=["grp", "size", "id", "weight", "values", "runs"])


def _verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows, ends in _whole_groups(batches, ["grp", "low", "high"]):
        ids, weight, side, crossed = (rows.column(c).to_numpy() for c in ("id", "weight", "side", "low"))
        crossed = crossed != rows.column("high").to_numpy()
        values = np.frombuffer(b"".join(rows.column("values").to_pylist()), np.uint8).reshape(-1, VALUES)
        sets = rows.column("runs").to_pylist()
        size = np.array([len(x) // 8 for x in sets])
        begin = np.concatenate([[0], np.cumsum(size)])
        known, code = np.unique(np.frombuffer(b"".join(sets), np.uint64), return_inverse=True)
        flag = np.zeros(len(known), np.int32)
        links, root = np.zeros(len(ids), np.int64), ids.copy()
        for left, right in _likely(values, ends, side, crossed, ids):
            true = np.zeros(len(left), bool)
            cuts = np.append(np.flatnonzero(np.diff(left, prepend=-1)), len(left))
            for a, b in zip(cuts[:-1], cuts[1:], strict=True):
                one, others = left[a], right[a:b]
                flag[code[begin[one]:begin[one + 1]]] = 1
                low, high = others[0], others[-1]
                common = np.concatenate([[0], np.cumsum(flag[code[begin[low]:begin[high + 1]]])])
                common = common[begin[others + 1] - begin[low]] - common[begin[others] - begin[low]]
                flag[code[begin[one]:begin[one + 1]]] = 0
                true[a:b] = common >= THRESHOLD * (size[one] + size[others] - common) - 1e-9
            left, right = left[true], right[true]
            np.add.at(links, left, weight[right])
            np.add.at(links, right, weight[left])
            new = _roots(left, right, root)
            moved = np.flatnonzero(new != root)
            yield pa.RecordBatch.from_arrays([pa.array(root[moved]), pa.array(new[moved]), pa.array(np.zeros(len(moved), np.int64))], names=["id", "root", "links"])
            root = new
        some = np.flatnonzero(links)
        yield pa.RecordBatch.from_arrays([pa.array(ids[some]), pa.array(root[some]), pa.array(links[some])], names=["id", "root", "links"])


def near_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """doc_id, class_id (smallest id of all documents connected by links) and n_links (similar documents)."""
    spark = docs.sparkSession

    def kept(df: DataFrame) -> DataFrame:
        path = new_work_dir(spark, "near-copies")
        df.write.parquet(path)
        return spark.read.parquet(path)

    docs = docs.select(F.col(doc_id).cast("long").alias("id"), F.col(text).alias("text"))
    sketches = kept(docs.where("id IS NOT NULL").mapInArrow(_sketch, "id long, copy1 long, copy2 long, values binary, bands array<long>"))
    # Copies have equal sketches, so grouping by them costs no further comparison.
    texts = kept(sketches.groupBy("copy1", "copy2", "values", "bands").agg(F.min("id").alias("id"), F.count("*").alias("weight")))

    banded = texts.select("id", F.explode("bands").alias("band"))
    shared = (banded.groupBy("band").agg(F.count("*").alias("size"), F.bit_xor(F.xxhash64("id")).alias("x"), F.bit_xor(F.xxhash64("id", F.lit(1))).alias("y"))
              .where("size > 1").groupBy("size", "x", "y").agg(F.min("band").alias("band")).select("band", "size"))
    members = banded.join(shared, "band").join(texts.select("id", "values"), "id")
    links = (_blocks(members, F.col("size"), BAND_BLOCK).select("band", "low", "high", "side", "id", "values")
             .repartition("band", "low", "high").sortWithinPartitions("band", "low", "high").mapInArrow(_link_bands, "a long, b long"))
    groups = component_labels(links)

    sized = groups.join(groups.groupBy("component").agg(F.count("*").alias("size")), "component")
    members = texts.groupBy("id").agg(F.sum("weight").alias("weight")).join(sized.select(F.col("node").alias("id"), F.col("component").alias("grp"), "size"), "id")
    sets = docs.join(members, "id").select("grp", "size", "id", "weight", "text").mapInArrow(_sets, "grp long, size long, id long, weight long, values binary, runs binary")
    found = kept(_blocks(sets, F.col("size"), GROUP_BLOCK).select("grp", "low", "high", "side", "id", "weight", "values", "runs")
                 .repartition("grp", "low", "high").sortWithinPartitions("grp", "low", "high").mapInArrow(_verify, "id long, root long, links long"))

    classes = component_labels(found.select("id", "root")).withColumnRenamed("node", "id")
    joined = (texts.join(found.groupBy("id").agg(F.sum("links").alias("links")), "id", "left").join(classes, "id", "left")
              .select("copy1", "copy2", F.coalesce("component", "id").alias("class_id"), (F.coalesce("links", F.lit(0)) + F.col("weight") - 1).alias("n_links")))
    own = sketches.select("id", "copy1", "copy2").join(joined, ["copy1", "copy2"]).groupBy("id").agg(F.min("class_id").alias("class_id"), F.max("n_links").alias("n_links"))
    return docs.select("id").distinct().join(own, "id", "left").select(
        F.col("id").alias(doc_id), F.coalesce("class_id", "id").alias("class_id"), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"))


def one_of_each(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one document of each class of near copies: the one of the smallest id.

    Rows without an id stay; of rows repeated under one id, one stays.
    """
    first = near_copies(docs, doc_id, text).where("class_id = " + doc_id).select(doc_id)
    return docs.where(F.col(doc_id).isNotNull()).join(first, doc_id, "left_semi").dropDuplicates([doc_id]).union(docs.where(F.col(doc_id).isNull())).select(docs.columns)
