"""Nearest vectors by inner product, from balanced posting lists.

Centroids are fitted in numpy on a sample, with a growing price on crowded ones so that the lists come out
alike. Their number grows with the root of the table, and so does the sample. Every vector is indexed: it goes
to the list of its nearest centroid and, if it lies near a border, to the others that are almost as near.
Centroids are found through a graph held in memory: from one entry point in each region, a vector goes
on through the neighbours of the nearest centroids it has met.
A query reads the lists whose centroids are at most so many times as far as its nearest one, so queries in the
middle of a cluster read few lists and those at borders more. The ratio is the one that would have found the
share ``recall`` of true neighbours within the sample. Where the lists hold too few other ids, a query goes on
to its next nearest lists until it has met ``k`` or read them all.

One more coordinate makes all vectors equally long; the nearest then has the largest inner product.
Neighbouring lists share a shelf of about ``BLOCK`` vectors, to which a query travels once. Longer lists take
several shelves, and queries are read in a stream, so no task holds a whole hot list.
Scores are computed from the original vectors in double precision.

Vectors that are null, zero, of another length than most, or hold null or non-finite components take no
part. Ties go to the smaller id. Rows repeated under one id count once, by their best score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowgate.llm.text_arrays import mix
from rowgate.session import new_work_dir

#: Vectors that centroids are fitted on: at least so many, and so many for each list.
SAMPLE, SAMPLE_PER_LIST = 40_000, 8
#: Lists for each unit of the table's root.
LISTS = 4
BLOCK = 4_096
#: Nearest centroids whose neighbours a search looks at; a vector goes to at most so many lists.
WIDTH = 6
SPREAD = 1.01
RECALL = 0.97


@dataclass
class Centroids:
    """Centres of the lists, the graph between them (the neighbours of centre c are
    ``links[cuts[c]:cuts[c + 1]]``), where searches enter it, how far a vector typically is from its centre, and
    how many times as far as its nearest centre a query reads."""

    centres: np.ndarray
    links: np.ndarray
    cuts: np.ndarray
    entries: np.ndarray
    typical: float
    reach: float = 1.0

    def near(self, x: np.ndarray, width: int, reach: float = 0.0) -> tuple[np.ndarray, ...]:
        """Vector, centre, distance and place of the centres near each vector, nearest first.

        These are ``width`` centres and all others at most ``reach`` times as far as the nearest, or as a vector
        typically is from its centre if that is more.
        """
        n, rows = len(self.centres), np.arange(len(x))
        size = (x**2).sum(1), (self.centres**2).sum(1)

        def measured(pair: np.ndarray) -> np.ndarray:
            row, at = np.divmod(pair, n)
            return np.sqrt(np.maximum(size[0][row] + size[1][at] - 2 * np.einsum("ij,ij->i", x[row], self.centres[at]), 0))

        met = (rows[:, None] * n + self.entries).ravel()  # pairs of a vector and a centre, as one number
        far, passed, ranging = measured(met), np.zeros(len(met), bool), False
        while True:
            order = np.lexsort((met, far, met // n))
            met, far, passed = met[order], far[order], passed[order]
            row = met // n
            first = np.searchsorted(row, rows)
            place = np.arange(len(met)) - first[row]
            use = place < width
            if ranging:
                use |= far <= reach * np.maximum(far[first], self.typical)[row] + 1e-12
            onward = met[use & ~passed]
            if not len(onward):
                if ranging or not reach:
                    return row[use], met[use] % n, far[use], place[use]
                ranging = True  # the nearest centre is known now
                continue
            passed |= use
            begin, count = self.cuts[onward % n], np.diff(self.cuts)[onward % n]
            link = np.arange(count.sum()) + np.repeat(begin - np.cumsum(count) + count, count)
            new = np.setdiff1d(np.repeat(onward // n * n, count) + self.links[link], met)
            met, far, passed = np.append(met, new), np.append(far, measured(new)), np.append(passed, np.zeros(len(new), bool))


def lifted(x: np.ndarray, length: float, query: bool = False) -> np.ndarray:
    """Vectors with the coordinate that evens out their lengths; queries are scaled and get a zero."""
    size = np.linalg.norm(x, axis=1, keepdims=True)
    if query:
        return np.hstack([x / size * length, np.zeros_like(size)])
    return np.hstack([x, np.sqrt(np.maximum(length**2 - size**2, 0))])


def _closest(x: np.ndarray, centres: np.ndarray, many: int = 1, price: np.ndarray | float = 0.0) -> np.ndarray:
    """The nearest centres of each vector, in blocks."""
    size, out = (centres**2).sum(1) + price, []
    for i in range(0, len(x), 4_096):
        far = size - 2 * x[i:i + 4_096] @ centres.T
        out.append(far.argmin(1)[:, None] if many == 1 else np.argsort(far, axis=1, kind="stable")[:, :many])
    return np.concatenate(out)


def _balanced(x: np.ndarray, parts: int, length: float, rng: np.random.Generator, rounds: int = 12) -> np.ndarray:
    """Centres of balanced k-means."""
    parts = max(1, min(parts, len(x)))
    centres, price = x[rng.choice(len(x), parts, replace=False)], np.zeros(parts)
    for _ in range(rounds):
        own = _closest(x, centres, price=price)[:, 0]
        size = np.bincount(own, minlength=parts)
        total = np.zeros_like(centres)
        np.add.at(total, own, x)
        centres = np.where(size[:, None] > 0, total / np.maximum(size, 1)[:, None], x[rng.integers(0, len(x), parts)])
        price += 0.01 * length**2 * (size * parts / len(x) - 1).clip(-1, 2)
    return centres[np.unique(_closest(x, centres))]  # a centre that nothing is nearest to stays out


def fit(sample: np.ndarray, length: float, lists: int, k: int = 20, recall: float = RECALL, degree: int = 8) -> Centroids:
    """Centroids of a sample of vectors: first of regions, then of the lists in each, linked to their nearest."""
    x, rng = lifted(sample, length), np.random.default_rng(5)
    regions = _balanced(x, round(lists**0.5), length, rng)
    own = _closest(x, regions)[:, 0]
    centres = [_balanced(x[own == r], round(lists * np.mean(own == r)), length, rng) for r in range(len(regions))]
    centres = np.concatenate(centres)
    near = _closest(centres, centres, degree + 1)
    start = np.repeat(np.arange(len(centres)), near.shape[1])
    # Links lead both ways, so that no centre is out of reach.
    ends = np.unique(np.concatenate([np.stack([start, near.ravel()]), np.stack([near.ravel(), start])], axis=1), axis=1)
    cuts = np.searchsorted(ends[0], np.arange(len(centres) + 1))
    typical = float(np.median(np.linalg.norm(x - centres[_closest(x, centres)[:, 0]], axis=1)))
    index = Centroids(centres, ends[1], cuts, np.unique(_closest(regions, centres)), typical)
    if len(x) > 1:
        # Neighbours within a sample lie farther apart than in the whole table, so this errs on the wide side.
        asked = rng.choice(len(x), min(len(x), 500), replace=False)
        score = sample[asked] @ sample.T
        score[np.arange(len(asked)), asked] = -np.inf
        found = np.argsort(-score, axis=1)[:, :min(k, len(x) - 1)]
        far = np.stack([np.linalg.norm(q - centres, axis=1) for q in lifted(sample[asked], length, True)])
        own = np.zeros(len(x), int)
        for some in np.array_split(np.unique(found), -(-found.size // 1_000)):
            if len(some):
                _, at, _, place = index.near(x[some], WIDTH)
                own[some] = at[place == 0]  # the list they go to, even where the graph misses the very nearest
        index.reach = max(1.0, float(np.quantile(np.take_along_axis(far, own[found], 1) / np.maximum(far.min(1), index.typical)[:, None], recall)))
    return index


def _matrix(column: pa.Array, size: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, size)


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20, vec_id: str = "vec_id", vector: str = "embedding", lists: int | None = None,
            spread: float = SPREAD, recall: float = RECALL, sample: int = SAMPLE) -> DataFrame:
    """query_id, rank, vec_id and score of each query's k nearest vectors, its own id aside."""
    x = F.col(vector)
    sound = F.coalesce(F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))) & F.exists(x, lambda v: v != 0), F.lit(False))
    kind = "array<float>" if {df.schema[vector].dataType.simpleString() for df in (vectors, queries)} == {"array<float>"} else "array<double>"
    tidy = lambda df: df.where(F.col(vec_id).isNotNull() & sound).select(F.col(vec_id).cast("long").alias("id"), x.cast(kind).alias("x"))
    vectors, queries = tidy(vectors), tidy(queries)
    norm = F.sqrt(F.aggregate("x", F.lit(0.0), lambda a, v: a + v.cast("double") * v))
    shape = vectors.groupBy(F.size("x").alias("size")).agg(F.count("*").alias("n"), F.max(norm).alias("length")).orderBy(F.desc("n"), "size").first()
    spark = vectors.sparkSession
    if shape is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    size, rows, length = shape
    vectors, queries = vectors.where(F.size("x") == size), queries.where(F.size("x") == size)
    lists = lists or max(1, round(LISTS * rows**0.5))
    sample = max(sample, SAMPLE_PER_LIST * lists)
    chosen = vectors.where(F.pmod(F.xxhash64("id", "x"), F.lit(1 << 40)) < int((1 << 40) * min(1, sample / rows))).orderBy("id").limit(2 * sample).select("x").toArrow()
    if not chosen.num_rows:
        chosen = vectors.limit(1).select("x").toArrow()
    index = fit(_matrix(chosen.column("x").combine_chunks(), size), length, lists, k, recall)
    shared = spark.sparkContext.broadcast(index)  # grows with the root of the table

    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Vectors with the lists they go to."""
        for batch in (b.slice(i, 1_000) for b in batches for i in range(0, b.num_rows, 1_000)):
            row, at, far, nth = shared.value.near(lifted(_matrix(batch.column("x"), size), length), WIDTH)
            goes = far <= spread * far[nth == 0][row] + 1e-12
            yield pa.RecordBatch.from_arrays([pa.array(at[goes]), pa.array(nth[goes] == 0), *batch.take(pa.array(row[goes])).columns], names=["list", "first", "id", "x"])

    path = new_work_dir(spark, "vector-lists")
    vectors.mapInArrow(post, f"list long, first boolean, id long, x {kind}").write.parquet(path)
    posted = spark.read.parquet(path)
    # Two numbers a list. Each id counts in one list only, so lists read together hold at least their sum.
    held, count = np.zeros((2, len(index.centres)), np.int64)
    for at, n in posted.where("first").groupBy("id").agg(F.min("list").alias("list")).groupBy("list").count().collect():
        held[at] = n
    for at, n in posted.groupBy("list").count().collect():
        count[at] = n
    shelf, shelves = (np.cumsum(count) - count) // BLOCK, np.maximum(-(-count // BLOCK), 1)

    def store(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Indexed vectors with the shelf of their list, or one of several by a hash of the id."""
        for batch in batches:
            at, ids = batch.column("list").to_numpy(), batch.column("id").to_numpy()
            place = shelf[at] + (mix(ids.view(np.uint64)) >> np.uint64(1)).astype(np.int64) % shelves[at]
            own = pa.ListArray.from_arrays(np.arange(len(at) + 1, dtype=np.int32), pa.array(at))
            yield pa.RecordBatch.from_arrays([pa.array(place), pa.array(np.zeros(len(at), bool)), own, *batch.select(["id", "x"]).columns], names=names)

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Queries, once for each shelf, with the lists they read there."""
        for batch in (b.slice(i, 250) for b in batches for i in range(0, b.num_rows, 250)):
            asked, width = lifted(_matrix(batch.column("x"), size), length, True), WIDTH
            while True:
                row, at, far, nth = shared.value.near(asked, width, shared.value.reach)
                before = np.cumsum(held[at]) - held[at]
                before -= before[nth == 0][row]
                if width >= len(held) or (np.bincount(row, held[at], len(asked)) > k).all():
                    break
                width *= 2
            edge = np.maximum(far[nth == 0], shared.value.typical)[row]
            reads = (far <= shared.value.reach * edge + 1e-12) | (before <= k)  # one of the ids may be the query's own
            row, at = row[reads], at[reads]
            many = shelves[at]
            place = np.repeat(shelf[at] - np.cumsum(many) + many, many) + np.arange(many.sum())
            row, at = np.repeat(row, many), np.repeat(at, many)
            order = np.lexsort((at, place, row))
            row, at, place = row[order], at[order], place[order]
            lead = np.flatnonzero((np.diff(row, prepend=-1) != 0) | (np.diff(place, prepend=-1) != 0))
            read = pa.ListArray.from_arrays(np.append(lead, len(row)).astype(np.int32), pa.array(at))
            yield pa.RecordBatch.from_arrays([pa.array(place[lead]), pa.array(np.ones(len(lead), bool)), read, *batch.take(pa.array(row[lead])).columns], names=names)

    names = ["shelf", "asks", "lists", "id", "x"]
    placed = f"shelf long, asks boolean, lists array<long>, id long, x {kind}"
    both = posted.select("list", "id", "x").mapInArrow(store, placed).union(queries.mapInArrow(ask, placed))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, held = None, []  # parts of the shelf, and once queries come, the shelf
        for batch in batches:
            keys = batch.column("shelf").to_numpy() << 1 | batch.column("asks").to_numpy(zero_copy_only=False)
            cuts = np.append(np.flatnonzero(np.diff(keys, prepend=-1)), len(keys))
            for a, b in zip(cuts[:-1], cuts[1:], strict=True):
                part = batch.slice(a, b - a)
                if own != keys[a] >> 1:
                    own, held = keys[a] >> 1, []
                if not keys[a] & 1:
                    held.append((part.column("lists").flatten().to_numpy(), part.column("id").to_numpy(), _matrix(part.column("x"), size)))
                elif held:
                    if not isinstance(held[0], Shelf):
                        held = [Shelf.of(*map(np.concatenate, zip(*held, strict=True)))]
                    for i in range(0, len(part), 512):
                        yield held[0].best(part.slice(i, 512), k, size)

    ranked = (both.repartition("shelf").sortWithinPartitions("shelf", "asks").mapInArrow(search, "query_id long, vec_id long, score double")
              .groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
              .groupBy("query_id").agg(F.slice(F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("s"), "vec_id"))), 1, k).alias("found")))
    return ranked.select("query_id", F.posexplode("found").alias("rank", "x")).select("query_id", (F.col("rank") + 1).alias("rank"), "x.vec_id", (-F.col("x.s")).alias("score"))


@dataclass
class Shelf:
    """Vectors of neighbouring lists, by list; ``cuts`` says where each list starts."""

    lists: np.ndarray
    cuts: np.ndarray
    ids: np.ndarray
    vectors: np.ndarray

    @staticmethod
    def of(lists: np.ndarray, ids: np.ndarray, vectors: np.ndarray) -> Shelf:
        order = np.argsort(lists, kind="stable")
        names, cuts = np.unique(lists[order], return_index=True)
        return Shelf(names, np.append(cuts, len(lists)), ids[order], vectors[order])

    def best(self, asked: pa.RecordBatch, k: int, size: int) -> pa.RecordBatch:
        """The k best ids for each query, from the lists it reads; sums in one fixed order make equal vectors tie exactly."""
        queries, own, ids = _matrix(asked.column("x"), size), asked.column("id").to_numpy(), self.ids
        read = asked.column("lists")
        reader, read = np.repeat(np.arange(len(own)), read.value_lengths().to_numpy()), read.flatten().to_numpy()
        rough = np.full((len(own), len(ids)), -np.inf)
        for name, a, b in zip(self.lists, self.cuts[:-1], self.cuts[1:], strict=True):
            rows = reader[read == name]
            rough[rows, a:b] = queries[rows] @ self.vectors[a:b].T
        rough[own[:, None] == ids] = -np.inf
        by_id = np.argsort(ids, kind="stable")
        starts = np.flatnonzero(np.diff(ids[by_id], prepend=ids[by_id[0]] - 1))
        best = rough if len(starts) == len(ids) else np.maximum.reduceat(rough[:, by_id], starts, axis=1)
        edge = np.partition(best, -k, axis=1)[:, -k] if len(starts) > k else np.full(len(own), -np.inf)
        edge = np.where(np.isfinite(edge), edge - 1e-9 * np.abs(np.where(np.isfinite(edge), edge, 0)) - 1e-9, -np.inf)
        row, at = np.nonzero((rough >= edge[:, None]) & np.isfinite(rough))
        score = (queries[row] * self.vectors[at]).sum(1)
        order = np.lexsort((ids[at], -score, row))
        row, at, score = row[order], at[order], score[order]
        if len(starts) < len(ids):
            once = np.sort(np.unique(np.stack([row, ids[at]]), axis=1, return_index=True)[1])
            row, at, score = row[once], at[once], score[once]
        first = np.searchsorted(row, np.arange(len(own)))
        keep = np.arange(len(row)) - first[row] < k
        return pa.RecordBatch.from_arrays([pa.array(own[row[keep]]), pa.array(ids[at[keep]]), pa.array(score[keep])], names=["query_id", "vec_id", "score"])
