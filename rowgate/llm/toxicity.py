"""Score texts for toxicity, learning from confirmed toxic examples and unlabelled text.

Most harmful text is never labelled, so unlabelled text can't be taken as harmless. The classifier is
trained on a non-negative risk estimate instead: the loss of calling unlabelled text harmless, less the
part that the class prior says is due to hidden toxic text, never let below zero.

Features are runs of five bytes of the lower-cased text with word borders, so that forms of one word
share most of them; a text either holds one or doesn't, however long it is. Spark counts them in the
training texts, the most telling ones are kept, and a linear model is fitted in numpy on the driver.
Both the examples and the unlabelled texts used for fitting are bounded by arguments; every text is scored.

Null and empty texts hold no features and get the score of the model's bias. Without any toxic example
every text scores the class prior.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowgate.llm import text_arrays as T
from rowgate.session import new_work_dir

RUN = 5
BUCKETS = 1 << 22
_BLANK = np.where(T.IS_WORD, T.LOWER, np.uint8(32))


def features(column: pa.Array, known: np.ndarray | None = None) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """For row ranges, distinct (row, feature) pairs; ``known`` maps buckets to features, -1 for none."""
    data, offsets = T.text_bytes(column)
    for first, last in T.chunks(offsets):
        # Each text stands between two blanks, so that its first and last words have borders.
        size = np.diff(offsets[first:last + 1])
        begin = np.concatenate([[0], np.cumsum(size + 2)])
        text = np.full(begin[-1], 32, np.uint8)
        row = np.repeat(np.arange(last - first), size)
        text[np.arange(len(row)) + 2 * row + 1] = _BLANK[data[offsets[first]:offsets[last]]]
        code = np.zeros(max(len(text) - RUN + 1, 0), np.uint64)
        for k in range(RUN):
            code |= text[k:k + len(code)].astype(np.uint64) << np.uint64(8 * k)
        bucket = (T.mix(code) % np.uint64(BUCKETS)).astype(np.int64)
        row = np.repeat(np.arange(last - first), size + 2)[:len(bucket)]
        inside = np.arange(len(bucket)) + RUN <= begin[1:][row]
        if known is not None:
            bucket = known[bucket]
            inside &= bucket >= 0
        pairs = np.unique(row[inside] * BUCKETS + bucket[inside])
        yield first, last, pairs // BUCKETS, pairs % BUCKETS


@dataclass
class ToxicityModel:
    """Weights of the kept features, and the bias."""

    buckets: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, column: pa.Array) -> np.ndarray:
        known = np.full(BUCKETS, -1, np.int32)
        known[self.buckets] = np.arange(len(self.buckets))
        margin = np.full(len(column), self.bias)
        for first, last, row, feature in features(column, known):
            margin[first:last] += np.bincount(row, self.weights[feature], last - first)
        return 1 / (1 + np.exp(-np.clip(margin, -30, 30)))


def fit_risk(toxic: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int = 400, rate: float = 0.05) -> tuple[np.ndarray, float]:
    """Weights and bias of a linear model with the least non-negative positive-unlabelled risk."""
    w = np.zeros(toxic.shape[1] + 1, np.float32)
    w[-1] = np.log(prior / (1 - prior))
    first, second = np.zeros_like(w), np.zeros_like(w)
    decay = 0.2 / len(toxic)  # as strong as a fifth of one example
    sigmoid = lambda z: 1 / (1 + np.exp(-np.clip(z, -30, 30)))
    loss = lambda z: np.logaddexp(0, z)
    slope = lambda x, g: np.append(x.T @ g, g.sum()) / len(x)
    for step in range(1, steps + 1):
        p, u = toxic @ w[:-1] + w[-1], unlabelled @ w[:-1] + w[-1]
        hidden = loss(u).mean() - prior * loss(p).mean()  # risk of calling the truly harmless texts toxic
        grad = slope(unlabelled, sigmoid(u)) - prior * slope(toxic, sigmoid(p))
        if hidden < 0:
            grad = -grad  # overfitted: undo, rather than push the estimate further below zero
        else:
            grad += prior * slope(toxic, -sigmoid(-p))
        grad[:-1] += decay * w[:-1]
        first, second = 0.9 * first + 0.1 * grad, 0.999 * second + 0.001 * grad**2
        w -= rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    return w[:-1], float(w[-1])


def training_sample(texts: DataFrame, toxic: DataFrame, max_toxic: int, max_unlabelled: int) -> DataFrame:
    """Texts to learn from, as a stored table: text, ``p`` for confirmed examples, ``u`` for the unlabelled side.

    Both sides are thinned evenly, by a hash of the id, before any text moves: the ids of the examples kept are
    few enough to send to every task, and the other side is told by each row's own id.
    """
    part = F.pmod(F.xxhash64("id"), F.lit(1 << 20))
    share = lambda n, most: part < int((1 << 20) * min(1, most / max(n, 1)))
    examples = toxic.where(share(toxic.count(), max_toxic)).select("id", F.lit(True).alias("p"))
    # The unlabelled side stands for all text, so confirmed examples are in it as often as elsewhere.
    marked = texts.select("id", "text", share(texts.count(), max_unlabelled).alias("u")).join(F.broadcast(examples), "id", "left")
    path = new_work_dir(texts.sparkSession, "toxicity-sample")
    marked.select("text", F.coalesce("p", F.lit(False)).alias("p"), "u").where("p OR u").write.parquet(path)
    return texts.sparkSession.read.schema("text string, p boolean, u boolean").parquet(path)


def train(texts: DataFrame, toxic: DataFrame, prior: float, max_toxic: int = 4_000, max_unlabelled: int = 12_000, kept: int = 1_536) -> ToxicityModel:
    """Fit on ``texts`` (id, text), of which those in ``toxic`` (id, each once) are confirmed examples.

    All other rows count as unlabelled. More rows than about the two bounds are thinned to them.
    """
    prior = min(max(prior, 1e-3), 0.999)
    chosen = training_sample(texts, toxic, max_toxic, max_unlabelled)
    sizes = chosen.agg(F.count_if("p"), F.count_if("u")).first()
    if not sizes[0]:
        return ToxicityModel(np.zeros(0, np.int64), np.zeros(0), float(np.log(prior / (1 - prior))))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sides = [batch.column(k).to_numpy(zero_copy_only=False).astype(bool) for k in ("p", "u")]
            for first, _, row, bucket in features(batch.column("text")):
                found, at = np.unique(bucket, return_inverse=True)
                yield pa.RecordBatch.from_arrays([pa.array(found), *(pa.array(np.bincount(at, side[first + row], len(found)).astype(np.int64)) for side in sides)], names=["bucket", "p", "u"])

    in_p, in_u = (max(x, 1) for x in sizes)
    # Of the texts that hold a feature, this share should be toxic; the added counts doubt rare features.
    toxic_share = prior * (F.col("p") / in_p) / ((F.col("u") + 2) / in_u)
    told = (chosen.mapInArrow(count, "bucket long, p long, u long").groupBy("bucket").agg(F.sum("p").alias("p"), F.sum("u").alias("u"))
            .where((F.col("p") >= 3) & (toxic_share > 0.5)).orderBy(F.desc("p"), "bucket").limit(kept))
    buckets = np.array(sorted(r["bucket"] for r in told.collect()), np.int64)
    known = np.full(BUCKETS, -1, np.int32)
    known[buckets] = np.arange(len(buckets))

    def table(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held = np.zeros((batch.num_rows, len(buckets)), bool)
            for first, _, row, feature in features(batch.column("text"), known):
                held[first + row, feature] = True
            yield pa.RecordBatch.from_arrays([batch.column("p"), batch.column("u"), pa.array([x.tobytes() for x in np.packbits(held, axis=1)], pa.binary())], names=["p", "u", "held"])

    rows = chosen.mapInArrow(table, "p boolean, u boolean, held binary").collect()
    rows.sort(key=lambda r: (bytes(r["held"]), r["p"], r["u"]))  # sums don't depend on the order of tasks
    sides = []
    for side in ("p", "u"):
        packed = np.frombuffer(b"".join(r["held"] for r in rows if r[side]), np.uint8).reshape(-1, max(-(-len(buckets) // 8), 1))
        sides.append(np.unpackbits(packed, axis=1, count=len(buckets)).astype(np.float32))
    weights, bias = fit_risk(*sides, prior) if len(buckets) and all(map(len, sides)) else (np.zeros(len(buckets)), float(np.log(prior / (1 - prior))))
    return ToxicityModel(buckets, weights, bias)


def scores(docs: DataFrame, model: ToxicityModel, text: str = "text", name: str = "toxicity") -> DataFrame:
    """``docs`` with the score from 0 to 1 in column ``name``, which replaces one of that name."""
    @F.arrow_udf("double")
    def score(column: pa.Array) -> pa.Array:
        return pa.array(model.score(column))

    return docs.withColumn(name, score(F.col(text)))
