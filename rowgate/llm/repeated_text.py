"""Remove passages of 50 bytes and more that an earlier document already holds, down to the byte.

The index is a family of sorted suffix tables. Keeping every suffix would take many times the text, so
only some starts are kept, chosen by content: of the 27 runs of 24 bytes in a string of 50, the one with
the smallest hash. Equal strings choose alike. A start stands for all strings of 50 bytes that choose it;
together they are one stretch of 50 to 76 bytes, and the table holds the stretch's hash and its document.

* Each Arrow batch of documents gets such a table, sorted, in parts by hash.
* The tables of a part arrive in one task and join its levels: tables of like size merge, so that each
  entry is merged a logarithmic number of times. Where two tables hold the same stretch, the later
  document's is reported as repeated and leaves the table, so a passage in any number of documents takes
  one entry.
* Stretches that differ but share their chosen start may still share some strings of 50 bytes. Their
  first holders are read again, and their single strings settled in the same way.
* What repeats goes back to the texts by homes, groups of texts of bounded size. A part of the index sends one row
  to each home instead of one to each text, as most parts hold entries of most texts.

Null texts count as empty. Rows repeated under one id don't remove each other's text. Rows without an id
are left as they are. Matches never cross documents, and are judged on the texts as given.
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

LENGTH, RUN = 50, 24
#: Bytes of text whose entries one part of the index is meant to hold.
PART_BYTES = 32 << 20
#: Parts of the second pass for each of the first, and bytes of text expanded at once.
SINGLE_PARTS, SLICE_BYTES = 3, 5 << 20
#: Ranges that a task gathers before it sends them to their homes.
HELD_RANGES = 1 << 20
#: Makes Spark delete what a query has shuffled as soon as it ends. The tables of the first pass are as large as the
#: texts, and are not needed once their findings are written.
FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_FIELDS = {"part": "int", "ids": "binary", "texts": "binary", "count": "binary", "key": "binary", "near": "binary", "far": "binary", "more": "binary"}
_RANGES = {"home": "int", "settled": "boolean", "ids": "binary", "texts": "binary", "count": "binary", "starts": "binary", "ends": "binary"}
_SPANS = {"id": "long", "txt": "long", "starts": "binary", "ends": "binary"}
_ddl = lambda fields: ", ".join(f"{k} {v}" for k, v in fields.items())


@dataclass
class Table:
    """Entries of an index: a key, its document and text, where a stretch starts, and how many more strings follow its first."""

    key: np.ndarray
    id: np.ndarray
    txt: np.ndarray
    start: np.ndarray
    more: np.ndarray

    def take(self, at: np.ndarray) -> Table:
        return Table(*(x[at] for x in vars(self).values()))

    def split(self) -> tuple[np.ndarray, np.ndarray]:
        """Places of the entries of each key's first document, by key, and of later documents."""
        order = np.argsort(self.key)
        key, own = self.key[order], self.id[order]
        heads = np.flatnonzero(np.concatenate([np.ones(len(key[:1]), bool), key[1:] != key[:-1]]))
        if len(heads) == len(key):
            return order, order[:0]
        later = own > np.repeat(np.minimum.reduceat(own, heads), np.diff(np.append(heads, len(key))))
        return order[~later], order[later]

    def merged(self, other: Table | None) -> tuple[Table, Table]:
        """One sorted table that keeps each key's first document, and the entries of later ones."""
        both = self if other is None else Table(*(np.concatenate(x) for x in zip(vars(self).values(), vars(other).values(), strict=True)))
        return tuple(both.take(at) for at in both.split())

    def ranges(self, settled: bool) -> Ranges:
        """Byte ranges of settled entries, or from the first to the last start of those that aren't."""
        start = self.start.astype(np.int64)
        return _merged([(self.id, self.txt, start, start + self.more + (LENGTH if settled else 0))])


#: Id, text, start and end of byte ranges.
Ranges = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]


def _place(i: np.ndarray, x: np.ndarray) -> np.ndarray:
    """32 bits that tell where a text stands among all."""
    return T.mix(i.view(np.uint64) ^ x.view(np.uint64)) >> np.uint64(32)


def _leads(i: np.ndarray, x: np.ndarray) -> np.ndarray:
    """Whether a range is the first of its text."""
    return np.concatenate([np.ones(len(i[:1]), bool), (i[1:] != i[:-1]) | (x[1:] != x[:-1])])


def _merged(found: list[Ranges]) -> Ranges:
    """All ranges in the order of their texts, merged where they touch."""
    i, x, start, end = map(np.concatenate, zip(*found, strict=True))
    if not len(i):
        return i, x, start, end
    order = np.argsort(_place(i, x) << np.uint64(32) | start.astype(np.uint64))
    i, x, start, end = i[order], x[order], start[order], end[order]
    # With each text's positions moved behind those of the text before, one running maximum serves all.
    shift = (np.cumsum(_leads(i, x)) - 1) * (int(end.max()) + 1)
    reach = np.maximum.accumulate(end + shift)
    lead = np.concatenate([[True], (start + shift)[1:] > reach[:-1]])
    last = np.append(np.flatnonzero(lead)[1:] - 1, len(lead) - 1)
    return i[lead], x[lead], start[lead], (reach - shift)[last]


def _to_homes(found: list[Ranges], settled: bool, homes: int) -> pa.RecordBatch:
    """One row for each home, with the ranges of all its texts."""
    i, x, start, end = _merged(found)
    text = np.flatnonzero(_leads(i, x))
    home = (_place(i[text], x[text]) * np.uint64(homes) >> np.uint64(32)).astype(np.int32)
    first = np.flatnonzero(np.diff(home, prepend=-1))
    texts, ranges = np.diff(np.append(first, len(text))), np.diff(np.append(text[first], len(i)))
    count = np.diff(np.append(text, len(i))).astype("<u4")
    values = [T.binaries(v, n) for v, n in ((i[text], texts), (x[text], texts), (count, texts), (start.astype("<u4"), ranges), (end.astype("<u4"), ranges))]
    return pa.RecordBatch.from_arrays([pa.array(home[first]), pa.array(np.full(len(first), settled)), *values], names=list(_RANGES))


def _to_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each text, with its ranges from all parts of the index."""
    for home in T.grouped(batches, "home"):
        found = []
        for row in home.to_pylist():
            count = np.frombuffer(row["count"], "<u4")
            found.append((*(np.repeat(np.frombuffer(row[k], np.int64), count) for k in ("ids", "texts")), *(np.frombuffer(row[k], "<u4").astype(np.int64) for k in ("starts", "ends"))))
        i, x, start, end = _merged(found)
        text = np.flatnonzero(_leads(i, x))
        size = np.diff(np.append(text, len(i)))
        yield pa.RecordBatch.from_arrays([pa.array(i[text]), pa.array(x[text]), T.binaries(start.astype("<u4"), size), T.binaries(end.astype("<u4"), size)], names=list(_SPANS))


_BYTE = T.mix(np.arange(1, 257, dtype=np.uint64))


def _hashes(text: np.ndarray) -> dict[int, np.ndarray]:
    """Hash of the run of so many bytes from each position, built by doubling."""
    out = {1: _BYTE[text]}
    join = lambda a, b, n: out[a][:len(out[a]) - b] * np.uint64(0x9E3779B97F4A7C15 + 2 * n) + out[b][a:]
    for n, a, b in ((2, 1, 1), (4, 2, 2), (8, 4, 4), (16, 8, 8), (24, 16, 8), (48, 24, 24), (50, 48, 2)):
        out[n] = join(a, b, n) if len(text) >= n else np.zeros(0, np.uint64)
    return {RUN: out[24], LENGTH: T.mix(out[50])}


def stretches(text: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Row, start, further strings, hash of the chosen run and hash of the whole stretch."""
    found = _hashes(text)
    if not len(found[LENGTH]):
        return tuple(np.zeros(0, np.uint64 if k > 2 else np.int64) for k in range(5))
    place = np.uint64((1 << 26) - 1)
    least = (T.mix(found[RUN]) & ~place) | np.arange(len(found[RUN]), dtype=np.uint64)
    for step in (1, 2, 4, 8, 11):  # smallest of 2, 4, 8, 16, 27
        least = np.minimum(least[:-step], least[step:])
    least = (least[:len(found[LENGTH])] & place).astype(np.int64)
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[:len(least)]
    whole = np.flatnonzero(np.arange(len(least)) + LENGTH <= offsets[1:][row])
    lead = np.flatnonzero(np.concatenate([[True], (least[whole][1:] != least[whole][:-1]) | (row[whole][1:] != row[whole][:-1])])) if len(whole) else whole
    last = np.append(lead[1:], len(whole)) - 1
    a, b = whole[lead], whole[last] if len(whole) else whole
    stretch = T.mix(found[LENGTH][a] + found[LENGTH][b] * np.uint64(0xD6E8FEB86659FD93) + (b - a).astype(np.uint64))
    return row[a], a - offsets[row[a]], b - a, T.mix(found[RUN][least[a]]), stretch


def _packed(part: int, ids: np.ndarray, txt: np.ndarray, doc: np.ndarray, key: np.ndarray, start: np.ndarray, more: np.ndarray) -> pa.RecordBatch:
    """Entries in the order of the batch's documents, as small as they get: each document once with its
    number of entries, starts as steps from the one before, in two halves of which one is mostly zero."""
    lead = np.flatnonzero(np.concatenate([np.ones(len(doc[:1]), bool), doc[1:] != doc[:-1]]))
    step = np.diff(start, prepend=0).astype("<i8")
    step[lead] = start[lead]
    values = [ids[doc[lead]], txt[doc[lead]], np.diff(np.append(lead, len(doc))).astype("<u4"), key, (step & 0xFFFF).astype("<u2"), (step >> 16).astype("<u2"), more.astype("<u1")]
    return pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), *(pa.array([v.tobytes()], pa.binary()) for v in values)], names=list(_FIELDS))


def _unpacked(row: dict) -> Table:
    count = np.frombuffer(row["count"], "<u4")
    step = np.frombuffer(row["near"], "<u2") + (np.frombuffer(row["far"], "<u2").astype(np.int64) << 16)
    total, lead = np.cumsum(step), np.cumsum(count) - count
    start = total - np.repeat(total[lead] - step[lead], count)
    ids, texts = (np.repeat(np.frombuffer(row[k], np.int64), count) for k in ("ids", "texts"))
    return Table(np.frombuffer(row["key"], np.uint64), ids, texts, start.astype(np.uint32), np.frombuffer(row["more"], "<u1"))


def _parted(ids: np.ndarray, txt: np.ndarray, doc: np.ndarray, key: np.ndarray, start: np.ndarray, more: np.ndarray, part: np.ndarray) -> Iterator[pa.RecordBatch]:
    """A batch's entries in parts. What repeats within the batch is settled here: its merged ranges are sent
    along with part -1, so that a passage many documents share takes one entry a batch."""
    table = Table(key, ids[doc], txt[doc], start, more)
    own, later = table.split()
    own.sort()
    order = own[np.argsort(part[own].astype(np.uint16) if part.max(initial=0) < 1 << 16 else part[own], kind="stable")]
    cuts = np.append(np.flatnonzero(np.diff(part[order], prepend=-1)), len(order))
    for a, b in zip(cuts[:-1], cuts[1:], strict=True):
        at = order[a:b]
        yield _packed(int(part[at[0]]), ids, txt, doc[at], key[at], start[at], more[at])
    if len(later):
        values = table.take(later).ranges(True)
        parts = [v.astype(k).tobytes() for v, k in zip(values, ("<i8", "<i8", "<u4", "<u4"), strict=True)]
        yield pa.RecordBatch.from_arrays([pa.array([-1 - int(ids[0] % 1_024)], pa.int32()), *(pa.array([x], pa.binary()) for x in [*parts[:2], b"", b"", *parts[2:], b""])], names=list(_FIELDS))


def _levels(batches: Iterator[pa.RecordBatch], again: bool, homes: int) -> Iterator[pa.RecordBatch]:
    """Merge the tables of each part and report what repeats; ``again``: and what must be read again."""
    part, levels = None, []
    held: dict[bool, list[Ranges]] = {True: [], False: []}

    def report(found: Ranges, settled: bool) -> Iterator[pa.RecordBatch]:
        if len(found[0]):
            held[settled].append(found)
            if sum(len(x[0]) for x in held[settled]) >= HELD_RANGES:
                yield _to_homes(held[settled], settled, homes)
                held[settled] = []

    def finish() -> Iterator[pa.RecordBatch]:
        whole = None
        while levels:
            whole, later = levels.pop().merged(whole)
            yield from report(later.ranges(True), True)
        if again and whole is not None and len(whole.key):
            start = whole.key >> np.uint64(36)
            lead = np.flatnonzero(np.diff(start, prepend=~start[:1]))
            size = np.diff(np.append(lead, len(start)))
            differ = lambda x: np.maximum.reduceat(x, lead) != np.minimum.reduceat(x, lead)
            several = np.repeat(differ(whole.key) & differ(whole.id), size)
            yield from report(whole.take(np.flatnonzero(several)).ranges(False), False)

    for batch in batches:
        for k in range(batch.num_rows):
            row = batch.slice(k, 1).to_pylist()[0]
            if row["part"] < 0:
                ids, texts, start, end = (np.frombuffer(row[k], kind) for k, kind in (("ids", "<i8"), ("texts", "<i8"), ("near", "<u4"), ("far", "<u4")))
                yield from report((ids, texts, start.astype(np.int64), end.astype(np.int64)), True)
                continue
            table = _unpacked(row)
            if row["part"] != part:
                yield from finish()
                part = row["part"]
            while levels and len(levels[-1].key) <= 2 * len(table.key):
                table, later = table.merged(levels.pop())
                yield from report(later.ranges(True), True)
            levels.append(table)
    yield from finish()
    for settled, found in held.items():
        if found:
            yield _to_homes(found, settled, homes)


def _joined(ranges: DataFrame) -> DataFrame:
    """All ranges of a text in one row; their number is bounded by the text."""
    spans = ranges.repartition("home").sortWithinPartitions("home").mapInArrow(_to_texts, _ddl(_SPANS))
    return spans.groupBy("id", "txt").agg(F.collect_list(F.struct("starts", "ends")).alias("found"))


def _ranges(found: list[dict]) -> tuple[np.ndarray, np.ndarray]:
    return tuple(np.frombuffer(b"".join(x[k] for x in found or []), "<u4").astype(np.int64) for k in ("starts", "ends"))


def repeated(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """id, text, and found: byte ranges of the text that earlier documents hold, in pieces that may overlap."""
    spark = docs.sparkSession

    def kept(df: DataFrame) -> DataFrame:
        path = new_work_dir(spark, "repeated-text")
        before = spark.conf.get(FREE_SHUFFLES)
        spark.conf.set(FREE_SHUFFLES, "true")
        try:
            df.write.parquet(path)
        finally:
            spark.conf.set(FREE_SHUFFLES, before)
        return spark.read.parquet(path)

    docs = docs.select(F.col(doc_id).cast("long").alias("id"), F.coalesce(text, F.lit("")).alias("text"), F.xxhash64(text).alias("txt"))
    indexed = f"id IS NOT NULL AND octet_length(text) >= {LENGTH}"
    long_enough, rest = docs.where(indexed), docs.where(f"NOT ({indexed})")
    parts = max(1, -(-(long_enough.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // PART_BYTES))

    def tables(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in T.parts(batches, "text", SLICE_BYTES):
            data, offsets = T.text_bytes(batch.column("text"))
            ids, txt = batch.column("id").to_numpy(), batch.column("txt").to_numpy()
            parted = [[np.zeros(0, k)] for k in (np.int64, np.int64, np.int64, np.uint64, np.uint64)]
            for a, b in T.chunks(offsets, 1 << 18):
                row, *rest = stretches(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a])
                for to, x in zip(parted, [a + row, *rest], strict=True):
                    to.append(x)
            doc, start, more, run, stretch = map(np.concatenate, parted)
            # 28 bits of the key tell the chosen run within a part, 36 the stretch.
            key = (run >> np.uint64(36) << np.uint64(36)) | stretch >> np.uint64(28)
            if len(key):
                yield from _parted(ids, txt, doc, key, start.astype(np.uint32), more, (run % np.uint64(parts)).astype(np.int64))

    # Here every byte may have an entry of its own, so there are more parts. There are as many homes.
    single_parts = parts * SINGLE_PARTS

    def strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in T.parts(batches, "text", SLICE_BYTES):
            data, offsets = T.text_bytes(batch.column("text"))
            keys, places = [], []
            for k, again in enumerate(batch.column("found").to_pylist()):
                start, end = _ranges(again)
                places.append(np.flatnonzero(T.covered(int(offsets[k + 1] - offsets[k]), start, end + 1)))
                keys.append(_hashes(data[offsets[k]:offsets[k + 1]])[LENGTH][places[-1]])
            if keys:
                key, start, doc = np.concatenate(keys), np.concatenate(places).astype(np.uint32), np.repeat(np.arange(len(keys)), list(map(len, keys)))
                yield from _parted(batch.column("id").to_numpy(), batch.column("txt").to_numpy(), doc, key, start, np.zeros(len(key), np.uint8), (key % np.uint64(single_parts)).astype(np.int64))

    def settle(df: DataFrame, again: bool) -> DataFrame:
        return df.repartition("part").sortWithinPartitions("part").mapInArrow(lambda batches: _levels(batches, again, single_parts), _ddl(_RANGES))

    first = kept(settle(long_enough.mapInArrow(tables, _ddl(_FIELDS)), True))
    # Both joins deal the texts out alike, in one query, so Spark does it once.
    unsettled = long_enough.join(_joined(first.where("NOT settled")), ["id", "txt"])
    second = settle(unsettled.mapInArrow(strings, _ddl(_FIELDS)), False)
    found = long_enough.join(_joined(first.where("settled").union(second)), ["id", "txt"], "left")
    return found.select("id", "text", "found").union(rest.select("id", "text", F.lit(None).alias("found")))


def without_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """doc_id, n_bytes, removed (array of start and end, maximal byte ranges) and kept (the remaining bytes)."""
    schema = "id long, n_bytes long, removed array<struct<start:int,end:int>>, kept binary"
    kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in T.parts(batches, "text", SLICE_BYTES):
            data, offsets = T.text_bytes(batch.column("text"))
            removed, left = [], []
            for k, found in enumerate(batch.column("found").to_pylist()):
                own = data[offsets[k]:offsets[k + 1]]
                gone = T.covered(len(own), *_ranges(found)) if found else np.zeros(len(own), bool)
                removed.append([{"start": a, "end": b} for a, b in zip(*(x.tolist() for x in T.runs(gone)), strict=True)])
                left.append(own[~gone].tobytes() if found else own.tobytes())
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(np.diff(offsets)), pa.array(removed, kind), pa.array(left, pa.binary())], names=["id", "n_bytes", "removed", "kept"])

    return repeated(docs, doc_id, text).mapInArrow(cut, schema).withColumnRenamed("id", doc_id)
