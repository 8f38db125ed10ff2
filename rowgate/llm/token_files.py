"""Token ids of whole corpora in compact binary files, and their reader.

Ids are renumbered by how often the corpus holds them, so that common tokens get small numbers. Each
number then takes one to four bytes; two control bits per number, kept apart from the data, say how
many. Reading is a numpy table lookup: a control byte gives the sizes of four numbers at once.

A folder holds one file for each range of ascending doc_id, the table ``ranks`` (old id of each number)
and the table ``files`` (range, file, documents, tokens). A file is a run of blocks, each with its
documents' ids and lengths, then the control bytes, then the data bytes. Files are written under a name
of their own and renamed when whole, so a task that is lost and runs again leaves no half file in use.

Tokens come from the library. Since the normaliser and the splitting pattern never join text across a
space, the distinct stretches between spaces are encoded once and reused by later texts of the same worker.

Null and empty texts hold only the end id. Rows whose doc_id is null come first; repeated rows are kept.
"""

from __future__ import annotations

import os
import re
import uuid
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.fs as pafs
import tokenizers
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowgate.llm import text_arrays as T
from rowgate.session import new_work_dir

MEMORY = 800_000
#: Texts are split into stretches in parts of about so many bytes.
PART_BYTES = 1 << 24
#: Tokens aimed at in one file, and in one block of it.
FILE_TOKENS = 16_000_000
BLOCK_TOKENS = 1_000_000
_HEAD = np.dtype([("documents", "<u4"), ("tokens", "<u4"), ("data", "<u4")])
#: For each control byte, the sizes of its four numbers.
_SIZES = (np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3).astype(np.uint8) + np.uint8(1)


#: Latin letters, with and without accents; the library's normaliser and splitting pattern treat each on its own.
_LETTERS = [chr(c) for c in (*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0xC0, 0x250)) if chr(c).isalpha()]
#: Letters with marks behind them. The two are never in one token, so each is encoded once and reused.
_MARKED = re.compile(r"([A-Za-z\u00C0-\u00D6\u00D8-\u00F6\u00F8-\u024F]+)([.,;:!?*#$%&]+)")


class _Stretches(dict):
    """Token ids, as 32-bit numbers in bytes, of stretches of text without spaces.

    When half of the memory is full, its stretches become the older half, which is asked before the library.
    So common words stay, and only those not met again for long are forgotten.
    """

    def __init__(self, path: str) -> None:
        super().__init__()
        self.older: dict[str, bytes] = {}
        self.library = tokenizers.Tokenizer.from_file(path)
        self.model = self.library.model
        # What the library makes of each letter before its model sees it. Words of such letters can go there at once.
        forms = {c: self._form(c) for c in _LETTERS}
        self.forms = {ord(c): form for c, form in forms.items() if form}
        every = "".join(map(chr, self.forms))
        added = self.library.get_added_tokens_decoder().values()
        direct = every and not any(t.content.isalpha() for t in added) and all(self._modelled(x) == self._encoded(x) for x in (every, *every))
        self.direct = re.compile(f"[{every}]+" if direct else "(?!)").fullmatch

    def _form(self, letter: str) -> str | None:
        """The letter as the model gets it; None where it is split."""
        normaliser, splitter = self.library.normalizer, self.library.pre_tokenizer
        text = normaliser.normalize_str(letter) if normaliser else letter
        parts = [x for x, _ in splitter.pre_tokenize_str(text)] if splitter else [text]
        return parts[0] if len(parts) == 1 else None

    def _encoded(self, text: str) -> list[int]:
        return self.library.encode(text, add_special_tokens=False).ids

    def _modelled(self, text: str) -> list[int]:
        return [t.id for t in self.model.tokenize(text.translate(self.forms))]

    def __missing__(self, text: str) -> bytes:
        if len(self) > MEMORY // 2:
            self.older = dict(self)
            self.clear()
        ids = self.older.get(text)
        if ids is None:
            if self.direct(text):
                ids = array("I", self._modelled(text)).tobytes()
            elif parts := _MARKED.fullmatch(text):
                ids = self[parts[1]] + self[parts[2]]
            else:
                ids = array("I", self._encoded(text)).tobytes()
        self[text] = ids
        return ids


@lru_cache(2)
def _stretches(path: str) -> _Stretches:
    return _Stretches(path)


def _joined(ids: list[bytes], which: np.ndarray, places: np.ndarray, kind: str) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of all texts one after another, and each text's number of them.

    ``which`` names the stretches of all texts by their place in ``ids``; ``places`` are the bounds between texts in it.
    """
    size = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
    flat, begin = np.frombuffer(b"".join(ids), "<u4").astype(kind), np.cumsum(size) - size
    found, counts = [], []
    for first, last in T.chunks(places):
        own = which[places[first]:places[last]]
        ends = np.cumsum(size[own])
        found.append(flat[np.repeat(begin[own] - ends + size[own], size[own]) + np.arange(ends[-1])])
        counts.append(np.diff(ends[places[first + 1:last + 1] - places[first] - 1], prepend=0))
    return np.concatenate(found), np.concatenate(counts)


def tokenized(docs: DataFrame, tokenizer_file: str, end_id: int, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """doc_id, n_tokens and the token ids of each text, 16 bits wide where the vocabulary allows it."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _stretches(tokenizer_file)
        kind = "<u2" if known.library.get_vocab_size() <= 1 << 16 else "<u4"
        end = np.array([end_id], "<u4").tobytes()
        for batch in T.parts(batches, "text", PART_BYTES):
            stretches = pc.split_pattern(pc.replace_substring(batch.column("text").fill_null(""), "\n", " "), " ")
            distinct = stretches.values.dictionary_encode()
            ids = [*map(known.__getitem__, distinct.dictionary.to_pylist()), end]
            places = stretches.offsets.to_numpy().astype(np.int64)
            which = np.insert(distinct.indices.to_numpy(), places[1:], len(ids) - 1)
            found, n = _joined(ids, which, places + np.arange(len(places)), kind)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(n), T.binaries(found, n)], names=["doc_id", "n_tokens", "ids"])

    return docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text")).mapInArrow(run, "doc_id long, n_tokens long, ids binary")


def _widths(ids: DataFrame) -> str:
    """The number type of the ids column, told from any one row."""
    row = ids.select((F.octet_length("ids") / F.col("n_tokens")).cast("int")).first()
    return f"<u{row[0] if row else 4}"


def _flat(column: pa.Array, kind: str) -> tuple[np.ndarray, np.ndarray]:
    """The numbers of all rows of a binary column, and the places between rows."""
    if not len(column):
        return np.zeros(0, kind), np.zeros(1, np.int64)
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    places = np.frombuffer(offsets, np.int64, len(column) + 1, column.offset * 8)
    return np.frombuffer(data, np.uint8)[places[0]:places[-1]].view(kind), (places - places[0]) // np.dtype(kind).itemsize


def packed(numbers: np.ndarray, counts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Control bytes and data bytes of the 32-bit numbers of one document, or of several with so many each."""
    counts = np.array([len(numbers)]) if counts is None else counts
    size = (1 + (numbers > 0xFF).astype(np.uint8) + (numbers > 0xFFFF) + (numbers > 0xFFFFFF)).astype(np.uint8)
    room = -(-counts // 4) * 4
    code = np.zeros(room.sum(), np.uint8)
    code[np.arange(len(numbers)) + np.repeat(np.cumsum(room) - room - np.cumsum(counts) + counts, counts)] = size - 1
    data = numbers.astype("<u4").view(np.uint8).reshape(-1, 4)[np.arange(4) < size[:, None]]
    return code[::4] | code[1::4] << 2 | code[2::4] << 4 | code[3::4] << 6, data


def unpacked(control: np.ndarray, data: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The numbers of several documents again; a document's last control byte may have unused bits."""
    sizes = _SIZES[control].reshape(-1)
    room = -(-counts // 4) * 4
    sizes = sizes[np.arange(len(sizes)) - np.repeat(np.cumsum(room) - room, room) < np.repeat(counts, room)]
    begin = np.cumsum(sizes, dtype=np.int64) - sizes
    out = data[begin].astype(np.uint32)
    for k in range(1, 4):
        wide = np.flatnonzero(sizes > k)
        out[wide] |= data[begin[wide] + k].astype(np.uint32) << np.uint32(8 * k)
    return out


def write(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int, text: str = "text", doc_id: str = "doc_id") -> None:
    """Write the token files of ``docs`` into ``folder``, which must not exist yet."""
    spark = docs.sparkSession
    plain = new_work_dir(spark, "tokens")
    tokenized(docs, tokenizer_file, end_id, text, doc_id).write.option("compression", "zstd").parquet(plain)
    ids = spark.read.parquet(plain)
    kind = _widths(ids)

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            found, _ = _flat(batch.column(0), kind)
            for k in range(0, len(found), BLOCK_TOKENS):
                own = np.bincount(found[k:k + BLOCK_TOKENS], minlength=len(total))
                own[:len(total)] += total
                total = own
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["id", "n"])

    # The vocabulary bounds this table; the corpus does not.
    ranked = [r[0] for r in ids.select("ids").mapInArrow(counts, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "id").collect()]
    spark.createDataFrame([(k, v) for k, v in enumerate(ranked)], "number int, id int").coalesce(1).write.parquet(os.path.join(folder, "ranks"))
    number = np.zeros(max(ranked, default=0) + 1, np.uint32)
    number[ranked] = np.arange(len(ranked))

    tokens = ids.agg(F.sum("n_tokens")).first()[0] or 0
    ranges = max(1, -(-tokens // FILE_TOKENS))
    cuts = ids.approxQuantile("doc_id", [k / ranges for k in range(1, ranges)], 0.1 / ranges) if ranges > 1 else []
    bounds = np.array(sorted({int(c) for c in cuts}), np.int64)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, places = _flat(batch.column("ids"), kind)
            for a, b in T.chunks(places):
                rows = batch.slice(a, b - a)
                at = np.searchsorted(bounds, rows.column("doc_id").fill_null(-1 << 63).to_numpy(), "right")
                n = np.diff(places[a:b + 1])
                control, data = packed(number[found[places[a]:places[b]]], n)
                groups = -(-n // 4)
                used = np.concatenate([[0], np.cumsum(_SIZES[control].sum(1, dtype=np.int64))])[np.cumsum(groups)]
                width = np.diff(used, prepend=0) - (4 * groups - n)  # unused places count as one byte each
                yield pa.RecordBatch.from_arrays(
                    [pa.array(at), rows.column("doc_id"), rows.column("n_tokens"), T.binaries(control, groups), T.binaries(data, width)],
                    names=["range", "doc_id", "n_tokens", "control", "data"])

    def save(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, base = pafs.FileSystem.from_uri(folder) if "://" in folder or folder.startswith("file:") else (pafs.LocalFileSystem(), folder)
        for table in _by_range(batches):
            key, first = next(table)
            own, name = f"{base}/.{uuid.uuid4().hex}", f"{key:08d}.ids"
            documents = total = 0
            with files.open_output_stream(own) as out:
                for block in (first, *(b for _, b in table)):
                    n = block.column("n_tokens").to_numpy()
                    control, data = b"".join(block.column("control").to_pylist()), b"".join(block.column("data").to_pylist())
                    out.write(np.array([(len(n), n.sum(), len(data))], _HEAD).tobytes())
                    for part in (block.column("doc_id").fill_null(-1 << 63).to_numpy().astype("<i8").tobytes(), n.astype("<u4").tobytes(), control, data):
                        out.write(part)
                    documents, total = documents + len(n), total + int(n.sum())
            files.move(own, f"{base}/{name}")
            yield pa.RecordBatch.from_pydict({"range": [key], "file": [name], "documents": [documents], "tokens": [total]})

    (ids.mapInArrow(pack, "range long, doc_id long, n_tokens long, control binary, data binary")
     .repartition(ranges, "range").sortWithinPartitions("range", "doc_id", "n_tokens", "control", "data")
     .mapInArrow(save, "range long, file string, documents long, tokens long")
     .write.parquet(os.path.join(folder, "files")))


def _by_range(batches: Iterator[pa.RecordBatch]) -> Iterator[Iterator[tuple[int, pa.RecordBatch]]]:
    """For each range its blocks of about BLOCK_TOKENS, read only as they are asked for."""
    def blocks() -> Iterator[tuple[int, pa.RecordBatch]]:
        for batch in batches:
            if batch.num_rows:
                keys = batch.column("range").to_numpy()
                part = np.cumsum(batch.column("n_tokens").to_numpy()) // BLOCK_TOKENS
                cuts = [0, *(np.flatnonzero((keys[1:] != keys[:-1]) | (part[1:] != part[:-1])) + 1).tolist(), len(keys)]
                yield from ((int(keys[a]), batch.slice(a, b - a)) for a, b in zip(cuts[:-1], cuts[1:], strict=True))

    source, ahead = blocks(), []

    def one(key: int) -> Iterator[tuple[int, pa.RecordBatch]]:
        while ahead and ahead[0][0] == key:
            yield ahead.pop()
            ahead.extend(x for x in [next(source, None)] if x)

    ahead.extend(x for x in [next(source, None)] if x)
    while ahead:
        yield one(ahead[0][0])


def read(spark: SparkSession, folder: str) -> DataFrame:
    """doc_id, start (tokens of all documents before it), n_tokens and ids (32-bit numbers in bytes)."""
    old = np.array([r[0] for r in spark.read.parquet(os.path.join(folder, "ranks")).orderBy("number").select("id").collect()], "<u4")
    listed = spark.read.parquet(os.path.join(folder, "files")).orderBy("range").collect()  # one row a file
    starts = np.concatenate([[0], np.cumsum([r["tokens"] for r in listed], dtype=np.int64)])
    files = spark.createDataFrame([(r["file"], int(s)) for r, s in zip(listed, starts[:-1], strict=True)], "file string, start long")

    def load(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = pafs.FileSystem.from_uri(folder) if "://" in folder or folder.startswith("file:") else (pafs.LocalFileSystem(), folder)
        for batch in batches:
            for name, start in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                with store.open_input_stream(f"{base}/{name}") as source:
                    while head := source.read(_HEAD.itemsize):
                        documents, tokens, size = np.frombuffer(head, _HEAD)[0].tolist()
                        doc = np.frombuffer(source.read(8 * documents), "<i8")
                        n = np.frombuffer(source.read(4 * documents), "<u4").astype(np.int64)
                        control = np.frombuffer(source.read(int((-(-n // 4)).sum())), np.uint8)
                        ids = unpacked(control, np.frombuffer(source.read(size), np.uint8), n)
                        begin = start + np.cumsum(n) - n
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(doc, mask=doc == -1 << 63), pa.array(begin), pa.array(n), T.binaries(old[ids], n)],
                            names=["doc_id", "start", "n_tokens", "ids"])
                        start += tokens

    return files.repartition(max(1, len(listed))).mapInArrow(load, "doc_id long, start long, n_tokens long, ids binary")

