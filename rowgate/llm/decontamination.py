"""Find passages of test items in training documents, and cut them out or drop the documents.

Every run of ten words of an item is a window; an item of fewer words is one window of all of them.
The items' windows form a hash set that each task holds, documents are scanned once, and every hit is
compared word by word with the item. The items are small beside the corpus, but that is checked, not
assumed: beyond ``block_bytes`` of item text the items are taken in blocks, one scan after another,
with the hits so far carried along, so that no task ever holds more than one block.

Null or empty texts have no words and no hits. Repeated items count once by item_id. Items without
text or without words match nothing. Input columns of any name are kept apart from the new ones.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowgate.llm import text_arrays as T
from rowgate.session import new_work_dir

WINDOW = 10
BLOCK_BYTES = 32 << 20
_WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
_ASCII_LOWER = bytes(T.LOWER)


def _split(text: bytes) -> list[bytes]:
    return _WORD.findall(text.translate(_ASCII_LOWER))


class ItemWindows:
    """The windows of a block of items, by length, with the items and positions that hold them."""

    def __init__(self, items: list[tuple[str, str]], n: int) -> None:
        self.words = [_split(text.encode()) for _, text in items]
        self.ids = [item for item, _ in items]
        self.at: dict[int, dict[int, list[tuple[int, int]]]] = defaultdict(lambda: defaultdict(list))
        data, offsets = T.text_bytes(pa.array([text for _, text in items], pa.string()))
        for w in T.words(data, offsets):
            found, first = T.windows(w.hashes, w.rows, n, short=True)
            owner = np.searchsorted(w.rows, first, "right") - 1
            for h, i, at in zip(found.tolist(), owner.tolist(), (first - w.rows[owner]).tolist(), strict=True):
                self.at[min(n, len(self.words[w.first + i]))][h].append((w.first + i, at))
        self.sorted = {size: np.sort(np.fromiter(of, np.uint64, len(of))) for size, of in self.at.items()}

    def scan(self, w: T.Words, data: np.ndarray) -> Iterator[tuple[int, int, int, set[int]]]:
        """Row, first word, word count and items of every window hit that is the same word by word."""
        for size, known in self.sorted.items():
            found, first = T.windows(w.hashes, w.rows, size)
            place = np.minimum(np.searchsorted(known, found), len(known) - 1)
            hit = np.flatnonzero(known[place] == found)
            rows = np.searchsorted(w.rows, first[hit], "right") - 1
            for h, at, row in zip(found[hit].tolist(), first[hit].tolist(), rows.tolist(), strict=True):
                own = _split(data[w.starts[at]:w.ends[at + size - 1]].tobytes())
                if items := {i for i, k in self.at[size][h] if self.words[i][k:k + size] == own}:
                    yield row, at, size, items


def _scanner(items: list[tuple[str, str]], text: str, n: int):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = ItemWindows(items, n)
        for batch in batches:
            data, offsets = T.text_bytes(batch.column(text))
            before, ids = batch.column("hit_spans").to_pylist(), batch.column("hit_items").to_pylist()
            counts = np.zeros(batch.num_rows, np.int64)
            hits = np.zeros(batch.num_rows, np.int64)
            for w in T.words(data, offsets):
                counts[w.first:w.last] = np.diff(w.rows)
                marked = np.zeros(len(w.hashes), bool)
                touched = set()
                for row, at, size, found in known.scan(w, data):
                    marked[at:at + size] = True
                    touched.add(row)
                    ids[w.first + row] = ids[w.first + row] + [known.ids[i] for i in found]
                for row in sorted(touched | {r for r in range(w.last - w.first) if before[w.first + r]}):
                    a, b, at = w.rows[row], w.rows[row + 1], w.first + row
                    for s in before[at]:
                        marked[a:b] |= (w.starts[a:b] - offsets[at] >= s["start"]) & (w.ends[a:b] - offsets[at] <= s["end"])
                    first, last = T.runs(marked[a:b])
                    hits[at] = int(marked[a:b].sum())
                    before[at] = [{"start": int(w.starts[a + x] - offsets[at]), "end": int(w.ends[a + y - 1] - offsets[at])} for x, y in zip(first, last, strict=True)]
            new = {"hit_spans": before, "hit_items": [sorted(set(x)) for x in ids], "n_words": counts, "n_hit": hits}
            yield pa.RecordBatch.from_arrays([pa.array(new[f.name], f.type) if f.name in new else batch.column(f.name) for f in batch.schema], schema=batch.schema)

    return scan


def find_passages(docs: DataFrame, items: DataFrame, text: str = "text", item_id: str = "item_id", item_text: str = "text",
                  n: int = WINDOW, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``docs`` with n_words, n_hit, hit_items (sorted ids as strings) and hit_spans.

    Spans are maximal runs of hit words as byte ranges of the UTF-8 text, end exclusive. Columns of
    ``docs`` that bear one of these names are replaced.
    """
    spark = docs.sparkSession
    items = items.select(F.col(item_id).cast("string").alias("item"), F.col(item_text).alias("text")).where("item IS NOT NULL AND text IS NOT NULL")
    size = items.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    blocks = max(1, -(-size // block_bytes))
    out = docs.withColumns({
        "n_words": F.lit(0).cast("long"), "n_hit": F.lit(0).cast("long"), "hit_items": F.array().cast("array<string>"),
        "hit_spans": F.array().cast("array<struct<start:int,end:int>>")})
    for k in range(blocks):
        if k:
            out = _written(spark, out)
        block = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == k).distinct().collect()
        out = out.mapInArrow(_scanner([tuple(x) for x in block], text, n), out.schema)
    return out


def _written(spark: SparkSession, df: DataFrame) -> DataFrame:
    path = new_work_dir(spark, "passages")
    df.write.parquet(path)
    return spark.read.parquet(path)


def _cut(batches: Iterator[pa.RecordBatch], text: str) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = batch.column(text).to_pylist()
        for i, spans in enumerate(batch.column("hit_spans").to_pylist()):
            if spans:
                raw, at, kept = texts[i].encode(), 0, []
                for s in spans:
                    kept.append(raw[at:s["start"]])
                    at = s["end"]
                texts[i] = b"\n".join([*kept, raw[at:]]).decode()
        yield batch.set_column(batch.schema.get_field_index(text), batch.schema.field(text), pa.array(texts, batch.schema.field(text).type))


def remove_passages(docs: DataFrame, items: DataFrame, whole_documents: bool = False, text: str = "text", **options) -> DataFrame:
    """``docs`` without the items' passages: each is cut to a line break, or its whole document goes.

    Clean documents stay as they are. Columns are those of ``docs``; spans lie between characters, as a
    word's bytes never split one.
    """
    # The row travels as one column, so that no name in it can clash.
    found = find_passages(docs.select(F.struct(*docs.columns).alias("row"), F.col(text).alias("text")), items, **options)
    if whole_documents:
        return found.where("n_hit = 0").select("row.*")
    cut = found.mapInArrow(lambda batches: _cut(batches, "text"), found.schema)
    return cut.select(F.col("row").withField(text, F.col("text")).alias("row")).select("row.*")
