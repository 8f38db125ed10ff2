"""SentencePiece encoding that keeps every piece's place in the original bytes, and decoding.

Text is first normalised the way the model says: at each place the longest prefix known to the
model's compiled character map is replaced, spaces are handled by the model's settings, and each
normalised byte remembers the original byte it came from. The normalised text falls into words (a run
of space marks and what follows); since no piece of the vocabulary reaches over such a border, which is
checked when the model is loaded, each distinct word is merged once by the library and then reused.
Piece ends are projected through the alignment to byte spans of the original text.

Null and empty texts have no pieces. Texts of any length are encoded whole.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowgate.llm import text_arrays as T

SPACE = "▁"
#: Characters of distinct words that one Python worker remembers in each of two halves.
MEMORY = 1 << 20
#: Texts are encoded and handed on in parts of about so many bytes; a longer text is one part.
PART_BYTES = 1 << 20


def _fields(data: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Field numbers and values of one protocol-buffer message."""
    at = 0

    def varint() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = data[at]
            at += 1
            value |= (byte & 127) << shift
            shift += 7
            if byte < 128:
                return value

    while at < len(data):
        tag = varint()
        if tag & 7 == 0:
            yield tag >> 3, varint()
        else:
            size = {1: 8, 5: 4}.get(tag & 7) or varint()
            yield tag >> 3, data[at:at + size]
            at += size


class Normaliser:
    """Longest-prefix normalisation with, for each normalised byte, the original byte it stands for."""

    def __init__(self, spec: bytes) -> None:
        given = dict(_fields(spec))
        charsmap = given.get(2, b"")
        self.dummy_prefix, self.trim, self.mark_spaces = (bool(given.get(k, 1)) for k in (3, 4, 5))
        self.units = np.zeros(0, np.uint32)
        if charsmap:
            size = int.from_bytes(charsmap[:4], "little")
            self.units = np.frombuffer(charsmap, "<u4", size // 4, 4)
            self.replacements = charsmap[4 + size:]
        self.plain = not charsmap and not self.trim and self.dummy_prefix and self.mark_spaces
        self.prefix = lru_cache(1 << 16)(self._prefix)

    def _prefix(self, head: bytes) -> tuple[int, bytes]:
        """Bytes taken from the front of ``head``, and what replaces them."""
        found, node = None, 0
        step = lambda u: (u >> 10) << ((u & 512) >> 6)
        if len(self.units):
            node = step(int(self.units[0]))
            for i, byte in enumerate(head):
                node ^= byte
                unit = int(self.units[node])
                if unit & 0x800000FF != byte:
                    break
                node ^= step(unit)
                if unit >> 8 & 1:
                    found = i + 1, int(self.units[node]) & 0x7FFFFFFF
        if found:
            return found[0], self.replacements[found[1]:self.replacements.index(b"\0", found[1])]
        size = 1 + (head[0] >= 0xC0) + (head[0] >= 0xE0) + (head[0] >= 0xF0)
        return size, head[:size]

    def __call__(self, text: str) -> tuple[bytes, np.ndarray]:
        raw, out, source, at = text.encode(), bytearray(), [], 0
        mark = SPACE.encode() if self.mark_spaces else b" "
        reach = 24 if len(self.units) else 4
        parts = []
        while at < len(raw):
            size, new = self.prefix(raw[at:at + reach])
            parts.append((at, size, new))
            at += size
        if self.trim:
            while parts and parts[0][2] in (b" ", b""):
                parts.pop(0)
        if not parts:
            return b"", np.zeros(1, np.int64)
        if self.dummy_prefix:
            out += mark
            source += [parts[0][0]] * len(mark)
        spaced = self.trim
        end = parts[0][0]
        for at, size, new in parts:
            if self.trim and spaced:
                new = new.lstrip(b" ")
            for piece in re.findall(rb" |[^ ]+", new):
                piece = mark if piece == b" " else piece
                out += piece
                source += [at] * len(piece)
            if new:
                spaced = new.endswith(b" ")
            end = at + size
        if self.trim:
            while out.endswith(mark):
                del out[-len(mark):]
                end = source[-len(mark)]
                del source[-len(mark):]
        return bytes(out), np.array([*source, end])


class _Merged(dict):
    """Piece ids of words without their space mark, as 32-bit numbers in bytes; missing ones are merged.

    When the memory is full it becomes the older half, and words still in use move over from there.
    """

    def __init__(self, merge: sentencepiece.SentencePieceProcessor) -> None:
        self.merge = merge
        self.older: dict[str, bytes] = {}
        self.size = 0
        super().__init__()

    def __missing__(self, word: str) -> bytes:
        ids = self.older.get(word) or np.array(self.merge.encode(SPACE + word), "<u4").tobytes()
        if len(word) > 1_000:
            return ids
        if self.size > MEMORY:
            self.older, self.size = dict(self), 0
            self.clear()
        self.size += len(word)
        self[word] = ids
        return ids


class Model:
    """A SentencePiece model with its words remembered; one per Python worker and path."""

    def __init__(self, path: str) -> None:
        with open(path, "rb") as f:
            proto = f.read()
        self.library = sentencepiece.SentencePieceProcessor(model_proto=proto)
        self.normalise = Normaliser(next((x for k, x in _fields(proto) if k == 3), b""))
        # The same model without any normalising of its own: empty character map, no prefix, no trimming.
        self.merge = sentencepiece.SentencePieceProcessor(model_proto=proto + b"\x1a\x06\x12\x00\x18\x00\x20\x00")
        names = [self.library.id_to_piece(i) for i in range(len(self.library))]
        single = [self.library.is_byte(i) or self.library.is_control(i) for i in range(len(names))]
        self.separable = not any(re.search(f"[^{SPACE}]{SPACE}", x) for x in names)
        self.sizes = np.array([1 if one else len(x.encode()) for x, one in zip(names, single, strict=True)])
        self.origin = np.array([1 if one else len(x.encode()) - 2 * x.count(SPACE) for x, one in zip(names, single, strict=True)])
        self.names = names
        self.bytewise = any(map(self.library.is_byte, range(len(names))))
        self.known = _Merged(self.merge)

    def words(self, text: str) -> list[str]:
        """The normalised text in parts that no piece joins."""
        return re.findall(f"{SPACE}+[^{SPACE}]*|[^{SPACE}]+", text) if self.separable else [text] * bool(text)

    def merged(self, word: str) -> np.ndarray:
        """Piece ids of one normalised word."""
        if word[:1] == SPACE and len(word) > 1:
            return np.frombuffer(self.known[word[1:]], "<u4")
        return np.array(self.merge.encode(word), "<u4")

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids and, for each, where it starts and ends in the original bytes."""
        if self.normalise.plain and self.separable and SPACE not in text:
            if not text:
                none = np.zeros(0, np.int64)
                return none.astype(np.uint32), none, none
            if "  " in text or text[-1] == " " or text[0] == " ":
                ids = np.concatenate([self.merged(w) for w in self.words(SPACE + text.replace(" ", SPACE))])
            else:
                ids = np.frombuffer(b"".join(map(self.known.__getitem__, text.split(" "))), "<u4")
            if self.bytewise or self.library.unk_id() not in ids:
                ends = np.maximum(np.cumsum(self.origin[ids]) - 1, 0)
                return ids, np.concatenate([[0], ends[:-1]]), ends
        clean, source = self.normalise(text)
        ids, sizes = [], []
        for word in self.words(clean.decode()):
            found = self.merged(word)
            ids += found.tolist()
            if self.library.unk_id() in found:
                sizes += [1 if self.library.is_byte(i) else len(x.encode()) for i, x in zip(found.tolist(), self.merge.encode(word, out_type=str), strict=True)]
            else:
                sizes += self.sizes[found].tolist()
        ends = np.cumsum(sizes, dtype=np.int64)
        return np.array(ids, np.uint32), source[ends - sizes] if ids else ends, source[ends] if ids else ends


@lru_cache(2)
def model(path: str) -> Model:
    return Model(path)


def encode_texts(docs: DataFrame, model_file: str | None = None, text: str = "text", ends: bool = True, decoded_as: str | None = None) -> DataFrame:
    """``docs`` without its text but with piece_ids, piece_starts and piece_ends.

    All three are little-endian 32-bit numbers in one binary value a row; starts and ends are byte
    positions in the original text. ``ends``: add the begin and end ids, which cover no bytes.
    ``decoded_as``: also add the text that the library decodes from the ids, under this name. Columns of
    ``docs`` that bear one of the new names are replaced; repeated rows are encoded each.
    """
    path = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    names = ["piece_ids", "piece_starts", "piece_ends"]
    more = [decoded_as] if decoded_as else []
    kept = [c for c in docs.columns if c != text and c not in names + more]
    schema = docs.select(*kept, *[F.lit(b"").alias(c) for c in names], *[F.lit("").alias(c) for c in more]).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = model(path)
        begin, end = [m.library.bos_id()] * ends, [m.library.eos_id()] * ends
        for batch in T.parts(batches, text, PART_BYTES):
            found = []
            for x in batch.column(text):
                ids, first, last = m.encode(x.as_py() or "")
                edge = [last[-1] if len(last) else 0] * ends
                found.append((np.concatenate([begin, ids, end]), np.concatenate([[0] * ends, first, edge]), np.concatenate([[0] * ends, last, edge])))
            back = [pa.array([m.library.decode(x[0].astype(int).tolist()) for x in found], pa.string())] * len(more)
            yield pa.RecordBatch.from_arrays(
                [batch.column(c) for c in kept] + [pa.array([x[k].astype("<u4").tobytes() for x in found], pa.binary()) for k in range(3)] + back, names=kept + names + more)

    return docs.select(*kept, text).mapInArrow(run, schema)


def decoded(ids: Column | str, model_file: str | None = None) -> Column:
    """The text that the library decodes from a row's piece ids; null stays null."""
    path = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")

    @F.arrow_udf("string")
    def decode(column: pa.Array) -> pa.Array:
        m = model(path).library
        return pa.array([None if x is None else m.decode(np.frombuffer(x, "<u4").tolist()) for x in column.to_pylist()], pa.string())

    return decode(ids)
