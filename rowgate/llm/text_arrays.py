"""Whole Arrow text columns as numpy arrays: bytes, words, word windows.

A word is a run of ASCII letters, digits and characters beyond ASCII, with A-Z lower-cased. Words
and windows are 64-bit hashes, computed for all rows of a chunk at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Rows are worked on in chunks of about so many bytes, which keeps numpy's temporaries small.
CHUNK_BYTES = 1 << 18

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32
IS_WORD = np.zeros(256, bool)
IS_WORD[128:] = True
for _a, _b in ("09", "AZ", "az"):
    IS_WORD[ord(_a):ord(_b) + 1] = True

_rng = np.random.default_rng(7)
_BYTE = _rng.integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_STEP = np.uint64(0x9E3779B97F4A7C15)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of a 64-bit hash over the whole word."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def powers(n: int) -> np.ndarray:
    """The first n powers of an odd constant, modulo 2^64."""
    p = np.full(max(n, 1), _STEP, np.uint64)
    p[0] = 1
    return np.multiply.accumulate(p)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all rows and the offsets of each row in them; null counts as empty."""
    pa.default_memory_pool().release_unused()  # of earlier batches; several workers share an executor's memory
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, np.int64, len(column) + 1, column.offset * 8) if len(column) else np.zeros(1, np.int64)
    whole = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return whole[ends[0]:ends[-1]], ends - ends[0]


def chunks(offsets: np.ndarray, size: int = CHUNK_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of about ``size`` bytes each; a longer row stands alone."""
    first, rows = 0, len(offsets) - 1
    while first < rows:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1)
        yield first, min(last, rows)
        first = last


def parts(batches: Iterator[pa.RecordBatch], column: str, size: int) -> Iterator[pa.RecordBatch]:
    """The batches cut into slices whose texts have about ``size`` bytes; a longer text stands alone."""
    for batch in batches:
        _, offsets = text_bytes(batch.column(column))
        for first, last in chunks(offsets, size):
            yield batch.slice(first, last - first)


@dataclass
class Words:
    """Words of the rows ``first`` to ``last``: hashes, byte positions, and where each row's words begin."""

    first: int
    last: int
    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    rows: np.ndarray


def words(data: np.ndarray, offsets: np.ndarray, is_word: np.ndarray = IS_WORD) -> Iterator[Words]:
    """Hash every word, chunk by chunk; positions count from the start of ``data``.

    ``is_word`` tells for each byte whether it belongs to words.
    """
    for first, last in chunks(offsets):
        part = data[offsets[first]:offsets[last]]
        bounds = offsets[first:last + 1] - offsets[first]
        inside = is_word[part]
        begins = inside.copy()
        begins[1:] &= ~inside[:-1]
        heads = bounds[:-1][bounds[:-1] < len(part)]
        begins[heads] = inside[heads]
        starts = np.flatnonzero(begins)
        if not len(starts):
            none = np.zeros(0, np.int64)
            yield Words(first, last, none.astype(np.uint64), none, none, np.zeros(last - first + 1, np.int64))
            continue
        at = np.flatnonzero(inside)
        lead = np.searchsorted(at, starts)
        lengths = np.diff(np.append(lead, len(at)))
        place = np.arange(len(at)) - np.repeat(lead, lengths)
        value = _BYTE[LOWER[part[at]]] * powers(int(lengths.max()))[place]
        hashes = mix(np.add.reduceat(value, lead) + lengths.astype(np.uint64))
        yield Words(first, last, hashes, starts + offsets[first], starts + lengths + offsets[first], np.searchsorted(starts, bounds))


def windows(hashes: np.ndarray, rows: np.ndarray, n: int, short: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every n consecutive items of a row, and the index of each one's first item.

    ``short``: a row of fewer than n items, but not none, counts as one window.
    """
    counts = np.diff(rows)
    total = np.zeros(max(len(hashes) - n + 1, 0), np.uint64)
    steps = powers(n + 1)
    for k in range(n):
        total += hashes[k:k + len(total)] * steps[k]
    room = np.repeat(rows[1:], counts) - np.arange(rows[0], rows[-1]) >= n
    at = np.flatnonzero(room[:len(total)])
    found = mix(total[at])
    if short and (few := np.flatnonzero((counts > 0) & (counts < n))).size:
        place = np.arange(len(hashes)) - np.repeat(rows[:-1], counts)
        value = np.where(np.repeat(counts, counts) < n, hashes * steps[np.minimum(place, n)], np.uint64(0))
        at = np.concatenate([at, rows[few]])
        found = np.concatenate([found, mix(np.add.reduceat(value, rows[few]))])
        order = np.argsort(at, kind="stable")
        at, found = at[order], found[order]
    return found, at


def runs(marked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends (exclusive) of the runs of true values."""
    edge = np.flatnonzero(np.diff(np.concatenate([[False], marked, [False]]).astype(np.int8)))
    return edge[::2], edge[1::2]


def covered(length: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Which of ``length`` positions lie in any of the given ranges."""
    depth = np.zeros(length + 1, np.int32)
    np.add.at(depth, starts, 1)
    np.add.at(depth, ends, -1)
    return np.cumsum(depth[:-1]) > 0


def ragged(values: np.ndarray, counts: np.ndarray, kind: pa.DataType) -> pa.Array:
    """A list column from flat values and each row's number of them."""
    ends = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(values, kind))


def binaries(data: np.ndarray, counts: np.ndarray) -> pa.Array:
    """A binary column from flat fixed-width values and each row's number of them."""
    ends = np.concatenate([[0], np.cumsum(counts)]).astype(np.int64) * data.dtype.itemsize
    return pa.Array.from_buffers(pa.large_binary(), len(counts), [None, pa.py_buffer(ends), pa.py_buffer(np.ascontiguousarray(data))]).cast(pa.binary())


def grouped(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Consecutive rows of equal key as one table each; the batches come sorted by the key."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key).to_numpy(zero_copy_only=False)
        cuts = np.concatenate([[0], np.flatnonzero(keys[1:] != keys[:-1]) + 1, [len(keys)]])
        for a, b in zip(cuts[:-1], cuts[1:], strict=True):
            if held and held[0].column(key)[0].as_py() != keys[a]:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(a, b - a))
    if held:
        yield pa.Table.from_batches(held)
