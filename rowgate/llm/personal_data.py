"""Find e-mail addresses, IP addresses, card numbers and phone numbers, and mask them.

Patterns with checks (ranges, digit counts, the Luhn sum) give spans that always stand. A character tagger
trained on labelled spans adds those that the patterns miss. All four kinds hold a digit or an ``@``, so
the tagger reads every word with such a character whole, with some text around it, and nothing else.

Positions count characters, ends are exclusive. Null and empty texts hold no spans.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowgate.llm.tagger import STEP, WINDOW, Tagger, symbols

KINDS = ("email", "ip", "card", "phone")
#: Characters read on either side of a digit or @, or of the word that holds it.
AROUND = 24
Span = tuple[str, int, int]

_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = "".join(chr(c) for c in range(128) if chr(c).isalnum()) + "._%+-"
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_SIGN = re.compile(r"[0-9@]")
_SPACE = re.compile(r"\s")


def luhn(digits: str) -> bool:
    """Whether the last digit is the right check digit."""
    total = sum(int(d) if k % 2 == 0 else sum(divmod(2 * int(d), 10)) for k, d in enumerate(reversed(digits)))
    return total % 10 == 0


def pattern_spans(text: str) -> list[Span]:
    """Spans found by pattern and check, by start, then kind."""
    found, end = [], 0
    if "@" in text:
        for m in _DOMAIN.finditer(text):
            before = text[end:m.start()]
            if local := len(before) - len(before.rstrip(_LOCAL)):
                found.append(("email", m.start() - local, m.end()))
                end = m.end()
    for kind, pattern in (("ip", _IP), ("card", _CARD), ("phone", _PHONE)):
        for m in pattern.finditer(text):
            digits = re.sub("[^0-9]", "", m[0])
            if (kind == "ip" and all(len(p.lstrip("0")) <= 3 and int(p[-4:]) <= 255 for p in m[0].split(".")) or kind == "card" and 14 <= len(digits) <= 19 and luhn(digits)
                    or kind == "phone" and 10 <= len(digits) <= 15):
                found.append((kind, m.start(), m.end()))
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def stretches(text: str, words: bool = True) -> list[tuple[int, int]]:
    """Ranges within AROUND characters of a digit or @, or of the ``words`` with one, merged where they touch."""
    found: list[list[int]] = []
    end = 0
    while m := _SIGN.search(text, end):
        start, before, end = m.start(), text[end:m.start()], m.end()
        if words:
            start -= len(before.rsplit(None, 1)[-1]) if before and not before[-1].isspace() else 0
            end = space.start() if (space := _SPACE.search(text, end)) else len(text)
        a, b = max(start - AROUND, 0), min(end + AROUND, len(text))
        if found and a <= found[-1][1]:
            found[-1][1] = b
        else:
            found.append([a, b])
    return [(a, b) for a, b in found]


def _windows(text: str, spans: list[Span]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Training windows: symbols, and tags (0 none, then first and further characters of each kind).

    They are cut close to digits and @, where the tags are.
    """
    for a, b in stretches(text, words=False):
        tags = np.zeros(max(b - a, WINDOW), np.int64)
        for kind, start, end in spans:
            if a <= start and end <= b:
                tags[start - a:end - a] = 2 * KINDS.index(kind) + 2
                tags[start - a] -= 1
        x = np.zeros(len(tags), np.int64)
        x[:b - a] = symbols(text[a:b])
        for k in range(0, len(tags) - WINDOW + 1, STEP):
            yield x[k:k + WINDOW], tags[k:k + WINDOW]


def train(labelled: DataFrame, most_windows: int = 4_000, **options) -> Tagger | None:
    """Fit a tagger on ``text`` and ``spans`` (array of kind, start, end); None without any window.

    At most ``most_windows`` windows are used, taken in the order of a hash of their text.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(x.astype(np.uint8).tobytes(), y.astype(np.uint8).tobytes()) for text, spans in zip(*(batch.column(c).to_pylist() for c in ("text", "spans")), strict=True)
                    for x, y in _windows(text or "", [(s["kind"], s["start"], s["end"]) for s in spans or []])]
            yield pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], pa.binary()) for k in (0, 1)], names=["x", "tags"])

    windows = labelled.select("text", "spans").mapInArrow(cut, "x binary, tags binary").distinct()
    rows = windows.orderBy(F.xxhash64("x"), "x", "tags").limit(most_windows).collect()
    if not rows:
        return None
    x, tags = (np.frombuffer(b"".join(r[k] for r in rows), np.uint8).reshape(-1, WINDOW).astype(np.int64) for k in (0, 1))
    tagger = Tagger.new(2 * len(KINDS) + 1)
    tagger.train(x, tags, **options)
    return tagger


def tagged_spans(texts: list[str], tagger: Tagger | None) -> list[list[Span]]:
    """Spans that the tagger finds in each text; each holds a digit or @ and is longer than six characters."""
    found: list[list[Span]] = [[] for _ in texts]
    places = [(k, a, b) for k, text in enumerate(texts) for a, b in stretches(text)] if tagger else []
    for i in range(0, len(places), 4_096):
        part = places[i:i + 4_096]
        for (k, a, b), tags in zip(part, tagger.decode([symbols(texts[k][a:b]) for k, a, b in part]), strict=True):
            kind = (tags + 1) // 2
            first = np.flatnonzero((kind > 0) & ((tags % 2 == 1) | (np.diff(kind, prepend=0) != 0)))
            for start in first.tolist():
                end = start + 1
                while end < len(tags) and tags[end] == 2 * kind[start]:
                    end += 1
                if end - start > 6 and _SIGN.search(texts[k], a + start, a + end):
                    found[k].append((KINDS[kind[start] - 1], a + start, a + end))
    return found


_SPANS = "array<struct<kind:string,start:int,end:int>>"


def find(docs: DataFrame, tagger: Tagger | None, text: str = "text") -> DataFrame:
    """``docs`` with pattern_spans and spans: those, and what the tagger adds where none of them lies.

    Columns of ``docs`` that bear one of these names are replaced.
    """
    schema = docs.withColumns({"pattern_spans": F.array().cast(_SPANS), "spans": F.array().cast(_SPANS)}).schema
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
    shared = docs.sparkSession.sparkContext.broadcast(tagger)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(i, 1_000) for b in batches for i in range(0, b.num_rows, 1_000)):
            texts = [t or "" for t in batch.column(text).to_pylist()]
            base = [pattern_spans(t) if _SIGN.search(t) else [] for t in texts]
            both = [sorted(known + [s for s in more if all(s[2] <= b or e <= s[1] for _, b, e in known)], key=lambda s: (s[1], KINDS.index(s[0])))
                    for known, more in zip(base, tagged_spans(texts, shared.value), strict=True)]
            new = {n: pa.array([[dict(zip(("kind", "start", "end"), s, strict=True)) for s in row] for row in rows], kind) for n, rows in (("pattern_spans", base), ("spans", both))}
            yield pa.RecordBatch.from_arrays([new[n] if n in new else batch.column(n) for n in schema.names], names=schema.names)

    return docs.mapInArrow(run, schema)


def mask(docs: DataFrame, tagger: Tagger | None, text: str = "text") -> DataFrame:
    """``docs`` with each span of personal data replaced by its kind in angle brackets."""
    @F.arrow_udf("string")
    def masked(texts: pa.Array, spans: pa.Array) -> pa.Array:
        out = []
        for t, found in zip(texts.to_pylist(), spans.to_pylist(), strict=True):
            parts, at = [], 0
            for s in found:
                if s["end"] > at:
                    parts += [t[at:max(s["start"], at)], f"<{s['kind']}>" * (s["start"] >= at)]
                    at = s["end"]
            out.append("".join([*parts, t[at:]]) if found else t)
        return pa.array(out, pa.string())

    # The row travels as one column, so that no name in it can clash.
    found = find(docs.select(F.struct(*docs.columns).alias("row"), F.col(text).alias("text")), tagger)
    return found.select(F.col("row").withField(text, masked("text", "spans")).alias("row")).select("row.*")
