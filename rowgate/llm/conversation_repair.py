"""Find the cheapest edits that turn each conversation into an optional system turn and user/assistant pairs.

Turns are taken in order of their number, null first, ties by role and text. A turn's first fault counts:
blank (only white space), duplicate (an earlier turn has its role and text), truncated (its last character
other than white space doesn't end a sentence). Turns can be kept, given another role, deleted, or inserted
without text; blank and duplicate ones have to be deleted.

A turn is one symbol, its role's initial and its fault, and a symbol is a min-plus matrix between what the
repaired conversation ends in before and after it. Runs of equal symbols go through powers of two of their
matrix, which are kept per worker. Of equally cheap edits the first in alphabetical order are taken: edits of
equally many turns are never one another's beginning, so those of two halves compare by the halves' ranks.

Costs and edits are found from short rows without texts. Texts are then read once, in order and one at a time,
so no conversation is held in memory whole. Null roles and texts count as empty; rows without a conv_id belong
to no conversation and are left out. Other columns are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache, lru_cache
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rowgate.llm.skewed_joins import dealt

SPACE = r"\x20\x09-\x0D"
REROLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3
#: What the repaired conversation ends in: nothing yet, a system, a user or an assistant turn.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
#: Which turn may follow: after each end, the one that keeps pairs whole.
NEXT = {NOTHING: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
#: What completes a conversation from each end: cost and edits.
COMPLETION = {NOTHING: (0, ""), SYSTEM: (2 * INSERT, "II"), USER: (INSERT, "I"), ASSISTANT: (0, "")}
LEGAL = {"su", "ua", "au"}

REPORT = "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"


def _edits(symbol: str, end: int) -> Iterator[tuple[int, int, str]]:
    """What can be done with one turn: new end, cost, edit."""
    role, fault = symbol
    yield end, DELETE, "D"
    if fault in "bd":
        return
    extra = TRUNCATED if fault == "t" else 0
    if role == "s" and end == NOTHING:
        yield SYSTEM, extra, "K"
    if role == "ua"[NEXT[end] == ASSISTANT]:
        yield NEXT[end], extra, "K"
    yield NEXT[end], extra + REROLE, "R"


@cache
def _power(symbol: str, k: int) -> dict[tuple[int, int], tuple]:
    """Cheapest edits of 2**k such turns between two ends: cost, rank among all, and edits or the end half way."""
    best: dict[tuple[int, int], tuple] = {}
    if k == 0:
        for start in NEXT:
            end, cost, inserted = start, 0, ""
            for _ in range(3):
                for new, price, edit in _edits(symbol, end):
                    option = (cost + price, inserted + edit)
                    best[start, new] = min(best.get((start, new), option), option)
                end, cost, inserted = NEXT[end], cost + INSERT, inserted + "I"
        rank = {edits: n for n, edits in enumerate(sorted({b[1] for b in best.values()}))}
        return {ends: (cost, rank[edits], edits) for ends, (cost, edits) in best.items()}
    half = _power(symbol, k - 1)
    for (start, middle), (cost, first, _) in half.items():
        for end in NEXT:
            if (middle, end) in half:
                option = (cost + half[middle, end][0], (first, half[middle, end][1]), middle)
                best[start, end] = min(best.get((start, end), option), option)
    rank = {pair: n for n, pair in enumerate(sorted({b[1] for b in best.values()}))}
    return {ends: (cost, rank[pair], middle) for ends, (cost, pair, middle) in best.items()}


def _unrolled(symbol: str, k: int, start: int, end: int) -> str:
    choice = _power(symbol, k)[start, end][2]
    return choice if k == 0 else _unrolled(symbol, k - 1, start, choice) + _unrolled(symbol, k - 1, choice, end)


def cheapest_edits(runs: tuple[tuple[str, int], ...]) -> tuple[int, str]:
    """Cost and edits of a conversation given as runs of equal symbols."""
    ends: dict[int, tuple[int, int]] = {NOTHING: (0, 0)}
    steps = []
    for symbol, count in runs:
        for k in reversed(range(count.bit_length())):
            if not count >> k & 1:
                continue
            best: dict[int, tuple] = {}
            for (start, end), (cost, rank, _) in _power(symbol, k).items():
                if start in ends:
                    option = (ends[start][0] + cost, (ends[start][1], rank), start)
                    best[end] = min(best.get(end, option), option)
            order = {pair: n for n, pair in enumerate(sorted({b[1] for b in best.values()}))}
            ends = {end: (cost, order[pair]) for end, (cost, pair, _) in best.items()}
            steps.append((symbol, k, {end: b[2] for end, b in best.items()}))
    cost, _, last, end = min((cost + COMPLETION[end][0], rank, COMPLETION[end][1], end) for end, (cost, rank) in ends.items())
    edits = [last]
    for symbol, k, start in reversed(steps):
        edits.append(_unrolled(symbol, k, start[end], end))
        end = start[end]
    return cost, "".join(reversed(edits))


_cheapest_edits_kept = lru_cache(1 << 14)(cheapest_edits)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(c.to_pylist() for c in batch.columns), strict=True)


def _batched(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    held: list[tuple] = []
    weight = 0
    for row in rows:
        held.append(row)
        weight += 100 + sum(len(v) for v in row if isinstance(v, str))
        if weight > 1 << 20:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held, strict=True), schema, strict=True)], schema=schema)
            held, weight = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held, strict=True), schema, strict=True)], schema=schema)


_REPORT = pa.schema([("conv_id", pa.int64()), *[(c, pa.int64()) for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")], ("audit", pa.string())])


def _examine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def judged() -> Iterator[tuple]:
        for conv, rows in groupby(_rows(batches), itemgetter(0)):
            faults = dict.fromkeys("bdt", 0)
            runs: list[list] = []
            illegal, numbers, low, high = 0, 0, None, None
            for _, turn, symbol in rows:
                if symbol is None:  # names the conversation, not a turn
                    continue
                if turn is not None and turn != high:
                    numbers, low, high = numbers + 1, turn if low is None else low, turn
                if symbol[1] in faults:
                    faults[symbol[1]] += 1
                illegal += bool(runs) and runs[-1][0][0] + symbol[0] not in LEGAL
                if runs and runs[-1][0] == symbol:
                    runs[-1][1] += 1
                else:
                    runs.append([symbol, 1])
            best = _cheapest_edits_kept if len(runs) < 64 else cheapest_edits
            yield conv, high - low + 1 - numbers if numbers else 0, *faults.values(), illegal, *best(tuple(map(tuple, runs)))
    yield from _batched(judged(), _REPORT)


def _marked(turns: DataFrame) -> DataFrame:
    """Turns without nulls, with a digest of role and text that also orders ties."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    return turns.where(F.col("conv_id").isNotNull()).select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"), role.alias("role"), text.alias("text"),
        F.unhex(F.sha2(F.concat(F.char_length(role), F.lit(":"), role, text).cast("binary"), 256)).alias("mark"))


def examine(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Faults, cost of repair and edits (initials of keep, rerole, delete, insert) of each conversation.

    ``conversations`` names further ones by conv_id: those without turns get zeros and no edits.
    """
    initial, text = F.substring("role", 1, 1), F.col("text")
    short = _marked(turns).select(
        "conv_id", "turn", "role", "mark", F.when(initial.isin("s", "u", "a"), initial).otherwise("o").alias("initial"),
        F.when(~text.rlike(f"[^{SPACE}]"), "b").when(~text.rlike(rf"[.!?][{SPACE}]*\z"), "t").otherwise("k").alias("fault"))
    if conversations is not None:
        names = conversations.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long")).distinct()
        short = short.unionByName(names, allowMissingColumns=True)
    again = (F.row_number().over(Window.partitionBy("conv_id", "mark").orderBy("turn")) > 1) & (F.col("fault") != "b")
    symbol = F.concat("initial", F.when(F.col("again"), "d").otherwise(F.col("fault")))
    return (dealt(short.withColumn("again", again), "conv_id").sortWithinPartitions("conv_id", "turn", "role", "mark", "again")
            .select("conv_id", "turn", symbol.alias("symbol")).mapInArrow(_examine, REPORT))


def _repaired(edits: str, turns: Iterator[tuple]) -> Iterator[tuple[int, str, str]]:
    """Place, role and text of each turn that the edits leave; rows of ``turns`` end in role and text."""
    place, lead = 0, (len(edits) - edits.count("D")) % 2
    for edit in edits:
        role, text = ("", "") if edit == "I" else next(turns)[-2:]
        if edit == "D":
            continue
        if edit != "K":
            role = ("user", "assistant")[(place - lead) % 2]
        yield place, role, text
        place += 1


def _in_order(turns: DataFrame, report: DataFrame) -> DataFrame:
    """Each conversation's report, then its turns, in the order in which they were examined."""
    both = _marked(turns).withColumn("is_turn", F.lit(True)).unionByName(
        report.select("conv_id", F.lit(False).alias("is_turn"), F.struct(*report.columns[1:]).alias("report")), allowMissingColumns=True)
    return (dealt(both, "conv_id").sortWithinPartitions("conv_id", "is_turn", "turn", "role", "mark")
            .select("conv_id", "report.*", "role", "text"))


def repaired_turns(turns: DataFrame, report: DataFrame) -> DataFrame:
    """The turns of each conversation after the edits of its report: conv_id, place (from 0), role, text."""
    schema = pa.schema([("conv_id", pa.int64()), ("place", pa.int64()), ("role", pa.string()), ("text", pa.string())])

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _batched(((conv, *turn) for conv, rows in groupby(_rows(batches), itemgetter(0))
                             for turn in _repaired(next(rows)[-3], rows)), schema)
    return _in_order(turns, report).mapInArrow(apply, "conv_id long, place long, role string, text string")


def with_digests(turns: DataFrame, report: DataFrame) -> DataFrame:
    """``report`` with repaired_sha256, of the repaired turns as role:text, joined by line ends."""
    schema = _REPORT.append(pa.field("repaired_sha256", pa.string()))

    def digested(rows: Iterator[tuple]) -> tuple:
        *found, _, _ = next(rows)
        digest = hashlib.sha256()
        for place, role, text in _repaired(found[-1], rows):
            digest.update(f"{chr(10) * bool(place)}{role}:{text}".encode())
        return *found, digest.hexdigest()

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _batched((digested(rows) for _, rows in groupby(_rows(batches), itemgetter(0))), schema)
    return _in_order(turns, report).mapInArrow(apply, REPORT + ", repaired_sha256 string")
