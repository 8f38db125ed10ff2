"""Conversation repair and shared beginnings against brute-force versions, on small conversations made up for the tests."""

from __future__ import annotations

import hashlib
import random

import pytest

from rowgate.llm import conversation_repair, conversation_trie

rng = random.Random(5)
TURNS = "conv_id long, turn long, role string, text string, depth string"
NEXT = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("a", "u"): "u", ("u", "a"): "a"}


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Invented turns with faults of every kind, long runs, ties, nulls and copies."""
    made = []
    for conv in range(150):
        for turn in range(rng.randrange(1, 9)):
            role = rng.choice(["user", "assistant", "user", "assistant", "system", "tool", None])
            made.append((conv, rng.choice([turn, turn, None]), role, rng.choice(["Yes.", "No", "Why? ", " \t", "", None, f"Turn {turn}!", "é🎉."]), "other"))
    made += [(200, k, "user", f"Again {k}.", "other") for k in range(300)] + [(201, k, ("user", "assistant")[k % 2], f"{k}?", "other") for k in range(40)]
    return made + [(None, 1, "user", "No id.", "other"), made[0], made[1]]


def in_order(rows: list[tuple]) -> dict[int, list[tuple]]:
    found: dict[int, list[tuple]] = {300: []}
    for conv, turn, role, text, _ in rows:
        if conv is not None:
            mark = hashlib.sha256(f"{len(role or '')}:{role or ''}{text or ''}".encode()).digest()
            found.setdefault(conv, []).append((turn is not None, turn or 0, role or "", mark, text or ""))
    return {conv: [(t if known else None, role, text) for known, t, role, _, text in sorted(turns)] for conv, turns in found.items()}


def with_insertions(best: dict) -> dict:
    for _ in range(3):
        for end, (cost, edits, left) in list(best.items()):
            for role in ("user", "assistant"):
                if new := NEXT.get((end, role[0])):
                    option = (cost + 3, edits + "I", (*left, (role, "")))
                    best[new] = min(best.get(new, option), option)
    return best


def repaired(turns: list[tuple]) -> tuple:
    """Try all edits of one turn after the other."""
    numbers = [t for t, _, _ in turns if t is not None]
    faults, seen = [], set()
    for _, role, text in turns:
        shown = text.strip(" \t\n\v\f\r")
        faults.append("blank" if not shown else "duplicate" if (role, text) in seen else "truncated" if shown[-1] not in ".!?" else "")
        seen.add((role, text))
    best = {"": (0, "", ())}
    for (_, role, text), fault in zip(turns, faults, strict=True):
        new: dict = {}
        for end, (cost, edits, left) in with_insertions(best).items():
            options = [(end, 4, "D", ())]
            if fault not in ("blank", "duplicate"):
                extra = 3 * (fault == "truncated")
                options += [(NEXT[end, role[:1]], extra, "K", ((role, text),))] if (end, role[:1]) in NEXT else []
                options += [(NEXT[end, r[0]], 3 + extra, "R", ((r, text),)) for r in ("user", "assistant") if (end, r[0]) in NEXT]
            for to, price, edit, turn in options:
                option = (cost + price, edits + edit, left + turn)
                new[to] = min(new.get(to, option), option)
        best = new
    cost, edits, left = min(b for end, b in with_insertions(best).items() if end in ("", "a"))
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
    return (max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0, *map(faults.count, ("blank", "duplicate", "truncated")), illegal, cost, edits), left


def test_cheapest_repair_equals_trying_all_edits(spark, rows):
    turns = spark.createDataFrame(rows, TURNS).repartition(3)
    report = conversation_repair.examine(turns, spark.createDataFrame([(300,), (0,), (None,)], "conv_id long"))
    want = {conv: repaired(t) for conv, t in in_order(rows).items()}
    got = {r[0]: tuple(r)[1:] for r in conversation_repair.with_digests(turns, report).collect()}
    assert got == {conv: (*found, hashlib.sha256("\n".join(f"{r}:{t}" for r, t in left).encode()).hexdigest()) for conv, (found, left) in want.items()}
    after = sorted(tuple(r) for r in conversation_repair.repaired_turns(turns, report).collect())
    assert after == [(conv, k, *turn) for conv in sorted(want) for k, turn in enumerate(want[conv][1])]


def test_long_runs_are_advanced_by_powers():
    assert conversation_repair.cheapest_edits((("uk", 1 << 14),)) == (3 << 13, "KR" * (1 << 13))
    assert conversation_repair.cheapest_edits((("ub", 100_001),)) == (400_004, "D" * 100_001)
    assert conversation_repair.cheapest_edits(()) == (0, "")


def test_shared_beginnings_equal_brute_force(spark, rows):
    long = [(400 + k, t, "user", f"Step {t}.", "other") for k in range(12) for t in range(3 * k)]
    rows = rows + long + [(r[0] + 1_000, *r[1:]) for r in rows if r[0] is not None and r[0] % 3 == 0]
    turns = {conv: tuple((r, t) for _, r, t in found) for conv, found in in_order(rows).items()}
    members: dict[tuple, list[int]] = {}
    for conv, found in turns.items():
        for depth in range(len(found) + 1):
            members.setdefault(found[:depth], []).append(conv)
    want = []
    for start, convs in members.items():
        below = [m for m in members if m[:len(start)] == start]
        ends = ",".join(str(c) for c in sorted(c for c in convs if turns[c] == start))
        children = sum(len(m) == len(start) + 1 for m in below)
        want.append((min(convs), len(start), min(members[start[:-1]]) if start else None, len(convs), children,
                     sum(not any(n[:-1] == m for n in below if n) for m in below),
                     sum((len(members[m]) - 1) * len(m[-1][1]) for m in below if m), hashlib.sha256(ends.encode()).hexdigest()))
    df = spark.createDataFrame(rows, TURNS).repartition(3)
    got = conversation_trie.shared_beginnings(df, spark.createDataFrame([(300,)], "conv_id long")).collect()
    assert sorted(tuple(r) for r in got) == sorted(want, key=lambda r: r[:2])


def test_trie_cuts_edges_and_finds_every_node():
    trie, paths = conversation_trie.Trie(), []
    for _ in range(400):
        path = [conversation_trie.ROOT]
        for _ in range(rng.choice([0, 1, 2, 5, 30])):
            path.append(hashlib.md5(path[-1] + bytes([rng.random() < 0.2])).digest())
        paths.append(path)
    for k in range(0, 400, 50):
        trie.insert_all([(p, [0] * len(p), k + n) for n, p in enumerate(paths[k:k + 50])])
    for path in paths:
        node = trie.locate(path, trie.root)
        assert node.path[node.depth] == path[-1] and node.depth == len(path) - 1
    nodes = {r[1]: r[5] for r in trie.expanded() if r[0] == "node"}
    assert nodes == {p: sum(p in path for path in paths) for p in {p for path in paths for p in path}}


def test_no_conversations(spark):
    none = spark.createDataFrame([], TURNS)
    assert conversation_trie.shared_beginnings(none).count() == conversation_repair.with_digests(none, conversation_repair.examine(none)).count() == 0


def test_conversations_stay_whole_after_a_union(spark):
    """Parts of a union may be dealt by conversation already."""
    turns = spark.range(400).selectExpr("id % 80 AS conv_id", "id AS turn", "'user' AS role", "concat('Turn ', id, '.') AS text").repartition(8, "conv_id")
    both = turns.where("turn < 200").union(turns.where("turn >= 200"))
    assert conversation_repair.examine(both, turns.select("conv_id").distinct()).count() == 80
    assert conversation_trie.shared_beginnings(both, turns.select("conv_id").distinct()).where("depth = 0").first().n_convs == 80
