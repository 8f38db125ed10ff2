"""Near copies found by one-permutation hashing against comparing all pairs, on texts made up for the tests."""

from __future__ import annotations

import random
import re

import numpy as np

from rowgate.llm import minhash_groups

rng = random.Random(9)


def sentence(n: int) -> list[str]:
    return [rng.choice(["ton", "Ära", "le", "x1", "Mond,", "sea", "Wind", "é", "rot.", "blau", "ja", "io"]) for _ in range(n)]


def changed(words: list[str], times: int) -> str:
    words = list(words)
    for _ in range(times):
        words[rng.randrange(len(words))] = f"new{rng.randrange(9)}"
    return rng.choice([" ", "\n"]).join(words)


def test_groups_equal_comparing_all_pairs(spark):
    rows = []
    for _ in range(25):
        words = sentence(rng.choice([4, 6, 30, 90, 200]))
        rows += [changed(words, rng.choice([0, 1, 2, 4])) for _ in range(rng.choice([1, 2, 5, 20]))]
    rows += [None, "", " \t", "a", "A", "a b", "word " * 3_000, "\x00 \x1c z y", "日本 🎉 語 x"]
    rng.shuffle(rows)
    rows = [(k + 10, t, 0) for k, t in enumerate(rows)] + [(12, rows[5], 0), (10, rows[0], 0), (None, rows[7], 0), (None, "alone without id", 0), (None, None, 0)]
    sets = []
    for _, text, _ in rows:
        words = re.findall("[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(words[k:k + 4]) for k in range(max(1, len(words) - 3))} if words else set())
    group = list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            if sets[a] and sets[b] and group[a] != group[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                group = [group[b] if g == group[a] else g for g in group]
    least = {g: min((r[0] for r, h in zip(rows, group, strict=True) if h == g and r[0] is not None), default=None) for g in group}
    want = [(r[0], len(s), least[g], r[0] == least[g]) for r, s, g in zip(rows, sets, group, strict=True)]
    df = spark.createDataFrame(rows, "doc_id long, text string, n_shingles int").repartition(3)
    assert sorted(map(tuple, minhash_groups.near_copy_groups(df).collect()), key=str) == sorted(want, key=str)
    assert minhash_groups.near_copy_groups(df.limit(0)).count() == minhash_groups.near_copy_groups(df.where("text is null")).count() - df.where("text is null").count() == 0


def test_bins_agree_as_often_as_sets_are_similar():
    draw = np.random.default_rng(0)
    for common, own in ((8, 1), (80, 10), (2_000, 250)):  # similarity 0.8
        agreed = []
        for _ in range(60):
            runs = draw.integers(0, 1 << 64, common + 2 * own, dtype=np.uint64)
            a, b = np.sort(runs[:common + own]), np.sort(np.delete(runs, np.s_[common:common + own]))
            one, two = minhash_groups.signatures(np.concatenate([a, b]), np.array([0, len(a)]))
            agreed.append((one == two).mean())
        assert abs(np.mean(agreed) - 0.8) < 0.04
