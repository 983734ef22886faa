"""Runs of words against a brute-force search. All texts are made up for the tests."""

from __future__ import annotations

import random
from hashlib import sha256

import numpy as np

from tarmac.llm.periodic_runs import all_runs, collapse_runs


def plain_runs(words: list) -> list[tuple[int, int, int]]:
    """All runs ``(start, length, period)`` that hold their smallest period twice."""
    found: dict[tuple[int, int], int] = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        for i in range(len(words) - period + 1):
            if i == len(words) - period or words[i] != words[i + period]:
                if i - start >= period:
                    found.setdefault((start, i + period - start), period)
                start = i + 1
    return sorted((s, n, p) for (s, n), p in found.items())


def fibonacci(n: int) -> list[int]:
    one, two = [0], [0, 1]
    while len(two) < n:
        one, two = two, two + one
    return two[:n]


def texts() -> list[list[int]]:
    rng = random.Random(2)
    made = [fibonacci(233), fibonacci(150)[::-1], [0] * 70, [0, 1] * 40 + [1, 0] * 40, [bin(i).count("1") % 2 for i in range(256)]]
    for _ in range(500):
        kind, parts = rng.choice([2, 2, 3, 5]), []
        while len(parts) < rng.choice([30, 120, 300]):
            word = [rng.randrange(kind) for _ in range(rng.choice([1, 2, 3, 7, 13, 26, 50]))]
            if rng.random() < 0.4 and parts:
                word = parts[-rng.randrange(1, len(parts) + 1):]
            parts += (word * rng.choice([1, 1, 2, 3, 9]))[:rng.choice([5, 40, 200])]
        made.append(parts[:400])
    return made


def test_every_run_is_found_with_its_smallest_period():
    made = sorted(texts(), key=len, reverse=True)
    edges = np.cumsum([0, *(len(t) + 1 for t in made)])
    codes = np.concatenate([np.array([*t, 1000 + k]) for k, t in enumerate(made)])
    runs = all_runs(codes, edges)
    for text, start, end in zip(made, edges, edges[1:]):
        own = runs[(runs[:, 0] >= start) & (runs[:, 0] < end)]
        assert sorted((int(a - start), int(b - a), int(p)) for a, b, p in own) == plain_runs(text)


def test_texts_are_collapsed_to_the_first_period(spark):
    made = [None, "", " \n", "one", "x " * 5000, *(" ".join(f"w{c}" for c in t) for t in texts()[:150]), *["a b c d e f " * 2] * 2]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(made)], "doc_id long, text string, start string")
    rows = {r.doc_id: r for r in collapse_runs(docs.repartition(3)).collect()}
    assert len(rows) == len(made)
    for i, text in enumerate(made):
        words = (text or "").split()
        runs = [r for r in plain_runs(words) if r[1] >= 12] if i != 4 else [(0, 5000, 1)]
        gone = {k for s, n, p in runs for k in range(s + p, s + n)}
        kept = " ".join(w for k, w in enumerate(words) if k not in gone)
        row = rows[i]
        assert (row.n_runs, row.collapsed) == (len(runs), kept)
        assert row.collapsed_sha256 == sha256(kept.encode()).hexdigest()
        assert row.runs_sha256 == sha256("".join("%d,%d,%d\n" % r for r in runs).encode()).hexdigest()
        best = min(runs, key=lambda r: (-r[1], r[0], r[2]), default=None)
        assert (row.start, row.length, row.period) == (best or (None, None, None))
        assert row.exponent_milli == (best and 1000 * best[1] // best[2])
    assert collapse_runs(docs.limit(0)).count() == 0
