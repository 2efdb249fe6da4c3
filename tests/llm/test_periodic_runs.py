"""Periodic runs against trying every period at every place."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from postpulse.llm.periodic_runs import LEAST_TIMES, LEAST_WORDS, add_runs, runs_of


def plain_runs(x: list) -> list[tuple[int, int, int]]:
    found = {}
    for q in range(1, len(x) // LEAST_TIMES + 1):
        start = 0
        for i in range(len(x) - q + 1):
            if i == len(x) - q or x[i] != x[i + q]:
                if i + q - start >= max(LEAST_WORDS, LEAST_TIMES * q):
                    found.setdefault((start, i + q - start), q)
                start = i + 1
    return sorted(((a, n, q) for (a, n), q in found.items()), key=lambda r: (r[0], r[2]))


def made_sequences(count: int, seed: int):
    """Made-up words with runs inside runs, broken runs and runs at both ends."""
    draw = random.Random(seed)
    for _ in range(count):
        out: list[int] = []
        for _ in range(draw.randrange(1, 5)):
            part = [draw.randrange(draw.choice([1, 2, 3, 50])) for _ in range(draw.randrange(1, 20))]
            for _ in range(draw.randrange(3)):
                part = part * draw.randrange(1, 6) + [draw.randrange(3) for _ in range(draw.randrange(3))]
            out += part[: draw.randrange(1, 400)]
        yield out


def test_runs_equal_brute_force():
    for x in [[], [0] * 23, [0] * 24, [0] * 1000, [*range(8)] * 3, [*range(9)] * 3, *made_sequences(1500, 1)]:
        assert [tuple(r) for r in runs_of(np.array(x, np.int64)).tolist()] == plain_runs(x), x


def test_texts_keep_the_first_period(spark):
    draw = random.Random(2)
    texts = [None, "", " \n", "one", "a b c " * 8, "x y\t" * 30, "one two  three\n" * 5000,
             *(" ".join(f"w{i}" for i in x) for x in made_sequences(60, 3))]
    rows = [(draw.randrange(99), x, "taken") for x in texts]
    got = add_runs(spark.createDataFrame(rows, "doc_id int, text string, Runs string").repartition(3)).collect()
    assert len(got) == len(rows)
    for row in got:
        words = [x.decode() for x in (row.text or "").encode().split()]
        runs = plain_runs(words) if len(words) < 9000 else [(0, 15000, 3)]
        assert [tuple(r) for r in row.runs_] == runs
        gone = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert row.collapsed == " ".join(x for i, x in enumerate(words) if i not in gone)
    empty = add_runs(spark.createDataFrame([], "text string"))
    assert empty.columns == ["text", "runs", "collapsed"] and not empty.select(F.size("runs")).collect()
