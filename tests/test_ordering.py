"""Blocked carry-forward and global sequence numbers against single-window brute force."""

from __future__ import annotations

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from postpulse.operators.ordering import carry_last, sequence_numbers


def test_carry_last_matches_one_window(spark):
    rnd = random.Random(7)
    rows = []
    for ch in ("a", "b", "hot"):
        for t in range(0, 3000 if ch == "hot" else 300):
            v = rnd.randrange(100) if rnd.random() < 0.1 else None
            rows.append((ch, t * 7 + rnd.randrange(7), v))
    df = spark.createDataFrame(rows, "ch string, t bigint, v bigint")
    block = F.floor(F.col("t") / 500)
    for include in (True, False):
        got = carry_last(df, ["ch"], "t", "v", "out", block, include_current=include)
        end = Window.currentRow if include else -1
        w = Window.partitionBy("ch").orderBy("t").rowsBetween(Window.unboundedPreceding, end)
        want = df.withColumn("out", F.last("v", ignorenulls=True).over(w))
        assert sorted(map(tuple, got.select("ch", "t", "v", "out").collect()), key=str) == \
            sorted(map(tuple, want.select("ch", "t", "v", "out").collect()), key=str)


def test_sequence_numbers_gap_free_in_order(spark):
    rnd = random.Random(3)
    rows = [(rnd.randrange(50), rnd.choice(["x", "y", None])) for _ in range(2000)]
    rows += rows[:100]  # identical rows are interchangeable
    df = spark.createDataFrame(rows, "a bigint, b string").repartition(5)
    order = [F.col("a").asc_nulls_last(), F.col("b").asc_nulls_last()]
    got = sequence_numbers(df, order, "seq").collect()
    assert sorted(r["seq"] for r in got) == list(range(1, len(rows) + 1))
    by_seq = [(r["a"], r["b"]) for r in sorted(got, key=lambda r: r["seq"])]
    want = sorted(rows, key=lambda r: (r[0], r[1] is None, r[1] or ""))
    assert by_seq == want


def test_running_max_matches_one_window(spark):
    rnd = random.Random(11)
    rows = [(g, t, rnd.randrange(1000)) for g in ("a", "b") for t in range(1200)]
    df = spark.createDataFrame(rows, "g string, t bigint, v bigint")
    from postpulse.operators.ordering import running_max

    for include in (True, False):
        got = running_max(df, ["g"], "t", "v", "m", F.floor(F.col("t") / 100), include_current=include)
        end = Window.currentRow if include else -1
        w = Window.partitionBy("g").orderBy("t").rowsBetween(Window.unboundedPreceding, end)
        want = df.withColumn("m", F.max("v").over(w))
        assert sorted(map(tuple, got.select("g", "t", "m").collect()), key=str) == \
            sorted(map(tuple, want.select("g", "t", "m").collect()), key=str)
