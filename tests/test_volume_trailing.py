"""Volume counts and trailing ranges on the nine golden posts, and history-equals-point laws."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from postpulse.operators import trailing, volume
from postpulse.operators.decode import accepted_posts, batch_of
from postpulse.operators.keywords import keyword_list, match_keywords
from tests.golden import T, keyword_lists_df, records_df

KEY = ["topic", "partition", "offset"]


@pytest.fixture(scope="module")
def posts(spark):
    p = accepted_posts(records_df(spark), KEY + ["timestamp"])
    return p.withColumn("batch", batch_of("timestamp")).cache()


def _as_dict(df, k, v):
    return {r[k]: r[v] for r in df.collect()}


def test_counts_per_second(posts):
    assert _as_dict(volume.count_per_second(posts), "sec", "n") == {T: 3, T + 1: 1, T + 4: 3, T + 7: 2}


def test_replace_per_batch_undercounts(posts):
    per_batch = volume.count_per_batch(posts)
    assert _as_dict(volume.replace_per_batch(per_batch), "sec", "n") == {T: 1, T + 1: 1, T + 4: 1, T + 7: 2}
    report = {r["sec"]: (r["n_full"], r["n_reference"], r["lost"]) for r in volume.undercount_report(per_batch).collect()}
    assert report == {T: (3, 1, 2), T + 4: (3, 1, 2)}


def test_point_queries(spark, posts):
    counts = volume.count_per_second(posts)
    at = lambda as_of: trailing.trailing_total(counts, as_of).first()["total"]
    assert (at(T + 70), at(T + 71), at(T + 78)) == (9, 6, 0)
    lagged = lambda as_of: counts.where(F.col("sec") == as_of - 10).agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    assert (lagged(T + 14), lagged(T + 15)) == (3, 0)


def test_trailing_mentions_event_and_processing(spark, posts):
    m = match_keywords(posts, keyword_list(keyword_lists_df(spark), "count"), key_cols=KEY)
    event = trailing.trailing_by_key(m, T + 76, ["word"], time_col="createdAt", value_col=None)
    assert _as_dict(event, "word", "n") == {"trump": 1}
    stamped = m.withColumn("stamp", (F.col("batch") + 1) * 5)
    proc = trailing.trailing_by_key(stamped, T + 76, ["word"], time_col="stamp", value_col=None)
    assert _as_dict(proc, "word", "n") == {"bitcoin": 1, "snow": 1, "trump": 1}
    at15 = trailing.trailing_by_key(m, T + 15, ["word"], time_col="createdAt", value_col=None)
    assert _as_dict(at15, "word", "n") == {"snow": 3, "bitcoin": 2, "trump": 2, "football": 1, "iphone": 1}


def test_padded_and_exact_rates(spark):
    steady = spark.range(T, T + 600).select(F.col("id").alias("sec"), F.lit(60).cast("long").alias("n"))
    padded = trailing.trailing_total(steady, T + 300).first()["total"] // 60
    exact = trailing.trailing_total(steady, T + 300, bounds="exact").first()["total"] // 60
    assert (padded, exact) == (71, 60)


def _random_counts(spark, seed, n=400, spread=9000):
    rnd = random.Random(seed)
    rows = {}
    for _ in range(n):
        sec = T + rnd.randrange(spread)
        rows[sec] = rows.get(sec, 0) + rnd.randrange(1, 50)
    return spark.createDataFrame(sorted(rows.items()), "sec bigint, n bigint"), rows


@pytest.mark.parametrize("seed", [1, 2])
def test_rolling_sums_equal_point_sums(spark, seed):
    counts, rows = _random_counts(spark, seed)
    lo, hi = min(rows), max(rows) + 70
    got = _as_dict(trailing.rolling_sums(spark, counts, lo, hi, reach=70, block=600), "as_of", "total")
    assert len(got) == hi - lo + 1
    for as_of in range(lo, hi + 1, 37):
        assert got[as_of] == sum(v for s, v in rows.items() if as_of - 70 <= s <= as_of)


def test_tick_sums_equal_point_sums(spark):
    counts, rows = _random_counts(spark, 3)
    got = _as_dict(trailing.tick_sums(counts, reach=70, every=5), "as_of", "n")
    expect = {}
    for s, v in rows.items():
        for t in range(s, s + 71):
            if t % 5 == 0:
                expect[t] = expect.get(t, 0) + v
    assert got == expect


def test_fill_seconds(spark):
    counts = spark.createDataFrame([(T + 2, 4), (T + 5, 1)], "sec bigint, n bigint")
    filled = _as_dict(volume.fill_seconds(spark, counts, T, T + 6), "sec", "n")
    assert filled == {T: 0, T + 1: 0, T + 2: 4, T + 3: 0, T + 4: 0, T + 5: 1, T + 6: 0}


def test_results_do_not_depend_on_partitioning(spark, posts):
    a = sorted(map(tuple, volume.count_per_second(posts).collect()))
    b = sorted(map(tuple, volume.count_per_second(posts.repartition(7, "id")).collect()))
    assert a == b


def test_tick_sums_with_short_reach(spark):
    counts = spark.createDataFrame([(T + 1, 2), (T + 4, 3), (T + 5, 1)], "sec bigint, n bigint")
    got = _as_dict(trailing.tick_sums(counts, reach=2, every=5), "as_of", "n")
    assert got == {T + 5: 4}
