"""Laws that tie queries together, checked on the small test tables."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from postpulse.plans import topic, trailing


@pytest.fixture(scope="module")
def data_dir(data_root):
    return os.path.join(data_root, "sf0.001")


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_history_equals_point_queries(spark, data_dir):
    rates = {r["as_of"]: (r["total"], r["avg"]) for r in trailing.rolling_rate_history(spark, data_dir).collect()}
    mentions = trailing.rolling_mentions_history(spark, data_dir)
    snaps = {r["as_of"]: r for r in trailing.build_snapshots(spark, data_dir).collect()}
    for as_of in sorted(rates)[:: max(1, len(rates) // 6)]:
        point = trailing.trailing_rate(spark, data_dir, as_of=as_of).first()
        assert rates[as_of] == (point["total"], point["avg"])
        tick = as_of - as_of % 5
        at_tick = _rows(mentions.where(F.col("as_of") == tick).select("word", "n"))
        assert at_tick == _rows(trailing.trailing_mentions(spark, data_dir, as_of=tick))
        if tick in snaps:
            assert snaps[tick]["avg"] == rates[tick][1]
            assert dict(snaps[tick]["mentions"]) == dict(at_tick)


def test_count_inequalities(spark, data_dir):
    per_batch = topic.count_per_batch(spark, data_dir).groupBy("sec").agg(F.sum("n").alias("n"))
    assert _rows(per_batch.select("sec", F.col("n").cast("long"))) == _rows(topic.count_per_second(spark, data_dir))
    assert topic.authors_per_keyword_second(spark, data_dir).where("authors > posts").count() == 0
    assert topic.distinct_posts_per_second(spark, data_dir).where("posts > records").count() == 0
    shares = topic.keyword_mentions_per_minute(spark, data_dir)
    assert shares.where((F.col("share") <= 0) | (F.col("share") > 1)).count() == 0
