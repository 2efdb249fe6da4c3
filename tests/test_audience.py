"""Reach of keywords from stored author summaries, and what channels show, by hand."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from postpulse.operators.snapshots import shown_mentions
from postpulse.plans import audience, topic


def test_an_author_counts_once_in_every_unit(spark):
    day = 1_772_409_600
    rows = [("comet", day + 1, "ann"), ("comet", day + 2, "ann"), ("comet", day + 61, "ann"), ("comet", day + 62, "bob"),
            ("comet", day + 3_600, "ann"), ("comet", day + 86_400, None)]  # made-up posts
    stored = audience.author_summaries(spark.createDataFrame(rows, "word string, createdAt bigint, userName string"))
    got = {u: {r.start - day: (r.posts, r.people) for r in audience.reach(stored, u).collect()} for u in audience.UNITS}
    assert got == {"minute": {0: (2, 1), 60: (2, 2), 3_600: (1, 1), 86_400: (1, 0)},
                   "hour": {0: (4, 2), 3_600: (1, 1), 86_400: (1, 0)}, "day": {0: (5, 2), 86_400: (1, 0)}}


def test_reach_stays_within_ten_percent(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    got = {(r.word, r.unit, r.start): (r.posts, r.people) for r in audience.keyword_reach_rollup(spark, folder).collect()}
    mentions = topic.topic_mentions(spark, folder, [], ["statusText", "createdAt", "userName"])
    want = {}
    for unit, size in audience.UNITS.items():
        start = F.col("createdAt") - F.pmod("createdAt", F.lit(size))
        for r in mentions.groupBy("word", start.alias("start")).agg(
                F.count(F.lit(1)).alias("posts"), F.count_distinct("userName").alias("people")).collect():
            want[r.word, unit, r.start] = (r.posts, r.people)
    assert got.keys() == want.keys()
    assert all(got[k][0] == posts and abs(got[k][1] - people) <= 0.1 * people for k, (posts, people) in want.items())


def test_channels_show_their_latest_board(spark):
    second = 10_000_000
    messages = [(3_598, '{"count": 1}'), (3_599, '{"count": 1, "avg": 2, "comet": 7}'), (3_601, '{"count": 3}'),
                (3_602, '{"count": 3, "avg": 2, "snow": 4}'), (3_602, '{"count": 3, "avg": 2, "snow": 5}'), (3_603, "{")]  # made up
    rows = [("a", None, sec * second + i, text) for i, (sec, text) in enumerate(messages)]
    messages = spark.createDataFrame(rows + rows[:2], "channel string, published_at timestamp, timetoken bigint, message string")
    words = spark.createDataFrame([("comet",), ("snow",)], "word string")
    got = shown_mentions(messages, words.withColumnRenamed("word", "key"), words)
    assert sorted((r.sec, r.word, r.shown, r.age) for r in got.collect()) == [
        (3_599, "comet", 7, 0), (3_599, "snow", 0, 0), (3_600, "comet", 7, 1), (3_600, "snow", 0, 1),
        (3_601, "comet", 7, 2), (3_601, "snow", 0, 2), (3_602, "comet", 0, 0), (3_602, "snow", 5, 0)]
