"""Snapshots and received messages, counter-store cells, and feed operators on hand-built rows."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from postpulse import schemas
from postpulse.operators import snapshots
from postpulse.operators.decode import accepted_posts
from postpulse.operators.keywords import keyword_list, match_keywords
from postpulse.operators.volume import count_per_second
from tests.golden import T, keyword_lists_df, records_df, utc

KEY = ["topic", "partition", "offset"]


def _golden_counts(spark):
    posts = accepted_posts(records_df(spark), KEY)
    m = match_keywords(posts, keyword_list(keyword_lists_df(spark), "count"), key_cols=KEY)
    kw = m.groupBy(F.col("createdAt").alias("sec"), "word").agg(F.count(F.lit(1)).alias("n"))
    return count_per_second(posts), kw


def test_snapshot_messages_on_the_wire(spark):
    counts, kw = _golden_counts(spark)
    snaps = snapshots.build_snapshots(spark, counts, kw, T + 10, T + 17)
    msgs = {r["as_of"]: r["message"] for r in snaps.collect()}
    assert msgs[T + 14] == '{"count":3}'
    assert msgs[T + 15] == '{"count":0,"avg":0,"bitcoin":2,"football":1,"iphone":1,"snow":3,"trump":2}'
    assert msgs[T + 10] == '{"count":3,"avg":0,"bitcoin":2,"football":1,"iphone":1,"snow":3,"trump":2}'


def test_snapshots_at_ticks_equal_history(spark):
    counts, kw = _golden_counts(spark)
    history = snapshots.build_snapshots(spark, counts, kw, T, T + 90)
    ticks = spark.range(T, T + 91).select(F.col("id").alias("as_of"))
    at = snapshots.snapshots_at(ticks, counts, kw)
    assert sorted(map(tuple, at.select("as_of", "message").collect())) == \
        sorted(map(tuple, history.select("as_of", "message").collect()))


def test_metric_named_keywords_are_refused(spark):
    counts = spark.createDataFrame([(T, 1)], "sec bigint, n bigint")
    kw = spark.createDataFrame([(T, "count", 5), (T, "avg", 1), (T, "comet", 2)], "sec bigint, word string, n bigint")
    msg = snapshots.build_snapshots(spark, counts, kw, T + 10, T + 10).first()["message"]
    assert json.loads(msg) == {"count": 1, "avg": 0, "comet": 2}


def _messages(spark, rows):
    return spark.createDataFrame(
        [(c, utc(tt / 1e7), tt, m) for c, tt, m in rows], schemas.SNAPSHOT_MESSAGES)


def test_validate_unpack_and_dashboard_state(spark):
    s = 10_000_000  # timetokens per second
    base = T * s
    # made-up dashboard messages: repeats, a null, truncated JSON, an empty object
    rows = [
        ("c", base + 1 * s, '{"count":3}'),
        ("c", base + 2 * s, '{"count":0,"avg":7,"comet":2,"fog":1}'),
        ("c", base + 2 * s, '{"count":0,"avg":7,"comet":2,"fog":1}'),
        ("c", base + 3 * s, None),
        ("c", base + 4 * s, '{"count":'),
        ("c", base + 5 * s, "{}"),
        ("c", base + 6 * s, '{"count":4,"avg":"x","comet":"2"}'),
        ("c", base + 9 * s, '{"count":5,"avg":1}'),
    ]
    msgs = _messages(spark, rows)
    status = {r["timetoken"]: (r["status"], r["copies"]) for r in snapshots.validate_messages(msgs).collect()}
    assert [status[base + k * s] for k in (1, 2, 3, 4, 5, 6, 9)] == [
        ("short", 1), ("full", 2), ("null", 1), ("malformed", 1), ("no_count", 1), ("short", 1), ("full", 1)]
    unpacked = {(r["word"], r["n"]) for r in snapshots.unpack_messages(msgs).collect()}
    assert unpacked == {("comet", 2), ("fog", 1)}
    labels = spark.createDataFrame([("comet",)], "key string")
    state = {r["timetoken"]: (r["count"], r["avg_shown"], r["board_timetoken"])
             for r in snapshots.dashboard_state(msgs, labels).collect()}
    assert state == {base + s: (3, 0, None), base + 2 * s: (0, 7, base + 2 * s),
                     base + 6 * s: (4, 7, base + 2 * s), base + 9 * s: (5, 1, base + 2 * s)}
    gaps = [(r["from_sec"], r["to_sec"], r["missing"]) for r in snapshots.gap_report(msgs).collect()]
    assert gaps == [(T + 6, T + 9, 2)]


def test_leaderboard_ranks_labels(spark):
    msgs = _messages(spark, [("c", 1, '{"count":1,"avg":0,"comet":300,"fog":9,"gadget":300}')])
    labels = spark.createDataFrame([("Comet",), ("Gadget",), ("Fog",), ("Rain",)], "label string")
    rows = [(r["label"], r["n"], r["rank"], r["prominent"]) for r in
            snapshots.leaderboards(msgs, labels).orderBy("rank").collect()]
    assert rows == [("Comet", 300, 1, True), ("Gadget", 300, 2, True), ("Fog", 9, 3, False)]


def _cells(spark, rows):
    return spark.createDataFrame([(t, k, f, q, utc(T + v), val) for t, k, f, q, v, val in rows], schemas.STORE_CELLS)


def _feed(spark, rows):
    return spark.createDataFrame(rows, schemas.FEED)


def test_published_snapshots_unpack_to_their_mentions(spark):
    counts, kw = _golden_counts(spark)
    snaps = snapshots.build_snapshots(spark, counts, kw, T + 10, T + 90)
    received = snaps.select(
        F.lit("c").alias("channel"), F.timestamp_seconds("as_of").alias("published_at"),
        (F.col("as_of") * 10_000_000).alias("timetoken"), F.col("message"))
    unpacked = {(r["timetoken"] // 10_000_000, r["word"], r["n"]) for r in snapshots.unpack_messages(received).collect()}
    sent = {(r["as_of"], w, n) for r in snaps.collect() if r["mentions"] for w, n in r["mentions"].items()}
    assert unpacked == sent
    labels = spark.createDataFrame([("snow",)], "key string")
    state = {r["timetoken"] // 10_000_000: r["avg_shown"] for r in snapshots.dashboard_state(received, labels).collect()}
    last_avg = 0
    for r in snaps.orderBy("as_of").collect():
        last_avg = r["avg"] if r["avg"] is not None else last_avg
        assert state[r["as_of"]] == last_avg


def test_keyword_boards_rank_displayed_words(spark):
    volume = spark.createDataFrame([(T, 180), (T + 1, 60), (T + 4, 180), (T + 7, 120)], "sec bigint, n bigint")
    mentions = spark.createDataFrame(
        [(T, "trump", 9), (T, "snow", 2), (T + 1, "snow", 1), (T, "bitcoin", 1), (T + 4, "bitcoin", 2)],
        "sec bigint, word string, n bigint")
    labels = spark.createDataFrame([("snow",), ("snow",), ("bitcoin",), ("comet",)], "word string")
    boards = snapshots.keyword_boards(volume, mentions, labels)
    assert boards._jdf.queryExecution().optimizedPlan().collectLeaves().size() == 3  # each table is read once
    boards = boards.collect()
    at = {s: sorted((r["rank"], r["word"], r["n"], r["count"], r["avg"]) for r in boards if r["as_of"] == T + s)
          for s in (0, 10, 70, 75)}
    assert at == {0: [(1, "snow", 2, 0, 3), (2, "bitcoin", 1, 0, 3)],
                  10: [(1, "bitcoin", 3, 180, 9), (2, "snow", 3, 180, 9)],
                  70: [(1, "bitcoin", 3, 0, 9), (2, "snow", 3, 0, 9)], 75: []}
