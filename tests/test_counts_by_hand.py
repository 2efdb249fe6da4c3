"""Volume, delivery and author queries on a few made-up rows, with results worked out by hand."""

from __future__ import annotations

import json

import pytest

from postpulse import schemas
from postpulse.plans import feed, topic, trailing
from postpulse.sources.channels import publish
from tests.golden import T, keyword_lists_df, records_df, utc

# (batch, id, userName, createdAt offset); batch b reaches the topic at T + 5 * b + 1.
SENT = [
    (0, "1", "ann", 0), (0, "1", "ann", 0), (0, "2", "bob", 1), (3, "3", "ann", 0), (150, "4", "cy", 60),
    (150, "2", "bob", 700), (160, "5", "dee", 0),
]


@pytest.fixture(scope="module")
def topic_dir(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("topic"))
    values = [(b, json.dumps({"id": i, "userName": u, "statusText": "Snow", "createdAt": T + at})) for b, i, u, at in SENT]
    records_df(spark, values).write.parquet(f"{folder}/topic_records.parquet")
    keyword_lists_df(spark, ["snow"], display=["Snow", "rain"]).write.parquet(f"{folder}/keyword_lists.parquet")
    return folder


@pytest.mark.parametrize("query, want", [
    (topic.volume_per_minute, [(T, 5, 2, 4), (T + 60, 1, 1, 1), (T + 660, 1, 1, 1)]),
    (lambda *a: topic.busiest_seconds_top_k(*a, k=2), [(T, 4, 1), (T + 1, 1, 2)]),
    (topic.distinct_posts_per_second, [(T, 3, 4), (T + 1, 1, 1), (T + 60, 1, 1), (T + 700, 1, 1)]),
    (lambda *a: topic.replayed_records(*a).selectExpr("id", "copies", "same_value", "unix_seconds(first_at)", "unix_seconds(last_at)"),
     [("1", 2, True, T + 1, T + 1), ("2", 2, False, T + 1, T + 751)]),
    (topic.topic_arrival_delay_per_minute,
     [(T, 5, 2, 1, 0, 801_000), (T + 60, 1, 1, 1, 0, 691_000), (T + 660, 1, 1, 0, 0, 51_000)]),
    (topic.author_volume_per_minute, [(T, "ann", 3, 2), (T + 60, "ann", 0, 1), (T + 660, "ann", 0, 1)]),
    (lambda *a: topic.busiest_authors_top_k(*a, k=2), [("ann", 3, 3 / 7, 1), ("bob", 2, 2 / 7, 2)]),
    (lambda *a: trailing.recent_volume_points(*a, as_of=T + 11, lag=10, points=3), [(T - 1, 0), (T, 4), (T + 1, 1)]),
    (lambda *a: trailing.watchlist_totals(*a, as_of=T + 10, span=60, lag=10, threshold=4), [("Snow", 5, True)]),
], ids=["minutes", "busiest seconds", "distinct posts", "replays", "delays", "author volume", "authors", "points", "watchlist"])
def test_topic_counts(spark, topic_dir, query, want):
    assert sorted(map(tuple, query(spark, topic_dir).collect())) == want


def test_records_behind_the_newest_second_are_dropped(spark, topic_dir):
    # The last record is 700 s behind the newest one of the batches before it.
    got = {r[0]: r["dropped"] for r in topic.dropped_by_lateness(spark, topic_dir).collect()}
    assert got == {10: 1, 60: 1, 600: 1, 3600: 0}


@pytest.fixture(scope="module")
def feed_dir(spark, tmp_path_factory):
    def row(status_id, kind, created_ms, received, limited=None):
        return (status_id, kind, 7, "ann", "ann", "Hi", "en", T * 1000 + created_ms, limited, None, utc(T + received))
    rows = [row(1, "status", 500, 1), row(1, "status", 500, 20), row(2, "status", 60_000, 700),
            row(1, "delete", 30_000, 31), row(1, "delete", 5_000, 31), row(9, "delete", 0, 31),
            row(None, "limit", 0, 10, 5), row(None, "limit", 0, 50, 9), row(None, "limit", 0, 50), row(None, "limit", 0, 60, 3)]
    folder = str(tmp_path_factory.mktemp("feed"))
    spark.createDataFrame(rows, schemas.FEED).write.parquet(f"{folder}/feed.parquet")
    return folder


@pytest.mark.parametrize("query, want", [
    (feed.arrival_delay_per_minute, [(T, 2, 1, 0, 19_500), (T + 60, 1, 1, 1, 640_000)]),
    (feed.track_limit_notices_per_minute, [(T, 2, 9), (T + 60, 1, 3)]),
    (feed.deleted_counted_posts, [(1, 2, T * 1000 + 5_000, 2, True), (9, 1, T * 1000, 0, False)]),
], ids=["delays", "limits", "deletions"])
def test_feed_counts(spark, feed_dir, query, want):
    assert sorted(map(tuple, query(spark, feed_dir).collect())) == want


def test_archiving_again_gives_the_same_rows(spark, feed_dir, tmp_path):
    runs = [feed.archive_feed_posts(spark, feed_dir, str(tmp_path / "archive")).collect() for _ in range(2)]
    assert runs[0] == runs[1] and [r["status_id"] for r in runs[1]] == [2]


def test_a_batch_published_again_adds_only_what_is_missing(spark, tmp_path):
    messages = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c")], "as_of long, message string")
    channel = str(tmp_path / "channel")
    publish(messages.where("as_of < 3"), "as_of", "message", channel, "json", batch_id=0)  # stopped half way
    for batch_id in (0, 0, 1):
        publish(messages, "as_of", "message", channel, "json", batch_id=batch_id)
    got = spark.read.json(channel).select("batch_id", "key", "value").collect()
    assert sorted(map(tuple, got)) == [(b, str(i), m) for b in (0, 1) for i, m in ((1, "a"), (2, "b"), (3, "c"))]
