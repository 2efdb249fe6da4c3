"""Streaming jobs equal their batch counterparts, survive restarts and replays, and keep sketch bounds."""

from __future__ import annotations

import os
import re
import uuid
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from postpulse import schemas
from postpulse.operators.keywords import keyword_list
from postpulse.operators.trailing import tick_sums
from postpulse.plans import topic
from postpulse.sources.tables import read_table
from postpulse.streaming import jobs

DRAIN = {"availableNow": True}


@pytest.fixture(scope="module")
def split_topic(spark, data_root, tmp_path_factory):
    """The sf0.01 topic split into 6 files by offset, to stream one file per micro-batch."""
    src = os.path.join(data_root, "sf0.01")
    out = str(tmp_path_factory.mktemp("topic"))
    records = read_table(spark, src, "topic_records")
    records.repartitionByRange(6, "offset", "partition").write.parquet(f"{out}/all")
    files = sorted(f for f in os.listdir(f"{out}/all") if f.endswith(".parquet"))
    return src, out, files


def _stream(spark, folder):
    return spark.readStream.schema(schemas.TOPIC_RECORDS).option("maxFilesPerTrigger", 1).parquet(folder)


def _drain(query):
    query.awaitTermination()
    assert query.exception() is None


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_counting_holds_only_what_it_counts(spark, tmp_path, monkeypatch):
    post = '{"id": "1", "userName": "a", "statusText": "a Comet", "createdAt": 5}'
    # Made-up records: a repeated post, posts without text or with another second, and three that are no posts.
    values = [post, post, '{"id": 2, "createdAt": 5}', '{"id": 3, "statusText": null, "createdAt": 6}',
              None, "{", '{"statusText": "a comet", "createdAt": 5}']
    rows = [(None, value, "t", 0, i, datetime.fromtimestamp(9), 0) for i, value in enumerate(values)]
    spark.createDataFrame(rows, schemas.TOPIC_RECORDS).write.parquet(str(tmp_path / "topic"))
    held, count = [], jobs.volume_and_mentions

    def counted(posts, *args, **options):
        held.append((posts.columns, posts.where("value IS NOT NULL").count()))
        return count(posts, *args, **options)

    monkeypatch.setattr(jobs, "volume_and_mentions", counted)
    names = jobs.create_counting_tables(spark, str(tmp_path / "tables"), f"h{uuid.uuid4().hex[:8]}")
    keywords = spark.createDataFrame([("comet",)], "word string")
    _drain(jobs.count_topic(_stream(spark, str(tmp_path / "topic")), keywords, names, str(tmp_path / "c"), DRAIN))
    assert held and all("userName" not in columns and texts == 0 for columns, texts in held)
    assert _rows(jobs.counting_view(spark, names, "second_counts")) == [(5, 3), (6, 1)]
    assert _rows(jobs.counting_view(spark, names, "keyword_counts")) == [(5, "comet", 2)]
    assert _rows(spark.table(names["rejects"]).select("offset", "reason", "value")) == [
        (4, "malformed", None), (5, "malformed", "{"), (6, "no_id", values[6])]


def _golden_stream(spark, tmp_path):
    """The nine golden posts as three files, one per micro-batch."""
    from tests.golden import golden_values, records_df

    folder = str(tmp_path / "golden")
    values = golden_values()
    for b in range(3):
        batch = [(vb, v) for vb, v in values if vb == b]
        records_df(spark, batch).coalesce(1).write.mode("append").parquet(folder)
    return spark.readStream.schema(schemas.TOPIC_RECORDS).option("maxFilesPerTrigger", 1).parquet(folder)


POST = "topic string, `partition` int, `offset` bigint, createdAt bigint, statusText string"


def _posts(spark, seconds):
    """Made-up posts that mention the counted word."""
    return spark.createDataFrame([("t", 0, i, sec, "a Comet") for i, sec in enumerate(seconds)], POST)


def test_long_keyword_list_counts_the_same_in_a_stream(spark, tmp_path):
    from tests.golden import golden_values, records_df

    records = str(tmp_path / "records")
    records_df(spark, golden_values()).write.parquet(records)
    short = [("comet",), ("a",), ("e",)]
    results = []
    for words in (short, short + [(f"zz{i}qq",) for i in range(10_001)]):  # made-up words that no post holds
        prefix = f"k{uuid.uuid4().hex[:8]}"
        names = jobs.create_counting_tables(spark, str(tmp_path / prefix), prefix)
        keywords = spark.createDataFrame(words, "word string")
        _drain(jobs.count_topic(_stream(spark, records), keywords, names, str(tmp_path / f"c{prefix}"), DRAIN))
        results.append(_rows(jobs.counting_view(spark, names, "keyword_counts")))
    assert results[0] == results[1] != []


@pytest.mark.parametrize("size", [5, 500, 20_000])
def test_distinct_estimates_stay_close(spark, size):
    rows = spark.range(size).withColumn("group", F.lit(1))
    estimates = rows.groupBy("group").agg(*[jobs._distinct("id", log_size).alias(str(log_size)) for log_size in (13, 16)])
    authors, posts = estimates.drop("group").first()
    assert abs(authors - size) <= 0.1 * size and abs(posts - size) <= 0.05 * size


def test_processing_clock_stamps_batch_seconds(spark, tmp_path):
    import time

    from tests.golden import keyword_lists_df

    started = int(time.time())
    names = jobs.create_counting_tables(spark, str(tmp_path / "tables"), f"p{uuid.uuid4().hex[:8]}")
    keywords = keyword_list(keyword_lists_df(spark), "count")
    _drain(jobs.count_topic(_golden_stream(spark, tmp_path), keywords, names, str(tmp_path / "c"), DRAIN,
                            clock="processing"))
    kw = jobs.counting_view(spark, names, "keyword_counts")
    assert kw.agg(F.min("sec")).first()[0] >= started
    assert {r["word"]: r["n"] for r in kw.groupBy("word").agg(F.sum("n").alias("n")).collect()} == {
        "snow": 3, "bitcoin": 2, "trump": 2, "football": 1, "iphone": 1}
    assert jobs.counting_view(spark, names, "second_counts").agg(F.sum("n")).first()[0] == 9


def test_append_clock_gives_the_same_counts_in_any_batches(spark, split_topic, tmp_path):
    src, out, _ = split_topic
    keywords = keyword_list(read_table(spark, src, "keyword_lists"), "count")
    names = jobs.create_counting_tables(spark, str(tmp_path / "tables"), f"t{uuid.uuid4().hex[:8]}")
    _drain(jobs.count_topic(_stream(spark, f"{out}/all"), keywords, names, str(tmp_path / "checkpoint"), DRAIN, "append"))
    assert _rows(jobs.counting_view(spark, names, "keyword_counts")) == _rows(topic.reference_keyword_table(spark, src))
