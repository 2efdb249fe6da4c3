"""Scalar column functions, keyword lists given as text, and topic records through files."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from postpulse.functions.columns import (
    display_number,
    display_time,
    epoch_second_from_ms,
    floor_to,
    is_count_text,
    mention_line,
    or_zero,
    row_id,
)
from postpulse.operators.keywords import keywords_from_text
from postpulse.operators.snapshots import snapshot_json


def test_scalar_functions(spark):
    df = spark.createDataFrame([(1704067200999, -1, None, " 12 ", "1e3", 1234567, 0)],
                               "ms bigint, neg bigint, nul bigint, ok string, bad string, big bigint, zero bigint")
    r = df.select(
        epoch_second_from_ms("ms").alias("sec"), floor_to("neg", 60).alias("floored"), or_zero("nul").alias("z"),
        is_count_text("ok").alias("ok"), is_count_text("bad").alias("bad"), row_id(F.lit(5)).alias("k1"),
        row_id(F.lit(5), F.lit("snow")).alias("k2"), mention_line(F.lit("Comet"), F.lit(12)).alias("line"),
        display_time(F.lit(1772412360)).alias("t"), display_number("big").alias("n1"), display_number("zero").alias("n0"),
        snapshot_json(F.lit(3), F.lit(None), F.lit(None)).alias("short"),
    ).first()
    assert r["sec"] == 1704067200 and r["floored"] == -60 and r["z"] == 0
    assert r["ok"] is True and r["bad"] is False
    assert (r["k1"], r["k2"]) == ("5", "5snow")
    assert r["line"] == "Comet: 12 tweets"
    assert r["t"] == "2026-03-02 00:46:00"
    assert (r["n1"], r["n0"]) == ("1,234,567", "0")
    assert r["short"] == '{"count":3}'


def test_keywords_from_text(spark):
    cleaned = sorted(r["word"] for r in keywords_from_text(spark, "Snow, snow,,iPhone").collect())
    assert cleaned == ["iphone", "snow"]
    raw = [r["word"] for r in keywords_from_text(spark, "Snow, snow,", normalize=False).orderBy("first_position").collect()]
    assert raw == ["Snow", " snow", ""]


def test_display_time_is_utc_in_any_session_zone(spark):
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        shown = spark.range(1).select(display_time(F.lit(1772412360)).alias("t")).first()["t"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert shown == "2026-03-02 00:46:00"


def test_size_settings_parse():
    from postpulse.sources.tables import _bytes

    assert _bytes("134217728") == _bytes("128m") == _bytes("128MB") == 128 * 1024 * 1024
    assert _bytes("1g") == 1 << 30 and _bytes("512k") == 512 * 1024


def test_single_small_file_is_spread(spark, data_root):
    from postpulse.sources.tables import read_table

    data_dir = os.path.join(data_root, "sf0.001")
    spread = read_table(spark, data_dir, "topic_records", spread=True)
    assert spread.rdd.getNumPartitions() == spark.sparkContext.defaultParallelism
    assert spread.count() == read_table(spark, data_dir, "topic_records").count()
