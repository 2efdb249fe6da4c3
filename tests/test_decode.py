"""Decoding topic records into posts, rejects with reasons, and the JSON round trip."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from postpulse import schemas
from postpulse.operators.decode import accepted_posts, decode_records, encode_posts, rejected_records
from tests.golden import records_df

# Record values made up for the tests, deliberately broken JSON included.
CASES = [
    ('{"id":', "malformed"),
    ("null", "malformed"),
    ("", "malformed"),
    (None, "malformed"),
    ("[1, 2]", "malformed"),
    ('"just text"', "malformed"),
    ('{"statusText":"a","createdAt":5}', "no_id"),
    ('{"id":null,"createdAt":5}', "no_id"),
    ('{"id":1.5,"createdAt":5}', "no_id"),
    ('{"id":true,"createdAt":5}', "no_id"),
    ('{"id":"1","statusText":"a"}', "no_created_at"),
    ('{"id":"1","createdAt":null}', "no_created_at"),
    ('{"id":"1","statusText":"a","createdAt":"5"}', "bad_created_at"),
    ('{"id":"1","createdAt":5.5}', "bad_created_at"),
    ('{"id":"1","createdAt":1704067200000}', "bad_created_at"),
    ('{"id":"1","createdAt":-1}', "bad_created_at"),
    ('{"id":"1","createdAt":5}', None),
    ('{"id":1,"statusText":"a","createdAt":5,"x":1}', None),
    ('{"id":"7","userName":7,"statusText":null,"createdAt":2147483647}', None),
]


def test_reasons(spark):
    df = records_df(spark, [(0, v) for v, _ in CASES])
    got = {r["offset"]: r["reason"] for r in decode_records(df).collect()}
    assert [got[i] for i in range(len(CASES))] == [reason for _, reason in CASES]


def test_accepted_fields(spark):
    df = records_df(spark, [(0, v) for v, _ in CASES])
    posts = {r["offset"]: r for r in accepted_posts(df, ["offset"]).collect()}
    assert posts[16]["id"] == "1" and posts[16]["statusText"] is None and posts[16]["createdAt"] == 5
    assert posts[17]["id"] == "1" and posts[17]["statusText"] == "a"
    # a non-string name or text is dropped, not converted
    assert posts[18]["userName"] is None and posts[18]["statusText"] is None
    rejects = rejected_records(df)
    assert rejects.columns == ["topic", "partition", "offset", "reason", "value"]
    assert rejects.count() + len(posts) == len(CASES)


def test_escapes_resolved_and_text_unchanged(spark):
    value = '{"id":"a\\u00e9","userName":"  X  ","statusText":"line\\nnext \\"q\\" \\ud83d\\ude00","createdAt":3}'
    post = accepted_posts(records_df(spark, [(0, value)]), []).first()
    assert post["id"] == "aé"
    assert post["userName"] == "  X  "
    assert post["statusText"] == 'line\nnext "q" \U0001F600'


def test_encode_then_decode_gives_posts_back(spark):
    # made-up posts with control characters, quotes, emoji and a missing name
    rows = [("1", "ann", "tab\there \"quoted\" é \U0001F600", 5),
            ("2", None, "a\\b\r\n\u0001", 6),
            ("3", "x", None, 7)]
    posts = spark.createDataFrame(rows, "id string, userName string, statusText string, createdAt bigint")
    encoded = encode_posts(posts)
    assert encoded.where(F.col("id") == "2").first()["value"].find("userName") == -1
    decoded = encoded.select(F.from_json("value", schemas.POST).alias("p")).select("p.*")
    assert sorted(map(tuple, decoded.collect()), key=str) == sorted(rows, key=str)
    back = accepted_posts(records_df(spark, [(0, r["value"]) for r in encoded.collect()]), [])
    assert sorted(map(tuple, back.collect()), key=str) == sorted(rows, key=str)


def test_golden_all_accepted(spark):
    assert accepted_posts(records_df(spark), []).count() == 9


@pytest.mark.parametrize("value,reason", [
    ('{"id":"1","createdAt":5}', None),
    (' {"id":12345678901234567890,"createdAt":5} ', None),
    ('{"id":"1","createdAt":5} trailing', "malformed"),
    ('{"id":"1","createdAt":5}{"id":"2","createdAt":6}', "malformed"),
    ('{"id":"1","createdAt":5}, 7', "malformed"),
    ('{"id":"1","createdAt":5}}', "malformed"),
    ('{"id":1.5,"createdAt":5}', "no_id"),
    ("", "malformed"),
])
def test_only_one_whole_json_value_counts(spark, value, reason):
    rows = spark.createDataFrame([(value,)], "value string")
    row = decode_records(rows, []).first()
    assert row["reason"] == reason
    if "12345678901234567890" in value:
        assert row["id"] == "12345678901234567890"
