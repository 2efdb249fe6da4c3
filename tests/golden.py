"""Hand-built inputs: nine posts in three five-second micro-batches, and helpers.

The posts, names and texts are made up for the tests. ``T`` is 2024-01-01 00:00:00
UTC; batch b's records are appended at ``T + 5*b + 1`` and processed at ``T + 5*(b+1)``.
"""

from __future__ import annotations

import datetime as dt
import json

from postpulse import schemas

T = 1704067200
KEYWORDS = ["trump", "bitcoin", "football", "snow", "iphone"]

# (batch, id, userName, statusText, createdAt offset)
POSTS = [
    (0, "1", "ann", "Trump buys BITCOIN", 0),
    (0, "2", "bob", "snow snow SNOW", 0),
    (0, "3", "ann", "Snowfall tonight", 1),
    (0, "4", "cy", "rain again", 4),
    (0, "5", "dee", "#iPhone + football", 4),
    (1, "6", "bob", "bitcoin dips", 4),
    (1, "7", "eve", "trumpet solo", 7),
    (1, "8", "eve", "", 7),
    (2, "9", "cy", "late snow", 0),
]


def utc(sec: float) -> dt.datetime:
    return dt.datetime.fromtimestamp(sec, tz=dt.timezone.utc)


def record_rows(values_by_batch: list[tuple[int, str | None]]) -> list[tuple]:
    rows = []
    for offset, (batch, value) in enumerate(values_by_batch):
        rows.append((str(offset + 1), value, "post_stream", 0, offset, utc(T + 5 * batch + 1), 0))
    return rows


def golden_values() -> list[tuple[int, str]]:
    return [
        (b, json.dumps({"id": i, "userName": u, "statusText": s, "createdAt": T + d}))
        for b, i, u, s, d in POSTS
    ]


def records_df(spark, values_by_batch=None):
    rows = record_rows(values_by_batch if values_by_batch is not None else golden_values())
    return spark.createDataFrame(rows, schemas.TOPIC_RECORDS)


def keyword_lists_df(spark, count=KEYWORDS, track=(), display=()):
    rows = [("count", i + 1, k) for i, k in enumerate(count)]
    rows += [("track", i + 1, k) for i, k in enumerate(track)]
    rows += [("display", i + 1, k) for i, k in enumerate(display)]
    return spark.createDataFrame(rows, schemas.KEYWORD_LISTS)
