"""Decode topic records into posts, and encode posts as topic records.

A record is an *accepted post* when its value is a JSON object whose ``id`` is a
string or an integer (taken as its decimal text) and whose ``createdAt`` is a JSON
integer in 0..2147483647 (epoch seconds). ``userName`` and ``statusText`` are kept
only when they are JSON strings. Every other record is a reject with the first
reason that applies: ``malformed`` (also for text behind the object, and for objects that
repeat a key), ``no_id``, ``no_created_at``, ``bad_created_at``.
The record key is ignored and replayed records count again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postpulse.functions.columns import json_field_type, parse_json_value

#: Largest accepted ``createdAt``: post times are stored as signed 32-bit epoch seconds.
MAX_CREATED_AT = 2147483647

#: Length of a counting micro-batch, in seconds.
BATCH_SECONDS = 5

#: Reasons a record is rejected, in the order they are tested.
REJECT_REASONS = ("malformed", "no_id", "no_created_at", "bad_created_at")

#: Fields of a post.
POST_FIELDS = ("id", "userName", "statusText", "createdAt")

_ID_TYPES = ("STRING", "BIGINT")


def _string_field(v: Column, name: str) -> Column:
    return F.when(json_field_type(v, name) == "STRING", F.try_variant_get(v, f"$.{name}", "string"))


def decode_records(records: DataFrame, keep: list[str] | None = None,
                   fields: Sequence[str] = POST_FIELDS) -> DataFrame:
    """Parse each record's ``value`` once and classify it.

    Returns ``keep`` columns (default ``topic, partition, offset, timestamp, value``)
    plus the post's ``fields`` and ``reason`` (null when accepted). Fields that are not
    asked for are not taken out of the JSON.

    The parsed variant is turned into columns through a one-row ``inline``: a filter
    on ``reason`` then stays above the parse instead of being pushed below it, which
    would make Spark parse the JSON once per reference in the filter. The ``keep``
    columns pass through the generator, so filters on them still reach the scan.
    """
    keep = ["topic", "partition", "offset", "timestamp", "value"] if keep is None else list(keep)
    parsed = records.select(*keep, parse_json_value("value").alias("_v"), F.col("value").alias("_value"))
    v = F.col("_v")
    id_type = json_field_type(v, "id")
    created_type = json_field_type(v, "createdAt")
    created = F.try_variant_get(v, "$.createdAt", "bigint")
    # Integers beyond 64 bits are parsed as other numbers; their digits are in the text.
    digits = F.when(F.rlike(id_type, F.lit("^(DECIMAL|DOUBLE)")), F.get_json_object("_value", "$.id"))
    long_id = F.coalesce(F.rlike(digits, F.lit("^-?[0-9]+$")), F.lit(False))
    id_ok = id_type.isin(*_ID_TYPES) | long_id
    created_ok = (created_type == "BIGINT") & created.between(0, MAX_CREATED_AT)
    reason = (
        F.when(id_ok & created_ok, F.lit(None).cast("string"))
        .when(v.isNull() | ~F.startswith(F.schema_of_variant(v), F.lit("OBJECT")), "malformed")
        .when(~F.coalesce(id_ok, F.lit(False)), "no_id")
        .when(created_type.isNull() | (created_type == "VOID"), "no_created_at")
        .otherwise("bad_created_at")
    )
    typed = {
        "id": F.when(long_id, digits).when(id_ok, F.try_variant_get(v, "$.id", "string")),
        "userName": _string_field(v, "userName"),
        "statusText": _string_field(v, "statusText"),
        "createdAt": F.when(created_ok, created),
    }
    row = F.struct(*[typed[name].alias(name) for name in fields], reason.alias("reason"))
    # A projection works out repeated parts, such as a field's type, once per record; a generator doesn't.
    return parsed.select(*keep, row.alias("_post")).select(*keep, F.inline(F.array("_post")))


def accepted_posts(records: DataFrame, keep: list[str] | None = None,
                   fields: Sequence[str] = POST_FIELDS) -> DataFrame:
    """Records that decode to posts: ``keep`` columns plus the post's ``fields``."""
    keep = ["topic", "partition", "offset", "timestamp"] if keep is None else list(keep)
    return decode_records(records, keep, fields).where(F.col("reason").isNull()).select(*keep, *fields)


def rejected_records(records: DataFrame) -> DataFrame:
    """Records that are not posts: ``topic, partition, offset, reason, value``."""
    decoded = decode_records(records, ["topic", "partition", "offset", "value"])
    return decoded.where(F.col("reason").isNotNull()).select("topic", "partition", "offset", "reason", "value")


def project_text(posts: DataFrame) -> DataFrame:
    """Only the post text, for jobs that look at nothing else."""
    return posts.select("statusText")


def batch_of(timestamp: str | Column, seconds: int = BATCH_SECONDS) -> Column:
    """Micro-batch of a record: its append time in epoch seconds, divided by the batch length."""
    ts = F.col(timestamp) if isinstance(timestamp, str) else timestamp
    return F.floor(F.unix_seconds(ts) / seconds).cast("long")


def encode_posts(posts: DataFrame) -> DataFrame:
    """Add ``value``: the post as one JSON object, fields with null values omitted.

    Text is written as is; decoding the value with the post schema gives the four
    columns back.
    """
    return posts.withColumn(
        "value",
        F.to_json(F.struct(
            F.col("id").cast("string").alias("id"),
            F.col("userName").cast("string").alias("userName"),
            F.col("statusText").cast("string").alias("statusText"),
            F.col("createdAt").cast("long").alias("createdAt"),
        )),
    )
