"""Fixed schemas of the input tables and of the tables postpulse writes.

Every reader passes one of these instead of inferring a schema, so a stray file
or a changed writer fails loudly instead of silently changing column types.
"""

from pyspark.sql import types as T

#: Messages as received from the public post stream, one row per delivery.
FEED = T.StructType([
    T.StructField("status_id", T.LongType()),
    T.StructField("kind", T.StringType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("user_name", T.StringType()),
    T.StructField("screen_name", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("lang", T.StringType()),
    T.StructField("created_at_ms", T.LongType()),
    T.StructField("limited", T.IntegerType()),
    T.StructField("up_to_status_id", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
])

#: Records of the message topic, in the shape a topic source yields them.
TOPIC_RECORDS = T.StructType([
    T.StructField("key", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

#: Raw text cells of the two stored count tables, one row per cell version.
STORE_CELLS = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("row_key", T.StringType()),
    T.StructField("family", T.StringType()),
    T.StructField("qualifier", T.StringType()),
    T.StructField("version", T.TimestampType()),
    T.StructField("value", T.StringType()),
])

#: Messages delivered on dashboard channels.
SNAPSHOT_MESSAGES = T.StructType([
    T.StructField("channel", T.StringType()),
    T.StructField("published_at", T.TimestampType()),
    T.StructField("timetoken", T.LongType()),
    T.StructField("message", T.StringType()),
])

#: Keyword parameters: tracked phrases, counted keywords and display labels.
KEYWORD_LISTS = T.StructType([
    T.StructField("list_name", T.StringType()),
    T.StructField("position", T.IntegerType()),
    T.StructField("keyword", T.StringType()),
])

#: One post as carried in a topic record's JSON value.
POST = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("userName", T.StringType()),
    T.StructField("statusText", T.StringType()),
    T.StructField("createdAt", T.LongType()),
])

#: Per-second post counts.
SECOND_COUNTS = T.StructType([
    T.StructField("sec", T.LongType()),
    T.StructField("n", T.LongType()),
])

#: Per-(second, keyword) mention counts.
KEYWORD_COUNTS = T.StructType([
    T.StructField("sec", T.LongType()),
    T.StructField("word", T.StringType()),
    T.StructField("n", T.LongType()),
])

TABLES = {
    "feed": FEED,
    "topic_records": TOPIC_RECORDS,
    "store_cells": STORE_CELLS,
    "snapshot_messages": SNAPSHOT_MESSAGES,
    "keyword_lists": KEYWORD_LISTS,
}
