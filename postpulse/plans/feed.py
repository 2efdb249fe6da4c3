"""Queries over the raw feed: the producer side of the pipeline."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.operators import feed as feed_ops
from postpulse.operators.decode import encode_posts
from postpulse.operators.keywords import keyword_words, normalize_keyword_lists, track_filter
from postpulse.operators.ordering import sequence_numbers
from postpulse.session import run_folder
from postpulse.sources.tables import read_table
from postpulse.sources.versioned import read_latest, write_version

SAMPLE_PERCENT = 1


def _feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "feed", spread=True)


def route_feed_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Notices set aside from the feed (deletions, limits, geo scrubs, stalls, unknown kinds)."""
    return feed_ops.notices(_feed(spark, data_dir))


ROUTE_FEED_NOTICES_SQL = """
SELECT kind, status_id, user_id, limited, up_to_status_id, text, created_at_ms, received_at
FROM feed WHERE kind IS DISTINCT FROM 'status'"""


def normalize_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statuses flattened to the four post fields."""
    return feed_ops.normalize_statuses(feed_ops.statuses(_feed(spark, data_dir)))


NORMALIZE_STATUSES_SQL = """
SELECT CAST(status_id AS VARCHAR) AS id, user_name AS userName, text AS statusText,
       CAST(floor(created_at_ms / 1000) AS BIGINT) AS createdAt
FROM feed WHERE kind = 'status'"""


def tracked_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned phrases of the ``track`` list (column ``word``)."""
    return keyword_words(read_table(spark, data_dir, "keyword_lists"), "track")


def track_filter_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statuses matching any tracked phrase, as the stream service's track filter keeps them."""
    rows = feed_ops.statuses(_feed(spark, data_dir)).select("status_id", "text")
    return track_filter(rows, tracked_phrases(spark, data_dir), "text")


# DuckDB: the terms of each tracked phrase.
TRACKED_PHRASES_CTE = """
phrases AS (
  SELECT DISTINCT string_split(lower(regexp_replace(keyword, '^\\s+|\\s+$', '', 'g')), ' ') AS terms
  FROM keyword_lists WHERE list_name = 'track'
), clean AS (
  SELECT list_filter(terms, lambda t: t <> '') AS terms FROM phrases
)"""

TRACK_FILTER_POSTS_SQL = f"""
WITH {TRACKED_PHRASES_CTE}, s AS (
  SELECT status_id, text,
         list_filter(regexp_split_to_array(lower(text), '[^\\p{{L}}\\p{{N}}_]+'), lambda t: t <> '') AS tokens
  FROM feed WHERE kind = 'status'
)
SELECT status_id, text FROM s
WHERE EXISTS (SELECT 1 FROM clean WHERE len(terms) > 0 AND list_has_all(s.tokens, clean.terms))"""


def sample_posts_by_id(spark: SparkSession, data_dir: str, percent: int = SAMPLE_PERCENT) -> DataFrame:
    """A repeatable ``percent`` sample of statuses by hashed id; every delivery of a kept id is kept."""
    rows = feed_ops.statuses(_feed(spark, data_dir))
    return rows.where(feed_ops.id_sample("status_id", percent)).select("status_id", "created_at_ms")


SAMPLE_POSTS_BY_ID_SQL = f"""
SELECT status_id, created_at_ms FROM feed
WHERE kind = 'status' AND status_id IS NOT NULL
  AND CAST(('0x' || substr(md5(CAST(status_id AS VARCHAR)), 1, 8)) AS BIGINT) % 100 < {SAMPLE_PERCENT}"""


def encode_posts_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statuses encoded as the JSON post records the topic carries."""
    return encode_posts(normalize_statuses(spark, data_dir))


def sequence_record_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statuses numbered 1, 2, 3 ... in arrival order, as topic record keys."""
    rows = feed_ops.statuses(_feed(spark, data_dir))
    numbered = sequence_numbers(rows, feed_ops.arrival_order(rows.columns), "_seq", ["status_id", "received_at"])
    return numbered.select(F.col("_seq").cast("string").alias("key"), "status_id", "received_at")


SEQUENCE_RECORD_KEYS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY received_at NULLS LAST, status_id NULLS LAST, kind NULLS LAST,
         user_id NULLS LAST, user_name NULLS LAST, screen_name NULLS LAST, text NULLS LAST, lang NULLS LAST,
         created_at_ms NULLS LAST, limited NULLS LAST, up_to_status_id NULLS LAST) AS VARCHAR) AS key,
       status_id, received_at
FROM feed WHERE kind = 'status'"""


def repeated_status_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status ids the feed delivered more than once, and whether the copies are identical."""
    return feed_ops.repeated_deliveries(feed_ops.statuses(_feed(spark, data_dir)))


REPEATED_STATUS_DELIVERIES_SQL = """
SELECT status_id, count(*) AS deliveries,
       count(DISTINCT to_json(struct_pack(status_id, kind, user_id, user_name, screen_name, text, lang,
             created_at_ms, limited, up_to_status_id, received_at))) = 1 AS identical,
       min(received_at) AS first_received, max(received_at) AS last_received
FROM feed WHERE kind = 'status' AND status_id IS NOT NULL GROUP BY status_id HAVING count(*) >= 2"""


def track_limit_notices_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Limit notices per minute of arrival, with the largest reported withheld count."""
    return feed_ops.limit_notices_per_minute(_feed(spark, data_dir))


TRACK_LIMIT_NOTICES_PER_MINUTE_SQL = """
SELECT CAST(floor(epoch(received_at) / 60) * 60 AS BIGINT) AS minute, count(*) AS notices, max(limited) AS max_limited
FROM feed WHERE kind = 'limit' AND limited IS NOT NULL GROUP BY 1"""


def arrival_delay_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """How late statuses reach the collector, per event minute."""
    return feed_ops.arrival_delay_per_minute(feed_ops.statuses(_feed(spark, data_dir)))


ARRIVAL_DELAY_PER_MINUTE_SQL = """
WITH s AS (
  SELECT CAST(floor(created_at_ms / 60000) * 60 AS BIGINT) AS minute, epoch_ms(received_at) - created_at_ms AS delay_ms
  FROM feed WHERE kind = 'status')
SELECT minute, count(*) AS posts, count(*) FILTER (WHERE delay_ms > 10000) AS late_10s,
       count(*) FILTER (WHERE delay_ms > 600000) AS late_10m, max(delay_ms) AS max_delay_ms
FROM s GROUP BY minute"""


def keyword_list_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """The configured keyword lists cleaned: trimmed, lower-cased, empties and repeats dropped."""
    return normalize_keyword_lists(read_table(spark, data_dir, "keyword_lists"))


KEYWORD_LIST_NORMALIZE_SQL = """
SELECT list_name, keyword, CAST(min("position") AS INTEGER) AS first_position, count(*) AS occurrences FROM (
  SELECT list_name, "position", lower(regexp_replace(keyword, '^\\s+|\\s+$', '', 'g')) AS keyword FROM keyword_lists
) WHERE keyword IS NOT NULL AND keyword <> '' GROUP BY list_name, keyword"""


def deleted_counted_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deletion notices matched to the statuses the feed delivered: one row per deleted id with
    the number of deletion notices, the first deletion time, and how many deliveries of the
    post were counted. A deletion never lowers a count; this shows how much it would.
    """
    feed = _feed(spark, data_dir)
    deletions = feed.where((F.col("kind") == "delete") & F.col("status_id").isNotNull()).groupBy("status_id").agg(
        F.count(F.lit(1)).alias("notices"), F.min("created_at_ms").alias("first_deleted_ms"))
    delivered = feed_ops.statuses(feed).groupBy("status_id").agg(F.count(F.lit(1)).alias("deliveries"))
    joined = deletions.join(delivered, "status_id", "left")
    return joined.select("status_id", "notices", "first_deleted_ms",
                         F.coalesce("deliveries", F.lit(0)).cast("long").alias("deliveries"),
                         F.col("deliveries").isNotNull().alias("seen"))


DELETED_COUNTED_POSTS_SQL = """
WITH d AS (SELECT status_id, count(*) AS notices, min(created_at_ms) AS first_deleted_ms FROM feed
           WHERE kind = 'delete' AND status_id IS NOT NULL GROUP BY status_id),
s AS (SELECT status_id, count(*) AS deliveries FROM feed WHERE kind = 'status' GROUP BY status_id)
SELECT d.status_id, d.notices, d.first_deleted_ms, coalesce(s.deliveries, 0) AS deliveries, s.deliveries IS NOT NULL AS seen
FROM d LEFT JOIN s USING (status_id)"""


def archive_feed_posts(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """The research archive of the feed: posts without repeated deliveries and deleted ones.

    It is written as one new version of the table at ``root`` (a new folder if not given);
    archiving the same feed again gives the same rows.
    """
    root = root or run_folder(spark, "feed_archive")
    write_version(feed_ops.archived_posts(_feed(spark, data_dir)), root)
    return read_latest(spark, root)


ARCHIVE_FEED_POSTS_SQL = """
SELECT DISTINCT status_id, user_id, user_name, screen_name, text, lang, created_at_ms, received_at FROM feed f
WHERE kind = 'status' AND NOT EXISTS (SELECT 1 FROM feed d WHERE d.kind = 'delete' AND d.status_id = f.status_id)"""
