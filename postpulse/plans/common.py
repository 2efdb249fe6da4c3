"""Inputs shared by the queries, and the SQL fragments that define them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from postpulse.operators.decode import BATCH_SECONDS, POST_FIELDS, accepted_posts, batch_of
from postpulse.operators.keywords import bounded_values, keyword_list, keyword_words, match_keywords
from postpulse.session import shared_dir
from postpulse.sources.tables import read_table

#: The dashboard second the point queries look back from (2026-03-02 00:46:00 UTC).
AS_OF = 1772412360

#: Columns identifying a topic record.
RECORD_KEY = ["topic", "partition", "offset"]


def topic_posts(spark: SparkSession, data_dir: str, keep: list[str] | None = None,
                fields: Sequence[str] = POST_FIELDS) -> DataFrame:
    """``fields`` of the topic's accepted posts with the record columns in ``keep``."""
    return accepted_posts(read_table(spark, data_dir, "topic_records", spread=True), keep, fields)


def counted_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned keywords of the ``count`` list: ``word, first_position``."""
    return keyword_list(read_table(spark, data_dir, "keyword_lists"), "count")


def counted_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned entries of the ``count`` list (``word``, repeats possible), for matching."""
    return keyword_words(read_table(spark, data_dir, "keyword_lists"), "count")


def topic_mentions(spark: SparkSession, data_dir: str, keep: list[str] | None = None,
                   post_cols: list[str] | None = None) -> DataFrame:
    """One row per (accepted post, counted keyword it mentions): ``keep``, post columns and ``word``."""
    keep = list(RECORD_KEY if keep is None else keep)
    keywords = counted_words(spark, data_dir)
    words = bounded_values(keywords, "word")
    # record keys are only needed to match a keyword list too long to fetch
    key = [] if words is not None else [c for c in RECORD_KEY if c not in keep]
    posts = topic_posts(spark, data_dir, keep + key, post_cols or ["statusText", "createdAt"])
    if "statusText" not in posts.columns:
        raise ValueError("statusText is needed for matching")
    matched = match_keywords(posts, keywords, key_cols=RECORD_KEY, words=words)
    return matched.drop(*key)


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the shared checkpoint folder and cut its lineage.

    For small derived tables (per-second counts) that a query reads several times:
    the raw topic is then decoded once instead of once per use, and a lost executor
    re-reads the checkpoint instead of re-decoding.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def with_batch(posts: DataFrame, seconds: int = BATCH_SECONDS) -> DataFrame:
    """Add ``batch``: the five-second micro-batch of the record's append time."""
    return posts.withColumn("batch", batch_of("timestamp", seconds))


# DuckDB: accepted posts of topic_records, with the same rules as decode_records.
ACCEPTED_POSTS_CTE = """
parsed AS (
  SELECT topic, "partition", "offset", "timestamp", "value",
         CASE WHEN "value" IS NOT NULL AND json_valid("value") THEN "value" END AS j
  FROM topic_records
),
typed AS (
  SELECT *, json_type(j) AS top_t, json_type(j, '$.id') AS id_t, json_type(j, '$.createdAt') AS ca_t,
         json_type(j, '$.userName') AS un_t, json_type(j, '$.statusText') AS st_t,
         TRY_CAST(json_extract(j, '$.createdAt') AS HUGEINT) AS ca
  FROM parsed
),
classified AS (
  SELECT *,
    CASE
      WHEN top_t = 'OBJECT' AND id_t IN ('VARCHAR', 'BIGINT', 'UBIGINT') AND ca_t IN ('BIGINT', 'UBIGINT')
           AND ca BETWEEN 0 AND 2147483647 THEN NULL
      WHEN j IS NULL OR top_t <> 'OBJECT' THEN 'malformed'
      WHEN id_t IS NULL OR id_t NOT IN ('VARCHAR', 'BIGINT', 'UBIGINT') THEN 'no_id'
      WHEN ca_t IS NULL OR ca_t = 'NULL' THEN 'no_created_at'
      ELSE 'bad_created_at'
    END AS reason
  FROM typed
),
posts AS (
  SELECT topic, "partition", "offset", "timestamp", "value",
         json_extract_string(j, '$.id') AS id,
         CASE WHEN un_t = 'VARCHAR' THEN json_extract_string(j, '$.userName') END AS userName,
         CASE WHEN st_t = 'VARCHAR' THEN json_extract_string(j, '$.statusText') END AS statusText,
         CAST(ca AS BIGINT) AS createdAt,
         CAST(floor(epoch("timestamp") / 5) AS BIGINT) AS batch
  FROM classified WHERE reason IS NULL
)"""

# DuckDB: cleaned keywords of the count list.
COUNTED_KEYWORDS_CTE = """
kw AS (
  SELECT word, min("position") AS first_position FROM (
    SELECT lower(regexp_replace(keyword, '^\\s+|\\s+$', '', 'g')) AS word, "position"
    FROM keyword_lists WHERE list_name = 'count'
  ) WHERE word IS NOT NULL AND word <> '' GROUP BY word
),
mentions AS (
  SELECT p.*, kw.word FROM posts p JOIN kw ON contains(lower(p.statusText), kw.word)
)"""


def with_ctes(*fragments: str, body: str) -> str:
    """Join SQL fragments into one ``WITH ...`` statement ending in ``body``."""
    return "WITH " + ",\n".join(f.strip() for f in fragments) + "\n" + body.strip()
