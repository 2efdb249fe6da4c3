"""Queries over messages received on dashboard channels: validation, unpacking,
what the dashboard shows after each message, leaderboards and delivery gaps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.operators import snapshots
from postpulse.operators.keywords import raw_keyword_list
from postpulse.operators.trailing import tick_sums
from postpulse.plans.common import ACCEPTED_POSTS_CTE, COUNTED_KEYWORDS_CTE, counted_words, with_ctes
from postpulse.plans.topic import keyword_counts_per_second
from postpulse.sources.tables import read_table


def _messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "snapshot_messages")


def _display(spark: SparkSession, data_dir: str) -> DataFrame:
    return raw_keyword_list(read_table(spark, data_dir, "keyword_lists"), "display")


# DuckDB: distinct messages with their parsed form.
MESSAGES_CTE = """
msgs AS (
  SELECT channel, timetoken, any_value(published_at) AS published_at, any_value(message) AS message, count(*) AS copies
  FROM snapshot_messages GROUP BY channel, timetoken
),
parsed AS (
  SELECT *, CASE WHEN message IS NOT NULL AND json_valid(message) AND json_type(message) = 'OBJECT'
                 THEN message END AS j
  FROM msgs
),
entries AS (
  SELECT channel, timetoken, published_at, e.key AS key, e.value AS val
  FROM parsed, json_each(j) e WHERE j IS NOT NULL AND json_type(e.value) IN ('BIGINT', 'UBIGINT')
)"""

_VALID = "j IS NOT NULL AND json_type(j, '$.count') IN ('BIGINT', 'UBIGINT')"


def validate_snapshot_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct message classified as null, malformed, no_count, full or short, with copies."""
    return snapshots.validate_messages(_messages(spark, data_dir))


VALIDATE_SNAPSHOT_MESSAGES_SQL = "WITH " + MESSAGES_CTE.strip() + """
SELECT channel, timetoken, copies,
  CASE WHEN message IS NULL THEN 'null'
       WHEN j IS NULL THEN 'malformed'
       WHEN coalesce(json_type(j, '$.count') NOT IN ('BIGINT', 'UBIGINT'), true) THEN 'no_count'
       WHEN coalesce(json_type(j, '$.avg') IN ('BIGINT', 'UBIGINT'), false) THEN 'full'
       ELSE 'short' END AS status
FROM parsed"""


def unpack_snapshot_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keyword rows of the valid received messages."""
    return snapshots.unpack_messages(_messages(spark, data_dir))


UNPACK_SNAPSHOT_MESSAGES_SQL = "WITH " + MESSAGES_CTE.strip() + f"""
SELECT e.channel, e.timetoken, e.published_at, e.key AS word, CAST(e.val AS BIGINT) AS n
FROM entries e JOIN parsed p USING (channel, timetoken)
WHERE {_VALID.replace('j ', 'p.j ').replace('(j,', '(p.j,')} AND e.key NOT IN ('count', 'avg')"""


def carry_forward_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per channel, after each valid message: its count, the average shown and the leaderboard's message."""
    labels = _display(spark, data_dir).select(F.lower("label").alias("key")).distinct()
    return snapshots.dashboard_state(_messages(spark, data_dir), labels)


CARRY_FORWARD_DASHBOARD_SQL = "WITH " + MESSAGES_CTE.strip() + f"""
, labels AS (SELECT DISTINCT lower(keyword) AS key FROM keyword_lists WHERE list_name = 'display' AND keyword IS NOT NULL),
valid AS (
  SELECT channel, timetoken, CAST(json_extract(j, '$.count') AS BIGINT) AS count,
         CASE WHEN json_type(j, '$.avg') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(j, '$.avg') AS BIGINT) END AS avg_,
         CASE WHEN EXISTS (SELECT 1 FROM entries e JOIN labels l USING (key)
                           WHERE e.channel = parsed.channel AND e.timetoken = parsed.timetoken)
              THEN timetoken END AS board
  FROM parsed WHERE {_VALID}
)
SELECT channel, timetoken, count,
  coalesce(last(avg_ IGNORE NULLS) OVER w, 0) AS avg_shown,
  last(board IGNORE NULLS) OVER w AS board_timetoken
FROM valid
WINDOW w AS (PARTITION BY channel ORDER BY timetoken ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"""


def dashboard_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ranked display labels of every received message, prominent ones flagged."""
    return snapshots.leaderboards(_messages(spark, data_dir), _display(spark, data_dir))


DASHBOARD_LEADERBOARD_SQL = "WITH " + MESSAGES_CTE.strip() + """
, labels AS (SELECT DISTINCT keyword AS label, lower(keyword) AS key FROM keyword_lists
             WHERE list_name = 'display' AND keyword IS NOT NULL),
rows_ AS (SELECT e.channel, e.timetoken, l.label, CAST(e.val AS BIGINT) AS n FROM entries e JOIN labels l USING (key))
SELECT channel, timetoken, label, n,
       CAST(row_number() OVER (PARTITION BY channel, timetoken ORDER BY n DESC, label ASC) AS INTEGER) AS rank,
       n > 250 AS prominent
FROM rows_"""


def snapshot_gap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of seconds in which a channel received no message."""
    return snapshots.gap_report(_messages(spark, data_dir))


SNAPSHOT_GAP_REPORT_SQL = """
WITH secs AS (SELECT DISTINCT channel, CAST(floor(epoch(published_at)) AS BIGINT) AS sec FROM snapshot_messages),
pairs AS (SELECT channel, lag(sec) OVER (PARTITION BY channel ORDER BY sec) AS from_sec, sec AS to_sec FROM secs)
SELECT channel, from_sec, to_sec, to_sec - from_sec - 1 AS missing FROM pairs WHERE to_sec - from_sec > 1"""


def keyword_mentions_per_channel_tick(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keyword mentions that each channel shows at every second, beside the exact ones.

    The gap between ``shown`` and ``exact`` is what delay and skipped messages hide; ``age``
    is how long ago the shown numbers were published.
    """
    labels = _display(spark, data_dir).select(F.lower("label").alias("key")).distinct()
    words = counted_words(spark, data_dir).join(labels, F.col("word") == F.col("key"), "left_semi")
    shown = snapshots.shown_mentions(_messages(spark, data_dir), labels, words)
    exact = tick_sums(keyword_counts_per_second(spark, data_dir), ["word"], every=1)
    exact = exact.select(F.col("as_of").alias("sec"), "word", F.col("n").alias("exact"))
    return shown.join(exact, ["sec", "word"], "left").select(
        "channel", "sec", "word", "shown", "age", F.coalesce("exact", F.lit(0)).cast("long").alias("exact"))


KEYWORD_MENTIONS_PER_CHANNEL_TICK_SQL = "WITH " + MESSAGES_CTE.strip() + f"""
, counted AS ({with_ctes(ACCEPTED_POSTS_CTE, COUNTED_KEYWORDS_CTE, body="SELECT createdAt, word FROM mentions")}),
labels AS (SELECT DISTINCT lower(keyword) AS key FROM keyword_lists WHERE list_name = 'display' AND keyword IS NOT NULL),
words AS (SELECT DISTINCT key AS word FROM labels WHERE key IN (
  SELECT lower(regexp_replace(keyword, '^\\s+|\\s+$', '', 'g')) FROM keyword_lists WHERE list_name = 'count') AND key <> ''),
valid AS (SELECT channel, timetoken, timetoken // 10000000 AS sec FROM parsed WHERE {_VALID}),
numbers AS (SELECT v.channel, v.timetoken, v.sec, e.key, CAST(e.val AS BIGINT) AS n
            FROM valid v JOIN entries e USING (channel, timetoken) JOIN labels USING (key)),
boards AS (SELECT DISTINCT channel, timetoken, sec FROM numbers),
seconds AS (SELECT channel, unnest(range(min(b.sec), max(v.sec) + 1)) AS sec
            FROM boards b JOIN valid v USING (channel) GROUP BY channel),
held AS (SELECT s.channel, s.sec, max(b.timetoken) AS timetoken
         FROM seconds s JOIN boards b ON b.channel = s.channel AND b.sec <= s.sec GROUP BY s.channel, s.sec),
exact AS (SELECT word, unnest(range(createdAt, createdAt + 71)) AS sec FROM counted)
SELECT h.channel, h.sec, w.word, coalesce(any_value(x.n), 0) AS shown, h.sec - h.timetoken // 10000000 AS age,
       (SELECT count(*) FROM exact e WHERE e.word = w.word AND e.sec = h.sec) AS exact
FROM held h CROSS JOIN words w LEFT JOIN numbers x ON x.channel = h.channel AND x.timetoken = h.timetoken AND x.key = w.word
GROUP BY h.channel, h.sec, h.timetoken, w.word"""
