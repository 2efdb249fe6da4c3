"""Queries over the message topic: decoding, volume and keyword counts.

These are the batch equals of the streaming counting jobs; they also back-fill
and audit what the stream stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postpulse.functions.columns import floor_to
from postpulse.operators import volume
from postpulse.operators.decode import BATCH_SECONDS, rejected_records
from postpulse.operators import keywords as kw_ops
from postpulse.operators.store import counts_to_cells
from postpulse.plans.common import (
    ACCEPTED_POSTS_CTE,
    COUNTED_KEYWORDS_CTE,
    RECORD_KEY,
    counted_keywords,
    counted_words,
    materialize,
    topic_mentions,
    topic_posts,
    with_batch,
    with_ctes,
)
from postpulse.sources.tables import read_table


def decode_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed posts of the records that decode: key columns and the four post fields."""
    return topic_posts(spark, data_dir, RECORD_KEY)


DECODE_POSTS_SQL = with_ctes(ACCEPTED_POSTS_CTE, body="""
SELECT topic, "partition", "offset", id, userName, statusText, createdAt FROM posts""")


def reject_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records that cannot be decoded, with the first reason that applies, for quarantine."""
    return rejected_records(read_table(spark, data_dir, "topic_records", spread=True))


REJECT_RECORDS_SQL = with_ctes(ACCEPTED_POSTS_CTE, body="""
SELECT topic, "partition", "offset", reason, "value" FROM classified WHERE reason IS NOT NULL""")


def posts_with_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted posts whose text mentions at least one counted keyword."""
    posts = topic_posts(spark, data_dir, RECORD_KEY, ["statusText"])
    return kw_ops.posts_mentioning(posts, counted_words(spark, data_dir), key_cols=RECORD_KEY)


POSTS_WITH_KEYWORDS_SQL = with_ctes(ACCEPTED_POSTS_CTE, COUNTED_KEYWORDS_CTE, body="""
SELECT DISTINCT topic, "partition", "offset", statusText FROM mentions""")


def match_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per (accepted post, counted keyword its text mentions)."""
    return topic_mentions(spark, data_dir).select(*RECORD_KEY, "word", "createdAt")


MATCH_KEYWORDS_SQL = with_ctes(ACCEPTED_POSTS_CTE, COUNTED_KEYWORDS_CTE, body="""
SELECT topic, "partition", "offset", word, createdAt FROM mentions""")


def count_per_second(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact count of accepted posts per event second (the streaming volume job's backfill)."""
    return volume.count_per_second(topic_posts(spark, data_dir, [], ["createdAt"]))


COUNT_PER_SECOND_SQL = with_ctes(ACCEPTED_POSTS_CTE, body="""
SELECT createdAt AS sec, count(*) AS n FROM posts GROUP BY createdAt""")


def count_per_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted posts per event second within each five-second micro-batch."""
    return volume.count_per_batch(with_batch(topic_posts(spark, data_dir, ["timestamp"], ["createdAt"])))


COUNT_PER_BATCH_SQL = with_ctes(ACCEPTED_POSTS_CTE, body="""
SELECT batch, createdAt AS sec, count(*) AS n FROM posts GROUP BY batch, createdAt""")


def keyword_counts_per_second(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts mentioning each keyword per event second."""
    m = topic_mentions(spark, data_dir, [])
    return m.groupBy(F.col("createdAt").alias("sec"), "word").agg(F.count(F.lit(1)).alias("n"))


KEYWORD_COUNTS_PER_SECOND_SQL = with_ctes(ACCEPTED_POSTS_CTE, COUNTED_KEYWORDS_CTE, body="""
SELECT createdAt AS sec, word, count(*) AS n FROM mentions GROUP BY createdAt, word""")


def keyword_counts_per_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts mentioning each keyword within each micro-batch, whatever their event time."""
    m = with_batch(topic_mentions(spark, data_dir, ["timestamp"]))
    return m.groupBy("batch", "word").agg(F.count(F.lit(1)).alias("n"))


KEYWORD_COUNTS_PER_BATCH_SQL = with_ctes(ACCEPTED_POSTS_CTE, COUNTED_KEYWORDS_CTE, body="""
SELECT batch, word, count(*) AS n FROM mentions GROUP BY batch, word""")


def distinct_posts_per_second(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct post ids and records per event second, so replays count once."""
    return volume.distinct_per_second(topic_posts(spark, data_dir, [], ["id", "createdAt"]))


DISTINCT_POSTS_PER_SECOND_SQL = with_ctes(ACCEPTED_POSTS_CTE, body="""
SELECT createdAt AS sec, count(DISTINCT id) AS posts, count(*) AS records FROM posts GROUP BY createdAt""")


def replayed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids sent more than once, with copy count, whether the values agree and the time span."""
    return volume.replayed_ids(topic_posts(spark, data_dir, ["timestamp", "value"], ["id"]))


REPLAYED_RECORDS_SQL = with_ctes(ACCEPTED_POSTS_CTE, body="""
SELECT id, count(*) AS copies, min("value") = max("value") AS same_value,
       min("timestamp") AS first_at, max("timestamp") AS last_at
FROM posts GROUP BY id HAVING count(*) >= 2""")


def volume_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-minute volume: posts, active seconds and the busiest second's count."""
    return volume.rollup_seconds(count_per_second(spark, data_dir), 60, "minute")


VOLUME_PER_MINUTE_SQL = with_ctes(ACCEPTED_POSTS_CTE, body="""
, per_sec AS (SELECT createdAt AS sec, count(*) AS n FROM posts GROUP BY createdAt)
SELECT CAST(floor(sec / 60) * 60 AS BIGINT) AS minute, CAST(sum(n) AS BIGINT) AS n,
       count(*) AS active_seconds, max(n) AS peak
FROM per_sec GROUP BY 1""")


def busiest_seconds_top_k(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` event seconds with the most accepted posts, ties by second ascending.

    ``orderBy(...).limit(k)`` plans as a per-partition top-k merged once, so no task
    sorts all seconds.
    """
    top = count_per_second(spark, data_dir).orderBy(F.desc("n"), F.asc("sec")).limit(k)
    w = Window.orderBy(F.desc("n"), F.asc("sec"))
    return top.select("sec", "n", F.row_number().over(w).alias("rank"))


BUSIEST_SECONDS_TOP_K_SQL = with_ctes(ACCEPTED_POSTS_CTE, body="""
, per_sec AS (SELECT createdAt AS sec, count(*) AS n FROM posts GROUP BY createdAt)
SELECT sec, n, CAST(row_number() OVER (ORDER BY n DESC, sec ASC) AS INTEGER) AS rank
FROM per_sec QUALIFY rank <= 20""")


def reference_volume_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The volume table a replace-per-batch writer leaves: the last batch's count per second."""
    return volume.replace_per_batch(count_per_batch(spark, data_dir))


REFERENCE_VOLUME_TABLE_SQL = with_ctes(ACCEPTED_POSTS_CTE, body="""
, per_batch AS (SELECT batch, createdAt AS sec, count(*) AS n FROM posts GROUP BY batch, createdAt)
SELECT sec, arg_max(n, batch) AS n FROM per_batch GROUP BY sec""")


def reference_undercount_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seconds where the replace-per-batch table holds fewer posts than were sent."""
    return volume.undercount_report(count_per_batch(spark, data_dir))


REFERENCE_UNDERCOUNT_REPORT_SQL = with_ctes(ACCEPTED_POSTS_CTE, body="""
, per_batch AS (SELECT batch, createdAt AS sec, count(*) AS n FROM posts GROUP BY batch, createdAt),
both_counts AS (SELECT sec, CAST(sum(n) AS BIGINT) AS n_full, arg_max(n, batch) AS n_reference
                FROM per_batch GROUP BY sec)
SELECT sec, n_full, n_reference, n_full - n_reference AS lost FROM both_counts WHERE n_reference < n_full""")


def reference_keyword_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keyword counts per micro-batch, stamped with the batch's processing second."""
    per_batch = keyword_counts_per_batch(spark, data_dir)
    return per_batch.select(((F.col("batch") + 1) * 5).alias("sec"), "word", "n")


REFERENCE_KEYWORD_TABLE_SQL = with_ctes(ACCEPTED_POSTS_CTE, COUNTED_KEYWORDS_CTE, body="""
SELECT (batch + 1) * 5 AS sec, word, count(*) AS n FROM mentions GROUP BY batch, word""")


def authors_per_keyword_second(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct author names and posts mentioning each keyword each second.

    Counted per (second, word, author) first, so one busy second or author is
    spread over the shuffle instead of gathered in one task.
    """
    m = topic_mentions(spark, data_dir, [], ["statusText", "createdAt", "userName"])
    per_author = m.groupBy(F.col("createdAt").alias("sec"), "word", "userName").agg(
        F.count(F.lit(1)).alias("_posts"))
    return per_author.groupBy("sec", "word").agg(
        F.sum("_posts").cast("long").alias("posts"), F.count("userName").alias("authors"))


AUTHORS_PER_KEYWORD_SECOND_SQL = with_ctes(ACCEPTED_POSTS_CTE, COUNTED_KEYWORDS_CTE, body="""
SELECT createdAt AS sec, word, count(*) AS posts, count(DISTINCT userName) AS authors
FROM mentions GROUP BY createdAt, word""")


def keyword_mentions_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts mentioning each keyword per minute, and their share of the minute's posts.

    Minute totals and mentions come from one pass; the total is spread to the
    minute's keyword rows by a window over at most one row per keyword.
    """
    posts = topic_posts(spark, data_dir, RECORD_KEY, ["statusText", "createdAt"])
    both = kw_ops.volume_and_mentions(posts, counted_words(spark, data_dir), floor_to("createdAt", 60), "minute",
                                      key_cols=RECORD_KEY)
    total = F.max(F.when(F.col("word").isNull(), F.col("n"))).over(Window.partitionBy("minute"))
    return both.withColumn("_all", total).where(F.col("word").isNotNull()).select(
        "minute", "word", "n", (F.col("n") / F.col("_all")).cast("double").alias("share"))


KEYWORD_MENTIONS_PER_MINUTE_SQL = with_ctes(ACCEPTED_POSTS_CTE, COUNTED_KEYWORDS_CTE, body="""
, totals AS (SELECT CAST(floor(createdAt / 60) * 60 AS BIGINT) AS minute, count(*) AS total FROM posts GROUP BY 1),
per_word AS (SELECT CAST(floor(createdAt / 60) * 60 AS BIGINT) AS minute, word, count(*) AS n FROM mentions GROUP BY 1, 2)
SELECT w.minute, w.word, w.n, CAST(w.n AS DOUBLE) / t.total AS share FROM per_word w JOIN totals t USING (minute)""")


def compare_keywords_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mentions of the first two counted keywords (by list position) side by side per minute.

    Only the two keywords are fetched from the list; the counts are then one
    pass over the posts, every minute with posts getting a row.
    """
    listed = counted_keywords(spark, data_dir).orderBy("first_position", "word")
    first_two = [row["word"] for row in listed.limit(2).collect()]
    a, b = (first_two + [None, None])[:2]
    posts = topic_posts(spark, data_dir, [], ["statusText", "createdAt"])
    return kw_ops.compare_two(posts, a, b, floor_to("createdAt", 60), "minute")


COMPARE_KEYWORDS_PER_MINUTE_SQL = with_ctes(ACCEPTED_POSTS_CTE, COUNTED_KEYWORDS_CTE, body="""
, slots AS (SELECT word, row_number() OVER (ORDER BY first_position, word) AS slot FROM kw QUALIFY slot <= 2),
minutes AS (SELECT DISTINCT CAST(floor(createdAt / 60) * 60 AS BIGINT) AS minute FROM posts),
per_slot AS (
  SELECT CAST(floor(m.createdAt / 60) * 60 AS BIGINT) AS minute,
         count(*) FILTER (WHERE s.slot = 1) AS n_a, count(*) FILTER (WHERE s.slot = 2) AS n_b
  FROM mentions m JOIN slots s USING (word) GROUP BY 1)
SELECT minute, coalesce(n_a, 0) AS n_a, coalesce(n_b, 0) AS n_b,
       CASE WHEN coalesce(n_b, 0) > 0 THEN CAST(n_a AS DOUBLE) / n_b END AS ratio
FROM minutes LEFT JOIN per_slot USING (minute)""")


def export_count_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-second counts as the store's text cells: ``id``, ``sec`` and ``n`` per second."""
    return counts_to_cells(count_per_second(spark, data_dir), family="stats")


EXPORT_COUNT_CELLS_SQL = with_ctes(ACCEPTED_POSTS_CTE, body="""
, per_sec AS (SELECT createdAt AS sec, count(*) AS n FROM posts GROUP BY createdAt)
SELECT CAST(sec AS VARCHAR) AS row_key, 'stats' AS family, q.qualifier,
       CASE q.qualifier WHEN 'n' THEN CAST(n AS VARCHAR) ELSE CAST(sec AS VARCHAR) END AS "value"
FROM per_sec CROSS JOIN (VALUES ('id'), ('sec'), ('n')) q(qualifier)""")


def topic_arrival_delay_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """How late accepted records reach the topic, per event minute, to size the counting
    stream's lateness: records, records over 10 s, 10 min and 1 h late, and the largest delay.

    The delay is the record's append time in epoch milliseconds minus its ``createdAt`` second.
    """
    posts = topic_posts(spark, data_dir, ["timestamp"], ["createdAt"])
    delay = F.unix_millis("timestamp") - F.col("createdAt") * 1000
    rows = posts.select(floor_to("createdAt", 60).alias("minute"), delay.alias("delay_ms"))
    return rows.groupBy("minute").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("delay_ms") > 10_000).alias("late_10s"),
        F.count_if(F.col("delay_ms") > 600_000).alias("late_10m"),
        F.count_if(F.col("delay_ms") > 3_600_000).alias("late_1h"),
        F.max("delay_ms").alias("max_delay_ms"),
    )


TOPIC_ARRIVAL_DELAY_PER_MINUTE_SQL = with_ctes(ACCEPTED_POSTS_CTE, body="""
, d AS (SELECT CAST(floor(createdAt / 60) * 60 AS BIGINT) AS minute,
               epoch_ms("timestamp") - createdAt * 1000 AS delay_ms FROM posts)
SELECT minute, count(*) AS records, count(*) FILTER (WHERE delay_ms > 10000) AS late_10s,
       count(*) FILTER (WHERE delay_ms > 600000) AS late_10m, count(*) FILTER (WHERE delay_ms > 3600000) AS late_1h,
       max(delay_ms) AS max_delay_ms
FROM d GROUP BY minute""")


def busiest_authors_top_k(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` author names with the most accepted records and their share of all records,
    to spot automated accounts; ties by name. Names are compared as exact text.

    Counted with map-side partial aggregation, so an account writing a large share
    of all posts does not gather its records in one task.
    """
    per_author = materialize(
        topic_posts(spark, data_dir, [], ["userName"]).groupBy("userName").agg(F.count(F.lit(1)).alias("posts")))
    total = per_author.agg(F.sum("posts")).first()[0] or 0
    top = per_author.where(F.col("userName").isNotNull()).orderBy(F.desc("posts"), F.asc("userName")).limit(k)
    w = Window.orderBy(F.desc("posts"), F.asc("userName"))
    return top.select("userName", "posts", (F.col("posts") / F.lit(total)).cast("double").alias("share"),
                      F.row_number().over(w).alias("rank"))


def author_volume_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts per minute from the busiest account and from everyone else, so that dashboards
    can show volume without it: ``minute, author, author_posts, other_posts``.

    The busiest account has the most accepted posts, ties going to the smallest name.
    """
    per_author = materialize(topic_posts(spark, data_dir, [], ["userName", "createdAt"]).groupBy(
        floor_to("createdAt", 60).alias("minute"), "userName").agg(F.count(F.lit(1)).alias("n")))
    top = (per_author.where(F.col("userName").isNotNull()).groupBy("userName").agg(F.sum("n").alias("n"))
           .orderBy(F.desc("n"), "userName").first())
    author = F.lit(top["userName"] if top else None).cast("string")
    own = F.sum(F.when(F.col("userName") == author, F.col("n")).otherwise(0)).cast("long")
    return per_author.groupBy("minute").agg(own.alias("author_posts"), F.sum("n").cast("long").alias("_all")).select(
        "minute", author.alias("author"), "author_posts", (F.col("_all") - F.col("author_posts")).alias("other_posts"))


AUTHOR_VOLUME_PER_MINUTE_SQL = with_ctes(ACCEPTED_POSTS_CTE, body="""
, top AS (SELECT userName FROM posts WHERE userName IS NOT NULL GROUP BY userName ORDER BY count(*) DESC, userName LIMIT 1)
SELECT CAST(floor(createdAt / 60) * 60 AS BIGINT) AS minute, (SELECT userName FROM top) AS author,
       count(*) FILTER (WHERE userName = (SELECT userName FROM top)) AS author_posts,
       count(*) FILTER (WHERE userName IS DISTINCT FROM (SELECT userName FROM top)
                        OR userName IS NULL) AS other_posts
FROM posts GROUP BY 1""")

BUSIEST_AUTHORS_TOP_K_SQL = with_ctes(ACCEPTED_POSTS_CTE, body="""
, total AS (SELECT count(*) AS n FROM posts),
per_author AS (SELECT userName, count(*) AS posts FROM posts WHERE userName IS NOT NULL GROUP BY userName)
SELECT userName, posts, CAST(posts AS DOUBLE) / (SELECT n FROM total) AS share,
       CAST(row_number() OVER (ORDER BY posts DESC, userName ASC) AS INTEGER) AS rank
FROM per_author QUALIFY rank <= 20""")


#: Lateness values a counting stream might allow, in seconds.
LATENESS_CANDIDATES = (10, 60, 600, 3600)


def dropped_by_lateness(spark: SparkSession, data_dir: str, batch_seconds: int = BATCH_SECONDS) -> DataFrame:
    """How many accepted records a per-second counting stream would drop for each allowed
    lateness: a record is dropped when its second is below the watermark of its
    micro-batch - the largest ``createdAt`` of all earlier batches minus the lateness.

    Batches are the records' append time cut into ``batch_seconds``; the running
    largest ``createdAt`` over batches is computed per hour of batches and carried
    across hours, so no task orders the whole history.
    """
    from postpulse.operators.ordering import running_max

    posts = with_batch(topic_posts(spark, data_dir, ["timestamp"], ["createdAt"]), batch_seconds).select("batch", "createdAt")
    counts = materialize(posts.groupBy("batch", "createdAt").agg(F.count(F.lit(1)).alias("_n")))
    per_batch = counts.groupBy("batch").agg(F.max("createdAt").alias("_newest"))
    per_hour = F.floor(F.col("batch") * batch_seconds / 3600).cast("long")
    seen = running_max(per_batch, [], "batch", "_newest", "_seen", per_hour, include_current=False)
    late = counts.join(seen.select("batch", "_seen"), "batch")
    dropped = [F.sum(F.when(F.col("createdAt") < F.col("_seen") - s, F.col("_n")).otherwise(0)).alias(f"_d{s}")
               for s in LATENESS_CANDIDATES]
    totals = late.agg(F.sum("_n").alias("_all"), *dropped)
    rows = F.array(*[F.struct(F.lit(s).cast("long").alias("lateness_s"), F.col(f"_d{s}").cast("long").alias("dropped"))
                     for s in LATENESS_CANDIDATES])
    out = totals.select(F.col("_all").cast("long").alias("records"), F.inline(rows))
    return out.select("lateness_s", F.coalesce("dropped", F.lit(0)).alias("dropped"), F.coalesce("records", F.lit(0)).alias("records"),
                      F.when(F.col("records") > 0, F.col("dropped") / F.col("records")).cast("double").alias("share"))


DROPPED_BY_LATENESS_SQL = with_ctes(ACCEPTED_POSTS_CTE, body="""
, per_batch AS (SELECT batch, max(createdAt) AS newest FROM posts GROUP BY batch),
seen AS (SELECT batch, max(newest) OVER (ORDER BY batch ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen
         FROM per_batch),
cand AS (SELECT unnest([10, 60, 600, 3600]) AS lateness_s),
total AS (SELECT count(*) AS records FROM posts)
SELECT CAST(c.lateness_s AS BIGINT) AS lateness_s,
       CAST((SELECT count(*) FROM posts p JOIN seen s USING (batch) WHERE p.createdAt < s.seen - c.lateness_s) AS BIGINT)
         AS dropped,
       (SELECT records FROM total) AS records,
       CASE WHEN (SELECT records FROM total) > 0 THEN
         (SELECT count(*) FROM posts p JOIN seen s USING (batch) WHERE p.createdAt < s.seen - c.lateness_s)
         / CAST((SELECT records FROM total) AS DOUBLE) END AS share
FROM cand c""")


def keyword_companion_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which words people use in posts that mention a keyword, and how typical of it they are."""
    posts = topic_posts(spark, data_dir, RECORD_KEY, ["statusText"])
    counts = kw_ops.term_counts(posts, counted_words(spark, data_dir), RECORD_KEY)
    return kw_ops.companion_words(materialize(counts))


KEYWORD_COMPANION_WORDS_SQL = with_ctes(ACCEPTED_POSTS_CTE, COUNTED_KEYWORDS_CTE, body="""
, by_term AS (
  SELECT term, count(*) AS n FROM (
    SELECT unnest(list_distinct(regexp_split_to_array(lower(statusText), '[^\\p{L}\\p{N}_]+'))) AS term FROM posts)
  GROUP BY term),
by_keyword AS (SELECT word, count(*) AS n FROM mentions GROUP BY word),
pairs AS (
  SELECT word, term, count(*) AS n FROM (
    SELECT word, unnest(list_distinct(regexp_split_to_array(lower(statusText), '[^\\p{L}\\p{N}_]+'))) AS term
    FROM mentions)
  GROUP BY word, term)
SELECT p.word AS keyword, p.term, p.n AS posts, (p.n / k.n) / (t.n / (SELECT count(*) FROM posts)) AS lift
FROM pairs p JOIN by_term t USING (term) JOIN by_keyword k USING (word) WHERE p.term <> ''""")
