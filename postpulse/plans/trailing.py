"""Dashboard queries: the lagged point, trailing rates and mentions, and their history.

Point queries look back from one second ``as_of`` (default :data:`AS_OF`); history
queries compute the same value for every second or refresh tick, and equal the
point query at each of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postpulse.functions.columns import display_number, display_time, mention_line, trim_space
from postpulse.operators import trailing, volume
from postpulse.operators.keywords import raw_keyword_list, volume_and_mentions
from postpulse.operators.snapshots import PROMINENT_ABOVE
from postpulse.operators.snapshots import build_snapshots as assemble_snapshots
from postpulse.plans.common import (
    ACCEPTED_POSTS_CTE,
    AS_OF,
    COUNTED_KEYWORDS_CTE,
    RECORD_KEY,
    counted_words,
    materialize,
    topic_mentions,
    topic_posts,
    with_batch,
    with_ctes,
)
from postpulse.plans.topic import count_per_second, keyword_counts_per_second
from postpulse.sources.tables import read_table

SPAN = trailing.SPAN
LAG = trailing.LAG


def _as_of_col(as_of: int):
    return F.lit(as_of).cast("long").alias("as_of")


def count_at_second(spark: SparkSession, data_dir: str, as_of: int = AS_OF, lag: int = LAG) -> DataFrame:
    """The dashboard's lagged point: posts of the second ``lag`` seconds before ``as_of`` (0 if none)."""
    posts = topic_posts(spark, data_dir, [], ["createdAt"])
    n = posts.where(F.col("createdAt") == as_of - lag).agg(F.count(F.lit(1)).alias("count"))
    return n.select(_as_of_col(as_of), "count")


COUNT_AT_SECOND_SQL = with_ctes(ACCEPTED_POSTS_CTE, body=f"""
SELECT CAST({AS_OF} AS BIGINT) AS as_of, count(*) AS count FROM posts WHERE createdAt = {AS_OF} - {LAG}""")


def trailing_total(spark: SparkSession, data_dir: str, as_of: int = AS_OF, span: int = SPAN,
                   lag: int = LAG) -> DataFrame:
    """Accepted posts in the padded trailing range ``as_of-span-lag .. as_of``."""
    posts = topic_posts(spark, data_dir, [], ["createdAt"])
    total = trailing.trailing_total(posts, as_of, span, lag, "padded", time_col="createdAt", value_col=None)
    return total.select(_as_of_col(as_of), "total")


TRAILING_TOTAL_SQL = with_ctes(ACCEPTED_POSTS_CTE, body=f"""
SELECT CAST({AS_OF} AS BIGINT) AS as_of, count(*) AS total FROM posts
WHERE createdAt BETWEEN {AS_OF - SPAN - LAG} AND {AS_OF}""")


def trailing_rate(spark: SparkSession, data_dir: str, as_of: int = AS_OF, span: int = SPAN,
                  lag: int = LAG) -> DataFrame:
    """The dashboard's average: padded trailing total divided by ``span``, truncated."""
    total = trailing_total(spark, data_dir, as_of, span, lag)
    return total.select("as_of", "total", trailing.rate("total", span).alias("avg"))


TRAILING_RATE_SQL = with_ctes(ACCEPTED_POSTS_CTE, body=f"""
SELECT CAST({AS_OF} AS BIGINT) AS as_of, count(*) AS total, CAST(count(*) // {SPAN} AS BIGINT) AS avg FROM posts
WHERE createdAt BETWEEN {AS_OF - SPAN - LAG} AND {AS_OF}""")


def trailing_rate_exact(spark: SparkSession, data_dir: str, as_of: int = AS_OF, span: int = SPAN,
                        lag: int = LAG) -> DataFrame:
    """Average over exactly the ``span`` seconds ending at ``as_of-lag``, truncated and as a double."""
    posts = topic_posts(spark, data_dir, [], ["createdAt"])
    total = trailing.trailing_total(posts, as_of, span, lag, "exact", time_col="createdAt", value_col=None)
    return total.select(_as_of_col(as_of), "total", trailing.rate("total", span).alias("avg"),
                        (F.col("total") / F.lit(float(span))).alias("rate"))


TRAILING_RATE_EXACT_SQL = with_ctes(ACCEPTED_POSTS_CTE, body=f"""
SELECT CAST({AS_OF} AS BIGINT) AS as_of, count(*) AS total, CAST(count(*) // {SPAN} AS BIGINT) AS avg,
       count(*) / {float(SPAN)} AS rate FROM posts
WHERE createdAt BETWEEN {AS_OF - LAG - SPAN + 1} AND {AS_OF - LAG}""")


def trailing_mentions(spark: SparkSession, data_dir: str, as_of: int = AS_OF, span: int = SPAN,
                      lag: int = LAG) -> DataFrame:
    """Posts mentioning each keyword in the padded trailing range, by event time."""
    m = topic_mentions(spark, data_dir, [])
    return trailing.trailing_by_key(m, as_of, ["word"], span, lag, "padded", time_col="createdAt", value_col=None)


TRAILING_MENTIONS_SQL = with_ctes(ACCEPTED_POSTS_CTE, COUNTED_KEYWORDS_CTE, body=f"""
SELECT word, count(*) AS n FROM mentions WHERE createdAt BETWEEN {AS_OF - SPAN - LAG} AND {AS_OF} GROUP BY word""")


def trailing_mentions_processing(spark: SparkSession, data_dir: str, as_of: int = AS_OF, span: int = SPAN,
                                 lag: int = LAG) -> DataFrame:
    """Trailing mentions when posts are stamped with their micro-batch's processing second.

    The range is also put as append times, by which whole parts of the topic are skipped.
    """
    first, end = -(-(as_of - span - lag) // 5) * 5 - 5, as_of // 5 * 5
    appended = (F.col("timestamp") >= F.timestamp_seconds(F.lit(first))) & (
        F.col("timestamp") < F.timestamp_seconds(F.lit(end)))
    m = with_batch(topic_mentions(spark, data_dir, ["timestamp"]).where(appended))
    stamped = m.withColumn("stamp", (F.col("batch") + 1) * 5)
    return trailing.trailing_by_key(stamped, as_of, ["word"], span, lag, "padded", time_col="stamp", value_col=None)


TRAILING_MENTIONS_PROCESSING_SQL = with_ctes(ACCEPTED_POSTS_CTE, COUNTED_KEYWORDS_CTE, body=f"""
SELECT word, count(*) AS n FROM mentions WHERE (batch + 1) * 5 BETWEEN {AS_OF - SPAN - LAG} AND {AS_OF}
GROUP BY word""")


def rank_trailing_keywords(spark: SparkSession, data_dir: str, as_of: int = AS_OF, span: int = SPAN,
                           lag: int = LAG, k: int | None = None) -> DataFrame:
    """Keywords ranked by trailing mentions (ties by word); the top two are highlighted.

    Nothing is cut off unless ``k`` is given. The ranking window has no partition key,
    but it orders at most one row per keyword of the (bounded) keyword list.
    """
    totals = trailing_mentions(spark, data_dir, as_of, span, lag)
    w = Window.orderBy(F.desc("n"), F.asc("word"))
    ranked = totals.withColumn("rank", F.row_number().over(w))
    if k is not None:
        ranked = ranked.where(F.col("rank") <= k)
    return ranked.withColumn("highlighted", F.col("rank") <= 2)


RANK_TRAILING_KEYWORDS_SQL = with_ctes(ACCEPTED_POSTS_CTE, COUNTED_KEYWORDS_CTE, body=f"""
, totals AS (SELECT word, count(*) AS n FROM mentions WHERE createdAt BETWEEN {AS_OF - SPAN - LAG} AND {AS_OF}
             GROUP BY word)
SELECT word, n, CAST(row_number() OVER (ORDER BY n DESC, word ASC) AS INTEGER) AS rank,
       row_number() OVER (ORDER BY n DESC, word ASC) <= 2 AS highlighted FROM totals""")


def _display_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    labels = raw_keyword_list(read_table(spark, data_dir, "keyword_lists"), "display")
    return labels.select("label", F.lower(trim_space("label")).alias("word")).distinct()


def watchlist_totals(spark: SparkSession, data_dir: str, as_of: int = AS_OF, span: int = SPAN,
                     lag: int = LAG, threshold: int = PROMINENT_ABOVE) -> DataFrame:
    """Trailing mentions of the display labels only, flagged prominent above ``threshold``."""
    totals = trailing_mentions(spark, data_dir, as_of, span, lag)
    rows = _display_labels(spark, data_dir).join(totals, "word")
    return rows.select("label", "n", (F.col("n") > threshold).alias("prominent"))


DISPLAY_LABELS_CTE = """
labels AS (SELECT DISTINCT keyword AS label, lower(regexp_replace(keyword, '^\\s+|\\s+$', '', 'g')) AS word
           FROM keyword_lists WHERE list_name = 'display' AND keyword IS NOT NULL)"""

WATCHLIST_TOTALS_SQL = with_ctes(ACCEPTED_POSTS_CTE, COUNTED_KEYWORDS_CTE, DISPLAY_LABELS_CTE, body=f"""
, totals AS (SELECT word, count(*) AS n FROM mentions WHERE createdAt BETWEEN {AS_OF - SPAN - LAG} AND {AS_OF}
             GROUP BY word)
SELECT l.label, t.n, t.n > 250 AS prominent FROM labels l JOIN totals t USING (word)""")


def mention_lines(spark: SparkSession, data_dir: str, as_of: int = AS_OF, span: int = SPAN,
                  lag: int = LAG) -> DataFrame:
    """Text lines of the dashboard's keyword list: ``<label>: <n> tweets`` and the display time."""
    totals = trailing_mentions(spark, data_dir, as_of, span, lag)
    rows = _display_labels(spark, data_dir).join(totals, "word")
    return rows.select("label", "n", mention_line("label", "n").alias("line"),
                       display_time(F.lit(as_of)).alias("shown_at"))


MENTION_LINES_SQL = with_ctes(ACCEPTED_POSTS_CTE, COUNTED_KEYWORDS_CTE, DISPLAY_LABELS_CTE, body=f"""
, totals AS (SELECT word, count(*) AS n FROM mentions WHERE createdAt BETWEEN {AS_OF - SPAN - LAG} AND {AS_OF}
             GROUP BY word)
SELECT l.label, t.n, l.label || ': ' || CAST(t.n AS VARCHAR) || ' tweets' AS line,
       strftime(make_timestamp(CAST({AS_OF} AS BIGINT) * 1000000), '%Y-%m-%d %H:%M:%S') AS shown_at
FROM labels l JOIN totals t USING (word)""")


def fill_silent_seconds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-second volume from the first to the last post, seconds without posts as 0."""
    counts = materialize(count_per_second(spark, data_dir))
    lo, hi = volume.time_bounds(counts, "sec")
    if lo is None:
        return counts.limit(0)
    return volume.fill_seconds(spark, counts, lo, hi)


FILL_SILENT_SECONDS_SQL = with_ctes(ACCEPTED_POSTS_CTE, body="""
, per_sec AS (SELECT createdAt AS sec, count(*) AS n FROM posts GROUP BY createdAt),
bounds AS (SELECT min(sec) AS lo, max(sec) AS hi FROM per_sec)
SELECT s.sec, coalesce(p.n, 0) AS n
FROM (SELECT unnest(range(lo, hi + 1)) AS sec FROM bounds) s LEFT JOIN per_sec p USING (sec)""")


def recent_volume_points(spark: SparkSession, data_dir: str, as_of: int = AS_OF, lag: int = LAG,
                         points: int = 20) -> DataFrame:
    """The chart's latest ``points`` seconds, ``as_of-lag-points+1 .. as_of-lag``, zero-filled."""
    hi = as_of - lag
    lo = hi - points + 1
    posts = topic_posts(spark, data_dir, [], ["createdAt"])
    counts = volume.count_per_second(posts.where(F.col("createdAt").between(lo, hi)))
    return volume.fill_seconds(spark, counts, lo, hi)


RECENT_VOLUME_POINTS_SQL = with_ctes(ACCEPTED_POSTS_CTE, body=f"""
, per_sec AS (SELECT createdAt AS sec, count(*) AS n FROM posts GROUP BY createdAt)
SELECT s.sec, coalesce(p.n, 0) AS n
FROM (SELECT unnest(range({AS_OF - LAG - 19}, {AS_OF - LAG + 1})) AS sec) s LEFT JOIN per_sec p USING (sec)""")


def rolling_rate_history(spark: SparkSession, data_dir: str, span: int = SPAN, lag: int = LAG) -> DataFrame:
    """Trailing total and average for every second from the first post to the last plus ``span+lag``."""
    counts = materialize(count_per_second(spark, data_dir))
    lo, hi = volume.time_bounds(counts, "sec")
    if lo is None:
        return spark.createDataFrame([], "as_of bigint, total bigint, avg bigint")
    sums = trailing.rolling_sums(spark, counts, lo, hi + span + lag, reach=span + lag)
    return sums.select("as_of", "total", trailing.rate("total", span).alias("avg"))


ROLLING_RATE_HISTORY_SQL = with_ctes(ACCEPTED_POSTS_CTE, body=f"""
, per_sec AS (SELECT createdAt AS sec, count(*) AS n FROM posts GROUP BY createdAt),
bounds AS (SELECT min(sec) AS lo, max(sec) AS hi FROM per_sec),
ticks AS (SELECT unnest(range(lo, hi + {SPAN + LAG} + 1)) AS as_of FROM bounds)
SELECT t.as_of, CAST(coalesce(sum(p.n), 0) AS BIGINT) AS total, CAST(coalesce(sum(p.n), 0) // {SPAN} AS BIGINT) AS avg
FROM ticks t LEFT JOIN per_sec p ON p.sec BETWEEN t.as_of - {SPAN + LAG} AND t.as_of GROUP BY t.as_of""")


def rolling_mentions_history(spark: SparkSession, data_dir: str, span: int = SPAN, lag: int = LAG,
                             every: int = 5) -> DataFrame:
    """Trailing keyword mentions at every refresh tick (multiples of ``every``), non-zero only."""
    counts = keyword_counts_per_second(spark, data_dir)
    return trailing.tick_sums(counts, ["word"], reach=span + lag, every=every)


ROLLING_MENTIONS_HISTORY_SQL = with_ctes(ACCEPTED_POSTS_CTE, COUNTED_KEYWORDS_CTE, body=f"""
, per_sec AS (SELECT createdAt AS sec, word, count(*) AS n FROM mentions GROUP BY createdAt, word),
spread AS (SELECT unnest(range(CAST(ceil(sec / 5) * 5 AS BIGINT), sec + {SPAN + LAG} + 1, 5)) AS as_of, word, n
           FROM per_sec)
SELECT as_of, word, CAST(sum(n) AS BIGINT) AS n FROM spread GROUP BY as_of, word""")


def display_values(spark: SparkSession, data_dir: str, span: int = SPAN, lag: int = LAG,
                   every: int = 5) -> DataFrame:
    """The trailing average at every tick, with its display time and thousands-separated text."""
    counts = materialize(count_per_second(spark, data_dir))
    lo, hi = volume.time_bounds(counts, "sec")
    if lo is None:
        return spark.createDataFrame([], "as_of bigint, shown_at string, avg bigint, avg_text string")
    first = -(-lo // every) * every
    ticks = spark.range(first, hi + span + lag + 1, every).select(F.col("id").alias("as_of"))
    totals = trailing.tick_sums(counts, reach=span + lag, every=every)
    avg = (F.coalesce(F.col("n"), F.lit(0)) / span).cast("long")
    out = ticks.join(totals, "as_of", "left").select("as_of", avg.alias("avg"))
    return out.select("as_of", display_time("as_of").alias("shown_at"), "avg",
                      display_number("avg").alias("avg_text"))


DISPLAY_VALUES_SQL = with_ctes(ACCEPTED_POSTS_CTE, body=f"""
, per_sec AS (SELECT createdAt AS sec, count(*) AS n FROM posts GROUP BY createdAt),
bounds AS (SELECT min(sec) AS lo, max(sec) AS hi FROM per_sec),
ticks AS (SELECT unnest(range(CAST(ceil(lo / 5) * 5 AS BIGINT), hi + {SPAN + LAG} + 1, 5)) AS as_of FROM bounds),
totals AS (SELECT t.as_of, CAST(coalesce(sum(p.n), 0) // {SPAN} AS BIGINT) AS avg
           FROM ticks t LEFT JOIN per_sec p ON p.sec BETWEEN t.as_of - {SPAN + LAG} AND t.as_of GROUP BY t.as_of)
SELECT as_of, strftime(make_timestamp(as_of * 1000000), '%Y-%m-%d %H:%M:%S') AS shown_at, avg,
       format('{{:,d}}', avg) AS avg_text
FROM totals""")


def build_snapshots(spark: SparkSession, data_dir: str, span: int = SPAN, lag: int = LAG,
                    every: int = 5) -> DataFrame:
    """Dashboard snapshots for every second from the first post plus ``lag`` to the last plus ``lag``.

    Volume and keyword counts per second come from one pass over the topic and are
    materialized once, since the snapshot reads them three times.
    """
    posts = topic_posts(spark, data_dir, RECORD_KEY, ["statusText", "createdAt"])
    both = materialize(volume_and_mentions(posts, counted_words(spark, data_dir), "createdAt", key_cols=RECORD_KEY))
    counts = both.where(F.col("word").isNull()).select("sec", "n")
    kw_counts = both.where(F.col("word").isNotNull())
    lo, hi = volume.time_bounds(counts, "sec")
    if lo is None:
        return spark.createDataFrame(
            [], "as_of bigint, count bigint, avg bigint, mentions map<string,bigint>, message string")
    return assemble_snapshots(spark, counts, kw_counts, lo + lag, hi + lag, span, lag, every)


BUILD_SNAPSHOTS_SQL = with_ctes(ACCEPTED_POSTS_CTE, COUNTED_KEYWORDS_CTE, body=f"""
, per_sec AS (SELECT createdAt AS sec, count(*) AS n FROM posts GROUP BY createdAt),
kw_sec AS (SELECT createdAt AS sec, word, count(*) AS n FROM mentions GROUP BY createdAt, word),
bounds AS (SELECT min(sec) AS lo, max(sec) AS hi FROM per_sec),
secs AS (SELECT unnest(range(lo + {LAG}, hi + {LAG} + 1)) AS as_of FROM bounds),
cnt AS (SELECT s.as_of, coalesce(p.n, 0) AS count FROM secs s LEFT JOIN per_sec p ON p.sec = s.as_of - {LAG}),
tot AS (SELECT s.as_of, sum(p.n) AS total FROM secs s JOIN per_sec p ON p.sec BETWEEN s.as_of - {SPAN + LAG} AND s.as_of
        WHERE s.as_of % 5 = 0 GROUP BY s.as_of),
kw_tot AS (SELECT s.as_of, k.word, CAST(sum(k.n) AS BIGINT) AS n FROM secs s
           JOIN kw_sec k ON k.sec BETWEEN s.as_of - {SPAN + LAG} AND s.as_of WHERE s.as_of % 5 = 0 GROUP BY s.as_of, k.word),
men AS (SELECT as_of, map_from_entries(list(struct_pack(k := word, v := n) ORDER BY word)) AS mentions,
               string_agg(to_json(word) || ':' || n, ',' ORDER BY word) AS mtxt FROM kw_tot GROUP BY as_of),
snap AS (
  SELECT c.as_of, c.count,
         CASE WHEN c.as_of % 5 = 0 THEN CAST(coalesce(t.total, 0) // {SPAN} AS BIGINT) END AS avg,
         CASE WHEN c.as_of % 5 = 0 THEN coalesce(m.mentions, MAP {{}}::MAP(VARCHAR, BIGINT)) END AS mentions, m.mtxt
  FROM cnt c LEFT JOIN tot t USING (as_of) LEFT JOIN men m USING (as_of))
SELECT as_of, count, avg, mentions,
       '{{"count":' || count || coalesce(',"avg":' || avg, '') || coalesce(',' || mtxt, '') || '}}' AS message
FROM snap""")
