"""Who talks about the counted keywords: reach by minute, hour and day, and shared audiences."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.functions.columns import floor_to
from postpulse.operators import feed as feed_ops
from postpulse.operators.keywords import match_keywords
from postpulse.plans.common import counted_words, topic_mentions
from postpulse.session import run_folder
from postpulse.sources.tables import read_table
from postpulse.sources.versioned import read_latest, write_version

#: Authors that a summary counts exactly, as a power of two. Beyond, it estimates them with a
#: standard error of about 1 %.
AUTHORS_LOG_SIZE = 13
UNITS = {"minute": 60, "hour": 3_600, "day": 86_400}


def author_summaries(mentions: DataFrame) -> DataFrame:
    """``word, minute, posts, authors``: one mergeable sketch of author names for each keyword
    and minute. Posts without a name count as posts only."""
    return mentions.groupBy("word", floor_to("createdAt", 60).alias("minute")).agg(
        F.count(F.lit(1)).alias("posts"), F.theta_sketch_agg("userName", AUTHORS_LOG_SIZE).alias("authors"))


def reach(summaries: DataFrame, unit: str) -> DataFrame:
    """``word, unit, start, posts, people`` from stored :func:`author_summaries`; someone who
    posts in several minutes of a unit counts once."""
    merged = summaries.groupBy("word", floor_to("minute", UNITS[unit]).alias("start")).agg(
        F.sum("posts").alias("posts"), F.theta_union_agg("authors", AUTHORS_LOG_SIZE).alias("authors"))
    return merged.select("word", F.lit(unit).alias("unit"), "start", "posts",
                         F.coalesce(F.theta_sketch_estimate("authors"), F.lit(0)).cast("double").alias("people"))


def keyword_reach_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many people talk about each keyword per minute, hour and day.

    The posts are read once, to store a summary per keyword and minute. Every unit is answered
    from these, as any longer span could be.
    """
    root = run_folder(spark, "author_summaries")
    write_version(author_summaries(topic_mentions(spark, data_dir, [], ["statusText", "createdAt", "userName"])), root)
    stored = read_latest(spark, root)
    minutes, hours, days = (reach(stored, unit) for unit in UNITS)
    return minutes.unionByName(hours).unionByName(days)


def keyword_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many people talk about both of two keywords, for every pair of counted keywords.

    Posts are first reduced to one row per person and keyword, so neither repeated deliveries
    nor a busy account weigh on what follows.
    """
    keywords = counted_words(spark, data_dir)
    statuses = feed_ops.statuses(read_table(spark, data_dir, "feed", spread=True)).where("user_id IS NOT NULL")
    people = match_keywords(statuses.select("user_id", "text"), keywords, text_col="text",
                            key_cols=["user_id", "text"]).select("user_id", "word").distinct()
    held = people.groupBy("user_id").agg(F.sort_array(F.collect_set("word")).alias("words"))
    pairs = held.select(F.explode(F.flatten(F.transform("words", lambda a, i: F.transform(
        F.slice("words", i + 2, F.size("words")), lambda b: F.struct(a.alias("word_a"), b.alias("word_b")))))).alias("pair"))
    both = pairs.groupBy("pair.word_a", "pair.word_b").agg(F.count(F.lit(1)).alias("people_both"))
    sizes = people.groupBy("word").agg(F.count(F.lit(1)).alias("people"))
    words = keywords.select("word").distinct().join(sizes, "word", "left").select(
        "word", F.coalesce("people", F.lit(0)).cast("long").alias("people"))
    a, b = (words.select(F.col("word").alias(f"word_{x}"), F.col("people").alias(f"people_{x}")) for x in "ab")
    return a.join(b, F.col("word_a") < F.col("word_b")).join(both, ["word_a", "word_b"], "left").select(
        "word_a", "word_b", "people_a", "people_b", F.coalesce("people_both", F.lit(0)).cast("long").alias("people_both"))


KEYWORD_AUDIENCE_OVERLAP_SQL = r"""
WITH kw AS (SELECT DISTINCT lower(regexp_replace(keyword, '^\s+|\s+$', '', 'g')) AS word FROM keyword_lists
            WHERE list_name = 'count' AND trim(keyword) <> ''),
people AS (SELECT DISTINCT user_id, word FROM feed JOIN kw ON contains(lower(text), word)
           WHERE kind = 'status' AND user_id IS NOT NULL)
SELECT a.word AS word_a, b.word AS word_b,
       (SELECT count(*) FROM people p WHERE p.word = a.word) AS people_a,
       (SELECT count(*) FROM people p WHERE p.word = b.word) AS people_b,
       (SELECT count(*) FROM people p JOIN people q USING (user_id) WHERE p.word = a.word AND q.word = b.word) AS people_both
FROM kw a JOIN kw b ON a.word < b.word"""
