"""Streaming jobs over the message topic, the raw feed and a one-second tick.

Each job is a plain function that starts a query and returns its handle; pass
``trigger={"availableNow": True}`` to process what is there and stop (replays,
backfills, tests) or ``{"processingTime": "5 seconds"}`` for the live five-second
micro-batches. Every job needs a ``checkpoint`` folder of its own.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from postpulse.operators import feed as feed_ops
from postpulse.operators.decode import (
    BATCH_SECONDS, POST_FIELDS, accepted_posts, batch_of, decode_records, encode_posts)
from postpulse.operators.keywords import bounded_values, match_keywords, track_filter, volume_and_mentions
from postpulse.operators.ordering import sequence_numbers
from postpulse.operators.snapshots import snapshots_at
from postpulse.sources.channels import publish
from postpulse.sources.topic import write_records
from postpulse.sources.versioned import complete_versions, read_latest, write_version
from postpulse.streaming import tables

LIVE_TRIGGER = {"processingTime": "5 seconds"}
RECORD_KEY = ["topic", "partition", "offset"]


def _start(writer, checkpoint: str, trigger: dict | None) -> StreamingQuery:
    return writer.option("checkpointLocation", checkpoint).trigger(**(trigger or LIVE_TRIGGER)).start()


def event_time(posts: DataFrame) -> DataFrame:
    """Add ``ts``, the event time of ``createdAt`` as a timestamp, for windows and watermarks."""
    return posts.withColumn("ts", F.timestamp_seconds("createdAt"))


def accepted(records: DataFrame, keep: list[str] | None = None, fields: Sequence[str] = POST_FIELDS) -> DataFrame:
    return accepted_posts(records, keep or [], fields)


# --- one topic read, three tables -------------------------------------------------

def create_counting_tables(spark: SparkSession, root: str, prefix: str) -> dict[str, str]:
    """Create the quarantine, volume and keyword tables under ``root`` if absent.

    Returns their names, and the folders of their compacted bases (``second_counts_base``,
    ``keyword_counts_base``) and of later corrections to both (``corrections``).
    """
    names = {"rejects": f"{prefix}_rejects", "second_counts": f"{prefix}_second_counts",
             "keyword_counts": f"{prefix}_keyword_counts",
             "second_counts_base": f"{root}/second_counts_base", "keyword_counts_base": f"{root}/keyword_counts_base",
             "corrections": f"{root}/corrections"}
    tables.create_table(spark, names["rejects"],
                        "topic STRING, `partition` INT, `offset` BIGINT, reason STRING, value STRING",
                        f"{root}/rejects")
    tables.create_table(spark, names["second_counts"], "sec BIGINT, n BIGINT", f"{root}/second_counts")
    tables.create_table(spark, names["keyword_counts"], "sec BIGINT, word STRING, n BIGINT", f"{root}/keyword_counts")
    return names


def count_topic(records: DataFrame, keywords: DataFrame, names: dict[str, str], checkpoint: str,
                trigger: dict | None = None, clock: str = "event", compact_every: int = 720) -> StreamingQuery:
    """Feed the volume and keyword count tables from one read of the topic.

    Each non-empty micro-batch is decoded once and kept in memory for its three
    writes: rejected records with their reason, per-second post counts, and
    per-(second, keyword) mention counts. Counts are the batch's own (delta) counts
    in the batch's partition; the tables' current counts are their sums
    (:func:`counting_view`). Every ``compact_every`` batches (an hour of 5-second
    batches) the deltas are folded into a new base version and partitions folded a
    compaction earlier are unregistered, so the tables do not grow by a partition
    per batch for ever. With ``clock="processing"`` keyword rows are stamped with
    the second the batch runs instead of the posts' event second. ``clock="append"``
    stamps them with the end of the five seconds in which the topic received the
    record: what a live run on time would have used, however late and in whatever
    batches the topic is read.
    """
    if clock not in ("event", "processing", "append"):
        raise ValueError("clock must be 'event', 'processing' or 'append'")
    words = bounded_values(keywords, "word")  # fetched once; None means match by joins

    def write(batch: DataFrame, batch_id: int) -> None:
        appended = ["timestamp"] if clock == "append" else []
        decoded = decode_records(batch, [*RECORD_KEY, "value", *appended], ["statusText", "createdAt"])
        # Only the quarantine needs a record as it was received.
        decoded = decoded.withColumn("value", F.when(F.col("reason").isNotNull(), F.col("value"))).persist()
        try:
            if decoded.isEmpty():
                return
            tables.write_batch(decoded.where(F.col("reason").isNotNull()), names["rejects"], batch_id)
            posts = decoded.where(F.col("reason").isNull())
            if clock == "event":
                both = volume_and_mentions(posts, keywords, "createdAt", key_cols=RECORD_KEY, words=words).persist()
                volume = both.where(F.col("word").isNull()).select("sec", "n")
                kw = both.where(F.col("word").isNotNull())
            else:
                both = None
                volume = posts.groupBy(F.col("createdAt").alias("sec")).agg(F.count(F.lit(1)).alias("n"))
                mentions = match_keywords(posts.select(*RECORD_KEY, "statusText", *appended), keywords,
                                          key_cols=RECORD_KEY, words=words)
                stamp = (batch_of("timestamp") + 1) * BATCH_SECONDS if appended else F.unix_seconds(F.current_timestamp())
                kw = mentions.groupBy(stamp.alias("sec"), "word").agg(F.count(F.lit(1)).alias("n"))
            tables.write_batch(volume, names["second_counts"], batch_id)
            tables.write_batch(kw, names["keyword_counts"], batch_id)
            if both is not None:
                both.unpersist()
            if compact_every and batch_id > 0 and batch_id % compact_every == 0:
                spark = batch.sparkSession
                for table, keys in (("second_counts", ["sec"]), ("keyword_counts", ["sec", "word"])):
                    tables.compact(spark, names[table], keys, names[f"{table}_base"], upto_batch=batch_id)
                    tables.drop_folded(spark, names[table], names[f"{table}_base"])
        finally:
            decoded.unpersist()

    return _start(records.writeStream.foreachBatch(write), checkpoint, trigger)


def counting_view(spark: SparkSession, names: dict[str, str], table: str,
                  seconds: tuple[int, int] | None = None) -> DataFrame:
    """Current counts of ``second_counts`` (``sec, n``) or ``keyword_counts`` (``sec, word, n``),
    only those from a first to a last second if ``seconds`` names them."""
    return counting_views(spark, names, seconds)[0 if table == "second_counts" else 1]


def counting_views(spark: SparkSession, names: dict[str, str],
                   seconds: tuple[int, int] | None = None) -> tuple[DataFrame, DataFrame]:
    """Current counts of both tables, corrected by the same backfills and repairs."""
    made = _corrections(spark, names)
    return tuple(
        tables.summed_with_base(spark, names[table], keys, names[f"{table}_base"], seconds, added=made.where(own))
        for table, keys, own in (("second_counts", ["sec"], "word IS NULL"),
                                 ("keyword_counts", ["sec", "word"], "word IS NOT NULL")))


def _corrections(spark: SparkSession, names: dict[str, str]) -> DataFrame:
    """``repair, sec, word, n``: what is to be added to the stream's counts; word is null for volume."""
    if complete_versions(spark, names["corrections"]):
        return read_latest(spark, names["corrections"])
    columns = {"repair": "string", "sec": "bigint", "word": "string", "n": "bigint"}
    return spark.range(0).select(*[F.lit(None).cast(kind).alias(name) for name, kind in columns.items()])


def backfill_counts(posts: DataFrame, keywords: DataFrame, names: dict[str, str], upto_batch: int | None = None) -> None:
    """Make both tables show the exact counts of ``posts`` for the seconds these have.

    What is stored is how far the stream's counts are off, for both tables in one write: an
    interrupted backfill changes nothing, a repeated one ends in the same counts, and what
    the stream counts later adds up. ``posts`` must hold what the stream has read up to
    ``upto_batch`` (by default its last batch so far) and may hold posts that it missed, but
    none that it is yet to read.
    """
    spark = posts.sparkSession
    if upto_batch is None:
        upto_batch = spark.table(names["second_counts"]).agg(F.max("batch_id")).first()[0]
    exact = volume_and_mentions(posts, keywords, "createdAt", key_cols=RECORD_KEY).persist()
    try:
        seconds = exact.where("word IS NULL").select("sec")
        off = exact.select("sec", "word", "n")
        for table, keys in (("second_counts", ["sec"]), ("keyword_counts", ["sec", "word"])):
            counted = tables.summed_with_base(spark, names[table], keys, names[f"{table}_base"],
                                              upto_batch=-1 if upto_batch is None else upto_batch)
            word = F.col("word") if "word" in keys else F.lit(None).cast("string")
            off = off.unionByName(counted.join(seconds, "sec", "left_semi").select("sec", word.alias("word"), (-F.col("n")).alias("n")))
        off = off.groupBy("sec", "word").agg(F.sum("n").alias("n")).where("n != 0")
        kept = _corrections(spark, names).join(seconds, "sec", "left_anti")
        write_version(kept.unionByName(off.withColumn("repair", F.lit("backfill"))), names["corrections"])
    finally:
        exact.unpersist()


def add_missed_counts(missed: DataFrame, keywords: DataFrame, names: dict[str, str], repair: str,
                      counts: DataFrame | None = None) -> None:
    """Add posts that the stream skipped to both tables, while it may go on counting.

    ``repair`` names this repair. Both tables change in one write, and a repair that is run
    again replaces itself. Don't repeat it after a backfill of the same seconds. ``counts``
    may pass the posts' :func:`volume_and_mentions` per ``sec`` when already computed.
    """
    spark = missed.sparkSession
    if counts is None:
        counts = volume_and_mentions(missed, keywords, "createdAt", key_cols=RECORD_KEY)
    kept = _corrections(spark, names).where(F.col("repair") != repair)
    added = counts.select("sec", "word", "n").withColumn("repair", F.lit(repair))
    write_version(kept.unionByName(added), names["corrections"])


# --- windowed aggregations kept in the state store ------------------------------

def _versioned_sink(table: str, keys: list[str], values: list[str], base_root: str | None = None,
                    compact_every: int = 0):
    """foreachBatch sink: write the batch's new values; every ``compact_every`` batches fold
    the table into a base under ``base_root`` and unregister partitions folded earlier.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        tables.write_batch(batch, table, batch_id)
        if base_root and compact_every and batch_id > 0 and batch_id % compact_every == 0:
            spark = batch.sparkSession
            tables.compact_latest(spark, table, keys, values, base_root, batch_id)
            tables.drop_folded(spark, table, base_root)
    return write


def second_counts_with_lateness(records: DataFrame, table: str, checkpoint: str, lateness: str = "10 minutes",
                                trigger: dict | None = None, base_root: str | None = None,
                                compact_every: int = 720) -> StreamingQuery:
    """Per-second counts corrected for posts up to ``lateness`` late; older posts may be dropped."""
    posts = event_time(accepted(records, fields=["createdAt"])).withWatermark("ts", lateness)
    counts = posts.groupBy(F.window("ts", "1 second")).agg(F.count(F.lit(1)).alias("n"))
    out = counts.select(F.unix_seconds("window.start").alias("sec"), "n")
    sink = _versioned_sink(table, ["sec"], ["n"], base_root, compact_every)
    return _start(out.writeStream.outputMode("update").foreachBatch(sink), checkpoint, trigger)


def settled_counts(records: DataFrame, table: str, checkpoint: str, lag: str = "10 seconds",
                   trigger: dict | None = None) -> StreamingQuery:
    """Each second's count, emitted once, when the newest event seen is ``lag`` past it.

    Append mode with a watermark of ``lag``: a second is final once the watermark
    passes it, and later posts for it are dropped.
    """
    posts = event_time(accepted(records, fields=["createdAt"])).withWatermark("ts", lag)
    counts = posts.groupBy(F.window("ts", "1 second")).agg(F.count(F.lit(1)).alias("n"))
    out = counts.select(F.unix_seconds("window.start").alias("sec"), "n")
    return _start(out.writeStream.outputMode("append").foreachBatch(_versioned_sink(table, ["sec"], ["n"])),
                  checkpoint, trigger)


def _distinct(column: str, log_size: int) -> Column:
    return F.coalesce(F.theta_sketch_estimate(F.theta_sketch_agg(column, log_size)), F.lit(0)).cast("long")


def approx_authors(records: DataFrame, keywords: DataFrame, table: str, checkpoint: str, log_size: int = 13,
                   trigger: dict | None = None, base_root: str | None = None,
                   compact_every: int = 720) -> StreamingQuery:
    """Per (second, keyword): exact mentioning posts and an estimate of distinct authors.

    The estimate is a sketch per group in the state store. It counts up to 2 ** ``log_size``
    authors exactly; beyond, its standard error is 2 ** (-``log_size`` / 2).
    """
    posts = accepted(records, RECORD_KEY, ["userName", "statusText", "createdAt"])
    mentions = match_keywords(posts, keywords, key_cols=RECORD_KEY)
    out = mentions.groupBy(F.col("createdAt").alias("sec"), "word").agg(
        F.count(F.lit(1)).alias("posts"), _distinct("userName", log_size).alias("authors"))
    sink = _versioned_sink(table, ["sec", "word"], ["posts", "authors"], base_root, compact_every)
    return _start(out.writeStream.outputMode("update").foreachBatch(sink), checkpoint, trigger)


def approx_distinct_posts(records: DataFrame, table: str, checkpoint: str, log_size: int = 16,
                          trigger: dict | None = None, base_root: str | None = None,
                          compact_every: int = 720) -> StreamingQuery:
    """Per minute: exact accepted records and an estimate of distinct post ids (replays
    discounted), by a sketch as in :func:`approx_authors`."""
    posts = accepted(records, fields=["id", "createdAt"]).withColumn("minute", F.col("createdAt") - F.pmod("createdAt", F.lit(60)))
    out = posts.groupBy("minute").agg(
        F.count(F.lit(1)).alias("records"), _distinct("id", log_size).alias("posts"))
    sink = _versioned_sink(table, ["minute"], ["records", "posts"], base_root, compact_every)
    return _start(out.writeStream.outputMode("update").foreachBatch(sink), checkpoint, trigger)


# --- serving: a snapshot per tick ------------------------------------------------

def rate_ticks(spark: SparkSession) -> DataFrame:
    """A live one-second tick: ``as_of`` = the second each rate-source row is stamped with."""
    rate = spark.readStream.format("rate").option("rowsPerSecond", 1).load()
    return rate.select(F.unix_seconds("timestamp").alias("as_of"))


def serve_snapshots(ticks: DataFrame, volume: DataFrame | Callable[[tuple[int, int]], DataFrame],
                    keywords: DataFrame | Callable[[tuple[int, int]], DataFrame], table: str, channel: str,
                    checkpoint: str, span: int = 60, lag: int = 10, every: int = 5,
                    trigger: dict | None = None, channel_format: str = "json",
                    channel_options: dict[str, str] | None = None) -> StreamingQuery:
    """On each tick, read the count tables and publish the snapshot of that second.

    ``volume`` (``sec, n``) and ``keywords`` (``sec, word, n``) are read by every
    micro-batch, restricted to the seconds its ticks look back on. Against live count
    tables pass functions of the first and last second needed (for example
    ``lambda seconds: counting_view(spark, names, "second_counts", seconds)``) so each
    micro-batch builds its view afresh, follows the tables' compactions and opens only the
    files of these seconds. Snapshots go to
    ``table`` and, keyed by ``as_of``, to ``channel``, where a batch that runs again repeats
    no message (files only; see :func:`publish`); keywords named ``count`` or
    ``avg`` are refused before publishing.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        due = batch.select("as_of").distinct().persist()
        try:
            if due.isEmpty():
                return
            first, last = due.agg(F.min("as_of") - span - lag, F.max("as_of")).first()
            current_volume = volume((first, last)) if callable(volume) else volume
            current_keywords = keywords((first, last)) if callable(keywords) else keywords
            snaps = snapshots_at(due, current_volume, current_keywords, span, lag, every)
            tables.write_batch(snaps, table, batch_id)
            written = batch.sparkSession.table(table).where(F.col("batch_id") == batch_id)
            publish(written, "as_of", "message", channel, fmt=channel_format, options=channel_options,
                    batch_id=batch_id)
        finally:
            due.unpersist()

    return _start(ticks.writeStream.foreachBatch(write), checkpoint, trigger or {"processingTime": "1 second"})


# --- ingest: feed to topic -------------------------------------------------------

def ingest_feed(feed: DataFrame, phrases: DataFrame, notices_table: str, records_table: str, checkpoint: str,
                trigger: dict | None = None, topic_options: dict[str, str] | None = None) -> StreamingQuery:
    """Producer: set notices aside, keep tracked statuses, and write them as keyed JSON records.

    Keys continue across micro-batches: a batch's statuses are numbered in arrival
    order after all records of earlier batches. Repeated deliveries are forwarded again.
    Records always go to ``records_table``; with ``topic_options`` (``topic`` and
    ``kafka.bootstrap.servers``) each batch's records are also sent to that topic,
    at least once (a replayed batch is sent again with the same keys).
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = batch.persist()
        try:
            if rows.isEmpty():
                return
            tables.write_batch(feed_ops.notices(rows), notices_table, batch_id)
            # Sorting reads the tracked statuses twice, to choose ranges and to deal the rows out, so
            # they are held meanwhile: on disk, as the batch's rows are in memory already.
            kept = track_filter(feed_ops.statuses(rows).where(F.col("text").isNotNull()), phrases, "text")
            kept.persist(StorageLevel.DISK_ONLY)
            try:
                numbered = sequence_numbers(kept, feed_ops.arrival_order(kept.columns), "_seq")
            finally:
                kept.unpersist()
            # Keys grow with the batches, so the last earlier batch holds the greatest.
            earlier = spark.table(records_table).where(F.col("batch_id") < batch_id)
            last = earlier.agg(F.max("batch_id")).first()[0]
            before = 0 if last is None else earlier.where(F.col("batch_id") == last).agg(
                F.max(F.col("key").cast("long"))).first()[0] or 0
            posts = feed_ops.normalize_statuses(numbered, keep=["_seq"])
            records = encode_posts(posts).select((F.col("_seq") + before).cast("string").alias("key"), "value")
            tables.write_batch(records, records_table, batch_id)
            if topic_options:
                written = spark.table(records_table).where(F.col("batch_id") == batch_id)
                write_records(written, "kafka", topic_options)
        finally:
            rows.unpersist()

    return _start(feed.writeStream.foreachBatch(write), checkpoint, trigger)
