"""Post volume: counts per second, per micro-batch, per minute and per day.

Every count is a ``groupBy`` with map-side partial aggregation, so a hot second
(one second may hold a large share of all posts) is pre-counted in each task and
only one row per task and key crosses the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.functions.columns import floor_to


def count_per_second(posts: DataFrame, time_col: str = "createdAt") -> DataFrame:
    """``sec, n``: posts per event second; seconds without posts have no row."""
    return posts.groupBy(F.col(time_col).alias("sec")).agg(F.count(F.lit(1)).alias("n"))


def count_per_batch(posts: DataFrame, batch_col: str = "batch", time_col: str = "createdAt") -> DataFrame:
    """``batch, sec, n``: posts per event second within each micro-batch."""
    return (
        posts.groupBy(F.col(batch_col).alias("batch"), F.col(time_col).alias("sec"))
        .agg(F.count(F.lit(1)).alias("n"))
    )


def latest_by_key(df: DataFrame, keys: list[str], version: str, values: list[str]) -> DataFrame:
    """Last write wins: per key, the ``values`` of the row with the greatest ``version``."""
    latest = F.max_by(F.struct(*values), F.col(version)).alias("_latest")
    return df.groupBy(*keys).agg(latest).select(*keys, *[F.col(f"_latest.{v}").alias(v) for v in values])


def replace_per_batch(per_batch: DataFrame) -> DataFrame:
    """``sec, n`` as a table keyed by second ends up when each batch overwrites its seconds.

    The count from the greatest batch holding posts of a second replaces earlier ones,
    so a second split across batches is undercounted.
    """
    return latest_by_key(per_batch, ["sec"], "batch", ["n"])


def undercount_report(per_batch: DataFrame) -> DataFrame:
    """``sec, n_full, n_reference, lost`` where replace-per-batch loses posts."""
    both = per_batch.groupBy("sec").agg(
        F.sum("n").alias("n_full"), F.max_by("n", "batch").alias("n_reference"))
    return (
        both.where(F.col("n_reference") < F.col("n_full"))
        .select("sec", "n_full", "n_reference", (F.col("n_full") - F.col("n_reference")).alias("lost"))
    )


def distinct_per_second(posts: DataFrame, id_col: str = "id", time_col: str = "createdAt") -> DataFrame:
    """``sec, posts, records``: distinct ids and records per second.

    Counted in two steps (per second and id, then per second) so the first shuffle
    spreads a hot second over all partitions by id.
    """
    per_id = posts.groupBy(F.col(time_col).alias("sec"), F.col(id_col).alias("_id")).agg(
        F.count(F.lit(1)).alias("_records"))
    return per_id.groupBy("sec").agg(
        F.count("_id").alias("posts"), F.sum("_records").cast("long").alias("records"))


def replayed_ids(posts: DataFrame) -> DataFrame:
    """``id, copies, same_value, first_at, last_at`` for ids carried by two or more records.

    Values are compared by two 64-bit hashes, so the text itself isn't shuffled.
    """
    hashes = [F.xxhash64("value"), F.xxhash64(F.lit(1), "value")]
    return (
        posts.groupBy("id")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            ((F.min(hashes[0]) == F.max(hashes[0])) & (F.min(hashes[1]) == F.max(hashes[1]))).alias("same_value"),
            F.min("timestamp").alias("first_at"),
            F.max("timestamp").alias("last_at"),
        )
        .where(F.col("copies") >= 2)
    )


def rollup_seconds(second_counts: DataFrame, step: int, name: str) -> DataFrame:
    """Roll per-second counts up to ``step``-second buckets: ``<name>, n, active_seconds, peak``."""
    return (
        second_counts.groupBy(floor_to("sec", step).alias(name))
        .agg(
            F.sum("n").cast("long").alias("n"),
            F.count(F.lit(1)).alias("active_seconds"),
            F.max("n").alias("peak"),
        )
    )


def fill_seconds(spark: SparkSession, second_counts: DataFrame, lo: int, hi: int) -> DataFrame:
    """``sec, n`` for every second from ``lo`` to ``hi``; seconds without a count get 0.

    The dense series comes from ``spark.range`` (generated in parallel) and is
    left-joined to the sparse counts.
    """
    seconds = spark.range(lo, hi + 1).select(F.col("id").alias("sec"))
    counts = second_counts.where(F.col("sec").between(lo, hi))
    return (
        seconds.join(counts, "sec", "left")
        .select("sec", F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"))
    )


def time_bounds(df: DataFrame, col: str) -> tuple[int | None, int | None]:
    """Smallest and largest value of ``col`` (two scalars, via one aggregate)."""
    row = df.agg(F.min(col).alias("lo"), F.max(col).alias("hi")).first()
    return row["lo"], row["hi"]
