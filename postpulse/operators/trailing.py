"""Trailing ranges: the dashboard's lagged point, trailing totals and sliding sums.

The dashboard looks back from a second ``as_of``. Its *padded* range is
``as_of-span-lag <= sec <= as_of`` (71 seconds at the defaults span=60, lag=10),
and the average divides the sum by ``span`` and truncates. The *exact* range is the
``span`` seconds ending at ``as_of-lag``.

For history, two forms avoid a global ordering:

* :func:`tick_sums` spreads each (sparse) count to every refresh tick whose range
  covers it, then sums per tick - at most ``reach/every + 1`` copies per count row.
* :func:`rolling_sums` computes every second's trailing sum with a range window
  partitioned by time block; each count row is copied into the next block when it
  lies within ``reach`` seconds of it, so each partition is bounded by the block
  length whatever the data volume.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

#: Dashboard defaults: the trailing minute (seconds) and the divisor of the average,
#: how far the dashboard looks back behind the present (seconds), and how often the
#: average and keyword mentions refresh (every fifth second).
SPAN = 60
LAG = 10
EVERY = 5

#: Length of the time blocks that history windows are cut into (one hour).
BLOCK_SECONDS = 3600


def trailing_bounds(as_of: int, span: int = SPAN, lag: int = LAG, bounds: str = "padded") -> tuple[int, int]:
    """Inclusive second range a trailing sum at ``as_of`` covers."""
    if bounds == "padded":
        return as_of - span - lag, as_of
    if bounds == "exact":
        return as_of - lag - span + 1, as_of - lag
    raise ValueError(f"bounds must be 'padded' or 'exact', not {bounds!r}")


def in_range(col: str | Column, lo: int, hi: int) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return c.between(lo, hi)


def trailing_total(counts: DataFrame, as_of: int, span: int = SPAN, lag: int = LAG,
                   bounds: str = "padded", time_col: str = "sec", value_col: str | None = "n") -> DataFrame:
    """One row ``total``: sum over the trailing range (0 when empty).

    With ``value_col=None`` each row counts 1 (posts rather than counts).
    """
    lo, hi = trailing_bounds(as_of, span, lag, bounds)
    value = F.lit(1) if value_col is None else F.col(value_col)
    return (
        counts.where(in_range(time_col, lo, hi))
        .agg(F.coalesce(F.sum(value), F.lit(0)).cast("long").alias("total"))
    )


def trailing_by_key(counts: DataFrame, as_of: int, keys: list[str], span: int = SPAN, lag: int = LAG,
                    bounds: str = "padded", time_col: str = "sec", value_col: str | None = "n") -> DataFrame:
    """``keys..., n`` summed over the trailing range; keys without rows are absent."""
    lo, hi = trailing_bounds(as_of, span, lag, bounds)
    value = F.lit(1) if value_col is None else F.col(value_col)
    return counts.where(in_range(time_col, lo, hi)).groupBy(*keys).agg(F.sum(value).cast("long").alias("n"))


def spread_to_ticks(counts: DataFrame, reach: int = SPAN + LAG, every: int = EVERY,
                    time_col: str = "sec") -> DataFrame:
    """Copy each row to every tick ``as_of`` (a multiple of ``every``) whose range
    ``as_of-reach .. as_of`` holds its second (at most ``reach/every + 1`` copies)."""
    sec = F.col(time_col)
    first = sec + F.pmod(-sec, F.lit(every))
    last = (sec + reach) - F.pmod(sec + reach, F.lit(every))
    ticks = F.when(first <= last, F.sequence(first, last, F.lit(every).cast("long"))).otherwise(
        F.array().cast("array<bigint>"))
    return counts.withColumn("as_of", F.explode(ticks))


def tick_sums(counts: DataFrame, keys: list[str] | None = None, reach: int = SPAN + LAG, every: int = EVERY,
              time_col: str = "sec", value_col: str | None = "n") -> DataFrame:
    """``as_of, keys..., n`` for every tick ``as_of`` (a multiple of ``every``) whose range
    ``as_of-reach <= sec <= as_of`` holds rows; n is their sum.

    Equals a sliding event-time window of ``reach+1`` seconds every ``every`` seconds.
    """
    keys = list(keys or [])
    value = F.lit(1) if value_col is None else F.col(value_col)
    spread = spread_to_ticks(counts.select(F.col(time_col).alias("_t"), *keys, value.alias("_v")),
                             reach, every, "_t")
    return spread.groupBy("as_of", *keys).agg(F.sum("_v").cast("long").alias("n"))


def rolling_sums(spark: SparkSession, counts: DataFrame, lo: int, hi: int, reach: int = SPAN + LAG,
                 block: int = BLOCK_SECONDS, time_col: str = "sec", value_col: str = "n") -> DataFrame:
    """``as_of, total`` for every second ``lo..hi``: sum of counts with ``as_of-reach <= sec <= as_of``.

    A range window over blocks of ``block`` seconds; rows within ``reach`` seconds of
    the next block are copied into it, so no window partition spans all of history.
    """
    if reach >= block:
        raise ValueError("block must be longer than reach")
    sec = F.col(time_col).cast("long")
    rows = counts.where(F.col(time_col).between(lo - reach, hi)).select(
        sec.alias("sec"), F.col(value_col).cast("long").alias("_v"), F.lit(False).alias("_mark"))
    blk = F.floor(F.col("sec") / block).cast("long")
    near_next = F.col("sec") >= (blk + 1) * block - reach
    rows = rows.select("*", F.explode(
        F.when(near_next, F.array(blk, blk + 1)).otherwise(F.array(blk))).alias("_block"))
    marks = spark.range(lo, hi + 1).select(
        F.col("id").alias("sec"), F.lit(0).cast("long").alias("_v"), F.lit(True).alias("_mark"))
    marks = marks.withColumn("_block", F.floor(F.col("sec") / block).cast("long"))
    w = Window.partitionBy("_block").orderBy("sec").rangeBetween(-reach, 0)
    return (
        rows.unionByName(marks)
        .withColumn("total", F.sum("_v").over(w))
        .where("_mark")
        .select(F.col("sec").alias("as_of"), F.col("total").cast("long").alias("total"))
    )


def rate(total: str | Column, span: int = SPAN) -> Column:
    """Average per second as the dashboard shows it: ``total`` divided by ``span``, truncated."""
    t = F.col(total) if isinstance(total, str) else total
    return (t / span).cast("long")
