"""Order-dependent operators that never put a whole partition key in one task.

A running "last value so far" or a global row number looks like it needs all rows
of a key (or of the table) in order in one place. Here the order is cut into
blocks: each block is processed on its own, each block is summarized in one row,
the few summary rows are combined across blocks, and the result is joined back.
A key holding a third of all rows is then spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postpulse.session import shared_dir


def carry_last(df: DataFrame, part_cols: list[str], order_col: str, value: str | Column, out_col: str,
               block: Column, include_current: bool = True) -> DataFrame:
    """Add ``out_col``: the last non-null ``value`` at (or, without ``include_current``,
    strictly before) each row, within ``part_cols`` in ``order_col`` order.

    ``block`` is a column that grows with ``order_col`` (such as the hour of a time);
    windows run per (partition, block), and each block takes over the last value of
    the blocks before it from a small per-block summary.
    """
    return carry_last_many(df, part_cols, order_col, {out_col: value}, block, include_current)


def carry_last_many(df: DataFrame, part_cols: list[str], order_col: str, values: dict[str, str | Column],
                    block: Column, include_current: bool = True) -> DataFrame:
    """:func:`carry_last` for several columns at once (``{out_col: value}``), sharing one
    window pass, one per-block summary and one join.
    """
    tmp = df.withColumn("_blk", block)
    vals = {}
    for i, (out, value) in enumerate(values.items()):
        name = f"_val{i}"
        tmp = tmp.withColumn(name, F.col(value) if isinstance(value, str) else value)
        vals[out] = name
    end = Window.currentRow if include_current else -1
    w_in = Window.partitionBy(*part_cols, "_blk").orderBy(order_col).rowsBetween(Window.unboundedPreceding, end)
    for out, name in vals.items():
        tmp = tmp.withColumn(f"{name}_in", F.last(name, ignorenulls=True).over(w_in))
    summary = tmp.groupBy(*part_cols, "_blk").agg(*[
        F.max_by(name, F.when(F.col(name).isNotNull(), F.col(order_col))).alias(f"{name}_blk")
        for name in vals.values()])
    w_blk = Window.partitionBy(*part_cols).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    summary = summary.select(*part_cols, "_blk", *[
        F.last(f"{name}_blk", ignorenulls=True).over(w_blk).alias(f"{name}_carry") for name in vals.values()])
    out_df = tmp.join(summary, [*part_cols, "_blk"], "left")
    for out, name in vals.items():
        out_df = out_df.withColumn(out, F.coalesce(f"{name}_in", f"{name}_carry"))
    drop = ["_blk"] + [c for name in vals.values() for c in (name, f"{name}_in", f"{name}_carry")]
    return out_df.drop(*drop)


def sequence_numbers(df: DataFrame, order: list[Column], out_col: str = "seq",
                     keep: list[str] | None = None) -> DataFrame:
    """Add ``out_col`` = 1, 2, 3 ... following ``order`` across the whole table, gap-free.
    With ``keep`` only these columns are returned, and written on the way.

    The table is range-partitioned and sorted by ``order`` (Spark samples the keys, so
    a hot stretch of the order is split across partitions), each row gets its place
    inside its partition, and each partition's offset is the sum of the sizes of the
    partitions before it - a table with one row per partition. Identical rows are
    interchangeable, so their scan position breaks ties: even a large group of copies
    is split across partitions. The sorted rows are checkpointed first, so counting
    and numbering see the same partitions even if executors are lost in between.
    """
    shared_dir(df.sparkSession)
    tagged = df.withColumn("_tie", F.monotonically_increasing_id())
    ranked = tagged.orderBy(*order, "_tie").select(*(keep or df.columns), F.monotonically_increasing_id().alias("_pos"))
    ranked = ranked.checkpoint(eager=True)
    part = F.shiftright(F.col("_pos"), 33)
    local = F.col("_pos") - F.shiftleft(part, 33)
    sizes = ranked.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select(
        "_part",
        F.coalesce(F.sum("_size").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_offset"))
    numbered = ranked.join(F.broadcast(offsets), part == F.col("_part"))
    return numbered.withColumn(out_col, (F.col("_offset") + local + 1).cast("long")).drop("_pos", "_part", "_offset")


def running_max(df: DataFrame, part_cols: list[str], order_col: str, value: str, out_col: str,
                block: Column, include_current: bool = True) -> DataFrame:
    """Add ``out_col``: the largest ``value`` at (or, without ``include_current``, strictly
    before) each row within ``part_cols`` in ``order_col`` order, computed per block
    with the blocks' maxima carried forward as in :func:`carry_last`.
    """
    tmp = df.withColumn("_blk", block)
    end = Window.currentRow if include_current else -1
    w_in = Window.partitionBy(*part_cols, "_blk").orderBy(order_col).rowsBetween(Window.unboundedPreceding, end)
    tmp = tmp.withColumn("_in_block", F.max(value).over(w_in))
    summary = tmp.groupBy(*part_cols, "_blk").agg(F.max(value).alias("_blk_max"))
    w_blk = Window.partitionBy(*part_cols).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    summary = summary.select(*part_cols, "_blk", F.max("_blk_max").over(w_blk).alias("_carry"))
    out = tmp.join(summary, [*part_cols, "_blk"], "left")
    best = F.greatest("_in_block", "_carry")
    return out.withColumn(out_col, best).drop("_blk", "_in_block", "_carry")
