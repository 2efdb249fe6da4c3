"""Lengths of the documents in flat token files, from their end-of-document ids."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postpulse.llm.common import stored


def _ranges(block_bytes: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, block in zip(*(column.to_pylist() for column in batch.columns)):
                files, path = FileSystem.from_uri(re.sub("^file:/+", "/", file))
                with files.open_input_file(path) as data:
                    tokens = data.read_at(block_bytes, block * block_bytes)
                yield pa.record_batch([[file], [block], pa.array([tokens], pa.binary())], ["file", "block", "tokens"])
    return run


def read_token_blocks(spark: SparkSession, path: str, block_bytes: int = 4 << 20) -> DataFrame:
    """Blocks (file, block, tokens) of the flat token files at ``path``, of any size.

    Spark lists the files and deals out their blocks; each task reads only the bytes of its
    blocks. ``block_bytes`` must be a multiple of the bytes of an id. Empty files have no
    blocks.
    """
    files = spark.read.format("binaryFile").load(path).select(F.col("path").alias("file"), "length").where("length > 0")
    size = files.agg(F.sum("length")).first()[0] or 0
    last = F.floor((F.col("length") - 1) / block_bytes)
    return (files.select("file", F.explode(F.sequence(F.lit(0).cast("long"), last)).alias("block"))
            .repartition(max(spark.sparkContext.defaultParallelism, size >> 27), "file", "block")
            .mapInArrow(_ranges(block_bytes), "file string, block long, tokens binary"))


def _separators(end_id: int, width: int):
    kind = np.dtype(f"<u{width}")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, places = [], []
            for block in batch.column(2):
                tokens = np.frombuffer(block.as_buffer() if block.is_valid else b"", kind)
                sizes.append(len(tokens))
                places.append(np.flatnonzero(tokens == end_id))
            yield pa.record_batch([batch.column(0), batch.column(1), pa.array(sizes, pa.int64()),
                                   pa.array(places, pa.list_(pa.int64()))], ["file", "block", "size", "ends"])
    return run


def document_lengths(blocks: DataFrame, end_id: int, width: int = 2) -> DataFrame:
    """Documents of flat token files: file, document, first_token, n_tokens, ended.

    ``blocks`` holds each file's bytes in pieces: file, block (any increasing numbers) and
    tokens, whole little-endian ids of ``width`` bytes. A document is what lies before an
    ``end_id`` and after the one before it, in whatever blocks; two of them in a row make
    an empty document. ``document`` counts from 0 in each file, ``first_token`` is its
    place in the file, and the ids exclude the end. Tokens behind a file's last end make a
    last document with ``ended`` false. Null and empty blocks hold no ids; an empty table
    gives no rows; other columns are ignored. A block number must not repeat in a file.

    Each block is searched on its own. Running sums over one small row per block then give
    where it starts, how many documents ended before it, and where the last of them did.
    """
    scanned = stored(blocks.select("file", F.col("block").cast("long").alias("block"), "tokens").mapInArrow(
        _separators(end_id, width), "file string, block long, size long, ends array<long>"), "token-counts")
    before = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    start = F.coalesce(F.sum("size").over(before), F.lit(0))
    summary = scanned.select("file", "block", "size", F.size("ends").alias("n"), F.try_element_at("ends", F.lit(-1)).alias("end"))
    summary = summary.withColumn("start", start).select(
        "file", "block", "start", "size", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier"),
        F.coalesce(F.max(F.col("start") + F.col("end")).over(before) + 1, F.lit(0)).alias("open"), "n", "end")
    ended = (scanned.where(F.size("ends") > 0).select("file", "block", "ends")
             .join(summary.select("file", "block", "start", "earlier", "open"), ["file", "block"])
             .select("file", "start", "earlier", "open", "ends", F.posexplode("ends").alias("i", "at")))
    first = F.when(F.col("i") == 0, F.col("open")).otherwise(F.col("start") + F.get("ends", F.col("i") - 1) + 1)
    ended = ended.select("file", (F.col("earlier") + F.col("i")).alias("document"), first.alias("first_token"),
                         (F.col("start") + F.col("at") - first).alias("n_tokens"), F.lit(True).alias("ended"))
    whole = summary.groupBy("file").agg(
        F.sum("size").alias("size"), F.sum("n").alias("document"),
        F.coalesce(F.max(F.col("start") + F.col("end")) + 1, F.lit(0)).alias("first_token"))
    rest = whole.where("size > first_token").select(
        "file", "document", "first_token", (F.col("size") - F.col("first_token")).alias("n_tokens"), F.lit(False).alias("ended"))
    return ended.unionByName(rest)
