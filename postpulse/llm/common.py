"""Helpers shared by the corpus operators: table access, stored results, Arrow batches."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from postpulse.session import run_folder
from postpulse.sources.tables import table_path

#: Text handled at once inside a task, in bytes. One longer text is still handled whole.
SLICE_BYTES = 1 << 20


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Table ``name`` of ``data_dir`` with the columns it has."""
    return spark.read.parquet(table_path(data_dir, name))


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to a new folder that the cluster shares, and read it from there.

    Later steps then start from files, which outlive the executors that made them.
    """
    folder = run_folder(df.sparkSession, job)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def fresh_name(df: DataFrame, name: str) -> str:
    """``name``, or the first ``name_``, ``name__``, ... that ``df`` has no column for."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def slices(batches: Iterator[pa.RecordBatch], text: int = 1, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches where the texts in column ``text`` pass ``size`` bytes, so that
    the arrays worked out from them stay small however long the texts are."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_pylist()
        start = held = 0
        for i, n in enumerate(sizes):
            if held and held + n > size:
                yield batch.slice(start, i - start)
                start, held = i, 0
            held += n
        if start < batch.num_rows:
            yield batch.slice(start)
