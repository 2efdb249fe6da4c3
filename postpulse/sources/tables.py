"""Read the input tables of a data folder with their fixed schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postpulse import schemas


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` inside ``data_dir`` (one Parquet dataset per table)."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str, spread: bool = False) -> DataFrame:
    """Read table ``name`` from ``data_dir`` as Parquet with its declared schema.

    Only the columns a query selects are read, and filters on plain columns reach
    the Parquet scan as pushed filters. With ``spread``, a small table stored as a
    single file (possibly one row group, so one scan task) is spread round-robin
    over all cores, so decoding and matching are not left to one task; a table
    stored as a folder of files is read as it is.
    """
    path = table_path(data_dir, name)
    df = spark.read.schema(schemas.TABLES[name]).parquet(path)
    if spread:
        cores = spark.sparkContext.defaultParallelism
        if _small_single_file(spark, path, cores):
            df = df.repartition(cores)
    return df


def _small_single_file(spark: SparkSession, path: str, cores: int) -> bool:
    """A table stored as one file smaller than one scan split per core: it may sit in a
    single row group, and so in a single scan task. A table stored as a folder is
    left as it is (no listing of its files on the driver).
    """
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    status = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(jpath)
    if status.isDirectory():
        return False
    split = _bytes(spark.conf.get("spark.sql.files.maxPartitionBytes", None) or "128m")
    return status.getLen() < cores * split


def _bytes(text: str) -> int:
    """A Spark size setting (``134217728``, ``128m``, ``64MB``, ``1g``) in bytes."""
    t = text.strip().lower().removesuffix("b")
    scale = {"k": 1 << 10, "m": 1 << 20, "g": 1 << 30, "t": 1 << 40}
    if t and t[-1] in scale:
        return int(float(t[:-1]) * scale[t[-1]])
    return int(t)


#: Bytes of new files that one micro-batch of a replay takes, so that a long backlog is read in parts.
BATCH_BYTES = 1 << 30


def stream_table(spark: SparkSession, data_dir: str, name: str, batch_bytes: int | None = BATCH_BYTES) -> DataFrame:
    """Read table ``name`` as a stream of Parquet files, for replays and tests.

    The same transformations then run as in production, where the topic source
    yields the identical ``topic_records`` shape. A micro-batch ends with the file that takes
    it to ``batch_bytes``.
    """
    reader = spark.readStream.schema(schemas.TABLES[name])
    if batch_bytes:
        reader = reader.option("maxBytesPerTrigger", batch_bytes)
    path = table_path(data_dir, name)
    if is_directory(spark, path):
        return reader.parquet(path)
    # A table stored as one file: watch its folder for files of that name.
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(data_dir)


def is_directory(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is an existing folder."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(jpath) and fs.getFileStatus(jpath).isDirectory()
