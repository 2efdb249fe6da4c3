"""Tables written as whole new versions, so readers never see a half-written table.

Each write goes to a new ``version=<n>`` folder below the table's root; Spark's
file commit protocol only marks a folder complete (``_SUCCESS``) once every task
has committed, and readers take the newest complete folder. Writing the same
rows again produces an equal newer version, so a replayed write changes nothing.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def complete_versions(spark: SparkSession, root: str) -> list[int]:
    """Version numbers under ``root`` whose write finished, oldest first."""
    fs, jroot = _fs(spark, root)
    if not fs.exists(jroot):
        return []
    found = []
    for status in fs.listStatus(jroot):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("version="):
            if fs.exists(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                found.append(int(name.split("=", 1)[1]))
    return sorted(found)


def write_version(df: DataFrame, root: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as a new version of the table at ``root``; returns its folder."""
    spark = df.sparkSession
    versions = complete_versions(spark, root)
    version = max(versions[-1] + 1 if versions else 0, int(time.time() * 1000))
    path = f"{root.rstrip('/')}/version={version}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def read_latest(spark: SparkSession, root: str, schema=None) -> DataFrame:
    """The newest complete version of the table at ``root``."""
    versions = complete_versions(spark, root)
    if not versions:
        raise FileNotFoundError(f"no complete version under {root}")
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(f"{root.rstrip('/')}/version={versions[-1]}")
