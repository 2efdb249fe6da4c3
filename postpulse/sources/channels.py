"""Publish keyed messages to a topic or channel, or to files where no broker is reachable."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.sources.tables import is_directory


def publish(messages: DataFrame, key_col: str, value_col: str, target: str, fmt: str = "parquet",
            options: dict[str, str] | None = None, batch_id: int | None = None) -> None:
    """Send ``(key, value)`` string records to ``target``.

    ``fmt="kafka"`` writes to the topic named by ``target`` (brokers in ``options``
    as ``kafka.bootstrap.servers``); Spark's topic sink is at-least-once, so readers
    drop repeats by key. Any file format writes the records to the folder ``target``.

    A streaming job passes its ``batch_id``. Files then go to the batch's own folder
    ``batch_id=<n>`` below ``target``, and messages whose key that folder already holds are
    left out, so a batch that runs again after a failure adds only what was not published.
    Keys must be unique in a batch.
    """
    options = options or {}
    records = messages.select(F.col(key_col).cast("string").alias("key"), F.col(value_col).cast("string").alias("value"))
    if fmt == "kafka":
        records.write.format("kafka").options(**options).option("topic", target).save()
        return
    if batch_id is not None:
        target = f"{target.rstrip('/')}/batch_id={int(batch_id)}"
        if is_directory(messages.sparkSession, target):
            sent = messages.sparkSession.read.schema(records.schema).format(fmt).options(**options).load(target)
            records = records.join(sent, "key", "left_anti")
    records.write.mode("append").format(fmt).options(**options).save(target)
