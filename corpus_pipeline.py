"""Prepare a text corpus for training: five stages from raw documents to token ids.

Every stage takes (spark, docs, data_dir), works on all documents that the stage before it
kept, and returns a DataFrame. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postpulse.llm.benchmark_leaks import drop_leaks
from postpulse.llm.byte_pairs import add_token_ids, read_ranks
from postpulse.llm.common import read, stored
from postpulse.llm.language_id import keep_known_languages
from postpulse.llm.near_duplicates import drop_near_duplicates
from postpulse.llm.personal_data import mask_personal_data


#: Rows that Python gets at once. Texts are long, so Spark's default of 10,000 of them
#: would fill much of an executor's memory.
BATCH_ROWS = 1_000


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop texts without letters or without a clear language.

    As the first stage it also sets the session to BATCH_ROWS for all of them.
    """
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_ROWS)
    return keep_known_languages(docs)


def one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group that shares 80% of its five-word shingles."""
    return drop_near_duplicates(docs)


def no_benchmarks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark table."""
    return drop_leaks(docs, read(spark, data_dir, "benchmark"))


def no_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Mask personal data in the texts."""
    return mask_personal_data(docs)


def token_ids(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Add the ids of each text under the vocabulary in TOKENIZER_DIR."""
    return add_token_ids(docs, read_ranks())


STAGES = [
    ("language", known_language),
    ("near duplicates", one_of_each),
    ("benchmarks", no_benchmarks),
    ("personal data", no_personal_data),
    ("tokens", token_ids),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``, each to the stored result before it."""
    docs = read(spark, data_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), "corpus-pipeline")
    return docs
