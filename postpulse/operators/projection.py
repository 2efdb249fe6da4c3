"""Columns computed once per row.

Catalyst pushes a filter below the projection that defines the columns it tests,
replacing each reference with the column's expression; a filter that tests one
expensive column several times (a parsed JSON value, a tokenized text) then
evaluates it several times per row. Producing the columns through a one-row
``inline`` (a generator, which filters cannot be pushed through) keeps them
computed exactly once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def compute_once(df: DataFrame, **columns: Column) -> DataFrame:
    """``df`` with ``columns`` added, each evaluated once per row whatever refers to it later.

    Only the new columns come out of the generator; the existing ones pass through
    it, so filters on them are still pushed below it and unused ones are pruned.
    """
    fields = [col.alias(name) for name, col in columns.items()]
    return df.select("*", F.inline(F.array(F.struct(*fields))))
