"""The command-line runner lists the queries and runs one."""

from __future__ import annotations

import os

from postpulse import cli


def test_runs_a_query_into_a_folder(spark, data_root, scratch_dir):
    out = os.path.join(scratch_dir, "trailing_rate")
    cli.main(["trailing_rate", os.path.join(data_root, "sf0.001"), "--out", out])
    assert spark.read.parquet(out).columns == ["as_of", "total", "avg"]
