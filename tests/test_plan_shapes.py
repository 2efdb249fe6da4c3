"""Physical plans stay JVM-side and never pair rows blindly."""

from __future__ import annotations

import contextlib
import io
import os

import pytest

from postpulse.plans import dashboard, feed, topic, trailing

BATCH_QUERIES = [
    getattr(mod, name)
    for mod in (topic, trailing, feed, dashboard)
    for name in sorted(vars(mod))
    if not name.startswith("_") and callable(getattr(mod, name)) and getattr(getattr(mod, name), "__module__", "") == mod.__name__
    and name.upper() + "_SQL" in vars(mod)
]

FORBIDDEN = ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("query", BATCH_QUERIES, ids=lambda q: q.__name__)
def test_plan_has_no_python_or_blind_pairs(spark, data_root, query):
    plan = _plan(query(spark, os.path.join(data_root, "sf0.001")))
    for word in FORBIDDEN:
        assert word not in plan, word


def test_topic_scan_reads_only_needed_columns(spark, data_root):
    plan = _plan(topic.count_per_second(spark, os.path.join(data_root, "sf0.001")))
    assert "ReadSchema: struct<value:string>" in plan
    assert "statusText" not in plan


def test_append_times_reach_the_topic_scan(spark, data_root):
    plan = _plan(trailing.trailing_mentions_processing(spark, os.path.join(data_root, "sf0.001")))
    assert "GreaterThanOrEqual(timestamp," in plan and "LessThan(timestamp," in plan


def test_dashboard_messages_are_parsed_once(spark, data_root):
    df = dashboard.unpack_snapshot_messages(spark, os.path.join(data_root, "sf0.001"))
    assert df._jdf.queryExecution().optimizedPlan().toString().count("parse_json") <= 1


def test_field_types_are_found_in_a_projection(spark, data_root):
    df = topic.decode_posts(spark, os.path.join(data_root, "sf0.001"))
    generators = [x for x in df._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Generate inline" in x]
    assert generators and "variant_get" not in generators[0]
