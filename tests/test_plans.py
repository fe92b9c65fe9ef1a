"""Plan shape: no Python evaluation or cartesian product, one shuffle for the trace core, and
filters that reach the Parquet scans."""

import os

from celltrace.operators.trace import trace
from celltrace.plans import extracts
from celltrace.sources.tables import read_feeds


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_trace_plan_has_no_python_or_cartesian(spark, data_dir):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(trace(read_feeds(spark, os.path.join(data_dir, "sf0.001"))))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert "Python" not in plan and "Cartesian" not in plan and "BroadcastNestedLoop" not in plan
    # The distinct, the count and the rank share one hash partitioning on (user, slot).
    exchanges = [line for line in plan.splitlines() if "Exchange hashpartitioning(USER_ID" in line]
    assert len(exchanges) == 1


def test_trace_holds_one_sort_and_no_hash_table_after_its_shuffle(spark, data_dir):
    plan = _plan(trace(read_feeds(spark, os.path.join(data_dir, "sf0.001"))))
    after = plan.split("Exchange hashpartitioning(USER_ID")[0]
    assert after.count("+- Sort [") == 1 and "HashAggregate" not in after


def test_window_bounds_reach_the_scan(spark, data_dir):
    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")
    df = extracts.incremental_trace_window(spark, os.path.join(data_dir, "sf0.001"))
    scans = [line for line in _plan(df).splitlines() if "FileScan" in line and "start_time_local" in line]
    assert len(scans) == 3
    for line in scans:
        pushed = line.split("PushedFilters: ")[1]
        assert "GreaterThanOrEqual(start_time_local" in pushed and "LessThan(start_time_local" in pushed


def test_window_bounds_must_be_whole_minutes(spark, data_dir):
    import pytest

    src = os.path.join(data_dir, "sf0.001")
    with pytest.raises(ValueError):
        extracts.incremental_trace_window(spark, src, since="2026-04-06 00:00:30")
    with pytest.raises(ValueError):
        extracts.incremental_trace_window(spark, src, until="2026-04-13 00:00:00.000001")
    with pytest.raises(ValueError):
        extracts.incremental_trace_window(spark, src, since="2026-04-13 00:00:00", until="2026-04-06 00:00:00")
