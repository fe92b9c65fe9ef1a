"""Streaming jobs over made-up arrivals: after a stop and a resume the sinks equal the batch results."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from celltrace.operators.feeds import observations
from celltrace.operators.quality import first_deliveries
from celltrace.operators.trace import trace
from celltrace.sources.feeds import FEED_SPECS, Feed
from celltrace.sources.schemas import TABLE_SCHEMAS
from celltrace.streaming import jobs
from celltrace.streaming.sources import read_feed_streams

T0 = dt.datetime(2026, 3, 16, 8, 0, 0)


def _facts(spec, rows):
    out = []
    for rid, sub, cell, sec, loaded_h in rows:
        t = None if sec is None else T0 + dt.timedelta(seconds=sec)
        loaded = T0 + dt.timedelta(hours=loaded_h)
        if spec.facts == "up_sessions":
            out.append((rid, sub, cell, t, 1, None, 10, 20, loaded, "internet"))
        else:
            out.append((rid, sub, cell, t, 1, None, loaded))
    return out


# Made-up arrivals: (record, subscriber, cell, seconds after T0, load hour). The second arrival
# holds a late record that changes a slot's rarest location, a repeat and a re-delivery.
FIRST = [(1, 1, 1, 5, 1), (2, 1, 1, 10, 1), (3, 1, 2, 12, 1), (4, 2, 1, 40, 1), (5, 3, 2, 70, 1)]
SECOND = [(6, 1, 2, 20, 30), (7, 1, 3, 25, 30), (1, 1, 1, 5, 31), (4, 2, 1, 40, 1), (8, 2, None, 50, 31), (9, 4, 1, 80, 32)]
CELLS = [(1, 45.0, 9.0), (2, 45.5, 9.5), (3, 46.0, None)]


@pytest.fixture()
def landing(spark, scratch):
    dims = f"{scratch}/dims"
    for spec in FEED_SPECS:
        spark.createDataFrame([(c, la, lo, c, "c", 0) for c, la, lo in CELLS], TABLE_SCHEMAS[spec.cells]).write.parquet(
            f"{dims}/{spec.cells}.parquet"
        )
        spark.createDataFrame(
            [(s, f"{s:015d}", "prepaid", dt.date(2020, 1, 1), T0) for s in (1, 2, 3)], TABLE_SCHEMAS[spec.subscribers]
        ).write.parquet(f"{dims}/{spec.subscribers}.parquet")
    return scratch, dims


def _arrive(spark, root, rows):
    for spec in FEED_SPECS:
        spark.createDataFrame(_facts(spec, rows), TABLE_SCHEMAS[spec.facts]).coalesce(1).write.mode("append").parquet(
            f"{root}/landing/{spec.facts}"
        )


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_stream_results_survive_restart(spark, landing):
    root, dims = landing
    starts = {
        "trace": lambda f: jobs.trace_stream(f, f"{root}/trace", f"{root}/cp_trace"),
        "obs": lambda f: jobs.observation_dedup(f, f"{root}/obs", f"{root}/cp_obs"),
        "first": lambda f: jobs.first_deliveries(f, f"{root}/first", f"{root}/cp_first"),
        "load": lambda f: jobs.cell_hour_load(f, f"{root}/load", f"{root}/cp_load"),
    }
    for arrival in (FIRST, SECOND):
        _arrive(spark, root, arrival)
        for start in starts.values():
            jobs.run(start(read_feed_streams(spark, f"{root}/landing", dims)))
    batch = [
        Feed(spec, spark.read.schema(TABLE_SCHEMAS[spec.facts]).parquet(f"{root}/landing/{spec.facts}"),
             spark.read.parquet(f"{dims}/{spec.cells}.parquet"), spark.read.parquet(f"{dims}/{spec.subscribers}.parquet"))
        for spec in FEED_SPECS
    ]
    assert _rows(jobs.read_trace(spark, f"{root}/trace")) == _rows(trace(batch))
    assert _rows(jobs.read_observations(spark, f"{root}/obs")) == _rows(observations(batch))
    assert _rows(jobs.read_first_deliveries(spark, f"{root}/first")) == _rows(first_deliveries(batch))
    from celltrace.operators.feeds import all_records
    from celltrace.functions import hour_start

    want = (
        all_records(batch)
        .where(F.col("CELL_KEY").isNotNull() & F.col("START_TIME_LOCAL").isNotNull())
        .groupBy("FEED", "CELL_KEY", hour_start("START_TIME_LOCAL").alias("HOUR_START"))
        .agg(F.count_distinct("RECORD_ID").alias("RECORDS"))
    )
    assert _rows(jobs.read_cell_hour_load(spark, f"{root}/load")) == _rows(want)
    # The late record moved subscriber 1's first slot from cell 2 to the rarer cell 3.
    late = [r for r in jobs.read_trace(spark, f"{root}/trace").collect() if r.START_TIME_LOCAL == T0]
    assert {(r.LATITUDE, r.LONGITUDE) for r in late} == {(46.0, None)}


def test_stream_state_is_built_in_and_on_disk(spark, landing):
    """Slots are picked without a Python call per slot, and state doesn't have to fit in memory."""
    root, dims = landing
    _arrive(spark, root, FIRST)
    feeds = read_feed_streams(spark, f"{root}/landing", dims)
    assert "InPandas" not in jobs.slot_picks(feeds)._jdf.queryExecution().logical().toString()
    before = spark.conf.get("spark.sql.streaming.stateStore.providerClass")
    jobs.run(jobs.trace_stream(feeds, f"{root}/trace", f"{root}/cp", state_partitions=2))
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass") == before
    state = [f for _, _, files in os.walk(f"{root}/cp/state") for f in files]
    assert any(f.endswith(".changelog") for f in state) and not any(f.endswith(".delta") for f in state)


def test_stream_state_is_not_counted(spark, landing):
    """A count of the state's rows costs another lookup for every row written to it."""
    root, dims = landing
    _arrive(spark, root, FIRST)
    query = jobs.trace_stream(read_feed_streams(spark, f"{root}/landing", dims, work_dir=f"{root}/work"), f"{root}/trace", f"{root}/cp", state_partitions=2)
    jobs.run(query)
    assert jobs.read_trace(spark, f"{root}/trace").count() == 3
    assert all(p["stateOperators"][0]["numRowsTotal"] == 0 for p in query.recentProgress)
