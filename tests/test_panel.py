"""Clean and hourly traces, snapshot differences and other cases written by hand; all rows are made up."""

import dataclasses
import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from celltrace.operators import history as hist
from celltrace.operators.colocation import connected_components
from celltrace.operators.feeds import conform
from celltrace.operators.quality import feed_quality
from celltrace.operators.sessions import bursts
from celltrace.operators.watermark import dropped_by_watermark
from celltrace.plans import history_jobs
from celltrace.plans.history_store import HistoryStore, write_partitioned
from celltrace.sources.schemas import TRACE
from celltrace.sources.tables import read_history_table, read_table
from tests.builders import feed_tables
from tests.test_skew import CELLS, TAGS, _hot_feeds


def at(hour, minute=0, second=0, day=1):
    return dt.datetime(2024, 1, day, hour, minute, second)


def trace(spark, rows):
    return spark.createDataFrame(rows, TRACE)


def test_snapshot_diff_names_the_first_status_that_applies(spark):
    a, b = (45.0, 9.0), (46.0, None)
    old = trace(spark, [(1, at(8), *a), (2, at(8), *a), (3, at(8), *b), (4, at(8), *b), (4, at(8), *a)])
    new = trace(spark, [(1, at(8), *b), (3, at(8), *b), (5, at(8), *a)])
    got = sorted(tuple(r)[:1] + tuple(r)[2:] for r in hist.snapshot_diff(old, new).collect())
    none = (None, None)
    assert got == [(1, "changed", *a, *b), (2, "removed", *a, *none), (4, "repeated", *a, *none), (5, "added", *none, *a)]


def test_equal_times_share_a_burst(spark):
    rows = [(1, at(8)), (1, at(8, 40)), (1, at(8, 40)), (1, at(8, 40)), (1, at(9, 10))]
    got = sorted((r.SESSION_START, r.RECORDS) for r in bursts(spark.createDataFrame(rows, "k bigint, t timestamp_ntz"), "k", "t").collect())
    assert got == [(at(8), 1), (at(8, 40), 4)]


def test_missing_source_column_is_an_error(spark, scratch):
    spark.createDataFrame([(1, 2)], "cell_id bigint, latitude_deg bigint").write.parquet(f"{scratch}/cells_2g.parquet")
    with pytest.raises(ValueError, match="cells_2g.*latitude"):
        read_table(spark, scratch, "cells_2g")


def test_preview_shows_rows_of_the_history(spark, data_dir):
    source = os.path.join(data_dir, "sf0.001")
    shown = history_jobs.history_preview(spark, source)
    assert shown.count() == 10
    assert shown.exceptAll(read_history_table(spark, source)).count() == 0


def test_reader_sees_every_date_between_the_two_renames(spark, scratch):
    store = HistoryStore(spark, f"{scratch}/history")
    store.first_load(trace(spark, [(1, at(8), 45.0, 9.0), (2, at(8, day=2), 45.0, 9.0)]))
    pending = store.begin_replace(trace(spark, [(1, at(8), 46.0, 9.0)]))
    pending.start()
    pending.move_aside(pending.parts()[0])
    assert store.read_trace().count() == 2
    pending.move_in(pending.parts()[0])
    assert sorted(r.LATITUDE for r in store.read_trace().collect()) == [45.0, 46.0]


def test_files_per_date_do_not_grow_with_the_shuffle(spark, scratch):
    rows = spark.range(2000).select(F.col("id").alias("USER_ID"), F.lit(at(8)).cast("timestamp_ntz").alias("START_TIME_LOCAL"), F.lit(1.0).alias("LATITUDE"), F.lit(1.0).alias("LONGITUDE"))
    write_partitioned(rows, f"{scratch}/h", files=3)
    assert spark.read.parquet(f"{scratch}/h").select(F.input_file_name()).distinct().count() <= 3
    with pytest.raises(ValueError):
        write_partitioned(rows, f"{scratch}/other", partition_by="COUNTRY")


def test_empty_feed_has_its_quality_row(spark):
    feeds = feed_tables(spark, {TAGS[0]: [(1, 1, 1, 0, 1)]}, {t: CELLS for t in TAGS}, {t: [1] for t in TAGS})
    assert {r.FEED: (r.ROWS, r.OBSERVATIONS) for r in feed_quality(feeds).collect()} == {TAGS[0]: (1, 1), TAGS[1]: (0, 0), TAGS[2]: (0, 0)}


def test_nothing_is_dropped_before_every_feed_has_delivered(spark):
    facts = {TAGS[0]: [(1, 1, 1, 0, 1), (2, 1, 1, -90_000, 1)], TAGS[1]: [(3, 1, 1, 0, 1)]}
    feeds = feed_tables(spark, facts, {t: CELLS for t in TAGS}, {t: [1] for t in TAGS})
    assert dropped_by_watermark(feeds).count() == 0


def test_hot_subscriber_join_is_split(spark):
    names = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k", "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {k: spark.conf.get(k, None) for k in names}
    for k, v in names.items():
        spark.conf.set(k, v)
    try:
        feed = _hot_feeds(spark)[2]
        df = conform(dataclasses.replace(feed, facts=feed.facts.repartition(8)))
        df.collect()
        assert "skew=true" in df._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def test_long_chain_is_one_component(spark):
    edges = spark.range(200).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    assert {r.COMPONENT_ID for r in connected_components(edges).collect()} == {0}


def test_clean_trace_of_empty_feeds(spark, scratch):
    from celltrace.plans.analytics import clean_trace
    from celltrace.sources.schemas import TABLE_SCHEMAS, TRACE

    for table, schema in TABLE_SCHEMAS.items():
        spark.createDataFrame([], schema).write.parquet(f"{scratch}/{table}.parquet")
    empty = clean_trace(spark, scratch)
    assert empty.columns == TRACE.fieldNames() and empty.count() == 0
