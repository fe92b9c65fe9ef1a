"""Staging exports: row counts from the write, caps of any size, clustering by user."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from celltrace.plans.export import stage, write_counted
from celltrace.sources.schemas import TRACE


def _made_up_trace(spark, n=500):
    # Made-up trace rows spread over 40 users.
    t0 = dt.datetime(2026, 3, 16)
    rows = [(i % 40, t0 + dt.timedelta(seconds=30 * i), 45.0 + (i % 7) * 0.1, None if i % 11 == 0 else 9.0) for i in range(n)]
    return spark.createDataFrame(rows, TRACE).repartition(5)


def test_row_count_comes_from_the_write(spark, scratch):
    df = _made_up_trace(spark)
    assert write_counted(df, f"{scratch}/out") == 500
    assert spark.read.parquet(f"{scratch}/out").count() == 500


@pytest.mark.parametrize("cap", [0, 1, 37, 499, 500, 10**14])
def test_cap_keeps_min_of_cap_and_rows_distinct_rows(spark, scratch, cap):
    df = _made_up_trace(spark)
    written = stage(df, f"{scratch}/staging", max_rows=cap)
    back = spark.read.schema(TRACE).parquet(f"{scratch}/staging")
    rows = [tuple(r) for r in back.collect()]
    assert written == len(rows) == min(cap, 500)
    assert len(set(rows)) == len(rows)
    assert set(rows) <= {tuple(r) for r in df.collect()}


def test_hash_clustering_puts_each_user_in_one_file(spark, scratch):
    write_counted(_made_up_trace(spark), f"{scratch}/out")
    files = (
        spark.read.parquet(f"{scratch}/out")
        .select("USER_ID", F.col("_metadata.file_path").alias("f"))
        .groupBy("USER_ID")
        .agg(F.count_distinct("f").alias("files"))
    )
    assert files.agg(F.max("files")).first()[0] == 1


def test_range_clustering_splits_a_heavy_user(spark, scratch):
    t0 = dt.datetime(2026, 3, 16)
    # Made-up rows: user 1 holds most of them.
    rows = [(1 if i % 4 else 2 + i % 9, t0 + dt.timedelta(seconds=i), 45.0, 9.0) for i in range(4000)]
    df = spark.createDataFrame(rows, TRACE)
    # At this size adaptive execution would merge all partitions into one; look at the split itself.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        write_counted(df, f"{scratch}/obs", method="range")
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    per_file = spark.read.parquet(f"{scratch}/obs").groupBy(F.col("_metadata.file_path")).count().collect()
    assert len(per_file) > 1 and max(r["count"] for r in per_file) < 3000
