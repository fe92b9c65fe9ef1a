"""Readers for the Parquet tables of a source folder, always with declared schemas."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from celltrace.sources.feeds import FEED_SPECS, Feed, FeedSpec
from celltrace.sources.schemas import TABLE_SCHEMAS


def table_path(source_dir: str, name: str) -> str:
    return os.path.join(source_dir, f"{name}.parquet")


def read_table(spark: SparkSession, source_dir: str, name: str, schema: StructType | None = None) -> DataFrame:
    """Read one table of ``source_dir`` with its declared schema.

    A declared column that the files lack is an error; Spark would fill it with nulls.
    """
    schema, path = schema or TABLE_SCHEMAS[name], table_path(source_dir, name)
    present = {c.lower() for c in spark.read.parquet(path).columns}
    missing = [c for c in schema.fieldNames() if c.lower() not in present]
    if missing:
        raise ValueError(f"table {name} lacks the declared column(s) {', '.join(missing)}")
    return spark.read.schema(schema).parquet(path)


def read_feed(spark: SparkSession, source_dir: str, spec: FeedSpec) -> Feed:
    return Feed(
        spec=spec,
        facts=read_table(spark, source_dir, spec.facts),
        cells=read_table(spark, source_dir, spec.cells),
        subscribers=read_table(spark, source_dir, spec.subscribers),
    )


def read_feeds(spark: SparkSession, source_dir: str) -> list[Feed]:
    """The three feeds of a source folder, each with its own dimensions."""
    return [read_feed(spark, source_dir, spec) for spec in FEED_SPECS]


def read_history_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """The long-lived trace history table, renamed to the trace's column names."""
    df = read_table(spark, source_dir, "trace_history")
    return df.select(
        df.user_id.alias("USER_ID"),
        df.start_time_local.alias("START_TIME_LOCAL"),
        df.latitude.alias("LATITUDE"),
        df.longitude.alias("LONGITUDE"),
    )
