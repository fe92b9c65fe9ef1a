"""Trace and observation exports over a source folder."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from celltrace.functions import pseudonym, time_window
from celltrace.operators import trace as trace_ops
from celltrace.operators.feeds import observations
from celltrace.operators.trace import trace
from celltrace.plans.export import stage, write_counted
from celltrace.plans.workspace import new_run_dir
from celltrace.sources.schemas import OBSERVATIONS, TRACE
from celltrace.sources.feeds import FEED_SPECS
from celltrace.sources.tables import read_feeds, read_table

log = logging.getLogger(__name__)


def run_trace_export(
    spark: SparkSession,
    source_dir: str,
    staging_dir: str,
    pick: str = "rarest",
    salt: str | None = None,
    boundary: str = "strict",
    max_rows: int | None = None,
    since: dt.datetime | str | None = None,
    until: dt.datetime | str | None = None,
) -> int:
    """Compute the trace from the feeds of ``source_dir`` (optionally of the whole-minute window
    [since, until) only), replace ``staging_dir`` with it and return the number of rows written."""
    feeds = read_feeds(spark, source_dir)
    window = time_window(since, until) if since is not None or until is not None else None
    rows = stage(trace(feeds, pick=pick, salt=salt, boundary=boundary, time_filter=window), staging_dir, max_rows=max_rows)
    log.info("staged %d trace rows to %s", rows, staging_dir)
    return rows


def trace_extract(spark: SparkSession, source_dir: str) -> DataFrame:
    """The weekly trace export, staged in a fresh shared folder and read back."""
    staging = f"{new_run_dir(spark, 'trace_extract')}/staging"
    run_trace_export(spark, source_dir, staging)
    return spark.read.schema(TRACE).parquet(staging)


def export_row_count(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows written by the staging export, counted during the write."""
    staging = f"{new_run_dir(spark, 'export_row_count')}/staging"
    rows = run_trace_export(spark, source_dir, staging)
    return spark.createDataFrame([(rows,)], "ROWS_WRITTEN bigint")


def export_row_cap(spark: SparkSession, source_dir: str, max_rows: int | None = None) -> DataFrame:
    """The staged trace under an optional row cap (none by default)."""
    staging = f"{new_run_dir(spark, 'export_row_cap')}/staging"
    run_trace_export(spark, source_dir, staging, max_rows=max_rows)
    return spark.read.schema(TRACE).parquet(staging)


def observation_extract(spark: SparkSession, source_dir: str) -> DataFrame:
    """The full-resolution observation export, clustered by user and read back."""
    out = f"{new_run_dir(spark, 'observation_extract')}/observations"
    rows = write_counted(observations(read_feeds(spark, source_dir)), out, method="range")
    log.info("wrote %d observations to %s", rows, out)
    return spark.read.schema(OBSERVATIONS).parquet(out)


def trace_modal(spark: SparkSession, source_dir: str) -> DataFrame:
    """The trace keeping the commonest location of each slot."""
    return trace(read_feeds(spark, source_dir), pick="modal")


def trace_floor_boundary(spark: SparkSession, source_dir: str) -> DataFrame:
    """The trace with half-open slots (second 30 starts the second slot)."""
    return trace(read_feeds(spark, source_dir), boundary="floor")


DEFAULT_SALT = "trace-salt-2026"


def salted_trace(spark: SparkSession, source_dir: str, salt: str = DEFAULT_SALT) -> DataFrame:
    """The trace with salted pseudonyms."""
    return trace(read_feeds(spark, source_dir), salt=salt)


def incremental_trace_window(
    spark: SparkSession,
    source_dir: str,
    since: dt.datetime | str = "2026-04-06 00:00:00",
    until: dt.datetime | str = "2026-04-13 00:00:00",
) -> DataFrame:
    """The trace of the slots in [since, until), reading only fact rows of that window.

    A slot never crosses a minute, so with whole-minute bounds the trace of the window's
    observations equals the window's rows of the full trace. The bound predicate reaches the
    Parquet scans of all three feeds.
    """
    return trace(read_feeds(spark, source_dir), time_filter=time_window(since, until))


def pseudonym_map(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each subscriber key of the three subscriber tables with its pseudonym."""
    keys = None
    for spec in FEED_SPECS:
        ids = read_table(spark, source_dir, spec.subscribers).select(F.col("mobsubs_id").alias("MOBSUBS_ID"))
        keys = ids if keys is None else keys.unionByName(ids)
    keys = keys.where(F.col("MOBSUBS_ID").isNotNull()).distinct()
    return keys.select("MOBSUBS_ID", pseudonym("MOBSUBS_ID").alias("USER_ID"))


def slotted_observations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every distinct observation with its time replaced by its slot start."""
    return trace_ops.slotted_observations(read_feeds(spark, source_dir))


def location_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Observations per user, slot and location."""
    return trace_ops.location_counts(read_feeds(spark, source_dir))


def location_rank(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every location of each user's slot ranked from rarest to commonest."""
    return trace_ops.rank_locations(trace_ops.location_counts(read_feeds(spark, source_dir)))


# --- DuckDB statements of the same results -------------------------------------------------

INCREMENTAL_TRACE_WINDOW_SQL = f"""
select * from ({trace_ops.TRACE_SQL}) t
where START_TIME_LOCAL >= timestamp '2026-04-06 00:00:00' and START_TIME_LOCAL < timestamp '2026-04-13 00:00:00'"""

PSEUDONYM_MAP_SQL = """
select MOBSUBS_ID, ('0x' || substr(sha256(MOBSUBS_ID::varchar), 1, 15))::bigint as USER_ID
from (select mobsubs_id as MOBSUBS_ID from subscribers_2g
      union select mobsubs_id from subscribers_3g
      union select mobsubs_id from subscribers_up) s
where MOBSUBS_ID is not null"""

SALTED_TRACE_SQL = trace_ops.trace_sql(DEFAULT_SALT)
