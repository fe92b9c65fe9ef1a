"""History jobs over a source folder: the history table there is the starting history."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from celltrace.functions import time_window
from celltrace.operators import history as hist
from celltrace.operators import versions
from celltrace.operators.trace import trace
from celltrace.plans.export import stage
from celltrace.plans.history_store import HistoryStore, write_partitioned
from celltrace.plans.refresh import refresh
from celltrace.plans.workspace import new_run_dir
from celltrace.sources.schemas import PARTITIONED_TRACE, TRACE, TRACE_HISTORY
from celltrace.sources.tables import read_feeds, read_history_table, read_table

# The feed week that overlaps the history table: the batch of the weekly upsert.
UPSERT_WEEK = (dt.datetime(2026, 3, 16), dt.datetime(2026, 3, 23))


def _staged_trace(spark: SparkSession, source_dir: str, run: str, window=None) -> DataFrame:
    """Stage the trace (optionally of a time window) under ``run`` and read it back."""
    staging = f"{run}/staging"
    tf = time_window(*window) if window else None
    stage(trace(read_feeds(spark, source_dir), time_filter=tf), staging)
    return spark.read.schema(TRACE).parquet(staging)


def import_history(spark: SparkSession, source_dir: str, root: str) -> HistoryStore:
    """Load the unpartitioned history table of ``source_dir`` into a date-partitioned store."""
    store = HistoryStore(spark, root)
    store.first_load(read_history_table(spark, source_dir))
    return store


def history_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    """History upserted with the trace of the week that overlaps it."""
    run = new_run_dir(spark, "history_upsert")
    batch = _staged_trace(spark, source_dir, run, UPSERT_WEEK)
    hist.require_unique_keys(batch)
    return hist.upsert(read_history_table(spark, source_dir), batch)


def history_append_all(spark: SparkSession, source_dir: str) -> DataFrame:
    """History followed by the whole trace, every row kept."""
    trace_rows = trace(read_feeds(spark, source_dir))
    return hist.append_all(read_history_table(spark, source_dir), trace_rows)


def history_append_distinct(spark: SparkSession, source_dir: str, partition_by: str = "SLOT_DATE") -> DataFrame:
    """History and the whole trace appended without repeated rows, written to a new folder
    partitioned by ``partition_by`` (the old history is not touched) and read back."""
    run = new_run_dir(spark, "history_append_distinct")
    batch = _staged_trace(spark, source_dir, run)
    out = f"{run}/history_next"
    write_partitioned(hist.append_distinct(read_history_table(spark, source_dir), batch), out, partition_by)
    return spark.read.schema(PARTITIONED_TRACE).option("basePath", out).parquet(out).drop("SLOT_DATE")


def history_first_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """The whole trace loaded as a new history where none exists."""
    run = new_run_dir(spark, "history_first_load")
    batch = _staged_trace(spark, source_dir, run)
    store = HistoryStore(spark, f"{run}/history")
    store.first_load(batch)
    return store.read_trace()


def trace_snapshot_diff(spark: SparkSession, source_dir: str) -> DataFrame:
    """What a rerun changed in a staged weekly trace, key by key, before it reaches the history."""
    old, new = (read_table(spark, source_dir, t, TRACE_HISTORY) for t in ("staged_trace", "staged_trace_rerun"))
    return hist.snapshot_diff(old.toDF(*TRACE.fieldNames()), new.toDF(*TRACE.fieldNames()))


def history_preview(spark: SparkSession, source_dir: str, n: int = 10) -> DataFrame:
    """Ten rows of the history table."""
    return hist.preview(read_history_table(spark, source_dir), n)


def history_partitioned_write(spark: SparkSession, source_dir: str) -> DataFrame:
    """The history table written with one folder per slot date and read back from the root."""
    run = new_run_dir(spark, "history_partitioned_write")
    store = import_history(spark, source_dir, f"{run}/history")
    return store.read()


def run_history_refresh(spark: SparkSession, source_dir: str, run: str) -> HistoryStore:
    """The weekly refresh with the history table of ``source_dir`` as the existing history."""
    store = HistoryStore(spark, f"{run}/history")
    if not store.exists():
        import_history(spark, source_dir, store.root)
    refresh(spark, read_feeds(spark, source_dir), store.root, f"{run}/staging")
    return store


def history_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """The new history after one weekly refresh."""
    run = new_run_dir(spark, "history_refresh")
    return run_history_refresh(spark, source_dir, run).read_trace()


def merge_key_match(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every merge key of the history and the overlapping week's trace, classified."""
    run = new_run_dir(spark, "merge_key_match")
    batch = _staged_trace(spark, source_dir, run, UPSERT_WEEK)
    return hist.merge_key_match(read_history_table(spark, source_dir), batch)


def history_key_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """History keys held by more than one row."""
    return hist.key_duplicates(read_history_table(spark, source_dir))


def weekly_history_growth(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows per slot week before and after the weekly refresh."""
    run = new_run_dir(spark, "weekly_history_growth")
    after = run_history_refresh(spark, source_dir, run).read_trace()
    return hist.weekly_growth(read_history_table(spark, source_dir), after)


def history_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    """The history with the versions that hold each row, after the upserts of two staged weeks.

    Each version is written to a table of its own; ``operators.versions.as_of_version`` gives back any.
    """
    run = new_run_dir(spark, "history_versions")
    table = versions.first_version(read_history_table(spark, source_dir))
    for version, name in enumerate(("staged_trace", "staged_trace_rerun"), 1):
        table.write.parquet(f"{run}/version-{version - 1}")
        batch = read_table(spark, source_dir, name, TRACE_HISTORY).toDF(*TRACE.fieldNames())
        table = versions.next_version(spark.read.schema(table.schema).parquet(f"{run}/version-{version - 1}"), batch, version)
    table.write.parquet(f"{run}/version-{version}")
    return spark.read.schema(table.schema).parquet(f"{run}/version-{version}")


# --- DuckDB statements of the same results -------------------------------------------------

def _upsert_sql(batch_sql: str) -> str:
    return f"""
with b as ({batch_sql})
select user_id as USER_ID, start_time_local as START_TIME_LOCAL, latitude as LATITUDE, longitude as LONGITUDE
from trace_history h
where not exists (select 1 from b where b.USER_ID = h.user_id and b.START_TIME_LOCAL = h.start_time_local)
union all
select * from b"""


def _week_sql(trace_sql: str) -> str:
    lo, hi = (t.isoformat(sep=" ") for t in UPSERT_WEEK)
    return f"select * from ({trace_sql}) t where START_TIME_LOCAL >= timestamp '{lo}' and START_TIME_LOCAL < timestamp '{hi}'"


HISTORY_SQL = "select user_id as USER_ID, start_time_local as START_TIME_LOCAL, latitude as LATITUDE, longitude as LONGITUDE from trace_history"


def history_upsert_sql(trace_sql: str) -> str:
    return _upsert_sql(_week_sql(trace_sql))


def history_refresh_sql(trace_sql: str) -> str:
    return _upsert_sql(trace_sql)


def history_append_all_sql(trace_sql: str) -> str:
    return f"{HISTORY_SQL} union all select * from ({trace_sql}) t"


def history_append_distinct_sql(trace_sql: str) -> str:
    return f"{HISTORY_SQL} union select * from ({trace_sql}) t"


HISTORY_PARTITIONED_WRITE_SQL = f"select *, cast(START_TIME_LOCAL as date) as SLOT_DATE from ({HISTORY_SQL}) h"

HISTORY_KEY_DUPLICATES_SQL = """
select user_id as USER_ID, start_time_local as START_TIME_LOCAL, count(*) as ROWS,
       count(distinct coalesce(cast(latitude as varchar), 'null') || '|' || coalesce(cast(longitude as varchar), 'null')) as POSITIONS
from trace_history
where user_id is not null and start_time_local is not null
group by user_id, start_time_local
having count(*) > 1"""


def merge_key_match_sql(trace_sql: str) -> str:
    return f"""
with b as ({_week_sql(trace_sql)}),
h as (select * from trace_history where user_id is not null and start_time_local is not null),
j as (
  select coalesce(h.user_id, b.USER_ID) as USER_ID, coalesce(h.start_time_local, b.START_TIME_LOCAL) as START_TIME_LOCAL,
         h.user_id is not null as in_h, b.USER_ID is not null as in_b,
         (h.latitude is not distinct from b.LATITUDE and h.longitude is not distinct from b.LONGITUDE) as same
  from h full outer join b on h.user_id = b.USER_ID and h.start_time_local = b.START_TIME_LOCAL
)
select USER_ID, START_TIME_LOCAL,
       case when not bool_or(in_h) then 'new' when not bool_or(in_b) then 'untouched'
            when bool_and(same) then 'identical' else 'changed' end as STATUS,
       count(*) filter (where in_h) as H_ROWS
from j group by USER_ID, START_TIME_LOCAL"""


def weekly_history_growth_sql(trace_sql: str) -> str:
    return f"""
with before as (select date_trunc('week', START_TIME_LOCAL)::timestamp as WEEK_START, count(*) as n
                from ({HISTORY_SQL}) h group by 1),
after as (select date_trunc('week', START_TIME_LOCAL)::timestamp as WEEK_START, count(*) as n, count(distinct USER_ID) as u
          from ({history_refresh_sql(trace_sql)}) a group by 1)
select coalesce(before.WEEK_START, after.WEEK_START) as WEEK_START,
       coalesce(before.n, 0) as ROWS_BEFORE, coalesce(after.n, 0) as ROWS_AFTER, coalesce(after.u, 0) as USERS_AFTER
from before full outer join after on before.WEEK_START = after.WEEK_START"""


LATE_CUTOFF = dt.datetime(2026, 4, 6)


def late_arrival_trace_revisions(spark: SparkSession, source_dir: str, cutoff: dt.datetime = LATE_CUTOFF) -> DataFrame:
    """Slots before ``cutoff`` that records loaded at or after it revised or added.

    The trace of the rows loaded before the cutoff is compared with the trace of all rows, both
    restricted to slots before the cutoff: the result is what late records changed in slots an
    extraction at the cutoff had already published, which tells how far back a weekly run must
    look. Rows of slots after the cutoff are not read by the comparison at all."""
    from dataclasses import replace

    from pyspark.sql import functions as F

    feeds = read_feeds(spark, source_dir)
    bound = F.lit(cutoff).cast("timestamp_ntz")
    before = F.col("start_time_local") < bound
    earlier = [replace(f, facts=f.facts.where(F.col("loaded_at") < bound)) for f in feeds]
    return hist.trace_diff(trace(earlier, time_filter=before), trace(feeds, time_filter=before))


def late_arrival_trace_revisions_sql(trace_sql: str, cutoff: dt.datetime = LATE_CUTOFF) -> str:
    bound = f"timestamp '{cutoff.isoformat(sep=' ')}'"
    early = trace_sql
    for table in ("tdr_2g", "tdr_3g", "up_sessions"):
        early = early.replace(f"from {table} f", f"from (select * from {table} where loaded_at < {bound}) f")
    return f"""
with o as (select * from ({early}) e where START_TIME_LOCAL < {bound}),
n as (select * from ({trace_sql}) a where START_TIME_LOCAL < {bound})
select coalesce(o.USER_ID, n.USER_ID) as USER_ID, coalesce(o.START_TIME_LOCAL, n.START_TIME_LOCAL) as START_TIME_LOCAL,
       case when o.USER_ID is null then 'added' when n.USER_ID is null then 'removed' else 'revised' end as STATUS,
       o.LATITUDE as OLD_LATITUDE, o.LONGITUDE as OLD_LONGITUDE, n.LATITUDE as NEW_LATITUDE, n.LONGITUDE as NEW_LONGITUDE
from o full outer join n on o.USER_ID = n.USER_ID and o.START_TIME_LOCAL = n.START_TIME_LOCAL
where o.USER_ID is null or n.USER_ID is null
   or not (o.LATITUDE is not distinct from n.LATITUDE and o.LONGITUDE is not distinct from n.LONGITUDE)"""

HISTORY_VERSIONS_SQL = versions.HISTORY_VERSIONS_SQL
