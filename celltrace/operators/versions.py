"""A history that keeps all of its past states.

Each row carries the first and the last version that holds it; the last is null while it is current.
An upsert closes the rows it replaces and opens new ones, so a version costs what changed, not a copy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from celltrace.operators.history import KEYS, TRACE_COLUMNS, duplicate_keys


def first_version(history: DataFrame) -> DataFrame:
    """``history`` as version 0; rows held twice are held once."""
    return history.select(*TRACE_COLUMNS).distinct().select("*", F.lit(0).alias("FROM_VERSION"), F.lit(None).cast("int").alias("TO_VERSION"))


def next_version(versions: DataFrame, batch: DataFrame, version: int) -> DataFrame:
    """``versions`` after the upsert of ``batch`` as ``version``.

    The batch replaces all current rows that have one of its keys and adds its new keys. A row that it
    brings again unchanged stays open. A batch that holds a key twice is rejected whole.
    """
    if not duplicate_keys(batch).isEmpty():
        return versions
    new = batch.select(*KEYS, F.struct("LATITUDE", "LONGITUDE").alias("_new"))
    rows = versions.join(new, list(KEYS), "left")
    current, same = F.col("TO_VERSION").isNull(), F.struct("LATITUDE", "LONGITUDE").eqNullSafe(F.col("_new"))
    replaced = current & F.col("_new").isNotNull() & ~same
    kept = rows.select(*TRACE_COLUMNS, "FROM_VERSION", F.when(replaced, version - 1).otherwise(F.col("TO_VERSION")).alias("TO_VERSION"))
    held = versions.where(current).select(*KEYS, F.struct("LATITUDE", "LONGITUDE").alias("_held"))
    known = [new[k] == held[k] for k in KEYS] + [new["_new"].eqNullSafe(held["_held"])]
    added = new.join(held, known, "left_anti").select(*KEYS, "_new.LATITUDE", "_new.LONGITUDE", F.lit(version).alias("FROM_VERSION"), F.lit(None).cast("int").alias("TO_VERSION"))
    return kept.unionByName(added)


def as_of_version(versions: DataFrame, version: int) -> DataFrame:
    """The history as it was in ``version``."""
    held = (F.col("FROM_VERSION") <= version) & (F.col("TO_VERSION").isNull() | (F.col("TO_VERSION") >= version))
    return versions.where(held).select(*TRACE_COLUMNS)


#: The three states in full, compared with each other.
HISTORY_VERSIONS_SQL = """
with b1 as (select * from staged_trace where not exists (select 1 from staged_trace group by user_id, start_time_local having count(*) > 1)),
b2 as (select * from staged_trace_rerun where not exists (select 1 from staged_trace_rerun group by user_id, start_time_local having count(*) > 1)),
v0 as (select distinct user_id, start_time_local, latitude, longitude from trace_history),
v1 as (select * from v0 anti join b1 using (user_id, start_time_local) union all select user_id, start_time_local, latitude, longitude from b1),
v2 as (select * from v1 anti join b2 using (user_id, start_time_local) union all select user_id, start_time_local, latitude, longitude from b2),
states as (select *, 0 as v from v0 union all select *, 1 from v1 union all select *, 2 from v2),
runs as (select *, v - row_number() over (partition by user_id, start_time_local, latitude, longitude order by v) as run from states)
select user_id as USER_ID, start_time_local as START_TIME_LOCAL, latitude as LATITUDE, longitude as LONGITUDE,
       min(v)::int as FROM_VERSION, nullif(max(v), 2)::int as TO_VERSION
from runs group by user_id, start_time_local, latitude, longitude, run"""
