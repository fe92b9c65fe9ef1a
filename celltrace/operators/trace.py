"""The 30-second location trace.

Observation times are cut into 30-second slots, observations are counted per user, slot and
location (cells at the same coordinates count together, across feeds), and one location is kept
per user and slot. By default the kept location is the rarest one in the slot; ``pick="modal"``
keeps the commonest. Ties go to the smaller latitude, then the smaller longitude, null last.

Plan shape: the union of usable feed rows is hash-partitioned once on (user, slot) and sorted once
by user, slot, location and the rest. The deduplication, the count per location and the pick within
the slot all read rows in that order, so a task holds one sort, which can spill, and no hash table.
Partitioning on the slot as well as the user keeps a single very busy subscriber spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from celltrace.functions import time_slot
from celltrace.operators.feeds import OBSERVATIONS_SQL, feed_observations, observations_sql
from celltrace.sources.feeds import Feed

PICKS = ("rarest", "modal")
TRACE_COLUMNS = ("USER_ID", "START_TIME_LOCAL", "LATITUDE", "LONGITUDE")
LOCATION = ("LATITUDE", "LONGITUDE")


def slotted(obs: DataFrame, boundary: str = "strict") -> DataFrame:
    """Replace each observation's time by the start of its slot; every row is kept."""
    return obs.withColumn("START_TIME_LOCAL", time_slot("START_TIME_LOCAL", boundary))


def _clustered_slotted_observations(
    feeds: Iterable[Feed], salt: str | None, boundary: str, time_filter: Column | None
) -> DataFrame:
    """Distinct observations with a SLOT column, hash-partitioned on (USER_ID, SLOT) and sorted by slot and location."""
    rows = feed_observations(feeds, salt, time_filter).withColumn("SLOT", time_slot("START_TIME_LOCAL", boundary))
    same = Window.partitionBy("USER_ID", "SLOT", *LOCATION, "START_TIME_LOCAL", "TRANSACTION_TYPE", "TYPE").orderBy("TYPE")
    return rows.repartition("USER_ID", "SLOT").withColumn("_copy", F.row_number().over(same)).where("_copy = 1").drop("_copy")


def slotted_observations(
    feeds: Iterable[Feed], salt: str | None = None, boundary: str = "strict", time_filter: Column | None = None
) -> DataFrame:
    """Every distinct observation with its time replaced by its slot start (rows not merged)."""
    obs = _clustered_slotted_observations(feeds, salt, boundary, time_filter)
    return obs.select("USER_ID", F.col("SLOT").alias("START_TIME_LOCAL"), *LOCATION, "TRANSACTION_TYPE", "TYPE")


def location_counts_from_observations(obs: DataFrame, boundary: str = "strict") -> DataFrame:
    """Count distinct observations per (USER_ID, slot, LATITUDE, LONGITUDE) as N."""
    s = slotted(obs, boundary)
    return s.groupBy("USER_ID", "START_TIME_LOCAL", *LOCATION).agg(F.count(F.lit(1)).alias("N"))


def location_counts(
    feeds: Iterable[Feed],
    salt: str | None = None,
    boundary: str = "strict",
    time_filter: Column | None = None,
) -> DataFrame:
    """Observations per user, slot and location, from the feeds, in one shuffle."""
    obs = _clustered_slotted_observations(feeds, salt, boundary, time_filter)
    return (
        obs.groupBy("USER_ID", "SLOT", *LOCATION)
        .agg(F.count(F.lit(1)).alias("N"))
        .withColumnRenamed("SLOT", "START_TIME_LOCAL")
    )


def _slot_order(pick: str) -> list[Column]:
    if pick not in PICKS:
        raise ValueError(f"pick must be one of {PICKS}, got {pick!r}")
    n = F.col("N").asc() if pick == "rarest" else F.col("N").desc()
    return [n, F.col("LATITUDE").asc(), F.col("LONGITUDE").asc_nulls_last()]


def rank_locations(counts: DataFrame, pick: str = "rarest") -> DataFrame:
    """Number the locations of each (user, slot) 1, 2, ... in the order the trace picks from."""
    w = Window.partitionBy("USER_ID", "START_TIME_LOCAL").orderBy(*_slot_order(pick))
    return counts.withColumn("RANK", F.row_number().over(w))


def pick_location(counts: DataFrame, pick: str = "rarest") -> DataFrame:
    """Keep the first-ranked location of each (user, slot); Spark plans it as a group limit."""
    return rank_locations(counts, pick).where(F.col("RANK") == 1).select(*TRACE_COLUMNS)


def trace(
    feeds: Iterable[Feed],
    pick: str = "rarest",
    salt: str | None = None,
    boundary: str = "strict",
    time_filter: Column | None = None,
) -> DataFrame:
    """One location per pseudonymous user and 30-second slot."""
    if pick not in PICKS:
        raise ValueError(f"pick must be one of {PICKS}, got {pick!r}")
    obs = _clustered_slotted_observations(feeds, salt, boundary, time_filter)
    n = F.count(F.lit(1)).over(Window.partitionBy("USER_ID", "SLOT", *LOCATION))
    obs = obs.select("USER_ID", "SLOT", *LOCATION, (n if pick == "rarest" else -n).alias("_n"))
    # The least struct is the first location in slot order; its aggregation reads the sorted rows as they are.
    first = F.min(F.struct("_n", "LATITUDE", F.col("LONGITUDE").isNull().alias("_no_lon"), "LONGITUDE")).alias("_first")
    slots = obs.groupBy("USER_ID", F.col("SLOT").alias("START_TIME_LOCAL")).agg(first)
    return slots.select("USER_ID", "START_TIME_LOCAL", "_first.LATITUDE", "_first.LONGITUDE")


def trace_from_observations(obs: DataFrame, pick: str = "rarest", boundary: str = "strict") -> DataFrame:
    """The trace of an already built observation table."""
    return pick_location(location_counts_from_observations(obs, boundary), pick)


# --- DuckDB statements of the same results -------------------------------------------------

SLOTTED_OBSERVATIONS_SQL = f"""
select USER_ID,
       date_trunc('minute', START_TIME_LOCAL)
         + case when extract(microsecond from START_TIME_LOCAL) > 30000000
                then interval 30 second else interval 0 second end as START_TIME_LOCAL,
       LATITUDE, LONGITUDE, TRANSACTION_TYPE, TYPE
from ({OBSERVATIONS_SQL}) obs"""

LOCATION_COUNTS_SQL = f"""
select USER_ID, START_TIME_LOCAL, LATITUDE, LONGITUDE, count(*) as N
from ({SLOTTED_OBSERVATIONS_SQL}) s
group by USER_ID, START_TIME_LOCAL, LATITUDE, LONGITUDE"""

LOCATION_RANK_SQL = f"""
select USER_ID, START_TIME_LOCAL, LATITUDE, LONGITUDE, N,
       cast(row_number() over (partition by USER_ID, START_TIME_LOCAL
                               order by N asc, LATITUDE asc, LONGITUDE asc nulls last) as integer) as RANK
from ({LOCATION_COUNTS_SQL}) c"""

TRACE_SQL = f"""
select USER_ID, START_TIME_LOCAL, LATITUDE, LONGITUDE
from ({LOCATION_RANK_SQL}) r
where RANK = 1"""



def trace_sql(salt: str | None = None) -> str:
    """DuckDB statement of the trace, optionally with salted pseudonyms."""
    if salt is None:
        return TRACE_SQL
    return TRACE_SQL.replace(OBSERVATIONS_SQL, observations_sql(salt))


TRACE_MODAL_SQL = f"""
select USER_ID, START_TIME_LOCAL, LATITUDE, LONGITUDE
from (
  select *, row_number() over (partition by USER_ID, START_TIME_LOCAL
                               order by N desc, LATITUDE asc, LONGITUDE asc nulls last) as RANK
  from ({LOCATION_COUNTS_SQL}) c
) r
where RANK = 1"""

TRACE_FLOOR_BOUNDARY_SQL = f"""
with slotted as (
  select USER_ID,
         date_trunc('minute', START_TIME_LOCAL)
           + case when extract(microsecond from START_TIME_LOCAL) >= 30000000
                  then interval 30 second else interval 0 second end as START_TIME_LOCAL,
         LATITUDE, LONGITUDE
  from ({OBSERVATIONS_SQL}) obs
), counts as (
  select USER_ID, START_TIME_LOCAL, LATITUDE, LONGITUDE, count(*) as N
  from slotted group by USER_ID, START_TIME_LOCAL, LATITUDE, LONGITUDE
)
select USER_ID, START_TIME_LOCAL, LATITUDE, LONGITUDE
from (
  select *, row_number() over (partition by USER_ID, START_TIME_LOCAL
                               order by N asc, LATITUDE asc, LONGITUDE asc nulls last) as RANK
  from counts
) r
where RANK = 1"""


def slot_contention(feeds: Iterable[Feed]) -> DataFrame:
    """One row summarizing how often the per-slot choice matters.

    Computed in the trace's own partitioning: the per-location counts also count observations
    at exactly second 30, a window over (user, slot) adds the smallest count, and two
    aggregations fold slots into the single summary row.
    """
    obs = _clustered_slotted_observations(feeds, None, "strict", None)
    boundary = (F.extract(F.lit("SECOND"), F.col("START_TIME_LOCAL")) == 30).cast("int")
    counts = obs.groupBy("USER_ID", "SLOT", *LOCATION).agg(
        F.count(F.lit(1)).alias("N"), F.sum(boundary).alias("_b")
    )
    w = Window.partitionBy("USER_ID", "SLOT")
    counts = counts.withColumn("_min_n", F.min("N").over(w))
    lon_key = [F.col("LONGITUDE").isNull(), F.col("LONGITUDE")]
    slots = counts.groupBy("USER_ID", "SLOT").agg(
        F.count(F.lit(1)).alias("_locations"),
        F.sum((F.col("N") == F.col("_min_n")).cast("int")).alias("_at_min"),
        F.sum("_b").alias("_b"),
        F.min(F.struct(F.col("N"), F.col("LATITUDE"), *lon_key)).alias("_rare"),
        F.min(F.struct(-F.col("N"), F.col("LATITUDE"), *lon_key)).alias("_modal"),
    )
    differ = (F.col("_rare.LATITUDE") != F.col("_modal.LATITUDE")) | ~F.col("_rare.LONGITUDE").eqNullSafe(
        F.col("_modal.LONGITUDE")
    )

    def count_if(cond: Column) -> Column:
        return F.sum(cond.cast("int")).cast("bigint")

    return slots.agg(
        F.count(F.lit(1)).alias("TRACE_ROWS"),
        count_if(F.col("_locations") >= 2).alias("CONTESTED_SLOTS"),
        count_if(F.col("_at_min") >= 2).alias("TIED_SLOTS"),
        count_if(differ).alias("RARE_MODAL_DIFFER"),
        count_if(F.col("_rare.LONGITUDE").isNull()).alias("NULL_LONGITUDE_ROWS"),
        F.coalesce(F.sum("_b"), F.lit(0)).cast("bigint").alias("BOUNDARY_OBSERVATIONS"),
    )


SLOT_CONTENTION_REPORT_SQL = f"""
with c as ({LOCATION_COUNTS_SQL}),
s as (select USER_ID, START_TIME_LOCAL, count(*) as locs,
             count(*) filter (where N = (select min(N) from c c2 where c2.USER_ID = c.USER_ID and c2.START_TIME_LOCAL = c.START_TIME_LOCAL)) as at_min
      from c group by 1, 2),
r as ({TRACE_SQL}), m as ({TRACE_MODAL_SQL})
select (select count(*) from r) as TRACE_ROWS,
       (select count(*) from s where locs >= 2) as CONTESTED_SLOTS,
       (select count(*) from s where at_min >= 2) as TIED_SLOTS,
       (select count(*) from r join m using (USER_ID, START_TIME_LOCAL)
         where not (r.LATITUDE = m.LATITUDE and r.LONGITUDE is not distinct from m.LONGITUDE)) as RARE_MODAL_DIFFER,
       (select count(*) from r where LONGITUDE is null) as NULL_LONGITUDE_ROWS,
       (select count(*) from ({OBSERVATIONS_SQL}) o where extract(microsecond from START_TIME_LOCAL) = 30000000) as BOUNDARY_OBSERVATIONS"""
