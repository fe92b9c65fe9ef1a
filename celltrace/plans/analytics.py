"""Mobility analytics over the trace of a source folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from celltrace.functions import pseudonym
from celltrace.operators import colocation, gravity, hotspots, routes, sketches, spread
from celltrace.operators import mobility as m
from celltrace.operators.feeds import OBSERVATIONS_SQL, observations
from celltrace.operators.panel import flagged_jumps, hourly_positions
from celltrace.operators.quality import subscriber_types
from celltrace.operators.regions import functional_regions as regions_of_moves
from celltrace.operators.reidentification import unicity
from celltrace.operators.similarity import similar_users
from celltrace.operators.trace import TRACE_SQL, slot_contention, trace
from celltrace.operators.trips import TRIPS_SQL
from celltrace.operators.trips import trips as trips_between_stops
from celltrace.plans.export import write_counted
from celltrace.plans.workspace import new_run_dir
from celltrace.sources.schemas import TRACE
from celltrace.sources.tables import read_feeds


def _trace(spark: SparkSession, source_dir: str) -> DataFrame:
    return trace(read_feeds(spark, source_dir))


def _written_trace(spark: SparkSession, source_dir: str, job: str) -> DataFrame:
    """The trace, extracted once for a job that reads it several times."""
    path = new_run_dir(spark, job)
    write_counted(_trace(spark, source_dir), path)
    return spark.read.schema(TRACE).parquet(path)


def home_location(spark: SparkSession, source_dir: str) -> DataFrame:
    return m.home_location(_trace(spark, source_dir))


def work_location(spark: SparkSession, source_dir: str) -> DataFrame:
    return m.work_location(_trace(spark, source_dir))


def radius_of_gyration(spark: SparkSession, source_dir: str) -> DataFrame:
    return m.radius_of_gyration(_trace(spark, source_dir))


def user_daily_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    return m.user_daily_activity(_trace(spark, source_dir))


def location_hourly_presence(spark: SparkSession, source_dir: str) -> DataFrame:
    return m.location_hourly_presence(_trace(spark, source_dir))


def origin_destination_flows(spark: SparkSession, source_dir: str) -> DataFrame:
    return m.origin_destination_flows(_trace(spark, source_dir))


def location_transition_model(spark: SparkSession, source_dir: str) -> DataFrame:
    return m.transition_model(_trace(spark, source_dir))


def clean_trace(spark: SparkSession, source_dir: str) -> DataFrame:
    """The trace without impossible jumps, which go to a table of their own beside it."""
    run = new_run_dir(spark, "clean_trace")
    judged = flagged_jumps(trace(read_feeds(spark, source_dir)))
    judged.write.partitionBy("IS_JUMP").parquet(f"{run}/judged")
    # Read from the root: a folder is missing where no row, or every row, is a jump.
    return spark.read.schema(judged.schema).parquet(f"{run}/judged").where(~F.col("IS_JUMP")).select(*TRACE.fieldNames())


def hourly_position_panel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each user's last known position at every full hour."""
    return hourly_positions(trace(read_feeds(spark, source_dir)))


def stay_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    return m.stay_segments(_trace(spark, source_dir))


def top_locations_per_user(spark: SparkSession, source_dir: str) -> DataFrame:
    return m.top_locations(_trace(spark, source_dir), 3)


def busiest_locations_top_k(spark: SparkSession, source_dir: str, k: int = 20) -> DataFrame:
    return m.busiest_locations(_trace(spark, source_dir), k)


def location_entropy(spark: SparkSession, source_dir: str) -> DataFrame:
    return m.location_entropy(_trace(spark, source_dir))


def trace_gap_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return m.trace_gaps(_trace(spark, source_dir))


def daily_trace_completeness(spark: SparkSession, source_dir: str) -> DataFrame:
    return m.daily_completeness(_trace(spark, source_dir))


def k_anonymity_check(spark: SparkSession, source_dir: str, k: int = 5) -> DataFrame:
    return m.k_anonymity(_trace(spark, source_dir), k)


def generalized_trace(spark: SparkSession, source_dir: str) -> DataFrame:
    return m.generalized_trace(_trace(spark, source_dir))


def sampled_user_trace(spark: SparkSession, source_dir: str, percent: int = 5) -> DataFrame:
    return m.sample_users(_trace(spark, source_dir), percent)


def user_feed_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    return m.feed_mix(observations(read_feeds(spark, source_dir)))


def user_types(spark: SparkSession, source_dir: str) -> DataFrame:
    """USER_ID and normalized SUBSCRIBER_TYPE of every known subscriber."""
    types = subscriber_types(read_feeds(spark, source_dir))
    return types.select(pseudonym("mobsubs_id").alias("USER_ID"), "SUBSCRIBER_TYPE")


def subscriber_type_mix_per_location(spark: SparkSession, source_dir: str) -> DataFrame:
    return m.type_mix(_trace(spark, source_dir), user_types(spark, source_dir))


def exposure_spread(spark: SparkSession, source_dir: str, seed: int | None = None) -> DataFrame:
    """When something passed on by presence could have reached each user from ``seed``, by default the user seen most."""
    return spread.exposure(_written_trace(spark, source_dir, "exposure_spread"), seed)


def gravity_model_fit(spark: SparkSession, source_dir: str) -> DataFrame:
    """How moves between two places depend on their numbers of users and their distance."""
    return gravity.fit(gravity.flows(_written_trace(spark, source_dir, "gravity_model_fit")))


def presence_hotspots(spark: SparkSession, source_dir: str) -> DataFrame:
    """Grid cells around which far more people gather in an hour of the day than chance explains."""
    return hotspots.hotspots(_trace(spark, source_dir))


def trips(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each user's trips between stops, with the points passed and the length of the way."""
    return trips_between_stops(_trace(spark, source_dir))


def frequent_routes(spark: SparkSession, source_dir: str, min_users: int = 5) -> DataFrame:
    """Sequences of locations that at least ``min_users`` users pass in the same order."""
    return routes.frequent_routes(_trace(spark, source_dir), min_users)


def functional_regions(spark: SparkSession, source_dir: str) -> DataFrame:
    """The regions within which people move far more than between them, location by location."""
    return regions_of_moves(_trace(spark, source_dir))


# --- DuckDB statements of the same results -------------------------------------------------

_T = f"({TRACE_SQL}) t"


def _most_frequent_sql(where: str, name: str) -> str:
    return f"""
select USER_ID, LATITUDE, LONGITUDE, {name} from (
  select *, row_number() over (partition by USER_ID order by {name} desc, LATITUDE asc, LONGITUDE asc nulls last) as rn
  from (select USER_ID, LATITUDE, LONGITUDE, count(*) as {name} from {_T} where {where} group by all) c
) x where rn = 1"""


HOME_LOCATION_SQL = _most_frequent_sql("hour(START_TIME_LOCAL) >= 22 or hour(START_TIME_LOCAL) < 6", "NIGHT_SLOTS")
WORK_LOCATION_SQL = _most_frequent_sql(
    "isodow(START_TIME_LOCAL) <= 5 and hour(START_TIME_LOCAL) >= 9 and hour(START_TIME_LOCAL) < 17", "WORK_SLOTS"
)

RADIUS_OF_GYRATION_SQL = f"""
with t as (select * from {_T} where LONGITUDE is not null),
c as (select *, avg(LATITUDE) over (partition by USER_ID) as clat, avg(LONGITUDE) over (partition by USER_ID) as clon from t),
d as (select USER_ID,
        2 * 6371.0088 * asin(sqrt(least(1.0, pow(sin((radians(clat) - radians(LATITUDE)) / 2), 2)
          + cos(radians(LATITUDE)) * cos(radians(clat)) * pow(sin((radians(clon) - radians(LONGITUDE)) / 2), 2)))) as km
      from c)
select USER_ID, count(*) as N_POINTS, sqrt(avg(km * km)) as RG_KM from d group by USER_ID"""

USER_DAILY_ACTIVITY_SQL = f"""
select USER_ID, cast(START_TIME_LOCAL as date) as DAY, count(*) as SLOTS,
       count(distinct (LATITUDE, LONGITUDE)) as LOCATIONS, min(START_TIME_LOCAL) as FIRST_SLOT, max(START_TIME_LOCAL) as LAST_SLOT
from {_T} group by 1, 2"""

LOCATION_HOURLY_PRESENCE_SQL = f"""
select LATITUDE, LONGITUDE, date_trunc('hour', START_TIME_LOCAL) as HOUR_START, count(distinct USER_ID) as USERS, count(*) as SLOTS
from {_T} group by all"""

_PREV = f"""(select *, lag(START_TIME_LOCAL) over w as pt, lag(LATITUDE) over w as plat, lag(LONGITUDE) over w as plon
             from {_T} window w as (partition by USER_ID order by START_TIME_LOCAL)) p"""

ORIGIN_DESTINATION_FLOWS_SQL = f"""
select plat as ORIG_LATITUDE, plon as ORIG_LONGITUDE, LATITUDE as DEST_LATITUDE, LONGITUDE as DEST_LONGITUDE,
       date_trunc('hour', START_TIME_LOCAL) as HOUR_START, count(*) as MOVES
from {_PREV}
where pt is not null and START_TIME_LOCAL <= pt + interval 60 minute
  and not (plat is not distinct from LATITUDE and plon is not distinct from LONGITUDE)
group by all"""

LOCATION_TRANSITION_MODEL_SQL = f"""
select *, TRANSITIONS / sum(TRANSITIONS) over (partition by ORIG_LATITUDE, ORIG_LONGITUDE) as PROBABILITY from (
  select plat as ORIG_LATITUDE, plon as ORIG_LONGITUDE, LATITUDE as DEST_LATITUDE, LONGITUDE as DEST_LONGITUDE, count(*) as TRANSITIONS
  from {_PREV} where pt is not null and START_TIME_LOCAL <= pt + interval 60 minute group by all
) c"""

STAY_SEGMENTS_SQL = f"""
with s as (
  select *, sum(case when pt is null or START_TIME_LOCAL > pt + interval 30 minute
                      or not (plat is not distinct from LATITUDE and plon is not distinct from LONGITUDE) then 1 else 0 end)
            over (partition by USER_ID order by START_TIME_LOCAL rows between unbounded preceding and current row) as stay
  from {_PREV}
)
select USER_ID, min(START_TIME_LOCAL) as STAY_START, max(START_TIME_LOCAL) + interval 30 second as STAY_END,
       any_value(LATITUDE) as LATITUDE, any_value(LONGITUDE) as LONGITUDE, count(*) as SLOTS
from s group by USER_ID, stay"""

TOP_LOCATIONS_PER_USER_SQL = f"""
select USER_ID, RANK, LATITUDE, LONGITUDE, SLOTS from (
  select *, cast(row_number() over (partition by USER_ID order by SLOTS desc, LATITUDE asc, LONGITUDE asc nulls last) as integer) as RANK
  from (select USER_ID, LATITUDE, LONGITUDE, count(*) as SLOTS from {_T} group by all) c
) x where RANK <= 3"""

BUSIEST_LOCATIONS_TOP_K_SQL = f"""
select cast(row_number() over (order by USERS desc, LATITUDE asc, LONGITUDE asc nulls last) as integer) as RANK,
       LATITUDE, LONGITUDE, USERS
from (select LATITUDE, LONGITUDE, count(distinct USER_ID) as USERS from {_T} group by all) c
order by USERS desc, LATITUDE asc, LONGITUDE asc nulls last limit 20"""

LOCATION_ENTROPY_SQL = f"""
select USER_ID, count(*) as LOCATIONS, sum((c / t) * log2(t / c)) as ENTROPY_BITS from (
  select *, sum(c) over (partition by USER_ID) as t
  from (select USER_ID, LATITUDE, LONGITUDE, count(*) as c from {_T} group by all) a
) b group by USER_ID"""

TRACE_GAP_REPORT_SQL = f"""
select USER_ID, pt as GAP_START, START_TIME_LOCAL as GAP_END, cast(epoch(START_TIME_LOCAL) - epoch(pt) as bigint) as GAP_SECONDS
from {_PREV} where pt is not null and epoch(START_TIME_LOCAL) - epoch(pt) > 6 * 3600"""

DAILY_TRACE_COMPLETENESS_SQL = f"""
select cast(START_TIME_LOCAL as date) as DAY, count(distinct USER_ID) as USERS, count(*) as TRACE_ROWS,
       count(*) filter (where LONGITUDE is null) as NULL_LONGITUDE_ROWS
from {_T} group by 1"""

K_ANONYMITY_CHECK_SQL = f"""
with c as (
  select *, count(distinct USER_ID) over (partition by LATITUDE, LONGITUDE, date_trunc('hour', START_TIME_LOCAL)) as users
  from {_T}
)
select USER_ID, count(*) as ROWS, count(*) filter (where users < 5) as RARE_ROWS,
       (count(*) filter (where users < 5)) / count(*) as RARE_SHARE
from c group by USER_ID"""

GENERALIZED_TRACE_SQL = f"""
select USER_ID, date_trunc('hour', START_TIME_LOCAL) as HOUR_START,
       cast(floor(cast(LATITUDE as decimal(12,5)) * 100) / 100 as decimal(7,2)) as LAT_CELL,
       cast(floor(cast(LONGITUDE as decimal(12,5)) * 100) / 100 as decimal(7,2)) as LON_CELL,
       count(*) as SLOTS
from {_T} group by all"""

SAMPLED_USER_TRACE_SQL = f"select * from {_T} where USER_ID % 100 < 5"

USER_FEED_MIX_SQL = f"""
select USER_ID, count(*) filter (where TYPE = '2g CP') as OBS_2G, count(*) filter (where TYPE = '3g CP') as OBS_3G,
       count(*) filter (where TYPE = 'UP - all') as OBS_UP, count(*) as TOTAL
from ({OBSERVATIONS_SQL}) o group by USER_ID"""

_NORM = "regexp_replace(lower(trim(subscriber_type)), '[ \\-]', '', 'g')"

SUBSCRIBER_TYPE_MIX_PER_LOCATION_SQL = f"""
with s as (
  select mobsubs_id, subscriber_type, updated_at from subscribers_2g
  union all select mobsubs_id, subscriber_type, updated_at from subscribers_3g
  union all select mobsubs_id, subscriber_type, updated_at from subscribers_up
), latest as (
  select ('0x' || substr(sha256(mobsubs_id::varchar), 1, 15))::bigint as USER_ID,
         case when {_NORM} in ('prepaid', 'postpaid', 'm2m', 'business') then {_NORM} else 'unknown' end as SUBSCRIBER_TYPE
  from (select *, row_number() over (partition by mobsubs_id order by updated_at desc nulls last, {_NORM} asc nulls last) as rn from s) x
  where rn = 1
)
select LATITUDE, LONGITUDE, cast(START_TIME_LOCAL as date) as DAY, coalesce(SUBSCRIBER_TYPE, 'unknown') as SUBSCRIBER_TYPE,
       count(distinct t.USER_ID) as USERS
from {_T} left join latest l on t.USER_ID = l.USER_ID
group by all"""


def co_location_pairs(spark: SparkSession, source_dir: str) -> DataFrame:
    return colocation.co_location_pairs(_trace(spark, source_dir))


def co_location_components(spark: SparkSession, source_dir: str) -> DataFrame:
    edges = colocation.co_location_pairs(_trace(spark, source_dir))
    return colocation.connected_components(edges.select(F.col("USER_A").alias("a"), F.col("USER_B").alias("b")))


CO_LOCATION_PAIRS_SQL = f"""
select a.USER_ID as USER_A, b.USER_ID as USER_B, count(*) as SHARED_SLOTS
from ({TRACE_SQL}) a join ({TRACE_SQL}) b
  on a.START_TIME_LOCAL = b.START_TIME_LOCAL and a.LATITUDE = b.LATITUDE
 and a.LONGITUDE is not distinct from b.LONGITUDE and a.USER_ID < b.USER_ID
group by all having count(*) >= 2"""

CO_LOCATION_COMPONENTS_SQL = f"""
with recursive e as (
  select USER_A as a, USER_B as b from ({CO_LOCATION_PAIRS_SQL}) p
  union all select USER_B, USER_A from ({CO_LOCATION_PAIRS_SQL}) p
), reach(node, comp) as (
  select a, a from e
  union
  select e.b, reach.comp from reach join e on e.a = reach.node
), labels as (select node as USER_ID, min(comp) as COMPONENT_ID from reach group by node)
select USER_ID, COMPONENT_ID, count(*) over (partition by COMPONENT_ID) as COMPONENT_SIZE from labels"""


def slot_contention_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return slot_contention(read_feeds(spark, source_dir))


def approx_location_hourly_presence(spark: SparkSession, source_dir: str) -> DataFrame:
    return sketches.approx_hourly_presence(_trace(spark, source_dir))


def approx_daily_active_users(spark: SparkSession, source_dir: str) -> DataFrame:
    return sketches.approx_daily_active_users(observations(read_feeds(spark, source_dir)))


def observations_per_user_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return sketches.per_user_quantiles(observations(read_feeds(spark, source_dir)))


def similar_users_minhash(spark: SparkSession, source_dir: str) -> DataFrame:
    return similar_users(_trace(spark, source_dir))


def trace_unicity(spark: SparkSession, source_dir: str) -> DataFrame:
    return unicity(_trace(spark, source_dir))

EXPOSURE_SPREAD_SQL = spread.EXPOSURE_SQL.format(trace=TRACE_SQL)

PRESENCE_HOTSPOTS_SQL = hotspots.HOTSPOTS_SQL.format(trace=TRACE_SQL)

TRIPS_SQL = TRIPS_SQL.format(stays=STAY_SEGMENTS_SQL, trace=TRACE_SQL)

FREQUENT_ROUTES_SQL = routes.FREQUENT_ROUTES_SQL.format(trace=TRACE_SQL)
