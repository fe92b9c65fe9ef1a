"""Data-quality and feed-profile reports over a source folder."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from celltrace.operators import cells, contracts, outages
from celltrace.operators import quality as q
from celltrace.operators.feeds import OBSERVATIONS_SQL
from celltrace.plans.workspace import new_run_dir
from celltrace.sources.feeds import FEED_SPECS, FEED_UP, FeedSpec
from celltrace.sources.tables import read_feed, read_feeds


def invalid_record_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact rows the trace cannot use, written to their own quarantine table and read back."""
    out = f"{new_run_dir(spark, 'invalid_record_quarantine')}/quarantine"
    bad = q.invalid_records(read_feeds(spark, source_dir))
    bad.write.mode("errorifexists").partitionBy("FEED").parquet(out)
    return spark.read.schema(bad.schema).parquet(out).select(*bad.columns)


def feed_quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return q.feed_quality(read_feeds(spark, source_dir))


def unknown_cell_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return q.unknown_cells(read_feeds(spark, source_dir))


def unknown_subscriber_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return q.unknown_subscribers(read_feeds(spark, source_dir))


def duplicate_record_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return q.duplicate_records(read_feeds(spark, source_dir))


def cell_dimension_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    return q.cell_conflicts(read_feeds(spark, source_dir))


def cross_feed_cell_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    return q.cross_feed_cell_conflicts(read_feeds(spark, source_dir))


def late_arrival_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return q.late_arrivals(read_feeds(spark, source_dir))


def record_redelivery_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    return q.first_deliveries(read_feeds(spark, source_dir))


def transaction_type_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return q.transaction_types(read_feeds(spark, source_dir))


def heavy_hitter_subscribers(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    return q.heavy_hitters(read_feeds(spark, source_dir), k)


def implausible_time_records(spark: SparkSession, source_dir: str) -> DataFrame:
    return q.implausible_times(read_feeds(spark, source_dir))


def apn_usage_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return q.apn_usage(read_feed(spark, source_dir, FEED_UP))


def subscriber_latest_version(spark: SparkSession, source_dir: str) -> DataFrame:
    return q.latest_subscribers(read_feeds(spark, source_dir))


def anomalous_subscriber_days(spark: SparkSession, source_dir: str) -> DataFrame:
    return q.anomalous_days(read_feeds(spark, source_dir))


def cell_usage_per_feed(spark: SparkSession, source_dir: str) -> DataFrame:
    return q.cell_usage(read_feeds(spark, source_dir))


def data_volume_per_location_hour(spark: SparkSession, source_dir: str) -> DataFrame:
    return q.data_volume(read_feed(spark, source_dir, FEED_UP))


def handover_pairs(spark: SparkSession, source_dir: str) -> DataFrame:
    return q.handovers(read_feeds(spark, source_dir))


def record_subscriber_type(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each record's subscriber type at the time it was made, from the subscriber tables' dated rows."""
    feeds = read_feeds(spark, source_dir)
    return contracts.record_types(q.first_deliveries(feeds), contracts.contract_versions(feeds))


def silent_cells(
    spark: SparkSession, source_dir: str, since: dt.datetime = dt.datetime(2026, 3, 16), until: dt.datetime = dt.datetime(2026, 4, 13), min_missed: float = 5
) -> DataFrame:
    """Times in which a cell had no records although it usually has some."""
    return outages.outages(q.all_records(read_feeds(spark, source_dir)), since, until, min_missed)


def cell_positions(spark: SparkSession, source_dir: str) -> DataFrame:
    """One position for every cell, mended from its site where its own rows lack it or disagree."""
    return cells.cell_positions(read_feeds(spark, source_dir))


# --- DuckDB statements of the same results -------------------------------------------------

def _records_sql(s: FeedSpec, extra: str = "") -> str:
    return (
        f"select '{s.tag}' as FEED, {s.record_key} as RECORD_ID, {s.subscriber_key} as SUBSCRIBER_KEY, "
        f"{s.cell_key} as CELL_KEY, start_time_local as START_TIME_LOCAL, drt_fk as DRT_FK, loaded_at as LOADED_AT{extra} "
        f"from {s.facts} f"
    )


def _all_records_sql() -> str:
    return " union all ".join(_records_sql(s) for s in FEED_SPECS)


def _flags_sql(s: FeedSpec) -> str:
    return _records_sql(
        s,
        f""", {s.subscriber_key} in (select mobsubs_id from {s.subscribers}) as known_sub,
        {s.cell_key} in (select cell_id from {s.cells}) as known_cell,
        exists (select 1 from {s.cells} c where c.cell_id = f.{s.cell_key} and c.latitude is not null) as has_lat""",
    )


_FLAGS_SQL = " union all ".join(_flags_sql(s) for s in FEED_SPECS)

_REASON_SQL = """case when SUBSCRIBER_KEY is null then 'null_subscriber'
         when not known_sub then 'unknown_subscriber'
         when CELL_KEY is null then 'null_cell'
         when not known_cell then 'unknown_cell'
         when START_TIME_LOCAL is null then 'null_time'
         when not has_lat then 'null_latitude' end"""

INVALID_RECORD_QUARANTINE_SQL = f"""
select * from (
  select FEED, RECORD_ID, SUBSCRIBER_KEY, CELL_KEY, START_TIME_LOCAL, LOADED_AT, {_REASON_SQL} as REASON
  from ({_FLAGS_SQL}) r
) x where REASON is not null"""

FEED_QUALITY_REPORT_SQL = f"""
with r as ({_FLAGS_SQL}),
flags as (
  select FEED, count(*) as ROWS,
         count(*) filter (where SUBSCRIBER_KEY is null) as NULL_SUBSCRIBER,
         count(*) filter (where SUBSCRIBER_KEY is not null and not known_sub) as UNKNOWN_SUBSCRIBER,
         count(*) filter (where CELL_KEY is null) as NULL_CELL,
         count(*) filter (where CELL_KEY is not null and not known_cell) as UNKNOWN_CELL,
         count(*) filter (where START_TIME_LOCAL is null) as NULL_TIME,
         count(*) filter (where ({_REASON_SQL}) is null) as VALID_ROWS
  from r group by FEED
),
dist as ({" union all ".join(f"select '{s.tag}' as FEED, count(*) as n from (select distinct * from {s.facts}) d" for s in FEED_SPECS)}),
obs as (select TYPE as FEED, count(*) as n from ({OBSERVATIONS_SQL}) o group by TYPE)
select flags.FEED, ROWS, ROWS - dist.n as EXACT_REPEATS, NULL_SUBSCRIBER, UNKNOWN_SUBSCRIBER, NULL_CELL,
       UNKNOWN_CELL, NULL_TIME, VALID_ROWS, coalesce(obs.n, 0) as OBSERVATIONS
from flags join dist on flags.FEED = dist.FEED left join obs on flags.FEED = obs.FEED"""

UNKNOWN_CELL_REPORT_SQL = " union all ".join(
    f"""select '{s.tag}' as FEED, {s.cell_key} as CELL_KEY, count(*) as ROWS, count(distinct {s.subscriber_key}) as SUBSCRIBERS,
           min(start_time_local) as FIRST_SEEN, max(start_time_local) as LAST_SEEN
    from {s.facts} where {s.cell_key} is not null and {s.cell_key} not in (select cell_id from {s.cells})
    group by {s.cell_key}"""
    for s in FEED_SPECS
)

UNKNOWN_SUBSCRIBER_REPORT_SQL = " union all ".join(
    f"""select '{s.tag}' as FEED, {s.subscriber_key} as SUBSCRIBER_KEY, count(*) as ROWS,
           {s.subscriber_key} in ({' union '.join(f'select mobsubs_id from {o.subscribers}' for o in FEED_SPECS if o != s)}) as KNOWN_ELSEWHERE
    from {s.facts} where {s.subscriber_key} is not null and {s.subscriber_key} not in (select mobsubs_id from {s.subscribers})
    group by {s.subscriber_key}"""
    for s in FEED_SPECS
)

DUPLICATE_RECORD_REPORT_SQL = " union all ".join(
    f"""select '{s.tag}' as FEED, {s.record_key} as RECORD_ID, sum(n)::bigint as COPIES, count(*) as VERSIONS,
           min(loaded_at) as FIRST_LOADED, max(loaded_at) as LAST_LOADED
    from (select *, count(*) as n from {s.facts} group by all) v
    group by {s.record_key} having sum(n) > 1"""
    for s in FEED_SPECS
)

CELL_DIMENSION_CONFLICTS_SQL = " union all ".join(
    f"""select '{s.tag}' as FEED, cell_id as CELL_ID, sum(n)::bigint as ROWS, count(*) as POSITIONS
    from (select cell_id, latitude, longitude, count(*) as n from {s.cells} group by all) p
    group by cell_id having sum(n) > 1"""
    for s in FEED_SPECS
)


def _cell_sets_sql(s: FeedSpec) -> str:
    return f"""select cell_id,
       list_sort(list_distinct(list(coalesce(cast(latitude as varchar), 'null') || ',' || coalesce(cast(longitude as varchar), 'null')))) as pos,
       list_distinct(list(site_id)) as sites
    from {s.cells} group by cell_id"""


CROSS_FEED_CELL_CONFLICTS_SQL = " union all ".join(
    f"""select a.cell_id as CELL_ID, '{sa.tag}' as FEED_A, '{sb.tag}' as FEED_B, len(list_intersect(a.sites, b.sites)) > 0 as SAME_SITE
    from ({_cell_sets_sql(sa)}) a join ({_cell_sets_sql(sb)}) b on a.cell_id = b.cell_id where a.pos <> b.pos"""
    for i, sa in enumerate(FEED_SPECS)
    for sb in FEED_SPECS[i + 1 :]
)

LATE_ARRIVAL_REPORT_SQL = f"""
select FEED, cast(LOADED_AT as date) as LOAD_DATE,
       case when START_TIME_LOCAL is null then 'no_time'
            when LOADED_AT < START_TIME_LOCAL then 'negative'
            when LOADED_AT >= START_TIME_LOCAL + interval 7 day then '>=7d'
            when LOADED_AT >= START_TIME_LOCAL + interval 1 day then '1d-7d'
            when LOADED_AT >= START_TIME_LOCAL + interval 1 hour then '1h-1d'
            else '<1h' end as BUCKET,
       count(*) as ROWS
from ({_all_records_sql()}) r group by all"""

RECORD_REDELIVERY_DEDUP_SQL = f"""
select FEED, RECORD_ID, SUBSCRIBER_KEY, CELL_KEY, START_TIME_LOCAL, DRT_FK, LOADED_AT from (
  select *, row_number() over (partition by FEED, RECORD_ID order by LOADED_AT asc nulls last,
         START_TIME_LOCAL asc nulls last, CELL_KEY asc nulls last, SUBSCRIBER_KEY asc nulls last, DRT_FK asc nulls last) as rn
  from ({_all_records_sql()}) r
) x where rn = 1"""

TRANSACTION_TYPE_PROFILE_SQL = f"""
select FEED, DRT_FK, count(*) as ROWS, count(distinct SUBSCRIBER_KEY) as SUBSCRIBERS,
       count(*) / sum(count(*)) over (partition by FEED) as SHARE
from ({_all_records_sql()}) r group by FEED, DRT_FK"""

HEAVY_HITTER_SUBSCRIBERS_SQL = f"""
with r as ({_all_records_sql()}),
k as (select SUBSCRIBER_KEY, count(*) as ROWS from r where SUBSCRIBER_KEY is not null group by 1)
select cast(row_number() over (order by ROWS desc, SUBSCRIBER_KEY asc) as integer) as RANK, SUBSCRIBER_KEY, ROWS,
       ROWS / (select count(*) from r) as SHARE
from k order by ROWS desc, SUBSCRIBER_KEY asc limit 10"""

IMPLAUSIBLE_TIME_RECORDS_SQL = f"""
select FEED, ISSUE, count(*) as ROWS from (
  select FEED,
         case when START_TIME_LOCAL > LOADED_AT then 'after_load'
              when START_TIME_LOCAL < LOADED_AT - interval 30 day then 'stale'
              when month(START_TIME_LOCAL) = 3 and dayofweek(START_TIME_LOCAL) = 0 and day(START_TIME_LOCAL) >= 25
                   and hour(START_TIME_LOCAL) = 2 then 'dst_gap' end as ISSUE
  from ({_all_records_sql()}) r where START_TIME_LOCAL is not null
) x where ISSUE is not null group by all"""

_FIRST_SESSIONS_SQL = """
select * exclude (rn) from (
  select *, row_number() over (partition by session_id order by loaded_at asc nulls last, start_time_local asc nulls last,
         loc_fk asc nulls last, imsi_fk asc nulls last, bytes_up asc nulls last, bytes_down asc nulls last, apn asc nulls last) as rn
  from up_sessions
) x where rn = 1"""

APN_USAGE_PROFILE_SQL = f"""
select cleaned as APN, count(*) as SESSIONS, count(distinct imsi_fk) as SUBSCRIBERS, sum(bytes_down)::bigint as BYTES_DOWN,
       cast(max(length(cleaned)) as integer) as MAX_APN_LENGTH
from (select *, case when apn is null or trim(apn) = '' then 'unknown' else lower(trim(apn)) end as cleaned
      from ({_FIRST_SESSIONS_SQL}) s) x
group by cleaned"""

_NORM_SQL = "regexp_replace(lower(trim(subscriber_type)), '[ \\-]', '', 'g')"
_TYPE_SQL = f"case when {_NORM_SQL} in ('prepaid', 'postpaid', 'm2m', 'business') then {_NORM_SQL} else 'unknown' end"

SUBSCRIBER_LATEST_VERSION_SQL = " union all ".join(
    f"""select '{s.tag}' as FEED, x.mobsubs_id as MOBSUBS_ID, trim(imsi) as IMSI, {_TYPE_SQL} as SUBSCRIBER_TYPE,
           updated_at as UPDATED_AT, v.n as VERSIONS
    from (select *, row_number() over (partition by mobsubs_id order by updated_at desc nulls last,
                 {_NORM_SQL} asc nulls last, imsi asc nulls last) as rn from {s.subscribers}) x
    join (select mobsubs_id, count(*) as n from (select distinct * from {s.subscribers}) d group by 1) v
      on x.mobsubs_id = v.mobsubs_id
    where rn = 1"""
    for s in FEED_SPECS
)

ANOMALOUS_SUBSCRIBER_DAYS_SQL = f"""
with d as (
  select SUBSCRIBER_KEY, cast(START_TIME_LOCAL as date) as DAY, count(distinct (FEED, RECORD_ID)) as RECORDS
  from ({_all_records_sql()}) r where SUBSCRIBER_KEY is not null and START_TIME_LOCAL is not null group by 1, 2
), s as (
  select *, avg(RECORDS) over (partition by SUBSCRIBER_KEY) as MEAN,
            stddev_pop(RECORDS) over (partition by SUBSCRIBER_KEY) as STDDEV from d
)
select SUBSCRIBER_KEY, DAY, RECORDS, MEAN, STDDEV from s where RECORDS > MEAN + 3 * STDDEV"""

CELL_USAGE_PER_FEED_SQL = " union all ".join(
    f"""select '{s.tag}' as FEED, c.cell_id as CELL_ID, count(f.{s.cell_key}) as RECORDS, count(distinct f.{s.subscriber_key}) as SUBSCRIBERS
    from (select distinct cell_id from {s.cells}) c left join {s.facts} f on f.{s.cell_key} = c.cell_id
    group by c.cell_id"""
    for s in FEED_SPECS
)

DATA_VOLUME_PER_LOCATION_HOUR_SQL = f"""
select c.latitude as LATITUDE, c.longitude as LONGITUDE, date_trunc('hour', s.start_time_local) as HOUR_START,
       count(distinct s.session_id) as SESSIONS, sum(s.bytes_up)::bigint as BYTES_UP, sum(s.bytes_down)::bigint as BYTES_DOWN
from ({_FIRST_SESSIONS_SQL}) s
join (select distinct cell_id, latitude, longitude from cells_up) c on c.cell_id = s.loc_fk
where c.latitude is not null and s.start_time_local is not null
group by all"""

HANDOVER_PAIRS_SQL = f"""
with d as ({RECORD_REDELIVERY_DEDUP_SQL}),
v as (select * from d where SUBSCRIBER_KEY is not null and CELL_KEY is not null and START_TIME_LOCAL is not null),
s as (select FEED, CELL_KEY,
             lead(CELL_KEY) over (partition by FEED, SUBSCRIBER_KEY order by START_TIME_LOCAL, RECORD_ID) as NEXT_CELL,
             START_TIME_LOCAL,
             lead(START_TIME_LOCAL) over (partition by FEED, SUBSCRIBER_KEY order by START_TIME_LOCAL, RECORD_ID) as NEXT_TIME
      from v)
select FEED, CELL_KEY as FROM_CELL, NEXT_CELL as TO_CELL, count(*) as TRANSITIONS
from s where NEXT_TIME is not null and NEXT_TIME <= START_TIME_LOCAL + interval 60 second and NEXT_CELL <> CELL_KEY
group by all"""


def session_window_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Internet activity bursts separated by more than 30 minutes of silence."""
    from celltrace.operators.sessions import internet_bursts

    return internet_bursts(q.first_sessions(read_feed(spark, source_dir, FEED_UP)))


SESSION_WINDOW_ACTIVITY_SQL = f"""
with s as (select * from ({_FIRST_SESSIONS_SQL}) f where imsi_fk is not null and start_time_local is not null),
m as (select *, case when lag(start_time_local) over w is null
                       or start_time_local > lag(start_time_local) over w + interval 30 minute then 1 else 0 end as new_burst
      from s window w as (partition by imsi_fk order by start_time_local)),
b as (select *, sum(new_burst) over (partition by imsi_fk order by start_time_local
                                      rows between unbounded preceding and current row) as burst from m)
select imsi_fk as IMSI_FK, min(start_time_local) as SESSION_START, max(start_time_local) as SESSION_END,
       count(*) as RECORDS, sum(bytes_up)::bigint as BYTES_UP, sum(bytes_down)::bigint as BYTES_DOWN
from b group by imsi_fk, burst"""

RECORD_SUBSCRIBER_TYPE_SQL = contracts.RECORD_TYPES_SQL.format(records=RECORD_REDELIVERY_DEDUP_SQL)

SILENT_CELLS_SQL = outages.OUTAGES_SQL.format(
    hours=f"""select FEED, CELL_KEY, date_trunc('hour', START_TIME_LOCAL) as HOUR_START, count(distinct RECORD_ID) as RECORDS
  from ({_all_records_sql()}) r where CELL_KEY is not null and START_TIME_LOCAL is not null group by all"""
)

CELL_POSITIONS_SQL = cells.CELL_POSITIONS_SQL
