"""Trips between the places where users stop."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from celltrace.functions import haversine_km
from celltrace.operators.mobility import stay_segments


def trips(trace: DataFrame, min_stop_minutes: int = 10, max_trip_hours: int = 12) -> DataFrame:
    """One row per move from one stop of a user to the next at another location.

    A stop is a stay of at least ``min_stop_minutes`` at a known longitude. The second stop must begin
    within ``max_trip_hours`` of the first one's end. POINTS are the trace rows on the way and PATH_KM
    the length of the way through them. Shorter stays are the points in between: all rows of a stay
    are at one location, so the way from stay to stay is as long as that from row to row.
    """
    stays = stay_segments(trace).where(F.col("LONGITUDE").isNotNull())
    is_stop = F.col("STAY_END") >= F.col("STAY_START") + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(min_stop_minutes))
    in_order = Window.partitionBy("USER_ID").orderBy("STAY_START")
    leg = haversine_km(F.lag("LATITUDE").over(in_order), F.lag("LONGITUDE").over(in_order), F.col("LATITUDE"), F.col("LONGITUDE"))
    earlier = in_order.rowsBetween(Window.unboundedPreceding, -1)
    ways = stays.withColumns({"_stop": is_stop, "_km": leg}).withColumn("_way", F.coalesce(F.count_if("_stop").over(earlier), F.lit(0)))
    # A way ends with its stop; the stop before it is the last one of the way before.
    on_stop = lambda c: F.max(F.when(F.col("_stop"), F.col(c)))
    ways = ways.groupBy("USER_ID", "_way").agg(
        on_stop("STAY_START").alias("ARRIVED_AT"), on_stop("STAY_END").alias("_left_at"),
        on_stop("LATITUDE").alias("DEST_LATITUDE"), on_stop("LONGITUDE").alias("DEST_LONGITUDE"),
        F.coalesce(F.sum(F.when(~F.col("_stop"), F.col("SLOTS"))), F.lit(0)).alias("POINTS"), F.sum("_km").alias("_path"),
    )
    by_way = Window.partitionBy("USER_ID").orderBy("_way")
    previous = {"DEPARTED_AT": "_left_at", "ORIG_LATITUDE": "DEST_LATITUDE", "ORIG_LONGITUDE": "DEST_LONGITUDE"}
    found = ways.withColumns({name: F.lag(c).over(by_way) for name, c in previous.items()})
    moved = (F.col("ORIG_LATITUDE") != F.col("DEST_LATITUDE")) | (F.col("ORIG_LONGITUDE") != F.col("DEST_LONGITUDE"))
    in_time = F.col("ARRIVED_AT") <= F.col("DEPARTED_AT") + F.make_dt_interval(F.lit(0), F.lit(max_trip_hours))
    ends = ["ORIG_LATITUDE", "ORIG_LONGITUDE", "DEST_LATITUDE", "DEST_LONGITUDE"]
    path = F.greatest("_path", haversine_km(*map(F.col, ends))).alias("PATH_KM")
    return found.where(moved & in_time).select("USER_ID", "DEPARTED_AT", "ARRIVED_AT", *ends, "POINTS", path)


#: The same from the single trace rows between two stops, over {stays} and {trace}.
TRIPS_SQL = """
with stops as (
  select *, lead(STAY_START) over w as ARRIVED_AT, lead(LATITUDE) over w as lat2, lead(LONGITUDE) over w as lon2
  from ({stays}) s where LONGITUDE is not null and STAY_END >= STAY_START + interval 10 minute
  window w as (partition by USER_ID order by STAY_START)
),
moves as (
  select * from stops where ARRIVED_AT <= STAY_END + interval 12 hour and (lat2 <> LATITUDE or lon2 <> LONGITUDE)
),
points as (
  select m.USER_ID, m.STAY_END, t.START_TIME_LOCAL as seen, t.LATITUDE as lat, t.LONGITUDE as lon, 1 as point
  from moves m join ({trace}) t on t.USER_ID = m.USER_ID and t.START_TIME_LOCAL >= m.STAY_END and t.START_TIME_LOCAL < m.ARRIVED_AT and t.LONGITUDE is not null
  union all select USER_ID, STAY_END, STAY_START, LATITUDE, LONGITUDE, 0 from moves
  union all select USER_ID, STAY_END, ARRIVED_AT, lat2, lon2, 0 from moves
),
legs as (
  select *, lag(lat) over w as plat, lag(lon) over w as plon from points window w as (partition by USER_ID, STAY_END order by seen)
),
ways as (
  select USER_ID, STAY_END, sum(point)::bigint as POINTS,
         sum(2 * 6371.0088 * asin(sqrt(least(1, pow(sin(radians(lat - plat) / 2), 2)
             + cos(radians(plat)) * cos(radians(lat)) * pow(sin(radians(lon - plon) / 2), 2))))) as PATH_KM
  from legs where plat is not null group by all
)
select m.USER_ID, m.STAY_END as DEPARTED_AT, m.ARRIVED_AT, m.LATITUDE as ORIG_LATITUDE, m.LONGITUDE as ORIG_LONGITUDE,
       lat2 as DEST_LATITUDE, lon2 as DEST_LONGITUDE, POINTS, PATH_KM
from moves m join ways w on w.USER_ID = m.USER_ID and w.STAY_END = m.STAY_END"""
