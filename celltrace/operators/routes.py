"""Routes that many users take: sequences of locations, of any length, passed without a break.

Routes grow by one location a round. A route can only be frequent if the two routes that lack its first
and its last location are, so a round looks only at places where both begin, one after the other. Each
round therefore reads what the one before left over, and the search ends where no route has enough users.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from celltrace.plans.workspace import materialized


def paths(trace: DataFrame, max_gap_minutes: int = 60) -> DataFrame:
    """USER_ID, _path, _place and _at: the locations of each user's paths, numbered without gaps.

    A path is a longest run of trace rows without a longer gap; repeats of a location in a row are one.
    """
    in_order = Window.partitionBy("USER_ID").orderBy("START_TIME_LOCAL")
    previous = F.lag(F.struct("START_TIME_LOCAL", "LATITUDE", "LONGITUDE")).over(in_order)
    gap = F.make_dt_interval(F.lit(0), F.lit(0), F.lit(max_gap_minutes))
    rows = trace.withColumn("_previous", previous)
    starts = F.col("_previous").isNull() | (F.col("START_TIME_LOCAL") > F.col("_previous.START_TIME_LOCAL") + gap)
    moved = ~(F.col("LATITUDE").eqNullSafe(F.col("_previous.LATITUDE")) & F.col("LONGITUDE").eqNullSafe(F.col("_previous.LONGITUDE")))
    path = F.count_if(starts).over(in_order).alias("_path")
    places = rows.select("USER_ID", path, "START_TIME_LOCAL", F.struct("LATITUDE", "LONGITUDE").alias("_place"), (starts | moved).alias("_new")).where("_new")
    return places.select("USER_ID", "_path", "_place", F.row_number().over(in_order).alias("_at"))


def _name(*parts: Column) -> Column:
    """128 bits that stand for a route, so that long ones don't have to travel."""
    return F.unhex(F.md5(F.concat(*parts)))


def frequent_routes(trace: DataFrame, min_users: int = 5, max_gap_minutes: int = 60) -> DataFrame:
    """LATITUDES, LONGITUDES and USERS of every route that at least ``min_users`` users take.

    A route is any unbroken piece of a path with two or more locations. Each user counts once.
    """
    steps = paths(trace, max_gap_minutes)
    place = F.to_json("_place", {"ignoreNullFields": "false"}).cast("binary")
    # A location alone is a route of length one, here whatever its number of users.
    spots = materialized(steps.select("USER_ID", "_path", "_at", "_place", _name(place).alias("_route")), "places")
    known = spots.groupBy("_route").agg(F.array(F.first("_place")).alias("_places"))
    spots, found = spots.drop("_place"), []
    following = F.lead(F.struct("_at", "_route")).over(Window.partitionBy("USER_ID", "_path").orderBy("_at"))
    while True:
        pairs = spots.withColumn("_next", following).where(F.col("_next._at") == F.col("_at") + 1)
        longer = pairs.select("USER_ID", "_path", "_at", F.col("_route").alias("_head"), F.col("_next._route").alias("_tail"))
        longer = longer.withColumn("_route", _name(F.col("_head"), F.col("_tail")))
        users = longer.groupBy("_route", "_head", "_tail").agg(F.count_distinct("USER_ID").alias("USERS")).where(F.col("USERS") >= min_users)
        starts = known.select(F.col("_route").alias("_head"), "_places")
        ends = known.select(F.col("_route").alias("_tail"), F.element_at("_places", -1).alias("_last"))
        named = users.join(starts, "_head").join(ends, "_tail")
        known = materialized(named.select("_route", F.concat("_places", F.array("_last")).alias("_places"), "USERS"), "routes")
        found.append(known)
        if known.isEmpty():
            break
        spots = materialized(longer.select("USER_ID", "_path", "_at", "_route").join(known, "_route", "left_semi"), "places")
    routes = reduce(DataFrame.unionByName, found)
    return routes.select(F.col("_places.LATITUDE").alias("LATITUDES"), F.col("_places.LONGITUDE").alias("LONGITUDES"), "USERS")


#: All pieces of all paths, counted, over {trace}.
FREQUENT_ROUTES_SQL = """
with t as (
  select *, lag(START_TIME_LOCAL) over w as pt, lag(LATITUDE) over w as plat, lag(LONGITUDE) over w as plon
  from ({trace}) t window w as (partition by USER_ID order by START_TIME_LOCAL)
),
p as (select *, count(*) filter (where pt is null or START_TIME_LOCAL > pt + interval 60 minute) over (partition by USER_ID order by START_TIME_LOCAL) as path from t),
s as (
  select * from p
  where pt is null or START_TIME_LOCAL > pt + interval 60 minute or LATITUDE <> plat or LONGITUDE is distinct from plon
),
n as (select USER_ID, path, list(LATITUDE order by START_TIME_LOCAL) as lats, list(LONGITUDE order by START_TIME_LOCAL) as lons from s group by all),
pieces as (
  select USER_ID, lats[i:j] as LATITUDES, lons[i:j] as LONGITUDES
  from n, unnest(range(1, len(lats))) a(i), unnest(range(i + 1, least(len(lats), i + 40) + 1)) b(j)
)
select LATITUDES, LONGITUDES, count(distinct USER_ID) as USERS from pieces group by all having count(distinct USER_ID) >= 5"""
