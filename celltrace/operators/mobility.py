"""Mobility measures computed from the trace.

A location is the (LATITUDE, LONGITUDE) pair, a null longitude being a value of its own; ties
between locations go to the smaller latitude, then the smaller longitude, null last. Per-user
windows are partitioned by user: the trace holds at most one row per user and 30-second slot, so
even the busiest subscriber contributes a bounded number of rows to a window partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from celltrace.functions import day_of, haversine_km, hour_start

LOCATION = ("LATITUDE", "LONGITUDE")


def _location_tiebreak() -> list[Column]:
    return [F.col("LATITUDE").asc(), F.col("LONGITUDE").asc_nulls_last()]


def _same_location(lat: str, lon: str, lat2: str, lon2: str) -> Column:
    return F.col(lat).eqNullSafe(F.col(lat2)) & F.col(lon).eqNullSafe(F.col(lon2))


def _seconds_between(a: Column, b: Column) -> Column:
    return F.timestamp_diff("SECOND", a, b)


def _most_frequent(trace: DataFrame, where: Column, count_name: str) -> DataFrame:
    counts = trace.where(where).groupBy("USER_ID", *LOCATION).agg(F.count(F.lit(1)).alias(count_name))
    w = Window.partitionBy("USER_ID").orderBy(F.col(count_name).desc(), *_location_tiebreak())
    return counts.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def home_location(trace: DataFrame) -> DataFrame:
    """Each user's location with the most night slots (22:00 to 06:00 wall clock)."""
    h = F.hour("START_TIME_LOCAL")
    return _most_frequent(trace, (h >= 22) | (h < 6), "NIGHT_SLOTS")


def work_location(trace: DataFrame) -> DataFrame:
    """Each user's location with the most slots on weekdays between 09:00 and 17:00."""
    h = F.hour("START_TIME_LOCAL")
    dow = F.dayofweek(day_of("START_TIME_LOCAL"))
    return _most_frequent(trace, (dow >= 2) & (dow <= 6) & (h >= 9) & (h < 17), "WORK_SLOTS")


def radius_of_gyration(trace: DataFrame) -> DataFrame:
    """Root mean squared haversine distance (km) of each user's points from their centroid."""
    t = trace.where(F.col("LONGITUDE").isNotNull())
    w = Window.partitionBy("USER_ID")
    t = t.withColumn("_clat", F.avg("LATITUDE").over(w)).withColumn("_clon", F.avg("LONGITUDE").over(w))
    d = haversine_km(F.col("LATITUDE"), F.col("LONGITUDE"), F.col("_clat"), F.col("_clon"))
    return t.groupBy("USER_ID").agg(
        F.count(F.lit(1)).alias("N_POINTS"), F.sqrt(F.avg(d * d)).alias("RG_KM")
    )


def user_daily_activity(trace: DataFrame) -> DataFrame:
    """Per user and day: slots, distinct locations, first and last slot."""
    per_loc = trace.groupBy("USER_ID", day_of("START_TIME_LOCAL").alias("DAY"), *LOCATION).agg(
        F.count(F.lit(1)).alias("_n"), F.min("START_TIME_LOCAL").alias("_first"), F.max("START_TIME_LOCAL").alias("_last")
    )
    return per_loc.groupBy("USER_ID", "DAY").agg(
        F.sum("_n").cast("bigint").alias("SLOTS"),
        F.count(F.lit(1)).alias("LOCATIONS"),
        F.min("_first").alias("FIRST_SLOT"),
        F.max("_last").alias("LAST_SLOT"),
    )


def location_hourly_presence(trace: DataFrame) -> DataFrame:
    """Distinct users and trace rows per location and hour."""
    return trace.groupBy(*LOCATION, hour_start("START_TIME_LOCAL").alias("HOUR_START")).agg(
        F.count_distinct("USER_ID").alias("USERS"), F.count(F.lit(1)).alias("SLOTS")
    )


def _with_previous(trace: DataFrame) -> DataFrame:
    w = Window.partitionBy("USER_ID").orderBy("START_TIME_LOCAL")
    return (
        trace.withColumn("_prev_time", F.lag("START_TIME_LOCAL").over(w))
        .withColumn("_prev_lat", F.lag("LATITUDE").over(w))
        .withColumn("_prev_lon", F.lag("LONGITUDE").over(w))
    )


def _within(minutes: int) -> Column:
    return F.col("START_TIME_LOCAL") <= F.col("_prev_time") + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(minutes))


def origin_destination_flows(trace: DataFrame, max_gap_minutes: int = 60) -> DataFrame:
    """Moves between different locations of consecutive trace rows, per destination hour."""
    p = _with_previous(trace)
    moves = p.where(
        F.col("_prev_time").isNotNull()
        & _within(max_gap_minutes)
        & ~_same_location("_prev_lat", "_prev_lon", "LATITUDE", "LONGITUDE")
    )
    return moves.groupBy(
        F.col("_prev_lat").alias("ORIG_LATITUDE"),
        F.col("_prev_lon").alias("ORIG_LONGITUDE"),
        F.col("LATITUDE").alias("DEST_LATITUDE"),
        F.col("LONGITUDE").alias("DEST_LONGITUDE"),
        hour_start("START_TIME_LOCAL").alias("HOUR_START"),
    ).agg(F.count(F.lit(1)).alias("MOVES"))


def transition_model(trace: DataFrame, max_gap_minutes: int = 60) -> DataFrame:
    """First-order transition counts and probabilities between locations, pooled over users."""
    p = _with_previous(trace).where(F.col("_prev_time").isNotNull() & _within(max_gap_minutes))
    counts = p.groupBy(
        F.col("_prev_lat").alias("ORIG_LATITUDE"),
        F.col("_prev_lon").alias("ORIG_LONGITUDE"),
        F.col("LATITUDE").alias("DEST_LATITUDE"),
        F.col("LONGITUDE").alias("DEST_LONGITUDE"),
    ).agg(F.count(F.lit(1)).alias("TRANSITIONS"))
    w = Window.partitionBy("ORIG_LATITUDE", "ORIG_LONGITUDE")
    return counts.withColumn("PROBABILITY", F.col("TRANSITIONS") / F.sum("TRANSITIONS").over(w))


def stay_segments(trace: DataFrame, max_gap_minutes: int = 30) -> DataFrame:
    """Runs of consecutive slots at one location, each slot at most ``max_gap_minutes`` after the last."""
    p = _with_previous(trace)
    new_stay = (
        F.col("_prev_time").isNull()
        | ~_within(max_gap_minutes)
        | ~_same_location("_prev_lat", "_prev_lon", "LATITUDE", "LONGITUDE")
    )
    w = Window.partitionBy("USER_ID").orderBy("START_TIME_LOCAL").rowsBetween(Window.unboundedPreceding, 0)
    s = p.withColumn("_stay", F.sum(new_stay.cast("int")).over(w))
    return s.groupBy("USER_ID", "_stay").agg(
        F.min("START_TIME_LOCAL").alias("STAY_START"),
        (F.max("START_TIME_LOCAL") + F.expr("INTERVAL 30 SECONDS")).alias("STAY_END"),
        F.first("LATITUDE").alias("LATITUDE"),
        F.first("LONGITUDE").alias("LONGITUDE"),
        F.count(F.lit(1)).alias("SLOTS"),
    ).drop("_stay")


def top_locations(trace: DataFrame, k: int = 3) -> DataFrame:
    """Each user's k most frequented locations with their slot counts."""
    counts = trace.groupBy("USER_ID", *LOCATION).agg(F.count(F.lit(1)).alias("SLOTS"))
    w = Window.partitionBy("USER_ID").orderBy(F.col("SLOTS").desc(), *_location_tiebreak())
    return (
        counts.withColumn("RANK", F.row_number().over(w))
        .where(F.col("RANK") <= k)
        .select("USER_ID", "RANK", *LOCATION, "SLOTS")
    )


def busiest_locations(trace: DataFrame, k: int = 20) -> DataFrame:
    """The k locations with the most distinct users (ordered limit, then numbered)."""
    users = trace.groupBy(*LOCATION).agg(F.count_distinct("USER_ID").alias("USERS"))
    order = [F.col("USERS").desc(), *_location_tiebreak()]
    top = users.orderBy(*order).limit(k).withColumn("_one", F.lit(1))
    w = Window.partitionBy("_one").orderBy(*order)
    return top.select(F.row_number().over(w).alias("RANK"), *LOCATION, "USERS")


def location_entropy(trace: DataFrame) -> DataFrame:
    """Shannon entropy in bits of each user's share of trace rows per location."""
    counts = trace.groupBy("USER_ID", *LOCATION).agg(F.count(F.lit(1)).alias("_c"))
    w = Window.partitionBy("USER_ID")
    counts = counts.withColumn("_t", F.sum("_c").over(w))
    term = (F.col("_c") / F.col("_t")) * F.log2(F.col("_t") / F.col("_c"))
    return counts.groupBy("USER_ID").agg(F.count(F.lit(1)).alias("LOCATIONS"), F.sum(term).alias("ENTROPY_BITS"))


def trace_gaps(trace: DataFrame, min_gap_hours: int = 6) -> DataFrame:
    """Consecutive trace rows of a user more than ``min_gap_hours`` apart."""
    p = _with_previous(trace).where(F.col("_prev_time").isNotNull())
    secs = _seconds_between(F.col("_prev_time"), F.col("START_TIME_LOCAL"))
    return p.where(secs > min_gap_hours * 3600).select(
        "USER_ID",
        F.col("_prev_time").alias("GAP_START"),
        F.col("START_TIME_LOCAL").alias("GAP_END"),
        secs.cast("bigint").alias("GAP_SECONDS"),
    )


def daily_completeness(trace: DataFrame) -> DataFrame:
    """Per day: distinct users, trace rows and rows without a longitude."""
    return trace.groupBy(day_of("START_TIME_LOCAL").alias("DAY")).agg(
        F.count_distinct("USER_ID").alias("USERS"),
        F.count(F.lit(1)).alias("TRACE_ROWS"),
        F.sum(F.when(F.col("LONGITUDE").isNull(), 1).otherwise(0)).cast("bigint").alias("NULL_LONGITUDE_ROWS"),
    )


def k_anonymity(trace: DataFrame, k: int = 5) -> DataFrame:
    """Share of each user's rows in location-hours seen by fewer than k distinct users.

    Rows are first reduced to one per user and location-hour, so the join that brings back the
    user count of each location-hour carries at most one row per user even at a busy hub.
    """
    per_user_cell = trace.groupBy("USER_ID", *LOCATION, hour_start("START_TIME_LOCAL").alias("_hour")).agg(
        F.count(F.lit(1)).alias("_rows")
    )
    cell_users = per_user_cell.groupBy(*LOCATION, "_hour").agg(F.count(F.lit(1)).alias("_users"))
    keys = [
        per_user_cell.LATITUDE == cell_users.LATITUDE,
        per_user_cell.LONGITUDE.eqNullSafe(cell_users.LONGITUDE),
        per_user_cell._hour == cell_users._hour,
    ]
    j = per_user_cell.join(cell_users, keys).select(per_user_cell.USER_ID, "_rows", "_users")
    rare = F.when(F.col("_users") < k, F.col("_rows")).otherwise(0)
    agg = j.groupBy("USER_ID").agg(F.sum("_rows").cast("bigint").alias("ROWS"), F.sum(rare).cast("bigint").alias("RARE_ROWS"))
    return agg.withColumn("RARE_SHARE", F.col("RARE_ROWS") / F.col("ROWS"))


def grid_cell(c: str) -> Column:
    """The lower edge of the 0.01-degree grid cell that holds a coordinate, taken at 5 decimals."""
    return F.floor(F.col(c).cast("decimal(12,5)"), F.lit(2)).cast("decimal(7,2)")


def generalized_trace(trace: DataFrame) -> DataFrame:
    """Trace rows per user, hour and 0.01-degree grid cell (coordinates taken at 5 decimals,
    then cut down to 2)."""
    return trace.groupBy(
        "USER_ID",
        hour_start("START_TIME_LOCAL").alias("HOUR_START"),
        grid_cell("LATITUDE").alias("LAT_CELL"),
        grid_cell("LONGITUDE").alias("LON_CELL"),
    ).agg(F.count(F.lit(1)).alias("SLOTS"))


def sample_users(trace: DataFrame, percent: int = 5) -> DataFrame:
    """Every row of the users whose pseudonym modulo 100 is below ``percent``.

    The pseudonym is a hash, so the choice is a stable, unbiased sample that does not depend on
    the input size; a user is either in the sample with all rows or absent.
    """
    return trace.where(F.pmod(F.col("USER_ID"), F.lit(100)) < percent)


def feed_mix(obs: DataFrame) -> DataFrame:
    """Each user's observations per feed and in total."""
    def n(tag: str) -> Column:
        return F.sum(F.when(F.col("TYPE") == tag, 1).otherwise(0)).cast("bigint")

    return obs.groupBy("USER_ID").agg(
        n("2g CP").alias("OBS_2G"), n("3g CP").alias("OBS_3G"), n("UP - all").alias("OBS_UP"), F.count(F.lit(1)).alias("TOTAL")
    )


def type_mix(trace: DataFrame, user_types: DataFrame) -> DataFrame:
    """Distinct users of each subscriber type per location and day.

    ``user_types`` has USER_ID and SUBSCRIBER_TYPE, one row per user.
    """
    t = trace.join(user_types, "USER_ID", "left").withColumn(
        "SUBSCRIBER_TYPE", F.coalesce("SUBSCRIBER_TYPE", F.lit("unknown"))
    )
    return t.groupBy(*LOCATION, day_of("START_TIME_LOCAL").alias("DAY"), "SUBSCRIBER_TYPE").agg(
        F.count_distinct("USER_ID").alias("USERS")
    )
