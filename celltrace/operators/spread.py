"""Spread by presence: when something carried by one user could have reached every other user.

Two users meet in a slot when they are at the same location. What is carried passes on at a meeting
if one of the two had it in an earlier slot, so a chain of meetings never leads back in time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from celltrace.plans.workspace import materialized

PLACE = ["START_TIME_LOCAL", "LATITUDE", "_lon", "_no_lon"]


def most_seen_user(trace: DataFrame) -> int | None:
    """The user with the most trace rows, the smaller id of several; None for an empty trace."""
    row = trace.groupBy("USER_ID").count().orderBy(F.desc("count"), "USER_ID").first()
    return None if row is None else row["USER_ID"]


def _meetings(trace: DataFrame) -> DataFrame:
    """Trace rows at places where others are in the same slot; a null longitude becomes a plain key."""
    rows = trace.select(
        "USER_ID", "START_TIME_LOCAL", "LATITUDE", F.coalesce("LONGITUDE", F.lit(0.0)).alias("_lon"), F.col("LONGITUDE").isNull().alias("_no_lon")
    )
    shared = rows.groupBy(*PLACE).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
    return rows.join(shared, PLACE, "left_semi")


def exposure(trace: DataFrame, seed: int | None = None) -> DataFrame:
    """USER_ID and EXPOSED_AT of every user whom ``seed`` (default: :func:`most_seen_user`) could reach.

    The seed is exposed in its first slot, everybody else in the first slot in which they meet the
    seed or a user exposed in an earlier slot. A seed without trace rows gives an empty result.

    Each round follows the meetings of users whose exposure is new or became earlier, from the new
    slot up to the old one. So each of a user's meetings is followed once however many rounds there
    are, and a busy place sends one row per user, not one per pair.
    """
    seed = most_seen_user(trace) if seed is None else seed
    first = trace.where(F.col("USER_ID") == F.lit(seed)).groupBy("USER_ID").agg(F.min("START_TIME_LOCAL").alias("EXPOSED_AT"))
    meetings = materialized(_meetings(trace), "meetings")
    exposed = materialized(first, "exposed")
    # The seed passes on in its first slot already; all others only after theirs.
    news = exposed.select("USER_ID", (F.col("EXPOSED_AT") - F.expr("INTERVAL 1 SECOND")).alias("_after"), F.lit(None).cast("timestamp_ntz").alias("_until"))
    while not news.isEmpty():
        slot = F.col("START_TIME_LOCAL")
        passing = meetings.join(news, "USER_ID").where((slot > F.col("_after")) & (F.col("_until").isNull() | (slot <= F.col("_until"))))
        met = meetings.join(passing.select(*PLACE).distinct(), PLACE).groupBy("USER_ID").agg(F.min("START_TIME_LOCAL").alias("_met"))
        both = exposed.join(met, "USER_ID", "full_outer")
        exposed = materialized(both.select("USER_ID", F.least("EXPOSED_AT", "_met").alias("EXPOSED_AT"), F.col("EXPOSED_AT").alias("_before")), "exposed")
        news = exposed.where(F.col("_before").isNull() | (F.col("EXPOSED_AT") < F.col("_before"))).select(
            "USER_ID", F.col("EXPOSED_AT").alias("_after"), F.col("_before").alias("_until")
        )
        exposed = exposed.drop("_before")
    return exposed


#: Users reached by any chain of meetings that goes forward in time, each with the earliest slot.
EXPOSURE_SQL = """
with recursive trace as ({trace}),
seed as (select USER_ID, min(START_TIME_LOCAL) as slot from trace group by USER_ID order by count(*) desc, USER_ID limit 1),
reached(USER_ID, slot, after) as (
  select USER_ID, slot, slot - interval 1 second from seed
  union
  select b.USER_ID, b.START_TIME_LOCAL, b.START_TIME_LOCAL
  from reached r
  join trace a on a.USER_ID = r.USER_ID and a.START_TIME_LOCAL > r.after
  join trace b on b.START_TIME_LOCAL = a.START_TIME_LOCAL and b.LATITUDE = a.LATITUDE
    and b.LONGITUDE is not distinct from a.LONGITUDE and b.USER_ID <> a.USER_ID
)
select USER_ID, min(slot) as EXPOSED_AT from reached group by USER_ID"""
