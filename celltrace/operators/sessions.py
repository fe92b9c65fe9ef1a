"""Activity bursts: a subscriber's events grouped until a silence longer than the gap.

A window over each subscriber alone would send a probe that produces a large share of all rows
to one task. Events are windowed by (subscriber, time bucket) instead, with buckets at least as
wide as the gap (one hour by default; narrower buckets spread a hot subscriber further):

1. Within a bucket, an event starts a burst when the previous event of that bucket is more than
   the gap earlier.
2. The first event of a bucket starts a burst unless the last event of the previous bucket is
   within the gap (an event within the gap can only be in the previous bucket).
3. Each event belongs to the latest burst start at or before it: the running maximum inside its
   bucket, or else the last burst start of the earlier buckets, carried over a table with one row
   per (subscriber, bucket), which is bounded by the time span, not by the event count.

Burst totals are then an ordinary aggregation on (subscriber, burst start).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from celltrace.functions import time_bucket


def bursts(
    events: DataFrame,
    key: str,
    time: str,
    gap_minutes: int = 30,
    sums: tuple[str, ...] = (),
    bucket_minutes: int = 60,
) -> DataFrame:
    """One row per burst: key, SESSION_START, SESSION_END, RECORDS and the sum of each ``sums`` column."""
    if not 0 < gap_minutes <= bucket_minutes:
        raise ValueError("gap_minutes must be positive and at most bucket_minutes")
    gap = F.make_dt_interval(F.lit(0), F.lit(0), F.lit(gap_minutes))
    hour = F.make_dt_interval(F.lit(0), F.lit(0), F.lit(bucket_minutes))
    e = events.where(F.col(key).isNotNull() & F.col(time).isNotNull()).withColumn("_h", time_bucket(time, bucket_minutes))
    w = Window.partitionBy(key, "_h").orderBy(time)
    e = e.withColumn("_prev", F.lag(time).over(w))
    last = e.groupBy(key, "_h").agg(F.max(time).alias("_last"))
    prev_last = last.select(key, (F.col("_h") + hour).alias("_h"), F.col("_last").alias("_prev_hour_last"))
    e = e.join(prev_last, [key, "_h"], "left")
    starts = F.when(
        F.col("_prev").isNotNull(), F.col(time) > F.col("_prev") + gap
    ).otherwise(F.col("_prev_hour_last").isNull() | (F.col(time) > F.col("_prev_hour_last") + gap))
    e = e.withColumn("_start", F.when(starts, F.col(time)))
    # By range, so that records with the same time always share a burst, whatever their order.
    running = Window.partitionBy(key, "_h").orderBy(time).rangeBetween(Window.unboundedPreceding, 0)
    e = e.withColumn("_in_hour", F.max("_start").over(running))
    per_hour = e.groupBy(key, "_h").agg(F.max("_start").alias("_hour_start_max"))
    earlier = Window.partitionBy(key).orderBy("_h").rowsBetween(Window.unboundedPreceding, -1)
    carried = per_hour.select(key, "_h", F.max("_hour_start_max").over(earlier).alias("_carried"))
    e = e.join(carried, [key, "_h"]).withColumn("_burst", F.coalesce("_in_hour", "_carried"))
    return e.groupBy(key, "_burst").agg(
        F.min(time).alias("SESSION_START"),
        F.max(time).alias("SESSION_END"),
        F.count(F.lit(1)).alias("RECORDS"),
        *[F.sum(c).alias(c.upper()) for c in sums],
    ).drop("_burst")


def internet_bursts(first_sessions: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Bursts of one row per internet session, with uplink and downlink totals."""
    out = bursts(first_sessions, "imsi_fk", "start_time_local", gap_minutes, ("bytes_up", "bytes_down"))
    return out.select(
        F.col("imsi_fk").alias("IMSI_FK"), "SESSION_START", "SESSION_END", "RECORDS", "BYTES_UP", "BYTES_DOWN"
    )
