"""Approximate aggregates for dashboards over very large traces.

Distinct counts use sketches that merge map-side, so no per-group set of ids is ever built. Where
groups are few, that is Spark's HyperLogLog++ (``approx_count_distinct``), which takes its full size
for each group at once. Where they are many, it is ``hll_sketch_agg``, whose sketches grow with what
they count. Quantiles use the Greenwald-Khanna summary behind ``percentile_approx``, whose rank error
is at most 1/accuracy of the row count.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from celltrace.functions import day_of, hour_start

LOCATION = ("LATITUDE", "LONGITUDE")


def approx_hourly_presence(trace: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Estimated distinct users (never below 1) and exact rows per location and hour.

    ``rsd`` is the largest relative standard deviation of the estimate, from 0.0008 up.
    """
    size = max(4, math.ceil(2 * math.log2(1.04 / rsd)))  # a sketch of 2**size registers
    users = F.hll_sketch_estimate(F.hll_sketch_agg("USER_ID", size))
    return trace.groupBy(*LOCATION, hour_start("START_TIME_LOCAL").alias("HOUR_START")).agg(
        F.greatest(F.lit(1), users).cast("bigint").alias("USERS_APPROX"),
        F.count(F.lit(1)).alias("SLOTS"),
    )


def approx_daily_active_users(obs: DataFrame, rsd: float = 0.005) -> DataFrame:
    """Estimated distinct users per day and feed tag."""
    return obs.groupBy(day_of("START_TIME_LOCAL").alias("DAY"), "TYPE").agg(
        F.approx_count_distinct("USER_ID", rsd).cast("bigint").alias("USERS_APPROX")
    )


def per_user_quantiles(obs: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Exact user count and maximum, approximate 50th/90th/99th percentiles of rows per user."""
    per_user = obs.groupBy("USER_ID").agg(F.count(F.lit(1)).alias("_n"))
    q = F.percentile_approx("_n", [0.5, 0.9, 0.99], accuracy)
    return per_user.agg(
        F.count(F.lit(1)).alias("USERS"), q.alias("_q"), F.max("_n").alias("MAX_N")
    ).select(
        "USERS",
        F.col("_q")[0].cast("bigint").alias("P50"),
        F.col("_q")[1].cast("bigint").alias("P90"),
        F.col("_q")[2].cast("bigint").alias("P99"),
        F.col("MAX_N").cast("bigint").alias("MAX_N"),
    )
