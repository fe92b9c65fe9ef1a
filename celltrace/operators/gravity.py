"""The gravity model of mobility: moves between two places by their numbers of users and distance."""

from __future__ import annotations

import math
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from celltrace.functions import haversine_km
from celltrace.operators.mobility import transition_model

FIT_SCHEMA = "PAIRS bigint, INTERCEPT double, ORIGIN_EXP double, DEST_EXP double, DISTANCE_EXP double, R2 double"
TERMS = ["_origin", "_destination", "_distance", "_moves"]
#: The smallest eigenvalue of the terms' correlations at which they count as independent.
INDEPENDENT = 1e-10


def flows(trace: DataFrame, max_gap_minutes: int = 60) -> DataFrame:
    """Ordered pairs of locations with the MOVES between them, the users seen at both and their distance.

    A move is two consecutive trace rows of a user at different locations. Rows without a longitude
    are left out beforehand, so the rows before and after them are consecutive.
    """
    located = trace.where(F.col("LONGITUDE").isNotNull())
    users = located.select("LATITUDE", "LONGITUDE", "USER_ID").distinct().groupBy("LATITUDE", "LONGITUDE").agg(F.count(F.lit(1)).alias("USERS"))
    ends = [["ORIG_LATITUDE", "ORIG_LONGITUDE"], ["DEST_LATITUDE", "DEST_LONGITUDE"]]
    pairs = transition_model(located, max_gap_minutes).where(
        (F.col("ORIG_LATITUDE") != F.col("DEST_LATITUDE")) | (F.col("ORIG_LONGITUDE") != F.col("DEST_LONGITUDE"))
    )
    pairs = pairs.select(*ends[0], *ends[1], F.col("TRANSITIONS").alias("MOVES"))
    pairs = pairs.join(users.toDF(*ends[0], "ORIG_USERS"), ends[0]).join(users.toDF(*ends[1], "DEST_USERS"), ends[1])
    return pairs.withColumn("DISTANCE_KM", haversine_km(*(F.col(c) for c in ends[0] + ends[1])))


def fit(pairs: DataFrame) -> DataFrame:
    """One row: the least-squares fit of ln MOVES on the logarithms of both numbers of users and of the distance.

    Only counts, means and covariances reach the driver. Coefficients and R2 are null if the pairs
    don't determine a single fit: too few of them, terms that depend on each other, or a distance of 0.
    """
    logs = pairs.select(
        F.ln("ORIG_USERS").alias("_origin"), F.ln("DEST_USERS").alias("_destination"), F.ln("DISTANCE_KM").alias("_distance"), F.ln("MOVES").alias("_moves")
    )
    places = list(combinations_with_replacement(range(4), 2))
    sums = logs.agg(
        F.count(F.lit(1)), F.count("_distance"), *[F.avg(t) for t in TERMS], *[F.covar_pop(TERMS[i], TERMS[j]) for i, j in places]
    ).first()
    n, usable, means = sums[0], sums[1], sums[2:6]
    row = (n, None, None, None, None, None)
    if n == usable > 3:
        spread = np.zeros((4, 4))
        for (i, j), value in zip(places, sums[6:], strict=True):
            spread[i, j] = spread[j, i] = value
        scale = np.sqrt(np.diag(spread)[:3])
        related = spread[:3, :3] / np.outer(scale, scale) if scale.all() else np.zeros((3, 3))
        if np.linalg.eigvalsh(related)[0] > INDEPENDENT:
            slopes = np.linalg.solve(related, spread[:3, 3] / scale) / scale
            intercept = means[3] - math.fsum(s * m for s, m in zip(slopes, means))
            explained = float(slopes @ spread[:3, 3] / spread[3, 3]) if spread[3, 3] > 0 else None
            row = (n, intercept, *map(float, slopes), explained)
    return pairs.sparkSession.createDataFrame([row], FIT_SCHEMA)
