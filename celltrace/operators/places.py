"""Significant places: each user's stay locations clustered by spatial density.

Stay locations closer than ``eps_km`` are linked, and linked locations form one place
(single-linkage density clustering, DBSCAN with one point per core). Only the linking is a Python
function, over the distinct stay locations of each user, which are bounded by the cells of the
network; it takes many users in one call. A location without a longitude has no distance to others
and is a place of its own.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from celltrace.functions.geo import EARTH_RADIUS_KM


def _components(lat: np.ndarray, lon: np.ndarray, eps_km: float) -> np.ndarray:
    """For each location the index of the first one it is linked with, over any number of links."""
    phi, lmb = np.radians(lat), np.radians(lon)
    found = np.full(len(lat), -1, dtype="int32")
    for first in range(len(lat)):
        if found[first] >= 0:
            continue
        found[first] = first
        reached = [first]
        while reached:
            i = reached.pop()
            rest = np.nonzero(found < 0)[0]
            a = np.sin((phi[rest] - phi[i]) / 2) ** 2 + np.cos(phi[i]) * np.cos(phi[rest]) * np.sin((lmb[rest] - lmb[i]) / 2) ** 2
            close = rest[2 * EARTH_RADIUS_KM * np.arcsin(np.sqrt(np.minimum(1.0, a))) <= eps_km]
            found[close] = first
            reached.extend(close)
    return found


def stay_places(stays: DataFrame, eps_km: float = 0.5) -> DataFrame:
    """Places per user from stay segments (USER_ID, LATITUDE, LONGITUDE, SLOTS per stay)."""

    @F.pandas_udf("array<int>")
    def places(lat: pd.Series, lon: pd.Series) -> pd.Series:
        return pd.Series([_components(np.asarray(a, "float64"), np.asarray(b, "float64"), eps_km) for a, b in zip(lat, lon)], dtype="object")

    per_location = stays.groupBy("USER_ID", "LATITUDE", "LONGITUDE").agg(
        F.count(F.lit(1)).alias("STAYS"), F.sum("SLOTS").cast("bigint").alias("SLOTS")
    )
    users = per_location.groupBy("USER_ID").agg(F.sort_array(F.collect_list(F.struct("LATITUDE", "LONGITUDE", "STAYS", "SLOTS"))).alias("at"))
    users = users.select("USER_ID", "at", places("at.LATITUDE", "at.LONGITUDE").alias("place"))
    located = users.select("USER_ID", F.explode(F.arrays_zip("at", "place")).alias("_l")).select("USER_ID", "_l.place", "_l.at.*")
    found = located.groupBy("USER_ID", "place").agg(
        (F.sum(F.col("LATITUDE") * F.col("SLOTS")) / F.sum("SLOTS")).alias("LATITUDE"),
        (F.sum(F.col("LONGITUDE") * F.col("SLOTS")) / F.sum("SLOTS")).alias("LONGITUDE"),
        F.sum("STAYS").alias("STAYS"),
        F.sum("SLOTS").alias("SLOTS"),
        F.count(F.lit(1)).cast("bigint").alias("LOCATIONS"),
    )
    order = Window.partitionBy("USER_ID").orderBy(F.desc("SLOTS"), F.asc("LATITUDE"), F.asc_nulls_last("LONGITUDE"))
    return found.select("USER_ID", F.row_number().over(order).alias("PLACE_ID"), "LATITUDE", "LONGITUDE", "STAYS", "SLOTS", "LOCATIONS")
