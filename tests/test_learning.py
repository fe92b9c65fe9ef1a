"""Learned jobs checked on held-out data, places and watermark drops against brute force."""

import datetime as dt
import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from celltrace.operators.places import stay_places
from celltrace.operators.watermark import dropped_by_watermark
from celltrace.plans import learning
from celltrace.sources.tables import read_feeds


def _auc(rows):
    pos = [r.P_M2M for r in rows if r.LABEL == 1]
    neg = [r.P_M2M for r in rows if r.LABEL == 0]
    return sum((p > n) + 0.5 * (p == n) for p in pos for n in neg) / (len(pos) * len(neg))


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_m2m_classifier_auc(spark, data_dir, scale):
    rows = learning.m2m_classifier(spark, os.path.join(data_dir, scale)).collect()
    assert rows and all(r.USER_ID % 5 == 0 and 0.0 <= r.P_M2M <= 1.0 for r in rows)
    assert _auc(rows) >= 0.9


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_next_location_at_least_previous_location(spark, data_dir, scale):
    src = os.path.join(data_dir, scale)
    pred = learning.next_location_predictor(spark, src)
    from celltrace.operators.trace import trace

    w = Window.partitionBy("USER_ID").orderBy("START_TIME_LOCAL")
    tr = trace(read_feeds(spark, src))
    prev = tr.withColumn("_plat", F.lag("LATITUDE").over(w)).withColumn("_plon", F.lag("LONGITUDE").over(w))
    j = pred.join(prev, ["USER_ID", "START_TIME_LOCAL"])
    hit = F.col("PRED_LATITUDE").eqNullSafe(F.col("LATITUDE")) & F.col("PRED_LONGITUDE").eqNullSafe(F.col("LONGITUDE"))
    base = F.col("_plat").eqNullSafe(F.col("LATITUDE")) & F.col("_plon").eqNullSafe(F.col("LONGITUDE"))
    r = j.agg(F.sum(hit.cast("int")).alias("hit"), F.sum(base.cast("int")).alias("base"), F.count(F.lit(1)).alias("n")).first()
    assert r.n == pred.count() > 0
    assert r.hit >= r.base
    assert pred.where(F.col("START_TIME_LOCAL") < F.lit(learning.TEST_FROM).cast("timestamp_ntz")).count() == 0


def test_places_merge_close_locations_only(spark):
    import math

    # Made-up stays: two cells 100 m apart, one 20 km away, one without a longitude.
    t0 = dt.datetime(2026, 3, 16, 8, 0, 0)
    stays = spark.createDataFrame(
        [
            (1, t0, 45.0, 9.0, 4),
            (1, t0, 45.0009, 9.0, 2),
            (1, t0, 45.2, 9.0, 1),
            (1, t0, 45.3, None, 3),
            (2, t0, 44.0, 8.0, 5),
        ],
        "USER_ID bigint, STAY_START timestamp_ntz, LATITUDE double, LONGITUDE double, SLOTS bigint",
    )
    got = sorted((tuple(r) for r in stay_places(stays, eps_km=0.5).collect()), key=lambda r: (r[0], r[1]))
    assert [(r[0], r[1], r[5], r[6]) for r in got] == [(1, 1, 6, 2), (1, 2, 3, 1), (1, 3, 1, 1), (2, 1, 5, 1)]
    assert math.isclose(got[0][2], (45.0 * 4 + 45.0009 * 2) / 6)
    assert got[1][3] is None


def test_places_link_over_chains_and_many_users_share_a_call(spark):
    # Made-up stays: a chain of cells 400 m apart, in no order, so its ends meet only over the others.
    chain = [45.0 + 0.0036 * i for i in (5, 0, 3, 1, 4, 2)]
    stays = spark.createDataFrame([(u, lat, 9.0, 1) for u in range(20) for lat in chain], "USER_ID bigint, LATITUDE double, LONGITUDE double, SLOTS bigint")
    places = stay_places(stays, eps_km=0.5)
    assert "GroupsInPandas" not in places._jdf.queryExecution().optimizedPlan().toString()
    assert sorted((r.USER_ID, r.PLACE_ID, r.LOCATIONS) for r in places.collect()) == [(u, 1, 6) for u in range(20)]


def test_watermark_drops_match_brute_force(spark, data_dir):
    feeds = read_feeds(spark, os.path.join(data_dir, "sf0.001"))
    got = {(r.FEED, r.RECORD_ID, r.LOADED_AT) for r in dropped_by_watermark(feeds, 60).collect()}
    from celltrace.operators.feeds import all_records

    rows = [r for r in all_records(feeds).collect() if r.START_TIME_LOCAL is not None]
    def batch(t):
        return t.replace(minute=0, second=0, microsecond=0)

    want = set()
    for r in rows:
        b = batch(r.LOADED_AT)
        seen = {}
        for o in rows:
            if batch(o.LOADED_AT) < b:
                seen[o.FEED] = max(seen.get(o.FEED, o.START_TIME_LOCAL), o.START_TIME_LOCAL)
        if len(seen) == len(feeds) and r.START_TIME_LOCAL < min(seen.values()) - dt.timedelta(minutes=60):
            want.add((r.FEED, r.RECORD_ID, r.LOADED_AT))
    assert got == want
