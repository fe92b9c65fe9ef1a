"""The gravity fit against numpy. All rows are made up for the test."""

import datetime as dt
import random

import numpy as np
import pytest

from celltrace.operators import gravity
from celltrace.sources.schemas import TRACE

PAIR = "ORIG_USERS bigint, DEST_USERS bigint, DISTANCE_KM double, MOVES bigint"


def fit(spark, pairs):
    return tuple(gravity.fit(spark.createDataFrame(pairs, PAIR)).first())


def test_equals_least_squares_of_numpy(spark):
    rng = random.Random(1)
    pairs = [(rng.randint(1, 500), rng.randint(1, 500), rng.uniform(0.1, 90), rng.randint(1, 60)) for _ in range(200)]
    o, d, k, m = np.log(np.array(pairs, float)).T
    terms = np.column_stack([np.ones(200), o, d, k])
    want = np.linalg.lstsq(terms, m, rcond=None)[0]
    r2 = 1 - ((m - terms @ want) ** 2).sum() / ((m - m.mean()) ** 2).sum()
    got = fit(spark, pairs)
    assert got[0] == 200 and got[1:] == pytest.approx((*want, r2), rel=1e-9)


def test_pairs_that_determine_no_single_fit(spark):
    varied = [(1, 5, 2.0, 3), (2, 9, 3.5, 4), (7, 2, 1.5, 9), (4, 4, 8.0, 1), (9, 3, 5.0, 2)]
    assert None not in fit(spark, varied)
    for pairs in ([], varied[:3], [(n, n, k, m) for n, _, k, m in varied], [(3, d, k, m) for _, d, k, m in varied], [*varied, (5, 6, 0.0, 7)]):
        assert fit(spark, pairs) == (len(pairs), None, None, None, None, None)
    same_moves = fit(spark, [(o, d, k, 4) for o, d, k, _ in varied])
    assert same_moves[:2] == (5, pytest.approx(np.log(4))) and same_moves[5] is None


def test_flows_of_a_small_trace(spark):
    t = lambda minutes: dt.datetime(2024, 1, 1, 10) + dt.timedelta(minutes=minutes)
    a, b = (45.0, 9.0), (45.0, 10.0)
    rows = [(1, t(0), *a), (1, t(5), 45.0, None), (1, t(60), *b), (1, t(121), *a), (2, t(0), *b), (2, t(1), *b), (2, t(2), *a), (3, t(0), *a)]
    got = {(r.ORIG_LONGITUDE, r.DEST_LONGITUDE): (r.MOVES, r.ORIG_USERS, r.DEST_USERS, round(r.DISTANCE_KM, 3)) for r in gravity.flows(spark.createDataFrame(rows, TRACE)).collect()}
    assert got == {(9.0, 10.0): (1, 3, 2, 78.626), (10.0, 9.0): (1, 2, 3, 78.626)}
