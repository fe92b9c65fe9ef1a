"""Approximate aggregates against exact counts, and co-location against brute force."""

import datetime as dt
import itertools
import os
import random

import pytest
from pyspark.sql import functions as F

from celltrace.operators import colocation, sketches
from celltrace.operators.feeds import observations
from celltrace.operators.mobility import location_hourly_presence
from celltrace.operators.trace import trace
from celltrace.sources.schemas import TRACE
from celltrace.sources.tables import read_feeds


@pytest.fixture(scope="module")
def small(spark, data_dir):
    feeds = read_feeds(spark, os.path.join(data_dir, "sf0.01"))
    return trace(feeds).cache(), observations(feeds).cache()


def test_approx_presence_close_to_exact(small):
    tr, _ = small
    exact = {(r[0], r[1], r[2]): r[3] for r in location_hourly_presence(tr).collect()}
    approx = sketches.approx_hourly_presence(tr).collect()
    close = sum(1 for r in approx if abs(r.USERS_APPROX - exact[(r[0], r[1], r[2])]) <= 0.05 * exact[(r[0], r[1], r[2])])
    assert all(r.USERS_APPROX >= 1 for r in approx)
    assert close >= 0.95 * len(approx)


def test_many_presence_sketches_are_not_held_at_full_size(small):
    """HyperLogLog++ keeps hundreds of longs for each group in a hash table, even for one user."""
    plan = sketches.approx_hourly_presence(small[0])._jdf.queryExecution().executedPlan().toString()
    assert "ObjectHashAggregate" in plan and "approx_count_distinct" not in plan


def test_approx_daily_users_within_two_percent(small):
    _, obs = small
    exact = {
        (r[0], r[1]): r[2]
        for r in obs.groupBy(F.col("START_TIME_LOCAL").cast("date"), "TYPE").agg(F.count_distinct("USER_ID")).collect()
    }
    for r in sketches.approx_daily_active_users(obs).collect():
        assert abs(r.USERS_APPROX - exact[(r.DAY, r.TYPE)]) <= 0.02 * exact[(r.DAY, r.TYPE)]


def test_quantiles_rank_within_one_percent(small):
    _, obs = small
    ns = sorted(r[1] for r in obs.groupBy("USER_ID").count().collect())
    row = sketches.per_user_quantiles(obs).first()
    assert row.USERS == len(ns) and row.MAX_N == ns[-1]
    for q, v in ((0.5, row.P50), (0.9, row.P90), (0.99, row.P99)):
        lo = sum(1 for n in ns if n < v)
        hi = sum(1 for n in ns if n <= v)
        target = q * len(ns)
        assert lo - 0.01 * len(ns) <= target <= hi + 0.01 * len(ns)


def _made_up_trace(spark, seed=3):
    # Made-up presence rows with one very busy place, to force many blocks per group.
    rnd = random.Random(seed)
    t0 = dt.datetime(2026, 3, 16, 8, 0, 0)
    rows = []
    for u in range(60):
        for s in range(6):
            slot = t0 + dt.timedelta(seconds=30 * s)
            if u < 40:
                rows.append((u, slot, 45.0, 9.0))
            else:
                rows.append((u, slot, 45.5, rnd.choice([9.5, None])))
    return spark.createDataFrame(rows, TRACE)


def test_block_split_pairs_equal_brute_force(spark):
    tr = _made_up_trace(spark)
    got = {(r.USER_A, r.USER_B): r.SHARED_SLOTS for r in colocation.shared_slots(tr, block_size=7).collect()}
    groups = {}
    for r in tr.collect():
        groups.setdefault((r[1], r[2], r[3]), []).append(r[0])
    want = {}
    for users in groups.values():
        for a, b in itertools.combinations(sorted(users), 2):
            want[(a, b)] = want.get((a, b), 0) + 1
    assert got == want


def test_components_equal_brute_force(spark):
    edges = [(1, 2), (2, 3), (10, 11), (12, 11), (20, 21), (21, 22), (22, 23), (23, 20), (30, 31)]
    df = spark.createDataFrame(edges, "a bigint, b bigint")
    got = {r.USER_ID: (r.COMPONENT_ID, r.COMPONENT_SIZE) for r in colocation.connected_components(df).collect()}
    want = {}
    for comp in ([1, 2, 3], [10, 11, 12], [20, 21, 22, 23], [30, 31]):
        for u in comp:
            want[u] = (min(comp), len(comp))
    assert got == want


def test_components_on_random_graph_with_long_chains(spark):
    rnd = random.Random(11)
    nodes = list(range(1, 301))
    rnd.shuffle(nodes)
    edges = []
    # Made-up graph: a few long shuffled chains (large diameter) plus random extra links.
    for start in range(0, 300, 60):
        chain = nodes[start : start + 60]
        edges += list(zip(chain, chain[1:]))
    for _ in range(40):
        a, b = rnd.sample(nodes[:150], 2)
        edges.append((a, b))
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    comps = {}
    for n in nodes:
        comps.setdefault(find(n), []).append(n)
    want = {n: (min(c), len(c)) for c in comps.values() for n in c}
    df = spark.createDataFrame(edges, "a bigint, b bigint")
    got = {r.USER_ID: (r.COMPONENT_ID, r.COMPONENT_SIZE) for r in colocation.connected_components(df).collect()}
    assert got == want
