"""Exposure through meetings against a simulation that goes slot by slot. All traces are made up."""

import datetime as dt
import random

from celltrace.operators.spread import exposure
from celltrace.sources.schemas import TRACE

S0 = dt.datetime(2024, 1, 1, 10, 0, 0)


def slot(n):
    return S0 + dt.timedelta(seconds=30 * n)


def simulate(rows, seed):
    """One slot after the other: whoever shares a place with the seed or an earlier exposed user is exposed."""
    times = sorted({t for u, t, *_ in rows if u == seed})
    found = {seed: times[0]} if times else {}
    for now in sorted({t for _, t, *_ in rows}):
        if not times or now < times[0]:
            continue
        here = [(u, place) for u, t, *place in rows if t == now]
        carriers = [place for u, place in here if u == seed or found.get(u, now) < now]
        for user, place in here:
            if place in carriers:
                found.setdefault(user, now)
    return sorted(found.items())


def run(spark, rows, seed=None):
    return sorted(map(tuple, exposure(spark.createDataFrame(rows, TRACE), seed).collect()))


def test_equals_a_simulation(spark):
    rng = random.Random(5)
    for users, slots, places in ((12, 14, 6), (30, 10, 20)):
        rows = [(u, slot(t), 45.0, rng.choice([None, *range(places)])) for u in range(users) for t in range(slots) if rng.random() < 0.6]
        rows = [(u, t, lat, None if lon is None else float(lon)) for u, t, lat, lon in rows]
        assert run(spark, rows, 3) == simulate(rows, 3)


def test_chains_lead_forward_in_time_only(spark):
    a, b, c = (45.0, 9.0), (45.0, None), (46.0, 9.0)
    rows = [(1, slot(0), *a), (2, slot(0), *a), (2, slot(1), *b), (3, slot(1), *b), (4, slot(0), *c), (3, slot(0), *c), (1, slot(3), *a), (1, slot(4), *a)]
    rows += [(5, slot(1), 45.0, 9.0), (6, slot(3), *c)]
    assert run(spark, rows) == [(1, slot(0)), (2, slot(0)), (3, slot(1))]
    # In one slot nothing passes on twice: 8 meets 7 when 7 meets the seed, at another hour 8 meets it again.
    rows = [(7, slot(1), *a), (9, slot(1), *a), (7, slot(2), *b), (8, slot(2), *b), (8, slot(3), *c), (10, slot(3), *c)]
    assert run(spark, rows, 9) == [(7, slot(1)), (8, slot(2)), (9, slot(1)), (10, slot(3))]


def test_later_rounds_can_find_an_earlier_exposure(spark):
    """User 5 meets the seed late, but a chain of three others reaches it before."""
    p = [(45.0, float(i)) for i in range(6)]
    rows = [(1, slot(0), *p[0]), (2, slot(0), *p[0]), (2, slot(1), *p[1]), (3, slot(1), *p[1]), (3, slot(2), *p[2]), (4, slot(2), *p[2])]
    rows += [(4, slot(3), *p[3]), (5, slot(3), *p[3]), (5, slot(4), *p[4]), (6, slot(4), *p[4]), (1, slot(9), *p[5]), (5, slot(9), *p[5])]
    assert run(spark, rows, 1) == [(1, slot(0)), (2, slot(0)), (3, slot(1)), (4, slot(2)), (5, slot(3)), (6, slot(4))]


def test_unknown_seed_and_empty_trace(spark):
    assert run(spark, [(1, S0, 45.0, 9.0)], 2) == [] == run(spark, [])


def test_chains_of_any_length(spark):
    """Forty users, each of whom meets only the next."""
    rows = [(u + side, slot(u), 45.0, float(u)) for u in range(39) for side in (0, 1)]
    assert run(spark, rows, 0) == [(0, slot(0))] + [(u + 1, slot(u)) for u in range(39)]
