"""Hand-written edge cases for the trace: sort direction, repeats, feeds, sites, ties, nulls."""

import datetime as dt

import pytest

from celltrace.operators.feeds import observations
from celltrace.operators.trace import trace
from tests.builders import BASE, feed_tables

T2, T3, TU = "2g CP", "3g CP", "UP - all"
CELLS = [(1, 45.0, 9.0), (2, 45.5, 9.5), (3, None, 9.0), (4, 46.0, None), (5, 45.0, 9.0)]
UP_CELLS = [(1, 47.0, 11.0)] + CELLS[1:]
SUBS = list(range(1, 10))

# (feed, subscriber, cell, second); every row has transaction type 1.
FACTS = [
    (T2, 1, 1, 1), (T2, 1, 1, 2), (T2, 1, 2, 3),
    (T2, 2, 1, 1), (T2, 2, 1, 1), (T2, 2, 1, 1), (T2, 2, 2, 2), (T2, 2, 2, 3),
    (T2, 3, 1, 1), (T3, 3, 1, 1), (T2, 3, 2, 2),
    (T2, 4, 1, 1), (T2, 4, 5, 2), (T2, 4, 2, 3),
    (T3, 5, 2, 1), (T3, 5, 1, 2),
    (T2, 6, 4, 1),
    (TU, 7, 1, 1),
    (T2, 8, 1, 30), (T2, 8, 2, 31),
    (T2, 9, 3, 1), (T2, 9, 99, 1), (T2, 9, None, 1), (T2, 9, 1, None),
    (T2, 99, 1, 1),
    (T2, None, 1, 1),
]

X, Y = (45.0, 9.0), (45.5, 9.5)
RAREST = {
    1: [(0, Y)], 2: [(0, X)], 3: [(0, Y)], 4: [(0, Y)], 5: [(0, X)], 6: [(0, (46.0, None))],
    7: [(0, (47.0, 11.0))], 8: [(0, X), (30, Y)],
}
MODAL = {**RAREST, 1: [(0, X)], 2: [(0, Y)], 3: [(0, X)], 4: [(0, X)]}


@pytest.fixture(scope="module")
def feeds(spark):
    facts = {}
    for i, (tag, sub, cell, sec) in enumerate(FACTS):
        facts.setdefault(tag, []).append((i, sub, cell, sec, 1))
    cells = {T2: CELLS, T3: CELLS, TU: UP_CELLS}
    subs = {T2: SUBS, T3: SUBS, TU: SUBS}
    return feed_tables(spark, facts, cells, subs)


def _expected(spark, table):
    from celltrace.functions import pseudonym

    ids = dict(
        spark.createDataFrame([(k,) for k in table], "k bigint").select("k", pseudonym("k")).collect()
    )
    out = set()
    for sub, slots in table.items():
        for sec, (lat, lon) in slots:
            out.add((ids[sub], BASE + dt.timedelta(seconds=sec), lat, lon))
    return out


@pytest.mark.parametrize("pick,table", [("rarest", RAREST), ("modal", MODAL)])
def test_golden_trace(spark, feeds, pick, table):
    got = {tuple(r) for r in trace(feeds, pick=pick).collect()}
    assert got == _expected(spark, table)


def test_golden_counts(feeds):
    assert sum(f.facts.count() for f in feeds) == 26
    assert observations(feeds).count() == 18
    assert trace(feeds).count() == 9
