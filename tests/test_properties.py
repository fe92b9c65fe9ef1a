"""Properties of the trace and the upsert over generated feeds (rows are made up by Hypothesis)."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from celltrace.functions import time_slot
from celltrace.operators.feeds import observations
from celltrace.operators.history import upsert
from celltrace.operators.trace import trace
from celltrace.sources.schemas import TRACE
from tests.builders import feed_tables

TAGS = ["2g CP", "3g CP", "UP - all"]
CELLS = [(1, 45.0, 9.0), (2, 45.5, 9.5), (3, 45.0, None), (4, None, 9.0), (5, 45.0, 9.0)]

fact = st.tuples(
    st.sampled_from(TAGS),
    st.one_of(st.none(), st.integers(1, 4)),
    st.one_of(st.none(), st.integers(1, 6)),
    st.one_of(st.none(), st.integers(0, 179).map(lambda s: s + 0.5 * (s % 3 == 0))),
    st.one_of(st.none(), st.integers(1, 2)),
)

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))


def _feeds(spark, rows):
    facts = {}
    for i, (tag, sub, cell, sec, drt) in enumerate(rows):
        facts.setdefault(tag, []).append((i, sub, cell, sec, drt))
    return feed_tables(spark, facts, {t: CELLS for t in TAGS}, {t: [1, 2, 3] for t in TAGS})


@SETTINGS
@given(rows=st.lists(fact, min_size=1, max_size=30))
def test_trace_properties(spark, rows):
    feeds = _feeds(spark, rows)
    got = [tuple(r) for r in trace(feeds).collect()]
    keys = [(u, t) for u, t, _, _ in got]
    assert len(keys) == len(set(keys))
    slotted = {
        tuple(r)
        for r in observations(feeds)
        .select("USER_ID", time_slot("START_TIME_LOCAL").alias("S"), "LATITUDE", "LONGITUDE")
        .collect()
    }
    assert set(got) <= slotted
    assert {(u, s) for u, s, _, _ in slotted} == set(keys)
    for u, s, _, _ in got:
        assert s.second in (0, 30) and s.microsecond == 0
    # Order and repetition of the input change nothing.
    again = [tuple(r) for r in trace(_feeds(spark, list(reversed(rows)) + rows)).collect()]
    assert sorted(again, key=repr) == sorted(got, key=repr)


key = st.tuples(st.integers(1, 3), st.integers(0, 3))
pos = st.tuples(st.sampled_from([45.0, 45.5]), st.one_of(st.none(), st.just(9.0)))


@SETTINGS
@given(history=st.lists(st.tuples(key, pos), max_size=10), batch=st.dictionaries(key, pos, max_size=6))
def test_upsert_idempotent_and_complete(spark, history, batch):
    t0 = dt.datetime(2026, 3, 16)

    def frame(items):
        return spark.createDataFrame(
            [(u, t0 + dt.timedelta(seconds=30 * s), lat, lon) for (u, s), (lat, lon) in items], TRACE
        )

    h, b = frame(history), frame(list(batch.items()))
    once = upsert(h, b)
    twice = upsert(once, b)
    rows = sorted((tuple(r) for r in once.collect()), key=repr)
    assert rows == sorted((tuple(r) for r in twice.collect()), key=repr)
    expected = [((u, s), p) for (u, s), p in history if (u, s) not in batch] + list(batch.items())
    assert rows == sorted((tuple(r) for r in frame(expected).collect()), key=repr)
