import datetime as dt

import pytest

from celltrace.functions import hour_start, pseudonym, time_slot, week_start

# Seconds within one minute and the slot second each rule gives.
BOUNDARY_CASES = [
    ("00.000000", 0, 0),
    ("29.999999", 0, 0),
    ("30.000000", 0, 30),
    ("30.000001", 30, 30),
    ("30.999999", 30, 30),
    ("31.000000", 30, 30),
    ("59.999999", 30, 30),
]


@pytest.mark.parametrize("second,strict,floor", BOUNDARY_CASES)
def test_slot_boundaries(spark, second, strict, floor):
    df = spark.sql(f"select timestamp_ntz'2024-01-01 10:07:{second}' as t")
    row = df.select(time_slot("t").alias("s"), time_slot("t", "floor").alias("f")).first()
    assert row.s == dt.datetime(2024, 1, 1, 10, 7, strict)
    assert row.f == dt.datetime(2024, 1, 1, 10, 7, floor)


def test_slot_keeps_wall_clock_in_daylight_saving_gap(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Rome")
    try:
        df = spark.sql("select timestamp_ntz'2024-03-31 02:30:45' as t")
        row = df.select(time_slot("t").alias("s"), hour_start("t").alias("h")).first()
        assert row.s == dt.datetime(2024, 3, 31, 2, 30, 30)
        assert row.h == dt.datetime(2024, 3, 31, 2, 0, 0)
        assert df.select(time_slot("t")).schema[0].dataType.typeName() == "timestamp_ntz"
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_unknown_boundary_rejected():
    with pytest.raises(ValueError):
        time_slot("t", "round")


def test_pseudonym_values(spark):
    df = spark.createDataFrame([(0,), (1,), (42,), (None,)], "k bigint")
    got = dict(df.select("k", pseudonym("k").alias("u")).collect())
    assert got == {0: 432009897232336627, 1: 484254776263135182, 42: 519169372877842664, None: None}


def test_salted_pseudonym_differs_and_is_stable(spark):
    df = spark.createDataFrame([(42,)], "k bigint")
    a = df.select(pseudonym("k", "s1")).first()[0]
    b = df.select(pseudonym("k", "s1")).first()[0]
    c = df.select(pseudonym("k", "s2")).first()[0]
    assert a == b and a != c and a != 519169372877842664
    assert 0 <= a < 2**60


def test_week_start_is_monday(spark):
    df = spark.sql("select timestamp_ntz'2026-03-22 23:59:59' as t, timestamp_ntz'2026-03-16 00:00:00' as m")
    row = df.select(week_start("t").alias("w"), week_start("m").alias("wm")).first()
    assert row.w == dt.datetime(2026, 3, 16) and row.wm == dt.datetime(2026, 3, 16)


def _python_slot(t, boundary):
    base = t.replace(second=0, microsecond=0)
    seconds = t.second + t.microsecond / 1e6
    late = seconds > 30 if boundary == "strict" else seconds >= 30
    return base + dt.timedelta(seconds=30 if late else 0)


def test_slot_matches_python_on_random_times(spark):
    import random

    rnd = random.Random(7)
    start = dt.datetime(2026, 3, 1)
    times = [start + dt.timedelta(microseconds=rnd.randrange(0, 40 * 86400 * 10**6)) for _ in range(2000)]
    times += [dt.datetime(2026, 3, 29, 2, m, s, us) for m in (0, 59) for s in (0, 29, 30, 31) for us in (0, 1, 999999)]
    df = spark.createDataFrame([(t,) for t in times], "t timestamp_ntz")
    got = df.select("t", time_slot("t").alias("s"), time_slot("t", "floor").alias("f")).collect()
    for r in got:
        assert r.s == _python_slot(r.t, "strict")
        assert r.f == _python_slot(r.t, "floor")


def test_pseudonym_matches_hashlib(spark):
    import hashlib
    import random

    rnd = random.Random(3)
    keys = [rnd.randrange(-(2**63), 2**63) for _ in range(500)] + [0, -1, 2**63 - 1]
    df = spark.createDataFrame([(k,) for k in keys], "k bigint")
    for salt in (None, "some-salt"):
        got = dict(df.select("k", pseudonym("k", salt).alias("u")).collect())
        for k in keys:
            text = str(k) if salt is None else f"{salt}:{k}"
            assert got[k] == int(hashlib.sha256(text.encode()).hexdigest()[:15], 16)


def test_time_bucket(spark):
    from celltrace.functions import time_bucket

    df = spark.sql("select timestamp_ntz'2026-03-29 02:47:13.5' as t")
    row = df.select(time_bucket("t", 15).alias("a"), time_bucket("t", 60).alias("b"), time_bucket("t", 1).alias("c")).first()
    assert row.a == dt.datetime(2026, 3, 29, 2, 45) and row.b == dt.datetime(2026, 3, 29, 2, 0)
    assert row.c == dt.datetime(2026, 3, 29, 2, 47)
    with pytest.raises(ValueError):
        time_bucket("t", 7)
