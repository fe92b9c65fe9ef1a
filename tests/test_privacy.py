"""Erasure, new pseudonyms and releases. All users and rows are made up for the test."""

import datetime as dt
from decimal import Decimal

import pytest

from celltrace.functions import pseudonym
from celltrace.operators.release import release
from celltrace.plans.history_store import HistoryStore
from celltrace.plans.privacy import erase_users, rekey
from celltrace.plans.refresh import upsert_staged
from celltrace.sources.schemas import PARTITIONED_TRACE, TRACE

DAYS = [dt.datetime(2024, 1, d, 10) for d in (1, 2, 3)]
X, Y = (45.0, 9.0), (45.5, None)
HISTORY = [(1, DAYS[0], *X), (2, DAYS[0], *X), (2, DAYS[0], *Y), (1, DAYS[1], *X), (3, DAYS[2], *Y)]


def df(spark, rows):
    return spark.createDataFrame(rows, TRACE)


def ids(spark, *users):
    return spark.createDataFrame([(u,) for u in users], "USER_ID bigint")


def rows(table):
    return sorted(map(tuple, table.collect()), key=repr)


def everywhere(spark, store, staging):
    """Users found in any place where rows of the history are kept."""
    places = [store.read_trace(), spark.read.schema(TRACE).parquet(staging)]
    places += [spark.read.schema(PARTITIONED_TRACE).parquet(f) for f in store.set_aside()]
    return {r.USER_ID for p in places for r in p.select("USER_ID").collect()}


@pytest.fixture()
def store(spark, scratch):
    made = HistoryStore(spark, f"{scratch}/history")
    made.first_load(df(spark, HISTORY))
    df(spark, [(1, DAYS[0], *Y), (4, DAYS[0], *X)]).write.parquet(f"{scratch}/staging")
    upsert_staged(spark, f"{scratch}/staging", made.root)  # leaves the old first day aside
    return made


def test_erased_users_are_gone_everywhere_and_stay_away(spark, scratch, store):
    staging = f"{scratch}/staging"
    assert everywhere(spark, store, staging) == {1, 2, 3, 4}
    changed = erase_users(spark, ids(spark, 1, 99), store.root, staging)
    assert changed == ["SLOT_DATE=2024-01-01", "SLOT_DATE=2024-01-02"]
    assert everywhere(spark, store, staging) == {2, 3, 4}
    left = rows(df(spark, [(2, DAYS[0], *X), (2, DAYS[0], *Y), (4, DAYS[0], *X), (3, DAYS[2], *Y)]))
    assert rows(store.read_trace()) == left and "SLOT_DATE=2024-01-02" not in store.dates()
    assert erase_users(spark, ids(spark, 1, None), store.root, staging) == []
    assert erase_users(spark, ids(spark), store.root, staging) == []
    df(spark, [(1, DAYS[1], *X), (99, DAYS[1], *X), (5, DAYS[1], *X)]).write.mode("overwrite").parquet(staging)
    upsert_staged(spark, staging, store.root)
    assert rows(store.read_trace()) == sorted([*left, (5, DAYS[1], *X)], key=repr)


def test_erasure_before_there_is_a_history(spark, scratch):
    root, staging = f"{scratch}/history", f"{scratch}/staging"
    assert erase_users(spark, ids(spark, 1), root, staging) == []
    df(spark, HISTORY[:2]).write.parquet(staging)
    upsert_staged(spark, staging, root)
    assert rows(HistoryStore(spark, root).read_trace()) == [HISTORY[1]]


def test_rekey_carries_known_users_over_and_sets_others_aside(spark, scratch):
    keys = spark.createDataFrame([(7,), (8,), (8,), (None,)], "MOBSUBS_ID bigint")
    old, new = ({r[0]: r[1] for r in keys.select("MOBSUBS_ID", pseudonym("MOBSUBS_ID", salt)).collect()} for salt in (None, "s"))
    store = HistoryStore(spark, f"{scratch}/history")
    history = [(old[7], DAYS[0], *X), (old[7], DAYS[0], *X), (new[8], DAYS[0], *Y), (5, DAYS[0], *X), (6, DAYS[1], *X), (old[8], DAYS[2], *X)]
    store.first_load(df(spark, history))
    store.remember_erased(ids(spark, old[8]))
    want = rows(df(spark, [(new[7], DAYS[0], *X)] * 2 + [(new[8], DAYS[0], *Y), (new[8], DAYS[2], *X)]))
    for _ in range(2):  # the second run changes nothing
        rekey(spark, keys, store.root, "s")
        assert rows(store.read_trace()) == want
        aside = spark.read.schema(PARTITIONED_TRACE).option("recursiveFileLookup", True).parquet(store.unmatched)
        assert rows(aside.select(*TRACE.fieldNames())) == rows(df(spark, [(5, DAYS[0], *X), (6, DAYS[1], *X)]))
    assert {r[0] for r in store.erased_users().collect()} == {old[8], new[8]}


def test_releases_hold_no_small_group_and_no_old_id(spark):
    near, hour = dt.timedelta(minutes=1), dt.datetime(2024, 1, 1, 10)
    history = [(u, hour + near, 45.001, 9.009) for u in (1, 2, 3)] + [(1, hour, 45.009, 9.0), (1, hour, 45.002, 9.001)]
    history += [(1, hour + 60 * near, 45.0, 9.0), (2, hour + 60 * near, 45.0, 9.0), (4, hour, 45.0, None), (2, hour, 45.01, 9.0)]
    first, again, other = (rows(release(df(spark, history), salt, k=3)) for salt in ("a", "a", "b"))
    assert sorted(r[1:] for r in first) == [(hour, Decimal("45.00"), Decimal("9.00"), n) for n in (1, 1, 2)]
    assert first == again and not {r[0] for r in first} & ({r[0] for r in other} | {1, 2, 3})
    assert sorted(r[1:] for r in first) == sorted(r[1:] for r in other)
