"""Merge semantics and the partitioned history store."""

import datetime as dt

import pytest

from celltrace.operators import history as hist
from celltrace.plans.history_store import HistoryExistsError, HistoryStore
from celltrace.plans.refresh import upsert_staged
from celltrace.sources.schemas import TRACE

S0 = dt.datetime(2024, 1, 1, 10, 0, 0)
S30 = dt.datetime(2024, 1, 1, 10, 0, 30)
X, Y = (45.0, 9.0), (45.5, 9.5)

HISTORY = [(1, S0, *X), (1, S30, *X), (2, S0, *X), (None, S0, *X)]
BATCH = [(1, S30, *Y), (2, S0, *X), (3, S0, *Y), (None, S0, *X)]


def df(spark, rows):
    return spark.createDataFrame(rows, TRACE)


def rows(d):
    return sorted((tuple(r) for r in d.collect()), key=repr)


def test_golden_upsert(spark):
    got = rows(hist.upsert(df(spark, HISTORY), df(spark, BATCH)))
    want = sorted([(1, S0, *X), (1, S30, *Y), (2, S0, *X), (3, S0, *Y), (None, S0, *X), (None, S0, *X)], key=repr)
    assert got == want


def test_golden_append_distinct(spark):
    got = rows(hist.append_distinct(df(spark, HISTORY), df(spark, BATCH)))
    want = sorted([(1, S0, *X), (1, S30, *X), (1, S30, *Y), (2, S0, *X), (3, S0, *Y), (None, S0, *X)], key=repr)
    assert got == want


def test_append_all_keeps_every_row(spark):
    assert hist.append_all(df(spark, HISTORY), df(spark, BATCH)).count() == len(HISTORY) + len(BATCH)


def test_upsert_is_idempotent_for_non_null_keys(spark):
    h, b = df(spark, HISTORY[:3]), df(spark, BATCH[:3])
    once = hist.upsert(h, b)
    assert rows(hist.upsert(once, b)) == rows(once)


def test_null_longitude_replaces_value(spark):
    got = rows(hist.upsert(df(spark, [(1, S0, 45.0, 9.0)]), df(spark, [(1, S0, 45.0, None)])))
    assert got == [(1, S0, 45.0, None)]


def test_history_key_held_twice_is_replaced_by_one_row(spark):
    h = df(spark, [(1, S0, 45.0, 9.0), (1, S0, 46.0, 9.0), (2, S0, 45.0, 9.0)])
    got = rows(hist.upsert(h, df(spark, [(1, S0, 47.0, 9.0)])))
    assert got == sorted([(1, S0, 47.0, 9.0), (2, S0, 45.0, 9.0)], key=repr)


def test_empty_batch_changes_nothing(spark):
    assert rows(hist.upsert(df(spark, HISTORY), df(spark, []))) == rows(df(spark, HISTORY))


def test_duplicate_batch_key_rejected(spark):
    with pytest.raises(hist.DuplicateKeyError):
        hist.require_unique_keys(df(spark, [(1, S0, *X), (1, S0, *Y)]))
    hist.require_unique_keys(df(spark, [(None, S0, *X), (None, S0, *Y), (1, S0, *X)]))


def test_merge_key_match_statuses(spark):
    got = {(r.USER_ID, r.START_TIME_LOCAL): (r.STATUS, r.H_ROWS) for r in hist.merge_key_match(df(spark, HISTORY), df(spark, BATCH)).collect()}
    assert got == {
        (1, S0): ("untouched", 1),
        (1, S30): ("changed", 1),
        (2, S0): ("identical", 1),
        (3, S0): ("new", 0),
    }


def _stage(spark, path, data):
    df(spark, data).write.mode("overwrite").parquet(path)


def test_store_first_load_second_load_and_other_dates_untouched(spark, scratch):
    root, staging = f"{scratch}/history", f"{scratch}/staging"
    other_day = dt.datetime(2024, 1, 2, 8, 0, 0)
    _stage(spark, staging, HISTORY[:3] + [(7, other_day, 44.0, 8.0)])
    first = upsert_staged(spark, staging, root)
    assert first.first_load
    store = HistoryStore(spark, root)
    before_other = rows(store.read().where("SLOT_DATE = date'2024-01-02'"))
    _stage(spark, staging, BATCH[:3])
    second = upsert_staged(spark, staging, root)
    assert second.dates_rewritten == ["SLOT_DATE=2024-01-01"]
    got = rows(store.read_trace())
    assert got == sorted([(1, S0, *X), (1, S30, *Y), (2, S0, *X), (3, S0, *Y), (7, other_day, 44.0, 8.0)], key=repr)
    assert rows(store.read().where("SLOT_DATE = date'2024-01-02'")) == before_other
    assert second.preview.count() == 5


def test_store_rejects_duplicate_batch_and_keeps_history(spark, scratch):
    root, staging = f"{scratch}/history", f"{scratch}/staging"
    _stage(spark, staging, HISTORY[:3])
    upsert_staged(spark, staging, root)
    before = rows(HistoryStore(spark, root).read_trace())
    _stage(spark, staging, [(1, S0, *X), (1, S0, *Y)])
    with pytest.raises(hist.DuplicateKeyError):
        upsert_staged(spark, staging, root)
    assert rows(HistoryStore(spark, root).read_trace()) == before


def test_first_load_refuses_existing_history(spark, scratch):
    store = HistoryStore(spark, f"{scratch}/history")
    store.first_load(df(spark, HISTORY[:3]))
    with pytest.raises(HistoryExistsError):
        store.first_load(df(spark, BATCH[:3]))


def test_failed_write_leaves_history_readable(spark, scratch):
    store = HistoryStore(spark, f"{scratch}/history")
    store.first_load(df(spark, HISTORY[:3]))
    before = rows(store.read_trace())
    # A row whose partition value cannot be computed makes the write fail part-way.
    bad = df(spark, BATCH[:3]).selectExpr("USER_ID", "START_TIME_LOCAL", "LATITUDE", "LONGITUDE").where(
        "raise_error('made-up failure for the test') is null"
    )
    with pytest.raises(Exception):
        store.replace_dates(bad)
    assert rows(store.read_trace()) == before


def test_recover_after_stop_between_renames(spark, scratch):
    root = f"{scratch}/history"
    store = HistoryStore(spark, root)
    day2 = dt.datetime(2024, 1, 2, 9, 0, 0)
    store.first_load(df(spark, HISTORY[:3] + [(5, day2, 40.0, 8.0)]))
    batch = df(spark, [(1, S30, *Y), (5, day2, 41.0, 8.0)])
    current = store.read().select(*TRACE.fieldNames())
    pending = store.begin_replace(hist.upsert(current, batch))
    parts = pending.parts()
    pending.start()
    pending.move_aside(parts[0])
    pending.move_in(parts[0])
    pending.move_aside(parts[1])  # stopped before the replacement moved in
    assert parts[1] not in store.dates()
    restored = store.recover()
    assert restored == [parts[1]]
    staging = f"{scratch}/staging"
    _stage(spark, staging, [(1, S30, *Y), (5, day2, 41.0, 8.0)])
    upsert_staged(spark, staging, root)
    got = rows(store.read_trace())
    assert got == sorted([(1, S0, *X), (1, S30, *Y), (2, S0, *X), (5, day2, 41.0, 8.0)], key=repr)


def test_refresh_with_window_rewrites_only_window_slots(spark, scratch, data_dir):
    import os

    from celltrace.operators.trace import trace
    from celltrace.plans.refresh import refresh
    from celltrace.sources.tables import read_feeds

    src = os.path.join(data_dir, "sf0.001")
    feeds = read_feeds(spark, src)
    root = f"{scratch}/history"
    since, until = dt.datetime(2026, 3, 23), dt.datetime(2026, 3, 30)
    result = refresh(spark, feeds, root, f"{scratch}/staging", since=since, until=until)
    assert result.first_load
    got = rows(HistoryStore(spark, root).read_trace())
    full = trace(feeds)
    want = rows(full.where((full.START_TIME_LOCAL >= since) & (full.START_TIME_LOCAL < until)))
    assert got == want and got
    with pytest.raises(ValueError):
        refresh(spark, feeds, root, f"{scratch}/staging", since="2026-03-23 00:00:01", until=until)


def test_stale_staging_is_replaced(spark, scratch):
    from celltrace.plans.export import stage

    path = f"{scratch}/staging"
    stage(df(spark, HISTORY[:3] + BATCH[:3]), path)
    written = stage(df(spark, BATCH[:2]), path)
    assert written == 2
    assert rows(spark.read.schema(TRACE).parquet(path)) == rows(df(spark, BATCH[:2]))


def test_empty_batch_leaves_store_unchanged(spark, scratch):
    root, staging = f"{scratch}/history", f"{scratch}/staging"
    _stage(spark, staging, HISTORY[:3])
    upsert_staged(spark, staging, root)
    before = rows(HistoryStore(spark, root).read())
    _stage(spark, staging, [])
    result = upsert_staged(spark, staging, root)
    assert result.dates_rewritten == []
    assert rows(HistoryStore(spark, root).read()) == before


def test_trace_diff_statuses(spark):
    old = df(spark, [(1, S0, *X), (1, S30, *X), (2, S0, 45.0, None), (4, S0, *X)])
    new = df(spark, [(1, S0, *X), (1, S30, *Y), (2, S0, 45.0, None), (3, S0, *Y)])
    got = {(r.USER_ID, r.START_TIME_LOCAL): r.STATUS for r in hist.trace_diff(old, new).collect()}
    assert got == {(1, S30): "revised", (3, S0): "added", (4, S0): "removed"}
