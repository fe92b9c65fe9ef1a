"""Routes, trips, hotspots, outages, cell positions, contract versions and history versions on small rows made up for the test."""

import datetime as dt
from decimal import Decimal

import pytest

from celltrace.operators.cells import cell_positions
from celltrace.operators.contracts import contract_versions, record_types
from celltrace.operators.hotspots import hotspots
from celltrace.operators.outages import outages
from celltrace.operators.routes import frequent_routes
from celltrace.operators.trips import trips
from celltrace.operators.versions import as_of_version, first_version, next_version
from celltrace.sources.feeds import FEED_2G, FEED_UP, Feed
from celltrace.sources.schemas import TABLE_SCHEMAS, TRACE

A, B, C, D = (45.0, 9.0), (45.0, 9.1), (45.0, None), (46.0, 9.0)


def at(minutes, seconds=0):
    return dt.datetime(2024, 1, 1, 10) + dt.timedelta(minutes=minutes, seconds=seconds)


def trace(spark, rows):
    return spark.createDataFrame(rows, TRACE)


def rows(table):
    return sorted(map(tuple, table.collect()), key=repr)


def test_routes_of_any_length(spark):
    def walk(user, places, step=5, start=0):
        return [(user, at(start + i * step), *p) for i, p in enumerate(places)]

    walks = walk(1, [A, A, B, C, A, B, D]) + walk(2, [D, A, B, C, A, B, D]) + walk(3, [A, B], start=0) + walk(3, [C], start=66) + walk(4, [B, A])
    got = {(tuple(zip(r.LATITUDES, r.LONGITUDES)), r.USERS) for r in frequent_routes(trace(spark, walks), min_users=2).collect()}
    whole = (A, B, C, A, B, D)
    pieces = {whole[i:j] for i in range(6) for j in range(i + 2, 7)}
    assert got == {(p, 3 if p == (A, B) else 2) for p in pieces}
    assert frequent_routes(trace(spark, []), 2).count() == 0


def test_long_routes_are_not_cut(spark):
    places = [(45.0, float(i % 7 + i / 100)) for i in range(30)]
    walks = [(u, at(i), *p) for u in (1, 2) for i, p in enumerate(places)]
    assert max(len(r.LATITUDES) for r in frequent_routes(trace(spark, walks), min_users=2).collect()) == 30


def test_trips_between_stops(spark):
    stay = lambda user, place, start, end: [(user, at(start), *place), (user, at(end, -30), *place)]
    points = stay(1, A, 0, 10) + [(1, at(15), *B), (1, at(16), *C), (1, at(17), *B)] + stay(1, D, 20, 30)
    points += stay(1, D, 62, 75) + stay(1, A, 80, 89) + stay(1, B, 795, 805) + stay(1, A, 900 + 720, 900 + 735)  # too short, in time, too late
    got = trips(trace(spark, points + stay(2, A, 0, 9) + stay(3, C, 0, 20))).collect()
    assert [(r.DEPARTED_AT, r.ARRIVED_AT, r.ORIG_LONGITUDE, r.DEST_LATITUDE, r.POINTS) for r in sorted(got)] == [
        (at(10), at(20), 9.0, 46.0, 2), (at(75), at(795), 9.0, 45.0, 2)
    ]
    assert min(got).PATH_KM == pytest.approx(7.8626 + 111.4715, abs=0.01)


def test_hotspots_stand_out_from_the_whole_area(spark):
    cells = [(45 + i / 100 + 0.001, 9 + j / 100 + 0.001) for i in range(12) for j in range(12)]
    busy = [(u, at(0), 45.051, 9.051) for u in range(100, 140)]
    quiet = [(n, at(1), *c) for n, c in enumerate(cells)] + [(n, at(61), *c) for n, c in enumerate(cells)] + [(1, at(2), 45.0, None)]
    got = {(r.HOUR, r.LAT_CELL, r.LON_CELL): (r.USERS, round(r.Z, 4)) for r in hotspots(trace(spark, busy + quiet)).collect()}
    near = {(10, Decimal(45) + Decimal(i) / 100, Decimal(9) + Decimal(j) / 100) for i in (4, 5, 6) for j in (4, 5, 6)}
    assert set(got) == near and {v[0] for v in got.values()} == {1, 41}
    mean, deviation = 184 / 144, (40**2 * 143 / 144**2) ** 0.5
    assert got[10, Decimal("45.05"), Decimal("9.05")][1] == round((49 - 9 * mean) / (deviation * ((144 * 9 - 81) / 143) ** 0.5), 4)
    assert hotspots(trace(spark, [(1, at(0), *A)])).count() == 0


def test_outages_of_cells_that_are_usually_busy(spark):
    start = dt.datetime(2024, 1, 1)
    hour = lambda h: start + dt.timedelta(hours=h, minutes=59)
    records, n = [], 0
    for h in range(21 * 24):
        usual = 0 if 200 <= h < 203 else 2  # silent for three hours of the second week
        for copies in (usual, usual):  # every record is delivered twice
            records += [("f", n + i, 1, hour(h)) for i in range(copies)]
        n += usual
    records += [("f", n + i, 2, hour(5)) for i in range(99)] + [("f", 0, None, hour(5)), ("f", 0, 1, None), ("f", 0, 3, hour(-1))]
    table = spark.createDataFrame(records, "FEED string, RECORD_ID bigint, CELL_KEY bigint, START_TIME_LOCAL timestamp_ntz")
    end = start + dt.timedelta(days=21)
    assert rows(outages(table, start, end)) == [("f", 1, start + dt.timedelta(hours=200), start + dt.timedelta(hours=203), 6.0)]
    assert rows(outages(table, start, end, min_missed=6.5)) == []
    # Over four weeks the last one is silent too, and an even number of weeks takes the middle two.
    longer = rows(outages(table, start, end + dt.timedelta(days=7)))
    assert longer[-1] == ("f", 1, end, end + dt.timedelta(days=7), 2.0 * 165 + 1.0 * 3)
    with pytest.raises(ValueError):
        outages(table, start, start + dt.timedelta(days=8))


def test_one_position_for_every_cell(spark):
    def feed(spec, cells):
        return Feed(spec=spec, facts=None, subscribers=None, cells=spark.createDataFrame([(c, lat, lon, site, "cell", 0) for c, site, lat, lon in cells], TABLE_SCHEMAS[spec.cells]))

    first = [(1, 7, *A), (1, 7, *A), (2, 7, *C), (3, 7, *B), (3, 7, *A), (4, 8, None, 9.0), (5, 9, *B), (5, 9, *D), (6, 7, *D)]
    got = {tuple(r)[:2]: tuple(r)[2:] for r in cell_positions([feed(FEED_2G, first), feed(FEED_UP, [(1, 7, *B), (2, 7, *B)])]).collect()}
    tag, other = FEED_2G.tag, FEED_UP.tag
    assert got == {
        (tag, 1): (*A, "own"), (tag, 2): (*B, "site"), (tag, 3): (*B, "own"), (tag, 4): (None, None, "none"), (tag, 5): (*B, "own"),
        (tag, 6): (*D, "own"), (other, 1): (*B, "own"), (other, 2): (*B, "own"),
    }


def test_records_keep_the_type_of_their_time(spark):
    subs = [(1, "x", "M2M ", None, at(0)), (1, "x", "Pre-paid", None, at(10)), (1, "x", "business", None, at(10)), (1, "x", "?", None, at(11)), (2, "x", None, None, at(0))]
    feed = Feed(spec=FEED_2G, facts=None, cells=None, subscribers=spark.createDataFrame(subs + subs[:1], TABLE_SCHEMAS["subscribers_2g"]))
    made = [("f", 1, 1, at(-1)), ("f", 2, 1, at(0)), ("f", 3, 1, at(12)), ("f", 4, 2, at(12)), ("f", 5, None, at(12)), ("f", 6, 1, None)]
    records = spark.createDataFrame(made, "FEED string, RECORD_ID bigint, SUBSCRIBER_KEY bigint, START_TIME_LOCAL timestamp_ntz")
    got = [r[2:] for r in rows(record_types(records, contract_versions([feed])))]
    assert got == [(None, None), ("m2m", at(0)), ("business", at(10)), (None, None), (None, None), (None, None)]


def test_every_version_of_the_history_can_be_read_again(spark):
    t, u = at(0), at(1)
    states = [[(1, t, *A), (1, t, *B), (2, t, *C), (3, t, *A)]]
    batches = [[(1, t, *A), (2, t, *C), (4, t, *A)], [(2, t, *D), (2, t, *A)], [(1, t, *B), (4, t, *A), (2, u, *C)], [(1, t, *A)]]
    table = first_version(trace(spark, states[0] + states[0][:1]))
    for version, batch in enumerate(batches, 1):
        table = next_version(table, trace(spark, batch), version)
        keys = {r[:2] for r in batch}
        rejected = len(keys) < len(batch)
        states.append(states[-1] if rejected else [r for r in states[-1] if r[:2] not in keys] + batch)
    for version, state in enumerate(states):
        assert rows(as_of_version(table, version)) == sorted(state, key=repr)
    spans = [r[4:] for r in rows(table) if r[:4] == (1, t, *A)]
    assert spans == [(0, 2), (4, None)]  # it stayed through version 1 and 2, left and came back
