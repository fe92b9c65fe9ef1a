"""Small hand-written feed tables for tests; every row is made up for the test."""

from __future__ import annotations

import datetime as dt

from celltrace.sources.feeds import FEED_SPECS, Feed
from celltrace.sources.schemas import TABLE_SCHEMAS

BASE = dt.datetime(2024, 1, 1, 10, 0, 0)
LOAD = dt.datetime(2024, 1, 1, 12, 0, 0)


def at(seconds):
    return None if seconds is None else BASE + dt.timedelta(seconds=seconds)


def feed_tables(spark, facts_by_tag, cells_by_tag, subscribers_by_tag):
    """Feeds from lists: facts are (record, subscriber, cell, seconds after BASE, drt)."""
    feeds = []
    for spec in FEED_SPECS:
        fact_rows = []
        for rid, sub, cell, sec, drt in facts_by_tag.get(spec.tag, []):
            if spec.facts == "up_sessions":
                fact_rows.append((rid, sub, cell, at(sec), drt, None, None, None, LOAD, "internet"))
            else:
                fact_rows.append((rid, sub, cell, at(sec), drt, None, LOAD))
        cell_rows = [(cid, lat, lon, cid, f"cell {cid}", 0) for cid, lat, lon in cells_by_tag.get(spec.tag, [])]
        sub_rows = [(sid, f"{sid:015d}", "prepaid", dt.date(2020, 1, 1), LOAD) for sid in subscribers_by_tag.get(spec.tag, [])]
        feeds.append(
            Feed(
                spec=spec,
                facts=spark.createDataFrame(fact_rows, TABLE_SCHEMAS[spec.facts]),
                cells=spark.createDataFrame(cell_rows, TABLE_SCHEMAS[spec.cells]),
                subscribers=spark.createDataFrame(sub_rows, TABLE_SCHEMAS[spec.subscribers]),
            )
        )
    return feeds
