"""Feed conformance and the observation table.

A fact row becomes an observation when its subscriber key is a known subscriber of its own feed,
its cell key matches a cell of its own feed with a latitude, and it has a time. The subscriber id
is replaced by its pseudonym and the three feeds are combined, keeping each distinct
(user, time, latitude, longitude, transaction type, feed) once. A null longitude is kept.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from celltrace.functions import pseudonym
from celltrace.sources.feeds import Feed

OBSERVATION_COLUMNS = ("USER_ID", "START_TIME_LOCAL", "LATITUDE", "LONGITUDE", "TRANSACTION_TYPE", "TYPE")
RECORD_COLUMNS = ("FEED", "RECORD_ID", "SUBSCRIBER_KEY", "CELL_KEY", "START_TIME_LOCAL", "DRT_FK", "LOADED_AT")


def feed_records(feed: Feed, *extra: str) -> DataFrame:
    """A feed's fact rows under common column names, tagged with the feed.

    Gives FEED, RECORD_ID, SUBSCRIBER_KEY, CELL_KEY, START_TIME_LOCAL, DRT_FK, LOADED_AT and any
    ``extra`` source columns unchanged, so the three feeds can be unioned by name.
    """
    s = feed.spec
    f = feed.facts
    return f.select(
        F.lit(s.tag).alias("FEED"),
        f[s.record_key].alias("RECORD_ID"),
        f[s.subscriber_key].alias("SUBSCRIBER_KEY"),
        f[s.cell_key].alias("CELL_KEY"),
        f.start_time_local.alias("START_TIME_LOCAL"),
        f.drt_fk.alias("DRT_FK"),
        f.loaded_at.alias("LOADED_AT"),
        *[f[c] for c in extra],
    )


def all_records(feeds: Iterable[Feed], *extra: str) -> DataFrame:
    """The fact rows of every feed, unioned by name (repeats kept)."""
    frames = [feed_records(feed, *extra) for feed in feeds]
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


def located_cells(feed: Feed) -> DataFrame:
    """Distinct (cell id, position) rows of a feed's cell table that have a latitude.

    Repeated cell rows would only repeat observations that are removed as duplicates, so the
    dimension is deduplicated before the join. A cell id with two positions keeps both.
    """
    c = feed.cells
    return (
        c.where(c.latitude.isNotNull() & c.cell_id.isNotNull())
        .select("cell_id", "latitude", "longitude")
        .dropDuplicates()
    )


def known_subscribers(feed: Feed) -> DataFrame:
    """Distinct subscriber keys of a feed's subscriber table."""
    return feed.subscribers.select("mobsubs_id").where(F.col("mobsubs_id").isNotNull()).dropDuplicates()


def subscriber_pseudonyms(feed: Feed, salt: str | None = None) -> DataFrame:
    """Each distinct subscriber key of the feed with its pseudonym.

    Hashing per subscriber row instead of per fact row keeps SHA-256 off the hot path: there are
    orders of magnitude fewer subscribers than records. Repeats are removed over both columns,
    not the key alone: a later join on the key then shuffles this side anew, which lets adaptive
    execution split a hot subscriber.
    """
    s = feed.subscribers.where(F.col("mobsubs_id").isNotNull())
    return s.select("mobsubs_id", pseudonym("mobsubs_id", salt).alias("USER_ID")).dropDuplicates()


def conform(
    feed: Feed,
    salt: str | None = None,
    time_filter: Column | None = None,
) -> DataFrame:
    """One feed's usable fact rows in the observation schema (not yet deduplicated).

    The two dimension lookups are equi-joins whose strategy Spark picks from table sizes: the
    bounded cell table is broadcast when its size estimate is under the broadcast threshold, and
    the subscriber lookup joins the deduplicated (key, pseudonym) map, so only two longs per
    subscriber travel; a large subscriber table falls back to a shuffle join, with adaptive skew
    splitting for hot subscriber keys. The map has one row per key, so the join never
    multiplies fact rows, and it replaces the key by its pseudonym.
    ``time_filter`` is a predicate on ``start_time_local``; it is applied before the joins so it
    reaches the Parquet scan. A feed that carries its ``pseudonyms`` map uses it as it is (it
    must have been built with the same ``salt``).
    """
    s = feed.spec
    f = feed.facts
    sub, cell, ts = f[s.subscriber_key], f[s.cell_key], f.start_time_local
    facts = f.where(sub.isNotNull() & cell.isNotNull() & ts.isNotNull())
    if time_filter is not None:
        facts = facts.where(time_filter)
    facts = facts.select(
        sub.alias("_sub"), cell.alias("_cell"), ts.alias("START_TIME_LOCAL"), f.drt_fk.alias("TRANSACTION_TYPE")
    )
    cells = located_cells(feed)
    subs = feed.pseudonyms if feed.pseudonyms is not None else subscriber_pseudonyms(feed, salt)
    joined = facts.join(cells, facts._cell == cells.cell_id, "inner").join(subs, facts._sub == subs.mobsubs_id, "inner")
    return joined.select(
        F.col("USER_ID"),
        F.col("START_TIME_LOCAL"),
        F.col("latitude").alias("LATITUDE"),
        F.col("longitude").alias("LONGITUDE"),
        F.col("TRANSACTION_TYPE"),
        F.lit(s.tag).alias("TYPE"),
    )


def feed_observations(
    feeds: Iterable[Feed], salt: str | None = None, time_filter: Column | None = None
) -> DataFrame:
    """Usable rows of all feeds in the observation schema, repeats not yet removed."""
    frames = [conform(feed, salt, time_filter) for feed in feeds]
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


def observations(feeds: Iterable[Feed], salt: str | None = None, time_filter: Column | None = None) -> DataFrame:
    """The observation table: distinct usable events of all feeds, nulls compared equal."""
    return feed_observations(feeds, salt, time_filter).dropDuplicates()


def _pseudonym_sql(key: str, salt: str | None) -> str:
    text = f"{key}::varchar" if salt is None else f"'{salt}:' || {key}::varchar"
    return f"('0x' || substr(sha256({text}), 1, 15))::bigint"


def _feed_branch_sql(
    facts: str, cells: str, subscribers: str, sub_key: str, cell_key: str, tag: str, salt: str | None
) -> str:
    return f"""
    select {_pseudonym_sql('f.' + sub_key, salt)} as USER_ID,
           f.start_time_local as START_TIME_LOCAL,
           c.latitude as LATITUDE,
           c.longitude as LONGITUDE,
           f.drt_fk as TRANSACTION_TYPE,
           '{tag}' as TYPE
    from {facts} f
    join {cells} c on f.{cell_key} = c.cell_id
    where c.latitude is not null
      and f.start_time_local is not null
      and f.{sub_key} in (select mobsubs_id from {subscribers})"""


def observations_sql(salt: str | None = None) -> str:
    """DuckDB statement of the observation table; UNION removes rows equal in all six columns."""
    return "\n    union".join(
        [
            _feed_branch_sql("tdr_2g", "cells_2g", "subscribers_2g", "imsi_pr_fk", "first_cell_fk", "2g CP", salt),
            _feed_branch_sql("tdr_3g", "cells_3g", "subscribers_3g", "imsi_fk", "sc_fk", "3g CP", salt),
            _feed_branch_sql("up_sessions", "cells_up", "subscribers_up", "imsi_fk", "loc_fk", "UP - all", salt),
        ]
    )


OBSERVATIONS_SQL = observations_sql()

OBSERVATION_EXTRACT_SQL = f"select * from ({OBSERVATIONS_SQL}) obs"
