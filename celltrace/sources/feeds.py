"""The three CDR feeds and how their tables and keys line up.

Each feed has its own cell and subscriber tables: the same cell id can be a different place in
another feed, so a fact row is only ever looked up in its own feed's dimensions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame


@dataclass(frozen=True)
class FeedSpec:
    """Names of one feed's tables and key columns."""

    tag: str
    facts: str
    cells: str
    subscribers: str
    record_key: str
    subscriber_key: str
    cell_key: str


# The feeds: tag, fact table, cell table, subscriber table, record id, subscriber key, cell key.
FEED_2G = FeedSpec("2g CP", "tdr_2g", "cells_2g", "subscribers_2g", "tdr_id", "imsi_pr_fk", "first_cell_fk")
FEED_3G = FeedSpec("3g CP", "tdr_3g", "cells_3g", "subscribers_3g", "tdr_id", "imsi_fk", "sc_fk")
FEED_UP = FeedSpec("UP - all", "up_sessions", "cells_up", "subscribers_up", "session_id", "imsi_fk", "loc_fk")

FEED_SPECS: tuple[FeedSpec, ...] = (FEED_2G, FEED_3G, FEED_UP)
FEED_TAGS: tuple[str, ...] = tuple(spec.tag for spec in FEED_SPECS)


@dataclass(frozen=True)
class Feed:
    """One feed's fact table with its own cell and subscriber tables.

    ``pseudonyms`` optionally holds the subscriber lookup already built (distinct ``mobsubs_id``
    with its ``USER_ID``), for jobs that join it many times, such as every micro-batch of a stream.
    """

    spec: FeedSpec
    facts: DataFrame
    cells: DataFrame
    subscribers: DataFrame
    pseudonyms: DataFrame | None = None

    @property
    def tag(self) -> str:
        return self.spec.tag
