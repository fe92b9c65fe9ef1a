"""Which records a streaming job with an event-time watermark would discard as too late.

Structured Streaming advances the watermark between micro-batches: after each batch, every
source's watermark is the largest event time it has seen minus the delay, and the query's
watermark is the minimum over sources. A record is dropped by stateful operators when its event
time is below the watermark in force for its micro-batch. Here micro-batches are the records
loaded within each trigger interval, in load order.

There is no watermark, and nothing is dropped, until every feed has delivered a record. A record
dated in the future counts like any other, as it does in the stream: it pushes its feed's watermark
ahead, which this report then shows.

The per-batch maxima form a table with one row per trigger interval (bounded by the load period,
not by the data volume), so the running maxima over it are cheap.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from celltrace.functions import hour_start
from celltrace.operators.feeds import all_records
from celltrace.sources.feeds import FEED_TAGS, Feed


def dropped_by_watermark(feeds: Sequence[Feed], delay_minutes: int = 60) -> DataFrame:
    """Records below the watermark of their (hourly) micro-batch, with the watermark and lateness."""
    rec = all_records(feeds).where(F.col("START_TIME_LOCAL").isNotNull()).withColumn("BATCH_START", hour_start("LOADED_AT"))
    maxima = rec.groupBy("BATCH_START").pivot("FEED", list(FEED_TAGS)).agg(F.max("START_TIME_LOCAL"))
    before = Window.orderBy("BATCH_START").rowsBetween(Window.unboundedPreceding, -1)
    seen = [F.max(F.col(f"`{tag}`")).over(before) for tag in FEED_TAGS]
    delay = F.make_dt_interval(F.lit(0), F.lit(0), F.lit(delay_minutes))
    all_seen = F.forall(F.array(*seen), lambda t: t.isNotNull())
    batches = maxima.select("BATCH_START", F.when(all_seen, F.least(*seen) - delay).alias("WATERMARK"))
    late = rec.join(batches, "BATCH_START").where(F.col("START_TIME_LOCAL") < F.col("WATERMARK"))
    return late.select(
        "FEED",
        "RECORD_ID",
        "START_TIME_LOCAL",
        "LOADED_AT",
        "BATCH_START",
        "WATERMARK",
        F.timestamp_diff("SECOND", F.col("START_TIME_LOCAL"), F.col("WATERMARK")).alias("LATE_BY_SECONDS"),
    )
