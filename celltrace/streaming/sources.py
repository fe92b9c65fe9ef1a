"""Streaming sources: fact files arriving in a landing folder, dimensions read as static tables.

The landing folder holds one sub-folder per fact table (``tdr_2g``, ``tdr_3g``, ``up_sessions``)
into which Parquet files arrive in load order. The file source picks the oldest files first, at
most ``max_files_per_trigger`` per micro-batch, and records the files it consumed in the
checkpoint, so a restarted query neither skips nor repeats a file.
"""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import SparkSession

from celltrace.operators.feeds import located_cells, subscriber_pseudonyms
from celltrace.sources.feeds import FEED_SPECS, Feed
from celltrace.sources.schemas import TABLE_SCHEMAS
from celltrace.sources.tables import read_table


def fact_stream(spark: SparkSession, landing_dir: str, table: str, max_files_per_trigger: int = 1):
    return (
        spark.readStream.schema(TABLE_SCHEMAS[table])
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(os.path.join(landing_dir, table))
    )


def read_feed_streams(
    spark: SparkSession,
    landing_dir: str,
    dims_dir: str,
    max_files_per_trigger: int = 1,
    specs=FEED_SPECS,
    work_dir: str | None = None,
    salt: str | None = None,
) -> list[Feed]:
    """Feeds whose fact tables are streams and whose dimensions are static tables of ``dims_dir``.

    The static side of a stream-static join is evaluated again in every micro-batch. With
    ``work_dir`` (a folder in the shared file system), the located cells and the subscriber
    pseudonym map (hashed with ``salt``) are built once and written there, so each micro-batch
    only reads two small deduplicated tables instead of deduplicating and hashing the whole
    subscriber table again.
    """

    def feed(spec) -> Feed:
        cells = read_table(spark, dims_dir, spec.cells)
        subscribers = read_table(spark, dims_dir, spec.subscribers)
        pseudonyms = None
        if work_dir is not None:
            base = Feed(spec, subscribers, cells, subscribers)
            cells_path = os.path.join(work_dir, f"{spec.cells}_located")
            ids_path = os.path.join(work_dir, f"{spec.subscribers}_pseudonyms")
            located_cells(base).write.mode("overwrite").parquet(cells_path)
            subscriber_pseudonyms(base, salt).write.mode("overwrite").parquet(ids_path)
            cells = spark.read.parquet(cells_path)
            pseudonyms = spark.read.parquet(ids_path)
        return Feed(
            spec=spec,
            facts=fact_stream(spark, landing_dir, spec.facts, max_files_per_trigger),
            cells=cells,
            subscribers=subscribers,
            pseudonyms=pseudonyms,
        )

    # The tables are small, so the feeds are prepared side by side.
    with ThreadPoolExecutor(len(specs)) as pool:
        return list(pool.map(feed, specs))
