"""The weekly refresh: extract the trace, stage it, upsert it into the history, preview it."""

from __future__ import annotations

import logging
import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from celltrace.functions import time_window
from celltrace.operators.history import DuplicateKeyError, preview, upsert
from celltrace.operators.trace import trace
from celltrace.plans.export import stage
from celltrace.plans.history_store import HistoryStore, batch_profile, dates_filter
from celltrace.sources.feeds import Feed
from celltrace.sources.schemas import TRACE

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RefreshResult:
    rows_staged: int
    dates_rewritten: list[str]
    restored: list[str]
    first_load: bool
    preview: DataFrame


def upsert_staged(spark: SparkSession, staging_dir: str, history_root: str) -> RefreshResult:
    """Fold the staged batch into the history at ``history_root``.

    Restores anything a stopped run left aside, rejects a batch with a repeated non-null key
    before touching the history, leaves out users that were erased from it, creates the history
    when there is none, and otherwise rewrites only the dates the batch touches: their history rows are read by partition pruning, upserted
    with the batch rows of those dates, written beside the history and switched in.
    """
    store = HistoryStore(spark, history_root)
    restored = store.recover()
    if restored:
        log.warning("restored %s left aside by a stopped run", ", ".join(restored))
    batch = store.without_erased(spark.read.schema(TRACE).parquet(staging_dir))
    dates, most_rows_per_key = batch_profile(batch)
    if most_rows_per_key > 1:
        raise DuplicateKeyError("the batch repeats a non-null (USER_ID, START_TIME_LOCAL) key")
    if not store.exists():
        store.first_load(batch)
        return RefreshResult(-1, store.dates(), restored, True, preview(store.read_trace()))
    if not dates:
        return RefreshResult(0, [], restored, False, preview(store.read_trace()))
    current = store.read().where(dates_filter(dates)).select(*batch.columns)
    parts = store.replace_dates(upsert(current, batch))
    log.info("rewrote %d date folders of %s", len(parts), history_root)
    return RefreshResult(-1, parts, restored, False, preview(store.read_trace()))


def refresh(
    spark: SparkSession,
    feeds: list[Feed],
    history_root: str,
    staging_dir: str,
    pick: str = "rarest",
    salt: str | None = None,
    boundary: str = "strict",
    since: dt.datetime | str | None = None,
    until: dt.datetime | str | None = None,
) -> RefreshResult:
    """One weekly run: trace of the feeds → staging (replaced) → history upsert → preview.

    With ``since`` and ``until`` (whole minutes) only fact rows of that window are read, and the
    batch covers exactly the slots of the window; by default everything is extracted again, so
    late records of any age are picked up. Staging is the lineage cut between the extract and
    the merge: the upsert reads the batch more than once and always reads it from files.
    """
    window = time_window(since, until) if since is not None or until is not None else None
    batch = trace(feeds, pick=pick, salt=salt, boundary=boundary, time_filter=window)
    rows = stage(HistoryStore(spark, history_root).without_erased(batch), staging_dir)
    log.info("staged %d trace rows to %s", rows, staging_dir)
    result = upsert_staged(spark, staging_dir, history_root)
    return RefreshResult(rows, result.dates_rewritten, result.restored, result.first_load, result.preview)
