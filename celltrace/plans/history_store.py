"""A Parquet history of the trace, one folder per slot date, updated without a table format.

Layout under a history root ``R``:

- ``R/SLOT_DATE=<date>/``: the current rows of each date.
- ``R._runs/<run>/next/SLOT_DATE=<date>/``: the new rows a refresh wrote for the dates it touches.
- ``R._runs/<run>/superseded/SLOT_DATE=<date>/``: the rows those dates held before, kept so that
  a stopped run can be undone; removing old runs is left to the retention policy.
- ``R._runs/<run>/_SWITCHING`` and ``_DONE``: markers around the switch.
- ``R._erased/``: ids of users whose rows no later batch may bring back.
- ``R._unmatched/<run>/``: rows that a change of pseudonyms could not carry over.

A refresh writes the new rows of the touched dates beside the history and only then switches
each date with two renames: the old folder aside, the new one in. A date is never rewritten in
place, so a failed write leaves the history readable. Renames are atomic one at a time but not as
a group, so a single writer is assumed; on start, ``recover`` moves back any date folder a stopped
run had moved aside without moving in its replacement. Because the upsert is idempotent, rerunning
the stopped job on the same inputs then gives the history a clean run gives.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from celltrace.functions import day_of
from celltrace.plans.workspace import FileSystem
from celltrace.sources.schemas import PARTITIONED_TRACE

PARTITION = "SLOT_DATE"
TRACE_COLUMNS = ("USER_ID", "START_TIME_LOCAL", "LATITUDE", "LONGITUDE")


class HistoryExistsError(FileExistsError):
    """The target of a first load already holds a history."""


def with_slot_date(df: DataFrame) -> DataFrame:
    """The trace columns plus SLOT_DATE, the calendar date of the slot."""
    return df.select(*TRACE_COLUMNS, day_of("START_TIME_LOCAL").alias(PARTITION))


def write_partitioned(df: DataFrame, path: str, partition_by: str = PARTITION, files: int = 8) -> None:
    """Write trace rows as Parquet with one folder per value of ``partition_by`` (SLOT_DATE).

    Users are dealt into ``files`` groups, and each group of a folder is one file, clustered by
    user. So a busy date is shared by several tasks, and the number of files does not grow with
    the number of shuffle partitions. Raise ``files`` when a date outgrows that many tasks.
    """
    dated = with_slot_date(df)
    if partition_by not in dated.columns:
        raise ValueError(f"partition_by must be one of {', '.join(dated.columns)}, got {partition_by!r}")
    group = F.pmod(F.xxhash64("USER_ID"), F.lit(files))
    (
        dated.repartition(partition_by, group)
        .sortWithinPartitions(partition_by, "USER_ID", "START_TIME_LOCAL")
        .write.mode("errorifexists")
        .partitionBy(partition_by)
        .parquet(path)
    )


def _partition_dir(date: dt.date) -> str:
    return f"{PARTITION}={date.isoformat()}"


class HistoryStore:
    """The date-partitioned history at ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.runs = f"{self.root}._runs"
        self.erased = f"{self.root}._erased"
        self.unmatched = f"{self.root}._unmatched"
        self.fs = FileSystem(spark, self.root)

    # -- reading ----------------------------------------------------------------------------

    def exists(self) -> bool:
        return self.fs.exists(self.root)

    def read(self) -> DataFrame:
        """All history rows with SLOT_DATE, read with the declared schema.

        A date that a stopped run has moved aside and not yet replaced is read from there.
        """
        rows = self._read(self.root, [self.root])
        for run, parts in self._aside().items():
            rows = rows.unionByName(self._read(f"{run}/superseded", [f"{run}/superseded/{p}" for p in parts]))
        return rows

    def _read(self, base: str, paths: list[str]) -> DataFrame:
        return self.spark.read.schema(PARTITIONED_TRACE).option("basePath", base).parquet(*paths)

    def _aside(self) -> dict[str, list[str]]:
        """Date folders that unfinished switches moved aside and the root lacks, by run folder."""
        aside = {}
        for name in sorted(self.fs.list_dirs(self.runs)):
            run = f"{self.runs}/{name}"
            if self.fs.exists(f"{run}/_SWITCHING") and not self.fs.exists(f"{run}/_DONE"):
                parts = [p for p in self.fs.list_dirs(f"{run}/superseded") if not self.fs.exists(f"{self.root}/{p}")]
                if parts:
                    aside[run] = parts
        return aside

    def read_trace(self) -> DataFrame:
        return self.read().select(*TRACE_COLUMNS)

    def set_aside(self) -> list[str]:
        """Folders beside the history in which runs have left date folders."""
        folders = [f"{self.runs}/{run}/{kind}" for run in self.fs.list_dirs(self.runs) for kind in ("next", "superseded")]
        return [f for f in folders if any(d.startswith(f"{PARTITION}=") for d in self.fs.list_dirs(f))]

    def dates(self) -> list[str]:
        return sorted(d for d in self.fs.list_dirs(self.root) if d.startswith(f"{PARTITION}="))

    # -- erased users -----------------------------------------------------------------------

    def erased_users(self) -> DataFrame | None:
        """USER_ID of all users erased so far; None if there never was one."""
        return self.spark.read.schema("USER_ID bigint").parquet(self.erased) if self.fs.exists(self.erased) else None

    def remember_erased(self, users: DataFrame) -> None:
        """Add ``users`` (USER_ID) to those that :meth:`without_erased` leaves out from now on."""
        new = self.without_erased(users.select("USER_ID").where("USER_ID is not null").distinct())
        new.write.mode("append").parquet(self.erased)

    def without_erased(self, rows: DataFrame) -> DataFrame:
        """``rows`` without those of erased users."""
        erased = self.erased_users()
        return rows if erased is None else rows.join(erased, rows["USER_ID"] == erased["USER_ID"], "left_anti")

    # -- writing ----------------------------------------------------------------------------

    def first_load(self, batch: DataFrame) -> None:
        """Create the history from ``batch``; fails if a history already exists at the root.

        The batch is written beside the root and renamed into place only after the write
        succeeded, so a failed write never leaves a half-made history behind.
        """
        if self.exists():
            raise HistoryExistsError(f"a history already exists at {self.root}")
        run = self.new_run()
        target = f"{run}/next"
        write_partitioned(batch, target)
        if self.exists():
            raise HistoryExistsError(f"a history appeared at {self.root} during the load")
        self.fs.rename(target, self.root)
        self.fs.touch(f"{run}/_DONE")

    def recover(self) -> list[str]:
        """Undo the unfinished switch of a stopped run; returns the date folders restored.

        For each run that began switching and did not finish, every date folder it moved aside
        goes back into the root unless the root already holds that date (its replacement was
        moved in, and the rerun's idempotent upsert keeps it right).
        """
        restored = []
        for run_name in sorted(self.fs.list_dirs(self.runs)):
            run = f"{self.runs}/{run_name}"
            if not self.fs.exists(f"{run}/_SWITCHING") or self.fs.exists(f"{run}/_DONE"):
                continue
            for part in self.fs.list_dirs(f"{run}/superseded"):
                if not self.fs.exists(f"{self.root}/{part}"):
                    self.fs.rename(f"{run}/superseded/{part}", f"{self.root}/{part}")
                    restored.append(part)
            self.fs.touch(f"{run}/_DONE")
        return restored

    def new_run(self) -> str:
        stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
        run = f"{self.runs}/{stamp}-{uuid.uuid4().hex[:12]}"
        self.fs.mkdirs(run)
        return run

    def begin_replace(self, rows: DataFrame) -> "PendingSwitch":
        """Write the new rows of the dates they cover beside the history (nothing switched yet)."""
        run = self.new_run()
        write_partitioned(rows, f"{run}/next")
        return PendingSwitch(self, run)

    def replace_dates(self, rows: DataFrame, dates: Iterable[dt.date] = ()) -> list[str]:
        """Replace the date folders that ``rows`` cover by ``rows``; other dates stay as they are.

        Of the given ``dates``, those without a row in ``rows`` leave the history.
        """
        pending = self.begin_replace(rows)
        return pending.switch(sorted({*pending.parts(), *map(_partition_dir, dates)}))


class PendingSwitch:
    """New date folders written beside the history, waiting to be switched in."""

    def __init__(self, store: HistoryStore, run: str):
        self.store = store
        self.run = run

    def parts(self) -> list[str]:
        return sorted(p for p in self.store.fs.list_dirs(f"{self.run}/next") if p.startswith(f"{PARTITION}="))

    def move_aside(self, part: str) -> None:
        """First half of a date switch: move the current folder of ``part`` aside."""
        fs, root = self.store.fs, self.store.root
        if fs.exists(f"{root}/{part}"):
            fs.mkdirs(f"{self.run}/superseded")
            fs.rename(f"{root}/{part}", f"{self.run}/superseded/{part}")

    def move_in(self, part: str) -> None:
        """Second half of a date switch: move the new folder of ``part`` into the history."""
        self.store.fs.rename(f"{self.run}/next/{part}", f"{self.store.root}/{part}")

    def start(self) -> None:
        self.store.fs.touch(f"{self.run}/_SWITCHING")

    def switch_part(self, part: str) -> None:
        """Both halves. A part without a new folder only moves aside: its date has no rows left."""
        self.move_aside(part)
        if self.store.fs.exists(f"{self.run}/next/{part}"):
            self.move_in(part)

    def finish(self) -> None:
        self.store.fs.touch(f"{self.run}/_DONE")

    def switch(self, parts: Iterable[str] | None = None) -> list[str]:
        """Switch ``parts`` (default: all new date folders) and mark the run done."""
        todo = list(parts) if parts is not None else self.parts()
        self.start()
        for part in todo:
            self.switch_part(part)
        self.finish()
        return todo


def touched_dates(batch: DataFrame) -> list[dt.date]:
    """Distinct slot dates of a batch (one small row per calendar date reaches the driver)."""
    return sorted(r[0] for r in batch.select(day_of("START_TIME_LOCAL")).distinct().collect() if r[0] is not None)


def batch_profile(batch: DataFrame, keys=("USER_ID", "START_TIME_LOCAL")) -> tuple[list[dt.date], int]:
    """The slot dates of a batch and the largest number of rows sharing one non-null key, in one job.

    Rows are counted per key, then folded per date; only one row per calendar date reaches the
    driver.
    """
    per_key = batch.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    non_null = F.lit(True)
    for k in keys:
        non_null = non_null & F.col(k).isNotNull()
    per_date = (
        per_key.where(F.col("START_TIME_LOCAL").isNotNull())
        .groupBy(day_of("START_TIME_LOCAL").alias("_d"))
        .agg(F.max(F.when(non_null, F.col("_n"))).alias("_max"))
        .collect()
    )
    return sorted(r["_d"] for r in per_date), max([r["_max"] or 0 for r in per_date] + [0])


def dates_filter(dates: Iterable[dt.date]):
    """Partition filter on SLOT_DATE, so only the folders of these dates are read."""
    return F.col(PARTITION).isin([F.lit(d) for d in dates])
