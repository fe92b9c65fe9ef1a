"""Jobs that keep the history fit to hold and to share: erasure, new pseudonyms, research releases."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from celltrace.functions import pseudonym
from celltrace.operators.release import RELEASE_SQL, release
from celltrace.plans.extracts import DEFAULT_SALT, pseudonym_map
from celltrace.plans.history_jobs import history_refresh_sql, import_history, run_history_refresh
from celltrace.plans.history_store import PARTITION, HistoryStore, PendingSwitch, dates_filter, with_slot_date
from celltrace.plans.reports import HEAVY_HITTER_SUBSCRIBERS_SQL, heavy_hitter_subscribers
from celltrace.plans.workspace import FileSystem, new_run_dir
from celltrace.sources.schemas import PARTITIONED_TRACE, TRACE

RELEASE_SALT = "release-2026"


def _erase_from(store: HistoryStore, folder: str, schema: StructType, partition_by: list[str]) -> bool:
    """Write ``folder`` anew without erased users, if it holds any; True if it did."""
    spark = store.spark
    rows = spark.read.schema(schema).parquet(folder)
    if rows.join(store.erased_users(), "USER_ID", "left_semi").isEmpty():
        return False
    rest = new_run_dir(spark, "rows-kept")  # a folder can't be read and overwritten at once
    store.without_erased(rows).write.parquet(rest)
    spark.read.schema(schema).parquet(rest).write.mode("overwrite").partitionBy(*partition_by).parquet(folder)
    FileSystem(spark, rest).delete_own(rest)
    return True


def erase_users(spark: SparkSession, users: DataFrame, history_root: str, staging_dir: str | None = None) -> list[str]:
    """Erase ``users`` (USER_ID) for good and return the date folders of the history that changed.

    The users are first added to a lasting list, which every later refresh leaves out; a job that
    stopped can therefore simply run again. Then the dates of the history that hold such users are
    written beside it and switched in, and the staged batch and all folders that earlier runs set
    aside are written anew without them.
    """
    store = HistoryStore(spark, history_root)
    store.recover()
    store.remember_erased(users)
    changed = []
    if store.exists():
        held = store.read().join(store.erased_users(), "USER_ID", "left_semi").select(PARTITION).distinct()
        dates = [r[0] for r in held.collect()]  # one small row for each calendar date
        if dates:
            rest = store.read().where(dates_filter(dates)).select(*TRACE.fieldNames())
            changed = store.replace_dates(store.without_erased(rest), dates)
    for folder in store.set_aside():
        _erase_from(store, folder, PARTITIONED_TRACE, [PARTITION])
    if staging_dir is not None and store.fs.is_table(staging_dir):
        _erase_from(store, staging_dir, TRACE, [])
    return changed


def subscriber_erasure(spark: SparkSession, source_dir: str, keys: Iterable[int] | None = None) -> DataFrame:
    """The refreshed history after the users of the subscriber ``keys`` were erased from it.

    By default those with the most records go, which are mostly probes rather than people.
    """
    if keys is None:
        found = heavy_hitter_subscribers(spark, source_dir).select("SUBSCRIBER_KEY")
    else:
        found = spark.createDataFrame([(k,) for k in keys], "SUBSCRIBER_KEY bigint")
    run = new_run_dir(spark, "subscriber_erasure")
    store = import_history(spark, source_dir, f"{run}/history")
    erase_users(spark, found.select(pseudonym("SUBSCRIBER_KEY").alias("USER_ID")), store.root, f"{run}/staging")
    return run_history_refresh(spark, source_dir, run).read_trace()


def rekey(spark: SparkSession, keys: DataFrame, history_root: str, salt: str) -> None:
    """Give the history's users the pseudonyms that ``salt`` makes of their subscriber ``keys`` (MOBSUBS_ID).

    A user is found by the unsalted or by the new pseudonym, so a job that stopped can run again and
    a second run changes nothing. Rows of other users can't be carried over: they go to the table
    of unmatched rows beside the history. Erased users stay erased under their new pseudonyms.
    """
    store = HistoryStore(spark, history_root)
    store.recover()
    ids = keys.select(pseudonym("MOBSUBS_ID").alias("_old"), pseudonym("MOBSUBS_ID", salt).alias("_new")).where("_old is not null").distinct()
    ids = ids.unionByName(ids.select(F.col("_new").alias("_old"), "_new")).dropDuplicates(["_old"])
    erased = store.erased_users()
    if erased is not None:
        store.remember_erased(erased.join(ids, erased["USER_ID"] == ids["_old"]).select(F.col("_new").alias("USER_ID")))
    rows = with_slot_date(store.read())
    judged = rows.join(ids, rows["USER_ID"] == ids["_old"], "left").select(
        F.coalesce("_new", "USER_ID").alias("USER_ID"), *rows.columns[1:], F.col("_new").isNotNull().alias("KNOWN")
    )
    run = store.new_run()
    # Both tables come from one pass; their date folders only have to be moved.
    group = F.pmod(F.xxhash64("USER_ID"), F.lit(8))
    judged.repartition("KNOWN", PARTITION, group).sortWithinPartitions("KNOWN", PARTITION, *TRACE.fieldNames()[:2]).write.partitionBy("KNOWN", PARTITION).parquet(f"{run}/judged")
    if store.fs.exists(f"{run}/judged/KNOWN=true"):
        store.fs.rename(f"{run}/judged/KNOWN=true", f"{run}/next")
    unknown, aside = f"{run}/judged/KNOWN=false", f"{store.unmatched}/{run.rpartition('/')[2]}"
    left_over = store.fs.list_dirs(unknown)
    if left_over:
        store.fs.mkdirs(aside)
    pending = PendingSwitch(store, run)
    pending.start()
    for part in store.dates():
        if part in left_over:
            store.fs.rename(f"{unknown}/{part}", f"{aside}/{part}")
        pending.switch_part(part)
    pending.finish()


def history_rekey(spark: SparkSession, source_dir: str, salt: str = DEFAULT_SALT) -> DataFrame:
    """The history under salted pseudonyms, so that salted batches match its keys."""
    run = new_run_dir(spark, "history_rekey")
    store = import_history(spark, source_dir, f"{run}/history")
    rekey(spark, pseudonym_map(spark, source_dir), store.root, salt)
    return store.read_trace()


def research_release(spark: SparkSession, source_dir: str, salt: str = RELEASE_SALT, k: int = 5) -> DataFrame:
    """The refreshed history as researchers get it, written to a folder that holds nothing else."""
    run = new_run_dir(spark, "research_release")
    path = new_run_dir(spark, "release")
    rows = release(run_history_refresh(spark, source_dir, run).read_trace(), salt, k)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


# --- DuckDB statements of the same results -------------------------------------------------

def subscriber_erasure_sql(trace_sql: str) -> str:
    return f"""
select * from ({history_refresh_sql(trace_sql)}) h
where USER_ID not in (select cast('0x' || substr(sha256(SUBSCRIBER_KEY::varchar), 1, 15) as bigint) from ({HEAVY_HITTER_SUBSCRIBERS_SQL}) k)"""


def research_release_sql(trace_sql: str) -> str:
    return RELEASE_SQL.format(history=history_refresh_sql(trace_sql), salt=RELEASE_SALT, k=5)


HISTORY_REKEY_SQL = f"""
with keys as (select mobsubs_id as k from subscribers_2g union select mobsubs_id from subscribers_3g union select mobsubs_id from subscribers_up),
ids as (
  select cast('0x' || substr(sha256(k::varchar), 1, 15) as bigint) as old_id,
         cast('0x' || substr(sha256('{DEFAULT_SALT}:' || k), 1, 15) as bigint) as new_id
  from keys
)
select new_id as USER_ID, start_time_local as START_TIME_LOCAL, latitude as LATITUDE, longitude as LONGITUDE
from trace_history join ids on user_id in (old_id, new_id)"""
