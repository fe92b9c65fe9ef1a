"""Structured Streaming jobs over CDR files arriving in a landing folder.

Every job checkpoints its progress and state under ``checkpoint_dir``; running it again with the
same checkpoint resumes after the last committed micro-batch, neither losing nor repeating input.
``run`` processes everything that has arrived (``availableNow``) and stops, which suits scheduled
runs; ``start`` returns the running query for continuous operation.

- ``observation_dedup``: distinct observations, each emitted once (state: every observation key).
- ``slot_picks``: the rarest location of each (user, slot), emitted again whenever more records
  reach the slot (state: the distinct observations of each slot).
- ``first_deliveries``: the first delivery of each record id (state: one row per record id,
  the minimum of an ordered struct, see ``operators.dedup``).
- ``cell_hour_load``: distinct record ids per cell and hour (state: distinct keys; counts are
  added per micro-batch in an exactly-once log).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from celltrace.functions import hour_start, time_slot
from celltrace.operators.feeds import all_records, feed_observations
from celltrace.operators.dedup import first_by
from celltrace.operators.history import upsert
from celltrace.operators.quality import RECORD_ORDER, SESSION_ORDER
from celltrace.plans.history_store import HistoryStore, dates_filter, touched_dates
from celltrace.sources.feeds import Feed
from celltrace.sources.schemas import OBSERVATIONS, TRACE
from celltrace.streaming.sinks import BatchLog

STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Counting the rows of the state looks up every key once more at each write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def _launch(
    writer, checkpoint_dir: str, once: bool, spark: SparkSession, state_partitions: int | None
) -> StreamingQuery:
    """Start a query. ``state_partitions`` sets the partitions of its shuffles and state store.

    State grows with all rows ever seen, so it is kept in RocksDB, on disk, and only its changes
    are written to the checkpoint. A stream takes its session settings when it starts, and its
    state partitioning and store are fixed in the checkpoint by the first run; the session's own
    settings are restored right after start.
    """
    writer = writer.option("checkpointLocation", checkpoint_dir)
    if once:
        writer = writer.trigger(availableNow=True)
    settings = dict(STATE_STORE)
    if state_partitions is not None:
        settings["spark.sql.shuffle.partitions"] = str(state_partitions)
    previous = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        return writer.start()
    finally:
        for key, value in previous.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def run(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to finish and surface its failure, if any."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"streaming query failed: {error}")


# -- observations ---------------------------------------------------------------------------

def observation_dedup(
    feeds: Sequence[Feed],
    output_dir: str,
    checkpoint_dir: str,
    once: bool = True,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Append each distinct observation to Parquet at ``output_dir`` exactly once."""
    obs = feed_observations(feeds).dropDuplicates()
    writer = obs.writeStream.format("parquet").option("path", output_dir).outputMode("append")
    return _launch(writer, checkpoint_dir, once, feeds[0].facts.sparkSession, state_partitions)


def read_observations(spark: SparkSession, output_dir: str) -> DataFrame:
    return spark.read.schema(OBSERVATIONS).parquet(output_dir)


# -- slot picks (trace) ---------------------------------------------------------------------

def slot_picks(feeds: Sequence[Feed], salt: str | None = None, boundary: str = "strict") -> DataFrame:
    """Streaming (user, slot) picks in update mode: the rarest location of each slot that new rows reach.

    An observation is identified by all its columns, so a repeated or re-delivered record adds
    nothing, and a late record, however late, is counted.
    """
    rows = feed_observations(feeds, salt).withColumn("SLOT", time_slot("START_TIME_LOCAL", boundary))
    # The place comes first and sorts as the trace picks: by latitude, then longitude, null last.
    place = F.struct("LATITUDE", F.col("LONGITUDE").isNull().alias("unknown"), "LONGITUDE")
    seen = F.collect_set(F.struct(place.alias("place"), "START_TIME_LOCAL", "TRANSACTION_TYPE", "TYPE"))
    slots = rows.groupBy("USER_ID", "SLOT").agg(seen.alias("seen")).select("USER_ID", "SLOT", F.col("seen.place").alias("places"))

    def counted(place):
        return F.struct(F.size(F.filter("places", lambda other: other.eqNullSafe(place))).alias("n"), place.alias("place"))

    rarest = F.array_min(F.transform(F.array_distinct("places"), counted))["place"]
    return slots.select("USER_ID", F.col("SLOT").alias("START_TIME_LOCAL"), rarest["LATITUDE"].alias("LATITUDE"), rarest["LONGITUDE"].alias("LONGITUDE"))


def trace_log(path: str) -> BatchLog:
    return BatchLog(path, TRACE)


def trace_stream(
    feeds: Sequence[Feed],
    log_dir: str,
    checkpoint_dir: str,
    once: bool = True,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Keep the trace current: changed slots of each micro-batch go to an exactly-once log."""
    log = trace_log(log_dir)
    writer = slot_picks(feeds).writeStream.outputMode("update").foreachBatch(lambda df, bid: log.write(df, bid))
    return _launch(writer, checkpoint_dir, once, feeds[0].facts.sparkSession, state_partitions)


def read_trace(spark: SparkSession, log_dir: str) -> DataFrame:
    """The current trace: the latest pick of every (user, slot)."""
    return trace_log(log_dir).latest(spark, ["USER_ID", "START_TIME_LOCAL"])


def read_latest_locations(spark: SparkSession, log_dir: str) -> DataFrame:
    """Each user's most recent slot and its current location; late rows for older slots never
    replace a newer slot."""
    from pyspark.sql import Window

    current = read_trace(spark, log_dir)
    w = Window.partitionBy("USER_ID").orderBy(F.col("START_TIME_LOCAL").desc())
    return current.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def history_upsert_stream(
    feeds: Sequence[Feed],
    history_root: str,
    log_dir: str,
    checkpoint_dir: str,
    once: bool = True,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Upsert every micro-batch's changed slots into the date-partitioned history.

    Each slot's pick is recomputed from all observations seen so far (they are in the state), so
    batch boundaries never split a slot's counts. The batch is first written to an exactly-once
    log and read back from it, then upserted; the upsert is idempotent, so a batch retried after
    a restart leaves the history as one application would.
    """
    log = trace_log(log_dir)

    def apply(df: DataFrame, batch_id: int) -> None:
        spark = df.sparkSession
        store = HistoryStore(spark, history_root)
        log.write(store.without_erased(df), batch_id)
        batch = spark.read.schema(TRACE).parquet(f"{log.path}/batch_id={batch_id}")
        store.recover()
        dates = touched_dates(batch)
        if not dates:
            return
        if not store.exists():
            store.first_load(batch)
            return
        current = store.read().where(dates_filter(dates)).select(*TRACE.fieldNames())
        store.replace_dates(upsert(current, batch))

    writer = slot_picks(feeds).writeStream.outputMode("update").foreachBatch(apply)
    return _launch(writer, checkpoint_dir, once, feeds[0].facts.sparkSession, state_partitions)


# -- first deliveries -----------------------------------------------------------------------

def first_deliveries(
    feeds: Sequence[Feed],
    log_dir: str,
    checkpoint_dir: str,
    once: bool = True,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """The first delivery of each (feed, record id): least load time, then time, cell, subscriber."""
    rec = all_records(feeds)
    firsts = first_by(rec, ["FEED", "RECORD_ID"], RECORD_ORDER)
    log = BatchLog(log_dir, rec.schema)
    writer = firsts.writeStream.outputMode("update").foreachBatch(lambda df, bid: log.write(df, bid))
    return _launch(writer, checkpoint_dir, once, feeds[0].facts.sparkSession, state_partitions)


def read_first_deliveries(spark: SparkSession, log_dir: str) -> DataFrame:
    from celltrace.sources.schemas import RECORDS

    return BatchLog(log_dir, RECORDS).latest(spark, ["FEED", "RECORD_ID"])


def first_sessions(
    up_feed: Feed,
    log_dir: str,
    checkpoint_dir: str,
    once: bool = True,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """The first delivery of each internet session id."""
    firsts = first_by(up_feed.facts, ["session_id"], SESSION_ORDER)
    log = BatchLog(log_dir, up_feed.facts.schema)
    writer = firsts.writeStream.outputMode("update").foreachBatch(lambda df, bid: log.write(df, bid))
    return _launch(writer, checkpoint_dir, once, up_feed.facts.sparkSession, state_partitions)


def read_first_sessions(spark: SparkSession, log_dir: str) -> DataFrame:
    from celltrace.sources.schemas import UP_SESSIONS

    return BatchLog(log_dir, UP_SESSIONS).latest(spark, ["session_id"])


# -- cell load ------------------------------------------------------------------------------

CELL_LOAD_KEYS = ["FEED", "CELL_KEY", "HOUR_START"]


def cell_hour_load(
    feeds: Sequence[Feed],
    log_dir: str,
    checkpoint_dir: str,
    once: bool = True,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Distinct record ids per feed, cell and hour; late rows add to their own hour."""
    from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampNTZType

    rec = all_records(feeds).where(F.col("CELL_KEY").isNotNull() & F.col("START_TIME_LOCAL").isNotNull())
    keys = rec.select("FEED", "CELL_KEY", hour_start("START_TIME_LOCAL").alias("HOUR_START"), "RECORD_ID").dropDuplicates()
    schema = StructType(
        [
            StructField("FEED", StringType()),
            StructField("CELL_KEY", LongType()),
            StructField("HOUR_START", TimestampNTZType()),
            StructField("RECORDS", LongType()),
        ]
    )
    log = BatchLog(log_dir, schema)

    def apply(df: DataFrame, batch_id: int) -> None:
        log.write(df.groupBy(*CELL_LOAD_KEYS).agg(F.count(F.lit(1)).alias("RECORDS")), batch_id)

    writer = keys.writeStream.outputMode("append").foreachBatch(apply)
    return _launch(writer, checkpoint_dir, once, feeds[0].facts.sparkSession, state_partitions)


def read_cell_hour_load(spark: SparkSession, log_dir: str) -> DataFrame:
    from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampNTZType

    schema = StructType(
        [
            StructField("FEED", StringType()),
            StructField("CELL_KEY", LongType()),
            StructField("HOUR_START", TimestampNTZType()),
            StructField("RECORDS", LongType()),
        ]
    )
    return BatchLog(log_dir, schema).totals(spark, CELL_LOAD_KEYS, "RECORDS")

