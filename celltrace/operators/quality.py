"""Data-quality reports on the raw feeds and dimensions.

All reports are aggregations over the fact rows as stored (repeats included unless a report says
otherwise). Each feed is checked against its own cell and subscriber tables only.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from celltrace.functions import day_of, hour_start, normalize_subscriber_type, time_bucket
from celltrace.functions.text import normalized_text
from celltrace.operators.dedup import descending_time, first_by
from celltrace.operators.feeds import all_records, feed_records, known_subscribers, observations, subscriber_pseudonyms
from celltrace.sources.feeds import Feed

REASONS = ("null_subscriber", "unknown_subscriber", "null_cell", "unknown_cell", "null_time", "null_latitude")


def _union(frames: Sequence[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def _cell_flags(feed: Feed) -> DataFrame:
    """Per cell id of the feed's cell table: whether any of its rows has a latitude."""
    c = feed.cells.where(F.col("cell_id").isNotNull())
    return c.groupBy(F.col("cell_id").alias("_cell_id")).agg(F.max(F.col("latitude").isNotNull()).alias("_has_lat"))


def flagged_records(feed: Feed, *extra: str) -> DataFrame:
    """A feed's fact rows with validity flags and the first failing reason (null when usable).

    Both lookups are left joins against deduplicated dimension keys, so every fact row is kept
    exactly once.
    """
    rec = feed_records(feed, *extra)
    subs = subscriber_pseudonyms(feed).select(F.col("mobsubs_id").alias("_sub_id"), F.lit(True).alias("_known_sub"))
    cells = _cell_flags(feed)
    j = rec.join(subs, rec.SUBSCRIBER_KEY == subs._sub_id, "left").join(cells, rec.CELL_KEY == cells._cell_id, "left")
    null_sub = F.col("SUBSCRIBER_KEY").isNull()
    unknown_sub = ~null_sub & F.col("_known_sub").isNull()
    null_cell = F.col("CELL_KEY").isNull()
    unknown_cell = ~null_cell & F.col("_cell_id").isNull()
    null_time = F.col("START_TIME_LOCAL").isNull()
    null_lat = ~null_cell & ~unknown_cell & ~F.col("_has_lat")
    reason = (
        F.when(null_sub, F.lit(REASONS[0]))
        .when(unknown_sub, F.lit(REASONS[1]))
        .when(null_cell, F.lit(REASONS[2]))
        .when(unknown_cell, F.lit(REASONS[3]))
        .when(null_time, F.lit(REASONS[4]))
        .when(null_lat, F.lit(REASONS[5]))
    )
    return j.select(
        *rec.columns,
        null_sub.alias("_null_sub"),
        unknown_sub.alias("_unknown_sub"),
        null_cell.alias("_null_cell"),
        unknown_cell.alias("_unknown_cell"),
        null_time.alias("_null_time"),
        reason.alias("REASON"),
    )


def invalid_records(feeds: Sequence[Feed]) -> DataFrame:
    """Every fact row that yields no observation, with the first reason it fails."""
    out = _union([flagged_records(f) for f in feeds])
    return out.where(F.col("REASON").isNotNull()).select(
        "FEED", "RECORD_ID", "SUBSCRIBER_KEY", "CELL_KEY", "START_TIME_LOCAL", "LOADED_AT", "REASON"
    )


def _count_if(cond: Column) -> Column:
    return F.sum(F.when(cond, 1).otherwise(0)).cast("bigint")


def feed_quality(feeds: Sequence[Feed]) -> DataFrame:
    """One row per feed: raw rows, exact repeats, each validity failure, usable rows, observations."""
    flags = _union([flagged_records(f) for f in feeds]).groupBy("FEED").agg(
        F.count(F.lit(1)).alias("ROWS"),
        _count_if(F.col("_null_sub")).alias("NULL_SUBSCRIBER"),
        _count_if(F.col("_unknown_sub")).alias("UNKNOWN_SUBSCRIBER"),
        _count_if(F.col("_null_cell")).alias("NULL_CELL"),
        _count_if(F.col("_unknown_cell")).alias("UNKNOWN_CELL"),
        _count_if(F.col("_null_time")).alias("NULL_TIME"),
        _count_if(F.col("REASON").isNull()).alias("VALID_ROWS"),
    )
    distinct_rows = _union(
        [f.facts.dropDuplicates().groupBy().count().select(F.lit(f.tag).alias("FEED"), F.col("count").alias("_distinct")) for f in feeds]
    )
    obs = observations(feeds).groupBy(F.col("TYPE").alias("FEED")).agg(F.count(F.lit(1)).alias("OBSERVATIONS"))
    # A feed that delivered nothing has its row too.
    tags = feeds[0].facts.sparkSession.createDataFrame([(f.tag,) for f in feeds], "FEED string")
    return (
        tags.join(flags, "FEED", "left")
        .fillna(0)
        .join(distinct_rows, "FEED", "left")
        .join(obs, "FEED", "left")
        .select(
            "FEED",
            "ROWS",
            (F.col("ROWS") - F.col("_distinct")).alias("EXACT_REPEATS"),
            "NULL_SUBSCRIBER",
            "UNKNOWN_SUBSCRIBER",
            "NULL_CELL",
            "UNKNOWN_CELL",
            "NULL_TIME",
            "VALID_ROWS",
            F.coalesce("OBSERVATIONS", F.lit(0)).alias("OBSERVATIONS"),
        )
    )


def unknown_cells(feeds: Sequence[Feed]) -> DataFrame:
    """Non-null cell keys a feed uses that its own cell table lacks, with their traffic."""
    frames = []
    for f in feeds:
        rec = feed_records(f).where(F.col("CELL_KEY").isNotNull())
        ids = f.cells.select(F.col("cell_id").alias("CELL_KEY")).distinct()
        frames.append(rec.join(ids, "CELL_KEY", "left_anti"))
    return _union(frames).groupBy("FEED", "CELL_KEY").agg(
        F.count(F.lit(1)).alias("ROWS"),
        F.count_distinct("SUBSCRIBER_KEY").alias("SUBSCRIBERS"),
        F.min("START_TIME_LOCAL").alias("FIRST_SEEN"),
        F.max("START_TIME_LOCAL").alias("LAST_SEEN"),
    )


def unknown_subscribers(feeds: Sequence[Feed]) -> DataFrame:
    """Non-null subscriber keys missing from a feed's own table, and whether another feed knows them."""
    frames = []
    for f in feeds:
        rec = feed_records(f).where(F.col("SUBSCRIBER_KEY").isNotNull())
        own = known_subscribers(f).select(F.col("mobsubs_id").alias("SUBSCRIBER_KEY"))
        counts = rec.groupBy("FEED", "SUBSCRIBER_KEY").agg(F.count(F.lit(1)).alias("ROWS"))
        missing = counts.join(own, "SUBSCRIBER_KEY", "left_anti")
        others = _union([known_subscribers(o) for o in feeds if o.tag != f.tag]).distinct()
        others = others.select(F.col("mobsubs_id").alias("SUBSCRIBER_KEY"), F.lit(True).alias("_elsewhere"))
        frames.append(
            missing.join(others, "SUBSCRIBER_KEY", "left").select(
                "FEED", "SUBSCRIBER_KEY", "ROWS", F.coalesce("_elsewhere", F.lit(False)).alias("KNOWN_ELSEWHERE")
            )
        )
    return _union(frames)


def duplicate_records(feeds: Sequence[Feed]) -> DataFrame:
    """Record ids delivered more than once per feed: copies, distinct versions, load span.

    Two aggregations: identical rows are collapsed first (nulls equal), then versions are
    counted per record id.
    """
    frames = []
    for f in feeds:
        s = f.spec
        cols = f.facts.columns
        versions = f.facts.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
        frames.append(
            versions.groupBy(F.col(s.record_key).alias("RECORD_ID"))
            .agg(
                F.sum("_copies").cast("bigint").alias("COPIES"),
                F.count(F.lit(1)).alias("VERSIONS"),
                F.min("loaded_at").alias("FIRST_LOADED"),
                F.max("loaded_at").alias("LAST_LOADED"),
            )
            .where(F.col("COPIES") > 1)
            .select(F.lit(s.tag).alias("FEED"), "*")
        )
    return _union(frames)


def cell_conflicts(feeds: Sequence[Feed]) -> DataFrame:
    """Cell ids with several rows in one feed's cell table, and how many positions they take."""
    frames = []
    for f in feeds:
        pos = f.cells.groupBy("cell_id", "latitude", "longitude").agg(F.count(F.lit(1)).alias("_n"))
        frames.append(
            pos.groupBy(F.col("cell_id").alias("CELL_ID"))
            .agg(F.sum("_n").cast("bigint").alias("ROWS"), F.count(F.lit(1)).alias("POSITIONS"))
            .where(F.col("ROWS") > 1)
            .select(F.lit(f.tag).alias("FEED"), "CELL_ID", "ROWS", "POSITIONS")
        )
    return _union(frames)


def _position_text(lat: Column, lon: Column) -> Column:
    return F.concat_ws(",", F.coalesce(lat.cast("string"), F.lit("null")), F.coalesce(lon.cast("string"), F.lit("null")))


def cross_feed_cell_conflicts(feeds: Sequence[Feed]) -> DataFrame:
    """Cell ids that two feeds both use for different sets of positions."""
    per_feed = {}
    for f in feeds:
        per_feed[f.tag] = f.cells.groupBy("cell_id").agg(
            F.array_sort(F.collect_set(_position_text(F.col("latitude"), F.col("longitude")))).alias("_pos"),
            F.collect_set("site_id").alias("_sites"),
        )
    tags = sorted(per_feed)
    frames = []
    for i, a in enumerate(tags):
        for b in tags[i + 1 :]:
            x = per_feed[a].select("cell_id", F.col("_pos").alias("_pa"), F.col("_sites").alias("_sa"))
            y = per_feed[b].select("cell_id", F.col("_pos").alias("_pb"), F.col("_sites").alias("_sb"))
            frames.append(
                x.join(y, "cell_id")
                .where(F.col("_pa") != F.col("_pb"))
                .select(
                    F.col("cell_id").alias("CELL_ID"),
                    F.lit(a).alias("FEED_A"),
                    F.lit(b).alias("FEED_B"),
                    F.arrays_overlap("_sa", "_sb").alias("SAME_SITE"),
                )
            )
    return _union(frames)


def late_arrivals(feeds: Sequence[Feed]) -> DataFrame:
    """Rows per feed, load date and lateness bucket (load time minus event time)."""
    rec = all_records(feeds)
    start, loaded = F.col("START_TIME_LOCAL"), F.col("LOADED_AT")

    def later_than(expr: str) -> Column:
        return loaded >= start + F.expr(f"INTERVAL {expr}")

    bucket = (
        F.when(start.isNull(), F.lit("no_time"))
        .when(loaded < start, F.lit("negative"))
        .when(later_than("7 DAYS"), F.lit(">=7d"))
        .when(later_than("1 DAY"), F.lit("1d-7d"))
        .when(later_than("1 HOUR"), F.lit("1h-1d"))
        .otherwise(F.lit("<1h"))
    )
    return rec.groupBy("FEED", day_of(loaded).alias("LOAD_DATE"), bucket.alias("BUCKET")).agg(
        F.count(F.lit(1)).alias("ROWS")
    )


RECORD_ORDER = ("LOADED_AT", "START_TIME_LOCAL", "CELL_KEY", "SUBSCRIBER_KEY", "DRT_FK")


def first_deliveries(feeds: Sequence[Feed]) -> DataFrame:
    """One row per feed and record id: the earliest load, ties by time, cell, subscriber."""
    rec = all_records(feeds)
    return first_by(rec, ["FEED", "RECORD_ID"], RECORD_ORDER)


def transaction_types(feeds: Sequence[Feed]) -> DataFrame:
    """Rows, distinct subscribers and share of the feed per transaction type code."""
    rec = all_records(feeds)
    per_type = rec.groupBy("FEED", "DRT_FK").agg(
        F.count(F.lit(1)).alias("ROWS"), F.count_distinct("SUBSCRIBER_KEY").alias("SUBSCRIBERS")
    )
    totals = rec.groupBy("FEED").agg(F.count(F.lit(1)).alias("_total"))
    return per_type.join(F.broadcast(totals), "FEED").select(
        "FEED", "DRT_FK", "ROWS", "SUBSCRIBERS", (F.col("ROWS") / F.col("_total")).alias("SHARE")
    )


def heavy_hitters(feeds: Sequence[Feed], k: int = 10) -> DataFrame:
    """The k subscriber keys with the most raw rows across feeds, with their share of all rows.

    The top k is an ordered limit (a per-task top k, then a merge of k rows per task). The
    grand total is one number from its own aggregation and enters as a literal.
    """
    rec = all_records(feeds)
    per_key = rec.where(F.col("SUBSCRIBER_KEY").isNotNull()).groupBy("SUBSCRIBER_KEY").agg(F.count(F.lit(1)).alias("ROWS"))
    order = [F.col("ROWS").desc(), F.col("SUBSCRIBER_KEY").asc()]
    top = per_key.orderBy(*order).limit(k)
    total = rec.groupBy().agg(F.count(F.lit(1))).first()[0]
    w = Window.partitionBy(F.lit(1)).orderBy(*order)
    return top.select(
        F.row_number().over(w).alias("RANK"),
        "SUBSCRIBER_KEY",
        "ROWS",
        (F.col("ROWS") / F.lit(float(total))).alias("SHARE"),
    )


def implausible_times(feeds: Sequence[Feed]) -> DataFrame:
    """Rows per feed and issue: event after load, event over 30 days before load, or inside the
    spring daylight-saving gap (02:00 to 03:00 on the last Sunday of March)."""
    rec = all_records(feeds).where(F.col("START_TIME_LOCAL").isNotNull())
    start, loaded = F.col("START_TIME_LOCAL"), F.col("LOADED_AT")
    day = day_of(start)
    last_sunday_of_march = (F.month(day) == 3) & (F.dayofweek(day) == 1) & (F.dayofmonth(day) >= 25)
    issue = (
        F.when(start > loaded, F.lit("after_load"))
        .when(start < loaded - F.expr("INTERVAL 30 DAYS"), F.lit("stale"))
        .when(last_sunday_of_march & (F.hour(start) == 2), F.lit("dst_gap"))
    )
    return (
        rec.select("FEED", issue.alias("ISSUE"))
        .where(F.col("ISSUE").isNotNull())
        .groupBy("FEED", "ISSUE")
        .agg(F.count(F.lit(1)).alias("ROWS"))
    )


SESSION_ORDER = ("loaded_at", "start_time_local", "loc_fk", "imsi_fk", "bytes_up", "bytes_down", "apn")


def first_sessions(up_feed: Feed) -> DataFrame:
    """One internet session row per session id: the earliest load, ties by time, cell, subscriber."""
    return first_by(up_feed.facts, ["session_id"], SESSION_ORDER)


def apn_usage(up_feed: Feed) -> DataFrame:
    """Sessions, subscribers, downlink volume and longest name per cleaned access point name."""
    from celltrace.functions import clean_apn

    s = first_sessions(up_feed).withColumn("APN", clean_apn("apn"))
    return s.groupBy("APN").agg(
        F.count(F.lit(1)).alias("SESSIONS"),
        F.count_distinct("imsi_fk").alias("SUBSCRIBERS"),
        F.sum("bytes_down").alias("BYTES_DOWN"),
        F.max(F.length("APN")).alias("MAX_APN_LENGTH"),
    )


def latest_subscribers(feeds: Sequence[Feed]) -> DataFrame:
    """Each feed's subscriber table reduced to the latest row per subscriber, type normalized."""
    frames = []
    for f in feeds:
        s = f.subscribers.where(F.col("mobsubs_id").isNotNull())
        versions = s.dropDuplicates().groupBy("mobsubs_id").agg(F.count(F.lit(1)).alias("VERSIONS"))
        latest = first_by(s, ["mobsubs_id"], [descending_time("updated_at"), normalized_text("subscriber_type"), "imsi"])
        frames.append(
            latest.join(versions, "mobsubs_id").select(
                F.lit(f.tag).alias("FEED"),
                F.col("mobsubs_id").alias("MOBSUBS_ID"),
                F.trim("imsi").alias("IMSI"),
                normalize_subscriber_type("subscriber_type").alias("SUBSCRIBER_TYPE"),
                F.col("updated_at").alias("UPDATED_AT"),
                "VERSIONS",
            )
        )
    return _union(frames)


def subscriber_types(feeds: Sequence[Feed]) -> DataFrame:
    """One normalized type per subscriber key across all subscriber tables: the row with the
    greatest ``updated_at``, ties to the smaller normalized value (null last)."""
    s = _union([f.subscribers.select("mobsubs_id", "subscriber_type", "updated_at") for f in feeds])
    s = s.where(F.col("mobsubs_id").isNotNull())
    latest = first_by(s, ["mobsubs_id"], [descending_time("updated_at"), normalized_text("subscriber_type")])
    return latest.select("mobsubs_id", normalize_subscriber_type("subscriber_type").alias("SUBSCRIBER_TYPE"))


def anomalous_days(feeds: Sequence[Feed], sigmas: float = 3.0) -> DataFrame:
    """Subscriber days with more records than the subscriber's mean plus ``sigmas`` deviations.

    Records are distinct (feed, record id) pairs per key and day; the per-key statistics run
    over at most one row per calendar day, so a very busy subscriber costs no more than others.
    """
    rec = all_records(feeds).where(F.col("SUBSCRIBER_KEY").isNotNull() & F.col("START_TIME_LOCAL").isNotNull())
    daily = (
        rec.select("SUBSCRIBER_KEY", day_of("START_TIME_LOCAL").alias("DAY"), "FEED", "RECORD_ID")
        .distinct()
        .groupBy("SUBSCRIBER_KEY", "DAY")
        .agg(F.count(F.lit(1)).alias("RECORDS"))
    )
    w = Window.partitionBy("SUBSCRIBER_KEY")
    stats = daily.withColumn("MEAN", F.avg("RECORDS").over(w)).withColumn("STDDEV", F.stddev_pop("RECORDS").over(w))
    return stats.where(F.col("RECORDS") > F.col("MEAN") + sigmas * F.col("STDDEV")).select(
        "SUBSCRIBER_KEY", "DAY", "RECORDS", "MEAN", "STDDEV"
    )


def cell_usage(feeds: Sequence[Feed]) -> DataFrame:
    """Traffic per cell of each feed's cell table, idle cells included with zero."""
    frames = []
    for f in feeds:
        use = (
            feed_records(f)
            .where(F.col("CELL_KEY").isNotNull())
            .groupBy("CELL_KEY")
            .agg(F.count(F.lit(1)).alias("RECORDS"), F.count_distinct("SUBSCRIBER_KEY").alias("SUBSCRIBERS"))
        )
        ids = f.cells.where(F.col("cell_id").isNotNull()).select(F.col("cell_id").alias("CELL_KEY")).distinct()
        frames.append(
            ids.join(use, "CELL_KEY", "left").select(
                F.lit(f.tag).alias("FEED"),
                F.col("CELL_KEY").alias("CELL_ID"),
                F.coalesce("RECORDS", F.lit(0)).alias("RECORDS"),
                F.coalesce("SUBSCRIBERS", F.lit(0)).alias("SUBSCRIBERS"),
            )
        )
    return _union(frames)


def data_volume(up_feed: Feed) -> DataFrame:
    """Internet sessions and traffic volume per cell position and hour.

    A session counts once at each distinct position of its cell, however often the cell table repeats it.
    """
    s = first_sessions(up_feed).where(F.col("start_time_local").isNotNull())
    cells = up_feed.cells.where(F.col("latitude").isNotNull()).select("cell_id", "latitude", "longitude").distinct()
    j = s.join(cells, s.loc_fk == cells.cell_id)
    return j.groupBy(
        F.col("latitude").alias("LATITUDE"), F.col("longitude").alias("LONGITUDE"), hour_start("start_time_local").alias("HOUR_START")
    ).agg(
        F.count_distinct("session_id").alias("SESSIONS"),
        F.sum("bytes_up").alias("BYTES_UP"),
        F.sum("bytes_down").alias("BYTES_DOWN"),
    )


def handovers(feeds: Sequence[Feed], max_gap_seconds: int = 60, bucket_minutes: int = 60) -> DataFrame:
    """Cell changes between consecutive records of one subscriber in one feed, within a gap.

    Records are first reduced to one row per record id. Consecutive pairs are found with a
    window partitioned by (feed, subscriber, time bucket) rather than by subscriber alone, so a
    probe that produces a large share of all rows is spread over many tasks; narrower buckets
    spread it further. A pair that straddles a bucket boundary is recovered by joining the last
    record of each bucket (when it lies within the gap of the boundary) to the first record of
    the next bucket; the bucket must be at least as wide as the gap.
    """
    if bucket_minutes * 60 < max_gap_seconds:
        raise ValueError("the bucket must be at least as wide as the gap")
    rec = first_deliveries(feeds).where(
        F.col("SUBSCRIBER_KEY").isNotNull() & F.col("CELL_KEY").isNotNull() & F.col("START_TIME_LOCAL").isNotNull()
    )
    gap = F.expr(f"INTERVAL {int(max_gap_seconds)} SECONDS")
    hour = F.make_dt_interval(F.lit(0), F.lit(0), F.lit(bucket_minutes))
    rec = rec.withColumn("_bucket", time_bucket("START_TIME_LOCAL", bucket_minutes))
    w = Window.partitionBy("FEED", "SUBSCRIBER_KEY", "_bucket").orderBy("START_TIME_LOCAL", "RECORD_ID")
    seq = (
        rec.withColumn("_next_cell", F.lead("CELL_KEY").over(w))
        .withColumn("_next_time", F.lead("START_TIME_LOCAL").over(w))
        .withColumn("_pos", F.row_number().over(w))
    )
    inner = seq.where(
        F.col("_next_time").isNotNull()
        & (F.col("_next_time") <= F.col("START_TIME_LOCAL") + gap)
        & (F.col("_next_cell") != F.col("CELL_KEY"))
    ).select("FEED", F.col("CELL_KEY").alias("FROM_CELL"), F.col("_next_cell").alias("TO_CELL"))
    tails = seq.where(F.col("_next_time").isNull() & (F.col("START_TIME_LOCAL") + gap >= F.col("_bucket") + hour)).select(
        "FEED", "SUBSCRIBER_KEY", (F.col("_bucket") + hour).alias("_bucket"),
        F.col("CELL_KEY").alias("FROM_CELL"), F.col("START_TIME_LOCAL").alias("_t0"),
    )
    heads = seq.where((F.col("_pos") == 1) & (F.col("START_TIME_LOCAL") < F.col("_bucket") + gap)).select(
        "FEED", "SUBSCRIBER_KEY", "_bucket", F.col("CELL_KEY").alias("TO_CELL"), F.col("START_TIME_LOCAL").alias("_t1"),
    )
    across = (
        tails.join(heads, ["FEED", "SUBSCRIBER_KEY", "_bucket"])
        .where((F.col("_t1") <= F.col("_t0") + gap) & (F.col("FROM_CELL") != F.col("TO_CELL")))
        .select("FEED", "FROM_CELL", "TO_CELL")
    )
    return inner.unionByName(across).groupBy("FEED", "FROM_CELL", "TO_CELL").agg(F.count(F.lit(1)).alias("TRANSITIONS"))
