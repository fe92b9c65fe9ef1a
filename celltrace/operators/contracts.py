"""What a subscriber's contract was at the time of each record."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from celltrace.functions import normalize_subscriber_type
from celltrace.functions.text import SUBSCRIBER_TYPES
from celltrace.sources.feeds import Feed


def contract_versions(feeds: Sequence[Feed]) -> DataFrame:
    """One row per subscriber key with its dated types from all subscriber tables: mobsubs_id, versions.

    A version holds from its updated_at on. Of several types at one time the alphabetically first
    counts; missing and unknown types are no version.
    """
    rows = reduce(DataFrame.unionByName, [f.subscribers.select("mobsubs_id", "subscriber_type", "updated_at") for f in feeds])
    types = rows.select("mobsubs_id", F.col("updated_at").alias("at"), normalize_subscriber_type("subscriber_type").alias("type"))
    dated = types.where(F.col("type").isin(*SUBSCRIBER_TYPES)).groupBy("mobsubs_id", "at").agg(F.min("type").alias("type"))
    return dated.groupBy("mobsubs_id").agg(F.collect_list(F.struct("at", "type")).alias("versions"))


def record_types(records: DataFrame, versions: DataFrame) -> DataFrame:
    """FEED, RECORD_ID, SUBSCRIBER_TYPE and VERSION_AT of each of ``records``: the latest version by its time.

    A subscriber has few versions, so they travel together as one row. A subscriber with very many
    records can then be split over tasks, which a window over records and versions could not.
    """
    joined = records.join(versions, F.col("SUBSCRIBER_KEY") == F.col("mobsubs_id"), "left")
    held = F.array_max(F.filter("versions", lambda v: v["at"] <= F.col("START_TIME_LOCAL"))).alias("held")
    return joined.select("FEED", "RECORD_ID", held).select("FEED", "RECORD_ID", F.col("held.type").alias("SUBSCRIBER_TYPE"), F.col("held.at").alias("VERSION_AT"))


#: The same by an as-of join, over {records}.
RECORD_TYPES_SQL = """
with versions as (
  select mobsubs_id, updated_at, replace(replace(lower(trim(subscriber_type)), ' ', ''), '-', '') as type
  from (select * from subscribers_2g union all select * from subscribers_3g union all select * from subscribers_up)
),
dated as (
  select mobsubs_id, updated_at, min(type) as type from versions where type in ('prepaid', 'postpaid', 'm2m', 'business') group by all
)
select r.FEED, r.RECORD_ID, d.type as SUBSCRIBER_TYPE, d.updated_at as VERSION_AT
from ({records}) r asof left join dated d on r.SUBSCRIBER_KEY = d.mobsubs_id and r.START_TIME_LOCAL >= d.updated_at"""
