"""Cells that fall silent when they are usually busy."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CELL = ["FEED", "CELL_KEY"]
WEEK = 7 * 24


def outages(records: DataFrame, since: dt.datetime, until: dt.datetime, min_missed: float = 5) -> DataFrame:
    """FEED, CELL_KEY, SILENT_FROM, SILENT_UNTIL and MISSED of the silent times of cells in [since, until).

    ``records`` has FEED, RECORD_ID, CELL_KEY and START_TIME_LOCAL. A silent time is a longest run of
    full hours without records. It misses what is usual in its hours: the median of the cell's
    records in the same hour of the week, over all weeks. The period must be whole weeks.
    """
    hours, rest = divmod(until - since, dt.timedelta(hours=1))
    if rest or hours <= 0 or hours % WEEK:
        raise ValueError("the period must be whole weeks")
    weeks, start = hours // WEEK, F.lit(since).cast("timestamp_ntz")
    seen = records.where(F.col("CELL_KEY").isNotNull() & (F.col("START_TIME_LOCAL") >= start) & (F.col("START_TIME_LOCAL") < F.lit(until).cast("timestamp_ntz")))
    hour = F.timestamp_diff("HOUR", start, F.col("START_TIME_LOCAL")).cast("int").alias("_hour")
    busy = seen.groupBy(*CELL, hour).agg(F.count_distinct("RECORD_ID").alias("_n"))

    # Weeks without records are zeros in front of the sorted counts. At most one value per week is gathered.
    counts = F.concat(F.array_repeat(F.lit(0).cast("bigint"), F.lit(weeks) - F.count(F.lit(1)).cast("int")), F.sort_array(F.collect_list("_n")))
    middle = (F.get("_counts", F.lit((weeks - 1) // 2)) + F.get("_counts", F.lit(weeks // 2))) / 2
    usual = busy.groupBy(*CELL, (F.col("_hour") % WEEK).alias("_of_week")).agg(counts.alias("_counts")).select(*CELL, "_of_week", middle.alias("_usual"))

    # A cell has at most one row per hour of the period here, and one that stands for the period's end.
    ends = busy.select(*CELL).distinct().withColumn("_hour", F.lit(hours))
    before = F.lag("_hour", 1, -1).over(Window.partitionBy(*CELL).orderBy("_hour"))
    gaps = busy.select(*CELL, "_hour").unionByName(ends).select(*CELL, (before + 1).alias("_from"), F.col("_hour").alias("_to")).where("_from < _to")
    silent = gaps.withColumn("_hour", F.explode(F.sequence("_from", F.col("_to") - 1))).withColumn("_of_week", F.col("_hour") % WEEK)
    missed = silent.join(usual.where("_usual > 0"), [*CELL, "_of_week"]).groupBy(*CELL, "_from", "_to").agg(F.sum("_usual").alias("MISSED"))

    def time(column: str, name: str):
        return (start + F.make_dt_interval(F.lit(0), F.col(column))).alias(name)

    return missed.where(F.col("MISSED") >= min_missed).select(*CELL, time("_from", "SILENT_FROM"), time("_to", "SILENT_UNTIL"), "MISSED")


#: The same with every hour of the period for every cell, over {hours}: FEED, CELL_KEY, HOUR_START, RECORDS.
OUTAGES_SQL = """
with loads as ({hours}),
times as (select unnest(generate_series(timestamp '2026-03-16', timestamp '2026-04-12 23:00:00', interval 1 hour)) as t),
every as (
  select c.FEED, c.CELL_KEY, t, coalesce(l.RECORDS, 0) as n
  from (select distinct FEED, CELL_KEY from loads) c cross join times
  left join loads l on l.FEED = c.FEED and l.CELL_KEY = c.CELL_KEY and l.HOUR_START = t
),
levels as (select *, median(n) over (partition by FEED, CELL_KEY, dayofweek(t), hour(t)) as usual from every),
runs as (select *, count(*) filter (where n > 0) over (partition by FEED, CELL_KEY order by t) as run from levels)
select FEED, CELL_KEY, min(t) as SILENT_FROM, max(t) + interval 1 hour as SILENT_UNTIL, sum(usual)::double as MISSED
from runs where n = 0 group by FEED, CELL_KEY, run having sum(usual) >= 5"""
