"""The trace as it may be handed out: fresh ids, hourly grid cells, and nobody in a small group."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from celltrace.functions import hour_start, pseudonym
from celltrace.operators.mobility import grid_cell

CELL = ["HOUR_START", "LAT_CELL", "LON_CELL"]


def release(history: DataFrame, salt: str, k: int = 5) -> DataFrame:
    """SLOTS of every user, hour and grid cell that at least ``k`` users share, under ids made with ``salt``.

    Rows without a longitude are left out, and a slot that the history holds twice in a cell counts once.
    """
    located = history.where(F.col("LONGITUDE").isNotNull() & F.col("USER_ID").isNotNull())
    cell = [hour_start("START_TIME_LOCAL"), grid_cell("LATITUDE"), grid_cell("LONGITUDE")]
    hours = located.groupBy("USER_ID", *[c.alias(name) for c, name in zip(cell, CELL)]).agg(F.count_distinct("START_TIME_LOCAL").alias("SLOTS"))
    crowded = hours.groupBy(*CELL).agg(F.count(F.lit(1)).alias("_users")).where(F.col("_users") >= k)
    return hours.join(crowded, CELL, "left_semi").select(pseudonym("USER_ID", salt).alias("RELEASE_ID"), *CELL, "SLOTS")


#: The release of the rows of {history} with the ids' salt and the smallest group.
RELEASE_SQL = """
with hours as (
  select USER_ID, date_trunc('hour', START_TIME_LOCAL) as HOUR_START,
         cast(floor(cast(LATITUDE as decimal(12,5)) * 100) / 100 as decimal(7,2)) as LAT_CELL,
         cast(floor(cast(LONGITUDE as decimal(12,5)) * 100) / 100 as decimal(7,2)) as LON_CELL,
         count(distinct START_TIME_LOCAL) as SLOTS
  from ({history}) h where LONGITUDE is not null group by all
)
select cast('0x' || substr(sha256('{salt}:' || USER_ID), 1, 15) as bigint) as RELEASE_ID, HOUR_START, LAT_CELL, LON_CELL, SLOTS
from hours qualify count(*) over (partition by HOUR_START, LAT_CELL, LON_CELL) >= {k}"""
