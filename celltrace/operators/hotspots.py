"""Areas where more people gather than chance explains, by the Getis-Ord Gi* statistic."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from celltrace.operators.mobility import grid_cell
from celltrace.plans.workspace import materialized

AT = ["_lat", "_lon"]


def _around(rows: DataFrame) -> DataFrame:
    """Each row once for every grid cell of the 3 by 3 block around its own."""
    steps = [F.explode(F.array(*map(F.lit, (-1, 0, 1)))).alias(c) for c in ("_up", "_right")]
    moved = rows.select("*", steps[0]).select("*", steps[1])
    return moved.withColumns({"_lat": F.col("_lat") + F.col("_up"), "_lon": F.col("_lon") + F.col("_right")}).drop("_up", "_right")


def _degrees(cell: str) -> Column:
    return (F.col(cell) * F.lit(0.01).cast("decimal(3,2)")).cast("decimal(7,2)")


def hotspots(trace: DataFrame, min_z: float = 2.576) -> DataFrame:
    """HOUR, LAT_CELL, LON_CELL, USERS and Z of grid cells whose neighbourhood is that unusual in an hour of the day.

    The study area is all grid cells with located trace rows, whatever their hour; a cell's
    neighbourhood is itself and the cells of the area that touch it. Where all cells of an hour are
    alike, or a neighbourhood is the whole area, there is no statistic and so no row.
    """
    located = trace.where(F.col("LONGITUDE").isNotNull())
    cell = [(grid_cell(c) * 100).cast("int").alias(name) for c, name in zip(("LATITUDE", "LONGITUDE"), AT)]
    # A table of cells and hours, however many rows the trace has.
    users = materialized(located.groupBy(F.hour("START_TIME_LOCAL").alias("HOUR"), *cell).agg(F.count_distinct("USER_ID").alias("USERS")), "presence")
    area = users.select(*AT).distinct()
    n = F.lit(area.count()).cast("double")
    total, squares = F.sum("USERS").cast("double"), F.sum(F.col("USERS") * F.col("USERS")).cast("double")
    hours = users.groupBy("HOUR").agg((total / n).alias("_mean"), (F.sqrt(n * squares - total * total) / n).alias("_deviation"))
    sums = _around(users).groupBy("HOUR", *AT).agg(F.sum("USERS").alias("_sum"))
    sizes = _around(area).groupBy(*AT).agg(F.count(F.lit(1)).cast("double").alias("_cells"))
    w = F.col("_cells")
    z = F.try_divide(F.col("_sum") - w * F.col("_mean"), F.col("_deviation") * F.sqrt(F.try_divide(n * w - w * w, n - 1)))
    # Only a neighbourhood with users can be above the mean, so cells without any need no rows.
    scored = sums.join(area, AT, "left_semi").join(sizes, AT).join(hours, "HOUR").withColumn("Z", z).where(F.col("Z") >= min_z)
    found = scored.join(users, ["HOUR", *AT], "left")
    return found.select("HOUR", _degrees("_lat").alias("LAT_CELL"), _degrees("_lon").alias("LON_CELL"), F.coalesce("USERS", F.lit(0)).alias("USERS"), "Z")


#: The same with every cell of the area in every hour and a join on nearby coordinates, over {trace}.
HOTSPOTS_SQL = """
with rows as (
  select USER_ID, hour(START_TIME_LOCAL)::int as HOUR,
         cast(floor(cast(LATITUDE as decimal(12,5)) * 100) / 100 as decimal(7,2)) as LAT_CELL,
         cast(floor(cast(LONGITUDE as decimal(12,5)) * 100) / 100 as decimal(7,2)) as LON_CELL
  from ({trace}) t where LONGITUDE is not null
),
area as (select distinct LAT_CELL, LON_CELL from rows),
present as (select HOUR, LAT_CELL, LON_CELL, count(distinct USER_ID) as USERS from rows group by all),
every as (
  select h.HOUR, a.LAT_CELL, a.LON_CELL, coalesce(USERS, 0) as USERS
  from (select distinct HOUR from rows) h cross join area a left join present p using (HOUR, LAT_CELL, LON_CELL)
),
hours as (select HOUR, count(*)::double as n, avg(USERS) as m, stddev_pop(USERS) as s from every group by HOUR),
near as (
  select c.HOUR, c.LAT_CELL, c.LON_CELL, c.USERS, count(*)::double as w, sum(o.USERS)::double as t
  from every c join every o on o.HOUR = c.HOUR and abs(o.LAT_CELL - c.LAT_CELL) <= 0.01 and abs(o.LON_CELL - c.LON_CELL) <= 0.01
  group by all
)
select HOUR, LAT_CELL, LON_CELL, USERS, (t - w * m) / (s * sqrt((n * w - w * w) / (n - 1))) as Z
from near join hours using (HOUR) where s > 0 and n > w and Z >= 2.576"""
