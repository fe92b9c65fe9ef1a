"""One position for every cell, mended from the other cells of its site."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from celltrace.sources.feeds import Feed

CELL = ["FEED", "CELL_ID"]
POSITION = ["LATITUDE", "LONGITUDE"]


def cell_positions(feeds: Sequence[Feed]) -> DataFrame:
    """FEED, CELL_ID, LATITUDE, LONGITUDE and SOURCE of every cell.

    A cell takes one of its own positions ('own') or, without any, one found at its sites ('site'):
    the one that most cells of its sites have, ties to the smaller latitude, then longitude. A cell
    at sites without positions has none ('none'). Incomplete positions and repeated rows don't count.
    """
    rows = reduce(DataFrame.unionByName, [
        f.cells.select(F.lit(f.tag).alias("FEED"), F.col("cell_id").alias("CELL_ID"), "site_id", F.col("latitude").alias("LATITUDE"), F.col("longitude").alias("LONGITUDE"))
        for f in feeds
    ]).distinct()
    located = rows.where(F.col("LATITUDE").isNotNull() & F.col("LONGITUDE").isNotNull())
    support = located.groupBy("site_id", *POSITION).agg(F.count(F.lit(1)).alias("_cells"))
    own = located.select(*CELL, *POSITION).distinct().withColumn("_own", F.lit(True))
    at_sites = rows.select(*CELL, "site_id").distinct().join(support, "site_id", "left").groupBy(*CELL, *POSITION).agg(F.sum("_cells").alias("_support"))
    order = F.struct(F.col("LATITUDE").isNull(), F.col("_own").isNull().alias("_foreign"), -F.col("_support"), *POSITION)
    best = at_sites.join(own, [*CELL, *POSITION], "left").groupBy(*CELL).agg(F.min(order).alias("_best"))
    source = F.when(F.col("_best.LATITUDE").isNull(), "none").when(F.col("_best._foreign"), "site").otherwise("own")
    return best.select(*CELL, "_best.LATITUDE", "_best.LONGITUDE", source.alias("SOURCE"))


CELL_POSITIONS_SQL = """
with rows as (
  select '2g CP' as FEED, cell_id, site_id, latitude, longitude from cells_2g
  union select '3g CP', cell_id, site_id, latitude, longitude from cells_3g
  union select 'UP - all', cell_id, site_id, latitude, longitude from cells_up
),
found as (
  select c.FEED, c.cell_id, p.latitude, p.longitude, count(*) as support,
         bool_or(p.FEED = c.FEED and p.cell_id = c.cell_id) as own
  from (select distinct FEED, cell_id, site_id from rows) c
  join rows p on p.site_id = c.site_id and p.latitude is not null and p.longitude is not null
  group by all
),
best as (select * from found qualify row_number() over (partition by FEED, cell_id order by own desc, support desc, latitude, longitude) = 1)
select c.FEED, c.cell_id as CELL_ID, latitude as LATITUDE, longitude as LONGITUDE,
       case when own is null then 'none' when own then 'own' else 'site' end as SOURCE
from (select distinct FEED, cell_id from rows) c left join best b on b.FEED = c.FEED and b.cell_id = c.cell_id"""
