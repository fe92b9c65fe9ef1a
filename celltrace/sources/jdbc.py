"""Reading the source tables from a relational warehouse in parallel ranges.

Each table is read with Spark's partitioned JDBC scan: the range column's minimum and maximum are
fetched with one small query, and ``num_partitions`` tasks each read one stride. Spark puts rows
whose range value is null into the first stride and leaves the last stride open-ended, so every
row is read exactly once. Times are read as ``TIMESTAMP_NTZ`` and every column is cast to the
declared schema; the validity rules run afterwards in Spark, the warehouse is only read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from celltrace.sources.feeds import FEED_SPECS, Feed
from celltrace.sources.schemas import TABLE_SCHEMAS

# Range column of each table: the record id for facts, the key for dimensions.
RANGE_COLUMNS = {
    "tdr_2g": "tdr_id",
    "tdr_3g": "tdr_id",
    "up_sessions": "session_id",
    "cells_2g": "cell_id",
    "cells_3g": "cell_id",
    "cells_up": "cell_id",
    "subscribers_2g": "mobsubs_id",
    "subscribers_3g": "mobsubs_id",
    "subscribers_up": "mobsubs_id",
}


def read_jdbc_table(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict[str, str] | None = None,
    num_partitions: int = 8,
    source_table: str | None = None,
) -> DataFrame:
    """One warehouse table as a DataFrame with its declared schema, read in parallel strides."""
    props = dict(properties or {})
    name = source_table or table
    column = RANGE_COLUMNS[table]
    reader = spark.read.option("preferTimestampNTZ", "true")
    bounds = reader.jdbc(url, f"(select min({column}) as lo, max({column}) as hi from {name}) b", properties=props).first()
    if bounds is None or bounds["lo"] is None or num_partitions <= 1:
        df = reader.jdbc(url, name, properties=props)
    else:
        df = reader.jdbc(
            url,
            name,
            column=column,
            lowerBound=int(bounds["lo"]),
            upperBound=int(bounds["hi"]) + 1,
            numPartitions=num_partitions,
            properties=props,
        )
    lower = {c.lower(): c for c in df.columns}
    schema = TABLE_SCHEMAS[table]
    return df.select([F.col(lower[f.name]).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_jdbc_feeds(
    spark: SparkSession, url: str, properties: dict[str, str] | None = None, num_partitions: int = 8
) -> list[Feed]:
    """The three feeds with their own dimensions, read from the warehouse."""
    def read(name: str) -> DataFrame:
        return read_jdbc_table(spark, url, name, properties, num_partitions)

    return [Feed(spec, read(spec.facts), read(spec.cells), read(spec.subscribers)) for spec in FEED_SPECS]
