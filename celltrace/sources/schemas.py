"""Declared schemas of the source and output tables.

Every reader passes a schema instead of inferring one from Parquet footers, so a changed or
missing column fails loudly and times are always read as zone-free ``TIMESTAMP_NTZ``.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


TDR_2G = _schema(
    ("tdr_id", LongType()),
    ("imsi_pr_fk", LongType()),
    ("first_cell_fk", LongType()),
    ("start_time_local", TimestampNTZType()),
    ("drt_fk", LongType()),
    ("duration_ms", LongType()),
    ("loaded_at", TimestampNTZType()),
)

TDR_3G = _schema(
    ("tdr_id", LongType()),
    ("imsi_fk", LongType()),
    ("sc_fk", LongType()),
    ("start_time_local", TimestampNTZType()),
    ("drt_fk", LongType()),
    ("duration_ms", LongType()),
    ("loaded_at", TimestampNTZType()),
)

UP_SESSIONS = _schema(
    ("session_id", LongType()),
    ("imsi_fk", LongType()),
    ("loc_fk", LongType()),
    ("start_time_local", TimestampNTZType()),
    ("drt_fk", LongType()),
    ("duration_ms", LongType()),
    ("bytes_up", LongType()),
    ("bytes_down", LongType()),
    ("loaded_at", TimestampNTZType()),
    ("apn", StringType()),
)

CELLS = _schema(
    ("cell_id", LongType()),
    ("latitude", DoubleType()),
    ("longitude", DoubleType()),
    ("site_id", LongType()),
    ("cell_name", StringType()),
    ("azimuth", IntegerType()),
)

SUBSCRIBERS = _schema(
    ("mobsubs_id", LongType()),
    ("imsi", StringType()),
    ("subscriber_type", StringType()),
    ("activation_date", DateType()),
    ("updated_at", TimestampNTZType()),
)

TRACE_HISTORY = _schema(
    ("user_id", LongType()),
    ("start_time_local", TimestampNTZType()),
    ("latitude", DoubleType()),
    ("longitude", DoubleType()),
)

# The trace as exported, staged and kept in history.
TRACE = _schema(
    ("USER_ID", LongType()),
    ("START_TIME_LOCAL", TimestampNTZType()),
    ("LATITUDE", DoubleType()),
    ("LONGITUDE", DoubleType()),
)

# History stored with its date partition column.
PARTITIONED_TRACE = _schema(
    ("USER_ID", LongType()),
    ("START_TIME_LOCAL", TimestampNTZType()),
    ("LATITUDE", DoubleType()),
    ("LONGITUDE", DoubleType()),
    ("SLOT_DATE", DateType()),
)

OBSERVATIONS = _schema(
    ("USER_ID", LongType()),
    ("START_TIME_LOCAL", TimestampNTZType()),
    ("LATITUDE", DoubleType()),
    ("LONGITUDE", DoubleType()),
    ("TRANSACTION_TYPE", LongType()),
    ("TYPE", StringType()),
)

# Fact rows of any feed under common names.
RECORDS = _schema(
    ("FEED", StringType()),
    ("RECORD_ID", LongType()),
    ("SUBSCRIBER_KEY", LongType()),
    ("CELL_KEY", LongType()),
    ("START_TIME_LOCAL", TimestampNTZType()),
    ("DRT_FK", LongType()),
    ("LOADED_AT", TimestampNTZType()),
)

TABLE_SCHEMAS: dict[str, StructType] = {
    "tdr_2g": TDR_2G,
    "tdr_3g": TDR_3G,
    "up_sessions": UP_SESSIONS,
    "cells_2g": CELLS,
    "cells_3g": CELLS,
    "cells_up": CELLS,
    "subscribers_2g": SUBSCRIBERS,
    "subscribers_3g": SUBSCRIBERS,
    "subscribers_up": SUBSCRIBERS,
    "trace_history": TRACE_HISTORY,
}
