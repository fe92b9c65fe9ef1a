"""Column expressions built only from Spark built-ins, so they stay inside whole-stage codegen."""

from celltrace.functions.pseudonym import pseudonym
from celltrace.functions.time import (
    SLOT_BOUNDARIES,
    day_of,
    hour_start,
    minute_start,
    seconds_of_minute,
    time_bucket,
    time_slot,
    time_window,
    week_start,
    whole_minute,
)
from celltrace.functions.text import clean_apn, normalize_subscriber_type
from celltrace.functions.geo import EARTH_RADIUS_KM, haversine_km

__all__ = [
    "EARTH_RADIUS_KM",
    "SLOT_BOUNDARIES",
    "clean_apn",
    "day_of",
    "haversine_km",
    "hour_start",
    "minute_start",
    "normalize_subscriber_type",
    "pseudonym",
    "seconds_of_minute",
    "time_bucket",
    "time_slot",
    "time_window",
    "week_start",
    "whole_minute",
]
