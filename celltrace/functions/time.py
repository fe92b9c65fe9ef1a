"""Zone-free time arithmetic on ``TIMESTAMP_NTZ`` wall-clock times.

CDR times are local wall-clock values without a zone. Spark's ``date_trunc`` returns a zoned
timestamp and shifts a time that falls in a daylight-saving gap, so every truncation here is done
by subtracting a day-time interval, which keeps the ``TIMESTAMP_NTZ`` type and the written hour.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

SLOT_BOUNDARIES = ("strict", "floor")

def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def seconds_of_minute(ts: Column | str) -> Column:
    """Seconds within the minute, with the microsecond fraction, as ``decimal(8,6)``."""
    return F.extract(F.lit("SECOND"), _col(ts))


def minute_start(ts: Column | str) -> Column:
    ts = _col(ts)
    return ts - F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), seconds_of_minute(ts))


def hour_start(ts: Column | str) -> Column:
    ts = _col(ts)
    return ts - F.make_dt_interval(F.lit(0), F.lit(0), F.minute(ts), seconds_of_minute(ts))


def time_bucket(ts: Column | str, minutes: int) -> Column:
    """Start of the ``minutes``-wide bucket of the day that holds a wall-clock time.

    ``minutes`` must divide a day (1440), so buckets never straddle midnight.
    """
    if minutes <= 0 or 1440 % minutes:
        raise ValueError("bucket minutes must divide 1440")
    ts = _col(ts)
    into_bucket = (F.hour(ts) * 60 + F.minute(ts)) % minutes
    return minute_start(ts) - F.make_dt_interval(F.lit(0), F.lit(0), into_bucket, F.lit(0))


def day_of(ts: Column | str) -> Column:
    """Calendar date of a wall-clock time (a zone-free cast)."""
    return _col(ts).cast("date")


def week_start(ts: Column | str) -> Column:
    """Monday 00:00 of the week of a wall-clock time, as ``TIMESTAMP_NTZ``."""
    day = day_of(ts)
    # dayofweek: Sunday = 1 ... Saturday = 7; days since Monday = (dayofweek + 5) % 7
    return F.date_sub(day, (F.dayofweek(day) + 5) % 7).cast("timestamp_ntz")


def time_slot(ts: Column | str, boundary: str = "strict") -> Column:
    """Start of the 30-second slot of a wall-clock time.

    ``strict``: the minute start, plus 30 s when the seconds (with fraction) exceed 30, so
    :30.000000 stays in the first slot of its minute.
    ``floor``: half-open slots, so :30.000000 starts the second slot.
    """
    if boundary not in SLOT_BOUNDARIES:
        raise ValueError(f"boundary must be one of {SLOT_BOUNDARIES}, got {boundary!r}")
    ts = _col(ts)
    seconds = seconds_of_minute(ts)
    late_half = seconds > 30 if boundary == "strict" else seconds >= 30
    offset = F.when(late_half, F.lit(30)).otherwise(F.lit(0))
    return minute_start(ts) + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), offset)


def whole_minute(value: dt.datetime | str) -> dt.datetime:
    """Parse a window bound and require it to be a whole minute (a slot never crosses one)."""
    t = dt.datetime.fromisoformat(value) if isinstance(value, str) else value
    if t.second or t.microsecond:
        raise ValueError(f"window bounds must be whole minutes, got {t.isoformat()}")
    return t


def time_window(since: dt.datetime | str, until: dt.datetime | str, column: str = "start_time_local") -> Column:
    """Predicate for ``since <= column < until`` with whole-minute bounds.

    With whole-minute bounds the slots of the rows inside the window are exactly the slots in
    [since, until), so a trace computed from the window equals that part of the full trace.
    """
    lo, hi = whole_minute(since), whole_minute(until)
    if lo >= hi:
        raise ValueError("since must be before until")
    c = F.col(column)
    return (c >= F.lit(lo).cast("timestamp_ntz")) & (c < F.lit(hi).cast("timestamp_ntz"))
