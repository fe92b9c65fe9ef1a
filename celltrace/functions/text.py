"""Cleaning of free-text dimension values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The subscriber types the network defines; anything else is reported as 'unknown'.
SUBSCRIBER_TYPES = ("prepaid", "postpaid", "m2m", "business")
UNKNOWN = "unknown"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalized_text(c: Column | str) -> Column:
    """Trimmed, lower-cased text with spaces and hyphens removed (null stays null)."""
    return F.regexp_replace(F.lower(F.trim(_col(c))), r"[ \-]", "")


def normalize_subscriber_type(c: Column | str) -> Column:
    """Map a raw subscriber type to one of ``SUBSCRIBER_TYPES`` or ``'unknown'``."""
    norm = normalized_text(c)
    return F.when(norm.isin(*SUBSCRIBER_TYPES), norm).otherwise(F.lit(UNKNOWN))


def clean_apn(c: Column | str) -> Column:
    """Access point name trimmed and lower-cased; empty or null becomes ``'unknown'``."""
    cleaned = F.lower(F.trim(_col(c)))
    return F.when(cleaned.isNull() | (cleaned == ""), F.lit(UNKNOWN)).otherwise(cleaned)
