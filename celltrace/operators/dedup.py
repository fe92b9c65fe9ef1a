"""Keeping one row per key by an order, as an aggregation rather than a window.

A window ranks all rows of a key inside one task, so a key with a huge group of copies (one
record delivered millions of times, one subscriber with endless versions) would overload it.
``first_by`` takes the minimum of a struct whose leading fields are the sort keys: Spark
aggregates it partially in every map task before the shuffle, so each task sends at most one row
per key whatever the group size. The same expression works as streaming state.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_EPOCH = dt.datetime(1970, 1, 1)


def descending_time(c: Column | str) -> Column:
    """A sort key that orders a ``TIMESTAMP_NTZ`` column from latest to earliest (null stays null)."""
    c = F.col(c) if isinstance(c, str) else c
    return F.timestamp_diff("MICROSECOND", c, F.lit(_EPOCH).cast("timestamp_ntz"))


def first_by(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]) -> DataFrame:
    """The first row of each key by the ascending sort keys ``order``, nulls last.

    Remaining ties are broken by the other columns, so the result is deterministic.
    """
    payload = [c for c in df.columns if c not in keys]
    fields = []
    for i, k in enumerate(order):
        k = F.col(k) if isinstance(k, str) else k
        fields += [k.isNull().alias(f"_null{i}"), k.alias(f"_key{i}")]
    best = F.min(F.struct(*fields, *[F.col(c) for c in payload])).alias("_best")
    picked = df.groupBy(*keys).agg(best)
    return picked.select(*keys, *[F.col(f"_best.`{c}`").alias(c) for c in payload]).select(*df.columns)
