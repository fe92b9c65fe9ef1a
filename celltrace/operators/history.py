"""Folding a trace batch into the long-lived history.

``upsert`` is the keyed merge: history rows whose (user, slot) key the batch has are replaced by
the batch row, new keys are inserted and everything else is kept as it is. Keys compare with
plain equality, so a null key part never matches. It is written as an anti-join plus a union,
which needs no table format and is idempotent: applying the same batch twice gives the same rows.

``append_all`` and ``append_distinct`` are the older merge: union by name, optionally dropping
rows equal in every column; a key whose location changed then keeps both rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from celltrace.functions import week_start

KEYS = ("USER_ID", "START_TIME_LOCAL")
TRACE_COLUMNS = ("USER_ID", "START_TIME_LOCAL", "LATITUDE", "LONGITUDE")


class DuplicateKeyError(ValueError):
    """A batch holds the same non-null merge key more than once."""


def _non_null_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return df.where(cond)


def duplicate_keys(df: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """Non-null keys held by more than one row, with their row count."""
    return _non_null_keys(df, keys).groupBy(*keys).agg(F.count(F.lit(1)).alias("ROWS")).where(F.col("ROWS") > 1)


def require_unique_keys(batch: DataFrame, keys: Sequence[str] = KEYS) -> None:
    """Raise ``DuplicateKeyError`` when a non-null key repeats in the batch.

    The check runs as a distributed aggregation; at most one offending key reaches the driver.
    """
    found = duplicate_keys(batch, keys).limit(1).collect()
    if found:
        raise DuplicateKeyError(f"batch repeats merge key {tuple(found[0][k] for k in keys)}")


def upsert(history: DataFrame, batch: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """History rows whose key the batch lacks, plus every batch row.

    Matched keys take all the batch's values (a null longitude replaces a non-null one). A key
    held twice in history loses both rows when the batch has it. Columns are matched by name.
    """
    batch_keys = _non_null_keys(batch.select(*keys), keys)
    kept = history.join(batch_keys, list(keys), "left_anti")
    return kept.unionByName(batch.select(*history.columns))


def append_all(history: DataFrame, batch: DataFrame) -> DataFrame:
    """History followed by the batch, matched by column name, every row kept."""
    return history.unionByName(batch)


def append_distinct(history: DataFrame, batch: DataFrame) -> DataFrame:
    """History and batch together with rows equal in every column kept once."""
    return history.unionByName(batch).dropDuplicates()


def preview(df: DataFrame, n: int = 10) -> DataFrame:
    """Any ``n`` rows of a table, read from as few files as hold them."""
    return df.limit(n)


def merge_key_match(history: DataFrame, batch: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """Classify each non-null key of history or batch before an upsert.

    STATUS is 'untouched' (history only), 'new' (batch only), 'identical' (every history row of
    the key has the batch's position, nulls equal) or 'changed'. H_ROWS counts history rows.
    The full outer join and the grouping share one partitioning on the key.
    """
    h = _non_null_keys(history, keys).select(
        *keys, F.col("LATITUDE").alias("_h_lat"), F.col("LONGITUDE").alias("_h_lon"), F.lit(1).alias("_h")
    )
    b = _non_null_keys(batch, keys).select(
        *keys, F.col("LATITUDE").alias("_b_lat"), F.col("LONGITUDE").alias("_b_lon"), F.lit(1).alias("_b")
    )
    same = F.col("_h_lat").eqNullSafe(F.col("_b_lat")) & F.col("_h_lon").eqNullSafe(F.col("_b_lon"))
    agg = h.join(b, list(keys), "full_outer").groupBy(*keys).agg(
        F.count("_h").alias("H_ROWS"),
        F.max("_b").alias("_in_b"),
        F.bool_and(same).alias("_same"),
    )
    status = (
        F.when(F.col("H_ROWS") == 0, F.lit("new"))
        .when(F.col("_in_b").isNull(), F.lit("untouched"))
        .when(F.col("_same"), F.lit("identical"))
        .otherwise(F.lit("changed"))
    )
    return agg.select(*keys, status.alias("STATUS"), F.col("H_ROWS"))


def key_duplicates(history: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """Keys held by more than one history row, with ROWS and distinct POSITIONS (nulls equal)."""
    return (
        _non_null_keys(history, keys)
        .groupBy(*keys)
        .agg(
            F.count(F.lit(1)).alias("ROWS"),
            F.count_distinct(F.struct("LATITUDE", "LONGITUDE")).alias("POSITIONS"),
        )
        .where(F.col("ROWS") > 1)
    )


def weekly_growth(before: DataFrame, after: DataFrame) -> DataFrame:
    """Rows per slot week before and after a refresh, and distinct users after."""
    b = before.groupBy(week_start("START_TIME_LOCAL").alias("WEEK_START")).agg(F.count(F.lit(1)).alias("ROWS_BEFORE"))
    a = after.groupBy(week_start("START_TIME_LOCAL").alias("WEEK_START")).agg(
        F.count(F.lit(1)).alias("ROWS_AFTER"), F.count_distinct("USER_ID").alias("USERS_AFTER")
    )
    return b.join(a, "WEEK_START", "full_outer").select(
        "WEEK_START",
        F.coalesce("ROWS_BEFORE", F.lit(0)).alias("ROWS_BEFORE"),
        F.coalesce("ROWS_AFTER", F.lit(0)).alias("ROWS_AFTER"),
        F.coalesce("USERS_AFTER", F.lit(0)).alias("USERS_AFTER"),
    )


def trace_diff(old: DataFrame, new: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """Keys whose trace row differs between two traces of the same slots.

    STATUS is 'revised' (both have the key at different positions, nulls equal), 'added' (only
    in ``new``) or 'removed' (only in ``old``). Both traces hold one row per key; the full outer
    join and the comparison run in one shuffle on the key.
    """
    o = old.select(*keys, F.col("LATITUDE").alias("OLD_LATITUDE"), F.col("LONGITUDE").alias("OLD_LONGITUDE"), F.lit(1).alias("_o"))
    n = new.select(*keys, F.col("LATITUDE").alias("NEW_LATITUDE"), F.col("LONGITUDE").alias("NEW_LONGITUDE"), F.lit(1).alias("_n"))
    j = o.join(n, list(keys), "full_outer")
    same = F.col("OLD_LATITUDE").eqNullSafe(F.col("NEW_LATITUDE")) & F.col("OLD_LONGITUDE").eqNullSafe(F.col("NEW_LONGITUDE"))
    status = (
        F.when(F.col("_o").isNull(), F.lit("added"))
        .when(F.col("_n").isNull(), F.lit("removed"))
        .when(~same, F.lit("revised"))
    )
    return (
        j.withColumn("STATUS", status)
        .where(F.col("STATUS").isNotNull())
        .select(*keys, "STATUS", "OLD_LATITUDE", "OLD_LONGITUDE", "NEW_LATITUDE", "NEW_LONGITUDE")
    )


def snapshot_diff(old: DataFrame, new: DataFrame) -> DataFrame:
    """Keys on which two traces differ, with the position each holds.

    STATUS is the first that applies: 'repeated' (either holds the key in several rows), 'added',
    'removed' or 'changed'. Nulls compare equal. Of several positions the smallest is shown, null last.
    """
    position = F.struct(
        F.col("LATITUDE").isNull(), "LATITUDE", F.col("LONGITUDE").isNull(), "LONGITUDE"
    )
    sides = old.select(*KEYS, position.alias("_at"), F.lit(True).alias("_old")).unionByName(
        new.select(*KEYS, position.alias("_at"), F.lit(False).alias("_old"))
    )
    in_old = F.col("_old")
    keys = sides.groupBy(*KEYS).agg(
        F.count_if(in_old).alias("_n_old"),
        F.count_if(~in_old).alias("_n_new"),
        F.min(F.when(in_old, F.col("_at"))).alias("_o"),
        F.min(F.when(~in_old, F.col("_at"))).alias("_n"),
    )
    status = (
        F.when((F.col("_n_old") > 1) | (F.col("_n_new") > 1), "repeated")
        .when(F.col("_n_old") == 0, "added")
        .when(F.col("_n_new") == 0, "removed")
        .when(~F.col("_o").eqNullSafe(F.col("_n")), "changed")
    )
    return keys.withColumn("STATUS", status).where(F.col("STATUS").isNotNull()).select(
        *KEYS, "STATUS",
        F.col("_o.LATITUDE").alias("OLD_LATITUDE"), F.col("_o.LONGITUDE").alias("OLD_LONGITUDE"),
        F.col("_n.LATITUDE").alias("NEW_LATITUDE"), F.col("_n.LONGITUDE").alias("NEW_LONGITUDE"),
    )
