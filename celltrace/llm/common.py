"""Steps shared by the text operators: written intermediate tables, ordered buckets, bounded training samples."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from celltrace.plans.workspace import new_run_dir

FIRST_ID = -(2**63)


def written(df: DataFrame, job: str) -> DataFrame:
    """``df`` written once as Parquet under ``spark.checkpoint.dir`` and read back, so that its
    lineage is cut and any executor can read it after another is lost."""
    path = new_run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def ordered_splits(df: DataFrame, key: str, buckets: int) -> list[int]:
    """Ascending values of the bigint column ``key`` that start about ``buckets`` runs of equally
    many rows; the first is the smallest key. Empty for an empty table."""
    shares = [i / buckets for i in range(1, buckets)] or [0.5]
    row = df.agg(F.min(key), F.percentile_approx(key, shares, 10_000)).first()
    return [] if row[0] is None else sorted({row[0], *row[1]})


def bucket_of(key: Column, splits: list[int]) -> Column:
    """Index of the run of ``ordered_splits`` that holds ``key``."""
    starts = F.array(*[F.lit(s).cast("bigint") for s in splits[1:]]).cast("array<bigint>")
    return F.size(F.filter(starts, lambda s: s <= key))


def class_counts(df: DataFrame, label: str) -> dict:
    """Number of rows of every non-null value of ``label``."""
    return {r[0]: r[1] for r in df.where(F.col(label).isNotNull()).groupBy(label).count().collect()}


def sample_per_class(df: DataFrame, label: str, key: str, rows: int, counts: dict | None = None) -> DataFrame:
    """About ``rows`` rows of every non-null value of ``label``, chosen by a hash of ``key``, so the
    same rows are chosen on every run and no row travels to choose them. ``counts`` are the
    :func:`class_counts`, if already known."""
    counts = class_counts(df, label) if counts is None else counts
    if not counts:
        return df.limit(0)
    share = F.element_at(F.create_map(*[F.lit(x) for k, n in counts.items() for x in (k, min(1.0, rows / n))]), F.col(label))
    return df.where(F.col(label).isNotNull()).where(F.pmod(F.xxhash64(F.lit("sample"), key), F.lit(1 << 20)) < share * (1 << 20))
