"""Staging exports: write a result clustered by user and report how many rows were written.

Two clusterings are offered. ``hash`` sends all rows of a user to one file, sorted by time; it
needs no sampling pass and suits the trace, which holds at most one row per user and 30-second
slot, so no user can outgrow a task. ``range`` range-partitions on (USER_ID, START_TIME_LOCAL),
which keeps a user's rows contiguous while splitting a user with very many rows over several
files; it suits the full-resolution observations, whose rows per user are unbounded, at the cost
of a sampling pass.

The row count comes from the write itself through ``DataFrame.observe``, not from a second scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

CLUSTER_COLUMNS = ("USER_ID", "START_TIME_LOCAL")


def _clustered(df: DataFrame, cluster_by: tuple[str, ...], method: str) -> DataFrame:
    if method == "hash":
        return df.repartition(cluster_by[0]).sortWithinPartitions(*cluster_by)
    if method == "range":
        return df.repartitionByRange(*cluster_by).sortWithinPartitions(*cluster_by)
    raise ValueError(f"method must be 'hash' or 'range', got {method!r}")


def write_counted(
    df: DataFrame,
    path: str,
    cluster_by: tuple[str, ...] = CLUSTER_COLUMNS,
    mode: str = "overwrite",
    method: str = "hash",
) -> int:
    """Write ``df`` as Parquet clustered by ``cluster_by`` and return the rows written."""
    observation = Observation("export")
    counted = _clustered(df, cluster_by, method).observe(observation, F.count(F.lit(1)).alias("rows"))
    counted.write.mode(mode).parquet(path)
    return int(observation.get["rows"])


def _capped_copy(spark, source: str, target: str, cap: int, schema, cluster_by: tuple[str, ...]) -> int:
    """Copy the first ``cap`` rows of a written table, in file order, to ``target``.

    Works for caps beyond 32 bits: each file's row count gives it an offset, and a row is kept
    when its file offset plus its row index in the file is below the cap. Only one small row per
    file reaches the driver.
    """
    written = spark.read.schema(schema).parquet(source)
    meta = written.select(F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row"), "*")
    per_file = meta.groupBy("_file").count().orderBy("_file").collect()
    offsets, total = [], 0
    for row in per_file:
        offsets.append((row["_file"], total))
        total += row["count"]
    offset_df = spark.createDataFrame(offsets, "_file string, _offset bigint")
    kept = (
        meta.join(F.broadcast(offset_df), "_file")
        .where(F.col("_offset") + F.col("_row") < F.lit(cap))
        .select(*schema.fieldNames())
    )
    return write_counted(kept, target, cluster_by)


def stage(
    df: DataFrame,
    path: str,
    max_rows: int | None = None,
    cluster_by: tuple[str, ...] = CLUSTER_COLUMNS,
) -> int:
    """Replace the staging folder ``path`` with ``df`` and return the rows written.

    ``max_rows`` is an optional row cap; any of the rows may be kept. It accepts caps of any
    size, and a cap at least the row count writes every row.
    """
    if max_rows is None:
        return write_counted(df, path, cluster_by)
    if max_rows < 0:
        raise ValueError("max_rows must not be negative")
    spark = df.sparkSession
    full = f"{path}.uncapped"
    rows = write_counted(df, full, cluster_by)
    if rows <= max_rows:
        return write_counted(spark.read.schema(df.schema).parquet(full), path, cluster_by)
    return _capped_copy(spark, full, path, max_rows, df.schema, cluster_by)
