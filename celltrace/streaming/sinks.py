"""Exactly-once sinks for ``foreachBatch``.

``BatchLog`` writes each micro-batch's rows to its own folder ``batch_id=<n>``, replacing that
folder if the batch is run again after a restart, so a batch's effect is applied once however
often it is retried. Readers fold the log: the latest row per key, or sums per key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType


class BatchLog:
    def __init__(self, path: str, schema: StructType):
        self.path = path.rstrip("/")
        self.schema = schema

    def write(self, df: DataFrame, batch_id: int) -> None:
        df.select(*self.schema.fieldNames()).write.mode("overwrite").parquet(f"{self.path}/batch_id={batch_id}")

    def read(self, spark: SparkSession) -> DataFrame:
        schema = StructType(list(self.schema.fields) + [StructField("batch_id", LongType(), True)])
        return spark.read.schema(schema).option("basePath", self.path).parquet(self.path)

    def latest(self, spark: SparkSession, keys: Sequence[str]) -> DataFrame:
        """The row of the latest batch for each key."""
        w = Window.partitionBy(*keys).orderBy(F.col("batch_id").desc())
        log = self.read(spark)
        return log.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).select(*self.schema.fieldNames())

    def totals(self, spark: SparkSession, keys: Sequence[str], value: str) -> DataFrame:
        """The sum of ``value`` over all batches for each key."""
        return self.read(spark).groupBy(*keys).agg(F.sum(value).cast("bigint").alias(value))
