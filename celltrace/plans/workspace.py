"""Shared working folders and file-system steps for jobs that write.

Jobs write intermediate tables to the shared folder that the cluster names in
``spark.checkpoint.dir``, never to a machine-local temporary folder, so that any executor can
read them back after a failure. File-system steps go through Hadoop's FileSystem so they work
the same on HDFS, object stores and local disks.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``; an error if the cluster names none."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    checkpoint = spark.sparkContext.getCheckpointDir()
    if checkpoint:
        return checkpoint.rstrip("/")
    raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder every executor can read")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` inside the shared folder."""
    return f"{shared_dir(spark)}/celltrace/{job}-{uuid.uuid4().hex}"


def materialized(df: DataFrame, job: str) -> DataFrame:
    """``df`` written once to the shared folder and read back, for jobs that work in rounds.

    This cuts the lineage, and the plans that follow know the table's real size. A checkpoint keeps the
    size that Spark guessed; over many rounds of joins such guesses grow until planning runs out of memory.
    """
    path = new_run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` write under the shared folder."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(f"{shared_dir(spark)}/celltrace/checkpoints")


class FileSystem:
    """Existence checks, listing and renames on the Hadoop file system of a path."""

    def __init__(self, spark: SparkSession, path: str):
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._fs = self._Path(path).getFileSystem(conf)

    def exists(self, path: str) -> bool:
        return bool(self._fs.exists(self._Path(path)))

    def is_table(self, path: str) -> bool:
        """True when ``path`` is a folder that holds a completed Spark write."""
        return self.exists(f"{path}/_SUCCESS")

    def list_dirs(self, path: str) -> list[str]:
        if not self.exists(path):
            return []
        return [str(s.getPath().getName()) for s in self._fs.listStatus(self._Path(path)) if s.isDirectory()]

    def mkdirs(self, path: str) -> None:
        self._fs.mkdirs(self._Path(path))

    def rename(self, src: str, dst: str) -> None:
        if not self._fs.rename(self._Path(src), self._Path(dst)):
            raise OSError(f"could not rename {src} to {dst}")

    def touch(self, path: str) -> None:
        self._fs.create(self._Path(path), True).close()

    def delete_own(self, path: str) -> None:
        """Delete a folder this job created earlier in the same run."""
        self._fs.delete(self._Path(path), True)
