"""Directory access on Hadoop-compatible file systems, plus checkpoint and scratch storage."""

from __future__ import annotations

import re
import tempfile
import uuid
from itertools import cycle

from pyspark.sql import DataFrame, SparkSession

_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


class Folder:
    """Hadoop FileSystem wrapper for listing a directory and writing markers. Cannot delete."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._to_path = spark._jvm.org.apache.hadoop.fs.Path
        self._root = self._to_path(path)
        self._files = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    def uri(self) -> str:
        """Return the directory's fully qualified URI."""
        return self._files.makeQualified(self._root).toString()

    def exists(self) -> bool:
        return self._files.exists(self._root)

    def is_file(self) -> bool:
        return self._files.isFile(self._root)

    def create(self) -> None:
        self._files.mkdirs(self._root)

    def find(self, pattern: str) -> list[str]:
        """Return the paths under the directory that match a glob pattern."""
        statuses = self._files.globStatus(self._to_path(self._root, pattern))
        return [status.getPath().toString() for status in statuses or []]

    def mark(self, name: str) -> None:
        """Write an empty marker file."""
        self._files.create(self._to_path(self._root, name)).close()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that ``spark.checkpoint.dir`` names, which every executor can reach.

    Only a session on one machine may leave it unset; it then gets a temporary folder.
    """
    checkpoint_dir = (
        spark.conf.get(_CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        raise RuntimeError(
            f"set {_CHECKPOINT_DIR_KEY} to a folder that all executors share"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="footwatch-"))
    return spark.sparkContext.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to truncate its lineage. The result survives executor loss."""
    spark = df.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(get_checkpoint_dir(spark))
    # A checkpoint keeps its source's expression IDs, which can break a join between the two.
    return df.checkpoint().toDF(*df.columns)


class IterationStore:
    """Stores the latest result of an iterative algorithm that uses self-joins.

    A checkpoint inherits its plan's size estimate, and self-joins square that estimate on every
    iteration until planning stalls. Writing to Parquet resets it to the actual size. Writes
    alternate between two directories, so a result stays readable only while the next one is
    computed.
    """

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._paths = cycle(
            [new_scratch_path(spark, "pass"), new_scratch_path(spark, "pass")]
        )

    def save(self, df: DataFrame) -> DataFrame:
        """Write ``df`` over the result from two iterations ago and return the stored copy."""
        path = next(self._paths)
        df.write.parquet(path, "overwrite")
        return self._spark.read.schema(df.schema).parquet(path)
