"""Materialize intermediate results so that they survive executor loss.

Results are stored in the shared directory configured by ``spark.checkpoint.dir``.
"""

import tempfile
import uuid
from contextvars import ContextVar
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from tallyrail.sources.folders import Folder, TemporaryFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Compression codec for stores, topics and intermediate tables. The data is mostly hexadecimal ids
# and JSON, and Spark's default codec does not compress such ids.
COMPACT_CODEC = "zstd"


def shared_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, which must be configured except in local mode."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None) or context.getCheckpointDir()
    )
    if not checkpoint_dir:
        if context.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="tallyrail-")
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def checkpoint_dataframe(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame to truncate its lineage."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


class ScratchSpace(TemporaryFolder):
    """A temporary checkpoint subdirectory. Inside its ``with`` block, ``held`` writes to it."""

    def __init__(self, spark: SparkSession, codec: str | None = None):
        super().__init__(Folder(spark, shared_folder(spark)), "tallyrail")
        self._codec = codec

    def new_path(self) -> str:
        """Return a unique path in this directory."""
        return (self.folder / uuid.uuid4().hex).path

    def hold(self, rows: DataFrame) -> DataFrame:
        """Materialize the DataFrame as Parquet in this directory and read it back."""
        path = self.new_path()
        rows.write.parquet(path, compression=self._codec)
        return self.folder.spark.read.schema(rows.schema).parquet(path)

    def __enter__(self) -> Self:
        self._outer = _ACTIVE_SCRATCH.set(self)
        return self

    def __exit__(self, *error) -> None:
        _ACTIVE_SCRATCH.reset(self._outer)
        super().__exit__(*error)


_ACTIVE_SCRATCH: ContextVar[ScratchSpace | None] = ContextVar("scratch", default=None)


def held(rows: DataFrame) -> DataFrame:
    """Materialize the DataFrame for the lifetime of the enclosing commit or scratch space.

    Unlike a checkpoint, a Parquet table supports column pruning and has a known size, so Spark
    can reliably decide whether to broadcast it.
    """
    return (_ACTIVE_SCRATCH.get() or ScratchSpace(rows.sparkSession)).hold(rows)


def kept(rows: DataFrame) -> DataFrame:
    """Materialize a job's result like ``held``, but retain it until the application exits."""
    return ScratchSpace(rows.sparkSession).hold(rows)
