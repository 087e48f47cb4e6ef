"""Staging tables for an operator's intermediate results, and joins that avoid shuffling text."""

from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col

from tallyrail.sources.folders import Folder, TemporaryFolder
from tallyrail.sources.scratch import held, kept, shared_folder

# Maximum number of numeric values to broadcast in a join: 32 MB before Spark's own overhead.
BROADCAST_VALUES = 4_000_000

# Per-step overrides: clean up shuffle files on completion, and send small Arrow batches to Python.
_STEP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}


def staged(rows: DataFrame, lasting: bool = False) -> DataFrame:
    """Materialize ``rows`` as a table in the shared checkpoint directory.

    Losing an executor then only requires recomputing the current step. The table is deleted with
    the enclosing ``ScratchSpace`` unless ``lasting`` is set.
    """
    with _override_spark_conf(rows.sparkSession, _STEP_SETTINGS):
        return kept(rows) if lasting else held(rows)


@contextmanager
def staged_blocks(blocks: DataFrame) -> Iterator[DataFrame]:
    """Stage multi-megabyte rows as Parquet for the duration of the ``with`` block.

    Steps that read them should run inside ``single_row_scan_batches``.
    """
    spark = blocks.sparkSession
    with TemporaryFolder(Folder(spark, shared_folder(spark)), "tallyrail") as temp_dir:
        path = (temp_dir.folder / "blocks").path
        with _override_spark_conf(spark, _STEP_SETTINGS):
            blocks.write.option("parquet.page.size.row.check.min", 1).parquet(path)
        yield spark.read.schema(blocks.schema).parquet(path)


def single_row_scan_batches(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily make Parquet scans decode one row per batch instead of thousands."""
    return _override_spark_conf(
        spark, {"spark.sql.parquet.columnarReaderBatchSize": "1"}
    )


@contextmanager
def _override_spark_conf(
    spark: SparkSession, settings: dict[str, str]
) -> Iterator[None]:
    original_settings = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


def hint_build_side(df: DataFrame, num_values: int | None = None) -> DataFrame:
    """Mark a staged numeric table as the build side of a hash join.

    The table is broadcast if ``num_values`` (rows times columns by default) is at most
    ``BROADCAST_VALUES``. Otherwise a shuffle hash join is used, which shuffles both sides but still
    avoids sorting the text on the probe side.
    """
    if num_values is None:
        num_values = df.count() * len(df.columns)
    return broadcast(df) if num_values <= BROADCAST_VALUES else df.hint("shuffle_hash")


def exclude_documents(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` whose ``doc_id`` is not in ``dropped``, keeping all columns."""
    ids_df = staged(dropped.select(col("doc_id").alias("dropped_id")), lasting=True)
    return docs.join(
        hint_build_side(ids_df), docs["doc_id"] == ids_df["dropped_id"], "left_anti"
    )
