"""Helpers for running this package's code in Spark tasks on size-bounded chunks of texts."""

import ctypes
import io
import sys
import zipfile
from collections.abc import Callable, Iterator
from pathlib import Path
from weakref import WeakSet

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8

from tallyrail.llm.arrays import slice_by_size
from tallyrail.sources.scratch import ScratchSpace

# Bytes of text a task processes at a time. A chunk may exceed this by at most one document.
CHUNK_BYTES = 4 << 20

Batches = Iterator[pa.RecordBatch]

_CONTEXTS_WITH_LIBRARY = WeakSet()


def ship_library(spark: SparkSession) -> None:
    """Make the library importable on the executors, whether or not it is installed there."""
    if spark.sparkContext in _CONTEXTS_WITH_LIBRARY:
        return
    package = Path(__file__).parents[1]
    # A package loaded from an archive came via --py-files, so the executors already have it.
    if package.is_dir():
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for module in package.rglob("*.py"):
                archive.writestr(
                    module.relative_to(package.parent).as_posix(), module.read_bytes()
                )
        target = ScratchSpace(spark).folder / f"{package.name}-modules.zip"
        file_system, path = target.hadoop()
        stream = file_system.create(path)
        stream.write(buffer.getvalue())
        stream.close()
        spark.sparkContext.addPyFile(target.path)
    _CONTEXTS_WITH_LIBRARY.add(spark.sparkContext)


def sanitized_text() -> Column:
    """Return the ``text`` column, replacing null with an empty string and bad UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(col("text").cast("string"), lit("")))


def iter_chunk_slices(texts: pa.Array) -> Iterator[slice]:
    """Split a batch into chunks at document boundaries to keep intermediate arrays small."""
    return slice_by_size(pc.binary_length(texts).to_numpy(), CHUNK_BYTES)


def apply_text_udf(
    spark: SparkSession, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Column:
    """Apply ``func`` to chunks of ``sanitized_text``, returning a column of ``return_type``."""
    ship_library(spark)

    @arrow_udf(return_type)
    def text_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.concat_arrays(
                [func(texts[chunk]) for chunk in iter_chunk_slices(texts)]
            )
        _release_memory()

    return text_udf(sanitized_text())


def apply_chunked_text_udf(
    spark: SparkSession,
    func: Callable[[pa.Array], Iterator[pa.Array]],
    return_type: str,
) -> Column:
    """Like ``apply_text_udf``, for results that are much larger than the input texts.

    ``func`` yields a chunk's rows in order, as arrays streamed from the worker one at a time.
    """
    ship_library(spark)

    @arrow_udf(return_type)
    def chunked_text_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for chunk in iter_chunk_slices(texts):
                yield from func(texts[chunk])
                _release_memory()

    return chunked_text_udf(sanitized_text())


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Ship the library to the executors and apply ``func`` with ``mapInArrow``."""
    ship_library(df.sparkSession)

    def process_partition(batches: Batches) -> Batches:
        yield from func(batches)
        _release_memory()

    return df.mapInArrow(process_partition, schema)


def _release_memory() -> None:
    """Return freed memory to the OS. Reused workers would otherwise stay at their peak usage."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        trim(0)
