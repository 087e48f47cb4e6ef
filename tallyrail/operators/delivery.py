"""Write events to an external sink, retrying transient failures.

Each attempt is one Spark job over all pending events, so an outage costs only a few backoff
delays in total. Every attempt opens new connections.
"""

import time
from collections.abc import Callable, Iterator, Mapping
from contextlib import AbstractContextManager
from dataclasses import dataclass
from datetime import timedelta
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tallyrail.model import MAX_ATTEMPTS
from tallyrail.sources.scratch import held

FAILURE_SCHEMA = "record_id bigint, error string"

# Writes rows for the given attempt number and returns the failed rows in ``FAILURE_SCHEMA``.
Sink = Callable[[DataFrame, int], DataFrame]

# Opens a connection within a task. Yields a function that writes a batch and returns the
# errors for any rejected rows, keyed by record ID.
ConnectionFactory = Callable[
    [], AbstractContextManager[Callable[[pa.RecordBatch], Mapping[int, str]]]
]


@dataclass(frozen=True)
class RetryPolicy:
    """Retry settings with quadratic backoff: the delay after attempt n is ``first_wait * n**2``.

    Errors that match the ``permanent`` regex are not retried.
    """

    attempts: int = MAX_ATTEMPTS
    first_wait: timedelta = timedelta(milliseconds=100)
    permanent: str | None = None


def write_with_retries(
    df: DataFrame, sink: Sink, policy: RetryPolicy = RetryPolicy()
) -> DataFrame:
    """Write rows and add their ``attempts`` and last ``error``. ``record_id`` must be unique."""
    is_retryable = col("error").isNotNull()
    if policy.permanent:
        is_retryable &= ~col("error").rlike(policy.permanent)
    pending, completed = held(df), []
    for attempt in range(1, policy.attempts + 1):
        results = pending.join(held(sink(pending, attempt)), "record_id", "left")
        results = held(results.withColumn("attempts", lit(attempt)))
        pending = results.filter(is_retryable).select(*df.columns)
        if attempt == policy.attempts or pending.isEmpty():
            break
        completed.append(results.filter(~is_retryable))
        time.sleep(policy.first_wait.total_seconds() * attempt**2)
    return reduce(DataFrame.unionByName, completed, results)


def table_sink(data_format: str, **options: str) -> Sink:
    """Create a sink that appends via ``DataFrameWriter``. An error fails all rows in the attempt."""

    def write(df: DataFrame, attempt: int) -> DataFrame:
        try:
            df.write.format(data_format).options(**options).mode("append").save()
        except Exception as error:
            summary = f"{type(error).__name__}: {error}".partition("\n")[0]
            return df.select("record_id", lit(summary).alias("error"))
        return df.select("record_id", lit("").alias("error")).limit(0)

    return write


def connection_sink(connect: ConnectionFactory) -> Sink:
    """Create a sink that writes Arrow batches through a client.

    Writes must be idempotent because Spark may run a task twice. Each batch uses its own
    connection, and a connection error fails the whole batch.
    """

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            try:
                with connect() as write:
                    errors = dict(write(batch))
            except Exception as error:
                summary = f"{type(error).__name__}: {error}"
                errors = dict.fromkeys(batch["record_id"].to_pylist(), summary)
            columns = [
                pa.array(errors.keys(), pa.int64()),
                pa.array(errors.values(), pa.string()),
            ]
            yield pa.record_batch(columns, ["record_id", "error"])

    return lambda df, attempt: df.mapInArrow(write_partition, FAILURE_SCHEMA)
