"""Track a stream's event-time high-water mark in a single-row table, using epoch microseconds."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, timestamp_micros, unix_micros

from tallyrail.functions.columns import ColumnOrName
from tallyrail.sources.store import Commit, Store
from tallyrail.sources.tables import Table


def max_time_micros(df: DataFrame, time: ColumnOrName) -> int | None:
    """Return the latest timestamp in epoch microseconds, or None if there is none."""
    return df.agg(F.max(unix_micros(time))).first()[0]


def micros_to_timestamp(micros: int | None) -> Column:
    """Convert epoch microseconds to a timestamp literal. None becomes null."""
    return timestamp_micros(lit(micros).cast("bigint"))


def get_clock(store: Store, clock: Table) -> int | None:
    """Return the stored high-water mark, or None if it is not set."""
    return max_time_micros(store.read(clock), "reached") if store.has(clock) else None


def set_clock(commit: Commit, clock: Table, micros: int | None) -> None:
    """Set the high-water mark atomically with the commit's other writes."""
    single_row_df = commit.store.spark.range(1, numPartitions=1)
    commit.replace(
        clock, single_row_df.select(micros_to_timestamp(micros).alias("reached"))
    )
