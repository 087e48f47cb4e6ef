"""Skew-aware window functions and lookup joins that distribute hot keys across tasks.

``Window.partitionBy(key)`` sorts all rows of a key in a single task, which adaptive query execution
cannot split. ``Groups`` produces the same results by combining two execution paths:

* Ordinary keys use standard windows and joins, which share one shuffle.
* Hot keys are range-partitioned into slices. Each slice is scanned independently, then merged with
  a summary of the preceding slices. Group aggregates and lookups need no slicing: their few result
  rows are broadcast, so the hot rows are not shuffled.

Each broadcast for hot keys has at most one row per hot key plus one per slice.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, spark_partition_id, struct

from tallyrail.plans.hot_keys import (
    HotKeys,
    estimate_size_bytes,
    find_hot_keys,
    get_hot_key_threshold,
    get_shuffle_partitions,
)
from tallyrail.plans.scans import Scan
from tallyrail.sources.scratch import checkpoint_dataframe, held

_SLICE = "_slice"
_MIN_SLICES_PER_HOT_KEY = 4
_MAX_SLICES_PER_PARTITION = 2
_BROADCAST_THRESHOLD_BYTES = 10 << 20


@dataclass(frozen=True)
class Groups:
    """Rows grouped by ``keys``. Transformations return a new instance; ``rows`` gets the result."""

    keys: tuple[str, ...]
    hot_keys: HotKeys
    ordinary: DataFrame
    hot: DataFrame | None
    order: tuple[str, ...] = ()
    slices_placed: bool = False

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], like: DataFrame | HotKeys | None = None
    ) -> Groups:
        """Group ``df`` by ``keys``, detecting hot keys.

        Detection takes an extra pass over ``df``. If that is expensive, pass ``like``: a cheaper
        DataFrame with a similar key distribution, or its hot keys. ``df`` is then computed once.
        """
        if like is None:
            return cls.split(df, find_hot_keys(df, keys))
        hot_keys = like if isinstance(like, HotKeys) else find_hot_keys(like, keys)
        return cls.split(held(df) if hot_keys else df, hot_keys)

    @classmethod
    def split(cls, df: DataFrame, hot_keys: HotKeys) -> Groups:
        """Split ``df`` into ordinary and hot rows using precomputed hot keys."""
        if not hot_keys:
            return cls(hot_keys.keys, hot_keys, df, None)
        is_hot = hot_keys.matches
        return cls(hot_keys.keys, hot_keys, df.filter(~is_hot), df.filter(is_hot))

    def ordered_by(self, *order: str) -> Groups:
        """Set the ascending scan order. End with a unique column so tied rows can span slices."""
        if self.hot is None:
            return replace(self, order=order)
        partitioned = self.hot.repartitionByRange(
            self._slice_count(), *self.keys, *order
        )
        # Range bounds are sampled, so checkpoint to keep slice IDs stable when they are reused.
        slices = checkpoint_dataframe(
            partitioned.withColumn(_SLICE, spark_partition_id())
        )
        return replace(self, order=order, hot=slices, slices_placed=False)

    def with_columns(self, **columns: Column) -> Groups:
        """Add or replace columns using row-level expressions."""
        hot = None if self.hot is None else self.hot.withColumns(columns)
        return replace(self, ordinary=self.ordinary.withColumns(columns), hot=hot)

    def with_totals(self, **aggregates: Column) -> Groups:
        """Add a column for each aggregate, computed over the row's entire group."""
        group_window = Window.partitionBy(*self.keys)
        ordinary = self.ordinary.withColumns(
            {
                name: aggregate.over(group_window)
                for name, aggregate in aggregates.items()
            }
        )
        if self.hot is None:
            return replace(self, ordinary=ordinary)
        totals = self.hot.groupBy(*self.keys).agg(
            *[aggregate.alias(name) for name, aggregate in aggregates.items()]
        )
        return replace(
            self, ordinary=ordinary, hot=_join_summary(self.hot, totals, self.keys)
        )

    def with_scans(self, **scans: Scan) -> Groups:
        """Add a column for each scan, computed over the row's group in sort order."""
        group_window = Window.partitionBy(*self.keys).orderBy(*self.order)
        ordinary = self.ordinary.withColumns(
            {name: scan.over(group_window) for name, scan in scans.items()}
        )
        hot = None if self.hot is None else self._scan_slices(scans)
        return replace(self, ordinary=ordinary, hot=hot, slices_placed=True)

    def join(self, lookup: DataFrame, how: str = "left") -> Groups:
        """Join a lookup table that has at most one row per key."""
        keys = list(self.keys)
        ordinary = self.ordinary.join(lookup, keys, how)
        if self.hot is None:
            return replace(self, ordinary=ordinary)
        hot = self.hot.join(broadcast(lookup.filter(self.hot_keys.matches)), keys, how)
        return replace(self, ordinary=ordinary, hot=hot)

    def rows(self) -> DataFrame:
        """Return ordinary and hot rows as one DataFrame, including any added columns."""
        if self.hot is None:
            return self.ordinary
        return self.ordinary.unionByName(self.hot.drop(_SLICE))

    def _slice_count(self) -> int:
        spark = self.hot.sparkSession
        target_slices = (
            self.hot_keys.rows * _MIN_SLICES_PER_HOT_KEY // get_hot_key_threshold(spark)
        )
        return min(
            target_slices, get_shuffle_partitions(spark) * _MAX_SLICES_PER_PARTITION
        )

    def _scan_slices(self, scans: dict[str, Scan]) -> DataFrame:
        slice_keys = (*self.keys, _SLICE)
        sort_key = struct(*self.order)
        summaries = self.hot.groupBy(*slice_keys).agg(
            *[
                scan.summarize(scan.value, sort_key).alias(name)
                for name, scan in scans.items()
            ]
        )
        cross_slice_window = Window.partitionBy(*self.keys).orderBy(_SLICE)
        carry_columns = [
            scan.beyond(col(name), cross_slice_window).alias(name)
            for name, scan in scans.items()
        ]
        carries = summaries.select(*slice_keys, struct(*carry_columns).alias("_carry"))
        slice_window = Window.partitionBy(*slice_keys).orderBy(*self.order)
        # Repartition explicitly: rows of one key compress so well that Spark would coalesce slices.
        partitioned = self.hot
        if not self.slices_placed:
            partitioned = partitioned.repartitionById(self._slice_count(), col(_SLICE))
        scanned = partitioned.withColumns(
            {name: scan.over(slice_window) for name, scan in scans.items()}
        )
        merged_columns = {
            name: scan.merge(col(name), col("_carry")[name])
            for name, scan in scans.items()
        }
        return (
            _join_summary(scanned, carries, slice_keys)
            .withColumns(merged_columns)
            .drop("_carry")
        )


def join_lookup(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a lookup table that has at most one row per key, handling key skew in ``df``."""
    return Groups.of(df, keys).join(lookup, how).rows()


def join_reference(
    df: DataFrame, reference: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left-join reference data by broadcast if its files are small, else via ``join_lookup``."""
    if estimate_size_bytes(reference) <= _BROADCAST_THRESHOLD_BYTES:
        return df.join(broadcast(reference), list(keys), "left")
    return join_lookup(df, reference, keys)


def first_per_key(
    df: DataFrame, keys: Sequence[str], *order: Column | str
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the first row according to ``order``.

    Hot keys are safe because Spark keeps only one row per key in each task before the shuffle.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("_place", row_number).filter(col("_place") == 1).drop("_place")


def with_row_number(df: DataFrame, output_col: str, *order: str) -> DataFrame:
    """Add consecutive global row numbers from 1, computed in parallel over range partitions."""
    partitioned = df.repartitionByRange(*order).withColumn(_SLICE, spark_partition_id())
    slices = checkpoint_dataframe(partitioned)
    preceding_count = F.sum("count").over(Window.orderBy(_SLICE)) - col("count")
    offsets = (
        slices.groupBy(_SLICE).count().select(_SLICE, preceding_count.alias("_before"))
    )
    row_number = col("_before") + F.row_number().over(
        Window.partitionBy(_SLICE).orderBy(*order)
    )
    return (
        _join_summary(slices, offsets, [_SLICE])
        .withColumn(output_col, row_number)
        .drop(_SLICE, "_before")
    )


def _join_summary(df: DataFrame, summary: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Broadcast-join one summary row to each hot row, using a struct as a null-safe join key."""
    join_key = struct(*keys)
    keyed_summary = checkpoint_dataframe(
        summary.withColumn("_key", join_key).drop(*keys)
    )
    return df.join(broadcast(keyed_summary), join_key == col("_key"), "left").drop(
        "_key"
    )
