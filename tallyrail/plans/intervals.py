"""Match timestamps to time windows without a range join.

Joining on the key and filtering on time compares every window of a busy account with every one of
its payments. Instead, window boundaries and events are merged into one timeline per key and scanned
once. Windows run from ``window_start`` (inclusive) to ``window_end`` (exclusive) and may overlap.
"""

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    inline,
    least,
    lit,
    sequence,
    struct,
    unix_micros,
    when,
    xxhash64,
)

from tallyrail.functions.times import to_micros
from tallyrail.plans.groups import Groups
from tallyrail.plans.scans import last_non_null, running_max, running_sum
from tallyrail.sources.scratch import checkpoint_dataframe

_PAIRS_PER_ROW = 10_000


def sum_within_windows(
    windows: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    event_id_col: str,
    values: Mapping[str, Column],
) -> DataFrame:
    """For each window, sum ``values`` over the events with the same key that fall within it.

    Each sum is the running total at the window's end minus the running total at its start.
    ``windows`` must not contain duplicate rows.
    """
    end = greatest("window_start", "window_end")
    boundaries = windows.select(
        *keys,
        struct(*windows.columns).alias("_window"),
        xxhash64(*windows.columns).alias("_tie"),
        lit(False).alias("_is_event"),
        inline(
            array(_boundary_event(col("window_start"), -1), _boundary_event(end, 1))
        ),
    )
    event_values = events.select(
        *keys,
        col(time_col).alias("_at"),
        xxhash64(event_id_col).alias("_tie"),
        lit(True).alias("_is_event"),
        *[value.alias(name) for name, value in values.items()],
    )
    timeline = (
        Groups.of(boundaries.unionByName(event_values, allowMissingColumns=True), keys)
        .ordered_by("_at", "_is_event", "_tie")
        .with_scans(**{name: running_sum(name) for name in values})
        .rows()
    )
    return (
        timeline.filter(~col("_is_event"))
        .groupBy(*keys, "_window")
        .agg(*[F.sum(col(name) * col("_sign")).alias(name) for name in values])
        .select("_window.*", *values)
    )


def with_covering_window(
    events: DataFrame,
    windows: DataFrame,
    keys: Sequence[str],
    time_col: str,
    event_id_col: str,
    window_id_col: str,
) -> DataFrame:
    """Add the id of the earliest window with the same key that covers each event, or null.

    Each window is trimmed to the segment that no earlier window covers. The segments are disjoint,
    so only the most recently started one can cover an event. Window ids break ties on start time.
    """
    windows_with_prior_end = (
        Groups.of(
            windows.select(*keys, window_id_col, "window_start", "window_end"), keys
        )
        .ordered_by("window_start", window_id_col)
        .with_scans(_reach=running_max("window_end", inclusive=False))
        .rows()
    )
    segments = windows_with_prior_end.select(
        *keys,
        greatest("window_start", "_reach").alias("_at"),
        lit(False).alias("_is_event"),
        struct(window_id_col, "window_end").alias("_window"),
    ).filter(col("_at") < col("_window.window_end"))
    event_rows = events.withColumns({"_at": col(time_col), "_is_event": lit(True)})
    all_keys = events.select(*keys).unionByName(windows.select(*keys))
    timeline = (
        Groups.of(
            event_rows.unionByName(segments, allowMissingColumns=True),
            keys,
            like=all_keys,
        )
        .ordered_by("_at", "_is_event", event_id_col)
        .with_scans(_window=last_non_null("_window"))
        .rows()
    )
    covering = when(
        col("_at") < col("_window.window_end"), col("_window")[window_id_col]
    )
    return timeline.filter("_is_event").select(
        *events.columns, covering.alias(window_id_col)
    )


def find_overlapping_pairs(
    windows: DataFrame, keys: Sequence[str], window_id_col: str
) -> DataFrame:
    """Return each pair of overlapping windows per key, as the structs ``earlier`` and ``later``.

    When sorted by start time, a window overlaps exactly those later windows that start before it
    ends. They form a contiguous range of positions, so pairing scales only with the overlap count.
    """
    window = struct(window_id_col, "window_start", "window_end").alias("_window")
    boundaries = windows.filter(col("window_start") < col("window_end")).select(
        *keys,
        window,
        inline(
            array(
                _boundary_event(col("window_end"), 0),
                _boundary_event(col("window_start"), 1),
            )
        ),
    )
    ranked_windows = checkpoint_dataframe(
        Groups.of(boundaries, keys)
        .ordered_by("_at", "_sign", "_window")
        .with_scans(_started=running_sum("_sign"))
        .rows()
        .groupBy(*keys, "_window")
        .agg(F.min("_started").alias("_place"), F.max("_started").alias("_last"))
    )
    # A long window may overlap millions of others, so chunk and repartition before exploding.
    chunk_starts = sequence(col("_place") + 1, "_last", lit(_PAIRS_PER_ROW))
    chunk = sequence("_from", least("_last", col("_from") + (_PAIRS_PER_ROW - 1)))
    overlaps = (
        ranked_windows.filter(col("_last") > col("_place"))
        .withColumn("_from", explode(chunk_starts))
        .repartition(*keys, "_place", "_from")
        .select(*keys, col("_window").alias("earlier"), explode(chunk).alias("_place"))
    )
    later_windows = ranked_windows.select(
        *keys, "_place", col("_window").alias("later")
    )
    return overlaps.join(later_windows, [*keys, "_place"]).drop("_place")


def with_trailing_sums(
    groups: Groups,
    time_col: str,
    row_id_col: str,
    sums: Mapping[str, tuple[Column, timedelta]],
) -> DataFrame:
    """Add per-group sums over trailing time windows that end at each row's timestamp (inclusive).

    Spark recomputes a sliding frame for every row. Subtracting two cumulative sums gives the same
    result in one pass.
    """
    window_spec = Window.partitionBy(*groups.keys).orderBy("_at")

    def cumulative_sum(value: Column, offset: timedelta) -> Column:
        frame = window_spec.rangeBetween(Window.unboundedPreceding, -to_micros(offset))
        return coalesce(F.sum(value).over(frame), lit(0))

    trailing_sums = {
        name: cumulative_sum(value, timedelta(0)) - cumulative_sum(value, span)
        for name, (value, span) in sums.items()
    }
    timed_groups = groups.with_columns(_at=unix_micros(time_col))
    result = timed_groups.ordinary.withColumns(trailing_sums)
    if timed_groups.hot is not None:
        result = result.unionByName(
            _trailing_sums_of_hot_keys(timed_groups, row_id_col, sums)
        )
    return result.drop("_at")


def _trailing_sums_of_hot_keys(
    groups: Groups, row_id_col: str, sums: Mapping[str, tuple[Column, timedelta]]
) -> DataFrame:
    """Add each value to a running sum at its timestamp and subtract it one window length later."""

    def build_entry(
        delay: timedelta, is_output: bool, signs: Mapping[str, int]
    ) -> Column:
        deltas = [
            (value * signs.get(name, 0)).alias(name)
            for name, (value, _) in sums.items()
        ]
        timestamp = (col("_at") + to_micros(delay)).alias("_when")
        return struct(timestamp, lit(is_output).alias("_is_reading"), *deltas)

    entries = [
        build_entry(timedelta(0), False, dict.fromkeys(sums, 1)),
        build_entry(timedelta(0), True, {}),
        *[build_entry(span, False, {name: -1}) for name, (_, span) in sums.items()],
    ]
    return (
        Groups.split(groups.hot.select("*", inline(array(*entries))), groups.hot_keys)
        .ordered_by("_when", "_is_reading", row_id_col)
        .with_scans(**{name: running_sum(name) for name in sums})
        .rows()
        .filter("_is_reading")
        .drop("_when", "_is_reading")
    )


def _boundary_event(timestamp: Column, sign: int) -> Column:
    return struct(timestamp.alias("_at"), lit(sign).alias("_sign"))
