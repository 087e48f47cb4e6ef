"""Running aggregates over an ordered group that can be computed per slice and then merged."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    greatest,
    last,
    lead,
    least,
    lit,
    max_by,
    min_by,
    when,
)

from tallyrail.functions.columns import ColumnOrName, column


@dataclass(frozen=True)
class Scan:
    """An aggregate of ``value`` over the rows preceding or following the current row.

    ``beyond`` aggregates those rows, excluding the current one. ``summarize`` aggregates a whole
    slice, given each row's sort key. ``merge`` combines two partial results, the nearer one first.
    """

    value: Column
    beyond: Callable[[Column, WindowSpec], Column]
    summarize: Callable[[Column, Column], Column]
    merge: Callable[[Column, Column], Column]
    inclusive: bool

    def over(self, window: WindowSpec) -> Column:
        """Evaluate the scan within a single ordered window partition."""
        exclusive_result = self.beyond(self.value, window)
        return (
            self.merge(self.value, exclusive_result)
            if self.inclusive
            else exclusive_result
        )


def running_sum(value: ColumnOrName) -> Scan:
    """Return the running sum, including the current row. Nulls count as 0."""
    return _running_aggregate(value, F.sum, _null_safe_add, inclusive=True)


def row_number() -> Scan:
    """Return the 1-based row number within the group."""
    return running_sum(lit(1).cast("bigint"))


def running_max(value: ColumnOrName, inclusive: bool = True) -> Scan:
    """Return the running maximum, including the current row if ``inclusive``."""
    return _running_aggregate(value, F.max, greatest, inclusive)


def running_min(value: ColumnOrName, inclusive: bool = True) -> Scan:
    """Return the running minimum, including the current row if ``inclusive``."""
    return _running_aggregate(value, F.min, least, inclusive)


def last_non_null(value: ColumnOrName, inclusive: bool = True) -> Scan:
    """Return the last non-null value so far, including the current row if ``inclusive``."""
    return Scan(
        column(value),
        beyond=lambda col, window: last(col, ignorenulls=True).over(
            _preceding_rows(window)
        ),
        summarize=lambda col, sort_key: max_by(col, when(col.isNotNull(), sort_key)),
        merge=coalesce,
        inclusive=inclusive,
    )


def lag(value: ColumnOrName) -> Scan:
    """Return the previous row's value. ``value`` must never be null."""
    return last_non_null(value, inclusive=False)


def following(value: ColumnOrName) -> Scan:
    """Return the next row's value, like ``lead``. ``value`` must never be null."""
    return Scan(
        column(value),
        beyond=lambda col, window: lead(col).over(window),
        summarize=min_by,
        merge=coalesce,
        inclusive=False,
    )


def _running_aggregate(
    value: ColumnOrName,
    aggregate: Callable[[Column], Column],
    merge: Callable[[Column, Column], Column],
    inclusive: bool,
) -> Scan:
    return Scan(
        column(value),
        beyond=lambda col, window: aggregate(col).over(_preceding_rows(window)),
        summarize=lambda col, _: aggregate(col),
        merge=merge,
        inclusive=inclusive,
    )


def _preceding_rows(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _null_safe_add(near: Column, far: Column) -> Column:
    return coalesce(near, lit(0)) + coalesce(far, lit(0))
