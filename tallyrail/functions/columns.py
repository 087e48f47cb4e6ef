"""Helpers for building column expressions."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    call_function,
    coalesce,
    col,
    create_map,
    inline,
    lit,
    pmod,
    struct,
    when,
)

ColumnOrName = Column | str


def column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return col(value) if isinstance(value, str) else value


def is_true(condition: ColumnOrName) -> Column:
    """Return the condition with null treated as false."""
    return coalesce(condition, lit(False))


def first_matching_label(
    cases: Iterable[tuple[str, Column]], otherwise: str | None = None
) -> Column:
    """Return the label of the first case whose condition is true, or ``otherwise``."""
    case_expr = None
    for label, condition in cases:
        case_expr = (
            when(condition, label)
            if case_expr is None
            else case_expr.when(condition, label)
        )
    fallback = lit(otherwise).cast("string")
    return fallback if case_expr is None else case_expr.otherwise(fallback)


def all_matching_labels(cases: Iterable[tuple[str, Column]]) -> Column:
    """Return an array of the labels of all cases whose condition is true, in input order."""
    return array_compact(array(*[when(condition, label) for label, condition in cases]))


def map_lookup(key: ColumnOrName, mapping: Mapping[str, int]) -> Column:
    """Look up the key in ``mapping``, returning null if it is missing."""
    cases = [when(column(key) == name, value) for name, value in mapping.items()]
    return coalesce(*cases, lit(None).cast("bigint"))


def map_of(entries: Mapping[str, ColumnOrName]) -> Column:
    """Build a map column with literal keys. Exploding it gives one labelled row per entry."""
    return create_map(
        *[part for key, value in entries.items() for part in (lit(key), value)]
    )


def floor_div(dividend: Column, divisor: Column | int) -> Column:
    """Divide by a positive divisor, rounding towards negative infinity without using floats."""
    return call_function("div", dividend - pmod(dividend, lit(divisor)), lit(divisor))


def ceil_div(dividend: Column, divisor: int) -> Column:
    """Divide by a positive divisor, rounding towards positive infinity without using floats."""
    return floor_div(dividend + (divisor - 1), divisor)


def with_columns_no_pushdown(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add or replace expensive columns, blocking pushdown of filter and join predicates on them.

    Spark pushes a filter below a projection by inlining each column's expression, once per
    reference. It cannot do that with the output of a generator, even one that yields a single row.
    """
    column_struct = struct(*[value.alias(name) for name, value in columns.items()])
    passthrough_columns = [name for name in rows.columns if name not in columns]
    return rows.select(*passthrough_columns, inline(array(column_struct)))
