"""Parquet file layout and predicate pushdown for key lookups.

Sorting a file by a key gives each page narrow min/max bounds, so Parquet's page index can locate
the one page per column that may contain a key. Bloom filters prune whole row groups first, which
matters when many small files each span the full key range.
"""

from collections.abc import Sequence
from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    is_valid_utf8,
    monotonically_increasing_id,
    octet_length,
    when,
)

from tallyrail.plans.groups import with_row_number
from tallyrail.plans.hot_keys import estimate_size_bytes
from tallyrail.sources.scratch import held

# Maximum number of keys pushed down to a scan for row group pruning and page pruning, respectively.
MOST_PUSHED_KEYS = 2000
MOST_SOUGHT_KEYS = 250

_LONGEST_PUSHED_KEY = 1000

# Spark pushes an IN list of up to ten values down to Parquet as separate equality predicates.
# For a longer list, the page index sees only the minimum and maximum.
_VALUES_PER_LIST = 10

_ONE_TASK_BYTES = 16 << 20

_GREATEST_ID = 2**63 - 1
_IDS_OF_A_WRITE = 2**56
_WIDEST_SHIFTED_ORDER = 2**40


def get_lookup_write_options(keys: Sequence[str]) -> dict[str, object]:
    """Return Parquet write options tuned for point lookups on the given string columns."""
    if not keys:
        return {}
    bloom = {"enabled": True, "fpp": 0.001, "candidates.number": 12}
    return {
        "parquet.block.size": 16 << 20,
        "parquet.page.row.count.limit": 500,
        "parquet.bloom.filter.adaptive.enabled": True,
        **{f"parquet.enable.dictionary#{key}": False for key in keys},
        **{
            f"parquet.bloom.filter.{name}#{key}": bloom[name]
            for name in bloom
            for key in keys
        },
    }


def filter_by_keys(df: DataFrame, wanted: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return the rows of ``df`` that match ``wanted`` on the join keys ``on``.

    The first join key must be a string column. If ``wanted`` has few distinct values for it, they
    are pushed down to the scan as a filter. This affects how much is read, but never the result.
    """
    key = col(on[0])
    is_pushable = is_valid_utf8(key) & (octet_length(key) <= _LONGEST_PUSHED_KEY)
    distinct_keys = (
        wanted.dropna(subset=on[0]).select(when(is_pushable, F.hex(key))).distinct()
    )
    hex_keys = [
        value for (value,) in distinct_keys.limit(MOST_PUSHED_KEYS + 1).collect()
    ]
    if not hex_keys:
        return df.limit(0)
    if len(hex_keys) <= MOST_PUSHED_KEYS and None not in hex_keys:
        literals = [f"string(X'{value}')" for value in hex_keys]
        batch_size = (
            _VALUES_PER_LIST if len(hex_keys) <= MOST_SOUGHT_KEYS else len(hex_keys)
        )
        predicates = [
            f"{on[0]} IN ({', '.join(batch)})"
            for batch in batched(literals, batch_size)
        ]
        df = df.filter(" OR ".join(predicates))
        if len(on) == 1:
            return df
    return df.join(wanted.select(*on).distinct(), list(on), "left_semi")


def range_partition_and_sort(rows: DataFrame, *order: str) -> DataFrame:
    """Range-partition and sort the rows, skipping range sampling if they fit in a single task."""
    if estimate_size_bytes(rows) <= _ONE_TASK_BYTES:
        return rows.coalesce(1).sortWithinPartitions(*order)
    return rows.repartitionByRange(*order).sortWithinPartitions(*order)


def with_increasing_ids(
    rows: DataFrame, name: str, after: int, order: str | None = None
) -> DataFrame:
    """Add increasing ids above ``after``, by the unique integer column ``order`` or in input order.

    Allowing gaps avoids counting the rows. Near the 64-bit limit, rows are numbered consecutively
    so that every remaining id is usable, and ``OverflowError`` is raised if too few remain.
    """
    available_ids = _GREATEST_ID - after
    if order is not None:
        min_val, max_val = rows.agg(F.min(order), F.max(order)).first()
        if min_val is not None and max_val - min_val < min(
            available_ids, _WIDEST_SHIFTED_ORDER
        ):
            return rows.withColumn(name, col(order) - min_val + 1 + after)
        rows = rows.orderBy(order)
    if available_ids >= _IDS_OF_A_WRITE:
        return rows.withColumn(name, monotonically_increasing_id() + 1 + after)
    materialized = held(rows.withColumn("_arrival", monotonically_increasing_id()))
    if materialized.count() > available_ids:
        raise OverflowError(f"{name} has run out of ids above {after}")
    return with_row_number(materialized, name, "_arrival").withColumn(
        name, col(name) + after
    )
