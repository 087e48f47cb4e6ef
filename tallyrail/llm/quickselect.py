"""Distributed quickselect: find the ``k`` smallest rows of a table of any size without a full sort.

Each iteration samples a few pivots from the range known to contain the k-th key. One aggregation
gives exact counts of the keys less than, equal to and greater than each pivot, and the search
narrows to the range containing the k-th key. Only pivots and counts are collected to the driver,
and no input rows are shuffled.
"""

from collections.abc import Sequence
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, when, xxhash64

from tallyrail.plans.groups import with_row_number

# With this many pivots, each iteration retains about 1/16 of the candidate rows.
PIVOTS = 31

Key = tuple[int, ...]


def find_kth_key(
    df: DataFrame, key_cols: Sequence[str], k: int, n_pivots: int = PIVOTS
) -> Key:
    """Return the ``k``-th smallest value of ``key_cols`` (1-based, counting duplicates).

    Key columns must contain non-null integers. ``df`` is scanned twice per iteration, so
    materialize it first.
    """
    candidates = df.select(*key_cols)
    for iteration in count():
        sample = (
            candidates.orderBy(xxhash64(lit(iteration), *key_cols))
            .limit(n_pivots)
            .collect()
        )
        if not sample or k < 1:
            raise IndexError("k is not between 1 and the number of rows")
        pivots = sorted({tuple(row) for row in sample})
        # Bucket 2i is the key range just below pivot i, and bucket 2i + 1 holds keys equal to it.
        bucket_counts = candidates.groupBy(
            _partition_index(key_cols, pivots, 0, len(pivots)).alias("part")
        ).count()
        for bucket, size in sorted(bucket_counts.collect()):
            if k <= size:
                break
            k -= size
        else:
            raise IndexError("k is not between 1 and the number of rows")
        pivot_index, is_pivot = divmod(bucket, 2)
        if is_pivot:
            return pivots[pivot_index]
        if pivot_index > 0:
            candidates = candidates.filter(
                _compare_to_pivot(key_cols, ">", pivots[pivot_index - 1])
            )
        if pivot_index < len(pivots):
            candidates = candidates.filter(
                _compare_to_pivot(key_cols, "<", pivots[pivot_index])
            )


def rank_smallest_k(
    df: DataFrame, key_cols: Sequence[str], k: int, n_pivots: int = PIVOTS
) -> DataFrame:
    """Return the ``k`` smallest rows by key with a 1-based ``rank``, sorting only those rows."""
    if k == 0:
        return df.limit(0).withColumn("rank", lit(None).cast("bigint"))
    smallest = df.filter(
        _compare_to_pivot(key_cols, "<=", find_kth_key(df, key_cols, k, n_pivots))
    )
    return with_row_number(smallest, "rank", *key_cols).filter(col("rank") <= k)


def _compare_to_pivot(key_cols: Sequence[str], operator: str, pivot: Key) -> Column:
    """Compare a row's key to a pivot. The extra first-column bound enables predicate pushdown."""
    key_fields = ", ".join(f"bigint(`{name}`) AS `{name}`" for name in key_cols)
    pivot_fields = ", ".join(
        f"{value}L AS `{name}`" for name, value in zip(key_cols, pivot)
    )
    pushdown_filter = f"`{key_cols[0]}` {operator[0]}= {pivot[0]}L"
    return expr(
        f"{pushdown_filter} AND struct({key_fields}) {operator} struct({pivot_fields})"
    )


def _partition_index(
    key_cols: Sequence[str], pivots: Sequence[Key], low: int, high: int
) -> Column:
    """Compute a row's bucket index by binary search, with a three-way split at each pivot."""
    if low == high:
        return lit(2 * low)
    middle = (low + high) // 2
    return (
        when(
            _compare_to_pivot(key_cols, "<", pivots[middle]),
            _partition_index(key_cols, pivots, low, middle),
        )
        .when(
            _compare_to_pivot(key_cols, ">", pivots[middle]),
            _partition_index(key_cols, pivots, middle + 1, high),
        )
        .otherwise(2 * middle + 1)
    )
