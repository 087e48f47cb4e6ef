"""Exact percentiles and ordered lists for groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    count,
    sort_array,
    struct,
    when,
)

from tallyrail.functions.columns import ceil_div
from tallyrail.plans.groups import Groups
from tallyrail.plans.scans import row_number, running_sum

PAGE_SIZE = 10_000


def rank_values(groups: Groups, value_col: str, row_id_col: str) -> Groups:
    """Rank each group's non-null values in ascending order, for use with ``percentile``."""
    return (
        groups.ordered_by(value_col, row_id_col)
        .with_totals(**{f"_count_{value_col}": count(value_col)})
        .with_scans(
            **{
                f"_rank_{value_col}": running_sum(
                    col(value_col).isNotNull().cast("bigint")
                )
            }
        )
    )


def percentile(value_col: str, percent: int) -> Column:
    """Aggregate ``rank_values`` output to the nearest-rank percentile, without interpolation."""
    target_rank = ceil_div(col(f"_count_{value_col}") * percent, 100)
    return F.max(when(col(f"_rank_{value_col}") == target_rank, col(value_col)))


def paginate(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    item_col: str,
    page_size: int = PAGE_SIZE,
) -> DataFrame:
    """Collect each key's items in order, as rows of ``page`` (1-based) and ``items``.

    Each row holds at most ``page_size`` items, which makes this suitable for very large groups.
    """
    items = df.select(*keys, col(order).alias("_order"), col(item_col).alias("_item"))
    numbered = (
        Groups.of(items, keys)
        .ordered_by("_order")
        .with_scans(_place=row_number())
        .rows()
    )
    sorted_items = sort_array(collect_list(struct("_place", "_item")))
    page = ceil_div(col("_place"), page_size).alias("page")
    return numbered.groupBy(*keys, page).agg(sorted_items["_item"].alias("items"))


def concat_pages(pages: DataFrame, keys: Sequence[str], output_col: str) -> DataFrame:
    """Concatenate each key's pages into a comma-separated string, which must fit in one row."""
    texts = sort_array(
        collect_list(struct("page", array_join("items", ",").alias("text")))
    )
    return pages.groupBy(*keys).agg(array_join(texts["text"], ",").alias(output_col))
