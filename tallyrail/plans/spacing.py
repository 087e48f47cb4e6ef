"""Greedily select timestamps that are at least a minimum gap apart, starting from each key's first.

Each selection depends on the previous one, so a window function cannot compute them. A normal-sized
key is folded as a single array. A hot key is first shrunk by cyclic reduction:

1. Link every timestamp to its successor, the one that would be selected after it.
2. Split time into blocks that double in width with each pass. A pass keeps only the timestamps at
   which a chain can enter a block and links each to its first successor past the block's end,
   which roughly halves the table.
3. Once the table is small enough, fold it and restore the selections that were skipped.

The work is linear in the row count, and the number of passes is logarithmic in the key's size.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    col,
    collect_list,
    concat,
    element_at,
    explode,
    get,
    inline,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    when,
)

from tallyrail.functions.columns import floor_div
from tallyrail.plans.groups import Groups, join_lookup
from tallyrail.plans.hot_keys import find_hot_keys
from tallyrail.plans.scans import last_non_null
from tallyrail.sources.scratch import ScratchSpace, checkpoint_dataframe, held

_FOLD_CHUNK_SIZE = 256


def select_greedily(
    array_col: str, next_allowed_at: Callable[[Column], Column]
) -> Column:
    """Greedily select from ``array_col``, a non-empty array of structs sorted by ``at``.

    A candidate is selected if its ``at`` is at least ``next_allowed_at`` of the last selection. A
    null threshold ends the chain. Spark copies the accumulator at every step, so the array is
    folded in chunks, each seeded with only the last selection.
    """

    def fold_candidate(acc: Column, candidate: Column) -> Column:
        is_eligible = candidate["at"] >= next_allowed_at(element_at(acc, -1))
        return when(is_eligible, concat(acc, array(candidate))).otherwise(acc)

    def fold_chunk(acc: Column, start: Column) -> Column:
        chunk = F.slice(array_col, start, _FOLD_CHUNK_SIZE)
        chunk_result = aggregate(chunk, F.slice(acc, -1, 1), fold_candidate)
        return concat(acc, F.slice(chunk_result, 2, _FOLD_CHUNK_SIZE))

    chunk_starts = sequence(lit(1), size(array_col), lit(_FOLD_CHUNK_SIZE))
    initial = array(get(array_col, 0))
    has_more = element_at(array_col, -1)["at"] >= next_allowed_at(get(array_col, 0))
    return when(has_more, aggregate(chunk_starts, initial, fold_chunk)).otherwise(
        initial
    )


def select_spaced_timestamps(
    timestamps: DataFrame, keys: Sequence[str], gap: Column
) -> DataFrame:
    """Select rows at least ``gap`` apart from distinct ``(keys, at)`` rows, for keys of any size.

    ``gap`` is a positive constant or an expression over the keys, in the same unit as ``at``.
    """
    join_keys = [*keys, "at"]
    with ScratchSpace(timestamps.sparkSession):
        chain = held(_link_successors(timestamps, keys, gap))
        levels = []
        while find_hot_keys(chain, keys, for_memory=True):
            width = gap * 2 ** (len(levels) + 1)
            levels.append((chain, width))
            chain = held(_compress_chain(chain, keys, width))
        candidates = sort_array(collect_list(struct("at", "until")))
        selected_nodes = select_greedily("candidates", lambda node: node["until"])
        selected = (
            chain.groupBy(*keys)
            .agg(candidates.alias("candidates"))
            .select(*keys, explode(selected_nodes["at"]).alias("at"))
        )
        for chain, width in reversed(levels):
            skipped = when(_is_successor_in_block(width), col("until"))
            expanded = explode(array_compact(array("at", skipped)))
            selected = chain.join(held(selected), join_keys, "left_semi").select(
                *keys, expanded.alias("at")
            )
        return checkpoint_dataframe(selected)


def _link_successors(
    timestamps: DataFrame, keys: Sequence[str], gap: Column
) -> DataFrame:
    """Add ``origin`` (the key's first timestamp) and ``until`` (the next at least a gap later)."""
    at = col("at")
    candidate = struct((-at).alias("countdown"), lit(False).alias("asks"))
    probe = struct((-at - gap).alias("countdown"), lit(True).alias("asks"))
    return (
        Groups.of(timestamps.select(*keys, at, inline(array(candidate, probe))), keys)
        .ordered_by("countdown", "asks")
        .with_totals(origin=F.min(at))
        .with_scans(until=last_non_null(when(~col("asks"), at)))
        .rows()
        .filter("asks")
        .select(*keys, "origin", "at", "until")
    )


def _compress_chain(chain: DataFrame, keys: Sequence[str], width: Column) -> DataFrame:
    """Keep each block's entry points and link them to their first successor outside the block."""
    in_same_block = _is_successor_in_block(width)
    entry_point = when(~in_same_block, col("until")).otherwise(col("origin"))
    entry_points = chain.select(*keys, entry_point.alias("at")).distinct()
    entry_nodes = checkpoint_dataframe(
        chain.join(entry_points, [*keys, "at"], "left_semi")
    )
    successors = chain.select(
        *keys, col("at").alias("until"), col("until").alias("onward")
    )
    next_outside_block = when(in_same_block, col("onward")).otherwise(col("until"))
    return join_lookup(entry_nodes, successors, [*keys, "until"]).select(
        *keys, "origin", "at", next_outside_block.alias("until")
    )


def _is_successor_in_block(width: Column) -> Column:
    """Return whether a timestamp and its successor share a block, or null if it has none."""
    origin = col("origin")
    return floor_div(col("at") - origin, width) == floor_div(
        col("until") - origin, width
    )
