"""Bulk key lookups against a table of any size, using a size-bounded broadcast.

The most frequently used rows form the *head*, which tasks hold in memory. For the *tail* they hold
a Bloom filter, and only keys that pass it are fetched. A saturated filter produces more false
positives, but never false negatives.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property, reduce

import numpy as np
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, col, count, expr, floor, log2

# The filter uses one 64-bit cell for every few keys, capped at 16 MB. A key's low bits select its
# cell, and three groups of six high bits select the bits to set in that cell.
_KEYS_PER_CELL = 4
_MOST_CELLS = 1 << 21
_MARK_SHIFTS = (46, 52, 58)

# Chunk size at which the keys and their intermediate arrays fit in the CPU cache.
KEYS_PER_STRETCH = 32 << 10


@dataclass(frozen=True)
class KeyBloomFilter:
    """A Bloom filter of bounded size over hashed keys."""

    cells: np.ndarray

    @classmethod
    def of(cls, df: DataFrame, rows: int) -> KeyBloomFilter:
        """Build a filter over the ``key`` column of ``df``, sized for ``rows`` keys."""
        cells = np.zeros(min(rows // _KEYS_PER_CELL + 1, _MOST_CELLS), np.uint64)
        bit_masks = [
            expr(f"1L << int((key >>> {shift}) & 63)") for shift in _MARK_SHIFTS
        ]
        cell_idx = (col("key").bitwiseAND(0xFFFFFFFF) % len(cells)).alias("cell")
        cells_df = df.groupBy(cell_idx).agg(
            bit_or(reduce(Column.bitwiseOR, bit_masks)).alias("marks")
        )
        cells_table = cells_df.toArrow()
        cells[cells_table["cell"].to_numpy()] = (
            cells_table["marks"].to_numpy().view(np.uint64)
        )
        return cls(cells)

    def passes(self, keys: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the keys that the table might contain."""
        might_contain = np.empty(len(keys), bool)
        num_cells = len(self.cells)
        for start in range(0, len(keys), KEYS_PER_STRETCH):
            chunk = keys[start : start + KEYS_PER_STRETCH]
            low_bits = chunk.astype(np.uint32)
            # In NumPy, division by a constant is much faster than modulo.
            cells = self.cells.take(low_bits - low_bits // num_cells * num_cells)
            probes = [cells >> (chunk >> shift & 63) for shift in _MARK_SHIFTS]
            might_contain[start : start + len(chunk)] = (
                reduce(np.bitwise_and, probes) & 1
            )
        return might_contain


@dataclass(frozen=True)
class TableHead:
    """The broadcast part of a split table: ascending ``keys`` and their columnar ``values``."""

    keys: np.ndarray
    values: list[np.ndarray]
    tail: KeyBloomFilter

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, list[np.ndarray], np.ndarray]:
        """Return indices of keys in the head, their values, and indices of possible tail keys.

        Values are returned as one array per column, with NaN for null.
        """
        row_idx, is_found = self._rows(keys)
        found_idx = np.flatnonzero(is_found)
        missing_idx = np.flatnonzero(~is_found)
        row_idx = row_idx[found_idx]
        values = [column.take(row_idx) for column in self.values]
        return found_idx, values, missing_idx[self.tail.passes(keys[missing_idx])]

    def _rows(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each key's insertion index in the head, and whether the key is present.

        Hashes are uniformly distributed, so a linear probe from the bucket given by a key's leading
        bits starts at or just before the target row.
        """
        shift, bucket_starts, padded_keys = self._directory
        row_idx = bucket_starts.take((keys >> shift).view(np.int64)).astype(np.intp)
        probed_keys = padded_keys.take(row_idx)
        pending = np.flatnonzero(probed_keys < keys)
        while len(pending):
            row_idx[pending] = next_idx = row_idx[pending] + 1
            probed_keys[pending] = next_keys = padded_keys.take(next_idx)
            pending = pending[next_keys < keys[pending]]
        return row_idx, (probed_keys == keys) & (row_idx < len(self.keys))

    @cached_property
    def _directory(self) -> tuple[int, np.ndarray, np.ndarray]:
        """The key-to-bucket bit shift, each bucket's first row, and the keys plus a sentinel."""
        prefix_bits = len(self.keys).bit_length() + 1
        sizes = np.bincount(
            (self.keys >> (64 - prefix_bits)).view(np.int64), minlength=1 << prefix_bits
        )
        bucket_starts = (sizes.cumsum() - sizes).astype(np.int32)
        return 64 - prefix_bits, bucket_starts, np.append(self.keys, ~np.uint64(0))


@dataclass(frozen=True)
class SplitTable:
    """A lookup table with a hashed ``key``, value columns, and a positive usage ``count``."""

    head: Broadcast[TableHead]
    tail: DataFrame

    @classmethod
    def of(
        cls, df: DataFrame, value_cols: Sequence[str], max_head_rows: int
    ) -> SplitTable:
        """Split a staged table into a head of at most ``max_head_rows`` rows and a tail."""
        band = floor(log2("count") * 8)
        band_counts = dict(df.groupBy(band.alias("band")).agg(count("*")).collect())
        last_tail_band = -1
        tail_rows = 0
        min_tail_rows = sum(band_counts.values()) - max_head_rows
        for band_id, num_rows in sorted(band_counts.items()):
            if tail_rows >= min_tail_rows:
                break
            last_tail_band = band_id
            tail_rows = tail_rows + num_rows

        head_table = (
            df.filter(band > last_tail_band).select("key", *value_cols).toArrow()
        )
        tail_df = df.filter(band <= last_tail_band)
        keys = head_table["key"].to_numpy().view(np.uint64)
        order = np.argsort(keys)
        columns = [head_table[name].to_numpy()[order] for name in value_cols]
        head = TableHead(keys[order], columns, KeyBloomFilter.of(tail_df, tail_rows))
        return cls(df.sparkSession.sparkContext.broadcast(head), tail_df)
