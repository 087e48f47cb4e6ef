"""Assign shuffle keys to text windows so identical windows are co-located. Runs inside a task.

A window's *minimizer* is the minimum hash of its short substrings (Roberts et al., "Reducing
Storage Requirements for Biological Sequence Comparison", 2004). Identical windows share a
minimizer, as do most adjacent ones. A run of adjacent windows with the same minimizer is shuffled
as one *segment*, which costs about four bytes per window.

A segment's shuffle key, ``route``, is its minimizer, with two exceptions that prevent skew:

* Among identical segments in an input chunk, only those with the minimum document id use that key.
  The rest use a salted key, along with a copy of the minimum-id segment, which is the only one they
  need to be compared with.
* If many distinct segments share a minimizer (a hot key), each of their windows is keyed by a hash
  of all its bytes.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from tallyrail.llm.arrays import (
    lengths_to_offsets,
    to_byte_buffer,
    to_list_array,
    positions_in_segments,
    run_offsets,
    to_string_array,
)
from tallyrail.llm.suffix_sort import SortKeyReader
from tallyrail.llm.tasks import Batches

# ``starts`` lists the segment's offsets in the text identified by ``doc_id`` and ``text_hash``.
SEGMENT_SCHEMA = (
    "route bigint, doc_id bigint, text_hash bigint, starts array<int>, segment binary"
)

_CHUNK_BYTES = 256 << 10
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class _Runs(NamedTuple):
    """Runs of adjacent windows: chunk offset (``first``), count (``windows``) and shuffle key."""

    first: np.ndarray
    windows: np.ndarray
    route: np.ndarray

    def take(self, selection: np.ndarray) -> "_Runs":
        return _Runs(*[column[selection] for column in self])

    def cut(self, max_windows: int) -> "_Runs":
        """Split the runs so that each has at most ``max_windows`` windows."""
        num_splits = -(-self.windows // max_windows)
        offsets = positions_in_segments(lengths_to_offsets(num_splits)) * max_windows
        starts, window_counts, routes = (
            np.repeat(column, num_splits) for column in self
        )
        return _Runs(
            starts + offsets, np.minimum(window_counts - offsets, max_windows), routes
        )


def deal(
    length: int, crowded: np.ndarray, wave: int, waves: int, batches: Batches
) -> Batches:
    """Yield the segments whose minimizers fall in ``wave``, using windows of ``length`` bytes.

    ``crowded`` lists the hot keys. Input batches must contain ``doc_id``, ``text_hash`` and
    ``text``, and be sorted by the first two.
    """
    for batch in batches:
        doc_ids = batch["doc_id"].to_numpy()
        hashes = batch["text_hash"].to_numpy()
        distinct_idx = _joint_run_offsets(doc_ids, hashes)[:-1]
        data, offsets = to_byte_buffer(batch["text"].take(distinct_idx))
        for start in range(0, len(data) - length + 1, _CHUNK_BYTES):
            content = data[start : start + _CHUNK_BYTES + length - 1]
            chunk = _Chunk(
                content,
                offsets - start,
                doc_ids[distinct_idx],
                hashes[distinct_idx],
                length,
            )
            runs = chunk.anchored_runs()
            runs = runs.take(runs.route % np.uint64(waves) == wave)
            segments, deferred_runs = chunk.rows(runs, np.isin(runs.route, crowded))
            yield segments
            if len(deferred_runs.first):
                windows = chunk.single_windows(deferred_runs)
                yield chunk.rows(windows, np.zeros(len(windows.first), bool))[0]


@dataclass(frozen=True)
class _Chunk:
    """A byte slice of concatenated texts. The text offsets in ``bounds`` may exceed either end."""

    data: np.ndarray
    bounds: np.ndarray
    ids: np.ndarray
    hashes: np.ndarray
    length: int

    def anchored_runs(self) -> _Runs:
        """Return the runs of windows that share a minimizer and do not cross a text boundary."""
        width = max(self.length // 3, 1)
        hashes = self._hashes(slice(len(self.data) - width + 1), width)
        minimizers = _sliding_minimum(hashes, self.length - width + 1)
        is_boundary = np.ones(len(minimizers) + 1, bool)
        np.not_equal(minimizers[1:], minimizers[:-1], out=is_boundary[1:-1])
        for edges in (self.bounds, self.bounds - self.length + 1):
            is_boundary[np.clip(edges, 0, len(minimizers))] = True
        offsets = np.flatnonzero(is_boundary)
        runs = _Runs(
            offsets[:-1], np.diff(offsets), _mix_hash(minimizers[offsets[:-1]])
        )
        is_within_text = runs.first + self.length <= self.bounds[self._owners(runs) + 1]
        return runs.take(is_within_text).cut(self.length)

    def single_windows(self, runs: _Runs) -> _Runs:
        """Split the runs into individual windows, each keyed by a hash of all its bytes."""
        windows = runs.cut(1)
        return windows._replace(
            route=_mix_hash(self._hashes(windows.first, self.length))
        )

    def rows(self, runs: _Runs, is_hot_key: np.ndarray) -> tuple[pa.RecordBatch, _Runs]:
        """Return rows grouped by text and distinct segment, and the runs deferred for hot keys."""
        encoded = self._spelled(runs).dictionary_encode()
        order = np.argsort(encoded.indices.to_numpy(), kind="stable")
        codes = encoded.indices.to_numpy()[order]
        text_idx = self._owners(runs)[order]
        row_offsets = _joint_run_offsets(codes, text_idx)
        starts = to_list_array(
            (runs.first[order] - self.bounds[text_idx]).astype(np.int32), row_offsets
        )

        first_idx = row_offsets[:-1]
        codes = codes[first_idx]
        text_idx = text_idx[first_idx]
        routes = runs.route[order[first_idx]]
        doc_ids = self.ids[text_idx]
        code_offsets = run_offsets(codes)
        min_ids = doc_ids[code_offsets[:-1]][codes]
        max_ids = doc_ids[code_offsets[1:] - 1][codes]
        is_deferred = (doc_ids == min_ids) & is_hot_key[order[first_idx]]
        unsalted_idx = np.flatnonzero((doc_ids == min_ids) & ~is_deferred)
        salted_idx = np.flatnonzero(min_ids != max_ids)
        salted_routes = _mix_hash(
            routes[salted_idx] + _mix_hash(min_ids[salted_idx].view(np.uint64))
        )
        output_idx = np.concatenate([unsalted_idx, salted_idx])
        columns = {
            "route": np.concatenate([routes[unsalted_idx], salted_routes]).view(
                np.int64
            ),
            "doc_id": doc_ids[output_idx],
            "text_hash": self.hashes[text_idx[output_idx]],
            "starts": starts.take(output_idx),
            "segment": encoded.dictionary.take(codes[output_idx]),
        }
        deferred_idx = np.sort(order[np.repeat(is_deferred, np.diff(row_offsets))])
        return pa.record_batch(columns), runs.take(deferred_idx)

    def _owners(self, runs: _Runs) -> np.ndarray:
        return np.searchsorted(self.bounds, runs.first, "right") - 1

    def _spelled(self, runs: _Runs) -> pa.Array:
        sizes = runs.windows + self.length - 1
        max_size = int(sizes.max(initial=1))
        padded = np.concatenate([self.data, np.zeros(max_size, np.uint8)])
        rows = sliding_window_view(padded, max_size)[runs.first]
        return to_string_array(
            rows[np.arange(max_size) < sizes[:, None]],
            lengths_to_offsets(sizes),
            pa.binary(),
        )

    def _hashes(self, positions: np.ndarray | slice, width: int) -> np.ndarray:
        reader = SortKeyReader(self.data)
        hashes = reader.at(positions, 0, min(width, 8))
        for offset in range(8, width, 8):
            hashes = _mix_hash(hashes)
            hashes += reader.at(positions, offset, min(width - offset, 8))
        return _mix_hash(hashes)


def _mix_hash(values: np.ndarray) -> np.ndarray:
    mixed = values >> np.uint64(32)
    mixed ^= values
    mixed *= _HASH_MULTIPLIER
    return mixed


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values


def _joint_run_offsets(first_keys: np.ndarray, second_keys: np.ndarray) -> np.ndarray:
    """Return the boundary offsets of the runs in which both keys are constant."""
    is_boundary = np.ones(len(first_keys) + 1, bool)
    is_boundary[1:-1] = (first_keys[1:] != first_keys[:-1]) | (
        second_keys[1:] != second_keys[:-1]
    )
    return np.flatnonzero(is_boundary)
