"""Build a suffix array sorted only to a fixed depth. Runs inside a task.

Suffixes are ordered with a most-significant-digit (MSD) radix sort. Each digit is as many bytes as
fit in a 64-bit key alongside the suffix's group id. After the last pass, each group holds exactly
the suffixes that share their first ``depth`` bytes, i.e. the occurrences of one window.
"""

import numpy as np

from tallyrail.llm.arrays import lengths_to_offsets, run_offsets

_KEY_BYTES = 8


class SortKeyReader:
    """Reads the bytes at any position in a buffer as a big-endian unsigned integer."""

    def __init__(self, data: np.ndarray):
        padded = np.concatenate([data, np.zeros(_KEY_BYTES, np.uint8)])
        self._overlapping = np.ndarray(len(data) + 1, ">u8", padded, strides=1)

    def at(self, positions: np.ndarray | slice, offset: int, width: int) -> np.ndarray:
        """Read ``width`` bytes (at most eight) starting ``offset`` bytes after each position."""
        keys = self._overlapping[offset:][positions].astype(np.uint64)
        return (
            keys if width == _KEY_BYTES else keys >> np.uint64(8 * (_KEY_BYTES - width))
        )


def find_shared_windows(
    data: np.ndarray,
    positions: np.ndarray,
    doc_ids: np.ndarray,
    offsets: np.ndarray,
    depth: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes of ``data`` at ``positions`` and return groups shared across documents.

    ``offsets`` delimits the initial groups, within which ``doc_ids`` must be non-decreasing. Every
    pass is stable, so a group starts with its minimum id and ends with its maximum. Single-document
    groups are pruned. Returns the suffixes as indices into ``positions``, and the group offsets.
    """
    reader, sorted_depth = SortKeyReader(data), 0
    suffixes, offsets = _filter_shared_groups(
        np.arange(len(positions)), doc_ids, offsets
    )
    while sorted_depth < depth and len(suffixes):
        sizes = np.diff(offsets)
        width = min(
            (8 * _KEY_BYTES - len(sizes).bit_length()) // 8, depth - sorted_depth
        )
        group_prefixes = np.arange(len(sizes), dtype=np.uint64) << np.uint64(8 * width)
        keys = np.repeat(group_prefixes, sizes) | reader.at(
            positions[suffixes], sorted_depth, width
        )
        order = np.argsort(keys, kind="stable")
        suffixes, offsets = _filter_shared_groups(
            suffixes[order], doc_ids, run_offsets(keys[order])
        )
        sorted_depth += width
    return suffixes, offsets


def _filter_shared_groups(
    suffixes: np.ndarray, doc_ids: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    sizes = np.diff(offsets)
    is_shared = doc_ids[suffixes[offsets[:-1]]] != doc_ids[suffixes[offsets[1:] - 1]]
    return suffixes[np.repeat(is_shared, sizes)], lengths_to_offsets(sizes[is_shared])
