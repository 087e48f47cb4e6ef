"""Task-local alignment of two tokenizations of the same bytes by merging overlapping intervals."""

from typing import NamedTuple

import numpy as np

from tallyrail.llm.arrays import lengths_to_offsets


class CoalescedIntervals(NamedTuple):
    """Groups of tokens that cover the same byte range, and the overlapping pairs within them.

    Group ``i`` starts at token indices ``a_firsts[i]`` and ``b_firsts[i]``. Overlap ``j`` is between
    the tokens at indices ``a_places[j]`` and ``b_places[j]``.
    """

    a_firsts: np.ndarray
    b_firsts: np.ndarray
    a_places: np.ndarray
    b_places: np.ndarray
    end_together: np.ndarray


def coalesce(a_sizes: np.ndarray, b_sizes: np.ndarray) -> CoalescedIntervals:
    """Merge the byte ranges of two runs of tokens, whose positive sizes have the same sum."""
    a_offsets = lengths_to_offsets(a_sizes)
    b_offsets = lengths_to_offsets(b_sizes)
    starts = np.concatenate([a_offsets[:-1], b_offsets[:-1]])
    ends = np.concatenate([a_offsets[1:], b_offsets[1:]])
    is_b = np.repeat([False, True], [len(a_sizes), len(b_sizes)])

    order = np.lexsort((is_b, starts))
    running_max_end = np.maximum.accumulate(ends[order])
    is_group_start = np.ones(len(order), bool)
    is_group_start[1:] = starts[order[1:]] >= running_max_end[:-1]

    # Every token after a group's first starts inside the other sequence's latest token, so a group
    # of p and q tokens yields p + q - 1 overlaps rather than the full cross product.
    latest_b = np.cumsum(is_b[order]) - 1
    group_starts = np.flatnonzero(is_group_start)
    overlaps = np.flatnonzero(~is_group_start)
    b_idx = latest_b[overlaps]
    a_idx = overlaps - b_idx - 1
    same_end = a_offsets[1:][a_idx] == b_offsets[1:][b_idx]
    return CoalescedIntervals(
        order[group_starts], latest_b[group_starts] + 1, a_idx, b_idx, same_end
    )
