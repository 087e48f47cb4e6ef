"""Shingling, MinHash signatures and task-local merging of posting lists."""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from itertools import accumulate
from math import comb
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tallyrail.llm.arrays import lengths_to_offsets, to_list_array, sums_by_segment
from tallyrail.llm.words import EncodedWords, windows

_SHINGLES_PER_STEP = 1024


@dataclass(frozen=True)
class Similarity:
    """Similarity threshold and MinHash settings for near-duplicate detection.

    Two texts match if the Jaccard similarity of their word n-grams of length ``shingle_words`` is
    at least ``threshold``. ``miss_rate`` bounds the false negative rate of the signature filter for
    a pair exactly at the threshold; the rate is far lower for more similar pairs.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    coordinates: int = 64
    miss_rate: float = 1e-7
    seed: int = 0

    def __post_init__(self):
        if not 0 < self.threshold <= 1 or self.shingle_words < 1:
            raise ValueError("threshold must be in (0, 1] and shingle_words positive")
        if self.least_matches < 1:
            raise ValueError("this threshold and miss_rate need more coordinates")

    @cached_property
    def least_matches(self) -> int:
        """The required number of matching coordinates, set as high as ``miss_rate`` allows."""
        n, p = self.coordinates, self.threshold
        pmf = (comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n))
        return sum(miss_prob <= self.miss_rate for miss_prob in accumulate(pmf))

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return sorted, distinct 64-bit shingle hashes per text. A short text is one shingle."""
        words = EncodedWords.of(texts, lower=True)
        width = self.shingle_words
        shingles = windows(words.hashes, width)
        return [
            (
                _distinct(shingles[start : end - width + 1])
                if end - start >= width
                else windows(words.hashes[start:end], max(end - start, 1))
            )
            for start, end in zip(words.bounds[:-1].tolist(), words.bounds[1:].tolist())
        ]

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """Return the MinHash signature: the minimum hash under each 64-bit permutation."""
        min_hashes = np.full(self.coordinates, np.iinfo(np.uint64).max, np.uint64)
        for start in range(0, len(shingles), _SHINGLES_PER_STEP):
            permuted = self._multipliers * shingles[start : start + _SHINGLES_PER_STEP]
            np.minimum(min_hashes, permuted.min(axis=1), out=min_hashes)
        return min_hashes.view(np.int64)

    def is_met(
        self, intersection_size: np.ndarray, union_size: np.ndarray
    ) -> np.ndarray:
        """Check whether the Jaccard similarity meets the threshold, using integer arithmetic."""
        return (
            intersection_size * self._ratio.denominator
            >= union_size * self._ratio.numerator
        )

    @cached_property
    def _ratio(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(1_000_000)

    @cached_property
    def _multipliers(self) -> np.ndarray:
        values = np.random.default_rng(self.seed).integers(
            0, 2**64, self.coordinates, np.uint64
        )
        return (values | np.uint64(1))[:, None]


class TileMember(NamedTuple):
    """A document in a tile, indexed by the signature coordinates in ``prefix``."""

    doc_id: int
    component: int
    block: int
    prefix: list[int]
    shingles: np.ndarray


def find_spanning_edges(
    tile: Sequence[TileMember], similarity: Similarity
) -> Iterator[tuple[int, int]]:
    """Yield verified edges that form a spanning forest of the tile's similarity graph.

    A tile holds either one block or two blocks in order; with two, only cross-block pairs are
    compared. Each member finds candidates by merging the posting lists in its prefix. Its longer
    lists are skipped, and their collisions are counted by probing the candidates' signatures.
    Members already in the same component are also skipped, so a cluster of near-duplicates takes
    about one comparison per member.
    """
    signatures = np.stack([similarity.signature(member.shingles) for member in tile])
    keys = [
        [(coordinate, values[coordinate]) for coordinate in member.prefix]
        for member, values in zip(tile, signatures.tolist())
    ]
    inverted_index = defaultdict(list)
    for idx, member in enumerate(tile):
        if member.block == tile[-1].block:
            for key in keys[idx]:
                inverted_index[key].append(idx)
    postings = {key: np.array(indices) for key, indices in inverted_index.items()}

    overlaps = _ShingleOverlaps([member.shingles for member in tile])
    labels = np.array([member.component for member in tile])
    for idx, member in enumerate(tile[:-1]):
        prefix_postings = [postings[key] for key in keys[idx] if key in postings]
        if member.block != tile[0].block or not prefix_postings:
            continue
        is_eligible = labels != labels[idx]
        is_eligible[:idx] = False
        if not is_eligible.any():
            continue
        has_collision = (
            np.bincount(np.concatenate(prefix_postings), minlength=len(tile)) > 0
        )
        candidates = np.flatnonzero(is_eligible & has_collision)
        match_counts = np.count_nonzero(
            signatures[candidates] == signatures[idx], axis=1
        )
        candidates = candidates[match_counts >= similarity.least_matches]
        verified = candidates[similarity.is_met(*overlaps.sizes(idx, candidates))]
        merged_labels, first_indices = np.unique(labels[verified], return_index=True)
        yield from (
            (member.doc_id, tile[other].doc_id) for other in verified[first_indices]
        )
        labels[np.isin(labels, merged_labels)] = labels[idx]


class _ShingleOverlaps:
    """Exact intersection and union sizes of full shingle sets.

    Each set is stored as its symmetric difference from the shingles found in a majority of sets.
    This preserves pairwise symmetric differences and makes near-duplicates very compact.
    """

    def __init__(self, shingle_sets: list[np.ndarray]):
        shingles, doc_freqs = np.unique(
            np.concatenate(shingle_sets), return_counts=True
        )
        majority_shingles = shingles[2 * doc_freqs > len(shingle_sets)]
        deltas = [
            np.setxor1d(s, majority_shingles, assume_unique=True) for s in shingle_sets
        ]
        self._set_sizes = np.array([len(s) for s in shingle_sets])
        self._delta_sizes = np.array([len(delta) for delta in deltas])
        codes = np.searchsorted(shingles, np.concatenate(deltas))
        self._deltas = to_list_array(codes, lengths_to_offsets(self._delta_sizes))
        self._marked_by = np.full(len(shingles), -1, np.int32)

    def sizes(self, idx: int, candidates: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the intersection and union sizes of set ``idx`` with each candidate set."""
        self._marked_by[self._deltas[idx].values.to_numpy()] = idx
        is_shared = (
            self._marked_by[self._deltas.take(candidates).flatten().to_numpy()] == idx
        )
        delta_overlap = sums_by_segment(
            is_shared, lengths_to_offsets(self._delta_sizes[candidates])
        )
        diff_sizes = (
            self._delta_sizes[idx] + self._delta_sizes[candidates] - 2 * delta_overlap
        )
        intersection_sizes = (
            self._set_sizes[idx] + self._set_sizes[candidates] - diff_sizes
        ) // 2
        return intersection_sizes, intersection_sizes + diff_sizes


def _distinct(hashes: np.ndarray) -> np.ndarray:
    sorted_hashes = np.sort(hashes)
    return sorted_hashes[
        np.concatenate([[True], sorted_hashes[1:] != sorted_hashes[:-1]])
    ]
