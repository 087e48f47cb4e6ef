"""Isolation forest (Liu, Ting and Zhou, 2008): outliers take fewer random splits to isolate.

Split features are sampled in proportion to their range, as in Guha et al., "Robust Random Cut
Forest Based Anomaly Detection on Streams" (2016). Large deviations therefore score higher than rare
small ones, provided that the features are on comparable scales.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class IsolationForest:
    """Complete binary trees, one per array row. Node ``i`` has children ``2i`` and ``2i+1``.

    A sample goes right if its value for the node's feature exceeds the threshold in ``cuts``.
    Unsplit nodes have an infinite threshold. ``lengths`` holds each leaf's path length, normalized
    by the average path length.

    ``boxes`` holds the bounding box of each tree's training data, outside which it has no splits.
    A sample outside the box gets the path length ``shortest``, weighted by the probability that a
    first split would have isolated it.
    """

    features: np.ndarray
    cuts: np.ndarray
    lengths: np.ndarray
    boxes: np.ndarray
    shortest: float

    @classmethod
    def fit(
        cls, sample: np.ndarray, n_trees: int, max_samples: int, seed: int
    ) -> IsolationForest:
        """Fit each tree on up to ``max_samples`` rows. With fewer than two, all scores are 0.5."""
        rng = np.random.default_rng(seed)
        n_rows = min(max_samples, len(sample))
        n_leaves = 1 << math.ceil(math.log2(max(n_rows, 1)))
        features = np.zeros((n_trees, n_leaves), np.intp)
        cuts = np.full((n_trees, n_leaves), np.inf)
        lengths = np.ones((n_trees, n_leaves))
        boxes = np.zeros((n_trees, 2, sample.shape[1]))
        for tree in range(n_trees if n_rows > 1 else 0):
            subsample = sample[rng.choice(len(sample), n_rows, replace=False)]
            boxes[tree], stack = (subsample.min(axis=0), subsample.max(axis=0)), [
                (1, 0, subsample)
            ]
            while stack:
                node, depth, node_rows = stack.pop()
                low = node_rows.min(axis=0)
                high = node_rows.max(axis=0)
                ranges = high - low
                if node >= n_leaves or not ranges.any():
                    leftmost_leaf = node * (n_leaves >> depth) - n_leaves
                    path_length = depth + average_path_length(len(node_rows))
                    lengths[tree, leftmost_leaf] = path_length / average_path_length(
                        n_rows
                    )
                    continue
                feature = rng.choice(len(ranges), p=ranges / ranges.sum())
                max_cut = np.nextafter(high[feature], -np.inf)
                cut = min(rng.uniform(low[feature], high[feature]), max_cut)
                features[tree, node], cuts[tree, node] = feature, cut
                goes_right = node_rows[:, feature] > cut
                stack.append((2 * node, depth + 1, node_rows[~goes_right]))
                stack.append((2 * node + 1, depth + 1, node_rows[goes_right]))
        return cls(
            features, cuts, lengths, boxes, 1 / average_path_length(max(n_rows, 2))
        )

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """Return each row's anomaly score: near 1 for outliers, 0.5 or less for inliers."""
        n_leaves = self.cuts.shape[1]
        row_idx = np.arange(len(rows))
        total = np.zeros(len(rows))
        trees = zip(self.features, self.cuts, self.lengths, self.boxes)
        for features, cuts, lengths, (low, high) in trees:
            nodes = np.ones(len(rows), np.intp)
            for _ in range(n_leaves.bit_length() - 1):
                nodes = 2 * nodes + (rows[row_idx, features[nodes]] > cuts[nodes])
            distance = np.abs(rows - rows.clip(low, high)).sum(axis=1)
            p_isolated = distance / np.maximum(
                distance + (high - low).sum(), np.finfo(float).tiny
            )
            total += (
                p_isolated * self.shortest
                + (1 - p_isolated) * lengths[nodes - n_leaves]
            )
        return 2 ** (-total / len(self.lengths))


def average_path_length(n_rows: int) -> float:
    """Return the expected number of random splits needed to isolate one of ``n_rows`` rows."""
    return 2 * sum(1 / n for n in range(2, n_rows + 1))
