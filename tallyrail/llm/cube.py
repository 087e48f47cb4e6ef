"""The cube method of balanced sampling (Deville and Tillé, 2004) on the units of one cell.

The inclusion probabilities follow a random walk that preserves the expected unit count and expected
total size. Each step fixes a probability at 0 or 1 and has zero mean, so every unit is selected
with its original inclusion probability.
"""

import numpy as np

_ROUNDING_TOLERANCE = 1e-9


def is_fractional(probs: np.ndarray) -> np.ndarray:
    """Return a mask of the probabilities strictly between 0 and 1."""
    return (probs > 0) & (probs < 1)


def run_flight_phase(
    probs: np.ndarray, sizes: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Resolve all but at most two probabilities to 0 or 1, preserving expected count and size.

    Earlier units are resolved first. Sort by descending size so the unresolved units are small.
    """
    probs = _snap_probabilities(probs)
    while len(pending := np.flatnonzero(is_fractional(probs))) > 2:
        direction = _balanced_direction(probs[pending], sizes[pending])
        probs[pending] = _random_step(probs[pending], direction, rng)
    return probs


def run_landing_phase(
    probs: np.ndarray, sizes: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Resolve the remaining probabilities: relax the count constraint, then round the last unit.

    The total size deviates from its target by at most half of that unit's size.
    """
    probs, pending = probs.copy(), np.flatnonzero(is_fractional(probs))
    if len(pending) == 2:
        first, second = sizes[pending] if sizes[pending].any() else (1.0, 1.0)
        probs[pending] = _random_step(probs[pending], np.array([second, -first]), rng)
    return np.floor(probs + 0.5)


def _balanced_direction(probs: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return a direction in the null space of the count and size constraints.

    Projects the pivot unit's axis so that the other units offset it, weighted by ``p * (1 - p)``.
    """
    # Pivot on the first unit, unless the rest all share a different size and so cannot offset it.
    pivot = int(sizes[1] == sizes[-1] != sizes[0])
    weights = probs * (1 - probs)
    weights[pivot] = 0
    weights /= weights.sum()
    deviations = sizes - sizes[-1]
    deviations = deviations - weights @ deviations
    variance = weights @ deviations**2
    direction = -weights * (
        1 + deviations * (deviations[pivot] / variance if variance else 0)
    )
    direction[pivot] = 1
    return direction


def _random_step(
    probs: np.ndarray, direction: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Take a zero-mean random step along or against ``direction`` to a face of the unit cube."""
    to_one = direction / (1 - probs)
    to_zero = direction / probs
    forward_step = 1 / max(to_one.max(), -to_zero.min())
    backward_step = 1 / max(to_zero.max(), -to_one.min())
    is_forward = rng.random() * (forward_step + backward_step) < backward_step
    return _snap_probabilities(
        probs + direction * (forward_step if is_forward else -backward_step)
    )


def _snap_probabilities(probs: np.ndarray) -> np.ndarray:
    nearest = np.rint(probs)
    return np.where(np.abs(probs - nearest) < _ROUNDING_TOLERANCE, nearest, probs)
