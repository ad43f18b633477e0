"""The cube method of balanced sampling (Deville and Tillé, 2004), applied to the units of one block.

``probs`` holds each unit's inclusion probability, and ``balancing_vars`` its contribution to the two balanced
totals: document count and word count. Each step moves some probabilities along a direction that preserves both
expected totals, until one probability reaches 0 or 1. The sign of the step is drawn at random so that every
probability is unchanged in expectation.
"""

from __future__ import annotations

from itertools import product

import numpy as np

LANDING_UNITS = 6
TOLERANCE = 1e-9


def run_flight_phase(
    probs: np.ndarray,
    balancing_vars: np.ndarray,
    max_undecided: int,
    rng: np.random.Generator,
) -> np.ndarray:
    """Decide all but at most ``max_undecided`` units, updating many triples of units in each vectorised step."""
    probs = probs.copy()
    while len(undecided := _undecided_indices(probs)) > max(max_undecided, 2):
        triples = undecided[
            : 3 * min(len(undecided) // 3, len(undecided) - max_undecided)
        ].reshape(-1, 3)
        doc_counts = balancing_vars[triples, 0]
        word_counts = balancing_vars[triples, 1]
        direction = np.cross(doc_counts, word_counts)
        is_collinear = ~direction.any(axis=1)
        direction[is_collinear] = np.cross(doc_counts[is_collinear], [0, 0, 1])
        probs[triples] = _random_walk_step(probs[triples], direction, rng)
    return probs


def run_ordered_flight_phase(
    probs: np.ndarray,
    balancing_vars: np.ndarray,
    max_undecided: int,
    rng: np.random.Generator,
) -> np.ndarray:
    """Decide all but at most ``max_undecided`` units, largest first, while the rest can still balance the totals."""
    probs = probs.copy()
    while len(undecided := _undecided_indices(probs)) > max(max_undecided, 2):
        basis, singular_values, _ = np.linalg.svd(
            balancing_vars[undecided], full_matrices=False
        )
        basis = basis[:, singular_values > TOLERANCE * singular_values[0]]
        movable = np.flatnonzero((basis**2).sum(axis=1) < 1 - TOLERANCE)
        largest = movable[np.argmax(balancing_vars[undecided[movable], 1])]
        direction = (np.arange(len(undecided)) == largest) - basis @ basis[largest]
        probs[undecided] = _random_walk_step(
            probs[undecided][None], direction[None], rng
        )[0]
    return probs


def run_landing_phase(probs: np.ndarray, balancing_vars: np.ndarray) -> np.ndarray:
    """Round the remaining units to 0 or 1, minimising word count error with document count off by at most one unit's."""
    probs, undecided = probs.copy(), _undecided_indices(probs)
    if len(undecided):
        samples = np.array(list(product((0.0, 1.0), repeat=len(undecided))))
        doc_error, word_error = np.abs(
            (samples - probs[undecided]) @ balancing_vars[undecided]
        ).T
        is_balanced = doc_error <= balancing_vars[undecided, 0].max() + TOLERANCE
        probs[undecided] = samples[np.argmin(np.where(is_balanced, word_error, np.inf))]
    return probs


def _undecided_indices(probs: np.ndarray) -> np.ndarray:
    return np.flatnonzero((probs > 0) & (probs < 1))


def _random_walk_step(
    probs: np.ndarray, direction: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Move each row of probabilities forwards or backwards along its direction to the boundary of the unit cube."""

    def max_step_size(vector: np.ndarray) -> np.ndarray:
        slack = np.where(vector > 0, 1 - probs, probs)
        return np.divide(
            slack, np.abs(vector), out=np.full(vector.shape, np.inf), where=vector != 0
        ).min(axis=1)

    max_forward = max_step_size(direction)
    max_backward = max_step_size(-direction)
    step = np.where(
        rng.random(len(probs)) * (max_forward + max_backward) < max_backward,
        max_forward,
        -max_backward,
    )
    updated = probs + step[:, None] * direction
    return np.where(
        updated < TOLERANCE, 0.0, np.where(updated > 1 - TOLERANCE, 1.0, updated)
    )
