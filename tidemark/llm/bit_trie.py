"""Hamming-distance self-join of 64-bit fingerprints using binary tries."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

PAIRS_AT_ONCE = 1 << 16
ONE = np.uint64(1)


class BitTries:
    """One path-compressed trie per group of fingerprints. Fingerprints must be unsigned and ascending within a group.

    A node represents the fingerprints that share a bit prefix. It stores the index of its first fingerprint, a mask
    of the suffix bits after that prefix, and the index of its left child. The right child is at the next index.
    """

    def __init__(self, fingerprints: np.ndarray, group_bounds: np.ndarray):
        first = group_bounds[:-1]
        last = group_bounds[1:] - 1
        levels = []
        num_nodes = 0
        while len(first):
            suffix_mask = _smear_bits_right(fingerprints[first] ^ fingerprints[last])
            is_internal = suffix_mask > 0
            num_nodes += len(first)
            levels.append(
                (first, suffix_mask, num_nodes + 2 * (np.cumsum(is_internal) - 1))
            )
            first = first[is_internal]
            last = last[is_internal]
            split = _find_first_with_bit(
                fingerprints, first, last, (suffix_mask[is_internal] >> ONE) + ONE
            )
            first = np.column_stack([first, split]).ravel()
            last = np.column_stack([split - 1, last]).ravel()
        self._first, self._open_bits, self._left = map(np.concatenate, zip(*levels))
        self._prefix = fingerprints[self._first]

    def close_pairs(self, max_distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of indices for all pairs within a group that differ in at most ``max_distance`` bits.

        Every pair diverges at some node, so the traversal starts from all sibling pairs. A pair of subtrees is
        pruned once the bits covered by both prefixes differ in more than ``max_distance`` positions.
        """
        left_children = self._left[self._open_bits > 0]
        stack = [(left_children, left_children + 1)]
        while stack:
            a, b = stack.pop()
            if len(a) > PAIRS_AT_ONCE:
                stack += zip(np.array_split(a, 2), np.array_split(b, 2))
                continue
            suffix_mask = self._open_bits[a] | self._open_bits[b]
            is_close = (
                np.bitwise_count((self._prefix[a] ^ self._prefix[b]) & ~suffix_mask)
                <= max_distance
            )
            is_match = is_close & (suffix_mask == 0)
            should_expand = is_close & (suffix_mask > 0)
            yield self._first[a[is_match]], self._first[b[is_match]]
            if should_expand.any():
                a, b = a[should_expand], b[should_expand]
                shallower = np.where(self._open_bits[a] >= self._open_bits[b], a, b)
                left = self._left[shallower]
                stack.append(
                    (np.concatenate([left, left + 1]), np.tile(a + b - shallower, 2))
                )


def find_component_roots(
    fingerprints: np.ndarray, group_bounds: np.ndarray, max_distance: int
) -> np.ndarray:
    """Return the smallest index in each fingerprint's connected component, with close pairs in a group as edges."""
    roots = np.arange(len(fingerprints))
    for a, b in BitTries(fingerprints, group_bounds).close_pairs(max_distance):
        while (unmerged := roots[a] != roots[b]).any():
            a, b = roots[a[unmerged]], roots[b[unmerged]]
            np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
            while not np.array_equal(grandparents := roots[roots], roots):
                roots = grandparents
    return roots


def _smear_bits_right(bits: np.ndarray) -> np.ndarray:
    """Set every bit below the highest set bit."""
    for shift in (1, 2, 4, 8, 16, 32):
        bits = bits | bits >> np.uint64(shift)
    return bits


def _find_first_with_bit(
    fingerprints: np.ndarray, low: np.ndarray, high: np.ndarray, bit: np.ndarray
) -> np.ndarray:
    """Binary search each range for the first fingerprint with ``bit`` set. It must be unset at ``low``, set at ``high``."""
    while (high - low > 1).any():
        middle = (low + high) // 2
        has_bit = fingerprints[middle] & bit > 0
        low = np.where(has_bit, low, middle)
        high = np.where(has_bit, middle, high)
    return high
