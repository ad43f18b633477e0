"""Bin packing on a histogram of lengths.

Items of equal length are interchangeable, so a packing is a short list of bin patterns regardless of the number of
items. ``unpacked[length]`` counts the items not yet assigned to a bin.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Mapping
from operator import attrgetter
from typing import NamedTuple

import numpy as np


class BinPattern(NamedTuple):
    """``copies`` identical bins, each with the ``(length, count)`` pairs in ``contents`` and ``room`` capacity left."""

    contents: tuple[tuple[int, int], ...]
    copies: int
    room: int


def plan_bins(counts: Mapping[int, int], capacity: int) -> list[BinPattern]:
    """Fix the bins guaranteed to be part of some optimal packing, then pack the rest with best-fit decreasing."""
    if not all(length is not None and 0 < length <= capacity for length in counts):
        raise ValueError(f"lengths must be between 1 and {capacity}")
    unpacked = np.zeros(capacity + 1, np.int64)
    unpacked[list(counts)] = list(counts.values())
    return fix_dominant_bins(unpacked) + pack_best_fit(unpacked)


def fix_dominant_bins(unpacked: np.ndarray) -> list[BinPattern]:
    """Apply the Martello and Toth (1990) reduction, removing the fixed bins' items from ``unpacked`` in place.

    A bin dominates another if the other's items can be partitioned into groups that each fit in place of one of its
    own items. If a bin dominates all others containing the same item, fixing it cannot increase the bin count. It
    stays dominant as items are removed, so it is repeated as many times as the remaining items allow.
    """
    capacity = len(unpacked) - 1
    patterns = []
    previous_count = None
    while previous_count != len(patterns):
        previous_count = len(patterns)
        for length in np.flatnonzero(unpacked)[::-1].tolist():
            while (
                unpacked[length]
                and (other_items := _find_dominant_items(unpacked, length)) is not None
            ):
                contents = Counter([length, *other_items])
                num_bins = int(
                    min(unpacked[item] // count for item, count in contents.items())
                )
                for item, count in contents.items():
                    unpacked[item] -= count * num_bins
                patterns.append(
                    BinPattern(
                        tuple(contents.items()),
                        num_bins,
                        capacity - length - sum(other_items),
                    )
                )
    return patterns


def pack_best_fit(unpacked: np.ndarray) -> list[BinPattern]:
    """Put each item, longest first, in the fullest bin it fits (best-fit decreasing), batching identical bins."""
    capacity = len(unpacked) - 1
    sort_key = attrgetter("room")
    patterns: list[BinPattern] = []
    for length in np.flatnonzero(unpacked)[::-1].tolist():
        remaining = int(unpacked[length])
        while remaining:
            best_fit_idx = bisect_left(patterns, length, key=sort_key)
            pattern = (
                patterns.pop(best_fit_idx)
                if best_fit_idx < len(patterns)
                else BinPattern((), remaining, capacity)
            )
            items_per_bin = min(pattern.room // length, remaining)
            num_bins = min(pattern.copies, remaining // items_per_bin)
            insort(
                patterns,
                BinPattern(
                    (*pattern.contents, (length, items_per_bin)),
                    num_bins,
                    pattern.room - items_per_bin * length,
                ),
                key=sort_key,
            )
            if pattern.contents and num_bins < pattern.copies:
                insort(
                    patterns,
                    pattern._replace(copies=pattern.copies - num_bins),
                    key=sort_key,
                )
            remaining -= items_per_bin * num_bins
    return patterns


def _find_dominant_items(unpacked: np.ndarray, length: int) -> list[int] | None:
    """Return up to two items that form a dominant bin with an item of ``length``, or None if dominance is unproven."""
    residual_capacity = len(unpacked) - 1 - length
    lengths = np.arange(residual_capacity + 1)
    candidates = np.repeat(
        lengths, np.minimum(unpacked[: residual_capacity + 1] - (lengths == length), 3)
    )
    if (
        len(candidates) < 2
        or candidates[-1] == residual_capacity
        or candidates[:2].sum() > residual_capacity
    ):
        return candidates[-1:].tolist()
    if len(candidates) > 2 and candidates[:3].sum() <= residual_capacity:
        return None

    # At most two more items fit. Pair each candidate with the longest preceding one that fits alongside it.
    pair_idx = (
        np.minimum(
            np.searchsorted(candidates, residual_capacity - candidates, "right"),
            np.arange(len(candidates)),
        )
        - 1
    )
    longer = candidates[pair_idx >= 0]
    shorter = candidates[pair_idx[pair_idx >= 0]]
    if (longer + shorter).max() <= candidates[-1]:
        return [int(candidates[-1])]
    if pair_idx[-1] >= 0 and shorter[-1] == shorter.max():
        return [int(longer[-1]), int(shorter[-1])]
    return None
