"""Candidate filters for an exact Jaccard self-join, applied to batches of token sets.

Tokens are sorted by ascending frequency. Two sets that meet the threshold must pass the prefix, length and positional
filters: they share a prefix token, have similar sizes, and have enough tokens left after the shared one (Xiao, Wang,
Lin and Yu, 2008). The Hamming distance between their parity bitmaps is also at most the size of their symmetric
difference (Sandes, Teodoro and Melo, 2020). Tokens are represented by their hashes, so candidate pairs must still be
verified against the text.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from tidemark.llm.batches import (
    to_binary_array,
    flatten_binary_array,
    hash_spans,
    expand_group_indices,
    sizes_to_offsets,
)

# Number of hash buckets used to count token frequencies.
NUM_CELLS = 1 << 22

# A token's key is its frequency class followed by hash bits. The high bits are reserved for the set index.
HASH_BITS = 44
KEY_BITS = HASH_BITS + 7
MAX_SETS_PER_BATCH = 1 << (63 - KEY_BITS)

MAX_BITMAP_WORDS = 64
PAIRS_AT_ONCE = 1 << 18

# Role flags: the entry is on the probe side, it is on the index side, its group has only some of its candidates.
SEEKS, OFFERS, PARTLY = 1, 2, 4


def token_hashes(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's start offset and hash. The low hash bits select its bucket; the high bits go into its key."""
    data = np.frombuffer(text, np.uint8)
    in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    starts, ends = (
        np.flatnonzero(np.diff(in_word, prepend=False, append=False)).reshape(-1, 2).T
    )
    return starts, hash_spans(data, starts, ends - starts).view(np.int64)


def frequency_class(counts: np.ndarray | int) -> np.ndarray:
    """Quantize positive counts to a 7-bit log scale on which only a count of 1 maps to 0."""
    return np.minimum(3 * np.log2(counts), 127).astype(np.int8)


def compute_signatures(
    lines: Sequence[bytes], freq_classes: np.ndarray, threshold: Fraction
) -> dict[str, pa.Array]:
    """Compute filter signatures for up to ``MAX_SETS_PER_BATCH`` non-blank lines, given each bucket's frequency class.

    ``prefix`` holds the keys of the rarest tokens, excluding the first ``skipped`` tokens, which occur nowhere else.
    """
    starts, hashes = token_hashes(b" ".join(lines))
    word_counts = np.diff(
        np.searchsorted(starts, sizes_to_offsets([len(line) + 1 for line in lines]))
    )
    high_bits = (hashes >> (64 - HASH_BITS)) & ((1 << HASH_BITS) - 1)
    keys = (
        freq_classes.take(hashes & (NUM_CELLS - 1)).astype(np.int64) << HASH_BITS
        | high_bits
    )
    keys = np.sort(np.repeat(np.arange(len(lines)) << KEY_BITS, word_counts) | keys)
    keys = keys[np.append(True, keys[1:] != keys[:-1])]
    set_idx = keys >> KEY_BITS
    keys = keys & ((1 << KEY_BITS) - 1)
    bounds = np.searchsorted(set_idx, np.arange(len(lines) + 1))
    size = np.diff(bounds)

    prefix_length = size - _min_overlap(size, threshold) + 1
    line, position = expand_group_indices(prefix_length)
    prefix = keys[bounds[line] + position]
    is_shared = prefix >> HASH_BITS > 0
    shared_counts = np.bincount(line[is_shared], minlength=len(lines))

    num_bits = 64 << np.clip(
        np.ceil(np.log2(size / 64)), 0, np.log2(MAX_BITMAP_WORDS)
    ).astype(np.int64)
    bit_offsets = sizes_to_offsets(num_bits)
    bit_counts = np.zeros(bit_offsets[-1], np.uint8)
    np.add.at(
        bit_counts,
        bit_offsets.take(set_idx) + (keys & (num_bits.take(set_idx) - 1)),
        np.uint8(1),
    )
    return {
        "size": pa.array(size, pa.int32()),
        "skipped": pa.array(prefix_length - shared_counts, pa.int32()),
        "prefix": pa.ListArray.from_arrays(
            sizes_to_offsets(shared_counts).astype(np.int32), prefix[is_shared]
        ),
        "bitmap": to_binary_array(np.packbits(bit_counts & 1), bit_offsets // 8),
    }


def find_earlier_candidates(
    entries: pa.RecordBatch, group_bounds: np.ndarray, threshold: Fraction, tries: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pair each probe entry with up to ``tries`` entries from earlier lines in its group that pass all filters.

    An entry is one token of a line's prefix. Returns the indices of the probe and candidate in each pair, and the
    indices of the probes whose search ended before covering all entries for their token.
    """
    line = entries["line"].to_numpy()
    role = entries["role"].to_numpy()
    size = entries["size"].to_numpy().astype(np.int64)
    bitmaps = _Bitmaps(entries["bitmap"])
    numer = threshold.numerator
    denom = threshold.denominator
    max_match_size = (size - entries["position"].to_numpy()) * (
        denom + numer
    ) // numer - size

    group_key = expand_group_indices(np.diff(group_bounds))[0] << 40
    by_size = np.argsort(group_key + size, kind="stable")
    probes = by_size[role[by_size] & SEEKS > 0]
    indexed = by_size[role[by_size] & OFFERS > 0]
    index_keys = (group_key + size)[indexed]
    low = np.searchsorted(
        index_keys, (group_key + _min_overlap(size, threshold))[probes]
    )
    high = np.searchsorted(index_keys, (group_key + max_match_size)[probes], "right")

    empty = np.empty(0, np.int64)
    pairs = [(empty, empty)]
    truncated = [np.flatnonzero(role & PARTLY)]
    quota = np.full(len(probes), tries)
    step = 4
    while len(probes):
        step = max(1, min(4 * step, PAIRS_AT_ONCE // len(probes)))
        probe_idx, offset = expand_group_indices(np.clip(high - low, 0, step))
        a = probes[probe_idx]
        b = indexed[low[probe_idx] + offset]
        passed = np.flatnonzero((line[b] < line[a]) & (size[a] <= max_match_size[b]))
        probe_idx = probe_idx[passed]
        a = a[passed]
        b = b[passed]
        passed = bitmaps.within(
            a, b, (size[a] + size[b]) * (denom - numer) // (denom + numer)
        )

        match_counts = np.bincount(probe_idx[passed], minlength=len(probes))
        passed = passed[
            expand_group_indices(match_counts)[1] < quota[probe_idx[passed]]
        ]
        pairs.append((a[passed], b[passed]))
        low, quota = low + step, quota - match_counts
        truncated.append(probes[(quota < 0) | (quota == 0) & (low < high)])
        is_active = (quota > 0) & (low < high)
        probes = probes[is_active]
        low = low[is_active]
        high = high[is_active]
        quota = quota[is_active]
    return *map(np.concatenate, zip(*pairs)), np.concatenate(truncated)


def _min_overlap(size: np.ndarray, threshold: Fraction) -> np.ndarray:
    return -(-size * threshold.numerator // threshold.denominator)


class _Bitmaps:
    """Parity bitmaps with power-of-two widths. A wider bitmap is XOR-folded for comparison with a narrower one."""

    def __init__(self, bitmaps: pa.Array):
        data, offsets = flatten_binary_array(bitmaps)
        self._words = data.view(np.uint64)
        self._first = offsets[:-1] // 8
        self._width = np.diff(offsets) // 8
        self._one_word = np.bitwise_xor.reduceat(self._words, self._first)

    def within(
        self, a: np.ndarray, b: np.ndarray, max_distance: np.ndarray
    ) -> np.ndarray:
        """Return the indices of the pairs whose Hamming distance is at most their ``max_distance``."""
        is_close = (
            np.bitwise_count(self._one_word[a] ^ self._one_word[b]) <= max_distance
        )
        pairs = np.flatnonzero(is_close)
        width_keys = self._width[a[pairs]] << 16 | self._width[b[pairs]]
        for width_key in np.unique(width_keys).tolist():
            subset, (left, right) = pairs[width_keys == width_key], divmod(
                width_key, 1 << 16
            )
            diff = self._folded(a[subset], left, min(left, right)) ^ self._folded(
                b[subset], right, min(left, right)
            )
            is_close[subset] = (
                np.bitwise_count(diff).sum(axis=1, dtype=np.int64)
                <= max_distance[subset]
            )
        return np.flatnonzero(is_close)

    def _folded(self, entries: np.ndarray, width: int, target_width: int) -> np.ndarray:
        words = sliding_window_view(self._words, width)[self._first[entries]]
        return np.bitwise_xor.reduce(
            words.reshape(len(entries), -1, target_width), axis=1
        )
