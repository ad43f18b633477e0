"""Patched frame-of-reference (PFOR) block encoding of 32-bit ids (Zukowski et al., 2006).

A block stores 128 ids as deltas from the block minimum. All values are little-endian. The layout is:

- the header: the minimum (4 bytes), the bit width, the number of exceptions, and the size of each patch in bytes;
- the low ``width`` bits of every delta, bit-packed;
- for each exception (a delta that needs more bits), its position (1 byte) and its patch (the remaining high bits).
"""

from __future__ import annotations

from math import ceil

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tidemark.llm.batches import expand_group_indices, sizes_to_offsets

BLOCK_IDS = 128
HEADER_DTYPE = np.dtype(
    [("minimum", "<u4"), ("width", "u1"), ("exceptions", "u1"), ("patch_bytes", "u1")]
)
WORD_DTYPE = np.dtype("<u4")


def encode_blocks(ids: np.ndarray, percentile: float) -> tuple[np.ndarray, np.ndarray]:
    """Encode a non-empty array of ids, returning the encoded bytes and the start offset of each block.

    Each block uses the smallest bit width that fits ``percentile`` percent of its deltas. The last block is padded
    by repeating its last id.
    """
    values = np.pad(ids, (0, -len(ids) % BLOCK_IDS), mode="edge").reshape(-1, BLOCK_IDS)
    header = np.zeros(len(values), HEADER_DTYPE)
    header["minimum"] = values.min(axis=1)
    deltas = values - header["minimum"][:, None]
    percentile_idx = max(ceil(BLOCK_IDS * percentile / 100), 1) - 1
    header["width"] = _bit_length(
        np.partition(deltas, percentile_idx, axis=1)[:, percentile_idx]
    )
    high_bits = deltas >> header["width"].astype(WORD_DTYPE)[:, None]
    exception_blocks, exception_positions = np.divmod(
        np.flatnonzero(high_bits > 0), BLOCK_IDS
    )
    header["exceptions"] = np.bincount(exception_blocks, minlength=len(values))
    header["patch_bytes"] = (_bit_length(high_bits.max(axis=1)) + 7) // 8

    exception_bytes = header["exceptions"].astype(np.int64) * (
        1 + header["patch_bytes"]
    )
    bounds = sizes_to_offsets(
        HEADER_DTYPE.itemsize + _packed_bytes(header["width"]) + exception_bytes
    )
    data = np.zeros(bounds[-1], np.uint8)
    starts = bounds[:-1]
    _sliding_window_view(data, HEADER_DTYPE.itemsize)[starts] = header.view(
        np.uint8
    ).reshape(len(header), -1)
    for width, block_idx in _group_by_width(header):
        _sliding_window_view(data, _packed_bytes(width))[
            starts[block_idx] + HEADER_DTYPE.itemsize
        ] = _pack(deltas[block_idx], width)
    _, exception_offsets = _locate_exceptions(header, starts)
    data[exception_offsets] = exception_positions
    patches = high_bits[exception_blocks, exception_positions]
    patch_bytes = header["patch_bytes"][exception_blocks]
    for byte_idx in range(patch_bytes.max(initial=0)):
        has_byte = patch_bytes > byte_idx
        data[exception_offsets[has_byte] + 1 + byte_idx] = (
            patches[has_byte] >> 8 * byte_idx
        )
    return data, starts


def decode_blocks(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Decode the blocks at the ``starts`` offsets and return their ids, including any padding in a final block."""
    header = (
        _sliding_window_view(data, HEADER_DTYPE.itemsize)[starts]
        .view(HEADER_DTYPE)
        .ravel()
    )
    values = np.zeros((len(starts), BLOCK_IDS), WORD_DTYPE)
    for width, block_idx in _group_by_width(header):
        values[block_idx] = _unpack(
            _sliding_window_view(data, _packed_bytes(width))[
                starts[block_idx] + HEADER_DTYPE.itemsize
            ],
            width,
        )
    exception_blocks, exception_offsets = _locate_exceptions(header, starts)
    patches = np.zeros(len(exception_offsets), WORD_DTYPE)
    patch_bytes = header["patch_bytes"][exception_blocks]
    for byte_idx in range(patch_bytes.max(initial=0)):
        has_byte = patch_bytes > byte_idx
        patches[has_byte] |= (
            data[exception_offsets[has_byte] + 1 + byte_idx].astype(WORD_DTYPE)
            << 8 * byte_idx
        )
    values[exception_blocks, data[exception_offsets]] |= (
        patches << header["width"][exception_blocks]
    )
    values += header["minimum"][:, None]
    return values.ravel()


def _bit_length(values: np.ndarray) -> np.ndarray:
    return np.frexp(values.astype(np.float64))[1]


def _packed_bytes(width: np.ndarray | int) -> np.ndarray:
    return np.int64(BLOCK_IDS // 8) * width


def _sliding_window_view(data: np.ndarray, size: int) -> np.ndarray:
    """Return a view of ``data`` in which row n is the ``size`` bytes starting at offset n."""
    return sliding_window_view(data, size, writeable=data.flags.writeable)


def _group_by_width(header: np.ndarray) -> list[tuple[int, np.ndarray]]:
    widths = header["width"]
    return [
        (width, np.flatnonzero(widths == width))
        for width in np.unique(widths).tolist()
        if width
    ]


def _locate_exceptions(
    header: np.ndarray, starts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the block index and byte offset of each exception."""
    block_idx, exception_idx = expand_group_indices(header["exceptions"])
    exception_list_starts = (
        starts + HEADER_DTYPE.itemsize + _packed_bytes(header["width"])
    )
    return block_idx, exception_list_starts[block_idx] + exception_idx * (
        1 + header["patch_bytes"][block_idx]
    )


def _pack(blocks: np.ndarray, width: int) -> np.ndarray:
    words = np.zeros((BLOCK_IDS * width // 32, len(blocks)), WORD_DTYPE)
    for position, values in enumerate(
        np.ascontiguousarray(blocks.T) & ((1 << width) - 1)
    ):
        word_idx, shift = divmod(position * width, 32)
        words[word_idx] |= values << shift
        if shift + width > 32:
            words[word_idx + 1] |= values >> (32 - shift)
    return np.ascontiguousarray(words.T).view(np.uint8)


def _unpack(packed: np.ndarray, width: int) -> np.ndarray:
    words = np.ascontiguousarray(packed.view(WORD_DTYPE).T)
    values = np.empty((BLOCK_IDS, len(packed)), WORD_DTYPE)
    for position in range(BLOCK_IDS):
        word_idx, shift = divmod(position * width, 32)
        values[position] = words[word_idx] >> shift
        if shift + width > 32:
            values[position] |= words[word_idx + 1] << (32 - shift)
    return values.T & ((1 << width) - 1)
