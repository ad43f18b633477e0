"""Helpers for processing Arrow record batches within a task."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem

MB = 1 << 20

# The increment and the two multipliers of the SplitMix64 generator.
_SPLITMIX_CONSTANTS = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def slice_by_size(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield consecutive slices whose item sizes sum to at most ``max_size``. An oversized item gets its own slice."""
    offsets, start = sizes_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def rebatch_by_text_size(
    batches: Iterable[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches so each has at most ``max_bytes`` of ``text``. An oversized row gets its own batch."""
    for batch in batches:
        for row_slice in slice_by_size(
            pc.binary_length(batch["text"]).to_numpy(), max_bytes
        ):
            yield batch[row_slice]
        # Python workers are reused across tasks, and Arrow's memory pool would otherwise retain freed memory.
        pa.default_memory_pool().release_unused()


def sizes_to_offsets(sizes: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the start offset of each contiguous item, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def expand_group_indices(group_sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's group index and position within its group, for contiguous groups of the given sizes."""
    group_indices = np.repeat(np.arange(len(group_sizes)), group_sizes)
    return (
        group_indices,
        np.arange(len(group_indices)) - sizes_to_offsets(group_sizes)[group_indices],
    )


def flatten_binary_array(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data bytes of a string or binary array and the offsets of its values within them."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(
    data: np.ndarray, offsets: np.ndarray, data_type: pa.DataType | None = None
) -> pa.Array:
    """Build an Arrow array of ``data_type`` (binary by default) from ``data``, split at the element ``offsets``."""
    offsets_buffer = pa.array(offsets * data.itemsize).cast(pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        data_type or pa.binary(),
        len(offsets) - 1,
        [None, offsets_buffer, pa.py_buffer(data)],
    )


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return an unsigned 64-bit hash of each byte span, computed as the sum of its mixed eight-byte blocks."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))

    def hash_blocks(offsets: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
        blocks = uint64_view[offsets] & _LOW_BYTE_MASKS.take(
            remaining_bytes, mode="clip"
        )
        blocks += remaining_bytes.view(np.uint64) * _SPLITMIX_CONSTANTS[0]
        for multiplier, shift in zip(_SPLITMIX_CONSTANTS[1:], (30, 27)):
            blocks ^= blocks >> shift
            blocks *= multiplier
        return blocks ^ blocks >> 31

    hashes = hash_blocks(starts, lengths)
    long_spans = np.flatnonzero(lengths > 8)
    span_idx, block_idx = expand_group_indices((lengths[long_spans] - 1) >> 3)
    span_idx = long_spans[span_idx]
    block_offsets = 8 * (block_idx + 1)
    np.add.at(
        hashes,
        span_idx,
        hash_blocks(
            starts[span_idx] + block_offsets, lengths[span_idx] - block_offsets
        ),
    )
    return hashes


def find_group_bounds(batch: pa.RecordBatch, keys: Sequence[str]) -> np.ndarray:
    """Return the boundary offsets of the runs of rows with equal values in the numeric ``keys`` columns."""
    is_boundary = np.zeros(len(batch) + 1, bool)
    is_boundary[[0, -1]] = True
    for key in keys:
        values = batch[key].to_numpy()
        is_boundary[1:-1] |= values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rebatch rows already sorted by ``keys`` so no group is split. Yield each batch with its group offsets."""
    buffered = None
    for batch in batches:
        buffered = batch if buffered is None else pa.concat_batches([buffered, batch])
        complete_bounds = find_group_bounds(buffered, keys)[:-1]
        if len(complete_bounds) > 1:
            yield buffered[: complete_bounds[-1]], complete_bounds
            buffered = buffered[complete_bounds[-1] :]
    if buffered:
        yield buffered, np.array([0, len(buffered)])


def resolve_file_system(url: str) -> tuple[FileSystem, str]:
    """Resolve a Spark URL to an Arrow file system and path."""
    return FileSystem.from_uri(quote(url.replace("s3a://", "s3://", 1), safe=":/@"))


class WordCache:
    """A memory-bounded cache of the ``compute`` result for each distinct word seen by a task.

    Words repeat often, so caching avoids most of the work on a text. When the cache is full it evicts the most
    recently added half of its words, since frequent words tend to be seen first.
    """

    def __init__(
        self,
        compute: Callable[[pa.Array], pa.Array | np.ndarray],
        max_bytes: int = 32 * MB,
    ):
        self._compute = compute
        self._max_bytes = max_bytes
        self._words = pa.array([], pa.string())
        self.values = compute(self._words)
        # Word hashes in ascending order, and the position of the corresponding word for each.
        self._hashes = np.empty(0, np.uint64)
        self._positions = np.empty(0, np.int32)

    def index(self, words: pa.Array) -> np.ndarray:
        """Return each word's position in ``values``. Positions are valid only until the next call."""
        while self._words and self._words.nbytes + self.values.nbytes > self._max_bytes:
            self._forget_from(len(self._words) // 2)
        encoded = words.cast(pa.string()).dictionary_encode()
        data, offsets = flatten_binary_array(encoded.dictionary)
        hashes = hash_spans(data, offsets[:-1], np.diff(offsets))
        hash_order = np.argsort(hashes)
        positions = np.empty(len(hashes), np.int32)
        positions[hash_order] = self._find_or_add(
            encoded.dictionary.take(hash_order), hashes[hash_order]
        )
        return positions.take(encoded.indices.to_numpy())

    def _find_or_add(self, words: pa.Array, hashes: np.ndarray) -> np.ndarray:
        """Look up or insert distinct, hash-sorted words and return their positions. Hits are verified by value."""
        insertion_points = np.searchsorted(self._hashes, hashes)
        positions = np.empty(len(words), np.int32)
        misses = np.arange(len(words))
        if self._words:
            positions = self._positions.take(insertion_points, mode="clip")
            misses = np.flatnonzero(pc.not_equal(self._words.take(positions), words))
        positions[misses] = len(self._words) + np.arange(len(misses))
        self._hashes = np.insert(self._hashes, insertion_points[misses], hashes[misses])
        self._positions = np.insert(
            self._positions, insertion_points[misses], positions[misses]
        )

        concatenate = (
            np.concatenate if isinstance(self.values, np.ndarray) else pa.concat_arrays
        )
        self.values = concatenate([self.values, self._compute(words.take(misses))])
        self._words = pa.concat_arrays([self._words, words.take(misses)])
        return positions

    def _forget_from(self, position: int) -> None:
        keep_mask = self._positions < position
        self._hashes, self._positions = (
            self._hashes[keep_mask],
            self._positions[keep_mask],
        )
        self._words, self.values = self._words[:position], self.values[:position]
