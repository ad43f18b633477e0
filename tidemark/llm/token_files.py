"""Store a corpus as binary files of token ids, compressed in patched frame-of-reference (PFOR) blocks.

Each file holds whole documents and can be read without Spark. All integers are little-endian. The layout is:

- the concatenated blocks of token ids;
- the block index: the byte offset of each block and of the end of the last block (8 bytes each);
- the token offset of each document and of the end of the last document (8 bytes each);
- the document ids (8 bytes each), followed by their null flags (1 byte each);
- the block count and document count (8 bytes each), followed by the magic bytes ``TMPFOR01``.

Tasks write uniquely named files through Arrow's filesystem API. A Parquet manifest, written last, lists the files in
order, so orphaned files from failed or retried tasks are never read.
"""

from __future__ import annotations

import struct
from collections.abc import Iterable, Iterator
from itertools import chain, count
from math import ceil
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.files import Folder
from tidemark.llm.batches import (
    MB,
    to_binary_array,
    resolve_file_system,
    sizes_to_offsets,
    slice_by_size,
)
from tidemark.llm.corpus import doc_id, valid_utf8_text, text_or_empty
from tidemark.llm.pfor import BLOCK_IDS, decode_blocks, encode_blocks
from tidemark.llm.scans import prefix_scan
from tidemark.llm.tokenizing import TOKEN_DTYPE, Tokenizer
from tidemark.session import checkpoint

MAGIC_BYTES = b"TMPFOR01"
TRAILER_FORMAT = "<qq8s"
MANIFEST = "manifest"
IDS_PER_BATCH = 1 << 19

# Per-row overhead in a sort, excluding the text.
ROW_BYTES = 48


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer: Tokenizer,
    percentile: float = 90,
    task_bytes: int = 64 * MB,
    file_ids: int = 1 << 27,
) -> None:
    """Tokenize every row and write the token ids to a new folder, in ascending order of ``doc_id``.

    Each task sorts about ``task_bytes`` of text regardless of corpus size, and rolls over to a new file once it has
    written ``file_ids`` token ids.

    A null or empty text is encoded as just the end-of-document id. Null ids sort last, ties on ``doc_id`` are broken
    by a hash of the text, and duplicate rows are preserved. Other columns are ignored, and empty input produces an
    empty manifest.
    """
    if not 0 < percentile <= 100:
        raise ValueError("percentile must be above 0 and at most 100")
    target = Folder(docs.sparkSession, folder)
    if target.exists(MANIFEST):
        raise FileExistsError(target.url(MANIFEST))
    root = target.root

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, path = resolve_file_system(root)
        encoded_batches = (
            (batch["doc_id"], ids, offsets)
            for batch, ids, offsets in tokenizer.encode(batches)
        )
        for file_index, first_batch in zip(count(), encoded_batches):
            file_name = f"{TaskContext.get().partitionId():08}-{file_index:06}-{uuid4().hex}.pfor"
            fs.create_dir(path)
            with fs.open_output_stream(f"{path}/{file_name}") as stream:
                num_tokens = _write_token_file(
                    stream, chain([first_batch], encoded_batches), percentile, file_ids
                )
            yield pa.record_batch({"file": [file_name], "n_tokens": [num_tokens]})

    order_by = [F.asc_nulls_last("doc_id"), F.col("tie")]
    texts_df = docs.select(doc_id(), valid_utf8_text()).withColumn(
        "tie", F.xxhash64("text")
    )
    (total_bytes,) = docs.agg(
        F.sum(F.octet_length(text_or_empty()) + ROW_BYTES)
    ).first()
    sorted_df = texts_df.repartitionByRange(
        ceil((total_bytes or 1) / task_bytes), *order_by
    ).sortWithinPartitions(*order_by)
    files_df = checkpoint(
        sorted_df.mapInArrow(write_partition, "file string, n_tokens long")
    )
    prefix_scan(files_df, ["file"], {"start": "n_tokens"}).write.parquet(
        target.url(MANIFEST)
    )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each document's ``doc_id``, corpus-wide ``start`` offset, ``n_tokens`` and ``ids`` as 32-bit integers."""
    root = Folder(spark, folder).root

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, path = resolve_file_system(root)
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with fs.open_input_file(f"{path}/{entry['file']}") as stream:
                token_file = TokenFile(stream)
                for span in slice_by_size(np.diff(token_file.offsets), IDS_PER_BATCH):
                    offsets = token_file.offsets[span.start : span.stop + 1]
                    ids = to_binary_array(
                        token_file.ids(offsets[0], offsets[-1]), offsets - offsets[0]
                    )
                    columns = [
                        token_file.doc_ids[span],
                        entry["start"] + offsets[:-1],
                        np.diff(offsets),
                        ids,
                    ]
                    yield pa.record_batch(
                        columns, names=["doc_id", "start", "n_tokens", "ids"]
                    )

    manifest_df = spark.read.parquet(f"{root}/{MANIFEST}")
    partitioned_df = manifest_df.repartition(max(manifest_df.count(), 1))
    return partitioned_df.mapInArrow(
        read_partition, "doc_id long, start long, n_tokens long, ids binary"
    )


class TokenFile:
    """Random-access token file reader. Document n has id ``doc_ids[n]`` and spans ``[offsets[n], offsets[n + 1])``."""

    def __init__(self, stream: pa.NativeFile):
        self._stream = stream
        trailer_size = struct.calcsize(TRAILER_FORMAT)
        index_end = stream.size() - trailer_size
        trailer = stream.read_at(trailer_size, max(index_end, 0))
        if index_end < 0 or not trailer.endswith(MAGIC_BYTES):
            raise ValueError("this is not a complete token file")
        num_blocks, num_docs, _ = struct.unpack(TRAILER_FORMAT, trailer)
        index_size = 8 * (num_blocks + 2 * num_docs + 2) + num_docs
        index = stream.read_at(index_size, index_end - index_size)
        index_values = np.frombuffer(index[:-num_docs], "<i8")
        is_null = np.frombuffer(index[-num_docs:], bool)
        self._block_bounds, self.offsets, doc_ids = np.split(
            index_values, [num_blocks + 1, num_blocks + num_docs + 2]
        )
        self.doc_ids = pa.array(doc_ids, mask=is_null)

    def ids(self, start: int, end: int) -> np.ndarray:
        """Return the token ids in ``[start, end)``, reading only the blocks that contain them."""
        if start >= end:
            return np.empty(0, TOKEN_DTYPE)
        first_block, offset_in_block = divmod(start, BLOCK_IDS)
        bounds = self._block_bounds[first_block : -(-end // BLOCK_IDS) + 1]
        data = np.frombuffer(
            self._stream.read_at(bounds[-1] - bounds[0], bounds[0]), np.uint8
        )
        return decode_blocks(data, bounds[:-1] - bounds[0])[
            offset_in_block : offset_in_block + end - start
        ]


def _write_token_file(
    stream: pa.NativeFile,
    batches: Iterable[tuple[pa.Array, np.ndarray, np.ndarray]],
    percentile: float,
    file_ids: int,
) -> int:
    """Write document batches until the file reaches ``file_ids`` tokens or the input ends; return the token count."""
    block_starts = []
    doc_ids = []
    lengths = []
    pending_ids = np.empty(0, TOKEN_DTYPE)
    num_tokens = 0

    def write_blocks(ids: np.ndarray) -> None:
        for offset in range(0, len(ids), IDS_PER_BATCH):
            data, starts = encode_blocks(
                ids[offset : offset + IDS_PER_BATCH], percentile
            )
            block_starts.append(stream.tell() + starts)
            stream.write(data)

    for batch_doc_ids, ids, offsets in batches:
        doc_ids.append(pa.concat_arrays([batch_doc_ids]))
        lengths.append(np.diff(offsets))
        pending_ids = np.concatenate([pending_ids, ids])
        full_blocks, pending_ids = np.split(
            pending_ids, [len(pending_ids) // BLOCK_IDS * BLOCK_IDS]
        )
        write_blocks(full_blocks)
        num_tokens += len(ids)
        if num_tokens >= file_ids:
            break
    write_blocks(pending_ids)

    block_bounds = np.concatenate([*block_starts, [stream.tell()]])
    doc_ids = pa.concat_arrays(doc_ids)
    index_arrays = [
        block_bounds,
        sizes_to_offsets(np.concatenate(lengths)),
        doc_ids.fill_null(0).to_numpy(),
    ]
    stream.write(np.concatenate(index_arrays).astype("<i8"))
    stream.write(doc_ids.is_null().to_numpy(zero_copy_only=False).view(np.uint8))
    stream.write(
        struct.pack(TRAILER_FORMAT, len(block_bounds) - 1, len(doc_ids), MAGIC_BYTES)
    )
    return num_tokens
