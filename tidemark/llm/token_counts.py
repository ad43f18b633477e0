"""Per-document token counts for flat token files, which have no index and end each document with a separator.

Files are split into blocks that are scanned independently, so one huge file is no slower than many small ones. A block
scan gives the length of every document fully contained in the block. The length of its first document depends on the
last separator before the block, which comes from a prefix scan over one summary row per block.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.batches import resolve_file_system
from tidemark.llm.scans import prefix_scan
from tidemark.session import checkpoint

BLOCKS_PER_TASK = 8

# Start and end offsets of the documents that end in a block, relative to the block's first token.
BLOCK_SCAN_SCHEMA = (
    "block_start long, begins array<int>, ends array<int>, cut_off boolean"
)


def list_token_files(spark: SparkSession, path: str) -> DataFrame:
    """List the ``path`` and byte ``length`` of the files in a folder or matching a glob, without reading them."""
    return spark.read.format("binaryFile").load(path).select("path", "length")


def count_tokens(
    files_df: DataFrame, separator: int, id_type: str = "<u2", block_ids: int = 1 << 22
) -> DataFrame:
    """Return each document's zero-based ``document`` index, ``start``, ``n_tokens`` and ``terminated`` flag.

    ``files_df`` has a ``path`` and a ``length`` in bytes. The files are treated, in path order, as one stream of token
    ids of NumPy dtype ``id_type``, so a document may span files. ``start`` is the document's offset in that stream.
    ``n_tokens`` includes the separator, so an empty document has one token. Tokens after the last separator form a
    document that is not ``terminated``.

    Duplicate paths are counted once. Empty files, rows with a null and other columns are ignored, and empty input
    returns no rows. Raises ``ValueError`` if a file's length is not a multiple of the token id size.
    """
    dtype = np.dtype(id_type)
    sizes_df = (
        files_df.filter("path IS NOT NULL AND length > 0")
        .groupBy("path")
        .agg(F.max("length").alias("length"))
    )
    sizes_df = checkpoint(
        sizes_df.withColumn("ids", F.expr(f"length DIV {dtype.itemsize}"))
    )
    corrupt_path = F.min(F.when(F.col("length") % dtype.itemsize > 0, F.col("path")))
    total_ids, num_blocks, corrupt_path = sizes_df.agg(
        F.sum("ids"), F.sum(F.ceil(F.col("ids") / block_ids)), corrupt_path
    ).first()
    if corrupt_path:
        raise ValueError(
            f"{corrupt_path} does not hold a whole number of {dtype.itemsize}-byte ids"
        )

    def scan_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in chain.from_iterable(batch.to_pylist() for batch in batches):
            start = block["file_start"] + block["first"]
            size = min(block_ids, block["ids"] - block["first"])
            is_end = _read_ids(block["path"], block["first"], size, dtype) == separator
            is_unterminated = start + size == total_ids and not is_end[-1]
            is_end[-1] |= is_unterminated
            bounds = np.append(0, np.flatnonzero(is_end) + 1).astype(np.int32)
            columns = [[start], [bounds[:-1]], [bounds[1:]], [is_unterminated]]
            yield pa.record_batch(
                columns, names=["block_start", "begins", "ends", "cut_off"]
            )

    offsets_df = prefix_scan(sizes_df, ["path"], {"file_start": "ids"})
    blocks_df = offsets_df.withColumn(
        "first", F.expr(f"explode(sequence(0L, ids - 1, {block_ids}))")
    )
    num_tasks = max(
        (num_blocks or 1) // BLOCKS_PER_TASK,
        min(num_blocks or 1, files_df.sparkSession.sparkContext.defaultParallelism),
    )
    return _merge_block_results(
        checkpoint(
            blocks_df.repartition(num_tasks).mapInArrow(scan_blocks, BLOCK_SCAN_SCHEMA)
        )
    )


def _read_ids(url: str, offset: int, num_ids: int, dtype: np.dtype) -> np.ndarray:
    fs, path = resolve_file_system(url)
    with fs.open_input_file(path) as stream:
        return np.frombuffer(
            stream.read_at(num_ids * dtype.itemsize, offset * dtype.itemsize),
            dtype,
            num_ids,
        )


def _merge_block_results(blocks_df: DataFrame) -> DataFrame:
    """Assign global document indices, and start each block's first document right after the preceding separator."""
    blocks_df = blocks_df.filter("size(ends) > 0").withColumn(
        "documents", F.size("ends")
    )
    last_end_expr = "block_start + ends[documents - 1] AS last_end"
    summary_df = checkpoint(
        blocks_df.selectExpr("block_start", "documents", last_end_expr)
    )
    offsets_df = prefix_scan(
        summary_df,
        ["block_start"],
        {"documents_before": "documents"},
        {"end_before": "last_end"},
    )
    joined_df = blocks_df.join(
        offsets_df.select("block_start", "documents_before", "end_before"),
        "block_start",
    )
    spans_df = joined_df.selectExpr(
        "*", "posexplode(arrays_zip(begins, ends)) AS (number, span)"
    )
    return spans_df.withColumn(
        "start", F.expr("IF(number = 0, end_before, block_start + span.begins)")
    ).selectExpr(
        "documents_before + number AS document",
        "start",
        "block_start + span.ends - start AS n_tokens",
        "NOT (cut_off AND number = documents - 1) AS terminated",
    )
