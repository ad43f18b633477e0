"""Pack documents into fixed-capacity training sequences, splitting only documents that exceed the capacity.

Bin packing is planned for the whole corpus at once from the histogram of piece lengths, which has at most one row per
length. The plan assigns the pieces of each length to placements by rank, so Spark only needs to rank the pieces and
look up their placements.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.batches import to_binary_array, expand_group_indices, sizes_to_offsets
from tidemark.llm.bin_plan import plan_bins
from tidemark.llm.corpus import doc_id, unique_column_name, valid_utf8_text
from tidemark.llm.scans import prefix_scan
from tidemark.llm.tokenizing import Tokenizer
from tidemark.session import checkpoint, create_local_df
from tidemark.tables import LONG, columns

PIECES_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"

# Pieces with ``first_rank <= rank < end_rank`` fill consecutive sequences, with ``each`` pieces per sequence.
PLACEMENTS_SCHEMA = columns(
    length=LONG,
    first_rank=LONG,
    end_rank=LONG,
    each=LONG,
    first_sequence=LONG,
    first_offset=LONG,
)


def split_into_pieces(
    docs: DataFrame, tokenizer: Tokenizer, capacity: int = 2048
) -> DataFrame:
    """Tokenize each row and split it into pieces of ``capacity`` token ids. Only the first piece may be shorter.

    Returns ``doc_id``, a zero-based ``piece`` index, the ``start`` offset in the document, ``length``, and ``ids`` as
    little-endian 32-bit integers. A null or empty text produces only the end token. Duplicate rows and rows with a null
    id are split independently, like any other row. Other columns are ignored, and empty input returns no pieces.
    """

    def tokenize_and_split(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch, token_ids, offsets in tokenizer.encode(batches):
            num_full_pieces, remainder = np.divmod(np.diff(offsets) - 1, capacity)
            row_idx, piece_idx = expand_group_indices(num_full_pieces + 1)
            end = remainder[row_idx] + 1 + piece_idx * capacity
            length = np.minimum(end, capacity)
            arrays = [
                batch["doc_id"].take(row_idx),
                piece_idx.astype(np.int32),
                end - length,
                length,
            ]
            names = ["doc_id", "piece", "start", "length", "ids"]
            yield pa.record_batch(
                [*arrays, to_binary_array(token_ids, sizes_to_offsets(length))],
                names=names,
            )

    return docs.select(doc_id(), valid_utf8_text()).mapInArrow(
        tokenize_and_split, PIECES_SCHEMA
    )


def assign_pieces_to_sequences(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Assign each piece a zero-based ``sequence_id`` and an ``offset`` within that sequence, leaving no gaps.

    Requires ``doc_id``, ``piece`` and ``length``. Existing ``sequence_id`` and ``offset`` columns are overwritten, and
    all others are preserved. Pieces of equal length are placed in ``doc_id`` and ``piece`` order.
    """
    row_id_col = unique_column_name(pieces, "row")
    pieces = checkpoint(
        pieces.drop("sequence_id", "offset").withColumn(
            row_id_col, F.monotonically_increasing_id()
        )
    )
    length_counts = dict(pieces.groupBy("length").count().take(capacity + 1))
    placements = create_local_df(
        pieces.sparkSession,
        _plan_placements(length_counts, capacity),
        PLACEMENTS_SCHEMA,
    )

    sort_cols = ["length", "doc_id", "piece", row_id_col]
    ranked = prefix_scan(pieces.select(*sort_cols), sort_cols, {"rank": F.lit(1)})
    assigned = ranked.join(F.broadcast(placements), "length").filter(
        "rank >= first_rank AND rank < end_rank"
    )
    sequence_id_expr = "first_sequence + (rank - first_rank) DIV each AS sequence_id"
    offset_expr = "first_offset + (rank - first_rank) % each * length AS offset"
    return pieces.join(
        assigned.selectExpr(f"`{row_id_col}`", sequence_id_expr, offset_expr),
        row_id_col,
    ).drop(row_id_col)


def assemble_sequences(assigned_pieces: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its concatenated ``ids`` and its pieces' ``doc_ids`` and ``offsets``."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "parts"
    )
    ids_expr = (
        "aggregate(parts, X'', (joined, part) -> concat(joined, part.ids)) AS ids"
    )
    sequences = assigned_pieces.groupBy("sequence_id").agg(parts)
    return sequences.selectExpr(
        "sequence_id", ids_expr, "parts.doc_id AS doc_ids", "parts.offset AS offsets"
    )


def _plan_placements(
    length_counts: Mapping[int, int], capacity: int
) -> Iterator[tuple[int, ...]]:
    """Yield rows matching ``PLACEMENTS_SCHEMA``. The row count is bounded by the capacity, not by the corpus size."""
    plan = plan_bins(length_counts, capacity)
    lengths = sorted(length_counts)
    next_rank = dict(
        zip(lengths, accumulate(map(length_counts.get, lengths), initial=0))
    )
    sequence_id = 0
    for bins in plan:
        offset = 0
        for length, pieces_per_bin in bins.contents:
            yield length, next_rank[length], next_rank[
                length
            ] + pieces_per_bin * bins.copies, pieces_per_bin, sequence_id, offset
            next_rank[length] += pieces_per_bin * bins.copies
            offset += pieces_per_bin * length
        sequence_id += bins.copies
