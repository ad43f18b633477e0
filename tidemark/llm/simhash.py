"""Near-duplicate detection using SimHash fingerprints and a self-join on binary tries.

Fingerprints are deduplicated, then partitioned using the pigeonhole principle: if the bits are split into
``max_distance + 1`` bands, two fingerprints within that Hamming distance match on at least one band. Fingerprints
that match on a band share a trie, and an oversized trie is split again on its remaining bits. Each task self-joins its
tries and emits one edge per fingerprint rather than all pairs; Spark then computes the connected components.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tidemark.llm.batches import MB, rebatch_by_text_size, rebatch_by_group
from tidemark.llm.bit_trie import find_component_roots
from tidemark.llm.corpus import (
    doc_id,
    min_by_doc_id,
    unique_column_name,
    text_bytes,
    text_hash,
)
from tidemark.operators.components import connected_components
from tidemark.operators.joins import join_aggregated, union_all
from tidemark.operators.lookups import materialize_lookup
from tidemark.session import checkpoint

HASH_SEED = 42
SHINGLES_PER_BATCH = 1 << 15
SIGN_BIT = np.uint64(1 << 63)

# A trie holds the fingerprints that have the same ``bits`` under the same ``mask``.
TRIE_KEY_COLUMNS = ["mask", "bits"]


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute a text's signed 64-bit SimHash. A bit is set if it is set in more than half of the shingle hashes."""
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(
                islice(words, start, None)
                for start in range(min(shingle_words, len(words)))
            )
        ),
    )
    hashes = map(xxh64_intdigest, shingles, repeat(HASH_SEED))
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    while len(hash_batch := np.fromiter(islice(hashes, SHINGLES_PER_BATCH), np.uint64)):
        bit_counts += (
            np.unpackbits(hash_batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        num_shingles += len(hash_batch)
    return int(np.packbits(2 * bit_counts > num_shingles).view(np.int64)[0])


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    trie_size: int = 20_000,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, the smallest id in its connected component.

    Texts are ASCII-lowercased and compared as word shingles; a text shorter than ``shingle_words`` is one shingle.
    Null and empty texts have fingerprint 0 and are matched like any other. Null ids sort last, so ``component_id`` is
    null only if every id in the group is null. Duplicate rows are preserved, other columns are ignored, and empty
    input returns no rows. ``trie_size`` limits how many fingerprints a task holds at once without affecting the result.
    """
    rows_df, canonical_df = _compute_groups(
        docs, shingle_words, max_distance, trie_size
    )
    groups_df = join_aggregated(
        rows_df,
        canonical_df.selectExpr("component", "doc_id AS component_id"),
        "component",
        "inner",
    )
    return groups_df.select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    trie_size: int = 20_000,
) -> DataFrame:
    """Keep exactly one row, the one with the smallest id, per :func:`near_duplicate_groups` group, with all columns."""
    _, canonical_df = _compute_groups(docs, shingle_words, max_distance, trie_size)
    # Deduplicate and join on the same key, with the same type, so that the texts are shuffled only once.
    key = unique_column_name(docs, "key")
    key_type = "struct<text_hash: long, doc_id: long>"
    deduped_df = docs.withColumn(
        key, F.struct(text_hash(), doc_id()).cast(key_type)
    ).dropDuplicates([key])
    return deduped_df.join(
        canonical_df.select(F.struct("text_hash", "doc_id").cast(key_type).alias(key)),
        key,
    ).drop(key)


def fingerprint_components(
    fingerprints_df: DataFrame, max_distance: int, trie_size: int
) -> DataFrame:
    """Map each ``fingerprint`` to its ``component``, the smallest fingerprint connected to it. Roots are omitted."""
    if not 0 <= max_distance < 16:
        raise ValueError("max_distance must be between 0 and 15")

    def find_edges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, bounds in rebatch_by_group(batches, TRIE_KEY_COLUMNS):
            fingerprints = batch["fingerprint"].to_numpy()
            roots = fingerprints[
                find_component_roots(
                    fingerprints.view(np.uint64) ^ SIGN_BIT, bounds, max_distance
                )
            ]
            yield pa.record_batch({"fingerprint": fingerprints, "root": roots}).filter(
                fingerprints != roots
            )

    tries_df = _partition_into_tries(
        fingerprints_df.select("fingerprint").distinct(), max_distance, trie_size
    )
    sorted_df = tries_df.repartition(*TRIE_KEY_COLUMNS).sortWithinPartitions(
        *TRIE_KEY_COLUMNS, "fingerprint"
    )
    edges_df = sorted_df.mapInArrow(find_edges, "fingerprint long, root long")
    return connected_components(edges_df).toDF("fingerprint", "component")


def _compute_groups(
    docs: DataFrame, shingle_words: int, max_distance: int, trie_size: int
) -> tuple[DataFrame, DataFrame]:
    """Return each row's fingerprint and component, and each component's canonical (smallest id) row."""

    def compute_fingerprints(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches, 4 * MB):
            fingerprints = [
                fingerprint(text, shingle_words) for text in batch["text"].to_pylist()
            ]
            yield batch.drop_columns("text").append_column(
                "fingerprint", pa.array(fingerprints, pa.int64())
            )

    texts_df = docs.select(doc_id(), text_hash(), text_bytes())
    rows_df = checkpoint(
        texts_df.mapInArrow(
            compute_fingerprints, "doc_id long, text_hash long, fingerprint long"
        )
    )
    joined_df = rows_df.join(
        fingerprint_components(rows_df, max_distance, trie_size), "fingerprint", "left"
    )
    rows_df = checkpoint(
        joined_df.withColumn("component", F.coalesce("component", "fingerprint"))
    )
    canonical_df = rows_df.groupBy("component").agg(
        min_by_doc_id("text_hash").alias("first")
    )
    return rows_df, canonical_df.select("component", "first.doc_id", "first.text_hash")


def _partition_into_tries(
    fingerprints_df: DataFrame, max_distance: int, trie_size: int
) -> DataFrame:
    """Assign distinct fingerprints to bounded-size tries so that each pair within ``max_distance`` shares a trie."""
    num_bands = max_distance + 1
    trie_dfs, oversized_masks, pending_df = (
        [],
        [0],
        fingerprints_df.withColumn("mask", F.lit(0)),
    )
    while True:
        map_items = (
            F.lit(item)
            for mask in oversized_masks
            for item in (mask, _extend_mask(mask, num_bands))
        )
        child_masks = F.create_map(*map_items)
        banded_df = pending_df.select(
            "fingerprint", F.explode(child_masks[F.col("mask")]).alias("mask")
        )
        banded_df = checkpoint(
            (banded_df.distinct() if trie_dfs else banded_df).withColumn(
                "bits", F.expr("fingerprint & mask")
            )
        )
        sizes_df = banded_df.groupBy(*TRIE_KEY_COLUMNS).count()
        oversized = materialize_lookup(
            sizes_df.filter(F.col("count") > max(trie_size, 2**num_bands)).select(
                *TRIE_KEY_COLUMNS
            )
        )
        if not oversized.count:
            return union_all([*trie_dfs, banded_df])
        trie_dfs.append(
            banded_df.join(oversized.for_join(), TRIE_KEY_COLUMNS, "left_anti")
        )
        pending_df = banded_df.join(oversized.for_join(), TRIE_KEY_COLUMNS, "left_semi")
        oversized_masks = [
            row.mask for row in oversized.rows.select("mask").distinct().collect()
        ]


def _extend_mask(mask: int, num_bands: int) -> list[int]:
    """Split the unset bits of ``mask`` evenly into bands and return ``mask`` extended by each, as signed integers."""
    unset_bits = [
        -(1 << bit) if bit == 63 else 1 << bit
        for bit in range(64)
        if not mask >> bit & 1
    ]
    return [mask + sum(unset_bits[band::num_bands]) for band in range(num_bands)]
