"""Tests for sequence packing: the dominance reduction preserves optimality and every token is packed exactly once."""

from collections import Counter, defaultdict
from functools import cache
from random import Random

import numpy as np
import pytest

from tests.llm.support import make_documents_df, reference_token_ids, edge_case_rows
from tests.support.results import sort_nulls_first, collect_rows
from tidemark.llm.bin_plan import pack_best_fit, fix_dominant_bins, plan_bins
from tidemark.llm.packing import (
    assemble_sequences,
    split_into_pieces,
    assign_pieces_to_sequences,
)
from tidemark.llm.tokenizing import Tokenizer


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file("byte_bpe_50k.json", end_id=0)


def optimal_bin_count(items, capacity):
    @cache
    def min_bins(remaining, residuals):
        if not remaining:
            return len(residuals)
        placements = [
            (*residuals[:i], residual - remaining[0], *residuals[i + 1 :])
            for i, residual in enumerate(residuals)
            if residual >= remaining[0]
        ]
        return min(
            min_bins(remaining[1:], tuple(sorted(placement)))
            for placement in [*placements, (*residuals, capacity - remaining[0])]
        )

    return min_bins(tuple(sorted(items, reverse=True)), ())


def reference_best_fit(items, capacity):
    residuals = []
    for item in sorted(items, reverse=True):
        best_residual = min(
            (residual for residual in residuals if residual >= item), default=capacity
        )
        if best_residual < capacity:
            residuals.remove(best_residual)
        residuals.append(best_residual - item)
    return sorted(residuals)


def test_fix_dominant_bins_preserves_optimal_bin_count():
    rng, seen_item_counts = Random(0), set()
    for _ in range(1500):
        min_size = rng.choice([1, 5, 8])
        items = [
            rng.randint(min_size, rng.choice([14, 20, 30]))
            for _ in range(rng.randint(1, 9))
        ]
        histogram = np.bincount(items, minlength=31)
        fixed_patterns = fix_dominant_bins(histogram)
        remaining_items = np.repeat(np.arange(31), histogram).tolist()
        assert sum(pattern.copies for pattern in fixed_patterns) + optimal_bin_count(
            remaining_items, 30
        ) == optimal_bin_count(items, 30), items
        seen_item_counts |= {
            sum(count for _, count in pattern.contents) for pattern in fixed_patterns
        }
    assert seen_item_counts == {1, 2, 3}


def test_histogram_best_fit_matches_per_item_reference():
    rng = Random(1)
    for _ in range(200):
        items = rng.choices(
            [rng.randint(1, 50) for _ in range(8)], k=rng.randint(1, 120)
        )
        patterns = pack_best_fit(np.bincount(items, minlength=51))
        assert [
            pattern.room for pattern in patterns for _ in range(pattern.copies)
        ] == reference_best_fit(items, 50)


def test_plan_for_billions_of_items_is_compact_and_places_each_item_once():
    rng = Random(2)
    counts = {length: rng.randrange(10**9) + 1 for length in range(1, 513)}
    plan = plan_bins(counts, 512)
    placed_counts = Counter()
    for pattern in plan:
        assert (
            sum(length * count for length, count in pattern.contents)
            == 512 - pattern.room
            <= 512
        )
        for length, count in pattern.contents:
            placed_counts[length] += count * pattern.copies
    assert placed_counts == counts and len(plan) < 4 * 512


def test_item_exceeding_capacity_raises():
    with pytest.raises(ValueError, match="between 1 and 8"):
        plan_bins({9: 1}, 8)


def test_splits_only_oversized_documents_with_remainder_in_first_piece(
    spark, tokenizer
):
    pieces_df = split_into_pieces(
        make_documents_df(spark, [(n, " a" * (n - 1)) for n in (3, 4, 5, 8)]),
        tokenizer,
        capacity=4,
    )
    assert collect_rows(pieces_df.drop("ids")) == [
        (3, 0, 0, 3),
        (4, 0, 0, 4),
        (5, 0, 0, 1),
        (5, 1, 1, 4),
        (8, 0, 0, 4),
        (8, 1, 4, 4),
    ]


def test_edge_case_rows_round_trip_through_packed_sequences(odd_documents, tokenizer):
    layout_df = assign_pieces_to_sequences(
        split_into_pieces(odd_documents, tokenizer, capacity=96), capacity=96
    )
    sequence_rows = assemble_sequences(layout_df).collect()
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4").tolist() for row in sequence_rows
    }
    assert (
        sorted(sequences) == list(range(len(sequences)))
        and max(map(len, sequences.values())) == 96
    )

    expected = []
    actual = []
    next_offsets = defaultdict(int)
    for doc_id, text, *_ in edge_case_rows():
        token_ids = [*reference_token_ids(text), 0]
        piece_ends = range((len(token_ids) - 1) % 96 + 1, len(token_ids) + 1, 96)
        expected += [
            (doc_id, piece, token_ids[max(end - 96, 0) : end])
            for piece, end in enumerate(piece_ends)
        ]
    for row in layout_df.orderBy("offset").collect():
        assert row.offset == next_offsets[row.sequence_id]
        next_offsets[row.sequence_id] += row.length
        actual.append(
            (
                row.doc_id,
                row.piece,
                sequences[row.sequence_id][row.offset : row.offset + row.length],
            )
        )
    assert sort_nulls_first(actual) == sort_nulls_first(expected)


def test_duplicate_rows_fill_complete_sequences(spark, tokenizer):
    layout_df = assign_pieces_to_sequences(
        split_into_pieces(
            make_documents_df(spark, [(None, " a b")] * 300), tokenizer, 30
        ),
        30,
    )
    assert collect_rows(layout_df, "sequence_id", "offset") == [
        (n // 10, n % 10 * 3) for n in range(300)
    ]


def test_empty_input_produces_no_sequences(no_documents, tokenizer):
    assert (
        assign_pieces_to_sequences(split_into_pieces(no_documents, tokenizer)).collect()
        == []
    )
