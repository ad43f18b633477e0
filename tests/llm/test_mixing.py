"""Tests for source mixing: the cube method preserves inclusion probabilities and meets word and document targets."""

from collections import defaultdict
from random import Random

import numpy as np
import pytest

from tests.llm.support import make_documents_df, edge_case_rows, split_words
from tests.support.results import collect_rows
from tidemark.llm.cube import (
    LANDING_UNITS,
    run_ordered_flight_phase,
    run_flight_phase,
    run_landing_phase,
)
from tidemark.llm.mixing import apply_mix, cycled_weights, named_weights, plan_mix


def make_totals_matrix(sizes):
    return np.column_stack([np.ones(len(sizes)), sizes])


def test_flight_phase_preserves_totals_and_expected_inclusion_probabilities():
    rng = np.random.default_rng(0)
    probs = rng.uniform(0.1, 0.9, 30)
    totals = make_totals_matrix(rng.choice([0, 5, 5, 5, 40, 300], 30))
    trials = np.array(
        [
            run_ordered_flight_phase(
                run_flight_phase(probs, totals, 12, rng), totals, LANDING_UNITS, rng
            )
            for _ in range(1000)
        ]
    )

    assert np.allclose(trials @ totals, probs @ totals)
    assert ((trials > 0) & (trials < 1)).sum(axis=1).max() <= LANDING_UNITS
    assert np.abs(trials.mean(axis=0) - probs).max() < 0.06


def test_sample_stays_balanced_with_outlier_document_size():
    for seed in range(20):
        rng = np.random.default_rng(seed)
        probs = np.full(100, 0.5)
        totals = make_totals_matrix([3000, *rng.integers(1, 600, 99)])
        doc_count_error, word_count_error = (
            run_landing_phase(
                run_ordered_flight_phase(probs, totals, LANDING_UNITS, rng), totals
            )
            - probs
        ) @ totals
        assert abs(doc_count_error) <= 1 and abs(word_count_error) < 100


def test_targets_are_capped_and_excess_is_redistributed_by_weight(spark):
    source_sizes = {"B": 10, "a": 100, "é": 1000, None: 490}
    docs = make_documents_df(
        spark,
        [
            (doc_id, "w " * size, None, source)
            for doc_id, (source, size) in enumerate(source_sizes.items())
        ],
    )
    plan_df = plan_mix(docs, cycled_weights(5, 2, 1))
    targets = dict(collect_rows(plan_df, "source", "target"))
    assert targets == pytest.approx(
        {"B": 30, "a": 300, "é": 1270 / 6, None: 5 * 1270 / 6}
    )


def test_multi_block_source_is_balanced_and_independent_of_partitioning(spark):
    rng = Random(1)
    rows = [
        (n, "w " * int(rng.lognormvariate(3, 1)), None, "hot" if n % 8 else "cold")
        for n in range(4000)
    ]
    weights = named_weights({"hot": 2, "cold": 1, "absent": 9})
    plan, repartitioned_plan = (
        plan_mix(
            make_documents_df(spark, rows, num_partitions), weights, block_rows=64
        ).collect()
        for num_partitions in (1, 5)
    )
    assert sorted(plan) == sorted(repartitioned_plan)

    rows_by_source = defaultdict(list)
    for row in plan:
        rows_by_source[row.source].append(row)
    assert len(plan) == len(rows) and rows_by_source["hot"][0].target == pytest.approx(
        2 * rows_by_source["cold"][0].target
    )
    for source_rows in rows_by_source.values():
        sampling_rate = source_rows[0].target / source_rows[0].source_size
        assert {row.copies for row in source_rows} == {
            int(sampling_rate),
            int(sampling_rate) + 1,
        }
        assert sum(row.copies for row in source_rows) == pytest.approx(
            sampling_rate * len(source_rows), abs=1.001
        )
        assert sum(row.copies * row.size for row in source_rows) == pytest.approx(
            source_rows[0].target, rel=0.005
        )


def test_edge_case_rows_are_planned_once_and_keep_all_columns(odd_documents):
    plan_df = plan_mix(
        odd_documents,
        named_weights({None: 1, "books": 0}, others=1),
        share=10,
        max_repeats=2,
    )
    plan_rows = plan_df.collect()
    assert (
        sum(row.rows for row in plan_rows)
        == len(edge_case_rows())
        == len(plan_rows) + 1
    )
    assert sum(row.size * row.rows for row in plan_rows) == sum(
        len(split_words(row[1])) for row in edge_case_rows()
    )

    mixed_df = apply_mix(odd_documents, plan_df)
    eligible_df = odd_documents.filter("source IS NULL OR source NOT IN ('books', '')")
    assert mixed_df.schema == odd_documents.schema
    assert collect_rows(mixed_df.drop("tags")) == collect_rows(
        eligible_df.union(eligible_df).drop("tags")
    )


def test_empty_input_returns_empty_mix(no_documents):
    assert (
        apply_mix(no_documents, plan_mix(no_documents, cycled_weights(1))).collect()
        == []
    )


def test_negative_weight_raises():
    with pytest.raises(ValueError, match="negative"):
        named_weights({"web": -1})
