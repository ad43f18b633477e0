"""End-to-end tests for the corpus pipeline, covering each stage's output, edge cases and empty input."""

from collections import Counter
from itertools import pairwise
from random import Random
from zlib import crc32

import pytest

import corpus_pipeline
from tests.llm.support import make_documents_df, reference_token_ids, random_text
from tests.support.results import collect_rows, collect_values
from tidemark.llm.corpus import materialize_to_parquet

LAYOUT_COLUMNS = [
    "doc_id",
    "piece",
    "start",
    "length",
    "ids_crc32",
    "sequence_id",
    "offset",
]


def collect_stage_results(spark, docs):
    results = []
    for name, stage in corpus_pipeline.STAGES:
        results.append(
            materialize_to_parquet(
                stage(spark, results[-1] if results else docs, ""), name
            )
        )
    assert [result.dtypes for result in results[:-1]] == [docs.dtypes] * 4 and results[
        -1
    ].columns == LAYOUT_COLUMNS
    return results


def test_each_stage_applies_expected_changes_and_preserves_clean_documents(spark):
    rng = Random(0)
    lang_source_pairs = [("aa", "a"), ("bb", "b"), ("aa", "c")] * 10
    clean_rows = [
        (doc_id, "\n".join(random_text(rng, 50, pair[0]) for _ in range(2)), *pair)
        for doc_id, pair in enumerate(lang_source_pairs)
    ]
    unique_line = random_text(rng, 30)
    repetitive_text = "the ing wh " * 300
    dirty_rows = [
        (100, "12 34", "aa", "a"),
        (101, clean_rows[0][1], "aa", "a"),
        (102, f"{unique_line}\n{clean_rows[3][1]} extra", "aa", "a"),
        (103, f"{repetitive_text} ly", "aa", "b"),
        (104, f"{repetitive_text} sh", "aa", "b"),
    ]
    lang_filtered_df, line_deduped_df, doc_deduped_df, mixed_df, packed_df = (
        collect_stage_results(spark, make_documents_df(spark, clean_rows + dirty_rows))
    )

    assert collect_values(lang_filtered_df, "doc_id") == [
        *range(30),
        101,
        102,
        103,
        104,
    ]
    expected_texts = {row[0]: row[1] for row in clean_rows + dirty_rows[3:]} | {
        102: unique_line
    }
    assert collect_rows(line_deduped_df, "doc_id", "text", "n_chars") == sorted(
        (doc_id, text, len(text)) for doc_id, text in expected_texts.items()
    )
    assert collect_values(doc_deduped_df, "doc_id") == [*range(30), 102, 103]

    copy_counts = Counter(collect_values(mixed_df, "doc_id"))
    assert max(copy_counts.values()) > 1 and len(copy_counts) < 32
    token_counts = dict(collect_rows(packed_df.groupBy("doc_id").sum("length")))
    assert token_counts == {
        doc_id: count * (len(reference_token_ids(expected_texts[doc_id])) + 1)
        for doc_id, count in copy_counts.items()
    }


@pytest.mark.parametrize(
    ("table", "is_empty"), [("odd_documents", False), ("no_documents", True)]
)
def test_all_stages_handle_edge_case_and_empty_input(spark, request, table, is_empty):
    assert (
        collect_stage_results(spark, request.getfixturevalue(table))[-1].isEmpty()
        == is_empty
    )


def test_line_dedup_stage_keeps_originally_empty_texts(spark, odd_documents):
    result_df = corpus_pipeline.deduplicate_lines(spark, odd_documents, "").filter(
        "doc_id IN (1, 2)"
    )
    assert collect_rows(result_df, "doc_id", "text", "removed") == [
        (1, None, "removed"),
        (2, "", "removed"),
    ]


@pytest.fixture(scope="module")
def sample_layout(spark, sample_tables):
    return corpus_pipeline.run(spark, sample_tables)


def test_packed_token_count_is_close_to_corpus_token_count(
    sample_layout, sample_documents
):
    packed_token_count = sum(collect_values(sample_layout, "length"))
    assert (
        0.6
        < packed_token_count
        / sum(len(reference_token_ids(row.text)) for row in sample_documents)
        < 1.05
    )


def test_training_sequences_match_packing_layout(spark, sample_tables, sample_layout):
    pieces = [
        (
            row.sequence_id,
            start,
            doc_id,
            end - start,
            crc32(row.ids[4 * start : 4 * end]),
        )
        for row in corpus_pipeline.training_sequences(spark, sample_tables).collect()
        for doc_id, (start, end) in zip(
            row.doc_ids, pairwise([*row.offsets, len(row.ids) // 4]), strict=True
        )
    ]
    assert sorted(pieces) == collect_rows(
        sample_layout, "sequence_id", "offset", "doc_id", "length", "ids_crc32"
    )
