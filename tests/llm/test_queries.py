"""Test the queries on the sample corpus against SQL, brute-force references and held-out labels."""

from collections import Counter
from fractions import Fraction
from zlib import crc32

import duckdb
import numpy as np
import pytest

from tests.llm.brute_force import (
    brute_force_line_dedup,
    brute_force_knn,
    connected_components,
    plain_fingerprint,
    within,
)
from tests.llm.support import reference_token_ids
from tests.support.results import sort_nulls_first, collect_rows
from tidemark.llm import queries, queries_sql


def checksum(ids):
    return crc32(np.array(ids, "<u4").tobytes())


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.exact_copies, queries_sql.EXACT_DUPLICATES),
        (queries.license_report, queries_sql.COMMON_NOTICE_POSITIONS),
        (queries.source_mix, queries_sql.SOURCE_SIZES),
    ],
    ids=["exact copies", "licences", "source sizes"],
)
def test_query_columns_match_reference_sql(spark, data_folder, query, sql):
    folder = data_folder / "sf0.01"
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{folder}/documents.parquet'"
        )
        result = connection.execute(sql)
        column_names = [column[0] for column in result.description]
        expected = result.fetchall()
    assert collect_rows(query(spark, str(folder)), *column_names) == sort_nulls_first(
        expected
    )


def test_source_mix_is_within_tolerance_of_targets(spark, data_folder):
    rows = queries.source_mix(spark, str(data_folder / "sf0.01")).collect()
    targets = {row.source: row.target for row in rows}
    sampled_by_source = Counter()
    for row in rows:
        assert 0 <= row.taken <= 3 * row.size
        sampled_by_source[row.source] += row.taken
    assert sum(targets.values()) == pytest.approx(sum(row.size for row in rows))
    assert sampled_by_source == pytest.approx(targets, rel=0.02)


def test_language_prediction_accuracy_on_held_out_documents(spark, data_folder):
    folder = str(data_folder / "sf0.01")
    rows = (
        queries.predicted_languages(spark, folder)
        .join(queries.read_documents(spark, folder), "doc_id")
        .collect()
    )
    assert all(
        row.held_out == (crc32(str(row.doc_id).encode()) % 4 == 2) for row in rows
    )
    assert np.mean([row.lang_pred == row.lang for row in rows if row.held_out]) > 0.95


def test_nearest_neighbour_recall_is_at_least_90_percent(spark, data_folder):
    folder = str(data_folder / "sf0.1")
    vectors = np.array(
        [
            row.embedding
            for row in sorted(
                spark.read.parquet(f"{folder}/embeddings.parquet").collect()
            )
        ]
    )
    expected = {
        (query_id, vec_id, score)
        for query_id, _, vec_id, score in brute_force_knn(
            vectors, range(0, len(vectors), 20), 20
        )
    }
    actual = collect_rows(
        queries.nearest_embeddings(spark, folder), "query_id", "vec_id", "score"
    )
    assert len(actual) == len(expected) and len(
        expected.intersection(actual)
    ) >= 0.9 * len(expected)


def test_simhash_groups_match_brute_force(spark, sample_tables, sample_documents):
    fingerprints = {row.doc_id: plain_fingerprint(row.text) for row in sample_documents}
    groups = connected_components(
        fingerprints, lambda a, b: within(3)(fingerprints[a], fingerprints[b])
    )
    expected = [
        (doc_id, f"{value % 2**64:016x}", min(groups[doc_id]))
        for doc_id, value in fingerprints.items()
    ]
    assert collect_rows(queries.simhash_groups(spark, sample_tables)) == expected


def test_sequence_packing_preserves_token_ids_with_little_padding(
    spark, sample_tables, sample_documents
):
    ids_by_doc = {
        row.doc_id: [*reference_token_ids(row.text), 0] for row in sample_documents
    }
    chunks = queries.packed_pieces(spark, sample_tables).collect()
    total_tokens = sum(map(len, ids_by_doc.values()))
    assert sum(row.length for row in chunks) == total_tokens
    assert all(
        row.ids_crc32
        == checksum(ids_by_doc[row.doc_id][row.start : row.start + row.length])
        for row in chunks
    )
    assert len({row.sequence_id for row in chunks}) <= total_tokens / 2048 + 2


def test_stored_token_ids_match_reference_tokenizer(
    spark, sample_tables, sample_documents
):
    expected, offset = [], 0
    for row in sample_documents:
        ids = [*reference_token_ids(row.text), 2]
        expected.append((row.doc_id, offset, len(ids), checksum(ids)))
        offset += len(ids)
    assert collect_rows(queries.stored_token_ids(spark, sample_tables)) == expected


def test_deduplicated_lines_match_brute_force(spark, sample_tables, sample_documents):
    expected = brute_force_line_dedup(sample_documents, Fraction(4, 5))
    assert collect_rows(queries.deduplicated_lines(spark, sample_tables)) == expected
