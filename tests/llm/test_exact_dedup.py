"""Tests for exact deduplication: the digest index persists across runs and is not shuffled when joined."""

import re
from collections import defaultdict
from hashlib import sha256

import pyarrow.parquet as pq
import pytest

from tests.llm.support import make_documents_df, nulls_last, edge_case_rows
from tests.support.results import sort_nulls_first, collect_rows, collect_values
from tidemark.llm.exact_dedup import DigestIndex, deduplicate, text_digest


@pytest.mark.parametrize("instalments", [1, 3])
def test_keeps_one_row_with_smallest_id_per_text(
    spark, odd_documents, tmp_path, instalments
):
    ids_by_digest = defaultdict(list)
    for doc_id, text, *_ in sorted(
        edge_case_rows(), key=lambda row: nulls_last(row[0])
    ):
        ids_by_digest[
            sha256(re.sub(r"[\x20\x09-\x0D]+", " ", text or "").encode()).digest()
        ].append(doc_id)
    expected = [
        (doc_id, ids[0], len(ids), i == 0, digest)
        for digest, ids in ids_by_digest.items()
        for i, doc_id in enumerate(ids)
    ]

    index = DigestIndex(spark, str(tmp_path))
    assert collect_rows(
        deduplicate(odd_documents, index, instalments)
    ) == sort_nulls_first(expected)
    assert index.entries().count() == len(ids_by_digest)


def test_deduplicates_across_runs_and_reruns_are_idempotent(spark, tmp_path):
    index_path = str(tmp_path / "the team's index")
    deduplicate(
        make_documents_df(spark, [(5, "a b"), (6, "A b")]),
        DigestIndex(spark, index_path, buckets=3),
    )
    for _ in range(2):
        session = spark.newSession()
        new_docs = make_documents_df(
            session, [(1, "a\t\n b"), (7, " a b"), (8, "\ra b")]
        )
        assert collect_rows(
            deduplicate(new_docs, DigestIndex(session, index_path)).drop("digest")
        ) == [(1, 5, 1, False), (7, 7, 2, True), (8, 7, 2, False)]
    assert collect_values(DigestIndex(spark, index_path).entries(), "keep_id") == [
        5,
        6,
        7,
    ]
    assert not [
        table for table in spark.catalog.listTables() if "digests" in table.name
    ]
    with pytest.raises(ValueError, match="3 buckets"):
        DigestIndex(spark, index_path, buckets=4)


def test_index_is_bucketed_and_sorted_and_join_shuffles_only_new_data(
    spark, tmp_path, capsys
):
    docs = make_documents_df(spark, [(n, str(n)) for n in range(200)])
    index = DigestIndex(spark, str(tmp_path), buckets=4)
    deduplicate(docs, index)
    digests_per_file = [
        pq.read_table(file)["digest"].to_pylist() for file in tmp_path.glob("*.parquet")
    ]
    assert len(digests_per_file) == 4 and all(
        digests == sorted(digests) for digests in digests_per_file
    )

    index.join(docs.select(text_digest()), "left_anti").explain()
    plan = capsys.readouterr().out
    assert re.search(r"SortMergeJoin .*LeftAnti", plan) and "Bucketed: true" in plan
    assert plan.count("Exchange hashpartitioning") == 1 and not re.search(
        "Python|Arrow|Pandas", plan
    )


def test_compaction_preserves_entries_and_writes_one_sorted_file_per_bucket(
    spark, tmp_path
):
    index = DigestIndex(spark, str(tmp_path / "grown"), buckets=2)
    deduplicate(
        make_documents_df(spark, [(n or None, str(n)) for n in range(200)]),
        index,
        instalments=3,
    )
    for dir_name, num_buckets in (("same", None), ("wider", 5), ("wider", 5)):
        compacted_index = index.compacted(str(tmp_path / dir_name), num_buckets)
        digests_per_file = [
            pq.read_table(file)["digest"].to_pylist()
            for file in tmp_path.glob(f"{dir_name}/*.parquet")
        ]
        assert len(digests_per_file) == (num_buckets or 2) and all(
            digests == sorted(digests) for digests in digests_per_file
        )
        assert collect_rows(compacted_index.entries()) == collect_rows(index.entries())

    assert len(list(tmp_path.glob("grown/*.parquet"))) == 6
    result_df = deduplicate(
        make_documents_df(spark, [(300, "0"), (301, "7"), (302, "new")]),
        compacted_index,
    )
    assert collect_rows(result_df, "doc_id", "keep_id", "kept") == [
        (300, None, False),
        (301, 7, False),
        (302, 302, True),
    ]


def test_empty_input_leaves_index_empty(spark, no_documents, tmp_path):
    index = DigestIndex(spark, str(tmp_path / "index"))
    assert deduplicate(no_documents, index, instalments=2).collect() == []
    assert index.compacted(str(tmp_path / "copy")).entries().isEmpty()
