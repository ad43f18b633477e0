"""Test SimHash fingerprints, the trie join and near-duplicate grouping against brute-force references."""

from itertools import combinations
from random import Random

import numpy as np
import pytest

from tests.llm.brute_force import (
    connected_components,
    plain_fingerprint,
    signed,
    within,
)
from tests.llm.support import (
    make_documents_df,
    nulls_last,
    edge_case_rows,
    random_text,
    with_conflicting_columns,
)
from tests.support.results import sort_nulls_first, collect_rows, collect_values
from tidemark.llm import bit_trie
from tidemark.llm.simhash import (
    drop_near_duplicates,
    fingerprint,
    fingerprint_components,
    near_duplicate_groups,
)
from tidemark.session import create_local_df
from tidemark.tables import LONG, columns


def make_edge_case_fingerprints(seed):
    """Generate isolated fingerprints, a long chain of neighbours, and a dense cluster that varies in only a few bits."""
    random = Random(seed)
    values = {0, 2**64 - 1, *(random.getrandbits(64) for _ in range(100))}
    chain_value = 0
    centre = random.getrandbits(64)
    for _ in range(120):
        chain_value ^= sum(
            1 << bit
            for bit in random.sample(range(64), random.choice([1, 2, 3, 3, 3, 3, 4]))
        )
        values.add(chain_value)
    varying_bits = [0, 63, *random.sample(range(1, 63), 22)]
    return sorted(
        values
        | {
            centre ^ sum(1 << bit for bit in random.sample(varying_bits, n % 7))
            for n in range(400)
        }
    )


def test_fingerprint_is_bitwise_majority_of_shingle_hashes():
    texts = [
        *(row[1] for row in edge_case_rows() if row[0] != 5),
        "One two",
        "a b c d",
        "a b a b a b a",
        "É é",
    ]
    assert [fingerprint((text or "").encode(), 3) for text in texts] == list(
        map(plain_fingerprint, texts)
    )
    assert fingerprint(b"a " * 200_000, 3) == plain_fingerprint("a a a")


@pytest.mark.parametrize("distance", [0, 1, 3, 7])
def test_trie_join_finds_exactly_the_pairs_within_hamming_distance_per_group(
    distance, monkeypatch
):
    monkeypatch.setattr(bit_trie, "PAIRS_AT_ONCE", 500)
    groups = [make_edge_case_fingerprints(1), [5], make_edge_case_fingerprints(1)[::2]]
    values = [value for group in groups for value in group]
    offsets = np.cumsum([0, *map(len, groups)])

    pair_batches = bit_trie.BitTries(np.array(values, np.uint64), offsets).close_pairs(
        distance
    )
    actual = [
        tuple(sorted(pair))
        for a, b in pair_batches
        for pair in zip(a.tolist(), b.tolist())
    ]
    candidate_pairs = [
        pair
        for start, end in zip(offsets, offsets[1:])
        for pair in combinations(range(start, end), 2)
    ]
    assert sorted(actual) == [
        (a, b) for a, b in candidate_pairs if within(distance)(values[a], values[b])
    ]


@pytest.mark.parametrize(
    "trie_size", [40, 20_000], ids=["crowded tries", "roomy tries"]
)
def test_components_are_transitive_regardless_of_trie_partitioning(spark, trie_size):
    values = list(map(signed, make_edge_case_fingerprints(2)))
    df = create_local_df(
        spark, [(value,) for value in values * 2], columns(fingerprint=LONG)
    )
    expected = [
        (value, min(group))
        for value, group in connected_components(values, within(3)).items()
        if value != min(group)
    ]
    assert collect_rows(fingerprint_components(df, 3, trie_size)) == sorted(expected)


def test_near_duplicates_and_edge_case_rows_are_grouped_and_deduplicated(spark):
    random = Random(3)
    original = random_text(random, 600)
    rows = edge_case_rows() + [
        (n, f"{original} {random_text(random, n % 4)}") for n in range(100, 130)
    ]
    docs_df = with_conflicting_columns(make_documents_df(spark, rows))

    fingerprints = [(row[0], plain_fingerprint(row[1])) for row in rows]
    groups = connected_components({value for _, value in fingerprints}, within(3))
    min_id_by_group = {
        group: min(
            (doc_id for doc_id, value in fingerprints if value in group), key=nulls_last
        )
        for group in groups.values()
    }
    assert max(map(len, min_id_by_group)) > 1
    assert collect_rows(near_duplicate_groups(docs_df)) == sort_nulls_first(
        (doc_id, value, min_id_by_group[groups[value]])
        for doc_id, value in fingerprints
    )

    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert sorted(collect_values(deduplicated_df, "doc_id"), key=nulls_last) == sorted(
        min_id_by_group.values(), key=nulls_last
    )


def test_empty_input_returns_no_groups(no_documents):
    assert near_duplicate_groups(no_documents).collect() == []


def test_drop_near_duplicates_shuffles_text_once(spark_at_scale, sample_tables, capsys):
    drop_near_duplicates(
        spark_at_scale.read.parquet(f"{sample_tables}/documents.parquet")
    ).explain()
    assert capsys.readouterr().out.count("Exchange hashpartitioning") == 3
