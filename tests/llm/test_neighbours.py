"""Tests for k-means tree nearest-neighbour search, checked against brute force."""

import numpy as np
import pytest
from pyspark.sql.types import ArrayType

from tests.llm.brute_force import brute_force_knn
from tests.llm.support import with_conflicting_columns
from tests.support.results import collect_rows, collect_values
from tidemark.llm.kmeans_tree import KMeansTree
from tidemark.llm.neighbours import VectorIndex
from tidemark.session import create_local_df
from tidemark.tables import DOUBLE, LONG, columns

EMBEDDINGS_SCHEMA = columns(vec_id=LONG, embedding=ArrayType(DOUBLE))


def make_embeddings_df(spark, rows):
    return create_local_df(spark, rows, EMBEDDINGS_SCHEMA).repartition(2)


def make_clustered_vectors(num_vectors):
    rng = np.random.default_rng(0)
    centroids = rng.normal(size=(40, 16))
    points = centroids[rng.integers(40, size=num_vectors)] + rng.normal(
        0, 0.3, (num_vectors, 16)
    )
    return points * rng.uniform(0.8, 1.2, (num_vectors, 1))


def test_traversal_visits_every_leaf_once():
    vectors = make_clustered_vectors(2000)
    tree = KMeansTree.fit(vectors, branching=4, leaf_size=30, seed=0)
    leaves = [node for node, children in enumerate(tree.children) if not children]
    assert sorted(tree.best_leaves_first(vectors[0])) == leaves
    assert len(leaves) > 64 and set(tree.leaves_of(vectors)) <= set(leaves)


def test_calibrated_search_meets_recall_on_held_out_queries_with_few_leaf_visits(spark):
    vectors = make_clustered_vectors(4000)
    embeddings_df = make_embeddings_df(spark, enumerate(vectors.tolist()))
    index = VectorIndex.build(
        embeddings_df, sample_size=1500, branching=8, leaf_size=20, shard_rows=500
    )
    calibration = index.calibrate(
        embeddings_df.filter("vec_id % 20 = 1"), k=10, probes=100
    )

    actual = collect_rows(
        index.search(embeddings_df.filter("vec_id % 20 = 0"), 10, calibration.visits),
        "query_id",
        "vec_id",
    )
    expected = [
        (query_id, vec_id)
        for query_id, _, vec_id, _ in brute_force_knn(vectors, range(0, 4000, 20), 10)
    ]
    assert (
        sum(index.layout.sizes.values()) == 4000
        and calibration.visits < len(index.layout.sizes) / 4
    )
    assert len(actual) == len(expected) and len(
        set(actual) & set(expected)
    ) >= 0.93 * len(expected)
    assert calibration.recall >= 0.95


def test_deduplicates_vectors_shards_skewed_leaves_and_breaks_ties_by_smallest_id(
    spark,
):
    vectors = np.round(make_clustered_vectors(900))
    vectors[::3] = 2 * vectors[0]
    embeddings_df = make_embeddings_df(spark, enumerate(vectors.tolist()))
    index = VectorIndex.build(
        embeddings_df, sample_size=30, leaf_size=20, shard_rows=50
    )

    assert sum(index.layout.sizes.values()) <= 601 and index.rows.count() == 900
    assert (
        max(collect_values(index.vectors.groupBy("shard").count(), "count"))
        < 75
        < max(index.layout.sizes.values())
    )
    exhaustive_df = index.search(
        embeddings_df.filter("vec_id < 30"), 7, visits=len(index.layout.sizes)
    )
    assert collect_rows(exhaustive_df) == brute_force_knn(vectors, range(30), 7)

    single_visit_df = index.search(embeddings_df.filter("vec_id < 30"), 400, visits=1)
    assert (
        collect_values(single_visit_df.groupBy("query_id").count(), "count")
        == [400] * 30
    )


def test_ignores_invalid_vectors_but_includes_short_and_duplicate_ones(spark):
    nan, inf = float("nan"), float("inf")
    invalid_vectors = [None, [], [0.0, -0.0], [1.0, None], [nan, 1.0], [1.0, -inf]]
    rows = [
        (1, [1.0, 2.0]),
        (1, [1.0, 2.0]),
        (2, [3.0]),
        (3, [-1.0, 1.0]),
        (3, [5.0, 5.0]),
        (None, [9.0, 9.0]),
    ]
    embeddings_df = with_conflicting_columns(
        make_embeddings_df(spark, [*rows, *enumerate(invalid_vectors, 10)])
    )
    index = VectorIndex.build(embeddings_df)
    assert collect_rows(
        index.search(embeddings_df, 20, index.calibrate(embeddings_df, 20).visits)
    ) == [
        (1, 1, 2, 3.0),
        (1, 2, 3, 1.0),
        (2, 1, 1, 3.0),
        (2, 2, 3, -3.0),
        (3, 1, 1, 1.0),
        (3, 2, 2, -3.0),
    ]


@pytest.mark.parametrize(
    ("members", "queries"),
    [([], []), ([], [(1, [1.0, 2.0])]), ([(1, [1.0])], [(1, [1.0])])],
)
def test_search_without_candidates_returns_no_rows(spark, members, queries):
    index = VectorIndex.build(make_embeddings_df(spark, members))
    queries = make_embeddings_df(spark, queries)
    assert index.search(queries, 5, index.calibrate(queries, 5).visits).collect() == []
