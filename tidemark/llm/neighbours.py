"""Approximate nearest neighbour search by inner product, using a hierarchical k-means tree.

The tree is fitted on a bounded sample, and every distinct vector is then assigned to a leaf. Leaves are merged or
split into shards of bounded size. Each query traverses the tree in best-bin-first order and is routed to the shards of
the leaves it visits. A task holds one shard in memory at a time and streams the queries against it. Each matched
vector is then expanded to the rows that share it.

The number of leaves to visit is calibrated: a sample of the queries is answered by brute force, and the visit count is
increased until it reaches the target recall. Vectors without cluster structure need many visits.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby, pairwise
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.batches import find_group_bounds, expand_group_indices, slice_by_size
from tidemark.llm.kmeans_tree import KMeansTree
from tidemark.session import checkpoint, create_local_df
from tidemark.tables import INT, columns

MEMBER, QUERY = 0, 1
QUERIES_PER_BLOCK = 256

ROUTES_SCHEMA = (
    "vec_id long, vector array<double>, leaves array<int>, first_shard int, shards int"
)
HITS_SCHEMA = "query_id long, vec_id long, score double, leaf int"


@dataclass(frozen=True)
class Calibration:
    """A leaf visit count and its measured recall against brute-force search."""

    visits: int
    recall: float


@dataclass(frozen=True)
class IndexLayout:
    """The k-means tree, with the vector count and shard range of each non-empty leaf."""

    tree: KMeansTree
    sizes: dict[int, int]
    shards: dict[int, range]

    def matrix(self, vectors: pa.ListArray) -> np.ndarray:
        return _to_matrix(vectors, self.tree.centres.shape[1])

    def visited(self, query: np.ndarray, visits: int, k: int) -> list[int]:
        """Return the best ``visits`` leaves, adding more until they hold ``k`` vectors besides the query's own."""
        leaves, num_vectors = [], 0
        for leaf in filter(self.sizes.__contains__, self.tree.best_leaves_first(query)):
            leaves.append(leaf)
            num_vectors += self.sizes[leaf]
            if len(leaves) >= visits and num_vectors > k:
                break
        return leaves


@dataclass(frozen=True)
class VectorIndex:
    """An index over the valid rows of a DataFrame with ``vec_id`` and ``embedding`` columns.

    ``vectors`` holds each distinct vector with its leaf and shard, keyed by its smallest id. ``rows`` maps every id
    to a digest of its vector.

    Rows are excluded from both the index and the queries if their id or vector is null, or if the vector is zero or
    has a null or non-finite component. Duplicate ids are resolved by keeping the lexicographically smallest vector.
    Shorter vectors are zero-padded. Other columns are ignored, and an empty index or query set returns no neighbours.
    """

    layout: IndexLayout
    vectors: DataFrame
    rows: DataFrame

    @classmethod
    def build(
        cls,
        embeddings: DataFrame,
        sample_size: int = 32_768,
        branching: int = 32,
        leaf_size: int = 96,
        shard_rows: int = 4096,
        seed: int = 0,
    ) -> VectorIndex:
        """Build the index, fitting the tree on up to ``sample_size`` vectors with up to ``leaf_size`` of them per leaf."""
        rows = _clean_embeddings(embeddings).withColumn(
            "digest", F.expr("struct(xxhash64(1, vector), xxhash64(2, vector))")
        )
        deduplicated = rows.groupBy("digest").agg(
            F.min("vec_id").alias("vec_id"), F.first("vector").alias("vector")
        )
        vectors = checkpoint(deduplicated.drop("digest"))
        dimensions = vectors.agg(F.max(F.size("vector"))).first()[0] or 1
        sample = _to_matrix(
            _sample(vectors, sample_size).toArrow()["vector"].combine_chunks(),
            dimensions,
        )
        tree = KMeansTree.fit(
            sample if len(sample) else np.zeros((1, dimensions)),
            branching,
            leaf_size,
            seed,
        )

        def assign_leaves(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield batch.append_column(
                    "leaf",
                    pa.array(tree.leaves_of(_to_matrix(batch["vector"], dimensions))),
                )

        with_leaves = checkpoint(
            vectors.mapInArrow(
                assign_leaves, "vec_id long, vector array<double>, leaf int"
            )
        )
        leaf_sizes = dict(sorted(with_leaves.groupBy("leaf").count().collect()))
        shards = _assign_shards(leaf_sizes, shard_rows)
        shard_lookup = [
            (leaf, shard_range.start, len(shard_range))
            for leaf, shard_range in shards.items()
        ]
        shard_lookup = create_local_df(
            embeddings.sparkSession,
            shard_lookup,
            columns(leaf=INT, first_shard=INT, shards=INT),
        )
        shard_expr = (
            "CAST(first_shard + pmod(xxhash64(vec_id), shards) AS INT) AS shard"
        )
        sharded = with_leaves.join(F.broadcast(shard_lookup), "leaf").selectExpr(
            *with_leaves.columns, shard_expr
        )
        return cls(
            IndexLayout(tree, leaf_sizes, shards),
            sharded,
            rows.select("vec_id", "digest"),
        )

    def calibrate(
        self, queries: DataFrame, k: int, recall: float = 0.95, probes: int = 256
    ) -> Calibration:
        """Increase the visit count until the mean recall, minus two standard errors, reaches ``recall``.

        Recall is measured on a sample of at most ``probes`` queries.
        """
        num_leaves = len(self.layout.sizes)
        sampled_queries = checkpoint(_sample(_clean_embeddings(queries), probes))
        ground_truth_leaves = defaultdict(list)
        for hit in self._nearest(sampled_queries, k, num_leaves).collect():
            ground_truth_leaves[hit.query_id].append(hit.leaf)
        if not ground_truth_leaves:
            return Calibration(num_leaves, 1.0)

        probe_rows = sampled_queries.toArrow()
        visits_needed = []
        probe_vectors = self.layout.matrix(probe_rows["vector"].combine_chunks())
        for query_id, query in zip(probe_rows["vec_id"].to_pylist(), probe_vectors):
            leaf_ranks = {
                leaf: rank
                for rank, leaf in enumerate(
                    self.layout.visited(query, num_leaves, k), 1
                )
            }
            if query_id in ground_truth_leaves:
                visits_needed.append(
                    np.array(
                        [leaf_ranks[leaf] for leaf in ground_truth_leaves[query_id]]
                    )
                )
        visits = 1
        while True:
            recalls = np.array([(needed <= visits).mean() for needed in visits_needed])
            if (
                visits == num_leaves
                or recalls.mean() - 2 * recalls.std() / np.sqrt(len(recalls)) >= recall
            ):
                return Calibration(visits, float(recalls.mean()))
            visits = min(visits + 1 + visits // 16, num_leaves)

    def search(self, queries: DataFrame, k: int, visits: int) -> DataFrame:
        """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` for the top ``k`` inner products found per query.

        The row with the query's own id is excluded. Each query gets ``k`` neighbours, or all rows if there are fewer.
        Scores are exact in double precision, and ties are broken by the smaller id.
        """
        return self._nearest(_clean_embeddings(queries), k, visits).select(
            "query_id", "rank", "vec_id", "score"
        )

    def _nearest(self, queries: DataFrame, k: int, visits: int) -> DataFrame:
        layout = self.layout
        routes = queries.mapInArrow(
            lambda batches: _route_queries(layout, batches, k, visits), ROUTES_SCHEMA
        )
        routed_queries = routes.selectExpr(
            "vec_id",
            "vector",
            "leaves",
            "explode(sequence(first_shard, first_shard + shards - 1)) AS shard",
        )
        combined = self.vectors.withColumn("side", F.lit(MEMBER)).unionByName(
            routed_queries.withColumn("side", F.lit(QUERY)), True
        )
        by_shard = combined.repartition("shard").sortWithinPartitions(
            "shard", "side", "leaf"
        )

        # Keeping k + 1 vectors, and k + 1 rows per vector, is enough even if the query's own row is among them.
        vector_hits = _top_k(
            by_shard.mapInArrow(
                lambda batches: _search_shards(layout, batches, k + 1), HITS_SCHEMA
            ),
            k + 1,
        )
        digest_window = Window.partitionBy("digest").orderBy("vec_id")
        first_rows = self.rows.withColumn(
            "place", F.row_number().over(digest_window)
        ).filter(F.col("place") <= k + 1)
        id_mapping = first_rows.select(
            F.first("vec_id").over(digest_window).alias("filed_as"), "vec_id"
        )
        hits = vector_hits.withColumnRenamed("vec_id", "filed_as").join(
            id_mapping, "filed_as"
        )
        return _top_k(hits.filter("vec_id <> query_id"), k)


def _top_k(hits: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return hits.withColumn("rank", rank).filter(F.col("rank") <= k)


def _clean_embeddings(embeddings: DataFrame) -> DataFrame:
    rows = embeddings.selectExpr(
        "CAST(vec_id AS LONG) AS vec_id", "CAST(embedding AS ARRAY<DOUBLE>) AS vector"
    )
    is_finite = "forall(vector, x -> x IS NOT NULL AND abs(x) < double('inf'))"
    valid_rows = rows.filter(
        f"vec_id IS NOT NULL AND {is_finite} AND exists(vector, x -> x <> 0)"
    )
    return checkpoint(valid_rows.groupBy("vec_id").agg(F.min("vector").alias("vector")))


def _sample(vectors: DataFrame, size: int) -> DataFrame:
    """Sample at most ``size`` rows deterministically by hashing their ids."""
    sample_key = F.pmod(F.xxhash64("vec_id", F.lit(size)), F.lit(2**40)) / 2**40
    return (
        vectors.filter(sample_key < 1.1 * size / max(vectors.count(), 1))
        .orderBy(sample_key, "vec_id")
        .limit(size)
    )


def _to_matrix(vectors: pa.ListArray, dimensions: int) -> np.ndarray:
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), lengths.max(initial=dimensions)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix[:, :dimensions]


def _assign_shards(leaf_sizes: dict[int, int], shard_rows: int) -> dict[int, range]:
    """Map each leaf to a shard range. Adjacent small leaves share a shard, and a large leaf is split across several."""
    leaves = list(leaf_sizes)
    counts = np.array(list(leaf_sizes.values()))
    shards = {}
    next_shard = 0
    for span in slice_by_size(counts, shard_rows):
        shard_range = range(
            next_shard, next_shard + ceil(counts[span].sum() / shard_rows)
        )
        shards |= dict.fromkeys(leaves[span], shard_range)
        next_shard = shard_range.stop
    return shards


def _route_queries(
    layout: IndexLayout, batches: Iterable[pa.RecordBatch], k: int, visits: int
) -> Iterator[pa.RecordBatch]:
    """Emit one row per query and shard range, listing the leaves to visit in that range."""
    for block in _iter_query_blocks(batches):
        routes = defaultdict(list)
        for row_idx, query in enumerate(layout.matrix(block["vector"])):
            for leaf in layout.visited(query, visits, k):
                routes[row_idx, layout.shards[leaf]].append(leaf)
        routed = block.take(pa.array([row_idx for row_idx, _ in routes], pa.int32()))
        routed = routed.append_column(
            "leaves", pa.array(list(routes.values()), pa.list_(pa.int32()))
        )
        routed = routed.append_column(
            "first_shard", pa.array([shards.start for _, shards in routes], pa.int32())
        )
        yield routed.append_column(
            "shards", pa.array([len(shards) for _, shards in routes], pa.int32())
        )


def _iter_query_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), QUERIES_PER_BLOCK):
            yield batch.slice(start, QUERIES_PER_BLOCK)


def _search_shards(
    layout: IndexLayout, batches: Iterable[pa.RecordBatch], k: int
) -> Iterator[pa.RecordBatch]:
    """Run each shard's queries. The input must be sorted so that a shard's indexed vectors precede its queries."""
    chunks = (
        batch[start:end]
        for batch in batches
        for start, end in pairwise(find_group_bounds(batch, ["shard", "side"]))
    )
    shard_cache = {}
    for (shard, side), group in groupby(
        chunks, lambda chunk: (chunk["shard"][0].as_py(), chunk["side"][0].as_py())
    ):
        if side == MEMBER:
            shard_cache = {shard: _Shard(layout, pa.concat_batches(list(group)))}
        elif shard in shard_cache:
            yield from (
                shard_cache[shard].best(block, k) for block in _iter_query_blocks(group)
            )


class _Shard:
    """The indexed vectors of one shard, sorted by leaf."""

    def __init__(self, layout: IndexLayout, rows: pa.RecordBatch):
        self._layout = layout
        self._ids = rows["vec_id"].to_numpy()
        self._leaves = rows["leaf"].to_numpy()
        self._vectors = layout.matrix(rows["vector"])
        self._longest = np.linalg.norm(self._vectors, axis=1).max()
        self._leaf_bounds = find_group_bounds(rows, ["leaf"])

    def best(self, block: pa.RecordBatch, k: int) -> pa.RecordBatch:
        """Return the top ``k`` vectors for each query, searching only the leaves it visits."""
        query_ids = block["vec_id"].to_numpy()
        queries = self._layout.matrix(block["vector"])
        visit_query_idx, _ = expand_group_indices(
            block["leaves"].value_lengths().to_numpy()
        )
        visited_leaves = block["leaves"].flatten().to_numpy()
        scores = np.full((len(block), len(self._ids)), -np.inf)
        for start, end in pairwise(self._leaf_bounds):
            leaf_query_idx = visit_query_idx[visited_leaves == self._leaves[start]]
            scores[leaf_query_idx, start:end] = (
                queries[leaf_query_idx] @ self._vectors[start:end].T
            )

        # Matrix multiplication may round equal vectors differently, so rescore every candidate near or above the
        # cutoff using a fixed summation order.
        kth = max(len(self._ids) - k, 0)
        cutoff = np.partition(scores, kth, axis=1)[
            :, kth
        ] - 1e-10 * self._longest * np.linalg.norm(queries, axis=1)
        query_idx, vector_idx = np.nonzero(
            (scores >= cutoff[:, None]) & (scores > -np.inf)
        )
        exact_scores = sum(
            left[query_idx] * right[vector_idx]
            for left, right in zip(queries.T, self._vectors.T)
        )
        order = np.lexsort((self._ids[vector_idx], -exact_scores, query_idx))
        order = order[expand_group_indices(np.bincount(query_idx))[1] < k]
        hit_columns = [
            query_ids[query_idx[order]],
            self._ids[vector_idx[order]],
            exact_scores[order],
            self._leaves[vector_idx[order]],
        ]
        return pa.record_batch(
            hit_columns, names=["query_id", "vec_id", "score", "leaf"]
        )
