"""Salted many-to-many joins for keys whose output is far larger than their input.

Adaptive query execution (AQE) detects skew from a partition's input size. It misses a key with a few thousand rows on
each side, so one task writes millions of pairs. Such keys are salted on a two-dimensional grid: each left row is
replicated across one grid row and each right row across one grid column, so every pair is joined in exactly one cell.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.limits import JOIN_PAIRS
from tidemark.operators.joins import union_all
from tidemark.operators.lookups import Lookup, materialize_lookup


def join_many_to_many(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    salt_grids: Lookup | None = None,
) -> DataFrame:
    """Inner join two DataFrames, spreading the output of each skewed key across many tasks.

    The salt is a hash of the row's values, so a retried task assigns rows to the same cells. The result does not
    depend on ``salt_grids``, so callers can compute them from inputs that are cheaper to count.
    """
    salt_grids = salt_grids or compute_salt_grids(left, right, on)
    if not salt_grids.count:
        return left.join(right, list(on))
    num_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted_keys = [*on, "_row", "_column"]

    def add_salt(df: DataFrame, hash_col: str, explode_col: str) -> DataFrame:
        with_grid_df = df.join(salt_grids.for_join(), list(on), "left").fillna(
            1, ["_rows", "_columns"]
        )
        salted_df = with_grid_df.withColumn(
            hash_col, F.pmod(F.xxhash64(*df.columns), F.col(f"{hash_col}s"))
        )
        replicated_df = salted_df.withColumn(
            explode_col, F.explode(F.sequence(F.lit(0), F.col(f"{explode_col}s") - 1))
        )
        # Set the partition count explicitly, or AQE would coalesce the cells because their input is so small.
        return replicated_df.drop("_rows", "_columns").repartition(
            num_partitions, *salted_keys
        )

    return (
        add_salt(left, "_row", "_column")
        .join(add_salt(right, "_column", "_row"), salted_keys)
        .drop("_row", "_column")
    )


def compute_salt_grids(left: DataFrame, right: DataFrame, on: Sequence[str]) -> Lookup:
    """Return the keys that produce too many pairs for one task, with their grid size in ``_rows`` and ``_columns``.

    Cells are as close to square as the two sides allow, which minimizes row replication.
    """
    max_pairs = JOIN_PAIRS.value(left.sparkSession)
    keys_df = union_all(
        [
            left.select(*on, F.lit(True).alias("_left")),
            right.select(*on, F.lit(True).alias("_right")),
        ]
    )
    count_exprs = (F.count(side).alias(side) for side in ("_left", "_right"))
    key_counts = keys_df.dropna(subset=list(on)).groupBy(*on).agg(*count_exprs)
    num_cells = F.ceil(F.col("_left") / max_pairs * F.col("_right"))
    grid_rows = F.least(num_cells, F.ceil(F.col("_left") / max_pairs**0.5))
    grids_df = key_counts.filter(num_cells > 1).select(
        *on, grid_rows.alias("_rows"), F.ceil(num_cells / grid_rows).alias("_columns")
    )
    return materialize_lookup(grids_df)
