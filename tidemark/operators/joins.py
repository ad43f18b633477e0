"""Join helpers for inputs where one side may be very large and heavily skewed."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.lookups import KeySet, broadcast_if_small


def join_aggregated(
    df: DataFrame, aggregated_df: DataFrame, on: str | list[str], how: str
) -> DataFrame:
    """Join ``df`` to a DataFrame just aggregated by the join key, without losing skew join optimization.

    Adaptive query execution splits a skewed partition only when both sides of the join come directly from a
    shuffle. The aggregate is already partitioned by its key, so Spark would add no shuffle for it and
    a hot key in ``df`` would stay in one task. Rewriting the key as an equivalent expression forces
    that shuffle, and costs nothing when the aggregate is small enough to broadcast.
    """
    keys = [on] if isinstance(on, str) else on
    return df.join(
        aggregated_df.withColumns(
            {key: F.expr(f"greatest(`{key}`, `{key}`)") for key in keys}
        ),
        on,
        how,
    )


def join_null_safe(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on null-safe equality, keeping only the left side's key columns."""
    right_aliases = {name: f"_right_{name}" for name in on}
    condition = " AND ".join(
        f"`{name}` <=> `{alias}`" for name, alias in right_aliases.items()
    )
    return left.join(
        right.withColumnsRenamed(right_aliases), F.expr(condition), how
    ).drop(*right_aliases.values())


def flag_members(df: DataFrame, keys: DataFrame, on: str, flag_col: str) -> DataFrame:
    """Add a boolean column for whether the row's key is in ``keys``, which must be distinct. Null keys give false."""
    joined_df = df.join(keys.selectExpr(f"`{on}`", "true AS _member"), on, "left")
    return joined_df.select(*df.columns, F.expr(f"_member IS NOT NULL AS `{flag_col}`"))


def filter_unmatched_keys(df: DataFrame, keys: DataFrame, on: str) -> DataFrame:
    """Return the rows whose key is not null and not in ``keys``."""
    return df.filter(f"`{on}` IS NOT NULL").join(keys, on, "left_anti")


def filter_matched_or_null_keys(df: DataFrame, keys: KeySet, on: str) -> DataFrame:
    """Return the complement of :func:`filter_unmatched_keys`. Rows with a null key bypass any shuffle."""
    if keys.is_small:
        return (
            flag_members(df, keys.named(on), on, "_listed")
            .filter(f"_listed OR `{on}` IS NULL")
            .drop("_listed")
        )
    return df.filter(f"`{on}` IS NULL").unionByName(keys.among(df, on))


def find_missing_rows(
    batch_df: DataFrame,
    batch_count: int,
    target_df: DataFrame,
    identity_cols: Sequence[str],
) -> DataFrame:
    """Return the rows of a materialized batch of ``batch_count`` rows that are not yet in a much larger table.

    ``identity_cols`` identify a row, and the first must be a non-null id. A plain anti join would
    shuffle the whole table. Instead, its scan is pruned to the batch's id range and then semi joined
    to the batch's ids, so only candidate matches are compared.
    """
    id_col = identity_cols[0]
    min_id, max_id = batch_df.agg(F.min(id_col), F.max(id_col)).first()
    in_range_df = target_df.filter(F.col(id_col).between(min_id, max_id)).select(
        *identity_cols
    )
    candidates_df = in_range_df.join(
        broadcast_if_small(batch_df.select(id_col), batch_count), id_col, "left_semi"
    )
    return join_null_safe(batch_df, candidates_df, identity_cols, "left_anti")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null.

    A union followed by a group by replaces a chain of outer joins with one pre-aggregated shuffle.
    """
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
