"""Rank group members by several orderings at once, including groups too large for one task.

Both public functions take ``orderings``, which maps each output column to its sort column. Sorting is ascending with
nulls last, and ties are broken by ``member_col``. Null group keys form a regular group, and duplicate rows count once.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def rank_within_groups(
    df: DataFrame,
    group_cols: Sequence[str],
    member_col: str,
    orderings: Mapping[str, str],
) -> DataFrame:
    """Rank each group's members from 1. Each group is processed by one task, so all must be known to be small."""
    group_window = Window.partitionBy(*group_cols)
    rank_exprs = [
        F.dense_rank()
        .over(group_window.orderBy(F.asc_nulls_last(sort_col), member_col))
        .cast("long")
        .alias(name)
        for name, sort_col in orderings.items()
    ]
    return df.select(*group_cols, member_col, *rank_exprs).distinct()


def rank_within_bucketed_groups(
    df: DataFrame,
    group_cols: Sequence[str],
    member_col: str,
    orderings: Mapping[str, str],
    bucket_id: Column,
) -> DataFrame:
    """Compute the same ranks as :func:`rank_within_groups`, with a separate window partition per bucket of a group.

    ``bucket_id`` must be non-decreasing in ``member_col`` for a bucketed group, and null throughout any other group.
    A member's rank is its rank within its bucket plus an offset: the number of preceding members in other buckets.
    The offsets are added to each bucket as a few marker rows, so the members are shuffled only once.
    """
    members_df = df.select(
        *group_cols, member_col, *orderings.values(), bucket_id.alias("_slice")
    ).distinct()
    bucket_window = Window.partitionBy(*group_cols, "_slice").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )

    def build_rank_expr(name: str) -> Column:
        running_window = bucket_window.orderBy(
            F.asc_nulls_last(orderings[name]), F.asc_nulls_first(member_col)
        )
        offset = F.max(F.when(F.col("_numbering") == name, F.col("_ahead"))).over(
            running_window
        )
        return (
            F.count(member_col).over(running_window) + F.coalesce(offset, F.lit(0))
        ).alias(name)

    with_offsets_df = members_df.unionByName(
        _compute_bucket_offsets(members_df, group_cols, orderings),
        allowMissingColumns=True,
    )
    return with_offsets_df.select(
        *group_cols, member_col, *map(build_rank_expr, orderings)
    ).filter(F.col(member_col).isNotNull())


def _compute_bucket_offsets(
    members_df: DataFrame, group_cols: Sequence[str], orderings: Mapping[str, str]
) -> DataFrame:
    """For each ordering, bucket and sort value, count the preceding members in the group's other buckets."""
    sort_values = F.create_map(
        *[
            expr
            for name, sort_col in orderings.items()
            for expr in (F.lit(name), F.col(sort_col))
        ]
    )
    bucketed_df = members_df.filter("_slice IS NOT NULL").select(
        *group_cols, "_slice", F.explode(sort_values).alias("_numbering", "_value")
    )
    value_counts = bucketed_df.groupBy(
        *group_cols, "_numbering", "_slice", "_value"
    ).count()
    by_value = F.asc_nulls_last("_value")
    group_cumsum = F.sum("count").over(
        Window.partitionBy(*group_cols, "_numbering").orderBy(by_value, "_slice")
    )
    bucket_cumsum = F.sum("count").over(
        Window.partitionBy(*group_cols, "_numbering", "_slice").orderBy(by_value)
    )
    sort_keys = [F.col("_value").alias(sort_col) for sort_col in orderings.values()]
    return value_counts.select(
        *group_cols,
        "_slice",
        "_numbering",
        *sort_keys,
        (group_cumsum - bucket_cumsum).alias("_ahead"),
    )
