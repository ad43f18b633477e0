"""Deduplication, upsert and change detection helpers for keyed tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(
    df: DataFrame, key: Sequence[str | Column], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row for each key according to ``order_by``, treating null as the lowest value.

    Spark plans this as a window group limit on both sides of the shuffle, so each input partition shuffles at
    most one row per key, however many it contains.
    """
    latest_first_window = Window.partitionBy(*key).orderBy(
        *[F.desc_nulls_last(name) for name in order_by]
    )
    return (
        df.withColumn("_rank", F.row_number().over(latest_first_window))
        .filter("_rank = 1")
        .drop("_rank")
    )


def last_write_wins(df: DataFrame, key: str, order_by: Sequence[str]) -> DataFrame:
    """Deduplicate as if upserting the rows one by one, sorted by ``order_by``, which must differ for distinct rows.

    Null keys never conflict, so every distinct row with a null key is kept.
    """
    null_key_group = F.when(F.col(key).isNull(), F.struct(*order_by))
    return latest_per_key(df, [key, null_key_group], order_by)


def fill_missing_columns_from_target(
    batch_df: DataFrame, target_df: DataFrame, key: str
) -> DataFrame:
    """Add the target columns that the batch lacks, using stored values for existing keys and null for new ones."""
    missing_cols = [name for name in target_df.columns if name not in batch_df.columns]
    return batch_df.join(target_df.select(key, *missing_cols), key, "left")


def filter_new_or_updated(
    df: DataFrame, target_df: DataFrame, key: str, revision_col: str
) -> DataFrame:
    """Return the rows with a new key or a higher ``revision_col`` than the target's, treating null as lowest."""
    existing_df = target_df.selectExpr(
        f"`{key}`", f"`{revision_col}` AS _stored", "true AS _known"
    )
    is_newer = f"`{revision_col}` > _stored OR (`{revision_col}` IS NOT NULL AND _stored IS NULL)"
    return (
        df.join(existing_df, key, "left")
        .filter(f"_known IS NULL OR {is_newer}")
        .drop("_stored", "_known")
    )


def diff_snapshots(
    old_df: DataFrame, new_df: DataFrame, key: str, compare_cols: Sequence[str]
) -> DataFrame:
    """Return the ``effect`` and ``changed_columns`` for each key if ``new_df`` were upserted into ``old_df``."""
    joined_df = new_df.join(
        old_df.select(key, F.struct(*compare_cols).alias("_old")), key, "left"
    )
    changed_cols_sql = ", ".join(
        f"IF(`{name}` <=> _old.`{name}`, NULL, '{name}')" for name in compare_cols
    )
    changes_df = joined_df.selectExpr(
        key,
        f"IF(_old IS NULL, NULL, concat_ws(',', {changed_cols_sql})) AS changed_columns",
    )
    effect_sql = """CASE WHEN changed_columns IS NULL THEN 'insert'
                     WHEN changed_columns = '' THEN 'unchanged' ELSE 'update' END AS effect"""
    return changes_df.selectExpr(key, effect_sql, "changed_columns")
