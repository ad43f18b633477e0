"""Collapse record history into slowly changing dimension (SCD Type 2) validity periods.

A window sends all rows of a key to one task, and adaptive query execution cannot split it. The rows of skewed
keys are range-partitioned into evenly sized slices instead. Periods are computed locally per key and slice,
then reconciled across slice boundaries using a window over one summary row per key and slice.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tidemark.functions.ids import id_in
from tidemark.operators.skew import find_skewed_keys
from tidemark.session import checkpoint


def build_scd2_periods(
    df: DataFrame, key: str, order_col: str, tracked_cols: Sequence[str], starts_at: str
) -> DataFrame:
    """Collapse each key's rows, sorted by ``order_col``, into periods in which ``tracked_cols`` are unchanged.

    Returns the first row of each period, with a 1-based ``period_no`` and with ``ends_at``, the
    ``starts_at`` of the next period. Neither the key nor ``starts_at`` may be null, and rows with the same key
    and ``order_col`` value must be exact duplicates.
    """
    states_df = df.withColumn("_state", F.struct(*tracked_cols))
    skewed_keys = find_skewed_keys(df, key)
    periods_df = _find_period_starts(
        states_df.filter(~id_in(key, skewed_keys)),
        Window.partitionBy(key).orderBy(order_col),
        starts_at,
    )
    if skewed_keys:
        skewed_periods_df = _build_periods_across_slices(
            states_df.filter(id_in(key, skewed_keys)).distinct(),
            key,
            order_col,
            starts_at,
        )
        periods_df = periods_df.unionByName(skewed_periods_df)
    return periods_df.drop("_state")


def _find_period_starts(
    states_df: DataFrame, window: WindowSpec, starts_at: str
) -> DataFrame:
    """Return each window partition's first row and every state change, numbered within the partition."""
    starts_df = states_df.withColumn("_before", F.lag("_state").over(window)).filter(
        "NOT _state <=> _before"
    )
    return starts_df.drop("_before").withColumns(
        {
            "period_no": F.row_number().over(window).cast("long"),
            "ends_at": F.lead(starts_at).over(window),
        }
    )


def _build_periods_across_slices(
    states_df: DataFrame, key: str, order_col: str, starts_at: str
) -> DataFrame:
    """Find periods within each slice, then merge those that span slice boundaries and renumber them.

    The slices are checkpointed because Spark samples the range bounds randomly and all readers must see the same ones.
    """
    sliced_df = checkpoint(
        states_df.repartitionByRange(key, order_col).withColumn(
            "_slice", F.spark_partition_id()
        )
    )
    candidates_df = _find_period_starts(
        sliced_df, Window.partitionBy(key, "_slice").orderBy(order_col), starts_at
    )
    starts_df = candidates_df.join(
        _compute_slice_boundaries(candidates_df, key, starts_at), [key, "_slice"]
    ).filter("period_no > _continues")
    return starts_df.selectExpr(
        *states_df.columns,
        "_earlier + period_no - _continues AS period_no",
        "coalesce(ends_at, _next_opening) AS ends_at",
    )


def _compute_slice_boundaries(
    candidates_df: DataFrame, key: str, starts_at: str
) -> DataFrame:
    """Per key and slice, return whether it continues a period, the count of earlier periods, and the next start."""
    summary_df = candidates_df.groupBy(key, "_slice").agg(
        F.expr("count(*) AS _size"),
        F.expr("min_by(_state, period_no) AS _first_state"),
        F.expr("max_by(_state, period_no) AS _last_state"),
        F.expr(f"min_by(`{starts_at}`, period_no) AS _first_start"),
        F.expr("min_by(ends_at, period_no) AS _second_start"),
    )
    slice_window = Window.partitionBy(key).orderBy("_slice")
    later_slices_window = (
        Window.partitionBy(key)
        .orderBy(F.desc("_slice"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    continues_previous = (
        F.col("_first_state")
        .eqNullSafe(F.lag("_last_state").over(slice_window))
        .cast("int")
    )
    new_period_count = F.expr("_size - _continues")
    first_new_start = F.expr("IF(_continues = 1, _second_start, _first_start)")
    return summary_df.withColumn("_continues", continues_previous).select(
        key,
        "_slice",
        "_continues",
        (F.sum(new_period_count).over(slice_window) - new_period_count).alias(
            "_earlier"
        ),
        F.last(first_new_start, ignorenulls=True)
        .over(later_slices_window)
        .alias("_next_opening"),
    )
