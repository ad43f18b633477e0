"""Distributed prefix scans: running aggregates over a whole table without moving it to a single partition."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.session import checkpoint


def prefix_scan(
    df: DataFrame,
    order_by: Sequence[Column | str],
    sums: Mapping[str, Column | str],
    maxima: Mapping[str, Column | str] | None = None,
) -> DataFrame:
    """Add columns with the named sums and maxima of non-negative values over all preceding rows; the first row gets 0.

    Rows are range-partitioned by ``order_by``. Each partition is scanned independently and combined with the
    aggregates of the preceding partitions, which take one row per partition. Range partitioning reads ``df`` twice,
    so it should be cheap to compute or already materialized.
    """
    aggs = {name: (F.sum, value) for name, value in sums.items()}
    aggs |= {name: (F.max, value) for name, value in (maxima or {}).items()}
    partitioned_df = checkpoint(
        df.repartitionByRange(*order_by).withColumn("_range", F.spark_partition_id())
    )

    preceding_partitions = Window.orderBy("_range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    totals_df = partitioned_df.groupBy("_range").agg(
        *(agg(value).alias(name) for name, (agg, value) in aggs.items())
    )
    offsets_df = totals_df.withColumns(
        {name: agg(name).over(preceding_partitions) for name, (agg, _) in aggs.items()}
    )

    preceding_rows = (
        Window.partitionBy("_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    scan_columns = {}
    for name, (agg, value) in aggs.items():
        offset = F.coalesce(name, F.lit(0))
        local_scan = F.coalesce(agg(value).over(preceding_rows), F.lit(0))
        scan_columns[name] = (
            offset + local_scan if name in sums else F.greatest(offset, local_scan)
        )
    return (
        partitioned_df.join(F.broadcast(offsets_df), "_range")
        .withColumns(scan_columns)
        .drop("_range")
    )
