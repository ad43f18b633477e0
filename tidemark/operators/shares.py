"""Shuffle partition sizing that bounds the number of rows per task.

Adaptive query execution sizes partitions by compressed bytes. Id columns compress so well that one task ends up sorting
or hashing many millions of rows. An explicit partition count, scaled to the input, is not coalesced.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame, SparkSession

from tidemark.limits import TASK_BYTES, TASK_ROWS


def estimate_task_count(
    spark: SparkSession, row_count: int, size_bytes: int = 0
) -> int:
    """Return the number of tasks needed for this much data. If one is not enough, use at least one per core."""
    min_tasks = ceil(
        max(row_count / TASK_ROWS.value(spark), size_bytes / TASK_BYTES.value(spark))
    )
    return max(min_tasks, spark.sparkContext.defaultParallelism) if min_tasks > 1 else 1


def repartition_by_keys(df: DataFrame, num_partitions: int, *keys: str) -> DataFrame:
    """Repartition by high-cardinality keys, so that grouping by them hashes only one partition at a time."""
    return df.repartition(num_partitions, *keys) if num_partitions > 1 else df
