"""Detect skewed keys and spread their rows across tasks by bucketing or salting."""

from __future__ import annotations

from dataclasses import dataclass
from math import inf

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.ids import id_in
from tidemark.limits import WINDOW_ROWS
from tidemark.operators.joins import union_all
from tidemark.operators.shares import estimate_task_count

BUCKETS_PER_PARTITION = 4

# Capped because the quantile sketch that finds the bucket boundaries grows with the bucket count.
MAX_BUCKETS = 2048


def get_bucket_count(spark: SparkSession) -> int:
    """Return a bucket count high enough to spread a single group evenly across the shuffle partitions."""
    return min(
        BUCKETS_PER_PARTITION * int(spark.conf.get("spark.sql.shuffle.partitions")),
        MAX_BUCKETS,
    )


def find_skewed_keys(df: DataFrame, key: str) -> list[int]:
    """Return the values of an id column that have too many rows for one task.

    The list is sorted by descending row count and capped at the bucket count. Any key cut off by the cap
    therefore has no more rows than one bucket of the whole input, and does not need splitting.
    """
    spark = df.sparkSession
    key_counts = df.filter(F.col(key).isNotNull()).groupBy(key).count()
    skewed_df = key_counts.filter(F.col("count") > WINDOW_ROWS.value(spark)).orderBy(
        F.desc("count")
    )
    return [row[key] for row in skewed_df.take(get_bucket_count(spark))]


def build_id_bucketizer(df: DataFrame, input_col: str, output_col: str) -> Bucketizer:
    """Build a Bucketizer that splits an id column into ranges with roughly equal row counts in ``df``.

    The splits are fixed up front, so a retried task assigns each row to the same bucket.
    """
    num_buckets = get_bucket_count(df.sparkSession)
    quantiles = df.approxQuantile(
        input_col,
        [i / num_buckets for i in range(1, num_buckets)],
        1 / (2 * num_buckets),
    )
    return Bucketizer(
        splits=[-inf, *sorted(set(quantiles) or {0.0}), inf],
        inputCol=input_col,
        outputCol=output_col,
    )


@dataclass(frozen=True)
class SkewJoinPlan:
    """A join's task count and the skewed keys to salt across all tasks. Neither affects the join's result."""

    tasks: int
    crowded: list[int]


def plan_skew_join(left: DataFrame, right: DataFrame, on: str) -> SkewJoinPlan:
    """Plan a join on an id column from its input and output row counts, reading only the join keys."""
    spark = left.sparkSession
    keys_df = union_all(
        [
            left.select(on, F.lit(True).alias("_left")),
            right.select(on, F.lit(True).alias("_right")),
        ]
    )
    key_counts = (
        keys_df.dropna(subset=[on])
        .groupBy(on)
        .agg(*(F.count(side).alias(side) for side in ("_left", "_right")))
    )
    row_count, skewed_keys = key_counts.agg(
        F.expr("greatest(sum(_left + _right), sum(_left * _right), 0)"),
        F.collect_list(F.when(F.col("_left") > WINDOW_ROWS.value(spark), F.col(on))),
    ).first()
    return SkewJoinPlan(estimate_task_count(spark, row_count), skewed_keys)


def join_with_salting(
    left: DataFrame, right: DataFrame, on: str, plan: SkewJoinPlan, how: str = "inner"
) -> DataFrame:
    """Run an inner, semi or anti shuffle join in evenly sized tasks. Left join keys must be non-null.

    For a skewed key, left rows are salted with a hash of their values and right rows are replicated for every salt.
    """
    if plan.tasks == 1:
        return left.join(right, on, how)
    num_salts = F.when(id_in(on, plan.crowded), plan.tasks).otherwise(1)
    salted_left = left.withColumn("_share", F.pmod(F.hash(*left.columns), num_salts))
    replicated_right = right.withColumn(
        "_share", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    salted_left, replicated_right = (
        side.repartition(plan.tasks, on, "_share")
        for side in (salted_left, replicated_right)
    )
    return salted_left.join(replicated_right, [on, "_share"], how).drop("_share")
