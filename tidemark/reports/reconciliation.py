"""Reconcile the sources with the audit log to find changes that incremental loads never propagate."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.audit import read_logged_ids, read_watermarks
from tidemark.functions.ids import id_not_in
from tidemark.functions.time import (
    seconds_between,
    timestamp_between,
    timestamp_ntz_lit,
)
from tidemark.model.entities import ENTITIES, ENTITY_NAMES, LINKS, VERSIONS, Entity
from tidemark.model.inputs import Inputs, Source, open_inputs
from tidemark.model.links import (
    LINK_JOIN_KEYS,
    filter_current_links,
    summarize_versions_by_join_key,
)
from tidemark.model.schema import LINK, SRC_LINK
from tidemark.operators.joins import join_aggregated, union_all

IS_MISSED = "last_loaded_ts IS NULL OR last_loaded_ts < due_ts"

LOOKBACK_DAYS = (1, 3, 7, 14, 30, 60, 90)

LAG_PERCENTILES = (50, 90, 99)

# Accuracy for percentile_approx: the relative rank error is at most 1 / LAG_ACCURACY.
LAG_ACCURACY = 10_000


def missed_changes(spark: SparkSession, source: Source) -> DataFrame:
    """Return records with a change behind the watermark that no logged load ingested and later loads will skip."""
    inputs = open_inputs(spark, source)
    return _get_due_records(
        inputs, read_watermarks(inputs, ENTITY_NAMES, inputs.rules.floor)
    ).filter(IS_MISSED)


def lookback_coverage(
    spark: SparkSession, source: Source, lookback_days: Sequence[int] = LOOKBACK_DAYS
) -> DataFrame:
    """Compare the cost and benefit of each lookback window for the next load, to help choose one.

    For each table with records behind its watermark, count the records the load would reread, the missed
    records it would recover, and those that would still be missing.
    """
    inputs = open_inputs(spark, source)
    watermarks = read_watermarks(inputs, ENTITY_NAMES, inputs.rules.floor)
    watermark = F.coalesce(
        *[
            F.when(F.col("table_name") == name, timestamp_ntz_lit(ts))
            for name, ts in watermarks.items()
        ]
    )
    records = _get_due_records(inputs, watermarks).withColumns(
        {
            "age": watermark - F.col("due_ts"),
            "missed": F.expr(IS_MISSED),
        }
    )

    def build_coverage_struct(days: int) -> Column:
        in_window = f"age < INTERVAL '{days}' DAY"
        return F.expr(
            f"""struct({days} AS lookback_days, count_if({in_window}) AS ids_reread,
                                 count_if(missed AND {in_window}) AS ids_recovered,
                                 count_if(missed AND NOT {in_window}) AS ids_still_missing)"""
        )

    per_table = records.groupBy("table_name").agg(
        F.array(*map(build_coverage_struct, lookback_days)).alias("coverage")
    )
    return per_table.selectExpr("table_name", "inline(coverage)")


def source_deletes(spark: SparkSession, source: Source) -> DataFrame:
    """Return previously loaded ids that no longer exist in their source, with the start time of their last load."""
    inputs = open_inputs(spark, source)
    source_ids = [
        inputs.read(entity.source).selectExpr(
            f"'{entity.name}' AS table_name", "id", "true AS present"
        )
        for entity in ENTITIES
    ]
    logged_ids = read_logged_ids(inputs, ENTITY_NAMES).selectExpr(
        "table_name", "id", "ingest_start_ts"
    )
    records = (
        union_all([*source_ids, logged_ids])
        .groupBy("table_name", "id")
        .agg(
            F.expr("max(ingest_start_ts) AS last_load_ts"),
            F.expr("max(present) AS present"),
        )
    )
    return records.filter("present IS NULL").drop("present")


def stale_loaded_links(spark: SparkSession, source: Source) -> DataFrame:
    """Return links that were loaded and later flagged as outdated, with the number of versions still using each."""
    inputs = open_inputs(spark, source)
    link_flags = (
        inputs.read(SRC_LINK)
        .groupBy("id", *LINK_JOIN_KEYS)
        .agg(F.expr("bool_and(outdated_flag) AS outdated"))
    )
    link_usage = join_aggregated(
        link_flags, summarize_versions_by_join_key(inputs), LINK_JOIN_KEYS, "left"
    ).selectExpr("id", "outdated", "n_versions")
    logged_ids = read_logged_ids(inputs, [LINK.name]).selectExpr(
        "id", "ingest_start_ts"
    )
    links = (
        union_all([link_usage, logged_ids])
        .groupBy(F.expr("id AS id_link"))
        .agg(
            F.expr("min(ingest_start_ts) AS first_load_ts"),
            F.expr("coalesce(sum(n_versions), 0) AS n_versions"),
            F.expr("bool_and(outdated) AS outdated"),
        )
    )
    return links.filter("outdated AND first_load_ts IS NOT NULL").drop("outdated")


def approx_load_lag(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the median and tail latency from record creation to the end of its first load, per table."""
    inputs = open_inputs(spark, source)
    creation_times = [
        inputs.read(entity.source)
        .filter(timestamp_between(entity.source.created, inputs.rules.floor))
        .selectExpr(
            f"'{entity.name}' AS table_name",
            "id",
            f"{entity.source.created} AS created",
        )
        for entity in ENTITIES
    ]
    logged_ids = read_logged_ids(inputs, ENTITY_NAMES).selectExpr(
        "table_name", "id", "ingest_end_ts"
    )
    records = (
        union_all([*creation_times, logged_ids])
        .groupBy("table_name", "id")
        .agg(F.expr("min(created) AS created"), F.expr("min(ingest_end_ts) AS loaded"))
    )
    lags = records.withColumn(
        "lag", seconds_between("created", "loaded").cast("double")
    ).filter("lag IS NOT NULL")
    quantiles = [percent / 100 for percent in LAG_PERCENTILES]
    per_table = lags.groupBy("table_name").agg(
        F.expr("count(*) AS n_ids"),
        F.lit(list(LAG_PERCENTILES)).alias("pct"),
        F.percentile_approx("lag", quantiles, LAG_ACCURACY).alias("lag_seconds"),
    )
    exploded = per_table.selectExpr(
        "table_name", "n_ids", "inline(arrays_zip(pct, lag_seconds))"
    )
    return exploded.selectExpr("table_name", "pct", "n_ids", "lag_seconds")


def _get_due_records(inputs: Inputs, watermarks: Mapping[str, datetime]) -> DataFrame:
    """Return each record's latest change behind the watermark as ``due_ts`` and the end of its last logged load."""
    due_changes = [
        _filter_loadable_rows(
            entity, inputs.changed(entity.source, until=watermarks[entity.name]), inputs
        ).select(
            F.lit(entity.name).alias("table_name"),
            "id",
            entity.source.stamp().alias("stamp"),
        )
        for entity in ENTITIES
    ]
    logged_ids = read_logged_ids(inputs, ENTITY_NAMES).selectExpr(
        "table_name", "id", "ingest_end_ts"
    )
    records = (
        union_all([*due_changes, logged_ids])
        .groupBy("table_name", "id")
        .agg(
            F.expr("max(stamp) AS due_ts"),
            F.expr("max(ingest_end_ts) AS last_loaded_ts"),
        )
    )
    return records.filter("due_ts IS NOT NULL")


def _filter_loadable_rows(entity: Entity, df: DataFrame, inputs: Inputs) -> DataFrame:
    """Keep the source rows that produce at least one target row when loaded."""
    if entity is VERSIONS:
        return df.filter(id_not_in("tactic_id", inputs.rules.excluded_tactics))
    if entity is LINKS:
        return join_aggregated(
            filter_current_links(df),
            summarize_versions_by_join_key(inputs),
            LINK_JOIN_KEYS,
            "left_semi",
        )
    return df
