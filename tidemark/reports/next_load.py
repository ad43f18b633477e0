"""Read-only previews of the next incremental loads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.audit import read_table_watermark, read_watermarks
from tidemark.functions.time import timestamp_between
from tidemark.model.approval import get_model_versions
from tidemark.model.campaigns import get_latest_records
from tidemark.model.entities import (
    CAMPAIGNS,
    ENTITIES,
    ENTITY_NAMES,
    LINKS,
    OFFERS,
    TREATMENTS,
    VERSIONS,
    Entity,
)
from tidemark.model.inputs import Source, open_inputs
from tidemark.model.schema import CAMPAIGN, SRC_CAMPAIGN, SRC_VERSION, VERSION
from tidemark.model.versions import (
    filter_loadable_versions,
    compute_segment_positions,
    compute_version_positions,
    with_placement,
)
from tidemark.operators.joins import union_all
from tidemark.operators.merge import diff_snapshots
from tidemark.session import create_local_df
from tidemark.tables import TEXT, TIMESTAMP, columns

# Campaign columns compared to distinguish an update from a no-op upsert.
CAMPAIGN_COMPARE_COLUMNS = (
    "name",
    "audience",
    "current_status",
    "planned_start_dt",
    "planned_end_dt",
    "actual_start_dt",
    "actual_end_dt",
)


def routed_source_backlog(spark: SparkSession, source: Source) -> DataFrame:
    """Return, per table, the store its source is routed to and the backlog of rows pending for the next load."""
    inputs = open_inputs(spark, source)
    watermarks = read_watermarks(inputs, ENTITY_NAMES, inputs.rules.floor)
    routes = create_local_df(
        spark,
        [
            (entity.name, inputs.store_name(entity.source), watermarks[entity.name])
            for entity in ENTITIES
        ],
        columns(table_name=TEXT, store_name=TEXT, watermark=TIMESTAMP),
    )
    pending_rows = union_all(
        inputs.changed(entity.source, watermarks[entity.name]).select(
            F.lit(entity.name).alias("table_name"),
            "id",
            entity.source.stamp().alias("stamp"),
        )
        for entity in ENTITIES
    )
    backlog = pending_rows.groupBy("table_name").agg(
        F.expr("count(*) AS waiting_rows"),
        F.expr("count(DISTINCT id) AS waiting_ids"),
        F.expr("min(stamp) AS oldest_ts"),
        F.expr("max(stamp) AS newest_ts"),
    )
    return routes.join(backlog, "table_name", "left").fillna(
        0, ["waiting_rows", "waiting_ids"]
    )


def batch_key_conflicts(spark: SparkSession, source: Source) -> DataFrame:
    """Return duplicate keys in the next batches, where an upsert would overwrite one row with another."""
    inputs = open_inputs(spark, source)
    watermarks = read_watermarks(inputs, ENTITY_NAMES, inputs.rules.floor)

    def read_pending(entity: Entity) -> DataFrame:
        return inputs.changed(entity.source, watermarks[entity.name])

    def get_key_occurrences(entity: Entity, key: str, distinct_by: str) -> DataFrame:
        return (
            read_pending(entity)
            .selectExpr(key, distinct_by)
            .distinct()
            .selectExpr(key, "1L")
        )

    batches = {
        CAMPAIGNS.name: get_key_occurrences(CAMPAIGNS, "id", "update_dt"),
        OFFERS.name: get_key_occurrences(OFFERS, "id", "update_dt"),
        VERSIONS.name: VERSIONS.tally(read_pending(VERSIONS), inputs),
        LINKS.name: LINKS.tally(read_pending(LINKS), inputs),
        TREATMENTS.name: get_key_occurrences(TREATMENTS, "treatment_id", "id"),
    }
    keys = union_all(
        df.toDF("key_id", "mentions").withColumn("table_name", F.lit(name))
        for name, df in batches.items()
    )
    key_counts = keys.groupBy("table_name", "key_id").agg(
        F.expr("sum(mentions) AS n_rows")
    )
    return key_counts.filter("key_id IS NOT NULL AND n_rows > 1")


def upsert_preview(spark: SparkSession, source: Source) -> DataFrame:
    """Preview which campaigns the next load would insert or update, and which source columns changed."""
    inputs = open_inputs(spark, source)
    watermark = read_table_watermark(inputs, CAMPAIGN.name)
    old = get_latest_records(inputs.changed(SRC_CAMPAIGN, until=watermark))
    new = get_latest_records(inputs.changed(SRC_CAMPAIGN, watermark))
    return diff_snapshots(old, new, "id", CAMPAIGN_COMPARE_COLUMNS).withColumnRenamed(
        "id", "id_campaign"
    )


def version_segment_positions(spark: SparkSession, source: Source) -> DataFrame:
    """Return each changed version's row and column position per segment. The load keeps only one pair."""
    inputs = open_inputs(spark, source)
    changed = inputs.changed(SRC_VERSION, read_table_watermark(inputs, VERSION.name))
    versions = filter_loadable_versions(changed, inputs.rules)
    return (
        compute_segment_positions(versions, inputs)
        .join(with_placement(versions, inputs), "id_version")
        .selectExpr(
            "id_version",
            "audiencesegment_id",
            "id_tactic",
            "position_row",
            "position_column",
            "placement_type",
        )
    )


def position_drift(spark: SparkSession, source: Source) -> DataFrame:
    """Compare each version's positions in the next incremental load with those from a full reload."""
    inputs = open_inputs(spark, source)
    all_versions = get_model_versions(inputs)
    batch = all_versions.filter(
        timestamp_between("modified_ts", read_table_watermark(inputs, VERSION.name))
    )
    combined = union_all(
        [
            all_versions.selectExpr("*", "false AS in_batch"),
            batch.selectExpr("*", "true AS in_batch"),
        ]
    )
    positions = (
        compute_version_positions(combined, inputs, ["in_batch"])
        .groupBy("id_version")
        .agg(
            F.expr("max(position_row) FILTER (WHERE in_batch) AS batch_row"),
            F.expr("max(position_column) FILTER (WHERE in_batch) AS batch_column"),
            F.expr("max(position_row) FILTER (WHERE NOT in_batch) AS full_row"),
            F.expr("max(position_column) FILTER (WHERE NOT in_batch) AS full_column"),
        )
    )
    differs_expr = "batch_row <> full_row OR batch_column <> full_column AS differs"
    return positions.filter("batch_row IS NOT NULL").selectExpr("*", differs_expr)
