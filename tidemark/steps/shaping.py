"""Steps that show the model's derived columns and lookups alongside their input values."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.functions.ids import cast_id_strict
from tidemark.functions.urls import url_domain
from tidemark.model import schema
from tidemark.model.approval import get_model_versions
from tidemark.model.campaigns import (
    CAMPAIGN_COLUMN_MAP,
    shape_tactics,
    build_tactic_audience,
    build_tactic_constants,
)
from tidemark.model.inputs import Source, open_inputs
from tidemark.model.links import shape_links
from tidemark.model.offers import offer_name, with_award_type
from tidemark.model.versions import (
    compute_segment_positions,
    with_offer,
    with_placement,
    with_segments,
)


def renamed_campaigns(spark: SparkSession, source: Source) -> DataFrame:
    """Return the pass-through columns of every source campaign record, renamed to the model's column names."""
    campaigns_df = open_inputs(spark, source).read(schema.SRC_CAMPAIGN)
    return campaigns_df.selectExpr(*CAMPAIGN_COLUMN_MAP).withColumnsRenamed(
        CAMPAIGN_COLUMN_MAP
    )


def campaign_ids(spark: SparkSession, source: Source) -> DataFrame:
    """Cast the ID of every source campaign record to a 64-bit integer. An invalid ID fails the job."""
    campaigns_df = open_inputs(spark, source).read(schema.SRC_CAMPAIGN)
    return campaigns_df.select(cast_id_strict("id").alias("id_campaign"), "update_dt")


def campaign_change_times(spark: SparkSession, source: Source) -> DataFrame:
    """Return each source campaign record's change timestamp, which loads compare with the watermark."""
    campaigns_df = open_inputs(spark, source).read(schema.SRC_CAMPAIGN)
    return campaigns_df.select(
        "id",
        "created_dt",
        "update_dt",
        schema.SRC_CAMPAIGN.stamp().alias("modified_ts"),
    )


def tactic_fixed_values(spark: SparkSession, source: Source) -> DataFrame:
    """Return the constant columns added to each tactic under the configured rules."""
    inputs = open_inputs(spark, source)
    return (
        inputs.read(schema.SRC_TACTIC)
        .selectExpr("id AS id_tactic")
        .withColumns(build_tactic_constants(inputs.rules))
    )


def tactic_audiences(spark: SparkSession, source: Source) -> DataFrame:
    """Return each tactic's audience description: its criteria, or the fallback text."""
    inputs = open_inputs(spark, source)
    tactics_df = inputs.read(schema.SRC_TACTIC).selectExpr(
        "id", "audience_criteria", "brand_name"
    )
    return tactics_df.withColumn("audience_desc", build_tactic_audience(inputs.rules))


def tactic_dates(spark: SparkSession, source: Source) -> DataFrame:
    """Return each tactic's actual and planned start and end, truncated to dates."""
    inputs = open_inputs(spark, source)
    return shape_tactics(inputs.read(schema.SRC_TACTIC), inputs).selectExpr(
        "id_tactic",
        "tactic_start_dte",
        "tactic_end_dte",
        "planned_start_dte",
        "planned_end_dte",
    )


def offer_names(spark: SparkSession, source: Source) -> DataFrame:
    """Return the concatenated offer name for every source offer record."""
    offers_df = open_inputs(spark, source).read(schema.SRC_OFFER)
    return offers_df.select(
        "id", "name", "description", offer_name().alias("offer_name")
    )


def offer_award_types(spark: SparkSession, source: Source) -> DataFrame:
    """Look up the award type for every source offer record."""
    inputs = open_inputs(spark, source)
    return with_award_type(inputs.read(schema.SRC_OFFER), inputs).selectExpr(
        "id", "value_amount_type_id", "award_type"
    )


def link_domains(spark: SparkSession, source: Source) -> DataFrame:
    """Return the domain that the link load extracts from each URL."""
    links_df = open_inputs(spark, source).read(schema.SRC_LINK)
    return links_df.select(
        "id", "original_url", url_domain("original_url").alias("domain")
    )


def link_version_matches(spark: SparkSession, source: Source) -> DataFrame:
    """Join each distinct current link to its versions on tactic and module."""
    inputs = open_inputs(spark, source)
    return shape_links(inputs.read(schema.SRC_LINK), inputs).selectExpr(
        "id_link", "id_version", "modified_ts"
    )


def versions_before_lookups(spark: SparkSession, source: Source) -> DataFrame:
    """Return the loadable versions with the join keys used by their lookups."""
    return get_model_versions(open_inputs(spark, source)).selectExpr(
        "id_version",
        "id_tactic",
        "module_id",
        "position_id",
        "version_name",
        "modified_ts",
    )


def version_languages(spark: SparkSession, source: Source) -> DataFrame:
    """Return each loadable version's language. Nulls get the default; empty strings are preserved."""
    return get_model_versions(open_inputs(spark, source)).selectExpr(
        "id_version", "language", "language_desc"
    )


def version_lookups(spark: SparkSession, source: Source) -> DataFrame:
    """Look up each loadable version's content group, offer and placement. Unmatched joins yield nulls."""
    inputs = open_inputs(spark, source)
    enriched_df = with_placement(with_offer(get_model_versions(inputs), inputs), inputs)
    return enriched_df.selectExpr(
        "id_version", "id_content_group", "id_offer", "placement_type"
    )


def version_memberships(spark: SparkSession, source: Source) -> DataFrame:
    """Left join the loadable versions to the segment bridge table. Unmatched versions get a null segment."""
    inputs = open_inputs(spark, source)
    return with_segments(get_model_versions(inputs), inputs).selectExpr(
        "id_version", "audiencesegment_id"
    )


def row_positions(spark: SparkSession, source: Source) -> DataFrame:
    """Return each version's position by layout row within each of its segments, as computed by a full load."""
    inputs = open_inputs(spark, source)
    return compute_segment_positions(get_model_versions(inputs), inputs).drop(
        "position_column"
    )


def column_positions(spark: SparkSession, source: Source) -> DataFrame:
    """Return each version's position by layout column within each of its segments, as computed by a full load."""
    inputs = open_inputs(spark, source)
    return compute_segment_positions(get_model_versions(inputs), inputs).drop(
        "position_row"
    )
