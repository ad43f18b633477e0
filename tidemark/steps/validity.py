"""Read-only steps that trace validity through each level, from the approval list to the cleansed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.model.approval import (
    get_approved_campaigns,
    get_approved_tactics,
    get_approved_versions,
    get_model_versions,
    find_reachable_source_ids,
)
from tidemark.model.entities import CAMPAIGNS, LINKS
from tidemark.model.inputs import Source, open_inputs
from tidemark.model.schema import SRC_TREATMENT
from tidemark.model.treatments import rename_treatment_columns
from tidemark.model.versions import with_offer
from tidemark.operators.joins import filter_unmatched_keys
from tidemark.plans.cleanse import (
    preview_cleansed_full_load,
    count_rows_per_key,
    compute_source_valid_sets,
)


def valid_campaigns(spark: SparkSession, source: Source) -> DataFrame:
    """Return the distinct campaign ids on the approval list."""
    return get_approved_campaigns(open_inputs(spark, source))


def valid_tactics(spark: SparkSession, source: Source) -> DataFrame:
    """Return the ids of tactics that belong to approved campaigns."""
    return get_approved_tactics(open_inputs(spark, source)).selectExpr("id_tactic")


def valid_versions(spark: SparkSession, source: Source) -> DataFrame:
    """Return the ids of versions that belong to valid tactics."""
    return get_approved_versions(open_inputs(spark, source)).selectExpr("id_version")


def valid_offers(spark: SparkSession, source: Source) -> DataFrame:
    """Return the ids of offers referenced by valid versions."""
    return find_reachable_source_ids(
        open_inputs(spark, source), set_names=["offer"]
    ).selectExpr("id AS id_offer")


def versions_with_an_offer(spark: SparkSession, source: Source) -> DataFrame:
    """Return the versions that resolve to an offer and can therefore retain it in the model."""
    inputs = open_inputs(spark, source)
    return (
        with_offer(get_model_versions(inputs), inputs)
        .filter("id_offer IS NOT NULL")
        .selectExpr("id_version", "id_offer")
    )


def assigned_versions(spark: SparkSession, source: Source) -> DataFrame:
    """Return the distinct version ids used to validate treatment assignments, including null."""
    return (
        rename_treatment_columns(open_inputs(spark, source).read(SRC_TREATMENT))
        .selectExpr("id_version")
        .distinct()
    )


def deliveries_of_valid_versions(spark: SparkSession, source: Source) -> DataFrame:
    """Return the source treatment rows that reference a valid version, including duplicates."""
    inputs = open_inputs(spark, source)
    treatments_df = rename_treatment_columns(inputs.read(SRC_TREATMENT))
    return treatments_df.join(
        get_approved_versions(inputs), "id_version", "left_semi"
    ).select(*treatments_df.columns)


def campaigns_not_on_the_list(spark: SparkSession, source: Source) -> DataFrame:
    """The campaigns known not to be approved. A null on the list could be any of them, so then there are none."""
    inputs = open_inputs(spark, source)
    approved_keys = compute_source_valid_sets(inputs, ["campaign"])["campaign"]
    campaigns_df = CAMPAIGNS.extract(inputs).selectExpr(
        "id_campaign", "campaign_name", "status"
    )
    return filter_unmatched_keys(
        campaigns_df, approved_keys.named("id_campaign"), "id_campaign"
    ).filter(F.lit(not approved_keys.holds_null))


def cleansed_links(spark: SparkSession, source: Source) -> DataFrame:
    """Return the rows of a full link load that would remain after cleansing."""
    return preview_cleansed_full_load(open_inputs(spark, source), [LINKS])[LINKS.name]


def cleansed_model_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Return the row count per key that would remain after cleansing a full load of all six tables."""
    return count_rows_per_key(preview_cleansed_full_load(open_inputs(spark, source)))
