"""Reports on the campaign allow list: its coverage and its effect on the cleanse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.model import schema
from tidemark.model.approval import (
    get_approved_campaigns,
    get_approved_tactics,
    get_approved_versions,
    get_model_tactics,
    get_model_versions,
)
from tidemark.model.campaigns import get_latest_records
from tidemark.model.inputs import Source, open_inputs
from tidemark.model.versions import get_module_offers, with_offer
from tidemark.operators.components import connected_components
from tidemark.operators.joins import join_aggregated, union_all


def allow_list_review(spark: SparkSession, source: Source) -> DataFrame:
    """Return the verdict, status, and tactic and version counts for each campaign id in the allow list or source."""
    inputs = open_inputs(spark, source)
    allow_list = inputs.read(schema.ALLOWED_CAMPAIGNS).selectExpr(
        "id_campaign", "true AS listed"
    )
    source_campaigns = get_latest_records(inputs.read(schema.SRC_CAMPAIGN)).selectExpr(
        "id AS id_campaign", "true AS existing", "current_status"
    )
    version_counts = (
        inputs.read(schema.SRC_VERSION).groupBy(F.expr("tactic_id AS id")).count()
    )
    tactics = (
        inputs.read(schema.SRC_TACTIC)
        .join(version_counts, "id", "left")
        .selectExpr("campaign_id AS id_campaign", "coalesce(count, 0) AS versions")
    )
    campaigns = (
        union_all([allow_list, source_campaigns, tactics])
        .groupBy("id_campaign")
        .agg(
            F.expr(
                """CASE WHEN max(listed) AND max(existing) THEN 'approved' WHEN max(listed) THEN 'unknown_id'
                       WHEN max(existing) THEN 'not_approved' END AS verdict"""
            ),
            F.expr("count(listed) AS times_listed"),
            F.expr("max(current_status) AS status"),
            F.expr("count(versions) AS n_tactics"),
            F.expr("coalesce(sum(versions), 0) AS n_versions"),
        )
    )
    return campaigns.filter("id_campaign IS NOT NULL AND verdict IS NOT NULL")


def cleanse_reasons(spark: SparkSession, source: Source) -> DataFrame:
    """Return each version the cleanse would delete, with the reason and its treatment assignment count.

    If no version is valid, the cleanse skips the table and the report is empty.
    """
    inputs = open_inputs(spark, source)
    approved_campaigns = get_approved_campaigns(inputs).selectExpr(
        "id_campaign", "true AS approved"
    )
    tactics = join_aggregated(
        get_model_tactics(inputs), approved_campaigns, "id_campaign", "left"
    ).selectExpr("id_tactic", "id_campaign", "approved IS NOT NULL AS approved")
    invalid_versions = (
        get_model_versions(inputs)
        .join(tactics, "id_tactic", "left")
        .filter("approved IS NOT TRUE")
    )
    assignment_counts = (
        inputs.changed(schema.SRC_TREATMENT)
        .groupBy(F.expr("pv_id AS id_version"))
        .agg(F.expr("count(DISTINCT id) AS n_assignments"))
    )
    report = invalid_versions.join(assignment_counts, "id_version", "left").selectExpr(
        "id_version",
        "id_tactic",
        "id_campaign",
        """CASE WHEN approved IS NULL THEN 'tactic_missing' WHEN id_campaign IS NULL THEN 'no_campaign'
                ELSE 'not_approved' END AS reason""",
        "coalesce(n_assignments, 0) AS n_assignments",
    )
    return report.filter(F.lit(not get_approved_versions(inputs).isEmpty()))


def offer_usage(spark: SparkSession, source: Source) -> DataFrame:
    """Classify each offer as used by valid versions, invalid versions, both or neither.

    The classification explains whether the cleanse retains the offer.
    """
    inputs = open_inputs(spark, source)
    tactics = get_approved_tactics(inputs).selectExpr("id_tactic", "id_campaign")
    usage = (
        with_offer(get_model_versions(inputs), inputs)
        .join(tactics, "id_tactic", "left")
        .groupBy("id_offer")
        .agg(
            F.expr("count(*) AS n_versions"),
            F.expr("count(id_campaign) AS n_valid_versions"),
            F.expr("count(DISTINCT id_campaign) AS n_campaigns"),
        )
    )
    offers = inputs.changed(schema.SRC_OFFER).selectExpr("id AS id_offer").distinct()
    kind_expr = """CASE WHEN n_versions = 0 THEN 'unused' WHEN n_valid_versions = 0 THEN 'invalid_only'
                   WHEN n_valid_versions = n_versions THEN 'valid_only' ELSE 'mixed' END AS usage_kind"""
    return offers.join(usage, "id_offer", "left").fillna(0).selectExpr("*", kind_expr)


def campaign_offer_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Group campaigns into connected components by shared offers, with each group's size and approved count.

    A group can be approved, cleansed or archived without affecting another group's offers. To avoid pairwise
    edges, each campaign is linked only to the minimum campaign id of each of its offers.
    """
    inputs = open_inputs(spark, source)
    tactics = (
        inputs.read(schema.SRC_TACTIC)
        .selectExpr("id AS tactic_id", "campaign_id AS id_campaign")
        .dropna()
    )
    versions = (
        inputs.read(schema.SRC_VERSION)
        .join(get_module_offers(inputs), "module_id")
        .join(tactics, "tactic_id")
    )
    campaign_offers = versions.selectExpr("id_campaign", "id_offer").dropna().distinct()
    min_campaigns = campaign_offers.groupBy("id_offer").agg(
        F.expr("min(id_campaign) AS anchor")
    )
    roots = connected_components(
        join_aggregated(campaign_offers, min_campaigns, "id_offer", "inner").drop(
            "id_offer"
        )
    )

    campaign_attributes = union_all(
        [
            tactics.selectExpr("id_campaign", "true AS has_tactic"),
            roots.toDF("id_campaign", "root"),
            inputs.read(schema.ALLOWED_CAMPAIGNS).selectExpr(
                "id_campaign", "true AS approved"
            ),
        ]
    )
    members = (
        campaign_attributes.groupBy("id_campaign")
        .agg(
            F.expr("coalesce(min(root), id_campaign) AS group_id"),
            F.expr("max(approved) AS approved"),
            F.expr("max(has_tactic) AS has_tactic"),
        )
        .filter("has_tactic")
    )
    groups = members.groupBy("group_id").agg(
        F.expr("count(*) AS group_size"), F.expr("count(approved) AS n_approved")
    )
    return join_aggregated(members, groups, "group_id", "inner").selectExpr(
        "id_campaign", "group_id", "group_size", "n_approved"
    )
