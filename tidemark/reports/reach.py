"""Reach of campaigns, segments and offers, measured by the treatments assigned to their versions.

Treatment assignments are by far the largest input. Each report scans them once, apart from counting their version
ids, and joins them only to a materialized version lookup of known size that already has all other attributes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.audit import read_table_watermark
from tidemark.functions.time import month_start
from tidemark.model import schema
from tidemark.model.approval import (
    get_approved_campaigns,
    get_approved_versions,
    get_model_tactics,
)
from tidemark.model.entities import CAMPAIGNS, OFFERS
from tidemark.model.inputs import Inputs, Source, open_inputs
from tidemark.model.links import filter_current_links
from tidemark.model.treatments import rename_treatment_columns
from tidemark.model.versions import (
    SEGMENT_ID_COLUMN,
    get_module_offers,
    with_offer,
    with_segments,
)
from tidemark.operators.joins import join_null_safe, join_aggregated
from tidemark.operators.lookups import Lookup, materialize_lookup
from tidemark.operators.shares import repartition_by_keys
from tidemark.operators.skew import join_with_salting, plan_skew_join
from tidemark.sinks.warehouse import Target, open_destination
from tidemark.tables import LONG, TEXT, TIMESTAMP, Table, columns

TREATMENT_FACTS = Table(
    "treatment_facts",
    columns(
        id=LONG,
        id_treatment=LONG,
        id_version=LONG,
        modified_ts=TIMESTAMP,
        id_tactic=LONG,
        language_desc=TEXT,
        id_campaign=LONG,
        tactic_channel=TEXT,
        campaign_name=TEXT,
        id_offer=LONG,
        offer_name=TEXT,
    ),
)

# Version attributes denormalized onto each assignment.
VERSION_ATTRIBUTE_COLUMNS = [
    name for name in TREATMENT_FACTS.names if name not in schema.TREATMENT.names
]

# An HLL sketch with 2 ** 14 registers has a standard error below 1% and stays compact for small groups.
SKETCH_PRECISION = 14


def treatment_facts(
    spark: SparkSession, source: Source, destination: Target = None
) -> DataFrame:
    """Write and return one denormalized row per valid assignment, with its version, tactic, campaign and offer."""
    inputs = open_inputs(spark, source)
    campaigns = CAMPAIGNS.extract(inputs).selectExpr("id_campaign", "campaign_name")
    offers = OFFERS.extract(inputs).selectExpr("id_offer", "offer_name")
    versions = join_aggregated(
        with_offer(get_approved_versions(inputs), inputs),
        campaigns,
        "id_campaign",
        "left",
    )
    versions = join_aggregated(versions, offers, "id_offer", "left").select(
        "id_version", *VERSION_ATTRIBUTE_COLUMNS
    )
    facts = _join_assignments_to_versions(
        inputs, materialize_lookup(versions), *VERSION_ATTRIBUTE_COLUMNS
    )
    return open_destination(spark, destination).replace(TREATMENT_FACTS, facts)


def campaign_rollup(spark: SparkSession, source: Source) -> DataFrame:
    """Count the tactics, versions, offers, links, assignments and treatments of each approved campaign."""
    inputs = open_inputs(spark, source)
    versions = materialize_lookup(
        get_approved_versions(inputs).select(
            "id_campaign", "id_version", "id_tactic", "module_id"
        )
    )
    links = filter_current_links(inputs.changed(schema.SRC_LINK)).selectExpr(
        "id", "tactic_id AS id_tactic", "module_id"
    )
    link_keys = versions.rows.drop("id_version").distinct()
    offers = with_offer(versions.rows, inputs)

    def agg_by_campaign(df: DataFrame, *agg_exprs: str) -> DataFrame:
        return df.groupBy("id_campaign").agg(*map(F.expr, agg_exprs))

    measures = [
        agg_by_campaign(get_model_tactics(inputs), "count(*) AS n_tactics"),
        agg_by_campaign(
            offers, "count(*) AS n_versions", "count(DISTINCT id_offer) AS n_offers"
        ),
        agg_by_campaign(
            join_aggregated(links, link_keys, ["id_tactic", "module_id"], "inner"),
            "count(DISTINCT id) AS n_links",
        ),
        _aggregate_treatment_counts(inputs, versions, "id_campaign"),
    ]
    rollup = get_approved_campaigns(inputs).dropna()
    for measure in measures:
        rollup = rollup.join(measure, "id_campaign", "left")
    return rollup.fillna(0)


def segment_reach(spark: SparkSession, source: Source) -> DataFrame:
    """Count valid versions, campaigns, assignments and treatments per audience segment; null means no segment."""
    inputs = open_inputs(spark, source)
    versions = get_approved_versions(inputs).select("id_version", "id_campaign")
    segment_versions = materialize_lookup(with_segments(versions, inputs).distinct())
    version_counts = segment_versions.rows.groupBy(SEGMENT_ID_COLUMN).agg(
        F.expr("count(*) AS n_versions"),
        F.expr("count(DISTINCT id_campaign) AS n_campaigns"),
    )
    treatment_counts = _aggregate_treatment_counts(
        inputs, segment_versions, SEGMENT_ID_COLUMN
    )
    return join_null_safe(
        version_counts, treatment_counts, [SEGMENT_ID_COLUMN], "left"
    ).fillna(0, ["n_assignments", "n_treatments"])


def offer_change_impact(spark: SparkSession, source: Source) -> DataFrame:
    """Count the versions, tactics, campaigns and treatments that use each offer changed since the last load."""
    inputs = open_inputs(spark, source)
    changes = inputs.changed(
        schema.SRC_OFFER, read_table_watermark(inputs, OFFERS.name)
    )
    offers = changes.groupBy(F.expr("id AS id_offer")).agg(
        F.max(schema.SRC_OFFER.stamp()).alias("changed_ts")
    )
    modules = join_aggregated(
        get_module_offers(inputs), offers, "id_offer", "left_semi"
    )
    affected_versions = inputs.read(schema.SRC_VERSION).join(modules, "module_id")
    versions = materialize_lookup(
        affected_versions.selectExpr("id AS pv_id", "tactic_id", "id_offer")
    )
    tactics = inputs.read(schema.SRC_TACTIC).selectExpr(
        "id AS tactic_id", "campaign_id"
    )
    per_tactic = (
        versions.rows.groupBy("id_offer", "tactic_id")
        .count()
        .join(tactics, "tactic_id", "left")
    )
    usage_counts = per_tactic.groupBy("id_offer").agg(
        F.expr("sum(count) AS n_versions"),
        F.expr("count(tactic_id) AS n_tactics"),
        F.expr("count(DISTINCT campaign_id) AS n_campaigns"),
    )
    assignments = inputs.read(schema.SRC_TREATMENT).join(
        versions.for_join("pv_id", "id_offer"), "pv_id"
    )
    treatment_counts = assignments.groupBy("id_offer").agg(
        F.expr("count(DISTINCT treatment_id) AS n_treatments")
    )
    return (
        offers.join(usage_counts, "id_offer", "left")
        .join(treatment_counts, "id_offer", "left")
        .fillna(0)
    )


def approx_campaign_reach(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate distinct treatments per approved campaign and month, per campaign, per month and overall.

    HLL sketches are built once, by campaign and month, then merged to produce the three totals.
    """
    inputs = open_inputs(spark, source)
    versions = materialize_lookup(
        get_approved_versions(inputs).select("id_version", "id_campaign")
    )
    assignments = (
        _read_treatment_rows(inputs)
        .filter("id_treatment IS NOT NULL")
        .join(versions.for_join(), "id_version")
    )
    sketches = assignments.groupBy(
        "id_campaign", month_start("modified_ts").alias("month_start")
    ).agg(F.hll_sketch_agg("id_treatment", SKETCH_PRECISION).alias("sketch"))
    return sketches.cube("id_campaign", "month_start").agg(
        F.expr("hll_sketch_estimate(hll_union_agg(sketch)) AS approx_treatments")
    )


def _read_treatment_rows(inputs: Inputs) -> DataFrame:
    return rename_treatment_columns(inputs.changed(schema.SRC_TREATMENT))


def _join_assignments_to_versions(
    inputs: Inputs, versions: Lookup, *version_columns: str
) -> DataFrame:
    """Inner join deduplicated assignments to ``versions``, adding ``version_columns`` from each matching row.

    Deduplication runs before the join widens and fans out the rows. If ``versions`` can be broadcast, a semi join
    filters them first. Assignments are counted up front to bound the rows per task, even for a single hot version.
    """
    assignments = _read_treatment_rows(inputs).filter("id_version IS NOT NULL")
    skew_plan = plan_skew_join(assignments, versions.rows, "id_version")
    version_attrs = versions.for_join("id_version", *version_columns)

    def deduplicate(df: DataFrame) -> DataFrame:
        return repartition_by_keys(df, skew_plan.tasks, *df.columns).distinct()

    if not versions.is_small:
        return join_with_salting(
            deduplicate(assignments), version_attrs, "id_version", skew_plan
        )
    matched_assignments = assignments.join(
        versions.for_join("id_version"), "id_version", "left_semi"
    )
    return deduplicate(matched_assignments).join(version_attrs, "id_version")


def _aggregate_treatment_counts(
    inputs: Inputs, versions: Lookup, group_key: str
) -> DataFrame:
    """Count distinct assignments and treatments per ``group_key``.

    An assignment belongs to one treatment, so aggregating by treatment first gives both counts and avoids the
    row expansion Spark uses for multiple distinct aggregates.
    """
    per_treatment = (
        _join_assignments_to_versions(inputs, versions, group_key)
        .groupBy(group_key, "id_treatment")
        .count()
    )
    return per_treatment.groupBy(group_key).agg(
        F.expr("sum(count) AS n_assignments"),
        F.expr("count(id_treatment) AS n_treatments"),
    )
