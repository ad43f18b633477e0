"""Steps that read, filter and deduplicate source rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.ids import id_not_in
from tidemark.model import schema
from tidemark.model.campaigns import get_latest_records
from tidemark.model.entities import TREATMENTS, VERSIONS
from tidemark.model.inputs import Source, open_inputs
from tidemark.model.links import filter_current_links
from tidemark.operators.joins import union_all
from tidemark.plans.database import extract_changes


def checked_campaign_source(spark: SparkSession, source: Source) -> DataFrame:
    """Validate and read the campaign source with its declared schema, as the loads do."""
    store = open_inputs(spark, source).store(schema.SRC_CAMPAIGN)
    store.check(schema.SRC_CAMPAIGN)
    return store.read(schema.SRC_CAMPAIGN)


def input_inventory(spark: SparkSession, source: Source) -> DataFrame:
    """List every input table with the store it is read from and its row count."""
    inputs = open_inputs(spark, source)
    return union_all(
        inputs.read(table).select(
            F.lit(table.name).alias("input_name"),
            F.lit(inputs.store_name(table)).alias("store_name"),
            F.expr("count(*) AS n_rows"),
        )
        for table in inputs.tables
    )


def changed_versions(spark: SparkSession, source: Source) -> DataFrame:
    """Return source versions updated after the watermark, using the creation time for those never updated."""
    return extract_changes(VERSIONS, open_inputs(spark, source))


def new_deliveries(spark: SparkSession, source: Source) -> DataFrame:
    """Return source treatment rows created after the watermark, including duplicates."""
    return extract_changes(TREATMENTS, open_inputs(spark, source))


def versions_of_included_tactics(spark: SparkSession, source: Source) -> DataFrame:
    """Return versions whose tactic is not on the exclusion list. Versions with a null tactic ID are also dropped."""
    inputs = open_inputs(spark, source)
    is_included = id_not_in("tactic_id", inputs.rules.excluded_tactics)
    return (
        inputs.read(schema.SRC_VERSION)
        .filter(is_included)
        .selectExpr("id", "tactic_id")
    )


def links_known_current(spark: SparkSession, source: Source) -> DataFrame:
    """Return source links whose outdated flag is false. Links with a null flag are dropped."""
    return filter_current_links(open_inputs(spark, source).read(schema.SRC_LINK))


def distinct_assignments(spark: SparkSession, source: Source) -> DataFrame:
    """Return the deduplicated treatment assignments, regardless of their timestamps."""
    inputs = open_inputs(spark, source)
    return TREATMENTS.shape(inputs.read(schema.SRC_TREATMENT), inputs)


def current_offer_states(spark: SparkSession, source: Source) -> DataFrame:
    """Return the latest source record for each offer."""
    return get_latest_records(open_inputs(spark, source).read(schema.SRC_OFFER))
