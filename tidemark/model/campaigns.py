"""Transform source campaigns and tactics into the model schema."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.model.inputs import Inputs, Rules
from tidemark.model.schema import CAMPAIGN, SRC_CAMPAIGN, TACTIC
from tidemark.operators.merge import latest_per_key

# Source-to-model column names for campaign columns whose values pass through unchanged.
CAMPAIGN_COLUMN_MAP = {
    "id": "id_campaign",
    "name": "campaign_name",
    "audience": "audience_desc",
    "current_status": "status",
    "planned_start_dt": "planned_start_dte",
    "planned_end_dt": "planned_end_dte",
    "actual_start_dt": "actual_start_dte",
    "actual_end_dt": "actual_end_dte",
    "update_dt": "revision",
}


def get_latest_records(rows: DataFrame) -> DataFrame:
    """Return the latest source record for each id, treating a null ``update_dt`` as the oldest."""
    return latest_per_key(rows, ["id"], ["update_dt"])


def shape_campaigns(rows: DataFrame, inputs: Inputs) -> DataFrame:
    """Build one campaign row per id from its latest record in ``rows``."""
    derived_columns = {
        "primary_objective": F.lit(""),
        "modified_ts": SRC_CAMPAIGN.stamp(),
    }
    campaigns = (
        get_latest_records(rows)
        .withColumns(derived_columns)
        .withColumnsRenamed(CAMPAIGN_COLUMN_MAP)
    )
    return campaigns.selectExpr(*CAMPAIGN.tracked_schema.names)


def build_tactic_audience(rules: Rules) -> Column:
    """Return ``audience_criteria`` (even if empty), falling back to the prefixed brand name; null if both are null."""
    return F.coalesce(
        "audience_criteria", F.concat(F.lit(rules.audience_prefix), "brand_name")
    )


def build_tactic_constants(rules: Rules) -> dict[str, Column]:
    """Return literal values for the tactic columns that the source does not provide."""
    return {
        "tactic_objective": F.lit(""),
        "tactic_status": F.lit(rules.tactic_status),
        "tactic_setup_type": F.lit(rules.tactic_setup_type),
        "tactic_type": F.lit(rules.tactic_type),
        "tactic_publisher": F.lit(rules.tactic_publisher),
    }


def shape_tactics(rows: DataFrame, inputs: Inputs) -> DataFrame:
    """Build one tactic row per source row. ``modified_ts`` is null until the tactic is first updated."""
    tactics = rows.withColumn(
        "audience_desc", build_tactic_audience(inputs.rules)
    ).selectExpr(
        "id AS id_tactic",
        "campaign_id AS id_campaign",
        "name AS tactic_name",
        "tactic_type AS tactic_channel",
        "audience_desc",
        "date(actual_start_dt) AS tactic_start_dte",
        "date(actual_end_dt) AS tactic_end_dte",
        "date(planned_start_dt) AS planned_start_dte",
        "date(planned_end_dt) AS planned_end_dte",
        "update_dt AS modified_ts",
        "update_dt AS revision",
    )
    return tactics.withColumns(build_tactic_constants(inputs.rules)).selectExpr(
        *TACTIC.tracked_schema.names
    )
