"""Transform source offers into the model schema."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.model.campaigns import get_latest_records
from tidemark.model.inputs import Inputs
from tidemark.model.schema import OFFER, SRC_OFFER, SRC_VALUE_TYPE

# Source-to-model column names for offer columns whose values pass through unchanged.
OFFER_COLUMN_MAP = {
    "id": "id_offer",
    "value_amount": "award_value",
    "current_status": "status",
    "update_dt": "revision",
}

# Offer columns that the source does not provide. They are filled with empty strings, not nulls.
UNSOURCED_COLUMNS = ("hurdle_value", "hurdle_type", "promo_code")


def offer_name() -> Column:
    """Concatenate ``name`` and ``description`` with a hyphen. The result is null if either is null."""
    return F.expr("concat(name, '-', description)")


def with_award_type(offers: DataFrame, inputs: Inputs) -> DataFrame:
    """Add ``award_type``, the unit that ``value_amount_type_id`` stands for; null if it is unknown."""
    award_types = inputs.read(SRC_VALUE_TYPE).selectExpr(
        "id AS value_amount_type_id", "value_amount_type AS award_type"
    )
    return offers.join(award_types, "value_amount_type_id", "left")


def shape_offers(rows: DataFrame, inputs: Inputs) -> DataFrame:
    """Build one offer row per id from its latest record in ``rows``."""
    derived_columns = {
        "offer_name": offer_name(),
        "offer_start_dte": F.expr("date(actual_start_dt)"),
        "offer_end_dte": F.expr("date(actual_end_dt)"),
        "modified_ts": SRC_OFFER.stamp(),
        **dict.fromkeys(UNSOURCED_COLUMNS, F.lit("")),
    }
    offers = (
        with_award_type(get_latest_records(rows), inputs)
        .withColumns(derived_columns)
        .withColumnsRenamed(OFFER_COLUMN_MAP)
    )
    return offers.selectExpr(*OFFER.tracked_schema.names)
