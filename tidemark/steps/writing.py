"""Steps that show the effect of each write operation on a stored table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.audit import LOAD_KEY, read_table_watermark
from tidemark.model.entities import OFFERS, TACTICS, TREATMENTS, Entity
from tidemark.model.inputs import Source, open_inputs
from tidemark.model.schema import OFFER, TACTIC, TREATMENT, UPDATE_LOG, UPDATE_LOG_IDS
from tidemark.plans.load import LoadOptions, load
from tidemark.sinks.warehouse import Target, open_destination
from tidemark.streaming.entities import catch_up


def upserted_offers(
    spark: SparkSession, source: Source, destination: Target = None
) -> DataFrame:
    """Write the offers as of their watermark, upsert the later changes, and return the table."""
    inputs = open_inputs(spark, source)
    destination = open_destination(spark, destination)
    watermark = read_table_watermark(inputs, OFFER.name)
    destination.replace(OFFER, OFFERS.extract(inputs, until=watermark))
    destination.upsert(OFFER, OFFERS.extract(inputs, after=watermark))
    return destination.read(OFFER)


def appended_treatments(
    spark: SparkSession, source: Source, destination: Target = None
) -> DataFrame:
    """Write the assignments up to their watermark, append the later ones, and return the table."""
    inputs = open_inputs(spark, source)
    destination = open_destination(spark, destination)
    watermark = read_table_watermark(inputs, TREATMENT.name)
    destination.replace(TREATMENT, TREATMENTS.extract(inputs, until=watermark))
    destination.append(TREATMENT, TREATMENTS.extract(inputs, after=watermark))
    return destination.read(TREATMENT)


def tactics_without_reversed_periods(
    spark: SparkSession, source: Source, destination: Target = None
) -> DataFrame:
    """Write the tactics and delete those that end before they start. Rows with a null date are kept."""
    inputs = open_inputs(spark, source)
    destination = open_destination(spark, destination)
    destination.replace(TACTIC, TACTICS.extract(inputs))
    with destination.transaction() as txn:
        txn.delete_where(TACTIC, "tactic_end_dte < tactic_start_dte")
    return destination.read(TACTIC)


def offer_load_entry(
    spark: SparkSession, source: Source, destination: Target = None
) -> DataFrame:
    """Load the offers and return the audit log entry, without timestamps, as one row per loaded id."""
    inputs = open_inputs(spark, source)
    destination = open_destination(spark, destination)
    load(OFFERS, inputs, destination)
    log_entries_df = (
        destination.read(UPDATE_LOG)
        .drop("ids")
        .join(destination.read(UPDATE_LOG_IDS), LOAD_KEY)
    )
    return log_entries_df.select(
        "table_name", "load_type", "row_count", "id", "mentions"
    )


def offers_streamed_after_a_load(
    spark: SparkSession, source: Source, destination: Target = None
) -> DataFrame:
    """Switch the offer table from batch loads to a stream, which overwrites only older records."""
    return _load_then_stream(spark, OFFERS, source, destination)


def treatments_streamed_after_a_load(
    spark: SparkSession, source: Source, destination: Target = None
) -> DataFrame:
    """Switch the treatment table from batch loads to a stream, which appends only missing rows."""
    return _load_then_stream(spark, TREATMENTS, source, destination)


def _load_then_stream(
    spark: SparkSession, entity: Entity, source: Source, destination: Target
) -> DataFrame:
    inputs = open_inputs(spark, source)
    destination = open_destination(spark, destination)
    load(
        entity,
        inputs,
        destination,
        LoadOptions(read_table_watermark(inputs, entity.name), as_of_start=True),
    )
    return catch_up(spark, entity, inputs, destination)
