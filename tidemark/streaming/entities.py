"""Streaming ingestion of the six model tables from their sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tidemark.audit import MICRO_BATCH_LOAD_TYPE, RunClock, record_catch_up
from tidemark.model import entities
from tidemark.model.entities import ENTITIES, Entity
from tidemark.model.inputs import Inputs, Source, open_inputs
from tidemark.model.schema import ALLOWED_CAMPAIGNS, MODEL_TABLES
from tidemark.plans.cleanse import cleanse
from tidemark.plans.load import validate_input_schemas, write_and_log
from tidemark.plans.rereading import stage_new_or_updated_rows
from tidemark.session import create_local_df, map_concurrently
from tidemark.sinks.warehouse import (
    Target,
    Warehouse,
    WarehouseTransaction,
    open_warehouse,
)
from tidemark.streaming.feed import start_transactional_stream
from tidemark.tables import LONG, TEXT, TimestampedTable, columns


def read_loadable_stream(inputs: Inputs, table: TimestampedTable) -> DataFrame:
    """Stream the source rows whose change timestamp is after the configured lower bound (``rules.floor``)."""
    return inputs.store(table).stream(table).filter(table.changed(inputs.rules.floor))


def start_entity_stream(
    entity: Entity, inputs: Inputs, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Start the stream for one table. Micro-batches that change it are logged without advancing the watermark.

    Every micro-batch validates the input file schemas and reloads the lookup tables.
    """
    validate_input_schemas(entity, inputs)

    def process_batch(batch_df: DataFrame, txn: WarehouseTransaction) -> None:
        clock = RunClock()
        validate_input_schemas(entity, inputs)
        write_and_log(
            txn,
            entity,
            stage_new_or_updated_rows(entity, batch_df, inputs, warehouse),
            clock,
            MICRO_BATCH_LOAD_TYPE,
        )

    return start_transactional_stream(
        entity.name,
        read_loadable_stream(inputs, entity.source),
        warehouse,
        process_batch,
        interval,
    )


def catch_up(
    spark: SparkSession, entity: Entity, source: Source, destination: Target = None
) -> DataFrame:
    """Ingest all data that arrived since the stream last ran, advance the watermark, and return the table."""
    warehouse = open_warehouse(spark, destination)
    clock = RunClock()
    start_entity_stream(
        entity, open_inputs(spark, source), warehouse
    ).awaitTermination()
    record_catch_up(warehouse, entity.name, clock)
    return warehouse.read(entity.target)


def stream_upsert_campaign(
    spark: SparkSession, source: Source, destination: Target = None
) -> DataFrame:
    """Upsert the latest record for each campaign. A late-arriving older record never overwrites it."""
    return catch_up(spark, entities.CAMPAIGNS, source, destination)


def stream_upsert_tactic(
    spark: SparkSession, source: Source, destination: Target = None
) -> DataFrame:
    """Upsert tactics, populating the audience and constant columns as rows arrive."""
    return catch_up(spark, entities.TACTICS, source, destination)


def stream_upsert_version(
    spark: SparkSession, source: Source, destination: Target = None
) -> DataFrame:
    """Upsert versions. Positions are computed within each micro-batch."""
    return catch_up(spark, entities.VERSIONS, source, destination)


def stream_upsert_offer(
    spark: SparkSession, source: Source, destination: Target = None
) -> DataFrame:
    """Upsert the latest record for each offer, enriched with its award unit."""
    return catch_up(spark, entities.OFFERS, source, destination)


def stream_append_link(
    spark: SparkSession, source: Source, destination: Target = None
) -> DataFrame:
    """Append current links once per matching version, deduplicating redelivered links."""
    return catch_up(spark, entities.LINKS, source, destination)


def stream_append_treatment(
    spark: SparkSession, source: Source, destination: Target = None
) -> DataFrame:
    """Append each treatment assignment once, including late arrivals that a watermark-based load would miss."""
    return catch_up(spark, entities.TREATMENTS, source, destination)


def stream_refresh_all(
    spark: SparkSession, source: Source, destination: Target = None
) -> DataFrame:
    """Run all six streams until they have caught up, then cleanse and report row counts before and after."""
    inputs = open_inputs(spark, source)
    warehouse = open_warehouse(spark, destination)
    map_concurrently(
        spark, lambda entity: catch_up(spark, entity, inputs, warehouse), ENTITIES
    )
    loaded_counts = {table.name: warehouse.row_count(table) for table in MODEL_TABLES}
    cleanse_results = cleanse(warehouse, inputs.read(ALLOWED_CAMPAIGNS))
    report_rows = [
        (name, count, count - cleanse_results[name].rows_deleted)
        for name, count in loaded_counts.items()
    ]
    return create_local_df(
        spark, report_rows, columns(table_name=TEXT, rows_loaded=LONG, rows_left=LONG)
    )
