"""Migrate a model and its audit log from a legacy job."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.audit import read_watermarks
from tidemark.model.entities import ENTITIES, ENTITY_NAMES
from tidemark.model.inputs import Inputs, open_inputs
from tidemark.model.schema import CAUGHT_UP, MODEL_TABLES, UPDATE_LOG, UPDATE_LOG_IDS
from tidemark.plans.load import LoadOptions, validate_input_schemas
from tidemark.plans.refresh import outcome_report, refresh
from tidemark.plans.replay import CATCH_UP_RUN_TS
from tidemark.session import create_local_df, create_scratch_path, map_concurrently
from tidemark.sinks.destination import Batch, Destination
from tidemark.sinks.warehouse import Warehouse
from tidemark.sources.parquet import ParquetFolder
from tidemark.sources.store import Store
from tidemark.tables import TEXT, TIMESTAMP, Table, columns

# Model table names in a legacy export, and the audit log column names that its consumers expect.
EXPORTED_TABLES = {table.name: f"stored_{table.name}" for table in MODEL_TABLES}
LEGACY_LOG_COLUMN_MAP = {
    UPDATE_LOG.name: {"table_name": "table", "load_type": "type", "row_count": "count"}
}


def migrate_model(
    legacy_store: Store, inputs: Inputs, destination: Destination
) -> dict[str, datetime]:
    """Atomically copy the model and audit log from ``legacy_store`` to an empty destination; return the watermarks.

    A table missing from ``legacy_store`` is backfilled from its source up to its watermark. The backfill is not
    logged, so the next refresh resumes exactly where the legacy job stopped.
    """
    tables = (
        *MODEL_TABLES,
        UPDATE_LOG,
        *filter(legacy_store.holds, (UPDATE_LOG_IDS, CAUGHT_UP)),
    )
    entities_by_name = {entity.name: entity for entity in ENTITIES}
    if non_empty_tables := [
        table.name for table in tables if destination.row_count(table)
    ]:
        raise ValueError(f"the destination already has rows in {non_empty_tables}")
    watermarks = read_watermarks(legacy_store, ENTITY_NAMES, inputs.rules.floor)

    def stage_initial_rows(table: Table) -> Batch:
        if table is UPDATE_LOG or legacy_store.holds(table):
            legacy_store.check(table)
            return destination.stage(table, legacy_store.read(table))
        validate_input_schemas(entities_by_name[table.name], inputs)
        return destination.stage(
            table,
            entities_by_name[table.name].extract(inputs, until=watermarks[table.name]),
        )

    batches = map_concurrently(inputs.spark, stage_initial_rows, tables)
    with destination.transaction() as txn:
        for batch in batches:
            txn.append(batch)
    return watermarks


def take_over_model(
    spark: SparkSession,
    folder: str,
    destination: Destination | None = None,
    started_at: datetime = CATCH_UP_RUN_TS,
) -> DataFrame:
    """Migrate the model stored alongside its sources in ``folder``, refresh it once, and report on every table.

    The report shows each table's old and new watermark, its row counts, and whether it was cleansed or skipped.
    A failed load logs its error and has null inserted and updated counts, and a cleanse that depends on it is
    ``postponed``. By default this is a trial run in a scratch warehouse whose log keeps the legacy column names.
    """
    inputs = open_inputs(spark, folder)
    destination = destination or Warehouse(
        spark, create_scratch_path(spark, "trial"), LEGACY_LOG_COLUMN_MAP
    )
    old_watermarks = migrate_model(
        ParquetFolder(spark, folder, table_names=EXPORTED_TABLES), inputs, destination
    )
    report_df = outcome_report(
        spark, refresh(inputs, destination, LoadOptions(started_at))
    )
    count_columns = {
        name: F.when(F.isnull("error"), F.col(name))
        for name in ("rows_inserted", "rows_updated")
    }

    new_watermarks = read_watermarks(destination, ENTITY_NAMES, inputs.rules.floor)
    watermark_rows = [
        (name, old_watermarks[name], new_watermarks[name]) for name in ENTITY_NAMES
    ]
    watermarks_df = create_local_df(
        spark,
        watermark_rows,
        columns(table_name=TEXT, old_watermark=TIMESTAMP, new_watermark=TIMESTAMP),
    )
    return watermarks_df.join(
        report_df.withColumns(count_columns).drop("status", "error"), "table_name"
    )
