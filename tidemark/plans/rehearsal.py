"""Dry run of the next refresh: write its audit rows to a copy of the audit log without loading any data."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.audit import RunClock, count_rows_per_load, read_watermarks, record_loads
from tidemark.functions.time import timestamp_ntz_lit
from tidemark.model.entities import ENTITIES, ENTITY_NAMES
from tidemark.model.inputs import Source, open_inputs
from tidemark.model.schema import UPDATE_LOG
from tidemark.operators.joins import union_all
from tidemark.plans.replay import CATCH_UP_RUN_TS
from tidemark.session import run_concurrently, checkpoint
from tidemark.sinks.warehouse import Target, open_destination


def audit_next_loads(
    spark: SparkSession,
    source: Source,
    destination: Target = None,
    started_at: datetime = CATCH_UP_RUN_TS,
) -> DataFrame:
    """Copy the audit log, append the rows that a refresh at ``started_at`` would log, and return those rows.

    The destination must not have an audit log yet: in a live log, these rows would advance the watermarks
    past data that was never loaded.
    """
    inputs, destination = open_inputs(spark, source), open_destination(
        spark, destination
    )
    if destination.holds(UPDATE_LOG):
        raise ValueError(
            "a rehearsal needs a destination without an audit log of its own"
        )
    clock = RunClock(started_at)
    watermarks = read_watermarks(inputs, ENTITY_NAMES, inputs.rules.floor)
    pending_ids_df = union_all(
        entity.tally(
            inputs.changed(entity.source, watermarks[entity.name]), inputs
        ).withColumn("table_name", F.lit(entity.name))
        for entity in ENTITIES
    )
    ids_df, existing_log_batch = run_concurrently(
        spark,
        lambda: checkpoint(pending_ids_df).withColumn(
            "ingest_start_ts", timestamp_ntz_lit(clock.start)
        ),
        lambda: destination.stage(UPDATE_LOG, inputs.read(UPDATE_LOG)),
    )
    with destination.transaction() as txn:
        txn.append(existing_log_batch)
        return record_loads(txn, ids_df, clock.elapsed(), count_rows_per_load(ids_df))
