"""Steps that show how the audit log tracks incremental loads: watermarks, run timestamps and empty runs."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.audit import Position, read_table_watermark, read_watermarks
from tidemark.model.entities import CAMPAIGNS, ENTITY_NAMES, LINKS, TACTICS
from tidemark.model.inputs import Source, open_inputs
from tidemark.model.schema import UPDATE_LOG
from tidemark.plans.load import LoadOptions, load
from tidemark.plans.replay import (
    CATCH_UP_RUN_TS,
    DEFAULT_SCHEDULE,
    Schedule,
    replay_loads,
)
from tidemark.session import create_local_df
from tidemark.sinks.warehouse import Target, open_destination
from tidemark.tables import INT, LONG, TEXT, TIMESTAMP, columns


def logged_loads(
    spark: SparkSession, source: Source, table_name: str = "version"
) -> DataFrame:
    """Return the audit log entries for one table."""
    return (
        open_inputs(spark, source)
        .read(UPDATE_LOG)
        .filter(F.col("table_name") == table_name)
    )


def latest_logged_start(spark: SparkSession, source: Source) -> DataFrame:
    """Return the latest load start time across all tables, or null if no load has been logged."""
    return (
        open_inputs(spark, source)
        .read(UPDATE_LOG)
        .selectExpr("max(ingest_start_ts) AS latest_start")
    )


def watermarks_in_force(spark: SparkSession, source: Source) -> DataFrame:
    """Return the effective watermark that each table's next load will filter on."""
    inputs = open_inputs(spark, source)
    watermarks = read_watermarks(inputs, ENTITY_NAMES, inputs.rules.floor)
    return create_local_df(
        spark, watermarks.items(), columns(table_name=TEXT, watermark=TIMESTAMP)
    )


def tactic_run_stamps(
    spark: SparkSession,
    source: Source,
    destination: Target = None,
    schedule: Schedule = DEFAULT_SCHEDULE,
) -> DataFrame:
    """Replay scheduled tactic loads and return each logged start time and whether the end time is at or after it."""
    destination = open_destination(spark, destination)
    replay_loads(spark, TACTICS, source, destination, schedule)
    return destination.read(UPDATE_LOG).selectExpr(
        "table_name",
        "ingest_start_ts",
        "ingest_end_ts >= ingest_start_ts AS ends_in_order",
        "row_count",
    )


def repeated_campaign_load(
    spark: SparkSession,
    source: Source,
    destination: Target = None,
    started_at: datetime = CATCH_UP_RUN_TS,
) -> DataFrame:
    """Load campaigns on two consecutive days to show that an empty run adds no audit log entry."""
    inputs = open_inputs(spark, source)
    destination = open_destination(spark, destination)
    runs = []
    for day in range(2):
        result = load(
            CAMPAIGNS,
            inputs,
            destination,
            LoadOptions(started_at + timedelta(days=day)),
        )
        runs.append(
            (
                day + 1,
                result.status,
                result.rows_written,
                destination.row_count(UPDATE_LOG),
            )
        )
    return create_local_df(
        spark, runs, columns(run_no=INT, status=TEXT, rows_written=LONG, log_rows=LONG)
    )


def next_link_load(
    spark: SparkSession, source: Source, destination: Target = None
) -> DataFrame:
    """Run one end-to-end link load from the watermark in the input audit log and return the target table."""
    inputs = open_inputs(spark, source)
    destination = open_destination(spark, destination)
    load(
        LINKS,
        inputs,
        destination,
        position=Position(read_table_watermark(inputs, LINKS.name)),
    )
    return destination.read(LINKS.target)
