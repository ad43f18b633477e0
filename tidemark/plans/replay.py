"""Replay loads and refreshes at past start times to rebuild a destination and its audit log.

Every run except the last reads the sources as of its start time. The last reads their current contents.
Runs share state only through the stored tables and the audit log.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from tidemark.audit import read_latest_load_starts
from tidemark.model import entities
from tidemark.model.entities import ENTITY_NAMES, Entity
from tidemark.model.inputs import Source, open_inputs
from tidemark.model.schema import MODEL_TABLES
from tidemark.operators.joins import union_all
from tidemark.plans.load import LoadOptions, load, load_all, require_success
from tidemark.plans.refresh import outcome_report, refresh
from tidemark.session import create_local_df
from tidemark.sinks.warehouse import Target, open_destination
from tidemark.tables import LONG, TEXT, TIMESTAMP, columns

Schedule = Sequence[datetime]

# Default schedule: a historical load up to the start of the year, then a catch-up run one quarter later.
HISTORY_RUN_TS = datetime(2025, 1, 1)
CATCH_UP_RUN_TS = datetime(2025, 4, 1)
DEFAULT_SCHEDULE = (HISTORY_RUN_TS, CATCH_UP_RUN_TS)


def build_scheduled_load_options(schedule: Schedule) -> list[LoadOptions]:
    """Return the load options for each scheduled run, in chronological order."""
    return [
        LoadOptions(start, as_of_start=start < max(schedule))
        for start in sorted(schedule)
    ]


def replay_loads(
    spark: SparkSession,
    entity: Entity,
    source: Source,
    destination: Target,
    schedule: Schedule,
) -> DataFrame:
    """Load one table at each scheduled start time, then read it back from the destination."""
    inputs = open_inputs(spark, source)
    destination = open_destination(spark, destination)
    for options in build_scheduled_load_options(schedule):
        load(entity, inputs, destination, options)
    return destination.read(entity.target)


def load_campaign(
    spark: SparkSession,
    source: Source,
    destination: Target = None,
    schedule: Schedule = DEFAULT_SCHEDULE,
) -> DataFrame:
    """Upsert the latest state of each changed campaign."""
    return replay_loads(spark, entities.CAMPAIGNS, source, destination, schedule)


def load_tactic(
    spark: SparkSession,
    source: Source,
    destination: Target = None,
    schedule: Schedule = DEFAULT_SCHEDULE,
) -> DataFrame:
    """Upsert changed tactics, with their audience and constant columns populated."""
    return replay_loads(spark, entities.TACTICS, source, destination, schedule)


def load_version(
    spark: SparkSession,
    source: Source,
    destination: Target = None,
    schedule: Schedule = DEFAULT_SCHEDULE,
) -> DataFrame:
    """Upsert changed versions, enriched with their offer, placement and positions computed per run."""
    return replay_loads(spark, entities.VERSIONS, source, destination, schedule)


def load_offer(
    spark: SparkSession,
    source: Source,
    destination: Target = None,
    schedule: Schedule = DEFAULT_SCHEDULE,
) -> DataFrame:
    """Upsert the latest state of each changed offer, with its derived name and award unit."""
    return replay_loads(spark, entities.OFFERS, source, destination, schedule)


def load_link(
    spark: SparkSession,
    source: Source,
    destination: Target = None,
    schedule: Schedule = DEFAULT_SCHEDULE,
) -> DataFrame:
    """Append new, non-outdated links, one row per version with the same tactic and module."""
    return replay_loads(spark, entities.LINKS, source, destination, schedule)


def load_treatment(
    spark: SparkSession,
    source: Source,
    destination: Target = None,
    schedule: Schedule = DEFAULT_SCHEDULE,
) -> DataFrame:
    """Append new assignments of versions to treatments."""
    return replay_loads(spark, entities.TREATMENTS, source, destination, schedule)


def upsert_links_by_key(
    spark: SparkSession,
    source: Source,
    destination: Target = None,
    schedule: Schedule = DEFAULT_SCHEDULE,
) -> DataFrame:
    """Upsert links by key instead of appending them, keeping the latest row for each link."""
    return replay_loads(spark, entities.KEYED_LINKS, source, destination, schedule)


def upsert_treatments_by_key(
    spark: SparkSession,
    source: Source,
    destination: Target = None,
    schedule: Schedule = DEFAULT_SCHEDULE,
) -> DataFrame:
    """Upsert treatments by key instead of appending them, keeping the latest assignment for each treatment."""
    return replay_loads(spark, entities.KEYED_TREATMENTS, source, destination, schedule)


def replay_refreshes(
    spark: SparkSession,
    source: Source,
    destination: Target = None,
    schedule: Schedule = DEFAULT_SCHEDULE,
) -> DataFrame:
    """Load and cleanse at each scheduled start time, and report the row counts per run and table.

    Cleansing does not move watermarks, so a deleted row is reloaded only if it changes in the source. A failed
    load aborts the replay, because later runs would no longer match their schedule.
    """
    inputs = open_inputs(spark, source)
    destination = open_destination(spark, destination)
    report_dfs = []
    for run_no, options in enumerate(build_scheduled_load_options(schedule), start=1):
        outcomes = refresh(inputs, destination, options)
        require_success([outcome.load for outcome in outcomes])
        report_dfs.append(
            outcome_report(spark, outcomes).selectExpr(f"{run_no} AS run_no", "*")
        )
    return union_all(report_dfs).drop("status", "cleanse_status", "error")


def refresh_unchanged_sources(
    spark: SparkSession,
    source: Source,
    destination: Target = None,
    started_at: datetime = CATCH_UP_RUN_TS,
    pause: timedelta = timedelta(days=1),
) -> DataFrame:
    """Run the six loads twice on the same sources, and report each table's row counts, log rows and watermark.

    The second run should be a no-op. Any rows it does read are future-dated, and are appended again on
    every run unless ``LoadOptions.stop_at_start`` is set.
    """
    inputs, destination = open_inputs(spark, source), open_destination(
        spark, destination
    )
    row_counts = []
    for start in (started_at, started_at + pause):
        require_success(load_all(inputs, destination, LoadOptions(start)))
        row_counts.append([destination.row_count(table) for table in MODEL_TABLES])
    latest_starts_df = read_latest_load_starts(destination, ENTITY_NAMES)
    log_stats = {
        row.table_name: (row.log_rows, row.latest_start or inputs.rules.floor)
        for row in latest_starts_df.collect()
    }
    rows = [
        (name, first_count, second_count, *log_stats.get(name, (0, inputs.rules.floor)))
        for name, first_count, second_count in zip(
            ENTITY_NAMES, *row_counts, strict=True
        )
    ]
    schema = columns(
        table_name=TEXT,
        rows_first=LONG,
        rows_second=LONG,
        log_rows=LONG,
        watermark=TIMESTAMP,
    )
    return create_local_df(spark, rows, schema)
