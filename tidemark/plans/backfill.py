"""Backfill jobs for historical rows that the forward-only incremental loads do not pick up."""

from __future__ import annotations

from datetime import date, datetime, time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.audit import (
    LOAD_KEY,
    RunClock,
    count_rows_per_load,
    read_table_watermark,
    read_positions,
    record_load,
    record_loads,
)
from tidemark.model.approval import (
    VALID_SET_BY_TABLE,
    get_approval_key_column,
    find_reachable_source_ids,
)
from tidemark.model.entities import ENTITIES, ENTITY_NAMES, LINKS, VERSIONS, Entity
from tidemark.model.inputs import Inputs, Source, open_inputs
from tidemark.model.links import find_missed_link_pairs
from tidemark.model.schema import (
    ALLOWED_CAMPAIGNS,
    LINK,
    SRC_VERSION,
    UPDATE_LOG,
    VERSION,
)
from tidemark.model.subsets import extract_subset
from tidemark.model.versions import enrich_versions, filter_loadable_versions
from tidemark.operators.joins import join_null_safe
from tidemark.operators.lookups import materialize_lookup
from tidemark.plans.cleanse import (
    materialize_valid_sets,
    count_rows_per_key,
    compute_source_valid_sets,
)
from tidemark.plans.load import validate_input_schemas
from tidemark.session import run_concurrently, checkpoint, map_concurrently
from tidemark.sinks.destination import Batch, Destination
from tidemark.sinks.warehouse import Target, open_destination

# The first month start at or after a version's modified_ts, i.e. the monthly run that would load it.
WINDOW_END = "last_day(date(modified_ts - INTERVAL 1 MICROSECOND)) + 1"


def rebuild_version_table(
    spark: SparkSession, source: Source, destination: Target = None
) -> DataFrame:
    """Fully reload the version table to refresh its positions and lookup values, and return it.

    Positions are computed over all versions. The reload, its audit log row and the table's cleanse are
    committed atomically, so readers never see unapproved versions.
    """
    inputs, destination = open_inputs(spark, source), open_destination(
        spark, destination
    )
    clock = RunClock()
    validate_input_schemas(VERSIONS, inputs)
    batch, valid_set = run_concurrently(
        spark,
        lambda: destination.stage(VERSION, VERSIONS.extract(inputs)),
        lambda: compute_source_valid_sets(inputs, ["version"])["version"],
    )
    with destination.transaction() as txn:
        txn.replace(batch)
        if valid_set.is_decisive:
            txn.retain_keys(VERSION, VERSION.key, valid_set)
        if batch.count:
            record_load(
                txn,
                VERSION.name,
                clock,
                VERSIONS.logged_ids(batch.rows),
                batch.mentions,
            )
    return destination.read(VERSION)


def backfill_versions_by_month(
    spark: SparkSession,
    source: Source,
    destination: Target = None,
    after: date = date(2024, 1, 1),
    through: date = date(2025, 4, 1),
) -> DataFrame:
    """Rebuild the version table and its audit log as if the load had run at each month start in a date range.

    Each version belongs to exactly one window, so all windows are ranked and written in a single pass instead
    of sequential loads. A window is written if any of its versions is missing from the table, and logged if it is
    missing from the log. An interrupted backfill can therefore be rerun, a long one can be run in chunks by advancing
    ``through``, and log entries are never taken as proof that the data exists. Raises ``ValueError`` if the table is
    empty but its logged watermark is past ``through``, because no load would ever pick up the versions in between.
    """
    if after.day != 1 or through.day != 1:
        raise ValueError(
            "a monthly backfill begins and ends on the first day of a month"
        )
    inputs = open_inputs(spark, source)
    destination = open_destination(spark, destination)
    clock = RunClock()
    start_ts = datetime.combine(after, time.min)
    end_ts = datetime.combine(through, time.min)
    validate_input_schemas(VERSIONS, inputs)
    versions_df = filter_loadable_versions(
        inputs.changed(SRC_VERSION, start_ts, end_ts), inputs.rules
    )
    versions_df = versions_df.withColumn("window_end", F.expr(WINDOW_END))
    if destination.row_count(VERSION):
        missing_df = versions_df.join(
            destination.read(VERSION), ["id_version", "modified_ts"], "left_anti"
        )
        incomplete_windows = [
            row.window_end
            for row in missing_df.select("window_end").distinct().collect()
        ]
        versions_df = versions_df.filter(F.col("window_end").isin(incomplete_windows))
    elif (
        watermark := read_positions(destination, [VERSION.name], start_ts)[
            VERSION.name
        ].watermark
    ) > end_ts:
        raise ValueError(
            f"the version table is empty but its log has reached {watermark}; backfill through then"
        )

    batch = destination.stage(
        VERSION,
        enrich_versions(checkpoint(versions_df), inputs, ["window_end"]).drop(
            "window_end"
        ),
    )
    ids_df = batch.rows.selectExpr(
        f"'{VERSION.name}' AS table_name",
        f"CAST({WINDOW_END} AS TIMESTAMP_NTZ) AS ingest_start_ts",
        "id_version AS id",
        "mentions",
    )
    logged_loads = materialize_lookup(
        destination.read(UPDATE_LOG)
        .select(*LOAD_KEY)
        .filter(F.col("table_name") == VERSION.name)
    )
    unlogged_df = ids_df.join(logged_loads.for_join(), LOAD_KEY, "left_anti")
    with destination.transaction() as txn:
        txn.upsert(batch)
        record_loads(
            txn, unlogged_df, clock.elapsed(), count_rows_per_load(unlogged_df)
        )
    return destination.read(VERSION).selectExpr(
        "id_version",
        "id_tactic",
        f"{WINDOW_END} AS window_end",
        "position_row",
        "position_column",
        "modified_ts",
    )


def restore_approved(
    inputs: Inputs,
    destination: Destination,
    previous_allowlist: DataFrame | None = None,
    stop_at_watermarks: bool = True,
) -> DataFrame:
    """Restore rows that are valid under the approval list but were deleted by earlier cleanses.

    If ``previous_allowlist`` is given, only newly approved campaigns are processed, which is much cheaper. Nothing is
    logged, so no watermark advances. Rows newer than their table's watermark are left for the next load, unless the
    table is fed by a stream or ``stop_at_watermarks`` is false. Returns the number of restored rows per table and key.
    """
    campaigns_df = inputs.read(ALLOWED_CAMPAIGNS)
    if previous_allowlist is not None:
        campaigns_df = campaigns_df.distinct().subtract(previous_allowlist.distinct())
    valid_sets = materialize_valid_sets(find_reachable_source_ids(inputs, campaigns_df))
    positions = (
        read_positions(destination, ENTITY_NAMES, inputs.rules.floor)
        if stop_at_watermarks
        else {}
    )
    watermarks = {
        name: position.watermark
        for name, position in positions.items()
        if not position.streamed
    }

    def stage_missing_rows(entity: Entity) -> Batch:
        key_col = get_approval_key_column(entity.name)
        valid_set = valid_sets[VALID_SET_BY_TABLE[entity.name]]
        approved_df = extract_subset(
            entity, inputs, valid_set.among, watermarks.get(entity.name)
        )
        target_df = destination.read(entity.target)
        # Skip the row comparison if the table has none of these keys, which is the usual case after a cleanse.
        if valid_set.among(target_df.select(key_col), key_col).isEmpty():
            return destination.stage(entity.target, approved_df)
        if valid_set.fits_broadcast:
            target_df = valid_set.among(target_df, key_col)
        missing_df = join_null_safe(
            approved_df,
            target_df.select(*entity.identity),
            entity.identity,
            "left_anti",
        )
        return destination.stage(entity.target, missing_df)

    batches = map_concurrently(inputs.spark, stage_missing_rows, ENTITIES)
    with destination.transaction() as txn:
        for batch in batches:
            txn.append(batch)
    return count_rows_per_key({batch.table.name: batch.rows for batch in batches})


def backfill_links_of_new_versions(
    spark: SparkSession, source: Source, destination: Target = None
) -> DataFrame:
    """Backfill each slot's older links for versions created since the last link load, and return the added rows.

    Run this before the next link load advances the watermark. It is idempotent and writes no audit log entry.
    """
    inputs = open_inputs(spark, source)
    destination = open_destination(spark, destination)
    missed_links_df = find_missed_link_pairs(
        inputs, read_table_watermark(inputs, LINK.name)
    )
    batch = destination.stage_missing(LINK, missed_links_df, LINKS.identity)
    with destination.transaction() as txn:
        txn.append(batch)
    return batch.rows
