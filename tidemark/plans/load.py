"""Incremental load: read rows changed since the last logged load, then transform, write and log them."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame

from tidemark.audit import LOAD_TYPE, Position, RunClock, read_positions, record_load
from tidemark.functions.time import timestamp_ntz_lit
from tidemark.model.entities import ENTITIES, LINKS, Entity
from tidemark.model.inputs import Inputs
from tidemark.model.links import find_missed_link_pairs
from tidemark.plans.rereading import stage_new_or_updated_rows
from tidemark.session import run_concurrently, map_concurrently
from tidemark.sinks.destination import Batch, Destination, Transaction
from tidemark.tables import Table

logger = logging.getLogger(__name__)


class LoadFailedError(RuntimeError):
    """Raised when some loads in a run failed. They committed nothing; the remaining loads completed."""


@dataclass(frozen=True)
class LoadOptions:
    """Row selection options for a load. By default, all rows with a timestamp after the watermark are read.

    ``started_at`` is the start time to log instead of the current time.
    ``as_of_start`` excludes rows that did not exist in the source at the start time, to replay a past run.
    ``lookback`` also reads a window before the watermark to pick up late-arriving rows. Only new or updated
    rows are written.
    ``stop_at_start`` defers rows with a timestamp after the start time to a later run, which would otherwise
    append them again. Upserts ignore it: they are idempotent, and deferring a tactic would cause the cleanse
    to delete its versions.
    ``backfill_links`` makes the link load also join new versions to older links with the same tactic and module.
    """

    started_at: datetime | None = None
    as_of_start: bool = False
    lookback: timedelta = timedelta(0)
    stop_at_start: bool = False
    backfill_links: bool = False


@dataclass(frozen=True)
class LoadResult:
    """Result of loading one table: the written batch, or the error message if the load failed."""

    table: Table
    batch: Batch | None = None
    rows_updated: int = 0
    error: str | None = None

    @property
    def table_name(self) -> str:
        return self.table.name

    @property
    def rows_written(self) -> int:
        return self.batch.count if self.batch else 0

    @property
    def rows_inserted(self) -> int:
        return self.rows_written - self.rows_updated

    @property
    def status(self) -> str:
        if self.error is not None:
            return "failed"
        return "loaded" if self.rows_written else "empty"


def load(
    entity: Entity,
    inputs: Inputs,
    destination: Destination,
    options: LoadOptions = LoadOptions(),
    position: Position | None = None,
) -> LoadResult:
    """Incrementally load one table from ``position``, which defaults to the one in the destination's audit log.

    The rows and their audit log entry are committed in one transaction, so an interrupted load changes
    nothing and can be retried without losing or duplicating rows. If a stream also writes to the table,
    the load skips the rows that the stream has already written.
    """
    clock = RunClock(options.started_at)
    _, position = run_concurrently(
        inputs.spark,
        lambda: validate_input_schemas(entity, inputs),
        lambda: position
        or read_positions(destination, [entity.name], inputs.rules.floor)[entity.name],
    )
    watermark = position.watermark
    changed_df = inputs.store(entity.source).snapshot(
        entity.source,
        _build_incremental_filter(entity, watermark, clock.start, options),
    )
    if options.backfill_links and entity is LINKS:
        link_pairs_df = entity.shape(changed_df, inputs).unionByName(
            find_missed_link_pairs(inputs, watermark - options.lookback)
        )
        batch = destination.stage_missing(entity.target, link_pairs_df, entity.identity)
    elif options.lookback or position.streamed:
        batch = stage_new_or_updated_rows(
            entity,
            changed_df,
            inputs,
            destination,
            clock.start if options.as_of_start else None,
        )
    else:
        batch = destination.stage(entity.target, entity.shape(changed_df, inputs))
    # Validate again: a new file may have arrived between the first schema check and the read.
    inputs.check(entity.source)
    with destination.transaction() as txn:
        rows_updated = write_and_log(txn, entity, batch, clock)
    logger.info(
        "%s: wrote %d rows changed after %s", entity.name, batch.count, watermark
    )
    return LoadResult(entity.target, batch, rows_updated)


def load_all(
    inputs: Inputs,
    destination: Destination,
    options: LoadOptions = LoadOptions(),
    entities: Sequence[Entity] = ENTITIES,
) -> list[LoadResult]:
    """Run the loads concurrently. A failed load is reported in its result and does not stop the others.

    All loads share one start time, captured before any of them reads. An update that one load sees and
    another misses therefore has a timestamp after every new watermark and is read again by the next run.
    """
    options = replace(options, started_at=RunClock(options.started_at).start)
    positions = read_positions(
        destination, [entity.name for entity in entities], inputs.rules.floor
    )

    def try_load(entity: Entity) -> LoadResult:
        try:
            return load(entity, inputs, destination, options, positions[entity.name])
        except Exception as error:
            message = f"{type(error).__name__}: {error}"
            logger.error(
                "%s: the load failed and changed nothing: %s", entity.name, message
            )
            return LoadResult(entity.target, error=message)

    return map_concurrently(destination.spark, try_load, entities)


def require_success(results: Sequence[LoadResult]) -> None:
    """Raise ``LoadFailedError`` with the combined error messages if any load failed."""
    errors = [
        f"{result.table_name}: {result.error}" for result in results if result.error
    ]
    if errors:
        raise LoadFailedError("\n".join(errors))


def load_late_rows(
    entity: Entity, inputs: Inputs, destination: Destination, options: LoadOptions
) -> DataFrame:
    """Run a load with a lookback and return the written rows; ``is_late`` flags those at or before the watermark."""
    position = read_positions(destination, [entity.name], inputs.rules.floor)[
        entity.name
    ]
    written_df = load(entity, inputs, destination, options, position).batch.rows
    is_late = written_df["modified_ts"] <= timestamp_ntz_lit(position.watermark)
    return written_df.select(*entity.target.names, is_late.alias("is_late"))


def validate_input_schemas(entity: Entity, inputs: Inputs) -> None:
    """Fail before any write if the source or a lookup table does not match its declared schema."""
    input_tables = {
        table.name: table
        for table in map(inputs.origin, (entity.source, *entity.lookups))
    }
    map_concurrently(inputs.spark, inputs.check, input_tables.values())


def write_and_log(
    txn: Transaction,
    entity: Entity,
    batch: Batch,
    clock: RunClock,
    load_type: str = LOAD_TYPE,
) -> int:
    """Upsert or append a batch and log it, skipping empty batches. Return the number of rows updated."""
    if not batch.count:
        return 0
    rows_updated = 0
    if entity.target.key:
        rows_updated = txn.upsert(batch)
    else:
        txn.append(batch)
    record_load(
        txn,
        entity.name,
        clock,
        entity.logged_ids(batch.rows),
        batch.mentions,
        load_type,
    )
    return rows_updated


def _build_incremental_filter(
    entity: Entity, watermark: datetime, start: datetime, options: LoadOptions
) -> Column:
    until = start if options.stop_at_start and not entity.target.key else None
    is_changed = entity.source.changed(watermark - options.lookback, until)
    return (
        is_changed & entity.source.existed_at(start)
        if options.as_of_start
        else is_changed
    )
