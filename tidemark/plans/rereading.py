"""Idempotent staging of source rows that may already have been written, as with a stream or a lookback window."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame

from tidemark.model.campaigns import get_latest_records
from tidemark.model.entities import Entity
from tidemark.model.inputs import Inputs
from tidemark.model.versions import POSITION_SORT_COLUMNS
from tidemark.operators.joins import join_null_safe
from tidemark.operators.lookups import materialize_key_set
from tidemark.operators.merge import filter_new_or_updated
from tidemark.sinks.destination import Batch, Destination
from tidemark.sinks.warehouse import Warehouse


def stage_new_or_updated_rows(
    entity: Entity,
    source_df: DataFrame,
    inputs: Inputs,
    destination: Destination,
    as_of: datetime | None = None,
) -> Batch:
    """Stage only the missing rows for an append-only table, or the new and updated rows for a keyed table.

    A warehouse tracks each record's revision. Without revisions, a keyed row counts as updated if it differs from
    the stored row in any non-position column. To keep a stale state from being mistaken for an update, the history
    up to ``as_of`` is read for records with no update timestamp: an update may be dated before the record's creation.
    """
    table, key = entity.target, entity.target.key
    if not key:
        return destination.stage_missing(
            table, entity.shape(source_df, inputs), entity.identity
        )

    tracks_revisions = (
        isinstance(destination, Warehouse) and "revision" in table.tracking.names
    )
    if entity.source.updated and not entity.source.keeps_states:
        source_df = get_latest_records(source_df)
    elif entity.source.keeps_states and not tracks_revisions:
        ids_without_update = materialize_key_set(
            source_df.filter(f"{entity.source.updated} IS NULL").select("id")
        )
        if ids_without_update.count:
            source_df = source_df.unionByName(
                ids_without_update.among(
                    inputs.changed(entity.source, until=as_of), "id"
                )
            )
    candidate_batch = destination.stage(table, entity.shape(source_df, inputs))
    if not candidate_batch.count or not destination.holds(table):
        return candidate_batch

    if tracks_revisions:
        stored_df = candidate_batch.key_set(key).among(
            destination.read(table, tracking=True), key
        )
        changed_df = filter_new_or_updated(
            candidate_batch.rows, stored_df, key, "revision"
        )
    else:
        id_column = entity.identity[0]
        compare_columns = [
            name for name in table.names if name not in POSITION_SORT_COLUMNS
        ]
        stored_df = candidate_batch.key_set(id_column).among(
            destination.read(table), id_column
        )
        changed_df = join_null_safe(
            candidate_batch.rows,
            stored_df.select(*compare_columns),
            compare_columns,
            "left_anti",
        )
    batch = destination.stage(table, changed_df)
    candidate_batch.discard()
    return batch
