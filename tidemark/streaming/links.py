"""Stream-stream join of links and versions, which may arrive in any order and with unbounded delay."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.model.entities import LINKS
from tidemark.model.inputs import Source, open_inputs
from tidemark.model.links import filter_current_links
from tidemark.model.schema import SRC_LINK, SRC_VERSION
from tidemark.operators.grids import join_many_to_many
from tidemark.operators.joins import union_all
from tidemark.operators.lookups import Lookup
from tidemark.plans.load import validate_input_schemas
from tidemark.session import run_concurrently
from tidemark.sinks.destination import Batch
from tidemark.sinks.warehouse import (
    Target,
    Warehouse,
    WarehouseTransaction,
    open_warehouse,
)
from tidemark.streaming.entities import read_loadable_stream
from tidemark.streaming.feed import start_transactional_stream
from tidemark.tables import LONG, TIMESTAMP, Table, columns

_LINK_JOIN_KEYS = ["id_tactic", "id_module"]

LINK_VERSION_PAIRS = Table(
    "link_version_pairs",
    columns(
        id_link=LONG,
        id_version=LONG,
        id_tactic=LONG,
        id_module=LONG,
        first_link_ts=TIMESTAMP,
    ),
)
SEEN_LINKS = Table(
    "seen_links",
    columns(id_link=LONG, id_tactic=LONG, id_module=LONG, first_link_ts=TIMESTAMP),
)
SEEN_VERSIONS = Table(
    "seen_versions", columns(id_version=LONG, id_tactic=LONG, id_module=LONG)
)


def stream_links_with_versions(
    spark: SparkSession, source: Source, destination: Target = None
) -> DataFrame:
    """Update and return the link-version pairs, with each link's earliest timestamp per (tactic, module) join key."""
    inputs = open_inputs(spark, source)
    warehouse = open_warehouse(spark, destination)
    validate_input_schemas(LINKS, inputs)
    join_key_exprs = ["tactic_id AS id_tactic", "module_id AS id_module"]
    links_df = filter_current_links(read_loadable_stream(inputs, SRC_LINK))
    versions_df = inputs.store(SRC_VERSION).stream(SRC_VERSION)
    combined_df = union_all(
        [
            links_df.selectExpr(
                "id AS id_link", *join_key_exprs, "created_ts AS first_link_ts"
            ),
            versions_df.selectExpr("id AS id_version", *join_key_exprs),
        ]
    )
    joinable_df = combined_df.filter("id_tactic IS NOT NULL AND id_module IS NOT NULL")

    def process_batch(batch_df: DataFrame, txn: WarehouseTransaction) -> None:
        validate_input_schemas(LINKS, inputs)
        update_link_version_pairs(batch_df, txn)

    start_transactional_stream(
        LINK_VERSION_PAIRS.name, joinable_df, warehouse, process_batch
    ).awaitTermination()
    return warehouse.read(LINK_VERSION_PAIRS)


def update_link_version_pairs(batch_df: DataFrame, txn: WarehouseTransaction) -> None:
    """Update the pairs for one micro-batch, in which each row has either ``id_link`` or ``id_version``.

    All pairs are recomputed for links in the batch, because an earlier timestamp may have arrived for them.
    Other links are joined only to the new versions.
    """
    warehouse = txn.destination
    incoming_versions_df = (
        batch_df.filter("id_version IS NOT NULL")
        .selectExpr(*SEEN_VERSIONS.names)
        .distinct()
    )
    incoming_links_df = batch_df.filter("id_link IS NOT NULL").selectExpr(
        *SEEN_LINKS.names
    )
    new_versions, affected_links = run_concurrently(
        warehouse.spark,
        lambda: warehouse.stage_missing(
            SEEN_VERSIONS, incoming_versions_df, ["id_version"]
        ),
        lambda: _stage_affected_links(warehouse, incoming_links_df),
    )
    affected_link_ids = affected_links.key_set("id_link")

    versions_df = _prefilter_state(
        affected_links, warehouse.read(SEEN_VERSIONS)
    ).unionByName(new_versions.rows)
    pairs_df = join_many_to_many(affected_links.rows, versions_df, _LINK_JOIN_KEYS)
    if new_versions.count:
        other_links_df = affected_link_ids.without(
            _prefilter_state(new_versions, warehouse.read(SEEN_LINKS)), "id_link"
        )
        pairs_df = pairs_df.unionByName(
            join_many_to_many(other_links_df, new_versions.rows, _LINK_JOIN_KEYS)
        )
    for staged_batch in (warehouse.stage(LINK_VERSION_PAIRS, pairs_df), affected_links):
        if affected_link_ids.count:
            txn.delete_keys(staged_batch.table, "id_link", affected_link_ids)
        txn.append(staged_batch)
    txn.append(new_versions)


def _prefilter_state(batch: Batch, state_df: DataFrame) -> DataFrame:
    """Filter the state to a small batch's join keys during the scan. For a large batch, return it unfiltered."""
    key_lookup = Lookup(batch.rows.select(*_LINK_JOIN_KEYS), batch.count)
    return (
        state_df.join(key_lookup.for_join(), _LINK_JOIN_KEYS, "left_semi")
        if key_lookup.is_small
        else state_df
    )


def _stage_affected_links(warehouse: Warehouse, incoming_df: DataFrame) -> Batch:
    """Stage every existing or new join key of the incoming links, with the earliest timestamp seen so far."""

    def aggregate_min_timestamp(df: DataFrame) -> DataFrame:
        return df.groupBy("id_link", *_LINK_JOIN_KEYS).agg(
            F.expr("min(first_link_ts) AS first_link_ts")
        )

    incoming_batch = warehouse.stage(SEEN_LINKS, aggregate_min_timestamp(incoming_df))
    if not incoming_batch.count or not warehouse.holds(SEEN_LINKS):
        return incoming_batch
    existing_df = incoming_batch.key_set("id_link").among(
        warehouse.read(SEEN_LINKS), "id_link"
    )
    merged_batch = warehouse.stage(
        SEEN_LINKS,
        aggregate_min_timestamp(incoming_batch.rows.unionByName(existing_df)),
    )
    incoming_batch.discard()
    return merged_batch
