"""Source validation: quarantine the rows that every load would silently skip."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidemark.functions.ids import id_not_in
from tidemark.model.entities import ENTITIES, LINKS, VERSIONS, Entity
from tidemark.model.inputs import Inputs, Source, open_inputs
from tidemark.model.links import LINK_JOIN_KEYS, summarize_versions_by_join_key
from tidemark.operators.joins import join_aggregated, union_all
from tidemark.session import map_concurrently
from tidemark.sinks.destination import Batch
from tidemark.sinks.warehouse import Target, open_destination
from tidemark.tables import TEXT, Table, columns


def get_quarantine_table(entity: Entity) -> Table:
    """Return the table for an entity's unloadable rows: the full source schema plus a ``reason`` column."""
    return Table(
        f"unloadable_{entity.name}",
        StructType([*entity.source.schema, *columns(reason=TEXT)]),
    )


def find_unloadable_rows(entity: Entity, inputs: Inputs) -> DataFrame:
    """Return the source rows that even an initial load would skip, with the first matching ``reason``."""
    source, rules = entity.source, inputs.rules
    df = inputs.read(source)
    reject_conditions = {
        "no_stamp": source.stamp().isNull(),
        "too_old": source.changed(None, rules.floor),
    }
    if entity is VERSIONS:
        reject_conditions["no_tactic"] = F.expr("tactic_id IS NULL")
        reject_conditions["excluded_tactic"] = ~id_not_in(
            "tactic_id", rules.excluded_tactics
        )
    elif entity is LINKS:
        df = join_aggregated(
            df, summarize_versions_by_join_key(inputs), LINK_JOIN_KEYS, "left"
        )
        reject_conditions["outdated"] = F.expr("outdated_flag")
        reject_conditions["flag_unknown"] = F.expr("outdated_flag IS NULL")
        reject_conditions["no_version"] = F.expr("n_versions IS NULL")
    reason = F.coalesce(
        *[F.when(condition, name) for name, condition in reject_conditions.items()]
    )
    return (
        df.withColumn("reason", reason)
        .filter("reason IS NOT NULL")
        .selectExpr(*source.names, "reason")
    )


def unloadable_rows(
    spark: SparkSession, source: Source, destination: Target = None
) -> DataFrame:
    """Validate the six sources, overwrite their quarantine tables, and count quarantined rows per id and reason.

    A source with a missing declared column or a non-integer id is rejected before any table is modified.
    """
    inputs, destination = open_inputs(spark, source), open_destination(
        spark, destination
    )

    def stage_unloadable_rows(entity: Entity) -> Batch:
        inputs.check(entity.source)
        return destination.stage(
            get_quarantine_table(entity), find_unloadable_rows(entity, inputs)
        )

    batches = map_concurrently(spark, stage_unloadable_rows, ENTITIES)
    with destination.transaction() as txn:
        for batch in batches:
            txn.replace(batch)
    quarantined_df = union_all(
        batch.rows.selectExpr(f"'{entity.name}' AS table_name", "id", "reason")
        for entity, batch in zip(ENTITIES, batches, strict=True)
    )
    return quarantined_df.groupBy("table_name", "id", "reason").agg(
        F.expr("count(*) AS n_rows")
    )
