"""Steps that preview each table's next batch and the values the audit log would record for it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.audit import read_table_watermark
from tidemark.functions.ids import aggregate_id_list
from tidemark.model import entities
from tidemark.model.entities import Entity
from tidemark.model.inputs import Source, open_inputs
from tidemark.operators.joins import union_all


def next_batch(spark: SparkSession, entity: Entity, source: Source) -> DataFrame:
    """Return the target rows for source changes since the entity's watermark."""
    inputs = open_inputs(spark, source)
    return entity.extract(inputs, read_table_watermark(inputs, entity.name)).selectExpr(
        *entity.target.names
    )


def next_campaigns(spark: SparkSession, source: Source) -> DataFrame:
    """Return the campaigns that the next load would upsert."""
    return next_batch(spark, entities.CAMPAIGNS, source)


def next_tactics(spark: SparkSession, source: Source) -> DataFrame:
    """Return the tactics that the next load would upsert."""
    return next_batch(spark, entities.TACTICS, source)


def next_versions(spark: SparkSession, source: Source) -> DataFrame:
    """Return the versions that the next load would upsert."""
    return next_batch(spark, entities.VERSIONS, source)


def next_offers(spark: SparkSession, source: Source) -> DataFrame:
    """Return the offers that the next load would upsert."""
    return next_batch(spark, entities.OFFERS, source)


def next_links(spark: SparkSession, source: Source) -> DataFrame:
    """Return the links that the next load would append."""
    return next_batch(spark, entities.LINKS, source)


def next_treatments(spark: SparkSession, source: Source) -> DataFrame:
    """Return the treatment assignments that the next load would append."""
    return next_batch(spark, entities.TREATMENTS, source)


def full_load_sizes(spark: SparkSession, source: Source) -> DataFrame:
    """Return the row count that an initial load of each table would log, including duplicate keys."""
    inputs = open_inputs(spark, source)
    count_dfs = [
        entity.tally(inputs.changed(entity.source), inputs).selectExpr(
            f"'{entity.name}' AS table_name", "coalesce(sum(mentions), 0) AS row_count"
        )
        for entity in entities.ENTITIES
    ]
    return union_all(count_dfs)


def treatment_id_pages(
    spark: SparkSession, source: Source, page_width: int = 1000
) -> DataFrame:
    """Return an initial treatment load's IDs in the audit log's list format, paged by ranges of ``page_width`` IDs."""
    inputs = open_inputs(spark, source)
    ids_df = entities.TREATMENTS.tally(
        inputs.changed(entities.TREATMENTS.source), inputs
    )
    return ids_df.groupBy(F.expr(f"id DIV {page_width} AS page")).agg(
        aggregate_id_list("id", "mentions").alias("ids")
    )
