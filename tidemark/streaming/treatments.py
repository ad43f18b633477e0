"""Streaming queries that cleanse the treatment feed on ingestion and monitor its volume."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.audit import MICRO_BATCH_LOAD_TYPE, RunClock, record_catch_up
from tidemark.functions.time import hour_start
from tidemark.model.entities import TREATMENTS
from tidemark.model.inputs import Source, open_inputs
from tidemark.model.schema import SRC_TREATMENT, SRC_VERSION, TREATMENT
from tidemark.model.treatments import rename_treatment_columns
from tidemark.operators.joins import (
    flag_members,
    filter_matched_or_null_keys,
    union_all,
)
from tidemark.operators.lookups import KeySet
from tidemark.operators.shares import repartition_by_keys, estimate_task_count
from tidemark.operators.skew import join_with_salting, plan_skew_join
from tidemark.plans.cleanse import compute_source_valid_sets
from tidemark.plans.load import validate_input_schemas, write_and_log
from tidemark.sinks.destination import Batch
from tidemark.sinks.warehouse import Target, WarehouseTransaction, open_warehouse
from tidemark.streaming.entities import read_loadable_stream
from tidemark.streaming.feed import start_transactional_stream
from tidemark.tables import LONG, TIMESTAMP, Table, columns

REJECTED_TREATMENT = Table("rejected_treatment", TREATMENT.schema)
TREATMENT_VOLUME = Table(
    "treatment_volume",
    columns(
        hour_start=TIMESTAMP, n_delivered=LONG, n_assignments=LONG, n_unmatched=LONG
    ),
    key="hour_start",
)
COUNTED_ASSIGNMENTS = Table(
    "counted_assignments", columns(id=LONG, pv_id=LONG, hour_start=TIMESTAMP)
)


def stream_cleanse_treatments(
    spark: SparkSession, source: Source, destination: Target = None
) -> DataFrame:
    """Append valid assignments to the treatment table and invalid ones to a quarantine table as they arrive.

    The set of valid versions is fixed when the stream starts. Each assignment is validated once, on its first
    delivery. A micro-batch may contain an entire backlog, so it is counted and repartitioned to bound task size.
    Returns the rows of both tables, distinguished by the ``kept`` flag.
    """
    inputs = open_inputs(spark, source)
    warehouse = open_warehouse(spark, destination)
    validate_input_schemas(TREATMENTS, inputs)
    valid_version_ids = compute_source_valid_sets(inputs, ["version"])["version"]

    def stage_new_assignments(
        table: Table, df: DataFrame, num_partitions: int
    ) -> Batch:
        deduplicated_df = repartition_by_keys(
            df, num_partitions, *table.names
        ).distinct()
        return warehouse.stage_missing(
            table, deduplicated_df, ["id"], among=[TREATMENT, REJECTED_TREATMENT]
        )

    def process_batch(batch_df: DataFrame, txn: WarehouseTransaction) -> None:
        clock = RunClock()
        validate_input_schemas(TREATMENTS, inputs)
        num_partitions = estimate_task_count(spark, batch_df.count())
        if valid_version_ids.is_decisive:
            batch_df, rejected_df = _split_valid_and_rejected(
                batch_df, valid_version_ids
            )
            txn.append(
                stage_new_assignments(REJECTED_TREATMENT, rejected_df, num_partitions)
            )
        write_and_log(
            txn,
            TREATMENTS,
            stage_new_assignments(TREATMENT, batch_df, num_partitions),
            clock,
            MICRO_BATCH_LOAD_TYPE,
        )

    run_clock = RunClock()
    stream_df = rename_treatment_columns(read_loadable_stream(inputs, SRC_TREATMENT))
    start_transactional_stream(
        "cleansed_treatment", stream_df, warehouse, process_batch
    ).awaitTermination()
    record_catch_up(warehouse, TREATMENT.name, run_clock)
    valid_df, rejected_df = warehouse.read_together(
        [TREATMENT, REJECTED_TREATMENT]
    ).values()
    return valid_df.selectExpr("*", "true AS kept").unionByName(
        rejected_df.selectExpr("*", "false AS kept")
    )


def stream_treatment_volume(
    spark: SparkSession, source: Source, destination: Target = None
) -> DataFrame:
    """Update and return hourly counts of deliveries, distinct assignments, and assignments with no matching version.

    Every delivery increments ``n_delivered``. The other counts are deduplicated by assignment id across batches.
    """
    inputs = open_inputs(spark, source)
    warehouse = open_warehouse(spark, destination)
    validate_input_schemas(TREATMENTS, inputs)

    def process_batch(batch_df: DataFrame, txn: WarehouseTransaction) -> None:
        validate_input_schemas(TREATMENTS, inputs)
        new_assignments = warehouse.stage_missing(
            COUNTED_ASSIGNMENTS, batch_df.distinct(), ["id"]
        )
        versions_df = inputs.read(SRC_VERSION).selectExpr("id AS pv_id")
        partial_counts_df = union_all(
            [
                batch_df.selectExpr(
                    "hour_start", "1L AS n_delivered", "true AS touched"
                ),
                flag_members(
                    new_assignments.rows, versions_df, "pv_id", "matched"
                ).selectExpr(
                    "hour_start",
                    "1L AS n_assignments",
                    "bigint(NOT matched) AS n_unmatched",
                ),
                warehouse.read(TREATMENT_VOLUME),
            ]
        )
        sum_exprs = [
            F.expr(f"sum({name}) AS {name}") for name in TREATMENT_VOLUME.names[1:]
        ]
        hourly_counts_df = partial_counts_df.groupBy("hour_start").agg(
            *sum_exprs, F.expr("max(touched) AS touched")
        )
        txn.upsert(
            warehouse.stage(
                TREATMENT_VOLUME, hourly_counts_df.filter("touched").drop("touched")
            )
        )
        txn.append(new_assignments)

    stream_df = (
        inputs.store(SRC_TREATMENT)
        .stream(SRC_TREATMENT)
        .filter("created_at IS NOT NULL")
    )
    with_hour_df = stream_df.select(
        "id", "pv_id", hour_start("created_at").alias("hour_start")
    )
    start_transactional_stream(
        TREATMENT_VOLUME.name, with_hour_df, warehouse, process_batch
    ).awaitTermination()
    return warehouse.read(TREATMENT_VOLUME)


def _split_valid_and_rejected(
    df: DataFrame, valid_version_ids: KeySet
) -> tuple[DataFrame, DataFrame]:
    """Split assignments into ``(valid, rejected)``. A null version id counts as valid."""
    non_null_df = df.filter("id_version IS NOT NULL")
    versions_df = valid_version_ids.named("id_version")
    if valid_version_ids.fits_broadcast:
        return filter_matched_or_null_keys(
            df, valid_version_ids, "id_version"
        ), valid_version_ids.without(non_null_df, "id_version")
    skew_plan = plan_skew_join(non_null_df, versions_df, "id_version")
    matched_df, unmatched_df = (
        join_with_salting(non_null_df, versions_df, "id_version", skew_plan, how)
        for how in ("semi", "anti")
    )
    return df.filter("id_version IS NULL").unionByName(matched_df), unmatched_df
