"""Table repair and maintenance. Each change is one transaction, so a failure leaves the table unchanged."""

from __future__ import annotations

from collections.abc import Sequence
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.model.entities import ENTITIES, Entity
from tidemark.model.inputs import Inputs, Source, open_inputs
from tidemark.model.schema import SRC_LINK
from tidemark.operators.joins import union_all
from tidemark.operators.lookups import KeySet, materialize_lookup
from tidemark.operators.shares import estimate_task_count
from tidemark.session import checkpoint, map_concurrently
from tidemark.sinks.destination import Destination
from tidemark.sinks.warehouse import Target, Warehouse, open_destination
from tidemark.tables import Table

# Tables are clustered by their leading id column. The next columns split an id whose rows span several files.
MAX_CLUSTERING_COLUMNS = 3

TARGET_FILE_BYTES = 256 * 1024 * 1024


def deduplicate_table(destination: Destination, table: Table) -> DataFrame:
    """Remove exact duplicate rows from an append-only table whose first column is a non-null id.

    Only the id column is shuffled for the whole table; full rows are compared only for repeated ids.
    Returns each row that had duplicates, with a ``copies_removed`` count.
    """
    id_column = table.names[0]
    stored_df = destination.read(table)
    repeated_ids = materialize_lookup(
        stored_df.groupBy(id_column).count().filter("count > 1").select(id_column)
    )
    candidate_keys = KeySet(repeated_ids.rows, repeated_ids.count)
    candidates_df = stored_df.join(
        candidate_keys.named(id_column), id_column, "left_semi"
    )
    counts_df = checkpoint(
        candidates_df.groupBy(*table.names).agg(
            F.expr("count(*) - 1 AS copies_removed")
        )
    )
    duplicates_df = counts_df.filter("copies_removed > 0")
    if not duplicates_df.isEmpty():
        deduplicated_batch = destination.stage(table, counts_df.drop("copies_removed"))
        with destination.transaction() as txn:
            txn.delete_keys(table, id_column, candidate_keys)
            txn.append(deduplicated_batch)
    return duplicates_df


def propagate_source_deletes(
    inputs: Inputs, destination: Destination, entities: Sequence[Entity] = ENTITIES
) -> DataFrame:
    """Delete records that were deleted or flagged outdated in the source, since loads never propagate deletes.

    Returns ``table_name``, the source ``id``, the ``reason`` ('deleted' or 'outdated') and the ``n_rows`` removed.
    """
    with destination.transaction() as txn:

        def apply_deletes(entity: Entity) -> DataFrame:
            inputs.check(entity.source)
            deletes = materialize_lookup(
                _find_source_deletes(entity, inputs, destination)
            )
            if deletes.count:
                txn.delete_keys(
                    entity.target,
                    entity.identity[0],
                    KeySet(deletes.rows.select("id"), deletes.count),
                )
            return deletes.rows.selectExpr(f"'{entity.name}' AS table_name", "*")

        return union_all(map_concurrently(inputs.spark, apply_deletes, entities))


def delete_outdated_links(
    spark: SparkSession, source: Source, destination: Target = None
) -> DataFrame:
    """Delete the rows flagged outdated from a stored copy of the source links, and return the remaining rows.

    Rows whose flag is false or null are kept. The copy is created first if it does not exist.
    """
    inputs = open_inputs(spark, source)
    destination = open_destination(spark, destination)
    if not destination.holds(SRC_LINK):
        destination.append(SRC_LINK, inputs.read(SRC_LINK))
    with destination.transaction() as txn:
        txn.delete_where(SRC_LINK, "outdated_flag")
    return destination.read(SRC_LINK)


def compact(
    warehouse: Warehouse, table: Table, target_file_bytes: int = TARGET_FILE_BYTES
) -> None:
    """Rewrite a fragmented table into files of about ``target_file_bytes``, range-partitioned by its leading columns.

    A table is fragmented if it has at least twice as many files as needed. Merged files compress better, so
    compaction repeats until the table is no longer fragmented, which makes a second call a no-op.
    """
    clustering_columns = table.names[:MAX_CLUSTERING_COLUMNS]
    while True:
        num_files, size_bytes = warehouse.footprint(table)
        target_num_files = max(ceil(size_bytes / target_file_bytes), 1)
        if num_files < 2 * target_num_files:
            return
        runs_per_file = ceil(
            estimate_task_count(warehouse.spark, warehouse.row_count(table), size_bytes)
            / target_num_files
        )
        with warehouse.transaction() as txn:
            clustered_df = _cluster_rows(
                warehouse.read(table, tracking=True),
                clustering_columns,
                target_num_files,
                runs_per_file,
            )
            txn.replace(warehouse.stage_as_partitioned(table, clustered_df))


def _cluster_rows(
    df: DataFrame, clustering_columns: Sequence[str], num_files: int, runs_per_file: int
) -> DataFrame:
    """Return one partition per output file, made up of sorted runs over adjacent key ranges in arrival order.

    A file's rows take many times its on-disk size in memory, so each run is sorted in a separate task and the
    task that writes the file only streams them through.
    """
    sorted_runs_df = df.repartitionByRange(
        num_files * runs_per_file, *clustering_columns
    ).sortWithinPartitions(*clustering_columns)
    if runs_per_file == 1:
        return sorted_runs_df
    with_file_id_df = sorted_runs_df.withColumn(
        "_file", F.expr(f"int(spark_partition_id() DIV {runs_per_file})")
    )
    return with_file_id_df.repartitionById(num_files, F.col("_file")).drop("_file")


def _find_source_deletes(
    entity: Entity, inputs: Inputs, destination: Destination
) -> DataFrame:
    """Return the stored ids that are missing from the source or flagged outdated there.

    An empty source yields no deletes: a failed delivery is more likely than the deletion of every record.
    """
    source_df = inputs.read(entity.source)
    outdated_expr = "outdated_flag" if entity.source is SRC_LINK else "false"
    combined_df = union_all(
        [
            destination.read(entity.target).selectExpr(
                f"{entity.identity[0]} AS id", "true AS stored"
            ),
            source_df.selectExpr(
                "id", "false AS stored", f"{outdated_expr} AS outdated"
            ),
        ]
    )
    id_status_df = combined_df.groupBy("id").agg(
        F.expr(
            "CASE WHEN bool_and(stored) THEN 'deleted' WHEN bool_and(outdated) THEN 'outdated' END AS reason"
        ),
        F.expr("count_if(stored) AS n_rows"),
    )
    return id_status_df.filter("reason IS NOT NULL AND n_rows > 0").filter(
        F.lit(not source_df.isEmpty())
    )
