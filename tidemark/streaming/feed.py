"""Exactly-once micro-batch writes to a warehouse."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from uuid import uuid4

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tidemark.session import map_concurrently
from tidemark.sinks.warehouse import Warehouse, WarehouseTransaction

BatchHandler = Callable[[DataFrame, WarehouseTransaction], None]


def start_transactional_stream(
    name: str,
    stream_df: DataFrame,
    warehouse: Warehouse,
    batch_handler: BatchHandler,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that passes each micro-batch to ``batch_handler`` inside a transaction.

    Spark replays a micro-batch if the query stops before checkpointing it as complete. The batch id is committed
    with the batch's changes, so the replay is skipped. The query terminates once it has caught up, unless a
    trigger ``interval`` such as ``'1 minute'`` is given, in which case it keeps polling.
    """
    stream_id = _get_checkpoint_id(warehouse, name)

    def process_batch_once(batch_df: DataFrame, batch_id: int) -> None:
        with warehouse.transaction() as txn:
            if txn.claim_micro_batch(stream_id, batch_id):
                batch_handler(batch_df, txn)

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = stream_df.writeStream.option(
        "checkpointLocation", warehouse.folder.url(f"streams/{name}")
    )
    return writer.foreachBatch(process_batch_once).trigger(**trigger).start()


def await_all(spark: SparkSession, queries: Iterable[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and re-raise its error."""
    started_queries: list[StreamingQuery] = []

    def stop_all() -> None:
        for query in started_queries:
            query.stop()

    def await_query(query: StreamingQuery) -> None:
        try:
            query.awaitTermination()
        except StreamingQueryException:
            stop_all()
            raise

    try:
        started_queries.extend(queries)
        map_concurrently(spark, await_query, started_queries)
    finally:
        stop_all()


def _get_checkpoint_id(warehouse: Warehouse, name: str) -> str:
    """Get or create an id unique to the stream's checkpoint, because a new checkpoint restarts batch ids at 0."""
    id_path = f"streams/{name}/id"
    if not warehouse.folder.exists(id_path):
        warehouse.folder.publish_text(id_path, f"{name}-{uuid4().hex}")
    return warehouse.folder.read_text(id_path)
