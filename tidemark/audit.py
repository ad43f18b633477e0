"""The audit log, with one row per non-empty load. A table's latest logged start time is its watermark.

Streaming micro-batches are also logged, but they do not advance the watermark because older files may still be unread.
"""

from __future__ import annotations

import time
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.ids import aggregate_id_list, chunk_id_list, split_id_list
from tidemark.functions.time import to_naive_utc, timestamp_ntz_lit, utc_now
from tidemark.limits import INLINE_IDS
from tidemark.model.inputs import Inputs
from tidemark.model.schema import CAUGHT_UP, UPDATE_LOG, UPDATE_LOG_IDS
from tidemark.operators.lookups import materialize_lookup
from tidemark.session import run_concurrently, create_local_df
from tidemark.sinks.destination import Destination, Transaction
from tidemark.sources.store import Store

# Every load is logged with this type, including appends.
LOAD_TYPE = "upsert"
MICRO_BATCH_LOAD_TYPE = "micro-batch"

CHUNK_CHARACTERS = 32_768

LOAD_KEY = ["table_name", "ingest_start_ts"]
ENTRY_KEY = [*LOAD_KEY, "ingest_end_ts", "load_type", "row_count", "ids_digest"]

LoadKey = tuple[str, datetime]


class RunClock:
    """Tracks a run's start time, captured before any data is read, and its elapsed time."""

    def __init__(self, started_at: datetime | None = None):
        self.start = to_naive_utc(started_at) if started_at else utc_now()
        self._origin = time.monotonic()

    def elapsed(self) -> timedelta:
        return timedelta(seconds=time.monotonic() - self._origin)


@dataclass(frozen=True)
class Position:
    """A table's watermark, and whether a stream has ever written to the table (possibly past the watermark)."""

    watermark: datetime
    streamed: bool = False


def read_latest_load_starts(
    store: Store | Inputs, table_names: Sequence[str]
) -> DataFrame:
    """Return ``latest_start``, ``log_rows`` and ``streamed`` for each requested table that appears in the log."""
    store = store.store(UPDATE_LOG) if isinstance(store, Inputs) else store
    starts_df = store.read(UPDATE_LOG).selectExpr(
        *LOAD_KEY, f"load_type <=> '{MICRO_BATCH_LOAD_TYPE}' AS partial"
    )
    if store.holds(CAUGHT_UP):
        starts_df = starts_df.unionByName(
            store.read(CAUGHT_UP), allowMissingColumns=True
        )
    return (
        starts_df.filter(F.col("table_name").isin(*table_names))
        .groupBy("table_name")
        .agg(
            F.expr(
                "max(ingest_start_ts) FILTER (WHERE partial IS NOT TRUE) AS latest_start"
            ),
            F.expr("count(partial) AS log_rows"),
            F.expr("count_if(partial) > 0 AS streamed"),
        )
    )


def read_positions(
    store: Store | Inputs, table_names: Sequence[str], floor: datetime
) -> dict[str, Position]:
    """Return each table's position. The watermark is the latest logged start time, defaulting to ``floor``.

    Watermarks are collected to the driver so that filters on them are pushed down to the source scans as literals.
    """
    start_rows = read_latest_load_starts(store, table_names).collect()
    positions = {
        row.table_name: Position(row.latest_start or floor, row.streamed)
        for row in start_rows
    }
    return {name: positions.get(name, Position(floor)) for name in table_names}


def read_watermarks(
    store: Store | Inputs, table_names: Sequence[str], floor: datetime
) -> dict[str, datetime]:
    """Return only the watermarks from :func:`read_positions`."""
    return {
        name: position.watermark
        for name, position in read_positions(store, table_names, floor).items()
    }


def read_table_watermark(inputs: Inputs, table_name: str) -> datetime:
    """Return one table's watermark from the audit log configured in ``inputs``."""
    return read_watermarks(inputs, [table_name], inputs.rules.floor)[table_name]


def record_load(
    txn: Transaction,
    table_name: str,
    clock: RunClock,
    ids_df: DataFrame,
    row_count: int,
    load_type: str = LOAD_TYPE,
) -> None:
    """Log a load after its rows are written. ``ids_df`` has ``id`` and ``mentions``, which sums to ``row_count``."""
    keyed_df = ids_df.withColumns(
        {
            "table_name": F.lit(table_name),
            "ingest_start_ts": timestamp_ntz_lit(clock.start),
        }
    )
    record_loads(
        txn,
        keyed_df,
        clock.elapsed(),
        {(table_name, clock.start): row_count},
        load_type,
    )


def record_catch_up(destination: Destination, table_name: str, clock: RunClock) -> None:
    """Advance a table's watermark to the start time of a stream that has processed every file it discovered."""
    destination.append(
        CAUGHT_UP,
        create_local_df(
            destination.spark, [(table_name, clock.start)], CAUGHT_UP.schema
        ),
    )


def count_rows_per_load(ids_df: DataFrame) -> dict[LoadKey, int]:
    """Return the row count of each load in ``ids_df``, keyed by ``table_name`` and ``ingest_start_ts``."""
    return {
        (name, start): count
        for name, start, count in ids_df.groupBy(*LOAD_KEY).sum("mentions").collect()
    }


def record_loads(
    txn: Transaction,
    ids_df: DataFrame,
    duration: timedelta,
    row_counts: Mapping[LoadKey, int],
    load_type: str = LOAD_TYPE,
) -> DataFrame:
    """Log several loads at once and return their new log rows.

    ``ids_df`` has the schema of the side table, which stores the ids of every load. A log row also inlines its ids
    as a list if they are within the limit, and has null otherwise. ``row_counts`` decides this before aggregation.
    """
    destination = txn.destination
    limit = INLINE_IDS.value(txn.destination.spark)
    oversized = {load: count for load, count in row_counts.items() if count > limit}
    if oversized:
        oversized_rows = [
            (name, ts, ts + duration, load_type, count, None)
            for (name, ts), count in oversized.items()
        ]
        inline_df = _build_log_entries(
            ids_df.filter(_matches_any_load(row_counts.keys() - oversized.keys())),
            duration,
            load_type,
        )
        entries_df = inline_df.unionByName(
            create_local_df(destination.spark, oversized_rows, UPDATE_LOG.schema)
        )
    else:
        fits_one_task = sum(row_counts.values()) <= limit
        entries_df = _build_log_entries(
            ids_df.coalesce(1) if fits_one_task else ids_df, duration, load_type
        )
    staged_log, staged_ids = run_concurrently(
        destination.spark,
        lambda: destination.stage(UPDATE_LOG, entries_df),
        lambda: destination.stage(UPDATE_LOG_IDS, ids_df),
    )
    txn.append(staged_log)
    txn.append(staged_ids)
    return staged_log.rows


def deduplicate_log_entries(log_df: DataFrame) -> DataFrame:
    """Return the distinct log rows, replacing each id list with its digest to avoid shuffling the lists."""
    return _with_digest(log_df).selectExpr(*ENTRY_KEY).distinct()


def explode_entry_ids(
    inputs: Inputs, table_names: Sequence[str] | None = None
) -> DataFrame:
    """Explode each distinct log row into ``id`` and ``mentions``, with the log row's occurrence count in ``n_copies``.

    Invalid tokens and null lists produce a null ``id``; a row with a null list also gets its ids from the side
    table. Lists are split into chunks before the shuffle that deduplicates log rows, so that a very long list is
    parsed in parallel.
    """
    store = inputs.store(UPDATE_LOG)
    log_df = store.read(UPDATE_LOG)
    if table_names is not None:
        log_df = log_df.filter(F.col("table_name").isin(*table_names))
    chunk_col = F.posexplode_outer(chunk_id_list("ids", CHUNK_CHARACTERS)).alias(
        "chunk_no", "chunk"
    )
    chunks_df = _count_duplicates(_with_digest(log_df).select(*ENTRY_KEY, chunk_col))
    tokens_df = chunks_df.withColumn("piece", F.explode_outer(split_id_list("chunk")))
    inline_df = tokens_df.selectExpr(
        *ENTRY_KEY, "n_copies", "try_cast(piece AS BIGINT) AS id", "1L AS mentions"
    )
    if not store.holds(UPDATE_LOG_IDS):
        return inline_df
    null_list_entries = materialize_lookup(
        _count_duplicates(
            _with_digest(log_df.filter("ids IS NULL")).selectExpr(*ENTRY_KEY)
        )
    )
    return inline_df.unionByName(
        store.read(UPDATE_LOG_IDS).join(null_list_entries.for_join(), LOAD_KEY)
    )


def read_logged_ids(
    inputs: Inputs, table_names: Sequence[str] | None = None
) -> DataFrame:
    """Return the rows of :func:`explode_entry_ids` that have a non-null ``id``."""
    return explode_entry_ids(inputs, table_names).filter("id IS NOT NULL")


def estimate_max_logged_ids(inputs: Inputs) -> int:
    """Bound the row count of :func:`read_logged_ids` by counting commas, as the logged ``row_count`` may be wrong."""
    store = inputs.store(UPDATE_LOG)
    token_count_sql = "octet_length(ids) - octet_length(replace(ids, ',')) + 1"
    (inline_count,) = (
        store.read(UPDATE_LOG)
        .selectExpr(f"coalesce(sum({token_count_sql}), 0)")
        .first()
    )
    return inline_count + (
        store.read(UPDATE_LOG_IDS).count() if store.holds(UPDATE_LOG_IDS) else 0
    )


def _matches_any_load(loads: Iterable[LoadKey]) -> Column:
    predicates = [
        (F.col("table_name") == name)
        & (F.col("ingest_start_ts") == timestamp_ntz_lit(ts))
        for name, ts in loads
    ]
    return reduce(or_, predicates, F.lit(False))


def _build_log_entries(
    ids_df: DataFrame, duration: timedelta, load_type: str
) -> DataFrame:
    aggregated_df = ids_df.groupBy(*LOAD_KEY).agg(
        F.expr("sum(mentions) AS row_count"),
        aggregate_id_list("id", "mentions").alias("ids"),
    )
    end_ts_sql = f"ingest_start_ts + INTERVAL '{duration.total_seconds():.6f}' SECOND AS ingest_end_ts"
    return aggregated_df.selectExpr("*", end_ts_sql, f"'{load_type}' AS load_type")


def _with_digest(log_df: DataFrame) -> DataFrame:
    return log_df.selectExpr("*", "sha2(ids, 256) AS ids_digest")


def _count_duplicates(df: DataFrame) -> DataFrame:
    return df.groupBy(*df.columns).agg(F.expr("count(*) AS n_copies"))
