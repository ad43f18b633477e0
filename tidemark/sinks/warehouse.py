"""Parquet tables with atomic, multi-table commits.

Spark cannot update Parquet in place, and overwriting a path loses data if the job fails. Spark therefore only
writes new directories under ``data/``, and a small numbered commit file under ``commits/`` lists the paths of
each table. Changes become visible to readers only when that file is published.
"""

from __future__ import annotations

import json
import threading
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field
from posixpath import basename, dirname
from zlib import crc32

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.files import Folder
from tidemark.operators.joins import filter_matched_or_null_keys, filter_unmatched_keys
from tidemark.operators.lookups import KeySet, materialize_key_set
from tidemark.operators.merge import fill_missing_columns_from_target
from tidemark.session import checkpoint, create_local_df, create_scratch_path
from tidemark.sinks.destination import Batch, Destination, Transaction
from tidemark.sources.store import NameMapping
from tidemark.tables import Table

Selection = Callable[[DataFrame], DataFrame]
Target = Destination | str | None

_commit_lock = threading.Lock()


class ConcurrentModificationError(RuntimeError):
    """Another writer committed first, or modified a table that this transaction rewrote. Nothing was committed."""


@dataclass
class Commit:
    """The data paths and row count of every table, and the last micro-batch ID committed by each stream."""

    number: int = 0
    paths: dict[str, list[str]] = field(default_factory=dict)
    rows: dict[str, int] = field(default_factory=dict)
    streams: dict[str, int] = field(default_factory=dict)


class Warehouse(Destination):
    """A directory of Parquet tables that supports a single writer application and any number of readers.

    Deletes and upserts are copy-on-write and rewrite only the files that contain an affected row. Keyed tables are
    range-partitioned by key, so changes to nearby IDs touch few files and data skipping prunes the rest.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        column_names: Mapping[str, NameMapping] | None = None,
    ):
        super().__init__(spark, column_names=column_names)
        self.folder = Folder(spark, root)
        self._data = Folder(spark, self.folder.url("data"))
        self._last_seen: Commit | None = None

    @property
    def staging(self) -> Folder:
        return self._data

    def latest_commit(self) -> Commit:
        """Return the latest commit. Only the first call lists the commits; later calls probe for the next number."""
        commit = self._last_seen or self._read_commit(
            self.folder.last_matching("commits/*.json")
        )
        while self.folder.exists(next_path := _commit_path(commit.number + 1)):
            commit = self._read_commit(next_path)
        self._last_seen = commit
        return commit

    def holds(self, table: Table) -> bool:
        return table.name in self.latest_commit().paths

    def row_count(self, table: Table) -> int:
        return self.latest_commit().rows.get(table.name, 0)

    def footprint(self, table: Table) -> tuple[int, int]:
        """Return the table's file count and total size in bytes."""
        paths = self.latest_commit().paths.get(table.name)
        if not paths:
            return 0, 0
        files_df = self.spark.read.format("binaryFile").load(
            list(map(self._data.url, paths))
        )
        return tuple(files_df.agg(F.count("*"), F.sum("length")).first())

    def read(self, table: Table, *, tracking: bool = False) -> DataFrame:
        """Read a snapshot of the table at the latest commit. Later commits do not affect the returned DataFrame."""
        paths = self.latest_commit().paths.get(table.name, [])
        return self.read_paths(table, paths, tracking=tracking)

    def read_together(self, tables: Sequence[Table]) -> dict[str, DataFrame]:
        """Read several tables at the same commit, so a transaction is visible in all of them or in none."""
        paths = self.latest_commit().paths
        return {
            table.name: self.read_paths(table, paths.get(table.name, []))
            for table in tables
        }

    def read_paths(
        self, table: Table, paths: Sequence[str], *, tracking: bool = False
    ) -> DataFrame:
        schema = table.tracked_schema if tracking else table.schema
        if not paths:
            return create_local_df(self.spark, [], schema)
        df = self.spark.read.schema(self.own_schema(table, schema)).parquet(
            *map(self._data.url, paths)
        )
        return df.toDF(*schema.names) if table.name in self.column_names else df

    def stage(self, table: Table, df: DataFrame) -> Batch:
        """Stage a batch, then range-partition it if it is keyed and spans several files.

        Range boundaries are cheap to compute once the data has been written.
        """
        batch = self.stage_as_partitioned(table, df)
        if (
            table.key not in df.columns
            or self._data.count(f"{batch.path}/*.parquet") <= 1
        ):
            return batch
        repartitioned_batch = self.stage_in_ranges(table, batch.rows)
        batch.discard()
        return repartitioned_batch

    def stage_in_ranges(self, table: Table, df: DataFrame) -> Batch:
        """Stage rows in sorted files, range-partitioned by key. The leading ID column distributes keyless rows."""
        sort_cols = [
            name
            for name in dict.fromkeys([table.key, table.names[0]])
            if name in df.columns
        ]
        return self.stage_as_partitioned(
            table, df.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
        )

    def stage_as_partitioned(self, table: Table, df: DataFrame) -> Batch:
        """Stage one file per partition, preserving the caller's partitioning and sort order."""
        return super().stage(table, df)

    @contextmanager
    def transaction(self) -> Iterator[WarehouseTransaction]:
        txn = WarehouseTransaction(self)
        yield txn
        if txn.is_empty:
            return
        with _commit_lock:
            commit = txn.applied_to(self.latest_commit())
            try:
                self.folder.publish_text(
                    _commit_path(commit.number), json.dumps(asdict(commit))
                )
            except FileExistsError:
                raise ConcurrentModificationError(
                    "another application is writing to this warehouse"
                ) from None

    def unused_files(self) -> list[str]:
        """List data files that are no longer referenced, or that an interrupted job never committed.

        Nothing is deleted here. That is left to a retention job that knows no reader or writer is active.
        """
        referenced = {
            path for paths in self.latest_commit().paths.values() for path in paths
        }
        files = self._data.matching("*/*/*.parquet")
        return [
            self._data.url(file)
            for file in files
            if file not in referenced and dirname(file) not in referenced
        ]

    def _read_commit(self, path: str | None) -> Commit:
        return Commit(**json.loads(self.folder.read_text(path))) if path else Commit()


class WarehouseTransaction(Transaction):
    """Buffers changes on top of the latest commit. Threads may share it if each writes to a different table."""

    destination: Warehouse

    def __init__(self, destination: Warehouse):
        super().__init__(destination)
        self._base = destination.latest_commit()
        self._draft = Commit()
        self._rewritten: set[str] = set()

    @property
    def is_empty(self) -> bool:
        return not self._draft.paths and not self._draft.streams

    def claim_micro_batch(self, stream: str, batch_id: int) -> bool:
        """Record a micro-batch ID in this transaction. Return False if the micro-batch was already committed."""
        if batch_id <= self._base.streams.get(stream, -1):
            return False
        self._draft.streams[stream] = batch_id
        return True

    def append(self, batch: Batch) -> None:
        if batch.count:
            table = batch.table
            self._set(
                table,
                [*self._paths(table), batch.path],
                self._rows(table) + batch.count,
            )

    def replace(self, batch: Batch) -> None:
        self._rewritten.add(batch.table.name)
        self._set(batch.table, [], 0)
        self.append(batch)

    def upsert(self, batch: Batch) -> int:
        """Delete existing rows with matching keys, append the staged files and return the overwritten row count."""
        table, key = batch.table, batch.key
        if not batch.count:
            return 0
        self._rewritten.add(table.name)
        overwritten_count = 0
        if self._rows(table):
            keys = batch.key_set(key)
            if not set(table.names).issubset(batch.schema.names):
                existing_df = keys.among(self._read(table, self._paths(table)), key)
                batch = self.destination.stage(
                    table,
                    fill_missing_columns_from_target(batch.rows, existing_df, key),
                )
            overwritten_count = self.delete_keys(table, key, keys)
        self.append(batch)
        return overwritten_count

    def delete_where(self, table: Table, condition: str) -> int:
        deletes_df = self._tagged(table).filter(condition)
        return self._delete(
            table, deletes_df, lambda df: df.filter(f"({condition}) IS NOT TRUE")
        )

    def delete_keys(self, table: Table, column: str, keys: KeySet) -> int:
        return self._delete(
            table,
            keys.among(self._tagged(table), column),
            lambda df: keys.without(df, column),
        )

    def retain_keys(self, table: Table, column: str, keys: KeySet) -> int:
        """Delete rows whose ``column`` is non-null and not in ``keys``.

        A key set too large to broadcast in any form is joined to row counts per file and key instead of the full
        rows. The affected files are then filtered against the keys to delete, which are usually few.
        """
        if keys.fits_broadcast:
            deletes_df = keys.without(
                self._tagged(table).filter(F.col(column).isNotNull()), column
            )
            return self._delete(
                table,
                deletes_df,
                lambda df: filter_matched_or_null_keys(df, keys, column),
            )
        counts_df = (
            self._tagged(table)
            .groupBy("_file", column)
            .agg(F.count("*").alias("_rows"))
        )
        deletes_df = checkpoint(
            filter_unmatched_keys(counts_df, keys.named(column), column)
        )
        return self._delete(
            table,
            deletes_df,
            lambda df: materialize_key_set(deletes_df.select(column)).without(
                df, column
            ),
        )

    def applied_to(self, latest: Commit) -> Commit:
        """Build the next commit on top of ``latest``.

        Appends are merged with concurrent changes. Rewriting a table that has since changed is a conflict.
        """
        paths = dict(latest.paths)
        row_counts = dict(latest.rows)
        for name, draft_paths in self._draft.paths.items():
            base_paths = self._base.paths.get(name, [])
            current_paths = paths.get(name, [])
            if name not in self._rewritten:
                paths[name] = current_paths + draft_paths[len(base_paths) :]
            elif current_paths == base_paths:
                paths[name] = draft_paths
            else:
                raise ConcurrentModificationError(
                    f"{name} changed while it was being rewritten"
                )
            row_counts[name] = (
                row_counts.get(name, 0)
                + self._draft.rows[name]
                - self._base.rows.get(name, 0)
            )
        return Commit(
            latest.number + 1,
            paths,
            row_counts,
            {**latest.streams, **self._draft.streams},
        )

    def _tagged(self, table: Table) -> DataFrame:
        """Read the table with two helper columns: ``_file`` (CRC32 of the file name) and ``_rows`` (always 1)."""
        checksum_expr = (
            "crc32(binary(_metadata.file_name))" if self._paths(table) else "0L"
        )
        return self._read(table, self._paths(table)).selectExpr(
            "*", f"{checksum_expr} AS _file", "1L AS _rows"
        )

    def _delete(
        self, table: Table, deletes_df: DataFrame, filter_retained: Selection
    ) -> int:
        """Rewrite the files referenced by ``deletes_df``. On a checksum collision, both files are rewritten."""
        deletes_per_file = dict(deletes_df.groupBy("_file").sum("_rows").collect())
        if not deletes_per_file:
            return 0
        files = sorted(
            _relative_data_path(table, url)
            for url in self._read(table, self._paths(table)).inputFiles()
        )
        affected_files = {
            file for file in files if crc32(basename(file).encode()) in deletes_per_file
        }
        affected_dirs = {dirname(file) for file in affected_files}.intersection(
            self._paths(table)
        )
        paths = self._paths(table) + [
            file for file in files if dirname(file) in affected_dirs
        ]
        unchanged_paths = [
            path
            for path in paths
            if path not in affected_dirs and path not in affected_files
        ]

        deleted_count = sum(deletes_per_file.values())
        needs_repartition = table.key and len(affected_files) > 1
        stage = (
            self.destination.stage_in_ranges
            if needs_repartition
            else self.destination.stage_as_partitioned
        )
        retained_batch = stage(
            table, filter_retained(self._read(table, sorted(affected_files)))
        )
        self._rewritten.add(table.name)
        self._set(
            table,
            unchanged_paths,
            self._rows(table) - deleted_count - retained_batch.count,
        )
        self.append(retained_batch)
        return deleted_count

    def _read(self, table: Table, paths: Sequence[str]) -> DataFrame:
        return self.destination.read_paths(table, paths, tracking=True)

    def _paths(self, table: Table) -> list[str]:
        return self._draft.paths.get(table.name, self._base.paths.get(table.name, []))

    def _rows(self, table: Table) -> int:
        return self._draft.rows.get(table.name, self._base.rows.get(table.name, 0))

    def _set(self, table: Table, paths: list[str], row_count: int) -> None:
        self._draft.paths[table.name] = paths
        self._draft.rows[table.name] = row_count


def open_destination(spark: SparkSession, destination: Target) -> Destination:
    """Return a ``Destination`` unchanged, or open the warehouse at the given path.

    None selects a dry run against an empty temporary warehouse that lasts until the application ends.
    """
    if isinstance(destination, Destination):
        return destination
    return Warehouse(
        spark,
        create_scratch_path(spark, "trial") if destination is None else destination,
    )


def open_warehouse(spark: SparkSession, destination: Target) -> Warehouse:
    """Like :func:`open_destination`, but for jobs that require a ``Warehouse``, such as streaming jobs."""
    warehouse = open_destination(spark, destination)
    if not isinstance(warehouse, Warehouse):
        raise TypeError(f"this job needs a Warehouse, not a {type(warehouse).__name__}")
    return warehouse


def _commit_path(commit_number: int) -> str:
    return f"commits/{commit_number:012d}.json"


def _relative_data_path(table: Table, url: str) -> str:
    """Convert a data file's URL to the relative path ``<table>/<batch>/<file>``."""
    return "/".join([table.name, *url.split("/")[-2:]])
