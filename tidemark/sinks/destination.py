"""Write interface for destination tables: stage a batch, then commit it in a transaction."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from contextlib import AbstractContextManager
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidemark.files import Folder
from tidemark.operators.joins import find_missing_rows, union_all
from tidemark.operators.lookups import KeySet
from tidemark.session import create_local_df
from tidemark.sources.store import Store
from tidemark.tables import LONG, SchemaError, Table


@dataclass(frozen=True)
class Batch:
    """Rows materialized in the staging area, not yet visible to readers of the target table.

    ``mentions`` is the sum of the ``mentions`` column, which holds the number of extracted rows each row represents.
    Without that column it equals ``count``. ``bounds`` holds the minimum and maximum of each id column
    that is the table's first column or its key.
    """

    spark: SparkSession
    table: Table
    schema: StructType
    file_schema: StructType
    folder: Folder
    path: str
    count: int
    mentions: int
    bounds: Mapping[str, tuple[int, int]]

    @cached_property
    def rows(self) -> DataFrame:
        if not self.count:
            return create_local_df(self.spark, [], self.schema)
        df = self.spark.read.schema(self.file_schema).parquet(
            self.folder.url(self.path)
        )
        return df if self.file_schema == self.schema else df.toDF(*self.schema.names)

    @property
    def key(self) -> str:
        """The merge key used to upsert this batch."""
        if self.table.key not in self.schema.names:
            raise SchemaError(
                f"an upsert into {self.table.name} needs a key that the batch also has"
            )
        return self.table.key

    def key_set(self, column: str) -> KeySet:
        """Return the values of ``column`` as a key set. The column must be unique within the batch."""
        return KeySet(
            self.rows.select(column), self.count, bounds=self.bounds.get(column)
        )

    def discard(self) -> None:
        """Delete the staged files of a batch that will not be committed."""
        if self.count:
            self.folder.release(self.path)


class Transaction(ABC):
    """An atomic set of changes to any number of tables."""

    def __init__(self, destination: Destination):
        self.destination = destination

    @abstractmethod
    def append(self, batch: Batch) -> None:
        """Append the batch, leaving existing rows unchanged."""

    @abstractmethod
    def replace(self, batch: Batch) -> None:
        """Overwrite the whole table with the batch."""

    @abstractmethod
    def upsert(self, batch: Batch) -> int:
        """Insert rows with new keys and update the batch's columns for existing keys, even with nulls.

        Keys must be unique within the batch. Returns the number of existing rows updated.
        """

    @abstractmethod
    def delete_where(self, table: Table, condition: str) -> int:
        """Delete rows where ``condition`` is true and return the count. Rows where it is false or null are kept.

        The condition is standard SQL over unquoted declared column names, which each destination maps to its own.
        """

    @abstractmethod
    def delete_keys(self, table: Table, column: str, keys: KeySet) -> int:
        """Delete rows whose ``column`` is in ``keys`` and return the count."""

    @abstractmethod
    def retain_keys(self, table: Table, column: str, keys: KeySet) -> int:
        """Delete rows whose ``column`` is non-null and not in ``keys``, and return the number deleted."""


class Destination(Store):
    """A writable store. A table that was never written to reads as empty."""

    @property
    @abstractmethod
    def staging(self) -> Folder:
        """The folder where batches are staged before they are committed."""

    @abstractmethod
    def row_count(self, table: Table) -> int:
        """Return the number of rows in the table."""

    @abstractmethod
    def transaction(self) -> AbstractContextManager[Transaction]:
        """Open a transaction that commits when the block exits, unless the block raises an exception."""

    def read_together(self, tables: Sequence[Table]) -> dict[str, DataFrame]:
        """Read several tables and return their DataFrames keyed by table name."""
        return {table.name: self.read(table) for table in tables}

    def stage(self, table: Table, df: DataFrame) -> Batch:
        """Write ``df`` to staging, matching the table's columns by name and collecting metrics in the same pass."""
        schema = table.schema_for(df.columns)
        folder = self.staging
        path = folder.reserve(f"{table.name}/")
        mentions_expr = (
            "coalesce(sum(mentions), 0)" if "mentions" in schema.names else "count(*)"
        )
        id_columns = [
            name
            for name in schema.names
            if name in (table.names[0], table.key) and schema[name].dataType == LONG
        ]
        bound_exprs = [
            f"{agg}(`{name}`) AS `{agg} {name}`"
            for name in id_columns
            for agg in ("min", "max")
        ]
        observation = Observation()
        observed_df = df.to(schema).observe(
            observation,
            *map(
                F.expr,
                ["count(*) AS count", f"{mentions_expr} AS mentions", *bound_exprs],
            ),
        )
        file_schema = self.own_schema(table, schema)
        (
            observed_df
            if file_schema == schema
            else observed_df.toDF(*file_schema.names)
        ).write.parquet(folder.url(path))
        metrics = observation.get
        bounds = {
            name: (metrics[f"min {name}"], metrics[f"max {name}"])
            for name in id_columns
            if metrics[f"min {name}"] is not None
        }
        batch = Batch(
            self.spark,
            table,
            schema,
            file_schema,
            folder,
            path,
            metrics["count"],
            metrics["mentions"],
            bounds,
        )
        if not batch.count:
            folder.release(path)
        return batch

    def stage_missing(
        self,
        table: Table,
        df: DataFrame,
        key_columns: Sequence[str],
        among: Sequence[Table] = (),
    ) -> Batch:
        """Stage the rows of ``df`` that are not already in the table, matching on ``key_columns``.

        ``df`` must be deduplicated. If ``among`` is given, a row must be missing from all of those tables instead.
        """
        candidate_batch = self.stage(table, df)
        existing_dfs = [
            self.read(target)
            for target in among or [table]
            if candidate_batch.count and self.holds(target)
        ]
        if not existing_dfs:
            return candidate_batch
        missing_batch = self.stage(
            table,
            find_missing_rows(
                candidate_batch.rows,
                candidate_batch.count,
                union_all(existing_dfs),
                key_columns,
            ),
        )
        candidate_batch.discard()
        return missing_batch

    def append(self, table: Table, df: DataFrame) -> None:
        """Stage and commit an append."""
        with self.transaction() as txn:
            txn.append(self.stage(table, df))

    def upsert(self, table: Table, df: DataFrame) -> int:
        """Stage and commit an upsert, returning the number of existing rows updated."""
        with self.transaction() as txn:
            return txn.upsert(self.stage(table, df))

    def replace(self, table: Table, df: DataFrame) -> DataFrame:
        """Overwrite the whole table with ``df`` and return the table as read back."""
        with self.transaction() as txn:
            txn.replace(self.stage(table, df))
        return self.read(table)
