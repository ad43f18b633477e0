"""The read interface shared by all table stores."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from tidemark.tables import SchemaError, Table

NameMapping = Mapping[str, str]


class Store(ABC):
    """Base class for stores that look up tables by name and read them with their declared schema.

    Where the store's physical names differ, ``table_names`` maps declared table names to physical ones, and
    ``column_names`` does the same for each table's columns.
    """

    def __init__(
        self,
        spark: SparkSession,
        table_names: NameMapping | None = None,
        column_names: Mapping[str, NameMapping] | None = None,
    ):
        self.spark = spark
        self.table_names = dict(table_names or {})
        self.column_names = dict(column_names or {})

    def own_name(self, table: Table) -> str:
        return self.table_names.get(table.name, table.name)

    def own_column(self, table: Table, column: str) -> str:
        return self.column_names.get(table.name, {}).get(column, column)

    def own_schema(self, table: Table, schema: StructType) -> StructType:
        """Return ``schema`` with its columns renamed to the table's physical column names."""
        unknown_cols = set(self.column_names.get(table.name, {})).difference(
            table.names
        )
        if unknown_cols:
            raise SchemaError(
                f"column_names renames {sorted(unknown_cols)}, which {table.name} does not have"
            )
        return StructType(
            [
                StructField(self.own_column(table, column.name), column.dataType)
                for column in schema
            ]
        )

    def own_table(self, table: Table) -> Table:
        """Return the table definition with this store's physical table and column names."""
        key = table.key and self.own_column(table, table.key)
        return Table(self.own_name(table), self.own_schema(table, table.schema), key)

    @abstractmethod
    def holds(self, table: Table) -> bool:
        """Return whether the table exists in this store."""

    @abstractmethod
    def read(self, table: Table) -> DataFrame:
        """Read the table with exactly its declared columns and types."""

    def check(self, table: Table) -> None:
        """Raise an error if the table cannot be read or does not match its declared schema."""
        if not self.holds(table):
            raise SchemaError(
                f"there is no table {table.name} in this {type(self).__name__}"
            )

    def is_small(self, table: Table) -> bool:
        """Return whether the table is known, without scanning it, to be small enough to join in full."""
        return False

    def snapshot(self, table: Table, condition: Column) -> DataFrame:
        """Return a snapshot of the rows matching ``condition`` that is stable across repeated evaluations."""
        return self.read(table).filter(condition)

    def stream(self, table: Table) -> DataFrame:
        """Read the table as a streaming DataFrame."""
        raise TypeError(
            f"a {type(self).__name__} cannot deliver {table.name} as a stream"
        )
