"""Job inputs: table-to-store routing and the business rules to apply."""

from __future__ import annotations

from collections.abc import Collection, Mapping
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tidemark.model.schema import (
    ANALYTICAL_INPUTS,
    CAUGHT_UP,
    REFERENCE_TABLES,
    INPUT_TABLES,
    OPERATIONAL_INPUTS,
    SRC_LOOKUP,
    UPDATE_LOG_IDS,
)
from tidemark.sources.parquet import ParquetFolder
from tidemark.sources.store import Store
from tidemark.tables import TimestampedTable, Table

DEFAULT_ROUTES = {
    **{table.name: "source" for table in OPERATIONAL_INPUTS},
    **{table.name: "destination" for table in ANALYTICAL_INPUTS},
}


class RoutingError(LookupError):
    """Raised when an input table is not routed to a configured store."""


@dataclass(frozen=True)
class Rules:
    """Business rules: the initial watermark, exclusions, and defaults for values that the sources lack."""

    floor: datetime = datetime(2000, 1, 1)
    # Versions of tactics 1259 to 1286 (inclusive) are never loaded.
    excluded_tactics: Collection[int] = range(1259, 1287)
    default_language: str = "English Global Default"
    audience_prefix: str = "Members with upcoming arrivals at the "
    tactic_status: str = "In-Market"
    tactic_setup_type: str = "Batch"
    tactic_type: str = "Marketing"
    tactic_publisher: str = "PCM"


@dataclass(frozen=True)
class Inputs:
    """The named stores, table-to-store routes and business rules for a job.

    ``narrowed`` maps table names to prefiltered DataFrames that replace the full tables for one batch.
    """

    stores: Mapping[str, Store]
    routes: Mapping[str, str] = field(default_factory=DEFAULT_ROUTES.copy)
    rules: Rules = Rules()
    narrowed: Mapping[str, DataFrame] = field(default_factory=dict)

    @property
    def spark(self) -> SparkSession:
        return next(iter(self.stores.values())).spark

    @property
    def tables(self) -> list[Table]:
        """All tables that the jobs read."""
        required_tables = [
            *(table for table in INPUT_TABLES if table is not SRC_LOOKUP),
            *map(self.origin, REFERENCE_TABLES),
        ]
        return list({table.name: table for table in required_tables}.values())

    def origin(self, table: Table) -> Table:
        """Return the physical table to read: ``SRC_LOOKUP`` for an unrouted reference table, otherwise ``table``."""
        return (
            SRC_LOOKUP
            if table in REFERENCE_TABLES and table.name not in self.routes
            else table
        )

    def store_name(self, table: Table) -> str:
        name = self.routes.get(self.origin(table).name)
        if name is None:
            raise RoutingError(f"{table.name} has no route")
        if name not in self.stores:
            raise RoutingError(
                f"{table.name} is routed to {name!r}, which is not a configured store"
            )
        return name

    def store(self, table: Table) -> Store:
        return self.stores[self.store_name(table)]

    def read(self, table: Table) -> DataFrame:
        if table.name in self.narrowed:
            return self.narrowed[table.name]
        df = self.store(table).read(self.origin(table))
        return df if self.origin(table) is table else df.selectExpr(*table.names)

    def check(self, table: Table) -> None:
        """Raise if the table cannot be read or does not match its declared schema."""
        self.store(table).check(self.origin(table))

    def changed(
        self,
        table: TimestampedTable,
        after: datetime | None = None,
        until: datetime | None = None,
    ) -> DataFrame:
        """Return the rows with a change timestamp in ``(after, until]``. ``after`` defaults to ``rules.floor``."""
        return self.read(table).filter(table.changed(after or self.rules.floor, until))


Source = Inputs | Store | str


def open_inputs(spark: SparkSession, source: Source) -> Inputs:
    """Build ``Inputs`` with default rules and routes from a store holding every table, or from a Parquet folder.

    An existing ``Inputs`` is returned unchanged. A folder is exposed as two stores, each restricted to its own
    system's tables, so an incorrect route raises an error.
    """
    if isinstance(source, Inputs):
        return source
    if isinstance(source, Store):
        return Inputs({"source": source, "destination": source})
    tables_by_store = {
        "source": OPERATIONAL_INPUTS,
        "destination": (*ANALYTICAL_INPUTS, UPDATE_LOG_IDS, CAUGHT_UP),
    }
    return Inputs(
        {
            name: ParquetFolder(spark, source, tables=[table.name for table in tables])
            for name, tables in tables_by_store.items()
        }
    )
