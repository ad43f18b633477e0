"""Fault injection helpers that simulate a process crash at a chosen point in a job."""

from __future__ import annotations

from tidemark import Warehouse
from tidemark.tables import Table


class Stopped(Exception):
    """Raised to simulate a job crash."""


class CrashingWriter(Warehouse):
    """A second writer to the same warehouse that crashes just before writing any of the given tables."""

    def __init__(self, warehouse: Warehouse, *tables: Table):
        super().__init__(warehouse.spark, warehouse.folder.root)
        self._tables = tables

    def stage_as_partitioned(self, table, df):
        if table in self._tables:
            raise Stopped(table.name)
        return super().stage_as_partitioned(table, df)
