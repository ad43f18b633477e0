"""A landing zone that tests populate with small input files."""

from __future__ import annotations

import os
import time
from datetime import datetime
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tidemark.model.schema import INPUT_TABLES, LINK, TACTIC, TREATMENT, VERSION
from tidemark.plans.takeover import EXPORTED_TABLES
from tidemark.tables import Table

EXPORTED_MODEL = [
    Table(EXPORTED_TABLES[table.name], table.schema)
    for table in (TACTIC, VERSION, LINK, TREATMENT)
]
ALL_TABLES = [*INPUT_TABLES, *EXPORTED_MODEL]


def day(day_of_month: int, hour: int = 0) -> datetime:
    """Return a timestamp in June 2024."""
    return datetime(2024, 6, day_of_month, hour)


class Landing:
    """One Parquet folder per input table and exported model table. All tables start empty."""

    def __init__(self, root: Path):
        self.root = str(root)
        self._arrivals = count(int(time.time()) - 3600)
        for table in ALL_TABLES:
            self.folder(table).mkdir(parents=True)
            self.deliver(table)

    def folder(self, table: Table) -> Path:
        return Path(self.root, f"{table.name}.parquet")

    def deliver(self, table: Table, *rows: dict) -> None:
        """Append the rows as one Parquet file. Omitted columns are null."""
        assert all(set(row) <= set(table.names) for row in rows)
        self.deliver_as_is(
            table, pa.Table.from_pylist(list(rows), to_arrow_schema(table.schema))
        )

    def deliver_as_is(self, table: Table, arrow_table: pa.Table) -> None:
        """Atomically add one file of any schema. Modification times increase, so streams read files in write order."""
        mtime = next(self._arrivals)
        temp_path = self.folder(table) / ".draft"
        pq.write_table(arrow_table, temp_path)
        os.utime(temp_path, (mtime, mtime))
        temp_path.rename(temp_path.with_name(f"part-{mtime}.parquet"))

    def clear(self, table: Table) -> None:
        for file in self.folder(table).iterdir():
            file.unlink()

    def replace(self, table: Table, *rows: dict) -> None:
        self.clear(table)
        self.deliver(table, *rows)
