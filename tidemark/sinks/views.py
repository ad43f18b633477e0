"""Catalog views over a warehouse, so that any Spark SQL client can query the model without this library."""

from __future__ import annotations

from collections.abc import Sequence

from tidemark.sinks.warehouse import Warehouse
from tidemark.tables import Table


def create_views(warehouse: Warehouse, schema: str, tables: Sequence[Table]) -> None:
    """Create or replace one view per table, in an existing schema, over that table's current data files.

    No data is copied. The views do not reflect later commits, so recreate them after each refresh.
    """
    paths_by_table = warehouse.latest_commit().paths
    for table in tables:
        query = _build_view_query(warehouse, table, paths_by_table.get(table.name, []))
        warehouse.spark.sql(f"CREATE OR REPLACE VIEW {schema}.{table.name} AS {query}")


def _build_view_query(warehouse: Warehouse, table: Table, paths: Sequence[str]) -> str:
    if not paths:
        null_exprs = [
            f"CAST(NULL AS {column.dataType.simpleString()}) AS {column.name}"
            for column in table.schema
        ]
        return f"SELECT {', '.join(null_exprs)} WHERE false"
    path_glob = "{" + ",".join(paths) + "}"
    select_exprs = [
        f"`{warehouse.own_column(table, name)}` AS {name}" for name in table.names
    ]
    return f"SELECT {', '.join(select_exprs)} FROM parquet.`{warehouse.staging.url(path_glob)}`"
