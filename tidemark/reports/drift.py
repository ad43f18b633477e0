"""Detect drift between the stored model and its sources.

Incremental loads miss late-arriving rows, deletes and lookup table updates, and they can append duplicates.
This report detects all of these, so that a team knows when a backfill or a repair is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.model.entities import ENTITIES, Entity
from tidemark.model.inputs import Inputs
from tidemark.model.schema import MODEL_TABLES
from tidemark.model.versions import POSITION_SORT_COLUMNS
from tidemark.operators.joins import union_all
from tidemark.plans.cleanse import preview_cleansed_full_load
from tidemark.sinks.destination import Destination


def detect_model_drift(inputs: Inputs, destination: Destination) -> DataFrame:
    """Return the records whose stored rows differ from what a full load and a cleanse would produce now.

    Returns ``table_name``, the source ``id``, ``rows_expected``, ``rows_stored`` and the ``drift``: 'missing',
    'unexpected' or 'differs'. Positions are not compared, because they depend on the batch by design.
    """
    expected = preview_cleansed_full_load(inputs)
    stored = destination.read_together(MODEL_TABLES)
    row_hashes = union_all(
        _hash_rows(entity, tables[entity.name], sign)
        for entity in ENTITIES
        for tables, sign in ((expected, 1), (stored, -1))
    )
    records = row_hashes.groupBy("table_name", "id").agg(
        F.expr("count_if(sign > 0) AS rows_expected"),
        F.expr("count_if(sign < 0) AS rows_stored"),
        F.expr("sum(sign * CAST(fingerprint AS DECIMAL(20))) AS imbalance"),
    )
    drift_expr = "CASE WHEN rows_stored = 0 THEN 'missing' WHEN rows_expected = 0 THEN 'unexpected' ELSE 'differs' END"
    drifted = records.filter("rows_expected <> rows_stored OR imbalance <> 0")
    return drifted.selectExpr(
        "table_name", "id", "rows_expected", "rows_stored", f"{drift_expr} AS drift"
    )


def _hash_rows(entity: Entity, df: DataFrame, sign: int) -> DataFrame:
    """Reduce each row to a 64-bit hash to avoid shuffling text. xxhash64 skips nulls, so null flags are hashed too."""
    compare_columns = [
        name for name in entity.target.names if name not in POSITION_SORT_COLUMNS
    ]
    hash_expr = f"xxhash64({', '.join(f'{name} IS NULL, {name}' for name in compare_columns)}) AS fingerprint"
    key_exprs = [f"'{entity.name}' AS table_name", f"{entity.identity[0]} AS id"]
    return df.selectExpr(*key_exprs, f"{sign} AS sign", hash_expr)
