"""Transform source version-to-treatment assignments into the model schema."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tidemark.model.inputs import Inputs
from tidemark.operators.merge import last_write_wins

# Source-to-model column names for the renamed treatment columns.
TREATMENT_COLUMN_MAP = {
    "treatment_id": "id_treatment",
    "pv_id": "id_version",
    "created_at": "modified_ts",
}


def rename_treatment_columns(rows: DataFrame) -> DataFrame:
    """Rename source columns to their model names without deduplicating.

    Jobs that need only some assignments filter this result first, so that there are fewer rows to deduplicate.
    """
    return rows.withColumnsRenamed(TREATMENT_COLUMN_MAP)


def shape_treatments(rows: DataFrame, inputs: Inputs) -> DataFrame:
    """Return the distinct treatment assignments."""
    return rename_treatment_columns(rows).distinct()


def shape_keyed_treatments(rows: DataFrame, inputs: Inputs) -> DataFrame:
    """Return the latest assignment for each treatment, plus all assignments with a null ``id_treatment``."""
    return last_write_wins(
        rename_treatment_columns(rows), "id_treatment", ["modified_ts", "id"]
    )
