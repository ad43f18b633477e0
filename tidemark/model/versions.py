"""Transform source versions into the model schema, adding their offer, placement type and positions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.ids import id_in, id_not_in
from tidemark.limits import WINDOW_ROWS
from tidemark.model.inputs import Inputs, Rules
from tidemark.model.schema import (
    SRC_CONTENT_GROUP,
    SRC_MODULE,
    SRC_PLACEMENT_TYPE,
    SRC_POSITION,
    SRC_SEGMENT_VERSION,
    SRC_VERSION,
    VERSION,
)
from tidemark.operators.joins import join_aggregated, union_all
from tidemark.operators.lookups import KeyFilter
from tidemark.operators.numbering import rank_within_groups, rank_within_bucketed_groups
from tidemark.operators.skew import find_skewed_keys, build_id_bucketizer
from tidemark.session import run_concurrently, checkpoint

SEGMENT_ID_COLUMN = "audiencesegment_id"

# Maps each position column to the layout column it is ranked by.
POSITION_SORT_COLUMNS = {
    "position_row": "placement_type_row",
    "position_column": "placement_type_column",
}

# Source-to-model column names for version columns whose values pass through unchanged.
VERSION_COLUMN_MAP = {
    "id": "id_version",
    "tactic_id": "id_tactic",
    "vehicle_placement_position_id": "position_id",
    "audience_segment": "audience_segment_desc",
    "name": "version_name",
    "start_date": "planned_start_dte",
    "end_date": "planned_end_dte",
    "actual_start_dt": "actual_start_dte",
    "actual_end_dt": "actual_end_dte",
    "update_dt": "revision",
}


def filter_loadable_versions(rows: DataFrame, rules: Rules) -> DataFrame:
    """Drop source rows with a null or excluded ``tactic_id`` and map the rest to the model's column names."""
    derived_columns = {
        "language_desc": F.coalesce("language", F.lit(rules.default_language)),
        "modified_ts": SRC_VERSION.stamp(),
    }
    loadable_versions = rows.filter(id_not_in("tactic_id", rules.excluded_tactics))
    return loadable_versions.withColumns(derived_columns).withColumnsRenamed(
        VERSION_COLUMN_MAP
    )


def get_module_offers(inputs: Inputs) -> DataFrame:
    """Return ``module_id``, ``id_content_group`` and ``id_offer`` for each module with a matching content group."""
    modules = inputs.read(SRC_MODULE).toDF("module_id", "id_content_group")
    return modules.join(
        inputs.read(SRC_CONTENT_GROUP).toDF("id_content_group", "id_offer"),
        "id_content_group",
    )


def with_offer(versions: DataFrame, inputs: Inputs) -> DataFrame:
    """Add the content group and offer ids. The two lookups are joined first, so the versions are joined only once."""
    return versions.join(get_module_offers(inputs), "module_id", "left")


def with_placement(versions: DataFrame, inputs: Inputs) -> DataFrame:
    """Add ``placement_type``, the type name looked up through the version's layout position."""
    positions = inputs.read(SRC_POSITION).selectExpr(
        "id AS position_id", "placement_type_id"
    )
    placement_types = inputs.read(SRC_PLACEMENT_TYPE).toDF(
        "placement_type_id", "placement_type"
    )
    return versions.join(positions, "position_id", "left").join(
        placement_types, "placement_type_id", "left"
    )


def get_version_segments(inputs: Inputs) -> DataFrame:
    """The pairs of ``id_version`` and ``audiencesegment_id``."""
    return inputs.read(SRC_SEGMENT_VERSION).withColumnRenamed(
        "placementversion_id", "id_version"
    )


def with_segments(versions: DataFrame, inputs: Inputs) -> DataFrame:
    """Left join versions to the segment bridge table. Unmatched versions get a null segment.

    Spark cannot split skewed partitions on the right side of a left join, and one version may be in very many
    segments. A large bridge table is therefore inner joined, and the result is unioned with the unmatched versions.
    """
    bridge = get_version_segments(inputs)
    if inputs.store(SRC_SEGMENT_VERSION).is_small(SRC_SEGMENT_VERSION):
        return versions.join(bridge, "id_version", "left")
    unmatched_versions = join_aggregated(
        versions, bridge.select("id_version").distinct(), "id_version", "left_anti"
    )
    return union_all([versions.join(bridge, "id_version"), unmatched_versions])


def compute_segment_positions(
    versions: DataFrame, inputs: Inputs, batch_columns: Sequence[str] = ()
) -> DataFrame:
    """Rank the given versions within each segment, once by layout row and once by layout column.

    Versions without a layout position sort last, and ties are broken by ascending id. Only the given versions are
    ranked, so positions depend on the batch. ``batch_columns`` partitions them into separately ranked batches.

    For a large batch, the columns needed for ranking are checkpointed. Skewed segments and the null segment are
    then bucketed by version id range.
    """
    layout = inputs.read(SRC_POSITION).selectExpr(
        "id AS position_id", *POSITION_SORT_COLUMNS.values()
    )
    version_segments = with_segments(
        versions.join(layout, "position_id", "left"), inputs
    )
    partition_columns = [*batch_columns, SEGMENT_ID_COLUMN]
    if versions.count() <= WINDOW_ROWS.value(inputs.spark):
        return rank_within_groups(
            version_segments, partition_columns, "id_version", POSITION_SORT_COLUMNS
        )
    version_segments = checkpoint(
        version_segments.select(
            *partition_columns, "id_version", *POSITION_SORT_COLUMNS.values()
        )
    )
    skewed_segment_ids, bucketizer = run_concurrently(
        inputs.spark,
        lambda: find_skewed_keys(version_segments, SEGMENT_ID_COLUMN),
        lambda: build_id_bucketizer(version_segments, "id_version", "id_range"),
    )
    bucket_id = F.when(
        F.col(SEGMENT_ID_COLUMN).isNull()
        | id_in(SEGMENT_ID_COLUMN, skewed_segment_ids),
        F.col("id_range").cast("int"),
    )
    return rank_within_bucketed_groups(
        bucketizer.transform(version_segments),
        partition_columns,
        "id_version",
        POSITION_SORT_COLUMNS,
        bucket_id,
    )


def compute_version_positions(
    versions: DataFrame, inputs: Inputs, batch_columns: Sequence[str] = ()
) -> DataFrame:
    """Return each version's max (row, column) position across its segments, and its segment count as ``mentions``."""
    max_positions = (
        compute_segment_positions(versions, inputs, batch_columns)
        .groupBy(*batch_columns, "id_version")
        .agg(
            F.expr("max(struct(position_row, position_column)) AS best"),
            F.expr("count(*) AS mentions"),
        )
    )
    return max_positions.selectExpr(*batch_columns, "id_version", "best.*", "mentions")


def enrich_versions(
    versions: DataFrame,
    inputs: Inputs,
    batch_columns: Sequence[str] = (),
    choose: KeyFilter | None = None,
) -> DataFrame:
    """Add positions, offer and placement type to loadable versions, retaining ``batch_columns`` in the output.

    All versions are ranked, but if ``choose`` is given, only those that pass the filter are enriched and returned.
    """
    selected_versions = choose(versions, "id_version") if choose else versions
    ranked_versions = selected_versions.join(
        compute_version_positions(versions, inputs, batch_columns),
        [*batch_columns, "id_version"],
    )
    enriched_versions = with_placement(with_offer(ranked_versions, inputs), inputs)
    return enriched_versions.selectExpr(*VERSION.tracked_schema.names, *batch_columns)


def shape_versions(
    rows: DataFrame, inputs: Inputs, choose: KeyFilter | None = None
) -> DataFrame:
    """Build one version row per loadable source row. Positions are ranked before the optional ``choose`` filter."""
    return enrich_versions(
        filter_loadable_versions(rows, inputs.rules), inputs, choose=choose
    )


def shape_unnumbered_versions(rows: DataFrame, inputs: Inputs) -> DataFrame:
    """Build one version row per loadable source row, omitting the two position columns."""
    enriched_versions = with_placement(
        with_offer(filter_loadable_versions(rows, inputs.rules), inputs), inputs
    )
    return enriched_versions.selectExpr(
        *[name for name in VERSION.names if name not in POSITION_SORT_COLUMNS]
    )
