"""Cleanse the model by deleting rows that are not reachable from the approved campaigns.

Three guards prevent unsafe deletes. Rows with a null key are kept. A table is skipped if its set of valid
ids is empty, and also if that set contains a null, which could represent any id.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tidemark.model.approval import (
    VALID_SET_BY_TABLE,
    VALID_SET_NAMES,
    get_approval_key_column,
    get_model_versions,
    find_reachable_ids,
    find_reachable_source_ids,
)
from tidemark.model.entities import (
    CAMPAIGNS,
    ENTITIES,
    OFFERS,
    TACTICS,
    TREATMENTS,
    UNNUMBERED_ENTITIES,
    Entity,
)
from tidemark.model.inputs import Inputs, Source, open_inputs
from tidemark.model.links import LINK_JOIN_KEYS, filter_current_links
from tidemark.model.schema import (
    ALLOWED_CAMPAIGNS,
    MODEL_TABLES,
    SRC_LINK,
    SRC_TREATMENT,
    SRC_VERSION,
    TACTIC,
    TREATMENT,
    VERSION,
)
from tidemark.model.subsets import extract_subset
from tidemark.operators.joins import (
    join_aggregated,
    filter_matched_or_null_keys,
    union_all,
)
from tidemark.operators.lookups import KeySet
from tidemark.plans.load import load
from tidemark.session import (
    run_concurrently,
    checkpoint,
    create_local_df,
    map_concurrently,
)
from tidemark.sinks.destination import Destination
from tidemark.sinks.warehouse import Target, open_destination
from tidemark.tables import TEXT, Table, columns

logger = logging.getLogger(__name__)


@dataclass(frozen=True, kw_only=True)
class ValidSet(KeySet):
    """The valid ids for one entity type."""

    holds_null: bool

    @property
    def is_decisive(self) -> bool:
        """Whether it is safe to delete rows whose key is not in the set."""
        return self.count > 0 and not self.holds_null


@dataclass(frozen=True)
class CleanseResult:
    """The outcome for one table: ``cleansed``, ``skipped`` by a guard, or ``postponed`` with the entire cleanse."""

    status: str
    rows_deleted: int = 0


# Called after each table is processed, before anything is committed. Raising an exception aborts the cleanse.
ProgressCallback = Callable[[str, CleanseResult], None]


def log_progress(table_name: str, result: CleanseResult) -> None:
    if result.status == "skipped":
        logger.warning(
            "%s: not cleansed, as its set of valid ids is empty or holds a null",
            table_name,
        )
    else:
        logger.info("%s: %d rows are to be deleted", table_name, result.rows_deleted)


def materialize_valid_sets(ids_df: DataFrame) -> dict[str, ValidSet]:
    """Checkpoint the reachable ids, so later deletes cannot affect them, and split them into named sets."""
    observation = Observation()
    count_exprs = [
        F.expr(f"count_if(set_name = '{name}') AS {name}") for name in VALID_SET_NAMES
    ]
    null_count_exprs = [
        F.expr(f"count_if(set_name = '{name}' AND id IS NULL) AS null_{name}")
        for name in VALID_SET_NAMES
    ]
    checkpointed_df = checkpoint(
        ids_df.observe(observation, *count_exprs, *null_count_exprs)
    )
    metrics = observation.get

    def build_valid_set(name: str) -> ValidSet:
        members_df = checkpointed_df.filter(f"set_name = '{name}'").drop("set_name")
        return ValidSet(
            members_df, metrics[name], holds_null=metrics[f"null_{name}"] > 0
        )

    return {name: build_valid_set(name) for name in VALID_SET_NAMES}


def compute_source_valid_sets(
    inputs: Inputs, set_names: Sequence[str] = VALID_SET_NAMES
) -> dict[str, ValidSet]:
    """Compute the named valid sets as of a full load of the sources, for jobs with no stored model to query."""
    valid_sets = materialize_valid_sets(
        find_reachable_source_ids(inputs, set_names=set_names)
    )
    return {name: valid_sets[name] for name in set_names}


def delete_invalid_rows(
    destination: Destination,
    valid_sets: Mapping[str, ValidSet],
    tables: Sequence[Table] = MODEL_TABLES,
    progress: ProgressCallback = log_progress,
) -> dict[str, CleanseResult]:
    """Delete rows not in the valid sets from all ``tables`` in one transaction, and return the result per table."""
    with destination.transaction() as txn:

        def cleanse_table(table: Table) -> tuple[str, CleanseResult]:
            valid_set = valid_sets[VALID_SET_BY_TABLE[table.name]]
            result = CleanseResult("skipped")
            if valid_set.is_decisive:
                result = CleanseResult(
                    "cleansed",
                    txn.retain_keys(
                        table, get_approval_key_column(table.name), valid_set
                    ),
                )
            progress(table.name, result)
            return table.name, result

        return dict(map_concurrently(destination.spark, cleanse_table, tables))


def cleanse(
    destination: Destination,
    allowlist_df: DataFrame,
    progress: ProgressCallback = log_progress,
) -> dict[str, CleanseResult]:
    """Delete stored rows that are not reachable from the approval list via the stored tactics and versions."""
    ids_df = find_reachable_ids(
        allowlist_df, destination.read(TACTIC), destination.read(VERSION)
    )
    return delete_invalid_rows(
        destination, materialize_valid_sets(ids_df), progress=progress
    )


def filter_valid_rows(
    table_name: str, df: DataFrame, valid_sets: Mapping[str, ValidSet]
) -> DataFrame:
    """Return the rows of ``df`` that a cleanse of the named model table would keep."""
    key_col = get_approval_key_column(table_name)
    valid_set = valid_sets[VALID_SET_BY_TABLE[table_name]]
    return (
        filter_matched_or_null_keys(df, valid_set, key_col)
        if valid_set.is_decisive
        else df
    )


def preview_cleansed_full_load(
    inputs: Inputs, entities: Sequence[Entity] = UNNUMBERED_ENTITIES
) -> dict[str, DataFrame]:
    """Return each table's rows after an initial load and a cleanse, excluding positions. Nothing is written."""
    valid_sets = compute_source_valid_sets(
        inputs, sorted({VALID_SET_BY_TABLE[entity.name] for entity in entities})
    )

    def extract_valid_rows(entity: Entity) -> DataFrame:
        valid_set = valid_sets[VALID_SET_BY_TABLE[entity.name]]
        if not valid_set.is_decisive:
            return entity.extract(inputs)
        return extract_subset(
            entity,
            inputs,
            lambda df, column: filter_matched_or_null_keys(df, valid_set, column),
        )

    return {entity.name: extract_valid_rows(entity) for entity in entities}


def count_rows_per_key(tables: dict[str, DataFrame]) -> DataFrame:
    """Return ``n_rows`` per ``table_name`` and ``key_id``, the approval key that the cleanse filters the table on."""
    keys_df = union_all(
        df.selectExpr(
            f"'{name}' AS table_name", f"{get_approval_key_column(name)} AS key_id"
        )
        for name, df in tables.items()
    )
    return keys_df.groupBy("table_name", "key_id").agg(F.expr("count(*) AS n_rows"))


def valid_id_sets(spark: SparkSession, source: Source) -> DataFrame:
    """Return every campaign, tactic, version and offer id that is valid in a model built from the sources."""
    return find_reachable_source_ids(open_inputs(spark, source))


def cleanse_model(
    spark: SparkSession, source: Source, destination: Target = None
) -> DataFrame:
    """Cleanse all six tables and return the remaining row count per key. Tables never loaded are loaded first."""
    inputs = open_inputs(spark, source)
    destination = open_destination(spark, destination)
    _load_if_absent(ENTITIES, inputs, destination)
    cleanse(destination, inputs.read(ALLOWED_CAMPAIGNS))
    return count_rows_per_key(destination.read_together(MODEL_TABLES))


def cleanse_treatments(
    spark: SparkSession, source: Source, destination: Target = None
) -> DataFrame:
    """Cleanse only the treatment table and return it, loading it first if it has never been loaded.

    Valid ids are computed from the sources, so the other five tables do not need to exist.
    """
    inputs, destination = open_inputs(spark, source), open_destination(
        spark, destination
    )
    valid_sets, _ = run_concurrently(
        spark,
        lambda: compute_source_valid_sets(inputs, ["version"]),
        lambda: _load_if_absent([TREATMENTS], inputs, destination),
    )
    delete_invalid_rows(destination, valid_sets, [TREATMENT])
    return destination.read(TREATMENT)


def compare_approval_lists(
    inputs: Inputs, allowlists: dict[str, DataFrame]
) -> DataFrame:
    """Dry-run the cleanse against several named approval lists in a single pass.

    Returns, per ``list_case`` and ``table_name``, the ``rows_deleted`` from a full load of the sources and
    whether a guard would have ``skipped`` the table.
    """
    allowlists_df = union_all(
        df.withColumn("list_case", F.lit(name)) for name, df in allowlists.items()
    )
    cases_df = create_local_df(
        inputs.spark,
        [
            (case, table, set_name)
            for case in allowlists
            for table, set_name in VALID_SET_BY_TABLE.items()
        ],
        columns(list_case=TEXT, table_name=TEXT, set_name=TEXT),
    )
    key_counts = _count_full_load_rows_per_key(inputs)
    valid_ids_df = find_reachable_source_ids(inputs, allowlists_df).join(
        F.broadcast(cases_df), ["list_case", "set_name"]
    )
    retained_counts = (
        valid_ids_df.join(key_counts, ["table_name", "id"], "left")
        .groupBy("list_case", "table_name")
        .agg(
            F.expr("coalesce(sum(n_rows), 0) AS rows_spared"),
            F.expr("count(id) = count(*) AS decisive"),
        )
    )
    total_counts = key_counts.groupBy("table_name").agg(
        F.expr("sum(n_rows) AS rows_with_key")
    )
    return (
        cases_df.join(retained_counts, ["list_case", "table_name"], "left")
        .join(total_counts, "table_name", "left")
        .selectExpr(
            "list_case",
            "table_name",
            "IF(decisive, coalesce(rows_with_key, 0) - rows_spared, 0) AS rows_deleted",
            "decisive IS NOT TRUE AS skipped",
        )
    )


def _load_if_absent(
    entities: Sequence[Entity], inputs: Inputs, destination: Destination
) -> None:
    missing_entities = [
        entity for entity in entities if not destination.holds(entity.target)
    ]
    map_concurrently(
        inputs.spark, lambda entity: load(entity, inputs, destination), missing_entities
    )


def _count_full_load_rows_per_key(inputs: Inputs) -> DataFrame:
    """Return ``n_rows`` per ``table_name`` and non-null approval key ``id`` for a full load, without building it."""
    links_per_slot = (
        filter_current_links(inputs.changed(SRC_LINK))
        .distinct()
        .groupBy(*LINK_JOIN_KEYS)
        .count()
    )
    link_counts = join_aggregated(
        inputs.read(SRC_VERSION), links_per_slot, LINK_JOIN_KEYS, "inner"
    )
    treatments_df = (
        inputs.changed(SRC_TREATMENT)
        .filter("pv_id IS NOT NULL")
        .selectExpr("id", "pv_id")
        .distinct()
    )
    counts_by_table = {
        **{
            entity.name: entity.tally(inputs.changed(entity.source), inputs)
            for entity in (CAMPAIGNS, TACTICS, OFFERS)
        },
        "version": get_model_versions(inputs).selectExpr("id_version", "1L"),
        "link": link_counts.selectExpr("id", "count"),
        "treatment": treatments_df.groupBy("pv_id").count(),
    }
    return union_all(
        df.toDF("id", "n_rows").withColumn("table_name", F.lit(name))
        for name, df in counts_by_table.items()
    )
