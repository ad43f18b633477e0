"""Transform source links into the model schema.

Links join many-to-many to versions on the composite join key ``(tactic_id, module_id)``.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.urls import url_domain
from tidemark.model.inputs import Inputs
from tidemark.model.schema import LINK, SRC_LINK, SRC_VERSION
from tidemark.operators.grids import join_many_to_many, compute_salt_grids
from tidemark.operators.joins import join_aggregated
from tidemark.operators.lookups import build_key_range_filter, materialize_lookup
from tidemark.operators.merge import latest_per_key

LINK_JOIN_KEYS = ["tactic_id", "module_id"]

# Source-to-model column names for link columns whose values pass through unchanged.
LINK_COLUMN_MAP = {
    "id": "id_link",
    "original_url": "base_url",
    "linked_text": "cta_text",
    "bit_type_name": "link_type",
    "created_ts": "modified_ts",
}

# Sort order for last-write-wins deduplication when the table is keyed on id_link alone.
WRITE_ORDER = [
    "modified_ts",
    "id_version",
    "base_url",
    "final_url",
    "cta_text",
    "link_type",
]


def filter_current_links(rows: DataFrame) -> DataFrame:
    """Keep the source rows where ``outdated_flag`` is false. Rows with a null flag are dropped."""
    return rows.filter("outdated_flag = false")


def summarize_versions_by_join_key(inputs: Inputs) -> DataFrame:
    """Return ``n_versions`` and the max ``id_version`` per join key, for jobs that need no link-version pairs."""
    return (
        inputs.read(SRC_VERSION)
        .groupBy(*LINK_JOIN_KEYS)
        .agg(F.expr("count(*) AS n_versions"), F.expr("max(id) AS id_version"))
    )


def join_links_to_versions(
    rows: DataFrame, versions: DataFrame, inputs: Inputs
) -> DataFrame:
    """Join the current links in ``rows`` to source versions, returning distinct link-version pairs.

    Each version has one join key, so deduplicating links before the join keeps the pairs distinct without
    shuffling the result. Unless the full version table is small, rows are first counted per join key, and
    skewed keys are salted to spread them across tasks.
    """
    links = filter_current_links(rows)
    version_keys = versions.selectExpr("id AS id_version", *LINK_JOIN_KEYS)
    if inputs.store(SRC_VERSION).is_small(SRC_VERSION):
        return _to_link_schema(links.distinct().join(version_keys, LINK_JOIN_KEYS))
    return _to_link_schema(
        join_many_to_many(
            links.distinct(),
            version_keys,
            LINK_JOIN_KEYS,
            compute_salt_grids(links, version_keys, LINK_JOIN_KEYS),
        )
    )


def shape_links(rows: DataFrame, inputs: Inputs) -> DataFrame:
    """Join current links to all matching versions, regardless of version timestamps or tactic exclusions."""
    return join_links_to_versions(rows, inputs.read(SRC_VERSION), inputs)


def find_missed_link_pairs(inputs: Inputs, cutoff_ts: datetime) -> DataFrame:
    """Return the pairs that an incremental link load from ``cutoff_ts`` misses: earlier links with later versions."""
    new_versions = materialize_lookup(
        inputs.read(SRC_VERSION)
        .filter(~SRC_VERSION.existed_at(cutoff_ts))
        .select("id", *LINK_JOIN_KEYS)
    )
    _, range_filter = build_key_range_filter(new_versions.rows.select(*LINK_JOIN_KEYS))
    old_links = inputs.changed(SRC_LINK, until=cutoff_ts).filter(range_filter)
    if new_versions.is_small:
        old_links = old_links.join(
            new_versions.for_join(*LINK_JOIN_KEYS), LINK_JOIN_KEYS, "left_semi"
        )
    return join_links_to_versions(old_links, new_versions.for_join(), inputs)


def shape_keyed_links(rows: DataFrame, inputs: Inputs) -> DataFrame:
    """Build one row per link. Only the max version id per join key can survive deduplication, so join only that."""
    candidates = join_aggregated(
        filter_current_links(rows),
        summarize_versions_by_join_key(inputs),
        LINK_JOIN_KEYS,
        "inner",
    )
    return latest_per_key(_to_link_schema(candidates), ["id_link"], WRITE_ORDER)


def _to_link_schema(pairs: DataFrame) -> DataFrame:
    with_domain = pairs.withColumn("domain", url_domain("original_url"))
    return with_domain.withColumnsRenamed(LINK_COLUMN_MAP).selectExpr(*LINK.names)
