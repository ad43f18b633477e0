"""Source data quality reports: referential integrity, key skew and unusable URLs."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.urls import url_domain, url_host
from tidemark.model import schema
from tidemark.model.inputs import Inputs, Source, open_inputs
from tidemark.model.links import filter_current_links
from tidemark.operators.joins import union_all
from tidemark.session import map_concurrently
from tidemark.tables import Table


@dataclass(frozen=True)
class ForeignKey:
    """A foreign key column. ``parent`` is optional because some referenced entities have no table."""

    table: Table
    column: str
    parent: Table | None = None

    def name(self, inputs: Inputs) -> str:
        return f"{inputs.origin(self.table).name}.{self.column}"

    def values(self, inputs: Inputs) -> DataFrame:
        """Return every row's key value as ``key_id``, labelled with ``ref_name``."""
        return inputs.read(self.table).selectExpr(
            f"'{self.name(inputs)}' AS ref_name", f"{self.column} AS key_id"
        )


FOREIGN_KEYS = (
    ForeignKey(schema.SRC_TACTIC, "campaign_id", schema.SRC_CAMPAIGN),
    ForeignKey(schema.ALLOWED_CAMPAIGNS, "id_campaign", schema.SRC_CAMPAIGN),
    ForeignKey(schema.SRC_VERSION, "tactic_id", schema.SRC_TACTIC),
    ForeignKey(schema.SRC_LINK, "tactic_id", schema.SRC_TACTIC),
    ForeignKey(schema.SRC_SEGMENT_VERSION, "placementversion_id", schema.SRC_VERSION),
    ForeignKey(schema.SRC_TREATMENT, "pv_id", schema.SRC_VERSION),
    ForeignKey(schema.SRC_VERSION, "module_id", schema.SRC_MODULE),
    ForeignKey(schema.SRC_LINK, "module_id", schema.SRC_MODULE),
    ForeignKey(schema.SRC_MODULE, "content_group_id", schema.SRC_CONTENT_GROUP),
    ForeignKey(schema.SRC_CONTENT_GROUP, "offer_id", schema.SRC_OFFER),
    ForeignKey(
        schema.SRC_VERSION, "vehicle_placement_position_id", schema.SRC_POSITION
    ),
    ForeignKey(schema.SRC_OFFER, "value_amount_type_id", schema.SRC_VALUE_TYPE),
    ForeignKey(schema.SRC_POSITION, "placement_type_id", schema.SRC_PLACEMENT_TYPE),
)

# Join and grouping keys of the large tables.
SHUFFLE_KEYS = (
    ForeignKey(schema.SRC_TREATMENT, "pv_id"),
    ForeignKey(schema.SRC_LINK, "tactic_id"),
    ForeignKey(schema.SRC_VERSION, "tactic_id"),
    ForeignKey(schema.SRC_SEGMENT_VERSION, "audiencesegment_id"),
)


def broken_references(spark: SparkSession, source: Source) -> DataFrame:
    """Count the null and dangling references for each foreign key."""
    inputs = open_inputs(spark, source)
    parents = {key.parent.name: key.parent for key in FOREIGN_KEYS}
    return union_all(
        _check_foreign_keys(
            inputs, parent, [key for key in FOREIGN_KEYS if key.parent is parent]
        )
        for parent in parents.values()
    )


def approx_dominant_keys(
    spark: SparkSession, source: Source, percent: float = 1
) -> DataFrame:
    """Find hot keys: version, tactic and segment ids that account for at least ``percent`` of the non-null values.

    A fixed-size frequent-items sketch selects candidates, and a second pass counts only those. The
    long tail of keys is never shuffled.
    """
    inputs = open_inputs(spark, source)

    def mask_rare_keys(key: ForeignKey) -> DataFrame:
        values = key.values(inputs).filter("key_id IS NOT NULL")
        candidates = values.freqItems(["key_id"], support=percent / 200).first()[0]
        candidates_sql = ", ".join(["NULL", *map(str, candidates)])
        return values.selectExpr(
            "ref_name", f"IF(key_id IN ({candidates_sql}), key_id, NULL) AS key_id"
        )

    counts = (
        union_all(map_concurrently(spark, mask_rare_keys, SHUFFLE_KEYS))
        .groupBy("ref_name", "key_id")
        .count()
    )
    with_total = counts.withColumn(
        "total", F.sum("count").over(Window.partitionBy("ref_name"))
    )
    hot_keys = with_total.filter(
        f"key_id IS NOT NULL AND count * 100 >= total * {percent}"
    )
    return hot_keys.selectExpr("ref_name", "key_id", "count AS approx_rows")


def link_hosts(spark: SparkSession, source: Source) -> DataFrame:
    """Return each current link's parsed host name and the loaded ``domain``, which is often only the URL scheme."""
    links = filter_current_links(open_inputs(spark, source).changed(schema.SRC_LINK))
    urls = links.selectExpr("id AS id_link", "original_url AS base_url").distinct()
    return urls.withColumns(
        {"domain": url_domain("base_url"), "host": url_host("base_url")}
    )


def _check_foreign_keys(
    inputs: Inputs, parent: Table, keys: Sequence[ForeignKey]
) -> DataFrame:
    """Check all foreign keys to ``parent`` in a single shuffle of one narrow row per id and input partition."""
    refs = [
        inputs.read(key.table).selectExpr(f"{key.column} AS id", f"{n} AS key_no")
        for n, key in enumerate(keys)
    ]
    ref_counts = (
        union_all([*refs, inputs.read(parent).selectExpr("id")])
        .groupBy("id")
        .agg(
            F.expr("id IS NOT NULL AND bool_and(key_no IS NOT NULL) AS dangling"),
            *[F.expr(f"count_if(key_no = {n}) AS uses_{n}") for n in range(len(keys))],
        )
    )
    total_exprs = [
        f"""struct('{key.name(inputs)}' AS ref_name, zeroifnull(sum(uses_{n})) AS n_rows,
                   zeroifnull(sum(uses_{n}) FILTER (WHERE id IS NULL)) AS null_rows,
                   zeroifnull(sum(uses_{n}) FILTER (WHERE dangling)) AS dangling_rows,
                   count_if(dangling AND uses_{n} > 0) AS dangling_ids)"""
        for n, key in enumerate(keys)
    ]
    return ref_counts.selectExpr(
        f"array({', '.join(total_exprs)}) AS totals"
    ).selectExpr("inline(totals)")
