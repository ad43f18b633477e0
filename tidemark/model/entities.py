"""Declarative definitions of the six model entities, so that they can share one load procedure."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import DataFrame

from tidemark.model import schema
from tidemark.model.campaigns import shape_campaigns, shape_tactics
from tidemark.model.inputs import Inputs
from tidemark.model.links import (
    LINK_JOIN_KEYS,
    filter_current_links,
    shape_keyed_links,
    shape_links,
    summarize_versions_by_join_key,
)
from tidemark.model.narrowing import LookupJoin, prefilter_lookups
from tidemark.model.offers import shape_offers
from tidemark.model.treatments import shape_keyed_treatments, shape_treatments
from tidemark.model.versions import (
    filter_loadable_versions,
    shape_unnumbered_versions,
    shape_versions,
    get_version_segments,
)
from tidemark.operators.joins import join_aggregated
from tidemark.session import checkpoint
from tidemark.tables import TimestampedTable, Table

Transform = Callable[[DataFrame, Inputs], DataFrame]


def _count_once_per_id(rows: DataFrame, inputs: Inputs) -> DataFrame:
    return rows.selectExpr("id").distinct().selectExpr("id", "1L AS mentions")


def _count_once_per_segment(rows: DataFrame, inputs: Inputs) -> DataFrame:
    segment_counts = get_version_segments(inputs).groupBy("id_version").count()
    versions_with_counts = filter_loadable_versions(rows, inputs.rules).join(
        segment_counts, "id_version", "left"
    )
    return versions_with_counts.selectExpr(
        "id_version AS id", "coalesce(count, 1) AS mentions"
    )


def _count_once_per_version(rows: DataFrame, inputs: Inputs) -> DataFrame:
    links_with_counts = join_aggregated(
        filter_current_links(rows).distinct(),
        summarize_versions_by_join_key(inputs),
        LINK_JOIN_KEYS,
        "inner",
    )
    return links_with_counts.selectExpr("id", "n_versions AS mentions")


@dataclass(frozen=True)
class Entity:
    """Load definition for one model table.

    ``transform`` converts changed source rows into target rows and may also read the ``lookups`` tables.
    ``identity`` lists the columns that uniquely identify a target row, starting with the source id.
    ``hops`` defines the joins used to prefilter potentially large lookup tables.
    ``tally`` computes the audit log's ``id`` and ``mentions`` count without building the target rows.
    ``rereads`` marks transforms that scan their input several times, so that it is checkpointed first.
    """

    target: Table
    source: TimestampedTable
    transform: Transform
    identity: tuple[str, ...]
    lookups: tuple[Table, ...] = ()
    hops: tuple[LookupJoin, ...] = ()
    tally: Transform = _count_once_per_id
    rereads: bool = False

    @property
    def name(self) -> str:
        return self.target.name

    def shape(self, rows: DataFrame, inputs: Inputs) -> DataFrame:
        """Transform a batch of source rows into target rows."""
        rows = checkpoint(rows) if self.rereads else rows
        return self.transform(rows, prefilter_lookups(inputs, rows, self.hops))

    def extract(
        self,
        inputs: Inputs,
        after: datetime | None = None,
        until: datetime | None = None,
    ) -> DataFrame:
        """Read and transform the source rows changed in ``(after, until]``, by default all after ``rules.floor``."""
        return self.shape(inputs.changed(self.source, after, until), inputs)

    def logged_ids(self, rows: DataFrame) -> DataFrame:
        """Return the ``id`` and ``mentions`` that the audit log records for the transformed rows."""
        mentions_expr = "mentions" if "mentions" in rows.columns else "1L AS mentions"
        return rows.selectExpr(f"{self.identity[0]} AS id", mentions_expr)


CAMPAIGNS = Entity(
    schema.CAMPAIGN, schema.SRC_CAMPAIGN, shape_campaigns, ("id_campaign",)
)
TACTICS = Entity(schema.TACTIC, schema.SRC_TACTIC, shape_tactics, ("id_tactic",))
VERSIONS = Entity(
    schema.VERSION,
    schema.SRC_VERSION,
    shape_versions,
    ("id_version",),
    lookups=(
        schema.SRC_MODULE,
        schema.SRC_CONTENT_GROUP,
        schema.SRC_SEGMENT_VERSION,
        schema.SRC_POSITION,
        schema.SRC_PLACEMENT_TYPE,
    ),
    hops=(
        LookupJoin(schema.SRC_MODULE, {"id": "module_id"}),
        LookupJoin(
            schema.SRC_CONTENT_GROUP, {"id": "content_group_id"}, via=schema.SRC_MODULE
        ),
        LookupJoin(schema.SRC_SEGMENT_VERSION, {"placementversion_id": "id"}),
    ),
    tally=_count_once_per_segment,
    rereads=True,
)
OFFERS = Entity(
    schema.OFFER,
    schema.SRC_OFFER,
    shape_offers,
    ("id_offer",),
    lookups=(schema.SRC_VALUE_TYPE,),
)
LINKS = Entity(
    schema.LINK,
    schema.SRC_LINK,
    shape_links,
    tuple(schema.LINK.names),
    lookups=(schema.SRC_VERSION,),
    hops=(LookupJoin(schema.SRC_VERSION, {name: name for name in LINK_JOIN_KEYS}),),
    tally=_count_once_per_version,
)
TREATMENTS = Entity(schema.TREATMENT, schema.SRC_TREATMENT, shape_treatments, ("id",))

ENTITIES = (CAMPAIGNS, TACTICS, VERSIONS, OFFERS, LINKS, TREATMENTS)
ENTITY_NAMES = tuple(entity.name for entity in ENTITIES)

# Keyed variants of the two append-only entities, for models that need one row per link or treatment.
KEYED_LINKS = replace(
    LINKS,
    target=replace(schema.LINK, key="id_link"),
    transform=shape_keyed_links,
    identity=("id_link",),
)
KEYED_TREATMENTS = replace(
    TREATMENTS,
    target=replace(schema.TREATMENT, key="id_treatment"),
    transform=shape_keyed_treatments,
)

# Entities for read-only jobs that do not need positions, the most expensive part of the version transform.
UNNUMBERED_ENTITIES = tuple(
    (
        replace(entity, transform=shape_unnumbered_versions, rereads=False)
        if entity is VERSIONS
        else entity
    )
    for entity in ENTITIES
)
