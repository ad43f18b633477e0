"""Extract a subset of an entity's rows, filtering early to avoid transforming and shuffling the rest."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame

from tidemark.model.approval import get_approval_key_column
from tidemark.model.entities import LINKS, TREATMENTS, VERSIONS, Entity
from tidemark.model.inputs import Inputs
from tidemark.model.schema import SRC_LINK, SRC_VERSION
from tidemark.model.versions import shape_versions
from tidemark.operators.lookups import KeyFilter, materialize_key_set


def extract_subset(
    entity: Entity, inputs: Inputs, choose: KeyFilter, until: datetime | None = None
) -> DataFrame:
    """Return the rows of ``entity.extract`` whose approval key passes the ``choose`` filter.

    The filter is pushed down as far as possible without changing the result. Positions are still ranked over all
    versions, including those filtered out.
    """
    source_df = inputs.changed(entity.source, until=until)
    key_column = get_approval_key_column(entity.name)
    if entity is LINKS:
        return _join_links_to_version_subset(
            choose(inputs.read(SRC_VERSION), "id"), source_df, inputs
        )
    if entity is VERSIONS:
        return replace(entity, transform=partial(shape_versions, choose=choose)).shape(
            source_df, inputs
        )
    if entity is TREATMENTS:
        return entity.shape(choose(source_df, "pv_id"), inputs)
    if entity.target.key == key_column:
        return entity.shape(choose(source_df, "id"), inputs)
    return choose(entity.shape(source_df, inputs), key_column)


def _join_links_to_version_subset(
    versions: DataFrame, links: DataFrame, inputs: Inputs
) -> DataFrame:
    """Join links to a subset of source versions, prefiltering a large link table by tactic id during the scan."""
    if not inputs.store(SRC_LINK).is_small(SRC_LINK):
        tactic_ids = materialize_key_set(versions.select("tactic_id"))
        if tactic_ids.fits_broadcast:
            links = tactic_ids.among(links, "tactic_id")
    return LINKS.shape(
        links, replace(inputs, narrowed={**inputs.narrowed, SRC_VERSION.name: versions})
    )
