"""Prefilter large lookup tables to the rows that a small batch references.

Most incremental batches are small, while their lookup tables grow with the whole model. Spark cannot estimate
the change filter's selectivity, so it would shuffle each lookup in full on every run. A broadcast semi join on
the batch's keys filters the lookups during the scan, so only matching rows are shuffled. Key range predicates
are also pushed down, so that a database source can skip out-of-range rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from tidemark.model.inputs import Inputs
from tidemark.operators.lookups import Lookup, build_key_range_filter
from tidemark.tables import Table


@dataclass(frozen=True)
class LookupJoin:
    """A join from a batch to a lookup ``table``. ``keys`` maps lookup columns to batch columns.

    With ``via``, the join starts from the matched rows of that earlier lookup, at most one per batch row.
    """

    table: Table
    keys: Mapping[str, str]
    via: Table | None = None


def prefilter_lookups(
    inputs: Inputs, batch: DataFrame, lookup_joins: Sequence[LookupJoin]
) -> Inputs:
    """Return inputs with lookups filtered to the batch's keys, unless all lookups are small or the batch is large."""
    if all(
        inputs.store(lookup_join.table).is_small(lookup_join.table)
        for lookup_join in lookup_joins
    ):
        return inputs
    filtered_lookups: dict[str, DataFrame] = {}
    for lookup_join in lookup_joins:
        parent_df = filtered_lookups[lookup_join.via.name] if lookup_join.via else batch
        keys = parent_df.select(*lookup_join.keys.values()).toDF(*lookup_join.keys)
        key_count, range_filter = build_key_range_filter(keys)
        key_lookup = Lookup(keys, key_count)
        if not key_lookup.is_small:
            return inputs
        matched_df = (
            inputs.read(lookup_join.table)
            .filter(range_filter)
            .join(key_lookup.for_join(), list(lookup_join.keys), "left_semi")
        )
        filtered_lookups[lookup_join.table.name] = matched_df.select(
            *lookup_join.table.names
        )
    return replace(inputs, narrowed=filtered_lookups)
