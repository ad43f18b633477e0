"""Resolve approved campaigns to their tactics, those tactics' versions, and the versions' offers."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame

from tidemark.model import schema
from tidemark.model.inputs import Inputs
from tidemark.model.versions import filter_loadable_versions, get_module_offers
from tidemark.operators.joins import join_aggregated, union_all

VALID_SET_NAMES = ("campaign", "tactic", "version", "offer")

# The set of valid ids used to filter each model table. The table's join key is the column id_<set>.
VALID_SET_BY_TABLE = {
    "campaign": "campaign",
    "tactic": "tactic",
    "version": "version",
    "offer": "offer",
    "link": "version",
    "treatment": "version",
}


def get_approval_key_column(table_name: str) -> str:
    return f"id_{VALID_SET_BY_TABLE[table_name]}"


def get_model_tactics(inputs: Inputs) -> DataFrame:
    """Return the source tactics included in a full load, with key and channel columns renamed to match the model."""
    column_mapping = {
        "id": "id_tactic",
        "campaign_id": "id_campaign",
        "tactic_type": "tactic_channel",
    }
    return inputs.changed(schema.SRC_TACTIC).withColumnsRenamed(column_mapping)


def get_model_versions(inputs: Inputs) -> DataFrame:
    """Return the versions included in a full load, before any lookup joins."""
    return filter_loadable_versions(inputs.changed(schema.SRC_VERSION), inputs.rules)


def get_approved_campaigns(inputs: Inputs) -> DataFrame:
    """Return the deduplicated approval list. Entries may refer to nonexistent campaigns, and one may be null."""
    return inputs.read(schema.ALLOWED_CAMPAIGNS).distinct()


def get_approved_tactics(inputs: Inputs) -> DataFrame:
    """Return the model tactics that belong to approved campaigns."""
    return join_aggregated(
        get_model_tactics(inputs),
        get_approved_campaigns(inputs),
        "id_campaign",
        "left_semi",
    )


def get_approved_versions(inputs: Inputs) -> DataFrame:
    """Return the model versions of approved tactics, enriched with the tactic's campaign and channel."""
    tactics_df = get_approved_tactics(inputs).selectExpr(
        "id_tactic", "id_campaign", "tactic_channel"
    )
    return get_model_versions(inputs).join(tactics_df, "id_tactic")


def find_reachable_ids(
    allowed_df: DataFrame,
    tactics_df: DataFrame,
    versions_df: DataFrame,
    set_names: Collection[str] = VALID_SET_NAMES,
    modules_df: DataFrame | None = None,
) -> DataFrame:
    """Return the distinct ``set_name`` and ``id`` pairs reachable from an approval list.

    ``tactics_df`` and ``versions_df`` must be unique by id. ``id_offer`` is looked up in ``modules_df`` if given, and
    must otherwise be a column of ``versions_df``. Any extra columns in ``allowed_df`` label separate approval lists,
    which are resolved in the same pass.
    """
    label_columns = [name for name in allowed_df.columns if name != "id_campaign"]
    reachable = {"campaign": allowed_df.distinct()}
    tactic_keys_df = tactics_df.selectExpr("id_tactic", "id_campaign")
    reachable["tactic"] = join_aggregated(
        tactic_keys_df, reachable["campaign"], "id_campaign", "inner"
    )
    reachable["version"] = versions_df.join(reachable["tactic"], "id_tactic")
    if "offer" in set_names:
        offers_df = (
            reachable["version"]
            if modules_df is None
            else reachable["version"].join(modules_df, "module_id")
        )
        reachable["offer"] = (
            offers_df.filter("id_offer IS NOT NULL")
            .selectExpr(*label_columns, "id_offer")
            .distinct()
        )
    return union_all(
        reachable[name].selectExpr(
            *label_columns, f"'{name}' AS set_name", f"id_{name} AS id"
        )
        for name in set_names
    )


def find_reachable_source_ids(
    inputs: Inputs,
    allowed_df: DataFrame | None = None,
    set_names: Collection[str] = VALID_SET_NAMES,
) -> DataFrame:
    """Run :func:`find_reachable_ids` on the model that a full load of the sources would produce."""
    return find_reachable_ids(
        inputs.read(schema.ALLOWED_CAMPAIGNS) if allowed_df is None else allowed_df,
        get_model_tactics(inputs),
        get_model_versions(inputs),
        set_names,
        get_module_offers(inputs) if "offer" in set_names else None,
    )
