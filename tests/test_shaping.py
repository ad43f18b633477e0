"""Tests for each entity's row-level transformations."""

from datetime import date, timedelta

from tests.support.landing import day
from tests.support.results import collect_rows, collect_values
from tidemark import Inputs, Rules
from tidemark.model import schema
from tidemark.model.entities import (
    CAMPAIGNS,
    KEYED_TREATMENTS,
    LINKS,
    OFFERS,
    TACTICS,
    VERSIONS,
)

NEW_ROW_FIELDS = {"created_dt": day(1)}


def test_extracts_rows_whose_coalesced_update_or_creation_time_is_after_watermark(
    landing, inputs
):
    landing.deliver(
        schema.SRC_TACTIC,
        {"id": 1, "created_dt": day(5)},
        {"id": 2, "created_dt": day(5) + timedelta(microseconds=1)},
        {"id": 3, "created_dt": day(4), "update_dt": day(6)},
        {"id": 4, "created_dt": day(6), "update_dt": day(4)},
        {"id": 5},
    )
    assert collect_values(TACTICS.extract(inputs, after=day(5)), "id_tactic") == [2, 3]


def test_updated_campaign_record_supersedes_original_despite_earlier_timestamp(
    landing, inputs
):
    landing.deliver(
        schema.SRC_CAMPAIGN,
        {"id": 1, "name": "draft", "created_dt": day(9)},
        {"id": 1, "name": None, "created_dt": day(9), "update_dt": day(3)},
        {"id": 1, "name": "older", "created_dt": day(9), "update_dt": day(2)},
    )
    campaigns_df = CAMPAIGNS.extract(inputs)
    assert collect_rows(
        campaigns_df, "campaign_name", "primary_objective", "modified_ts"
    ) == [(None, "", day(3))]


def test_tactic_audience_falls_back_to_brand_when_criteria_is_null(landing, inputs):
    landing.deliver(
        schema.SRC_TACTIC,
        {
            "id": 1,
            "audience_criteria": "gold members",
            "brand_name": "Lodge",
            **NEW_ROW_FIELDS,
        },
        {"id": 2, "audience_criteria": "", "brand_name": "Lodge", **NEW_ROW_FIELDS},
        {"id": 3, "brand_name": "Lodge", **NEW_ROW_FIELDS},
        {"id": 4, **NEW_ROW_FIELDS},
    )
    assert collect_rows(TACTICS.extract(inputs), "id_tactic", "audience_desc") == [
        (1, "gold members"),
        (2, ""),
        (3, "Members with upcoming arrivals at the Lodge"),
        (4, None),
    ]


def test_tactic_keeps_channel_and_has_null_modified_ts_until_updated(landing, inputs):
    landing.deliver(
        schema.SRC_TACTIC,
        {
            "id": 1,
            "tactic_type": "Email",
            "actual_start_dt": day(2, 23),
            **NEW_ROW_FIELDS,
        },
    )
    columns = ["tactic_channel", "tactic_type", "tactic_start_dte", "modified_ts"]
    assert collect_rows(TACTICS.extract(inputs), *columns) == [
        ("Email", "Marketing", date(2024, 6, 2), None)
    ]


def test_offer_name_requires_both_parts_and_unknown_award_type_is_null(landing, inputs):
    landing.deliver(schema.SRC_LOOKUP, {"id": 5, "value_amount_type": "points"})
    landing.deliver(
        schema.SRC_OFFER,
        {
            "id": 1,
            "name": "a",
            "description": "b",
            "value_amount_type_id": 5,
            **NEW_ROW_FIELDS,
        },
        {"id": 2, "name": "a", "value_amount_type_id": 6, **NEW_ROW_FIELDS},
        {"id": 3, "name": "a", "description": "", **NEW_ROW_FIELDS},
    )
    assert collect_rows(
        OFFERS.extract(inputs), "id_offer", "offer_name", "award_type"
    ) == [(1, "a-b", "points"), (2, None, None), (3, "a-", None)]


def test_filters_out_versions_with_excluded_or_null_tactic(landing, inputs):
    tactic_ids = [1258, 1259, 1286, 1287, None]
    landing.deliver(
        schema.SRC_VERSION,
        *[
            {"id": n, "tactic_id": tactic_id, **NEW_ROW_FIELDS}
            for n, tactic_id in enumerate(tactic_ids)
        ],
    )
    assert collect_values(VERSIONS.extract(inputs), "id_tactic") == [1258, 1287]

    inputs_without_exclusions = Inputs(inputs.stores, rules=Rules(excluded_tactics=()))
    assert collect_values(VERSIONS.extract(inputs_without_exclusions), "id_tactic") == [
        1258,
        1259,
        1286,
        1287,
    ]


def test_unmatched_version_lookup_yields_nulls_and_language_defaults_only_when_null(
    landing, inputs
):
    landing.deliver(
        schema.SRC_MODULE,
        {"id": 1, "content_group_id": 11},
        {"id": 2, "content_group_id": 99},
    )
    landing.deliver(schema.SRC_CONTENT_GROUP, {"id": 11, "offer_id": 50})
    landing.deliver(
        schema.SRC_VERSION,
        {"id": 1, "tactic_id": 1, "module_id": 1, **NEW_ROW_FIELDS},
        {"id": 2, "tactic_id": 1, "module_id": 2, "language": "", **NEW_ROW_FIELDS},
    )
    assert collect_rows(
        VERSIONS.extract(inputs),
        "id_version",
        "id_content_group",
        "id_offer",
        "language_desc",
    ) == [(1, 11, 50, "English Global Default"), (2, None, None, "")]


def test_positions_sort_nulls_last_break_ties_by_id_and_keep_max_pair(landing, inputs):
    layout = {1: (None, 1), 2: (5, 2), 3: (5, None), 4: (2, 3)}
    landing.deliver(
        schema.SRC_LOOKUP,
        *[
            {"id": n, "placement_type_row": row, "placement_type_column": column}
            for n, (row, column) in layout.items()
        ],
    )
    landing.deliver(
        schema.SRC_VERSION,
        *[
            {
                "id": n,
                "tactic_id": n,
                "vehicle_placement_position_id": n,
                **NEW_ROW_FIELDS,
            }
            for n in layout
        ],
    )
    memberships = [(1, 7), (2, 7), (3, 7), (4, 7), (4, 8)]
    landing.deliver(
        schema.SRC_SEGMENT_VERSION,
        *[
            {"placementversion_id": version_id, "audiencesegment_id": segment_id}
            for version_id, segment_id in memberships
        ],
    )
    assert collect_rows(
        VERSIONS.extract(inputs),
        "id_version",
        "position_row",
        "position_column",
        "mentions",
    ) == [(1, 4, 1, 1), (2, 2, 2, 1), (3, 3, 4, 1), (4, 1, 3, 2)]


def test_extracts_only_current_links_once_per_matching_version(landing, inputs):
    join_key = {"tactic_id": 1259, "module_id": 1}
    landing.deliver(
        schema.SRC_VERSION,
        {"id": 1, **join_key},
        {"id": 2, **join_key},
        {"id": 3, "tactic_id": 1259},
    )
    link = {**join_key, "outdated_flag": False, "created_ts": day(1)}
    landing.deliver(
        schema.SRC_LINK,
        {**link, "id": 1},
        {**link, "id": 1},
        {**link, "id": 2, "outdated_flag": True},
        {**link, "id": 3, "outdated_flag": None},
        {**link, "id": 4, "module_id": None},
    )
    assert collect_rows(LINKS.extract(inputs), "id_link", "id_version") == [
        (1, 1),
        (1, 2),
    ]


def test_keyed_treatments_keep_latest_assignment_and_all_with_null_treatment_id(
    landing, inputs
):
    landing.deliver(
        schema.SRC_TREATMENT,
        {"id": 1, "treatment_id": 7, "pv_id": 1, "created_at": day(2)},
        {"id": 2, "treatment_id": 7, "created_at": day(2)},
        {"id": 3, "treatment_id": 7, "pv_id": 3, "created_at": day(1)},
        {"id": 4, "created_at": day(1)},
        {"id": 4, "created_at": day(1)},
        {"id": 5, "created_at": day(1)},
    )
    assert collect_values(KEYED_TREATMENTS.extract(inputs), "id") == [2, 4, 5]
