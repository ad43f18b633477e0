"""Test each report against a small source dataset with manually computed expected values.

All watermarks are day 10, except for treatments, which were never loaded. Campaign 1 is approved and has the valid
versions 100, 101 and 110. The remaining rows cover edge cases: nulls, duplicates, ties and boundary timestamps.
"""

from datetime import date, datetime, timedelta

import pytest

from tests.support.landing import Landing, day
from tests.support.results import sort_nulls_first, collect_rows
from tidemark import reports
from tidemark.model import schema

WATERMARK_FLOOR = datetime(2000, 1, 1)
JUST_AFTER = day(10) + timedelta(microseconds=1)
SHOP_URL = "https://Shop.Example.com:8443/a"
DEFAULT_LANGUAGE = "English Global Default"


def june(day_of_month):
    return date(2024, 6, day_of_month)


def make_log_row(table_name, start, seconds, row_count, ids):
    return (
        table_name,
        start,
        start + timedelta(seconds=seconds),
        "upsert",
        row_count,
        ids,
    )


SOURCES = [
    (
        schema.SRC_CAMPAIGN,
        "id name current_status created_dt update_dt",
        [
            (1, "old", "draft", day(1), None),
            (1, "new", "live", day(1), day(11)),
            (1, "new", "live", day(1), day(11)),
            (2, None, "idle", day(10), None),
            (2, None, "idle", day(10), JUST_AFTER),
            (3, None, None, day(11), None),
            (3, None, "paused", day(11), day(12)),
        ],
    ),
    (schema.ALLOWED_CAMPAIGNS, "id_campaign", [(1,), (1,), (4,), (None,)]),
    (
        schema.SRC_TACTIC,
        "id campaign_id tactic_type created_dt update_dt "
        "planned_start_dt actual_start_dt actual_end_dt",
        [
            (10, 1, "mail", day(1), None, day(1, 23), day(3), day(4, 5)),
            (11, 1, "mail", day(1), day(10), day(5), day(4, 9), day(4, 1)),
            (12, 1, None, day(2), None, day(30), None, None),
            (13, 1, "mail", WATERMARK_FLOOR, None, day(1), day(3), None),
            (20, 2, "mail", day(11), None, day(1), day(3), None),
            (30, None, None, day(11), None, None, None, None),
            (40, 4, "Mail", day(11), None, None, datetime(2025, 3, 30), None),
        ],
    ),
    (
        schema.SRC_VERSION,
        "id tactic_id module_id vehicle_placement_position_id language created_dt update_dt",
        [
            (100, 10, 1, 2, None, day(1), None),
            (101, 10, 1, 1, "", day(1), day(11)),
            (110, 11, 5, 1, None, day(11), None),
            (130, 13, 3, None, None, day(11), None),
            (200, 20, 1, 2, None, day(11), None),
            (300, 30, 2, 99, None, day(11), None),
            (400, 1259, 1, None, None, day(11), None),
            (500, None, None, None, None, day(11), None),
        ],
    ),
    (
        schema.SRC_MODULE,
        "id content_group_id",
        [(1, 1), (2, 2), (3, 3), (4, 9), (5, 5)],
    ),
    (schema.SRC_CONTENT_GROUP, "id offer_id", [(1, 51), (2, 52), (3, None), (5, 54)]),
    (
        schema.SRC_SEGMENT_VERSION,
        "placementversion_id audiencesegment_id",
        [(100, 1), (101, 1), (101, 2), (200, 1), (999, 2)],
    ),
    (
        schema.SRC_LOOKUP,
        " ".join(schema.SRC_LOOKUP.names),
        [
            (1, 2, 1, 5, None, None),
            (2, 1, None, 99, None, None),
            (5, None, None, None, "banner", None),
            (7, None, None, None, None, "points"),
        ],
    ),
    (
        schema.SRC_OFFER,
        "id name description value_amount_type_id created_dt update_dt",
        [
            (51, "A", "x", 7, day(1), None),
            (51, "B", "y", 7, day(1), day(12)),
            (52, None, None, None, day(11), None),
            (53, None, None, 99, day(11), None),
            (53, None, None, 99, day(11), None),
            (54, "C", None, None, day(11), None),
        ],
    ),
    (
        schema.SRC_LINK,
        "id tactic_id module_id outdated_flag created_ts original_url",
        [
            (61, 10, 1, False, day(1), SHOP_URL),
            (61, 10, 1, False, day(1), SHOP_URL),
            (62, 10, 1, True, day(1), SHOP_URL),
            (62, 20, 1, None, day(1), SHOP_URL),
            (63, 10, 1, True, day(1), SHOP_URL),
            (63, 99, None, False, day(1), "/offers"),
            (64, 10, 1, False, day(11), None),
            (65, 20, 1, False, WATERMARK_FLOOR, "example.org"),
        ],
    ),
    (
        schema.SRC_TREATMENT,
        "id treatment_id pv_id created_at",
        [
            (71, 7, 100, day(1)),
            (71, 7, 100, day(1)),
            (72, 7, 101, day(2)),
            (73, None, 110, day(3)),
            (74, 8, 200, day(3)),
            (75, 9, 100, WATERMARK_FLOOR),
            (76, 8, None, day(3)),
            (77, 6, 998, None),
        ],
    ),
    (
        schema.UPDATE_LOG,
        " ".join(schema.UPDATE_LOG.names),
        [
            make_log_row("campaign", day(10), 2, 2, "1, 9"),
            make_log_row("campaign", day(10), 2, 2, "1, 9"),
            make_log_row("tactic", day(5), 1, 1, "10, 11"),
            make_log_row("tactic", day(5, 6), -1, 7, None),
            make_log_row("tactic", day(10), 3, 2, "10"),
            make_log_row("version", day(10), 0, 2, "100, 101, ..."),
            make_log_row("offer", day(10), 0.5, 1, "51"),
            make_log_row("link", day(5), 0, 1, "62"),
            make_log_row("link", day(7), 3, 2, None),
            make_log_row("link", day(10), 0, 3, "61, 62, 63"),
            make_log_row("Link", day(20), 0, 1, "69"),
        ],
    ),
]

EXPECTED = {
    reports.allow_list_review: (
        "id_campaign verdict times_listed status n_tactics n_versions",
        [
            (1, "approved", 2, "live", 4, 4),
            (2, "not_approved", 0, "idle", 1, 1),
            (3, "not_approved", 0, "paused", 0, 0),
            (4, "unknown_id", 1, None, 1, 0),
        ],
    ),
    reports.batch_key_conflicts: (
        "table_name key_id n_rows",
        [
            ("campaign", 3, 2),
            ("version", 101, 2),
            ("link", 64, 2),
            ("treatment", 7, 2),
            ("treatment", 8, 2),
        ],
    ),
    reports.broken_references: (
        "ref_name n_rows null_rows dangling_rows dangling_ids",
        [
            ("src_tactic.campaign_id", 7, 1, 1, 1),
            ("allowed_campaigns.id_campaign", 4, 1, 1, 1),
            ("src_version.tactic_id", 8, 1, 1, 1),
            ("src_link.tactic_id", 8, 0, 1, 1),
            ("src_segment_version.placementversion_id", 5, 0, 1, 1),
            ("src_treatment.pv_id", 8, 1, 1, 1),
            ("src_version.module_id", 8, 1, 0, 0),
            ("src_link.module_id", 8, 1, 0, 0),
            ("src_module.content_group_id", 5, 0, 1, 1),
            ("src_content_group.offer_id", 4, 1, 0, 0),
            ("src_version.vehicle_placement_position_id", 8, 3, 1, 1),
            ("src_offer.value_amount_type_id", 6, 2, 2, 1),
            ("src_lookup.placement_type_id", 4, 2, 1, 1),
        ],
    ),
    reports.campaign_offer_groups: (
        "id_campaign group_id group_size n_approved",
        [(1, 1, 2, 1), (2, 1, 2, 1), (4, 4, 1, 1)],
    ),
    reports.campaign_rollup: (
        "id_campaign n_tactics n_versions n_offers n_links n_assignments n_treatments",
        [(1, 3, 3, 2, 2, 3, 1), (4, 1, 0, 0, 0, 0, 0)],
    ),
    reports.cleanse_reasons: (
        "id_version id_tactic id_campaign reason n_assignments",
        [
            (130, 13, None, "tactic_missing", 0),
            (200, 20, 2, "not_approved", 1),
            (300, 30, None, "no_campaign", 0),
        ],
    ),
    reports.link_hosts: (
        "id_link base_url domain host",
        [
            (61, SHOP_URL, "https:", "shop.example.com"),
            (63, "/offers", "", None),
            (64, None, None, None),
        ],
    ),
    reports.live_tactics_daily: (
        "live_date tactic_channel n_tactics n_campaigns",
        [
            (june(3), "mail", 1, 1),
            (june(4), "mail", 2, 1),
            (date(2025, 3, 30), "Mail", 1, 1),
            (date(2025, 3, 31), "Mail", 1, 1),
        ],
    ),
    reports.load_duration_model: (
        "table_name n_loads base_seconds seconds_per_row rmse_seconds",
        [
            ("tactic", 2, -1.0, 2.0, 0.0),
            ("link", 3, 1.0, 0.0, 2**0.5),
            *[
                (name, 1, None, None, None)
                for name in ("campaign", "version", "offer", "Link")
            ],
        ],
    ),
    reports.load_history_daily: (
        "table_name load_date n_loads rows_loaded run_seconds longest_gap_seconds",
        [
            ("campaign", june(10), 1, 2, 2.0, None),
            ("tactic", june(5), 2, 8, 0.0, 6 * 3600.0),
            ("tactic", june(10), 1, 2, 3.0, 114 * 3600.0),
            ("version", june(10), 1, 2, 0.0, None),
            ("offer", june(10), 1, 1, 0.5, None),
            ("link", june(5), 1, 1, 0.0, None),
            ("link", june(7), 1, 2, 3.0, 48 * 3600.0),
            ("link", june(10), 1, 3, 0.0, 72 * 3600.0),
            ("Link", june(20), 1, 1, 0.0, None),
        ],
    ),
    reports.missed_changes: (
        "table_name id due_ts last_loaded_ts",
        [
            ("campaign", 2, day(10), None),
            ("tactic", 11, day(10), day(5) + timedelta(seconds=1)),
            ("tactic", 12, day(2), None),
        ],
    ),
    reports.offer_change_impact: (
        "id_offer changed_ts n_versions n_tactics n_campaigns n_treatments",
        [
            (51, day(12), 4, 3, 2, 3),
            (52, day(11), 1, 1, 0, 0),
            (53, day(11), 0, 0, 0, 0),
            (54, day(11), 1, 1, 1, 0),
        ],
    ),
    reports.offer_usage: (
        "id_offer n_versions n_valid_versions n_campaigns usage_kind",
        [
            (51, 3, 2, 1, "mixed"),
            (52, 1, 0, 0, "invalid_only"),
            (53, 0, 0, 0, "unused"),
            (54, 1, 1, 1, "valid_only"),
        ],
    ),
    reports.position_drift: (
        "id_version batch_row batch_column full_row full_column differs",
        [
            (101, 2, 1, 3, 1, True),
            (110, 1, 1, 1, 1, False),
            (130, 2, 2, 2, 2, False),
            (200, 1, 2, 2, 3, True),
            (300, 3, 3, 3, 3, False),
        ],
    ),
    reports.routed_source_backlog: (
        "table_name store_name watermark waiting_rows waiting_ids oldest_ts newest_ts",
        [
            ("campaign", "source", day(10), 5, 3, JUST_AFTER, day(12)),
            ("tactic", "source", day(10), 3, 3, day(11), day(11)),
            ("version", "source", day(10), 7, 7, day(11), day(11)),
            ("offer", "source", day(10), 5, 4, day(11), day(12)),
            ("link", "source", day(10), 1, 1, day(11), day(11)),
            ("treatment", "destination", WATERMARK_FLOOR, 6, 5, day(1), day(3)),
        ],
    ),
    reports.schedule_slippage: (
        "tactic_channel planned_month n_tactics n_started n_late mean_slip_days max_slip_days",
        [("mail", june(1), 2, 2, 1, 0.5, 2), (None, june(1), 1, 0, 0, None, None)],
    ),
    reports.segment_reach: (
        "audiencesegment_id n_versions n_campaigns n_assignments n_treatments",
        [(1, 2, 1, 2, 1), (2, 1, 1, 1, 1), (None, 1, 1, 1, 0)],
    ),
    reports.source_deletes: ("table_name id last_load_ts", [("campaign", 9, day(10))]),
    reports.stale_loaded_links: ("id_link first_load_ts n_versions", [(62, day(5), 3)]),
    reports.treatment_facts: (
        "id id_treatment id_version modified_ts id_tactic language_desc id_campaign tactic_channel campaign_name "
        "id_offer offer_name",
        [
            (71, 7, 100, day(1), 10, DEFAULT_LANGUAGE, 1, "mail", "new", 51, "B-y"),
            (72, 7, 101, day(2), 10, "", 1, "mail", "new", 51, "B-y"),
            (73, None, 110, day(3), 11, DEFAULT_LANGUAGE, 1, "mail", "new", 54, None),
        ],
    ),
    reports.upsert_preview: (
        "id_campaign effect changed_columns",
        [
            (1, "update", "name,current_status"),
            (2, "unchanged", ""),
            (3, "insert", None),
        ],
    ),
    reports.version_segment_positions: (
        "id_version audiencesegment_id id_tactic position_row position_column placement_type",
        [
            (101, 1, 10, 2, 1, "banner"),
            (101, 2, 10, 1, 1, "banner"),
            (110, None, 11, 1, 1, "banner"),
            (130, None, 13, 2, 2, None),
            (200, 1, 20, 1, 2, None),
            (300, None, 30, 3, 3, None),
        ],
    ),
}


@pytest.fixture(scope="module")
def sources(tmp_path_factory):
    landing = Landing(tmp_path_factory.mktemp("by-hand"))
    for table, columns, rows in SOURCES:
        landing.deliver(
            table, *[dict(zip(columns.split(), row, strict=True)) for row in rows]
        )
    return landing.root


@pytest.mark.parametrize("report", EXPECTED, ids=lambda report: report.__name__)
def test_report_returns_expected_rows(spark, sources, report):
    (columns, rows), result_df = EXPECTED[report], report(spark, sources)
    expected = [
        [pytest.approx(value) if isinstance(value, float) else value for value in row]
        for row in sort_nulls_first(rows)
    ]
    assert result_df.columns == columns.split()
    assert list(map(list, collect_rows(result_df))) == expected


def test_lookback_covers_only_records_strictly_within_window(spark, sources):
    assert collect_rows(
        reports.lookback_coverage(spark, sources, lookback_days=[1, 9])
    ) == sort_nulls_first(
        [
            ("campaign", 1, 1, 1, 0),
            ("campaign", 9, 1, 1, 0),
            ("tactic", 1, 1, 1, 1),
            ("tactic", 9, 2, 2, 0),
            *[
                (name, days, 0, 0, 0)
                for name in ("version", "offer", "link")
                for days in (1, 9)
            ],
        ]
    )


def test_skewed_key_threshold_is_one_percent_of_non_null_rows(spark, landing):
    version_ids = [*[1] * 4, *[2] * 300, *range(100, 196), *[None] * 600]
    landing.deliver(
        schema.SRC_TREATMENT,
        *[{"id": 1, "pv_id": version_id} for version_id in version_ids]
    )
    assert collect_rows(reports.approx_dominant_keys(spark, landing.root)) == [
        ("src_treatment.pv_id", 1, 4),
        ("src_treatment.pv_id", 2, 300),
    ]
