"""Test that backfills and repairs reconcile the model with its sources and are idempotent."""

from datetime import date, datetime

import pytest

from tests.support.faults import Stopped, CrashingWriter
from tests.support.landing import EXPORTED_MODEL, day
from tests.support.metrics import measuring
from tests.support.results import collect_rows, collect_values
from tests.support.sessions import with_limits
from tests.support.small_model import (
    BOTH_CAMPAIGNS_IDS,
    seed_skewed_slots,
    seed_two_campaigns,
)
from tidemark import LoadOptions, Warehouse, limits, load, load_all
from tidemark.model import schema
from tidemark.model.entities import LINKS, TREATMENTS, VERSIONS
from tidemark.model.inputs import open_inputs
from tidemark.plans import backfill
from tidemark.plans.repair import propagate_source_deletes
from tidemark.plans.takeover import LEGACY_LOG_COLUMN_MAP, take_over_model


def make_version_row(version_id, created_at):
    return {"id": version_id, "tactic_id": 1, "module_id": 1, "created_dt": created_at}


def make_link_row(link_id, created_at, outdated=False):
    return {
        "id": link_id,
        "tactic_id": 1,
        "module_id": 1,
        "outdated_flag": outdated,
        "created_ts": created_at,
    }


def test_rebuild_renumbers_versions_and_drops_deleted_ones(
    spark, landing, inputs, warehouse
):
    landing.deliver(
        schema.SRC_VERSION, make_version_row(2, day(1)), make_version_row(3, day(1))
    )
    load(VERSIONS, inputs, warehouse, LoadOptions(day(2)))
    landing.replace(
        schema.SRC_VERSION, make_version_row(1, day(3)), make_version_row(2, day(1))
    )

    rebuilt_df = backfill.rebuild_version_table(spark, inputs, warehouse)
    assert collect_rows(rebuilt_df, "id_version", "position_row") == [(1, 1), (2, 2)]
    assert collect_values(warehouse.read(schema.UPDATE_LOG), "ids") == ["1, 2", "2, 3"]


def test_monthly_backfill_resumes_after_last_logged_window(
    spark, landing, inputs, warehouse
):
    june, july, august = (datetime(2024, month, 1) for month in (6, 7, 8))
    landing.deliver(
        schema.SRC_VERSION,
        make_version_row(1, june),
        make_version_row(2, august),
        make_version_row(3, july.replace(microsecond=1)),
    )

    def run_backfill(destination, end_ts):
        return backfill.backfill_versions_by_month(
            spark, inputs, destination, date(2024, 5, 1), end_ts.date()
        )

    run_backfill(warehouse, july)
    with pytest.raises(Stopped):
        run_backfill(CrashingWriter(warehouse, schema.UPDATE_LOG), august)
    run_backfill(warehouse, august)

    assert collect_rows(
        run_backfill(warehouse, august), "id_version", "position_row"
    ) == [(1, 1), (2, 1), (3, 2)]
    assert collect_rows(
        warehouse.read(schema.UPDATE_LOG), "ingest_start_ts", "ids"
    ) == [(june, "1"), (august, "2, 3")]


def test_monthly_backfill_with_existing_log_fully_rebuilds_or_raises(
    spark, landing, inputs, warehouse
):
    landing.deliver(
        schema.SRC_VERSION,
        make_version_row(1, datetime(2024, 5, 9)),
        make_version_row(2, day(3)),
        make_version_row(3, day(20)),
    )
    landing.deliver(
        schema.UPDATE_LOG,
        *[{"table_name": "version", "ingest_start_ts": day(n)} for n in (1, 15)],
    )
    warehouse.append(schema.UPDATE_LOG, inputs.read(schema.UPDATE_LOG))

    with pytest.raises(ValueError, match="log has reached 2024-06-15"):
        backfill.backfill_versions_by_month(
            spark, inputs, warehouse, date(2024, 5, 1), date(2024, 6, 1)
        )
    rebuilt_df = backfill.backfill_versions_by_month(
        spark, inputs, warehouse, date(2024, 5, 1), date(2024, 7, 1)
    )
    assert collect_rows(rebuilt_df, "id_version", "position_row") == [
        (1, 1),
        (2, 1),
        (3, 2),
    ]
    assert collect_values(warehouse.read(schema.UPDATE_LOG), "ingest_start_ts") == [
        day(1),
        day(15),
        datetime(2024, 7, 1),
    ]


def test_monthly_backfill_rejects_mid_month_start_date(spark, inputs):
    with pytest.raises(ValueError, match="first day of a month"):
        backfill.backfill_versions_by_month(spark, inputs, after=date(2024, 5, 2))


def test_link_backfill_adds_older_slot_links_to_new_version_once(
    spark, landing, inputs, warehouse
):
    landing.deliver(
        schema.UPDATE_LOG, {"table_name": "link", "ingest_start_ts": day(2)}
    )
    landing.deliver(
        schema.SRC_VERSION, make_version_row(1, day(1)), make_version_row(2, day(3))
    )
    landing.deliver(
        schema.SRC_LINK, make_link_row(61, day(2)), make_link_row(62, day(3))
    )

    for expected in ([(61, 2)], []):
        inserted_df = backfill.backfill_links_of_new_versions(spark, inputs, warehouse)
        assert collect_rows(inserted_df, "id_link", "id_version") == expected
    assert warehouse.row_count(schema.LINK) == 1


@pytest.mark.parametrize(("backfill_links", "versions"), [(False, [1]), (True, [1, 2])])
def test_link_load_backfills_new_versions_when_enabled(
    landing, inputs, warehouse, backfill_links, versions
):
    landing.deliver(schema.SRC_VERSION, make_version_row(1, day(1)))
    landing.deliver(schema.SRC_LINK, make_link_row(61, day(1)))
    load(LINKS, inputs, warehouse, LoadOptions(day(2), backfill_links=backfill_links))

    landing.deliver(schema.SRC_VERSION, make_version_row(2, day(4)))
    for start in (day(3), day(5)):
        load(
            LINKS, inputs, warehouse, LoadOptions(start, backfill_links=backfill_links)
        )
    assert collect_values(warehouse.read(schema.LINK), "id_version") == versions


def test_removes_deleted_and_outdated_records_unless_source_is_empty(
    landing, inputs, warehouse
):
    landing.deliver(
        schema.SRC_VERSION, make_version_row(1, day(1)), make_version_row(2, day(1))
    )
    landing.deliver(
        schema.SRC_LINK,
        *[make_link_row(link_id, day(1)) for link_id in (61, 62, 63, 64)],
    )
    landing.deliver(schema.SRC_TREATMENT, {"id": 71, "created_at": day(1)})
    load_all(inputs, warehouse, entities=[LINKS, TREATMENTS])
    outdated_flags = [(62, True), (63, None), (64, True), (64, False), (65, True)]
    landing.replace(
        schema.SRC_LINK,
        *[
            make_link_row(link_id, day(1), outdated)
            for link_id, outdated in outdated_flags
        ],
    )
    landing.replace(schema.SRC_TREATMENT)

    deleted_df = propagate_source_deletes(inputs, warehouse, [LINKS, TREATMENTS])
    assert collect_rows(deleted_df) == [
        ("link", 61, "deleted", 2),
        ("link", 62, "outdated", 2),
    ]
    assert collect_values(warehouse.read(schema.LINK), "id_link") == [63, 63, 64, 64]
    assert collect_values(warehouse.read(schema.TREATMENT), "id") == [71]


def test_migration_preserves_rows_and_legacy_log_columns_and_rejects_rerun(
    spark, landing, tmp_path
):
    seed_two_campaigns(landing)
    landing.deliver(
        EXPORTED_MODEL[0],
        {"id_tactic": 10, "id_campaign": 1, "tactic_status": "edited by hand"},
    )
    for table_name in ("campaign", "tactic"):
        landing.deliver(
            schema.UPDATE_LOG, {"table_name": table_name, "ingest_start_ts": day(1)}
        )
    warehouse = Warehouse(spark, str(tmp_path / "taken"), LEGACY_LOG_COLUMN_MAP)

    report_df = take_over_model(spark, landing.root, warehouse, day(2))
    assert collect_rows(report_df.filter("table_name IN ('campaign', 'link')")) == [
        ("campaign", day(1), day(1), 0, 0, 1, 1, "cleansed"),
        ("link", datetime(2000, 1, 1), day(2), 2, 0, 1, 1, "cleansed"),
    ]
    assert collect_values(warehouse.read(schema.TACTIC), "tactic_status") == [
        "edited by hand"
    ]
    raw_log_df = spark.read.parquet(*warehouse.read(schema.UPDATE_LOG).inputFiles())
    assert collect_values(raw_log_df, "table") == sorted(BOTH_CAMPAIGNS_IDS) and {
        "type",
        "count",
    } < set(raw_log_df.columns)
    with pytest.raises(ValueError, match="already has rows"):
        take_over_model(spark, landing.root, warehouse)


def test_migration_reports_failed_load_and_postponed_cleanse(spark, landing):
    seed_two_campaigns(landing)
    landing.clear(schema.SRC_TACTIC)
    report_df = take_over_model(spark, landing.root).filter(
        "table_name IN ('tactic', 'version')"
    )
    assert collect_rows(report_df, "table_name", "rows_inserted", "cleanse_status") == [
        ("tactic", None, "postponed"),
        ("version", 2, "postponed"),
    ]


@pytest.mark.parametrize("broadcast_bytes", [0, 1000], ids=["shuffled keys", "bitmap"])
def test_link_restore_avoids_shuffle_fan_out_and_duplicates(
    spark, landing, tmp_path, broadcast_bytes
):
    seed_two_campaigns(landing)
    seed_skewed_slots(landing, versions=99, links=99)
    session = with_limits(spark, {limits.BROADCAST_BYTES: broadcast_bytes})
    inputs = open_inputs(session, landing.root)
    warehouse = Warehouse(session, str(tmp_path / "warehouse"))
    with measuring(session) as metrics:
        backfill.restore_approved(inputs, warehouse, stop_at_watermarks=False)
    assert metrics.rows_shuffled < 5000 and warehouse.row_count(schema.LINK) == 10_000

    with warehouse.transaction() as txn:
        txn.delete_where(schema.LINK, "id_link = 61 AND id_version = 100")
    assert collect_rows(
        backfill.restore_approved(inputs, warehouse, stop_at_watermarks=False)
    ) == [("link", 100, 1)]
    assert warehouse.row_count(schema.LINK) == 10_000
