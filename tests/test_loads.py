"""Tests for incremental loads: watermarks, audit logging and failure handling."""

from dataclasses import replace
from datetime import timedelta

import pyarrow as pa
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.pandas.types import to_arrow_schema

from tests.support.faults import Stopped, CrashingWriter
from tests.support.landing import day
from tests.support.results import assert_matches_sql, collect_rows, collect_values
from tests.support.small_model import seed_two_campaigns
from tidemark import LoadOptions, Warehouse, limits, load, load_all, reports
from tidemark.model import schema
from tidemark.model.entities import CAMPAIGNS, LINKS, OFFERS, TREATMENTS, VERSIONS
from tidemark.model.inputs import RoutingError, open_inputs
from tidemark.plans import plans_sql
from tidemark.plans.load import load_late_rows
from tidemark.plans.quarantine import get_quarantine_table, unloadable_rows
from tidemark.plans.rehearsal import audit_next_loads
from tidemark.steps.selecting import input_inventory
from tidemark.steps.writing import offer_load_entry
from tidemark.streaming.entities import start_entity_stream
from tidemark.tables import SchemaError


def make_assignment_row(assignment_id, created_at):
    return {"id": assignment_id, "treatment_id": 900, "created_at": created_at}


def collect_log_rows(warehouse):
    return collect_rows(
        warehouse.read(schema.UPDATE_LOG),
        "ingest_start_ts",
        "load_type",
        "row_count",
        "ids",
    )


def test_load_resumes_from_watermark_and_empty_load_commits_nothing(
    landing, inputs, warehouse
):
    landing.deliver(
        schema.SRC_CAMPAIGN,
        *[{"id": n, "name": "new", "created_dt": day(1)} for n in (10, 9)],
    )
    load(CAMPAIGNS, inputs, warehouse, LoadOptions(day(2)))
    commit_before = warehouse.latest_commit()

    assert load(CAMPAIGNS, inputs, warehouse, LoadOptions(day(4))).status == "empty"
    assert warehouse.latest_commit() == commit_before

    landing.deliver(
        schema.SRC_CAMPAIGN,
        {"id": 9, "update_dt": day(3)},
        {"id": 11, "created_dt": day(3)},
    )
    result = load(CAMPAIGNS, inputs, warehouse, LoadOptions(day(5)))
    assert (result.rows_inserted, result.rows_updated) == (1, 1)
    stored_df = warehouse.read(schema.CAMPAIGN)
    assert collect_rows(stored_df, "id_campaign", "campaign_name") == [
        (9, None),
        (10, "new"),
        (11, None),
    ]
    assert collect_log_rows(warehouse) == [
        (day(2), "upsert", 2, "9, 10"),
        (day(5), "upsert", 2, "9, 11"),
    ]


def test_audit_log_lists_version_once_per_segment(landing, inputs, warehouse):
    landing.deliver(
        schema.SRC_VERSION,
        *[{"id": n, "tactic_id": 1, "created_dt": day(1)} for n in (7, 8)],
    )
    landing.deliver(
        schema.SRC_SEGMENT_VERSION,
        *[{"placementversion_id": 7, "audiencesegment_id": n} for n in (1, 2)],
    )
    assert load(VERSIONS, inputs, warehouse, LoadOptions(day(2))).rows_written == 2
    assert collect_log_rows(warehouse) == [(day(2), "upsert", 3, "7, 7, 8")]


@pytest.mark.parametrize(
    ("stop_at_start", "stored"), [(False, [1, 2, 2]), (True, [1, 2])]
)
def test_row_created_after_load_start_is_duplicated_unless_stop_at_start_is_set(
    landing, inputs, warehouse, stop_at_start, stored
):
    landing.deliver(
        schema.SRC_TREATMENT,
        make_assignment_row(1, day(1)),
        make_assignment_row(2, day(3)),
    )
    for start in (day(2), day(4)):
        load(
            TREATMENTS,
            inputs,
            warehouse,
            LoadOptions(start, stop_at_start=stop_at_start),
        )
    assert collect_values(warehouse.read(schema.TREATMENT), "id") == stored


def test_lookback_loads_late_rows_within_window_exactly_once(
    landing, inputs, warehouse
):
    landing.deliver(schema.SRC_TREATMENT, make_assignment_row(1, day(9)))
    load(TREATMENTS, inputs, warehouse, LoadOptions(day(10)))
    landing.deliver(
        schema.SRC_TREATMENT,
        make_assignment_row(2, day(7)),
        make_assignment_row(3, day(8)),
        make_assignment_row(4, day(11)),
    )
    options = LoadOptions(day(12), lookback=timedelta(days=3))

    assert collect_rows(
        load_late_rows(TREATMENTS, inputs, warehouse, options), "id", "is_late"
    ) == [(3, True), (4, False)]
    assert load(TREATMENTS, inputs, warehouse, options).status == "empty"
    assert collect_log_rows(warehouse) == [
        (day(10), "upsert", 1, "1"),
        (day(12), "upsert", 2, "3, 4"),
    ]


def test_crash_before_audit_write_commits_nothing_and_load_can_be_retried(
    landing, inputs, warehouse
):
    landing.deliver(schema.SRC_TREATMENT, make_assignment_row(1, day(1)))
    with pytest.raises(Stopped):
        load(
            TREATMENTS,
            inputs,
            CrashingWriter(warehouse, schema.UPDATE_LOG),
            LoadOptions(day(2)),
        )
    assert warehouse.read(schema.TREATMENT).isEmpty()
    assert warehouse.unused_files()

    load(TREATMENTS, inputs, warehouse, LoadOptions(day(3)))
    assert collect_values(warehouse.read(schema.TREATMENT), "id") == [1]
    assert collect_log_rows(warehouse) == [(day(3), "upsert", 1, "1")]


def test_large_load_ids_are_written_to_overflow_table_and_read_by_reports(
    spark, landing, tmp_path
):
    session = spark.newSession()
    session.conf.set(limits.INLINE_IDS.setting, "2")
    inputs = open_inputs(session, landing.root)
    warehouse = Warehouse(session, str(tmp_path / "warehouse"))
    for start, ids in ((day(2), [1, 2]), (day(4), [3, 4, 5])):
        landing.deliver(
            schema.SRC_TREATMENT, *[make_assignment_row(n, start) for n in ids]
        )
        load(TREATMENTS, inputs, warehouse, LoadOptions(start))

    assert collect_log_rows(warehouse) == [
        (day(2), "upsert", 2, "1, 2"),
        (day(4), "upsert", 3, None),
    ]
    assert collect_rows(
        reports.log_id_lineage(session, warehouse), "id", "first_load_ts"
    ) == [(1, day(2)), (2, day(2)), (3, day(4)), (4, day(4)), (5, day(4))]
    assert reports.audit_log_check(session, warehouse).isEmpty()


def test_unreadable_source_does_not_block_other_loads(landing, inputs, warehouse):
    seed_two_campaigns(landing)
    # Simulate a corrupt Parquet file.
    (landing.folder(schema.SRC_TACTIC) / "part-broken.parquet").write_text(
        "not Parquet"
    )

    results = {result.table_name: result for result in load_all(inputs, warehouse)}
    failed_result = results.pop("tactic")
    assert (
        failed_result.status == "failed"
        and "part-broken.parquet" in failed_result.error
    )
    assert {result.status for result in results.values()} == {"loaded"}
    assert collect_values(warehouse.read(schema.UPDATE_LOG), "table_name") == sorted(
        results
    )


@pytest.mark.parametrize(
    ("change", "complaint"),
    [
        (lambda table: table.drop_columns("pv_id"), "lacks the declared columns"),
        (
            lambda table: table.set_column(0, "id", pa.array(["1x"])),
            "not a 64-bit integer",
        ),
    ],
    ids=["missing column", "id as text"],
)
def test_source_with_schema_mismatch_is_rejected(
    spark, landing, inputs, warehouse, change, complaint
):
    valid_table = pa.table(
        {"id": [1], "treatment_id": [1], "pv_id": [1], "created_at": [day(1)]}
    )
    landing.clear(schema.SRC_TREATMENT)
    landing.deliver_as_is(schema.SRC_TREATMENT, change(valid_table))
    with pytest.raises(SchemaError, match=complaint):
        load(TREATMENTS, inputs, warehouse)
    with pytest.raises(SchemaError, match=complaint):
        unloadable_rows(spark, inputs, warehouse)
    assert warehouse.latest_commit().number == 0

    landing.replace(schema.SRC_TREATMENT, *valid_table.to_pylist())
    assert load(TREATMENTS, inputs, warehouse).status == "loaded"


def deliver_without_column(landing, entity, column):
    arrow_table = pa.Table.from_pylist(
        [{"id": 2, entity.source.created: day(1)}],
        to_arrow_schema(entity.source.schema),
    )
    landing.deliver_as_is(entity.source, arrow_table.drop_columns(column))


@pytest.mark.parametrize(
    ("entity", "column"),
    [
        (TREATMENTS, "pv_id"),
        (TREATMENTS, "created_at"),
        (LINKS, "outdated_flag"),
        (LINKS, "final_url"),
        (OFFERS, "value_amount"),
        (VERSIONS, "start_date"),
    ],
    ids=lambda value: getattr(value, "name", value),
)
def test_later_file_with_missing_column_is_rejected(
    landing, inputs, warehouse, entity, column
):
    landing.deliver(entity.source, {"id": 1})
    inputs.check(entity.source)
    deliver_without_column(landing, entity, column)
    with pytest.raises(SchemaError, match=f"lacks the declared columns .'{column}'."):
        load(entity, inputs, warehouse)
    assert warehouse.latest_commit().number == 0


def test_file_with_missing_column_fails_running_stream_and_validation(
    spark, landing, inputs, warehouse
):
    query = start_entity_stream(
        TREATMENTS, inputs, warehouse, interval="200 milliseconds"
    )
    try:
        deliver_without_column(landing, TREATMENTS, "pv_id")
        with pytest.raises(StreamingQueryException, match="lacks the declared columns"):
            query.awaitTermination(120)
    finally:
        query.stop()
    with pytest.raises(SchemaError, match="pv_id"):
        unloadable_rows(spark, inputs, warehouse)
    assert warehouse.latest_commit().paths == {}


def test_unloadable_rows_are_quarantined_with_all_columns(
    spark, landing, inputs, warehouse
):
    landing.deliver(
        schema.SRC_TREATMENT,
        make_assignment_row(1, day(1)),
        make_assignment_row(2, None),
        make_assignment_row(2, None),
    )
    assert collect_rows(unloadable_rows(spark, inputs, warehouse)) == [
        ("treatment", 2, "no_stamp", 2)
    ]
    assert (
        collect_rows(warehouse.read(get_quarantine_table(TREATMENTS)))
        == [(2, 900, None, None, "no_stamp")] * 2
    )


@pytest.mark.parametrize(
    "routes", [{}, {"src_campaign": "archive"}], ids=["no route", "unknown store"]
)
def test_input_must_be_routed_to_configured_store(inputs, warehouse, routes):
    with pytest.raises(RoutingError, match="src_campaign"):
        load(CAMPAIGNS, replace(inputs, routes=routes), warehouse)


@pytest.mark.parametrize("tables", ["sample_tables", "odd_tables", "empty_tables"])
def test_dry_run_appends_next_audit_rows_to_copy_of_log(
    spark, warehouse, tables, request
):
    folder = request.getfixturevalue(tables)
    new_audit_df = audit_next_loads(spark, folder, warehouse)

    assert_matches_sql(
        new_audit_df.drop("ingest_end_ts"),
        folder,
        plans_sql.NEXT_AUDIT_ROWS_WITHOUT_END,
    )
    assert new_audit_df.where("ingest_end_ts < ingest_start_ts").isEmpty()
    existing_audit_df = open_inputs(spark, folder).read(schema.UPDATE_LOG)
    assert collect_rows(warehouse.read(schema.UPDATE_LOG)) == collect_rows(
        existing_audit_df.union(new_audit_df)
    )


def test_batched_audit_rows_inline_ids_only_for_small_loads(spark, landing, tmp_path):
    session = spark.newSession()
    session.conf.set(limits.INLINE_IDS.setting, "2")
    warehouse = Warehouse(session, str(tmp_path / "warehouse"))
    landing.deliver(
        schema.SRC_TACTIC, *[{"id": n, "created_dt": day(1)} for n in (1, 2)]
    )
    landing.deliver(
        schema.SRC_TREATMENT, *[make_assignment_row(n, day(1)) for n in (3, 4, 5)]
    )

    new_audit_df = audit_next_loads(session, landing.root, warehouse)
    assert collect_rows(new_audit_df, "table_name", "row_count", "ids") == [
        ("tactic", 2, "1, 2"),
        ("treatment", 3, None),
    ]
    assert collect_values(warehouse.read(schema.UPDATE_LOG_IDS), "id") == [
        1,
        2,
        3,
        4,
        5,
    ]


@pytest.mark.parametrize("limit", [2, 100_000])
def test_logged_ids_are_independent_of_inline_limit(spark, landing, limit):
    session = spark.newSession()
    session.conf.set(limits.INLINE_IDS.setting, str(limit))
    landing.deliver(
        schema.SRC_OFFER, *[{"id": n, "created_dt": day(1)} for n in (1, 2, 3)]
    )
    assert collect_rows(offer_load_entry(session, landing.root)) == [
        ("offer", "upsert", 3, n, 1) for n in (1, 2, 3)
    ]


def test_dry_run_refuses_to_advance_live_watermarks(spark, landing, inputs, warehouse):
    landing.deliver(schema.SRC_TREATMENT, make_assignment_row(1, day(1)))
    load(TREATMENTS, inputs, warehouse)
    with pytest.raises(ValueError, match="without an audit log"):
        audit_next_loads(spark, inputs, warehouse)
