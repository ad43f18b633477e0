"""Test that stream output is independent of micro-batch boundaries and that restarts neither lose nor duplicate rows."""

import os
import shutil
import time
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.support.faults import Stopped, CrashingWriter
from tests.support.landing import Landing, day
from tests.support.results import assert_matches_sql, collect_rows, collect_values
from tests.support.sessions import with_limits
from tests.support.small_model import seed_two_campaigns
from tidemark import ParquetFolder, Warehouse, limits, load
from tidemark.audit import read_watermarks
from tidemark.functions.time import utc_now
from tidemark.model import schema
from tidemark.model.entities import CAMPAIGNS, TREATMENTS
from tidemark.streaming import entities, links, streaming_sql, treatments
from tidemark.streaming.feed import await_all

BATCH_INVARIANT_STREAMS = {
    entities.stream_upsert_campaign: streaming_sql.STREAMED_CAMPAIGNS,
    entities.stream_upsert_offer: streaming_sql.STREAMED_OFFERS,
    entities.stream_append_link: streaming_sql.STREAMED_LINKS,
    entities.stream_append_treatment: streaming_sql.STREAMED_TREATMENTS,
    links.stream_links_with_versions: streaming_sql.LINK_VERSION_PAIRS,
    treatments.stream_cleanse_treatments: streaming_sql.TREATMENTS_WITH_KEPT_FLAG,
    treatments.stream_treatment_volume: streaming_sql.HOURLY_VOLUME,
}


@pytest.fixture(scope="module")
def odd_tables_in_pieces(odd_tables, tmp_path_factory):
    landing = Landing(tmp_path_factory.mktemp("pieces"))
    for table in schema.INPUT_TABLES:
        arrow_table = pq.read_table(Path(odd_tables, f"{table.name}.parquet"))
        landing.clear(table)
        for offset in range(3):
            landing.deliver_as_is(table, arrow_table[offset::3])
    return landing.root


def get_checkpoint_path(warehouse, table):
    return Path(warehouse.folder.url(f"streams/{table.name}").removeprefix("file:"))


def delete_last_commit(warehouse, table):
    """Delete the latest checkpoint commit to simulate a crash after a batch is published but before Spark commits it."""
    commits_dir = get_checkpoint_path(warehouse, table) / "commits"
    last_batch_id = max(int(file.name) for file in commits_dir.glob("[0-9]*"))
    for file in (
        commits_dir / str(last_batch_id),
        commits_dir / f".{last_batch_id}.crc",
    ):
        file.unlink()


@pytest.mark.parametrize(
    "stream", BATCH_INVARIANT_STREAMS, ids=lambda stream: stream.__name__
)
def test_multiple_micro_batches_match_single_batch_result(
    spark, stream, odd_tables_in_pieces
):
    source = ParquetFolder(spark, odd_tables_in_pieces, files_per_batch=1)
    assert_matches_sql(
        stream(spark, source), odd_tables_in_pieces, BATCH_INVARIANT_STREAMS[stream]
    )


def test_late_arriving_stale_record_is_not_written_or_logged(
    spark, landing, inputs, warehouse
):
    for name, update_dt in (("second", day(2)), ("first", None), ("third", day(3))):
        landing.deliver(
            schema.SRC_TACTIC,
            {"id": 1, "name": name, "created_dt": day(9), "update_dt": update_dt},
        )
        tactics_df = entities.stream_upsert_tactic(spark, inputs, warehouse)
        assert collect_values(tactics_df, "tactic_name") == [
            name if update_dt else "second"
        ]
    assert warehouse.row_count(schema.UPDATE_LOG) == 2


def test_version_positions_are_computed_per_micro_batch(spark, landing, warehouse):
    for version_ids in ([1, 2], [3]):
        landing.deliver(
            schema.SRC_VERSION,
            *[{"id": n, "tactic_id": 1, "created_dt": day(1)} for n in version_ids],
        )
    versions_df = entities.stream_upsert_version(
        spark, ParquetFolder(spark, landing.root, files_per_batch=1), warehouse
    )
    assert collect_rows(versions_df, "id_version", "position_row") == [
        (1, 1),
        (2, 2),
        (3, 1),
    ]
    assert collect_values(warehouse.read(schema.UPDATE_LOG), "ids") == ["1, 2", "3"]


def test_failed_micro_batch_is_reprocessed_on_restart(
    spark, landing, inputs, warehouse
):
    landing.deliver(schema.SRC_TREATMENT, {"id": 1, "created_at": day(1)})
    with pytest.raises(StreamingQueryException):
        entities.stream_append_treatment(
            spark, inputs, CrashingWriter(warehouse, schema.UPDATE_LOG)
        )
    assert not warehouse.holds(schema.TREATMENT)

    assert collect_values(
        entities.stream_append_treatment(spark, inputs, warehouse), "id"
    ) == [1]
    assert collect_values(warehouse.read(schema.UPDATE_LOG), "ids") == ["1"]


@pytest.mark.parametrize("entity", [CAMPAIGNS, TREATMENTS], ids=["keyed", "appended"])
def test_batch_load_after_stream_failure_writes_only_unprocessed_rows(
    spark, landing, inputs, warehouse, entity
):
    class CrashAfterFirstBatchWarehouse(Warehouse):
        def transaction(self):
            if self.holds(entity.target):
                raise Stopped
            return super().transaction()

    landing.clear(entity.source)
    for record_id in (1, 2, 3):
        landing.deliver(entity.source, {"id": record_id, entity.source.created: day(1)})
    source = ParquetFolder(spark, landing.root, files_per_batch=1)
    with pytest.raises(StreamingQueryException):
        entities.catch_up(
            spark,
            entity,
            source,
            CrashAfterFirstBatchWarehouse(spark, warehouse.folder.root),
        )

    assert load(entity, inputs, warehouse).rows_written == 2
    assert collect_values(warehouse.read(entity.target), entity.identity[0]) == [
        1,
        2,
        3,
    ]
    assert collect_rows(warehouse.read(schema.UPDATE_LOG), "load_type", "ids") == [
        ("micro-batch", "1"),
        ("upsert", "2, 3"),
    ]


def test_caught_up_stream_advances_watermark_and_next_load_is_empty(
    spark, landing, inputs, warehouse
):
    timestamps = [day(1), datetime(2099, 1, 1)]
    landing.deliver(
        schema.SRC_TREATMENT,
        *[{"id": n, "created_at": ts} for n, ts in enumerate(timestamps)],
    )
    start_time = utc_now()
    entities.stream_append_treatment(spark, inputs, warehouse)
    assert (
        read_watermarks(warehouse, ["treatment"], inputs.rules.floor)["treatment"]
        >= start_time
    )
    assert load(TREATMENTS, inputs, warehouse).status == "empty"


def test_replayed_micro_batch_is_counted_once(spark, landing, inputs, warehouse):
    landing.deliver(schema.SRC_TREATMENT, {"id": 1, "created_at": day(1)})
    treatments.stream_treatment_volume(spark, inputs, warehouse)
    delete_last_commit(warehouse, treatments.TREATMENT_VOLUME)

    landing.deliver(schema.SRC_TREATMENT, {"id": 1, "created_at": day(1)})
    assert collect_rows(
        treatments.stream_treatment_volume(spark, inputs, warehouse)
    ) == [(day(1), 2, 1, 1)]


def test_stream_reprocesses_input_without_duplicates_after_checkpoint_loss(
    spark, landing, inputs, warehouse
):
    landing.deliver(schema.SRC_TREATMENT, {"id": 1, "created_at": day(1)})
    entities.stream_append_treatment(spark, inputs, warehouse)
    shutil.rmtree(get_checkpoint_path(warehouse, schema.TREATMENT))

    landing.deliver(schema.SRC_TREATMENT, {"id": 2, "created_at": day(1)})
    assert collect_values(
        entities.stream_append_treatment(spark, inputs, warehouse), "id"
    ) == [1, 2]


def test_reads_new_file_with_old_modification_time(spark, landing, inputs, warehouse):
    entities.stream_append_treatment(spark, inputs, warehouse)
    landing.deliver(schema.SRC_TREATMENT, {"id": 1, "created_at": day(1)})
    one_year_ago = time.time() - 365 * 24 * 3600
    os.utime(
        max(landing.folder(schema.SRC_TREATMENT).iterdir()),
        (one_year_ago, one_year_ago),
    )
    assert collect_values(
        entities.stream_append_treatment(spark, inputs, warehouse), "id"
    ) == [1]


def test_polling_stream_ingests_files_added_while_running(landing, inputs, warehouse):
    query = entities.start_entity_stream(
        TREATMENTS, inputs, warehouse, interval="200 milliseconds"
    )
    try:
        landing.deliver(schema.SRC_TREATMENT, {"id": 1, "created_at": day(1)})
        deadline = time.monotonic() + 120
        while (
            query.isActive
            and not warehouse.holds(schema.TREATMENT)
            and time.monotonic() < deadline
        ):
            query.processAllAvailable()
    finally:
        query.stop()
    assert collect_values(warehouse.read(schema.TREATMENT), "id") == [1]


def test_stream_failure_stops_other_streams(spark, landing, inputs, warehouse):
    landing.deliver(schema.SRC_TREATMENT, {"id": 1, "created_at": day(1)})
    crashing_writer = CrashingWriter(warehouse, schema.TREATMENT)
    with pytest.raises(StreamingQueryException):
        await_all(
            spark,
            (
                entities.start_entity_stream(
                    entity, inputs, crashing_writer, "1 second"
                )
                for entity in (CAMPAIGNS, TREATMENTS)
            ),
        )
    assert not spark.streams.active


@pytest.mark.parametrize("broadcast_bytes", [0, 10_000], ids=["shuffled", "broadcast"])
def test_cleanse_distributes_assignment_backlog_across_tasks(
    spark, landing, tmp_path, broadcast_bytes
):
    seed_two_campaigns(landing)
    backlog = [
        {"id": n, "pv_id": (100, 200, None)[n % 3], "created_at": day(1)}
        for n in range(1000, 7000)
    ]
    landing.replace(schema.SRC_TREATMENT, *backlog, *backlog[:100])
    limit_overrides = {
        limits.TASK_ROWS: 500,
        limits.WINDOW_ROWS: 100,
        limits.BROADCAST_BYTES: broadcast_bytes,
    }
    session = with_limits(spark, limit_overrides)
    warehouse = Warehouse(session, str(tmp_path / "warehouse"))

    flagged_df = treatments.stream_cleanse_treatments(session, landing.root, warehouse)
    assert collect_rows(flagged_df, "id", "kept") == [
        (row["id"], row["pv_id"] != 200) for row in backlog
    ]
    for table in (schema.TREATMENT, treatments.REJECTED_TREATMENT):
        assert (
            max(
                collect_values(
                    warehouse.read(table).groupBy("_metadata.file_name").count(),
                    "count",
                )
            )
            <= 500
        )
