"""Tests that all destination types have the same write semantics and commit atomically."""

import pytest
from pyspark.sql import functions as F

from tests.support.faults import Stopped, CrashingWriter
from tests.support.metrics import measuring
from tests.support.results import collect_rows, collect_values
from tests.support.sessions import with_limits
from tidemark import Warehouse, limits
from tidemark.operators.lookups import KeySet
from tidemark.plans.repair import compact, deduplicate_table
from tidemark.session import create_local_df
from tidemark.sinks.warehouse import Commit, ConcurrentModificationError
from tidemark.tables import LONG, TEXT, Table, columns

KEYED_TABLE = Table("keyed", columns(id=LONG, label=TEXT, parent=LONG), key="id")
APPEND_ONLY_TABLE = Table("appended", KEYED_TABLE.schema)
ROWS = [(1, "a", 10), (2, "b", 20), (3, "c", None), (4, "d", 10)]


@pytest.fixture
def large_warehouse(spark_at_scale, tmp_path):
    """Return a warehouse in which every key set is too large to broadcast."""
    return Warehouse(spark_at_scale, str(tmp_path / "large warehouse"))


@pytest.fixture(params=["warehouse", "large_warehouse", "database"])
def destination(request):
    """Return a populated destination that maps the key column to a different name."""
    sink = request.getfixturevalue(request.param)
    sink.column_names[KEYED_TABLE.name] = {"id": "Key"}
    sink.append(KEYED_TABLE, make_df(sink, ROWS))
    return sink


def make_df(destination, rows, schema=KEYED_TABLE.schema):
    return create_local_df(destination.spark, rows, schema)


def key_set(destination, *keys):
    return KeySet(
        make_df(destination, [(key,) for key in keys], columns(id=LONG)), len(keys)
    )


def assert_table_rows(destination, table, expected_rows):
    assert collect_rows(destination.read(table)) == expected_rows
    assert destination.row_count(table) == len(expected_rows)


def test_upsert_reads_and_rewrites_only_files_in_key_range(spark_at_scale, tmp_path):
    session = spark_at_scale.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "16")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    warehouse = Warehouse(session, str(tmp_path))
    warehouse.upsert(
        KEYED_TABLE,
        session.range(16_000)
        .selectExpr("id", "'old' AS label", "0L AS parent")
        .repartition("id"),
    )
    files_before = set(warehouse.read(KEYED_TABLE).inputFiles())
    with measuring(session) as metrics:
        assert (
            warehouse.upsert(
                KEYED_TABLE,
                make_df(warehouse, [(n, "new", 0) for n in range(7990, 8010)]),
            )
            == 20
        )

    rewritten_files = files_before - set(warehouse.read(KEYED_TABLE).inputFiles())
    assert (
        len(files_before) == 16
        and 1 <= len(rewritten_files) == len(warehouse.unused_files()) <= 2
    )
    assert metrics.rows_read < 8000
    assert collect_rows(warehouse.read(KEYED_TABLE).groupBy("label").count()) == [
        ("new", 20),
        ("old", 15_980),
    ]


def test_reader_keeps_its_snapshot_after_overwrite(warehouse):
    snapshot_df = warehouse.replace(KEYED_TABLE, make_df(warehouse, ROWS))
    warehouse.replace(KEYED_TABLE, make_df(warehouse, []))
    assert collect_rows(snapshot_df) == ROWS
    assert_table_rows(warehouse, KEYED_TABLE, [])


def test_concurrent_appends_succeed_but_conflicting_upsert_is_rejected(warehouse):
    with warehouse.transaction() as txn:
        txn.append(warehouse.stage(KEYED_TABLE, make_df(warehouse, ROWS[:1])))
        warehouse.append(KEYED_TABLE, make_df(warehouse, ROWS[1:2]))
    assert_table_rows(warehouse, KEYED_TABLE, ROWS[:2])

    with pytest.raises(ConcurrentModificationError), warehouse.transaction() as txn:
        txn.upsert(warehouse.stage(KEYED_TABLE, make_df(warehouse, [(3, "lost", 0)])))
        warehouse.append(KEYED_TABLE, make_df(warehouse, ROWS[2:]))
    assert_table_rows(warehouse, KEYED_TABLE, ROWS)


def test_writer_with_stale_commit_is_rejected(spark, warehouse):
    class StaleWarehouse(Warehouse):
        def latest_commit(self):
            return Commit()

    warehouse.append(KEYED_TABLE, make_df(warehouse, ROWS[:1]))
    with pytest.raises(ConcurrentModificationError, match="another application"):
        StaleWarehouse(spark, warehouse.folder.root).append(
            KEYED_TABLE, make_df(warehouse, ROWS[1:])
        )
    assert_table_rows(Warehouse(spark, warehouse.folder.root), KEYED_TABLE, ROWS[:1])


@pytest.mark.parametrize(
    ("file_bytes", "files"), [(10**8, range(1, 2)), (40_000, range(2, 8))]
)
def test_compaction_preserves_rows_in_fewer_files_and_is_idempotent(
    spark, warehouse, file_bytes, files
):
    warehouse.append(APPEND_ONLY_TABLE, spark.range(20_000).repartition(20))
    with pytest.raises(Stopped):
        compact(
            CrashingWriter(warehouse, APPEND_ONLY_TABLE), APPEND_ONLY_TABLE, file_bytes
        )
    compact(warehouse, APPEND_ONLY_TABLE, file_bytes)
    commit_before = warehouse.latest_commit()
    compact(warehouse, APPEND_ONLY_TABLE, file_bytes)

    assert (
        warehouse.latest_commit() == commit_before
        and len(warehouse.read(APPEND_ONLY_TABLE).inputFiles()) in files
    )
    assert collect_values(warehouse.read(APPEND_ONLY_TABLE), "id") == list(
        range(20_000)
    )


def test_folder_refuses_to_overwrite_published_file_or_delete_unowned_path(warehouse):
    warehouse.folder.publish_text("note", "first")
    with pytest.raises(FileExistsError):
        warehouse.folder.publish_text("note", "second")
    with pytest.raises(ValueError, match="not made here"):
        warehouse.folder.release("note")
    assert warehouse.folder.read_text("note") == "first"


@pytest.mark.parametrize("files", [1, 2])
def test_compaction_distributes_large_file_sort_across_tasks(spark, tmp_path, files):
    session = with_limits(spark, {limits.TASK_ROWS: 1000})
    warehouse = Warehouse(session, str(tmp_path))
    df = session.range(16_000).selectExpr(
        "id", "md5(string(id)) AS label", "0L AS parent"
    )
    warehouse.append(APPEND_ONLY_TABLE, df.repartition(8))
    file_bytes = warehouse.footprint(APPEND_ONLY_TABLE)[1] // files + 1
    with measuring(session) as metrics:
        compact(warehouse, APPEND_ONLY_TABLE, file_bytes)

    assert 0 < metrics.largest_share < 2000
    assert collect_rows(warehouse.read(APPEND_ONLY_TABLE)) == collect_rows(df)
    grouped_by_file = warehouse.read(APPEND_ONLY_TABLE).groupBy("_metadata.file_name")
    assert (
        collect_values(
            grouped_by_file.agg(F.expr("max(id) - min(id) + 1 = count(*) AS gapless")),
            "gapless",
        )
        == [True] * files
    )
