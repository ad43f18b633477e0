"""Tests for the query plan properties that determine job performance at scale."""

import re

import pytest
from pyspark.sql import functions as F

from tests.support.landing import day
from tests.support.metrics import measuring
from tests.support.results import collect_rows, collect_values
from tidemark import Warehouse, limits
from tidemark.audit import read_latest_load_starts
from tidemark.model import schema
from tidemark.model.approval import get_model_versions
from tidemark.model.entities import (
    CAMPAIGNS,
    ENTITIES,
    ENTITY_NAMES,
    KEYED_LINKS,
    KEYED_TREATMENTS,
    LINKS,
    OFFERS,
    VERSIONS,
)
from tidemark.model.inputs import open_inputs
from tidemark.model.versions import compute_segment_positions
from tidemark.operators.joins import join_aggregated
from tidemark.streaming.links import LINK_VERSION_PAIRS, update_link_version_pairs


@pytest.fixture
def plan_of(capsys):
    def get_formatted_plan(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return get_formatted_plan


@pytest.fixture
def unmerged_partitions(spark_at_scale):
    """Yield the session without small-data optimizations, with AQE partition coalescing also disabled."""
    spark_at_scale.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield spark_at_scale
    spark_at_scale.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.mark.parametrize("entity", ENTITIES, ids=ENTITY_NAMES)
def test_change_filter_is_pushed_down_and_plan_has_no_python_udfs(
    entity, inputs, plan_of
):
    plan = plan_of(entity.transform(inputs.changed(entity.source, day(1)), inputs))
    assert re.search(
        rf"PushedFilters: .*GreaterThan\({entity.source.created},2024-06-01", plan
    )
    assert not re.search("Python|Pandas|Cartesian|NestedLoop", plan)


def test_watermark_query_prunes_id_list_column(inputs, plan_of):
    plan = plan_of(read_latest_load_starts(inputs, ENTITY_NAMES))
    assert (
        "ReadSchema: struct<table_name:string,ingest_start_ts:timestamp_ntz,load_type:string>"
        in plan
    )


@pytest.mark.parametrize(
    "entity",
    [CAMPAIGNS, OFFERS, KEYED_LINKS, KEYED_TREATMENTS],
    ids=lambda entity: entity.name,
)
def test_rows_are_partially_deduplicated_before_shuffle(entity, inputs, plan_of):
    assert re.search(r"row_number\(\), 1, Partial", plan_of(entity.extract(inputs)))


def test_join_aggregated_splits_skewed_partition(spark, plan_of):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    skewed_df = session.range(0, 20_000, numPartitions=4).selectExpr(
        "IF(id % 10 < 9, 0, id) AS key", "xxhash64(id) AS load"
    )
    joined_df = join_aggregated(
        skewed_df, skewed_df.groupBy("key").count(), "key", "inner"
    )
    assert len(joined_df.collect()) == 20_000
    assert "skew=true" in plan_of(joined_df)


@pytest.mark.parametrize(
    "in_segment", [True, False], ids=["one crowded segment", "no segment at all"]
)
def test_version_numbering_within_segment_is_distributed_across_tasks(
    unmerged_partitions, landing, in_segment
):
    version_ids = range(2000)
    landing.deliver(
        schema.SRC_VERSION,
        *[{"id": n, "tactic_id": 1, "created_dt": day(1)} for n in version_ids],
    )
    segment_members = [
        {"placementversion_id": n, "audiencesegment_id": 1}
        for n in version_ids
        if in_segment
    ]
    landing.deliver(schema.SRC_SEGMENT_VERSION, *segment_members)
    inputs = open_inputs(unmerged_partitions, landing.root)

    grouped_by_partition = compute_segment_positions(
        get_model_versions(inputs), inputs
    ).groupBy(F.spark_partition_id())
    correct_position_counts = collect_values(
        grouped_by_partition.agg(
            F.expr("count_if(position_row = id_version + 1) AS n")
        ),
        "n",
    )
    assert sum(correct_position_counts) == len(version_ids)
    assert max(correct_position_counts) < len(version_ids) / 3


@pytest.fixture
def large_lookups(spark):
    """Return a session that treats every lookup table as large and the test batches as small."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(limits.LOOKUP_BYTES.setting, "0")
    return session


@pytest.mark.parametrize(
    "entity", [VERSIONS, LINKS, KEYED_LINKS], ids=["version", "link", "keyed link"]
)
def test_large_lookups_are_pruned_to_small_batch_keys_without_changing_results(
    entity, spark, large_lookups, sample_tables, odd_tables, plan_of
):
    for folder in (sample_tables, odd_tables):
        baseline_df, pruned_df = (
            entity.extract(open_inputs(session, folder), day(1), day(30))
            for session in (spark, large_lookups)
        )
        assert "LeftSemi" not in plan_of(baseline_df)
        assert plan_of(pruned_df).count("BroadcastHashJoin LeftSemi") >= len(
            entity.hops
        )
        assert len(
            re.findall(
                r"PushedFilters: .*GreaterThanOrEqual\(\w*id,", plan_of(pruned_df)
            )
        ) >= len(entity.hops)
        assert collect_rows(pruned_df) == collect_rows(baseline_df) != []


def test_large_batch_keys_are_not_broadcast(large_lookups, sample_tables, plan_of):
    large_lookups.conf.set(limits.BROADCAST_BYTES.setting, "1000")
    assert "Broadcast" not in plan_of(
        LINKS.extract(open_inputs(large_lookups, sample_tables))
    )


def test_large_version_batch_does_not_rescan_source(spark_at_scale, landing):
    landing.deliver(
        schema.SRC_VERSION,
        *[{"id": n, "tactic_id": 1, "created_dt": day(1)} for n in range(9)],
    )
    versions_df = VERSIONS.extract(open_inputs(spark_at_scale, landing.root))
    landing.clear(schema.SRC_VERSION)
    assert collect_values(versions_df, "position_row") == list(range(1, 10))


def test_small_micro_batch_shuffles_only_state_for_affected_slots(
    large_lookups, tmp_path
):
    def process_batch(start_id, end_id):
        slots_df = large_lookups.range(start_id, end_id).selectExpr(
            "id", "id % 5000 AS id_tactic", "1L AS id_module"
        )
        links_df = slots_df.withColumnRenamed("id", "id_link").withColumn(
            "first_link_ts", F.lit(None).cast("timestamp_ntz")
        )
        with warehouse.transaction() as txn:
            update_link_version_pairs(
                links_df.unionByName(
                    slots_df.withColumnRenamed("id", "id_version"), True
                ),
                txn,
            )

    warehouse = Warehouse(large_lookups, str(tmp_path))
    process_batch(0, 5000)
    with measuring(large_lookups) as metrics:
        process_batch(5000, 5002)
    assert (
        metrics.rows_shuffled < 100 and warehouse.row_count(LINK_VERSION_PAIRS) == 5006
    )
