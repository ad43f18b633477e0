"""Tests for the cleanse and its safety checks, run standalone and as the final step of a refresh."""

import shutil

import pytest

from tests.support.faults import Stopped, CrashingWriter
from tests.support.landing import Landing, day
from tests.support.metrics import measuring
from tests.support.results import collect_rows
from tests.support.sessions import with_limits
from tests.support.small_model import (
    BOTH_CAMPAIGNS_IDS,
    FIRST_CAMPAIGN_IDS,
    seed_skewed_slots,
    seed_two_campaigns,
    collect_stored_ids,
)
from tidemark import LoadOptions, Warehouse, cleanse, limits, load_all
from tidemark.model import schema
from tidemark.model.inputs import open_inputs
from tidemark.plans.cleanse import CleanseResult, compare_approval_lists
from tidemark.session import create_local_df


@pytest.fixture(scope="module")
def loaded_once(spark, tmp_path_factory):
    landing = Landing(tmp_path_factory.mktemp("landing"))
    root = tmp_path_factory.mktemp("loaded")
    seed_two_campaigns(landing)
    load_all(
        open_inputs(spark, landing.root),
        Warehouse(spark, str(root)),
        LoadOptions(day(2)),
    )
    return root


@pytest.fixture
def model(spark, loaded_once, tmp_path):
    """Return a warehouse with both campaigns loaded but not yet cleansed."""
    return Warehouse(spark, str(shutil.copytree(loaded_once, tmp_path / "model")))


def make_allow_list_df(spark, *campaign_ids):
    return create_local_df(
        spark,
        [(campaign_id,) for campaign_id in campaign_ids],
        schema.ALLOWED_CAMPAIGNS.schema,
    )


def test_cleanse_cascades_from_unapproved_campaign_and_is_idempotent(spark, model):
    assert cleanse(model, make_allow_list_df(spark, 1, 1, 3)) == dict.fromkeys(
        FIRST_CAMPAIGN_IDS, CleanseResult("cleansed", 1)
    )
    assert collect_stored_ids(model) == FIRST_CAMPAIGN_IDS

    commit_before = model.latest_commit()
    assert cleanse(model, make_allow_list_df(spark, 1)) == dict.fromkeys(
        FIRST_CAMPAIGN_IDS, CleanseResult("cleansed", 0)
    )
    assert model.latest_commit() == commit_before


@pytest.mark.parametrize(
    ("approved", "expected"),
    [
        ([], BOTH_CAMPAIGNS_IDS),
        ([1, None], {**FIRST_CAMPAIGN_IDS, "campaign": [1, 2]}),
        ([3], {**BOTH_CAMPAIGNS_IDS, "campaign": []}),
    ],
    ids=["empty list", "null on the list", "no approved tactics"],
)
def test_cleanse_skips_table_when_valid_keys_are_empty_or_contain_null(
    spark, model, approved, expected
):
    results = cleanse(model, make_allow_list_df(spark, *approved))
    assert collect_stored_ids(model) == expected
    assert {name: result.status for name, result in results.items()} == {
        name: "skipped" if len(ids) == 2 else "cleansed"
        for name, ids in expected.items()
    }


def test_cleanse_keeps_null_keys_and_deletes_unmatched_keys(spark, model):
    model.append(
        schema.TREATMENT,
        create_local_df(
            spark, [(73, 7, None, None), (74, 7, 9, None)], schema.TREATMENT.schema
        ),
    )
    cleanse(model, make_allow_list_df(spark, 1))
    assert collect_stored_ids(model)["treatment"] == [71, 73]


def test_interrupted_cleanse_deletes_nothing(spark, model):
    with pytest.raises(Stopped):
        cleanse(CrashingWriter(model, schema.TREATMENT), make_allow_list_df(spark, 1))
    assert collect_stored_ids(model) == BOTH_CAMPAIGNS_IDS

    cleanse(model, make_allow_list_df(spark, 1))
    assert collect_stored_ids(model) == FIRST_CAMPAIGN_IDS


def test_dry_run_compares_multiple_allow_lists(spark, landing, inputs):
    seed_two_campaigns(landing)
    report_df = compare_approval_lists(
        inputs,
        {
            "none": make_allow_list_df(spark),
            "doubtful": make_allow_list_df(spark, 1, None),
        },
    )
    assert collect_rows(report_df) == [
        ("doubtful", "campaign", 0, True),
        *[
            ("doubtful", name, 1, False)
            for name in sorted(FIRST_CAMPAIGN_IDS)
            if name != "campaign"
        ],
        *[("none", name, 0, True) for name in sorted(FIRST_CAMPAIGN_IDS)],
    ]


def test_cleanse_without_broadcast_shuffles_key_counts_instead_of_assignments(
    spark_at_scale, model
):
    model = Warehouse(spark_at_scale, model.folder.root)
    allow_list_df = make_allow_list_df(spark_at_scale, 1, 2)
    version_expr = "element_at(array(100L, 200L, NULL), int(id % 3) + 1) AS id_version"
    model.append(
        schema.TREATMENT, spark_at_scale.range(30_000).selectExpr("id", version_expr)
    )
    with measuring(spark_at_scale) as metrics:
        assert cleanse(model, allow_list_df)["treatment"] == CleanseResult(
            "cleansed", 0
        )
    assert 0 < metrics.rows_shuffled < 300

    assert (
        cleanse(model, make_allow_list_df(spark_at_scale, 1))["treatment"].rows_deleted
        == 10_001
    )
    assert collect_rows(model.read(schema.TREATMENT).groupBy("id_version").count()) == [
        (None, 10_000),
        (100, 10_001),
    ]


def test_cleanse_with_many_versions_does_not_shuffle_links(
    spark, landing, inputs, warehouse
):
    seed_two_campaigns(landing)
    seed_skewed_slots(landing, versions=99, links=99)
    landing.deliver(schema.SRC_TREATMENT, {"id": 73, "created_at": day(1)})
    load_all(inputs, warehouse)
    session = with_limits(spark, {limits.BROADCAST_BYTES: 1000})
    model = Warehouse(session, warehouse.folder.root)
    with measuring(session) as metrics:
        assert cleanse(model, make_allow_list_df(session, 1))["link"] == CleanseResult(
            "cleansed", 10_000
        )

    assert metrics.rows_shuffled < 1000
    valid_version_ids = [100, *range(1000, 1198, 2)]
    assert collect_rows(model.read(schema.LINK).groupBy("id_version").count()) == [
        (key, 100) for key in valid_version_ids
    ]
    assert collect_rows(model.read(schema.TREATMENT), "id") == [(71,), (73,)]
