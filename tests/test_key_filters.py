"""Tests that filtering by a large key set is exact and is applied before any join fan-out or shuffle."""

import pytest

from tests.support.metrics import measuring
from tests.support.results import collect_rows, collect_values
from tests.support.sessions import with_limits
from tests.support.small_model import seed_skewed_slots, seed_two_campaigns
from tidemark import limits
from tidemark.model.approval import get_approval_key_column
from tidemark.model.entities import ENTITIES, KEYED_LINKS, KEYED_TREATMENTS, LINKS
from tidemark.model.inputs import open_inputs
from tidemark.model.subsets import extract_subset
from tidemark.operators.lookups import KeySet
from tidemark.plans.cleanse import preview_cleansed_full_load
from tidemark.session import create_local_df, map_concurrently
from tidemark.tables import LONG, columns

INT64_BOUNDS = [-(2**63), 2**63 - 1]


@pytest.mark.parametrize("step", [3, 3000], ids=["close together", "scattered"])
def test_large_key_set_is_broadcast_as_bitmap_when_it_fits(spark, step):
    session = with_limits(spark, {limits.BROADCAST_BYTES: 2000})
    members = sorted([*range(-100 * step, 100 * step, step), *INT64_BOUNDS])
    non_members = sorted(
        {
            key ^ bit for key in members for bit in (1, 32, 64, 2**32, 2**38)
        }.difference(members)
    )

    def make_ids_df(ids):
        return create_local_df(
            session, [(key,) for key in [None, *ids]], columns(id=LONG)
        )

    key_set = KeySet(make_ids_df(members), len(members) + 1)
    df = make_ids_df(members + non_members)
    assert key_set.fits_broadcast == (step == 3)
    with measuring(session) as metrics:
        assert collect_values(key_set.among(df, "id"), "id") == members
        assert collect_values(key_set.without(df, "id"), "id") == [None, *non_members]
    assert (metrics.rows_shuffled == 0) == (step == 3)


def test_filter_pushdown_matches_filtering_after_extract(spark, odd_tables):
    inputs = open_inputs(with_limits(spark, {limits.LOOKUP_BYTES: 0}), odd_tables)

    def filter_rows(df, column):
        return df.filter(f"({column} % 3 = 0) IS NOT TRUE")

    def assert_pushdown_matches(entity):
        pushdown_df = extract_subset(entity, inputs, filter_rows)
        expected_df = filter_rows(
            entity.extract(open_inputs(spark, odd_tables)),
            get_approval_key_column(entity.name),
        )
        assert (
            sorted(map(repr, pushdown_df.collect()))
            == sorted(map(repr, expected_df.collect()))
            != []
        )

    map_concurrently(
        spark, assert_pushdown_matches, [*ENTITIES, KEYED_LINKS, KEYED_TREATMENTS]
    )


def test_cleanse_preview_filters_links_before_joining_versions(spark, landing):
    seed_two_campaigns(landing)
    seed_skewed_slots(landing, versions=99, links=99)
    session = with_limits(spark, {limits.BROADCAST_BYTES: 0})
    with measuring(session) as metrics:
        links_df = preview_cleansed_full_load(
            open_inputs(session, landing.root), [LINKS]
        )[LINKS.name]
        assert len(links_df.collect()) == 10_000
    assert metrics.rows_shuffled < 2000
