"""Test that large joins and the reports built on them bound the rows per task, even for a single skewed key."""

import pytest

from tests.support.landing import day
from tests.support.metrics import measuring
from tests.support.results import collect_rows
from tests.support.sessions import with_limits
from tests.support.small_model import seed_two_campaigns
from tidemark import limits, reports
from tidemark.model import schema
from tidemark.operators.skew import SkewJoinPlan, join_with_salting, plan_skew_join


@pytest.mark.parametrize("how", ["inner", "semi", "anti"])
def test_salted_join_matches_plain_join(spark, how):
    session = with_limits(spark, {limits.TASK_ROWS: 10, limits.WINDOW_ROWS: 20})
    left_df = session.range(150).selectExpr(
        "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN -1 ELSE id END AS key", "id % 50 AS a"
    )
    right_df = session.range(40).selectExpr("nullif(id DIV 2, 5) AS key", "id AS b")
    skew_plan = plan_skew_join(left_df, right_df, "key")
    assert skew_plan.tasks >= 19 and sorted(skew_plan.crowded) == [-1, 0]
    for plan in (skew_plan, SkewJoinPlan(3, [])):
        assert (
            collect_rows(join_with_salting(left_df, right_df, "key", plan, how))
            == collect_rows(left_df.join(right_df, "key", how))
            != []
        )


@pytest.mark.parametrize("broadcast_bytes", [0, 10_000], ids=["shuffled", "broadcast"])
def test_segment_reach_distributes_skewed_version_across_tasks(
    spark, landing, broadcast_bytes
):
    seed_two_campaigns(landing)
    assignments = [
        {"id": n, "treatment_id": n % 5, "pv_id": 100, "created_at": day(1)}
        for n in range(1000, 9000)
    ]
    landing.deliver(schema.SRC_TREATMENT, *assignments, *assignments[:100])
    landing.deliver(
        schema.SRC_SEGMENT_VERSION,
        {"placementversion_id": 100, "audiencesegment_id": 1},
    )
    limit_overrides = {
        limits.TASK_ROWS: 500,
        limits.WINDOW_ROWS: 100,
        limits.BROADCAST_BYTES: broadcast_bytes,
    }
    session = with_limits(spark, limit_overrides)
    with measuring(session) as metrics:
        assert collect_rows(reports.segment_reach(session, landing.root)) == [
            (1, 1, 1, 8001, 6)
        ]
    assert 0 < metrics.largest_share < 2500
