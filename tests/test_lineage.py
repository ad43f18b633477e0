"""Tests that lineage for a large audit log is computed with a bounded number of rows per task."""

from tests.support.landing import day
from tests.support.metrics import measuring
from tests.support.results import collect_rows
from tests.support.sessions import with_limits
from tidemark import limits, reports
from tidemark.model import schema


def test_long_id_lists_are_aggregated_across_tasks_regardless_of_logged_row_count(
    spark, landing
):
    log_entry = {
        "table_name": "link",
        "row_count": 1,
        "ids": ", ".join(map(str, [*range(4000), 7, "..."])),
    }
    landing.deliver(
        schema.UPDATE_LOG,
        *[{**log_entry, "ingest_start_ts": day(n)} for n in (1, 1, 2)]
    )
    session = with_limits(spark, {limits.TASK_ROWS: 500})
    with measuring(session) as metrics:
        lineage_df = reports.log_id_lineage(session, landing.root)
    assert 0 < metrics.largest_share < 1000
    assert collect_rows(lineage_df) == [
        ("link", n, 2, 4 if n == 7 else 2, day(1), day(2)) for n in range(4000)
    ]
