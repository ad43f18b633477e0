"""Tests for the CLI and the deployment config file."""

from datetime import datetime, timedelta
from pathlib import Path

import pytest

from tests.support.results import collect_rows, collect_values
from tests.support.small_model import (
    BOTH_CAMPAIGNS_IDS,
    FIRST_CAMPAIGN_IDS,
    seed_two_campaigns,
    collect_stored_ids,
)
from tidemark import Warehouse, cli
from tidemark.functions.time import utc_now
from tidemark.model import schema
from tidemark.plans.load import LoadFailedError
from tidemark.reports.timeline import OFFER_HISTORY

EXAMPLES_DIR = Path(__file__).parents[1] / "examples"


@pytest.fixture
def tidemark(spark, landing, warehouse):
    """Seed two campaigns and return a CLI runner that reads from the landing zone and writes to the warehouse."""
    seed_two_campaigns(landing)
    path_args = ["--source", landing.root, "--destination", warehouse.folder.root]
    return lambda *args: cli.run(spark, cli.parse_arguments([*args, *path_args]))


def test_refresh_runs_from_config_file(spark, landing, tmp_path, monkeypatch, capsys):
    seed_two_campaigns(landing)
    monkeypatch.setenv("LAKE_ROOT", str(tmp_path))
    cli.run(
        spark,
        cli.parse_arguments(["refresh", "--config", str(EXAMPLES_DIR / "lake.toml")]),
    )
    assert (
        collect_stored_ids(Warehouse(spark, str(tmp_path / "marketing")))
        == FIRST_CAMPAIGN_IDS
    )
    assert capsys.readouterr().out.count("loaded") == 6


def test_commands_share_state_through_destination(
    spark, tidemark, landing, warehouse, tmp_path
):
    tidemark("load", "--tables", "campaign", "tactic", "offer", "link")
    tidemark("backfill-versions", "2024-05-01", "2024-07-01")
    tidemark("stream", "--tables", "treatment")
    tidemark("cleanse")
    assert collect_stored_ids(warehouse) == FIRST_CAMPAIGN_IDS

    landing.deliver(schema.ALLOWED_CAMPAIGNS, {"id_campaign": 2})
    tidemark("restore-approved")
    tidemark("compact")
    assert collect_stored_ids(warehouse) == BOTH_CAMPAIGNS_IDS

    tidemark("report", "log_watermarks", "--output", str(tmp_path / "report"))
    assert (
        collect_values(spark.read.parquet(str(tmp_path / "report")), "log_rows")
        == [1] * 6
    )


@pytest.mark.parametrize(
    ("command", "shown"),
    [
        ("adopt source", "watermark"),
        ("backfill-links", "id_link"),
        ("drift", "rows_expected"),
        ("feed stream_treatment_volume", "n_delivered"),
        ("rebuild-versions", "position_row"),
        ("remove-copies link", "copies_removed"),
        ("show update_log", "ingest_start_ts"),
        ("withdraw --tables link", "reason"),
    ],
)
def test_command_handles_empty_tables(
    spark, empty_tables, tmp_path, capsys, command, shown
):
    cli.run(
        spark,
        cli.parse_arguments(
            [*command.split(), "--source", empty_tables, "--destination", str(tmp_path)]
        ),
    )
    assert shown in capsys.readouterr().out


def test_lookback_option_overrides_deployment_setting(tidemark, landing, warehouse):
    tidemark("load", "--tables", "treatment")
    landing.deliver(
        schema.SRC_TREATMENT, {"id": 73, "created_at": utc_now() - timedelta(hours=1)}
    )
    tidemark("load", "--tables", "treatment", "--lookback-minutes", "90")
    assert collect_values(warehouse.read(schema.TREATMENT), "id") == [71, 72, 73]


def test_report_without_destination_reads_audit_log_from_source(spark, landing, capsys):
    landing.deliver(
        schema.UPDATE_LOG,
        {"table_name": "link", "ingest_start_ts": datetime(2024, 6, 2)},
    )
    cli.run(
        spark,
        cli.parse_arguments(["report", "log_watermarks", "--source", landing.root]),
    )
    assert "2024-06-02" in capsys.readouterr().out


def test_republish_overwrites_table_and_leaves_old_file_unreferenced(
    tidemark, warehouse, capsys
):
    for _ in range(2):
        tidemark("publish", "offer_history")
    assert collect_rows(warehouse.read(OFFER_HISTORY), "id_offer", "period_no") == [
        (51, 1),
        (52, 1),
    ]

    tidemark("unused-files")
    assert capsys.readouterr().out.count("/offer_history/") == 1


def test_write_step_does_not_modify_destination(tidemark, warehouse, capsys):
    tidemark("step", "offer_load_entry")
    assert capsys.readouterr().out.count("upsert") == 2
    assert warehouse.latest_commit().number == 0


def test_failed_load_is_reported_and_fails_command(
    tidemark, landing, warehouse, capsys
):
    landing.clear(schema.SRC_OFFER)
    with pytest.raises(LoadFailedError, match="offer"):
        tidemark("load", "--tables", "offer", "tactic")
    assert "failed" in capsys.readouterr().out
    assert warehouse.row_count(schema.TACTIC) == 2


@pytest.mark.parametrize(
    "words", [[], ["--source", "a"], ["--config", "a.toml", "--destination", "b"]]
)
def test_command_requires_either_config_or_source_and_destination(words):
    with pytest.raises(SystemExit):
        cli.parse_arguments(["refresh", *words])
