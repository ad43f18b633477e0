"""Tests for the accuracy of approximate reports and the approval model's performance on held-out campaigns."""

from collections import defaultdict
from datetime import datetime
from math import ceil
from statistics import mean

import pytest

from tests.support.landing import day
from tests.support.results import assert_matches_sql, collect_rows, run_duckdb_query
from tidemark import reports
from tidemark.model import schema
from tidemark.reports import reports_sql


@pytest.fixture(params=["medium", "odd_tables", "empty_tables"])
def folder(request, data_folder):
    return (
        str(data_folder / "sf0.01")
        if request.param == "medium"
        else request.getfixturevalue(request.param)
    )


def area_under_curve(score_label_pairs):
    """Return the ROC AUC: the probability that an approved campaign outscores an unapproved one (ties count as 0.5)."""
    positive_scores, negative_scores = (
        [score for score, label in score_label_pairs if label == target]
        for target in (True, False)
    )
    return mean(
        (pos > neg) + (pos == neg) / 2
        for pos in positive_scores
        for neg in negative_scores
    )


def test_approx_reach_is_within_five_percent_for_nearly_all_groups(spark, folder):
    exact_counts = {
        (row["id_campaign"], row["month_start"]): row["n_treatments"]
        for row in run_duckdb_query(folder, reports_sql.EXACT_CAMPAIGN_REACH)
    }
    estimates = collect_rows(reports.approx_campaign_reach(spark, folder))
    assert len(estimates) == len(exact_counts)
    outliers = [
        row
        for row in estimates
        if abs(row[2] - exact_counts[row[:2]]) > max(2, 0.05 * exact_counts[row[:2]])
    ]
    assert len(outliers) <= ceil(len(exact_counts) / 100)


def test_approx_lag_percentiles_are_observed_values_within_half_percent_rank_error(
    spark, folder
):
    lags = defaultdict(list)
    for row in run_duckdb_query(folder, reports_sql.LOAD_LAGS):
        lags[row["table_name"]].append(row["lag_seconds"])

    estimates = collect_rows(reports.approx_load_lag(spark, folder))
    assert [row[:2] for row in estimates] == [
        (name, percentile) for name in sorted(lags) for percentile in (50, 90, 99)
    ]
    for name, percentile, n_ids, estimate in estimates:
        assert n_ids == len(lags[name]) and estimate in lags[name]
        assert (
            100 * sum(lag < estimate for lag in lags[name])
            <= (percentile + 0.5) * n_ids
        )
        assert (
            100 * sum(lag <= estimate for lag in lags[name])
            >= (percentile - 0.5) * n_ids
        )


def test_every_campaign_has_split_label_and_probability(spark, folder):
    scored_df = reports.campaign_approval_score(spark, folder)
    expected_sql = (
        f"SELECT * EXCLUDE (current_status) FROM ({reports_sql.LABELLED_CAMPAIGNS})"
    )
    assert_matches_sql(
        scored_df.filter("score BETWEEN 0 AND 1").drop("score"), folder, expected_sql
    )


def test_model_auc_matches_or_exceeds_status_baseline_on_test_split(spark, data_folder):
    folder = str(data_folder / "sf0.1")
    campaigns = run_duckdb_query(folder, reports_sql.LABELLED_CAMPAIGNS)
    train, test = (
        [row for row in campaigns if row["split_name"] == name]
        for name in ("train", "test")
    )
    labels_by_status = defaultdict(list)
    for row in train:
        labels_by_status[row["current_status"]].append(row["approved"])
    approval_rates = {
        status: mean(labels) for status, labels in labels_by_status.items()
    }
    overall_rate = mean(row["approved"] for row in train)
    baseline_auc = area_under_curve(
        [
            (approval_rates.get(row["current_status"], overall_rate), row["approved"])
            for row in test
        ]
    )

    test_df = reports.campaign_approval_score(spark, folder).filter(
        "split_name = 'test'"
    )
    assert area_under_curve(collect_rows(test_df, "score", "approved")) >= baseline_auc


def test_held_out_labels_do_not_leak_into_model(spark, landing):
    landing.deliver(
        schema.SRC_CAMPAIGN,
        {"id": 1, "current_status": "live", "created_dt": day(1)},
        {"id": 2, "current_status": "draft", "created_dt": day(1)},
        {"id": 3, "current_status": " LIVE", "created_dt": datetime(2024, 12, 1)},
    )
    landing.deliver(schema.ALLOWED_CAMPAIGNS, {"id_campaign": 1})
    scores = dict(
        collect_rows(
            reports.campaign_approval_score(spark, landing.root), "id_campaign", "score"
        )
    )
    assert scores[2] < scores[3] == scores[1]

    landing.deliver(schema.ALLOWED_CAMPAIGNS, {"id_campaign": 3})
    assert (
        dict(
            collect_rows(
                reports.campaign_approval_score(spark, landing.root),
                "id_campaign",
                "score",
            )
        )
        == scores
    )
