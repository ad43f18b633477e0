"""Predict campaign approval to flag likely omissions from the approval list before the cleanse deletes them."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.time import timestamp_ntz_lit
from tidemark.model.approval import get_approved_campaigns
from tidemark.model.campaigns import get_latest_records
from tidemark.model.inputs import Source, open_inputs
from tidemark.model.schema import SRC_CAMPAIGN
from tidemark.operators.joins import flag_members, join_aggregated
from tidemark.session import checkpoint

FEATURES = ("current_status", "audience")

# Pseudo-count used to smooth each feature value's approval rate towards the overall rate.
PRIOR_STRENGTH = 10


def campaign_approval_score(
    spark: SparkSession,
    source: Source,
    train_before: datetime = datetime(2024, 11, 1),
    list_date: datetime = datetime(2025, 2, 28),
) -> DataFrame:
    """Return each campaign's predicted approval probability, dataset split and approval label.

    The model is trained only on campaigns created before ``train_before``. Those created from then until
    ``list_date``, when the approval list was compiled, are held out as 'test'. The rest are 'unreviewed'.
    """
    inputs = open_inputs(spark, source)
    campaigns_df = get_latest_records(inputs.read(SRC_CAMPAIGN)).withColumnRenamed(
        "id", "id_campaign"
    )
    created_dt = F.col("created_dt")
    split = F.when(created_dt < timestamp_ntz_lit(train_before), "train").when(
        created_dt < timestamp_ntz_lit(list_date), "test"
    )
    features_df = campaigns_df.select(
        "id_campaign",
        split.otherwise("unreviewed").alias("split_name"),
        *map(_normalize_feature, FEATURES),
    )
    labelled_df = checkpoint(
        flag_members(
            features_df, get_approved_campaigns(inputs), "id_campaign", "approved"
        )
    )
    scored_df = add_naive_bayes_scores(
        labelled_df, labelled_df.filter("split_name = 'train'")
    )
    return scored_df.selectExpr("id_campaign", "split_name", "approved", "score")


def add_naive_bayes_scores(campaigns_df: DataFrame, train_df: DataFrame) -> DataFrame:
    """Add ``score``, the approval probability from the prior log-odds plus a smoothed log-odds ratio per feature.

    The model is built from integer counts, so it does not depend on partitioning, and it stays distributed
    regardless of feature cardinality. Feature values not seen in training do not affect the score.
    """
    n_approved, n_campaigns = train_df.selectExpr(
        "count_if(approved)", "count(*)"
    ).first()
    prior = (n_approved + 1) / (n_campaigns + 2)
    prior_log_odds = f"ln({prior / (1 - prior)!r}D)"
    smoothed_positives = f"count_if(approved) + {PRIOR_STRENGTH * prior!r}D"
    smoothed_negatives = f"count_if(NOT approved) + {PRIOR_STRENGTH * (1 - prior)!r}D"
    for feature in FEATURES:
        log_odds_ratio = F.expr(
            f"ln(({smoothed_positives}) / ({smoothed_negatives})) - {prior_log_odds} AS {feature}_shift"
        )
        campaigns_df = join_aggregated(
            campaigns_df, train_df.groupBy(feature).agg(log_odds_ratio), feature, "left"
        )
    log_odds = " + ".join(
        [prior_log_odds, *[f"coalesce({feature}_shift, 0)" for feature in FEATURES]]
    )
    return campaigns_df.withColumn("score", F.expr(f"1 / (1 + exp(-({log_odds})))"))


def _normalize_feature(feature: str) -> Column:
    """Trim and lowercase a free-text feature, replacing null with an empty string."""
    return F.expr(f"coalesce(lower(trim({feature})), '') AS {feature}")
