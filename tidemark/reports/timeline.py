"""Time-based reports: offer history, daily live tactics and schedule slippage."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.time import month_start
from tidemark.model.approval import (
    get_approved_campaigns,
    get_approved_tactics,
    get_model_tactics,
)
from tidemark.model.inputs import Source, open_inputs
from tidemark.model.offers import OFFER_COLUMN_MAP, with_award_type
from tidemark.model.schema import SRC_OFFER
from tidemark.operators.periods import build_scd2_periods
from tidemark.sinks.warehouse import Target, open_destination
from tidemark.tables import DOUBLE, LONG, TEXT, TIMESTAMP, Table, columns

OFFER_HISTORY = Table(
    "offer_history",
    columns(
        id_offer=LONG,
        period_no=LONG,
        award_value=DOUBLE,
        award_type=TEXT,
        status=TEXT,
        valid_from=TIMESTAMP,
        valid_to=TIMESTAMP,
    ),
)

# A change in any of these source columns starts a new period in an offer's history.
OFFER_TRACKED_COLUMNS = ("value_amount", "value_amount_type_id", "current_status")


def offer_history(
    spark: SparkSession, source: Source, destination: Target = None
) -> DataFrame:
    """Write and return the SCD Type 2 offer history, with one row per period of unchanged award and status."""
    inputs = open_inputs(spark, source)
    changes_df = inputs.changed(SRC_OFFER).select(
        "id", "update_dt", *OFFER_TRACKED_COLUMNS, SRC_OFFER.stamp().alias("valid_from")
    )
    periods_df = build_scd2_periods(
        changes_df, "id", "update_dt", OFFER_TRACKED_COLUMNS, starts_at="valid_from"
    )
    history_df = with_award_type(periods_df, inputs).withColumnsRenamed(
        {**OFFER_COLUMN_MAP, "ends_at": "valid_to"}
    )
    return open_destination(spark, destination).replace(
        OFFER_HISTORY, history_df.selectExpr(*OFFER_HISTORY.names)
    )


def live_tactics_daily(
    spark: SparkSession,
    source: Source,
    first_day: date = date(2024, 1, 1),
    last_day: date = date(2025, 3, 31),
) -> DataFrame:
    """Count live approved tactics and their campaigns per day and channel, based on actual start and end dates.

    Each tactic yields a start and an end event instead of one row per day. Events are aggregated by day before the
    approval list join and the running totals, so the date range bounds the row count per campaign and channel.
    """
    inputs = open_inputs(spark, source)
    intervals_df = (
        get_model_tactics(inputs)
        .filter("actual_start_dt IS NOT NULL")
        .selectExpr(
            "tactic_channel",
            "id_campaign",
            f"greatest(date(actual_start_dt), DATE '{first_day}') AS first_live",
            f"least(date(actual_end_dt), DATE '{last_day}') AS last_live",
        )
        .filter("first_live <= last_live")
    )
    events_df = intervals_df.selectExpr(
        "*", "stack(2, first_live, 1, last_live + 1, -1) AS (day, step)"
    )
    deltas_df = events_df.groupBy("tactic_channel", "id_campaign", "day").agg(
        F.expr("sum(step) AS step")
    )
    deltas_df = deltas_df.join(get_approved_campaigns(inputs), "id_campaign")

    campaign_window = Window.partitionBy("tactic_channel", "id_campaign").orderBy("day")
    channel_deltas_df = (
        deltas_df.withColumn("live", F.sum("step").over(campaign_window))
        .groupBy("tactic_channel", "day")
        .agg(
            F.expr("sum(step) AS tactics"),
            F.expr("sum(int(live > 0) - int(live - step > 0)) AS campaigns"),
        )
    )
    channel_window = Window.partitionBy("tactic_channel").orderBy("day")
    running_totals_df = channel_deltas_df.withColumns(
        {
            "n_tactics": F.sum("tactics").over(channel_window),
            "n_campaigns": F.sum("campaigns").over(channel_window),
            "next_change": F.lead("day").over(channel_window),
        }
    )
    return running_totals_df.filter("n_tactics > 0").selectExpr(
        "explode(sequence(day, next_change - 1)) AS live_date",
        "tactic_channel",
        "n_tactics",
        "n_campaigns",
    )


def schedule_slippage(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize the days between planned and actual start of approved tactics, by channel and planned month."""
    planned_df = get_approved_tactics(open_inputs(spark, source)).filter(
        "planned_start_dt IS NOT NULL"
    )
    slippage_df = planned_df.withColumn(
        "slip",
        F.expr("bigint(datediff(date(actual_start_dt), date(planned_start_dt)))"),
    )
    return slippage_df.groupBy(
        "tactic_channel", month_start("planned_start_dt").alias("planned_month")
    ).agg(
        F.expr("count(*) AS n_tactics"),
        F.expr("count(slip) AS n_started"),
        F.expr("count_if(slip > 0) AS n_late"),
        F.expr("avg(slip) AS mean_slip_days"),
        F.expr("max(slip) AS max_slip_days"),
    )
