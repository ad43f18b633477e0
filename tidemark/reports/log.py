"""Reports on the audit log: watermarks, record lineage, load durations and consistency checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.audit import (
    ENTRY_KEY,
    deduplicate_log_entries,
    explode_entry_ids,
    read_logged_ids,
    read_latest_load_starts,
    estimate_max_logged_ids,
)
from tidemark.functions.time import seconds_between, timestamp_ntz_lit
from tidemark.model.entities import ENTITY_NAMES
from tidemark.model.inputs import Source, open_inputs
from tidemark.model.schema import UPDATE_LOG
from tidemark.operators.lookups import materialize_lookup
from tidemark.operators.shares import repartition_by_keys, estimate_task_count
from tidemark.session import checkpoint, create_local_df
from tidemark.sinks.warehouse import Target, open_destination
from tidemark.tables import LONG, TEXT, TIMESTAMP, Table, columns

ID_LINEAGE = Table(
    "id_lineage",
    columns(
        table_name=TEXT,
        id=LONG,
        n_loads=LONG,
        n_mentions=LONG,
        first_load_ts=TIMESTAMP,
        last_load_ts=TIMESTAMP,
    ),
)

# An RMSE below this many seconds is reported as zero.
ERROR_TOLERANCE = 0.0001


def log_watermarks(spark: SparkSession, source: Source) -> DataFrame:
    """Return each table's watermark for the next incremental load and its audit log row count."""
    inputs = open_inputs(spark, source)
    tables = create_local_df(
        spark, [(name,) for name in ENTITY_NAMES], columns(table_name=TEXT)
    )
    return tables.join(
        read_latest_load_starts(inputs, ENTITY_NAMES), "table_name", "left"
    ).select(
        "table_name",
        F.coalesce("latest_start", timestamp_ntz_lit(inputs.rules.floor)).alias(
            "watermark"
        ),
        F.expr("coalesce(log_rows, 0) AS log_rows"),
    )


def log_id_lineage(
    spark: SparkSession, source: Source, destination: Target = None
) -> DataFrame:
    """Write and return each record's load count and its first and last load timestamps.

    Most records are logged once or twice, so map-side aggregation would use memory without shrinking the shuffle.
    """
    inputs = open_inputs(spark, source)
    keys = ["table_name", "id"]
    logged_ids = repartition_by_keys(
        read_logged_ids(inputs),
        estimate_task_count(spark, estimate_max_logged_ids(inputs)),
        *keys,
    )
    lineage = logged_ids.groupBy(*keys).agg(
        F.expr("count(DISTINCT ingest_start_ts) AS n_loads"),
        F.expr("sum(mentions) AS n_mentions"),
        F.expr("min(ingest_start_ts) AS first_load_ts"),
        F.expr("max(ingest_start_ts) AS last_load_ts"),
    )
    return open_destination(spark, destination).replace(ID_LINEAGE, lineage)


def audit_log_check(spark: SparkSession, source: Source) -> DataFrame:
    """Return log entries that are duplicated, end before they start, or whose id count differs from ``row_count``."""
    entries = (
        explode_entry_ids(open_inputs(spark, source))
        .groupBy(*ENTRY_KEY, "n_copies")
        .agg(F.expr("sum(IF(id IS NULL, 0, mentions)) AS n_listed"))
    )
    checked = entries.selectExpr(
        "table_name",
        "ingest_start_ts",
        "row_count",
        "n_listed",
        "n_copies",
        "n_listed <> row_count AS count_differs",
        "ingest_end_ts < ingest_start_ts AS ends_early",
    )
    return checked.filter("count_differs OR ends_early OR n_copies > 1")


def load_history_daily(spark: SparkSession, source: Source) -> DataFrame:
    """Return the load count, row count, run time and longest gap since the previous load, per table and day.

    Intraday gaps use a window partitioned by table and day, so the cross-day window sorts only one row per day.
    """
    day_keys = ["table_name", "load_date"]
    load_starts = (
        _get_load_durations(spark, source)
        .groupBy("table_name", "ingest_start_ts")
        .agg(
            F.expr("date(ingest_start_ts) AS load_date"),
            F.expr("count(*) AS n_loads"),
            F.expr("sum(row_count) AS rows_loaded"),
            F.expr("sum(seconds) AS seconds"),
        )
    )
    prev_intraday_start = F.lag("ingest_start_ts").over(
        Window.partitionBy(*day_keys).orderBy("ingest_start_ts")
    )
    daily_stats = (
        load_starts.withColumn("previous", prev_intraday_start)
        .groupBy(*day_keys)
        .agg(
            F.expr("sum(n_loads) AS n_loads"),
            F.expr("sum(rows_loaded) AS rows_loaded"),
            F.expr("double(sum(seconds)) AS run_seconds"),
            F.expr("min(ingest_start_ts) AS first_start"),
            F.expr("max(ingest_start_ts) AS last_start"),
            F.max(seconds_between("previous", "ingest_start_ts")).alias("inner_gap"),
        )
    )
    prev_last_start = F.lag("last_start").over(
        Window.partitionBy("table_name").orderBy("load_date")
    )
    longest_gap = F.greatest(
        "inner_gap", seconds_between("previous", "first_start")
    ).cast("double")
    return daily_stats.withColumn("previous", prev_last_start).select(
        *day_keys,
        "n_loads",
        "rows_loaded",
        "run_seconds",
        longest_gap.alias("longest_gap_seconds"),
    )


def load_duration_model(spark: SparkSession, source: Source) -> DataFrame:
    """Fit a linear regression of load duration on row count per table, and return its coefficients and RMSE.

    Residuals are summed in a second pass; deriving them from the moments would lose precision for small errors.
    """
    valid_durations = _get_load_durations(spark, source).filter("seconds >= 0")
    loads = checkpoint(
        valid_durations.selectExpr(
            "table_name", "row_count", "double(seconds) AS seconds"
        )
    )
    coefficients = loads.groupBy("table_name").agg(
        F.expr("regr_intercept(seconds, row_count) AS base_seconds"),
        F.expr("regr_slope(seconds, row_count) AS seconds_per_row"),
    )
    fitted = (
        loads.join(materialize_lookup(coefficients).for_join(), "table_name")
        .groupBy("table_name")
        .agg(
            F.expr("count(*) AS n_loads"),
            F.expr("max(base_seconds) AS base_seconds"),
            F.expr("max(seconds_per_row) AS seconds_per_row"),
            F.expr(
                "sqrt(avg(pow(seconds - base_seconds - seconds_per_row * row_count, 2))) AS rmse_seconds"
            ),
        )
    )
    return fitted.withColumn(
        "rmse_seconds", F.expr(f"IF(rmse_seconds < {ERROR_TOLERANCE}, 0, rmse_seconds)")
    )


def _get_load_durations(spark: SparkSession, source: Source) -> DataFrame:
    entries = deduplicate_log_entries(open_inputs(spark, source).read(UPDATE_LOG))
    return entries.withColumn(
        "seconds", seconds_between("ingest_start_ts", "ingest_end_ts")
    )
