"""Helpers for timezone-naive timestamps, interpreted as UTC. None of them depend on the session time zone."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_naive_utc(timestamp: datetime) -> datetime:
    """Convert ``timestamp`` to naive UTC. A naive input is assumed to be in UTC already."""
    return (
        timestamp.astimezone(UTC).replace(tzinfo=None)
        if timestamp.tzinfo
        else timestamp
    )


def utc_now() -> datetime:
    return to_naive_utc(datetime.now(UTC))


def timestamp_ntz_lit(timestamp: datetime) -> Column:
    """Return a ``TIMESTAMP_NTZ`` literal. ``lit(timestamp)`` would shift with the session time zone."""
    return F.expr(_timestamp_literal_sql(timestamp))


def timestamp_between(
    column: str, after: datetime | None, until: datetime | None = None
) -> Column:
    """Test ``after < column <= until``. A bound of None is unbounded, and null timestamps never match."""
    return F.expr(_range_predicate_sql(column, after, until))


def changed_between(
    updated_column: str,
    created_column: str,
    after: datetime | None,
    until: datetime | None = None,
) -> Column:
    """Test whether the update time is in the range, falling back to the creation time for rows never updated.

    The predicate uses OR because a filter on ``coalesce`` cannot be pushed down to Parquet or JDBC sources.
    """
    fallback_sql = f"`{updated_column}` IS NULL AND {_range_predicate_sql(created_column, after, until)}"
    return F.expr(
        f"({_range_predicate_sql(updated_column, after, until)}) OR ({fallback_sql})"
    )


def seconds_between(start_column: str, end_column: str) -> Column:
    """Return the seconds between two timestamp columns, as a decimal so that sums have no rounding error."""
    return F.expr(f"CAST(`{end_column}` - `{start_column}` AS DECIMAL(20, 6))")


def hour_start(column: str) -> Column:
    """Truncate a timestamp to the hour. ``date_trunc`` would shift hours in a DST gap of the session time zone."""
    midnight_sql = f"CAST(CAST(`{column}` AS DATE) AS TIMESTAMP_NTZ)"
    return F.expr(f"{midnight_sql} + make_dt_interval(0, hour(`{column}`))")


def month_start(column: str) -> Column:
    """Return the first day of the month as a date."""
    return F.expr(f"trunc(CAST(`{column}` AS DATE), 'month')")


def _timestamp_literal_sql(timestamp: datetime) -> str:
    return f"TIMESTAMP_NTZ '{to_naive_utc(timestamp).isoformat(sep=' ')}'"


def _range_predicate_sql(
    column: str, after: datetime | None, until: datetime | None
) -> str:
    predicates = [
        f"`{column}` {op} {_timestamp_literal_sql(bound)}"
        for op, bound in ((">", after), ("<=", until))
        if bound
    ]
    return " AND ".join(predicates) or f"`{column}` IS NOT NULL"
