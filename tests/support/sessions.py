"""Spark sessions with lowered limits, so that small test inputs reach the library's size thresholds."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

from tidemark.limits import Limit


def with_limits(spark: SparkSession, overrides: Mapping[Limit, int]) -> SparkSession:
    """Return a new session with the given limits and automatic broadcast joins disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    for limit, value in overrides.items():
        session.conf.set(limit.setting, str(value))
    return session
