"""Edge-case tests for column functions."""

from datetime import UTC, datetime, timedelta, timezone
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tidemark.functions.ids import chunk_id_list, split_id_list, cast_id_strict
from tidemark.functions.time import (
    hour_start,
    to_naive_utc,
    seconds_between,
    timestamp_ntz_lit,
)
from tidemark.functions.urls import url_domain, url_host
from tidemark.session import create_local_df
from tidemark.tables import TEXT, TIMESTAMP, columns


def results(spark, expression, values, data_type=TEXT):
    """Evaluate an expression over the ``value`` column and return a dict mapping each input to its result."""
    df = create_local_df(
        spark, [(value,) for value in values], columns(value=data_type)
    )
    return dict(df.select("value", expression).collect())


def test_url_domain_returns_text_before_first_slash(spark):
    expected = {
        "https://a.com/x": "https:",
        "a.com/x": "a.com",
        "a.com": "a.com",
        "/x": "",
        "": "",
        None: None,
    }
    assert results(spark, url_domain("value"), expected) == expected


def test_url_host_returns_dotted_hostname_or_null(spark):
    expected = {
        " HTTPS://Shop.Example.com:8443/a ": "shop.example.com",
        "//example.com#top": "example.com",
        "example.com?next=/a": "example.com",
        "example.com:": None,
        "example.com\n": None,
        "mailto:team@example.com": None,
        "https://bücher.example": None,
        "localhost:80": None,
        "/a.html": None,
        None: None,
    }
    assert results(spark, url_host("value"), expected) == expected


def test_split_id_list_accepts_only_plain_decimal_integers(spark):
    expected = {
        "3,  -4 ,007, 3": [3, -4, 7, 3],
        "1, ..., , 2": [1, 2],
        "+1, 1.0, 1e3, 1 2, \t5, 6\n, ٣, -, 1L": [],
        "9223372036854775807, 9223372036854775808": [2**63 - 1],
    }
    ids = F.array_compact(
        F.transform(split_id_list("value"), lambda token: token.try_cast("long"))
    )
    assert results(spark, ids, expected) == expected


def test_chunk_id_list_is_lossless_and_never_splits_an_id(spark):
    ids = ", ".join(str(7**power) for power in range(22))
    chunks = results(spark, chunk_id_list("value", 10), [ids])[ids]
    assert len(chunks) > 10 and "".join(chunks) == ids
    assert all(chunk.startswith(",") for chunk in chunks[1:])


@pytest.mark.parametrize("text", ["12.5", "twelve", "", "9223372036854775808"])
def test_cast_id_strict_rejects_invalid_id_with_ansi_mode_disabled(spark, text):
    non_ansi_session = spark.newSession()
    non_ansi_session.conf.set("spark.sql.ansi.enabled", "false")
    assert results(non_ansi_session, cast_id_strict("value"), [" -12.00 ", None]) == {
        " -12.00 ": -12,
        None: None,
    }
    with pytest.raises(Exception, match="not a 64-bit integer"):
        results(non_ansi_session, cast_id_strict("value"), [text])


def test_time_functions_ignore_dst_gap_in_session_timezone(spark):
    dst_gap_ts = datetime(2024, 3, 10, 2, 30, 0, 1)
    assert results(spark, hour_start("value"), [dst_gap_ts], TIMESTAMP) == {
        dst_gap_ts: datetime(2024, 3, 10, 2)
    }
    interval_df = spark.range(1).select(
        timestamp_ntz_lit(datetime(2024, 3, 10, 1, 30)).alias("a"),
        timestamp_ntz_lit(dst_gap_ts).alias("b"),
    )
    assert interval_df.select(seconds_between("a", "b")).first()[0] == Decimal(
        "3600.000001"
    )


def test_to_naive_utc_converts_aware_datetime_to_same_instant():
    noon = datetime(2024, 6, 1, 12)
    assert to_naive_utc(noon) == to_naive_utc(noon.replace(tzinfo=UTC)) == noon
    assert to_naive_utc(
        noon.replace(tzinfo=timezone(timedelta(hours=2)))
    ) == noon.replace(hour=10)
