"""Tests for text and datetime column expressions."""

from datetime import date, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from chipledger.functions import dates, text
from tests.support import create_dataframe, normalize_text, rows_of


def evaluate(spark, expression, input_text: str | None = None):
    df = create_dataframe(spark, "given string", [(input_text,)])
    return rows_of(df.select(expression.alias("value")))[0]["value"]


@pytest.mark.parametrize(
    ("spelling", "expected"),
    [
        ("CLÍNICA Ñandubal  ", "clinica nandubal"),
        ("Cli\u0301nica N\u0303andubal", "clinica nandubal"),
        (" a  b\t\n", " a  b\t\n"),
        ("ЖУКА Ёж", "жука еж"),
        ("ΟΔΌΣ οδός", "οδοσ οδοσ"),
        ("İẾ", "ie"),
        ("豆 한 が 🐾 ", "豆 한 が 🐾"),
        ("  ", ""),
        (None, None),
    ],
)
def test_text_normalization(spark, spelling, expected):
    assert evaluate(spark, text.plain("given"), spelling) == expected


@settings(max_examples=10, deadline=None, database=None)
@given(st.lists(st.text("aAzZ09 \t'%_áÁñÑüǖΩωЖж豆🐾\u0301\u0303"), min_size=30))
def test_text_normalization_matches_unicode_decomposition(spark, spellings):
    df = create_dataframe(
        spark, "spelling string", [(spelling,) for spelling in spellings]
    )
    for row in rows_of(df.withColumn("plain", text.plain("spelling"))):
        assert (
            row["plain"]
            == normalize_text(row["spelling"])
            == text.plain_value(row["spelling"])
        )


def test_starts_with_treats_wildcards_as_literals(spark):
    codes_df = create_dataframe(
        spark, "code string", [("chip-a_%-1",), ("CHIP-AB7-1",), (" CHIP-A_%-1",)]
    )
    assert rows_of(codes_df.where(text.starts_with("code", "CHÍP-A_%-"))) == [
        {"code": "chip-a_%-1"}
    ]


@pytest.mark.parametrize(
    ("name", "expected"), [("ámbar", "A"), ("Ñoqui", "N"), (" a", ""), ("", "")]
)
def test_initial(spark, name, expected):
    assert evaluate(spark, text.initial("given"), name) == expected


def test_months_before_clamps_to_month_end(spark):
    assert evaluate(spark, dates.months_before(date(2024, 8, 31), 6)) == date(
        2024, 2, 29
    )


def test_today_defaults_to_current_date(spark):
    assert evaluate(spark, dates.today() == F.current_date())


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_timestamp_arithmetic_ignores_session_time_zone(spark, with_settings, zone):
    dst_gap_ts = dates.timestamp_literal(datetime(2024, 3, 10, 2, 30, 7, 999_999))
    later_ts = dates.timestamp_literal(datetime(2024, 3, 10, 4, 30, 8))
    with with_settings({"spark.sql.session.timeZone": zone}):
        assert (
            evaluate(spark, dates.format_timestamp(dst_gap_ts)) == "2024-03-10 02:30:07"
        )
        assert (
            evaluate(spark, dates.micros_between(later_ts, dst_gap_ts))
            == -7_200_000_001
        )
        truncated = evaluate(spark, dates.truncate_to_seconds(dst_gap_ts))
        assert truncated == datetime(2024, 3, 10, 2, 30, 7)


def test_truncate_to_seconds_handles_pre_epoch_timestamps(spark):
    pre_epoch_ts = dates.timestamp_literal(datetime(1969, 12, 31, 23, 59, 58, 500_000))
    assert evaluate(spark, dates.truncate_to_seconds(pre_epoch_ts)) == datetime(
        1969, 12, 31, 23, 59, 58
    )
