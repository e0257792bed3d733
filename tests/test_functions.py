"""Tests for date argument handling and column expression edge cases."""

from datetime import datetime

import pytest
from pyspark.sql.functions import col, lit, make_date
from pyspark.sql.types import StringType, StructField, StructType

from tallyweek.functions.counts import count_distinct_offsets
from tallyweek.functions.dates import (
    source_days_for_targets,
    is_in_dates,
    parse_date,
    strict_date,
    targets_affected_by,
    window_dates,
)
from tallyweek.functions.text import csv_field, mail_provider, normalize_email
from tallyweek.functions.times import strict_time
from tests.awkward import INVALID_TIMESTAMPS
from tests.support import at, day, frame

INVALID_DATES = [
    "",
    "2024-9-1",
    "20240901",
    "2024-02-30",
    "2023-02-29",
    " 2024-09-01",
    "2024-09-01\n",
    "0000-01-01",
]


def evaluate_expression(spark, expression, texts):
    df = frame(
        spark,
        StructType([StructField("text", StringType())]),
        [(text,) for text in texts],
    )
    return dict(df.select("text", expression(col("text"))).collect())


@pytest.mark.parametrize(
    "argument", [*INVALID_DATES, "2024-W36-1", None, 20240901, datetime(2024, 9, 1)]
)
def test_parse_date_rejects_invalid_dates_and_formats(argument):
    with pytest.raises(ValueError, match="YYYY-MM-DD"):
        parse_date(argument)


def test_window_covers_seven_days_before_target_date():
    days = window_dates("2024-03-03")
    assert (len(days), days[0], days[-1]) == (7, day("2024-02-25"), day("2024-03-02"))
    assert source_days_for_targets([day("2024-03-03")]) == days
    assert all(
        day("2024-03-03") in targets_affected_by([source_day]) for source_day in days
    )
    assert day("2024-03-03") not in targets_affected_by(
        [day("2024-02-24"), day("2024-03-03")]
    )


@pytest.mark.parametrize("numbers", [[], [3], [2, 3, 4], [2, 4, 4], [1, 2, 5]])
def test_is_in_dates_matches_exactly_the_given_dates(spark, numbers):
    days_df = spark.range(1, 7).select(make_date(lit(2024), lit(9), "id").alias("day"))
    filtered_df = days_df.filter(
        is_in_dates("day", [day(f"2024-09-0{number}") for number in numbers])
    )
    assert {row.day.day for row in filtered_df.collect()} == set(numbers)


def test_strict_date_returns_null_for_invalid_dates(spark):
    parsed = evaluate_expression(
        spark, strict_date, [*INVALID_DATES, None, "2024-02-29"]
    )
    assert {text: value for text, value in parsed.items() if value} == {
        "2024-02-29": day("2024-02-29")
    }


def test_strict_time_returns_null_for_invalid_timestamps_and_ignores_dst(spark):
    dst_gap_time = "2024-03-10 02:30:00"
    parsed = evaluate_expression(
        spark, strict_time, [*INVALID_TIMESTAMPS, dst_gap_time]
    )
    assert {text: value for text, value in parsed.items() if value} == {
        dst_gap_time: at(dst_gap_time)
    }


def test_normalize_email_only_trims_spaces_and_lowercases_ascii(spark):
    expected = {" Ann@X.test ": "ann@x.test", "\tÉ@x.test": "\tÉ@x.test", "  ": None}
    assert evaluate_expression(spark, normalize_email, expected) == expected


def test_mail_provider_extracts_domain_after_last_at_sign(spark):
    expected = {"a@b@C.test ": "c.test", "a@": None, "no-at": None}
    assert evaluate_expression(spark, mail_provider, expected) == expected


def test_csv_fields_are_quoted_only_where_needed(spark):
    expected = {
        " a ": " a ",
        "": '""',
        "a,b": '"a,b"',
        'a"b': '"a""b"',
        "a\nb": '"a\nb"',
    }
    assert evaluate_expression(spark, csv_field, expected) == expected


@pytest.mark.parametrize("span", [1, 64, 65, 200, 1_000])
def test_distinct_offsets_are_counted_exactly_for_any_span(spark, span):
    offsets = spark.range(-30, 3_000).select(
        (col("id") - col("id") % 3).alias("offset")
    )
    assert offsets.agg(count_distinct_offsets(col("offset"), span)).first()[0] == len(
        range(0, span, 3)
    )
