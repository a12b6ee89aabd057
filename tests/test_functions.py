import json
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from meterworks.functions import identifiers, statistics, times
from tests.tables import make_df, january


def evaluate(spark, data_type, values, expression):
    rows = (
        make_df(spark, f"x {data_type}", [{"x": value} for value in values])
        .select(expression)
        .collect()
    )
    return [row[0] for row in rows]


def test_key_conversions(spark):
    raw_keys = ["000120", "000", "120", "-5", "12\n", " 12", "PENDING", "9" * 30, None]
    assert evaluate(
        spark, "string", raw_keys[:3], identifiers.strip_leading_zeros("x")
    ) == ["120", "", "120"]
    assert evaluate(spark, "string", raw_keys, identifiers.to_numeric_key("x")) == [
        120,
        0,
        120,
        0,
        0,
        0,
        0,
        0,
        0,
    ]
    assert (
        evaluate(spark, "string", raw_keys, identifiers.parse_canonical_int("x"))
        == [None, None, 120, -5] + [None] * 5
    )


@pytest.mark.usefixtures("as_if_large")
def test_timestamps_are_floored_regardless_of_session_time_zone(spark):
    dst_gap_timestamp = datetime(2024, 3, 10, 2, 30, 0, 700000)
    timestamps = [
        datetime(1969, 12, 31, 23, 59, 59, 500000),
        datetime(1970, 1, 1),
        dst_gap_timestamp,
    ]
    assert evaluate(spark, "timestamp_ntz", timestamps, times.epoch_seconds("x")) == [
        -1,
        0,
        1710037800,
    ]
    hour_start = times.period_start(
        times.period_number("x", times.SECONDS_PER_HOUR), times.SECONDS_PER_HOUR
    )
    assert evaluate(spark, "timestamp_ntz", timestamps, hour_start) == [
        timestamp.replace(minute=0, second=0, microsecond=0) for timestamp in timestamps
    ]


def test_whole_days_are_truncated_toward_zero(spark):
    days_between = times.whole_days_between(
        F.col("x"), times.timestamp_ntz_literal(january(10))
    )
    timestamps = [january(4, 23), january(5), january(10, 23), january(11, 23)]
    assert evaluate(spark, "timestamp_ntz", timestamps, days_between) == [5, 5, 0, -1]


def test_subtract_months_clamps_to_month_end():
    assert times.subtract_months(datetime(2023, 12, 31, 8), 15) == datetime(
        2022, 9, 30, 8
    )
    assert times.subtract_months(datetime(2024, 3, 31), 1) == datetime(2024, 2, 29)


@pytest.mark.parametrize(
    ("amounts", "mean", "deviation", "limit"),
    [
        ([1000, 2000], "1500.00", "500.00", "2750.00"),
        ([1.00, 1.01], "1.01", "0.01", "1.02"),
        ([1000000.10, 1000000.12], "1000000.11", "0.01", "1000000.14"),
        ([-1.00, -1.02], "-1.01", "0.01", "-0.99"),
        ([7, None], "7.00", "0.00", "7.00"),
    ],
)
def test_statistics_round_ties_away_from_zero(spark, amounts, mean, deviation, limit):
    moments_df = make_df(
        spark, "x decimal(18,2)", [{"x": amount} for amount in amounts]
    ).agg(*statistics.moment_aggregates(F.col("x")))
    result_df = moments_df.select(
        statistics.rounded_mean(),
        statistics.rounded_stddev(),
        statistics.usage_limit(2.5),
    )
    assert tuple(result_df.first()) == (
        Decimal(mean),
        Decimal(deviation),
        Decimal(limit),
    )
