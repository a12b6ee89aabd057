"""Tests that compare sketch-based approximations with exact results."""

import math

import pytest

from meterworks.queries import readings, readings_sql, usage, usage_sql
from tests.compare import run_sql


@pytest.fixture(params=["sample_dir", "messy_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def pair_estimates_with_exact(result_df, sql, data_dir, *key_columns):
    estimated_by_key, exact_by_key = (
        {tuple(row[column] for column in key_columns): row for row in table.to_pylist()}
        for table in (result_df.toArrow(), run_sql(sql, data_dir))
    )
    assert exact_by_key and estimated_by_key.keys() == exact_by_key.keys()
    return [(estimated_by_key[key], exact_by_key[key]) for key in exact_by_key]


def test_usage_percentiles_are_within_rank_error_tolerance(spark, data_dir):
    result_df = usage.usage_percentiles(spark, data_dir)
    for estimate, exact in pair_estimates_with_exact(
        result_df,
        usage_sql.SORTED_HOURLY_CONSUMPTION,
        data_dir,
        "district",
        "hour_of_day",
    ):
        row_count = len(exact["amounts"])
        assert estimate["fact_rows"] == row_count
        for column, quantile in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            min_rank = max(1, math.floor((quantile - 0.001) * row_count))
            max_rank = math.ceil((quantile + 0.001) * row_count)
            assert estimate[column] in exact["amounts"][min_rank - 1 : max_rank]


def test_peer_percentiles_are_within_one_point(spark, data_dir):
    key_columns = (
        "district",
        "businesspartnernumber",
        "contractaccount",
        "consumption",
    )
    result_df = usage.peer_usage_ranks(spark, data_dir)
    for estimate, exact in pair_estimates_with_exact(
        result_df, usage_sql.EXACT_PEER_USAGE_RANKS, data_dir, *key_columns
    ):
        assert estimate["peer_percentile"] == pytest.approx(
            exact["peer_percentile"], abs=1
        )


def test_meter_counts_are_within_five_percent(spark, data_dir):
    result_df = readings.reporting_meter_counts(spark, data_dir)
    key_columns = ("feed", "reading_date", "row_count")
    for estimate, exact in pair_estimates_with_exact(
        result_df, readings_sql.EXACT_REPORTING_METER_COUNTS, data_dir, *key_columns
    ):
        for column in ("meters_1d", "meters_7d", "meters_30d"):
            assert estimate[column] == pytest.approx(exact[column], rel=0.05)
