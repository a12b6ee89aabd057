"""Tests for consumption projections and high-usage limits, using small hand-computed cases."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from meterworks.operators.billing import get_next_read_dates
from meterworks.plans.billing import high_usage, projection, refresh_next_read
from meterworks.rules import HighUsageRule, ProjectionRule
from tests.compare import collect_sorted_rows
from tests.tables import (
    RUN_TIME,
    bill_row,
    fact_row,
    make_facts_df,
    household,
    make_inputs,
    january,
    merge_tables,
    schedule_rows,
)

BILLS = [bill_row(1, datetime(2023, 12, 5), 1000), bill_row(1, january(5), 2000)]
PROJECTION_COLUMNS = (
    "curr_read_consumption",
    "per_day_consumption",
    "days_to_next_read",
    "projected_consumption",
)


def run(
    spark,
    job,
    rule,
    *extra_tables,
    bills=BILLS,
    last_day=1800,
    next_read=date(2024, 2, 5)
):
    tables = {
        "billing_reads": bills,
        "read_schedule": schedule_rows("R1", next_read),
        "endpoint_types": [{"id": "20", "endpoint_group": "AMI"}],
    }
    inputs = make_inputs(spark, **merge_tables(household(1), tables, *extra_tables))
    daily_usage = [
        (january(5), 999),
        (january(29, 23), 1800),
        (january(30, 23), last_day),
    ]
    daily_df = make_facts_df(
        spark,
        [fact_row(1, time, consumption, 86400) for time, consumption in daily_usage],
    )
    return job(
        inputs,
        daily_df,
        get_next_read_dates(inputs["read_schedule"], RUN_TIME.date()),
        RUN_TIME,
        rule,
    )


def test_projection_uses_whole_days_and_unrounded_rate(spark):
    projection_df = run(spark, projection, ProjectionRule(districts=" XX , CA0520 ,"))
    assert collect_sorted_rows(projection_df, *PROJECTION_COLUMNS) == [
        (3600, Decimal("96.77"), 5, Decimal("4083.87"))
    ]


def test_projection_rate_is_null_with_single_bill(spark):
    assert collect_sorted_rows(
        run(spark, projection, ProjectionRule(), bills=BILLS[1:]), *PROJECTION_COLUMNS
    ) == [(3600, None, 5, None)]


def test_projection_excludes_routes_without_next_read(spark):
    assert run(
        spark, projection, ProjectionRule(), next_read=date(2024, 1, 30)
    ).isEmpty()


@pytest.mark.parametrize(
    ("rule", "last_day", "expected"),
    [
        (HighUsageRule(), 1800, [(3600, 2750)]),
        (HighUsageRule(), 1200, []),
        (HighUsageRule(floor=0), 950, []),
        (HighUsageRule(floor=0, deviations=1), 950, [(2750, 2000)]),
        (HighUsageRule(months=1), 1800, [(3600, 2000)]),
    ],
)
def test_high_usage_must_be_strictly_above_limit_and_floor(
    spark, rule, last_day, expected
):
    assert (
        collect_sorted_rows(
            run(spark, high_usage, rule, last_day=last_day),
            "current_usage",
            "high_usage_limit",
        )
        == expected
    )


def test_two_registers_with_equal_limits_double_current_usage(spark):
    bills = BILLS + [row | {"register": "002"} for row in BILLS]
    alerts_df = run(
        spark, high_usage, HighUsageRule(), household(1, register="002"), bills=bills
    )
    assert collect_sorted_rows(alerts_df, "current_usage") == [(7200,)]


def test_refresh_next_read_overwrites_snapshot(spark, warehouse):
    schedule = schedule_rows(
        "R1", date(2024, 1, 30), date(2024, 1, 31), date(2024, 2, 28), None
    )
    inputs = make_inputs(
        spark, read_schedule=schedule + schedule_rows("R2", date(2024, 1, 1))
    )
    assert refresh_next_read(inputs, warehouse, RUN_TIME) == 1
    assert collect_sorted_rows(warehouse.next_read.read()) == [
        ("R1", date(2024, 1, 31))
    ]
    assert refresh_next_read(inputs, warehouse, datetime(2025, 1, 1)) == 0
    assert warehouse.next_read.read().isEmpty()
