"""Test unbilled usage, scheduled reads, meter exchanges and outages against hand-computed results."""

from datetime import date, datetime

import pytest

from meterworks.queries import readings
from meterworks.queries.common import Site
from tests.compare import collect_sorted_rows
from tests.tables import (
    bill_row,
    household,
    make_inputs,
    january,
    merge_tables,
    reading_a,
    schedule_rows,
)


def make_site(spark, meters, **tables):
    return Site(make_inputs(spark, **merge_tables(*map(household, meters), tables)))


def cumulative_readings(
    number, *values, make_reading=reading_a, first_day=10, **overrides
):
    return [
        make_reading(number, january(first_day + day_offset), value, **overrides)
        for day_offset, value in enumerate(values)
    ]


def test_route_outages(spark):
    missing_hours = {
        1: {5, 6, 7, 8, 20, 21},
        2: {6, 7, 8, 9, 20, 21},
        3: {7, 12, 13, 14},
    }
    hours = [*range(30), 29 + 169]
    feed_rows = [
        reading_a(n, january(1, hour + 0.1), hour)
        for n in missing_hours
        for hour in hours
        if hour not in missing_hours[n]
    ]
    feed_rows += [reading_a(4, january(1, hour), hour) for hour in range(0, 30, 6)]
    bills = [bill_row(number, datetime(2023, 5, 1), 1) for number in range(1, 5)]
    data_location = make_site(
        spark, range(1, 5), readings_a=feed_rows * 2, billing_reads=bills
    )
    assert collect_sorted_rows(readings.route_outages(spark, data_location)) == [
        ("a", "R1", january(1, 6), january(1, 8), 3, 7, 3)
    ]
