"""Tests for hourly and daily consumption facts, using small hand-computed cases."""

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from meterworks.plans.facts import FEED_A, FEED_B, FactSource, get_feed_links
from tests.compare import collect_sorted_rows
from tests.tables import (
    RUN_TIME,
    household,
    make_inputs,
    january,
    merge_tables,
    reading_a,
    reading_b,
)

DELTA_COLUMNS = ("reading_datetime", "consumption", "read_interval")


def make_fact_source(spark, *table_sets, **tables):
    return FactSource(
        make_inputs(spark, **merge_tables(*table_sets or [household(1)], tables)),
        RUN_TIME,
    )


def test_hourly_deltas_handle_first_reading_duplicates_gaps_and_resets(spark):
    counter_values = [
        (0, 100),
        (1, 106),
        (1, 106),
        (1, 106),
        (2, 113.005),
        (4, 130),
        (5, 2),
    ]
    source = make_fact_source(
        spark,
        readings_a=[
            reading_a(1, january(30, hour), value) for hour, value in counter_values
        ],
    )
    assert collect_sorted_rows(source.unpurged_hourly([FEED_A]), *DELTA_COLUMNS) == [
        (january(30, 0), 0, 0),
        (january(30, 1), 0, 0),
        (january(30, 1), 6, 3600),
        (january(30, 2), Decimal("7.01"), 3600),
        (january(30, 4), 17, 7200),
        (january(30, 5), -128, 3600),
    ]
    assert collect_sorted_rows(source.hourly([FEED_A]), "consumption") == [
        (-128,),
        (6,),
        (Decimal("7.01"),),
    ]


def test_hourly_deltas_handle_fractional_seconds_and_nulls(spark):
    subsecond_offset = timedelta(seconds=0.9)
    counter_values = [
        (january(30, 0) + subsecond_offset, 1),
        (january(30, 1), 3),
        (january(30, 2) + subsecond_offset, None),
        (None, 9),
    ]
    source = make_fact_source(
        spark, readings_a=[reading_a(1, time, value) for time, value in counter_values]
    )
    assert collect_sorted_rows(
        source.hourly([FEED_A]), "reading_value", "consumption"
    ) == [(0, 0), (3, 2)]


def test_first_retained_hour_uses_reading_before_retention_cutoff(spark):
    timestamps = [
        datetime(2022, 11, 30, 22),
        datetime(2022, 11, 30, 23),
        datetime(2022, 12, 1),
    ]
    source = make_fact_source(
        spark,
        readings_a=[reading_a(1, time, 10 * i) for i, time in enumerate(timestamps)],
    )
    assert collect_sorted_rows(source.hourly([FEED_A]), *DELTA_COLUMNS) == [
        (datetime(2022, 12, 1), 10, 3600)
    ]


def test_hourly_delta_applies_to_all_registers_and_daily_delta_to_first_only(spark):
    counter_values = [
        (january(1, 23), 100),
        (january(2, 22), 140),
        (january(2, 23), 150),
    ]
    readings = [reading_b(1, time, value) for time, value in counter_values]
    source = make_fact_source(
        spark, household(1), household(1, register="002"), readings_b=readings
    )
    assert collect_sorted_rows(source.hourly([FEED_B]), "register", "consumption") == [
        ("001", 10),
        ("002", 10),
    ]
    assert collect_sorted_rows(source.daily([FEED_B]), "register", *DELTA_COLUMNS) == [
        ("001", january(1, 23), 0, 0),
        ("001", january(2, 23), 50, 86400),
        ("002", january(1, 23), 0, 0),
        ("002", january(2, 23), 0, 0),
    ]


def test_daily_drops_exact_duplicates_but_keeps_resent_and_tied_readings(spark):
    readings = [
        *[reading_b(1, january(1, 23), 100)] * 2,
        reading_b(1, january(2, 23), 110),
        reading_b(1, january(2, 23), 110, ingest_watermark=january(5)),
        reading_b(1, january(3, 23), 125),
        reading_b(1, january(3, 23), 120),
    ]
    assert collect_sorted_rows(
        make_fact_source(spark, readings_b=readings).daily([FEED_B]), *DELTA_COLUMNS
    ) == [
        (january(1, 23), 0, 0),
        (january(2, 23), 0, 0),
        (january(2, 23), 10, 86400),
        (january(3, 23), 5, 0),
        (january(3, 23), 10, 86400),
    ]


def test_feed_links_respect_validity_ranges_and_divisions(spark):
    overrides = {
        1: ("meter_contracts", "utilitiesmoveoutdate", date(2024, 1, 31)),
        2: ("meter_contracts", "utilitiesmoveoutdate", date(2024, 1, 30)),
        3: ("installed_meters", "devicevalidityenddate", None),
        4: ("installed_meters", "registervalidityenddate", date(2023, 12, 31)),
        5: ("installations", "division", "SW"),
        6: ("installations", "division", None),
        7: ("locations", "functionallocation", "07"),
    }
    households = {household_id: household(household_id) for household_id in overrides}
    for household_id, (table, column, value) in overrides.items():
        households[household_id][table][0][column] = value
    links_df = get_feed_links(
        make_inputs(spark, **merge_tables(*households.values())), RUN_TIME.date()
    )
    assert collect_sorted_rows(links_df, "feed", "place_id") == [
        ("a", 1),
        ("a", 4),
        ("a", 5),
        ("a", 6),
        ("b", 1),
        ("b", 7),
    ]


@pytest.mark.parametrize("look_back", [0, 2])
def test_daily_rejects_non_negative_look_back(spark, look_back):
    with pytest.raises(ValueError, match="negative"):
        make_fact_source(spark).daily([FEED_A], look_back)
