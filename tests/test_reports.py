"""Test each report against hand-computed results, covering boundary values, nulls and duplicates."""

import math
from datetime import date
from decimal import Decimal

import pytest

from meterworks.queries import leaks, master_data, readings, usage
from meterworks.queries.common import Site
from tests.compare import collect_sorted_rows
from tests.tables import (
    OPEN_END_DATE,
    bill_row,
    fact_row,
    make_facts_df,
    household,
    make_inputs,
    january,
    merge_tables,
    reading_a,
    reading_b,
    schedule_rows,
)

AMI_ENDPOINT_TYPES = {"endpoint_types": [{"id": "20", "endpoint_group": "AMI"}]}
NO_BUSINESS_PARTNER = {"businesspartnernumber": None}


def day(number):
    return january(number).date()


def daily_fact_row(number, day_num, consumption, **overrides):
    return fact_row(number, january(day_num), consumption, 86400, **overrides)


def override_table_values(tables, table_name, **values):
    """Return a copy of the master data with the given column values overridden in one table."""
    return tables | {table_name: [row | values for row in tables[table_name]]}


def contract_row(number, account, move_in_date, move_out_date):
    (contract,) = household(number, account=account)["meter_contracts"]
    return contract | {
        "utilitiesmoveindate": move_in_date,
        "utilitiesmoveoutdate": move_out_date,
    }


@pytest.fixture
def report(spark, warehouse):
    def run_report(query, *master_tables, hourly=(), daily=(), **tables):
        for table, rows in (
            (warehouse.reads_hourly, hourly),
            (warehouse.reads_daily, daily),
        ):
            if rows:
                table.load(["a", "b"], make_facts_df(spark, rows))
        return collect_sorted_rows(
            query(
                spark,
                Site(
                    make_inputs(spark, **merge_tables(*master_tables, tables)),
                    warehouse,
                ),
            )
        )

    return run_report


def baseline_bills(*numbers):
    """Build input tables with bills of 1,000 and 3,000 gallons, 20 days apart, for each household.

    The resulting baseline has mean 2,000, standard deviation 1,000, threshold 4,500 and 200 gallons per day.
    """
    bills = [
        bill_row(number, january(day_num), gallons)
        for number in numbers
        for day_num, gallons in ((-29, 1000), (-9, 3000))
    ]
    return merge_tables(
        *map(household, numbers),
        AMI_ENDPOINT_TYPES,
        {"billing_reads": bills, "read_schedule": schedule_rows("R1", day(35))},
    )


def test_leak_threshold_sweep(report):
    hourly_rows = [
        fact_row(1, january(30, hour), 5, **NO_BUSINESS_PARTNER)
        for hour in range(13, 19)
    ] * 2 + [fact_row(1, january(30), 1, **NO_BUSINESS_PARTNER)]
    assert report(leaks.leak_threshold_sweep, hourly=hourly_rows) == [
        (
            window_hours,
            threshold,
            1,
            threshold < min_consumption,
            threshold < min_consumption and window_hours > 12,
        )
        for window_hours, min_consumption in ((12, 5), (24, 5), (48, 1), (72, 1))
        for threshold in (0, 1, 2, 5, 10)
    ]


def test_leak_alert_backfill(report):
    samples = [(2, 6), (2, 6), (2.5, 7), (3.5, 9), (4, 5), (4.5, 8), (31.5, 9)]
    assert report(
        leaks.leak_alert_backfill,
        hourly=[
            fact_row(1, january(day_num), consumption, **NO_BUSINESS_PARTNER)
            for day_num, consumption in samples
        ],
    ) == [
        (day(2), None, 1, 2, 6, True),
        (day(3), None, 1, 1, 7, False),
        (day(5), None, 1, 1, 8, True),
    ]


def test_feed_disagreement(report):
    feed_a_rows = [
        reading_a(1, january(day_num), value)
        for day_num, value in ((1, 5), (1, 5), (1.5, 9), (1.75, 9), (2, 9), (3, 9))
    ]
    feed_b_rows = [
        reading_b(1, january(day_num), value)
        for day_num, value in ((1, 5), (1.5, 12), (1.75, None), (2.5, 9))
    ]
    assert report(
        readings.feed_disagreement, readings_a=feed_a_rows, readings_b=feed_b_rows
    ) == [
        ("1", day(1), 2, 1, 0, 1, 3),
        ("1", day(2), 0, 1, 1, 0, None),
    ]


def test_silent_meters(report):
    feed_a_rows = [
        reading_a(1, january(29), 1),
        reading_a(1, january(30), None),
        reading_a(1, january(32), 1),
    ]
    master_tables = [
        *map(household, (1, 1, 2, 3)),
        override_table_values(household(1), "meters", district=None),
        AMI_ENDPOINT_TYPES,
    ]
    assert report(
        readings.silent_meters,
        *master_tables,
        readings_a=feed_a_rows,
        readings_b=[reading_b(2, january(29.01), 1)],
    ) == [
        ("1", "CA0520", january(29), 48),
        ("3", "CA0520", None, None),
    ]


def test_read_completeness(report):
    feed_rows = [reading_a(1, january(28, hour), 1) for hour in range(24)] + [
        reading_a(3, january(31), 1)
    ]
    feed_rows += [
        reading_a(2, january(29, hour), 1 if hour else None) for hour in range(24)
    ] * 2
    assert report(readings.read_completeness, readings_a=feed_rows) == [
        ("a", day(28), 1, 1, 1, 1),
        ("a", day(29), 2, 1, 0, 0.5),
        ("a", day(30), 2, 0, 0, 0),
    ]


def test_dominant_meter_ids(report):
    feed_rows = [reading_a(number, None, 1) for number in (*range(196), 0)] + [
        reading_a(0, None, 1, meter_id=None)
    ] * 3
    assert report(
        readings.dominant_meter_ids,
        readings_a=feed_rows,
        readings_b=[reading_b(7, None, 1)],
    ) == [
        ("a", None, 3, 200),
        ("b", "7", 1, 1),
    ]


def test_unattributed_readings(report):
    master_tables = [
        override_table_values(
            household(1), "meter_contracts", utilitiesmoveoutdate=day(31)
        ),
        override_table_values(household(3), "installations", division=None),
        override_table_values(
            household(4), "installed_meters", devicevalidityenddate=day(30)
        ),
        override_table_values(
            household(5), "meter_contracts", utilitiesmoveoutdate=day(30)
        ),
    ]
    feed_rows = [
        reading_b(number, january(day_num), 1)
        for number in range(1, 6)
        for day_num in (1, 1, 2)
    ]
    reasons = [
        "unknown_place",
        "excluded_division",
        "no_valid_device",
        "no_valid_contract",
    ]
    feed_rows.append(reading_b(1, None, 1, account_id=None))
    assert report(
        master_data.unattributed_readings, *master_tables, readings_b=feed_rows
    ) == [
        ("b", None, "no_place", 1, None, None),
        *(
            ("b", place_id, reason, 3, january(1), january(2))
            for place_id, reason in enumerate(reasons, start=2)
        ),
    ]


def test_double_counted_usage(report):
    hourly_rows = [
        *[fact_row(1, january(1), 10)] * 2,
        fact_row(1, january(1), 10, **NO_BUSINESS_PARTNER),
        fact_row(1, january(1), 11),
    ]
    hourly_rows += [
        *[fact_row(1, january(2), -3)] * 2,
        fact_row(1, january(1), 10, feed="b"),
    ]
    assert report(master_data.double_counted_usage, hourly=hourly_rows) == [
        ("a", "1", 2, 5, 2, 7, 24)
    ]


def test_attribution_changes(report):
    contracts = [
        contract_row(1, 7, day(-99), day(0)),
        *[contract_row(1, 8, day(31), OPEN_END_DATE)] * 2,
        contract_row(1, 9, day(1), day(30)),
    ]
    contracts += [
        contract_row(1, 5, day(-99), OPEN_END_DATE) | NO_BUSINESS_PARTNER,
        contract_row(1, 6, day(9), None),
    ]
    assert report(
        master_data.attribution_changes, household(1), meter_contracts=contracts
    ) == [
        (feed, "1", f"{1:018}", "001", f"P{account}", f"{account:012}", change)
        for feed in "ab"
        for account, change in ((7, "removed"), (8, "added"))
    ]


def test_occupancy_overlaps(report):
    contracts = [
        contract_row(1, 1, day(1), day(10)),
        *[contract_row(1, 2, day(10), OPEN_END_DATE)] * 2,
        contract_row(1, 3, day(11), OPEN_END_DATE),
    ]
    contracts += [
        contract_row(1, 4, day(1), None),
        contract_row(0, 1, day(1), OPEN_END_DATE),
        contract_row(0, 2, day(1), OPEN_END_DATE),
    ]
    assert report(master_data.occupancy_overlaps, meter_contracts=contracts) == [
        (f"{1:018}", "001", f"{1:012}", f"{2:012}", day(10), day(10), False),
        (f"{1:018}", "001", f"{2:012}", f"{3:012}", day(11), OPEN_END_DATE, True),
    ]


def test_account_key_mismatches(report):
    null_partner = override_table_values(
        override_table_values(household(1), "meters", business_partner_number=None),
        "meter_contracts",
        **NO_BUSINESS_PARTNER,
    )
    pending = override_table_values(
        household(2),
        "meter_contracts",
        contractaccount="PENDING",
        utilitiesmoveoutdate=day(31),
    )
    moved_out = override_table_values(
        household(3), "meter_contracts", utilitiesmoveoutdate=day(30)
    )
    assert report(
        master_data.account_key_mismatches, null_partner, pending, pending, moved_out
    ) == [
        ("2", "P2", "0", "contracts", True),
        ("2", "P2", "2", "billing", True),
        ("3", "P3", "3", "billing", False),
    ]


def test_occupant_usage(report):
    contracts = [
        *[contract_row(1, 9, day(1), day(3))] * 2,
        contract_row(1, 2, day(3), day(4)),
        contract_row(1, 3, day(5), None),
    ]
    feed_rows = [
        reading_a(1, january(day_num), value)
        for day_num, value in ((1, 0), (2, 10), (3, 30), (4.5, 25), (5, 65))
    ]
    assert report(
        master_data.occupant_usage, meter_contracts=contracts, readings_a=feed_rows * 2
    ) == [
        ("a", "1", None, None, 40, 1, january(5), january(5)),
        ("a", "1", "P2", f"{2:012}", 15, 2, january(3), january(4.5)),
        ("a", "1", "P9", f"{9:012}", 10, 1, january(2), january(2)),
    ]


def test_vacant_usage(report):
    contracts = [
        *[contract_row(1, 1, day(3), day(4))] * 2,
        contract_row(1, 2, day(8), OPEN_END_DATE),
        contract_row(1, 3, day(5), None),
    ]
    samples = (
        (1, 0),
        (2, 100),
        (4.9, 200),
        (5, 203),
        (5.5, 207),
        (6, 1),
        (7, 1),
        (8, 100),
    )
    feed_rows = [reading_a(1, january(day_num), value) for day_num, value in samples]
    assert report(
        master_data.vacant_usage, meter_contracts=contracts, readings_a=feed_rows
    ) == [("a", "1", day(4), 7, 1, january(5.5))]


def test_account_monthly_usage(report):
    daily_rows = [
        daily_fact_row(1, day_num, gallons, **NO_BUSINESS_PARTNER)
        for day_num, gallons in ((0, 50), (1, 4), (1, 4), (2, 8), (3, -1))
    ]
    assert report(
        usage.account_monthly_usage,
        daily=[*daily_rows, daily_fact_row(2, -31, 1), daily_fact_row(2, 1, 2)],
    ) == [
        (None, 1, date(2023, 12, 1), 50, 1, day(0), 50, None),
        (None, 1, day(1), 15, 3, day(1), 8, -35),
        ("P2", 2, date(2023, 11, 1), 1, 1, day(-31), 1, None),
        ("P2", 2, day(1), 2, 1, day(1), 2, None),
    ]


def test_district_daily_demand(report):
    samples = ((1, 1, 1), (1, 4, 3), (1, 4.5, 3), (2, 5, 6), (3, 2, -1))
    hourly_rows = [
        fact_row(number, january(1, hour), consumption)
        for number, hour, consumption in samples
    ]
    hourly_rows.append(
        fact_row(
            1, january(1, 9), 0, regionalstructuregrouping=None, headend_meter_id=None
        )
    )
    assert report(usage.district_daily_demand, hourly=hourly_rows) == [
        (None, day(1), 0, 0, 9, 0, None),
        ("CA0520", day(1), 13, 2, 4, 6, 6),
    ]


def test_top_consumers(report):
    daily_rows = [
        daily_fact_row(number, 2, 10 if number < 20 else 4) for number in range(11, 22)
    ]
    daily_rows += [
        *[daily_fact_row(22, 2, 1)] * 2,
        daily_fact_row(23, 1, 99),
        daily_fact_row(24, 2, -5),
        daily_fact_row(25, 2, 99, **NO_BUSINESS_PARTNER),
    ]
    assert report(usage.top_consumers, daily=daily_rows) == [
        *(("CA0520", f"P{number}", 10, 1, 1, 0.1) for number in range(11, 20)),
        *(("CA0520", f"P{number}", 4, 1, 10, 0.04) for number in (20, 21)),
    ]


def test_load_profiles(report):
    samples = [(1, 1), (1, 1), (2, 0), (3, 4), (4, -9), (5, 30), (6, 7)]
    assert report(
        usage.load_profiles,
        hourly=[
            fact_row(1, january(day_num, 23), consumption, **NO_BUSINESS_PARTNER)
            for day_num, consumption in samples
        ],
    ) == [
        (None, 1, False, 23, 4, 9, 3),
        (None, 1, True, 23, 1, 7, 7),
    ]


def test_standardized_usage(report):
    hourly_rows = [
        *[fact_row(1, january(1, 16), 10, unit_of_measure=" cf", timezone="PST")] * 2,
        fact_row(1, january(2), -1, feed="b", unit_of_measure="", timezone="GMT"),
        fact_row(1, january(1, 18.99), 2, unit_of_measure="gal", timezone="est "),
        fact_row(1, january(1), 99),
    ]
    assert report(usage.standardized_usage, hourly=hourly_rows) == [
        ("P1", 1, None, None, 1, 1),
        ("P1", 1, day(1), 2, 1, 0),
        ("P1", 1, day(2), Decimal("148.6104"), 3, 0),
    ]


def test_hourly_daily_reconciliation(report):
    hourly_rows = [
        fact_row(1, january(day_num), consumption)
        for day_num, consumption in ((1, 99), (1.5, 4), (1.5, 4), (2, 6), (2.5, 10))
    ]
    daily_rows = [
        *[daily_fact_row(1, 2, 10.13)] * 2,
        daily_fact_row(1, 3, 10.12),
        daily_fact_row(1, 9, 5),
    ]
    null_meter_id = {"headend_meter_id": None}
    actual = report(
        usage.hourly_daily_reconciliation,
        hourly=[*hourly_rows, fact_row(1, january(2), 1, **null_meter_id)],
        daily=[*daily_rows, daily_fact_row(1, 2, 9, **null_meter_id)],
    )
    assert actual == [("a", "1", january(2), Decimal("10.13"), 10, 2, Decimal("0.13"))]
