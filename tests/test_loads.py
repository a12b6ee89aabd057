"""Tests for loading, reloading, repairing and purging warehouse tables, including crash recovery."""

import re
from datetime import date, datetime
from functools import partial
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from meterworks.plans import loads
from meterworks.plans.facts import FEED_A, FEED_B, FEEDS, FactSource
from meterworks.sinks.tables import PartitionedTable
from meterworks.sinks.warehouse import Warehouse
from meterworks.sources.inputs import Inputs
from tests.compare import collect_sorted_rows, stored_plans
from tests.tables import (
    RUN_TIME,
    fact_row,
    make_facts_df,
    household,
    make_inputs,
    january,
    reading_a,
    reading_b,
    write_tables,
)

parametrize_feeds = pytest.mark.parametrize("feed", FEEDS, ids=lambda feed: feed.name)


class SimulatedCrash(Exception):
    """Raised to simulate a killed process."""


def make_fact_source(spark, hours, run_time=RUN_TIME):
    """Build a source with one meter in both feeds, consuming 10 per hour and read at hour offsets from 25 January."""
    readings = {
        "readings_a": [reading_a(1, january(25, hour), 10 * hour) for hour in hours],
        "readings_b": [reading_b(1, january(25, hour), 10 * hour) for hour in hours],
    }
    return FactSource(make_inputs(spark, **household(1), **readings), run_time)


def get_data_files(table):
    return {Path(urlparse(uri).path) for uri in table.read().inputFiles()}


def crash_during_partition_swap(monkeypatch, job):
    """Run `job` and simulate a crash in its next write, leaving the earliest partition deleted but not replaced."""
    original_replace = PartitionedTable.replace_partitions

    def replace_and_crash(table, rows, outdated=()):
        table.drop_partitions([min(original_replace(table, rows).partitions)])
        raise SimulatedCrash

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(PartitionedTable, "replace_partitions", replace_and_crash)
        job()


def test_hourly_load_is_idempotent_and_writes_sorted_files(spark, warehouse, messy_dir):
    source = FactSource(Inputs.from_folder(spark, messy_dir), RUN_TIME)
    written_counts = [loads.load_hourly(source, warehouse, [FEED_B]) for _ in range(2)]
    assert written_counts == [warehouse.reads_hourly.read().count()] * 2
    sort_keys = [
        (column, "ascending")
        for column in ("headend_meter_id", "reading_datetime", "register")
    ]
    for path in get_data_files(warehouse.reads_hourly):
        parquet_table = pq.ParquetFile(path).read([column for column, _ in sort_keys])
        assert parquet_table == parquet_table.sort_by(
            sort_keys, null_placement="at_start"
        )


@parametrize_feeds
def test_hourly_reload_matches_full_load_and_preserves_other_partitions(
    spark, warehouse, feed
):
    loads.load_hourly(make_fact_source(spark, range(30)), warehouse)
    loads.load_hourly(make_fact_source(spark, range(30)), warehouse, [feed])
    files_before = get_data_files(warehouse.reads_hourly)
    full_source = make_fact_source(spark, range(60))
    assert loads.reload_hourly(full_source, warehouse, feed) == 35
    assert loads.reload_hourly(full_source, warehouse, feed) == 11
    expected_df = (
        full_source.hourly([feed])
        if feed.purges
        else full_source.unpurged_hourly([feed])
    )
    assert collect_sorted_rows(
        warehouse.reads_hourly.read(feed.name)
    ) == collect_sorted_rows(expected_df)
    replaced_partitions = {
        path.parent.parts[-2:]
        for path in files_before - get_data_files(warehouse.reads_hourly)
    }
    assert replaced_partitions == {(f"feed={feed.name}", "reading_date=2024-01-26")}


def test_first_incremental_delta_uses_previous_reading_of_any_age(spark):
    facts_df = make_fact_source(spark, [-2000, -1000, 30]).unpurged_hourly(
        [FEED_B], after=january(26)
    )
    assert collect_sorted_rows(facts_df, "consumption", "read_interval") == [
        (10300, 1030 * 3600)
    ]


def test_empty_load_does_not_delete_or_purge(spark, warehouse):
    populated_source = make_fact_source(spark, range(100, 130))
    empty_source = make_fact_source(spark, [])
    loads.load_hourly(populated_source, warehouse, purge=False)
    loads.backfill_daily(populated_source, warehouse, purge=False)
    files_before = get_data_files(warehouse.reads_hourly) | get_data_files(
        warehouse.reads_daily
    )
    assert loads.load_hourly(empty_source, warehouse, [FEED_A]) == 0
    assert loads.reload_hourly(empty_source, warehouse, FEED_A) == 0
    assert loads.load_daily(empty_source, warehouse, FEED_A, -2) == 0
    assert loads.reload_daily(empty_source, warehouse, FEED_A, -2) == 0
    assert (
        get_data_files(warehouse.reads_hourly) | get_data_files(warehouse.reads_daily)
        == files_before
    )


def test_feed_a_load_purges_both_tables_and_both_feeds(spark, warehouse):
    source = make_fact_source(spark, range(50))
    loads.load_hourly(source, warehouse, [FEED_B])
    loads.load_daily(source, warehouse, FEED_B, -62)
    assert collect_sorted_rows(warehouse.reads_daily.read("b"), "read_interval") == [
        (0,),
        (7200,),
        (86400,),
    ]
    loads.load_hourly(source, warehouse, [FEED_A])
    assert collect_sorted_rows(warehouse.reads_daily.read("b"), "read_interval") == [
        (86400,)
    ]
    assert set(
        collect_sorted_rows(warehouse.reads_hourly.read("b"), "read_interval")
    ) == {(3600,)}


@parametrize_feeds
def test_daily_updates_are_idempotent_and_match_backfill(spark, warehouse, feed):
    for run_day in (28, 29):
        source = make_fact_source(
            spark, range((run_day - 25) * 24 + 1), run_time=january(run_day)
        )
        expected = collect_sorted_rows(source.daily([feed], look_back=26 - run_day))
        for _ in range(2):
            loads.update_daily(source, warehouse, feed, look_back=-2)
            assert collect_sorted_rows(warehouse.reads_daily.read()) == expected


def test_daily_reload_drops_partition_emptied_by_late_closing_reading(spark, warehouse):
    loads.load_daily(
        make_fact_source(spark, [70, 94, 118, 142]), warehouse, FEED_A, -62
    )
    loads.reload_daily(
        make_fact_source(spark, [70, 94, 118, 142, 143]), warehouse, FEED_A, -2
    )
    assert warehouse.reads_daily.feed_days() == {
        ("a", date(2024, 1, 28)),
        ("a", date(2024, 1, 29)),
    }


def test_repair_ingests_late_readings_and_preserves_other_partitions(spark, warehouse):
    loads.load_hourly(
        make_fact_source(spark, set(range(60)) - {5}), warehouse, [FEED_B]
    )
    files_before = get_data_files(warehouse.reads_hourly)
    full_source = make_fact_source(spark, range(60))
    assert collect_sorted_rows(loads.repair_hourly(full_source, warehouse, FEED_B)) == [
        ("1", date(2024, 1, 25), 1, 2, 0)
    ]
    assert collect_sorted_rows(warehouse.reads_hourly.read()) == collect_sorted_rows(
        full_source.unpurged_hourly([FEED_B])
    )
    assert len(files_before - get_data_files(warehouse.reads_hourly)) == 1
    assert loads.repair_hourly(full_source, warehouse, FEED_B).isEmpty()


@pytest.fixture
def unpurged(spark, warehouse):
    rows = [
        fact_row(1, datetime(2022, 11, 30, 23), 1),
        fact_row(1, datetime(2022, 12, 1), 2),
        fact_row(1, january(1, 1), 3),
        fact_row(1, january(1, 3), 4, seconds=7200),
        fact_row(1, january(2), 5, seconds=0),
    ]
    warehouse.reads_hourly.load(["a"], make_facts_df(spark, rows))
    return warehouse


def test_purge_reports_row_outcomes_and_drops_empty_partitions(unpurged):
    report_df = loads.purge_tables(unpurged, RUN_TIME)
    expected_outcomes = ["expired", "kept", "kept", "irregular", "irregular"]
    assert collect_sorted_rows(report_df, "consumption", "outcome") == list(
        enumerate(expected_outcomes, start=1)
    )
    (feed_dir,) = {path.parent.parent for path in get_data_files(unpurged.reads_hourly)}
    assert {path.name for path in feed_dir.iterdir()} == {
        "reading_date=2022-12-01",
        "reading_date=2024-01-01",
    }
    assert collect_sorted_rows(
        loads.purge_tables(unpurged, RUN_TIME), "consumption", "outcome"
    ) == [(2, "kept"), (3, "kept")]


def test_purge_recovers_from_crash_without_data_loss(spark, unpurged, monkeypatch):
    crash_during_partition_swap(
        monkeypatch, lambda: loads.purge_tables(unpurged, RUN_TIME)
    )
    reopened_warehouse = Warehouse(spark, unpurged.database)
    loads.purge_tables(reopened_warehouse, RUN_TIME)
    assert collect_sorted_rows(
        reopened_warehouse.reads_hourly.read(), "consumption"
    ) == [(2,), (3,)]


@pytest.mark.parametrize("loaded_before", [0, 30], ids=["first load", "reload"])
def test_hourly_load_can_be_retried_after_crash(
    spark, warehouse, monkeypatch, loaded_before
):
    loads.reload_hourly(
        make_fact_source(spark, range(loaded_before)), warehouse, FEED_B
    )
    full_source = make_fact_source(spark, range(60))
    crash_during_partition_swap(
        monkeypatch, lambda: loads.reload_hourly(full_source, warehouse, FEED_B)
    )
    reopened_warehouse = Warehouse(spark, warehouse.database)
    loads.reload_hourly(full_source, reopened_warehouse, FEED_B)
    assert collect_sorted_rows(
        reopened_warehouse.reads_hourly.read()
    ) == collect_sorted_rows(full_source.unpurged_hourly([FEED_B]))


def test_daily_history_continues_after_first_day_is_purged(spark, warehouse):
    for run_day in (28, 29):
        source = make_fact_source(
            spark, range((run_day - 25) * 24), run_time=january(run_day)
        )
        loads.update_daily(source, warehouse, FEED_B, look_back=-2)
        loads.purge_tables(warehouse, january(run_day))
    assert collect_sorted_rows(warehouse.reads_daily.read(), "reading_datetime") == [
        (january(27, 23),),
        (january(28, 23),),
    ]


def test_initial_daily_load_rerun_drops_partition_emptied_by_late_reading(
    spark, warehouse
):
    assert loads.update_daily(make_fact_source(spark, []), warehouse, FEED_A, -70) == 0
    assert warehouse.reads_daily.history_start("a") is None
    for hours in ([70, 94, 118, 142], [70, 94, 118, 142, 143]):
        loads.update_daily(make_fact_source(spark, hours), warehouse, FEED_A, -62)
    assert warehouse.reads_daily.feed_days() == {
        ("a", date(2024, 1, 28)),
        ("a", date(2024, 1, 29)),
    }


@pytest.mark.parametrize(
    "load", [loads.reload_hourly, partial(loads.update_daily, look_back=-2)]
)
def test_feed_a_load_purges_even_when_all_rows_are_irregular(spark, unpurged, load):
    assert load(make_fact_source(spark, [130]), unpurged, FEED_A) == 0
    assert collect_sorted_rows(unpurged.reads_hourly.read(), "consumption") == [
        (2,),
        (3,),
    ]


def test_feed_b_reloads_use_late_arriving_previous_readings_without_full_scan(
    spark, warehouse, tmp_path_factory
):
    def run_nightly_load(day, readings):
        input_dir = write_tables(
            tmp_path_factory.mktemp("feed"), **household(1), readings_b=readings
        )
        source = FactSource(Inputs.from_folder(spark, input_dir), january(day))
        loads.reload_hourly(source, warehouse, FEED_B)
        loads.update_daily(source, warehouse, FEED_B, look_back=-2)

    def make_reading(meter_id, day, value, **overrides):
        return reading_b(1, january(day, 12), value, meter_id=meter_id, **overrides)

    initial_readings = [
        make_reading("steady", 19, 1),
        make_reading("back", -300, 10),
        make_reading("late", -300, 10),
        make_reading("unstamped", -300, 10),
    ]
    run_nightly_load(20, initial_readings)
    late_readings = [
        make_reading("late", -200, 40, ingest_watermark=january(25)),
        make_reading("unstamped", -100, 70, ingest_watermark=None),
    ]
    with stored_plans(spark) as plans:
        run_nightly_load(
            31,
            initial_readings
            + late_readings
            + [
                make_reading(meter_id, 30, 100)
                for meter_id in ("steady", "back", "late", "unstamped", "new")
            ],
        )
    for table in (warehouse.reads_hourly, warehouse.reads_daily):
        latest_rows = collect_sorted_rows(
            table.read("b", date(2024, 1, 30)), "headend_meter_id", "consumption"
        )
        assert latest_rows == [
            ("back", 90),
            ("late", 60),
            ("new", 0),
            ("steady", 99),
            ("unstamped", 30),
        ]
    pushed_filters = re.findall(
        r"readings_b.parquet]\nPushedFilters: (.*)", "".join(plans)
    )
    assert len(pushed_filters) == "".join(plans).count("readings_b.parquet") > 0
    assert all(
        re.search(r"GreaterThan\w*\(read_date_time", filters)
        for filters in pushed_filters
    )


@pytest.mark.parametrize("unlinked_days", [2, 12])
def test_daily_reload_looks_back_past_unlinked_closing_readings(
    spark, warehouse, unlinked_days
):
    unlinked_readings = [
        reading_b(1, january(2 + day), 20, account_id=0) for day in range(unlinked_days)
    ]
    readings = [
        reading_b(1, january(1), 10),
        *unlinked_readings,
        reading_b(1, january(30), 100),
    ]
    for _ in range(2):
        source = FactSource(
            make_inputs(spark, **household(1), readings_b=readings), RUN_TIME
        )
        loads.reload_daily(source, warehouse, FEED_B, -2)
        assert collect_sorted_rows(
            warehouse.reads_daily.read(), "consumption", "read_interval"
        ) == [(90, 29 * 86400)]
