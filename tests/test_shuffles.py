"""Test how often readings and facts are shuffled, and into how many partitions."""

import re

import pytest

from meterworks.models.load_shapes import compute_load_shapes
from meterworks.operators import consumption, outages, reconciliation, usage
from meterworks.operators.readings import (
    to_deduplicated_schema,
    merge_settled,
    get_reading_steps,
    filter_valid_readings,
)
from meterworks.operators.relations import BROADCAST_BYTES_CONF
from meterworks.operators.skew import HOT_KEY_ROWS_CONF, TASK_ROWS_CONF
from meterworks.plans.facts import FEED_A, FEED_B, FactSource, read_feed_readings
from meterworks.plans.loads import reload_hourly
from meterworks.streaming.readings import _deduplicate_by_meter
from tests.compare import get_query_plan, collect_sorted_rows, stored_plans
from tests.tables import (
    RUN_TIME,
    fact_row,
    make_facts_df,
    household,
    make_inputs,
    january,
    merge_tables,
    reading_a,
    reading_b,
)


@pytest.mark.usefixtures("as_if_large")
def test_multi_day_upsert_matches_facts_with_broadcast_join(spark, warehouse):
    spark.conf.set(BROADCAST_BYTES_CONF, "1000")
    table, days = warehouse.reads_hourly, (-62, 1, 2)
    existing_df, updates_df = (
        make_facts_df(
            spark, [fact_row(n, january(day), amount) for n in (1, 2) for day in days]
        )
        for amount in (1, 2)
    )
    table.load(["a"], existing_df)
    affected_df = make_facts_df(
        spark, [fact_row(1, january(day), 0) for day in range(-62, 2)]
    )
    meter_days_df = affected_df.selectExpr(
        "feed", "headend_meter_id", "to_date(reading_datetime) AS reading_date"
    )
    with stored_plans(spark) as plans:
        table.upsert(
            {("a", january(day).date()) for day in range(-62, 3)},
            meter_days_df,
            updates_df,
        )
    assert "BroadcastHashJoin" in "".join(plans) and "SortMergeJoin" not in "".join(
        plans
    )
    stored_rows = collect_sorted_rows(
        table.read(), "headend_meter_id", "reading_datetime", "consumption"
    )
    assert [amount for *_, amount in stored_rows] == [2, 2, 1, 1, 1, 1]


@pytest.fixture
def source(spark):
    """Return a fact source of three meters with 1,000 hourly readings each."""
    rows = [
        reading_b(n, january(-20, hour), hour)
        for n in (1, 2, 3)
        for hour in range(1000)
    ]
    return FactSource(
        make_inputs(spark, **merge_tables(*map(household, (1, 2, 3))), readings_b=rows),
        RUN_TIME,
    )


@pytest.fixture
def small_tasks(spark):
    spark.conf.set(TASK_ROWS_CONF, "100")
    spark.conf.set(HOT_KEY_ROWS_CONF, "2000")
    yield
    spark.conf.unset(TASK_ROWS_CONF)
    spark.conf.unset(HOT_KEY_ROWS_CONF)


def shuffle_partition_counts(df):
    """Return the partition count of each hash shuffle in the query plan."""
    return [
        int(num_partitions)
        for num_partitions in re.findall(
            r"Arguments: hashpartitioning\(.*, (\d+)\), ", get_query_plan(df)
        )
    ]


@pytest.mark.usefixtures("small_tasks")
def test_unpurged_facts_scale_partitions_with_input_size(source):
    facts_df = source.unpurged_hourly([FEED_B])
    assert max(shuffle_partition_counts(facts_df)) >= 15
    assert facts_df.count() == 3000


@pytest.fixture
def hourly(spark):
    """Return one day of constant hourly consumption for one meter, duplicated across two registers."""
    return make_facts_df(
        spark,
        [
            fact_row(1, january(1, hour), 9, register=register)
            for hour in range(1, 25)
            for register in "12"
        ],
    )


@pytest.mark.usefixtures("small_tasks")
def test_hourly_facts_avoid_explode_and_scale_partitions_with_input_size(source):
    facts_df = source.hourly([FEED_B])
    assert "Generate" not in get_query_plan(facts_df)
    assert min(shuffle_partition_counts(facts_df)) >= 15
    assert facts_df.count() == 2997


@pytest.mark.usefixtures("as_if_large")
def test_hourly_facts_are_preserved_for_hot_key(spark):
    rows = [
        reading_b(1, january(1, hour), 1000 * hour + value)
        for hour in range(3)
        for value in range(200)
    ]
    source = FactSource(make_inputs(spark, **household(1), readings_b=rows), RUN_TIME)
    assert collect_sorted_rows(
        source.hourly([FEED_B]), "reading_value", "consumption"
    ) == [(1000, 801), (2000, 801)]


@pytest.mark.usefixtures("small_tasks")
def test_streaming_deduplication_sorts_only_after_shuffle(source):
    readings_df = to_deduplicated_schema(
        filter_valid_readings(read_feed_readings(source.inputs), RUN_TIME)
    )
    deduplicated_df = _deduplicate_by_meter(readings_df)
    assert (
        re.findall(r"\(\d+\) (Exchange|Sort)\b", get_query_plan(deduplicated_df))[0]
        == "Exchange"
    )
    assert collect_sorted_rows(deduplicated_df) == collect_sorted_rows(
        merge_settled(readings_df)
    )


def test_diff_facts_partitions_by_meter_location_and_date(hourly):
    changes_df = reconciliation.diff_facts(hourly.filter("register = '1'"), hourly)
    assert re.search(
        r"hashpartitioning\(headend_meter_id#\d+, functionallocation#\d+, reading_date#",
        get_query_plan(changes_df),
    )
    assert collect_sorted_rows(changes_df, "rows_removed", "rows_added") == [
        (0, 1),
        (0, 23),
    ]


@pytest.mark.usefixtures("as_if_large")
def test_daily_reconciliation_shuffles_hourly_facts_once(spark, hourly):
    daily_df = make_facts_df(spark, [fact_row(1, january(2), 200, seconds=86400)])
    differences_df = reconciliation.reconcile_hourly_with_daily(hourly, daily_df)
    assert len(shuffle_partition_counts(differences_df)) == 4
    assert collect_sorted_rows(differences_df, "hourly_readings", "difference") == [
        (24, -16)
    ]


def test_double_counted_usage_shuffles_facts_once(hourly):
    double_counted_df = reconciliation.find_double_counted_usage(hourly)
    assert len(shuffle_partition_counts(double_counted_df)) == 1
    assert collect_sorted_rows(double_counted_df, "readings", "fact_rows") == [(24, 48)]


def test_load_shapes_shuffle_facts_once(hourly):
    shapes_df = compute_load_shapes(hourly)
    assert len(shuffle_partition_counts(shapes_df)) == 1
    assert shapes_df.first().shape == pytest.approx([1 / 24] * 24)


def test_outages_sort_readings_once_and_ignore_out_of_service_meters(spark):
    reported_hours = {
        1: [0, 1, 2, 6],
        2: [0, 1, 2, 6],
        3: range(7),
        4: [0, 1, 2],
        5: [6, 7],
        6: [1, 2, 171],
    }
    rows = [
        reading_b(number, january(1, hour), hour)
        for number, hours in reported_hours.items()
        for hour in hours
    ]
    routes_df = spark.range(1, 7).selectExpr(
        "string(id) AS meter_id", "'R1' AS meter_reading_unit"
    )
    with stored_plans(spark) as plans:
        outages_df = outages.detect_route_outages(
            get_reading_steps(
                read_feed_readings(make_inputs(spark, readings_b=rows)), RUN_TIME
            ),
            routes_df,
        )
    assert (
        sum("reading_datetime" in plan for plan in [*plans, get_query_plan(outages_df)])
        == 1
    )
    assert collect_sorted_rows(outages_df) == [
        ("b", "R1", january(1, 3), january(1, 5), 2, 6, 2)
    ]


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("method", ["hourly", "unpurged_hourly"])
def test_large_link_table_joins_on_meter_id_and_matches_broadcast_result(spark, method):
    rows = [
        reading_b(1 + hour // 2 % 3, january(1, hour), hour, meter_id=meter_id)
        for meter_id, num_hours in (("1", 9), ("2", 3), (None, 9), ("0", 400))
        for hour in [*range(num_hours), 1]
    ]
    inputs = make_inputs(
        spark,
        **merge_tables(household(1), household(1, "002"), household(2)),
        readings_b=rows
    )
    facts_df = getattr(FactSource(inputs, RUN_TIME), method)()
    assert re.search(r"Left keys \[1]: \[meter_id#", get_query_plan(facts_df))
    spark.conf.unset(BROADCAST_BYTES_CONF)
    assert (
        collect_sorted_rows(facts_df)
        == collect_sorted_rows(getattr(FactSource(inputs, RUN_TIME), method)())
        != []
    )


def test_load_profiles_shuffle_facts_once(hourly):
    profiles_df = usage.compute_load_profiles(hourly)
    assert len(shuffle_partition_counts(profiles_df)) == 1
    assert (
        collect_sorted_rows(profiles_df, "hours", "median_consumption")
        == [(1, 18.0)] * 24
    )


def count_delta_shuffles_by_location(plan):
    """Count the shuffles of readings or deltas by ``place_id``. Hot and null meter IDs need one such shuffle."""
    shuffle_pattern = r"Exchange\nInput .*reading_datetime#.*\nArguments: hashpartitioning\((feed#\d+, )?place_id#"
    return len(re.findall(shuffle_pattern, plan))


def assert_links_joined_by_meter(plan):
    assert re.search(r"Left keys \[1]: \[meter_id#", plan)
    assert count_delta_shuffles_by_location(plan) <= 1


@pytest.fixture
def many_links(spark, small_tasks):
    spark.conf.set(BROADCAST_BYTES_CONF, "0")
    yield
    spark.conf.unset(BROADCAST_BYTES_CONF)


@pytest.mark.usefixtures("many_links")
def test_load_shapes_join_large_link_table_on_meter_id(source):
    shapes_df = compute_load_shapes(source.hourly([FEED_B]))
    assert_links_joined_by_meter(get_query_plan(shapes_df))
    assert [row.shape for row in shapes_df.collect()] == [
        pytest.approx([1 / 24] * 24)
    ] * 3


@pytest.mark.usefixtures("many_links")
def test_initial_load_and_reload_join_large_link_table_on_meter_id(spark, warehouse):
    for num_hours in (30, 40):
        rows = [reading_a(1, january(1, hour), hour) for hour in range(num_hours)]
        with stored_plans(spark) as plans:
            reload_hourly(
                FactSource(
                    make_inputs(spark, **household(1), readings_a=rows), RUN_TIME
                ),
                warehouse,
                FEED_A,
            )
        assert_links_joined_by_meter("".join(plans))
        assert collect_sorted_rows(warehouse.reads_hourly.read(), "consumption") == [
            (1,)
        ] * (num_hours - 1)


@pytest.mark.usefixtures("small_tasks")
def test_daily_closing_readings_use_bounded_partition_sizes(source):
    for closing_df in (
        consumption.get_closing_readings(read_feed_readings(source.inputs)),
        source.daily([FEED_B]),
    ):
        assert (
            re.findall(r"\(\d+\) (Exchange|Sort)\b", get_query_plan(closing_df))[0]
            == "Exchange"
        )
        assert min(shuffle_partition_counts(closing_df)) >= 15
        assert collect_sorted_rows(closing_df, "reading_value") == [
            (value,) for value in [*range(23, 1000, 24), 999] for _ in "123"
        ]


@pytest.mark.usefixtures("many_links")
def test_percentiles_join_large_link_table_on_meter_id(source):
    percentiles_df = usage.compute_hourly_percentiles(source.hourly([FEED_B]))
    assert_links_joined_by_meter(get_query_plan(percentiles_df))
    assert (
        collect_sorted_rows(percentiles_df, "fact_rows", "p50")
        == [(3 * 41, 1)] * 9 + [(3 * 42, 1)] * 15
    )


@pytest.fixture(params=["0", "1000000"], ids=["shuffled links", "broadcast links"])
def fresh_hourly(request, spark, small_tasks):
    """Yield hourly facts computed directly from readings.

    Covers a two-register meter, a single-register meter, a hot meter ID and a null meter ID.
    """
    spark.conf.set(BROADCAST_BYTES_CONF, request.param)
    rows = [
        reading_b(place_id, january(1, hour), 9 * hour, meter_id=meter_id)
        for meter_id, place_id, num_copies in (
            ("1", 1, 1),
            ("2", 2, 1),
            ("0", 1, 100),
            (None, 2, 1),
        )
        for hour in [*range(49)] * num_copies
    ]
    inputs = make_inputs(
        spark,
        **merge_tables(household(1), household(1, "002"), household(2)),
        readings_b=rows
    )
    yield FactSource(inputs, RUN_TIME).hourly()
    spark.conf.unset(BROADCAST_BYTES_CONF)


def test_load_shapes_reuse_fact_partitioning(fresh_hourly):
    shapes_df = compute_load_shapes(fresh_hourly)
    assert shuffle_partition_counts(shapes_df) == shuffle_partition_counts(fresh_hourly)
    actual = sorted((row.headend_meter_id, row.shape) for row in shapes_df.collect())
    assert actual == [(meter_id, pytest.approx([1 / 24] * 24)) for meter_id in "012"]


def test_deduplicate_meter_intervals_removes_only_identical_measurements(spark):
    measurements = [
        (None, None),
        (None, 1),
        (january(1), None),
        (january(1), 1),
        (january(1), 2),
        (january(2), 2),
    ]
    rows = [
        fact_row(1, timestamp, amount, feed=feed)
        for timestamp, amount in measurements
        for feed in "aab"
    ]
    intervals_df = usage.deduplicate_meter_intervals(make_facts_df(spark, rows))
    assert collect_sorted_rows(intervals_df) == [
        (feed, "1", timestamp, amount)
        for feed in "ab"
        for timestamp, amount in measurements
    ]


@pytest.mark.usefixtures("many_links")
def test_small_splits_are_coalesced_before_aggregating_meter_locations(source):
    facts_df = source.hourly([FEED_B])
    plan_nodes = re.findall(
        r"^\(\d+\) (\w+)", get_query_plan(facts_df), flags=re.MULTILINE
    )
    assert "Coalesce HashAggregate Exchange" in " ".join(plan_nodes)
    assert facts_df.count() == 2997
