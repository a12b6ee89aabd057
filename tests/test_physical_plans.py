"""Tests for the physical plan properties that determine performance at scale."""

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from meterworks.operators.relations import BROADCAST_BYTES_CONF, aggregate_for_skew_join
from meterworks.plans.facts import FEED_A, FEED_B, FactSource
from meterworks.queries.readings import dominant_meter_ids
from meterworks.sources.inputs import Inputs
from tests.compare import get_query_plan, collect_sorted_rows
from tests.tables import RUN_TIME, household, make_inputs, january, reading_b


@pytest.fixture
def source(spark, messy_dir):
    return FactSource(Inputs.from_folder(spark, messy_dir), RUN_TIME)


def parse_operators(plan):
    return re.findall(r"^\(\d+\) (\w+)", plan, flags=re.MULTILINE)


def test_hourly_plan_scans_and_shuffles_once_with_pushdown_and_column_pruning(source):
    plan = get_query_plan(source.hourly([FEED_A], after=january(30)))
    assert parse_operators(plan).count("Exchange") == plan.count("readings_a") == 1
    assert "GreaterThan(reading_datetime,2024-01-29T22:59:59)" in plan
    assert "battery_voltage" not in plan


def test_feed_a_daily_plan_scans_once_and_aggregates_before_first_shuffle(source):
    plan = get_query_plan(source.daily([FEED_A]))
    assert parse_operators(plan).index("SortAggregate") < parse_operators(plan).index(
        "Exchange"
    )
    assert parse_operators(plan).count("Window") == plan.count("readings_a") == 1
    assert "battery_voltage" not in plan


def test_feed_b_daily_plan_applies_window_group_limit_before_first_of_two_shuffles(
    source,
):
    operators = parse_operators(get_query_plan(source.daily([FEED_B])))
    assert operators.index("WindowGroupLimit") < operators.index("Exchange")
    assert operators.count("Exchange") == 2


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("method", ["daily", "unpurged_hourly"])
def test_hot_meter_id_with_single_timestamp_is_spread_across_partitions(spark, method):
    # Broadcast the links so the facts stay in the partitions where they were sorted.
    spark.conf.unset(BROADCAST_BYTES_CONF)
    hot_key_readings = [
        reading_b(1, january(30), 7 * i, meter_id="00000000") for i in range(1000)
    ]
    other_readings = [
        reading_b(1, january(30), i, meter_id=str(i)) for i in range(2000)
    ]
    source = FactSource(
        make_inputs(
            spark, **household(1), readings_b=hot_key_readings + other_readings
        ),
        RUN_TIME,
    )
    facts_df = getattr(source, method)([FEED_B]).withColumn(
        "task", F.spark_partition_id()
    )
    partition_counts = Counter(
        partition_id
        for meter_id, partition_id in collect_sorted_rows(
            facts_df, "headend_meter_id", "task"
        )
        if meter_id == "00000000"
    )
    assert partition_counts.total() == 1000
    assert max(partition_counts.values()) < 550


@pytest.mark.usefixtures("as_if_large")
def test_links_above_size_threshold_are_not_broadcast(source):
    assert "BroadcastExchange" not in parse_operators(get_query_plan(source.hourly()))


def test_dominant_meter_ids_scans_each_feed_once(spark, messy_dir):
    dominant_df = dominant_meter_ids(spark, messy_dir)
    assert dominant_df.collect()
    final_plan = get_query_plan(dominant_df).split("== Initial Plan ==")[0]
    assert final_plan.count("Scan parquet") == 2


def test_table_read_prunes_partitions_by_feed_and_date(warehouse):
    plan = get_query_plan(warehouse.reads_hourly.read("a", first_day=RUN_TIME.date()))
    assert re.search(
        r"PartitionFilters: .*feed#\d+ = a.*reading_date#\d+ >= 2024-01-31", plan
    )


def test_skew_join_optimization_applies_between_two_aggregations(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "16")
    session.conf.set("spark.sql.adaptive.forceOptimizeSkewedJoin", "false")
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k"
    )
    skewed_df = session.range(60_000, numPartitions=4).selectExpr(
        "IF(id % 2 = 0, 0, id) AS key", "id"
    )
    joined_df = skewed_df.join(
        aggregate_for_skew_join(skewed_df, ["key"], first=F.min("id")), "key"
    )
    result_df = aggregate_for_skew_join(
        joined_df, ["key"], span=F.expr("max(id - first)")
    )
    assert dict(result_df.collect())[0] == 59_998
    assert "skew=true" in get_query_plan(result_df)
