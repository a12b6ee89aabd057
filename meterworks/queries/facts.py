"""Queries that load the hourly and daily fact tables and return the stored rows or the daily closing readings."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from meterworks.operators import consumption
from meterworks.plans import loads
from meterworks.plans.facts import FEED_A, FEED_B, Feed
from meterworks.queries.common import (
    RUN_TIME,
    DataSource,
    read_all_readings,
    get_fact_source,
    select_feed_columns,
)
from meterworks.sinks.warehouse import Warehouse


def _run_hourly_load(
    spark: SparkSession, data: DataSource, run_time: datetime, feed: Feed
) -> DataFrame:
    warehouse = Warehouse.scratch(spark)
    loads.load_hourly(get_fact_source(spark, data, run_time), warehouse, [feed])
    return select_feed_columns(warehouse.reads_hourly.read(feed.name), feed)


def _run_daily_load(
    spark: SparkSession, data: DataSource, run_time: datetime, feed: Feed
) -> DataFrame:
    warehouse = Warehouse.scratch(spark)
    loads.load_daily(
        get_fact_source(spark, data, run_time), warehouse, feed, feed.daily_look_back
    )
    return select_feed_columns(warehouse.reads_daily.read(feed.name), feed)


def hourly_consumption_a(
    spark: SparkSession, data: DataSource, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Return feed A's consumption per one-hour interval and account, attributed by location."""
    return _run_hourly_load(spark, data, run_time, FEED_A)


def hourly_consumption_b(
    spark: SparkSession, data: DataSource, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Return feed B's unpurged consumption per reading and account, attributed by premise."""
    return _run_hourly_load(spark, data, run_time, FEED_B)


def daily_consumption_a(
    spark: SparkSession, data: DataSource, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Return feed A's consumption per one-day interval over the last two days."""
    return _run_daily_load(spark, data, run_time, FEED_A)


def daily_consumption_b(
    spark: SparkSession, data: DataSource, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Return feed B's unpurged consumption between daily closing readings over the last 62 days."""
    return _run_daily_load(spark, data, run_time, FEED_B)


def hourly_facts(
    spark: SparkSession, data: DataSource, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Return the purged hourly fact table for both feeds, used for leak detection."""
    warehouse = Warehouse.scratch(spark)
    loads.load_hourly(get_fact_source(spark, data, run_time), warehouse)
    return warehouse.reads_hourly.read()


def daily_facts(
    spark: SparkSession, data: DataSource, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Return 62 days of daily facts for both feeds, used for projections and high-usage alerts."""
    warehouse = Warehouse.scratch(spark)
    loads.backfill_daily(get_fact_source(spark, data, run_time), warehouse)
    return warehouse.reads_daily.read()


def closing_readings(spark: SparkSession, data: DataSource) -> DataFrame:
    """Return the distinct last raw readings per meter and day, for tracing daily facts to their source."""
    return consumption.get_closing_readings(read_all_readings(spark, data)).distinct()
