"""Queries for master data quality checks and occupancy-based consumption attribution."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from meterworks.functions.times import subtract_months
from meterworks.operators import master_data, occupancy, reconciliation
from meterworks.plans.facts import get_feed_links, read_feed_readings
from meterworks.queries.common import (
    RUN_TIME,
    DataSource,
    read_reading_steps,
    get_fact_source,
    open_inputs,
    read_input,
)


def service_links(
    spark: SparkSession, data: DataSource, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Return the devices, registers and accounts that each place's readings map to on the run date."""
    links = get_feed_links(open_inputs(spark, data), run_time.date())
    return links.filter("place_id IS NOT NULL").drop("place")


def unattributed_readings(
    spark: SparkSession, data: DataSource, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Return places whose readings are dropped by the loads, with the master data lookup that failed."""
    inputs = open_inputs(spark, data)
    run_date = run_time.date()
    return master_data.find_unattributed_places(
        read_feed_readings(inputs),
        get_feed_links(inputs, run_date),
        inputs["locations"],
        inputs["installations"],
        inputs["installed_meters"],
        run_date,
    )


def double_counted_usage(
    spark: SparkSession, data: DataSource, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Return consumption duplicated in the hourly table because a place has multiple registers or occupants."""
    return reconciliation.find_double_counted_usage(
        get_fact_source(spark, data, run_time).hourly()
    )


def attribution_changes(
    spark: SparkSession, data: DataSource, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Return links that changed in the last month, for which a reload would reattribute historical readings."""
    inputs = open_inputs(spark, data)
    month_ago = subtract_months(run_time, 1)
    return master_data.find_link_changes(
        get_feed_links(inputs, month_ago.date()),
        get_feed_links(inputs, run_time.date()),
    )


def occupancy_overlaps(
    spark: SparkSession, data: DataSource, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Return periods in which two accounts are recorded as occupants of the same register."""
    return occupancy.find_overlapping_occupancies(
        read_input(spark, data, "meter_contracts"), run_time.date()
    )


def account_key_mismatches(
    spark: SparkSession, data: DataSource, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Return key mismatches between contracts and billing, which exclude a meter from projections and alerts."""
    inputs = open_inputs(spark, data)
    return master_data.find_account_key_mismatches(
        inputs["meter_contracts"], inputs["meters"], run_time.date()
    )


def occupant_usage(
    spark: SparkSession, data: DataSource, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Return consumption per account, attributed to the occupant at reading time rather than the current one."""
    steps = read_reading_steps(spark, data, run_time)
    return occupancy.compute_occupant_usage(
        steps, read_input(spark, data, "meter_contracts")
    )


def vacant_usage(
    spark: SparkSession, data: DataSource, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Return unbilled consumption between a move-out and the next move-in."""
    steps = read_reading_steps(spark, data, run_time)
    return occupancy.compute_vacant_usage(
        steps, read_input(spark, data, "meter_contracts")
    )


def customer_premise_groups(spark: SparkSession, data: DataSource) -> DataFrame:
    """Return connected components of partners and premises linked by accounts, to scope attribution corrections."""
    return master_data.compute_premise_groups(
        read_input(spark, data, "connection_contracts")
    )
