"""Data quality and health queries for the raw feeds."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from meterworks.operators import (
    counters,
    feed_health,
    outages,
    readings,
    reconciliation,
)
from meterworks.operators.billing import get_meter_routes, filter_smart_meters
from meterworks.plans.facts import read_feed_readings
from meterworks.plans.validation import validate_feeds
from meterworks.queries.common import (
    RUN_TIME,
    DataSource,
    read_all_readings,
    read_reading_steps,
    open_inputs,
    read_valid_readings,
)
from meterworks.sinks.warehouse import Warehouse


def reading_validation(
    spark: SparkSession, data: DataSource, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Quarantine invalid readings and return row counts per feed, arrival date and status."""
    return validate_feeds(open_inputs(spark, data), Warehouse.scratch(spark), run_time)


def settled_readings(
    spark: SparkSession, data: DataSource, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Deduplicate valid readings by feed, meter and timestamp, keeping the most recently ingested one."""
    return readings.get_deduplicated_readings(read_all_readings(spark, data), run_time)


def reading_gaps(
    spark: SparkSession, data: DataSource, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Return gaps in each meter's readings, relative to its most common read interval."""
    return counters.reading_gaps(read_reading_steps(spark, data, run_time))


def route_outages(
    spark: SparkSession, data: DataSource, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Return periods in which most hourly meters on a route stopped reporting at the same time."""
    inputs = open_inputs(spark, data)
    routes = get_meter_routes(inputs["billing_reads"], inputs["meters"])
    return outages.detect_route_outages(
        read_reading_steps(spark, data, run_time), routes
    )


def counter_resets(
    spark: SparkSession, data: DataSource, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Return readings where a counter decreased, distinguishing resets from transient glitches."""
    raw_readings = read_all_readings(spark, data)
    return counters.counter_resets(
        readings.get_reading_steps(raw_readings, run_time),
        readings.filter_valid_readings(raw_readings, run_time),
    )


def stalled_meters(
    spark: SparkSession, data: DataSource, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Return meters that reported an unchanged counter for a week or more."""
    return counters.stalls(read_reading_steps(spark, data, run_time))


def hourly_interpolation(
    spark: SparkSession, data: DataSource, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Interpolate consumption per clock hour, including the gaps and jittered intervals that the purge discards."""
    return counters.interpolate_hours(read_reading_steps(spark, data, run_time))


def feed_disagreement(
    spark: SparkSession, data: DataSource, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Compare the two feeds on the meters and days that both report."""
    return reconciliation.compare_feeds(read_valid_readings(spark, data, run_time))


def silent_meters(
    spark: SparkSession, data: DataSource, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Return active smart meters with no reading in either feed for two days, including those that never reported."""
    inputs = open_inputs(spark, data)
    expected_meters = filter_smart_meters(inputs["meters"], inputs["endpoint_types"])
    return feed_health.find_silent_meters(
        read_feed_readings(inputs), expected_meters, run_time
    )


def read_completeness(
    spark: SparkSession, data: DataSource, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Count, per feed and day, the in-service meters that reported at least once and those that reported every hour."""
    return feed_health.compute_read_completeness(
        read_valid_readings(spark, data, run_time), run_time.date()
    )


def reporting_meter_counts(spark: SparkSession, data: DataSource) -> DataFrame:
    """Estimate each feed's distinct count of reporting meters per day, trailing week and trailing month."""
    return feed_health.estimate_reporting_meter_counts(read_all_readings(spark, data))


def dominant_meter_ids(spark: SparkSession, data: DataSource) -> DataFrame:
    """Return meter IDs with more than 1% of a feed's rows, such as placeholders or over-reporting meters."""
    return feed_health.find_dominant_meter_ids(read_all_readings(spark, data))
