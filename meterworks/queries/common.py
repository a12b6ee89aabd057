"""Shared helpers for the predefined queries."""

from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from meterworks.operators.billing import get_next_read_dates
from meterworks.operators.readings import get_reading_steps, filter_valid_readings
from meterworks.plans.facts import (
    FEED_A,
    FactSource,
    Feed,
    StoredFactSource,
    read_feed_readings,
)
from meterworks.sinks.warehouse import Warehouse
from meterworks.sources.inputs import Inputs

# Default run time, used when the caller does not specify one.
RUN_TIME = datetime(2024, 1, 31)


class Site(NamedTuple):
    """Input tables in any location, plus an optional warehouse whose stored facts are read instead of recomputed."""

    inputs: Inputs
    warehouse: Warehouse | None = None


# A query's data source: the path to a folder of input tables, or a Site.
DataSource = str | Site


def open_inputs(spark: SparkSession, data_source: DataSource) -> Inputs:
    """Return all input tables of a data source."""
    return (
        data_source.inputs
        if isinstance(data_source, Site)
        else Inputs.from_folder(spark, data_source)
    )


def read_input(
    spark: SparkSession, data_source: DataSource, table_name: str
) -> DataFrame:
    """Read one input table by name."""
    return open_inputs(spark, data_source)[table_name]


def get_fact_source(
    spark: SparkSession, data_source: DataSource, run_time: datetime
) -> FactSource:
    """Return a fact source for ``run_time``, backed by the warehouse if there is one and otherwise by the raw feeds."""
    if isinstance(data_source, Site) and data_source.warehouse:
        return StoredFactSource(data_source.inputs, run_time, data_source.warehouse)
    return FactSource(open_inputs(spark, data_source), run_time)


def read_all_readings(spark: SparkSession, data_source: DataSource) -> DataFrame:
    """Read all raw readings from both feeds."""
    return read_feed_readings(open_inputs(spark, data_source))


def read_valid_readings(
    spark: SparkSession, data_source: DataSource, run_time: datetime
) -> DataFrame:
    """Read the valid readings from both feeds."""
    return filter_valid_readings(read_all_readings(spark, data_source), run_time)


def read_reading_steps(
    spark: SparkSession, data_source: DataSource, run_time: datetime
) -> DataFrame:
    """Read the deduplicated readings from both feeds, each paired with the previous reading."""
    return get_reading_steps(read_all_readings(spark, data_source), run_time)


def upcoming_reads(inputs: Inputs, run_time: datetime) -> DataFrame:
    """Return the next scheduled read date for each route."""
    return get_next_read_dates(inputs["read_schedule"], run_time.date())


def select_feed_columns(facts: DataFrame, feed: Feed) -> DataFrame:
    """Drop the columns that only the shared fact table needs from one feed's facts."""
    return (
        facts.drop("feed", "utilities_premise")
        if feed == FEED_A
        else facts.drop("feed")
    )
