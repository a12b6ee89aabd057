"""Consumption reports per account and district."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from meterworks.operators import usage
from meterworks.operators.reconciliation import reconcile_hourly_with_daily
from meterworks.queries.common import RUN_TIME, DataSource, get_fact_source

RANKING_PERIOD = timedelta(days=30)


def account_monthly_usage(
    spark: SparkSession, data: DataSource, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Return each account's monthly consumption, peak day and month-over-month change."""
    return usage.compute_monthly_usage(get_fact_source(spark, data, run_time).daily())


def district_daily_demand(
    spark: SparkSession, data: DataSource, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Return each district's daily demand, peak hour and minimum night flow (an indicator of network leakage)."""
    return usage.compute_district_demand(
        get_fact_source(spark, data, run_time).hourly()
    )


def top_consumers(
    spark: SparkSession, data: DataSource, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Return the top ten business partners by consumption in each district over the last 30 days."""
    return usage.rank_top_consumers(
        get_fact_source(spark, data, run_time).daily(), run_time - RANKING_PERIOD
    )


def peer_usage_ranks(
    spark: SparkSession, data: DataSource, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Return each account's approximate consumption percentile within its district over the last 30 days."""
    return usage.compute_peer_ranks(
        get_fact_source(spark, data, run_time).daily(), run_time - RANKING_PERIOD
    )


def load_profiles(
    spark: SparkSession, data: DataSource, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Return each account's typical consumption by hour of day, for weekdays and weekends."""
    return usage.compute_load_profiles(get_fact_source(spark, data, run_time).hourly())


def usage_percentiles(
    spark: SparkSession, data: DataSource, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Return hourly consumption percentiles per district and hour of day, for tuning the leak threshold."""
    return usage.compute_hourly_percentiles(
        get_fact_source(spark, data, run_time).hourly()
    )


def standardized_usage(
    spark: SparkSession, data: DataSource, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Return consumption in gallons per UTC day, so it can be aggregated across units and time zones."""
    return usage.standardize_usage(get_fact_source(spark, data, run_time).hourly())


def hourly_daily_reconciliation(
    spark: SparkSession, data: DataSource, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Return the meter-days whose summed hourly consumption does not match the daily table."""
    source = get_fact_source(spark, data, run_time)
    return reconcile_hourly_with_daily(source.hourly(), source.daily(purge=True))
