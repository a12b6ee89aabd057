"""Queries for leak alerts and leak rule analysis."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from meterworks.operators import leaks
from meterworks.plans.alerts import raise_leak_alerts
from meterworks.plans.loads import load_hourly
from meterworks.queries.common import RUN_TIME, DataSource, get_fact_source
from meterworks.rules import LeakRule
from meterworks.sinks.warehouse import Warehouse

SWEEP_WINDOW_HOURS = (12, 24, 48, 72)
SWEEP_MINIMUMS = (0, 1, 2, 5, 10)


def leak_alerts(
    spark: SparkSession,
    data: DataSource,
    run_time: datetime = RUN_TIME,
    rule: LeakRule = LeakRule(),
) -> DataFrame:
    """Return accounts whose consumption exceeded the leak threshold in every reported hour of the window."""
    warehouse = Warehouse.scratch(spark)
    load_hourly(
        get_fact_source(spark, data, run_time),
        warehouse,
        first_day=rule.window_start(run_time).date(),
    )
    return raise_leak_alerts(warehouse, run_time, rule)


def masked_leaks(
    spark: SparkSession,
    data: DataSource,
    run_time: datetime = RUN_TIME,
    rule: LeakRule = LeakRule(),
) -> DataFrame:
    """Return leaking meters that raise no alert because another meter on the same account was idle."""
    recent_facts = get_fact_source(spark, data, run_time).hourly(
        after=rule.window_start(run_time)
    )
    return leaks.masked_leaks(recent_facts, run_time, rule)


def leak_threshold_sweep(
    spark: SparkSession, data: DataSource, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Count leak alerts per window length and threshold, and how many of them are based on sparse data."""
    recent_facts = get_fact_source(spark, data, run_time).hourly(
        after=run_time - timedelta(hours=max(SWEEP_WINDOW_HOURS))
    )
    return leaks.threshold_sweep(
        recent_facts, run_time, SWEEP_WINDOW_HOURS, SWEEP_MINIMUMS
    )


def leak_alert_backfill(
    spark: SparkSession,
    data: DataSource,
    run_time: datetime = RUN_TIME,
    minimum: int = LeakRule.minimum,
) -> DataFrame:
    """Return the alerts each past midnight run would have raised, flagging those not raised the night before."""
    return leaks.nightly_leak_history(
        get_fact_source(spark, data, run_time).hourly(), run_time, minimum
    )


def leak_episodes(
    spark: SparkSession,
    data: DataSource,
    run_time: datetime = RUN_TIME,
    rule: LeakRule = LeakRule(),
) -> DataFrame:
    """Return each meter's periods of continuous flow, with their duration and estimated water loss."""
    return leaks.leak_episodes(get_fact_source(spark, data, run_time).hourly(), rule)
