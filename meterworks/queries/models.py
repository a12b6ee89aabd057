"""Queries for forecasting, clustering, and anomaly and risk scoring."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from meterworks.models import (
    anomalies,
    bill_forecast,
    leak_risk,
    load_shapes,
    seasonality,
    usage_forecast,
)
from meterworks.operators.billing import compute_net_bills
from meterworks.queries.common import RUN_TIME, DataSource, get_fact_source, read_input
from meterworks.rules import HighUsageRule, LeakRule


def seasonal_baselines(
    spark: SparkSession,
    data: DataSource,
    month: int = 2,
    deviations: float = HighUsageRule.deviations,
) -> DataFrame:
    """Fit each register's annual seasonality and derive the expected bill and high-usage limit for ``month``."""
    return seasonality.fit_seasonal_baselines(
        compute_net_bills(read_input(spark, data, "billing_reads")), month, deviations
    )


def next_bill_forecast(
    spark: SparkSession,
    data: DataSource,
    trained_until: datetime = datetime(2023, 10, 1),
) -> DataFrame:
    """Return each bill after the training period with its forecast and the register's historical mean as a baseline."""
    return bill_forecast.forecast_bills(
        compute_net_bills(read_input(spark, data, "billing_reads")), trained_until
    )


def daily_usage_forecast(
    spark: SparkSession, data: DataSource, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Backtest each account's daily usage over the last week against a forecast as of the start of that week."""
    daily_facts = get_fact_source(spark, data, run_time).daily(purge=True)
    return usage_forecast.forecast_week(
        daily_facts, run_time.date() - timedelta(weeks=1)
    )


def load_shape_clusters(
    spark: SparkSession, data: DataSource, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Cluster meters into four segments by daily load shape."""
    return load_shapes.cluster_load_shapes(
        get_fact_source(spark, data, run_time).hourly()
    )


def usage_anomaly_scores(
    spark: SparkSession, data: DataSource, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Score each retained meter-day by its deviation from the meter's history and from meters in the same district."""
    source = get_fact_source(spark, data, run_time)
    look_back = (source.first_retained_day - run_time.date()).days
    return anomalies.compute_anomaly_scores(
        source.daily(look_back=look_back, purge=False)
    )


def leak_risk_model(
    spark: SparkSession,
    data: DataSource,
    run_time: datetime = RUN_TIME,
    minimum: int = LeakRule.minimum,
    training_weeks: int | None = None,
) -> DataFrame:
    """Rank accounts by their risk of a leak alert in the coming week.

    The model trains on all retained weeks by default. ``training_weeks`` limits the training window and the scan.
    """
    source = get_fact_source(spark, data, run_time)
    run_date = run_time.date()
    hourly_facts = source.hourly(
        after=leak_risk.history_start(run_date, training_weeks)
    )
    contracts = source.inputs["meter_contracts"]
    alerts_audit = source.inputs["alerts_audit"]
    return leak_risk.rank_leak_risk(
        hourly_facts, contracts, alerts_audit, run_date, minimum, training_weeks
    )
