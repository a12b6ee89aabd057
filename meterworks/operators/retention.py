"""Purge rules: keep facts that are within the retention period and span exactly their table's read interval."""

from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterworks.functions.times import (
    start_of_day,
    subtract_months,
    timestamp_ntz_literal,
)
from meterworks.schemas import TOTAL

RETENTION_MONTHS = 13


def first_retained_day(run_time: datetime, months: int = RETENTION_MONTHS) -> date:
    """Return the retention cutoff: the first day of the month ``months`` months before ``run_time``."""
    if months < 0:
        raise ValueError(f"retention months must not be negative, got {months}")
    return subtract_months(run_time, months).date().replace(day=1)


def is_expired(cutoff_date: date) -> Column:
    """Return a predicate for facts older than the retention cutoff."""
    return F.col("reading_datetime") < timestamp_ntz_literal(start_of_day(cutoff_date))


def is_irregular(interval_seconds: int) -> Column:
    """Return a predicate for facts with an unexpected read interval, due to a gap, jitter or zero duration."""
    return F.col("read_interval") != interval_seconds


def summarize_purge_outcomes(
    facts_df: DataFrame, interval_seconds: int, cutoff_date: date
) -> DataFrame:
    """Summarize the row counts and consumption that a purge keeps and removes, per feed, day and outcome."""
    outcome = (
        F.when(is_expired(cutoff_date), "expired")
        .when(is_irregular(interval_seconds), "irregular")
        .otherwise("kept")
    )
    return facts_df.groupBy(
        "feed",
        F.to_date("reading_datetime").alias("reading_date"),
        outcome.alias("outcome"),
    ).agg(
        F.count("*").alias("row_count"),
        F.sum("consumption").cast(TOTAL).alias("consumption"),
    )
