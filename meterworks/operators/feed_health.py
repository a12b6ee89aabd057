"""Feed health metrics for the meter fleet: volume, latency, completeness, silent meters and skewed ids."""

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterworks.functions.times import (
    SECONDS_PER_HOUR,
    epoch_seconds,
    start_of_day,
    period_number,
    period_start,
    timestamp_ntz_literal,
)
from meterworks.operators.readings import METER_KEYS

_ALL_HOURS_MASK = (1 << 24) - 1
# HyperLogLog sketches with 2**14 registers have a standard error below 1%.
_SKETCH_PRECISION = 14


def compute_ingestion_metrics(
    readings: DataFrame, late_after_hours: int = 48
) -> DataFrame:
    """Compute row counts, missing values and delays per feed and arrival hour. ``readings`` may be a stream."""
    delay_seconds = epoch_seconds("ingest_watermark") - epoch_seconds(
        "reading_datetime"
    )
    is_incomplete = (
        F.isnull("meter_id") | F.isnull("reading_datetime") | F.isnull("reading_value")
    )
    return (
        readings.filter("ingest_watermark IS NOT NULL")
        .groupBy(
            "feed",
            period_number("ingest_watermark", SECONDS_PER_HOUR).alias("arrival_hour"),
        )
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(is_incomplete).alias("incomplete_rows"),
            F.count_if(delay_seconds > late_after_hours * SECONDS_PER_HOUR).alias(
                "late_rows"
            ),
            F.max(delay_seconds).alias("max_delay_seconds"),
        )
        .withColumn(
            "arrival_hour", period_start(F.col("arrival_hour"), SECONDS_PER_HOUR)
        )
    )


def count_by_status(validated_readings: DataFrame) -> DataFrame:
    """Count rows per feed, arrival date and validation status."""
    arrival_date = F.to_date("ingest_watermark").alias("arrival_date")
    return validated_readings.groupBy("feed", arrival_date, "status").agg(
        F.count("*").alias("row_count")
    )


def find_silent_meters(
    readings: DataFrame, expected_meters: DataFrame, run_time: datetime, hours: int = 48
) -> DataFrame:
    """Return the expected meters that have not reported a value for at least ``hours``, or have never reported one."""
    now = timestamp_ntz_literal(run_time)
    last_seen = (
        readings.filter(
            F.isnotnull("reading_value") & (F.col("reading_datetime") <= now)
        )
        .groupBy("meter_id")
        .agg(F.max("reading_datetime").alias("last_heard"))
    )
    return (
        expected_meters.filter("meter_id IS NOT NULL")
        .groupBy("meter_id")
        .agg(F.min("district").alias("district"))
        .join(last_seen, "meter_id", "left")
        .withColumn(
            "silent_hours",
            (now - F.col("last_heard")).cast("interval hour").cast("bigint"),
        )
        .filter(F.isnull("last_heard") | (F.col("silent_hours") >= hours))
    )


def compute_read_completeness(valid_readings: DataFrame, run_date: date) -> DataFrame:
    """Count expected, reporting and complete meters per feed for each day before ``run_date``.

    A meter is expected from the date of its first reading onward, and complete if it reported in every hour.
    """
    meter_days = (
        valid_readings.filter(
            F.col("reading_datetime") < timestamp_ntz_literal(start_of_day(run_date))
        )
        .groupBy(*METER_KEYS, F.to_date("reading_datetime").alias("reading_date"))
        .agg(
            F.expr("bit_or(shiftleft(1, hour(reading_datetime)))").alias("hours_heard")
        )
        .withColumn(
            "first_date", F.min("reading_date").over(Window.partitionBy(*METER_KEYS))
        )
    )
    daily_counts = meter_days.groupBy(
        "feed", F.col("reading_date").alias("heard_on")
    ).agg(
        F.count_if(F.col("reading_date") == F.col("first_date")).alias("new"),
        F.count("*").alias("reporting"),
        F.count_if(F.col("hours_heard") == _ALL_HOURS_MASK).alias("complete"),
    )
    dates_until_run = F.sequence("heard_on", F.lit(run_date - timedelta(days=1)))
    return (
        daily_counts.withColumn("reading_date", F.explode(dates_until_run))
        .groupBy("feed", "reading_date")
        .agg(
            F.sum("new").alias("expected_meters"),
            F.expr("sum(IF(heard_on = reading_date, reporting, 0))").alias(
                "reporting_meters"
            ),
            F.expr("sum(IF(heard_on = reading_date, complete, 0))").alias(
                "complete_meters"
            ),
        )
        .withColumn(
            "success_rate", F.col("reporting_meters") / F.col("expected_meters")
        )
    )


def estimate_reporting_meter_counts(
    readings: DataFrame, window_days: tuple[int, ...] = (1, 7, 30)
) -> DataFrame:
    """Estimate distinct meter ids per feed over trailing windows ending on each day that has readings.

    One HyperLogLog sketch is built per feed and day; longer windows union those sketches. Ids are hashed first
    because sketches ignore empty strings.
    """
    daily_sketches = (
        readings.dropna(subset=["meter_id", "reading_datetime"])
        .groupBy(*METER_KEYS, F.to_date("reading_datetime").alias("day"))
        .count()
        .groupBy("feed", "day")
        .agg(
            F.sum("count").alias("row_count"),
            F.hll_sketch_agg(F.xxhash64("meter_id"), _SKETCH_PRECISION).alias("sketch"),
        )
    )
    age = F.col("age")
    estimates = [
        F.hll_sketch_estimate(
            F.hll_union_agg(F.when(age < days, F.col("sketch")))
        ).alias(f"meters_{days}d")
        for days in window_days
    ]
    return (
        daily_sketches.withColumn(
            "age", F.explode(F.sequence(F.lit(0), F.lit(max(window_days) - 1)))
        )
        .groupBy("feed", F.date_add("day", "age").alias("reading_date"))
        .agg(F.sum(F.when(age == 0, F.col("row_count"))).alias("row_count"), *estimates)
        .filter("row_count IS NOT NULL")
    )


def find_dominant_meter_ids(readings: DataFrame, share: float = 0.01) -> DataFrame:
    """Return the meter ids that account for more than ``share`` of their feed's rows, using exact counts."""
    meter_counts = readings.groupBy(*METER_KEYS).agg(
        F.count("*").alias("estimated_rows")
    )
    # Summing the per-meter counts lets both sides of the join reuse one scan and its shuffle.
    feed_totals = meter_counts.groupBy("feed").agg(
        F.sum("estimated_rows").alias("feed_rows")
    )
    return meter_counts.join(F.broadcast(feed_totals), "feed").filter(
        F.col("estimated_rows") > F.col("feed_rows") * share
    )
