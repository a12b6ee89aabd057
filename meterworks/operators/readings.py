"""Normalize raw readings from both feeds to a common schema, validate them, and deduplicate per meter and timestamp."""

from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterworks.functions.identifiers import is_valid_meter_id
from meterworks.functions.times import (
    SECONDS_PER_MINUTE,
    start_of_day,
    period_number,
    timestamp_ntz_literal,
)
from meterworks.operators.series import with_lag, with_lag_sliced
from meterworks.operators.skew import KeySample, Transform, unchanged

FEED_NAMES = ("a", "b")
METER_KEYS = ("feed", "meter_id")
# METER_KEYS reordered for sorting. Spark sorts fastest when the first column has high cardinality.
SERIES_KEYS = ("meter_id", "feed")
LAG_COLUMNS = {"previous_time": "reading_datetime", "previous_value": "reading_value"}
_DEDUPLICATED_COLUMNS = (
    *METER_KEYS,
    "reading_datetime",
    "reading_value",
    "place_id",
    "ingest_watermark",
)

# Nothing was metered at or before METERING_START. Failed counters report the sentinel COUNTER_FAULT_VALUE.
METERING_START = datetime(2018, 7, 19)
COUNTER_FAULT_VALUE = 99999999


def normalize_feed_a(raw: DataFrame) -> DataFrame:
    """Map feed A to the common schema. Its ``customer_id`` column actually holds the location."""
    return raw.selectExpr(
        "'a' AS feed",
        "meter_id",
        "customer_id AS place_id",
        "reading_datetime",
        "reading_value",
        "timezone",
        "unit_of_measure",
        "transponder_id",
        "transponder_port",
        "battery_voltage",
        "ingest_watermark",
    )


def normalize_feed_b(raw: DataFrame) -> DataFrame:
    """Map feed B to the common schema, with defaults for missing columns. Its ``account_id`` holds the premise."""
    return raw.selectExpr(
        "'b' AS feed",
        "meter_id",
        "account_id AS place_id",
        "read_date_time AS reading_datetime",
        "reading AS reading_value",
        "'GMT' AS timezone",
        "'' AS unit_of_measure",
        "miu_serial_number AS transponder_id",
        "'1' AS transponder_port",
        "'' AS battery_voltage",
        "ingest_watermark",
    )


def is_read_after(cutoff: datetime | None) -> Column:
    """Check that ``reading_datetime`` is strictly after ``cutoff``, or just non-null if ``cutoff`` is None."""
    read_at = F.col("reading_datetime")
    return (
        read_at.isNotNull()
        if cutoff is None
        else read_at > timestamp_ntz_literal(cutoff)
    )


def is_read_in_date_range(start_date: date | None, end_date: date) -> Column:
    """Check that ``reading_datetime`` is between the start of ``start_date``, if given, and of ``end_date``, inclusive."""
    read_at = F.col("reading_datetime")
    end_time = timestamp_ntz_literal(start_of_day(end_date))
    return (
        read_at <= end_time
        if start_date is None
        else read_at.between(timestamp_ntz_literal(start_of_day(start_date)), end_time)
    )


def _build_validation_rules(run_time: datetime) -> dict[str, Column]:
    """Return the conditions a valid reading must satisfy, keyed by failure status, in order of precedence."""
    value = F.col("reading_value")
    return {
        "bad_meter": is_valid_meter_id("meter_id"),
        "bad_time": is_read_after(METERING_START)
        & (F.col("reading_datetime") <= timestamp_ntz_literal(run_time)),
        "bad_value": (value >= 0) & (value < COUNTER_FAULT_VALUE),
        "bad_place": F.col("place_id") != 0,
    }


def with_validation_status(readings: DataFrame, run_time: datetime) -> DataFrame:
    """Add ``status``: the first validation rule that a reading fails, or ``valid``."""
    failure_statuses = [
        F.when(~rule.eqNullSafe(True), F.lit(status))
        for status, rule in _build_validation_rules(run_time).items()
    ]
    return readings.withColumn("status", F.coalesce(*failure_statuses, F.lit("valid")))


def filter_valid_readings(readings: DataFrame, run_time: datetime) -> DataFrame:
    """Keep the readings that pass every validation rule, using plain filters to allow predicate pushdown."""
    for rule in _build_validation_rules(run_time).values():
        readings = readings.filter(rule)
    return readings


def to_deduplicated_schema(valid_readings: DataFrame) -> DataFrame:
    """Project readings to the deduplicated schema, treating each row as a single, non-conflicting copy."""
    return valid_readings.selectExpr(
        *_DEDUPLICATED_COLUMNS, "1L AS copies", "false AS conflicting"
    )


def merge_settled(parts: DataFrame) -> DataFrame:
    """Merge partially deduplicated readings per meter and timestamp. The merge is associative and commutative."""
    precedence_columns = ("ingest_watermark", "reading_value", "place_id")
    return (
        parts.groupBy(*SERIES_KEYS, "reading_datetime")
        .agg(
            F.max(F.struct(*precedence_columns)).alias("latest"),
            F.sum("copies").alias("copies"),
            F.expr("max(conflicting) OR min(reading_value) < max(reading_value)").alias(
                "conflicting"
            ),
        )
        .select("*", "latest.*")
        .select(*_DEDUPLICATED_COLUMNS, "copies", "conflicting")
    )


def deduplicate_readings(valid_readings: DataFrame) -> DataFrame:
    """Keep the last ingested reading per feed, meter and timestamp, breaking ties by highest value, then place id."""
    return merge_settled(to_deduplicated_schema(valid_readings))


def _deduplicate_and_apply(
    readings: DataFrame, run_time: datetime, ordinary: Transform, crowded: Transform
) -> DataFrame:
    """Deduplicate the valid readings, then apply ``ordinary`` to non-skewed ids and ``crowded`` to skewed ids.

    Non-skewed ids have few duplicates, so they are shuffled by meter without pre-aggregation, and later per-meter
    grouping reuses that partitioning. Skewed ids are partially aggregated before the shuffle and distributed by time.
    """
    meter_sample = KeySample(
        readings.filter(_build_validation_rules(run_time)["bad_meter"]), METER_KEYS
    )
    return meter_sample.split(
        ordinary=lambda rows: ordinary(
            deduplicate_readings(
                meter_sample.by_meter(filter_valid_readings(rows, run_time))
            )
        ),
        crowded=lambda rows: crowded(
            deduplicate_readings(filter_valid_readings(rows, run_time))
        ),
    )


def get_deduplicated_readings(readings: DataFrame, run_time: datetime) -> DataFrame:
    """Return the valid readings, deduplicated per feed, meter and timestamp."""
    return _deduplicate_and_apply(
        readings, run_time, ordinary=unchanged, crowded=unchanged
    )


def get_reading_steps(readings: DataFrame, run_time: datetime) -> DataFrame:
    """Return valid, deduplicated readings with ``previous_time`` and ``previous_value``, null on a meter's first row."""
    order_columns = ["reading_datetime"]
    minute_bucket = period_number("reading_datetime", SECONDS_PER_MINUTE)
    steps = _deduplicate_and_apply(
        readings,
        run_time,
        ordinary=lambda rows: with_lag(rows, SERIES_KEYS, order_columns, LAG_COLUMNS),
        crowded=lambda rows: with_lag_sliced(
            rows, SERIES_KEYS, order_columns, LAG_COLUMNS, minute_bucket
        ),
    )
    return steps.select(*METER_KEYS, "reading_datetime", "reading_value", *LAG_COLUMNS)
