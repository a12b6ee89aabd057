"""Detect periods when most meters on a route stop reporting, which indicates a network fault rather than meter faults."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterworks.functions.times import SECONDS_PER_HOUR, period_number, period_start
from meterworks.operators.counters import most_frequent_intervals, step_seconds
from meterworks.operators.readings import METER_KEYS
from meterworks.operators.relations import broadcast_if_small, union_all
from meterworks.session import checkpoint_to_shared_dir

_ROUTE_KEYS = ["feed", "meter_reading_unit"]


def _count_steps_by_gap(steps: DataFrame) -> DataFrame:
    """Count steps per meter and ``gap_seconds``, with the ``first`` and ``last`` hour in which such a step ends.

    A step that skips clock hours gets its own row; its missing hours run from ``silent_from`` to ``last`` (exclusive).
    """
    reading_hour = period_number("reading_datetime", SECONDS_PER_HOUR)
    previous_hour = period_number("previous_time", SECONDS_PER_HOUR)
    first_missing_hour = F.when(reading_hour - previous_hour > 1, previous_hour + 1)
    return (
        steps.withColumns(
            {
                "gap_seconds": step_seconds(),
                "silent_from": first_missing_hour,
                "heard": reading_hour,
            }
        )
        .groupBy(*METER_KEYS, "gap_seconds", "silent_from")
        .agg(
            F.count("*").alias("count"),
            F.min("heard").alias("first"),
            F.max("heard").alias("last"),
        )
    )


def _spans_to_delta_events(
    spans: DataFrame, start_expr: str, end_expr: str, delta: int
) -> DataFrame:
    """Emit two events per span: add ``delta`` to the route's expected meter count at the start, subtract it at the end."""
    events_expr = (
        f"stack(2, {start_expr}, {delta}, {end_expr}, {-delta}) AS (hour, change)"
    )
    return spans.selectExpr(*_ROUTE_KEYS, events_expr, "0 AS missing")


def detect_route_outages(
    steps: DataFrame,
    routes: DataFrame,
    min_outage_hours: int = 3,
    max_gap_hours: int = 168,
) -> DataFrame:
    """Find runs of consecutive hours in which at least two, and more than half, of a route's hourly meters are missing.

    A meter is missing between two hours in which it reported, unless they are more than ``max_gap_hours`` apart.
    Steps are aggregated in one pass. Only missing hours are exploded; the expected meter count is a running sum.
    """
    gap_stats = checkpoint_to_shared_dir(_count_steps_by_gap(steps))
    interval_counts = (
        gap_stats.filter("gap_seconds > 0")
        .groupBy(*METER_KEYS, "gap_seconds")
        .agg(F.sum("count").alias("count"))
    )
    hourly_meters = (
        most_frequent_intervals(interval_counts)
        .filter(F.col("usual_seconds") == SECONDS_PER_HOUR)
        .join(routes, "meter_id")
    )
    route_meters = broadcast_if_small(
        hourly_meters.select(*METER_KEYS, "meter_reading_unit")
    )
    route_gaps = gap_stats.join(route_meters, list(METER_KEYS))
    active_spans = gap_stats.groupBy(*METER_KEYS).agg(
        F.min("first").alias("first"), F.max("last").alias("last")
    )
    is_short_gap = F.col("last") - F.col("silent_from") < max_gap_hours
    missed_hours = route_gaps.filter(is_short_gap).selectExpr(
        *_ROUTE_KEYS, "meter_id", "explode(sequence(silent_from, last - 1)) AS hour"
    )
    events = [
        _spans_to_delta_events(
            active_spans.join(route_meters, list(METER_KEYS)), "first", "last + 1", 1
        ),
        _spans_to_delta_events(
            route_gaps.filter(~is_short_gap), "silent_from", "last", -1
        ),
        missed_hours.selectExpr(*_ROUTE_KEYS, "hour", "0 AS change", "1 AS missing"),
    ]
    route_window = Window.partitionBy(*_ROUTE_KEYS).orderBy("hour")
    outage_hours = broadcast_if_small(
        union_all(events)
        .groupBy(*_ROUTE_KEYS, "hour")
        .agg(F.sum("missing").alias("missing"), F.sum("change").alias("change"))
        .withColumn("expected", F.sum("change").over(route_window))
        .filter("missing >= 2 AND 2 * missing > expected")
        .withColumn("outage", F.col("hour") - F.row_number().over(route_window))
    )
    return (
        missed_hours.join(outage_hours, [*_ROUTE_KEYS, "hour"])
        .groupBy(*_ROUTE_KEYS, "outage")
        .agg(
            period_start(F.min("hour"), SECONDS_PER_HOUR).alias("first_hour"),
            period_start(F.max("hour"), SECONDS_PER_HOUR).alias("last_hour"),
            F.count_distinct("meter_id").alias("meters_affected"),
            F.count("*").alias("missed_readings"),
            F.max("missing").alias("peak_missing"),
            F.expr("max(hour) - min(hour) + 1 AS hours"),
        )
        .filter(F.col("hours") >= min_outage_hours)
        .drop("outage", "hours")
    )
