"""Reconciliation checks between tables that should be consistent with each other."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterworks.functions.times import (
    SECONDS_PER_DAY,
    epoch_seconds,
    hours_interval,
    period_number,
)
from meterworks.operators.attribution import ACCOUNT_KEY
from meterworks.operators.billing import MAIN_REGISTER
from meterworks.operators.readings import (
    FEED_NAMES,
    METER_KEYS,
    SERIES_KEYS,
    deduplicate_readings,
)
from meterworks.operators.relations import broadcast_if_small, aggregate_for_skew_join
from meterworks.operators.series import with_lag_sliced
from meterworks.operators.usage import (
    FACT_METER_KEYS,
    FACT_SERIES_KEYS,
    deduplicate_meter_intervals,
)
from meterworks.schemas import COUNTER, FACT_SCHEMA, TOTAL
from meterworks.session import checkpoint_to_shared_dir

# Maximum error from rounding 24 hourly values and one daily value to two decimal places.
ROUNDING_TOLERANCE = 0.125


def diff_facts(stored_df: DataFrame, expected_df: DataFrame) -> DataFrame:
    """Count the rows to remove from and add to ``stored_df`` to match ``expected_df``, per meter and day.

    Rows are partitioned by meter, location and day. Such rows share most column values, so the shuffle compresses well.
    """
    row_delta = F.col("surplus")
    signed_df = stored_df.withColumn("surplus", F.lit(-1)).unionByName(
        expected_df.withColumn("surplus", F.lit(1))
    )
    return (
        signed_df.withColumn("reading_date", F.to_date("reading_datetime"))
        .repartition("headend_meter_id", "functionallocation", "reading_date")
        .groupBy(*FACT_SCHEMA.names, "reading_date")
        .agg(F.sum(row_delta).alias("surplus"))
        .filter(row_delta != 0)
        .groupBy("headend_meter_id", "reading_date")
        .agg(
            F.sum(F.greatest(-row_delta, F.lit(0))).alias("rows_removed"),
            F.sum(F.greatest(row_delta, F.lit(0))).alias("rows_added"),
            F.sum(row_delta * F.col("consumption"))
            .cast(TOTAL)
            .alias("consumption_change"),
        )
    )


def compare_feeds(valid_df: DataFrame) -> DataFrame:
    """Summarize timestamp overlap and value differences for each meter and day present in both feeds."""
    dated_df = valid_df.withColumn("reading_date", F.to_date("reading_datetime"))
    day_keys = ["meter_id", "reading_date"]
    overlap_df = (
        dated_df.groupBy(day_keys)
        .agg(F.expr("any(feed = 'a') AND any(feed = 'b') AS shared"))
        .filter("shared")
    )
    pivoted_df = (
        deduplicate_readings(dated_df.join(broadcast_if_small(overlap_df), day_keys))
        .groupBy("meter_id", "reading_datetime")
        .agg(
            *(
                F.max(F.when(F.col("feed") == feed, F.col("reading_value"))).alias(feed)
                for feed in FEED_NAMES
            )
        )
    )
    difference = F.abs(F.col("a") - F.col("b"))
    return pivoted_df.groupBy(
        "meter_id", F.to_date("reading_datetime").alias("reading_date")
    ).agg(
        F.count(difference).alias("shared_times"),
        F.count_if(F.isnull("b")).alias("only_a"),
        F.count_if(F.isnull("a")).alias("only_b"),
        F.count_if(difference != 0).alias("differing_values"),
        F.max(difference).cast(COUNTER).alias("max_difference"),
    )


def find_double_counted_usage(hourly_df: DataFrame) -> DataFrame:
    """Summarize, per meter, the consumption stored more than once because its location has multiple links.

    A meter has one reading per clock hour, so each window partition is bounded by the link count of one location.
    The window functions and the aggregation share a single shuffle by meter.
    """
    reading_window = Window.partitionBy(
        *FACT_SERIES_KEYS, "reading_datetime", "consumption"
    )
    is_first = F.col("position") == 1
    return (
        hourly_df.select(
            *FACT_METER_KEYS, *ACCOUNT_KEY, "reading_datetime", "consumption"
        )
        .repartition(*FACT_METER_KEYS)
        .withColumn(
            "position", F.row_number().over(reading_window.orderBy("consumption"))
        )
        .withColumn("carriers", F.count("*").over(reading_window))
        .filter("carriers > 1")
        .groupBy(*FACT_METER_KEYS)
        .agg(
            F.count_if(is_first).alias("readings"),
            F.count("*").alias("fact_rows"),
            F.count_distinct(F.struct(*ACCOUNT_KEY)).alias("accounts"),
            F.sum(F.when(is_first, F.col("consumption")))
            .cast(TOTAL)
            .alias("metered_consumption"),
            F.sum("consumption").cast(TOTAL).alias("stored_consumption"),
        )
    )


def reconcile_hourly_with_daily(hourly_df: DataFrame, daily_df: DataFrame) -> DataFrame:
    """Return the full-day intervals whose consumption differs from their hourly sum by more than rounding error.

    A 24-hour interval spans two dates. A meter has at most one full-day interval per date, so joining on the date
    matches each hourly row to at most two daily rows.
    """
    end_day = period_number("reading_datetime", SECONDS_PER_DAY)
    full_days_df = deduplicate_meter_intervals(
        daily_df.filter(F.col("read_interval") == SECONDS_PER_DAY)
    ).select(
        *FACT_METER_KEYS,
        "reading_datetime",
        F.col("consumption").alias("daily_consumption"),
        F.explode(F.array(end_day - 1, end_day)).alias("day"),
    )
    hours_df = deduplicate_meter_intervals(hourly_df, day=end_day).select(
        *FACT_METER_KEYS,
        "day",
        epoch_seconds("reading_datetime").alias("second"),
        "consumption",
    )
    return (
        hours_df.join(full_days_df, [*FACT_METER_KEYS, "day"])
        .filter(
            (epoch_seconds("reading_datetime") - F.col("second")).between(
                0, SECONDS_PER_DAY - 1
            )
        )
        .groupBy(*FACT_METER_KEYS, "reading_datetime", "daily_consumption")
        .agg(
            F.sum("consumption").cast(TOTAL).alias("hourly_consumption"),
            F.count("*").alias("hourly_readings"),
        )
        .withColumn(
            "difference",
            (F.col("daily_consumption") - F.col("hourly_consumption")).cast(TOTAL),
        )
        .filter(F.abs("difference") > ROUNDING_TOLERANCE)
    )


def _with_counter_as_of(timestamps_df: DataFrame, valid_df: DataFrame) -> DataFrame:
    """Add ``counter``, the time and value of the meter's latest reading in the 24 hours up to each ``moment``.

    This as-of join unions the timestamps with the readings of the same and previous date and applies a window,
    avoiding a join to every reading. An input row is returned once for each of the two dates that has a match.
    """
    probe_date = F.to_date("moment")
    reading_date = F.to_date("reading_datetime")
    probes_df = timestamps_df.withColumn(
        "day", F.explode(F.array(F.date_sub(probe_date, 1), probe_date))
    )
    days_df = broadcast_if_small(probes_df.select(*METER_KEYS, "day").distinct())
    candidates_df = deduplicate_readings(
        valid_df.withColumn("day", reading_date).join(days_df, [*METER_KEYS, "day"])
    ).select(
        *METER_KEYS,
        reading_date.alias("day"),
        F.col("reading_datetime").alias("moment"),
        F.struct("reading_datetime", "reading_value").alias("reading"),
    )
    as_of_window = Window.partitionBy(*SERIES_KEYS, "day").orderBy("moment")
    return (
        probes_df.unionByName(candidates_df, allowMissingColumns=True)
        .withColumn("counter", F.max("reading").over(as_of_window))
        .filter(
            F.isnull("reading")
            & (F.col("counter.reading_datetime") > F.col("moment") - hours_interval(24))
        )
    )


def reconcile_billed_with_metered(
    bills_df: DataFrame, valid_df: DataFrame
) -> DataFrame:
    """Compare each main-register bill with the smart meter's counter delta over the same billing period."""
    periods_df = with_lag_sliced(
        bills_df.filter(F.col("register") == MAIN_REGISTER).withColumnRenamed(
            "meter_reading_time", "period_end"
        ),
        ["meter_id"],
        ["period_end"],
        {"period_start": "period_end"},
        F.to_date("period_end"),
    )
    first_seen_df = aggregate_for_skew_join(
        valid_df, METER_KEYS, heard_since=F.min("reading_datetime")
    )
    metered_periods_df = checkpoint_to_shared_dir(
        periods_df.join(first_seen_df, "meter_id").filter("period_start >= heard_since")
    )
    boundaries_df = metered_periods_df.withColumn(
        "moment", F.explode(F.array("period_start", "period_end"))
    )
    start_value, end_value = (
        F.max(F.when(F.col("moment") == F.col(boundary), F.col("counter")))[
            "reading_value"
        ]
        for boundary in ("period_start", "period_end")
    )
    return (
        _with_counter_as_of(boundaries_df, valid_df)
        .groupBy(
            *METER_KEYS, "period_start", "period_end", F.col("amount").alias("billed")
        )
        .agg((end_value - start_value).cast(COUNTER).alias("metered"))
        .filter("metered IS NOT NULL")
        .withColumn("difference", (F.col("billed") - F.col("metered")).cast(COUNTER))
    )
