"""Transformations on bills and their meters, and the statistics used for projections and alerts.

Bills and meter rows both contain duplicates, and every pair in the many-to-many join counts. Both sides are
aggregated before the join, and the bill aggregates are weighted by the number of meter rows.
"""

from collections.abc import Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterworks.functions import statistics
from meterworks.functions.identifiers import strip_leading_zeros
from meterworks.functions.times import (
    subtract_months,
    timestamp_ntz_literal,
    whole_days_between,
)
from meterworks.operators.relations import count_by_columns, aggregate_for_skew_join
from meterworks.schemas import AMOUNT

# Billing system codes.
PERIODIC_READ_REASON = "01"
MAIN_REGISTER = "001"
ACTIVE_STATUS = "Yes"
SMART_ENDPOINT_GROUP = "AMI"

BILLING_ACCOUNT_KEY = ("business_partner_number", "connection_contract_number")
BILLED_METER_KEY = ("meter_id", *BILLING_ACCOUNT_KEY)
REGISTER_KEY = ("meter_id", "register")

# Alternative keys for joining bills to meter rows.
METER_JOIN_KEY = ("meter_id",)
REGISTER_JOIN_KEY = ("meter_id", "installation", "register")


def filter_periodic_reads(billing_reads: DataFrame) -> DataFrame:
    """Keep the reads that close a billing period, excluding interim reads."""
    return billing_reads.filter(F.col("meter_reading_reason") == PERIODIC_READ_REASON)


def compute_net_bills(billing_reads: DataFrame) -> DataFrame:
    """Compute one ``amount`` per meter, register and read time, deduplicating rows and netting reversals."""
    return (
        filter_periodic_reads(billing_reads)
        .dropna(subset=[*REGISTER_KEY, "meter_reading_time", "consumption_gl"])
        .distinct()
        .groupBy(*REGISTER_KEY, "meter_reading_time")
        .agg(F.sum("consumption_gl").cast(AMOUNT).alias("amount"))
    )


def filter_active_meters(meters: DataFrame) -> DataFrame:
    """Keep the meter rows that are active for billing."""
    return meters.filter(F.col("isactive") == ACTIVE_STATUS)


def filter_smart_meters(meters: DataFrame, endpoint_types: DataFrame) -> DataFrame:
    """Keep the active meter rows with a smart (AMI) endpoint type."""
    smart_endpoint_types = endpoint_types.filter(
        F.col("endpoint_group") == SMART_ENDPOINT_GROUP
    )
    return filter_active_meters(meters).join(
        smart_endpoint_types, F.col("end_point_type_1") == F.col("id"), "left_semi"
    )


def filter_meters_in_region(
    meters: DataFrame, endpoint_types: DataFrame, region: str
) -> DataFrame:
    """Keep the active smart meter rows in ``region``, which are checked for high usage."""
    return filter_smart_meters(meters, endpoint_types).filter(F.col("region") == region)


def filter_meters_in_districts(
    meters: DataFrame, districts: Sequence[str], endpoint_type: str
) -> DataFrame:
    """Keep the active meter rows in ``districts`` with the given endpoint type, which are eligible for projections."""
    return filter_active_meters(meters).filter(
        F.col("district").isin(*districts)
        & (F.col("end_point_type_1") == endpoint_type)
    )


def get_next_read_dates(read_schedule: DataFrame, run_date: date) -> DataFrame:
    """Return each route's earliest scheduled read date on or after the run date."""
    return (
        read_schedule.filter(F.col("scheduledmeterreadingdate") >= run_date)
        .groupBy(F.col("meterreadingunit").alias("meter_reading_unit"))
        .agg(F.min("scheduledmeterreadingdate").alias("next_read_date"))
    )


def last_bills(
    billing_reads: DataFrame, meters: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Return the latest periodic read time and the number of joined read-meter pairs per meter and account."""
    latest_reads = aggregate_for_skew_join(
        filter_periodic_reads(billing_reads),
        join_keys,
        read_at=F.max("meter_reading_time"),
        reads=F.count("*"),
    )
    joined_df = latest_reads.join(
        count_by_columns(meters, *join_keys, *BILLING_ACCOUNT_KEY), list(join_keys)
    )
    return aggregate_for_skew_join(
        joined_df,
        BILLED_METER_KEY,
        last_read_time=F.max("read_at"),
        bills=F.expr("sum(reads * copies)"),
    )


def compute_bill_statistics(
    billing_reads: DataFrame,
    meters: DataFrame,
    join_keys: Sequence[str],
    next_read_dates: DataFrame,
    run_time: datetime,
    history_months: Sequence[int],
) -> DataFrame:
    """Compute the moments and date range of recent bills for each lookback period in ``history_months``.

    Each period has one row per meter, register, account and next read date. Bills whose route has no next read
    are excluded.
    """
    lookback_starts = {
        months: subtract_months(run_time, months) for months in history_months
    }
    lookback_structs = [
        F.struct(
            F.lit(months).alias("history_months"),
            timestamp_ntz_literal(start).alias("history_start"),
        )
        for months, start in lookback_starts.items()
    ]
    billed_at = F.col("meter_reading_time")
    recent_bill_stats = (
        filter_periodic_reads(billing_reads)
        .filter(billed_at > timestamp_ntz_literal(min(lookback_starts.values())))
        .join(next_read_dates, "meter_reading_unit")
        .select("*", F.inline(F.array(*lookback_structs)))
        .filter(billed_at > F.col("history_start"))
        .groupBy(*join_keys, "next_read_date", "history_months")
        .agg(
            *statistics.moment_aggregates(F.col("consumption_gl")),
            F.min(billed_at).alias("start_date"),
            F.max(billed_at).alias("end_date"),
        )
    )
    return aggregate_for_skew_join(
        recent_bill_stats.join(
            count_by_columns(meters, *join_keys, "register", *BILLING_ACCOUNT_KEY),
            list(join_keys),
        ),
        [*REGISTER_KEY, *BILLING_ACCOUNT_KEY, "next_read_date", "history_months"],
        start_date=F.min("start_date"),
        end_date=F.max("end_date"),
        total_days=whole_days_between(F.min("start_date"), F.max("end_date")),
        **{
            moment: F.expr(f"sum({moment} * copies)")
            for moment in statistics.MOMENT_COLUMNS
        },
    )


def compute_baselines(bill_stats: DataFrame, num_stddevs: float) -> DataFrame:
    """Convert the output of :func:`compute_bill_statistics` to rounded baseline metrics for publishing."""
    return bill_stats.select(
        *REGISTER_KEY,
        *BILLING_ACCOUNT_KEY,
        "next_read_date",
        F.col("total").cast(AMOUNT).alias("total_consumption"),
        statistics.rounded_mean().alias("avg_consumption"),
        statistics.rounded_stddev().alias("std_dev_consumption"),
        statistics.usage_limit(num_stddevs).alias("high_usage_limit"),
        "start_date",
        "end_date",
        "total_days",
        statistics.rounded_ratio(F.col("total"), F.col("total_days")).alias(
            "per_day_consumption"
        ),
    )


def compute_usage_since_last_bill(
    daily: DataFrame, last_bills_df: DataFrame
) -> DataFrame:
    """Sum consumption strictly after the last bill per account and device. ``daily`` may be a streaming DataFrame."""
    facts = daily.select(
        strip_leading_zeros("equipmentnumber").alias("meter_id"),
        F.col("businesspartnernumber").alias("business_partner_number"),
        F.col("contractaccount").cast("string").alias("connection_contract_number"),
        "equipmentnumber",
        "reading_datetime",
        "consumption",
    )
    return aggregate_for_skew_join(
        facts.join(last_bills_df, list(BILLED_METER_KEY)).filter(
            "reading_datetime > last_read_time"
        ),
        [*BILLED_METER_KEY, "equipmentnumber", "last_read_time"],
        usage=F.sum("consumption"),
        latest_fact_time=F.max("reading_datetime"),
    )


def get_meter_routes(billing_reads: DataFrame, meters: DataFrame) -> DataFrame:
    """Return each active meter's latest non-null route and first read date, based on its periodic reads."""
    route_by_time = F.when(
        F.isnotnull("meter_reading_unit"),
        F.struct("meter_reading_time", "meter_reading_unit"),
    )
    return (
        filter_periodic_reads(billing_reads)
        .dropna(subset=["meter_id", "meter_reading_time"])
        .groupBy("meter_id")
        .agg(
            F.max(route_by_time)["meter_reading_unit"].alias("meter_reading_unit"),
            F.to_date(F.min("meter_reading_time")).alias("first_day"),
        )
        .filter("meter_reading_unit IS NOT NULL")
        .join(
            filter_active_meters(meters).select("meter_id").distinct(),
            "meter_id",
            "left_semi",
        )
    )


def find_missed_reads(
    billing_reads: DataFrame,
    meters: DataFrame,
    read_schedule: DataFrame,
    run_date: date,
    grace_days: int = 3,
) -> DataFrame:
    """Find the scheduled reads on each active meter's route that have no periodic read within ``grace_days``.

    Scheduled and actual reads are merged into one row per meter and day, so the number of days bounds the size
    of each window partition.
    """
    periodic_reads = filter_periodic_reads(billing_reads).dropna(
        subset=["meter_id", "meter_reading_time"]
    )
    schedule = (
        read_schedule.selectExpr(
            "meterreadingunit AS meter_reading_unit", "scheduledmeterreadingdate AS day"
        )
        .filter(F.col("day") < run_date - timedelta(days=grace_days))
        .distinct()
    )
    scheduled_reads = (
        get_meter_routes(billing_reads, meters)
        .join(schedule, "meter_reading_unit")
        .filter("day > first_day")
    )
    actual_reads = periodic_reads.select(
        "meter_id", F.to_date("meter_reading_time").alias("day"), "meter_reading_time"
    )
    meter_window = Window.partitionBy("meter_id").orderBy(F.unix_date("day"))
    return (
        scheduled_reads.unionByName(actual_reads, allowMissingColumns=True)
        .groupBy("meter_id", "day")
        .agg(
            F.max("meter_reading_unit").alias("meter_reading_unit"),
            F.max("meter_reading_time").alias("read_at"),
        )
        .select(
            "meter_id",
            F.col("day").alias("scheduled_date"),
            "meter_reading_unit",
            F.max("read_at").over(meter_window).alias("previous_read_time"),
            F.count("read_at")
            .over(meter_window.rangeBetween(-grace_days, grace_days))
            .alias("reads_nearby"),
        )
        .filter("meter_reading_unit IS NOT NULL AND reads_nearby = 0")
        .drop("reads_nearby")
    )
