"""Point-in-time occupancy: match each meter to its occupant on the reading date rather than the run date."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterworks.functions.identifiers import strip_leading_zeros
from meterworks.operators.attribution import (
    ACCOUNT_KEY,
    DEVICE_VALIDITY_RANGE,
    DEVICE_REGISTER_KEY,
    OCCUPANCY_RANGE,
)
from meterworks.operators.counters import advance
from meterworks.operators.readings import METER_KEYS
from meterworks.operators.relations import aggregate_for_skew_join
from meterworks.schemas import COUNTER
from meterworks.session import checkpoint_to_shared_dir


def _with_occupancy_period(meter_contracts: DataFrame) -> DataFrame:
    """Intersect device validity and occupancy as ``first_day`` to ``last_day``, dropping contracts with no overlap."""
    start_columns, end_columns = zip(DEVICE_VALIDITY_RANGE, OCCUPANCY_RANGE)
    return (
        meter_contracts.dropna(subset=[*start_columns, *end_columns])
        .withColumns(
            {"first_day": F.greatest(*start_columns), "last_day": F.least(*end_columns)}
        )
        .filter("first_day <= last_day")
    )


def _key_contracts_by_meter(meter_contracts: DataFrame) -> DataFrame:
    """Add the ``meter_id`` join key used by readings, and drop the all-zero placeholder devices."""
    return meter_contracts.withColumn(
        "meter_id", strip_leading_zeros("equipmentnumber")
    ).filter("meter_id != ''")


def _aggregate_by_meter_day(steps: DataFrame) -> DataFrame:
    """Aggregate reading steps per meter and date. Contracts have daily granularity, so the join needs no finer grain."""
    return checkpoint_to_shared_dir(
        steps.filter("previous_time IS NOT NULL")
        .groupBy(*METER_KEYS, F.to_date("reading_datetime").alias("day"))
        .agg(
            F.sum(advance()).alias("consumption"),
            F.count("*").alias("readings"),
            F.min("reading_datetime").alias("first_time"),
            F.max("reading_datetime").alias("last_time"),
        )
    )


def _with_contract_summary(
    meter_days: DataFrame, contracts: DataFrame, **aggregations: Column
) -> DataFrame:
    """Add aggregates over the meter's contracts to each meter-day.

    The aggregates use an inner join so that Spark can split skewed partitions on either side when one meter
    has very many contracts.
    """
    summaries = aggregate_for_skew_join(
        meter_days.join(contracts.distinct(), "meter_id"),
        [*METER_KEYS, "day"],
        **aggregations,
    )
    return meter_days.join(summaries, [*METER_KEYS, "day"], "left")


def compute_occupant_usage(steps: DataFrame, meter_contracts: DataFrame) -> DataFrame:
    """Sum consumption per meter and occupying account on the reading date. Overlaps resolve to the latest move-in."""
    contracts = _key_contracts_by_meter(_with_occupancy_period(meter_contracts)).select(
        "meter_id",
        "first_day",
        "last_day",
        F.struct("utilitiesmoveindate", *reversed(ACCOUNT_KEY)).alias("claim"),
    )
    occupant = F.max(
        F.when(F.expr("day BETWEEN first_day AND last_day"), F.col("claim"))
    )
    return (
        _with_contract_summary(
            _aggregate_by_meter_day(steps), contracts, occupant=occupant
        )
        .groupBy(
            *METER_KEYS, *(F.col("occupant")[name].alias(name) for name in ACCOUNT_KEY)
        )
        .agg(
            F.sum("consumption").cast(COUNTER).alias("consumption"),
            F.sum("readings").alias("readings"),
            F.min("first_time").alias("first_time"),
            F.max("last_time").alias("last_time"),
        )
    )


def compute_vacant_usage(steps: DataFrame, meter_contracts: DataFrame) -> DataFrame:
    """Sum consumption between a move-out and the next move-in, per meter and vacancy."""
    move_in, move_out = (F.col(name) for name in OCCUPANCY_RANGE)
    day = F.col("day")
    return (
        _with_contract_summary(
            _aggregate_by_meter_day(steps.filter(advance() > 0)),
            _key_contracts_by_meter(meter_contracts)
            .select("meter_id", move_in, move_out)
            .dropna(),
            occupied=F.max(day.between(move_in, move_out)),
            vacant_since=F.max(F.when(move_out < day, move_out)),
        )
        .filter("NOT occupied AND vacant_since IS NOT NULL")
        .groupBy(*METER_KEYS, "vacant_since")
        .agg(
            F.sum("consumption").cast(COUNTER).alias("consumption"),
            F.count("*").cast("int").alias("days_with_use"),
            F.max("last_time").alias("last_use"),
        )
    )


def find_overlapping_occupancies(
    meter_contracts: DataFrame, run_date: date
) -> DataFrame:
    """Return the periods in which two accounts occupy the same register.

    Two occupancies overlap if and only if one contains the other's start date. Each register's start dates are
    indexed, and each occupancy is equi-joined on the indices it covers, so the join produces only overlapping pairs.
    """
    register_key = list(DEVICE_REGISTER_KEY)
    occupancies = (
        _key_contracts_by_meter(_with_occupancy_period(meter_contracts))
        .select(*register_key, "contractaccount", "first_day", "last_day")
        .dropna()
        .distinct()
    )
    date_indices = (
        occupancies.selectExpr(
            *register_key, "stack(2, first_day, 1, last_day, 0) AS (day, starts)"
        )
        .groupBy(*register_key, "day")
        .agg(F.max("starts").alias("starts"))
        .select(
            *register_key,
            "day",
            F.sum("starts").over(Window.partitionBy(*register_key).orderBy("day")),
        )
    )
    indexed_occupancies = occupancies.join(
        date_indices.toDF(*register_key, "first_day", "first_number"),
        [*register_key, "first_day"],
    )
    occupancy_starts = indexed_occupancies.selectExpr(
        *register_key,
        "contractaccount AS newcomer",
        "first_day AS overlap_start",
        "last_day AS newcomer_last_day",
        "first_number AS number",
    )
    return (
        indexed_occupancies.join(
            date_indices.toDF(*register_key, "last_day", "last_number"),
            [*register_key, "last_day"],
        )
        .withColumn("number", F.explode(F.sequence("first_number", "last_number")))
        .join(occupancy_starts, [*register_key, "number"])
        .filter("contractaccount != newcomer")
        .select(
            *register_key,
            F.least("contractaccount", "newcomer").alias("account_low"),
            F.greatest("contractaccount", "newcomer").alias("account_high"),
            "overlap_start",
            F.least("last_day", "newcomer_last_day").alias("overlap_end"),
        )
        .distinct()
        .withColumn(
            "covers_run_date",
            F.lit(run_date).between(F.col("overlap_start"), F.col("overlap_end")),
        )
    )
