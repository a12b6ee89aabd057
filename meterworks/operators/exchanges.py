"""Compare replaced meters with their replacements. A jump in billed usage shows that the old meter under-registered."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterworks.functions.identifiers import strip_leading_zeros
from meterworks.functions.times import (
    SECONDS_PER_DAY,
    MICROSECONDS_PER_SECOND,
    epoch_microseconds,
)
from meterworks.operators.billing import MAIN_REGISTER


def find_meter_exchanges(installed_meters: DataFrame) -> DataFrame:
    """Return ``old_meter_id``, ``new_meter_id`` and ``exchange_date`` for consecutive meters at each installation.

    If several meters are installed on one day, the lowest id is the new meter of that exchange and the highest
    id is the old meter of the next.
    """
    installation_window = Window.partitionBy("installation").orderBy("exchange_date")
    return (
        installed_meters.filter(F.col("installation").rlike(r"\A[0-9]+\z"))
        .dropna(subset=["equipmentnumber", "devicevaliditystartdate"])
        .groupBy(
            "installation", strip_leading_zeros("equipmentnumber").alias("meter_id")
        )
        .agg(F.min("devicevaliditystartdate").alias("exchange_date"))
        .groupBy("installation", "exchange_date")
        .agg(
            F.min("meter_id").alias("new_meter_id"),
            F.max("meter_id").alias("last_meter_id"),
        )
        .select(
            F.lag("last_meter_id").over(installation_window).alias("old_meter_id"),
            "new_meter_id",
            "exchange_date",
        )
        .dropna()
        .distinct()
    )


def _compute_billed_rates(
    exchanges: DataFrame, bills: DataFrame, meter_column: str, side: str
) -> DataFrame:
    """Compute each meter's bill count and daily usage rate before or after an exchange date, using running totals."""
    first_bill = F.min("first")
    last_bill_time = F.max("last")
    running_window = Window.partitionBy(meter_column).orderBy(
        F.asc("exchange_date") if side == "before" else F.desc("exchange_date")
    )
    dated_bills = bills.select(
        F.col("meter_id").alias(meter_column),
        F.to_date("meter_reading_time").alias("exchange_date"),
        F.struct(
            epoch_microseconds("meter_reading_time").alias("tick"), "amount"
        ).alias("bill"),
    )
    elapsed_days = (
        last_bill_time.over(running_window) - first_bill.over(running_window).tick
    ) / (SECONDS_PER_DAY * MICROSECONDS_PER_SECOND)
    usage = (
        F.sum("amount").over(running_window) - first_bill.over(running_window).amount
    ).cast("double")
    return (
        dated_bills.unionByName(
            exchanges.selectExpr(meter_column, "exchange_date", "true AS asked"),
            allowMissingColumns=True,
        )
        .groupBy(meter_column, "exchange_date")
        .agg(
            F.count("bill").alias("bills"),
            F.sum("bill.amount").alias("amount"),
            F.min("bill").alias("first"),
            F.max("bill.tick").alias("last"),
            F.max("asked").alias("asked"),
        )
        .withColumns(
            {
                f"bills_{side}": F.sum("bills").over(running_window),
                f"rate_{side}": F.try_divide(usage, elapsed_days),
            }
        )
        .filter("asked")
        .select(meter_column, "exchange_date", f"bills_{side}", f"rate_{side}")
    )


def compute_usage_around_exchanges(exchanges: DataFrame, bills: DataFrame) -> DataFrame:
    """Compute the daily usage billed to the old meter up to each exchange and to the new meter from then on.

    A rate excludes the earliest bill, whose billing period is unknown, so it requires at least two bills.
    """
    main_register_bills = bills.filter(F.col("register") == MAIN_REGISTER)
    return (
        exchanges.join(
            _compute_billed_rates(
                exchanges, main_register_bills, "old_meter_id", "before"
            ),
            ["old_meter_id", "exchange_date"],
        )
        .join(
            _compute_billed_rates(
                exchanges, main_register_bills, "new_meter_id", "after"
            ),
            ["new_meter_id", "exchange_date"],
        )
        .selectExpr(
            *exchanges.columns,
            "bills_before",
            "bills_after",
            "rate_before",
            "rate_after",
            "IF(rate_before > 0, rate_after / rate_before, NULL) AS rate_ratio",
        )
    )
