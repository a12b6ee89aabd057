"""Forecast a register's next bill from its billing history and the seasonality across all registers.

The model works in log space. The initial estimate is the register's deseasonalized level plus the global
seasonal effect. A regression then learns a correction from the register's outliers, its last bill and its own
seasonal sensitivity.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterworks.functions.statistics import clip
from meterworks.functions.times import timestamp_ntz_literal
from meterworks.models.regression import fit_median_regression
from meterworks.operators.billing import REGISTER_KEY
from meterworks.operators.series import with_running_sums
from meterworks.session import checkpoint_to_shared_dir

_FEATURES = ("outlier_excess", "last_excess", "own_season")
# Log-scale clipping bound: limits a bill to between roughly half and twice the typical amount.
_MAX_EXCESS = 0.7
# Shrinks the seasonal slope of a register with few bills toward the global slope.
_SLOPE_PRIOR = 0.05


def _log_amount(amount: Column) -> Column:
    return F.log1p(F.greatest(amount.cast("double"), F.lit(0.0)))


def _aggregate_by_month(bills: DataFrame) -> DataFrame:
    """Aggregate to one row per register and calendar month, which bounds the size of per-register windows."""
    return bills.groupBy(*REGISTER_KEY, "month").agg(
        _log_amount(F.avg("amount")).alias("size")
    )


def _global_seasonal_effect(training_bills: DataFrame) -> Column:
    """Return the average log deviation of bills from their register's mean for each row's ``month``."""
    deviation = clip(
        F.col("size") - F.avg("size").over(Window.partitionBy(*REGISTER_KEY)),
        _MAX_EXCESS,
    )
    effect_by_month = dict(
        _aggregate_by_month(training_bills)
        .withColumn("millionths", (deviation * 1e6).cast("bigint"))
        .groupBy(F.month("month"))
        .agg(F.sum("millionths") / F.count("*") / 1e6)
        .collect()
    )
    return F.element_at(
        F.lit([effect_by_month.get(month, 0.0) for month in range(1, 13)]),
        F.month("month"),
    )


def _build_monthly_features(bills: DataFrame, seasonal_effect: Column) -> DataFrame:
    """Build features for each register and billed month from strictly earlier months.

    ``steadied`` is the deseasonalized value clipped around the mean of the preceding months, so that a leak or
    a data entry error does not distort later months.
    """
    register_window = Window.partitionBy(*REGISTER_KEY).orderBy("month")
    prior_months_window = register_window.rowsBetween(Window.unboundedPreceding, -1)
    deseasonalized = F.col("size") - F.col("season")
    clip_center = F.coalesce("raw_level", deseasonalized)
    return (
        _aggregate_by_month(bills)
        .withColumn("season", seasonal_effect)
        .withColumn("raw_level", F.avg(deseasonalized).over(prior_months_window))
        .withColumn(
            "steadied", clip_center + clip(deseasonalized - clip_center, _MAX_EXCESS)
        )
        .withColumns(
            {
                "level": F.avg("steadied").over(prior_months_window),
                "latest": F.lag("steadied").over(register_window),
                "months": F.count("*").over(prior_months_window),
                "mean_season": F.avg("season").over(prior_months_window),
                "variance": F.var_pop("season").over(prior_months_window),
                "covariance": F.covar_pop("season", "steadied").over(
                    prior_months_window
                ),
            }
        )
        .filter("months > 0")
        .selectExpr(
            *REGISTER_KEY,
            "month",
            "level + season AS usual",
            "raw_level - level AS outlier_excess",
            "latest - level AS last_excess",
            f"covariance / (variance + {_SLOPE_PRIOR} / months) * (season - mean_season) AS own_season",
        )
    )


def forecast_bills(bills: DataFrame, training_cutoff: datetime) -> DataFrame:
    """Train on bills before ``training_cutoff`` and predict each later bill from the bills preceding it.

    ``baseline`` is the simple mean of the preceding bills and the fallback prediction in a register's first month.
    """
    bills = checkpoint_to_shared_dir(
        bills.withColumn("month", F.trunc(F.to_date("meter_reading_time"), "month"))
    )
    is_training = F.col("meter_reading_time") < timestamp_ntz_literal(training_cutoff)
    features = checkpoint_to_shared_dir(
        _build_monthly_features(
            bills, _global_seasonal_effect(bills.filter(is_training))
        )
    )
    training_df = (
        bills.filter(is_training)
        .join(features, [*REGISTER_KEY, "month"])
        .select(
            *_FEATURES, (_log_amount(F.col("amount")) - F.col("usual")).alias("excess")
        )
    )
    correction = fit_median_regression(
        checkpoint_to_shared_dir(training_df), _FEATURES, "excess"
    )
    bills_with_count = bills.withColumn("bills", F.lit(1))
    bill_date = F.to_date("meter_reading_time")
    prediction = F.coalesce(F.expm1(F.col("usual") + correction), "baseline")
    return (
        with_running_sums(
            bills_with_count,
            REGISTER_KEY,
            ["meter_reading_time"],
            ["amount", "bills"],
            bill_date,
        )
        .filter(~is_training & (F.col("bills_so_far") > 1))
        .withColumn(
            "baseline", F.expr("double(amount_so_far - amount) / (bills_so_far - 1)")
        )
        .join(features, [*REGISTER_KEY, "month"], "left")
        .select(
            *REGISTER_KEY,
            "meter_reading_time",
            F.col("amount").alias("actual"),
            "baseline",
            F.round(F.greatest(prediction, F.lit(0.0)), 2).alias("predicted"),
        )
    )
