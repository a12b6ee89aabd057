"""Fit an annual sinusoid to each register's bills to derive a seasonally adjusted high-usage limit."""

import calendar
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterworks.functions.statistics import moment_aggregates
from meterworks.operators.billing import REGISTER_KEY

_MIN_MONTHS = 6
_ZERO_TOLERANCE = 0.001


def _snap_to_zero(value: Column) -> Column:
    return F.when(F.abs(value) < _ZERO_TOLERANCE, 0.0).otherwise(value)


def fit_seasonal_baselines(
    bills: DataFrame, month: int, deviations: float
) -> DataFrame:
    """Fit a level and a sinusoid by least squares, and return the expected bill and usage limit for ``month``.

    With two regressors the fit has a closed form in means and covariances, so one aggregation fits all
    registers. Registers billed in fewer than six distinct months of the year are excluded.
    """
    bill_month = F.month("meter_reading_time")
    angle = bill_month * (math.tau / 12)
    sine = F.sin(angle)
    cosine = F.cos(angle)
    amount = F.col("amount")
    fitted_df = (
        bills.groupBy(*REGISTER_KEY)
        .agg(
            *moment_aggregates(amount),
            F.expr("bit_count(bit_or(shiftleft(1, month(meter_reading_time))))").alias(
                "months"
            ),
            F.avg(sine).alias("mean_sine"),
            F.avg(cosine).alias("mean_cosine"),
            F.var_pop(sine).alias("ss"),
            F.var_pop(cosine).alias("cc"),
            F.covar_pop(sine, cosine).alias("sc"),
            F.covar_pop(sine, amount).alias("sy"),
            F.covar_pop(cosine, amount).alias("cy"),
        )
        .filter(F.col("months") >= _MIN_MONTHS)
        .selectExpr(
            "*",
            "(sy * cc - cy * sc) / (ss * cc - sc * sc) AS a",
            "(cy * ss - sy * sc) / (ss * cc - sc * sc) AS b",
            "double(amounts * squares - total * total) / amounts / amounts AS variance",
        )
    )
    level = F.expr("double(total) / amounts - a * mean_sine - b * mean_cosine")
    residual_sd = F.expr("sqrt(greatest(variance - a * sy - b * cy, 0))")
    expected = (
        level
        + F.col("a") * math.sin(month * math.tau / 12)
        + F.col("b") * math.cos(month * math.tau / 12)
    )
    month_name = calendar.Month(month).name.lower()
    output_cols = {
        "level": level,
        "amplitude": F.hypot("a", "b"),
        "residual_sd": residual_sd,
        f"{month_name}_expected": expected,
        f"{month_name}_limit": expected + deviations * residual_sd,
    }
    return fitted_df.select(
        *REGISTER_KEY,
        F.col("amounts").alias("bills"),
        *(_snap_to_zero(value).alias(name) for name, value in output_cols.items()),
    )
