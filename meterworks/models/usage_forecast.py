"""Forecast each account's daily consumption for the coming week.

The model works in log space. The initial estimate is the account's weekday or weekend median, plus its recent
drift and any level shift in the last few days, such as a new or repaired leak. Backtesting that estimate on
every earlier week of all accounts provides the training data for a regression that corrects it.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from meterworks.functions.statistics import clip
from meterworks.functions.times import SECONDS_PER_DAY
from meterworks.models.regression import fit_median_regression
from meterworks.operators.attribution import ACCOUNT_KEY
from meterworks.schemas import TOTAL
from meterworks.session import checkpoint_to_shared_dir

_FEATURES = ("weekend", "contrast", "drift", "recent_drift", "weekday_habit", "shift")
_DAYS_PER_WEEK = 7
_SHIFT_DAYS = 3
# Log-scale thresholds: the cap on one day's contribution to drift, and the largest change treated as noise.
_MAX_EXCESS = 0.6
_DAILY_NOISE = 0.4


def _exponentially_weighted_mean(
    value: Column, half_life_days: int, window: WindowSpec, prior_weight: float
) -> Column:
    """Return a mean whose weights decay with age relative to the row's week, shrunk toward zero if data is sparse."""
    weight = F.when(value.isNotNull(), F.pow(2.0, F.col("day") / half_life_days))
    prior = prior_weight * F.pow(2.0, F.col("week") * _DAYS_PER_WEEK / half_life_days)
    return F.zeroifnull(
        F.try_divide(
            F.sum(value * weight).over(window), F.sum(weight).over(window) + prior
        )
    )


def _expanding_week_window(end_week_offset: int, *partition_cols: str) -> WindowSpec:
    """Return a window from an account's first day through the week at ``end_week_offset`` from the row's week."""
    return (
        Window.partitionBy(*ACCOUNT_KEY, *partition_cols)
        .orderBy("week")
        .rangeBetween(Window.unboundedPreceding, end_week_offset)
    )


def _build_weekly_features(daily_usage: DataFrame, forecast_start: date) -> DataFrame:
    """Build each day's features from its account's earlier weeks. Week 0 begins on ``forecast_start``."""
    history_window = _expanding_week_window(-1)
    day_type_window = _expanding_week_window(-1, "weekend")
    weekday_window = _expanding_week_window(-1, "weekday")
    shift_window = (
        Window.partitionBy(*ACCOUNT_KEY).orderBy("day").rowsBetween(1 - _SHIFT_DAYS, 0)
    )
    log_usage = F.log1p("actual")
    clipped_excess = clip(F.col("excess"), _MAX_EXCESS)
    return (
        daily_usage.withColumn("day", F.datediff("reading_date", F.lit(forecast_start)))
        .filter(F.col("day") < _DAYS_PER_WEEK)
        .selectExpr(
            "*",
            f"floor(day / {_DAYS_PER_WEEK}) AS week",
            "weekday(reading_date) AS weekday",
            "int(weekday(reading_date) >= 5) AS weekend",
        )
        .withColumns(
            {
                "known_days": F.count("*").over(history_window),
                "known_total": F.sum("actual").over(history_window),
                "level": F.percentile(log_usage, 0.5).over(history_window),
            }
        )
        .withColumns(
            {
                "typical": F.coalesce(
                    F.percentile(log_usage, 0.5).over(day_type_window), "level"
                ),
                "excess": log_usage
                - F.percentile(log_usage, 0.5).over(
                    _expanding_week_window(0, "weekend")
                ),
            }
        )
        .withColumn("lately", F.percentile("excess", 0.5).over(shift_window))
        .withColumns(
            {
                "drift": _exponentially_weighted_mean(
                    clipped_excess, 14, day_type_window, prior_weight=0.1
                ),
                "weekday_habit": _exponentially_weighted_mean(
                    clipped_excess, 28, weekday_window, prior_weight=2
                ),
                "recent_drift": _exponentially_weighted_mean(
                    clipped_excess, 3, history_window, prior_weight=0.1
                ),
                "latest": F.max_by("lately", "day").over(history_window),
            }
        )
        .filter(F.col("known_days") >= _DAYS_PER_WEEK)
        .withColumns(
            {
                "baseline": F.expr("double(known_total) / known_days"),
                "contrast": F.col("typical") - F.col("level"),
                "shift": F.col("latest") - clip(F.col("latest"), _DAILY_NOISE),
            }
        )
        .withColumn("usual", F.expr("typical + drift + shift"))
        .select(
            *ACCOUNT_KEY,
            "week",
            "reading_date",
            "actual",
            "baseline",
            *_FEATURES,
            "usual",
        )
    )


def forecast_week(daily: DataFrame, forecast_start: date) -> DataFrame:
    """Forecast the metered days of the week from ``forecast_start`` for accounts with at least seven days of history.

    Forecasts do not depend on consumption on or after that date. ``baseline`` is the account's simple mean.
    """
    daily_usage = (
        daily.filter(
            (F.col("read_interval") == SECONDS_PER_DAY) & (F.col("consumption") >= 0)
        )
        .groupBy(*ACCOUNT_KEY, F.to_date("reading_datetime").alias("reading_date"))
        .agg(F.sum("consumption").cast(TOTAL).alias("actual"))
    )
    features = checkpoint_to_shared_dir(
        _build_weekly_features(daily_usage, forecast_start)
    )
    training_df = features.filter("week < 0").withColumn(
        "miss", F.log1p("actual") - F.col("usual")
    )
    prediction = F.expm1(
        F.col("usual") + fit_median_regression(training_df, _FEATURES, "miss")
    )
    return features.filter("week = 0").select(
        *ACCOUNT_KEY,
        "reading_date",
        "actual",
        "baseline",
        F.round(F.greatest(prediction, F.lit(0.0)), 2).alias("predicted"),
    )
