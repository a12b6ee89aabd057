"""Consumption reports per account and district, built from the hourly and daily facts."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterworks.functions.times import hours_interval
from meterworks.operators.attribution import ACCOUNT_KEY
from meterworks.operators.readings import is_read_after
from meterworks.operators.relations import null_safe_join, aggregate_for_skew_join
from meterworks.schemas import TOTAL
from meterworks.session import checkpoint_to_shared_dir

FACT_METER_KEYS = ("feed", "headend_meter_id")
FACT_SERIES_KEYS = ("headend_meter_id", "feed")
NIGHT_HOURS = (2, 3, 4)

# Conversions for the units and time zones that meters report.
GALLONS_PER_UNIT = {"GAL": "1", "CF": "7.48052"}
HOURS_TO_UTC = {"PST": 8, "EST": 5, "UTC": 0, "GMT": 0}

_QUANTILE_ACCURACY = 10_000
_PERCENTILE_STEPS = 200


def _sum_consumption(alias: str = "consumption") -> Column:
    return F.sum("consumption").cast(TOTAL).alias(alias)


def with_report_dimensions(facts_df: DataFrame) -> DataFrame:
    """Add the columns that reports group by: ``district``, ``reading_date`` and ``hour_of_day``."""
    return facts_df.selectExpr(
        "*",
        "regionalstructuregrouping AS district",
        "to_date(reading_datetime) AS reading_date",
        "hour(reading_datetime) AS hour_of_day",
    )


def _drop_negative_deltas(hourly_df: DataFrame) -> DataFrame:
    """Filter out the negative deltas caused by counter resets and add the report dimensions."""
    return with_report_dimensions(hourly_df.filter("consumption >= 0"))


def deduplicate_meter_intervals(
    facts_df: DataFrame, **period_exprs: Column
) -> DataFrame:
    """Deduplicate meter intervals across registers and accounts, dropping rows with a null meter ID.

    The facts must already be purged, which eliminates hot keys. Input already partitioned by meter is not reshuffled.
    Otherwise it is shuffled by meter and any ``period_exprs``, which are added as columns, so that downstream
    aggregations and joins on those keys can reuse the shuffle.
    """
    measurement_cols = ("reading_datetime", "consumption")
    window = Window.partitionBy(*FACT_SERIES_KEYS, *period_exprs).orderBy(
        *measurement_cols
    )
    return (
        facts_df.filter("headend_meter_id IS NOT NULL")
        .select(*FACT_METER_KEYS, *measurement_cols)
        .withColumns(period_exprs)
        .withColumn("is_first", F.row_number().over(window) == F.rank().over(window))
        .filter("is_first")
        .drop("is_first")
    )


def compute_monthly_usage(daily_df: DataFrame) -> DataFrame:
    """Compute each account's consumption, peak day and month-over-month change per calendar month."""
    account_window = Window.partitionBy(*ACCOUNT_KEY).orderBy("month_start")
    is_consecutive = F.lag("month_start").over(account_window) == F.add_months(
        "month_start", -1
    )
    change = F.col("consumption") - F.lag("consumption").over(account_window)
    return (
        with_report_dimensions(daily_df)
        .groupBy(*ACCOUNT_KEY, "reading_date")
        .agg(_sum_consumption())
        .groupBy(*ACCOUNT_KEY, F.trunc("reading_date", "month").alias("month_start"))
        .agg(
            _sum_consumption(),
            F.count("*").cast("int").alias("days_with_data"),
            F.min_by(
                "reading_date", F.struct(-F.col("consumption"), "reading_date")
            ).alias("peak_date"),
            F.max("consumption").alias("peak_consumption"),
        )
        .withColumn("change_from_previous", F.when(is_consecutive, change).cast(TOTAL))
    )


def compute_district_demand(hourly_df: DataFrame) -> DataFrame:
    """Compute each district's daily demand, peak hour and minimum night flow.

    Grouping sets aggregate the facts by hour and by meter in a single pass.
    """
    day_keys = ["district", "reading_date"]
    grouping_sets = [[*day_keys, "hour_of_day"], [*day_keys, "headend_meter_id"]]
    is_hourly_total = F.isnotnull("hour_of_day")
    return (
        _drop_negative_deltas(hourly_df)
        .groupingSets(grouping_sets, *day_keys, "hour_of_day", "headend_meter_id")
        .agg(_sum_consumption())
        .withColumn("consumption", F.when(is_hourly_total, F.col("consumption")))
        .groupBy(*day_keys)
        .agg(
            _sum_consumption(),
            F.count("headend_meter_id").alias("meters"),
            F.max_by(
                "hour_of_day", F.struct("consumption", -F.col("hour_of_day"))
            ).alias("peak_hour"),
            F.max("consumption").alias("peak_consumption"),
            F.min(
                F.when(F.col("hour_of_day").isin(*NIGHT_HOURS), F.col("consumption"))
            ).alias("night_minimum"),
        )
    )


def rank_top_consumers(
    daily_df: DataFrame, after: datetime, top_n: int = 10
) -> DataFrame:
    """Return each district's top business partners by consumption, including ties, with their share of its total."""
    partners_df = checkpoint_to_shared_dir(
        with_report_dimensions(daily_df)
        .filter(is_read_after(after) & F.isnotnull("businesspartnernumber"))
        .groupBy("district", "businesspartnernumber")
        .agg(_sum_consumption(), F.count_distinct("contractaccount").alias("accounts"))
        .filter("consumption > 0")
    )
    usage_rank = F.rank().over(
        Window.partitionBy("district").orderBy(F.desc("consumption"))
    )
    top_df = partners_df.withColumn("usage_rank", usage_rank).filter(
        F.col("usage_rank") <= top_n
    )
    return (
        null_safe_join(
            top_df,
            partners_df.groupBy("district").agg(_sum_consumption("district_total")),
            ["district"],
        )
        .withColumn(
            "district_share", F.expr("double(consumption) / double(district_total)")
        )
        .drop("district_total")
    )


def compute_peer_ranks(daily_df: DataFrame, after: datetime) -> DataFrame:
    """Compute each account's consumption and percentile within its district, accurate to about half a point.

    Accounts are ranked against their district's approximate quantiles to avoid sorting each district.
    """
    accounts_df = checkpoint_to_shared_dir(
        with_report_dimensions(daily_df)
        .filter(is_read_after(after))
        .groupBy("district", *ACCOUNT_KEY)
        .agg(_sum_consumption())
    )
    probabilities_sql = ", ".join(
        f"{step / _PERCENTILE_STEPS}D" for step in range(1, _PERCENTILE_STEPS + 1)
    )
    approx_quantiles = F.expr(
        f"percentile_approx(double(consumption), array({probabilities_sql}), {_QUANTILE_ACCURACY})"
    )
    quantiles_df = aggregate_for_skew_join(
        accounts_df, ["district"], quantiles=approx_quantiles
    )
    quantile_rank = F.size(
        F.filter(
            "quantiles",
            lambda quantile: quantile <= F.col("consumption").cast("double"),
        )
    )
    return (
        null_safe_join(accounts_df, quantiles_df, ["district"])
        .withColumn("peer_percentile", quantile_rank * 100 / _PERCENTILE_STEPS)
        .drop("quantiles")
    )


def compute_hourly_percentiles(hourly_df: DataFrame) -> DataFrame:
    """Compute the approximate median, 90th and 99th percentile of consumption per district and hour of day."""
    percentiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    quantiles = F.percentile_approx(
        "consumption", list(percentiles.values()), _QUANTILE_ACCURACY
    )
    return (
        _drop_negative_deltas(hourly_df)
        .groupBy("hour_of_day", "district")
        .agg(
            F.count("*").alias("fact_rows"),
            *(quantiles[i].alias(name) for i, name in enumerate(percentiles)),
        )
        .select("district", "hour_of_day", "fact_rows", *percentiles)
    )


def compute_load_profiles(hourly_df: DataFrame) -> DataFrame:
    """Compute each account's mean and median consumption by hour of day, for weekdays and weekends.

    The median is exact and is computed over one sum per calendar day. The sums and the median share a single
    shuffle on the output key, which splits even the largest account into 48 groups.
    """
    consumption = F.col("consumption").cast("double")
    profile_keys = (*ACCOUNT_KEY, "is_weekend", "hour_of_day")
    return (
        _drop_negative_deltas(hourly_df)
        .select(*ACCOUNT_KEY, "hour_of_day", "reading_date", "consumption")
        .withColumn("is_weekend", F.weekday("reading_date") >= 5)
        .repartition(*profile_keys)
        .groupBy(*profile_keys, "reading_date")
        .agg(_sum_consumption())
        .groupBy(*profile_keys)
        .agg(
            F.count("*").alias("hours"),
            (F.sum("consumption").cast("double") / F.count("*")).alias(
                "mean_consumption"
            ),
            F.median(consumption).alias("median_consumption"),
        )
    )


def _lookup_code(column_name: str, mapping: dict) -> Column:
    """Look up a code in ``mapping``, ignoring case and surrounding spaces. Unknown codes yield null."""
    lookup_map = F.create_map(
        *(F.lit(item) for entry in mapping.items() for item in entry)
    )
    return F.try_element_at(lookup_map, F.upper(F.trim(column_name)))


def standardize_usage(hourly_df: DataFrame) -> DataFrame:
    """Compute each account's consumption in gallons per UTC day. Feed B has no unit and always reports gallons."""
    unit_factor = F.when(F.col("feed") == "b", "1").otherwise(
        _lookup_code("unit_of_measure", GALLONS_PER_UNIT)
    )
    utc_time = F.col("reading_datetime") + _lookup_code(
        "timezone", HOURS_TO_UTC
    ) * hours_interval(1)
    return hourly_df.groupBy(*ACCOUNT_KEY, F.to_date(utc_time).alias("utc_date")).agg(
        F.sum(F.col("consumption") * unit_factor.cast("decimal(6,5)"))
        .cast("decimal(28,7)")
        .alias("gallons"),
        F.count("*").alias("fact_rows"),
        F.count_if(unit_factor.isNull()).alias("unknown_unit_rows"),
    )
