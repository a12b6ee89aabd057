"""Score each account's risk of a leak alert in the coming week.

Features are computed per account as of the run date and the same weekday of each earlier week. The earlier
weeks have known labels and are used to train a logistic regression. Week 0 ends at the run date, week 1 seven
days before it, and so on; a week's label is whether the following week had a night of continuous flow.
"""

from datetime import date, datetime, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterworks.functions.identifiers import to_numeric_key
from meterworks.functions.times import SECONDS_PER_DAY, start_of_day, ceil_period_number
from meterworks.operators.attribution import ACCOUNT_KEY, get_current_contracts
from meterworks.operators.delivery import LEAK
from meterworks.operators.relations import count_by_columns, null_safe_join
from meterworks.operators.usage import NIGHT_HOURS
from meterworks.session import checkpoint_to_shared_dir

_FEATURES = (
    "night_flow",
    "last_base_flow",
    "leak_nights",
    "usage_trend",
    "device_age_years",
    "earlier_alerts",
)
_DAYS_PER_WEEK = 7
_ALERT_LOOKBACK_WEEKS = 12
_NUM_RANK_BUCKETS = 100


def history_start(run_date: date, training_weeks: int | None) -> datetime | None:
    """Return the start time covering the training weeks, one earlier week for the trend, and the current week."""
    return (
        None
        if training_weeks is None
        else start_of_day(run_date) - timedelta(weeks=training_weeks + 2)
    )


def _build_weekly_features(
    hourly: DataFrame, run_date: date, leak_threshold: int
) -> DataFrame:
    """Build flow features per account and week, with the ``leaks_next`` label where it is known."""
    nights_ago = F.unix_date(F.lit(run_date)) - ceil_period_number(
        "reading_datetime", SECONDS_PER_DAY
    )
    flow = F.greatest(F.col("consumption").cast("double"), F.lit(0.0))
    nightly_flows = (
        hourly.withColumn("nights_ago", nights_ago)
        .filter("nights_ago >= 0")
        .groupBy(*ACCOUNT_KEY, "nights_ago")
        .agg(
            F.min(flow).alias("base_flow"),
            F.min(F.when(F.hour("reading_datetime").isin(*NIGHT_HOURS), flow)).alias(
                "night_flow"
            ),
            F.avg(flow).alias("mean_flow"),
        )
    )
    account_window = Window.partitionBy(*ACCOUNT_KEY).orderBy("week")
    previous_week_flow = F.coalesce(
        F.max("mean_flow").over(account_window.rangeBetween(1, 1)), "mean_flow"
    )
    return (
        nightly_flows.groupBy(
            *ACCOUNT_KEY, F.floor(F.col("nights_ago") / _DAYS_PER_WEEK).alias("week")
        )
        .agg(
            F.zeroifnull(F.median("night_flow")).alias("night_flow"),
            F.min_by("base_flow", "nights_ago").alias("last_base_flow"),
            F.count_if(F.col("base_flow") > leak_threshold).alias("leak_nights"),
            F.median("mean_flow").alias("mean_flow"),
        )
        .withColumns(
            {
                "usage_trend": (F.col("mean_flow") + 1) / (previous_week_flow + 1),
                "leaks_next": (
                    F.max("leak_nights").over(account_window.rangeBetween(-1, -1)) > 0
                ).cast("double"),
            }
        )
    )


def _count_prior_alerts(audit: DataFrame, run_date: date) -> DataFrame:
    """Count, per account and week, the days with a leak alert in the twelve weeks up to that week's end."""
    alert_week = F.floor((F.datediff(F.lit(run_date), "sent_on") - 1) / _DAYS_PER_WEEK)
    alert_days = (
        audit.filter(F.col("event_type") == LEAK)
        .withColumn("contractaccount", to_numeric_key("contractaccount"))
        .select(*ACCOUNT_KEY, F.to_date("created_at").alias("sent_on"))
        .distinct()
        .withColumn(
            "week",
            F.explode(F.sequence(alert_week - _ALERT_LOOKBACK_WEEKS + 1, alert_week)),
        )
    )
    return count_by_columns(alert_days, *ACCOUNT_KEY, "week", name="earlier_alerts")


def _fit_risk_model(training_df: DataFrame) -> Column:
    """Fit the model and return a leak probability expression, or the smoothed base rate if a class is missing."""
    ((num_examples, num_positives),) = training_df.agg(
        F.count("*"), F.count_if(F.col("leaks_next") > 0)
    ).collect()
    if num_positives in (0, num_examples):
        return F.lit((num_positives + 1) / (num_examples + 2))
    terms = [F.log1p(name) for name in _FEATURES]
    model = LogisticRegression(labelCol="leaks_next", regParam=0.01, tol=1e-4).fit(
        training_df.select(
            "leaks_next", array_to_vector(F.array(*terms)).alias("features")
        )
    )
    log_odds = sum(
        (term * float(weight) for term, weight in zip(terms, model.coefficients)),
        F.lit(model.intercept),
    )
    return 1 / (1 + F.exp(-log_odds))


def _with_risk_rank(scored_df: DataFrame) -> DataFrame:
    """Add ``risk_rank``, one plus the number of higher-risk accounts, using bucket counts to avoid a global sort."""
    risk_counts = count_by_columns(scored_df, "risk", name="accounts").withColumn(
        "band", F.floor(F.col("risk") * _NUM_RANK_BUCKETS)
    )
    bucket_offsets = (
        risk_counts.groupBy(F.col("band").alias("own_band"))
        .agg(F.sum("accounts").alias("accounts"))
        .withColumn("band", F.explode(F.sequence(F.lit(0), "own_band")))
        .groupBy("band")
        .agg(F.expr("sum(IF(own_band > band, accounts, 0))").alias("ahead"))
    )
    bucket_window = Window.partitionBy("band").orderBy(F.desc("risk"))
    rank = (
        F.col("ahead") + F.sum("accounts").over(bucket_window) - F.col("accounts") + 1
    )
    return scored_df.join(
        risk_counts.join(F.broadcast(bucket_offsets), "band").select(
            "risk", rank.alias("risk_rank")
        ),
        "risk",
    )


def rank_leak_risk(
    hourly: DataFrame,
    meter_contracts: DataFrame,
    audit: DataFrame,
    run_date: date,
    leak_threshold: int,
    training_weeks: int | None = None,
) -> DataFrame:
    """Return the risk score, rank and features of each account with readings in the week before the run date.

    The model is trained on all earlier weeks, or on the last ``training_weeks`` if given.
    """
    install_dates = (
        get_current_contracts(meter_contracts, run_date)
        .withColumn("contractaccount", to_numeric_key("contractaccount"))
        .groupBy(*ACCOUNT_KEY)
        .agg(F.min("devicevaliditystartdate").alias("installed_on"))
    )
    device_age_days = (
        F.datediff(F.lit(run_date), "installed_on") - F.col("week") * _DAYS_PER_WEEK
    )
    weekly_flows = _build_weekly_features(hourly, run_date, leak_threshold)
    if training_weeks is not None:
        weekly_flows = weekly_flows.filter(F.col("week") <= training_weeks)
    flows_with_alerts = null_safe_join(
        weekly_flows,
        _count_prior_alerts(audit, run_date),
        [*ACCOUNT_KEY, "week"],
        "left",
    )
    features = checkpoint_to_shared_dir(
        null_safe_join(
            flows_with_alerts, install_dates, ACCOUNT_KEY, "left"
        ).withColumns(
            {
                "earlier_alerts": F.zeroifnull("earlier_alerts"),
                "device_age_years": F.greatest(device_age_days, F.lit(0)) / 365.25,
            }
        )
    )
    risk = _fit_risk_model(features.filter("leaks_next IS NOT NULL"))
    ranked_df = _with_risk_rank(
        features.filter("week = 0").withColumn("risk", F.round(risk, 6))
    )
    return ranked_df.select(*ACCOUNT_KEY, "risk", "risk_rank", *_FEATURES)
