"""Reports on the alert delivery audit log."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterworks.functions import payloads
from meterworks.functions.times import SECONDS_PER_DAY
from meterworks.operators.attribution import ACCOUNT_KEY
from meterworks.operators.delivery import FIGURES, LEAK
from meterworks.operators.relations import (
    count_by_columns,
    null_safe_join,
    aggregate_for_skew_join,
)
from meterworks.schemas import TOTAL

# HTTP reason phrases that the notification service returns for a successful delivery.
DELIVERED_REASONS = ("OK", "Accepted")

_ALERT_KEY = ("event_type", *ACCOUNT_KEY, "equipmentnumber")
_NORMALIZED_ALERT_KEY = ("alert_type", *_ALERT_KEY[1:])


def was_delivered() -> Column:
    """Return whether an attempt succeeded; false rather than null if there was no response."""
    return F.col("event_extra_info1").isin(*DELIVERED_REASONS).eqNullSafe(True)


def parse_payloads(audit: DataFrame) -> DataFrame:
    """Parse the logged payloads into typed columns, with a ``status`` of ``ok``, ``bad_json`` or ``bad_time``."""
    payload = F.col("payload")
    status = (
        F.when(payload.isNull(), "bad_json")
        .when(F.isnull("alert_time_utc"), "bad_time")
        .otherwise("ok")
    )
    return (
        audit.withColumn("payload", payloads.parsed_payload("event_extra_info2"))
        .withColumn("alert_time_utc", payloads.utc_time(payload[payloads.TIME_MEMBER]))
        .select(
            "event_type",
            "created_at",
            payload[payloads.PARTNER_MEMBER].alias("partner"),
            payload[payloads.ACCOUNT_MEMBER].alias("account"),
            "alert_time_utc",
            status.alias("status"),
        )
    )


def build_delivery_report(audit: DataFrame) -> DataFrame:
    """Summarize delivery outcomes and mean usage above the limit per day and alert type."""
    is_unanswered = F.isnull("event_extra_info1")
    has_usage_metrics = ~F.isnan("current_usage") & ~F.isnan("high_usage_limit")
    return audit.groupBy(F.to_date("created_at").alias("sent_date"), "event_type").agg(
        F.count("*").alias("attempts"),
        F.count_if(was_delivered()).alias("delivered"),
        F.count_if(~was_delivered() & ~is_unanswered).alias("refused"),
        F.count_if(is_unanswered).alias("unanswered"),
        F.count_distinct(F.struct(*ACCOUNT_KEY)).alias("accounts"),
        F.avg(
            F.when(
                has_usage_metrics, F.col("current_usage") - F.col("high_usage_limit")
            )
        ).alias("mean_excess"),
    )


def _aggregate_unresolved_failures(
    audit: DataFrame, **aggregations: Column
) -> DataFrame:
    """Aggregate each alert's failed attempts since its last successful delivery."""
    successes = aggregate_for_skew_join(
        audit.filter(was_delivered()), _ALERT_KEY, delivered_at=F.max("created_at")
    )
    failures = null_safe_join(
        audit.filter(~was_delivered()), successes, _ALERT_KEY, "left"
    )
    return aggregate_for_skew_join(
        failures.filter("delivered_at IS NULL OR created_at > delivered_at"),
        _ALERT_KEY,
        **aggregations,
    )


def find_undelivered_alerts(audit: DataFrame) -> DataFrame:
    """Return the alerts that have failed since their last successful delivery, with the latest payload to resend."""
    return _aggregate_unresolved_failures(
        audit,
        failed_attempts=F.count("*"),
        first_failed_at=F.min("created_at"),
        last_failed_at=F.max("created_at"),
        payload=F.max(F.struct("created_at", "event_extra_info2"))["event_extra_info2"],
    )


def _with_alert_type(audit: DataFrame) -> DataFrame:
    """Add ``alert_type``: the ``event_type``, or the URL's last path segment if a trailing slash left it empty."""
    type_from_url = payloads.last_path_segment(
        F.rtrim(F.col("event_extra_info3"), F.lit("/"))
    )
    return audit.withColumn(
        "alert_type", F.coalesce(F.nullif("event_type", F.lit("")), type_from_url)
    )


def build_resend_plan(audit: DataFrame, alert_types: Sequence[str]) -> DataFrame:
    """Return each alert from :func:`find_undelivered_alerts` with its latest parseable ``message`` or a skip reason.

    The reason, in ``obstacle``, is the first that applies: ``already_delivered`` if the alert has since been
    delivered under the same normalized type, ``unreadable_payload`` if every unresolved attempt has a malformed
    payload, or ``no_address`` if its type is not in ``alert_types``.
    """
    normalized_audit = _with_alert_type(audit)
    is_parseable = (
        payloads.parsed_payload("event_extra_info2").isNotNull().alias("readable")
    )
    metric_cols = (name for name in FIGURES if name not in _ALERT_KEY)
    attempt = F.struct(
        is_parseable,
        "created_at",
        F.col("event_extra_info2").alias("payload"),
        "alert_type",
        *metric_cols,
    )
    failed_alerts = _aggregate_unresolved_failures(
        normalized_audit, message=F.max(attempt), failed_at=F.max("created_at")
    )
    successes = aggregate_for_skew_join(
        normalized_audit.filter(was_delivered()),
        _NORMALIZED_ALERT_KEY,
        delivered_at=F.max("created_at"),
    )
    skip_reason = (
        F.when(F.col("delivered_at") >= F.col("failed_at"), "already_delivered")
        .when(~F.col("message.readable"), "unreadable_payload")
        .when(~F.col("alert_type").isin(*alert_types).eqNullSafe(True), "no_address")
    )
    joined_df = null_safe_join(
        failed_alerts.select("*", "message.alert_type"),
        successes,
        _NORMALIZED_ALERT_KEY,
        "left",
    )
    return joined_df.select(
        *_ALERT_KEY, "alert_type", "message", skip_reason.alias("obstacle")
    )


def get_messages_to_resend(plan: DataFrame) -> DataFrame:
    """Return the sendable messages from :func:`build_resend_plan`, deduplicated by normalized alert key."""
    latest_messages = aggregate_for_skew_join(
        plan.filter("obstacle IS NULL"), _NORMALIZED_ALERT_KEY, message=F.max("message")
    )
    metric_cols = (
        name if name in _ALERT_KEY else f"message.{name}" for name in FIGURES
    )
    return latest_messages.select(
        "alert_type", *ACCOUNT_KEY, "message.payload", *metric_cols
    )


def get_resend_outcomes(plan: DataFrame, attempts: DataFrame) -> DataFrame:
    """Return each planned alert with the ``payload`` sent and its ``outcome``: a skip reason or delivery status."""
    status = (
        F.when(was_delivered(), "delivered")
        .when(F.isnull("event_extra_info1"), "unanswered")
        .otherwise("refused")
    )
    attempt_results = attempts.select(
        *_NORMALIZED_ALERT_KEY,
        F.col("event_extra_info2").alias("payload"),
        status.alias("answer"),
    )
    return null_safe_join(
        plan, attempt_results, _NORMALIZED_ALERT_KEY, "left"
    ).selectExpr(
        *_ALERT_KEY,
        "alert_type",
        "IF(obstacle IS NULL, payload, NULL) AS payload",
        "nvl(obstacle, answer) AS outcome",
    )


def find_alert_streaks(audit: DataFrame, min_streak_days: int = 2) -> DataFrame:
    """Find runs of consecutive days on which an account was sent the same alert type."""
    partition_cols = ("event_type", *ACCOUNT_KEY)
    row_number = F.row_number().over(Window.partitionBy(*partition_cols).orderBy("day"))
    return (
        count_by_columns(
            audit.withColumn("day", F.to_date("created_at")),
            *partition_cols,
            "day",
            name="attempts",
        )
        .withColumn("streak", F.unix_date("day") - row_number)
        .groupBy(*partition_cols, "streak")
        .agg(
            F.min("day").alias("first_date"),
            F.max("day").alias("last_date"),
            F.count("*").cast("int").alias("streak_days"),
            F.sum("attempts").alias("attempts"),
        )
        .filter(F.col("streak_days") >= min_streak_days)
        .drop("streak")
    )


def compute_usage_around_leak_notices(
    audit: DataFrame, daily: DataFrame, window_days: int = 7
) -> DataFrame:
    """Sum consumption over the ``window_days`` before and after each leak notice with no earlier one in that window."""
    previous_alert_date = F.lag("alert_date").over(
        Window.partitionBy(*ACCOUNT_KEY).orderBy("alert_date")
    )
    notice_days = (
        audit.filter((F.col("event_type") == LEAK) & was_delivered())
        .select(*ACCOUNT_KEY, F.to_date("created_at").alias("alert_date"))
        .dropna()
        .distinct()
        .withColumn("quiet_days", F.datediff("alert_date", previous_alert_date))
        .filter(F.isnull("quiet_days") | (F.col("quiet_days") > window_days))
        .withColumn(
            "offset", F.explode(F.sequence(F.lit(-window_days), F.lit(window_days)))
        )
        .withColumn("day", F.date_add("alert_date", "offset"))
    )
    daily_usage = (
        daily.filter(F.col("read_interval") == SECONDS_PER_DAY)
        .withColumn("contractaccount", F.col("contractaccount").cast("string"))
        .groupBy(*ACCOUNT_KEY, F.to_date("reading_datetime").alias("day"))
        .agg(F.sum("consumption").alias("consumption"))
    )
    aggregations = []
    for period, in_period in (
        ("before", F.col("offset") < 0),
        ("after", F.col("offset") > 0),
    ):
        period_consumption = F.when(in_period, F.col("consumption"))
        aggregations.append(
            F.count(period_consumption).cast("int").alias(f"days_{period}")
        )
        aggregations.append(
            F.sum(period_consumption).cast(TOTAL).alias(f"consumption_{period}")
        )
    return (
        notice_days.join(daily_usage, [*ACCOUNT_KEY, "day"], "left")
        .groupBy(*ACCOUNT_KEY, "alert_date")
        .agg(*aggregations)
    )
