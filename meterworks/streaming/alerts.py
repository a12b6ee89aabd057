"""Streaming jobs that update alerts as facts arrive and retract alerts invalidated by late data."""

import math
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterworks.functions.times import (
    SECONDS_PER_HOUR,
    period_start,
    timestamp_ntz_literal,
)
from meterworks.operators.attribution import ACCOUNT_KEY
from meterworks.operators.billing import (
    BILLING_ACCOUNT_KEY,
    get_next_read_dates,
    compute_usage_since_last_bill,
)
from meterworks.operators.high_usage import high_usage_alerts
from meterworks.operators.leaks import account_hours, sliding_leak_alerts
from meterworks.operators.relations import null_safe_join, broadcast_if_small
from meterworks.plans.billing import BilledMeters
from meterworks.rules import HighUsageRule, LeakRule
from meterworks.session import checkpoint_to_shared_dir
from meterworks.sources.inputs import Inputs
from meterworks.streaming.runtime import (
    VersionedDayStore,
    RunningStream,
    StreamTarget,
    shift_dates,
    with_state_partitions,
)


def maintain_leak_alerts(
    hourly_df: DataFrame,
    target: StreamTarget,
    last_window_end: datetime,
    rule: LeakRule,
) -> RunningStream:
    """Maintain ``sliding_leak_alerts``: the accounts with a leak in the sliding window ending at each full hour."""
    warehouse = target.warehouse
    facts_df = hourly_df.select(*ACCOUNT_KEY, "reading_datetime", "consumption")
    partition_date = F.to_date(period_start(F.col("hour"), SECONDS_PER_HOUR))
    log_store = VersionedDayStore(
        warehouse, "account_hours_log", account_hours(facts_df).schema, partition_date
    )
    alert_schema = sliding_leak_alerts(log_store.read(), rule).schema
    alert_store = VersionedDayStore(
        warehouse, "sliding_leak_alerts", alert_schema, F.to_date("window_end")
    )
    window_days = math.ceil(rule.window_hours / 24)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_hours_df = checkpoint_to_shared_dir(account_hours(batch_df))
        log_store.append(new_hours_df, batch_id)
        affected_days = shift_dates(
            log_store.days_of(new_hours_df), range(window_days + 1)
        )
        accounts_df = broadcast_if_small(new_hours_df.select(*ACCOUNT_KEY).distinct())
        history_df = null_safe_join(
            log_store.read(shift_dates(affected_days, range(-window_days, 1))),
            accounts_df,
            ACCOUNT_KEY,
            "left_semi",
        )
        is_in_range = F.to_date("window_end").isin(list(affected_days)) & (
            F.col("window_end") <= timestamp_ntz_literal(last_window_end)
        )
        alert_store.upsert(
            affected_days,
            batch_id,
            accounts_df,
            lambda _: sliding_leak_alerts(history_df, rule).filter(is_in_range),
        )
        log_store.expire(target.first_retained_day(), grace_days=window_days)
        alert_store.expire(target.first_retained_day())

    return target.start(facts_df, process_batch, alert_store.read)


def maintain_high_usage_alerts(
    daily_df: DataFrame,
    inputs: Inputs,
    target: StreamTarget,
    run_time: datetime,
    rule: HighUsageRule,
    state_partitions: int = 200,
) -> RunningStream:
    """Maintain ``running_high_usage_alerts``: the meters with high usage since their last bill.

    Bills are taken as of ``run_time``. The state holds one running total per account and device, and its partition
    count is fixed for the lifetime of the checkpoint. Each micro-batch evaluates only the totals it updates.
    """
    billed_meters = BilledMeters.for_high_usage(inputs, rule)
    next_read_df = get_next_read_dates(inputs["read_schedule"], run_time.date())
    bill_stats_df = broadcast_if_small(
        billed_meters.statistics(next_read_df, run_time, rule.months)
    )
    usage_df = compute_usage_since_last_bill(
        daily_df, broadcast_if_small(billed_meters.last_bills())
    )

    def compute_alerts(totals_df: DataFrame) -> DataFrame:
        return high_usage_alerts(totals_df, bill_stats_df, rule.deviations, rule.floor)

    alert_store = VersionedDayStore(
        target.warehouse,
        "running_high_usage_alerts",
        compute_alerts(usage_df).schema,
        F.to_date("last_read_time"),
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        totals_df = checkpoint_to_shared_dir(batch_df)
        devices_df = broadcast_if_small(
            totals_df.select(*BILLING_ACCOUNT_KEY, "equipmentnumber").toDF(
                *ACCOUNT_KEY, "device"
            )
        )
        alert_store.upsert(
            alert_store.days_of(totals_df),
            batch_id,
            devices_df,
            lambda _: compute_alerts(totals_df),
        )

    stream_df = with_state_partitions(usage_df, state_partitions)
    return target.start(
        stream_df, process_batch, lambda: alert_store.read().drop("device"), "update"
    )
