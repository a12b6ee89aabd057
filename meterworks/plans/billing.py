"""Billing jobs that combine daily facts with bills: next read dates, projections and high-usage alerts."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from meterworks.operators import billing
from meterworks.operators.high_usage import high_usage_alerts
from meterworks.operators.projection import project_usage
from meterworks.operators.readings import (
    get_deduplicated_readings,
    filter_valid_readings,
)
from meterworks.operators.smart_billing import main_feeds, scheduled_reads
from meterworks.plans.facts import read_feed_readings
from meterworks.rules import HighUsageRule, ProjectionRule
from meterworks.session import checkpoint_to_shared_dir
from meterworks.sinks.database import replace_snapshot
from meterworks.sinks.warehouse import Warehouse
from meterworks.sources.database import Database, read_table
from meterworks.sources.inputs import Inputs

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class BilledMeters:
    """The meters in scope for a job, their billing reads and the join key between the two."""

    meters: DataFrame
    billing_reads: DataFrame
    match: Sequence[str]

    @classmethod
    def for_projection(cls, inputs: Inputs, rule: ProjectionRule) -> Self:
        """Select active meters in the rule's districts, joining each register to all bills for its meter."""
        meters_df = billing.filter_meters_in_districts(
            inputs["meters"], rule.district_codes, rule.endpoint_type
        )
        return cls(meters_df, inputs["billing_reads"], billing.METER_JOIN_KEY)

    @classmethod
    def for_high_usage(cls, inputs: Inputs, rule: HighUsageRule) -> Self:
        """Select active smart meters in the rule's region, joining each register to its own bills."""
        meters_df = billing.filter_meters_in_region(
            inputs["meters"], inputs["endpoint_types"], rule.region
        )
        return cls(meters_df, inputs["billing_reads"], billing.REGISTER_JOIN_KEY)

    def last_bills(self) -> DataFrame:
        """Return the latest bill for each meter and account."""
        return billing.last_bills(self.billing_reads, self.meters, self.match)

    def usage(self, daily: DataFrame) -> DataFrame:
        """Compute consumption since the latest bill."""
        return billing.compute_usage_since_last_bill(daily, self.last_bills())

    def statistics(
        self, next_read: DataFrame, run_time: datetime, *history_months: int
    ) -> DataFrame:
        """Compute the statistical moments of the bills in each lookback period in ``history_months``."""
        return billing.compute_bill_statistics(
            self.billing_reads,
            self.meters,
            self.match,
            next_read,
            run_time,
            history_months,
        )


def projection(
    inputs: Inputs,
    daily: DataFrame,
    next_read: DataFrame,
    run_time: datetime,
    rule: ProjectionRule,
) -> DataFrame:
    """Project each eligible meter's consumption to its next billing read."""
    billed_meters = BilledMeters.for_projection(inputs, rule)
    bill_stats_df = billed_meters.statistics(next_read, run_time, rule.months)
    return project_usage(
        billed_meters.usage(daily), bill_stats_df, inputs["connection_contracts"]
    )


def high_usage(
    inputs: Inputs,
    daily: DataFrame,
    next_read: DataFrame,
    run_time: datetime,
    rule: HighUsageRule,
) -> DataFrame:
    """Return alerts for eligible meters with high usage since their last bill."""
    billed_meters = BilledMeters.for_high_usage(inputs, rule)
    bill_stats_df = billed_meters.statistics(next_read, run_time, rule.months)
    alerts_df = high_usage_alerts(
        billed_meters.usage(daily), bill_stats_df, rule.deviations, rule.floor
    )
    return alerts_df.drop("latest_fact_time", "device")


def refresh_next_read(inputs: Inputs, warehouse: Warehouse, run_time: datetime) -> int:
    """Overwrite the next read dates table and return the number of rows written."""
    rows_written = warehouse.next_read.replace(
        billing.get_next_read_dates(inputs["read_schedule"], run_time.date())
    )
    logger.info("wrote %d rows to %s", rows_written, warehouse.next_read.name)
    return rows_written


def refresh_projection(
    inputs: Inputs, warehouse: Warehouse, run_time: datetime, rule: ProjectionRule
) -> int:
    """Overwrite the projections using the stored daily facts and read dates; return the number of rows written.

    The result is checkpointed before the write, so a failed computation leaves the existing table intact.
    """
    projection_df = projection(
        inputs, warehouse.reads_daily.read(), warehouse.next_read.read(), run_time, rule
    )
    rows_written = warehouse.projected_consumption.replace(
        checkpoint_to_shared_dir(projection_df)
    )
    logger.info(
        "wrote %d rows to %s", rows_written, warehouse.projected_consumption.name
    )
    return rows_written


def publish_billing_reads(
    inputs: Inputs, warehouse: Warehouse, run_time: datetime
) -> DataFrame:
    """Write billable scheduled reads to ``smart_billing_reads`` and those needing a manual read to ``meter_visits``.

    Returns the union of both tables.
    """
    readings_df = read_feed_readings(inputs)
    routes_df = billing.get_meter_routes(inputs["billing_reads"], inputs["meters"])
    feeds_df = main_feeds(filter_valid_readings(readings_df, run_time))
    deduplicated_df = get_deduplicated_readings(readings_df, run_time)
    reads_df = checkpoint_to_shared_dir(
        scheduled_reads(
            deduplicated_df,
            feeds_df,
            routes_df,
            inputs["read_schedule"],
            run_time.date(),
        )
    )
    billable_df = warehouse.store(
        "smart_billing_reads", reads_df.filter("quality != 'manual'")
    )
    return billable_df.unionByName(
        warehouse.store("meter_visits", reads_df.filter("quality = 'manual'"))
    )


def refresh_last_bills(
    spark: SparkSession, database: Database, table: str = "last_bills"
) -> int:
    """Rebuild the snapshot of each active meter's last bill from the billing tables in the same database."""
    inputs = Inputs(lambda name: read_table(spark, database, name, split_by="meter_id"))
    meters_df = billing.filter_active_meters(inputs["meters"])
    last_bills_df = billing.last_bills(
        inputs["billing_reads"], meters_df, billing.REGISTER_JOIN_KEY
    )
    rows_written = replace_snapshot(last_bills_df, database, table, keys=["meter_id"])
    logger.info("wrote %d rows to %s", rows_written, table)
    return rows_written
