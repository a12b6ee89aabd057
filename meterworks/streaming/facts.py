"""Streaming jobs that incrementally update the hourly and daily fact tables for one feed."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterworks.functions.times import hours_interval
from meterworks.operators import consumption
from meterworks.operators.attribution import PLACE_KEY
from meterworks.operators.readings import (
    METER_KEYS,
    is_read_after,
    is_read_in_date_range,
)
from meterworks.operators.relations import null_safe_join, broadcast_if_small
from meterworks.plans.facts import FactSource, Feed, get_load_start_date
from meterworks.streaming.runtime import (
    VersionedDayStore,
    RunningStream,
    StreamTarget,
    shift_dates,
)


def _to_fact_keys(meter_days_df: DataFrame) -> DataFrame:
    return meter_days_df.withColumnRenamed("meter_id", "headend_meter_id")


def maintain_hourly_facts(
    raw: DataFrame, feed: Feed, source: FactSource, target: StreamTarget
) -> RunningStream:
    """Incrementally update a feed's purged hourly facts from its raw rows, using master data from ``source``.

    A reading only affects its meter's facts for the same hour and the next. Each micro-batch recomputes the
    meter-days containing those hours from a readings log, which also requires the day before each of them.
    """
    readings_df = (
        feed.normalize(raw)
        .filter(is_read_after(feed.hourly_since))
        .select(*METER_KEYS, *consumption.READING_ORDER)
    )
    log_store = VersionedDayStore(
        target.warehouse,
        f"hourly_log_{feed.name}",
        readings_df.schema,
        F.to_date("reading_datetime"),
    )
    table = target.warehouse.reads_hourly
    links_df = source.links([feed])
    affected_days = F.sequence(
        F.to_date("reading_datetime"),
        F.to_date(F.col("reading_datetime") + hours_interval(1)),
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        first_day = max(source.first_retained_day, target.first_retained_day())
        log_store.append(batch_df, batch_id)
        affected_df = batch_df.select(
            *METER_KEYS, F.explode(affected_days).alias("reading_date")
        )
        meter_days_df = broadcast_if_small(
            affected_df.filter(F.col("reading_date") >= first_day).distinct()
        )
        if days := {
            day for (day,) in meter_days_df.select("reading_date").distinct().collect()
        }:
            meters_df = broadcast_if_small(meter_days_df.select(*METER_KEYS).distinct())
            history_df = null_safe_join(
                log_store.read(shift_dates(days, (-1, 0))),
                meters_df,
                METER_KEYS,
                "left_semi",
            )
            facts_df = consumption.whole_hour_facts(history_df, links_df)
            table.upsert(
                {(feed.name, day) for day in days},
                _to_fact_keys(meter_days_df),
                facts_df,
            )
        table.expire(first_day)
        log_store.expire(first_day, grace_days=1)

    return target.start(readings_df, process_batch, lambda: table.read(feed.name))


def maintain_daily_facts(
    raw: DataFrame,
    feed: Feed,
    source: FactSource,
    target: StreamTarget,
    end_date: date | None = None,
) -> RunningStream:
    """Incrementally update a feed's daily facts, from the start of its lookback window to ``end_date`` (exclusive).

    The state holds only each day's current closing readings, since no other stored reading could become one. A new
    closing reading changes the meter's next delta however much later that is, so each affected meter is recomputed
    from its last linked closing reading before the batch. ``end_date`` defaults to the run date; pass ``date.max``
    for a long-running job.
    """
    first_day = get_load_start_date(source.run_time.date(), feed.daily_look_back)
    reading_date = F.to_date("reading_datetime")
    readings_df = feed.normalize(raw).filter(
        is_read_in_date_range(first_day, end_date or source.run_time.date())
    )
    closing_store = VersionedDayStore(
        target.warehouse, f"closings_{feed.name}", readings_df.schema, reading_date
    )
    table = target.warehouse.reads_daily
    links_df = source.links([feed])

    def select_closing_readings(df: DataFrame) -> DataFrame:
        return consumption.get_closing_readings(df).drop("reading_date").distinct()

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        closing_store.merge(batch_df, batch_id, METER_KEYS, select_closing_readings)
        affected_meters_df = broadcast_if_small(
            batch_df.groupBy(*METER_KEYS).agg(F.min(reading_date).alias("since"))
        )
        ((min_date,),) = affected_meters_df.agg(F.min("since")).collect()
        if min_date:
            closings_df = (
                closing_store.read()
                .withColumn("reading_date", reading_date)
                .join(affected_meters_df, list(METER_KEYS))
            )
            prior_df = closings_df.filter("reading_date < since").join(
                links_df, list(PLACE_KEY), "left_semi"
            )
            baseline_days_df = broadcast_if_small(
                prior_df.groupBy(*METER_KEYS).agg(
                    F.max("reading_date").alias("reading_date")
                )
            )
            changed_df = closings_df.filter("reading_date >= since")
            history_df = changed_df.unionByName(
                closings_df.join(
                    baseline_days_df, baseline_days_df.columns, "left_semi"
                )
            )
            table.upsert(
                {(feed.name, day) for day in closing_store.days() if day >= min_date},
                broadcast_if_small(
                    _to_fact_keys(
                        changed_df.select(*METER_KEYS, "reading_date").distinct()
                    )
                ),
                source.daily_from(
                    history_df.select(readings_df.columns), links_df, feed.purges
                ),
            )
        table.expire(target.first_retained_day())
        closing_store.expire(target.first_retained_day(), grace_days=1)

    return target.start(readings_df, process_batch, lambda: table.read(feed.name))
