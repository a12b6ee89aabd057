"""Streaming jobs on raw readings in the common schema: deduplication, feed health and transponder sessionization."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterworks.functions.times import SECONDS_PER_HOUR, hours_interval, period_number
from meterworks.operators.feed_health import compute_ingestion_metrics
from meterworks.operators.readings import (
    METER_KEYS,
    to_deduplicated_schema,
    merge_settled,
    filter_valid_readings,
)
from meterworks.operators.relations import broadcast_if_small
from meterworks.operators.skew import KeySample
from meterworks.session import checkpoint_to_shared_dir
from meterworks.sinks.tables import Table
from meterworks.streaming.runtime import (
    VersionedDayStore,
    RunningStream,
    StreamTarget,
    with_state_partitions,
)

# Feed health state is small: one row per feed and hour, regardless of the number of meters.
_HEALTH_STATE_PARTITIONS = 4


def _deduplicate_by_meter(parts: DataFrame) -> DataFrame:
    """Deduplicate hot keys before the shuffle and all other meters, which have few duplicates, after it."""
    key_sample = KeySample(parts, METER_KEYS)
    return key_sample.split(
        ordinary=lambda df: merge_settled(key_sample.by_meter(df)),
        crowded=merge_settled,
    )


def maintain_settled_readings(
    readings: DataFrame, target: StreamTarget, latest_time: datetime
) -> RunningStream:
    """Maintain ``settled_readings``: one valid reading per meter and timestamp, up to ``latest_time``."""
    valid_df = to_deduplicated_schema(filter_valid_readings(readings, latest_time))
    reading_store = VersionedDayStore(
        target.warehouse,
        "settled_readings",
        valid_df.schema,
        F.to_date("reading_datetime"),
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        reading_store.merge(batch_df, batch_id, METER_KEYS, _deduplicate_by_meter)

    return target.start(valid_df, process_batch, reading_store.read)


def maintain_feed_health(readings: DataFrame, target: StreamTarget) -> RunningStream:
    """Maintain ``feed_health``: volume, gap and delay metrics per feed and ingestion hour."""
    metrics_df = with_state_partitions(
        compute_ingestion_metrics(readings), _HEALTH_STATE_PARTITIONS
    )
    table = Table(
        target.warehouse.spark,
        target.warehouse.qualified("feed_health"),
        metrics_df.schema,
    )
    return target.start(
        metrics_df, lambda batch_df, _: table.replace(batch_df), table.read, "complete"
    )


def _build_partial_sessions(readings: DataFrame, gap_hours: int) -> DataFrame:
    """Pre-aggregate readings into one session per transponder and time bucket too short to contain a session gap."""
    return (
        readings.groupBy(
            "transponder_id",
            period_number("reading_datetime", gap_hours * SECONDS_PER_HOUR).alias(
                "stretch"
            ),
        )
        .agg(
            F.min("reading_datetime").alias("session_start"),
            F.max("reading_datetime").alias("session_end"),
            F.count("*").alias("readings"),
        )
        .drop("stretch")
    )


def _merge_sessions(sessions_df: DataFrame, gap_hours: int) -> DataFrame:
    """Merge each transponder's sessions that overlap or are at most ``gap_hours`` apart."""
    transponder_window = Window.partitionBy("transponder_id").orderBy("session_start")
    previous_end = F.max("session_end").over(
        transponder_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    continues_session = (
        F.col("session_start") <= previous_end + hours_interval(gap_hours)
    ).eqNullSafe(True)
    return (
        sessions_df.withColumn(
            "opens_at", F.when(~continues_session, F.col("session_start"))
        )
        .withColumn("opens_at", F.max("opens_at").over(transponder_window))
        .groupBy("transponder_id", F.col("opens_at").alias("session_start"))
        .agg(
            F.max("session_end").alias("session_end"),
            F.sum("readings").alias("readings"),
        )
    )


def maintain_reporting_sessions(
    readings: DataFrame,
    target: StreamTarget,
    gap_hours: int = 25,
    max_delay_hours: int = 48,
) -> RunningStream:
    """Maintain ``reporting_sessions``: each transponder's sessions of continuous, on-time reporting.

    Sessions are partitioned by end date. Each micro-batch merges only sessions of its own transponders that end at
    most ``gap_hours`` before its earliest reading. ``max_delay_hours`` limits these to the last few days.
    """
    on_time_df = readings.filter(
        F.isnotnull("transponder_id")
        & (
            F.col("ingest_watermark")
            <= F.col("reading_datetime") + hours_interval(max_delay_hours)
        )
    )
    session_schema = _build_partial_sessions(on_time_df, gap_hours).schema
    session_store = VersionedDayStore(
        target.warehouse, "reporting_sessions", session_schema, F.to_date("session_end")
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_sessions_df = checkpoint_to_shared_dir(
            _build_partial_sessions(batch_df, gap_hours)
        )
        ((min_start,),) = new_sessions_df.agg(F.min("session_start")).collect()
        if min_start:
            affected_days = [
                day
                for day in session_store.days()
                if day >= (min_start - timedelta(hours=gap_hours)).date()
            ]
            transponders_df = broadcast_if_small(
                new_sessions_df.select("transponder_id").distinct()
            )
            session_store.upsert(
                affected_days,
                batch_id,
                transponders_df,
                lambda existing_df: _merge_sessions(
                    existing_df.unionByName(new_sessions_df), gap_hours
                ),
            )

    return target.start(
        on_time_df.select("transponder_id", "reading_datetime"),
        process_batch,
        session_store.read,
    )
