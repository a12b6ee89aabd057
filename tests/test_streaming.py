"""Test each streaming job against its batch result, with out-of-order rows and a crash after a micro-batch."""

from dataclasses import dataclass
from datetime import date, datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from meterworks.operators import consumption
from meterworks.operators.feed_health import compute_ingestion_metrics
from meterworks.operators.skew import unchanged
from meterworks.plans.facts import FEED_A, FEED_B, FactSource, read_feed_readings
from meterworks.queries import billing_sql, facts_sql, leaks_sql, readings_sql
from meterworks.queries.common import select_feed_columns
from meterworks.rules import HighUsageRule, LeakRule
from meterworks.sinks.tables import PartitionedTable
from meterworks.sources.inputs import Inputs
from meterworks.streaming import alerts, facts, readings
from meterworks.streaming.runtime import (
    VersionedDayStore,
    StreamTarget,
    read_landing_folder,
    with_state_partitions,
)
from tests.compare import assert_matches_sql, collect_sorted_rows
from tests.tables import (
    RUN_TIME,
    fact_row,
    make_facts_df,
    household,
    make_inputs,
    january,
    merge_tables,
    reading_a,
    reading_b,
)


@dataclass(frozen=True)
class CrashingTarget(StreamTarget):
    """Stream target that fails after processing the second micro-batch but before its commit, so a restart replays it."""

    def start(self, stream, handle_batch, *args):
        def handle_then_crash(batch_df, batch_id):
            handle_batch(batch_df, batch_id)
            if batch_id == 1:
                raise RuntimeError("killed for the test")

        return super().start(stream, handle_then_crash, *args)


@pytest.fixture
def replay(spark, warehouse, tmp_path):
    def run_with_restart(df, start_job):
        landing_dir = str(tmp_path / "landing")
        checkpoint_dir = str(tmp_path / "checkpoint")
        df.repartition(3).write.parquet(landing_dir)
        stream_df = read_landing_folder(
            spark, landing_dir, df.schema, files_per_batch=1
        )
        with pytest.raises(StreamingQueryException, match="killed for the test"):
            start_job(stream_df, CrashingTarget(warehouse, checkpoint_dir)).result()
        return start_job(stream_df, StreamTarget(warehouse, checkpoint_dir)).result()

    return run_with_restart


@pytest.fixture
def source(spark, messy_dir):
    return FactSource(Inputs.from_folder(spark, messy_dir), RUN_TIME)


def test_deduplicated_readings(replay, source, messy_dir):
    deduplicated_df = replay(
        read_feed_readings(source.inputs),
        lambda *args: readings.maintain_settled_readings(*args, RUN_TIME),
    )
    assert_matches_sql(deduplicated_df, readings_sql.DEDUPLICATED_READINGS, messy_dir)


def test_feed_health(replay, source):
    raw_df = read_feed_readings(source.inputs)
    assert collect_sorted_rows(
        replay(raw_df, readings.maintain_feed_health)
    ) == collect_sorted_rows(compute_ingestion_metrics(raw_df))


def test_row_is_late_only_when_delay_exceeds_48_hours(spark):
    ingest_time = january(5, 0.5)
    event_times = [
        ingest_time - timedelta(hours=48),
        ingest_time - timedelta(hours=48, seconds=1),
        january(6),
        None,
    ]
    rows = [
        reading_a(1, event_time, 1, ingest_watermark=ingest_time)
        for event_time in event_times
    ] + [reading_a(1, None, 1)]
    metrics_df = compute_ingestion_metrics(
        read_feed_readings(make_inputs(spark, readings_a=rows))
    )
    assert collect_sorted_rows(metrics_df) == [
        ("a", january(5), 4, 1, 1, 48 * 3600 + 1)
    ]


def test_reporting_sessions(spark, replay):
    next_session_start = january(1, 100) + timedelta(microseconds=1)
    event_times = [
        january(1, 0),
        january(1, 25),
        january(1, 50),
        january(1, 50),
        january(1, 75),
        next_session_start,
    ]
    late_row = reading_a(1, january(1, 90), 1, ingest_watermark=january(1, 139))
    inputs = make_inputs(
        spark,
        readings_a=[
            late_row,
            *(reading_a(1, event_time, 1) for event_time in event_times),
        ],
    )
    assert collect_sorted_rows(
        replay(
            read_feed_readings(inputs, [FEED_A]), readings.maintain_reporting_sessions
        )
    ) == [
        ("T1", january(1, 0), january(1, 75), 5),
        ("T1", next_session_start, next_session_start, 1),
    ]


def test_hourly_facts(replay, source, messy_dir):
    stored_df = replay(
        source.inputs["readings_a"],
        lambda raw_df, target: facts.maintain_hourly_facts(
            raw_df, FEED_A, source, target
        ),
    )
    assert_matches_sql(
        select_feed_columns(stored_df, FEED_A),
        facts_sql.HOURLY_CONSUMPTION_A,
        messy_dir,
    )


def test_daily_facts(replay, source, messy_dir):
    stored_df = replay(
        source.inputs["readings_b"],
        lambda raw_df, target: facts.maintain_daily_facts(
            raw_df, FEED_B, source, target
        ),
    )
    assert_matches_sql(
        select_feed_columns(stored_df, FEED_B), facts_sql.DAILY_CONSUMPTION_B, messy_dir
    )


def test_leak_alerts(replay, source, messy_dir):
    stored_df = replay(
        source.hourly(),
        lambda *args: alerts.maintain_leak_alerts(*args, RUN_TIME, LeakRule()),
    )
    assert_matches_sql(stored_df, leaks_sql.SLIDING_LEAK_ALERTS, messy_dir)


def test_late_low_usage_hour_retracts_all_leak_alerts(spark, warehouse, tmp_path):
    landing_dir = str(tmp_path / "landing")
    target = StreamTarget(warehouse, str(tmp_path / "checkpoint"))
    alert_counts = []
    for amount in (9, 5):
        facts_df = make_facts_df(spark, [fact_row(1, january(10, 5), amount)])
        facts_df.write.parquet(landing_dir, mode="append")
        stream_df = read_landing_folder(spark, landing_dir, facts_df.schema)
        alert_counts.append(
            alerts.maintain_leak_alerts(stream_df, target, RUN_TIME, LeakRule())
            .result()
            .count()
        )
    assert alert_counts == [24, 0]


def test_high_usage_alerts(replay, source, messy_dir):
    def start_job(stream_df, target):
        return alerts.maintain_high_usage_alerts(
            stream_df, source.inputs, target, RUN_TIME, HighUsageRule(), 2
        )

    assert_matches_sql(
        replay(source.daily(), start_job),
        billing_sql.HIGH_USAGE_ALERTS_WITH_LATEST_FACT,
        messy_dir,
    )


@pytest.mark.parametrize("skipped", ["set_properties", "drop_partitions"])
def test_merge_is_idempotent_when_interrupted_before_or_after_commit(
    spark, warehouse, monkeypatch, skipped
):
    facts_df = make_facts_df(spark, [fact_row(1, january(1), 1)])
    store = VersionedDayStore(
        warehouse, "state", facts_df.schema, F.to_date("reading_datetime")
    )
    store.merge(facts_df, 0, ["feed"], unchanged)
    with monkeypatch.context() as patch:
        for method_name in {skipped, "drop_partitions"}:
            patch.setattr(PartitionedTable, method_name, lambda *_: None)
        store.merge(facts_df, 1, ["feed"], unchanged)
    store.merge(facts_df, 1, ["feed"], unchanged)
    assert store.read().count() == 2


def test_append_log_is_compacted(spark, warehouse):
    facts_df = make_facts_df(spark, [fact_row(1, january(1), 1)])
    log = VersionedDayStore(
        warehouse, "log", facts_df.schema, F.to_date("reading_datetime"), most_parts=2
    )
    for batch_id in (0, 1, 2, 2, 3):
        log.append(facts_df, batch_id)
    assert (log.read().count(), len(log.read().inputFiles())) == (4, 2)


def test_state_partitions_are_set_without_modifying_shared_session(spark, tmp_path):
    original_conf = spark.conf.getAll
    stream_df = with_state_partitions(
        read_landing_folder(spark, str(tmp_path), spark.range(0).schema), 2
    )
    assert stream_df.isStreaming and spark.conf.getAll == original_conf
    assert stream_df.sparkSession.conf.getAll == original_conf | {
        "spark.sql.shuffle.partitions": "2"
    }


@pytest.mark.parametrize(
    ("job", "operator", "feed", "reading", "step"),
    [
        (facts.maintain_hourly_facts, "whole_hour_facts", FEED_A, reading_a, 1),
        (facts.maintain_daily_facts, "closing_facts", FEED_B, reading_b, 24),
    ],
    ids=["hourly", "daily"],
)
def test_new_row_recomputes_only_its_meter_and_old_days_expire(
    spark, warehouse, tmp_path, monkeypatch, job, operator, feed, reading, step
):
    source = FactSource(
        make_inputs(spark, **merge_tables(household(1), household(2))), RUN_TIME
    )
    original_operator = getattr(consumption, operator)
    recorded_inputs = []

    def spy_operator(readings_df, links):
        recorded_inputs.append(
            collect_sorted_rows(readings_df, "meter_id", "reading_value")
        )
        return original_operator(readings_df, links)

    def ingest_rows(now, *rows):
        raw_df = make_inputs(spark, **{feed.readings_table: list(rows)})[
            feed.readings_table
        ]
        raw_df.write.parquet(str(tmp_path / "landing"), mode="append")
        target = StreamTarget(
            warehouse, str(tmp_path / "checkpoint"), clock=lambda: now
        )
        return job(
            read_landing_folder(spark, str(tmp_path / "landing"), raw_df.schema),
            feed,
            source,
            target,
        ).result()

    monkeypatch.setattr(consumption, operator, spy_operator)
    history = [
        reading(n, january(day, step * k), 20 + day + k)
        for n in (1, 2)
        for day in (-9, 9)
        for k in (0, 1)
    ]
    ingest_rows(RUN_TIME, *history)
    stored_df = ingest_rows(datetime(2025, 2, 1), reading(1, january(9, 2 * step), 37))
    assert {meter_id for meter_id, _ in recorded_inputs[-1]} == {"1"}
    assert min(value for _, value in recorded_inputs[-1]) >= 29
    regular_interval_df = stored_df.filter(F.col("read_interval") == step * 3600)
    assert collect_sorted_rows(
        regular_interval_df, "headend_meter_id", "consumption"
    ) == [("1", 1), ("1", 7), ("2", 1)]
    assert min(collect_sorted_rows(stored_df, F.to_date("reading_datetime"))) == (
        date(2024, 1, 9),
    )
