"""Jobs that load and maintain the stored fact tables.

Every load returns the number of rows written and deletes nothing if it finds no source rows. Loads are idempotent:
they can be rerun, even after an interruption, without losing or duplicating rows. A load with purging enabled never
writes rows that its purge would delete, but those rows still count as source rows.
"""

import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterworks.functions.times import end_of_previous_day
from meterworks.operators.reconciliation import diff_facts
from meterworks.operators.relations import union_all
from meterworks.operators.retention import (
    RETENTION_MONTHS,
    first_retained_day,
    summarize_purge_outcomes,
)
from meterworks.plans.facts import (
    BACKFILL_LOOK_BACK,
    FEEDS,
    FactSource,
    Feed,
    read_feed_readings,
)
from meterworks.sinks.fact_table import FactTable
from meterworks.sinks.tables import WriteResult
from meterworks.sinks.warehouse import Warehouse

logger = logging.getLogger(__name__)


def _compute_hourly_facts(
    source: FactSource, feeds: Sequence[Feed], apply_purge: bool, after: datetime | None
) -> DataFrame:
    return (
        source.hourly(feeds, after)
        if apply_purge
        else source.unpurged_hourly(feeds, after)
    )


def _log_write_result(table: FactTable, write_result: WriteResult) -> int:
    logger.info("wrote %d rows to %s", write_result.rows, table.name)
    return write_result.rows


def _purge_after_load(
    source: FactSource,
    warehouse: Warehouse,
    table: FactTable,
    write_result: WriteResult,
    has_source_rows: Callable[[], bool],
) -> None:
    """Purge both fact tables if the load found source rows, skipping the partitions it wrote in full."""
    if write_result.rows or has_source_rows():
        warehouse.purge_facts(
            source.first_retained_day, {table: write_result.partitions}
        )


def load_hourly(
    source: FactSource,
    warehouse: Warehouse,
    feeds: Sequence[Feed] = FEEDS,
    purge: bool | None = None,
    first_day: date | None = None,
) -> int:
    """Load the given feeds into the hourly table, from ``first_day`` onward or over their full history.

    By default, both fact tables are purged afterwards if any of the feeds has purging enabled.
    """
    purge = any(feed.purges for feed in feeds) if purge is None else purge
    table = warehouse.reads_hourly
    after = first_day and end_of_previous_day(first_day)
    write_result = table.load(
        [feed.name for feed in feeds],
        _compute_hourly_facts(source, feeds, purge, after),
    )
    if purge:
        _purge_after_load(
            source,
            warehouse,
            table,
            write_result,
            lambda: source.has_hourly(feeds, after),
        )
    return _log_write_result(table, write_result)


def reload_hourly(source: FactSource, warehouse: Warehouse, feed: Feed) -> int:
    """Replace a feed's hourly rows after its high-water mark, or run a full load if it has none."""
    table = warehouse.reads_hourly

    def advance_seeds(as_of: datetime) -> DataFrame:
        return warehouse.hourly_seeds(feed.name).advance(
            source.hourly_readings([feed]), as_of, source.run_time
        )

    watermark = table.high_water_mark(feed.name)
    if watermark is None:
        row_count = load_hourly(source, warehouse, [feed])
        if row_count and not feed.purges:
            advance_seeds(table.high_water_mark(feed.name))
        return row_count
    if watermark > source.run_time:
        logger.warning(
            "feed %s has rows of %s, after the run; nothing before that day is loaded",
            feed.name,
            watermark,
        )
    facts = (
        source.hourly([feed], watermark)
        if feed.purges
        else source.unpurged_hourly([feed], watermark, advance_seeds(watermark))
    )
    row_count, partitions = table.replace_after(feed.name, watermark, facts)
    write_result = WriteResult(row_count, partitions - {(feed.name, watermark.date())})
    if feed.purges:
        _purge_after_load(
            source,
            warehouse,
            table,
            write_result,
            lambda: source.has_hourly([feed], watermark),
        )
    return _log_write_result(table, write_result)


def _write_daily_partitions(
    source: FactSource,
    warehouse: Warehouse,
    feed: Feed,
    date_range: tuple[date, date],
    facts: DataFrame,
) -> int:
    table = warehouse.reads_daily
    write_result = table.replace_between([feed.name], *date_range, facts)
    if feed.purges:
        _purge_after_load(
            source,
            warehouse,
            table,
            write_result,
            lambda: source.has_daily(feed, *date_range),
        )
    return _log_write_result(table, write_result)


def _advance_daily_seeds(
    source: FactSource, warehouse: Warehouse, feed: Feed, first_day: date
) -> DataFrame | None:
    if feed.purges:
        return None
    readings = read_feed_readings(source.inputs, [feed])
    return warehouse.daily_seeds(feed.name).advance(
        readings, end_of_previous_day(first_day), source.run_time
    )


def load_daily(
    source: FactSource,
    warehouse: Warehouse,
    feed: Feed,
    look_back: int,
    end_date: date | None = None,
) -> int:
    """Overwrite a feed's daily partitions in the look-back window, ignoring earlier readings."""
    date_range = source.load_days(look_back, end_date)
    return _write_daily_partitions(
        source, warehouse, feed, date_range, source.daily([feed], look_back, end_date)
    )


def reload_daily(
    source: FactSource,
    warehouse: Warehouse,
    feed: Feed,
    look_back: int,
    end_date: date | None = None,
) -> int:
    """Overwrite a feed's daily partitions in the look-back window, seeded with each meter's prior closing reading."""
    date_range = source.load_days(look_back, end_date)
    facts = source.continued_daily(
        feed, *date_range, _advance_daily_seeds(source, warehouse, feed, date_range[0])
    )
    return _write_daily_partitions(source, warehouse, feed, date_range, facts)


def update_daily(
    source: FactSource,
    warehouse: Warehouse,
    feed: Feed,
    look_back: int,
    end_date: date | None = None,
) -> int:
    """Load incrementally if a feed's daily history predates the look-back window; else initialize it and its seeds."""
    history_start, (first_day, _) = warehouse.reads_daily.history_start(
        feed.name
    ), source.load_days(look_back, end_date)
    if history_start is not None and history_start < first_day:
        return reload_daily(source, warehouse, feed, look_back, end_date)
    if row_count := load_daily(source, warehouse, feed, look_back, end_date):
        _advance_daily_seeds(source, warehouse, feed, first_day)
    return row_count


def backfill_daily(
    source: FactSource,
    warehouse: Warehouse,
    look_back: int = BACKFILL_LOOK_BACK,
    purge: bool | None = None,
) -> int:
    """Backfill the daily history of both feeds in one write, producing the same rows as loading each separately."""
    table = warehouse.reads_daily
    facts = source.daily(FEEDS, look_back, purge=purge)
    return _log_write_result(
        table,
        table.replace_between(
            [feed.name for feed in FEEDS], *source.load_days(look_back), facts
        ),
    )


def repair_hourly(
    source: FactSource,
    warehouse: Warehouse,
    feed: Feed,
    purge: bool | None = None,
    first_day: date | None = None,
) -> DataFrame:
    """Load late-arriving readings behind the high-water mark, from ``first_day`` onward or over the full history.

    ``purge`` indicates whether the feed's stored rows are subject to purging. Only changed partitions are rewritten.
    Returns the changes per meter and day, which are also saved to the ``hourly_repairs`` table.
    """
    expected_facts = _compute_hourly_facts(
        source,
        [feed],
        feed.purges if purge is None else purge,
        first_day and end_of_previous_day(first_day),
    )
    table = warehouse.reads_hourly
    table.recover()
    changes = warehouse.store(
        "hourly_repairs", diff_facts(table.read(feed.name, first_day), expected_facts)
    )
    changed_partitions = {
        (feed.name, day)
        for (day,) in changes.select("reading_date").distinct().collect()
    }
    _log_write_result(table, table.replace_days(changed_partitions, expected_facts))
    return changes


def purge_tables(
    warehouse: Warehouse, run_time: datetime, retention_months: int = RETENTION_MONTHS
) -> DataFrame:
    """Purge both fact tables. Returns a summary of retained and deleted rows, also saved to ``purge_report``."""
    retention_cutoff = first_retained_day(run_time, retention_months)
    tables = {"hourly": warehouse.reads_hourly, "daily": warehouse.reads_daily}
    warehouse.recover()
    outcomes = union_all(
        summarize_purge_outcomes(
            table.read(), table.interval_seconds, retention_cutoff
        ).select(F.lit(grain).alias("grain"), "*")
        for grain, table in tables.items()
    )
    report = warehouse.store("purge_report", outcomes)
    warehouse.purge_facts(retention_cutoff, known_regular={})
    return report
