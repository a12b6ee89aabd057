"""Hourly and daily fact tables with crash-safe writes.

Spark's partition overwrite is not atomic, so an interrupted write can leave some partitions stale, some updated
and one missing. Partitions derived entirely from the feeds are simply rewritten by the next run. Partitions that
retain existing rows are written to a staging table first, and a table property marks the swap as in progress
until it completes. The next writer finishes any pending swap before making its own changes.
"""

from collections.abc import Collection, Iterator, Sequence
from contextlib import contextmanager
from datetime import date, datetime
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from meterworks.functions.times import start_of_day
from meterworks.operators.readings import is_read_after
from meterworks.operators.relations import null_safe_join, broadcast_if_small
from meterworks.operators.retention import is_irregular
from meterworks.schemas import DATE, FACT_SCHEMA
from meterworks.sinks.tables import PartitionedTable, Table, WriteResult, insert

FeedDay = tuple[str, date]

_PARTITION_COLUMNS = ("feed", "reading_date")
_SORT_COLUMNS = ("headend_meter_id", "reading_datetime", "register")
_STORED_FACT_SCHEMA = StructType([*FACT_SCHEMA, StructField("reading_date", DATE)])
_SWAPPING_PROPERTY = "meterworks.swapping"
_LOADING_PROPERTY = "meterworks.loading.{feed}"
_STARTED_PROPERTY = "meterworks.started.{feed}"


def _with_reading_date(facts: DataFrame) -> DataFrame:
    return facts.select(
        *FACT_SCHEMA.names, F.to_date("reading_datetime").alias("reading_date")
    )


def _is_in_partitions(partitions: Collection[FeedDay]) -> Column:
    return F.concat_ws("/", *_PARTITION_COLUMNS).isin(
        [f"{feed}/{day}" for feed, day in partitions]
    )


def _bit_mask(position: Column) -> Column:
    """Return a long with only the bit at ``position`` modulo 64 set."""
    return F.call_function("shiftleft", F.lit(1).cast("long"), position.bitwiseAND(63))


class FactTable:
    """Consumption facts for one read interval, partitioned by feed and day. Not safe for concurrent writers."""

    def __init__(self, spark: SparkSession, name: str, interval_seconds: int) -> None:
        self.name = name
        self.interval_seconds = interval_seconds
        self._spark = spark
        self._table = PartitionedTable(
            spark, name, _STORED_FACT_SCHEMA, _PARTITION_COLUMNS, _SORT_COLUMNS
        )

    def read(self, feed: str | None = None, first_day: date | None = None) -> DataFrame:
        """Read the facts, pruning partitions by ``feed`` and ``first_day`` if given."""
        facts = self._table.read()
        if feed is not None:
            facts = facts.filter(F.col("feed") == feed)
        if first_day is not None:
            facts = facts.filter(F.col("reading_date") >= first_day)
        return facts.drop("reading_date")

    def feed_days(self) -> set[FeedDay]:
        """Return the existing (feed, day) partitions."""
        return {
            (feed, date.fromisoformat(day)) for feed, day in self._table.partitions()
        }

    def recover(self) -> None:
        """Complete any partition swap left unfinished by an interrupted writer."""
        if _SWAPPING_PROPERTY in self._table.properties():
            self._swap_in_staged()

    def history_start(self, feed: str) -> date | None:
        """Return the earliest day ever loaded for a feed, even if its rows have since been purged."""
        days = [day for stored_feed, day in self.feed_days() if stored_feed == feed]
        if recorded_start := self._table.properties().get(
            _STARTED_PROPERTY.format(feed=feed)
        ):
            days.append(date.fromisoformat(recorded_start))
        return min(days, default=None)

    def high_water_mark(self, feed: str) -> datetime | None:
        """Return the start of the day of the feed's latest stored reading, or None until a full load completes."""
        self.recover()
        days = [day for stored_feed, day in self.feed_days() if stored_feed == feed]
        return (
            start_of_day(max(days))
            if days
            and _LOADING_PROPERTY.format(feed=feed) not in self._table.properties()
            else None
        )

    def load(self, feeds: Sequence[str], facts: DataFrame) -> WriteResult:
        """Overwrite each feed's rows over the date range that ``facts`` covers for that feed."""
        self.recover()
        with self._flagged(*(_LOADING_PROPERTY.format(feed=feed) for feed in feeds)):
            existing_partitions = self.feed_days()
            result = self._table.replace_partitions(_with_reading_date(facts))
            for feed in feeds:
                days = [
                    day
                    for written_feed, day in result.partitions
                    if written_feed == feed
                ]
                if days:
                    self._drop_between(
                        existing_partitions - result.partitions,
                        feed,
                        min(days),
                        max(days),
                    )
        return result

    def replace_between(
        self, feeds: Sequence[str], first_day: date, last_day: date, facts: DataFrame
    ) -> WriteResult:
        """Overwrite each feed's rows in an inclusive date range. Feeds with no rows in ``facts`` are unchanged.

        Each feed's history start is recorded first, so an interrupted write cannot leave rows without one.
        """
        self.recover()
        previous_properties = self._table.properties()
        existing_partitions = self.feed_days()
        start_keys = {feed: _STARTED_PROPERTY.format(feed=feed) for feed in feeds}
        self._table.set_properties(
            {
                key: min(str(first_day), previous_properties.get(key, str(date.max)))
                for key in start_keys.values()
            }
        )
        result = self._table.replace_partitions(_with_reading_date(facts))
        for feed, key in start_keys.items():
            if any(written_feed == feed for written_feed, _ in result.partitions):
                self._drop_between(
                    existing_partitions - result.partitions, feed, first_day, last_day
                )
            elif key in previous_properties:
                self._table.set_properties({key: previous_properties[key]})
            else:
                self._table.unset_properties(key)
        return result

    def replace_days(
        self, partitions: Collection[FeedDay], facts: DataFrame
    ) -> WriteResult:
        """Overwrite the given partitions with their rows from ``facts``, dropping any that receive no rows."""
        self.recover()
        if not partitions:
            return WriteResult(0, set())
        return self._table.replace_partitions(
            _with_reading_date(facts).filter(_is_in_partitions(partitions)), partitions
        )

    def upsert(
        self, partitions: Collection[FeedDay], meter_days: DataFrame, facts: DataFrame
    ) -> None:
        """Replace the given meter-days with their rows from ``facts``, copying the other rows in their partitions.

        ``meter_days`` has ``feed``, ``headend_meter_id`` and ``reading_date``, all within ``partitions``. Each meter's
        days are encoded as bitmaps, which keeps the lookup small enough to broadcast and avoids shuffling the facts.
        """
        self.recover()
        day_offset = F.datediff(
            F.lit(max((day for _, day in partitions), default=date.max)), "reading_date"
        )
        join_keys = ("headend_meter_id", "feed", "span")
        day_bucket = F.shiftright(day_offset, 6)
        day_bit = _bit_mask(day_offset)
        bitmaps_df = broadcast_if_small(
            meter_days.withColumn("span", day_bucket)
            .groupBy(*join_keys)
            .agg(F.bit_or(day_bit).alias("days"))
        )

        def filter_by_meter_days(df: DataFrame, keep_matches: bool) -> DataFrame:
            joined_df = null_safe_join(
                df.withColumn("span", day_bucket), bitmaps_df, join_keys, "left"
            )
            return joined_df.filter(
                (F.zeroifnull(day_bit.bitwiseAND(F.col("days"))) != 0) == keep_matches
            ).select(df.columns)

        unchanged_df = filter_by_meter_days(
            self._table.read().filter(_is_in_partitions(partitions)), False
        )
        staged = insert(
            unchanged_df.unionByName(
                filter_by_meter_days(_with_reading_date(facts), True)
            ),
            self._staging.name,
            True,
            _PARTITION_COLUMNS,
        )
        self._table.drop_partitions(set(partitions) - staged.partitions)
        self._swap_in_staged()

    def replace_after(
        self, feed: str, cutoff: datetime, facts: DataFrame
    ) -> WriteResult:
        """Replace a feed's rows strictly after ``cutoff``. Nothing is deleted if ``facts`` is empty."""
        self.recover()
        staged_new = insert(
            _with_reading_date(facts), self._staging.name, True, _PARTITION_COLUMNS
        )
        if staged_new.rows:
            retained_df = self._table.read().filter(
                _is_in_partitions({(feed, cutoff.date())}) & ~is_read_after(cutoff)
            )
            staged_retained = insert(
                retained_df, self._staging.name, False, _PARTITION_COLUMNS
            )
            unstaged_partitions = (
                self.feed_days() - staged_new.partitions - staged_retained.partitions
            )
            self._drop_between(unstaged_partitions, feed, cutoff.date(), date.max)
            self._swap_in_staged()
        return staged_new

    def expire(self, first_day: date) -> set[FeedDay]:
        """Drop the partitions before ``first_day`` without scanning them, and return the remaining partitions."""
        existing_partitions = self.feed_days()
        expired_partitions = {
            (feed, day) for feed, day in existing_partitions if day < first_day
        }
        self._table.drop_partitions(expired_partitions)
        return existing_partitions - expired_partitions

    def purge(self, first_day: date, known_regular: Collection[FeedDay] = ()) -> None:
        """Delete rows before ``first_day`` and irregular rows, whose read interval differs from the table's.

        Expired partitions are dropped without a scan. The scan for irregular rows skips ``known_regular`` partitions
        and uses Parquet statistics to skip clean files. Only partitions with irregular rows are rewritten.
        """
        self.recover()
        candidate_partitions = self.expire(first_day) - set(known_regular)
        if not candidate_partitions:
            return
        facts = self._table.read().filter(_is_in_partitions(candidate_partitions))
        irregular = is_irregular(self.interval_seconds)
        affected_partitions = {
            tuple(row)
            for row in facts.filter(irregular)
            .select(*_PARTITION_COLUMNS)
            .distinct()
            .collect()
        }
        if affected_partitions:
            staged = insert(
                facts.filter(_is_in_partitions(affected_partitions) & ~irregular),
                self._staging.name,
                True,
                _PARTITION_COLUMNS,
            )
            self._table.drop_partitions(affected_partitions - staged.partitions)
            self._swap_in_staged()

    @cached_property
    def _staging(self) -> Table:
        return Table(self._spark, f"{self.name}_staging", _STORED_FACT_SCHEMA)

    def _drop_between(
        self, candidates: set[FeedDay], feed: str, first_day: date, last_day: date
    ) -> None:
        self._table.drop_partitions(
            [key for key in candidates if (feed, first_day) <= key <= (feed, last_day)]
        )

    def _swap_in_staged(self) -> None:
        with self._flagged(_SWAPPING_PROPERTY):
            self._table.replace_partitions(self._staging.read())
        self._staging.clear()

    @contextmanager
    def _flagged(self, *flags: str) -> Iterator[None]:
        """Set table properties for the duration of the ``with`` block. They remain set if the block raises."""
        self._table.set_properties(dict.fromkeys(flags, "true"))
        yield
        self._table.unset_properties(*flags)
