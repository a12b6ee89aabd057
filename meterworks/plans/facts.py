"""Definitions of the two feeds, and the fact sources that provide their hourly and daily facts at a run time."""

import copy
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date, datetime, timedelta
from itertools import groupby
from typing import Self

from pyspark.sql import DataFrame

from meterworks.functions.times import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    end_of_previous_day,
    start_of_day,
)
from meterworks.operators import consumption
from meterworks.operators.attribution import (
    PLACE_KEY,
    links_by_location,
    links_by_premise,
)
from meterworks.operators.readings import (
    METER_KEYS,
    METERING_START,
    normalize_feed_a,
    normalize_feed_b,
    is_read_after,
    is_read_in_date_range,
)
from meterworks.operators.relations import (
    SizedJoinSide,
    broadcast_if_small,
    measure_join_side,
    union_all,
)
from meterworks.operators.retention import (
    RETENTION_MONTHS,
    first_retained_day,
    is_expired,
    is_irregular,
)
from meterworks.operators.seeds import last_readings, find_meters_with_stale_seeds
from meterworks.sinks.warehouse import Warehouse
from meterworks.sources.inputs import Inputs

BACKFILL_LOOK_BACK = -62


@dataclass(frozen=True)
class Feed:
    """Configuration for reading, attributing and loading one head-end system's readings."""

    name: str
    readings_table: str
    places_table: str
    normalize: Callable[[DataFrame], DataFrame]
    link: Callable[[DataFrame, DataFrame, DataFrame, date], DataFrame]
    hourly_since: datetime | None
    daily_look_back: int
    purges: bool


FEED_A = Feed(
    name="a",
    readings_table="readings_a",
    places_table="locations",
    normalize=normalize_feed_a,
    link=links_by_location,
    hourly_since=METERING_START,
    daily_look_back=-2,
    purges=True,
)
FEED_B = Feed(
    name="b",
    readings_table="readings_b",
    places_table="installations",
    normalize=normalize_feed_b,
    link=links_by_premise,
    hourly_since=None,
    daily_look_back=BACKFILL_LOOK_BACK,
    purges=False,
)
FEEDS = (FEED_A, FEED_B)


def get_load_start_date(end_date: date, look_back: int) -> date:
    """Return the start date of a daily load. ``look_back`` is an offset in days: -2 goes back two days."""
    if look_back >= 0:
        raise ValueError(f"the look-back must be negative, got {look_back}")
    return end_date + timedelta(days=look_back)


def read_feed_readings(inputs: Inputs, feeds: Sequence[Feed] = FEEDS) -> DataFrame:
    """Read all raw readings of the given feeds, normalized to the common schema."""
    return union_all(feed.normalize(inputs[feed.readings_table]) for feed in feeds)


def get_feed_links(
    inputs: Inputs, as_of_date: date, feeds: Sequence[Feed] = FEEDS
) -> DataFrame:
    """Return the place-to-account links of the given feeds as of a date."""
    return union_all(
        feed.link(
            inputs[feed.places_table],
            inputs["installed_meters"],
            inputs["meter_contracts"],
            as_of_date,
        )
        for feed in feeds
    )


class FactSource:
    """Computes facts from the input tables. Master data and retention are evaluated as of the run date."""

    def __init__(
        self,
        inputs: Inputs,
        run_time: datetime,
        retention_months: int = RETENTION_MONTHS,
    ) -> None:
        self.inputs = inputs
        self.run_time = run_time
        self.first_retained_day = first_retained_day(run_time, retention_months)
        self._links: dict[tuple[Feed, ...], SizedJoinSide] = {}

    def with_readings(self, feed: Feed, raw_readings: DataFrame) -> Self:
        """Return a copy of this source with one feed's raw readings replaced. Both share the cached links."""
        new_source = copy.copy(self)
        new_source.inputs = self.inputs.replacing(**{feed.readings_table: raw_readings})
        return new_source

    def links(self, feeds: Sequence[Feed]) -> DataFrame:
        """Return the feeds' place-to-account links, resolved once and reused by all loads in a run."""
        return self._measured_links(feeds).rows

    def _measured_links(self, feeds: Sequence[Feed]) -> SizedJoinSide:
        cache_key = tuple(feeds)
        if cache_key not in self._links:
            self._links[cache_key] = measure_join_side(
                get_feed_links(self.inputs, self.run_time.date(), feeds)
            )
        return self._links[cache_key]

    def hourly(
        self, feeds: Sequence[Feed] = FEEDS, after: datetime | None = None
    ) -> DataFrame:
        """Return the hourly facts that a purge would retain, optionally only those strictly after ``after``.

        These facts depend only on readings up to about an hour older, so the scan skips anything earlier.
        """
        start = max(after or datetime.min, start_of_day(self.first_retained_day))
        readings = self.hourly_readings(feeds).filter(
            is_read_after(start - timedelta(seconds=SECONDS_PER_HOUR + 1))
        )
        facts = consumption.whole_hour_facts(readings, *self._measured_links(feeds))
        return facts.filter(is_read_after(after) & ~is_expired(self.first_retained_day))

    def unpurged_hourly(
        self,
        feeds: Sequence[Feed] = FEEDS,
        after: datetime | None = None,
        seeds: DataFrame | None = None,
    ) -> DataFrame:
        """Return a fact for every reading, optionally only those strictly after ``after``.

        ``seeds`` holds each meter's latest reading up to that time. If omitted, it is computed from the full history.
        """
        readings = self.hourly_readings(feeds)
        if after is not None:
            seeds = (
                last_readings(readings.filter(~is_read_after(after)))
                if seeds is None
                else seeds
            )
            readings = readings.filter(is_read_after(after)).unionByName(
                seeds, allowMissingColumns=True
            )
        return consumption.build_interval_facts(
            readings, *self._measured_links(feeds)
        ).filter(is_read_after(after))

    def has_hourly(self, feeds: Sequence[Feed], after: datetime | None) -> bool:
        """Return whether :meth:`unpurged_hourly` would produce any rows."""
        readings = self.hourly_readings(feeds).filter(is_read_after(after))
        return not readings.join(
            self.links(feeds), list(PLACE_KEY), "left_semi"
        ).isEmpty()

    def daily(
        self,
        feeds: Sequence[Feed] = FEEDS,
        look_back: int = BACKFILL_LOOK_BACK,
        end_date: date | None = None,
        purge: bool | None = None,
    ) -> DataFrame:
        """Return the daily facts in the look-back window, up to the start of ``end_date`` (default: the run date).

        ``purge`` controls whether to exclude rows that a purge would delete; it defaults to each feed's setting.
        """
        in_date_range = is_read_in_date_range(*self.load_days(look_back, end_date))
        links = self.links(feeds)
        feeds_by_purge = groupby(
            feeds, lambda feed: feed.purges if purge is None else purge
        )
        return union_all(
            self.daily_from(
                read_feed_readings(self.inputs, list(feed_group)).filter(in_date_range),
                links,
                apply_purge,
            )
            for apply_purge, feed_group in feeds_by_purge
        )

    def continued_daily(
        self, feed: Feed, start_date: date, end_date: date, seeds: DataFrame | None
    ) -> DataFrame:
        """Return a feed's daily facts for a date range, basing each meter's first delta on its prior closing reading.

        ``seeds`` holds the latest closing readings before the range. A feed with purging enabled needs no seeds,
        since it retains no delta spanning more than one day.
        """
        readings = read_feed_readings(self.inputs, [feed])
        links = self.links([feed])
        load_readings = readings.filter(
            is_read_in_date_range(start_date - timedelta(days=seeds is None), end_date)
        )
        if seeds is not None:
            load_readings = load_readings.unionByName(seeds, allowMissingColumns=True)
            if not (
                stale_meters := find_meters_with_stale_seeds(seeds, links)
            ).isEmpty():
                history = readings.filter(
                    ~is_read_after(end_of_previous_day(start_date))
                )
                load_readings = load_readings.unionByName(
                    history.join(
                        broadcast_if_small(stale_meters), list(METER_KEYS), "left_semi"
                    )
                )
        return self.daily_from(load_readings, links, feed.purges).filter(
            is_read_in_date_range(start_date, end_date)
        )

    def has_daily(self, feed: Feed, start_date: date, end_date: date) -> bool:
        """Return whether a feed has any daily facts in a date range, before purging."""
        readings = read_feed_readings(self.inputs, [feed]).filter(
            is_read_in_date_range(start_date, end_date)
        )
        return not consumption.aggregate_linked_days(
            readings, self.links([feed])
        ).isEmpty()

    def daily_from(
        self, readings: DataFrame, links: DataFrame, apply_purge: bool
    ) -> DataFrame:
        """Build daily facts from ``readings``. If ``apply_purge`` is set, exclude rows that a purge would delete."""
        if apply_purge:
            return consumption.build_whole_day_facts(readings, links).filter(
                ~is_expired(self.first_retained_day)
            )
        return consumption.closing_facts(readings, links)

    def load_days(
        self, look_back: int, end_date: date | None = None
    ) -> tuple[date, date]:
        """Return the start and end dates of a daily load."""
        end_date = end_date or self.run_time.date()
        return get_load_start_date(end_date, look_back), end_date

    def hourly_readings(self, feeds: Sequence[Feed]) -> DataFrame:
        """Return the raw readings used to build hourly facts."""
        return union_all(
            read_feed_readings(self.inputs, [feed]).filter(
                is_read_after(feed.hourly_since)
            )
            for feed in feeds
        )


class StoredFactSource(FactSource):
    """Reads facts from the warehouse instead of computing them, scanning only the requested partitions.

    Purged rows are unavailable, and each meter's first day keeps its stored delta.
    """

    def __init__(
        self, inputs: Inputs, run_time: datetime, warehouse: Warehouse
    ) -> None:
        super().__init__(inputs, run_time)
        self._warehouse = warehouse

    def hourly(
        self, feeds: Sequence[Feed] = FEEDS, after: datetime | None = None
    ) -> DataFrame:
        start = max(after or datetime.min, end_of_previous_day(self.first_retained_day))
        return self.unpurged_hourly(feeds, start).filter(
            ~is_irregular(SECONDS_PER_HOUR)
        )

    def unpurged_hourly(
        self,
        feeds: Sequence[Feed] = FEEDS,
        after: datetime | None = None,
        seeds: DataFrame | None = None,
    ) -> DataFrame:
        stored_facts = (
            self._warehouse.reads_hourly.read(feed.name, after and after.date())
            for feed in feeds
        )
        return union_all(stored_facts).filter(is_read_after(after))

    def daily(
        self,
        feeds: Sequence[Feed] = FEEDS,
        look_back: int = BACKFILL_LOOK_BACK,
        end_date: date | None = None,
        purge: bool | None = None,
    ) -> DataFrame:
        start_date, end_date = self.load_days(look_back, end_date)
        is_retained = ~is_irregular(SECONDS_PER_DAY) & ~is_expired(
            self.first_retained_day
        )

        def read_stored_facts(feed: Feed) -> DataFrame:
            facts = self._warehouse.reads_daily.read(feed.name, start_date).filter(
                is_read_in_date_range(start_date, end_date)
            )
            return (
                facts.filter(is_retained)
                if (feed.purges if purge is None else purge)
                else facts
            )

        return union_all(map(read_stored_facts, feeds))
