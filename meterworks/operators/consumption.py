"""Build hourly and daily consumption facts from cumulative counter readings.

Hourly facts compute deltas between a meter's readings before attribution. Daily facts compute deltas between
closing readings after attribution, so if a meter has two registers, only the first gets the day's usage.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterworks.functions.identifiers import to_numeric_key
from meterworks.functions.times import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    epoch_seconds,
    period_number,
)
from meterworks.operators.attribution import PLACE_KEY
from meterworks.operators.readings import METER_KEYS, LAG_COLUMNS, SERIES_KEYS
from meterworks.operators.relations import aggregate_for_skew_join
from meterworks.operators.series import with_lag, with_lag_sliced
from meterworks.operators.skew import KeySample, Transform, unchanged
from meterworks.schemas import AMOUNT, COUNTER, FACT_SCHEMA

# Order each series by time. The other columns are tiebreakers that make the output deterministic.
READING_ORDER = (
    "reading_datetime",
    "reading_value",
    "place_id",
    "timezone",
    "unit_of_measure",
)
_CLOSING_ORDER = ("reading_datetime", "reading_value", "ties")
_CLOSING_TIEBREAKERS = (
    "equipmentnumber",
    "register",
    "contractaccount",
    "functionallocation",
    "timezone",
    "unit_of_measure",
    "installation",
    "logicalregisternumber",
    "businesspartnernumber",
    "utilitiescontract",
    "regionalstructuregrouping",
    "utilities_premise",
)
# Columns that distinguish a retransmitted reading from an exact duplicate.
_TRANSMISSION_COLUMNS = (
    "transponder_id",
    "transponder_port",
    "battery_voltage",
    "ingest_watermark",
)
_NUMERIC_KEYS = ("installation", "contractaccount", "utilitiescontract")
_METER_DAY_KEY = (*SERIES_KEYS, "reading_date")


def _reading_value_bucket() -> Column:
    """Return an order-preserving log-scale bucket of ``reading_value``, about 1% wide. Nulls sort first."""
    return F.expr("floor(signum(reading_value) * log1p(abs(reading_value)) * 100)")


def _with_deltas(steps: DataFrame) -> DataFrame:
    """Add ``consumption`` and ``read_interval``; both are null on a meter's first row."""
    interval_seconds = epoch_seconds("reading_datetime") - epoch_seconds(
        "previous_time"
    )
    return steps.withColumns(
        {
            "consumption": F.round(
                F.col("reading_value") - F.col("previous_value"), 2
            ).try_cast(AMOUNT),
            "read_interval": interval_seconds.try_cast("int"),
        }
    )


def _with_duplicate_zero_deltas(deltas: DataFrame) -> DataFrame:
    """Add one zero-delta row for the duplicates of each ``repeated`` row, unless it would equal that row."""
    delta = F.struct("consumption", "read_interval")
    zero_delta = F.struct(
        (F.col("reading_value") * 0).cast(AMOUNT).alias("consumption"),
        F.lit(0).alias("read_interval"),
    )
    rows = F.when(
        F.col("repeated") & ~delta.eqNullSafe(zero_delta), F.array(delta, zero_delta)
    ).otherwise(F.array(delta))
    passthrough_columns = [
        name
        for name in deltas.columns
        if name not in ("consumption", "read_interval", "repeated")
    ]
    return deltas.select(*passthrough_columns, F.inline(rows))


def _with_numeric_keys(rows: DataFrame) -> DataFrame:
    return rows.withColumns({name: to_numeric_key(name) for name in _NUMERIC_KEYS})


def _to_fact_schema(rows: DataFrame) -> DataFrame:
    """Project rows to the fact table schema, filling null measures with zero."""
    zero_filled = {
        "reading_value": F.zeroifnull("reading_value").cast(COUNTER),
        "consumption": F.zeroifnull("consumption").cast(AMOUNT),
        "read_interval": F.zeroifnull("read_interval"),
    }
    return (
        rows.withColumns(zero_filled)
        .withColumnRenamed("meter_id", "headend_meter_id")
        .select(FACT_SCHEMA.names)
    )


def _join_deltas_to_links(deltas: DataFrame, links: DataFrame) -> DataFrame:
    """Join deltas to links on the place key. Both inputs are distinct, so the result needs no deduplication."""
    return _to_fact_schema(deltas.join(_with_numeric_keys(links), list(PLACE_KEY)))


def _join_deltas_to_links_by_meter(
    meters: KeySample, readings: DataFrame, compute_deltas: Transform, links: DataFrame
) -> DataFrame:
    """Join deltas to links too large to broadcast, co-partitioning the links by meter to avoid reshuffling deltas.

    Each delta is compared with all links of its meter's places, so no id in ``readings`` may be shared by many meters.
    """
    meter_places = meters.gathered(readings.select("meter_id", *PLACE_KEY)).distinct()
    meter_links = meter_places.join(_with_numeric_keys(links), list(PLACE_KEY))
    partitioned_links = meters.by_meter(meter_links).withColumnsRenamed(
        {name: f"linked_{name}" for name in PLACE_KEY}
    )
    # An equality predicate would become a join key, and Spark would reshuffle both sides on the full key.
    same_place = " AND ".join(
        f"{name} >= linked_{name} AND {name} <= linked_{name}" for name in PLACE_KEY
    )
    return _to_fact_schema(
        compute_deltas(readings)
        .join(partitioned_links.hint("shuffle_hash"), "meter_id")
        .filter(same_place)
    )


def _deduplicate_with_previous(readings: DataFrame) -> DataFrame:
    """Deduplicate readings and add the lag columns and a ``repeated`` flag, using one sort per meter."""
    series_window = Window.partitionBy(*SERIES_KEYS).orderBy(*READING_ORDER)
    reading = F.struct(*READING_ORDER)
    lag_exprs = (f"before.{source} AS {name}" for name, source in LAG_COLUMNS.items())
    return (
        readings.withColumns(
            {
                "before": F.lag(reading).over(series_window),
                "repeated": F.lead(reading).over(series_window).eqNullSafe(reading),
            }
        )
        .filter(~F.col("before").eqNullSafe(reading))
        .selectExpr(*METER_KEYS, *READING_ORDER, "repeated", *lag_exprs)
    )


def _deduplicate_with_previous_skewed(readings: DataFrame) -> DataFrame:
    """Deduplicate and lag skewed ids, merging duplicates before the shuffle and sorting each timestamp by value bucket."""
    deduplicated = readings.groupBy(*METER_KEYS, *READING_ORDER).agg(
        (F.count("*") > 1).alias("repeated")
    )
    slice_keys = (
        period_number("reading_datetime", SECONDS_PER_HOUR),
        F.struct("reading_datetime", _reading_value_bucket()),
    )
    return with_lag_sliced(
        deduplicated, SERIES_KEYS, READING_ORDER, LAG_COLUMNS, *slice_keys
    )


def build_interval_facts(
    readings: DataFrame, links: DataFrame, links_are_broadcast: bool = True
) -> DataFrame:
    """Build a fact for each reading and link of its place, regardless of the interval since the previous reading.

    ``links_are_broadcast`` affects only the query plan, not the result.
    """
    meters = KeySample(readings.select(*METER_KEYS, *READING_ORDER), METER_KEYS)

    def compute_deltas(rows: DataFrame) -> DataFrame:
        return _with_duplicate_zero_deltas(
            _with_deltas(_deduplicate_with_previous(meters.by_meter(rows)))
        )

    def compute_deltas_skewed(rows: DataFrame) -> DataFrame:
        return _with_duplicate_zero_deltas(
            _with_deltas(_deduplicate_with_previous_skewed(rows))
        )

    if links_are_broadcast:
        return _join_deltas_to_links(
            meters.split(compute_deltas, compute_deltas_skewed), links
        )
    return meters.split_shared(
        single=lambda rows: _join_deltas_to_links_by_meter(
            meters, rows, compute_deltas, links
        ),
        shared=lambda rows: _join_deltas_to_links(compute_deltas_skewed(rows), links),
    )


def _get_hourly_boundary_readings(readings: DataFrame) -> DataFrame:
    """Return each meter's first and last reading per clock hour. Partial min/max aggregation keeps the shuffle small."""
    reading = F.struct(*READING_ORDER)
    return (
        readings.groupBy(
            period_number("reading_datetime", SECONDS_PER_HOUR), *METER_KEYS
        )
        .agg(F.array(F.min(reading), F.max(reading)).alias("ends"))
        .select(*METER_KEYS, F.inline("ends"))
    )


def whole_hour_facts(
    readings: DataFrame, links: DataFrame, links_are_broadcast: bool = True
) -> DataFrame:
    """Build the rows of :func:`build_interval_facts` that span exactly one hour, shuffling the readings by meter once.

    Such a row is the first of its clock hour and follows the last of the previous hour, so skewed ids are first
    reduced to those two readings per hour. The output is partitioned by meter into partitions of bounded size, so
    downstream per-meter operations need no shuffle, and other shuffles compress well.
    """
    meters = KeySample(readings.select(*METER_KEYS, *READING_ORDER), METER_KEYS)

    def compute_hourly_deltas(rows: DataFrame) -> DataFrame:
        steps = with_lag(rows, SERIES_KEYS, READING_ORDER, LAG_COLUMNS)
        return _with_deltas(steps).filter(F.col("read_interval") == SECONDS_PER_HOUR)

    def compute_deltas_by_meter(rows: DataFrame) -> DataFrame:
        return compute_hourly_deltas(meters.by_meter(rows))

    if links_are_broadcast:
        return _join_deltas_to_links(
            compute_deltas_by_meter(
                meters.split(ordinary=unchanged, crowded=_get_hourly_boundary_readings)
            ),
            links,
        )
    # A union preserves partitioning only if both inputs are partitioned the same way.
    return meters.split_shared(
        single=lambda rows: _join_deltas_to_links_by_meter(
            meters, rows, compute_deltas_by_meter, links
        ),
        shared=lambda rows: meters.by_meter(
            _join_deltas_to_links(
                compute_hourly_deltas(_get_hourly_boundary_readings(rows)), links
            ),
            "headend_meter_id",
        ),
    )


def _filter_dated_readings(readings: DataFrame) -> DataFrame:
    """Keep readings with a meter id and timestamp, as closing readings need both, and add ``reading_date``."""
    non_null_readings = readings.filter(
        "meter_id IS NOT NULL AND reading_datetime IS NOT NULL"
    )
    return non_null_readings.withColumn("reading_date", F.to_date("reading_datetime"))


def _get_closing_readings_by_rank(meters: KeySample, readings: DataFrame) -> DataFrame:
    """Select closing readings by rank. The rank limit sorts before the shuffle, so large inputs are repartitioned first."""
    recency_rank = F.rank().over(
        Window.partitionBy(*_METER_DAY_KEY).orderBy(F.desc("reading_datetime"))
    )
    return (
        _filter_dated_readings(meters.sortable(readings))
        .withColumn("lateness", recency_rank)
        .filter("lateness = 1")
        .drop("lateness")
    )


def _get_closing_readings_by_join(readings: DataFrame) -> DataFrame:
    """Select closing readings for ids with very many rows per timestamp, using a partial max and a skew join."""
    dated_readings = _filter_dated_readings(readings)
    closing_times = aggregate_for_skew_join(
        dated_readings, _METER_DAY_KEY, reading_datetime=F.max("reading_datetime")
    )
    return dated_readings.join(closing_times, closing_times.columns).select(
        dated_readings.columns
    )


def get_closing_readings(readings: DataFrame) -> DataFrame:
    """Return all readings at each meter's latest timestamp per ``reading_date``, excluding null meter ids."""
    meters = KeySample(readings, METER_KEYS)
    return meters.split(
        ordinary=lambda rows: _get_closing_readings_by_rank(meters, rows),
        crowded=_get_closing_readings_by_join,
    )


def _join_closings_to_links(closing_readings: DataFrame, links: DataFrame) -> DataFrame:
    """Deduplicate closing readings, join them to links on the place key, and flag ``repeated`` pairs."""
    is_resent = F.expr("min(transmission) != max(transmission) AS resent")
    deduplicated = closing_readings.groupBy(*_METER_DAY_KEY, *READING_ORDER).agg(
        is_resent
    )
    return deduplicated.join(links, list(PLACE_KEY)).selectExpr(
        *_METER_DAY_KEY,
        "reading_datetime",
        "reading_value",
        f"struct({', '.join(_CLOSING_TIEBREAKERS)}) AS ties",
        "resent OR link_repeated AS repeated",
    )


def closing_facts(readings: DataFrame, links: DataFrame) -> DataFrame:
    """Build a fact for each closing reading and link of its place."""
    transmission_hash = F.xxhash64(
        *_TRANSMISSION_COLUMNS, *map(F.isnull, _TRANSMISSION_COLUMNS)
    ).alias("transmission")
    meters = KeySample(
        readings.select(*METER_KEYS, *READING_ORDER, transmission_hash), METER_KEYS
    )

    def compute_steps(rows: DataFrame) -> DataFrame:
        return with_lag(
            _join_closings_to_links(_get_closing_readings_by_rank(meters, rows), links),
            SERIES_KEYS,
            _CLOSING_ORDER,
            LAG_COLUMNS,
        )

    def compute_steps_skewed(rows: DataFrame) -> DataFrame:
        linked_closings = _join_closings_to_links(
            _get_closing_readings_by_join(rows), links
        )
        return with_lag_sliced(
            linked_closings,
            SERIES_KEYS,
            _CLOSING_ORDER,
            LAG_COLUMNS,
            F.struct("reading_date", _reading_value_bucket()),
        )

    steps = meters.split(compute_steps, compute_steps_skewed)
    return _to_fact_schema(
        _with_numeric_keys(
            _with_duplicate_zero_deltas(_with_deltas(steps)).select("*", "ties.*")
        )
    )


def aggregate_linked_days(readings: DataFrame, links: DataFrame) -> DataFrame:
    """Return the ``first`` reading-link pair and ``last`` reading of each meter-day that closes at a linked place.

    Both are min/max aggregates, so no window sort is needed and skewed ids are partially aggregated before each shuffle.
    """
    daily_by_place = (
        _filter_dated_readings(readings)
        .groupBy(*_METER_DAY_KEY, "place_id")
        .agg(
            F.expr(
                "min(struct(reading_date - reading_datetime, reading_value, timezone, unit_of_measure)) AS lowest"
            ),
            F.expr("max(struct(reading_datetime, reading_value)) AS highest"),
        )
        .select("*", "lowest.*", "highest.reading_datetime")
    )
    reading_link_struct = f"struct(reading_date - reading_datetime, reading_value, {', '.join(_CLOSING_TIEBREAKERS)})"
    return (
        daily_by_place.join(
            links.withColumn("linked", F.lit(True)), list(PLACE_KEY), "left"
        )
        .groupBy(*_METER_DAY_KEY)
        .agg(
            F.expr("max(reading_datetime) AS reading_datetime"),
            F.expr(f"min(IF(linked, {reading_link_struct}, NULL)) AS first"),
            F.expr("max(IF(linked, highest, NULL)) AS last"),
        )
        .filter("last.reading_datetime = reading_datetime")
    )


def build_whole_day_facts(readings: DataFrame, links: DataFrame) -> DataFrame:
    """Build the :func:`closing_facts` rows that span exactly one day, from each day's ``first`` and the previous ``last``."""
    lag_columns = {name: f"last.{source}" for name, source in LAG_COLUMNS.items()}
    steps = with_lag(
        aggregate_linked_days(readings, links),
        SERIES_KEYS,
        ["reading_date"],
        lag_columns,
    ).select("*", "first.*")
    return _to_fact_schema(
        _with_numeric_keys(
            _with_deltas(steps).filter(F.col("read_interval") == SECONDS_PER_DAY)
        )
    )
