"""Seeds: the minimal state from earlier readings that a reload needs.

Both aggregations are incremental: they can be reapplied to their own output plus new readings, in any arrival order.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterworks.operators.attribution import PLACE_KEY
from meterworks.operators.readings import METER_KEYS, SERIES_KEYS
from meterworks.operators.relations import aggregate_for_skew_join

SEED_COLUMNS = (*METER_KEYS, "place_id", "reading_datetime", "reading_value")
CLOSING_DAYS = 7


def last_readings(readings: DataFrame) -> DataFrame:
    """Return each meter's latest reading, the baseline for its next hourly delta."""
    latest = F.max(F.struct("reading_datetime", "reading_value", "place_id")).alias(
        "last"
    )
    return (
        readings.groupBy(*SERIES_KEYS)
        .agg(latest)
        .select(*METER_KEYS, "last.*")
        .select(*SEED_COLUMNS)
    )


def last_closings(readings: DataFrame) -> DataFrame:
    """Return the highest end-of-day reading per location for each meter's last ``CLOSING_DAYS`` days with readings.

    The baseline for the next daily delta depends on the links at the time of that nightly run. For older days
    only the locations are retained, as rows with a null timestamp.
    """
    day_keys = [*SERIES_KEYS, "reading_date"]
    dated_df = readings.filter("meter_id IS NOT NULL").withColumn(
        "reading_date", F.to_date("reading_datetime")
    )
    latest_df = aggregate_for_skew_join(
        dated_df,
        [*day_keys, "place_id"],
        last=F.max(F.struct("reading_datetime", "reading_value")),
    )
    recency_rank = F.row_number().over(
        Window.partitionBy(*SERIES_KEYS).orderBy(F.desc("reading_date"))
    )
    days_df = aggregate_for_skew_join(
        latest_df, day_keys, closed_at=F.max("last.reading_datetime")
    ).withColumn("age", recency_rank)
    return (
        latest_df.join(days_df, day_keys, "left")
        .filter("last.reading_datetime <=> closed_at")
        .select(
            *METER_KEYS,
            "place_id",
            F.when(F.col("age") <= CLOSING_DAYS, F.col("last")).alias("last")
        )
        .distinct()
        .select(*METER_KEYS, "place_id", "last.*")
    )


def find_meters_with_stale_seeds(
    closings_df: DataFrame, links_df: DataFrame
) -> DataFrame:
    """Find the rare meters whose recent :func:`last_closings` are all unlinked but an older one may be linked."""
    linked_df = closings_df.join(links_df, list(PLACE_KEY), "left_semi")
    return (
        linked_df.groupBy(*METER_KEYS)
        .agg(F.max("reading_datetime").alias("seeded_at"))
        .filter("seeded_at IS NULL")
    )
