"""Score daily consumption against each meter's history and peers to detect bursts, tampering and faults."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterworks.functions.identifiers import is_valid_meter_id
from meterworks.functions.times import SECONDS_PER_DAY
from meterworks.operators.relations import null_safe_join
from meterworks.operators.usage import (
    FACT_METER_KEYS,
    FACT_SERIES_KEYS,
    with_report_dimensions,
)
from meterworks.session import checkpoint_to_shared_dir

# Scale factor from median absolute deviation (MAD) to standard deviation for a normal distribution.
_SIGMA_PER_MAD = 1.4826
# Prior for day-to-day noise on the log scale, which stabilises short histories and small peer groups,
# and the weight of that prior in days.
_PRIOR_STDDEV = 0.3
_PRIOR_DAYS = 5
# Weight, in number of meters, of the parent group's deviation when used as a prior.
_PRIOR_PEERS = 2


def _regularized_stddev(mad: Column, sample_size: Column) -> Column:
    """Return a robust standard deviation, shrunk towards the prior so it stays positive for small or constant samples."""
    return (mad * _SIGMA_PER_MAD * sample_size + _PRIOR_STDDEV * _PRIOR_DAYS) / (
        sample_size + _PRIOR_DAYS
    )


def _compute_daily_peer_stats(meter_days: DataFrame) -> DataFrame:
    """Compute the meters' common deviation and their spread around it for each district and date.

    The fewer meters a district has, the more its median deviation is shrunk towards the fleet-wide value for that
    date, which is in turn shrunk towards zero.
    """
    quartiles = F.percentile_approx("departure", [0.25, 0.5, 0.75])
    peer_count = F.count("*")
    # Subtract one because a meter is not its own peer.
    weight = (peer_count - 1) / (peer_count - 1 + _PRIOR_PEERS)
    fleet_stats = meter_days.groupBy("reading_date").agg(
        (weight * quartiles[1]).alias("fleet_departure")
    )
    district_stats = meter_days.groupBy("district", "reading_date").agg(
        weight.alias("weight"),
        quartiles[1].alias("district_departure"),
        _regularized_stddev((quartiles[2] - quartiles[0]) / 2, peer_count).alias(
            "peer_spread"
        ),
    )
    shared_deviation = F.expr(
        "weight * district_departure + (1 - weight) * fleet_departure"
    )
    return district_stats.join(fleet_stats, "reading_date").withColumn(
        "shared_departure", shared_deviation
    )


def compute_anomaly_scores(daily_facts: DataFrame, threshold: float = 3.5) -> DataFrame:
    """Compute robust z-scores of the log daily rate for each day of every meter with a valid id.

    ``history_score`` compares the day with the meter's other weekdays or weekend days. ``peer_score``
    compares that deviation with those of the district's meters on the same date. ``anomaly_score`` is the
    smaller absolute value of the two, so a heat wave or holiday that affects all meters is not flagged. At or
    above ``threshold``, ``finding`` gives the likely event type; negative consumption is always flagged.

    Consumption over any interval is normalised to a ``daily_rate``. Intervals shorter than a day are weighted
    proportionally, so a meter's first closing reading, which has a zero-length interval, scores 0.
    """
    daily_rate = F.col("daily_rate")
    deviation = F.col("departure")
    log_rate = F.signum(daily_rate) * F.log1p(F.abs(daily_rate))
    coverage = F.least(F.col("read_interval") / SECONDS_PER_DAY, F.lit(1))
    day_type_window = Window.partitionBy(*FACT_SERIES_KEYS, "weekend")
    history_stddev = _regularized_stddev(
        F.zeroifnull(F.median(F.abs(deviation)).over(day_type_window)),
        F.count(log_rate).over(day_type_window),
    )
    meter_days = checkpoint_to_shared_dir(
        with_report_dimensions(
            daily_facts.filter(is_valid_meter_id("headend_meter_id"))
        )
        .groupBy(*FACT_METER_KEYS, "reading_date")
        .agg(
            F.min("district").alias("district"),
            F.max(F.struct("read_interval", "consumption")).alias("delta"),
        )
        .select("*", "delta.*")
        .withColumn(
            "daily_rate",
            F.try_divide(
                F.col("consumption").cast("double") * SECONDS_PER_DAY,
                F.col("read_interval"),
            ),
        )
        .withColumn("weekend", F.weekday("reading_date") >= 5)
        .withColumn("typical", F.median(log_rate).over(day_type_window))
        .withColumn("departure", (log_rate - F.col("typical")) * coverage)
        .withColumns(
            {
                "history_score": F.zeroifnull(deviation) / history_stddev,
                "departure": F.zeroifnull(deviation),
            }
        )
    )
    finding = (
        F.when(daily_rate < 0, "reverse_flow")
        .when(F.col("anomaly_score") < threshold, "normal")
        .when(deviation > 0, "surge")
        .when(daily_rate == 0, "no_flow")
        .otherwise("drop")
    )
    return (
        null_safe_join(
            meter_days,
            _compute_daily_peer_stats(meter_days),
            ["district", "reading_date"],
        )
        .withColumn(
            "peer_score", (deviation - F.col("shared_departure")) / F.col("peer_spread")
        )
        .withColumn(
            "anomaly_score", F.least(F.abs("history_score"), F.abs("peer_score"))
        )
        .select(
            *FACT_METER_KEYS,
            "reading_date",
            "district",
            "consumption",
            "read_interval",
            "daily_rate",
            F.expr("signum(typical) * expm1(abs(typical))").alias("typical_rate"),
            "history_score",
            "peer_score",
            "anomaly_score",
            finding.alias("finding"),
        )
    )
