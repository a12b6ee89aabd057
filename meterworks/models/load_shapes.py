"""Cluster meters by daily load shape into segments such as households, businesses, irrigation and constant flow."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterworks.operators.usage import FACT_METER_KEYS, deduplicate_meter_intervals
from meterworks.session import checkpoint_to_shared_dir

_HOURS_PER_DAY = 24
# Hourly values above this threshold indicate a counter fault rather than real consumption.
_MAX_HOURLY_CONSUMPTION = 10_000


def compute_load_shapes(hourly: DataFrame) -> DataFrame:
    """Compute each meter's peak hour and its mean consumption per hour of day, normalized to sum to one."""
    return (
        deduplicate_meter_intervals(
            hourly.filter(F.col("consumption").between(0, _MAX_HOURLY_CONSUMPTION))
        )
        .groupBy(*FACT_METER_KEYS, F.hour("reading_datetime").alias("hour"))
        .agg(F.expr("double(sum(consumption) * 100) / count(*)").alias("mean"))
        .groupBy(*FACT_METER_KEYS)
        .agg(
            F.array(
                *(
                    F.expr(f"max(IF(hour = {hour}, mean, NULL))")
                    for hour in range(_HOURS_PER_DAY)
                )
            ).alias("means")
        )
        .withColumn(
            "whole_day", F.aggregate("means", F.lit(0.0), lambda acc, mean: acc + mean)
        )
        .filter("whole_day > 0")
        .select(
            *FACT_METER_KEYS,
            F.expr("int(array_position(means, array_max(means))) - 1").alias(
                "peak_hour"
            ),
            F.transform("means", lambda mean: mean / F.col("whole_day")).alias("shape"),
        )
    )


def _distance_to_centroid(centroid: Column) -> Column:
    diffs = F.zip_with(
        "shape", centroid, lambda share, centroid_share: share - centroid_share
    )
    return F.sqrt(F.aggregate(diffs, F.lit(0.0), lambda acc, diff: acc + diff * diff))


def _fit_kmeans(shapes: DataFrame, num_segments: int, seed: int) -> Column:
    """Fit k-means and return an expression for the index of the centroid nearest to each row's shape."""
    if shapes.isEmpty():
        return F.lit(0)
    kmeans = KMeans(k=num_segments, initSteps=num_segments, maxIter=50, seed=seed)
    model = kmeans.fit(shapes.select(array_to_vector(F.col("shape")).alias("features")))
    distances = F.array(
        *(_distance_to_centroid(F.lit(centroid)) for centroid in model.clusterCenters())
    )
    return F.array_position(distances, F.array_min(distances)).cast("int") - 1


def cluster_load_shapes(
    hourly: DataFrame, num_segments: int = 4, seed: int = 0
) -> DataFrame:
    """Assign each meter a k-means ``segment`` and compute its distance from that segment's centroid.

    The shapes are repartitioned so that the many k-means iterations do not inherit the readings' task count.
    """
    shapes = checkpoint_to_shared_dir(
        compute_load_shapes(hourly).repartition(*FACT_METER_KEYS)
    )
    clustered_df = shapes.withColumn("segment", _fit_kmeans(shapes, num_segments, seed))
    centroids = clustered_df.groupBy("segment").agg(
        F.array(
            *(F.expr(f"avg(shape[{hour}])") for hour in range(_HOURS_PER_DAY))
        ).alias("centre")
    )
    return clustered_df.join(F.broadcast(centroids), "segment").select(
        *FACT_METER_KEYS,
        "peak_hour",
        "segment",
        _distance_to_centroid(F.col("centre")).alias("distance"),
    )
