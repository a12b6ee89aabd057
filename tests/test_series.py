"""Test the skew-resistant operators against brute-force reference results."""

import random
from datetime import timedelta
from itertools import accumulate, groupby

import pytest
from pyspark.sql import functions as F

from meterworks.functions.times import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    SECONDS_PER_MINUTE,
    period_number,
)
from meterworks.operators import series
from meterworks.operators.graph import find_connected_components
from meterworks.operators.skew import apply_with_skew_split
from tests.compare import collect_sorted_rows
from tests.tables import make_df, january

_SCHEMA = "key string, moment timestamp_ntz, value int"


def random_points(seed: int) -> list[tuple]:
    """Generate a sorted time series per key, with gaps ranging from one microsecond to weeks."""
    rng = random.Random(seed)
    gaps_us = [
        1,
        2,
        1000,
        10**6,
        59 * 10**6,
        SECONDS_PER_HOUR * 10**6,
        7 * SECONDS_PER_HOUR * 10**6,
        2 * SECONDS_PER_DAY * 10**6,
        20 * SECONDS_PER_DAY * 10**6,
    ]
    return [
        (key, january(1) + timedelta(microseconds=offset_us), rng.randint(0, 30))
        for key in "abc"
        for offset_us in accumulate(rng.choices(gaps_us, k=120))
    ]


def make_points_df(spark, points):
    return make_df(
        spark,
        _SCHEMA,
        [dict(zip(("key", "moment", "value"), point)) for point in points],
    ).repartition(3)


@pytest.mark.parametrize(
    "slice_seconds",
    [
        [SECONDS_PER_MINUTE],
        [SECONDS_PER_DAY],
        [SECONDS_PER_DAY, SECONDS_PER_MINUTE],
        [SECONDS_PER_DAY, SECONDS_PER_HOUR, 1],
    ],
    ids=str,
)
def test_sliced_lag_matches_unsliced_lag(spark, slice_seconds):
    points = [
        (None if key == "c" else key, timestamp, value or None)
        for key, timestamp, value in random_points(1)
    ]
    points_df = make_points_df(spark, points + points[::7])
    lag_args = (["key"], ["moment", "value"], {"before": "moment", "was": "value"})
    sliced_df = series.with_lag_sliced(
        points_df, *lag_args, *(period_number("moment", size) for size in slice_seconds)
    )
    assert collect_sorted_rows(sliced_df) == collect_sorted_rows(
        series.with_lag(points_df, *lag_args)
    )


def test_running_sums_carry_across_slices(spark):
    points = random_points(2)
    expected = [
        total
        for _, group in groupby(points, lambda point: point[0])
        for total in accumulate(p[2] for p in group)
    ]
    sums_df = series.with_running_sums(
        make_points_df(spark, points),
        ["key"],
        ["moment"],
        ["value"],
        F.to_date("moment"),
    )
    assert [row[-1] for row in collect_sorted_rows(sums_df)] == expected


@pytest.mark.parametrize("horizon", [SECONDS_PER_HOUR, 2 * SECONDS_PER_DAY])
def test_first_crossing_time_finds_earliest_point_within_horizon(spark, horizon):
    points = random_points(3)
    probes = [(key, timestamp, value + 4) for key, timestamp, value in points]

    def find_first_crossing(key, timestamp, threshold):
        end = timestamp + timedelta(seconds=horizon)
        return min(
            (
                t
                for k, t, v in points
                if k == key and timestamp < t <= end and v >= threshold
            ),
            default=None,
        )

    actual_df = series.with_first_crossing_time(
        make_points_df(spark, probes), make_points_df(spark, points), ["key"], horizon
    )
    assert collect_sorted_rows(actual_df) == [
        (*probe, find_first_crossing(*probe)) for probe in probes
    ]


def test_only_hot_keys_use_skew_plan(spark):
    key = F.expr(
        "CASE id % 3 WHEN 0 THEN NULL WHEN 1 THEN 'hot' ELSE string(id % 999) END"
    )
    routed_df = apply_with_skew_split(
        spark.range(300_000).select(key.alias("key")),
        ["key"],
        ordinary=lambda df: df.withColumn("crowded", F.lit(False)),
        crowded=lambda df: df.withColumn("crowded", F.lit(True)),
    )
    assert routed_df.count() == 300_000
    assert collect_sorted_rows(routed_df.filter("crowded").groupBy("key").count()) == [
        (None, 100_000),
        ("hot", 100_000),
    ]


def test_connected_components_of_long_path_star_and_cycle(spark):
    path_nodes = random.Random(4).sample(range(300), 300)
    edges = [
        *zip(path_nodes, path_nodes[1:]),
        *((999, leaf) for leaf in range(500, 600)),
    ]
    edges += [(700, 701), (701, 702), (702, 700), (701, 700), (800, 800)]
    roots = dict(
        collect_sorted_rows(
            find_connected_components(
                make_df(spark, "a int, b int", [{"a": a, "b": b} for a, b in edges])
            )
        )
    )
    expected = (
        dict.fromkeys(range(1, 300), 0)
        | dict.fromkeys([*range(501, 600), 999], 500)
        | {701: 700, 702: 700}
    )
    assert roots == expected
