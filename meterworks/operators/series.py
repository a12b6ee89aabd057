"""Window operations on time series, with skew-resistant variants that never process a whole series in one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterworks.functions.times import MICROSECONDS_PER_SECOND, epoch_microseconds

# The largest blocks in a threshold search span 2**35 microseconds, about 9.5 hours.
_TOP_LEVEL = 35


def with_lag(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    lag_columns: Mapping[str, str],
) -> DataFrame:
    """Add values from the previous row in each series; ``lag_columns`` maps output names to source columns."""
    window = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumns(
        {name: F.lag(source).over(window) for name, source in lag_columns.items()}
    )


def with_lag_sliced(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    lag_columns: Mapping[str, str],
    *slice_exprs: Column,
) -> DataFrame:
    """Like :func:`with_lag`, but scales to series of any length.

    ``slice_exprs`` must be non-null, non-decreasing in sort order, and listed from coarsest to finest. The finest
    slices are sorted independently, leaving only their first rows without a lag value. Those rows are grouped by the
    next coarser slice, where each passes its slice's last values to the next; all other rows stay distributed.
    """
    slice_cols = [f"_slice_{level}" for level in range(len(slice_exprs))]
    lag_struct = F.struct(
        *(F.col(source).alias(name) for name, source in lag_columns.items())
    )
    lagged_df = df.withColumns(
        {
            **dict(zip(slice_cols, slice_exprs)),
            "_last": lag_struct,
            "_previous": F.lit(None),
        }
    )
    resolved_salt: list[Column] = []
    for depth in reversed(range(len(slice_exprs) + 1)):
        window = Window.partitionBy(*keys, *slice_cols[:depth], *resolved_salt).orderBy(
            *slice_cols[depth : depth + 1] or order_by
        )
        full_window = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        lagged_df = lagged_df.withColumns(
            {
                "_previous": F.coalesce("_previous", F.lag("_last").over(window)),
                "_last": F.last("_last").over(full_window),
            }
        )
        resolved_salt = [F.when(F.isnotnull("_previous"), F.col(slice_cols[-1]))]
    return lagged_df.select(*df.columns, "_previous.*")


def with_running_sums(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    columns: Sequence[str],
    slice_expr: Column,
) -> DataFrame:
    """Add ``<column>_so_far``, the cumulative sum of each non-null column, including the current row.

    Sums are computed within time slices and offset by the pre-aggregated totals of the preceding slices.
    Keys must not be null, and ``slice_expr`` must be non-null and non-decreasing in sort order.
    """
    sliced_df = df.withColumn("_slice", slice_expr)
    offset_window = (
        Window.partitionBy(*keys)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets_df = (
        sliced_df.groupBy(*keys, "_slice")
        .agg(*(F.sum(name).alias(name) for name in columns))
        .select(
            *keys,
            "_slice",
            *(F.sum(name).over(offset_window).alias(f"_{name}") for name in columns),
        )
    )
    running_window = (
        Window.partitionBy(*keys, "_slice")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    sums = [
        (F.sum(name).over(running_window) + F.zeroifnull(f"_{name}")).alias(
            f"{name}_so_far"
        )
        for name in columns
    ]
    return sliced_df.join(offsets_df, [*keys, "_slice"]).select(*df.columns, *sums)


def with_first_crossing_time(
    probes_df: DataFrame,
    points_df: DataFrame,
    keys: Sequence[str],
    horizon_seconds: int,
) -> DataFrame:
    """Add ``reached_at``, the first time after each probe that the series reaches its value, within the horizon.

    Both inputs must have the keys, ``moment`` and ``value``, and probes must be distinct. A range join of each probe
    to every point in its horizon would be quadratic for a dense series. Instead, the time after a probe is split into
    blocks that double in length. Each block's points and probes are sorted by descending value, so a running
    minimum of the point timestamps resolves all probes in the block in one pass.
    """

    def explode_blocks(df: DataFrame, parity: int) -> DataFrame:
        return (
            df.withColumn("_tick", epoch_microseconds("moment"))
            .withColumn("_level", F.explode(F.sequence(F.lit(0), F.lit(_TOP_LEVEL))))
            .withColumn("_block", F.expr("shiftright(_tick, _level)"))
            .filter(f"_level = {_TOP_LEVEL} OR _block & 1 = {parity}")
        )

    num_top_blocks = (horizon_seconds * MICROSECONDS_PER_SECOND >> _TOP_LEVEL) + 1
    next_blocks = F.expr(
        f"sequence(_block + 1, _block + IF(_level = {_TOP_LEVEL}, {num_top_blocks}, 1))"
    )
    probe_blocks_df = explode_blocks(probes_df, 0).withColumn(
        "_block", F.explode(next_blocks)
    )
    point_blocks_df = explode_blocks(
        points_df.select(*keys, "moment", "value"), 1
    ).withColumnRenamed("moment", "_point")
    block_window = Window.partitionBy(*keys, "_level", "_block").orderBy(
        F.desc("value")
    )
    crossing_in_horizon = F.expr(
        f"IF(_reached <= moment + INTERVAL {horizon_seconds:d} SECONDS, _reached, NULL)"
    )
    return (
        probe_blocks_df.unionByName(point_blocks_df, allowMissingColumns=True)
        .withColumn("_reached", F.min("_point").over(block_window))
        .filter("_point IS NULL")
        .groupBy(probes_df.columns)
        .agg(F.min(crossing_in_horizon).alias("reached_at"))
    )
