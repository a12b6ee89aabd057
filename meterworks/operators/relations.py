"""Join, union and aggregation helpers for tables without key constraints."""

import itertools
import operator
from collections.abc import Iterable, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from meterworks.session import checkpoint_to_shared_dir

BROADCAST_BYTES_CONF = "spark.meterworks.broadcastBytes"
_DEFAULT_BROADCAST_BYTES = 64 * 2**20
_BYTES_PER_FIELD = 16


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames that have the same columns, matching them by name."""
    return reduce(DataFrame.unionByName, dfs)


def aggregate_for_skew_join(
    rows: DataFrame, keys: Sequence[str], *aliased_aggs: Column, **named_aggs: Column
) -> DataFrame:
    """Aggregate to one row per key without blocking skew handling in a join directly before or after.

    Spark splits a skewed join only if both sides come directly from a shuffle and nothing depends on its
    partitioning. Grouping by the join key would reuse the join's shuffle and prevent the split;
    grouping by a struct of the key does not.
    """
    agg_exprs = (expr.alias(name) for name, expr in named_aggs.items())
    aggregated_df = rows.groupBy(F.expr(f"struct({', '.join(keys)}) AS _key")).agg(
        *aliased_aggs, *agg_exprs
    )
    return aggregated_df.selectExpr("_key.*", "* EXCEPT (_key)")


def count_by_columns(rows: DataFrame, *columns: str, name: str = "copies") -> DataFrame:
    """Count the rows for each distinct combination of ``columns``.

    Joining pre-aggregated sides and multiplying their counts avoids many-to-many fan-out from duplicates.
    """
    return aggregate_for_skew_join(
        rows, list(dict.fromkeys(columns)), F.count("*").alias(name)
    )


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on same-named key columns using null-safe equality. Supports inner, left, semi and anti joins."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    condition = reduce(
        operator.and_,
        (F.col(key).eqNullSafe(F.col(alias)) for key, alias in right_aliases.items()),
    )
    return left.join(right.withColumnsRenamed(right_aliases), condition, how).drop(
        *right_aliases.values()
    )


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Materialize the smaller side of a join and hint a broadcast if it is small, or a shuffle hash join otherwise.

    Use this for join or aggregation results, whose size Spark overestimates so much that it would broadcast
    or shuffle the readings instead. ``spark.meterworks.broadcastBytes`` sets the size threshold.
    """
    return measure_join_side(rows).rows


class SizedJoinSide(NamedTuple):
    """The DataFrame returned by :func:`broadcast_if_small`, and whether it has a broadcast hint."""

    rows: DataFrame
    is_broadcast: bool


def measure_join_side(rows: DataFrame) -> SizedJoinSide:
    """Like :func:`broadcast_if_small`, but also report the decision so callers can avoid shuffling the larger side."""
    max_bytes = int(
        rows.sparkSession.conf.get(BROADCAST_BYTES_CONF, str(_DEFAULT_BROADCAST_BYTES))
    )
    var_length_cols = (
        name
        for name, dtype in rows.dtypes
        if dtype.startswith(("string", "binary", "array", "map", "struct"))
    )
    var_length_sql = "".join(
        f" + zeroifnull(octet_length(CAST({name} AS STRING)))"
        for name in var_length_cols
    )
    observation = Observation()
    size_expr = F.expr(
        f"zeroifnull(sum({_BYTES_PER_FIELD * len(rows.columns)}L{var_length_sql})) AS bytes"
    )
    rows = checkpoint_to_shared_dir(rows.observe(observation, size_expr))
    is_small = observation.get["bytes"] <= max_bytes
    return SizedJoinSide(
        F.broadcast(rows) if is_small else rows.hint("shuffle_hash"), is_small
    )


def build_parameter_grid(
    spark: SparkSession, **param_values: Sequence[float]
) -> DataFrame:
    """Return the Cartesian product of a few parameter values, with one row per combination."""
    combinations = [
        F.struct(
            *(F.lit(value).alias(name) for name, value in zip(param_values, values))
        )
        for values in itertools.product(*param_values.values())
    ]
    return spark.range(1, numPartitions=1).select(F.inline(F.array(*combinations)))
