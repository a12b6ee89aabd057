"""Handle data skew by detecting hot keys and processing them separately.

A real meter has about ten thousand readings a year, which one task can sort cheaply. A placeholder ID shared by
unconfigured radios can account for a third of a feed and needs a plan that distributes it across many tasks.
"""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HOT_KEY_ROWS_CONF = "spark.meterworks.crowdedKeyRows"
_DEFAULT_HOT_KEY_ROWS = 5_000
_SAMPLED_ROWS_AT_THRESHOLD = 25
TASK_ROWS_CONF = "spark.meterworks.taskRows"
_DEFAULT_TASK_ROWS = 500_000
_MAX_COALESCE_FACTOR = 25

Transform = Callable[[DataFrame], DataFrame]


def unchanged(rows: DataFrame) -> DataFrame:
    """Return the input as is (identity transform)."""
    return rows


def _estimate_key_distribution(
    rows: DataFrame, key_hash: Column
) -> tuple[float, list[int], list[int]]:
    """Estimate the row count, the largest keys and the hot keys (those over a tenth of a partition) from a sample."""
    conf = rows.sparkSession.conf
    min_key_rows = int(conf.get(HOT_KEY_ROWS_CONF, str(_DEFAULT_HOT_KEY_ROWS)))
    max_hot_keys = 10 * int(conf.get("spark.sql.shuffle.partitions"))
    fraction = min(1.0, _SAMPLED_ROWS_AT_THRESHOLD / min_key_rows)
    key_counts = dict(
        rows.sample(fraction, seed=0)
        .select(key_hash.alias("key"))
        .rollup("key")
        .count()
        .filter(F.col("count") >= min_key_rows * fraction)
        .orderBy(F.desc("count"))
        .take(max_hot_keys + 1)
    )
    total = key_counts.pop(None, 0)
    return (
        total / fraction,
        list(key_counts),
        [key for key, count in key_counts.items() if count * max_hot_keys > total],
    )


class KeySample:
    """Key distribution statistics, sampled eagerly on construction. They affect query plans but never results."""

    def __init__(self, rows: DataFrame, keys: Sequence[str]) -> None:
        self._rows = rows
        self._keys = keys
        self._key_hash = F.xxhash64(*keys)
        self._row_count, self._large_hashes, self._crowded_hashes = (
            _estimate_key_distribution(rows, self._key_hash)
        )

    def split(self, ordinary: Transform, crowded: Transform) -> DataFrame:
        """Apply ``crowded`` to rows with hot keys and ``ordinary`` to the rest, then union the results."""
        if not self._crowded_hashes:
            return ordinary(self._rows)
        is_hot_key = self._key_hash.isin(self._crowded_hashes)
        return ordinary(self._rows.filter(~is_hot_key)).unionByName(
            crowded(self._rows.filter(is_hot_key))
        )

    def split_shared(self, single: Transform, shared: Transform) -> DataFrame:
        """Like :meth:`split`, but apply ``shared`` to high-volume or null IDs, which may represent many meters."""
        is_shared = F.isnull("meter_id") | self._key_hash.isin(self._large_hashes)
        return single(self._rows.filter(~is_shared)).unionByName(
            shared(self._rows.filter(is_shared))
        )

    def by_meter(self, rows: DataFrame, meter_id: str = "meter_id") -> DataFrame:
        """Repartition rows derived from the sampled data by meter, scaling the partition count with the data volume.

        The partition key omits the feed: when it is constant, Spark drops it from later windows and would reshuffle.
        """
        spark = rows.sparkSession
        num_tasks = self._tasks()
        min_partitions = min(
            spark.sparkContext.defaultParallelism,
            int(spark.conf.get("spark.sql.shuffle.partitions")),
        )
        return (
            rows.repartition(max(num_tasks, min_partitions), meter_id)
            if num_tasks > 1
            else rows.repartition(meter_id)
        )

    def sortable(self, rows: DataFrame) -> DataFrame:
        """Repartition with :meth:`by_meter`, unless the readings are small enough to sort in a single task."""
        return self.by_meter(rows) if self._tasks() > 1 else rows

    def gathered(self, rows: DataFrame) -> DataFrame:
        """Coalesce partitions without a shuffle, for stages in which every task outputs about one row per meter."""
        cores = rows.sparkSession.sparkContext.defaultParallelism
        return rows.coalesce(max(self._tasks() // _MAX_COALESCE_FACTOR, cores))

    def _tasks(self) -> int:
        rows_per_task = int(
            self._rows.sparkSession.conf.get(TASK_ROWS_CONF, str(_DEFAULT_TASK_ROWS))
        )
        return math.ceil(self._row_count / rows_per_task)


def apply_with_skew_split(
    rows: DataFrame, keys: Sequence[str], ordinary: Transform, crowded: Transform
) -> DataFrame:
    """Apply ``crowded`` to rows with hot keys and ``ordinary`` to the rest, then union the results.

    The key columns are sampled eagerly. Both transforms must be exact, so that the sample only affects performance.
    """
    return KeySample(rows, keys).split(ordinary, crowded)
