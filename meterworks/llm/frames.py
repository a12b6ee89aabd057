"""DataFrame helpers shared by the text operators."""

import ctypes
import sys
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterworks.llm.words import iter_batch_slices
from meterworks.session import make_scratch_path

_SKEW_SAMPLE = 0.005
_SKEW_SAMPLE_HITS = 20
_MAX_HOT_KEYS = 100_000
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def alias_unused_columns(rows: DataFrame, *used_columns: str) -> DataFrame:
    """Give placeholder names to columns not in ``used_columns``. Restore the names with ``toDF(*rows.columns)``."""
    names = rows.columns
    used_indices = {names.index(name) for name in used_columns if name in names}
    return rows.toDF(
        *(
            name if index in used_indices else f"_other_{index}"
            for index, name in enumerate(names)
        )
    )


def select_first_by_name(rows: DataFrame, *names: str) -> DataFrame:
    """Select columns by name, taking the first occurrence when a name is duplicated."""
    return alias_unused_columns(rows, *names).select(*names)


def select_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing null text with an empty string."""
    return select_first_by_name(docs, "doc_id", "text").selectExpr(
        "CAST(doc_id AS LONG) AS doc_id", "coalesce(text, '') AS text"
    )


def text_key() -> Column:
    """Return a 128-bit hash of ``text`` to use as a shuffle key. Unlike ``doc_id``, it is never null or ambiguous."""
    return F.expr("unhex(md5(coalesce(text, '')))")


def resolve_binary_labels(labels: DataFrame) -> DataFrame:
    """Return one ``label`` (0 or 1) per ``doc_id`` by majority vote. Ties resolve to 1 and nulls are dropped."""
    non_null_labels = select_first_by_name(labels, "doc_id", "label").dropna()
    return non_null_labels.groupBy("doc_id").agg(
        F.expr("CAST(avg(CAST(label AS INT)) >= 0.5 AS INT) AS label")
    )


def stored(rows: DataFrame, label: str) -> DataFrame:
    """Materialize ``rows`` as Parquet in the shared scratch directory so the result survives executor loss.

    The write's shuffle files are never reused, so Spark is told to remove them when the write finishes instead of
    waiting for garbage collection.
    """
    spark = rows.sparkSession
    path = make_scratch_path(spark, label)
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONF, None)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        rows.write.parquet(path)
    finally:
        if previous_setting is None:
            spark.conf.unset(_SHUFFLE_CLEANUP_CONF)
        else:
            spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_setting)
    return spark.read.schema(rows.schema).parquet(path)


def with_hot_key_estimates(
    rows: DataFrame, build_postings: Callable[[DataFrame], DataFrame], key: str
) -> DataFrame:
    """Return the postings of ``rows`` with an ``estimate`` of the posting count for hot keys found by sampling.

    The estimate is null for all other keys, each of which fits in a single task. Use it only to guide the
    execution plan; results must not depend on it.
    """
    sample_counts = (
        build_postings(rows.sample(_SKEW_SAMPLE, seed=0)).groupBy(key).count()
    )
    hot_keys = (
        sample_counts.filter(F.col("count") >= _SKEW_SAMPLE_HITS)
        .orderBy(F.desc("count"), key)
        .limit(_MAX_HOT_KEYS)
    )
    estimates = hot_keys.select(
        key, (F.col("count") / _SKEW_SAMPLE).cast("long").alias("estimate")
    )
    return build_postings(rows).join(
        F.broadcast(stored(estimates, "frequent_keys")), key, "left"
    )


def release_memory() -> None:
    """Return freed memory to the OS. Python workers are reused, and memory they retain counts against the executor."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)


def split_batches(
    batches: Iterable[pa.RecordBatch], size: int = 2**19
) -> Iterator[pa.RecordBatch]:
    """Split record batches into smaller batches with about ``size`` bytes of ``text`` each."""
    for batch in batches:
        for batch_slice in iter_batch_slices(batch["text"], size):
            yield batch[batch_slice]
        del batch
        release_memory()


def apply_text_udf(func: Callable[[pa.Array], pa.Array], return_type: str) -> Column:
    """Apply ``func`` to the ``text`` column as an Arrow UDF, processing each batch in slices of bounded size."""

    def apply_in_slices(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[batch_slice]) for batch_slice in iter_batch_slices(texts)]
        )

    return F.arrow_udf(apply_in_slices, return_type)("text")


def sum_over_partitions(
    rows: DataFrame,
    shape: tuple[int, ...],
    accumulate: Callable[[np.ndarray, pa.RecordBatch], None],
) -> np.ndarray:
    """Sum all rows into a fixed-shape array. ``accumulate(total, batch)`` updates a partition's total in place.

    Spark sums the partition totals element-wise, so only one array is collected to the driver.
    """
    has_text = "text" in rows.columns

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        for batch in split_batches(batches) if has_text else batches:
            accumulate(total, batch)
        nonzero_indices = np.flatnonzero(total)
        yield pa.record_batch(
            {"cell": nonzero_indices, "value": total.ravel()[nonzero_indices]}
        )

    partial_sums = rows.mapInArrow(sum_partition, "cell long, value double")
    totals = partial_sums.groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    result = np.zeros(shape)
    result.ravel()[totals["cell"].to_numpy()] = totals["value"].to_numpy()
    return result
