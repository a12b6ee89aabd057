"""Sequence packing for tokenized documents, formulated as a cutting-stock problem.

A document is split into chunks only if it exceeds the sequence capacity. Only the histogram of chunk lengths is
collected to the driver, which builds a plan of how many sequences hold each combination of lengths. Spark then ranks
the chunks within each length bucket and assigns them to the plan's slots.
"""

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterworks.llm.arrays import (
    sizes_to_offsets,
    to_list_array,
    offsets_to_segment_ids,
    concat_ranges,
)
from meterworks.llm.cutting_stock import solve_cutting_stock
from meterworks.llm.frames import split_batches, release_memory, stored, select_texts
from meterworks.llm.tokens import CachingEncoder, Vocabulary
from meterworks.operators.relations import broadcast_if_small

_NUM_LENGTH_BUCKETS = 512
_NUM_RANK_SHARDS = 1024


def _split_into_chunks(
    docs: DataFrame, vocabulary: Vocabulary, capacity: int, with_ids: bool
) -> DataFrame:
    # Workers keep their copy of a broadcast value between tasks, so the encoder and its word cache are reused.
    worker_cache = docs.sparkSession.sparkContext.broadcast({})

    def tokenize_and_chunk(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, 2**20):
            if "encoder" not in worker_cache.value:
                worker_cache.value["encoder"] = CachingEncoder(vocabulary)
                release_memory()
            ids, doc_offsets = worker_cache.value["encoder"].encode(batch["text"])
            ids, doc_lengths = (
                np.insert(ids, doc_offsets[1:], vocabulary.end_id).astype("<i4"),
                np.diff(doc_offsets).astype(int) + 1,
            )
            chunk_counts = -(-doc_lengths // capacity)
            row_indices = offsets_to_segment_ids(sizes_to_offsets(chunk_counts))
            starts = capacity * concat_ranges(0, chunk_counts)
            lengths = np.minimum(capacity, doc_lengths[row_indices] - starts)
            chunk_offsets = sizes_to_offsets(lengths)
            columns = {
                "doc_id": batch["doc_id"].take(row_indices),
                "start": starts,
                "length": lengths,
                "ids_crc32": pa.array(
                    (
                        zlib.crc32(ids[start:end])
                        for start, end in zip(chunk_offsets, chunk_offsets[1:])
                    ),
                    pa.int64(),
                ),
                "doc_tokens": doc_lengths[row_indices],
            }
            yield pa.record_batch(
                columns
                | ({"ids": to_list_array(ids, chunk_offsets)} if with_ids else {})
            )
            release_memory()

    schema = (
        "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"
        + ", ids array<int>" * with_ids
    )
    chunks = select_texts(docs).mapInArrow(tokenize_and_chunk, schema)
    return stored(chunks.withColumn("piece", F.monotonically_increasing_id()), "pieces")


def _build_slots(spark: SparkSession, plan: list[tuple[np.ndarray, int]]) -> DataFrame:
    """Return the range of chunk ranks assigned to each combination of packing pattern and length bucket.

    Each range fills consecutive sequences starting at ``first_sequence``, with ``per_sequence`` chunks in each.
    """
    slots = []
    next_rank_by_size = {}
    next_sequence_id = 0
    for pattern, num_sequences in plan:
        for size in np.flatnonzero(pattern):
            first_rank = next_rank_by_size.get(size, 0)
            next_rank_by_size[size] = first_rank + num_sequences * pattern[size]
            slots.append(
                (
                    size,
                    first_rank,
                    next_rank_by_size[size],
                    pattern[size],
                    next_sequence_id,
                )
            )
        next_sequence_id += num_sequences
    column_names = ["size", "first_rank", "end_rank", "per_sequence", "first_sequence"]
    return spark.createDataFrame(
        pa.table(
            list(np.array(slots, np.int64).reshape(-1, len(column_names)).T),
            column_names,
        )
    )


def _assign_placements(chunks: DataFrame, capacity: int) -> DataFrame:
    """Compute the ``sequence_id`` and ``offset`` of each chunk (keyed by ``piece``) without shuffling token IDs."""
    num_buckets = min(capacity, _NUM_LENGTH_BUCKETS)
    sort_cols = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "piece"]
    # One length bucket can hold most chunks. To avoid skew, rank within shards and add a prefix sum of shard counts.
    sharded = chunks.selectExpr(
        "*",
        f"(length * {num_buckets} + {capacity - 1}) DIV {capacity} AS size",
        f"pmod(xxhash64(doc_id, start, ids_crc32), {_NUM_RANK_SHARDS}) AS shard",
    )
    shard_counts = sharded.groupBy("size", "shard").count()
    demand = np.zeros(num_buckets + 1, np.int64)
    for size, count in sharded.groupBy("size").count().collect():
        demand[size] = count
    shard_offset = F.sum("count").over(
        Window.partitionBy("size").orderBy("shard")
    ) - F.col("count")
    rank_in_shard = (
        F.row_number().over(Window.partitionBy("size", "shard").orderBy(*sort_cols)) - 1
    )
    sequence_window = Window.partitionBy("sequence_id").orderBy(F.desc("size"), "rank")
    return (
        sharded.join(shard_counts.withColumn("before", shard_offset), ["size", "shard"])
        .withColumn("rank", F.col("before") + rank_in_shard)
        .join(
            F.broadcast(_build_slots(chunks.sparkSession, solve_cutting_stock(demand))),
            "size",
        )
        .filter("rank >= first_rank AND rank < end_rank")
        .withColumn(
            "sequence_id",
            F.expr("first_sequence + (rank - first_rank) DIV per_sequence"),
        )
        .select(
            "piece",
            "sequence_id",
            (F.sum("length").over(sequence_window) - F.col("length")).alias("offset"),
        )
    )


def pack_documents(
    docs: DataFrame, vocabulary: Vocabulary, capacity: int = 2048, with_ids: bool = True
) -> DataFrame:
    """Pack documents into sequences of at most ``capacity`` tokens, returning one row per document chunk.

    Columns: ``doc_id``, ``start`` in the document, ``length``, ``ids_crc32`` (checksum of the token IDs as
    little-endian 32-bit integers), ``doc_tokens``, ``ids`` (if ``with_ids`` is set), ``sequence_id`` and ``offset``
    in the sequence.

    Null or empty text yields only the end-of-document token. Every row is packed, including duplicates and rows with
    a null ID. Lengths are rounded up to a multiple of 1/512 of the capacity, which bounds the size of the plan at the
    cost of about 0.2% padding.
    """
    if capacity < 1:
        raise ValueError("a sequence must hold a token")
    chunks = _split_into_chunks(docs, vocabulary, capacity, with_ids)
    return chunks.join(
        broadcast_if_small(_assign_placements(chunks, capacity)), "piece"
    ).drop("piece")


def build_training_sequences(
    chunks: DataFrame, capacity: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Concatenate packed chunks into rows of ``sequence_id``, ``input_ids``, chunk ``offsets`` and unpadded ``length``.

    A sequence is padded to ``capacity`` unless its length is a power of two.
    """
    padding = f"array_repeat({pad_id}, IF(bit_count(length) = 1, 0, CAST({capacity} - length AS INT)))"
    return (
        chunks.groupBy("sequence_id")
        .agg(
            F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("parts"),
            F.sum("length").alias("length"),
        )
        .selectExpr(
            "sequence_id",
            f"concat(flatten(parts.ids), {padding}) AS input_ids",
            "parts.offset AS offsets",
            "length",
        )
    )
