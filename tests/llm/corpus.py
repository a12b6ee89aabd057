"""Builders for small test corpora. All words, addresses and numbers in them are synthetic."""

import random
from collections.abc import Iterable
from itertools import accumulate, product

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_SYLLABLES = "ba ke lo mü ni pra su té vo zi".split()
VOCABULARY = [
    "".join(syllables)
    for length in (1, 2, 3)
    for syllables in product(_SYLLABLES, repeat=length)
]
_ZIPF_CUM_WEIGHTS = list(accumulate(1 / rank for rank in range(1, len(VOCABULARY) + 1)))
# Column names that collide with the operators' internal columns or are awkward to reference.
CONFLICTING_COLUMNS = [
    "score",
    "text_key",
    "version",
    "lines",
    "removed_lines",
    "repeats",
    "size",
    "label",
    "TEXT",
    "a.b",
    "row",
]

Rows = Iterable[tuple[int | None, str | None]]


def prose(rng: random.Random, words: int) -> str:
    return " ".join(rng.choices(VOCABULARY, cum_weights=_ZIPF_CUM_WEIGHTS, k=words))


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    """Return the text with random word substitutions, deletions and insertions."""
    words = text.split(" ")
    for _ in range(num_edits):
        index = rng.randrange(len(words))
        words[index : index + rng.randint(0, len(words) > 1)] = rng.sample(
            VOCABULARY, rng.randint(0, 1)
        )
    return " ".join(words)


def make_documents_df(spark: SparkSession, rows: Rows) -> DataFrame:
    """Build a DataFrame of ``doc_id`` and ``text``, plus ``CONFLICTING_COLUMNS`` that every operator must tolerate."""
    schema = pa.schema({"doc_id": pa.int64(), "text": pa.string()})
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return (
        spark.createDataFrame(table)
        .repartition(3)
        .select("*", *(F.lit(name).alias(name) for name in CONFLICTING_COLUMNS))
    )


def make_labels_df(
    spark: SparkSession, rows: Iterable[tuple[int | None, int | None]]
) -> DataFrame:
    schema = pa.schema({"doc_id": pa.int64(), "label": pa.int32()})
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )


def make_edge_case_rows(first_id: int = 9000) -> list[tuple[int | None, str | None]]:
    """Return null, empty, blank, tiny and very long texts, a duplicate row, an ID with two texts and a null ID."""
    rng = random.Random(first_id)
    texts = [
        None,
        "",
        " \n\t\r\n",
        "é",
        prose(rng, 120_000),
        "x" * 300_000,
        "7" * 50_000,
    ]
    duplicate_row = (first_id + len(texts), prose(rng, 40))
    return [
        *enumerate(texts, first_id),
        duplicate_row,
        duplicate_row,
        (duplicate_row[0], prose(rng, 40)),
        (None, prose(rng, 40)),
    ]


def collect_and_check_passthrough(
    filtered_df: DataFrame,
) -> list[tuple[int | None, str | None]]:
    """Collect ``(doc_id, text)`` from filtered ``make_documents_df`` output, asserting other columns are unchanged."""
    assert filtered_df.columns == ["doc_id", "text", *CONFLICTING_COLUMNS]
    rows = filtered_df.collect()
    assert all(list(row[2:]) == CONFLICTING_COLUMNS for row in rows)
    return [tuple(row[:2]) for row in rows]
