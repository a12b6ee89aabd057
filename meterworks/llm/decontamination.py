"""Benchmark contamination detection using latent semantic retrieval and word-level verification.

Benchmark items are split into passages and weighted by TF-IDF, with document frequencies from the whole corpus. A
randomised SVD of the passages defines the latent space. Each document's sliding windows are projected into it and
compared with the passages by cosine similarity. Candidates are verified by their word-level longest common
subsequence (LCS) with the passage: a long LCS is sufficient, while a shorter one, typical of paraphrases, also
requires the item's answer to appear nearby.

An exact match on a long n-gram from an item also counts as contamination. It may cover too little of its window and
passage to show up in their cosine similarity, so every document n-gram is looked up by hash instead.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from meterworks.llm.arrays import (
    CsrMatrix,
    sizes_to_offsets,
    smoothed_idf,
    to_list_array,
    offsets_to_segment_ids,
    concat_ranges,
)
from meterworks.llm.frames import (
    alias_unused_columns,
    select_first_by_name,
    sum_over_partitions,
    split_batches,
    stored,
    text_key,
    select_texts,
)
from meterworks.llm.latent_space import randomized_svd
from meterworks.llm.words import TokenizedTexts, tokenize_alphanumeric
from meterworks.operators.relations import (
    broadcast_if_small,
    aggregate_for_skew_join,
    union_all,
)

_TERM_BITS = 20
_PASSAGE_BATCH_SIZE = 1024
_ROLLING_HASH_BASE = 0x9E3779B97F4A7C15
_MATCH_SCHEMA = pa.schema(
    {
        "text_key": pa.binary(),
        "item_id": pa.int64(),
        "first_word": pa.int64(),
        "cosine": pa.float64(),
        "lcs_share": pa.float64(),
        "answer_found": pa.bool_(),
    }
)


@dataclass(frozen=True)
class DecontaminationSettings:
    window_words: int = 32
    """Window size, with 50% overlap. Items are split evenly into passages of up to two windows, also with 50% overlap."""
    least_item_words: int = 5
    """Minimum item length. Shorter items are skipped because they can match any text by chance."""
    rank: int = 128
    candidate_cosine: float = 0.4
    """Candidate threshold, as a fraction of the cosine similarity between a passage and a window that quotes it."""
    quoted_share: float = 0.7
    """Minimum fraction of a passage's words that must be in the LCS to confirm a match."""
    paraphrased_share: float = 0.5
    """Minimum LCS fraction when the answer is also found nearby."""
    answer_share: float = 0.75
    shard_words: int = 50_000
    """Approximate benchmark shard size, which limits how much data is collected and broadcast at once."""
    run_words: int = 13
    """Length of an exact n-gram match that confirms contamination. Passages are extended as needed to cover every n-gram."""


def lcs_length(pattern: Sequence[int], text: Sequence[int]) -> int:
    """Return the LCS length using a bit-parallel algorithm with one bit per ``pattern`` element (Hyyrö, 2004)."""
    symbol_masks: dict[int, int] = {}
    for position, symbol in enumerate(pattern):
        symbol_masks[symbol] = symbol_masks.get(symbol, 0) | 1 << position
    full_mask = unmatched = 2 ** len(pattern) - 1
    for mask in filter(None, map(symbol_masks.get, text)):
        matched = unmatched & mask
        unmatched = (unmatched + matched | unmatched - matched) & full_mask
    return len(pattern) - unmatched.bit_count()


def _count_terms(
    hashes: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> CsrMatrix:
    terms = (hashes & (2**_TERM_BITS - 1)).astype(np.uint32)
    return CsrMatrix.counting(
        offsets_to_segment_ids(sizes_to_offsets(sizes)),
        terms[concat_ranges(starts, sizes)],
        len(sizes),
        _TERM_BITS,
    )


def _build_sliding_windows(
    words: TokenizedTexts, window_size: int
) -> tuple[np.ndarray, np.ndarray, CsrMatrix]:
    """Return the row index, start offset and term counts of each window. Windows overlap by 50% and cover every word."""
    stride = window_size // 2
    sizes = np.diff(words.bounds)
    window_counts = np.maximum(-(-sizes // stride) - 1, sizes > 0)
    rows = offsets_to_segment_ids(sizes_to_offsets(window_counts))
    starts = words.bounds[rows] + stride * concat_ranges(0, window_counts)
    return (
        rows,
        starts,
        _count_terms(
            words.hashes,
            starts,
            np.minimum(window_size, words.bounds[rows + 1] - starts),
        ),
    )


def _hash_ngrams(
    hashes: np.ndarray, offsets: np.ndarray, ngram_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start offset and rolling hash of every word n-gram that lies within a single text."""
    rolling_hashes = np.zeros(max(len(hashes) - ngram_size + 1, 0), np.uint64)
    for shift in range(ngram_size):
        rolling_hashes = (
            rolling_hashes * _ROLLING_HASH_BASE
            + hashes[shift : shift + len(rolling_hashes)]
        )
    starts = concat_ranges(
        offsets[:-1], (np.diff(offsets) - ngram_size + 1).clip(min=0)
    )
    return starts, rolling_hashes[starts]


def _compute_corpus_idf(texts: DataFrame, window_size: int) -> np.ndarray:
    def accumulate(acc: np.ndarray, batch: pa.RecordBatch) -> None:
        rows, _, term_counts = _build_sliding_windows(
            tokenize_alphanumeric(batch["text"]), window_size
        )
        np.add.at(acc, term_counts.columns, 1.0)
        acc[-1] += len(rows)

    totals = sum_over_partitions(texts.select("text"), (2**_TERM_BITS + 1,), accumulate)
    return smoothed_idf(totals[:-1], totals[-1])


def _build_passages(
    benchmark: DataFrame, answer_col: str | None, settings: DecontaminationSettings
) -> DataFrame:
    """Split benchmark items into passages, each with its ``item_id`` and hashed ``words`` and ``answer``."""

    def split_items(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            words = tokenize_alphanumeric(batch["text"])
            answers = tokenize_alphanumeric(batch["answer"])
            sizes = np.diff(words.bounds)
            num_strides = 2 * -(-sizes // (2 * settings.window_words))
            passage_counts = (num_strides - 1).clip(min=0) * (
                sizes >= settings.least_item_words
            )
            rows, passage_indices = offsets_to_segment_ids(
                sizes_to_offsets(passage_counts)
            ), concat_ranges(0, passage_counts)
            starts, midpoints, ends = (
                sizes[rows] * (passage_indices + step) // num_strides[rows]
                for step in (0, 1, 2)
            )
            ends = (midpoints + settings.run_words - 1).clip(ends, sizes[rows])
            hashes = words.hashes[
                concat_ranges(words.bounds[rows] + starts, ends - starts)
            ]
            yield pa.record_batch(
                {
                    "item_id": batch["item_id"].take(rows),
                    "words": to_list_array(
                        hashes.view(np.int64), sizes_to_offsets(ends - starts)
                    ),
                    "answer": to_list_array(
                        answers.hashes.view(np.int64), answers.bounds
                    ).take(rows),
                }
            )

    items = select_first_by_name(
        benchmark, "item_id", "text", *([answer_col] if answer_col else [])
    ).select(
        F.col("item_id").cast("long"),
        "text",
        (F.col(answer_col) if answer_col else F.lit(None))
        .cast("string")
        .alias("answer"),
    )
    passages = items.distinct().mapInArrow(
        split_items, "item_id long, words array<long>, answer array<long>"
    )
    fallback_answer = "slice(words, CAST(size(words) * 0.75 AS INT) + 1, size(words))"
    return stored(
        passages.withColumn(
            "answer", F.expr(f"IF(size(answer) > 0, answer, {fallback_answer})")
        ),
        "passages",
    )


def _count_passage_terms(words: pa.ListArray) -> CsrMatrix:
    sizes = words.value_lengths().to_numpy()
    return _count_terms(words.flatten().to_numpy(), sizes_to_offsets(sizes)[:-1], sizes)


def _hash_passage_ngrams(
    words: pa.ListArray, ngram_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted n-gram hashes of all passages and the passage index for each hash."""
    offsets = sizes_to_offsets(words.value_lengths().to_numpy())
    starts, ngram_hashes = _hash_ngrams(
        words.flatten().to_numpy().view(np.uint64), offsets, ngram_size
    )
    order = np.argsort(ngram_hashes)
    return ngram_hashes[order], offsets_to_segment_ids(offsets)[starts[order]]


@dataclass(frozen=True)
class _BenchmarkIndex:
    """Latent semantic and n-gram index for one benchmark shard."""

    settings: DecontaminationSettings
    idf: np.ndarray
    term_columns: np.ndarray
    basis: np.ndarray
    targets: np.ndarray
    least_cosines: np.ndarray
    passages: list[dict]
    runs: np.ndarray
    run_passages: np.ndarray

    def verbatim(
        self, words: TokenizedTexts, window_starts: np.ndarray
    ) -> set[tuple[int, int]]:
        """Return the (window, passage) index pairs where an exact n-gram match with the passage starts in the window."""
        ngram_starts, ngram_hashes = _hash_ngrams(
            words.hashes, words.bounds, self.settings.run_words
        )
        lower_bounds = self.runs.searchsorted(ngram_hashes)
        hits = np.flatnonzero(lower_bounds < len(self.runs))
        hits = hits[self.runs[lower_bounds[hits]] == ngram_hashes[hits]]
        match_counts = (
            self.runs.searchsorted(ngram_hashes[hits], "right") - lower_bounds[hits]
        )
        windows = np.repeat(
            window_starts.searchsorted(ngram_starts[hits], "right") - 1, match_counts
        )
        return set(
            zip(
                windows.tolist(),
                self.run_passages[
                    concat_ranges(lower_bounds[hits], match_counts)
                ].tolist(),
            )
        )

    def candidates(
        self, term_counts: CsrMatrix, exact_matches: set[tuple[int, int]]
    ) -> Iterator[tuple[int, int, float]]:
        """Yield (window, passage, cosine) for each pair that meets the similarity threshold or is in ``exact_matches``."""
        embeddings = (
            term_counts.tf_idf(self.idf).renumbered(self.term_columns).times(self.basis)
        )
        for offset in range(0, len(self.targets), _PASSAGE_BATCH_SIZE):
            block = slice(offset, offset + _PASSAGE_BATCH_SIZE)
            cosines = embeddings @ self.targets[block].T
            windows, passages = np.divmod(
                np.flatnonzero(cosines >= self.least_cosines[block]), cosines.shape[1]
            )
            similar_pairs = zip(
                windows.tolist(),
                (offset + passages).tolist(),
                cosines[windows, passages].tolist(),
            )
            yield from (pair for pair in similar_pairs if pair[:2] not in exact_matches)
        for window_idx, passage_idx in exact_matches:
            yield window_idx, passage_idx, float(
                embeddings[window_idx] @ self.targets[passage_idx]
            )

    def leaks(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, 2**18):
            words = tokenize_alphanumeric(batch["text"])
            rows, window_starts, term_counts = _build_sliding_windows(
                words, self.settings.window_words
            )
            exact_matches = self.verbatim(words, window_starts)
            matches = []
            for window_idx, passage_idx, cosine in self.candidates(
                term_counts, exact_matches
            ):
                row = rows[window_idx]
                doc_words = words.hashes[
                    words.bounds[row] : words.bounds[row + 1]
                ].view(np.int64)
                start = int(window_starts[window_idx] - words.bounds[row])
                if match := self._confirmed(
                    doc_words,
                    start,
                    self.passages[passage_idx],
                    (window_idx, passage_idx) in exact_matches,
                ):
                    matches.append(
                        match
                        | {
                            "text_key": batch["text_key"][row].as_py(),
                            "cosine": min(cosine, 1.0),
                        }
                    )
            if matches:
                yield pa.RecordBatch.from_pylist(matches, _MATCH_SCHEMA)

    def _confirmed(
        self,
        doc_words: np.ndarray,
        window_start: int,
        passage: dict,
        is_exact_match: bool,
    ) -> dict | None:
        settings = self.settings
        words = passage["words"]
        answer = passage["answer"]
        begin = max(0, window_start - len(words))
        end = window_start + settings.window_words + len(words)
        lcs_share = lcs_length(words, doc_words[begin:end].tolist()) / len(words)
        if (
            lcs_share < min(settings.paraphrased_share, settings.quoted_share)
            and not is_exact_match
        ):
            return None
        context = doc_words[begin : end + settings.window_words + len(answer)].tolist()
        answer_found = lcs_length(answer, context) >= settings.answer_share * len(
            answer
        )
        if lcs_share < settings.quoted_share and not (answer_found or is_exact_match):
            return None
        return {
            "item_id": passage["item_id"],
            "first_word": window_start,
            "lcs_share": lcs_share,
            "answer_found": answer_found,
        }


def _build_index(
    passages: DataFrame, idf: np.ndarray, settings: DecontaminationSettings
) -> _BenchmarkIndex:
    table = passages.toArrow()
    words = table["words"].combine_chunks()
    terms = np.unique(_count_passage_terms(words).columns)
    term_columns = np.full(len(idf), -1, np.int32)
    term_columns[terms] = np.arange(len(terms))

    def vectorize(batch: pa.RecordBatch) -> CsrMatrix:
        return _count_passage_terms(batch["words"]).tf_idf(idf).renumbered(term_columns)

    _, basis = randomized_svd(
        passages.select("words"), vectorize, len(terms), settings.rank
    )
    basis = np.ascontiguousarray(basis, np.float32)
    embeddings = vectorize(pa.record_batch({"words": words})).times(basis)
    # SVD truncation shrinks passage vectors unevenly. Rescale them so that each has a self-similarity of 1.
    targets = embeddings / (embeddings * embeddings).sum(axis=1, keepdims=True).clip(
        min=1e-12
    )
    length_ratios = words.value_lengths().to_numpy() / settings.window_words
    min_cosines = (
        settings.candidate_cosine
        * np.sqrt(np.minimum(length_ratios, 1 / length_ratios))
    ).astype(np.float32)
    ngram_hashes, ngram_passages = _hash_passage_ngrams(words, settings.run_words)
    return _BenchmarkIndex(
        settings,
        idf,
        term_columns,
        basis,
        targets,
        min_cosines,
        table.to_pylist(),
        ngram_hashes,
        ngram_passages,
    )


def _find_benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    answer_col: str | None,
    settings: DecontaminationSettings,
) -> DataFrame:
    """Return all verified matches between document windows and benchmark passages."""
    texts = select_texts(docs)
    passages = _build_passages(benchmark, answer_col, settings)
    ((total_words,),) = passages.agg(
        F.sum(F.size("words") + F.size("answer"))
    ).collect()
    if not total_words:
        return docs.sparkSession.createDataFrame(_MATCH_SCHEMA.empty_table())
    idf = _compute_corpus_idf(texts, settings.window_words)
    shard_expr = F.pmod(
        F.xxhash64("item_id", "words"),
        F.lit(math.ceil(total_words / settings.shard_words)),
    )
    keyed_texts = texts.select(text_key().alias("text_key"), "text")
    shard_matches = []
    for (shard_id,) in passages.select(shard_expr).distinct().collect():
        index = _build_index(passages.where(shard_expr == shard_id), idf, settings)
        shard_matches.append(
            stored(
                keyed_texts.mapInArrow(index.leaks, from_arrow_schema(_MATCH_SCHEMA)),
                "leaks",
            )
        )
    return union_all(shard_matches)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    answer_col: str | None = None,
    settings: DecontaminationSettings = DecontaminationSettings(),
) -> DataFrame:
    """Return ``doc_id``, ``contaminated`` and ``leaks`` (the best match per benchmark item) for each input row.

    ``benchmark`` must have ``item_id`` and ``text`` columns; ``answer_col`` names its optional answer column. If an
    answer is missing, the last quarter of the passage is used instead. Each match contains ``item_id``, ``lcs_share``,
    ``answer_found``, ``cosine`` and ``first_word``, the start offset of its window. Matching ignores case and
    punctuation. Null and empty texts on either side never match, and benchmark items are deduplicated.
    """
    best_match = F.max(
        F.struct("item_id", "lcs_share", "answer_found", "cosine", "first_word")
    ).alias("leak")
    matches_by_item = (
        _find_benchmark_matches(docs, benchmark, answer_col, settings)
        .groupBy("text_key", "item_id")
        .agg(best_match)
    )
    matches_by_text = aggregate_for_skew_join(
        matches_by_item, ["text_key"], leaks=F.sort_array(F.collect_list("leak"))
    )
    return (
        select_texts(docs)
        .select("doc_id", text_key().alias("text_key"))
        .join(matches_by_text, "text_key", "left")
        .selectExpr(
            "doc_id",
            "leaks IS NOT NULL AS contaminated",
            "coalesce(leaks, array()) AS leaks",
        )
    )


def filter_contaminated_documents(
    docs: DataFrame,
    benchmark: DataFrame,
    answer_col: str | None = None,
    settings: DecontaminationSettings = DecontaminationSettings(),
) -> DataFrame:
    """Drop the rows of ``docs`` that ``find_contamination`` flags, preserving all columns."""
    contaminated_keys = broadcast_if_small(
        _find_benchmark_matches(docs, benchmark, answer_col, settings)
        .select("text_key")
        .distinct()
    )
    return (
        alias_unused_columns(docs, "text")
        .join(contaminated_keys, text_key() == F.col("text_key"), "left_anti")
        .toDF(*docs.columns)
    )
