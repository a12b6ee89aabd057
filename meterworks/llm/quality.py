"""A quality classifier: kernel ridge regression over document statistics, with isotonic calibration.

Random Fourier features (Rahimi and Recht, 2007) approximate a Gaussian kernel, so fitting needs only the normal
equations, which are accumulated per partition. They are tracked per cross-validation fold to give each labelled
document an out-of-fold score. Isotonic regression calibrates those scores into probabilities.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterworks.llm.arrays import (
    CsrMatrix,
    to_list_array,
    offsets_to_segment_ids,
    reduce_segments,
)
from meterworks.llm.frames import (
    resolve_binary_labels,
    select_first_by_name,
    apply_text_udf,
    sum_over_partitions,
    stored,
    select_texts,
)
from meterworks.llm.words import build_buffer, hash_shingles, tokenize_whitespace

_CHARACTER_CLASSES = {
    "capital_share": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "digit_share": b"0123456789",
    "punctuation_share": b".,;:'\"()-",
    "exclamation_share": b"!?",
    "symbol_share": b"#$%&*+/<=>@[\\]^_`{|}~",
    "line_break_share": b"\n",
}
STATISTIC_NAMES = (
    "log_words",
    "log_word_length",
    "short_word_share",
    "distinct_word_share",
    "commonest_word_share",
    "repeated_shingle_share",
    *_CHARACTER_CLASSES,
)
_NUM_FOLDS = 4
_NUM_SCORE_BINS = 1000
_ROW_BATCH_SIZE = 2048


@dataclass(frozen=True)
class FourierFeatures:
    """Random Fourier features whose inner products approximate a Gaussian kernel on standardised statistics."""

    center: np.ndarray
    frequencies: np.ndarray
    phases: np.ndarray

    def of(self, statistics: pa.ListArray) -> np.ndarray:
        """Return the feature matrix: one row per document, with a trailing intercept column of ones."""
        values = statistics.flatten().to_numpy().reshape(-1, len(self.center))
        cosines = np.cos(
            (values - self.center) @ self.frequencies + self.phases
        ) * np.sqrt(2 / len(self.phases))
        return np.column_stack((cosines, np.ones(len(values))))


@dataclass(frozen=True)
class QualityModel:
    features: FourierFeatures
    weights: np.ndarray
    knots: np.ndarray
    probabilities: np.ndarray


def _compute_text_statistics(texts: pa.Array) -> pa.Array:
    def count_occurrences(hashes: np.ndarray, offsets: np.ndarray) -> CsrMatrix:
        return CsrMatrix.counting(
            offsets_to_segment_ids(offsets), hashes >> 24, len(texts), 40
        )

    words = tokenize_whitespace(texts)
    buffer = build_buffer(texts)
    word_counts = np.diff(words.bounds)
    word_lengths = words.ends - words.starts
    inv_word_counts = 1 / word_counts.clip(min=1)
    inv_char_counts = 1 / pc.utf8_length(texts).to_numpy().clip(min=1)
    term_frequencies = count_occurrences(words.hashes, words.bounds)
    shingles, _, shingle_offsets = hash_shingles(words, 3)
    distinct_shingles = np.diff(count_occurrences(shingles, shingle_offsets).bounds)
    total_shingles = np.diff(shingle_offsets)
    raw_bytes = buffer.data.tobytes()
    text_offsets = buffer.bounds
    ratios = [
        reduce_segments(np.add, word_lengths <= 3, words.bounds, np.int64)
        * inv_word_counts,
        np.diff(term_frequencies.bounds) * inv_word_counts,
        reduce_segments(np.maximum, term_frequencies.values, term_frequencies.bounds)
        * inv_word_counts,
        (total_shingles - distinct_shingles) / total_shingles.clip(min=1),
    ]
    for class_chars in _CHARACTER_CLASSES.values():
        class_mask = np.frombuffer(
            raw_bytes.translate(bytes(value in class_chars for value in range(256))),
            bool,
        )
        ratios.append(
            np.diff(np.searchsorted(np.flatnonzero(class_mask), text_offsets))
            * inv_char_counts
        )
    mean_word_length = (
        reduce_segments(np.add, word_lengths, words.bounds) * inv_word_counts
    )
    # The square root transform spreads out the many ratios that are close to 0.
    matrix = np.column_stack(
        (np.log1p(word_counts), np.log1p(mean_word_length), *np.sqrt(ratios))
    )
    return to_list_array(
        matrix.ravel(), np.arange(len(texts) + 1) * len(STATISTIC_NAMES)
    )


def compute_document_statistics(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``statistics`` for each row, in ``STATISTIC_NAMES`` order; all 0 for null or empty text.

    The result is materialised because both fitting and scoring read it.
    """
    statistics = apply_text_udf(_compute_text_statistics, "array<double>").alias(
        "statistics"
    )
    return stored(select_texts(docs).select("doc_id", statistics), "statistics")


def fit_isotonic_regression(
    scores: np.ndarray, positives: np.ndarray, totals: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Pool adjacent violators over ascending ``scores`` and return each pool's mean score and positive rate."""
    pools: list[np.ndarray] = []
    for pool in np.column_stack((scores * totals, positives, totals)):
        while pools and pools[-1][1] * pool[2] > pool[1] * pools[-1][2]:
            pool = pool + pools.pop()
        pools.append(pool)
    score_sums, positives, totals = np.transpose(pools)
    return score_sums / totals, positives / totals


def _fit_fourier_features(
    examples: DataFrame, n_features: int, bandwidth: float
) -> FourierFeatures:
    columns = [F.col("statistics")[i] for i in range(len(STATISTIC_NAMES))]
    moments = examples.agg(
        *(
            F.array(*(F.zeroifnull(agg_fn(column)) for column in columns))
            for agg_fn in (F.avg, F.stddev_pop)
        )
    )
    mean, stddev = np.array(moments.first())
    rng = np.random.default_rng(0)
    scale = bandwidth * np.sqrt(len(STATISTIC_NAMES)) * stddev.clip(min=0.05)
    frequencies = (
        rng.standard_normal((len(STATISTIC_NAMES), n_features)) / scale[:, None]
    )
    return FourierFeatures(mean, frequencies, rng.uniform(0, 2 * np.pi, n_features))


def fit_quality_model(
    statistics: DataFrame,
    labels: DataFrame,
    n_features: int = 384,
    bandwidth: float = 1.0,
    ridge: float = 0.1,
) -> QualityModel:
    """Fit on the ``compute_document_statistics`` rows that match ``labels`` (``doc_id``, ``label``: 1 for good).

    ``bandwidth`` is the kernel width in standard deviations per statistic. Null labels and ids are ignored, and
    conflicting labels are resolved by majority vote. With no labels, every text scores 0.5.
    """
    examples = stored(
        select_first_by_name(statistics, "doc_id", "statistics").join(
            resolve_binary_labels(labels), "doc_id"
        ),
        "examples",
    )
    examples = examples.select(
        "statistics",
        "label",
        F.pmod(F.xxhash64("statistics"), F.lit(_NUM_FOLDS)).alias("fold"),
    )
    features = _fit_fourier_features(examples, n_features, bandwidth)
    n_weights = n_features + 1

    def accumulate_normal_equations(acc: np.ndarray, batch: pa.RecordBatch) -> None:
        for fold in range(_NUM_FOLDS):
            fold_batch = batch.filter(pc.equal(batch["fold"], fold))
            design_matrix = features.of(fold_batch["statistics"])
            acc[fold] += design_matrix.T @ np.column_stack(
                (design_matrix, fold_batch["label"].to_numpy())
            )

    def solve_ridge(equations: np.ndarray) -> np.ndarray:
        return np.linalg.solve(
            equations[:, :-1] + ridge * np.eye(n_weights), equations[:, -1]
        )

    fold_equations = sum_over_partitions(
        examples, (_NUM_FOLDS, n_weights, n_weights + 1), accumulate_normal_equations
    )
    out_of_fold_weights = np.array(
        [
            solve_ridge(fold_equations.sum(axis=0) - equations)
            for equations in fold_equations
        ]
    )

    def accumulate_score_histogram(acc: np.ndarray, batch: pa.RecordBatch) -> None:
        scores = (
            features.of(batch["statistics"])
            * out_of_fold_weights[batch["fold"].to_numpy()]
        ).sum(axis=1)
        np.add.at(
            acc,
            (
                np.rint(scores.clip(0, 1) * _NUM_SCORE_BINS).astype(int),
                batch["label"].to_numpy(),
            ),
            1,
        )

    histogram = sum_over_partitions(
        examples, (_NUM_SCORE_BINS + 1, 2), accumulate_score_histogram
    )
    nonempty_bins = np.flatnonzero(histogram.sum(axis=1))
    if not len(nonempty_bins):
        return QualityModel(features, np.zeros(n_weights), np.zeros(1), np.full(1, 0.5))
    calibration = fit_isotonic_regression(
        nonempty_bins / _NUM_SCORE_BINS,
        histogram[nonempty_bins, 1],
        histogram[nonempty_bins].sum(axis=1),
    )
    return QualityModel(features, solve_ridge(fold_equations.sum(axis=0)), *calibration)


def score_quality(statistics: DataFrame, model: QualityModel) -> DataFrame:
    """Return ``doc_id`` and ``score``, the probability of good quality, for each ``compute_document_statistics`` row."""

    def predict_proba(values: pa.Array) -> pa.Array:
        chunks = (
            values[start : start + _ROW_BATCH_SIZE]
            for start in range(0, len(values) + 1, _ROW_BATCH_SIZE)
        )
        ridge_scores = np.concatenate(
            [model.features.of(chunk) @ model.weights for chunk in chunks]
        )
        return pa.array(np.interp(ridge_scores, model.knots, model.probabilities))

    input_df = select_first_by_name(statistics, "doc_id", "statistics")
    return input_df.select(
        "doc_id", F.arrow_udf(predict_proba, "double")("statistics").alias("score")
    )
