"""Toxic passage detection using maximal scoring segments of word log-odds.

Each word's score is its log-odds between toxic and clean texts under a Dirichlet prior, minus a small penalty. The
stem's score is used when it is higher, so rare variants of an insult share their evidence. A single pass finds all
maximal segments (Ruzzo and Tompa, 1999). In clean text these segments occur at a constant rate with exponentially
distributed scores, so a text's maximum score follows a Gumbel distribution (Karlin and Altschul, 1990). This gives
each passage a p-value adjusted for text length, and logistic regression converts a text's total surprisal
into a probability.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterworks.llm.arrays import (
    to_list_array,
    splitmix64,
    offsets_to_segment_ids,
    reduce_segments,
    to_struct_array,
)
from meterworks.llm.frames import (
    resolve_binary_labels,
    alias_unused_columns,
    apply_text_udf,
    split_batches,
    stored,
    text_key,
    select_texts,
)
from meterworks.llm.words import (
    TokenizedTexts,
    to_code_point_offsets,
    tokenize_alphanumeric,
    hash_shingles,
    iter_batch_slices,
    tokenize_with_stems,
)

_ASSESSMENT_SCHEMA = "score double, passages array<struct<start: long, end: long, log_odds: double, p_value: double>>"


@dataclass(frozen=True)
class ToxicitySettings:
    """Training parameters. The first two limit how much data is collected to the driver and broadcast."""

    max_training_rows: int = 100_000
    """Maximum number of labelled documents to train on, sampled by a hash of their id."""
    max_lexicon_words: int = 500_000
    prior_strength: float = 5.0
    """Pseudo-count of documents per word, split between the classes in proportion to their total term counts."""
    stem_bytes: int = 6
    noise_floors: tuple[float, ...] = (1.2, 1.6, 2.0, 2.4, 2.8, 3.2, 3.6)
    """Log-odds below the floor are treated as neutral, so topic and language alone cannot produce a passage.

    Fitting selects the floor with the lowest leave-one-out error. More labels allow a higher floor.
    """
    word_cost: float = 0.1
    significance: float = 0.05
    """Maximum p-value at which a segment is reported as a passage."""


@dataclass(frozen=True)
class Lexicon:
    """Log-odds keyed by word or stem hash. The last entry of ``log_odds`` is the default of 0 for unknown terms."""

    terms: pd.Index
    log_odds: np.ndarray

    def above(self, floor: float) -> Self:
        indices = np.flatnonzero(self.log_odds[:-1] >= floor)
        return type(self)(self.terms[indices], np.append(self.log_odds[indices], 0.0))

    def look_up(self, hashes: np.ndarray) -> np.ndarray:
        return self.log_odds[self.terms.get_indexer(hashes.view(np.int64))]

    def segments(
        self, words: TokenizedTexts, stems: np.ndarray, word_cost: float
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Return the row index, first and last word indices, and score of every maximal segment."""
        scores = np.maximum(self.look_up(words.hashes), self.look_up(stems)) - word_cost
        all_segments = []
        for row in np.flatnonzero(
            reduce_segments(np.maximum, scores, words.bounds) > 0
        ):
            offset = words.bounds[row]
            row_segments = find_maximal_segments(scores[offset : words.bounds[row + 1]])
            all_segments += [
                (row, offset + start, offset + end - 1, score)
                for start, end, score in row_segments
            ]
        matrix = np.array(all_segments).reshape(-1, 4)
        return *matrix[:, :3].T.astype(np.int64), matrix[:, 3]


def find_maximal_segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """Return the start, exclusive end and sum of every maximal scoring segment, in linear time."""
    prefix_sums = np.concatenate(([0], np.cumsum(scores)))
    positive_indices = np.flatnonzero(scores > 0)
    # Each entry also points to the nearest earlier segment that starts at a lower prefix sum.
    stack: list[tuple[int, int, float, float, int]] = []
    for start, low, high in zip(
        positive_indices.tolist(),
        prefix_sums[positive_indices].tolist(),
        prefix_sums[positive_indices + 1].tolist(),
    ):
        end, prev_index = start + 1, len(stack) - 1
        while True:
            while prev_index >= 0 and stack[prev_index][2] >= low:
                prev_index = stack[prev_index][4]
            if prev_index < 0 or stack[prev_index][3] >= high:
                break
            merge_index = prev_index
            start, _, low, _, prev_index = stack[merge_index]
            del stack[merge_index:]
        stack.append((start, end, low, high, prev_index))
    return [(start, end, high - low) for start, end, low, high, _ in stack]


@dataclass(frozen=True)
class ExtremeValueDistribution:
    """Null model for clean text: ``rate`` segments per word, with scores exceeding ``floor`` by ``scale`` on average."""

    rate: float
    floor: float
    scale: float

    def surprise(self, scores: np.ndarray, word_counts: np.ndarray) -> np.ndarray:
        """Return the negative log probability that clean text of this length has a segment scoring at least this high."""
        log_expected = (
            np.log(self.rate * word_counts) - (scores - self.floor) / self.scale
        )
        return np.where(
            log_expected < -30,
            -log_expected,
            -np.log(-np.expm1(-np.exp(log_expected.clip(-30, 30)))),
        )


@dataclass(frozen=True)
class ToxicityModel:
    settings: ToxicitySettings
    lexicon: Lexicon
    law: ExtremeValueDistribution
    curve: np.ndarray

    def assess(self, texts: pa.Array) -> pa.Array:
        words, stems = tokenize_with_stems(texts, self.settings.stem_bytes)
        rows, first_words, last_words, scores = self.lexicon.segments(
            words, stems, self.settings.word_cost
        )
        surprisal = self.law.surprise(scores, np.diff(words.bounds)[rows])
        is_significant = surprisal >= -np.log(self.settings.significance)
        byte_offsets = np.stack(
            (
                words.starts[first_words[is_significant]],
                words.ends[last_words[is_significant]],
            )
        )
        starts, ends = to_code_point_offsets(texts, rows[is_significant], byte_offsets)
        passages = to_struct_array(
            start=starts,
            end=ends,
            log_odds=scores[is_significant],
            p_value=np.exp(-surprisal[is_significant]),
        )
        return to_struct_array(
            score=_sigmoid(
                _build_calibration_features(rows, surprisal, len(texts)) @ self.curve
            ),
            passages=to_list_array(
                passages,
                np.searchsorted(rows[is_significant], np.arange(len(texts) + 1)),
            ),
        )

    def assessment(self) -> Column:
        return apply_text_udf(self.assess, _ASSESSMENT_SCHEMA)


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)


def _build_calibration_features(
    rows: np.ndarray, surprisal: np.ndarray, num_texts: int
) -> np.ndarray:
    """Return each text's logistic regression features: an intercept and log1p of its total segment surprisal."""
    return np.column_stack(
        (np.ones(num_texts), np.log1p(np.bincount(rows, surprisal, num_texts)))
    )


def _fit_logistic_regression(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit by Newton's method, weakly regularised towards a prior that treats a text as clean without evidence."""
    prior, l2_penalty = np.array([-3.0, 1.0]), 0.1
    coefficients = np.zeros(2)
    for _ in range(50):
        probabilities = _sigmoid(features @ coefficients)
        hessian = features.T @ (
            features * (probabilities * (1 - probabilities))[:, None]
        ) + l2_penalty * np.eye(2)
        step = np.linalg.solve(
            hessian,
            features.T @ (labels - probabilities) + l2_penalty * (prior - coefficients),
        )
        coefficients += step / max(1.0, np.abs(step).max() / 2)
    return coefficients


def _sample_training_examples(
    docs: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    """Return ``text`` and ``label`` for at most ``max_rows`` documents, one per near-duplicate cluster and label.

    Without deduplication, every rare word in a frequently copied toxic text would look toxic.
    """

    def compute_minhash(texts: pa.Array) -> pa.Array:
        hashes, _, offsets = hash_shingles(tokenize_alphanumeric(texts), 3)
        signatures = reduce_segments(np.minimum, hashes, offsets) + reduce_segments(
            np.minimum, splitmix64(hashes), offsets
        )
        return pa.array(signatures.view(np.int64))

    sampled_labels = (
        resolve_binary_labels(labels)
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_rows)
    )
    labelled_docs = select_texts(docs).join(F.broadcast(sampled_labels), "doc_id")
    hashed_docs = labelled_docs.withColumns(
        {"text_key": text_key(), "family": apply_text_udf(compute_minhash, "long")}
    )
    candidates = stored(hashed_docs, "labelled_texts")
    candidates = candidates.withColumn(
        "place", F.expr("xxhash64(_metadata.file_name, _metadata.row_index)")
    )
    representatives = candidates.groupBy("family", "label").agg(
        F.expr("min_by(place, struct(doc_id, text_key, place)) AS place")
    )
    representatives = stored(
        representatives.orderBy("family", "label").limit(max_rows).select("place"),
        "training_places",
    )
    return candidates.join(F.broadcast(representatives), "place", "left_semi").select(
        "text", "label"
    )


def _count_terms_by_label(examples: DataFrame, stem_bytes: int) -> DataFrame:
    """Return the document frequency of each ``term`` (a word or stem) in ``toxic`` and ``clean`` examples."""

    def count_partition_terms(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, 2**21):
            words, stems = tokenize_with_stems(batch["text"], stem_bytes)
            terms = np.concatenate((words.hashes, stems))
            rows = np.tile(offsets_to_segment_ids(words.bounds), 2)
            is_first_in_doc = ~pd.Index(
                terms + splitmix64(rows.astype(np.uint64))
            ).duplicated()
            codes, distinct_terms = pd.factorize(terms[is_first_in_doc].view(np.int64))
            toxic_counts = np.bincount(
                codes, batch["label"].to_numpy()[rows[is_first_in_doc]]
            ).astype(np.int64)
            yield pa.record_batch(
                {
                    "term": distinct_terms,
                    "toxic": toxic_counts,
                    "clean": np.bincount(codes) - toxic_counts,
                }
            )

    partial_counts = examples.mapInArrow(
        count_partition_terms, "term long, toxic long, clean long"
    )
    return stored(
        partial_counts.groupBy("term").agg(
            F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
        ),
        "terms",
    )


def _build_lexicons(
    term_counts: DataFrame, settings: ToxicitySettings
) -> list[Lexicon]:
    """Return three lexicons: with one clean example left out, with one toxic example left out, and with all examples."""
    toxic_total, clean_total = (
        total or 0 for total in term_counts.agg(F.sum("toxic"), F.sum("clean")).first()
    )
    toxic_ratio = (toxic_total + 1) / (toxic_total + clean_total + 2)

    def compute_log_odds(excluded_toxic: int, excluded_clean: int) -> Column:
        smoothed_toxic = (
            F.greatest(F.col("toxic") - excluded_toxic, F.lit(0)) / toxic_ratio
            + settings.prior_strength
        )
        smoothed_clean = (
            F.greatest(F.col("clean") - excluded_clean, F.lit(0)) / (1 - toxic_ratio)
            + settings.prior_strength
        )
        return F.log(smoothed_toxic / smoothed_clean)

    variants = {
        "without_clean": compute_log_odds(0, 1),
        "without_toxic": compute_log_odds(1, 0),
        "whole": compute_log_odds(0, 0),
    }
    informative_terms = term_counts.withColumns(variants).where(
        F.col("without_clean") >= min(settings.noise_floors)
    )
    table = (
        informative_terms.orderBy(F.desc("without_clean"), "term")
        .limit(settings.max_lexicon_words)
        .toArrow()
    )
    terms = pd.Index(table["term"].to_numpy())
    return [Lexicon(terms, np.append(table[name].to_numpy(), 0.0)) for name in variants]


def _compute_leave_one_out_scores(
    examples: DataFrame, loo_lexicons: list[Lexicon], settings: ToxicitySettings
) -> pa.Table:
    """Return ``label``, word count (``words``) and segment ``scores`` for each example and noise ``floor``.

    ``loo_lexicons`` holds the leave-one-out lexicon for each label, so an example's own counts do not leak into its score.
    """

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicons_by_label = [
            {floor: lexicon.above(floor) for floor in settings.noise_floors}
            for lexicon in loo_lexicons
        ]
        for batch in batches:
            for label, lexicons_by_floor in enumerate(lexicons_by_label):
                texts = batch["text"].filter(batch["label"].to_numpy() == label)
                for batch_slice in iter_batch_slices(texts):
                    words, stems = tokenize_with_stems(
                        texts[batch_slice], settings.stem_bytes
                    )
                    word_counts = np.diff(words.bounds)
                    base_columns = {
                        "label": np.full(len(word_counts), label),
                        "words": word_counts,
                    }
                    for floor, lexicon in lexicons_by_floor.items():
                        rows, _, _, scores = lexicon.segments(
                            words, stems, settings.word_cost
                        )
                        scores_by_text = to_list_array(
                            scores,
                            np.searchsorted(rows, np.arange(len(word_counts) + 1)),
                        )
                        yield pa.record_batch(
                            base_columns
                            | {
                                "floor": np.full(len(word_counts), floor, float),
                                "scores": scores_by_text,
                            }
                        )

    return examples.mapInArrow(
        score_partition, "label long, words long, floor double, scores array<double>"
    ).toArrow()


def _fit_calibration(
    loo_scores: pa.Table, min_score: float
) -> tuple[ExtremeValueDistribution, np.ndarray, float]:
    """Return the null distribution, logistic coefficients and sum of squared errors for one noise floor."""
    labels = loo_scores["label"].to_numpy()
    word_counts = loo_scores["words"].to_numpy()
    scores_by_text = loo_scores["scores"].combine_chunks()
    rows = scores_by_text.value_parent_indices().to_numpy()
    scores = scores_by_text.flatten().to_numpy()
    # A pseudo-observation (one segment in 1,000 words, 1.0 above the floor) keeps the distribution defined with no examples.
    excess = np.append(scores[labels[rows] == 0] - min_score, 1.0)
    distribution = ExtremeValueDistribution(
        len(excess) / (word_counts[labels == 0].sum() + 1000), min_score, excess.mean()
    )
    features = _build_calibration_features(
        rows, distribution.surprise(scores, word_counts[rows]), len(word_counts)
    )
    coefficients = _fit_logistic_regression(features, labels)
    return (
        distribution,
        coefficients,
        np.square(labels - _sigmoid(features @ coefficients)).sum(),
    )


def fit_toxicity_model(
    docs: DataFrame, labels: DataFrame, settings: ToxicitySettings = ToxicitySettings()
) -> ToxicityModel:
    """Fit on the documents that match ``labels`` (``doc_id``, ``label``: 1 for toxic).

    Noise floor selection and calibration use leave-one-out scores; ties between floors go to the first. Null
    labels and ids are ignored, and conflicting labels are resolved by majority vote.
    With no labels, the model gives every text the same low score.
    """
    examples = _sample_training_examples(docs, labels, settings.max_training_rows)
    *loo_lexicons, lexicon = _build_lexicons(
        _count_terms_by_label(examples, settings.stem_bytes), settings
    )
    scores = _compute_leave_one_out_scores(examples, loo_lexicons, settings)
    trials = [
        (
            floor,
            *_fit_calibration(
                scores.filter(scores["floor"].to_numpy() == floor),
                floor - settings.word_cost,
            ),
        )
        for floor in settings.noise_floors
    ]
    floor, distribution, coefficients, _ = min(trials, key=lambda trial: trial[-1])
    return ToxicityModel(settings, lexicon.above(floor), distribution, coefficients)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id``, the toxicity probability as ``score``, and the significant ``passages`` for each row.

    Each passage has a ``start`` and exclusive ``end`` in code points, its ``log_odds`` and its ``p_value``. Null
    or empty text has no passages and gets the same baseline score as any text with no toxic evidence.
    """
    return (
        select_texts(docs)
        .select("doc_id", model.assessment().alias("assessment"))
        .select("doc_id", "assessment.*")
    )


def filter_toxic_documents(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Keep the rows of ``docs`` that score below ``threshold``, preserving all columns."""
    return (
        alias_unused_columns(docs, "text")
        .where(model.assessment()["score"] < threshold)
        .toDF(*docs.columns)
    )
