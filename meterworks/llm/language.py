"""Nearest-centroid language identification with several centroids per language.

Each text is an L2-normalized TF-IDF vector over the hashed byte n-grams of its lowercased words. Spherical k-means
fits several centroids per language so that different scripts and styles can be modelled separately. A text is
assigned the language of the centroid with the highest cosine similarity, and is rejected as an outlier if its
distance exceeds the radius learned from that language's training texts.
"""

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterworks.llm.arrays import (
    CsrMatrix,
    smoothed_idf,
    offsets_to_segment_ids,
    to_struct_array,
)
from meterworks.llm.frames import (
    select_first_by_name,
    apply_text_udf,
    sum_over_partitions,
    stored,
    select_texts,
)
from meterworks.llm.words import SPACE, build_normalized_buffer

UNDETERMINED = "und"
_NGRAM_HASH_BITS = 16
_NGRAM_SIZES = (2, 3, 4)


@dataclass(frozen=True)
class LanguageSettings:
    centroids: int = 4
    iterations: int = 3
    rows_per_language: int = 5_000
    """Approximate number of labelled texts sampled per language for clustering. IDF weights use all texts."""
    max_languages: int = 256
    """Exceeding this limit raises an error. Each language adds 256 KiB per centroid to the model sent to tasks."""
    outlier_share: float = 0.01
    """Fraction of a language's training texts that fall outside its rejection radius."""


@dataclass(frozen=True)
class LanguageModel:
    """A fitted model. ``centroids`` has one row per n-gram hash and the same number of columns for each language."""

    languages: list[str]
    idf: np.ndarray
    centroids: np.ndarray
    radii: np.ndarray

    def cosines(self, vectors: CsrMatrix) -> np.ndarray:
        """Return cosine similarities with shape (texts, languages, centroids per language)."""
        row_slices = map(slice, vectors.bounds[:-1], vectors.bounds[1:])
        rows = [
            vectors.values[row_slice]
            @ self.centroids.take(vectors.columns[row_slice], axis=0)
            for row_slice in row_slices
        ]
        return np.reshape(
            rows,
            (
                len(rows),
                len(self.languages),
                self.centroids.shape[1] // len(self.languages),
            ),
        )

    def nearest(self) -> Column:
        def predict_batch(texts: pa.Array) -> pa.Array:
            cosines = (
                self.cosines(_count_ngrams(texts).tf_idf(self.idf))
                .max(axis=2)
                .astype(np.float64)
                .clip(0, 1)
            )
            best_index = cosines.argmax(axis=1)
            score = cosines.max(axis=1)
            return to_struct_array(
                lang=pa.array(self.languages).take(best_index),
                score=score,
                far=1 - score > self.radii[best_index],
            )

        return apply_text_udf(predict_batch, "lang string, score double, far boolean")


def _has_letter() -> Column:
    return F.col("text").rlike(r"\p{L}")


def _count_ngrams(texts: pa.Array) -> CsrMatrix:
    """Count hashed n-grams per text. Digits are treated as spaces, and n-grams starting with two spaces are skipped."""
    data, offsets = build_normalized_buffer(
        pc.binary_join_element_wise(texts.cast(pa.string()), "", "  ")
    )
    data[data - ord("0") < 10] = SPACE
    starts = np.flatnonzero((data[:-1] != SPACE) | (data[1:] != SPACE))
    four_grams = np.ndarray(len(data) - 3, "<u4", data, strides=(1,))[starts]
    row_indices = offsets_to_segment_ids(np.searchsorted(starts, offsets)).astype(
        np.uint32
    )
    ngram_hashes = [
        ((four_grams & (256**size - 1)) + size) * 0x9E3779B1 >> (32 - _NGRAM_HASH_BITS)
        for size in _NGRAM_SIZES
    ]
    return CsrMatrix.counting(
        np.tile(row_indices, len(ngram_hashes)),
        np.concatenate(ngram_hashes),
        len(texts),
        _NGRAM_HASH_BITS,
    )


def _compute_idf(examples: DataFrame) -> np.ndarray:
    def accumulate_doc_frequencies(total: np.ndarray, batch: pa.RecordBatch) -> None:
        total[:-1] += np.bincount(
            _count_ngrams(batch["text"]).columns, minlength=2**_NGRAM_HASH_BITS
        )
        total[-1] += batch.num_rows

    total = sum_over_partitions(
        examples.select("text"), (2**_NGRAM_HASH_BITS + 1,), accumulate_doc_frequencies
    )
    return smoothed_idf(total[:-1], total[-1])


def _run_kmeans_step(sample: DataFrame, model: LanguageModel) -> LanguageModel:
    """Run one spherical k-means iteration within each language. The first iteration assigns clusters by text hash."""
    centroids_per_language = model.centroids.shape[1] // len(model.languages)
    is_first_step = not model.centroids.any()

    def accumulate_cluster_sums(total: np.ndarray, batch: pa.RecordBatch) -> None:
        vectors = _count_ngrams(batch["text"]).tf_idf(model.idf)
        language_indices = batch["language"].to_numpy()
        if is_first_step:
            clusters = batch["lot"].to_numpy() % centroids_per_language
        else:
            clusters = model.cosines(vectors)[
                np.arange(len(language_indices)), language_indices
            ].argmax(axis=1)
        centroid_indices = np.repeat(
            language_indices * centroids_per_language + clusters,
            np.diff(vectors.bounds),
        )
        np.add.at(
            total.ravel(),
            vectors.columns * total.shape[1] + centroid_indices,
            vectors.values.astype(np.float64),
        )

    sums = sum_over_partitions(sample, model.centroids.shape, accumulate_cluster_sums)
    return replace(
        model,
        centroids=(sums / np.linalg.norm(sums, axis=0).clip(min=1e-12)).astype(
            np.float32
        ),
    )


def fit_language_model(
    labelled_docs: DataFrame, settings: LanguageSettings = LanguageSettings()
) -> LanguageModel:
    """Fit a model on the ``text`` and ``lang`` columns, ignoring rows with a null language or no letters.

    If no rows remain, the model's only language is ``und``.
    """
    examples = select_first_by_name(labelled_docs, "text", "lang").filter(
        F.col("lang").isNotNull() & _has_letter()
    )
    counts = dict(
        examples.groupBy("lang").count().limit(settings.max_languages + 1).collect()
    )
    if len(counts) > settings.max_languages:
        raise ValueError(f"more than {settings.max_languages} languages")
    languages = sorted(counts) or [UNDETERMINED]
    centroids = np.zeros(
        (2**_NGRAM_HASH_BITS, len(languages) * settings.centroids), np.float32
    )
    model = LanguageModel(
        languages, _compute_idf(examples), centroids, np.ones(len(languages))
    )

    language_index = F.array_position(F.lit(languages), F.col("lang")) - 1
    is_sampled = (
        F.pmod(
            "lot", F.lit([counts.get(name, 1) for name in languages])[language_index]
        )
        < settings.rows_per_language
    )
    sample = stored(
        examples.withColumns(
            {"language": language_index, "lot": F.xxhash64("text")}
        ).filter(is_sampled),
        "languages",
    )
    for _ in range(1 + settings.iterations):
        model = _run_kmeans_step(sample, model)

    predictions_by_lang = sample.select(
        "lang", model.nearest().alias("nearest")
    ).groupBy("lang")
    distance = F.when(
        F.col("nearest.lang") == F.col("lang"), 1 - F.col("nearest.score")
    )
    radii = dict(
        predictions_by_lang.agg(
            F.percentile(distance, 1 - settings.outlier_share).alias("radius")
        )
        .dropna()
        .collect()
    )
    return replace(
        model, radii=np.array([radii.get(name, 1.0) for name in languages]) + 1e-6
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``nearest_lang``, its cosine similarity ``score``, ``rejected`` and ``lang`` for each row.

    ``lang`` is the nearest language, or ``und`` if the text is rejected. Text that is null or has no letters is
    rejected with a score of 0, and its ``nearest_lang`` is also ``und``. Ties go to the language that sorts first.
    """
    undetermined = F.expr(
        f"named_struct('lang', '{UNDETERMINED}', 'score', 0D, 'far', true)"
    )
    prediction = (
        F.when(_has_letter(), model.nearest()).otherwise(undetermined).alias("nearest")
    )
    return (
        select_texts(docs)
        .select("doc_id", prediction)
        .selectExpr(
            "doc_id",
            "nearest.lang AS nearest_lang",
            "nearest.score AS score",
            "nearest.far AS rejected",
            f"IF(nearest.far, '{UNDETERMINED}', nearest.lang) AS lang",
        )
    )
