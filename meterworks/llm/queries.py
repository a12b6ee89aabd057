"""Predefined corpus queries over a directory of ``documents``, ``labels`` and ``benchmark`` Parquet tables."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterworks.llm.decontamination import find_contamination
from meterworks.llm.frames import select_first_by_name
from meterworks.llm.jaccard_join import SimilaritySettings, find_similar_components
from meterworks.llm.language import fit_language_model, identify_languages
from meterworks.llm.license_templates import FAMILY_NAMES
from meterworks.llm.licenses import scan_licenses
from meterworks.llm.line_dedup import remove_duplicate_lines
from meterworks.llm.packing import pack_documents
from meterworks.llm.personal_data import SEED_PATTERNS, find_personal_data
from meterworks.llm.quality import (
    compute_document_statistics,
    fit_quality_model,
    score_quality,
)
from meterworks.llm.tokens import Vocabulary
from meterworks.llm.toxicity import fit_toxicity_model, score_toxicity


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def read_labels(spark: SparkSession, data_dir: str, label_col: str) -> DataFrame:
    """Read ``doc_id`` and ``label_col`` from the labels table, renaming the latter to ``label``."""
    return select_first_by_name(
        read_table(spark, data_dir, "labels"), "doc_id", label_col
    ).toDF("doc_id", "label")


def load_word_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Load the lowercase word BPE from ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``), with end-of-document id 1."""
    directory = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return Vocabulary.from_file(
        os.path.join(directory, "word_bpe_49k.json"), end_id=1, by_word=True
    )


def _in_fold(num_folds: int, fold: int) -> Column:
    """Check whether the CRC-32 of ``doc_id`` as a string, modulo ``num_folds``, is ``fold``. False for null ids."""
    return (
        (F.crc32(F.col("doc_id").cast("string")) % num_folds)
        .eqNullSafe(fold)
        .alias("held_out")
    )


def _predicted_label() -> Column:
    return (F.col("score") >= 0.5).cast("int").alias("predicted")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document quotes or paraphrases benchmark items, and which ones."""
    return find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licence labels. The base columns cover only name matches for the three main families."""
    return (
        scan_licenses(read_table(spark, data_dir, "documents"))
        .withColumn(
            "base",
            F.filter("matches", lambda match: match.template < len(FAMILY_NAMES)),
        )
        .selectExpr(
            "doc_id",
            "n_words",
            "CAST(size(base) AS LONG) AS n_base",
            "array_min(base.first_word) AS first_word",
            "array_max(base.first_word) AS last_word",
            "concat_ws(',', sort_array(array_distinct(base.label))) AS base_labels",
            "concat_ws(',', labels) AS labels",
            "score",
        )
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's connected component and degree, linking texts with 3-word shingle Jaccard >= 0.9."""
    docs = read_table(spark, data_dir, "documents")
    return find_similar_components(
        docs, SimilaritySettings(words=3, threshold=0.9), count_links=True
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with duplicates of earlier corpus lines removed, plus those lines' numbers."""
    return remove_duplicate_lines(read_table(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and toxic passages. A fifth of the labels is held out."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(5, 0)
    model = fit_toxicity_model(
        docs, read_labels(spark, data_dir, "toxic").filter(~held_out)
    )
    return score_toxicity(docs, model).select(
        "doc_id", held_out, "score", _predicted_label(), "passages"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being good quality. A third of the labels is held out."""
    statistics = compute_document_statistics(read_table(spark, data_dir, "documents"))
    held_out = _in_fold(3, 1)
    model = fit_quality_model(
        statistics, read_labels(spark, data_dir, "quality").filter(~held_out)
    )
    return score_quality(statistics, model).select(
        "doc_id", held_out, "score", _predicted_label()
    )


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 2,048-token sequences and return the position of each document chunk."""
    return pack_documents(
        read_table(spark, data_dir, "documents"),
        load_word_vocabulary(tokenizer_dir),
        with_ids=False,
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's rule match counts by kind, a digest of those matches, and all spans as ``kind:start:end``."""

    def format_spans(spans_col: str) -> Column:
        spans_by_kind = F.concat(
            *(
                F.expr(f"filter({spans_col}, span -> span.kind = '{kind}')")
                for kind in SEED_PATTERNS
            )
        )
        return F.concat_ws(
            ",",
            F.transform(
                spans_by_kind,
                lambda span: F.concat_ws(":", span.kind, span.start, span.end),
            ),
        )

    count_exprs = (
        f"CAST(size(filter(base, span -> span.kind = '{kind}')) AS LONG) AS n_{kind}"
        for kind in SEED_PATTERNS
    )
    spans_df = find_personal_data(read_table(spark, data_dir, "documents"))
    return spans_df.withColumn(
        "base", F.filter("spans", lambda span: span.by_rule)
    ).select(
        "doc_id",
        *map(F.expr, count_exprs),
        F.sha2(format_spans("base"), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's nearest language and whether it is rejected as too distant. A fifth of the documents is held out."""
    docs = select_first_by_name(
        read_table(spark, data_dir, "documents"), "doc_id", "text", "lang"
    )
    held_out = _in_fold(5, 0)
    predictions = identify_languages(docs, fit_language_model(docs.filter(~held_out)))
    return predictions.select(
        "doc_id",
        held_out,
        F.col("nearest_lang").alias("lang_pred"),
        "score",
        "rejected",
    )
