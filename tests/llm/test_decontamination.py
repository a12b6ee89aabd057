"""Tests for decontamination, using injected benchmark leaks and exact reference implementations."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from meterworks.llm.arrays import CsrMatrix
from meterworks.llm.decontamination import (
    DecontaminationSettings,
    find_contamination,
    lcs_length,
    filter_contaminated_documents,
)
from meterworks.llm.latent_space import randomized_svd
from tests.llm.corpus import (
    VOCABULARY,
    make_documents_df,
    apply_random_edits,
    make_edge_case_rows,
    collect_and_check_passthrough,
    prose,
)

token_sequences = st.lists(st.integers(0, 4), max_size=80)


def reference_lcs_length(pattern, text):
    row = [0] * (len(text) + 1)
    for pattern_token in pattern:
        previous_row, row = row, [0]
        for i, text_token in enumerate(text):
            row.append(
                previous_row[i] + 1
                if pattern_token == text_token
                else max(row[-1], previous_row[i + 1])
            )
    return row[-1]


def make_benchmark_df(spark, texts, answers=None):
    columns = {
        "item_id": range(len(texts)),
        "text": texts,
        "answer": answers or [None] * len(texts),
    }
    schema = pa.schema(
        {"item_id": pa.int64(), "text": pa.string(), "answer": pa.string()}
    )
    return spark.createDataFrame(pa.table(columns, schema)).repartition(2)


def collect_contaminated_pairs(result_df):
    return {
        (row.doc_id, leak.item_id) for row in result_df.collect() for leak in row.leaks
    }


@settings(deadline=None, database=None)
@given(token_sequences, token_sequences)
def test_bit_parallel_lcs_matches_dynamic_programming(pattern, text):
    assert lcs_length(pattern, text) == reference_lcs_length(pattern, text)


def test_randomized_svd_recovers_low_rank_matrix(spark):
    rng = np.random.default_rng(0)
    matrix = rng.normal(size=(200, 5)) @ rng.normal(size=(5, 40))

    def to_csr_matrix(batch):
        block = matrix[batch["id"].to_numpy()]
        return CsrMatrix(
            np.arange(len(block) + 1) * 40,
            np.tile(np.arange(40), len(block)),
            block.ravel(),
        )

    singular_values, basis = randomized_svd(
        spark.range(200, numPartitions=3), to_csr_matrix, width=40, rank=8
    )
    np.testing.assert_allclose(
        singular_values, np.linalg.svd(matrix, compute_uv=False)[:5]
    )
    np.testing.assert_allclose(matrix @ basis @ basis.T, matrix, atol=1e-9)


@pytest.mark.parametrize("shard_words", [50_000, 4_000])
def test_recall_against_brute_force_lcs(spark, shard_words):
    rng = random.Random(1)
    items = [prose(rng, rng.randint(15, 60)) for _ in range(300)]
    leaked_items = [
        apply_random_edits(rng, item, rng.randint(0, len(item.split()) // 4))
        for item in items[:100]
    ]
    texts = [
        f"{prose(rng, rng.randint(0, 25))} {leak.upper()}, {prose(rng, 5)}"
        for leak in leaked_items
    ]
    texts += [
        f"{prose(rng, 40)} {' '.join(item.split()[:5])}" for item in items[100:200]
    ]
    doc_tokens = [text.lower().replace(",", "").split() for text in texts]
    expected = {
        (doc_id, item_id)
        for item_id, item in enumerate(map(str.split, items))
        for doc_id in range(len(texts))
        if lcs_length(item, doc_tokens[doc_id]) >= 0.7 * len(item)
    }
    docs_df = make_documents_df(spark, enumerate(texts))
    benchmark_df = make_benchmark_df(spark, items)
    actual = collect_contaminated_pairs(
        find_contamination(
            docs_df,
            benchmark_df,
            settings=DecontaminationSettings(shard_words=shard_words),
        )
    )
    assert len(actual & expected) >= 0.98 * len(expected) >= 98
    assert all(doc_id == item_id for doc_id, item_id in actual)


def test_loose_paraphrase_is_flagged_only_with_answer(spark):
    question = VOCABULARY[500:520]
    replacements = VOCABULARY[700:720]
    paraphrase = " ".join(
        word if i % 5 < 3 else replacements[i] for i, word in enumerate(question)
    )
    background_rows = [
        (doc_id, prose(random.Random(doc_id), 100)) for doc_id in range(3, 200)
    ]
    docs_df = make_documents_df(
        spark,
        [
            (1, f"{paraphrase}? Forty-two."),
            (2, f"{paraphrase}? Nobody knows."),
            *background_rows,
        ],
    )
    benchmark_df = make_benchmark_df(spark, [" ".join(question)], ["forty two"])
    assert collect_contaminated_pairs(
        find_contamination(docs_df, benchmark_df, "answer")
    ) == {(1, 0)}


@pytest.mark.parametrize("window_words", [32, 20])
def test_flags_13_gram_but_not_12_gram_overlap_at_any_offset(spark, window_words):
    rng = random.Random(3)
    items = [VOCABULARY[500:540], VOCABULARY[600:665], VOCABULARY[700:841]]
    ngrams = [
        (item_id, item[start : start + length])
        for item_id, item in enumerate(items)
        for length in (12, 13)
        for start in range(len(item) - length + 1)
    ]

    def generate_padding():
        return [f"w{rng.getrandbits(40)}" for _ in range(rng.choice([0, 7, 40]))]

    docs_df = make_documents_df(
        spark,
        enumerate(
            " ".join(generate_padding() + ngram + generate_padding())
            for _, ngram in ngrams
        ),
    )
    benchmark_df = make_benchmark_df(spark, list(map(" ".join, items)))
    actual = collect_contaminated_pairs(
        find_contamination(
            docs_df,
            benchmark_df,
            settings=DecontaminationSettings(window_words=window_words),
        )
    )
    assert actual == {
        (doc_id, item_id)
        for doc_id, (item_id, ngram) in enumerate(ngrams)
        if len(ngram) == 13
    }


def test_detects_edited_excerpt_from_middle_of_long_item(spark):
    item = VOCABULARY[500:628]
    excerpt = " ".join(word if i % 8 else "ba" for i, word in enumerate(item[32:96]))
    background_rows = [
        (doc_id, prose(random.Random(doc_id), 100)) for doc_id in range(2, 200)
    ]
    result_df = find_contamination(
        make_documents_df(spark, [(1, excerpt), *background_rows]),
        make_benchmark_df(spark, [" ".join(item)]),
    )
    assert collect_contaminated_pairs(result_df) == {(1, 0)}


@pytest.mark.usefixtures("as_if_large")
def test_filter_drops_long_document_ending_in_excerpt_and_keeps_edge_cases(spark):
    rng = random.Random(2)
    item = prose(rng, 600)
    contaminated_text = f"{prose(rng, 50_000)} {' '.join(item.split()[200:330])}"
    benchmark_df = make_benchmark_df(spark, [item, item, None, "", "ba ke"])
    filtered_df = filter_contaminated_documents(
        make_documents_df(
            spark,
            [(None, contaminated_text), (1, contaminated_text), *make_edge_case_rows()],
        ),
        benchmark_df,
    )
    assert Counter(collect_and_check_passthrough(filtered_df)) == Counter(
        make_edge_case_rows()
    )


def test_empty_benchmark_flags_no_documents(spark):
    result_df = find_contamination(
        make_documents_df(spark, [(1, "ba"), (1, "ba")]), make_benchmark_df(spark, [])
    )
    assert list(map(tuple, result_df.collect())) == [(1, False, [])] * 2
