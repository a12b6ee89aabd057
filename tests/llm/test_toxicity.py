"""Tests for maximal segments against a brute-force reference, and for the toxicity model on held-out texts."""

import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from meterworks.llm.toxicity import (
    ToxicitySettings,
    fit_toxicity_model,
    find_maximal_segments,
    score_toxicity,
    filter_toxic_documents,
)
from tests.llm.corpus import (
    make_documents_df,
    make_labels_df,
    make_edge_case_rows,
    collect_and_check_passthrough,
    prose,
)

# Made-up placeholder words used instead of real insults.
INSULTS = ["grok", "snarfü", "blatherskite", "zug"]


def brute_force_max_segments(scores, offset=0):
    """Find the shortest segment with the highest positive sum, then recurse on both sides of it."""
    spans = [
        (start, end)
        for start in range(len(scores))
        for end in range(start + 1, len(scores) + 1)
    ]
    start, end = max(
        spans,
        key=lambda span: (sum(scores[slice(*span)]), span[0] - span[1]),
        default=(0, 0),
    )
    if (total := sum(scores[start:end])) <= 0:
        return []
    best = (offset + start, offset + end, total)
    return [
        *brute_force_max_segments(scores[:start], offset),
        best,
        *brute_force_max_segments(scores[end:], offset + end),
    ]


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(st.integers(-5, 5), max_size=25))
def test_maximal_segments_match_brute_force(scores):
    assert find_maximal_segments(np.array(scores, float)) == brute_force_max_segments(
        scores
    )


def insulting(rng, words):
    tokens = prose(rng, words).split()
    for _ in range(3):
        tokens.insert(rng.randrange(words), rng.choice(INSULTS))
    return " ".join(tokens)


def labelled_texts(seed):
    rng = random.Random(seed)
    return [
        (doc_id, (insulting if doc_id % 5 == 0 else prose)(rng, rng.randint(20, 300)))
        for doc_id in range(400)
    ]


@pytest.fixture(scope="module")
def model(spark):
    duplicates = [
        (doc_id, f"{INSULTS[0]} innocent bystander {prose(random.Random(0), 80)}")
        for doc_id in range(1000, 1100)
    ]
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(400)] + [
        (doc_id, 1) for doc_id, _ in duplicates
    ]
    labels += [(None, 1), (1, None), (2, 0), (2, 1), (9000, 0), (9001, 0), (9007, 0)]
    return fit_toxicity_model(
        make_documents_df(
            spark, labelled_texts(1) + duplicates + make_edge_case_rows()
        ),
        make_labels_df(spark, labels),
    )


def test_classifies_held_out_texts(spark, model):
    scored_rows = score_toxicity(
        make_documents_df(spark, labelled_texts(2)), model
    ).collect()
    assert (
        np.mean([(row.score >= 0.5) == (row.doc_id % 5 == 0) for row in scored_rows])
        >= 0.99
    )


def test_locates_every_toxic_passage_in_long_text(spark, model):
    filler = " ba Ké, lo —" * 3000
    passages = ["GROK ba snarfü", "Zug, zug blatherskite"]
    text = f"{filler} {passages[0]}!{filler} {passages[1]}.{filler}"
    (row,) = score_toxicity(make_documents_df(spark, [(1, text)]), model).collect()
    assert row.score > 0.5
    assert [text[passage.start : passage.end] for passage in row.passages] == passages


def test_filter_keeps_benign_words_from_duplicated_toxic_text_and_edge_case_rows(
    spark, model
):
    clean_rows = [(1, "innocent ba ke bystander"), *make_edge_case_rows()]
    filtered_df = filter_toxic_documents(
        make_documents_df(spark, [*clean_rows, (None, "grok ba zug")]), model
    )
    assert Counter(collect_and_check_passthrough(filtered_df)) == Counter(clean_rows)


def test_detects_unseen_insult_variants_by_stem(spark, model):
    text = "ba ke blathering lo blathers ni"
    (row,) = score_toxicity(make_documents_df(spark, [(1, text)]), model).collect()
    assert row.score > 0.5
    assert [text[passage.start : passage.end] for passage in row.passages] == [
        "blathering lo blathers"
    ]


def test_selected_noise_floor_separates_topic_words_from_insults(spark):
    rng = random.Random(3)
    topic_prefixes = {
        doc_id: "football " * 5 if doc_id % 5 == 0 or doc_id % 7 == 0 else ""
        for doc_id in range(400)
    }
    docs_df = make_documents_df(
        spark,
        [(doc_id, topic_prefixes[doc_id] + text) for doc_id, text in labelled_texts(3)],
    )
    labels_df = make_labels_df(
        spark, [(doc_id, int(doc_id % 5 == 0)) for doc_id in topic_prefixes]
    )
    model = fit_toxicity_model(
        docs_df, labels_df, ToxicitySettings(noise_floors=(1.2, 3.0, 9.0))
    )
    benign_row = (1, "football " * 30 + prose(rng, 20))
    toxic_row = (2, insulting(rng, 50))
    assert collect_and_check_passthrough(
        filter_toxic_documents(make_documents_df(spark, [benign_row, toxic_row]), model)
    ) == [benign_row]


def test_scores_are_uniformly_low_without_labels(spark):
    docs_df = make_documents_df(spark, [(1, "grok zug"), (2, None)])
    model = fit_toxicity_model(
        docs_df, make_labels_df(spark, []), ToxicitySettings(max_training_rows=1)
    )
    ((score,),) = score_toxicity(docs_df, model).select("score").distinct().collect()
    assert 0 < score < 0.1
