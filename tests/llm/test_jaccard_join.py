"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import pytest

from meterworks.llm import frames
from meterworks.llm.jaccard_join import (
    SimilaritySettings,
    find_similar_components,
    remove_near_duplicates,
)
from tests.compare import collect_sorted_rows
from tests.llm.corpus import (
    VOCABULARY,
    make_documents_df,
    apply_random_edits,
    make_edge_case_rows,
    collect_and_check_passthrough,
    prose,
)


def build_shingle_sets(texts, width):
    doc_tokens = [(text or "").split() for text in texts]
    return [
        {
            tuple(tokens[i : i + width])
            for i in range(max(len(tokens) - width + 1, bool(tokens)))
        }
        for tokens in doc_tokens
    ]


def find_similar_pairs(shingle_sets, threshold):
    pairs = combinations(enumerate(shingle_sets), 2)
    return [
        (a, b)
        for (a, set_a), (b, set_b) in pairs
        if set_a and len(set_a & set_b) >= threshold * len(set_a | set_b)
    ]


def brute_force_clusters(texts, width, threshold):
    shingle_sets = build_shingle_sets(texts, width)
    labels = list(range(len(shingle_sets)))
    for a, b in find_similar_pairs(shingle_sets, threshold):
        low, high = sorted((labels[a], labels[b]))
        labels = [low if label == high else label for label in labels]
    return [
        (doc_id, len(shingle_sets[doc_id]), label, labels.count(label))
        for doc_id, label in enumerate(labels)
    ]


def generate_near_duplicates(rng):
    """Generate tight and loose clusters, a chain of successive edits, and texts dominated by a shared passage."""
    originals = [prose(rng, rng.choice([1, 4, 25, 60, 150])) for _ in range(30)]
    texts = [
        apply_random_edits(rng, rng.choice(originals), rng.randint(0, 3))
        for _ in range(150)
    ]
    large_cluster_text = prose(rng, 140)
    shared_passage = prose(rng, 90)
    texts += [
        apply_random_edits(rng, large_cluster_text, rng.randint(1, 5))
        for _ in range(120)
    ]
    texts += [
        f"{shared_passage} {prose(rng, rng.randint(1, 25))}" for _ in range(40)
    ] + ["", prose(rng, 120)]
    for _ in range(40):
        texts.append(apply_random_edits(rng, texts[-1], 2))
    return rng.sample(texts, len(texts))


@pytest.mark.parametrize(("width", "threshold"), [(3, "0.9"), (5, "0.8"), (1, "0.7")])
def test_connected_components_match_brute_force(spark, monkeypatch, width, threshold):
    # Sample half the corpus so that the largest cluster's shingles are treated as hot keys.
    monkeypatch.setattr(frames, "_SKEW_SAMPLE", 0.5)
    texts = generate_near_duplicates(random.Random(width))
    settings = SimilaritySettings(width, float(threshold), block_shingles=2000)
    result_df = find_similar_components(
        make_documents_df(spark, enumerate(texts)), settings
    )
    assert collect_sorted_rows(result_df) == brute_force_clusters(
        texts, width, Fraction(threshold)
    )


def test_link_counts_match_brute_force(spark):
    rows = [
        *enumerate(generate_near_duplicates(random.Random(4))),
        *make_edge_case_rows(),
    ]
    edges = find_similar_pairs(
        build_shingle_sets([text for _, text in rows], 3), Fraction("0.85")
    )
    degrees = Counter(node for edge in edges for node in edge)
    result_df = find_similar_components(
        make_documents_df(spark, rows),
        SimilaritySettings(3, 0.85, block_shingles=2000),
        count_links=True,
    )
    expected = Counter((doc_id, degrees[i]) for i, (doc_id, _) in enumerate(rows))
    assert Counter(collect_sorted_rows(result_df, "doc_id", "n_links")) == expected


def test_threshold_is_inclusive_and_edge_cases_get_own_components(spark):
    texts = [
        " ".join(VOCABULARY[start:end])
        for start, end in ((0, 102), (0, 92), (200, 302), (200, 291))
    ]
    rows = [
        *enumerate(texts),
        (4, "É b"),
        (5, "é B"),
        (6, "é\tb"),
        *make_edge_case_rows(),
    ]
    actual = collect_sorted_rows(
        find_similar_components(
            make_documents_df(spark, rows), SimilaritySettings(3, 0.9)
        ),
        "doc_id",
        "component_id",
    )
    assert Counter(actual) == Counter(
        (doc_id, {1: 0, 6: 5}.get(doc_id, doc_id)) for doc_id, _ in rows
    )


@pytest.mark.usefixtures("as_if_large")
def test_deduplication_keeps_one_row_per_component(spark):
    text = prose(random.Random(1), 200)
    rows = [
        (None, text),
        (7, f"{text} ba"),
        (3, f"{text} ke"),
        (3, ""),
        (3, ""),
        *make_edge_case_rows(),
    ]
    actual = collect_and_check_passthrough(
        remove_near_duplicates(make_documents_df(spark, rows))
    )
    assert Counter(actual) == Counter(
        [(3, f"{text} ke"), (3, ""), (3, ""), *set(make_edge_case_rows())]
    )
