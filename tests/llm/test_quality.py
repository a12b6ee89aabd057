"""Tests for the quality classifier on held-out texts, and for its components against hand-computed values."""

import random

import numpy as np
import pytest

from meterworks.llm.quality import (
    STATISTIC_NAMES,
    compute_document_statistics,
    fit_quality_model,
    fit_isotonic_regression,
    score_quality,
)
from tests.llm.corpus import (
    make_documents_df,
    make_labels_df,
    make_edge_case_rows,
    prose,
)


def test_computes_statistics_for_short_and_null_text(spark):
    statistics_by_doc = dict(
        compute_document_statistics(
            make_documents_df(spark, [(1, "Ab ab ab ab\n12 éé#!"), (2, None)])
        ).collect()
    )
    ratios = [5 / 6, 3 / 6, 4 / 6, 1 / 4, 1 / 19, 2 / 19, 0, 1 / 19, 1 / 19, 1 / 19]
    assert statistics_by_doc[1] == pytest.approx(
        [np.log(7), np.log1p(16 / 6), *np.sqrt(ratios)]
    )
    assert statistics_by_doc[2] == [0] * len(STATISTIC_NAMES)


def test_isotonic_regression_pools_adjacent_violators():
    knots, rates = fit_isotonic_regression(
        np.arange(4.0), np.array([0, 3, 0, 2]), np.array([2, 3, 1, 2])
    )
    assert (knots.tolist(), rates.tolist()) == ([0, 1.25, 3], [0, 0.75, 1])


def test_learns_nonlinear_decision_boundary_and_scores_edge_case_rows(spark):
    rng = random.Random(1)
    # Deliberately low-quality texts: too short, too long, all uppercase and repetitive.
    bad_text_generators = [
        lambda: prose(rng, 8),
        lambda: prose(rng, 1500),
        lambda: prose(rng, 100).upper(),
        lambda: "ba ke " * 50,
    ]
    rows = [
        (
            doc_id,
            (
                prose(rng, rng.randint(70, 150))
                if doc_id % 2
                else rng.choice(bad_text_generators)()
            ),
        )
        for doc_id in range(600)
    ]
    labels = [(doc_id, doc_id % 2) for doc_id in range(400)] + [
        (None, 1),
        (1, None),
        (3, 0),
        (9000, 0),
    ]
    statistics_df = compute_document_statistics(
        make_documents_df(spark, rows + make_edge_case_rows())
    )
    scored_rows = score_quality(
        statistics_df, fit_quality_model(statistics_df, make_labels_df(spark, labels))
    ).collect()
    assert len(scored_rows) == len(rows + make_edge_case_rows())
    assert all(0 <= score <= 1 for _, score in scored_rows)
    assert (
        np.mean(
            [
                (score >= 0.5) == doc_id % 2
                for doc_id, score in scored_rows
                if doc_id in range(400, 600)
            ]
        )
        >= 0.98
    )


def test_scores_are_neutral_without_labels(spark):
    statistics_df = compute_document_statistics(
        make_documents_df(spark, [(1, "ba"), (2, "")])
    )
    assert dict(
        score_quality(
            statistics_df, fit_quality_model(statistics_df, make_labels_df(spark, []))
        ).collect()
    ) == {1: 0.5, 2: 0.5}
