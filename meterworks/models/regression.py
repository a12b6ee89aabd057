"""Least absolute deviations regression, which is robust to label outliers from leaks and data entry errors."""

from collections.abc import Sequence
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_MIN_RESIDUAL = 0.05
_RIDGE_PENALTY = 1.0
_FIXED_POINT_SCALE = 1000


def _linear_combination(terms: Sequence[str], coefficients: np.ndarray) -> Column:
    return F.expr(
        " + ".join(
            f"{float(coefficient)!r}D * {term}"
            for coefficient, term in zip(coefficients, terms)
        )
    )


def fit_median_regression(
    df: DataFrame, feature_cols: Sequence[str], label_col: str, num_iterations: int = 4
) -> Column:
    """Fit the label's median as a linear function of the features and return the prediction expression.

    Uses iteratively reweighted least squares: each iteration is one aggregation, with rows weighted by the
    inverse of their previous absolute residual. The sums are integers, so the fit does not depend on
    partitioning, and a small ridge penalty yields zero coefficients on empty input.
    """
    terms = ["1", *feature_cols]
    gram_terms = [*terms, label_col]
    index_pairs = list(combinations_with_replacement(range(len(gram_terms)), 2))[:-1]
    sum_exprs = [
        F.expr(f"sum(bigint(rint(_weight * {gram_terms[i]} * {gram_terms[j]})))")
        for i, j in index_pairs
    ]
    coefficients = np.zeros(len(terms))
    for _ in range(num_iterations):
        abs_residual = F.greatest(
            F.abs(F.col(label_col) - _linear_combination(terms, coefficients)),
            F.lit(_MIN_RESIDUAL),
        )
        (totals,) = (
            df.withColumn("_weight", _FIXED_POINT_SCALE / abs_residual)
            .agg(*sum_exprs)
            .collect()
        )
        gram_matrix = np.zeros((len(gram_terms), len(gram_terms)))
        for (i, j), total in zip(index_pairs, totals):
            gram_matrix[i, j] = gram_matrix[j, i] = (total or 0) / _FIXED_POINT_SCALE
        coefficients = np.linalg.solve(
            gram_matrix[:-1, :-1] + _RIDGE_PENALTY * np.eye(len(terms)),
            gram_matrix[:-1, -1],
        )
    return _linear_combination(terms, coefficients)
