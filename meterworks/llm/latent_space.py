"""Randomized SVD of a sparse matrix whose rows are distributed across Spark partitions (Halko et al., 2011)."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from meterworks.llm.arrays import CsrMatrix
from meterworks.llm.frames import sum_over_partitions

_OVERSAMPLING = 10


def randomized_svd(
    rows: DataFrame,
    batch_to_matrix: Callable[[pa.RecordBatch], CsrMatrix],
    width: int,
    rank: int,
    power_iterations: int = 1,
) -> tuple[np.ndarray, np.ndarray]:
    """Return up to ``rank`` of the largest nonzero singular values, and their right singular vectors as columns.

    ``batch_to_matrix`` converts a batch into rows of the matrix A. Starting from a random basis, each power
    iteration multiplies the basis by A'A, summed across partitions. A final pass computes the Gram matrix of A in
    that basis. A itself is never collected to the driver.
    """
    basis = np.random.default_rng(0).standard_normal(
        (width, min(width, rank + _OVERSAMPLING))
    )

    def accumulate_range(total: np.ndarray, batch: pa.RecordBatch) -> None:
        matrix = batch_to_matrix(batch)
        total += matrix.transposed(width).times(matrix.times(basis))

    def accumulate_gram(total: np.ndarray, batch: pa.RecordBatch) -> None:
        projected = batch_to_matrix(batch).times(basis)
        total += projected.T @ projected

    for _ in range(power_iterations):
        basis, _ = np.linalg.qr(
            sum_over_partitions(rows, basis.shape, accumulate_range)
        )
    eigenvalues, eigenvectors = np.linalg.eigh(
        sum_over_partitions(rows, (basis.shape[1],) * 2, accumulate_gram)
    )
    top_indices = np.flatnonzero(eigenvalues > 1e-9 * eigenvalues.max())[::-1][:rank]
    return np.sqrt(eigenvalues[top_indices]), basis @ eigenvectors[:, top_indices]
