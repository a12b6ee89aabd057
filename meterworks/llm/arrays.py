"""NumPy helpers for ragged and sparse data inside a task."""

from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where runs of these sizes start when laid end to end, and where the last one ends."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def offsets_to_segment_ids(bounds: np.ndarray) -> np.ndarray:
    """The run that each element belongs to."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """The ranges ``start .. start + size``, concatenated."""
    bounds = sizes_to_offsets(sizes)
    return np.repeat(starts - bounds[:-1], sizes) + np.arange(bounds[-1])


def reduce_segments(
    operation: np.ufunc,
    values: np.ndarray,
    bounds: np.ndarray,
    dtype: type | None = None,
) -> np.ndarray:
    """Reduce each run of values; an empty run gives 0."""
    result = np.zeros(len(bounds) - 1, dtype or values.dtype)
    filled = bounds[1:] > bounds[:-1]
    result[filled] = operation.reduceat(
        values[: bounds[-1]], bounds[:-1][filled], dtype=result.dtype
    )
    return result


def count_unique(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values in ascending order, and how often each occurs."""
    return np.unique(values, return_counts=True)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one (the SplitMix64 finaliser)."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def to_list_array(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), names=list(fields))


class CsrMatrix(NamedTuple):
    """A matrix in compressed sparse row form."""

    bounds: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    @classmethod
    def counting(
        cls, rows: np.ndarray, columns: np.ndarray, height: int, column_bits: int
    ) -> Self:
        """The matrix that counts how often each (row, column) is listed."""
        kind = np.uint32 if height << column_bits < 2**32 else np.uint64
        cells, counts = count_unique(
            rows.astype(kind, copy=False) << column_bits
            | columns.astype(kind, copy=False)
        )
        bounds = np.searchsorted(
            cells, np.arange(height + 1, dtype=kind) << column_bits
        )
        return cls(
            bounds,
            (cells & (2**column_bits - 1)).astype(np.intp),
            counts.astype(np.float32),
        )

    def tf_idf(self, idf: np.ndarray) -> Self:
        """Counts as TF-IDF rows of length 1, with logarithmic term frequency."""
        weights = (1 + np.log(self.values)) * idf[self.columns]
        norms = np.sqrt(reduce_segments(np.add, weights * weights, self.bounds))
        return self._replace(values=weights / np.repeat(norms, np.diff(self.bounds)))

    def renumbered(self, new_columns: np.ndarray) -> Self:
        """The same rows with each column moved to its new number; those numbered -1 are left out."""
        columns = new_columns[self.columns]
        kept = np.flatnonzero(columns >= 0)
        return type(self)(
            np.searchsorted(kept, self.bounds), columns[kept], self.values[kept]
        )

    def transposed(self, width: int) -> Self:
        order = np.argsort(self.columns, kind="stable")
        bounds = sizes_to_offsets(np.bincount(self.columns, minlength=width))
        return type(self)(
            bounds, offsets_to_segment_ids(self.bounds)[order], self.values[order]
        )

    def times(self, dense: np.ndarray) -> np.ndarray:
        """The product with a dense matrix. Rows with equally many entries are multiplied as one stack."""
        sizes = np.diff(self.bounds)
        product = np.zeros((len(sizes), dense.shape[1]), dense.dtype)
        for size in np.unique(sizes[sizes > 0]):
            rows = np.flatnonzero(sizes == size)
            entries = self.bounds[rows, None] + np.arange(size)
            product[rows] = (
                self.values[entries][:, None, :]
                @ dense.take(self.columns[entries], axis=0)
            )[:, 0]
        return product


def smoothed_idf(containing: np.ndarray, total: float) -> np.ndarray:
    """Smoothed IDF weights, all above 0."""
    return np.log((total + 1) / (containing + 0.5)).clip(min=1e-3).astype(np.float32)
