"""Batches of rows as numpy matrices, for the arithmetic done inside tasks."""

from itertools import pairwise, starmap
from typing import NamedTuple

import numpy as np
import pyarrow as pa

_ENTRIES_PER_BATCH = 16_000
_ENTRIES_PER_BAND = 4096


class SparseMatrix(NamedTuple):
    """The non-zero entries of a matrix. Like an ndarray, it has `@`, `**`, `T` and `shape`."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    @property
    def T(self) -> "SparseMatrix":
        return SparseMatrix(self.columns, self.rows, self.values, self.shape[::-1])

    def __pow__(self, exponent: int) -> "SparseMatrix":
        return self._replace(values=self.values**exponent)

    def __matmul__(self, dense: np.ndarray) -> np.ndarray:
        """The product, from as many entries at a time as fit the processor's cache.

        Entries that are ordered by row are summed as runs. That is faster, and as no row is cut
        in two, equal rows get equal results wherever they stand.
        """
        vectors = np.ascontiguousarray(dense.T)
        result = np.zeros((len(vectors), self.shape[0]))
        ordered = np.all(self.rows[:-1] <= self.rows[1:])
        cuts = np.arange(0, len(self.rows), _ENTRIES_PER_BATCH)
        if ordered:
            cuts = np.unique(np.searchsorted(self.rows, self.rows[cuts]))
        for part in starmap(slice, pairwise([*cuts, None])):
            rows = self.rows[part].astype(np.intp)
            columns = self.columns[part].astype(np.intp)
            values = self.values[part].astype(np.float64)
            runs = np.flatnonzero(np.diff(rows, prepend=-1)) if ordered else None
            for vector, sums in zip(vectors, result, strict=True):
                products = vector.take(columns, mode="wrap") * values
                if ordered:
                    sums[rows[runs]] = np.add.reduceat(products, runs)
                else:
                    sums += np.bincount(rows, products, len(sums))
        return result.T


def _build_bands(matrix: SparseMatrix) -> list[tuple]:
    """Rows of about equal length, with their columns and values padded into rectangles."""
    order = matrix.rows.argsort(kind="stable")
    lengths = np.bincount(matrix.rows, minlength=matrix.shape[0])
    starts = lengths.cumsum() - lengths
    # Rounding up to three leading bits leaves few widths and pads by a quarter at most.
    widths = lengths + -lengths % (1 << np.maximum(np.frexp(lengths)[1] - 3, 0))
    bands = []
    for width in np.unique(widths[widths > 0]):
        alike = np.flatnonzero(widths == width)
        places = np.arange(width)
        height = max(1, _ENTRIES_PER_BAND // width)
        for rows in np.split(alike, range(height, len(alike), height)):
            entries = order[
                starts[rows, None] + np.minimum(places, lengths[rows, None] - 1)
            ]
            values = matrix.values[entries] * (places < lengths[rows, None])
            bands.append(
                (rows.astype(matrix.rows.dtype), matrix.columns[entries], values)
            )
    return bands


class BandedMatrix(NamedTuple):
    """A sparse matrix laid out for many products, which serve all dense columns at once."""

    by_row: list[tuple]
    by_column: list[tuple]
    shape: tuple[int, int]

    @classmethod
    def of(cls, matrix: SparseMatrix) -> "BandedMatrix":
        return cls(_build_bands(matrix), _build_bands(matrix.T), matrix.shape)

    @property
    def T(self) -> "BandedMatrix":
        return BandedMatrix(self.by_column, self.by_row, self.shape[::-1])

    def __matmul__(self, dense: np.ndarray) -> np.ndarray:
        dense = np.ascontiguousarray(dense, np.float64)
        result = np.zeros((self.shape[0], dense.shape[1]))
        for rows, columns, values in self.by_row:
            result[rows] = (
                values[:, None].astype(np.float64) @ dense.take(columns, axis=0)
            )[:, 0]
        return result

    def to_sparse(self) -> SparseMatrix:
        """The non-zero entries, ordered by row."""
        parts = [
            (rows.repeat(columns.shape[1]), columns.ravel(), values.ravel())
            for rows, columns, values in self.by_row
        ] or [(np.zeros(0, int), np.zeros(0, int), np.zeros(0))]
        rows, columns, values = map(np.concatenate, zip(*parts, strict=True))
        kept = np.flatnonzero(values)
        kept = kept[rows[kept].argsort(kind="stable")]
        return SparseMatrix(rows[kept], columns[kept], values[kept], self.shape)


class SharedMatrix(NamedTuple):
    """A sparse matrix that several fits share, each with its own scale for every row and column.

    A product takes the columns of the first fit, then equally many of the second, and so on.
    """

    entries: SparseMatrix | BandedMatrix
    row_scales: np.ndarray
    column_scales: np.ndarray

    @property
    def T(self) -> "SharedMatrix":
        return SharedMatrix(self.entries.T, self.column_scales, self.row_scales)

    def __matmul__(self, dense: np.ndarray) -> np.ndarray:
        width = dense.shape[1] // self.row_scales.shape[1]
        product = self.entries @ (dense * self.column_scales.repeat(width, axis=1))
        return product * self.row_scales.repeat(width, axis=1)


Matrix = SparseMatrix | BandedMatrix | SharedMatrix | np.ndarray


def get_matrix_for_fit(matrix: Matrix, fit: int) -> SparseMatrix | np.ndarray:
    """A matrix as one of the fits that share it sees it."""
    if isinstance(matrix, BandedMatrix):
        return matrix.to_sparse()
    if not isinstance(matrix, SharedMatrix):
        return matrix
    rows, columns, values, shape = get_matrix_for_fit(matrix.entries, fit)
    values = values * matrix.row_scales[rows, fit] * matrix.column_scales[columns, fit]
    kept = np.flatnonzero(values)
    return SparseMatrix(rows[kept], columns[kept], values[kept], shape)


def dense_columns(matrix: SparseMatrix | np.ndarray, columns: np.ndarray) -> np.ndarray:
    """A dense copy of some columns."""
    if isinstance(matrix, np.ndarray):
        return matrix[:, columns].astype(np.float64)
    places = np.full(matrix.shape[1], -1)
    places[columns] = np.arange(len(columns))
    wanted = places[matrix.columns] >= 0
    dense = np.zeros((matrix.shape[0], len(columns)))
    dense[matrix.rows[wanted], places[matrix.columns[wanted]]] = matrix.values[wanted]
    return dense


def compact(matrix: Matrix) -> Matrix:
    """The matrix in single precision, and banded with narrow indexes if sparse, for a cache."""
    if isinstance(matrix, np.ndarray):
        return matrix.astype(np.float32)
    if isinstance(matrix, SharedMatrix):
        return SharedMatrix(*map(compact, matrix))
    rows, columns, values, shape = matrix
    index = np.min_scalar_type(max(shape))
    narrow = rows.astype(index), columns.astype(index), values.astype(np.float32)
    return BandedMatrix.of(SparseMatrix(*narrow, shape))


def matrix_view(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A non-empty Arrow column of equally long lists as a read-only matrix of its own type."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = (
            vectors.chunk(0) if vectors.num_chunks == 1 else vectors.combine_chunks()
        )
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A non-empty Arrow column of equally long lists as a matrix of doubles."""
    return matrix_view(vectors).astype(np.float64)


def to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """The rows of a matrix as an Arrow column of lists."""
    return to_ragged_list_array(
        pa.array(matrix.ravel()), np.full(len(matrix), matrix.shape[1])
    )


def to_ragged_list_array(values: pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Cut values into consecutive lists of the given lengths."""
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, values)


def log_softmax(scores: np.ndarray) -> np.ndarray:
    """The logarithms of each row's class probabilities."""
    shifted = scores - scores.max(axis=1, keepdims=True)
    return shifted - np.log(np.exp(shifted).sum(axis=1, keepdims=True))
