"""Conversions between Arrow batches and NumPy matrices, for code that runs on executors."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def columns_to_matrix(
    batch: pa.RecordBatch | pa.Table, columns: Sequence[str]
) -> np.ndarray:
    """Stack numeric columns into a float64 matrix, converting nulls to NaN."""
    matrix = np.empty((batch.num_rows, len(columns)))
    for index, name in enumerate(columns):
        matrix[:, index] = batch[name].to_numpy(zero_copy_only=False)
    return matrix


def list_column_to_matrix(column: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert a list column with `width` numbers per row to a matrix."""
    return (
        pc.list_flatten(column)
        .to_numpy(zero_copy_only=False)
        .reshape(len(column), width)
    )


def matrix_to_list_column(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to a list column with one list per row."""
    n_rows, width = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(n_rows + 1, dtype=np.int32) * width, matrix.ravel()
    )
