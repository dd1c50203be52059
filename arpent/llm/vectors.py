"""Utilities for validating embeddings and converting them between Spark and NumPy."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, exists, forall, lit

# Maximum difference between a fast matrix product and ``inner_products``, relative to the product of the norms.
INNER_PRODUCT_TOLERANCE = 1e-12


def is_valid_vector(vector_col: str = "embedding") -> Column:
    """Return a column that is false for null, empty or zero vectors and those with a null or non-finite component."""
    all_finite = forall(
        vector_col, lambda value: coalesce(F.abs(value) < float("inf"), lit(False))
    )
    return coalesce(
        all_finite & exists(vector_col, lambda value: value != 0), lit(False)
    )


def to_matrix(vectors: pa.Array, dtype: type = np.float64) -> np.ndarray:
    """Convert a non-empty array of equal-length lists to a matrix with one row per list."""
    return (
        vectors.flatten().to_numpy().reshape(len(vectors), -1).astype(dtype, copy=False)
    )


def to_list_array(matrix: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1], matrix.ravel()
    )


def batch_by_dimension(
    batches: Iterator[pa.RecordBatch], max_rows: int = 1024
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield batches of at most ``max_rows`` rows with the same ``embedding`` dimension, each with its matrix."""
    for batch in batches:
        lengths = pc.list_value_length(batch["embedding"])
        for length in lengths.unique():
            group = batch.filter(pc.equal(lengths, length))
            for start in range(0, len(group), max_rows):
                chunk = group.slice(start, max_rows)
                yield chunk, to_matrix(chunk["embedding"])


def rescale_rows(matrix: np.ndarray) -> np.ndarray:
    """Scale each row by a power of two, preserving angles while preventing overflow or underflow when squaring."""
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(1, keepdims=True))[1])


def inner_products(
    left: np.ndarray, right: np.ndarray, left_idx: np.ndarray, right_idx: np.ndarray
) -> np.ndarray:
    """Return the row-wise inner products of ``left[left_idx]`` and ``right[right_idx]``.

    Components are summed in order so that results are identical across tasks.
    """
    products = np.zeros(len(left_idx))
    chunk_size = max(1, (1 << 18) // left.shape[1])
    for start in range(0, len(left_idx), chunk_size):
        chunk = slice(start, start + chunk_size)
        products[chunk] = np.cumsum(
            left[left_idx[chunk]] * right[right_idx[chunk]], axis=1
        )[:, -1]
    return products
