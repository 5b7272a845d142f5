"""Helpers for processing Arrow vector columns as NumPy matrices on executors.

Spark copies an array element by element, but a binary value in one operation. Operators that
shuffle, store or reread vectors therefore *pack* them first: the raw values followed by a one-byte
NumPy dtype code. `to_matrix` accepts both array and packed columns.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

# Similarity scores are reported, compared and ranked at six decimal places.
SCORE_DECIMALS = 6
SCORE_STEP = 10.0**-SCORE_DECIMALS

ArrowColumn = pa.Array | pa.ChunkedArray


def pack_vector(vector: Column) -> Column:
    """Losslessly pack a column of equal-length vectors into binary values."""

    @arrow_udf("binary")
    def pack(vectors: pa.Array) -> pa.Array:
        return to_packed(_unpack_values(vectors))

    # Marked nondeterministic so that the optimizer never duplicates the UDF call into a filter.
    return pack.asNondeterministic()(vector)


def rowwise_cosine_similarity(left: Column, right: Column) -> Column:
    """Return the rounded cosine similarity of each row's vectors, or 0 if either is all zeros."""

    @arrow_udf("double")
    def score(lhs: pa.Array, rhs: pa.Array) -> pa.Array:
        return pa.array(
            round_scores(np.einsum("ij,ij->i", directions(lhs), directions(rhs)))
        )

    return score(left, right)


def to_matrix(vectors: ArrowColumn, kind: type = np.float64) -> np.ndarray:
    """Convert one or more equal-length vectors without nulls to a matrix of dtype `kind`."""
    return _unpack_values(vectors).astype(kind, copy=False)


def to_packed(matrix: np.ndarray) -> pa.Array:
    """Convert the matrix rows to packed vectors."""
    raw = np.ascontiguousarray(matrix).view(np.uint8)
    tagged = np.column_stack([raw, np.full(len(raw), ord(matrix.dtype.char), np.uint8)])
    row_type = pa.binary(tagged.shape[1])
    return pa.Array.from_buffers(row_type, len(raw), [None, pa.py_buffer(tagged)]).cast(
        pa.binary()
    )


def to_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert the matrix rows to an Arrow list array."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def squared_norms(matrix: np.ndarray) -> np.ndarray:
    """Return the squared L2 norm of each row."""
    return np.einsum("ij,ij->i", matrix, matrix)


def squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return pairwise squared Euclidean distances, with shape (len(left), len(right))."""
    squared_norm_sums = squared_norms(left)[:, None] + squared_norms(right)
    return np.maximum(squared_norm_sums - 2 * (left @ right.T), 0)


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize each row, avoiding overflow and underflow. All-zero rows are unchanged."""
    sq_norms = squared_norms(matrix)
    if not ((sq_norms > 1e-200) & (sq_norms < 1e200)).all():
        max_abs = np.abs(matrix).max(axis=1, keepdims=True)
        matrix = matrix / np.where(max_abs > 0, max_abs, 1)
        sq_norms = np.maximum(squared_norms(matrix), 1)
    return matrix / np.sqrt(sq_norms)[:, None]


def directions(vectors: ArrowColumn) -> np.ndarray:
    """Convert a vector column to L2-normalized rows, whose dot products are cosine similarities."""
    return normalize_rows(to_matrix(vectors))


def cosine_similarity_matrix(left: ArrowColumn, right: ArrowColumn) -> np.ndarray:
    """Return pairwise cosine similarities, with shape (len(left), len(right))."""
    if not len(left) or not len(right):
        return np.zeros((len(left), len(right)))
    return directions(left) @ directions(right).T


def round_scores(scores: np.ndarray) -> np.ndarray:
    """Round scores to six decimal places, with ties rounded away from zero as in SQL."""
    scale = 10.0**SCORE_DECIMALS
    return np.trunc(scores * scale + np.copysign(0.5, scores)) / scale + 0.0


def sum_by_label(matrix: np.ndarray, labels: np.ndarray, num_labels: int) -> np.ndarray:
    """Sum the rows grouped by label, for labels 0 to `num_labels` - 1."""
    width = matrix.shape[1]
    bins = labels[:, None].astype(np.int64) * width + np.arange(width)
    return np.bincount(bins.ravel(), matrix.ravel(), num_labels * width).reshape(
        num_labels, width
    )


def _unpack_values(vectors: ArrowColumn) -> np.ndarray:
    if isinstance(vectors, pa.ChunkedArray):
        vectors = (
            vectors.chunk(0) if vectors.num_chunks == 1 else vectors.combine_chunks()
        )
    if pa.types.is_list(vectors.type):
        return vectors.flatten().to_numpy().reshape(len(vectors), -1)
    first = vectors[0].as_py()
    fixed_size = vectors.cast(pa.binary(len(first)))
    raw = np.frombuffer(
        fixed_size.buffers()[1],
        np.uint8,
        len(fixed_size) * len(first),
        fixed_size.offset * len(first),
    )
    return np.ascontiguousarray(raw.reshape(len(fixed_size), -1)[:, :-1]).view(
        chr(first[-1])
    )
