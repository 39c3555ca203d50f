"""Validation and normalization of embedding vectors."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from siftmill.functions.columns import let_bind, case_when

EMBEDDING_DIM = 64


def vector_validation_error(vector: Column, dimension: int = EMBEDDING_DIM) -> Column:
    """Return the reason a vector is invalid for cosine similarity, or null if it is valid."""
    max_abs = F.greatest(F.array_max(vector), -F.array_min(vector))
    # array_contains returns null, not false, when the array contains a null.
    has_nan_or_null = F.coalesce(
        F.array_contains(vector, F.lit(float("nan")).cast("float")), F.lit(True)
    )
    return case_when(
        [
            (vector.isNull(), "missing"),
            (F.size(vector) != dimension, "wrong_dimension"),
            (has_nan_or_null | (max_abs == float("inf")), "not_finite"),
            (max_abs == 0, "zero"),
        ]
    )


def is_valid_vector(vector: Column, dimension: int = EMBEDDING_DIM) -> Column:
    return vector_validation_error(vector, dimension).isNull()


def l2_norm(vector: Column) -> Column:
    """Compute the Euclidean norm in double precision."""
    return F.sqrt(
        F.aggregate(
            vector.cast("array<double>"), F.lit(0.0), lambda acc, x: acc + x * x
        )
    )


def l2_normalize(vector: Column) -> Column:
    """Normalize a vector to unit length. Zero vectors are left unchanged."""

    def divide_by_norm(norm: Column) -> Column:
        return F.when(norm > 0, F.transform(vector, lambda x: x / norm)).otherwise(
            vector
        )

    return let_bind(l2_norm(vector), divide_by_norm).cast("array<float>")


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """Normalize each row of a matrix to unit length. Zero rows are left unchanged."""
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    return matrix / np.where(norms > 0, norms, 1)


def to_matrix(
    vectors: pa.Array | pa.ChunkedArray, dtype: type = np.float64
) -> np.ndarray:
    """Convert a non-empty Arrow column of equal-length lists to a NumPy matrix."""
    return np.asarray(pc.list_flatten(vectors), dtype=dtype).reshape(len(vectors), -1)


def to_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one list per row."""
    n_rows, n_cols = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(n_rows + 1, dtype=np.int32) * n_cols, matrix.ravel()
    )


def to_normalized_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty Arrow column of valid vectors to a float64 matrix with L2-normalized rows."""
    return normalize_rows(to_matrix(vectors))


def cosine_similarity(left_vector: Column, right_vector: Column) -> Column:
    """Compute the cosine similarity of two valid vectors in double precision."""

    def compute_similarity(left: pa.Array, right: pa.Array) -> pa.Array:
        return pa.array(
            np.einsum(
                "ij,ij->i", to_normalized_matrix(left), to_normalized_matrix(right)
            )
        )

    return F.arrow_udf(compute_similarity, "double")(left_vector, right_vector)


def sparse_dense_matmul(
    rows: np.ndarray,
    columns: np.ndarray,
    values: np.ndarray,
    dense: np.ndarray,
    n_rows: int,
) -> np.ndarray:
    """Multiply a sparse matrix with ``n_rows`` rows, given in coordinate (COO) format, by a dense matrix."""
    return np.stack(
        [np.bincount(rows, values * col[columns], n_rows) for col in dense.T],
        dtype=np.float64,
    ).T
