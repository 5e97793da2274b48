"""Embeddings as integer vectors, and exact arithmetic on them inside tasks."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LONG_MIN, LONG_MAX = -(2**63), 2**63 - 1


def to_fixed_point(embedding: str, steps: int) -> Column:
    """Every component ``x`` as ``floor(steps * x)``. Null if the vector is, or holds a null or non-finite component."""
    components = F.col(embedding).cast("array<double>")
    is_finite = F.forall(components, lambda x: F.abs(x) < math.inf)
    return F.when(is_finite, F.transform(components, lambda x: F.floor(steps * x)))


def drop_null_vectors(rows: DataFrame) -> DataFrame:
    """``vec_id``, ``label`` and ``vector`` of the rows whose vector is neither null nor holds a null."""
    vector = F.col("vector")
    typed = rows.select(
        F.col("vec_id").cast("long"),
        F.col("label").cast("long"),
        vector.cast("array<long>"),
    )
    return typed.filter(~F.exists(vector, lambda x: x.isNull()))


def max_safe_component(width: int) -> int:
    """The greatest magnitude at which all inner products and squared distances of such vectors fit 64 bits."""
    return math.isqrt(LONG_MAX // max(width, 1)) // 2


def to_padded_matrix(lists: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """A new matrix with one row for each of ``lists``, filled up with zeros."""
    lists = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    values = lists.flatten().to_numpy()
    if len(values) == len(lists) * width:
        return values.astype(np.int64).reshape(len(lists), width)
    matrix = np.zeros((len(lists), width), np.int64)
    matrix[np.arange(width) < lists.value_lengths().to_numpy()[:, None]] = values
    return matrix


def to_lists(matrix: np.ndarray) -> pa.Array:
    """One list for each row of ``matrix``."""
    rows, width = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(rows + 1, dtype=np.int32) * width, matrix.ravel()
    )


def to_clipped_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """``from_lists``, with components beyond ``component_limit`` held at it."""
    return to_padded_matrix(vectors, width).clip(
        -max_safe_component(width), max_safe_component(width)
    )


def inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """``left @ right.T`` for integer matrices, in the fastest type that holds every partial sum exactly."""
    largest = int(np.abs(left).sum(axis=1).max(initial=0)) * int(
        np.abs(right).max(initial=0)
    )
    exact = (
        np.float32 if largest < 2**24 else np.float64 if largest < 2**53 else np.int64
    )
    return (left.astype(exact) @ right.T.astype(exact)).astype(np.int64)
