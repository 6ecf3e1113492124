"""Shared helpers for embedding operators: vector validation, matrix conversion and distances."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, exists, forall, lit

from wattloom.llm.frames import deduplicate_by_id


def prepare_embeddings(embeddings: DataFrame) -> DataFrame:
    """Deduplicate by ``vec_id`` and add ``is_usable``, true if ``embedding`` is non-null, non-zero and all finite."""
    deduplicated = deduplicate_by_id(
        embeddings.select(col("vec_id").cast("long"), "embedding"),
        "vec_id",
        "embedding",
    )
    is_finite = forall(
        "embedding", lambda component: F.abs(component.cast("double")) < float("inf")
    )
    is_nonzero = exists("embedding", lambda component: component != 0)
    return deduplicated.withColumn(
        "is_usable", coalesce(is_finite & is_nonzero, lit(False))
    )


def as_matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Convert vectors to the rows of a float64 matrix, zero-padding them to ``width``."""
    matrix = np.zeros((len(vectors), width))
    matrix[np.arange(width) < vectors.value_lengths().to_numpy()[:, None]] = (
        vectors.flatten().to_numpy()
    )
    return matrix


def to_list_array(matrix: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.reshape(-1)
    )


def squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute pairwise squared Euclidean distances between the rows of two matrices with one matrix product."""
    distances = left @ (-2 * right.T)
    distances += np.einsum("ij,ij->i", left, left)[:, None]
    distances += np.einsum("ij,ij->i", right, right)
    return np.maximum(distances, 0, out=distances)
