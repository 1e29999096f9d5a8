"""Shared utilities for embedding operators."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payatlas.llm.frames import deterministic_uniform


def is_valid_vector(vector_col: str) -> Column:
    """Check that all components of a vector are finite and at least one is nonzero."""
    is_finite = F.forall(vector_col, lambda value: F.abs(value) < float("inf"))
    return F.coalesce(
        is_finite & F.exists(vector_col, lambda value: value != 0), F.lit(False)
    )


def hash_key(*columns: Column | str) -> Column:
    """Return a 128-bit hash of `columns` to shuffle in place of the full values."""
    return F.struct(*(F.xxhash64(F.lit(salt), *columns).alias(salt) for salt in "ab"))


def as_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Stack one or more equal-length vectors as the rows of a float64 matrix."""
    return (
        pc.list_flatten(vectors).to_numpy().astype(np.float64).reshape(len(vectors), -1)
    )


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize each row, rescaling first to avoid overflow or underflow when squaring."""
    scaled = matrix / np.abs(matrix).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def collect_sample(
    df: DataFrame, key_col: str, total_rows: int, sample_size: int
) -> pa.Table:
    """Collect up to `sample_size` rows, sampled by the hash of `key_col` regardless of partitioning."""
    candidates_df = df.filter(
        deterministic_uniform(key_col) < (1.1 * sample_size + 50) / total_rows
    )
    return (
        candidates_df.orderBy(deterministic_uniform(key_col), key_col)
        .limit(sample_size)
        .toArrow()
    )
