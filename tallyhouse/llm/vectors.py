"""Helpers for validating and quantising embedding columns and converting them to matrices within a task."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.llm.blocks import flatten_list_array


def is_finite(vector: Column | str) -> Column:
    """Return whether the vector is non-null and has no null, infinite or NaN elements."""
    return F.coalesce(
        F.forall(vector, lambda x: F.abs(x.cast("double")) < float("inf")), F.lit(False)
    )


def quantise(vector: Column | str, scale: int) -> Column:
    """Cast each element to double, multiply it by ``scale`` and floor it to a long."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * scale))


def to_padded_matrix(vectors: pa.Array, fill_values: np.ndarray) -> np.ndarray:
    """Stack vectors into a matrix with the width and dtype of ``fill_values``, padding short rows from it."""
    values, offsets = flatten_list_array(vectors)
    matrix = np.tile(fill_values, (len(vectors), 1))
    matrix[np.arange(len(fill_values)) < np.diff(offsets)[:, None]] = values
    return matrix
