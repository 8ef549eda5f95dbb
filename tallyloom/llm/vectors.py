"""Helpers for embedding columns and for converting them to NumPy matrices."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import floor, forall, transform, when

from tallyloom.llm.arrays import expand_runs, value_sizes


def is_finite(embedding: Column) -> Column:
    """Return true if the vector is not null and has no null, NaN or infinite component."""
    return forall(embedding, lambda x: F.abs(x) < float("inf"))


def quantize(embedding: Column, scale: int = 256) -> Column:
    """Quantize each component to ``floor(scale * x)``, clamped to the int64 range. Returns null unless `is_finite`."""
    return when(
        is_finite(embedding),
        transform(embedding, lambda x: floor(scale * x.cast("double"))),
    )


def to_matrix(vectors: pa.ListArray, n_dimensions: int) -> np.ndarray:
    """Return a matrix with one row per vector, truncated or zero-padded to ``n_dimensions``."""
    sizes = value_sizes(vectors)
    components = vectors.flatten().to_numpy()
    if (sizes == n_dimensions).all():
        return components.reshape(len(vectors), n_dimensions)
    matrix = np.zeros((len(vectors), sizes.max(initial=n_dimensions)), components.dtype)
    matrix[expand_runs(sizes)] = components
    return matrix[:, :n_dimensions]
