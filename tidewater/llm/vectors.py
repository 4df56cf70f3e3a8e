"""Embedding columns as checked rows and matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def usable_vectors(embeddings: DataFrame) -> DataFrame:
    """Distinct ``vec_id``, ``label``, ``vec`` (doubles) without null, zero or non-finite vectors and null ids."""
    vec = F.col("embedding").cast("array<double>")
    rows = embeddings.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"), vec.alias("vec"))
    finite = F.forall("vec", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return rows.where(F.col("vec_id").isNotNull() & F.col("vec").isNotNull() & finite & F.exists("vec", lambda x: x != 0)).distinct()


def matrix(column: pa.ChunkedArray) -> np.ndarray:
    """Equally long list values as rows of a matrix."""
    rows = len(column)
    return np.concatenate([c.flatten().to_numpy() for c in column.chunks]).reshape(rows, -1) if rows else np.empty((0, 0))
