"""Preparing embedding vectors: finite entries only, one length, whole-number entries."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_finite(vector: Column) -> Column:
    """Whether a vector is there and all its entries are numbers."""
    usable = lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < F.lit(float("inf")))
    return F.coalesce(F.forall(vector, usable), F.lit(False))


def quantised(vector: Column, scale: int, offset: int = 0) -> Column:
    """The whole numbers floor(scale * entry) + offset."""
    return F.transform(vector, lambda c: F.floor(c.cast("double") * F.lit(float(scale))) + F.lit(offset).cast("long"))


def common_length(rows: DataFrame, column: str = "vector") -> int:
    """The most common length of the vectors, the larger one if two are as common; 0 without vectors."""
    lengths = rows.groupBy(F.size(column).alias("length")).count().orderBy(F.desc("count"), F.desc("length"))
    most = lengths.first()
    return most["length"] if most else 0


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """An Arrow column of equally long lists as a matrix with one row for each list."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)
