"""Vectors as whole numbers on a grid, so that sums and distances over them are exact."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_finite(vector: str) -> Column:
    """Whether a vector is there and all of its components are finite numbers; never null."""
    odd = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(~odd, F.lit(False))


def on_grid(vector: str, scale: int) -> Column:
    """Each component times ``scale``, rounded down, as a long."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * scale))


def width(vectors: DataFrame, vector: str) -> int:
    """The length of the longest vector; 0 without rows."""
    return vectors.agg(F.coalesce(F.max(F.size(vector)), F.lit(0))).first()[0]


def matrix(lists: pa.ListArray, width: int) -> np.ndarray:
    """Lists of whole numbers as rows of a matrix; short ones are filled up with zeros."""
    sizes = np.asarray(lists.value_lengths())
    out = np.zeros((len(lists), width), np.int64)
    out[np.arange(width) < sizes[:, None]] = np.asarray(lists.flatten())
    return out
