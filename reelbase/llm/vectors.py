"""Vector columns: which rows can be compared, and Arrow lists as matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def comparable(vector: str) -> Column:
    """True for vectors that are neither null nor zero nor hold a null or non-finite part."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return F.coalesce(
        F.col(vector).isNotNull() & F.forall(vector, finite) & F.exists(vector, lambda x: x != 0),
        F.lit(False))


def matrix(column: pa.ListArray) -> np.ndarray:
    """The rows of a list column without nulls, in double precision."""
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return values.reshape(len(column), -1) if len(column) else np.zeros((0, 0))
