"""Reading embedding columns: which vectors take part in a comparison, and as what."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def usable_vectors(rows: DataFrame) -> DataFrame:
    """``vec_id`` and ``v`` (array of doubles) of the vectors that can be compared.

    Null and zero vectors and those with a null or non-finite component are left out. The others may
    differ in length; only vectors of the same length compare.
    """
    v = F.col("embedding").cast("array<double>")
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return rows.select(F.col("vec_id").cast("long").alias("vec_id"), v.alias("v")).where(finite & F.exists("v", lambda x: x != 0))


def matrix(column: pd.Series) -> np.ndarray:
    """The vectors of a column as rows."""
    return np.stack(column.to_numpy()).astype(np.float64) if len(column) else np.zeros((0, 0))


def unit_rows(x: np.ndarray) -> np.ndarray:
    """Rows scaled to length 1, safe for very large and very small components."""
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)
