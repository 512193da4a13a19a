"""Embeddings as vectors of whole numbers, whose inner products are exact."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def integer_vectors(vectors: DataFrame, scale: int, *others: str) -> DataFrame:
    """``vec_id``, the columns ``others`` and ``values``, each component times ``scale`` and rounded down.

    Rows take no part if ``vec_id``, the ``embedding``, one of ``others`` or any
    component is null, or a component is not finite. Of rows that repeat an id,
    the greatest one counts. Components beyond 64 bits count as the nearest long.
    """
    parts = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), *others, F.col("embedding").cast("array<double>").alias("parts"))
    finite = F.forall("parts", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    values = F.transform("parts", lambda x: F.floor(x * float(scale)))
    usable = parts.dropna(subset=["vec_id", "parts", *others]).where(finite).select("vec_id", *others, values.alias("values"))
    one = usable.groupBy("vec_id").agg(F.max(F.struct(*others, "values")).alias("row"))
    return one.select("vec_id", "row.*")


def extent(rows: DataFrame) -> tuple[int, int]:
    """The most components that a vector has, and a bound on the inner product of any two."""
    squares = F.aggregate("values", F.lit(0.0), lambda a, x: a + x.cast("double") * x.cast("double"))
    n_parts, most = rows.agg(F.max(F.size("values")), F.max(squares)).first()
    return n_parts or 1, int((most or 0.0) * (1 + 1e-9)) + 1


def matrix(column: pa.ListArray, n_parts: int) -> np.ndarray:
    """The vectors of a column as rows; components that a vector lacks are 0."""
    lengths = column.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    found = np.zeros((len(column), n_parts), np.int64)
    found[np.arange(n_parts) < lengths[:, None]] = column.flatten().to_numpy()
    return found


def inner_products(a: np.ndarray, b: np.ndarray, most: int) -> np.ndarray:
    """The exact inner product of each row of ``a`` with each of ``b``, none beyond ``most``.

    Doubles hold whole numbers up to 2^53 exactly and multiply fastest. Larger
    ones need Python's own integers; a result beyond 64 bits becomes the nearest long.
    """
    if most < 1 << 53:
        return (a.astype(np.float64) @ b.T.astype(np.float64)).astype(np.int64)
    end = np.iinfo(np.int64).max
    return np.clip(a.astype(object) @ b.T.astype(object), -end, end).astype(np.int64)
