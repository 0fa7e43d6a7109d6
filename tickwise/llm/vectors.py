"""Reading vector columns into blocks of numbers."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def finite(vector: str) -> Column:
    """Whether a vector is there, without null, NaN or infinite components."""
    odd = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.col(vector).isNotNull() & ~odd


def finite_rows(vectors: DataFrame, *columns: str) -> DataFrame:
    """``columns`` and ``embedding``, as doubles, of the rows whose vector is ``finite``."""
    return vectors.select(*columns, F.col("embedding").cast("array<double>").alias("embedding")).where(finite("embedding"))


def blocks(batches: Iterable[pa.RecordBatch], size: int, scale: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Up to ``size`` rows at a time, with floor(scale * x) of their ``embedding`` as 64-bit integers.

    Missing components of shorter vectors count as zero. Integers stop at 2^52,
    up to where doubles tell neighbours apart.
    """
    for batch in batches:
        for at in range(0, batch.num_rows, size):
            rows = batch.slice(at, size)
            vectors = rows.column("embedding")
            lengths = vectors.value_lengths().to_numpy().astype(int)
            out = np.zeros((len(rows), lengths.max(initial=0)))
            out[np.arange(out.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
            with np.errstate(over="ignore"):
                yield rows, np.clip(np.floor(scale * out), -2.0 ** 52, 2.0 ** 52).astype(np.int64)
