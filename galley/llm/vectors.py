"""Reading vectors out of DataFrame columns."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def usable(vector: str) -> Column:
    """Whether a vector has a direction: it isn't null, empty or zero, and all its components are finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def by_length(vectors: DataFrame, vector: str) -> list[tuple[int, DataFrame]]:
    """The rows apart by the length of their vectors, the commonest first.

    Vectors of different lengths can't be compared.  Rows without a usable vector are with
    the first ones; without any usable vector that length is 0.
    """
    length = F.when(usable(vector), F.size(vector))
    found = vectors.groupBy(length.alias("n")).count().where("n is not null").orderBy(F.desc("count"), "n").collect()
    if len(found) < 2:
        return [(found[0]["n"] if found else 0, vectors)]
    first = found[0]["n"]
    return [(first, vectors.where(F.coalesce(length, F.lit(first)) == first)), *((r["n"], vectors.where(length == r["n"])) for r in found[1:])]


def matrix(column: pa.Array | pa.ChunkedArray, length: int) -> np.ndarray:
    """Rows of doubles from a column of equally long lists."""
    flat = pc.list_flatten(column)
    flat = flat.combine_chunks() if isinstance(flat, pa.ChunkedArray) else flat
    return flat.cast(pa.float64()).to_numpy(zero_copy_only=False).reshape(-1, length)


def some_vectors(vectors: DataFrame, vector: str, length: int, most: int) -> np.ndarray:
    """At most ``most`` of the vectors, picked by their hash."""
    rows = vectors.select(F.col(vector).cast("array<double>").alias("v")).orderBy(F.xxhash64("v"), "v").limit(most)
    return np.array([r[0] for r in rows.collect()], np.float64).reshape(-1, length)
