"""Vectors as scaled integers, so that distances, sums and ties are exact on any number of machines."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SCALE = 256
# Squared distances of a thousand such components still fit a 64-bit integer.
LARGEST = 1 << 25
SUMS = "slot int, members long, total array<long>"


def integer_vectors(vectors: DataFrame, length: int, vector: str, **kept: str | Column) -> DataFrame:
    """The vectors of ``length`` components as ``vector``, each component x as floor(256 * x).

    Rows whose vector is null, has another length or holds a null or non-finite component
    are left out.  A component whose integer exceeds LARGEST stops the job, since results
    would no longer be exact.  ``kept`` names further columns to keep; all others go.
    """
    rows = vectors.select(F.col(vector).alias("vector"), *(F.col(c).alias(name) for name, c in kept.items()))
    broken = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    scaled = lambda x: F.floor(x.cast("double") * SCALE)
    checked = lambda x: F.when(F.abs(x.cast("double") * SCALE) < LARGEST, scaled(x)).otherwise(
        F.raise_error(F.concat(F.lit("vector component too large for exact distances: "), x.cast("string")))
    )
    usable = F.when(F.size("vector") == length, ~broken).otherwise(False)
    return rows.where(usable).withColumn("vector", F.transform("vector", lambda x: checked(x).cast("int")))


def matrix(column: pa.ChunkedArray | pa.Array, rows: int) -> np.ndarray:
    """Equally long lists as the rows of a matrix; integers become 64-bit."""
    flat = column.flatten().to_numpy(zero_copy_only=False)
    return (flat.astype(np.int64) if flat.dtype.kind == "i" else flat).reshape(rows, -1)


def slot_sums(batches: Iterable[tuple[np.ndarray, np.ndarray]], slots: int, width: int) -> Iterator[pa.RecordBatch]:
    """Sum the vectors of each slot over all batches of (slots, vectors): one row per slot in use."""
    members, total = np.zeros(slots, np.int64), np.zeros((slots, width), np.int64)
    for slot, vectors in batches:
        order = np.argsort(slot, kind="stable")
        found, first = np.unique(slot[order], return_index=True)
        if len(found):
            members += np.bincount(slot, minlength=slots)
            total[found] += np.add.reduceat(vectors[order], first, axis=0)
    used = np.flatnonzero(members)
    yield pa.RecordBatch.from_pydict(
        {"slot": pa.array(used, pa.int32()), "members": members[used], "total": pa.array(list(total[used]), pa.list_(pa.int64()))}
    )


def floor_means(sums: DataFrame, width: int) -> dict[int, list[int]]:
    """The componentwise floor(sum / count) of each slot; at most one row per slot reaches the driver."""
    totals = [F.sum(F.col("total")[i]).alias(f"total_{i}") for i in range(width)]
    rows = sums.groupBy("slot").agg(F.sum("members").alias("members"), *totals).collect()
    return {r["slot"]: [r[f"total_{i}"] // r["members"] for i in range(width)] for r in rows}
