"""Compression of vectors into short codes: one codebook entry for each part of a vector.

Codebooks are learned by Lloyd's rounds.  Each vector's entries and their exact distances are
stored between rounds.  Where a part's entry did not move in the last update, only entries that
moved can now be nearer, so only those are compared; other parts are compared with all entries.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm.integer_vectors import SUMS, floor_means, integer_vectors, matrix, slot_sums
from salesmart.runtime import stored
from salesmart.sources.tables import read_table

VECTOR_LENGTH = 64
PARTS = 16
ENTRIES = 64
ROUNDS = 2
BROADCAST_LABELS = 200_000


def entry_distances(part: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Squared distance of each vector part to each entry."""
    squares = np.zeros((len(part), len(entries)), np.int64)
    for values, targets in zip(part.T, entries.T, strict=True):
        squares += (values[:, None] - targets) ** 2
    return squares


def assign_part(part: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of each part (ties: the lower index) and its squared distance."""
    squares = entry_distances(part, entries)
    code = squares.argmin(axis=1)
    return code, np.take_along_axis(squares, code[:, None], 1)[:, 0]


def reassign_part(
    part: np.ndarray, code: np.ndarray, distance: np.ndarray, before: np.ndarray, entries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """As :func:`assign_part`, given each part's nearest entry and distance ``before`` the entries moved."""
    moved = (before != entries).any(axis=1)
    code, distance = code.copy(), distance.copy()
    rescan = moved[code]
    code[rescan], distance[rescan] = assign_part(part[rescan], entries)
    active, held = np.flatnonzero(moved), np.flatnonzero(~rescan)
    if len(active) and len(held):
        near, square = assign_part(part[held], entries[active])
        near = active[near]
        closer = (square < distance[held]) | ((square == distance[held]) & (near < code[held]))
        code[held[closer]], distance[held[closer]] = near[closer], square[closer]
    return code, distance


def encode_vectors(
    spark: SparkSession,
    vectors: DataFrame,
    key: str = "vec_id",
    vector: str = "embedding",
    label: str = "label",
    length: int = VECTOR_LENGTH,
    parts: int = PARTS,
    entries: int = ENTRIES,
    rounds: int = ROUNDS,
) -> tuple[DataFrame, np.ndarray]:
    """Code every vector by its parts' nearest codebook entries; also returns the codebooks.

    Each component x counts as floor(256 * x).  A part's codebook starts as that part of the
    vectors with the smallest keys; each round assigns all parts and moves every entry to its parts'
    mean, rounded down (an unused entry stays).  ``entries`` is at most 256 and ``length`` a
    multiple of ``parts``.  Returns the key, the label, ``code`` (one byte per part) and ``error``,
    the squared distances summed over the parts.  The codebooks have the shape (part, entry, position).

    Vectors that are null, have another length or hold a null or non-finite component have no row.
    Rows that repeat a key are vectors of their own; null keys come last.  With fewer vectors
    than entries, each vector starts one.  An empty table gives an empty result.  Other columns are ignored.
    """
    rows = integer_vectors(vectors, length, vector, key=key, label=label)
    first = rows.orderBy(F.col("key").asc_nulls_last(), "vector").select("vector").limit(entries).collect()
    width = length // parts
    books = np.array([r["vector"] for r in first], np.int64).reshape(-1, parts, width).swapaxes(0, 1)
    kinds = f"key {rows.schema['key'].dataType.simpleString()}, label {rows.schema['label'].dataType.simpleString()}"

    def assign(books: np.ndarray, before: np.ndarray | None, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = matrix(batch["vector"], len(batch)).reshape(len(batch), parts, width)
            if before is None:
                found = [assign_part(points[:, p], books[p]) for p in range(parts)]
            else:
                code, distance = (matrix(batch[c], len(batch)) for c in ("code", "distance"))
                found = [reassign_part(points[:, p], code[:, p], distance[:, p], before[p], books[p]) for p in range(parts)]
            code, distance = (np.stack(x, axis=1) for x in zip(*found, strict=True))
            columns = {c: batch[c] for c in ("key", "label", "vector")}
            columns["code"] = pa.array(list(code.astype(np.int16)), pa.list_(pa.int16()))
            columns["distance"] = pa.array(list(distance), pa.list_(pa.int64()))
            yield pa.RecordBatch.from_pydict(columns)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def used():
            for batch in batches:
                slots = matrix(batch["code"], len(batch)) + np.arange(parts) * entries
                yield slots.ravel(), matrix(batch["vector"], len(batch)).reshape(-1, width)

        yield from slot_sums(used(), parts * entries, width)

    before = None
    for number in range(rounds + 1):
        coded = rows.mapInArrow(partial(assign, books, before), f"{kinds}, vector array<int>, code array<smallint>, distance array<long>")
        rows = stored(spark, coded, "codes")
        if number < rounds:
            means = floor_means(rows.select("vector", "code").mapInArrow(add, SUMS), width)
            before, books = books, books.copy()
            for slot, mean in means.items():
                books[slot // entries, slot % entries] = mean
    byte = F.transform("code", lambda x: F.lpad(F.hex(x), 2, "0"))
    error = F.aggregate("distance", F.lit(0).cast("long"), lambda a, b: a + b)
    return rows.select(F.col("key").alias(key), F.col("label").alias(label), F.unhex(F.array_join(byte, "")).alias("code"), error.alias("error")), books


def coded_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Code and error of every vector of ``embeddings``, its label's total error and a checksum of the codebooks."""
    coded, books = encode_vectors(spark, read_table(spark, tables_dir, "embeddings"))
    labels = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    labels = stored(spark, labels, "labels")
    if labels.limit(BROADCAST_LABELS + 1).count() <= BROADCAST_LABELS:
        labels = F.broadcast(labels)
    checksum = F.sha2(F.lit(",".join(map(str, books.ravel().tolist()))), 256)
    return coded.join(labels, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", checksum.alias("codebooks_sha256")
    )
