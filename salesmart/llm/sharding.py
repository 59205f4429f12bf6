"""Sharding of a corpus by extendible hashing.

A document belongs to the shard named by the leading bits of its key's hash.  The
directory starts with one shard and uses one more bit only where a shard holds too
many bytes, so all shards fit the limit and a growing corpus splits few of them.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.runtime import stored
from salesmart.sources.tables import read_table

SHARD_BYTES = 16 << 20
HASH_BITS = 64


def _leading(hash_: Column, bits: int) -> Column:
    """The first ``bits`` bits of a 64-bit hash as a number."""
    return F.shiftrightunsigned(hash_, HASH_BITS - bits) if bits else F.lit(0).cast("long")


def shard_directory(spark: SparkSession, rows: DataFrame, most_bytes: int) -> DataFrame:
    """Leaves of the directory for rows of ``hash`` and ``bytes``.

    Each row is a cell of the finest prefix looked at, ``cell`` of ``cell_bits`` bits,
    with the ``bits`` of the shard it belongs to and that shard's bytes.
    """
    total = rows.agg(F.sum("bytes")).first()[0] or 0
    top, bits, found = 0, min(HASH_BITS, max(0, math.ceil(math.log2(max(total / most_bytes, 1)))) + 3), None
    while True:
        cells = stored(
            spark,
            rows.groupBy(_leading(F.col("hash"), bits).alias("cell")).agg(
                F.sum("bytes").alias("bytes"), (F.min("hash") == F.max("hash")).alias("single")
            ),
            "cells",
        )
        prefixes = cells.select("cell", "bytes", "single", F.explode(F.sequence(F.lit(top), F.lit(bits))).alias("bits")).withColumn(
            "prefix", F.expr(f"shiftrightunsigned(cell, {bits} - bits)")
        )
        sums = prefixes.groupBy("bits", "prefix").agg(F.sum("bytes").alias("shard_bytes"))
        last = F.col("single") & (F.col("bits") == bits)  # one hash cannot be split
        fitting = prefixes.join(sums, ["bits", "prefix"]).where((F.col("shard_bytes") <= most_bytes) | last)
        leaves = stored(
            spark,
            fitting.groupBy("cell").agg(F.min(F.struct("bits", "shard_bytes")).alias("leaf")).select(
                "cell", F.lit(bits).alias("cell_bits"), "leaf.bits", "leaf.shard_bytes"
            ),
            "directory",
        )
        found = leaves if found is None else found.union(leaves)
        if leaves.count() == cells.count():
            return found
        rows = rows.join(leaves, _leading(F.col("hash"), bits) == F.col("cell"), "left_anti")
        top, bits = bits, min(HASH_BITS, bits + 4)


def shard_documents(
    spark: SparkSession, docs: DataFrame, key: str = "doc_id", text: str = "text", most_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Assign every document to a shard of at most ``most_bytes`` bytes of text.

    Returns the key, ``n_bytes`` (UTF-8 bytes of the text), ``shard`` (the hash
    prefix as a string of bits, empty if one shard is enough) and ``shard_bytes``.
    A null text has 0 bytes.  Rows with the same key, null included, go to the same
    shard; a document above the limit, or rows of one key above it, has a shard
    of its own that exceeds the limit.  Other columns are ignored.
    """
    rows = docs.select(F.col(key).alias("key"), F.coalesce(F.octet_length(text), F.lit(0)).cast("long").alias("bytes"))
    rows = stored(spark, rows.withColumn("hash", F.xxhash64("key")), "sizes")
    directory = shard_directory(spark, rows, most_bytes)
    depths = [row[0] for row in directory.select("cell_bits").distinct().collect()]  # at most 16 depths
    cells = F.array(*[F.struct(F.lit(d).alias("cell_bits"), _leading(F.col("hash"), d).alias("cell")) for d in depths or [0]])
    placed = rows.withColumn("at", F.explode(cells)).select("key", "bytes", "hash", "at.*").join(directory, ["cell_bits", "cell"])
    name = F.expr("substring(lpad(bin(hash), 64, '0'), 1, bits)")
    return placed.select(F.col("key").alias(key), F.col("bytes").alias("n_bytes"), name.alias("shard"), "shard_bytes")


def write_shards(docs: DataFrame, shards: DataFrame, path: str, key: str = "doc_id") -> None:
    """Write each shard's documents as one file in a folder named for the shard.

    Rows without a key are written too, and repeated rows as often as they occur.  The
    folders start with ``shard=``, or ``shard_=`` if the documents have such a column.
    """
    folder = "shard"
    while folder in docs.columns:
        folder += "_"
    places = shards.select(F.col(key).alias("placed key"), F.concat(F.lit("s"), "shard").alias(folder)).distinct()
    placed = docs.join(places, docs[key].eqNullSafe(places["placed key"])).drop("placed key")
    placed.repartition(folder).write.partitionBy(folder).parquet(path)


def sharded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shard of every row of ``documents``."""
    return shard_documents(spark, read_table(spark, tables_dir, "documents"))
