"""Packing of tokenised documents into fixed-length training sequences.

Documents are dealt at random into groups of a bounded size and each group is
packed on its own.  A document longer than a sequence first gives up whole
sequences.  What remains is placed first-fit decreasing: a tournament tree over
the open sequences' free space finds the first one that fits in logarithmic
time.  Gaps that are left are filled by cutting pieces of the emptiest sequences.
"""

from __future__ import annotations


import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm.tokens import tokenizer, tokenizer_dir
from salesmart.sources.tables import read_table

SEQUENCE_TOKENS = 1024
GROUP_BYTES = 6_000_000
END_OF_TEXT = np.zeros(1, "<u4").tobytes()
PIECES = "start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


class CapacityTree:
    """Tournament tree whose leaves hold bins' free space and whose nodes hold the maximum below."""

    def __init__(self, bins: int, capacity: int):
        self.leaves = 1 << max(bins - 1, 0).bit_length()
        self.free = [capacity] * (2 * self.leaves)

    def take(self, size: int) -> int:
        """Put ``size`` into the first bin that has room for it and return that bin."""
        free, node = self.free, 1
        while node < self.leaves:
            node *= 2
            if free[node] < size:
                node += 1
        leaf = node
        free[node] -= size
        while node > 1:
            node //= 2
            free[node] = max(free[2 * node], free[2 * node + 1])
        return leaf - self.leaves


def pack_lengths(lengths: list[int], capacity: int, least_cut: int = 16) -> list[list[tuple[int, int, int]]]:
    """Pack documents of the given token counts: per sequence, (document, start, length) pieces.

    Every token lies in exactly one piece.  All sequences but one are full up to
    ``least_cut - 1`` tokens, since a document is not cut for less than that.
    """
    full, rest = [], []
    for doc, n in enumerate(lengths):
        whole = n - n % capacity
        full += [[(doc, start, capacity)] for start in range(0, whole, capacity)]
        if n > whole:
            rest.append((doc, whole, n - whole))
    rest.sort(key=lambda piece: (-piece[2], piece[0]))
    tree = CapacityTree(len(rest), capacity)
    bins: list[list[tuple[int, int, int]]] = []
    for piece in rest:
        at = tree.take(piece[2])
        if at == len(bins):
            bins.append([])
        bins[at].append(piece)
    used = [sum(piece[2] for piece in b) for b in bins]
    order = sorted(range(len(bins)), key=lambda b: -used[b])
    taker, donor = 0, len(order) - 1
    while taker < donor:
        to, source = order[taker], order[donor]
        gap = capacity - used[to]
        if gap < least_cut:
            taker += 1
            continue
        doc, start, length = bins[source].pop()
        moved = min(gap, length)
        if moved < length:
            bins[source].append((doc, start, length - moved))
        bins[to].append((doc, start + length - moved, moved))
        used[to] += moved
        used[source] -= moved
        donor -= not bins[source]
    return full + [b for b in bins if b]


def pack_documents(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    tokens: int = SEQUENCE_TOKENS,
    group_bytes: int = GROUP_BYTES,
    seed: int = 17,
    tokenizers: str | None = None,
) -> DataFrame:
    """Pack every document into sequences of at most ``tokens`` ids.

    Returns one row per piece: the key, the piece's ``start`` and ``length`` in its
    document's ids, ``doc_tokens``, ``sequence_id``, the piece's ``offset`` in that
    sequence, and its ``ids`` as little-endian unsigned 32-bit integers.  Each
    document ends with id 0.  A null text counts as empty, so it is that id alone;
    rows that repeat a key are separate documents; other columns are ignored.
    An empty table gives an empty result.
    """
    folder = tokenizers or tokenizer_dir()
    rows = docs.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    size = rows.agg(F.sum(F.octet_length("text") + 1)).first()[0] or 0
    groups = max(1, -(-size // group_bytes))
    dealt = rows.withColumn("group", F.pmod(F.xxhash64("key", F.lit(seed)), F.lit(groups)))
    kind = dealt.schema["key"].dataType.simpleString()

    def pack(group: tuple, table: pa.Table) -> pa.Table:
        table = table.sort_by([("key", "ascending"), ("text", "ascending")])
        encode = tokenizer(folder).ids
        ids = [encode(t.as_py()) + END_OF_TEXT for t in table["text"]]
        docs, numbers = [], []
        for number, pieces in enumerate(pack_lengths([len(i) // 4 for i in ids], tokens)):
            offset = 0
            for doc, start, length in pieces:
                docs.append(doc)
                numbers.append((start, length, len(ids[doc]) // 4, number, offset))
                offset += length
        start, length, total, number, offset = np.array(numbers, np.int64).T
        return pa.table(
            {
                "key": table["key"].take(pa.array(docs, pa.int64())),
                "start": start,
                "length": length,
                "doc_tokens": total,
                "sequence_id": (group[0].as_py() << 32) + number,
                "offset": offset,
                "ids": pa.array([ids[d][4 * s : 4 * (s + n)] for d, s, n in zip(docs, start, length, strict=True)], pa.binary()),
            }
        )

    return dealt.groupBy("group").applyInArrow(pack, f"key {kind}, {PIECES}").withColumnRenamed("key", key)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training sequences of the ``documents`` table, each piece with a checksum of its ids."""
    return packed_pieces(read_table(spark, tables_dir, "documents"))


def packed_pieces(docs: DataFrame) -> DataFrame:
    """Pieces of the packed documents with the CRC-32 of their ids in place of the ids."""
    return pack_documents(docs).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
