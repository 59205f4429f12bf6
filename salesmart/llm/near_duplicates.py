"""Near-duplicate documents by consistent weighted sampling of TF-IDF shingles.

1. Each five-word shingle of a document weighs its dampened frequency in the
   document times an inverse document frequency taken over all documents.
2. Improved consistent weighted sampling draws shingles such that two documents
   draw the same one with a probability equal to their weighted Jaccard similarity.
   Draws are banded; documents that agree on a band are candidates.
3. Candidates are compared exactly and similar ones are joined into groups.

Equal texts count as one text from step 3 on.  In a band with many texts, the most
central one is compared with all others.  Where that leaves several groups in a
band, its texts are banded again by longer keys, which joins most of them cheaply.
What then still shares a crowded band, of either kind, without being in its largest
group is compared with that whole band, in blocks.  So texts that share a band are
found however many others share it.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from salesmart.llm.components import connected_components
from salesmart.runtime import stored
from salesmart.sources.tables import read_table

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BANDS, ROWS = 8, 4
SHARP_BANDS, SHARP_ROWS = 32, 10
FREQUENCY_BITS = 18
IDF_WEIGHT = 0.25
SMALL_BAND = 8
BLOCK_TEXTS = 1000
FEW_TEXTS = 40_000

_MIX = np.uint64(0x9E3779B97F4A7C15)
_MIX_2 = np.uint64(0xC2B2AE3D27D4EB4F)


class _WordHashes(dict):
    def __missing__(self, word: str) -> int:
        if len(self) >= 500_000:
            self.clear()
        self[word] = value = xxh3_64_intdigest(word.encode("utf-8", "surrogatepass"))
        return value


_WORDS = _WordHashes()


def shingles(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct hashes of a text's shingles and how often each occurs.

    Case and white space do not count.  A text of fewer than five words has one
    shingle, all its words; a text without words has none.
    """
    words = text.lower().split()
    if not words:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    hashes = np.fromiter(map(_WORDS.__getitem__, words), np.uint64, len(words))
    size = min(SHINGLE_WORDS, len(words))
    out = hashes[: len(words) - size + 1].copy()
    for i in range(1, size):
        out *= _MIX
        out ^= out >> np.uint64(29)
        out += hashes[i : len(words) - size + 1 + i]
    return np.unique((out ^ (out >> np.uint64(32))) * _MIX_2, return_counts=True)


def inverse_frequencies(texts: DataFrame) -> np.ndarray:
    """Shingle weights between 1 and 1 + IDF_WEIGHT, by the leading bits of a shingle's hash.

    Document frequencies are counted over all texts in a hashed table of fixed
    size, so the table stays small at any scale.  The spread is kept narrow: in a
    large group of near copies the shared shingles are frequent, and a steep weight
    would let each copy's few own words outweigh them.
    """
    cells = 1 << FREQUENCY_BITS

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, docs = np.zeros(cells, np.int64), 0
        for batch in batches:
            for text in batch["text"]:
                docs += 1
                seen[(shingles(text.as_py())[0] >> np.uint64(64 - FREQUENCY_BITS)).astype(np.int64)] += 1
        used = np.flatnonzero(seen)
        yield pa.record_batch({"cell": np.append(used, -1), "docs": np.append(seen[used], docs)})

    counts = texts.select("text").mapInArrow(count, "cell long, docs long").groupBy("cell").agg(F.sum("docs").alias("docs"))
    table = counts.toPandas()  # at most 2 ** FREQUENCY_BITS + 1 rows
    docs = max(int(table.loc[table["cell"] == -1, "docs"].sum()), 1)
    table = table[table["cell"] >= 0]
    seen = np.zeros(cells)
    seen[table["cell"].to_numpy(np.int64)] = table["docs"]
    return (1 + IDF_WEIGHT * np.log((docs + 1) / (np.minimum(seen, docs) + 1)) / np.log(docs + 1)).astype(np.float32)


def weighted_shingles(text: str, frequencies: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    found, times = shingles(text)
    weights = (1 + np.log(times)) * frequencies[(found >> np.uint64(64 - FREQUENCY_BITS)).astype(np.int64)]
    return found, weights.astype(np.float32)


def _draws(found: np.ndarray, weights: np.ndarray, samples: int) -> tuple[np.ndarray, np.ndarray]:
    """Per sample, the least rank over the shingles and the mark of the shingle that has it."""
    seeds = np.arange(1, samples + 1, dtype=np.uint64)[:, None] * _MIX_2
    one = (found[None, :] ^ seeds) * _MIX
    one ^= one >> np.uint64(31)
    two = one * _MIX_2
    two ^= two >> np.uint64(33)

    def uniform(bits: np.ndarray, shift: int) -> np.ndarray:
        return (((bits >> np.uint64(shift)) & np.uint64(0x1FFFFF)).astype(np.float32) + np.float32(0.5)) * np.float32(2**-21)

    step = -np.log(uniform(one, 0) * uniform(one, 21))
    level = np.floor(np.log(weights)[None, :] / step + (offset := uniform(one, 42)))
    rank = np.log(-np.log(uniform(two, 0) * uniform(two, 21))) - step * (level - offset) - step
    best = rank.argmin(axis=1)
    row = np.arange(samples)
    return rank[row, best], found[best] ^ (level[row, best].astype(np.int64).astype(np.uint64) * _MIX)


def bands(found: np.ndarray, weights: np.ndarray, count: int = BANDS, rows: int = ROWS) -> np.ndarray:
    """``count`` band keys, each from the marks of ``rows`` consistent weighted samples."""
    samples, block = count * rows, (1 << 17) // (count * rows)
    parts = [_draws(found[i : i + block], weights[i : i + block], samples) for i in range(0, len(found), block)]
    least = np.argmin([rank for rank, _ in parts], axis=0)
    marks = np.array([mark for _, mark in parts])[least, np.arange(samples)].reshape(count, rows)
    keys = np.arange(count, dtype=np.uint64) + np.uint64(rows << 32)
    for i in range(rows):
        keys = (keys ^ marks[:, i]) * _MIX
        keys ^= keys >> np.uint64(32)
    return keys.view(np.int64)


def similarity(one: tuple[np.ndarray, np.ndarray], two: tuple[np.ndarray, np.ndarray]) -> float:
    """Weighted Jaccard similarity of two sorted weighted sets; 1 for two empty ones."""
    _, i, j = np.intersect1d(one[0], two[0], assume_unique=True, return_indices=True)
    shared = float(np.minimum(one[1][i], two[1][j]).sum())
    total = float(one[1].sum() + two[1].sum()) - shared
    return shared / total if total else 1.0


class _Groups:
    """Near-duplicate search over one table of texts."""

    def __init__(self, spark: SparkSession, texts: DataFrame, least: float):
        self.spark, self.texts, self.least = spark, texts, least
        self.frequencies = spark.sparkContext.broadcast(inverse_frequencies(texts))

    def members(self, texts: DataFrame, count: int, rows: int) -> DataFrame:
        """Digests of the texts under each band key that at least two of them share, and how many do."""
        frequencies = self.frequencies

        def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                keys = []
                for text in batch["text"]:
                    found, weights = weighted_shingles(text.as_py(), frequencies.value)
                    keys.append(bands(found, weights, count, rows) if len(found) else [])
                yield pa.record_batch({"copy": batch["copy"], "bands": pa.array(keys, pa.list_(pa.int64()))})

        sketches = stored(self.spark, texts.mapInArrow(sketch, "copy binary, bands array<long>"), "sketches")
        members = sketches.groupBy("copy").agg(F.first("bands").alias("bands")).select(F.explode("bands").alias("band"), "copy")
        crowd = members.groupBy("band").agg(F.count("*").alias("texts")).where("texts > 1")
        return stored(self.spark, members.join(crowd, "band"), "members")

    def named(self, copies: DataFrame) -> DataFrame:
        """The rows of texts whose digest is in ``copies``; few digests are sent to the texts, not the reverse."""
        few = copies.count() <= FEW_TEXTS
        return self.texts.join(F.broadcast(copies) if few else copies, "copy", "left_semi")

    def similar(self, pairs: DataFrame) -> DataFrame:
        """The pairs ``a``, ``b`` of texts that are similar enough."""
        frequencies, least = self.frequencies, self.least

        def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            @lru_cache(maxsize=64)
            def known(text: str) -> tuple[np.ndarray, np.ndarray]:
                return weighted_shingles(text, frequencies.value)

            for batch in batches:
                texts = zip(batch["text_a"], batch["text_b"], strict=True)
                close = [similarity(known(a.as_py()), known(b.as_py())) >= least for a, b in texts]
                yield pa.record_batch({"a": batch["a"], "b": batch["b"]}).filter(pa.array(close, pa.bool_()))

        named = pairs.select(F.explode(F.array("a", "b")).alias("copy")).distinct()
        texts = self.named(named).groupBy("copy").agg(F.first("text").alias("text"))
        first = texts.select(F.col("copy").alias("a"), F.col("text").alias("text_a"))
        second = texts.select(F.col("copy").alias("b"), F.col("text").alias("text_b"))
        return pairs.join(first, "a").join(second, "b").select("a", "b", "text_a", "text_b").mapInArrow(compare, "a binary, b binary")

    def links(self, members: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Links within bands, and what is still open: crowded bands without the text that led them.

        All texts of a small band are compared.  In a crowded one, the text that shares
        most bands with others is compared with the rest.
        """
        small = members.where(F.col("texts") <= SMALL_BAND).select("band", F.col("copy").alias("a"))
        within = small.join(small.withColumnRenamed("a", "b"), "band").where("a < b").select("a", "b")
        large = members.where(F.col("texts") > SMALL_BAND)
        central = large.groupBy("copy").agg(F.sum("texts").alias("shared"))
        leaders = large.join(central, "copy").groupBy("band").agg(F.max(F.struct("shared", "copy"))["copy"].alias("leader"))
        led = stored(self.spark, large.join(leaders, "band").where("copy <> leader").select("band", "copy", "leader"), "led")
        pairs = within.union(led.select(F.least("leader", "copy").alias("a"), F.greatest("leader", "copy").alias("b")))
        return stored(self.spark, self.similar(stored(self.spark, pairs.distinct(), "pairs")), "links"), led.select("band", "copy")

    def unsettled(self, open_: DataFrame, groups: DataFrame) -> DataFrame:
        """Texts of open bands whose texts are not all in one group, with their group and the band's largest one."""
        grouped = open_.join(groups, open_["copy"] == groups["node"], "left").select(
            "band", "copy", F.coalesce("component", "copy").alias("component")
        )
        sizes = grouped.groupBy("band", "component").agg(F.count("*").alias("texts"))
        largest = sizes.groupBy("band").agg(F.max(F.struct("texts", "component"))["component"].alias("largest"), F.count("*").alias("groups"))
        return stored(self.spark, grouped.join(largest.where("groups > 1").drop("groups"), "band"), "unsettled")

    def groups(self) -> DataFrame:
        """The component (``node``, ``component``) of each text that is similar to another."""
        spark = self.spark
        links, first = self.links(self.members(self.texts, BANDS, ROWS))
        groups = connected_components(spark, links)
        crowd = self.unsettled(first, groups).select("copy").distinct()
        if crowd.isEmpty():
            return groups
        # Texts that are merely alike crowd the first bands; longer band keys tell them apart.
        more, longer = self.links(self.members(self.named(crowd), SHARP_BANDS, SHARP_ROWS))
        groups = joined_groups(spark, groups, more)
        rest = self.unsettled(first.union(longer), groups)
        if rest.isEmpty():
            return groups
        return joined_groups(spark, groups, stored(spark, self.outsiders(rest), "links"))

    def outsiders(self, rest: DataFrame) -> DataFrame:
        """Links of texts outside their band's largest group with all other texts of the band, in blocks."""
        frequencies, least = self.frequencies, self.least
        blocks = rest.groupBy("band").agg(F.ceil(F.count("*") / BLOCK_TEXTS).cast("int").alias("blocks"))
        rest = rest.join(blocks, "band").withColumn("block", F.pmod(F.xxhash64("copy"), "blocks").cast("int"))
        every = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
        one = rest.where("component <> largest").select("band", F.col("block").alias("i"), every.alias("j"), F.lit(True).alias("outside"), "copy")
        two = rest.select("band", every.alias("i"), F.col("block").alias("j"), F.lit(False).alias("outside"), "copy")
        texts = self.named(rest.select("copy").distinct()).groupBy("copy").agg(F.first("text").alias("text"))

        def compare(table: pa.Table) -> pa.Table:
            sides = [table.filter(pc.equal(table["outside"], side)) for side in (True, False)]
            copies = [side["copy"].to_pylist() for side in sides]
            sets = [[weighted_shingles(text.as_py(), frequencies.value) for text in side["text"]] for side in sides]
            found = [(copies[0][i], copies[1][j]) for i, j in zip(*likely_pairs(*sets, least), strict=True)
                     if copies[0][i] != copies[1][j] and similarity(sets[0][i], sets[1][j]) >= least] if all(copies) else []
            return pa.table({"a": pa.array([a for a, _ in found], pa.binary()), "b": pa.array([b for _, b in found], pa.binary())})

        return one.union(two).join(texts, "copy").groupBy("band", "i", "j").applyInArrow(compare, "a binary, b binary")


def joined_groups(spark: SparkSession, groups: DataFrame, links: DataFrame) -> DataFrame:
    """Groups after more links; each text starts from the link to its group's first one, which saves rounds."""
    return connected_components(spark, groups.select(F.col("node").alias("a"), F.col("component").alias("b")).union(links))


def likely_pairs(one: list, two: list, least: float) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of weighted sets whose similarity may reach ``least``, by products of blocks of a dense matrix."""
    sets = [*one, *two]
    owner = np.repeat(np.arange(len(sets)), [len(found) for found, _ in sets])
    weights = np.sqrt(np.concatenate([weight for _, weight in sets]))
    _, shingle, times = np.unique(np.concatenate([found for found, _ in sets]), return_inverse=True, return_counts=True)
    order = np.argsort(shingle, kind="stable")
    order = order[times[shingle[order]] > 1]
    column = np.cumsum(np.diff(shingle[order], prepend=-1) > 0) - 1
    shared = np.zeros((len(one), len(two)), np.float32)
    for low in range(0, int(column.max(initial=-1)) + 1, 4096):
        some = slice(*np.searchsorted(column, [low, low + 4096]))
        block = np.zeros((len(sets), 4096), np.float32)
        block[owner[order[some]], column[some] - low] = weights[order[some]]
        shared += block[: len(one)] @ block[len(one) :].T  # the root of a product is at least the smaller weight
    total = np.array([weight.sum() for _, weight in sets])
    return np.nonzero(shared >= (least - 1e-3) * (total[: len(one), None] + total[None, len(one) :] - shared))


def grouped_texts(spark: SparkSession, docs: DataFrame, key: str, text: str, least: float) -> DataFrame:
    """``key``, digest of the text, ``group_id``, ``group_size`` and ``kept`` of each document."""
    rows = docs.select(F.col(key).alias("key"), text_digest(text).alias("copy"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    search = _Groups(spark, rows.select("copy", "text"), least)
    groups = search.groups()
    texts = rows.groupBy("copy").agg(F.min("key").alias("first"), F.count("*").alias("copies"))
    texts = texts.join(groups, F.col("copy") == F.col("node"), "left").select(
        "copy", "first", "copies", F.coalesce("component", "copy").alias("component")
    )
    leader = F.min(F.struct(F.col("first").isNull().alias("none"), "first", "copy")).alias("leader")
    whole = texts.groupBy("component").agg(leader, F.sum("copies").alias("group_size"))
    texts = texts.join(whole, "component").select("copy", "leader", "group_size")
    kept = (F.col("copy") == F.col("leader.copy")) & F.col("key").eqNullSafe(F.col("leader.first"))
    return rows.select("key", "copy").join(texts, "copy").select("key", "copy", F.col("leader.first").alias("group_id"), "group_size", kept.alias("kept"))


def text_digest(text: str) -> Column:
    return F.unhex(F.md5(F.coalesce(F.col(text), F.lit(""))))


def near_duplicate_groups(
    spark: SparkSession, docs: DataFrame, key: str = "doc_id", text: str = "text", least: float = SIMILARITY
) -> DataFrame:
    """Group documents whose texts are equal or at least ``least`` similar.

    Returns one row per document: the key, ``group_id`` (the smallest key in its
    group), ``group_size`` in documents, and ``kept``, true for one document of each
    group.  Null texts count as empty, and empty texts equal each other.  Rows that
    repeat both key and text are all marked alike.  A group has a null ``group_id``
    only if all its keys are null.  Other columns are ignored.
    """
    return grouped_texts(spark, docs, key, text, least).drop("copy").withColumnRenamed("key", key)


def grouped_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate group of every row of ``documents``."""
    return near_duplicate_groups(spark, read_table(spark, tables_dir, "documents"))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """The documents without near copies: of each group, the one with the smallest key stays."""
    groups = stored(spark, grouped_texts(spark, docs, "doc_id", "text", SIMILARITY), "groups")
    dropped = groups.where("not kept").select(F.col("key").alias("dropped_key"), F.col("copy").alias("dropped_copy"))
    same = docs["doc_id"].eqNullSafe(F.col("dropped_key")) & (text_digest("text") == F.col("dropped_copy"))
    rest = docs.join(dropped, same, "left_anti")
    repeated = groups.where("kept").groupBy("key", "copy").count().where("count > 1")
    return rest if repeated.isEmpty() else rest.dropDuplicates(["doc_id", "text"])
