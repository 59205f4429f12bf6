"""Document fingerprints: bottom-k sketches of word shingles, as column expressions.

A sketch is the sorted array of the k smallest distinct shingle hashes.  Sketches of
parts merge into the sketch of the whole, and two sketches give estimates of
resemblance, containment and the number of distinct shingles.  With at most k
shingles the estimates are exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesmart.runtime import stored
from salesmart.sources.tables import read_table

SHINGLE_WORDS = 5
SKETCH_SIZE = 128
HASH_RANGE = 2.0**64


def word_hashes(text: Column) -> Column:
    """Hash of each word of a text, case apart; none for an empty text, null for a null one.

    White space at either end of a text counts as an empty word there.
    """
    words = F.when(text == "", F.array().cast("array<string>")).otherwise(F.split(F.lower(text), r"\s+"))
    return F.transform(words, lambda word: F.xxhash64(word))


def sketch(words: Column, size: int = SKETCH_SIZE) -> Column:
    """Bottom-k sketch of the five-word shingles of a column of word hashes.

    Fewer than five words make one shingle and no word makes an empty sketch.
    ``words`` should be a column of its own, since the expression reads it often.
    """
    last = F.size(words) - SHINGLE_WORDS
    shingles = F.when(
        last >= 0,
        F.transform(F.sequence(F.lit(0), last), lambda i: F.xxhash64(*[F.get(words, i + j) for j in range(SHINGLE_WORDS)])),
    ).when(F.size(words) > 0, F.array(F.xxhash64(words)))
    return F.coalesce(F.slice(F.array_sort(F.array_distinct(shingles)), 1, size), F.array().cast("array<long>"))


def merged(one: Column, two: Column, size: int = SKETCH_SIZE) -> Column:
    """Sketch of the union of two parts."""
    return F.slice(F.array_sort(F.array_union(one, two)), 1, size)


def resemblance(one: Column, two: Column, size: int = SKETCH_SIZE) -> Column:
    """Estimated share of all distinct shingles that both have; 1 for two empty sketches."""
    union = merged(one, two, size)
    shared = F.size(F.array_intersect(union, F.array_intersect(one, two)))
    return F.when(F.size(one) + F.size(two) == 0, 1.0).otherwise(shared / F.size(union))


def distinct_shingles(one: Column, size: int = SKETCH_SIZE) -> Column:
    """Estimated number of distinct shingles."""
    reach = (F.element_at(one, -1).cast("double") + HASH_RANGE / 2) / HASH_RANGE
    return F.when(F.size(one) < size, F.size(one).cast("double")).otherwise((size - 1) / reach)


def containment(one: Column, two: Column, size: int = SKETCH_SIZE) -> Column:
    """Estimated share of the first part's shingles that the second has; 1 if the first is empty."""
    alike = resemblance(one, two, size)
    total = distinct_shingles(one, size) + distinct_shingles(two, size)
    share = alike / (1 + alike) * total / distinct_shingles(one, size)
    return F.when(F.size(one) == 0, 1.0).otherwise(F.least(share, F.lit(1.0)))


def following_keys(spark: SparkSession, keys: DataFrame) -> DataFrame:
    """Each key with the next larger one as ``following``; the largest is followed by the smallest.

    ``keys`` has one column ``key`` of distinct values and any others.  Keys are
    sorted in ranges, so no task sees them all; only the first key of each range
    meets the others.
    """
    ranged = stored(spark, keys.repartitionByRange("key").withColumn("range", F.spark_partition_id()), "ranges")
    firsts = ranged.groupBy("range").agg(F.min("key").alias("first"))
    order = Window.orderBy("range")  # one row for each range
    firsts = firsts.select("range", F.lead("first").over(order).alias("next"), F.min("first").over(Window.partitionBy()).alias("least"))
    within = F.lead("key").over(Window.partitionBy("range").orderBy("key"))
    linked = ranged.withColumn("within", within).join(F.broadcast(firsts), "range")
    return linked.select(*keys.columns, F.coalesce("within", "next", "least").alias("following"))


def compare_with_next(spark: SparkSession, docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Fingerprint of every document and of an edited text, and its likeness to that text and to the next document.

    The edited text has its last quarter replaced by the start of the next document,
    by ascending key; the first follows the last.  A null text counts as empty and a
    null key comes first.  Texts that share a key follow each other in the order of
    their hashes.  Repeated rows count as one document, and each gets its result.
    Other columns are ignored.
    """
    docs = docs.select(F.col(key).alias("doc_id"), F.coalesce(text, F.lit("")).alias("text"))
    docs = docs.select(F.struct("doc_id", F.xxhash64("text").alias("hash")).alias("place"), "text")
    lengths = docs.select(F.col("place").alias("key"), F.length("text").cast("long").alias("n_chars")).distinct()
    links = stored(spark, following_keys(spark, lengths), "following")
    quarter = F.floor(F.col("n_chars") / 4).cast("int")
    # What each document needs of the next one: its first characters and its sketch.
    # Both joins take the same columns of the documents, so that Spark shuffles the texts once.
    starts = (
        docs.join(links, docs["place"] == links["following"])
        .select("key", F.substring("text", F.lit(1), quarter).alias("start"), word_hashes(F.col("text")).alias("words"))
        .select("key", "start", sketch(F.col("words")).alias("next_sketch"))
        .dropDuplicates(["key"])
    )
    n_chars = F.length("text")
    kept = F.substring("text", F.lit(1), n_chars - F.floor(n_chars / 4).cast("int"))
    edited = docs.join(starts, docs["place"] == starts["key"]).select(
        F.col("key.doc_id").alias("doc_id"), "text", F.concat(kept, "start").alias("edited"), "next_sketch"
    )
    hashed = edited.select(
        "doc_id",
        n_chars.cast("long").alias("n_chars"),
        F.sha2("edited", 256).alias("edited_sha256"),
        word_hashes(F.col("text")).alias("words"),
        word_hashes(F.col("edited")).alias("edited_words"),
        "next_sketch",
    )
    sketches = hashed.select(
        "doc_id", "n_chars", "edited_sha256", "next_sketch",
        sketch(F.col("words")).alias("own"), sketch(F.col("edited_words")).alias("changed"),
    )
    return sketches.select(
        F.col("doc_id").alias(key),
        "n_chars",
        "edited_sha256",
        F.sha2(F.col("own").cast("string"), 256).alias("fingerprint"),
        F.sha2(F.col("changed").cast("string"), 256).alias("edited_fingerprint"),
        resemblance(F.col("own"), F.col("changed")).alias("near_edited"),
        resemblance(F.col("own"), F.col("next_sketch")).alias("near_next"),
    )


def compared_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of every row of ``documents``, of an edited text, and their likeness."""
    return compare_with_next(spark, read_table(spark, tables_dir, "documents"))
