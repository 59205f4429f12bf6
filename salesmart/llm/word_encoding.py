"""Encoding and decoding with a word-level byte-pair vocabulary, helped by a lexicon of frequent words.

Spark counts the words of all texts.  The frequent ones are compiled, with their token ids, into a
transducer in a file that every worker maps into memory.  A batch of texts is cut at white space, and
each distinct piece is normalised and split into words once.  Words that the lexicon doesn't hold
are merged by the vocabulary's merge rules, so ids never depend on what the lexicon holds.
"""

from __future__ import annotations

import heapq
import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from salesmart.llm.lexicon import Lexicon, compile_lexicon, regrouped
from salesmart.llm.tokens import tokenizer_dir
from salesmart.runtime import stored, work_path
from salesmart.sources.tables import read_table

WORD_BPE = "word_bpe_49k.json"
# A word is frequent from this share of all words on, so the lexicon holds at most a million.
FREQUENT_SHARE = 1 / 1_000_000
BATCH_BYTES = 6_000_000
# How the vocabulary's file splits words, for lower-case texts of printable ASCII characters only.
PLAIN_WORDS = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-z]+|[0-9]|[^\sa-z0-9]+")
LONG_WORD = 200


class WordPieces:
    """The vocabulary: splits texts into words, merges a word's letters into tokens, and spells tokens out."""

    def __init__(self, path: str):
        tokenizer = Tokenizer.from_file(path)
        self._normalize = tokenizer.normalizer.normalize_str
        self._split = tokenizer.pre_tokenizer.pre_tokenize_str
        with open(path, encoding="utf-8") as file:
            parts = json.load(file)
        self.ids: dict[str, int] = parts["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in parts["added_tokens"]}
        self.end = parts["model"]["end_of_word_suffix"]
        pairs = [(self.ids[a], self.ids[b], self.ids[a + b]) for a, b in parts["model"]["merges"]]
        self._ranks = {one << 32 | two: rank for rank, (one, two, _) in enumerate(pairs)}
        self._merged = [merged for *_, merged in pairs]
        self._specials = re.compile("(" + "|".join(map(re.escape, self.special)) + ")")
        spelled = {i: token for token, i in (self.ids | self.special).items()}
        self.spelled = pa.array([spelled.get(i) for i in range(max(spelled) + 1)])
        self.merged = lru_cache(maxsize=100_000)(self.merge)

    def words(self, text: str) -> list[str]:
        """The text's words as the vocabulary spells them; special tokens stay whole."""
        if text.isascii() and text.isprintable() and not self._specials.search(text):
            return PLAIN_WORDS.findall(text.lower())
        found = []
        for part in self._specials.split(text):
            found += [part] if part in self.special else [word for word, _ in self._split(self._normalize(part))]
        return found

    def merge(self, word: str) -> tuple[int, ...]:
        """A word's token ids: of all neighbours the pair of lowest rank is merged, the leftmost first, until none is left."""
        if word in self.special:
            return (self.special[word],)
        ids = [self.ids[letter] for letter in word[:-1]] + [self.ids[word[-1] + self.end]]
        if len(ids) > LONG_WORD:
            return self._merge_long(ids)
        rank_of, none = self._ranks.get, len(self._merged)
        ranks = [rank_of(one << 32 | two, none) for one, two in pairwise(ids)]
        while ranks and (rank := min(ranks)) < none:
            i = ranks.index(rank)
            ids[i : i + 2] = [merged] = [self._merged[rank]]
            del ranks[i]
            if i:
                ranks[i - 1] = rank_of(ids[i - 1] << 32 | merged, none)
            if i < len(ranks):
                ranks[i] = rank_of(merged << 32 | ids[i + 1], none)
        return tuple(ids)

    def _merge_long(self, ids: list[int]) -> tuple[int, ...]:
        """As :meth:`merge`, with a queue of pairs, so that time grows little faster than the word."""
        before, after = list(range(-1, len(ids) - 1)), [*range(1, len(ids)), -1]
        rank_of = lambda i: self._ranks.get(ids[i] << 32 | ids[after[i]]) if i >= 0 and after[i] >= 0 else None
        queue = [(rank, i) for i in range(len(ids)) if (rank := rank_of(i)) is not None]
        heapq.heapify(queue)
        while queue:
            rank, i = heapq.heappop(queue)
            if ids[i] is None or rank_of(i) != rank:
                continue  # one of the two was merged meanwhile
            gone = after[i]
            ids[i], ids[gone], after[i] = self._merged[rank], None, after[gone]
            if after[i] >= 0:
                before[after[i]] = i
            for start in (before[i], i):
                if (new := rank_of(start)) is not None:
                    heapq.heappush(queue, (new, start))
        return tuple(i for i in ids if i is not None)

    def encode(self, texts: pa.Array, lexicon: Lexicon) -> pa.ListArray:
        """The token ids of each text."""
        pieces = pc.ascii_split_whitespace(texts)
        per_text = pc.list_value_length(pieces).to_numpy(zero_copy_only=False)
        pieces = pc.dictionary_encode(pieces.flatten())
        split = [self.words(piece) for piece in pieces.dictionary.to_pylist()]
        words = pc.dictionary_encode(pa.array([word for own in split for word in own], pa.string()))
        distinct = words.dictionary.to_pylist()
        known, ids = lexicon.look_up([word.encode() for word in distinct])
        merged = [self.merged(distinct[i]) for i in np.flatnonzero(~known)]
        ids = pa.concat_arrays([ids, pa.array(merged, ids.type)])
        row = np.arange(len(distinct))
        row[~known] = len(distinct) + np.arange(len(merged))
        per_piece = regrouped(ids.take(pa.array(row).take(words.indices)), np.fromiter(map(len, split), np.int64, len(split)))
        return regrouped(per_piece.take(pieces.indices), per_text)

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """The text that the ids spell: their tokens, joined by spaces."""
        flat = self.spelled.take(ids.flatten())
        return pc.binary_join(pa.ListArray.from_arrays(pc.subtract(ids.offsets, ids.offsets[0]), flat), " ")


@lru_cache(maxsize=1)
def word_pieces(path: str) -> WordPieces:
    """One vocabulary per process."""
    return WordPieces(path)


@lru_cache(maxsize=1)
def mapped_lexicon(name: str) -> Lexicon:
    """The lexicon of a file shipped to this machine; all its processes share the mapped pages."""
    return Lexicon(np.load(SparkFiles.get(name), mmap_mode="r"))


def frequent_words(spark: SparkSession, texts: DataFrame, share: float = FREQUENT_SHARE) -> list[str]:
    """Words (runs of letters) that make up at least ``share`` of all words of the column ``text``."""
    words = texts.select(F.explode(F.split(F.lower("text"), r"[^\p{L}]+")).alias("word")).where("word != ''")
    counts = stored(spark, words.groupBy("word").count(), "words")
    total = counts.agg(F.sum("count")).first()[0] or 0
    return [r["word"] for r in counts.where(F.col("count") >= total * share).select("word").collect()]


def ship_lexicon(spark: SparkSession, words: list[str], pieces: WordPieces) -> str:
    """Compile the words into a lexicon, put it into the shared folder and send it to all workers; returns its name."""
    split = {word for text in words for word in pieces.words(text)}
    flat = compile_lexicon((word.encode(), pieces.merge(word)) for word in split)
    sink = pa.BufferOutputStream()
    np.save(sink, flat)
    folder = work_path(spark, "lexicon").removesuffix("/data")
    name = folder.rsplit("/", 1)[1] + ".npy"  # files sent to workers need distinct names
    target = spark._jvm.org.apache.hadoop.fs.Path(folder, name)
    file = target.getFileSystem(spark._jsc.hadoopConfiguration()).create(target)
    file.write(bytearray(sink.getvalue().to_pybytes()))
    file.close()
    spark.sparkContext.addFile(f"{folder}/{name}")
    return name


def slices(batch: pa.RecordBatch, column: str, most_bytes: int) -> Iterator[pa.RecordBatch]:
    """The batch in runs of rows whose texts hold about ``most_bytes``; a longer text stands alone."""
    size = np.cumsum(pc.binary_length(batch[column]).to_numpy(zero_copy_only=False))
    start = 0
    while start < len(batch):
        end = max(start + 1, int(np.searchsorted(size, (size[start - 1] if start else 0) + most_bytes, "right")))
        yield batch.slice(start, end - start)
        start = end


def encode_documents(
    spark: SparkSession, docs: DataFrame, key: str = "doc_id", text: str = "text", tokenizers: str | None = None, decode: bool = False
) -> DataFrame:
    """Token ids of every whole text: the key and ``ids``, an array of integers.

    With ``decode``, the column ``decoded`` holds the text that the ids spell, as
    :func:`decode_documents` adds it, without a second pass through Python.

    Ids equal those of the ``tokenizers`` library without added special tokens; special tokens
    written in a text count as such.  A null or empty text has no ids.  Rows that repeat a key are
    encoded each; null keys stay; other columns are ignored; an empty table gives an empty result.
    """
    path = os.path.join(tokenizers or tokenizer_dir(), WORD_BPE)
    rows = docs.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    lexicon = ship_lexicon(spark, frequent_words(spark, rows), word_pieces(path))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces, known = word_pieces(path), mapped_lexicon(lexicon)
        for batch in batches:
            for part in slices(batch, "text", BATCH_BYTES):
                ids = pieces.encode(part["text"], known)
                spelled = {"decoded": pieces.decode(ids)} if decode else {}
                yield pa.RecordBatch.from_pydict({"key": part["key"], "ids": ids} | spelled)

    kind = rows.schema["key"].dataType.simpleString()
    spelled = ", decoded string" if decode else ""
    return rows.mapInArrow(encode, f"key {kind}, ids array<int>{spelled}").withColumnRenamed("key", key)


def decode_documents(encoded: DataFrame, ids: str = "ids", tokenizers: str | None = None) -> DataFrame:
    """Add ``decoded``, the text that the ids spell, as the ``tokenizers`` library decodes them with special tokens kept."""
    path = os.path.join(tokenizers or tokenizer_dir(), WORD_BPE)

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column("decoded", word_pieces(path).decode(batch[ids]))

    columns = ", ".join(f"`{c}` {kind}" for c, kind in encoded.dtypes)
    return encoded.mapInArrow(spell, f"{columns}, decoded string")


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number and checksum of every document's token ids, and the checksum of the text they decode to."""
    coded = encode_documents(spark, read_table(spark, tables_dir, "documents"), decode=True)
    return coded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
