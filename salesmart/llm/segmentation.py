"""Sampled SentencePiece segmentations without replacement.

All ways to cut a text into pieces of a SentencePiece vocabulary form a lattice.
Each piece gets a probability by its rank in the vocabulary, and every path a
Gumbel-perturbed log-probability; the k paths with the largest ones are k distinct
samples without replacement.  A best-first search finds them from the top down: a
path passes its perturbed value on, and all alternatives along it get their best
value at once, so only paths that are returned are ever spelled out.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from functools import lru_cache
from heapq import heappop, heappush
from itertools import chain
from math import exp, expm1, log, log1p
from random import Random

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from salesmart.llm.tokens import tokenizer_dir
from salesmart.sources.tables import read_table

MODEL = "piece_bpe_32k.model"
SAMPLES = 2
BATCH_CHARS = 1_200_000
SPACE = "▁"
WIDTH = 16  # characters of the longest piece, a multiple of 8
LEAST_CHANCE = 2e-6

_MIX = np.uint64(0x9E3779B97F4A7C15)
_MIX_2 = np.uint64(0xC2B2AE3D27D4EB4F)


class Vocabulary:
    """Pieces of a model as a prefix tree by length, with log-probabilities that fall with their rank."""

    def __init__(self, folder: str):
        own = model(folder)
        normal = [i for i in range(len(own)) if not (own.is_control(i) or own.is_unknown(i) or own.is_byte(i))]
        pieces = {own.id_to_piece(i): i for i in normal}
        pieces = {piece: i for piece, i in pieces.items() if SPACE not in piece[1:]}  # a piece stays within a word
        self.bytes = np.array([own.piece_to_id(f"<0x{b:02X}>") for b in range(256)], np.uint32)
        total = float(np.log((1 / (1 + np.arange(len(own)))).sum()))
        self.rarest = -np.log(len(own)) - total
        self.weights = np.full(len(own) + 1, -np.inf, np.float32)  # the last one stands for "no piece"
        self.weights[normal] = [-np.log(1 - own.get_score(i)) - total for i in normal]
        self.by_length = []
        for length in range(1, WIDTH + 1):
            some = sorted({piece[:length] for piece in pieces if len(piece) >= length})
            codes = np.array([[ord(c) for c in piece] for piece in some], np.uint64).reshape(len(some), length)
            hashes = np.zeros(len(some), np.uint64)
            for column in codes.T:
                hashes = hashes * _MIX + column
            order = np.argsort(hashes)
            self.by_length.append((hashes[order], np.array([pieces.get(piece, -1) for piece in some], np.int32)[order]))


def equal_endings(codes: np.ndarray, left: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number the distinct word endings: the number of the one at each node, and the first node of each.

    ``left`` counts the characters from a node to its word's end.
    """
    powers = np.full(len(codes), _MIX)
    powers[0] = 1
    powers = np.cumprod(powers)
    inverse = np.full(len(codes), np.uint64(pow(int(_MIX), -1, 2**64)))
    inverse[0] = 1
    sums = np.append(np.uint64(0), np.cumsum((codes + np.uint64(1)) * powers))
    nodes = np.arange(len(codes))
    hashes = (sums[nodes + left] - sums[nodes]) * np.cumprod(inverse)
    number = pa.array(hashes).dictionary_encode().indices.to_numpy()
    first = np.empty(number.max() + 1, np.int64)
    first[number[::-1]] = nodes[::-1]
    # Equal hashes mean equal endings only if their first characters and what follows are equal too.
    like, after = first[number], np.append(number, -1)
    same = (codes == codes[like]) & (left == left[like]) & ((left == 1) | (after[nodes + 1] == after[like + 1]))
    return (number, first) if same.all() else (nodes, nodes)


class Lattice:
    """Piece lattices of a set of words; a node is a character position in their joined text.

    A piece of length ``n`` from a node has the number ``node * WIDTH + n - 1``.  Pieces with a
    chance below ``least`` at their place are left out.  What lies ahead of a node depends on the
    ending of its word alone, so each distinct ending is worked out once.
    """

    def __init__(self, vocabulary: Vocabulary, words: list[str], least: float = LEAST_CHANCE):
        text = "".join([SPACE + word for word in words])
        self.codes = codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64)
        lengths = np.fromiter(map(len, words), np.int64, len(words)) + 1
        ends = np.cumsum(lengths)
        self.starts, self.end = ends - lengths, np.repeat(ends, lengths)
        self.is_start = np.zeros(len(codes), bool)
        self.is_start[self.starts] = True
        left = self.end - np.arange(len(codes))
        number, first = equal_endings(codes, left)
        ids = np.full((len(first), WIDTH), -1, np.int32)
        rows, hashes = np.arange(len(first)), np.zeros(len(first), np.uint64)
        for i, (known, pieces) in enumerate(vocabulary.by_length):
            inside = left[first[rows]] > i
            rows = rows[inside]
            hashes = hashes[inside] * _MIX + codes[first[rows] + i]
            at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
            hit = known[at] == hashes
            rows, hashes = rows[hit], hashes[hit]
            ids[rows, i] = pieces[at[hit]]
        # A character without a piece is written as its bytes.
        codes = codes[first]
        sizes = 1 + (codes > 0x7F).astype(int) + (codes > 0x7FF) + (codes > 0xFFFF)
        single = np.where(ids[:, 0] < 0, sizes * vocabulary.rarest, vocabulary.weights[ids[:, 0]])
        # Log-sum of all ways from a node to the end of its word, from the end backwards.
        kind = np.float32 if least else np.float64
        chances, cumulated = np.zeros(ids.shape, kind), np.ones(ids.shape, kind)
        rest = np.zeros(len(first), kind)
        left = left[first]
        by_left = np.argsort(left, kind="stable")
        bounds = np.searchsorted(left[by_left], np.arange(1, int(left.max()) + 2))
        for distance, (low, high) in enumerate(zip(bounds[:-1], bounds[1:], strict=True), 1):
            rows, width = by_left[low:high], min(distance, WIDTH)
            known = ids[rows, :width].T
            width = max(1, int(np.flatnonzero((known >= 0).any(axis=1)).max(initial=0)) + 1)
            ways = vocabulary.weights[known[:width]].astype(kind, copy=False)  # a row for each length
            ways[0] = single[rows]
            for i in range(min(width, distance - 1)):
                ways[i] += rest[number[first[rows] + i + 1]]
            top = ways.max(axis=0)
            ways = np.exp(ways - top)
            total = ways.sum(axis=0)
            rest[rows] = top + np.log(total)
            ways[ways < least * total] = 0
            ways /= ways.sum(axis=0)
            chances[rows, :width] = ways.T
            cumulated[rows, :width] = np.cumsum(ways, axis=0).T
        self.ids, self.chances, self.cumulated = ids[number].ravel(), chances[number].ravel(), cumulated[number]

    def walk(self, nodes: np.ndarray, seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sample a way from each node to its word's end: the pieces in text order, and where those of each node begin."""
        ends, active, passed = self.end[nodes], np.arange(len(nodes)), []
        taken = np.zeros(len(nodes) + 1, np.int64)
        while len(active):
            seeds = (seeds ^ (seeds >> np.uint64(29))) * _MIX_2 + _MIX
            chance = ((seeds >> np.uint64(41)).astype(np.float32) + np.float32(0.5)) * np.float32(2**-23 * (1 - 2e-6))
            lower = self.cumulated[nodes] < chance[:, None]
            length = np.bitwise_count(lower.view(np.uint64)) @ np.ones(WIDTH // 8, np.uint8)
            passed.append((active, nodes * WIDTH + length))
            taken[active + 1] += 1
            nodes = nodes + length + 1
            on = np.flatnonzero(nodes < ends)
            active, nodes, ends, seeds = active[on], nodes[on], ends[on], seeds[on]
        first = np.cumsum(taken)
        out = np.empty(first[-1], np.int64)
        for step, (active, pieces) in enumerate(passed):
            out[first[active] + step] = pieces
        return out, first


class Search:
    """Best-first search for the paths of one text with the largest perturbed log-probabilities.

    Paths not yet found lie in disjoint regions.  A region holds the paths that leave a
    known one at a step from ``low`` to ``high``, by a piece that is not in ``tried``.
    """

    def __init__(self, lattice: Lattice, words: np.ndarray, seed: int):
        self.lattice, self.starts, self.random = lattice, lattice.starts[words], Random(seed)
        self.paths: list[tuple[np.ndarray, np.ndarray]] = []
        self.regions: list[tuple[float, int, int, int, tuple[int, ...]]] = []
        self.prefix, self.after, self.word = np.zeros(0, np.int64), self.starts, 0
        self.value = -log(self.random.expovariate(1))

    def add(self, pieces: np.ndarray) -> None:
        """Complete the current prefix by sampled pieces; all other ways to complete it form a region."""
        path = np.concatenate([self.prefix, pieces]) if len(self.prefix) else pieces
        costs = np.zeros(len(path) + 1)
        np.cumsum(-np.log(self.lattice.chances[path]), out=costs[1:], dtype=np.float64)
        self.paths.append((path, costs))
        self.open(len(self.paths) - 1, len(self.prefix), len(path))

    def open(self, path: int, low: int, high: int, tried: tuple[int, ...] = ()) -> None:
        """Note a region with its largest perturbed value, which lies below the current one."""
        costs = self.paths[path][1]
        if tried:
            mass = float(self.untried(path, low, tried).sum())
        else:
            mass = -expm1(costs[low] - costs[high])
        if mass > 0:
            location = log(mass) - costs[low]
            value = location - float(np.logaddexp(location - self.value, log(self.random.expovariate(1))))
            heappush(self.regions, (-value, path, low, high, tried))

    def untried(self, path: int, step: int, tried: tuple[int, ...]) -> np.ndarray:
        """Chances of the pieces at a step of a path, without those tried."""
        node = int(self.paths[path][0][step]) // WIDTH
        chances = self.lattice.chances[node * WIDTH : (node + 1) * WIDTH].astype(np.float64)
        chances[list(tried)] = 0
        return chances

    def leave(self) -> bool:
        """Take the best region's first step away from its known path; false if no path is left."""
        if not self.regions:
            return False
        value, path, low, high, tried = heappop(self.regions)
        self.value = -value
        pieces, costs = self.paths[path]
        step = low
        if not tried:
            cost = costs[low] - log1p(self.random.random() * expm1(costs[low] - costs[high]))
            step += int(np.searchsorted(costs[low + 1 : high + 1], min(cost, np.nextafter(costs[high], 0)), side="right"))
            self.open(path, low, step)
            self.open(path, step + 1, high)
            tried = (int(pieces[step]) % WIDTH,)
        chances = np.cumsum(self.untried(path, step, tried))
        length = int(np.searchsorted(chances, self.random.random() * chances[-1], side="right"))
        self.open(path, step, step + 1, (*tried, length))
        node = int(pieces[step]) // WIDTH
        self.prefix = np.append(pieces[:step], node * WIDTH + length)
        self.word = int(self.lattice.is_start[self.prefix // WIDTH].sum())
        self.after = self.starts[self.word :]
        if node + length + 1 < self.lattice.end[node]:
            self.word -= 1
            self.after = np.append(node + length + 1, self.after)
        return True

    def samples(self) -> Iterator[tuple[np.ndarray, float, float]]:
        """Pieces, log-probability and log inclusion probability of each path found."""
        for path, costs in self.paths:
            included = 0.0
            if self.regions:
                gap = self.regions[0][0] - costs[-1]
                included = gap if gap < -30 else log(-expm1(-exp(min(gap, 700))))
            yield path, -float(costs[-1]), included


def sample_paths(lattice: Lattice, texts: list[np.ndarray], seeds: list[int], samples: int) -> list[Search]:
    """Find up to ``samples`` distinct paths through the words of each text, one of all texts at a time."""
    every = active = [Search(lattice, words, seed) for words, seed in zip(texts, seeds, strict=True)]
    for sample in range(samples):
        if sample:
            active = [search for search in active if search.leave()]
        if not active:
            break
        counts = np.array([len(search.after) for search in active])
        bounds = np.append(0, np.cumsum(counts))
        words = np.arange(bounds[-1]) + np.repeat(np.array([search.word for search in active]) - bounds[:-1], counts)
        own = np.repeat(np.array([search.random.getrandbits(64) for search in active], np.uint64), counts)
        number = (words.astype(np.uint64) + np.uint64(1)) * _MIX
        pieces, first = lattice.walk(np.concatenate([search.after for search in active]), (own ^ (number ^ (number >> np.uint64(32)))) * _MIX_2)
        for search, low, high in zip(active, first[bounds[:-1]], first[bounds[1:]], strict=True):
            search.add(pieces[low:high])
    return every


def piece_ids(vocabulary: Vocabulary, lattice: Lattice, pieces: np.ndarray) -> np.ndarray:
    ids = lattice.ids[pieces]
    missing = np.flatnonzero(ids < 0)
    if not len(missing):
        return ids.astype("<u4")
    data = [chr(lattice.codes[piece // WIDTH]).encode("utf-8", "surrogatepass") for piece in pieces[missing]]
    spread = np.ones(len(ids), np.int64)
    spread[missing] = [len(d) for d in data]
    out = np.repeat(ids, spread).astype("<u4")
    out[np.repeat(ids < 0, spread)] = vocabulary.bytes[np.frombuffer(b"".join(data), np.uint8)]
    return out


@lru_cache(maxsize=1)
def model(folder: str) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_file=os.path.join(folder, MODEL))


@lru_cache(maxsize=1)
def vocabulary(folder: str) -> Vocabulary:
    return Vocabulary(folder)


def segment_texts(
    pieces: Vocabulary, keys: list[int], texts: list[str], samples: int, least: float = LEAST_CHANCE
) -> Iterator[tuple[int, int, float, float, bytes]]:
    """For each text its samples: text number, sample number, log-probability, log inclusion probability, ids.

    A text with fewer likely segmentations than ``samples`` is searched again among all it has.
    """
    split = [text.split(" ") if text else [] for text in texts]
    place = {word: i for i, word in enumerate(dict.fromkeys(chain.from_iterable(split)))}
    some, few = [number for number, words in enumerate(split) if words], []
    yield from ((number, 0, 0.0, 0.0, b"") for number, words in enumerate(split) if not words)
    if some:
        lattice = Lattice(pieces, list(place), least)
        at = [np.fromiter(map(place.__getitem__, split[number]), np.int64, len(split[number])) for number in some]
        for number, search in zip(some, sample_paths(lattice, at, [keys[number] for number in some], samples), strict=True):
            if least and len(search.paths) < samples:
                few.append(number)
                continue
            for sample, (path, chance, included) in enumerate(search.samples()):
                yield number, sample, chance, included, piece_ids(pieces, lattice, path).tobytes()
    if few:
        again = segment_texts(pieces, [keys[number] for number in few], [texts[number] for number in few], samples, 0)
        yield from ((few[number], *sample) for number, *sample in again)


def encode_samples(
    docs: DataFrame, key: str = "doc_id", text: str = "text", samples: int = SAMPLES, tokenizers: str | None = None, decode: bool = False
) -> DataFrame:
    """Distinct sampled encodings of every text.

    Returns a row per text and sample: the key, ``sample`` from 0 in falling order of
    perturbed value, ``log_prob``, ``log_inclusion`` (of the chance that a draw of this
    size holds the sample) and ``ids`` as little-endian unsigned 32-bit integers.  Texts
    with fewer segmentations than ``samples`` return all they have, except those of a chance that
    double precision can't tell from none; where there are enough others, a piece with a chance
    below about two in a million at its place is never drawn.  The key seeds
    the draw, so equal rows get equal samples.  Null texts count as empty, and an
    empty text has one encoding without ids.  With ``decode``, the column ``decoded`` holds the
    text that the ids decode to, without a second pass through Python.
    """
    folder = tokenizers or tokenizer_dir()
    rows = docs.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    rows = rows.withColumn("seed", F.xxhash64("key").bitwiseAND(F.lit((1 << 63) - 1)))
    kind = rows.schema["key"].dataType.simpleString()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size = np.cumsum([0, *[len(text.as_py()) for text in batch["text"]]]) // BATCH_CHARS
            cuts = np.unique(size[:-1], return_index=True)[1] if len(batch) else []
            for low, high in zip(cuts, [*cuts[1:], len(batch)], strict=True):
                part = batch.slice(low, high - low)
                found = list(segment_texts(vocabulary(folder), part["seed"].to_pylist(), part["text"].to_pylist(), samples))
                number, sample, chance, included, ids = zip(*found, strict=True)
                columns = {
                    "key": part["key"].take(pa.array(number)),
                    "sample": pa.array(sample, pa.int32()),
                    "log_prob": pa.array(chance, pa.float64()),
                    "log_inclusion": pa.array(included, pa.float64()),
                    "ids": pa.array(ids, pa.binary()),
                }
                if decode:
                    columns["decoded"] = decode_ids(folder, ids)
                yield pa.record_batch(columns)

    out = f"key {kind}, sample int, log_prob double, log_inclusion double, ids binary{', decoded string' if decode else ''}"
    return rows.mapInArrow(encode, out).withColumnRenamed("key", key)


def decode_ids(folder: str, encodings: Iterable[bytes]) -> pa.Array:
    """The text of each encoding."""
    lists = (np.frombuffer(ids, "<u4").tolist() for ids in encodings)
    return pa.array([model(folder).decode(ids) if ids else "" for ids in lists], pa.string())


def decoded(ids: str = "ids", tokenizers: str | None = None):
    """Text of a column of encodings."""
    folder = tokenizers or tokenizer_dir()

    @F.arrow_udf("string")
    def decode(column: pa.Array) -> pa.Array:
        return decode_ids(folder, column.to_pylist())

    return decode(F.col(ids))


def sampled_encodings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sampled encodings of every row of ``documents``, with digests of the ids and of the text they decode to."""
    found = encode_samples(read_table(spark, tables_dir, "documents"), decode=True)
    return found.select(
        "doc_id",
        "sample",
        "log_prob",
        "log_inclusion",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"),
        F.md5("decoded").alias("text_md5"),
    )
