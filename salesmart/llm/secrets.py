"""Secrets left in texts: known forms, and random strings that a tokenizer compresses badly.

A byte-pair vocabulary spends few tokens on words and many on random characters.
A long run of letters and digits with few characters per token is therefore taken
for a key or password, unless it has the form of a digest or a common identifier.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm.tokens import byte_bpe, tokenizer_dir
from salesmart.sources.tables import read_table

KINDS = ("assign", "access", "hex", "random")
MASK = "[SECRET]"
CHARS_PER_TOKEN = 2.0

ASSIGN = re.compile(r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ASSIGN_WORDS = ("passw", "secret", "token", "api")
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
LEAST_RUN = 20
LONG_RUN = re.compile(rf"[A-Za-z0-9+/_=-]{{{LEAST_RUN},}}")
# Digests have these lengths in hexadecimal: MD5, SHA-1, SHA-224, SHA-256, SHA-384, SHA-512.
DIGEST = re.compile(r"(?i:[0-9a-f]{32}|[0-9a-f]{40}|[0-9a-f]{56}|[0-9a-f]{64}|[0-9a-f]{96}|[0-9a-f]{128})")
# UUIDs, and numbers such as those of accounts and parcels, with or without dashes.
IDENTIFIER = re.compile(r"(?i:[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12})|[0-9_-]+")


@lru_cache(maxsize=1)
def _encoding(folder: str):
    return byte_bpe(folder)


def is_random(run: str, folder: str) -> bool:
    """Whether a run of characters mixes letters and digits and takes many tokens for its length."""
    if DIGEST.fullmatch(run) or IDENTIFIER.fullmatch(run):
        return False
    if not (re.search("[0-9]", run) and re.search("[A-Za-z]", run)):
        return False
    return len(run) < CHARS_PER_TOKEN * len(_encoding(folder).encode_ordinary(run))


def find_secrets(text: str, folder: str) -> list[tuple[int, str, int]]:
    """Spans (start, kind, end) in code points, by start and then in the order of KINDS."""
    spans = []
    lower = text.lower()
    if any(word in lower for word in ASSIGN_WORDS):
        spans += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[1]) >= 6]
    if "AKIA" in text:
        spans += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if len(m[0]) >= 20]
    runs = [m.span() for m in LONG_RUN.finditer(text)]
    if runs:  # a hexadecimal run of 24 characters lies in one of these
        spans += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
        known = sorted((start, end) for start, _, end in spans)
        for start, end in runs:
            for s, e in [*((s, e) for s, e in known if s < end and start < e), (end, end)]:  # what lies beside known forms
                if s - start >= LEAST_RUN and is_random(text[start:s], folder):
                    spans.append((start, 3, s))
                start = max(start, e)
    return [(start, KINDS[kind], end) for start, kind, end in sorted(spans)]


def mask_secrets(text: str, folder: str) -> str:
    """The text with each secret, or run of overlapping ones, replaced by MASK."""
    out, at = [], 0
    for start, _, end in find_secrets(text, folder):
        if start >= at:
            out += [text[at:start], MASK]
        at = max(at, end)
    return "".join([*out, text[at:]])


def secret_spans(text: str = "text", tokenizers: str | None = None) -> Column:
    """Array of (kind, start, end) for a text column; null texts count as empty and have none."""
    folder = tokenizers or tokenizer_dir()

    @F.pandas_udf("array<struct<kind:string,start:long,end:long>>")
    def spans(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            found = [find_secrets(t or "", folder) for t in texts]
            yield pd.Series([[{"kind": k, "start": s, "end": e} for s, k, e in f] for f in found], dtype=object)

    return spans(F.col(text))


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def scanned_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every row of ``documents``: counts by kind, a digest of the known forms, and all spans."""
    docs = read_table(spark, tables_dir, "documents")
    found = docs.select("doc_id", secret_spans().alias("found"))

    def count(kind: str) -> Column:
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("found", lambda s: s["kind"] != "random")
    return found.select(
        "doc_id",
        *[count(kind) for kind in KINDS[:3]],
        F.sha2(_joined(base), 256).alias("base_sha256"),
        _joined(F.col("found")).alias("spans"),
        count("random"),
    )


def mask_documents(docs: DataFrame, tokenizers: str | None = None) -> DataFrame:
    """The same documents with the secrets in ``text`` masked, and ``n_chars``, if they have it, counted anew there.

    Null texts stay null, repeated rows stay repeated and all other columns are kept.
    """
    folder = tokenizers or tokenizer_dir()

    def mask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch["text"].to_pylist()
            lengths = batch["n_chars"].to_pylist() if "n_chars" in batch.schema.names else [None] * len(texts)
            for i, text in enumerate(texts):
                if text and (masked := mask_secrets(text, folder)) != text:
                    texts[i], lengths[i] = masked, len(masked)
            for name, values in (("text", texts), ("n_chars", lengths)):
                place = batch.schema.get_field_index(name)
                if place < 0:
                    continue
                field = batch.schema.field(place)
                batch = batch.set_column(place, field, pa.array(values, field.type))
            yield batch

    return docs.mapInArrow(mask, docs.schema)
