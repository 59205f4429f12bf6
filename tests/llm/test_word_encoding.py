"""Word-level byte-pair encoding: the lexicon against a plain dictionary, ids and texts against the tokenizers library."""

from __future__ import annotations

import os
import random
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from salesmart.llm.lexicon import Lexicon, compile_lexicon
from salesmart.llm.tokens import tokenizer_dir
from salesmart.llm.word_encoding import WORD_BPE, decode_documents, encode_documents, encoded_documents, frequent_words, word_pieces

# Made-up texts with odd spacing, marks, special tokens and very long words.
TEXTS = [
    None, "", "   ", "Hello  World's <|endoftext|>x", "a<|startoftext|><|endoftext|>b<|ENDOFTEXT|>", "É ΑΣ ΟΔΟΣ é ́x İ I'S x'Re",
    "tab\tline\nfeed\vform\fend\r\n \x1c\x1d\x85\xa0 　᠎​﻿", "12,345.67 ½ ٣ x²", "中文字符 한국어 ไทย 🤖👩‍👩‍👧 \U0001f9ff",
    "a" * 3000, "lorem" * 900 + "!?" * 700, "don't can't we'll they've 'tis ''s", "각 ﬁ ǅ ß ẞ",
]


@pytest.fixture(scope="module")
def plain() -> Tokenizer:
    return Tokenizer.from_file(os.path.join(tokenizer_dir(), WORD_BPE))


def test_lexicon_knows_exactly_its_words():
    rng = random.Random(3)
    stems = ["".join(rng.choices("abc", k=rng.randint(1, 5))) for _ in range(300)]
    words = sorted({stem + end for stem in stems for end in ("", "ing", "ings", "é")})
    entries = {w.encode(): tuple(rng.choices(range(4), k=rng.randint(1, 4))) for w in words}
    flat = compile_lexicon(entries.items())
    lexicon = Lexicon(flat)
    asked = [*entries, b"", b"zzz", b"ab" * 40, *(w + b"i" for w in entries)]
    known, ids = lexicon.look_up(asked)
    assert known.tolist() == [w in entries for w in asked]
    assert ids.to_pylist() == [list(entries.get(w, ())) for w in asked]
    assert Lexicon(compile_lexicon([])).look_up([b"a", b""])[0].tolist() == [False, False]


def test_lexicon_shares_suffixes():
    stems = [f"{a}{b}{c}" for a in "bcdf" for b in "aeiou" for c in "lmnr"]
    flat = compile_lexicon(((stem + "ation").encode(), (number,)) for number, stem in enumerate(stems))
    # The last five letters are stored once: the arcs are those of the stems and five more.
    assert flat[1] == 4 + 20 + 80 + 5


def test_ids_and_texts_equal_the_library(spark, plain):
    rng = random.Random(1)
    letters = [*"abcdeABCDE  \n\t'’.,!-_019éÉßñçİıΣσς中🤖́̈", "<|endoftext|>", "'s", "the", "ing"]
    texts = TEXTS + ["".join(rng.choices(letters, k=rng.randint(1, 60))) for _ in range(1500)]
    docs = spark.createDataFrame([(i // 2, t, 1, "x") for i, t in enumerate(texts)], "doc_id long, text string, ids int, `key` string")
    got = decode_documents(encode_documents(spark, docs)).collect()
    expected = [plain.encode(t or "", add_special_tokens=False).ids for t in texts]
    decoded = [plain.decode(ids, skip_special_tokens=False) for ids in expected]
    assert sorted((r["doc_id"], r["ids"], r["decoded"]) for r in got) == sorted((i // 2, *x) for i, x in enumerate(zip(expected, decoded, strict=True)))
    assert encode_documents(spark, docs.limit(0)).count() == 0


def test_ids_do_not_depend_on_the_lexicon():
    pieces = word_pieces(os.path.join(tokenizer_dir(), WORD_BPE))
    texts = pa.array(["an unseen word beside seen ones", "seen seen unseenly"])
    words = {w for w in pieces.words("seen word beside ones")}
    some = Lexicon(compile_lexicon((w.encode(), pieces.merge(w)) for w in words))
    assert pieces.encode(texts, some).to_pylist() == pieces.encode(texts, Lexicon(compile_lexicon([]))).to_pylist()
    assert np.count_nonzero(some.look_up([b"seen", b"unseen"])[0]) == 1


def test_frequent_words_are_counted_over_all_texts(spark):
    docs = spark.createDataFrame([("The the THE",), ("the, cat",), (None,), ("dog x1",)], "text string")
    assert sorted(frequent_words(spark, docs, share=0.3)) == ["the"]


def test_documents_table(spark, sf001, plain):
    rows = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect()
    got = {r["doc_id"]: r for r in encoded_documents(spark, sf001).collect()}
    assert len(got) == len(rows)
    for r in rows:
        ids = plain.encode(r["text"] or "", add_special_tokens=False).ids
        digests = [sha256(x.encode()).hexdigest() for x in (" ".join(map(str, ids)), plain.decode(ids, skip_special_tokens=False))]
        assert list(got[r["doc_id"]])[1:] == [len(ids), *digests]
