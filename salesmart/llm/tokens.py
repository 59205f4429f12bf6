"""Byte-level BPE token ids of whole texts, with a per-process cache of words."""

from __future__ import annotations

import base64
import os
import re
from functools import lru_cache

import numpy as np
import tiktoken

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
BYTE_BPE = "byte_bpe_50k.tiktoken"
END_OF_TEXT, END_OF_TEXT_ID = "<|endoftext|>", 50256

_TWO_SPACES = re.compile(r"\s\s")
_LONE_SPACE = re.compile(r"(?<=\S) (?=\S)")


def tokenizer_dir() -> str:
    """Folder of the tokenizer files, from the environment variable TOKENIZER_DIR."""
    return os.environ["TOKENIZER_DIR"]


def byte_bpe(folder: str) -> tiktoken.Encoding:
    with open(os.path.join(folder, BYTE_BPE), "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("byte_bpe", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


class _Words(dict):
    """Token ids, as little-endian 32-bit bytes, of each word with one space before it."""

    def __init__(self, encode, most: int):
        super().__init__()
        self.encode, self.most = encode, most

    def __missing__(self, word: str) -> bytes:
        ids = np.array(self.encode(" " + word), "<u4").tobytes()
        if len(word) <= 64:
            if len(self) >= self.most:
                self.clear()
            self[word] = ids
        return ids


class Tokenizer:
    """Encodes texts piece by piece.

    The split pattern never joins characters across a single space that stands
    between two non-space characters, so a text is cut there and each piece is
    encoded once for as long as it stays in the cache.
    """

    def __init__(self, folder: str, cached_words: int = 400_000):
        self._encode = byte_bpe(folder).encode_ordinary
        self._words = _Words(self._encode, cached_words)

    def ids(self, text: str) -> bytes:
        """The text's token ids as little-endian unsigned 32-bit integers; a written end-of-text token has its own id."""
        if END_OF_TEXT in text:
            return np.array(END_OF_TEXT_ID, "<u4").tobytes().join(map(self.ids, text.split(END_OF_TEXT)))
        if not text:
            return b""
        words = _LONE_SPACE.split(text) if _TWO_SPACES.search(text) else text.split(" ")
        first = np.array(self._encode(words[0]), "<u4").tobytes()
        return first + b"".join(map(self._words.__getitem__, words[1:]))


@lru_cache(maxsize=1)
def tokenizer(folder: str) -> Tokenizer:
    """One tokenizer per Python worker process."""
    return Tokenizer(folder)
