"""Byte-level BPE token ids with a per-worker cache of words."""

from __future__ import annotations

import base64
import os
import re
from functools import lru_cache

import numpy as np

#: Split of a text into pieces that are merged on their own, as the rank files expect.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Words whose ids a worker remembers; the cache starts anew beyond that.
CACHED_WORDS = 400_000

#: Stands for the first id after the ranks where special tokens are told apart.
END_OF_TEXT = "<|endoftext|>"

_WIDE_SPACE = re.compile(r"\s\s")


class _Words(dict):
    """Ids (little-endian unsigned 32-bit) of a word that follows a space."""

    def __init__(self, encode):
        super().__init__()
        self.encode = encode

    def __missing__(self, word: str) -> bytes:
        ids = np.array(self.encode(" " + word), "<u4").tobytes()
        self[word] = ids
        return ids


class Bpe:
    """Encoder of one rank file.

    ``encode`` takes strings of special tokens as ordinary text, ``encode_special``
    gives them their own id.

    A piece never spans a single space between two other characters, except
    as its first character, so a text can be encoded word by word. Texts with
    wider spaces are encoded whole.
    """

    def __init__(self, path: str):
        import tiktoken
        with open(path, "rb") as lines:
            ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
        self._encode = tiktoken.Encoding(os.path.basename(path), pat_str=PATTERN,
                                         mergeable_ranks=ranks, special_tokens={}).encode_ordinary
        self._words = _Words(self._encode)
        self._end = np.array([len(ranks)], "<u4").tobytes()

    def encode(self, text: str | None) -> bytes:
        """Token ids as little-endian unsigned 32-bit integers."""
        if not text:
            return b""
        if _WIDE_SPACE.search(text):
            return np.array(self._encode(text), "<u4").tobytes()
        if len(self._words) > CACHED_WORDS:
            self._words.clear()
        first, *rest = text.split(" ")
        return np.array(self._encode(first), "<u4").tobytes() + b"".join(
            map(self._words.__getitem__, rest))

    def encode_special(self, text: str | None) -> bytes:
        """As ``encode``, with one id for each ``END_OF_TEXT``; the text between is encoded apart."""
        return self._end.join(map(self.encode, (text or "").split(END_OF_TEXT)))


@lru_cache(4)
def encoder(folder: str, name: str) -> Bpe:
    """The encoder of ``<folder>/<name>.tiktoken``, loaded once per worker."""
    return Bpe(os.path.join(folder, f"{name}.tiktoken"))


def default_folder() -> str:
    """The tokenizer folder named by the environment variable TOKENIZER_DIR."""
    return os.environ["TOKENIZER_DIR"]
