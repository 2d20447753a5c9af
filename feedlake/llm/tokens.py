"""Byte-level BPE ids of whole texts, remembered by word."""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken

RANKS_FILE = "byte_bpe_50k.tiktoken"
#: How the vocabulary's own pre-tokenizer cuts a text before merging bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: The vocabulary's own mark for the end of a text; it is one token wherever it stands in a text.
END_MARK, END_MARK_ID = "<|endoftext|>", 50256
#: Words remembered at a time, and the characters of the longest; every task holds them beside its texts.
MEMORY, LONGEST = 100_000, 40

# a space that does not begin a word: there a text cannot be cut at its spaces
_LOOSE_SPACE = re.compile(r" (?=\s|\Z)")


class ByteTokens:
    """Ids as little-endian unsigned 32-bit numbers.

    No token reaches over the space before a word, so each word is encoded once and looked up afterwards.
    """

    def __init__(self, folder: str):
        with open(os.path.join(folder, RANKS_FILE), "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self._encoding = tiktoken.Encoding("byte_bpe", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self._known: dict[str, bytes] = {}

    def _plain(self, text: str) -> bytes:
        return np.array(self._encoding.encode_ordinary(text), dtype="<u4").tobytes()

    def encode(self, text: str) -> bytes:
        if END_MARK in text:
            return np.array([END_MARK_ID], dtype="<u4").tobytes().join(self.encode(part) for part in text.split(END_MARK))
        if _LOOSE_SPACE.search(text):
            return self._plain(text)
        first, *words = text.split(" ")
        known = self._known
        ids = [known.get(word) for word in words]
        if None in ids:
            for k, word in enumerate(words):
                if ids[k] is None:
                    ids[k] = known.get(word) or self._plain(" " + word)
                    if len(word) <= LONGEST:
                        if len(known) >= MEMORY:
                            known.clear()
                        known[word] = ids[k]
        return self._plain(first) + b"".join(ids)


def encoded(texts: pa.Array, tokens: ByteTokens) -> Iterator[bytes]:
    """Ids of each text, one text after the other; NULL counts as an empty text."""
    return (tokens.encode(text.as_py() or "") for text in texts)


def tokenizer_folder(folder: str | None) -> str:
    """The folder of vocabulary files: the argument, else the environment variable TOKENIZER_DIR."""
    return folder or os.environ["TOKENIZER_DIR"]
