"""Words and word n-grams of whole texts as 64-bit hashes, found on the UTF-8 bytes of Arrow batches."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Text bytes worked on at a time; a longer single text is worked on alone.
SLICE_BYTES = 4 << 20
#: The same for steps that hold many numbers for each byte, so that a task needs little memory.
SHORT_SLICE_BYTES = 1 << 20

_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32
_BYTE_CODES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
_BASE = 0x9E3779B97F4A7C15 | 5
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers: dict[int, np.ndarray] = {}

#: Bytes inside a word when white space separates words: all but space and 0x09-0x0D.
SPACED = np.ones(256, dtype=bool)
SPACED[[0x20, *range(0x09, 0x0E)]] = False
#: Bytes inside a word when punctuation separates words too: digits, letters and everything beyond ASCII.
ALPHANUMERIC = np.zeros(256, dtype=bool)
ALPHANUMERIC[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True


@dataclass
class Words:
    """Words of a run of texts in order: `text` is each word's text, `bounds` each text's first word and the end."""

    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    text: np.ndarray
    bounds: np.ndarray


def text_slices(column: pa.Array | pa.ChunkedArray, size: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Runs of whole texts of about ``size`` bytes: first row, bytes, and each text's offsets. NULL is an empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    _, offset_buffer, data_buffer = column.buffers()
    offsets = np.frombuffer(offset_buffer, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data_buffer, dtype=np.uint8) if data_buffer else np.empty(0, dtype=np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, side="right")) - 1)
        own = offsets[first : last + 1]
        yield first, data[own[0] : own[-1]], own - own[0]
        first = last


def find_words(data: np.ndarray, offsets: np.ndarray, inside: np.ndarray) -> Words:
    """Maximal runs of bytes that `inside` holds for, never across two texts."""
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[offsets] = True
    word = inside[data]
    before = np.empty(len(data), dtype=bool)
    before[:1], before[1:] = False, word[:-1]
    after = np.empty(len(data), dtype=bool)
    after[-1:], after[:-1] = False, word[1:]
    starts = np.flatnonzero(word & (~before | edge[:-1]))
    ends = np.flatnonzero(word & (~after | edge[1:])) + 1
    bounds = np.searchsorted(starts, offsets)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(bounds))
    return Words(data, offsets, starts, ends, text, bounds)


def _power_table(base: int, size: int) -> np.ndarray:
    table = _powers.get(base)
    if table is None or len(table) < size:
        table = np.full(1 << size.bit_length(), base, dtype=np.uint64)
        table[0] = 1
        table = np.multiply.accumulate(table)
        if len(table) <= 2 * SLICE_BYTES:
            _powers[base] = table
    return table


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly; the same value always gives the same result."""
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return values ^ (values >> np.uint64(33))


def span_hashes(words: Words, starts: np.ndarray, ends: np.ndarray, fold: bool) -> np.ndarray:
    """Hash of the bytes of each span; `fold` takes A-Z as a-z."""
    codes = _BYTE_CODES[_FOLD] if fold else _BYTE_CODES
    sums = np.zeros(len(words.data) + 1, dtype=np.uint64)
    np.cumsum(codes[words.data] * _power_table(_BASE, len(words.data) + 1)[: len(words.data)], out=sums[1:])
    back = _power_table(_INVERSE, len(words.data) + 1)
    return mix((sums[ends] - sums[starts]) * back[starts] + (ends - starts).astype(np.uint64))


def word_hashes(words: Words, fold: bool = True) -> np.ndarray:
    return span_hashes(words, words.starts, words.ends, fold)


def ngram_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of every `size` neighbouring words, by first word; the caller leaves out those across two texts."""
    count = max(0, len(hashes) - size + 1)
    total = np.zeros(count, dtype=np.uint64)
    for k in range(size):
        total = total * np.uint64(_BASE) + hashes[k : k + count]
    return mix(total + np.uint64(size))
