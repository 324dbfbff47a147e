"""Words and word n-grams of whole Arrow batches as hashes, without a Python string per document.

A word is a run of characters other than the six ASCII blanks (space, tab,
line feed, vertical tab, form feed, carriage return).  All six are single
bytes in UTF-8, so words are found on the raw column buffer.  Hashes are 64
bits wide and the same on every machine.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLANKS = b" \t\n\x0b\x0c\r"
# Bytes worked on at a time; tables of 8 bytes per byte of text stay small.
CHUNK_BYTES = 512 << 10
_BASE = np.uint64(0x9E3779B97F4A7C13 | 1)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_powers: dict[int, np.ndarray] = {}
_BLANK = np.zeros(256, bool)
_BLANK[list(BLANKS)] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _powers_of(base: np.uint64, n: int) -> np.ndarray:
    table = _powers.get(int(base))
    if table is None or len(table) < n:
        table = np.full(max(n, CHUNK_BYTES + 1), base, dtype=np.uint64)
        table[0] = 1
        table = np.cumprod(table, dtype=np.uint64)
        if n <= 4 * CHUNK_BYTES:
            _powers[int(base)] = table
    return table[:n]


def running_hash(data: np.ndarray) -> np.ndarray:
    """Sums from which ``span_hash`` gives the hash of any stretch of ``data``."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _powers_of(_BASE, len(data)), out=sums[1:])
    return sums


def span_hash(sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hashes of stretches; equal bytes have equal hashes wherever they stand."""
    return mix((sums[end] - sums[start]) * _powers_of(_INVERSE, len(sums))[start])


def hash_parts(sums: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sums and factors at chosen places, for hashing many stretches between them.

    ``mix((sum at end - sum at start) * factor at start)`` equals ``span_hash``.
    """
    return sums[at], _powers_of(_INVERSE, len(sums))[at]


@dataclass
class Words:
    """Words of consecutive texts: ``start`` and ``end`` are byte positions in ``data``."""

    data: np.ndarray
    offsets: np.ndarray
    start: np.ndarray
    end: np.ndarray
    doc: np.ndarray
    hash: np.ndarray

    @property
    def docs(self) -> int:
        return len(self.offsets) - 1

    def counts(self) -> np.ndarray:
        return np.bincount(self.doc, minlength=self.docs)


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a string array and the byte offset of each text; a null text is empty."""
    if texts.null_count:
        texts = texts.fill_null("")
    wide = pa.types.is_large_string(texts.type)
    offsets = np.frombuffer(texts.buffers()[1] or b"\0" * 8, dtype=np.int64 if wide else np.int32)
    offsets = offsets[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    if not len(offsets):
        offsets = np.zeros(1, np.int64)
    data = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


def chunks(texts: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a batch into runs of whole texts of about ``limit`` bytes: (first row, bytes, offsets)."""
    data, offsets = text_buffer(texts)
    first, rows = 0, len(offsets) - 1
    while first < rows:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, side="right")) - 1)
        yield first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def lower_letters(data: np.ndarray) -> np.ndarray:
    """The bytes with A-Z folded to a-z."""
    return _LOWER[data]


def word_bounds(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and the text that it stands in."""
    n = len(data)
    inside = ~_BLANK[data]
    edge = np.zeros(n + 1, bool)
    edge[offsets] = True
    before = np.ones(n, bool)
    before[1:] = ~inside[:-1]
    after = np.ones(n, bool)
    after[:-1] = ~inside[1:]
    start = np.flatnonzero(inside & (before | edge[:-1]))
    end = np.flatnonzero(inside & (after | edge[1:])) + 1
    return start, end, np.searchsorted(offsets, start, side="right") - 1


def find_words(data: np.ndarray, offsets: np.ndarray, lower: bool = False) -> Words:
    """All words of the texts, in order, with their hashes; ``lower`` folds A-Z first."""
    if lower:
        data = lower_letters(data)
    start, end, doc = word_bounds(data, offsets)
    return Words(data, offsets, start, end, doc, span_hash(running_hash(data), start, end))


def windows(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words inside one text, and the index of each run's first word."""
    n = len(words.hash) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    h = words.hash[:n].copy()
    for k in range(1, size):
        h = mix(h * np.uint64(0x9E3779B97F4A7C15) + words.hash[k : k + n])
    at = np.flatnonzero(words.doc[:n] == words.doc[size - 1 :])
    return h[at], at


def shingle_sets(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of every text, sorted by text and hash: (hashes, text of each).

    A text with fewer than ``size`` words has its whole word sequence as its
    only shingle; a text without words has none.
    """
    h, at = windows(words, size)
    doc = words.doc[at]
    counts = words.counts()
    short = np.flatnonzero((counts > 0) & (counts < size))
    if len(short):
        first = np.concatenate([[0], np.cumsum(counts)])[short]
        whole = mix(counts[short].astype(np.uint64))
        for k in range(size - 1):
            has = counts[short] > k
            whole[has] = mix(whole[has] * np.uint64(0x9E3779B97F4A7C15) + words.hash[first[has] + k])
        h, doc = np.concatenate([h, whole]), np.concatenate([doc, short])
    order = np.argsort(h)
    order = order[np.argsort(doc[order].astype(np.uint32), kind="stable")]
    h, doc = h[order], doc[order]
    new = np.ones(len(h), bool)
    new[1:] = (h[1:] != h[:-1]) | (doc[1:] != doc[:-1])
    return h[new], doc[new]
