"""Line-first cleaning: judge every line, drop the failures, then judge what is left.

A line fails for one of these reasons:

* navigation: many of its words are separators such as ``|`` or ``»``;
* punctuation: many of its words end in stray symbols or repeated marks;
* shouting: most of its letters are capitals;
* stutter: many of its words equal the word before;
* boilerplate: stock phrases of web pages make up much of it.  An article that
  mentions one stays.

A document is rejected when its base statistics are poor or when the failing
lines held too much of its text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.llm.words import Words, chunks, find_words, windows

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 8
MIN_DOC_WORDS = 20
MAX_REPEAT_PERCENT = 30
# Shares of a line's words or letters above which the line fails.  Lines of
# fewer than MIN_LINE_WORDS words are judged by boilerplate phrases alone.
MIN_LINE_WORDS = 4
MAX_SEPARATORS, MAX_MARKED, MAX_CAPITALS, MAX_STUTTER = 0.2, 0.3, 0.7, 0.3
# A line fails if stock phrases take this share of its bytes.
MIN_BOILERPLATE = 0.25
# A document must keep this share of its words.
MIN_KEPT = 0.5
#: Stock phrases of web pages, matched without regard to case.
BOILERPLATE = (
    "accept all cookies",
    "all rights reserved",
    "click here to",
    "enable javascript",
    "privacy policy",
    "sign up for our newsletter",
    "skip to content",
    "terms of service",
)


def _per(index: np.ndarray, size: int, weights: np.ndarray | None = None) -> np.ndarray:
    return np.bincount(index, weights=weights, minlength=size)[:size]


def _char_table(chars: bytes) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(chars)] = True
    return table


_SYMBOL, _SEPARATOR = _char_table(SYMBOLS), _char_table(b"|>/")
_MARK = _char_table(b"!?*#$%&<>|~^_=+")
_UPPER, _LOWER = np.zeros(256, bool), np.zeros(256, bool)
_UPPER[65:91] = True
_LOWER[97:123] = True


def repeated_words(words: Words, size: int = REPEAT_WINDOW) -> np.ndarray:
    """Per text, words covered by windows of ``size`` words that occur twice or more in it."""
    hashes, at = windows(words, size)
    doc = words.doc[at]
    order = np.lexsort((hashes, doc))
    h, d = hashes[order], doc[order]
    same = np.zeros(len(h) + 1, bool)
    same[1:-1] = (h[1:] == h[:-1]) & (d[1:] == d[:-1])
    first = at[order[same[1:] | same[:-1]]]
    cover = np.zeros(len(words.start) + 1, np.int64)
    np.add.at(cover, first, 1)
    np.add.at(cover, first + size, -1)
    return _per(words.doc[np.cumsum(cover[:-1]) > 0], words.docs)


class Lines:
    """Lines of a run of texts with their statistics."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        self.words = words = find_words(data, offsets)
        breaks = np.flatnonzero(data == 10)
        self.start = np.union1d(offsets[:-1][np.diff(offsets) > 0], breaks + 1)
        self.start = self.start[self.start < len(data)]
        self.doc = np.searchsorted(offsets, self.start, side="right") - 1
        n = len(self.start)
        # A line ends before its line feed or at the end of its text.
        following = np.append(self.start[1:], len(data))
        self.next = np.minimum(following, offsets[self.doc + 1])
        self.end = self.next - ((self.next > self.start) & (data[np.maximum(self.next - 1, 0)] == 10))
        line = np.searchsorted(self.start, words.start, side="right") - 1
        self.n_words = _per(line, n)
        last, first = data[words.end - 1], data[words.start]
        marks = np.concatenate([[0], np.cumsum(_MARK[data])])
        marked = marks[words.end] - marks[words.start] >= 2
        size = words.end - words.start
        # » and the middle dot are two bytes each, of which the first is the same.
        dots = (size == 2) & (first == 0xC2) & ((last == 0xBB) | (last == 0xB7))
        separators = dots | ((size <= 2) & _SEPARATOR[first] & _SEPARATOR[last])
        again = np.zeros(len(line), bool)
        again[1:] = (words.hash[1:] == words.hash[:-1]) & (line[1:] == line[:-1])
        upper = np.concatenate([[0], np.cumsum(_UPPER[data])])
        lower = np.concatenate([[0], np.cumsum(_LOWER[data])])
        capitals = upper[self.end] - upper[self.start]
        letters = capitals + lower[self.end] - lower[self.start]
        share = np.maximum(self.n_words, 1)
        self.failed = (self.n_words >= MIN_LINE_WORDS) & (
            (_per(line[separators], n) > MAX_SEPARATORS * share)
            | (_per(line[marked], n) > MAX_MARKED * share)
            | (capitals > MAX_CAPITALS * np.maximum(letters, 1))
            | (_per(line[again], n) > MAX_STUTTER * share)
        )
        self.line_of_word = line

    def fail_boilerplate(self, data: np.ndarray) -> None:
        """Fail every line that consists largely of stock phrases."""
        folded = data.tobytes().lower()
        covered = np.zeros(len(self.start), np.int64)
        for phrase in map(str.encode, BOILERPLATE):
            at = folded.find(phrase)
            while at >= 0:
                covered[np.searchsorted(self.start, at, side="right") - 1] += len(phrase)
                at = folded.find(phrase, at + len(phrase))
        self.failed |= (covered > 0) & (covered >= MIN_BOILERPLATE * (self.end - self.start))

    def repeated(self, data: np.ndarray) -> np.ndarray:
        """Per text, lines with a word that equal an earlier line of the text."""
        seen: set[tuple[int, bytes]] = set()
        counts = np.zeros(self.words.docs, np.int64)
        raw = data.tobytes()
        for k in np.flatnonzero(self.n_words > 0):
            key = (int(self.doc[k]), raw[self.start[k] : self.end[k]])
            if key in seen:
                counts[key[0]] += 1
            seen.add(key)
        return counts


def _judged(data: np.ndarray, offsets: np.ndarray) -> tuple[dict[str, np.ndarray], Lines]:
    lines = Lines(data, offsets)
    lines.fail_boilerplate(data)
    words, docs = lines.words, lines.words.docs
    points = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    symbols = np.concatenate([[0], np.cumsum(_SYMBOL[data])])
    n_words = words.counts()
    repeats = repeated_words(words)
    lost = _per(lines.doc, docs, lines.n_words * lines.failed).astype(np.int64)
    poor = (n_words < MIN_DOC_WORDS) | (100 * repeats > MAX_REPEAT_PERCENT * n_words)
    return {
        "n_words": n_words,
        "word_chars": _per(words.doc, docs, points[words.end] - points[words.start]).astype(np.int64),
        "n_symbols": symbols[offsets[1:]] - symbols[offsets[:-1]],
        "n_dup_lines": lines.repeated(data),
        "n_repeat_words": repeats,
        "n_failed_words": lost,
        "base_failed": poor,
        "kept": ~poor & (n_words - lost >= MIN_KEPT * n_words),
    }, lines


VERDICT = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "n_failed_words long, base_failed boolean, kept boolean"
)


def judge_lines(docs: DataFrame) -> DataFrame:
    """Statistics and verdict for every document, and its text without the failing lines.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  Returns
    ``doc_id``, ``cleaned`` (the whole lines that passed) and the columns of
    ``VERDICT``.  A null text has no words, fails the base rules, and stays
    null in ``cleaned``.  Repeated rows are judged each.  An empty table gives
    an empty result.
    """

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in chunks(batch.column(1)):
                found, lines = _judged(data, offsets)
                rows = len(offsets) - 1
                size = np.where(lines.failed, 0, lines.next - lines.start)
                keep = np.repeat(~lines.failed, lines.next - lines.start)
                ends = np.concatenate([[0], np.cumsum(_per(lines.doc, rows, size).astype(np.int64))])
                text = pa.StringArray.from_buffers(
                    rows, pa.py_buffer(ends.astype(np.int32).tobytes()), pa.py_buffer(data[keep].tobytes())
                )
                text = pc.if_else(batch.column(1).slice(first, rows).is_valid(), text, pa.scalar(None, pa.string()))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, rows), text, *map(pa.array, found.values())],
                    ["doc_id", "cleaned", *found],
                )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(judge, f"doc_id {kind}, cleaned string, {VERDICT}")


def clean_documents(docs: DataFrame) -> DataFrame:
    """Documents that pass, with failing lines removed; the columns stay those of ``docs``.

    ``n_chars``, where there is such a column, follows the new text.
    """
    names = docs.columns
    position = names.index("text")

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in chunks(batch.column(position)):
                found, lines = _judged(data, offsets)
                rows = len(offsets) - 1
                keep = np.repeat(~lines.failed, lines.next - lines.start)
                size = np.where(lines.failed, 0, lines.next - lines.start)
                ends = np.concatenate([[0], np.cumsum(_per(lines.doc, rows, size).astype(np.int64))])
                columns = [c.slice(first, rows) for c in batch.columns]
                columns[position] = pa.StringArray.from_buffers(
                    rows, pa.py_buffer(ends.astype(np.int32).tobytes()), pa.py_buffer(data[keep].tobytes())
                )
                yield pa.RecordBatch.from_arrays(columns, names).filter(pa.array(found["kept"]))

    cleaned = docs.mapInArrow(clean, docs.schema)
    return cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in names else cleaned
