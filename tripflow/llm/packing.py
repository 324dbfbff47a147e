"""Packing of tokenised documents into fixed windows by non-negative least squares.

A document longer than the window gives full windows and a rest.  The
histogram of all lengths, a table of at most one row per length, decides how
the rests combine:

1. Enumerate combinations of two or three lengths that fill a window exactly.
2. Solve for non-negative repeat counts whose lengths come closest to the
   histogram, and round them down.
3. Lay the pieces left over end to end and cut them at the window ends.

Each piece finds its place from its rank among pieces of equal length, so
the plan stays small, and pieces never gather in one task.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripflow.llm.scratch import Scratch, small_side
from tripflow.llm.word_tokens import WordTokens
from tripflow.llm.words import chunks

WINDOW = 2048
END_ID = 1
# Left-over pieces are cut at multiples of this many tokens.
CUT = 32
# Lengths, most frequent first, of which combinations of three are tried.
TRIPLE_LENGTHS = 48
SWEEPS = 60


def combinations(histogram: np.ndarray) -> list[tuple[int, ...]]:
    """Twos and threes of occurring lengths that fill the window exactly."""
    window = len(histogram) - 1
    twos = [(a, window - a) for a in range(1, window // 2 + 1) if histogram[a] and histogram[window - a]]
    common = sorted(int(k) for k in np.argsort(-histogram[:window], kind="stable")[:TRIPLE_LENGTHS] if histogram[k])
    threes = {
        tuple(sorted((a, b, window - a - b)))
        for i, a in enumerate(common)
        for b in common[i:]
        if a + b < window and histogram[window - a - b]
    }
    return twos + sorted(threes)


def repeat_counts(histogram: np.ndarray, combos: list[tuple[int, ...]]) -> np.ndarray:
    """Whole repeats of each combination, within what the histogram holds.

    Solves ``min |A x - h|`` for ``x >= 0`` by coordinate descent, then rounds down.
    """
    rest = histogram.astype(float)
    x = np.zeros(len(combos))
    columns = [np.unique(c, return_counts=True) for c in combos]
    for _ in range(SWEEPS):
        moved = 0.0
        for k, (at, times) in enumerate(columns):
            step = max(-x[k], float(rest[at] @ times) / float(times @ times))
            if step:
                x[k] += step
                rest[at] -= step * times
                moved = max(moved, abs(step))
        if moved < 0.5:
            break
    left = histogram.astype(np.int64)
    counts = np.zeros(len(combos), np.int64)
    for k in np.argsort(-x, kind="stable"):
        at, times = columns[k]
        counts[k] = min(int(x[k] + 1e-6), int((left[at] // times).min()))
        left[at] -= counts[k] * times
    return counts


@dataclass
class Plan:
    """Where the pieces of every length go, by rank from ``first`` on.

    A step of 0 marks combinations: the rank counts windows from ``base``.
    Otherwise pieces lie ``step`` tokens apart from token ``base`` of the
    windows for left-over pieces.
    """

    key: np.ndarray
    first: np.ndarray
    base: np.ndarray
    slot: np.ndarray
    step: np.ndarray
    windows: int

    def find(self, length: np.ndarray, rank: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.key, (length.astype(np.int64) << 44) + rank, side="right") - 1


def make_plan(histogram: np.ndarray) -> Plan:
    """Plan for ``histogram[length]`` pieces of every length up to the window."""
    window = len(histogram) - 1
    combos = [(window,), *combinations(histogram)]
    counts = np.concatenate([[histogram[window]], repeat_counts(np.append(histogram[:window], 0), combos[1:])])
    used, rows, base = np.zeros(window + 1, np.int64), [], 0
    for combo, count in zip(combos, counts.tolist(), strict=True):
        if count:
            for slot, length in enumerate(combo):
                rows.append((length, used[length], base, slot, 0))
                used[length] += count
            base += count
    at = 0
    for length in range(window - 1, 0, -1):
        if left := int(histogram[length] - used[length]):
            step = -(-length // CUT) * CUT
            rows.append((length, used[length], at, 0, step))
            at += left * step
    table = np.array(sorted(rows), np.int64).reshape(-1, 5)
    return Plan((table[:, 0] << 44) + table[:, 1], *table[:, 1:].T, base)


def crc_of_rest(whole: int, head: int, rest_bytes: int) -> int:
    """CRC-32 of the rest of a byte string from those of the whole and of its head."""
    zeros = bytes(rest_bytes)
    return whole ^ zlib.crc32(zeros, head) ^ zlib.crc32(zeros)


PIECE = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"


def pack_documents(docs: DataFrame, tokenizer_file: str, window: int = WINDOW) -> DataFrame:
    """Pieces of all documents, placed in sequences of at most ``window`` tokens.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  Every
    document ends with id ``END_ID``, so a null or empty text is one token.
    Returns ``doc_id``, ``start``, ``length``, ``ids_crc32`` (of the ids as
    little-endian 32-bit numbers), ``doc_tokens``, ``sequence_id`` and
    ``offset``.  Repeated rows are packed each; a null ``doc_id`` stays null.
    An empty table gives an empty result.  ``window`` must be a multiple of
    ``CUT``.
    """
    scratch = Scratch(docs.sparkSession, "packing")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = WordTokens(tokenizer_file)
        seen = np.zeros(window + 1, np.int64)
        part = TaskContext.get().partitionId()
        for batch in batches:
            for first, data, offsets in chunks(batch.column(1)):
                ids, bounds = tokens.encode(data, offsets, END_ID)
                rows, marks = [], []
                for row, (a, b) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True)):
                    for start in range(a, b, window):
                        length = min(window, b - start)
                        raw, crc, own = ids[start : start + length].tobytes(), 0, []
                        if length == window:
                            crc = zlib.crc32(raw)
                        else:
                            for at in range(0, 4 * length, 4 * CUT):
                                own.append(crc)
                                crc = zlib.crc32(raw[at : at + 4 * CUT], crc)
                        rows.append((first + row, start - a, length, crc, b - a, seen[length]))
                        marks.append(own)
                        seen[length] += 1
                table = np.array(rows, np.int64)
                columns = [batch.column(0).take(pa.array(table[:, 0])), *[pa.array(c) for c in table[:, 1:].T]]
                yield pa.RecordBatch.from_arrays(
                    [*columns, pa.array(marks, pa.list_(pa.int64())), pa.array(np.full(len(rows), part, np.int64))],
                    ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "place", "marks", "part"],
                )

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    pieces = scratch.keep(texts.mapInArrow(cut, f"{PIECE}, place long, marks array<long>, part long"))
    counts = scratch.keep(pieces.groupBy("part", "length").count())
    histogram = np.zeros(window + 1, np.int64)
    for row in counts.groupBy("length").agg(F.sum("count").alias("n")).collect():
        histogram[row["length"]] = row["n"]
    plan = make_plan(histogram)
    earlier = F.sum("count").over(Window.partitionBy("length").orderBy("part")) - F.col("count")
    ranked = pieces.join(small_side(counts.select("part", "length", earlier.alias("before"))), ["part", "length"])

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            start, length, crc, total, rank = (batch.column(k).to_numpy().copy() for k in range(1, 6))
            at = plan.find(length, rank)
            nth = rank - plan.first[at]
            loose = plan.step[at] > 0
            position = plan.base[at] + nth * plan.step[at]
            sequence = np.where(loose, plan.windows + position // window, plan.base[at] + nth)
            order = np.where(loose, position % window, plan.slot[at])
            # A left-over piece that passes the end of its window goes on in the next one.
            over = np.flatnonzero(loose & (order + length > window))
            head = window - order[over]
            marks = batch.column(6)
            tail_crc = crc[over].copy()
            for k, (row, size) in enumerate(zip(over.tolist(), head.tolist(), strict=True)):
                crc[row] = marks[row][size // CUT].as_py()
                tail_crc[k] = crc_of_rest(int(tail_crc[k]), int(crc[row]), 4 * int(length[row] - size))
            tail = (start[over] + head, length[over] - head, tail_crc, total[over], sequence[over] + 1, np.full(len(over), -1))
            length[over] = head
            ids = pa.chunked_array([batch.column(0), batch.column(0).take(pa.array(over))]).combine_chunks()
            both = [np.concatenate(p) for p in zip((start, length, crc, total, sequence, order), tail, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [ids, *map(pa.array, both)],
                ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "slot"],
            )

    placed = ranked.select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", (F.col("place") + F.col("before")).alias("rank"), "marks"
    ).mapInArrow(place, f"{PIECE}, sequence_id long, slot long")
    before = Window.partitionBy("sequence_id").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    return placed.withColumn("offset", F.coalesce(F.sum("length").over(before), F.lit(0).cast("long"))).drop("slot")
