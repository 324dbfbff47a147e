"""Vectors compressed to one byte per part, by product codebooks over a trie of distinct parts.

A vector is cut into equal parts, and each part position has a codebook.  A part
is coded as the index of its nearest codebook entry.

Within a task, the distinct parts of a position are sorted, so that they form a
trie: parts with equal first components share a path.  A depth-first walk keeps
the squared distances to all entries, summed up to the node it stands on.  Parts
that share a prefix share these sums.  At a leaf the smallest distance gives the
code, and the leaf's components, weighted by how often the part occurs, go into
the new mean of that entry.  Repeated vectors therefore cost one leaf.

Only sums per entry leave a task while codebooks are learned.  Vectors are never
shuffled.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Vectors whose parts form one trie, and leaves below a node that are finished level by level at once.
TRIE_VECTORS = 20_000
SUBTREE_LEAVES = 4_096


def nearest_entries(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of the nearest entry (the first of equally near ones) and its squared distance.

    ``parts`` are distinct and sorted by their components, first component first.
    """
    n, width = parts.shape
    code, distance = np.zeros(n, np.int64), np.zeros(n, np.int64)
    # Component at which a part leaves the path of the part before it.
    leaves_at = np.zeros(n, np.int64)
    if n > 1:
        leaves_at[1:] = (parts[1:] != parts[:-1]).argmax(axis=1)
    stack = [(0, n, 0, np.zeros((1, len(entries)), np.int64))]
    while stack:
        low, high, depth, sums = stack.pop()
        if high - low > SUBTREE_LEAVES and depth < width:
            first = np.append(low, low + 1 + np.flatnonzero(leaves_at[low + 1 : high] <= depth))
            ahead = sums + (parts[first, depth, None] - entries[None, :, depth]) ** 2
            bounds = np.append(first, high)
            stack += [(int(bounds[k]), int(bounds[k + 1]), depth + 1, ahead[k : k + 1]) for k in range(len(first))][::-1]
            continue
        node = np.zeros(high - low, np.int64)
        for d in range(depth, width):
            new = leaves_at[low:high] <= d
            new[0] = True
            first = np.flatnonzero(new)
            sums = sums[node[first]] + (parts[low + first, d, None] - entries[None, :, d]) ** 2
            node = np.cumsum(new) - 1
        code[low:high] = sums.argmin(axis=1)[node]
        distance[low:high] = sums.min(axis=1)[node]
    return code, distance


def distinct_parts(parts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sorted distinct rows, the row that each part became, and how often each occurs."""
    order = np.lexsort(parts.T[::-1])
    ordered = parts[order]
    new = np.ones(len(parts), bool)
    new[1:] = (ordered[1:] != ordered[:-1]).any(axis=1)
    place = np.empty(len(parts), np.int64)
    place[order] = np.cumsum(new) - 1
    return ordered[new], place, np.bincount(place)


def _vectors(batches: Iterator[pa.RecordBatch], scale: int, at: int) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Rows gathered to tries of ``TRIE_VECTORS``, and their vectors as whole numbers."""
    waiting: list[pa.RecordBatch] = []

    def gathered() -> tuple[pa.Table, np.ndarray]:
        table = pa.Table.from_batches(waiting)
        flat = table.column(at).combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(np.float64)
        return table, np.floor(scale * flat).astype(np.int64).reshape(table.num_rows, -1)

    for batch in batches:
        for first in range(0, batch.num_rows, TRIE_VECTORS):
            waiting.append(batch.slice(first, TRIE_VECTORS))
            if sum(b.num_rows for b in waiting) >= TRIE_VECTORS:
                yield gathered()
                waiting = []
    if waiting:
        yield gathered()


def learn_codebooks(vectors: DataFrame, parts: int = 16, entries: int = 64, rounds: int = 2, scale: int = 256) -> np.ndarray:
    """Codebooks as an array of part position, entry and component, in whole numbers.

    ``vectors`` has ``vec_id`` and ``embedding``, all of one length that
    ``parts`` divides, without null or non-finite components.  Each codebook
    starts as that part of the vectors with the smallest ids (fewer vectors give
    fewer entries) and is replaced ``rounds`` times by the floored means of the
    parts nearest to each entry.  An entry without parts stays.
    """
    if entries > 256:
        raise ValueError("an index must fit in one byte")
    first = vectors.orderBy("vec_id", "embedding").limit(entries).collect()
    if not first:
        return np.zeros((parts, 0, 0), np.int64)
    start = np.floor(scale * np.array([r["embedding"] for r in first], np.float64)).astype(np.int64)
    if start.shape[1] % parts:
        raise ValueError(f"vectors of {start.shape[1]} components cannot be cut into {parts} equal parts")
    books = start.reshape(len(first), parts, -1).transpose(1, 0, 2).copy()
    width = books.shape[2]

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((parts, len(first), width + 1), np.int64)
        for _, rows in _vectors(batches, scale, 0):
            for p in range(parts):
                leaves, _, count = distinct_parts(rows[:, p * width : (p + 1) * width])
                code, _ = nearest_entries(leaves, books[p])
                np.add.at(total[p], code, np.column_stack([leaves * count[:, None], count]))
        part, entry = np.nonzero(total[:, :, -1])
        found = total[part, entry]
        lists = pa.FixedSizeListArray.from_arrays(pa.array(found.ravel()), width + 1).cast(pa.list_(pa.int64()))
        yield pa.RecordBatch.from_arrays([pa.array(part), pa.array(entry), lists], ["part", "entry", "sums"])

    for _ in range(rounds):
        partial = vectors.select("embedding").mapInArrow(sums, "part long, entry long, sums array<long>")
        added = partial.groupBy("part", "entry").agg(*[F.sum(F.col("sums")[k]).alias(f"s{k}") for k in range(width + 1)])
        # One row for each entry of each codebook, however many vectors there are.
        for part, entry, *total, count in added.collect():
            books[part, entry] = np.array(total) // count
    return books


def encode_vectors(vectors: DataFrame, books: np.ndarray, scale: int = 256) -> DataFrame:
    """``vectors`` with ``code`` (one byte per part) and ``error`` in place of ``embedding``.

    ``error`` is the squared distance between a vector and what its code stands
    for.  Other columns stay.
    """
    names = [c for c in vectors.columns if c not in ("embedding", "code", "error")]
    rows = vectors.select(*names, "embedding")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        width = books.shape[2]
        for table, found in _vectors(batches, scale, len(names)):
            code = np.zeros((len(found), len(books)), np.uint8)
            error = np.zeros(len(found), np.int64)
            for p, book in enumerate(books):
                leaves, place, _ = distinct_parts(found[:, p * width : (p + 1) * width])
                nearest, distance = nearest_entries(leaves, book)
                code[:, p] = nearest[place]
                error += distance[place]
            codes = pa.FixedSizeBinaryArray.from_buffers(pa.binary(len(books)), len(found), [None, pa.py_buffer(code.tobytes())])
            columns = [*table.columns[:-1], pa.chunked_array([codes.cast(pa.binary())]), pa.chunked_array([pa.array(error)])]
            yield from pa.table(columns, names=[*names, "code", "error"]).to_batches()

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields[:-1])
    return rows.mapInArrow(encode, f"{schema}, code binary, error long")


def decode_vectors(encoded: DataFrame, books: np.ndarray) -> DataFrame:
    """``encoded`` with ``decoded`` added: the whole-number vector that each ``code`` stands for."""
    names = encoded.columns
    at = names.index("code")

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = np.frombuffer(b"".join(batch.column(at).to_pylist()), np.uint8).reshape(-1, len(books))
            found = np.concatenate([book[codes[:, p]] for p, book in enumerate(books)], axis=1)
            lists = pa.FixedSizeListArray.from_arrays(pa.array(found.ravel()), found.shape[1]).cast(pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([*batch.columns, lists], [*names, "decoded"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.schema.fields)
    return encoded.mapInArrow(decode, f"{schema}, decoded array<long>")


def complete_vectors(vectors: DataFrame) -> DataFrame:
    """Rows whose ``embedding`` is there, not empty, and holds only finite numbers."""
    value = F.col("embedding").cast("array<double>")
    broken = F.exists(value, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vectors.where(F.col("embedding").isNotNull() & (F.size("embedding") > 0) & ~F.coalesce(broken, F.lit(False)))


def codebook_digest(books: np.ndarray) -> str:
    """SHA-256 of all components as decimal text with commas, by part, entry and position."""
    return hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
