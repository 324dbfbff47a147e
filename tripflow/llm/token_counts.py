"""Tokens per section of a document, from one encoding of the whole document.

Encoding sections one by one gives other tokens than encoding the document,
because tokens can join characters across a section's edge.  Here every
document is encoded once.  Token spans are then matched with section spans,
and a token that crosses an edge belongs to the section that holds its first
byte.  The counts of a document's sections therefore add up to its tokens.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tripflow.llm.byte_bpe import BytePairs
from tripflow.llm.words import chunks


def line_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """First byte of every line that has one; a line includes its line feed."""
    starts = np.union1d(offsets[:-1][np.diff(offsets) > 0], np.flatnonzero(data == 10) + 1)
    return starts[starts < len(data)]


def section_tokens(docs: DataFrame, rank_file: str, find_sections=line_starts) -> DataFrame:
    """Tokens of every section of every document.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.
    ``find_sections`` takes the bytes and offsets of a run of texts and returns
    the first byte of every section, among them that of every text that is not
    empty; a section ends where the next begins.  By default sections are lines.

    Returns ``doc_id``, ``section`` (from 0), ``start`` and ``length`` (UTF-8
    bytes), ``n_tokens`` and ``doc_tokens``.  A null or empty text is one
    section without tokens.  Repeated rows are counted each.  An empty table
    gives an empty result.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = BytePairs(rank_file)
        for batch in batches:
            for first, data, offsets in chunks(batch.column(1)):
                rows = len(offsets) - 1
                ids, bounds = pairs.encode(data, offsets)
                ends = np.cumsum(pairs.size[ids])
                starts = find_sections(data, offsets)
                empty = np.flatnonzero(np.diff(offsets) == 0)
                doc = np.searchsorted(offsets, starts, side="right") - 1
                inside = np.searchsorted(starts, ends - pairs.size[ids], side="right") - 1
                found = np.bincount(inside.astype(np.int64), minlength=len(starts))
                length = np.diff(np.append(starts, len(data)))
                doc, start = np.concatenate([doc, empty]), np.concatenate([starts, offsets[empty]])
                length, found = (np.concatenate([x, np.zeros(len(empty), np.int64)]) for x in (length, found))
                section = np.concatenate([np.arange(len(starts)) - np.searchsorted(doc[: len(starts)], doc[: len(starts)]), np.zeros(len(empty), np.int64)])
                total = np.diff(bounds)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(first, rows).take(pa.array(doc)),
                        *[pa.array(x.astype(np.int64)) for x in (section, start - offsets[doc], length, found, total[doc])],
                    ],
                    ["doc_id", "section", "start", "length", "n_tokens", "doc_tokens"],
                )

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, section long, start long, length long, n_tokens long, doc_tokens long"
    return docs.select("doc_id", "text").mapInArrow(count, schema)
