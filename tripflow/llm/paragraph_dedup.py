"""Removal of passages that repeat across documents, by paragraph MinHash banding.

Texts are cut into paragraphs, every paragraph's word shingles are hashed into
bands, and paragraphs that share a band are compared exactly.  Linked
paragraphs form groups; the first occurrence of a group stays and the others go.

A passage is often glued into a longer line.  Paragraphs therefore end at line
ends and at sentence ends: a sentence of ``MIN_WORDS`` words or more stands
alone, and shorter ones between two such sentences form one paragraph.  The
same passage is so cut alike wherever it stands.

Lists, code and short sentences give no such ends, and a passage in them would
share its paragraph with the text around it.  Long paragraphs are therefore
also read through windows of ``MIN_PASSAGE_WORDS`` words that begin at places
chosen by the words there, hence at the same places of the same passage.
Windows match only as a whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripflow.llm.links import components, jaccard_links, linked_by_key
from tripflow.llm.scratch import Scratch, small_side
from tripflow.llm.words import Words, chunks, find_words, mix, windows

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 80
RECALL = 0.99
# Shorter paragraphs carry too little to call them copied text; they go only
# between two removed ones.
MIN_WORDS = 10
# Repeated paragraphs count from this many words in a row; a lone stock
# sentence that many documents share is not copied text.
MIN_PASSAGE_WORDS = 20
# Paragraphs from this many words on are also read through windows, which begin
# where a shingle's hash is the smallest among this many on either side.
LONG_WORDS = 30
WINDOW_REACH = 3
STOPS = ".!?…。．！？।॥؟۔"
CLOSERS = "\"')]}”’»›）】」』"


def choose_bands(similarity: float, recall: float = RECALL, rows: int = 1) -> int:
    """Fewest bands of ``rows`` MinHashes that find a pair of this similarity with the given recall."""
    return int(np.ceil(np.log(1 - recall) / np.log(1 - similarity**rows)))


def _ending(words: Words, end: np.ndarray, signs: str) -> np.ndarray:
    """Bytes of the sign of ``signs`` that each word cut off at ``end`` closes with, or 0."""
    found = np.zeros(len(end), np.int64)
    last = np.zeros(256, bool)
    last[[sign.encode()[-1] for sign in signs]] = True
    likely = np.flatnonzero((end > words.start) & last[words.data[end - 1]])
    for sign in signs:
        raw = sign.encode()
        same = end[likely] - words.start[likely] >= len(raw)
        for k, byte in enumerate(reversed(raw), 1):
            same &= words.data[end[likely] - k] == byte
        found[likely[same]] = len(raw)
    return found


def sentence_ends(words: Words) -> np.ndarray:
    """Whether each word ends a sentence: with a stop, which closing quotes and brackets may follow."""
    end = words.end.copy()
    while (closing := _ending(words, end, CLOSERS)).any():
        end -= closing
    return _ending(words, end, STOPS) > 0


def paragraph_bounds(words: Words) -> np.ndarray:
    """Index of each paragraph's first word, and the number of words at the end."""
    n = len(words.start)
    if not n:
        return np.zeros(1, np.int64)
    gaps = np.concatenate([[0], np.cumsum(words.data == 10)])
    new_line = np.ones(n, bool)
    new_line[1:] = (gaps[words.start[1:]] > gaps[words.end[:-1]]) | (words.doc[1:] != words.doc[:-1])
    sentence = new_line.copy()
    sentence[1:] |= sentence_ends(words)[:-1]
    first = np.flatnonzero(sentence)
    long = np.diff(np.append(first, n)) >= MIN_WORDS
    after_long = np.concatenate([[True], long[:-1]])
    return np.append(first[long | after_long | new_line[first]], n)


def window_starts(hashes: np.ndarray, reach: int = WINDOW_REACH) -> np.ndarray:
    """Places whose hash is smaller than the ``reach`` before it and not larger than those after it."""
    padded = np.concatenate([np.full(reach, ~np.uint64(0)), hashes, np.full(reach, ~np.uint64(0))])
    n, least = len(hashes), np.ones(len(hashes), bool)
    for k in range(reach):
        least &= (hashes < padded[k : k + n]) & (hashes <= padded[k + reach + 1 : k + reach + 1 + n])
    return np.flatnonzero(least)


class Paragraphs:
    """Paragraphs and windows of a run of texts: places, sizes, distinct shingles and node ids."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        words = find_words(data, offsets, lower=True)
        bounds = paragraph_bounds(words)
        hashes, at = windows(words, SHINGLE_WORDS)
        opening = window_starts(hashes)
        long = np.diff(bounds)[np.searchsorted(bounds, at[opening], side="right") - 1] >= LONG_WORDS
        # A window may run over the end of its paragraph, but not of its text.
        opening = opening[long & (at[opening] + MIN_PASSAGE_WORDS <= np.cumsum(words.counts())[words.doc[at[opening]]])]
        first = np.append(bounds[:-1], at[opening])
        after = np.append(bounds[1:], at[opening] + MIN_PASSAGE_WORDS)
        # All shingles of a window make one, so that only equal windows match and no text beside a copy goes.
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(hashes), dtype=np.uint64)])
        whole = mix(sums[opening + MIN_PASSAGE_WORDS - SHINGLE_WORDS + 1] - sums[opening])
        low = np.searchsorted(at, bounds[:-1])
        size = np.maximum(np.searchsorted(at, bounds[1:] - SHINGLE_WORDS, side="right") - low, 0)
        low = np.append(low, len(hashes) + np.arange(len(whole)))
        size = np.append(size, np.ones(len(whole), np.int64))
        order = np.argsort(first, kind="stable")
        first, after, low, size = first[order], after[order], low[order], size[order]
        self.words = after - first
        self.doc = words.doc[first]
        self.start = words.start[first] - offsets[self.doc]
        self.length = words.end[after - 1] - words.start[first]
        self.word = first - np.searchsorted(words.doc, self.doc)
        owner = np.repeat(np.arange(len(first)), size)
        hashes = np.append(hashes, whole)[np.arange(len(owner)) + np.repeat(low - (np.cumsum(size) - size), size)]
        order = np.lexsort((hashes, owner))
        hashes, owner = hashes[order], owner[order]
        new = np.ones(len(hashes), bool)
        new[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
        self.items, self.owner = hashes[new], owner[new]
        self.bounds = np.concatenate([[0], np.cumsum(np.bincount(self.owner, minlength=len(self.words)))]).astype(np.int64)
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(self.items), dtype=np.uint64)])
        self.node = mix(sums[self.bounds[1:]] - sums[self.bounds[:-1]] + np.uint64(1)).view(np.int64)
        self.usable = self.words >= MIN_WORDS

    def band_keys(self, bands: int) -> tuple[np.ndarray, np.ndarray]:
        """(paragraph, key) of every band of every usable paragraph."""
        use = np.flatnonzero(self.usable)
        if not len(use):
            return use, np.zeros(0, np.int64)
        keys = []
        for band in range(1, bands + 1):
            hashed = mix(self.items ^ mix(np.uint64([band * 7919])))
            keys.append(mix(np.minimum.reduceat(hashed, self.bounds[use]) + np.uint64(band)).view(np.int64))
        return np.tile(use, bands), np.concatenate(keys)


def repeated_passages(docs: DataFrame, percent: int = SIMILARITY_PERCENT) -> DataFrame:
    """Every occurrence of a paragraph that repeats, exactly or nearly.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  Returns
    ``doc_id``, ``start`` and ``length`` (UTF-8 bytes from 0), ``words``,
    ``group_id``, ``kept_doc_id`` (the document whose occurrence stays) and
    ``removed``.  The occurrence with the smallest ``doc_id`` and ``start``
    stays; a repeat inside one document counts as well.  Neighbouring repeated
    paragraphs must hold ``MIN_PASSAGE_WORDS`` words together.  Occurrences of
    different groups may overlap.  Of a passage inside a long paragraph a few
    words at either end can lie outside all windows.

    Paragraphs of fewer than ``MIN_WORDS`` words take no part.  Null and empty
    texts have no paragraphs, and rows without ``doc_id`` are left out.  Of
    repeated rows with one ``doc_id`` and text, equal places count as one.  An
    empty table gives an empty result.
    """
    scratch = Scratch(docs.sparkSession, "paragraph-dedup")
    docs = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    bands = choose_bands(percent / 100)

    def band_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for first, data, offsets in chunks(batch.column(1)):
                found = Paragraphs(data, offsets)
                at, key = found.band_keys(bands)
                node, doc = found.node[at], ids[first + found.doc[at]]
                order = np.lexsort((doc, node, key))
                key, node, doc = key[order], node[order], doc[order]
                new = np.ones(len(key), bool)
                new[1:] = (key[1:] != key[:-1]) | (node[1:] != node[:-1])
                copies = np.diff(np.append(np.flatnonzero(new), len(key)))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(key[new]), pa.array(node[new]), pa.array(doc[new]), pa.array(copies)],
                    ["key", "node", "doc_id", "copies"],
                )

    keys = docs.mapInArrow(band_rows, "key long, node long, doc_id long, copies long")
    candidates = scratch.keep(linked_by_key(keys, repeats=True))
    edges = candidates.select(F.col("node").alias("a"), F.col("leader").alias("b")).distinct()
    groups = components(edges, scratch)
    holders = candidates.groupBy("node").agg(F.min("doc_id").alias("doc_id"))
    known = scratch.keep(groups.join(holders, "node").select("doc_id", "node", "component"))
    scratch.drop(candidates)

    # Shingles are read again only for groups of different paragraphs, once for each.
    mixed = known.join(known.groupBy("component").count().where("count > 1").select("component"), "component")
    wanted = mixed.groupBy("doc_id").agg(F.collect_set(F.struct("node", "component")).alias("wanted"))

    def read_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            asked = batch.column(1)
            pairs = asked.flatten()
            ask_node = pairs.field(0).to_numpy(zero_copy_only=False)
            ask_group = pairs.field(1).to_numpy(zero_copy_only=False)
            ask_bounds = asked.offsets.to_numpy() - asked.offsets[0].as_py()
            for first, data, offsets in chunks(batch.column(0)):
                found = Paragraphs(data, offsets)
                place = np.searchsorted(found.doc, np.arange(len(offsets)))
                groups, nodes, sets = [], [], []
                for row in range(len(offsets) - 1):
                    own = {int(n): k for k, n in enumerate(found.node[place[row] : place[row + 1]], place[row])}
                    for k in range(ask_bounds[first + row], ask_bounds[first + row + 1]):
                        if (at := own.get(int(ask_node[k]))) is not None:
                            groups.append(ask_group[k])
                            nodes.append(ask_node[k])
                            sets.append(found.items[found.bounds[at] : found.bounds[at + 1]].view(np.int64))
                if sets:
                    ends = np.concatenate([[0], np.cumsum([len(s) for s in sets])]).astype(np.int32)
                    items = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(sets)))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(groups, pa.int64()), pa.array(nodes, pa.int64()), items], ["component", "node", "items"]
                    )

    texts = docs.join(small_side(scratch.keep(wanted)), "doc_id").select("text", "wanted")
    sets = scratch.keep(texts.mapInArrow(read_sets, "component long, node long, items array<long>"))
    linked = components(scratch.keep(jaccard_links(sets, percent, 100).where("a <> b")), scratch)
    # A paragraph without links to others still repeats if it occurs more than once.
    final = scratch.keep(
        known.select("node").join(linked, "node", "left").select("node", F.coalesce("component", "node").alias("group_id"))
    )
    for table in (known, sets):
        scratch.drop(table)

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for first, data, offsets in chunks(batch.column(1)):
                found = Paragraphs(data, offsets)
                use = found.usable
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(x[use])
                        for x in (ids[first + found.doc], found.start, found.length, found.words, found.word, found.node)
                    ],
                    ["doc_id", "start", "length", "words", "word", "node"],
                )

    occurrences = docs.mapInArrow(places, "doc_id long, start long, length long, words long, word long, node long")
    found = scratch.keep(occurrences.join(small_side(final), "node").drop("node").distinct())
    passages = scratch.keep(_in_long_runs(_repeated(found, scratch).drop("kept")))
    scratch.drop(found)
    return _repeated(passages, scratch).select(
        "doc_id",
        "start",
        "length",
        "words",
        "group_id",
        F.col("kept.doc_id").alias("kept_doc_id"),
        ((F.col("doc_id") != F.col("kept.doc_id")) | (F.col("start") != F.col("kept.start"))).alias("removed"),
    )


def _repeated(occurrences: DataFrame, scratch: Scratch) -> DataFrame:
    """Occurrences of groups that have two or more apart from each other, with the first one as ``kept``."""
    place = F.struct("doc_id", "start")
    firsts = occurrences.groupBy("group_id").agg(F.min(F.struct("doc_id", "start", "length")).alias("kept"), F.max(place).alias("last"))

    def apart(doc_id: str, start: str) -> Column:
        return (F.col(doc_id) != F.col("kept.doc_id")) | (F.col(start) >= F.col("kept.start") + F.col("kept.length"))

    repeating = small_side(scratch.keep(firsts.where(apart("last.doc_id", "last.start")).drop("last")))
    # What overlaps the first one in its own text is no copy of it.
    return occurrences.join(repeating, "group_id").where(apart("doc_id", "start") | (F.col("start") == F.col("kept.start")))


def _in_long_runs(occurrences: DataFrame) -> DataFrame:
    """Occurrences whose run of neighbours in the same document holds ``MIN_PASSAGE_WORDS`` words."""
    in_order = Window.partitionBy("doc_id").orderBy("start")
    gap = F.col("word") - F.max(F.col("word") + F.col("words")).over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    starts = F.coalesce((gap >= MIN_WORDS).cast("long"), F.lit(0))
    runs = occurrences.withColumn("starts", starts).withColumn("run", F.sum("starts").over(in_order))
    total = F.sum("words").over(Window.partitionBy("doc_id", "run"))
    return runs.withColumn("total", total).where(F.col("total") >= MIN_PASSAGE_WORDS).drop("starts", "run", "total")


def cut_spans(text: bytes, spans: list[tuple[int, int]]) -> str:
    """``text`` without the spans (start, length) and without short rests between neighbouring ones."""
    merged: list[list[int]] = []
    for start, length in sorted(spans):
        if merged and len(text[merged[-1][1] : start].split()) < MIN_WORDS:
            merged[-1][1] = max(merged[-1][1], start + length)
        else:
            merged.append([start, start + length])
    kept, at = [], 0
    for start, end in merged:
        kept.append(text[at:start])
        at = end
    rest = b"".join([*kept, text[at:]]).decode("utf-8", "replace")
    return rest.strip() if merged else rest


def without_repeats(docs: DataFrame, percent: int = SIMILARITY_PERCENT) -> DataFrame:
    """``docs`` with repeated paragraphs cut from ``text``; all other columns stay.

    ``n_chars``, where there is such a column, follows the new text.  A
    document of which nothing is left keeps its row with an empty text.
    Null texts stay null, and rows without ``doc_id`` are not changed.
    """
    scratch = Scratch(docs.sparkSession, "paragraph-cuts")
    gone = repeated_passages(docs, percent).where("removed")
    spans = gone.groupBy("doc_id").agg(F.collect_list(F.struct("start", "length")).alias("_spans"))
    marked = docs.join(small_side(scratch.keep(spans.withColumnRenamed("doc_id", "_doc"))), F.col("doc_id") == F.col("_doc"), "left")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text, spans = batch.column(text_at), batch.column(batch.num_columns - 1)
            cleaned = text.to_pylist()
            for row in np.flatnonzero(spans.is_valid().to_numpy(zero_copy_only=False) & text.is_valid().to_numpy(zero_copy_only=False)):
                pairs = [(s["start"], s["length"]) for s in spans[int(row)].as_py()]
                cleaned[row] = cut_spans(cleaned[row].encode(), pairs)
            columns = [*batch.columns[:-1]]
            columns[text_at] = pa.array(cleaned, pa.string())
            yield pa.RecordBatch.from_arrays(columns, names)

    names, text_at = docs.columns, docs.columns.index("text")
    shorter = marked.select(*[docs[c] for c in names], "_spans").mapInArrow(cut, docs.schema)
    if "n_chars" not in names:
        return shorter
    return shorter.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
