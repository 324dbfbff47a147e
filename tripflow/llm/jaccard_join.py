"""Exact n-gram Jaccard join of documents by set-relation skipping.

Every document is a set of word shingles.  Two documents link when
``100 * intersection >= percent * union``.  Two kinds of relation between
sets keep the join from comparing most pairs:

Index lists, skipped by position.  The line of shingle hashes is cut into
blocks, and each block of a set is filed under its position and content.  Two
linked sets differ in at most ``d`` shingles, so with ``d + 1`` blocks one
block at the same position is the same in both.  With ``2 * e`` more blocks
each set can leave out ``e`` of them, and one common block is still filed by
both.  It leaves out those that agree by chance: empty ones, and those with the
longest lists.  A set therefore reads only the lists of
its own blocks and skips all other positions and contents.  A passage shared by
very many documents forms no list of its own, because a block must agree as a
whole.

Answers, derived from a similar set.  Within a group of candidates only one
set reads the index in full; sets close to it derive their answers from its
(see :func:`tripflow.llm.links.linked_sets`).
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripflow.llm.links import components, jaccard_links, linked_by_key
from tripflow.llm.scratch import Scratch, small_side
from tripflow.llm.words import chunks, find_words, mix, shingle_sets

# Sets are filed by size classes, each this many times as wide as the last.
CLASS_RATIO = 1.25
# Sets that a task remembers, so that copies of a set are filed once.
REMEMBERED = 1_000_000
# A set leaves out one block for so many that may differ.
SPARE_BLOCKS = 4
_GOLDEN = np.uint64(0x9E3779B97F4A7C15)


@cache
def size_classes() -> np.ndarray:
    """Largest set size of each class."""
    bounds = [1]
    while bounds[-1] < 1 << 40:
        bounds.append(max(bounds[-1] + 1, int(bounds[-1] * CLASS_RATIO)))
    return np.array(bounds)


def block_keys(items: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Index keys of one sorted set: one per block, for each size class a partner may define.

    Linked sets lie in the same size class or in adjacent ones; the larger
    one's class decides the number of blocks.  Returns the keys, each key's class,
    and how many more keys of that class may be left out.
    """
    n, bounds = len(items), size_classes()
    own = int(np.searchsorted(bounds, n))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(items ^ _GOLDEN), dtype=np.uint64)])
    found = []
    for c in range(own, len(bounds)):
        if c > own and 100 * n < percent * (int(bounds[c - 1]) + 1):
            break
        differing = (100 - percent) * 2 * int(bounds[c]) // (100 + percent)
        spare = differing // SPARE_BLOCKS
        blocks = differing + 1 + 2 * spare
        cuts = np.searchsorted(((items >> np.uint64(32)) * np.uint64(blocks)) >> np.uint64(32), np.arange(blocks + 1))
        place = mix(np.arange(1, blocks + 1, dtype=np.uint64) + (np.uint64(c + 1) << np.uint64(40)))
        key = mix((sums[cuts[1:]] - sums[cuts[:-1]]) ^ place)
        empty = np.flatnonzero(cuts[1:] == cuts[:-1])[:spare]
        key = np.delete(key, empty)
        found.append((key, np.full(len(key), c, np.int32), np.full(len(key), spare - len(empty), np.int32)))
    return tuple(np.concatenate(part) for part in zip(*found, strict=True))


def shared_keys(keys: DataFrame) -> DataFrame:
    """Keys (``key``, ``node``, ``size_class``, ``spare``) that several nodes have, without each node's most common ones.

    Every node leaves out up to ``spare`` keys of a size class.  Which ones does
    not matter for the result, so list lengths are taken per Arrow batch.
    """

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for batch in batches:
            if not batch.num_rows:
                continue
            key, node = (batch.column(k).to_numpy() for k in range(2))
            new = np.ones(len(key), bool)
            new[1:] = (key[1:] != key[:-1]) | (node[1:] != node[:-1])
            new[0] = (key[0], node[0]) != last
            last = key[-1], node[-1]
            starts = np.flatnonzero(np.append(True, key[1:] != key[:-1]))
            length = np.add.reduceat(new.astype(np.int64), starts)
            # The first and the last list may go on in another batch.
            length[[0, -1]] = np.maximum(length[[0, -1]], 2)
            length = np.repeat(length, np.diff(np.append(starts, len(key))))
            kept = batch.append_column("length", pa.array(length))
            yield kept.filter(pa.array(new & (length > 1)))

    ordered = keys.repartition("key").sortWithinPartitions("key", "node")
    lists = ordered.mapInArrow(listed, "key long, node long, size_class int, spare int, length long")
    common = Window.partitionBy("node", "size_class").orderBy(F.desc("length"), "key")
    return lists.withColumn("place", F.row_number().over(common)).where(F.col("place") > F.col("spare")).select("key", "node")


def _sets(batch: pa.RecordBatch, size: int) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """(first row, sorted shingles, their bounds, node id per text) for runs of texts of a batch."""
    for first, data, offsets in chunks(batch.column(batch.schema.get_field_index("text"))):
        words = find_words(data, offsets, lower=True)
        items, doc = shingle_sets(words, size)
        bounds = np.concatenate([[0], np.cumsum(np.bincount(doc, minlength=words.docs))]).astype(np.int64)
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(items), dtype=np.uint64)])
        node = mix(sums[bounds[1:]] - sums[bounds[:-1]] + np.diff(bounds).astype(np.uint64))
        yield first, items, bounds, node.view(np.int64)


def jaccard_groups(docs: DataFrame, size: int = 3, percent: int = 90) -> DataFrame:
    """Connected groups of documents whose shingle sets link.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  A-Z are
    folded; words are runs of non-blank characters.  Returns per input row
    ``doc_id``, ``n_shingles``, ``component_id``, the smallest ``doc_id``
    reachable by links, and ``n_links``, the number of other rows it links with.

    A text with fewer than ``size`` words is one shingle; an empty or null
    text has none and links with nothing, not even with another empty text.
    Repeated rows give repeated result rows.  A null ``doc_id`` stays null,
    takes part in links, and names a group only if no other id does.  An empty
    table gives an empty result.
    """
    scratch = Scratch(docs.sparkSession, "jaccard-join")
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, _, bounds, node in _sets(batch, size):
                n = np.diff(bounds)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, len(n)), pa.array(n), pa.array(node)], ["doc_id", "n_shingles", "node"]
                )

    def file_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            for _, items, bounds, node in _sets(batch, size):
                if len(seen) > REMEMBERED:
                    seen = set()
                found = []
                for at, own in enumerate(node.tolist()):
                    if bounds[at + 1] > bounds[at] and own not in seen:
                        seen.add(own)
                        key, size_class, spare = block_keys(items[bounds[at] : bounds[at + 1]], percent)
                        found.append((key.view(np.int64), np.full(len(key), own), size_class, spare))
                if found:
                    columns = [pa.array(np.concatenate(part)) for part in zip(*found, strict=True)]
                    yield pa.RecordBatch.from_arrays(columns, ["key", "node", "size_class", "spare"])

    indexed = scratch.keep(docs.mapInArrow(index, "doc_id long, n_shingles long, node long"))
    # Keys are many, so they are made from the texts again and go straight to the task of their list.
    keys = shared_keys(docs.mapInArrow(file_blocks, "key long, node long, size_class int, spare int"))
    one = F.lit(1).cast("long")
    tied = linked_by_key(keys.select("key", "node", one.alias("doc_id"), one.alias("copies")))
    candidates = scratch.keep(tied.select("node", "leader").distinct())
    groups = components(candidates.select(F.col("node").alias("a"), F.col("leader").alias("b")), scratch)
    # One text for each distinct set: exact copies, however many, are told by their node alone.
    holders = indexed.where("n_shingles > 0").groupBy("node").agg(
        F.coalesce(F.min("doc_id"), F.lit(-1)).alias("doc_id"), F.count("*").alias("copies")
    )
    wanted = scratch.keep(groups.join(holders, "node").select("doc_id", "node", "component", "copies"))
    scratch.drop(candidates)

    def read_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, items, bounds, node in _sets(batch, size):
                rows = len(node)
                lists = pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(items.view(np.int64)))
                asked = batch.column(2).slice(first, rows)
                same = pa.array(asked.to_numpy(zero_copy_only=False) == node)
                component, copies = (batch.column(k).slice(first, rows) for k in (1, 3))
                out = pa.RecordBatch.from_arrays([component, asked, lists, copies], ["component", "node", "items", "copies"])
                yield out.filter(same)

    by_id = docs.withColumn("doc_id", F.coalesce("doc_id", F.lit(-1)))
    texts = by_id.join(small_side(wanted), "doc_id").select("text", "component", "node", "copies")
    sets = scratch.keep(texts.mapInArrow(read_sets, "component long, node long, items array<long>, copies long"))
    links = scratch.keep(jaccard_links(sets, percent, 100))
    scratch.drop(sets)
    others = links.where("a = b").groupBy(F.col("a").alias("node")).agg(F.sum("n").alias("others"))
    linked = components(links.where("a <> b"), scratch).withColumnRenamed("component", "linked")
    linked = linked.join(others, "node").join(wanted.select("node", "copies"), "node")
    linked = linked.select("node", "linked", (F.col("others") + F.col("copies") - 1).alias("n_links"))
    by_node = indexed.join(small_side(scratch.keep(linked)), "node", "left")
    member = by_node.select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.coalesce("linked", "node")).alias("group"), "n_links"
    )
    smallest = member.where("group IS NOT NULL").groupBy("group").agg(F.min("doc_id").alias("component_id"), F.count("*").alias("members"))
    # Only groups of two or more need looking up; every other document is its own group.
    shared = small_side(scratch.keep(smallest.where("members > 1")))
    return member.join(shared, "group", "left").select(
        "doc_id",
        "n_shingles",
        F.coalesce("component_id", "doc_id").alias("component_id"),
        # A group without links between different sets holds copies of one set.
        F.coalesce("n_links", F.col("members") - 1, F.lit(0)).alias("n_links"),
    )


def one_per_group(docs: DataFrame, size: int = 3, percent: int = 90) -> DataFrame:
    """``docs`` with only the smallest ``doc_id`` of every group, and repeated rows once.

    All columns stay.  Rows without ``doc_id`` are kept.
    """
    scratch = Scratch(docs.sparkSession, "one-per-group")
    groups = scratch.keep(jaccard_groups(docs.select("doc_id", "text"), size, percent).where("doc_id IS NOT NULL"))
    gone = groups.where("doc_id <> component_id").select("doc_id").distinct()
    twice = scratch.keep(groups.where("doc_id = component_id").groupBy("doc_id").count().where("count > 1").select("doc_id"))
    single = docs.join(small_side(scratch.keep(gone.union(twice).distinct())), "doc_id", "left_anti")
    again = docs.join(small_side(twice), "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    return single.union(again.select(*single.columns)).select(*docs.columns)
