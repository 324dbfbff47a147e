"""From shared keys to groups: candidate links, exact Jaccard links and connected components.

Similarity operators describe every distinct item (a document's or a
paragraph's shingle set) by a 64-bit node id and by keys of which two similar
items share at least one.  These steps turn keys into groups without ever
listing all pairs of a group:

``linked_by_key``    nodes sharing a key are tied to one leader of that key
``components``       groups of nodes connected by links
``jaccard_links``    inside each group, exact links as a spanning forest
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.llm.scratch import Scratch

# Shingles of one group that a task compares at a time (8 bytes each).
# Larger groups are dealt out in parts; every pair of parts is one task's work.
PART_SHINGLES = 2_000_000
# Overlap tables kept for derivation while one tree of links is followed.
DERIVED_DEPTH = 32


def linked_by_key(keys: DataFrame, repeats: bool = False) -> DataFrame:
    """Tie all nodes of a key to the key's smallest node.

    ``keys`` has ``key``, ``node``, ``doc_id`` and ``copies``, all long.
    Returns ``node``, ``leader`` and ``doc_id`` for every node of a key that
    has two or more nodes; with ``repeats`` also for a lone node that occurs
    more than once.  A key's rows pass through sorted and are never held
    together, so a very common key needs no memory.
    """

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last_key = leader = leader_doc = None
        for batch in batches:
            if not batch.num_rows:
                continue
            key, node, doc, copies = (c.to_numpy(zero_copy_only=False) for c in batch.columns)
            new = np.ones(len(key), bool)
            new[1:] = key[1:] != key[:-1]
            new[0] = key[0] != last_key
            at = np.maximum.accumulate(np.where(new, np.arange(len(key)), -1))
            lead = np.where(at >= 0, node[at], 0 if leader is None else leader)
            lead_doc = np.where(at >= 0, doc[at], 0 if leader_doc is None else leader_doc)
            other = node != lead
            again = ((node == lead) & ~new) | (copies > 1) if repeats else np.zeros(len(key), bool)
            found = np.concatenate(
                [
                    np.stack([node[other], lead[other], doc[other]], axis=1),
                    np.stack([lead[other], lead[other], lead_doc[other]], axis=1),
                    np.stack([node[again], node[again], doc[again]], axis=1),
                ]
            )
            last_key, leader, leader_doc = key[-1], lead[-1], lead_doc[-1]
            if len(found):
                found = found[np.lexsort(found.T[::-1])]
                first = np.ones(len(found), bool)
                first[1:] = (found[1:, :2] != found[:-1, :2]).any(axis=1)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(found[first, k]) for k in range(3)], ["node", "leader", "doc_id"]
                )

    ordered = keys.select("key", "node", "doc_id", "copies").repartition("key").sortWithinPartitions("key", "node")
    return ordered.mapInArrow(runs, "node long, leader long, doc_id long")


def components(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """Smallest node reachable from each node: (``node``, ``component``).

    ``edges`` has long columns ``a`` and ``b``; an edge from a node to itself
    makes it a component of its own.  Alternates the two star operations of
    Kiveris et al. (2014): every node's neighbours are tied to its smallest
    neighbour until the edges form one star per component, which takes a
    number of rounds logarithmic in practice.  Nothing is collected; each
    round is stored, and a node with very many neighbours is an ordinary
    skewed join that adaptive execution splits.
    """

    def state(df: DataFrame) -> tuple:
        return tuple(df.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())

    def tied(pairs: DataFrame, include_self: bool) -> DataFrame:
        """Each neighbour ``v`` of ``u``, tied to the smallest node around ``u``."""
        least = pairs.groupBy("u").agg(F.min("v").alias("m"))
        least = least.select("u", F.least("u", "m").alias("m"))
        joined = pairs.join(least, "u")
        if include_self:
            return joined.select(F.col("v").alias("a"), F.col("m").alias("b")).union(least.select("u", "m"))
        return joined.where("v > u").select(F.col("v").alias("a"), F.col("m").alias("b"))

    alone = edges.where("a = b").select("a", "b")
    current = scratch.keep(
        edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    )
    before = state(current)
    while before[0]:
        both = current.select(F.col("a").alias("u"), F.col("b").alias("v")).union(
            current.select(F.col("b").alias("u"), F.col("a").alias("v"))
        )
        large = tied(both, False).distinct()
        small = tied(large.select(F.col("a").alias("u"), F.col("b").alias("v")), True)
        following = scratch.keep(small.where("a <> b").distinct())
        after = state(following)
        scratch.drop(current)
        current = following
        if after == before:
            break
        before = after
    roots = current.select("b", "b").toDF("a", "b")
    return (
        current.union(roots).union(alone).groupBy(F.col("a").alias("node")).agg(F.min("b").alias("component"))
    )


def _groups(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[tuple[tuple, np.ndarray, list[np.ndarray]]]:
    """Groups of rows (``width`` key columns, node, items, part, copies) sorted by key and node.

    Yields per key of two or more nodes: the key, a row of node, part and copies
    for each node, and the nodes' item arrays.
    """
    current, nodes, sets = None, [], []
    for batch in batches:
        keys = list(zip(*(batch.column(k).to_pylist() for k in range(width)), strict=True))
        ids = list(zip(*(batch.column(width + k).to_pylist() for k in (0, 2, 3)), strict=True))
        items = batch.column(width + 1)
        values = items.values.to_numpy(zero_copy_only=False).view(np.uint64)
        ends = items.offsets.to_numpy()
        for i, (key, node) in enumerate(zip(keys, ids, strict=True)):
            if key != current:
                if len(nodes) > 1:
                    yield current, np.array(nodes, np.int64), sets
                current, nodes, sets = key, [], []
            if not nodes or nodes[-1][0] != node[0]:
                nodes.append(node)
                sets.append(values[ends[i] : ends[i + 1]].copy())
    if len(nodes) > 1:
        yield current, np.array(nodes, np.int64), sets


def linked_sets(
    sets: list[np.ndarray], num: int, den: int, answer: Callable[[int, np.ndarray], None] = lambda at, others: None
) -> list[tuple[int, int]]:
    """Spanning forest of all pairs with ``den * |intersection| >= num * |union|``.

    An inverted index lists the sets of every shingle.  The first set of a
    tree gets its overlap with every other set by reading the lists of all its
    shingles.  A set found similar to it reads only the lists of the few
    shingles in which the two differ, and derives its own overlaps from the
    computed ones.  Sets already in a tree are never linked twice.  ``answer``
    is told once for every set that links with others which ones these are.
    """
    n = len(sets)
    size = np.array([len(s) for s in sets])
    if n == 2:
        both = len(np.intersect1d(sets[0], sets[1], assume_unique=True))
        if not both or den * both < num * (size.sum() - both):
            return []
        answer(0, np.array([1]))
        answer(1, np.array([0]))
        return [(0, 1)]
    token, inverse = np.unique(np.concatenate(sets), return_inverse=True)
    owner = np.repeat(np.arange(n), size)
    order = np.argsort(inverse, kind="stable")
    postings = owner[order]
    begin = np.concatenate([[0], np.cumsum(np.bincount(inverse, minlength=len(token)))])
    bounds = np.concatenate([[0], np.cumsum(size)])
    ids = [inverse[bounds[i] : bounds[i + 1]] for i in range(n)]

    def listed(tokens: np.ndarray) -> np.ndarray:
        """How often each set occurs in the lists of ``tokens``."""
        if not len(tokens):
            return np.zeros(n, np.int64)
        return np.bincount(np.concatenate([postings[begin[t] : begin[t + 1]] for t in tokens]), minlength=n)

    def alone(at: int) -> bool:
        """Whether no free set links with this one, told from its short lists alone."""
        lists = [postings[begin[t] : begin[t + 1]] for t in ids[at] if begin[t + 1] - begin[t] > 1]
        if sum(map(len, lists)) > n:
            return False
        if not lists:
            return True
        other, both = np.unique(np.concatenate(lists), return_counts=True)
        return not (free[other] & (den * both >= num * (size[other] + size[at] - both))).any()

    links, free = [], np.ones(n, bool)
    for root in range(n):
        if not free[root]:
            continue
        free[root] = False
        if alone(root):
            continue
        stack = [(root, None, None, 0)]
        while stack:
            at, source, overlap, depth = stack.pop()
            if source is None:
                overlap = listed(ids[at])
            else:
                overlap = (
                    overlap
                    - listed(np.setdiff1d(ids[source], ids[at], assume_unique=True))
                    + listed(np.setdiff1d(ids[at], ids[source], assume_unique=True))
                )
            linked = np.flatnonzero((overlap > 0) & (den * overlap >= num * (size + size[at] - overlap)))
            answer(at, linked[linked != at])
            near = linked[free[linked]]
            free[near] = False
            links += [(at, int(k)) for k in near]
            if source is None:
                of_root = overlap
            known = (at, overlap) if depth < DERIVED_DEPTH else (root, of_root)
            stack += [(int(k), *known, depth + 1) for k in near]
    return links


def jaccard_links(sets: DataFrame, num: int, den: int) -> DataFrame:
    """Exact links between the sets of each group: (``a``, ``b``, ``n``).

    ``sets`` is a stored table with ``component``, ``node``, ``items`` (sorted
    distinct shingle hashes) and, if sets stand for several texts, ``copies``.
    The links are a spanning forest: they connect exactly the sets that a list
    of all links would connect.  Rows with ``a = b`` count instead: their ``n``
    sums to the number of texts with other sets that set ``a`` links with.  A
    group too large for one task is dealt out in parts, one task per pair of
    parts.
    """
    if "copies" not in sets.columns:
        sets = sets.withColumn("copies", F.lit(1).cast("long"))
    parts = sets.groupBy("component").agg(
        F.ceil(F.sum(F.size("items")) / F.lit(PART_SHINGLES)).cast("long").alias("parts"), F.count("*").alias("n")
    )
    part = F.pmod(F.xxhash64("node"), F.col("parts"))
    other = F.explode(F.expr("filter(sequence(0L, greatest(parts - 1, 0L)), q -> parts < 2 OR q <> part)"))
    dealt = (
        sets.join(parts.where("n > 1"), "component")
        .withColumn("part", part)
        .select("component", "node", "items", "part", "copies", other.alias("q"))
        .select("component", F.least("part", "q").alias("i"), F.greatest("part", "q").alias("j"), "node", "items", "part", "copies")
    )

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (_, i, j), nodes, items in _groups(batches, 3):
            ids, part, copies = nodes.T
            counts = np.zeros(len(ids), np.int64)

            def count(at: int, others: np.ndarray) -> None:
                # Two sets of one part meet in every task of that part, and count in one of them.
                here = i == 0 and (part[at] == j or j <= 1)
                counts[at] = copies[others].sum() if here else copies[others[part[others] != part[at]]].sum()

            pairs = linked_sets(items, num, den, count)
            if pairs:
                a, b = np.array(pairs).T
                told = np.flatnonzero(counts)
                columns = [np.append(ids[a], ids[told]), np.append(ids[b], ids[told]), np.append(np.zeros(len(a), np.int64), counts[told])]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["a", "b", "n"])

    keys = ["component", "i", "j"]
    return dealt.repartition(*keys).sortWithinPartitions(*keys, "node").mapInArrow(verify, "a long, b long, n long")
