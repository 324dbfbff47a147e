"""Conversations as a trie of their turns: which openings are shared, and what sharing them saves.

Every distinct sequence of first turns is a node.  Totals over subtrees are found
by time-forward processing: nodes are sorted by reverse level order, so that
children come before their parent, and each node sends its totals ahead to its
parent through a priority queue.  Sorting is Spark's and spills; the queue spills too.

Nodes that many conversations share are few.  What lies below them falls apart
into subtrees of bounded width, the shards.  All shards are worked through side by
side, and the totals of their roots are then passed on among the few nodes above.
"""

from __future__ import annotations

import hashlib
import heapq
import tempfile
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripflow.llm.scratch import Scratch, small_side

# A shard's root is shared by at most this many conversations.  Of all rows, at
# most one in so many is therefore a node above the shards.
SHARD_CONVERSATIONS = 10_000
# Messages that a task's queue holds in memory.
QUEUED = 500_000
_READ_ROWS = 4096
NODE = ["a", "b"]


class SpillingQueue:
    """Messages in order of their receivers, as rows of whole numbers.

    Beyond ``limit`` messages the queue's content becomes a sorted run in an
    unnamed file, which ends with the task, and runs are merged when read.
    """

    def __init__(self, limit: int = QUEUED):
        self.limit = limit
        self.heap: list[tuple] = []
        self.runs: list[tuple] = []

    def add(self, message: tuple) -> None:
        heapq.heappush(self.heap, message)
        if len(self.heap) > self.limit:
            file = tempfile.TemporaryFile()
            file.write(np.array(sorted(self.heap), np.int64).tobytes())
            file.seek(0)
            self.heap = []
            self._advance(self._stored(file, len(message)), len(self.runs))

    def _stored(self, file, width: int) -> Iterator[tuple]:
        with file:
            while block := file.read(8 * width * _READ_ROWS):
                yield from map(tuple, np.frombuffer(block, np.int64).reshape(-1, width).tolist())

    def _advance(self, run: Iterator[tuple], number: int) -> None:
        if (head := next(run, None)) is not None:
            heapq.heappush(self.runs, (head, number, id(run), run))

    def take(self, receiver: tuple) -> Iterator[tuple]:
        """Remove and return all messages that begin with ``receiver``."""
        width = len(receiver)
        while self.heap and self.heap[0][:width] == receiver:
            yield heapq.heappop(self.heap)
        while self.runs and self.runs[0][0][:width] == receiver:
            head, number, _, run = heapq.heappop(self.runs)
            yield head
            self._advance(run, number)


TOTALS = ["n_children", "n_leaves", "saved_tokens"]


def pass_totals_up(nodes: DataFrame) -> DataFrame:
    """Add to each node the totals of all nodes below it in its partition.

    ``nodes`` has ``depth``, ``a`` and ``b`` (the node), ``pa`` and ``pb`` (its
    parent), ``is_root`` (whether the parent is elsewhere) and the columns of
    ``TOTALS``, which hold what each node has by itself or from elsewhere.  Each
    partition must hold whole subtrees.
    """
    names = nodes.columns
    keys = ["depth", "a", "b", "pa", "pb", "is_root"]

    def forward(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queue = SpillingQueue()
        for batch in batches:
            found = []
            columns = [batch.column(names.index(c)).to_pylist() for c in (*keys, *TOTALS)]
            for depth, a, b, above_a, above_b, is_root, children, leaves, saved in zip(*columns, strict=True):
                for message in queue.take((-depth, a, b)):
                    children += 1
                    leaves += message[3]
                    saved += message[4]
                found.append((children, leaves, saved))
                if not is_root:
                    queue.add((1 - depth, above_a, above_b, leaves, saved))
            totals = np.array(found, np.int64).reshape(-1, 3)
            changed = {name: pa.array(totals[:, k]) for k, name in enumerate(TOTALS)}
            yield pa.RecordBatch.from_arrays([changed.get(n, batch.column(k)) for k, n in enumerate(names)], names)

    return nodes.sortWithinPartitions(F.desc("depth"), "a", "b").mapInArrow(forward, nodes.schema)


def paths(turns: DataFrame, conversations: DataFrame | None, scratch: Scratch) -> DataFrame:
    """One row for each conversation and each of its first 0, 1, 2, ... turns.

    A node is named by 128 bits: the exclusive or of its turns' hashes, each
    taken with its position.  Texts are not carried along.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    hashes = [F.xxhash64(role, text), F.xxhash64(F.lit(1), role, text), F.octet_length(text).cast("long")]
    rows = turns.select("conv_id", F.lit(1).alias("told"), "turn", *[h.alias(n) for h, n in zip(hashes, ("x", "y", "bytes"), strict=True)])

    def untold(ids: DataFrame) -> DataFrame:
        nothing = [F.lit(0).cast("long").alias(c) for c in ("x", "y", "bytes")]
        return ids.select("conv_id", F.lit(0).alias("told"), F.lit(None).cast(turns.schema["turn"].dataType).alias("turn"), *nothing)

    rows = rows if conversations is None else rows.union(untold(conversations))
    stored = scratch.keep(rows.where("conv_id IS NOT NULL"))
    opened = stored.where("told = 1").union(untold(stored.groupBy("conv_id").agg(F.lit(0))))
    order = Window.partitionBy("conv_id").orderBy("told", F.asc_nulls_first("turn"), "x", "y")
    placed = opened.select(
        "*", (F.row_number().over(order) - 1).alias("depth"), F.lead("told").over(order).isNull().alias("ends")
    )
    own = placed.select(
        "conv_id",
        "depth",
        "ends",
        "bytes",
        *[F.when(F.col("depth") > 0, F.xxhash64("depth", c)).otherwise(0).alias(c) for c in ("x", "y")],
    )
    so_far = Window.partitionBy("conv_id").orderBy("depth").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    named = own.select("*", F.bit_xor("x").over(so_far).alias("a"), F.bit_xor("y").over(so_far).alias("b"))
    above = [F.col(node).bitwiseXOR(F.col(own)).alias(f"p{node}") for node, own in (("a", "x"), ("b", "y"))]
    return named.select("conv_id", "depth", "ends", "bytes", *NODE, *above)


def end_digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of each node's ``conv_id`` values in ascending order, joined by commas.

    Ranges of the ordered ids are joined side by side first.  A node with very
    many ids therefore reaches the task that hashes them as a few long texts.
    """

    def join_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b, ids = (c.to_numpy() for c in batch.columns)
            first = np.flatnonzero(np.append(True, (a[1:] != a[:-1]) | (b[1:] != b[:-1]))) if len(a) else np.zeros(0, np.int64)
            texts = [",".join(map(str, part.tolist())) for part in np.split(ids, first[1:])] if len(a) else []
            yield pa.RecordBatch.from_arrays(
                [pa.array(a[first]), pa.array(b[first]), pa.array(ids[first]), pa.array(texts, pa.string())], ["a", "b", "first", "ids"]
            )

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state = None, None

        def made(rows: list[tuple]) -> pa.RecordBatch:
            columns = zip(*rows, strict=True) if rows else ([], [], [])
            kinds = (pa.int64(), pa.int64(), pa.string())
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], [*NODE, "ends_sha256"])

        for batch in batches:
            done = []
            for a, b, _, ids in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if (a, b) == current:
                    state.update(b"," + ids.encode())
                    continue
                if current:
                    done.append((*current, state.hexdigest()))
                current, state = (a, b), hashlib.sha256(ids.encode())
            yield made(done)
        if current:
            yield made([(*current, state.hexdigest())])

    ordered = ends.select(*NODE, "conv_id").repartitionByRange(*NODE, "conv_id").sortWithinPartitions(*NODE, "conv_id")
    joined = ordered.mapInArrow(join_ranges, "a long, b long, first long, ids string")
    return joined.repartition(*NODE).sortWithinPartitions(*NODE, "first").mapInArrow(digest, "a long, b long, ends_sha256 string")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each distinct sequence of first turns of any conversation, the empty one included.

    ``turns`` has ``conv_id`` (a whole number), ``turn``, ``role`` and ``text``;
    ``conversations`` names in ``conv_id`` conversations that may have no turns.
    Other columns are ignored.  Turns are ordered by ``turn``, null first, equal
    ones in a fixed order by their content, and repeated rows are turns of their
    own.  A null role or text is empty.  Rows without ``conv_id`` are left out.
    Without conversations there are no nodes.

    Returns ``conv_id`` (the smallest of the conversations that begin with the
    node's turns), ``depth``, ``parent_conv_id`` (that of the node one turn
    shorter; null at the top), ``n_convs``, ``n_children``, ``n_leaves`` (nodes
    without children in its subtree, itself included), ``saved_tokens`` (bytes of
    text that need not be read again if each node of its subtree is read once),
    and ``ends_sha256`` (digest of the conversations that end there).
    """
    scratch = Scratch(turns.sparkSession, "prefix-trie")
    path = scratch.keep(paths(turns, conversations, scratch))
    alone = F.col("n_convs") == F.col("n_ends")
    nodes = scratch.keep(
        path.groupBy(*NODE)
        .agg(
            F.min("conv_id").alias("conv_id"),
            F.first("depth").alias("depth"),
            F.first("pa").alias("pa"),
            F.first("pb").alias("pb"),
            F.count("*").alias("n_convs"),
            F.count_if("ends").alias("n_ends"),
            F.first("bytes").alias("bytes"),
        )
        .select(
            *["conv_id", "depth", *NODE, "pa", "pb", "n_convs"],
            F.lit(0).cast("long").alias("n_children"),
            F.when(alone, 1).otherwise(0).cast("long").alias("n_leaves"),
            ((F.col("n_convs") - 1) * F.col("bytes")).alias("saved_tokens"),
        )
    )
    shared = F.col("n_convs") > SHARD_CONVERSATIONS
    above = small_side(nodes.where(shared).select(*NODE))

    # A node's shard is the first node on its smallest conversation's path that few share.
    below = path.join(above, NODE, "left_anti")
    shards = below.groupBy("conv_id").agg(F.min_by(F.struct(*NODE), "depth").alias("shard"))
    dealt = nodes.where(~shared).join(shards, "conv_id")
    dealt = dealt.withColumn("is_root", (F.col("a") == F.col("shard.a")) & (F.col("b") == F.col("shard.b")))
    in_shards = scratch.keep(pass_totals_up(dealt.repartition("shard").drop("shard")))

    sent = in_shards.where("is_root").groupBy(F.col("pa").alias("a"), F.col("pb").alias("b"))
    sent = sent.agg(F.count("*").alias("c"), F.sum("n_leaves").alias("l"), F.sum("saved_tokens").alias("s"))
    added = [(F.col(t) + F.coalesce(s, F.lit(0))).alias(t) for t, s in zip(TOTALS, "cls", strict=True)]
    kept = ["conv_id", "depth", *NODE, "pa", "pb", "n_convs"]
    top = nodes.where(shared).join(sent, NODE, "left").select(*kept, *added, (F.col("depth") == 0).alias("is_root"))
    # At most one in SHARD_CONVERSATIONS rows is left here.
    totals = scratch.keep(in_shards.select(*kept, *TOTALS).union(pass_totals_up(top.repartition(1)).select(*kept, *TOTALS)))

    # A node with very many children is one of the few above the shards.
    parents = nodes.select(F.col("a").alias("pa"), F.col("b").alias("pb"), F.col("conv_id").alias("parent_conv_id"), "n_convs")
    many, few = (parents.where(c).drop("n_convs") for c in (shared, ~shared))
    near_top = totals.join(small_side(many), ["pa", "pb"], "left")
    deeper = F.col("parent_conv_id").isNull() & (F.col("depth") > 0)
    with_parent = near_top.where(~deeper).unionByName(near_top.where(deeper).drop("parent_conv_id").join(few, ["pa", "pb"]))
    with_parent = with_parent.withColumn("parent_conv_id", F.when(F.col("depth") > 0, F.col("parent_conv_id")))
    digests = end_digests(path.where("ends"))
    return with_parent.join(digests, NODE, "left").select(
        F.col("conv_id").cast("long"),
        F.col("depth").cast("long"),
        F.col("parent_conv_id").cast("long"),
        "n_convs",
        *TOTALS,
        F.coalesce("ends_sha256", F.sha2(F.lit(b""), 256)).alias("ends_sha256"),
    )
