"""Exact top-k search by integer inner product, in tiles.

Queries are packed into blocks and all vectors into shards.  Every tile is
one matrix product of a block with a shard, from which only the best k per
query leave the task.  The short lists are then merged in two levels, first
within groups of shards and then across them, so no task ever gathers more
than a bounded number of lists of one query.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripflow.llm.scratch import BROADCAST_BYTES, Scratch, table_bytes

SHARD_ROWS = 8192
BLOCK_ROWS = 1024
# Shards are dealt to this many lanes; each lane meets every query block.
LANES = 64
# Products of whole numbers are exact in doubles up to this size.
_EXACT = float(1 << 53)


def quantised(vectors: DataFrame, scale: int = 1024) -> DataFrame:
    """(``vec_id``, ``v``) with every component as ``floor(scale * x)``.

    Vectors that are null, or hold a null or a component that is not finite,
    are left out, as are rows without an id.
    """
    x = F.transform("embedding", lambda e: e.cast("double"))
    finite = F.forall("embedding", lambda e: e.isNotNull() & (F.abs(e.cast("double")) < F.lit(float("inf"))) & ~F.isnan(e))
    whole = F.transform(x, lambda e: F.floor(e * F.lit(float(scale))).cast("double"))
    return vectors.where(F.col("vec_id").isNotNull() & F.coalesce(finite, F.lit(False))).select("vec_id", whole.alias("v"))


def _pack(rows: int):
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Up to ``rows`` vectors as one row: ids, width and the values row by row."""
        for batch in batches:
            for first in range(0, batch.num_rows, rows):
                part = batch.slice(first, rows)
                ids = part.column(0).to_numpy(zero_copy_only=False).astype(np.int64)
                lists = part.column(1)
                sizes = np.diff(lists.offsets.to_numpy())
                width = int(sizes.max(initial=0))
                table = np.zeros((len(ids), width))
                table[np.arange(width) < sizes[:, None]] = lists.flatten().to_numpy(zero_copy_only=False)
                order = np.argsort(ids, kind="stable")
                yield pa.RecordBatch.from_arrays(
                    [pa.array([ids[order].tobytes()]), pa.array([width], pa.int32()), pa.array([table[order].tobytes()])],
                    ["ids", "width", "values"],
                )

    return pack


def _unpack(ids: bytes, width: int, values: bytes) -> tuple[np.ndarray, np.ndarray]:
    ids = np.frombuffer(ids, np.int64)
    return ids, np.frombuffer(values, np.float64).reshape(len(ids), width)


def tile_scores(queries: np.ndarray, shard: np.ndarray) -> np.ndarray:
    """Whole-number inner products of all rows; shorter vectors count as ending in zeros."""
    width = min(queries.shape[1], shard.shape[1])
    a, b = queries[:, :width], shard[:, :width]
    if width * np.abs(a).max(initial=0) * np.abs(b).max(initial=0) < _EXACT:
        return (a @ b.T).astype(np.int64)
    return a.astype(np.int64) @ b.astype(np.int64).T


def best_of_tile(scores: np.ndarray, ids: np.ndarray, own: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """(query row, shard row) of each query's k best; equal scores go to the smaller id.

    ``ids`` is sorted, so the position in the shard breaks ties.
    """
    n = len(ids)
    rows, columns = [], []
    for q in range(len(own)):
        s = scores[q]
        usable = np.flatnonzero(ids != own[q])
        if len(usable) > k:
            s = s[usable]
            kth = np.partition(s, len(s) - k)[len(s) - k]
            above = usable[s > kth]
            usable = np.concatenate([above, usable[s == kth][: k - len(above)]])
        rows.append(np.full(len(usable), q))
        columns.append(usable)
    return (np.concatenate(rows), np.concatenate(columns)) if n and rows else (np.zeros(0, int), np.zeros(0, int))


def exact_top_k(vectors: DataFrame, is_query: Column, k: int = 10) -> DataFrame:
    """The k highest-scoring other vectors of every query vector.

    ``vectors`` has ``vec_id`` and ``embedding``; other columns are ignored.
    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``; fewer
    than k rows where there are fewer other vectors.  Equal scores rank by
    smaller ``vec_id``.  Rows that share the query's id count as the query
    itself; repeated rows of another id are ranked each.  An empty table gives
    an empty result.
    """
    scratch = Scratch(vectors.sparkSession, "exact-top-k")
    usable = quantised(vectors)
    packed = "ids binary, width int, values binary"
    asked = scratch.keep(usable.where(is_query))
    tasks = max(1, -(-asked.count() // BLOCK_ROWS))
    blocks = asked.repartition(tasks).mapInArrow(_pack(BLOCK_ROWS), packed)
    blocks = blocks.select(
        F.explode(F.sequence(F.lit(0), F.lit(LANES - 1))).alias("lane"),
        *[F.col(c).alias(f"q_{c}") for c in ("ids", "width", "values")],
    )
    shards = usable.mapInArrow(_pack(SHARD_ROWS), packed)
    shards = shards.withColumn("lane", F.pmod(F.xxhash64("ids"), F.lit(LANES)).cast("int"))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                own, block = _unpack(row["q_ids"], row["q_width"], row["q_values"])
                ids, shard = _unpack(row["ids"], row["width"], row["values"])
                scores = tile_scores(block, shard)
                q, v = best_of_tile(scores, ids, own, k)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(own[q]), pa.array(ids[v]), pa.array(scores[q, v]), pa.array(np.full(len(q), row["lane"], np.int32))],
                    ["query_id", "vec_id", "score", "lane"],
                )

    # Every executor gets all blocks only while these are small; Spark cannot tell the size of packed rows.
    few = table_bytes(asked) * LANES <= BROADCAST_BYTES
    tiles = shards.join(F.broadcast(blocks) if few else blocks.hint("merge"), "lane").select("lane", "q_ids", "q_width", "q_values", "ids", "width", "values")
    lists = tiles.mapInArrow(score, "query_id long, vec_id long, score long, lane int")
    order = [F.desc("score"), "vec_id"]
    within = F.row_number().over(Window.partitionBy("query_id", "lane").orderBy(*order))
    merged = lists.withColumn("rank", within).where(F.col("rank") <= k).drop("rank", "lane")
    across = F.row_number().over(Window.partitionBy("query_id").orderBy(*order))
    return merged.withColumn("rank", across).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
