"""Dealing rows into parts of bounded size for steps that keep whole parts in memory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame


def bounded_parts(rows: DataFrame, most: int, order: list[str | Column]) -> DataFrame:
    """``rows`` in equal parts of at most about ``most`` rows, once that takes more parts than there are cores.

    MLlib caches its input part by part, and files are read in about one part
    per core however large they are.  The number of parts is a multiple of the
    cores, so that none is idle while the last parts are worked on.  Each part is sorted by ``order``, so a
    part that is lost comes back with its rows in the same places.
    """
    cores = rows.sparkSession.sparkContext.defaultParallelism
    parts = -(-rows.count() // most)
    if parts <= cores:
        return rows
    return rows.repartition(-(-parts // cores) * cores).sortWithinPartitions(*order)
