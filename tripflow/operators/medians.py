"""Exact medians of real numbers per group, by narrowing histograms.

A median aggregate keeps one counter for each distinct value, which for real
numbers means every row.  Here each group has a range that holds its median.
A round counts the rows of a group per part of its range, and the part with the
median becomes the new range.  Counts are made before the shuffle, so a group
with most of the rows is spread over all tasks.  When few rows are left in a
range they are sorted.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Parts of a range in one round, and rows of one group that are sorted together.
PARTS = 1024
SORTED_ROWS = 4096


def _in_range(rows: DataFrame, state: DataFrame, by: list[str], value: str) -> DataFrame:
    """Rows whose value lies in their group's range, with the state of the group."""
    return rows.join(state, by).where(F.col(value).between(F.col("low"), F.col("high")))


def lower_medians(
    rows: DataFrame, by: list[str], value: str, keep: Callable[[DataFrame], DataFrame], sorted_rows: int = SORTED_ROWS
) -> DataFrame:
    """Per group of ``by``: ``n`` values and their ``median``, the smallest that at least half do not exceed.

    ``rows`` should be stored, because every round reads them.  ``keep`` stores
    a small table, one row per group, and returns it as read back.  NULL values
    and groups with a NULL key are left out; values must be finite.
    """
    rows = rows.select(*by, value).dropna()
    state = keep(
        rows.groupBy(*by)
        .agg(F.count(F.lit(1)).alias("n"), F.min(value).alias("low"), F.max(value).alias("high"))
        .select(*by, "n", F.ceil(F.col("n") / 2).alias("rank"), F.col("n").alias("left"), "low", "high")
    )
    wide = (F.col("left") > sorted_rows) & (F.col("low") < F.col("high"))
    parts = []
    while True:
        parts.append(state.where(~wide))
        if state.where(wide).isEmpty():
            break
        state = keep(_narrowed(rows, state.where(wide), by, value))
    settled = parts[0]
    for part in parts[1:]:
        settled = settled.unionByName(part)
    # A range of one value needs no sorting, however often the value occurs.
    single = F.col("low") == F.col("high")
    values = _in_range(rows, settled.where(~single), by, value).groupBy(*by).agg(
        F.first("n").alias("n"), F.first("rank").cast("int").alias("rank"), F.array_sort(F.collect_list(value)).alias("values")
    )
    found = values.select(*by, "n", F.element_at("values", F.col("rank")).alias("median"))
    return settled.where(single).select(*by, "n", F.col("low").alias("median")).unionByName(found)


def _part_of(value: str) -> Column:
    """Which part of its group's range a value lies in; halves keep very wide ranges finite."""
    place = (F.col(value) / 2 - F.col("low") / 2) / (F.col("high") / 2 - F.col("low") / 2)
    return F.least(F.floor(place * PARTS), F.lit(PARTS - 1))


def _narrowed(rows: DataFrame, state: DataFrame, by: list[str], value: str) -> DataFrame:
    """The state of each group after one round."""
    counts = (
        _in_range(rows, state, by, value)
        .groupBy(*by, "n", "rank", _part_of(value).alias("part"))
        .agg(F.count(F.lit(1)).alias("left"), F.min(value).alias("low"), F.max(value).alias("high"))
    )
    so_far = Window.partitionBy(*by).orderBy("part").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = counts.withColumn("before", F.sum("left").over(so_far) - F.col("left"))
    holds = (F.col("before") < F.col("rank")) & (F.col("rank") <= F.col("before") + F.col("left"))
    return placed.where(holds).select(*by, "n", (F.col("rank") - F.col("before")).alias("rank"), "left", "low", "high")
