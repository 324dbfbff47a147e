"""Taxi trips that could have shared a taxi: same route, pickups a few minutes apart."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripflow.functions.geo import grid_cell
from tripflow.functions.parsing import seconds_between
from tripflow.operators.service_comparison import ROUTE_CELLS
from tripflow.operators.trips import TRIP_COLUMNS

DAY = 86_400


def join_close(parts: DataFrame, by: list[str], gap: int) -> DataFrame:
    """Chain parts (``first``, ``last``, ``trips``) of a group that start at most ``gap`` after the part before ends."""
    order = Window.partitionBy(*by).orderBy("first")
    near = F.coalesce(F.col("first") - F.lag("last").over(order) <= gap, F.lit(False))
    chained = parts.withColumn("starts", F.when(near, 0).otherwise(1)).withColumn("chain", F.sum("starts").over(order))
    chains = chained.groupBy(*by, "chain").agg(
        F.min("first").alias("first"), F.max("last").alias("last"), F.sum("trips").alias("trips")
    )
    return chains.drop("chain")


def poolable_trips(trips: DataFrame, gap: int = 300) -> DataFrame:
    """Per route (a directed pair of map cells) its trips and the most pairs of them that could share a taxi.

    Two trips can share if their pickups are at most ``gap`` seconds apart, and
    each trip shares with at most one other.  Equal rows are one trip; trips
    without a pickup time don't count.  In a chain of trips, each at most
    ``gap`` after the one before, neighbours pair up and at most one is left
    over, so half the chain's length is the exact maximum.

    Chains are built per route and day from one row per second, then joined
    across midnight.  A day has at most ``86400 / gap`` chains, so even a route
    with a third of all trips stays small in the second step.
    """
    cells = [grid_cell(c).alias(name) for name, c in ROUTE_CELLS.items()]
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    second = seconds_between(epoch, "pickup_time").alias("first")
    distinct = trips.where(F.col("pickup_time").isNotNull()).select(*TRIP_COLUMNS).distinct()
    seconds = distinct.groupBy(*cells, second).agg(F.count(F.lit(1)).alias("trips"))
    seconds = seconds.withColumn("last", F.col("first")).withColumn("day", F.floor(F.col("first") / DAY))
    route = list(ROUTE_CELLS)
    chains = join_close(join_close(seconds, [*route, "day"], gap).drop("day"), route, gap)
    pairs = F.sum(F.floor(F.col("trips") / 2)).cast("bigint")
    return chains.groupBy(*route).agg(F.sum("trips").alias("trips"), pairs.alias("pairs"))
