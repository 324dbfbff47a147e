"""Services side by side on trips with both ends: durations over the day, and shared routes.

Medians are exact.  Durations are whole seconds, so an aggregate keeps one
counter per distinct duration and is merged before and after the shuffle;
a service with most of the trips does not gather its rows in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.functions.geo import grid_cell
from tripflow.functions.parsing import seconds_between

ROUTE_CELLS = {
    "from_cell_lat": "pickup_latitude",
    "from_cell_lon": "pickup_longitude",
    "to_cell_lat": "dropoff_latitude",
    "to_cell_lon": "dropoff_longitude",
}


def with_seconds(trips: DataFrame) -> DataFrame:
    """Adds ``seconds``, NULL unless both times are known and the drop-off is after the pickup."""
    seconds = seconds_between("pickup_time", "dropoff_time")
    return trips.withColumn("seconds", F.when(F.col("dropoff_time") > F.col("pickup_time"), seconds))


def smallest_covering(column: str, part: float) -> Column:
    """The smallest value that at least ``part`` of the non-NULL values do not exceed."""
    return F.expr(f"percentile_disc({part}) WITHIN GROUP (ORDER BY {column})")


def durations_by_hour(trips: DataFrame) -> DataFrame:
    """Per service and pickup hour: trips, timed trips, median and 90th percentile of their seconds."""
    timed = with_seconds(trips.where(F.col("pickup_time").isNotNull()))
    return timed.groupBy("service", F.hour("pickup_time").alias("hour")).agg(
        F.count(F.lit(1)).alias("trips"),
        F.count("seconds").alias("timed_trips"),
        smallest_covering("seconds", 0.5).cast("bigint").alias("median_seconds"),
        smallest_covering("seconds", 0.9).cast("bigint").alias("p90_seconds"),
    )


def shared_routes(trips: DataFrame) -> DataFrame:
    """Services on every route that at least two of them serve: trips, share, median seconds, fastest.

    A route leads from one 0.01-degree cell to another or to itself.  The
    comparison works on one row per route and service.
    """
    cells = [grid_cell(c).alias(name) for name, c in ROUTE_CELLS.items()]
    per_service = (
        with_seconds(trips)
        .groupBy(*cells, "service")
        .agg(
            F.count(F.lit(1)).alias("trips"),
            smallest_covering("seconds", 0.5).cast("bigint").alias("median_seconds"),
        )
    )
    routes = per_service.groupBy(*ROUTE_CELLS).agg(
        F.collect_list(F.struct("service", "trips", "median_seconds")).alias("services"),
        F.sum("trips").alias("all_trips"),
        F.min("median_seconds").alias("least"),
    )
    one = routes.where(F.size("services") > 1).select("*", F.explode("services").alias("one"))
    return one.select(
        *ROUTE_CELLS,
        "one.service",
        "one.trips",
        (F.col("one.trips") / F.col("all_trips")).alias("share"),
        "one.median_seconds",
        F.coalesce(F.col("one.median_seconds") == F.col("least"), F.lit(False)).alias("fastest"),
    )
