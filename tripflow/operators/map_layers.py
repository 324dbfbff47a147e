"""Points merged into nested map cells, one layer for each zoom level.

Cells at one zoom level are twice as wide as at the next, so a cell's index is
half the index of any cell inside it.  Points are counted once, at the finest
level, and all other levels are sums over these counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.functions.geo import grid_cell

ZOOMS = (10, 18)


def cell_side(zoom: int) -> float:
    """Side of a cell in degrees."""
    return 360 / 2 ** (zoom + 2)


def trip_ends(service_trips: DataFrame) -> DataFrame:
    """Both ends of every trip as points; an end without a position is left out."""

    def point(end: str) -> Column:
        place = [F.col(f"{end}_{c}").alias(c) for c in ("latitude", "longitude")]
        return F.struct(F.lit(end).alias("end"), *place)

    points = service_trips.select("service", F.inline(F.array(point("pickup"), point("dropoff"))))
    return points.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())


def map_layers(points: DataFrame, zooms: tuple[int, int] = ZOOMS) -> DataFrame:
    """Per zoom level, service, end and cell: the number of points and their mean position."""
    low, high = zooms
    keys = ["service", "end", "cell_lat", "cell_lon"]
    cells = {f"cell_{short}": grid_cell(c, cell_side(high)) for short, c in (("lat", "latitude"), ("lon", "longitude"))}
    finest = points.withColumns(cells).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("num"), F.sum("latitude").alias("lat"), F.sum("longitude").alias("lon")
    )
    levels = finest.withColumn("zoom", F.explode(F.sequence(F.lit(low), F.lit(high))))
    wider = {c: F.expr(f"shiftright({c}, {high} - zoom)") for c in ("cell_lat", "cell_lon")}
    merged = levels.withColumns(wider).groupBy("zoom", *keys).agg(*[F.sum(c).alias(c) for c in ("num", "lat", "lon")])
    mean = [(F.col(short) / F.col("num")).alias(name) for short, name in (("lat", "latitude"), ("lon", "longitude"))]
    return merged.select("zoom", *keys, "num", *mean)
