"""Geographic predicates and map cells on (latitude, longitude) in degrees."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class BoundingBox:
    """An open box: a point is inside only if strictly between both edges."""

    lat_min: float
    lat_max: float
    lon_min: float
    lon_max: float


# New York City trip box: 40.495992 < latitude < 40.915568 and
# -74.257159 < longitude < -73.699215.
NYC_BOX = BoundingBox(lat_min=40.495992, lat_max=40.915568, lon_min=-74.257159, lon_max=-73.699215)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def inside_box(lat: Column | str, lon: Column | str, box: BoundingBox = NYC_BOX) -> Column:
    """Strictly inside ``box``; NULL coordinates give NULL, which a filter drops."""
    lat, lon = _col(lat), _col(lon)
    return (lat > box.lat_min) & (lat < box.lat_max) & (lon > box.lon_min) & (lon < box.lon_max)


def grid_cell(c: Column | str, cell_deg: float = 0.01) -> Column:
    """Index of the ``cell_deg``-wide band holding ``c``: ``floor(c / cell_deg)`` as bigint."""
    return F.floor(_col(c) / F.lit(cell_deg))


def squared_distance(lat: Column, lon: Column, c_lat: float, c_lon: float) -> Column:
    """Squared Euclidean distance in degrees squared to a fixed point."""
    dlat = lat - F.lit(c_lat)
    dlon = lon - F.lit(c_lon)
    return dlat * dlat + dlon * dlon
