"""Column expressions used inside the table jobs; all run JVM-side."""

from tripflow.functions.geo import NYC_BOX, BoundingBox, grid_cell, inside_box
from tripflow.functions.parsing import (
    hour_start,
    parse_decimal,
    parse_iso_minute,
    parse_iso_second,
    parse_us_second,
)
from tripflow.functions.weather import WEATHER_CLASSES, weather_class

__all__ = [
    "NYC_BOX",
    "BoundingBox",
    "grid_cell",
    "inside_box",
    "hour_start",
    "parse_decimal",
    "parse_iso_minute",
    "parse_iso_second",
    "parse_us_second",
    "WEATHER_CLASSES",
    "weather_class",
]
