"""Table readers, yearly layouts and sinks."""

from tripflow.sources.layouts import (
    LAYOUT_2013,
    LAYOUT_2014,
    LAYOUT_2015,
    LAYOUT_2016,
    YELLOW_TABLES,
    TripLayout,
    normalize_layout,
    trim_column_names,
)
from tripflow.sources.sinks import (
    land_partitions,
    latest_partitions,
    read_latest_partitions,
    latest_complete,
    register_views,
    write_csv_report,
    write_table,
)
from tripflow.sources.tables import (
    read_hourly_weather_csv,
    read_raw_weather_csv,
    read_table,
    read_trip_csv,
    read_typed_trip_csv,
)

__all__ = [
    "LAYOUT_2013",
    "LAYOUT_2014",
    "LAYOUT_2015",
    "LAYOUT_2016",
    "YELLOW_TABLES",
    "TripLayout",
    "normalize_layout",
    "trim_column_names",
    "land_partitions",
    "latest_partitions",
    "read_latest_partitions",
    "latest_complete",
    "register_views",
    "write_csv_report",
    "write_table",
    "read_hourly_weather_csv",
    "read_raw_weather_csv",
    "read_table",
    "read_trip_csv",
    "read_typed_trip_csv",
]
