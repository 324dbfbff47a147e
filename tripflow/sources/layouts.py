"""Yearly column layouts of the raw trip tables.

Taxi headers drift from year to year (``vendor_id`` vs ``VendorID``,
``pickup_datetime`` vs ``tpep_pickup_datetime``, and one year's headers
carry a leading blank).  A layout maps each common field to that year's
column name; ``normalize_layout`` trims the raw names and selects by layout,
so the rest of the job sees one schema.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class TripLayout:
    vendor: str | None
    pickup_time: str
    dropoff_time: str
    pickup_latitude: str
    pickup_longitude: str
    dropoff_latitude: str
    dropoff_longitude: str

    def fields(self) -> dict[str, str | None]:
        return {
            "vendor": self.vendor,
            "pickup_time": self.pickup_time,
            "dropoff_time": self.dropoff_time,
            "pickup_latitude": self.pickup_latitude,
            "pickup_longitude": self.pickup_longitude,
            "dropoff_latitude": self.dropoff_latitude,
            "dropoff_longitude": self.dropoff_longitude,
        }


# Column names of the 2013 and 2014 taxi files.
LAYOUT_2013 = TripLayout(
    vendor="vendor_id",
    pickup_time="pickup_datetime",
    dropoff_time="dropoff_datetime",
    pickup_latitude="pickup_latitude",
    pickup_longitude="pickup_longitude",
    dropoff_latitude="dropoff_latitude",
    dropoff_longitude="dropoff_longitude",
)
LAYOUT_2014 = LAYOUT_2013

# Column names of the 2015 taxi files.
LAYOUT_2015 = TripLayout(
    vendor="VendorID",
    pickup_time="tpep_pickup_datetime",
    dropoff_time="tpep_dropoff_datetime",
    pickup_latitude="pickup_latitude",
    pickup_longitude="pickup_longitude",
    dropoff_latitude="dropoff_latitude",
    dropoff_longitude="dropoff_longitude",
)

# Column names of the typed positional 2016 layout.
LAYOUT_2016 = TripLayout(
    vendor="VendorID",
    pickup_time="tpep_pickup_datetime",
    dropoff_time="tpep_dropoff_datetime",
    pickup_latitude="Pickup_latitude",
    pickup_longitude="Pickup_longitude",
    dropoff_latitude="Dropoff_latitude",
    dropoff_longitude="Dropoff_longitude",
)

# The yearly taxi tables of the main study and their layouts.
YELLOW_TABLES: dict[str, TripLayout] = {
    "yellow_2013": LAYOUT_2013,
    "yellow_2014": LAYOUT_2014,
    "yellow_2015": LAYOUT_2015,
}


def trim_column_names(df: DataFrame) -> DataFrame:
    """Strip blanks around header names (one year's headers start with a blank)."""
    trimmed = [c.strip() for c in df.columns]
    if trimmed == df.columns:
        return df
    return df.toDF(*trimmed)


def normalize_layout(
    df: DataFrame, layout: TripLayout, keep_vendor: bool = True, keep: tuple[str, ...] = ()
) -> DataFrame:
    """Select one year's columns under the common names, as raw values, and the columns of ``keep`` as they are."""
    df = trim_column_names(df)
    cols = []
    for name, source in layout.fields().items():
        if name == "vendor" and not keep_vendor:
            continue
        cols.append((F.col(source) if source is not None else F.lit(None).cast("string")).alias(name))
    return df.select(*cols, *keep)
