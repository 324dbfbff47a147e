"""Taxi trip cleaning: vendor rule, typed casts, city box, yearly union, audits.

Cleaning is a chain of narrow ``Project``/``Filter`` steps per year and a
``UNION ALL`` of the years, so it runs as one scan per table with no shuffle.
The vendor rule is written on the raw column, so its ``IsNotNull`` and
``StringContains`` parts reach the Parquet reader.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripflow.functions.geo import NYC_BOX, BoundingBox, inside_box
from tripflow.functions.parsing import parse_decimal, parse_iso_second
from tripflow.sources.layouts import LAYOUT_2016, YELLOW_TABLES, TripLayout, normalize_layout

TRIP_COLUMNS = [
    "pickup_time",
    "dropoff_time",
    "pickup_latitude",
    "pickup_longitude",
    "dropoff_latitude",
    "dropoff_longitude",
]
COORDINATES = ["pickup_latitude", "pickup_longitude", "dropoff_latitude", "dropoff_longitude"]
TRIP_SCHEMA = T.StructType(
    [T.StructField("pickup_time", T.TimestampNTZType()), T.StructField("dropoff_time", T.TimestampNTZType())]
    + [T.StructField(c, T.DoubleType()) for c in COORDINATES]
)


def vendor_ok(vendor: Column | str) -> Column:
    """The stray-header rule: a vendor is present and does not contain 'end'.

    Stray header lines repeat the column name (``VendorID``, ``vendor_id``),
    which contains 'end'; the match is case-sensitive.
    """
    v = F.col(vendor) if isinstance(vendor, str) else vendor
    return v.isNotNull() & ~v.contains("end")


def drop_header_rows(df: DataFrame, vendor_col: str = "vendor") -> DataFrame:
    return df.filter(vendor_ok(vendor_col))


def computed_once(df: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """Replace columns by costly expressions that are worked out once per row, however often later steps use them.

    Spark copies an ordinary column's expression into every filter and column
    that refers to it.  It does not look behind a generator, here of one row for
    each row.
    """
    values = F.inline(F.array(F.struct(*[value.alias(name) for name, value in columns.items()])))
    return df.select(*[c for c in df.columns if c not in columns], values).select(*df.columns)


def cast_trips(df: DataFrame) -> DataFrame:
    """Times as exact 'yyyy-MM-dd HH:mm:ss' wall-clock values, coordinates as doubles.

    Unreadable text becomes NULL and the row stays.  Columns that are
    already typed (the 2016 layout) pass through unchanged.
    """
    types = dict(df.dtypes)

    def as_time(c: str) -> Column:
        return F.col(c) if types[c] == "timestamp_ntz" else parse_iso_second(c)

    # The box filter compares each coordinate twice before it is returned.
    text = {c: parse_decimal(c) for c in COORDINATES if types[c] == "string"}
    typed = {c: F.col(c).cast("double") for c in COORDINATES if c not in text}
    times = {c: as_time(c) for c in ("pickup_time", "dropoff_time")}
    return (computed_once(df, text) if text else df).withColumns(times | typed)


def both_ends_inside(box: BoundingBox = NYC_BOX) -> Column:
    return inside_box("pickup_latitude", "pickup_longitude", box) & inside_box(
        "dropoff_latitude", "dropoff_longitude", box
    )


def filter_bbox(df: DataFrame, box: BoundingBox = NYC_BOX) -> DataFrame:
    """Keep trips whose pickup and drop-off are both strictly inside ``box``."""
    return df.filter(both_ends_inside(box))


def clean_trip_layout(
    raw: DataFrame, layout: TripLayout, box: BoundingBox = NYC_BOX, keep: tuple[str, ...] = ()
) -> DataFrame:
    """One year's raw rows to clean trips in the common layout, with the columns of ``keep`` as they are."""
    trips = normalize_layout(raw, layout, keep=keep)
    trips = drop_header_rows(trips)
    trips = cast_trips(trips)
    return filter_bbox(trips, box).select(*TRIP_COLUMNS, *keep)


def union_trips(*dfs: DataFrame) -> DataFrame:
    """``UNION ALL`` by column name; repeated rows stay repeated."""
    return reduce(lambda a, b: a.unionByName(b), dfs)


def clean_yellow_trips(
    raw_tables: dict[str, DataFrame], box: BoundingBox = NYC_BOX, keep: tuple[str, ...] = ()
) -> DataFrame:
    """Clean every yearly taxi table by its own layout and union them."""
    parts = [clean_trip_layout(df, YELLOW_TABLES[name], box, keep) for name, df in raw_tables.items()]
    return union_trips(*parts)


def clean_typed_2016(raw: DataFrame, box: BoundingBox = NYC_BOX, vendor_rule: bool = True) -> DataFrame:
    """The typed 2016 layout: a vendor present (header lines read as NULL rows), both ends in the box."""
    trips = normalize_layout(raw, LAYOUT_2016)
    if vendor_rule:
        trips = trips.filter(F.col("vendor").isNotNull())
    trips = cast_trips(trips)
    return filter_bbox(trips, box).select(*TRIP_COLUMNS)


def cleaning_audit(raw: DataFrame, layout: TripLayout, source: str, box: BoundingBox = NYC_BOX) -> DataFrame:
    """Rows read, dropped by the vendor rule, dropped by the box rule, kept, in one pass."""
    trips = cast_trips(normalize_layout(raw, layout))
    vendor_pass = F.coalesce(vendor_ok("vendor"), F.lit(False))
    box_pass = F.coalesce(both_ends_inside(box), F.lit(False))
    kept = vendor_pass & box_pass
    null_time = F.col("pickup_time").isNull() | F.col("dropoff_time").isNull()
    return trips.agg(
        F.count(F.lit(1)).alias("rows_read"),
        F.count(F.when(~vendor_pass, 1)).alias("vendor_dropped"),
        F.count(F.when(vendor_pass & ~box_pass, 1)).alias("box_dropped"),
        F.count(F.when(kept, 1)).alias("kept"),
        F.count(F.when(kept & null_time, 1)).alias("kept_null_time"),
    ).select(F.lit(source).alias("source"), "*")


def repeated_rows(raw: DataFrame, source: str) -> DataFrame:
    """Rows, distinct rows (all columns, NULL equal to NULL) and their difference.

    Grouping by every column with partial aggregation collapses copies on the
    map side, so a group of copies holding a third of the table costs no more
    than any other group.
    """
    groups = raw.groupBy(*[F.col(f"`{c}`") for c in raw.columns]).agg(F.count(F.lit(1)).alias("copies"))
    return groups.agg(
        F.sum("copies").cast("bigint").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
    ).select(
        F.lit(source).alias("source"),
        F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"),
        F.col("distinct_rows"),
        (F.coalesce(F.col("rows"), F.lit(0)) - F.col("distinct_rows")).cast("bigint").alias("repeated"),
    )


def with_pickup_partition(df: DataFrame) -> DataFrame:
    """Add ``year`` and ``month`` of pickup, the landed table's partition keys."""
    return df.withColumns({"year": F.year("pickup_time"), "month": F.month("pickup_time")})
