"""Ingest jobs: clean the yearly taxi tables, audit the cleaning, land the trip table."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.functions.geo import NYC_BOX, inside_box
from tripflow.operators.revenue import payments, revenue_by_month
from tripflow.operators.trips import (
    clean_typed_2016,
    cleaning_audit,
    repeated_rows,
    with_pickup_partition,
)
from tripflow.plans.common import clean_files, stored_clean_trips, trip_files, trip_table, yellow_raw
from tripflow.sources.layouts import LAYOUT_2016, YELLOW_TABLES, normalize_layout
from tripflow.sources.tables import read_table


def ingest_yellow_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Clean trips of 2013-2015 in one typed layout, stored partitioned by pickup year and month.

    The cleaned rows of the present input are written once into a new folder of the
    shared output area and returned read back, so the result is the stored
    table that the other jobs read too.
    """
    return stored_clean_trips(spark, folder)


def trip_cleaning_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per yearly table: rows read, dropped by the vendor rule, dropped by the box rule, kept."""
    parts = [cleaning_audit(df, YELLOW_TABLES[name], name) for name, df in yellow_raw(spark, folder).items()]
    return reduce(DataFrame.unionByName, parts)


def repeated_trip_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Per raw taxi table: rows, distinct rows and exact repeats, before any cleaning."""
    names = [*YELLOW_TABLES, "yellow_2016"]
    parts = [repeated_rows(read_table(spark, folder, n), n) for n in names]
    return reduce(DataFrame.unionByName, parts)


def landed_trips(spark: SparkSession, folder: str) -> DataFrame:
    """The landed trip table: clean trips of all present files, however they were landed."""
    return stored_clean_trips(spark, folder)


def land_trip_month_partitions(
    spark: SparkSession, folder: str, months: list[tuple[int, int]] | None = None
) -> DataFrame:
    """Land clean trips partitioned by pickup year and month; report rows per written partition.

    With ``months`` only those (year, month) partitions are written anew from
    all present files, and every other month stays as it is; without, the
    whole table is written.  Trips with no pickup time land in the partition
    whose year and month are NULL.  For readers, a rerun month replaces its
    partition, even if it has no trips any more; nothing is overwritten or
    deleted.  Streams write to the same table, and a rerun includes what they
    have landed.
    """
    table, files = trip_table(spark, folder), trip_files(spark, folder)
    if not any(files.values()):
        return spark.createDataFrame([], "year int, month int, trips bigint")
    trips = clean_files(spark, folder, files)
    if months is None:
        run = table.add(trips, [key for own in files.values() for key in own], replace=True)
    else:
        wanted = [(F.col("year") == y) & (F.col("month") == m) for y, m in months]
        folders = {(f"year={y}", f"month={m}") for y, m in months}
        old = ["/".join(part) for part in table.parts() if part[:2] in folders]
        run = table.add(trips.where(reduce(Column.__or__, wanted, F.lit(False))), [], emptied=old)
    counts = spark.read.schema(trips.schema).parquet(run).groupBy("year", "month").agg(F.count(F.lit(1)).alias("trips"))
    return counts.select(F.col("year").cast("int"), F.col("month").cast("int"), "trips")


def taxi_revenue_report(spark: SparkSession, folder: str) -> DataFrame:
    """Trips, fares, tips and totals of four years per pickup month and way of payment."""
    layouts = {**YELLOW_TABLES, "yellow_2016": LAYOUT_2016}
    return revenue_by_month([payments(read_table(spark, folder, name), layout) for name, layout in layouts.items()])


def ingest_typed_2016_trips(spark: SparkSession, folder: str) -> DataFrame:
    """2016 trips with a vendor and both ends strictly inside the city box, for the zone sweep."""
    return clean_typed_2016(read_table(spark, folder, "yellow_2016"))


def legacy_sweep_points(spark: SparkSession, folder: str) -> DataFrame:
    """2016 pickups of the older sweep: all four coordinates in the box, no vendor rule."""
    trips = normalize_layout(read_table(spark, folder, "yellow_2016"), LAYOUT_2016)
    box = inside_box("pickup_latitude", "pickup_longitude", NYC_BOX) & inside_box(
        "dropoff_latitude", "dropoff_longitude", NYC_BOX
    )
    return trips.filter(box).select("pickup_latitude", "pickup_longitude")
