"""Shared building blocks of the end-to-end jobs.

Each job reads a folder of landing tables.  The stages several jobs use are
built here: clean taxi trips, pickups per hour, hourly weather, trip-weather
rows and the zone model.  Trips, pickups per hour and the deciding weather
reports are stored per landing file, so the next job reads only files that are
new or rewritten, and files that were withdrawn no longer count.  The flagship
report runs straight from the raw tables.
"""

from __future__ import annotations

import hashlib
import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripflow.functions.parsing import hour_start
from tripflow.operators.joins import HOURLY_BROADCAST_LIMIT, join_weather
from tripflow.operators.trips import TRIP_COLUMNS, TRIP_SCHEMA, clean_yellow_trips, with_pickup_partition
from tripflow.operators.weather import WINNERS_SCHEMA, hourly_from_winners, hourly_winners, merge_winners
from tripflow.plans.weather_store import late_deliveries
from tripflow.sources.file_tables import FileTable, landing_files, read_landed
from tripflow.sources.layouts import YELLOW_TABLES
from tripflow.sources.sinks import latest_complete, write_table
from tripflow.sources.tables import read_table
from tripflow.workspace import output_path

WEATHER_TABLES = ["weather_reports"]
# Ways to choose the report that decides an hour.
WEATHER_KEEPS = ["last", "last_valid"]
TRIP_WEATHER_TABLES = [*YELLOW_TABLES, *WEATHER_TABLES]
# Part of every stored stage's version; raise it when a cleaning rule changes.
STAGE_VERSION = 2
# What a stored row keeps of where it came from: the landing table and the file's key.
ORIGIN = ("source", "file")
LANDED_TRIPS = T.StructType([*TRIP_SCHEMA, *[T.StructField(c, T.StringType()) for c in ORIGIN]])

_memo: dict[tuple, object] = {}
_lock = threading.Lock()


def _memo_key(spark: SparkSession, *parts) -> tuple:
    return (spark.sparkContext.applicationId, *parts)


def memoized(spark: SparkSession, key: tuple, build):
    """Build a value once per Spark application and key (thread-safe)."""
    k = _memo_key(spark, *key)
    with _lock:
        if k in _memo:
            return _memo[k]
    value = build()
    with _lock:
        _memo.setdefault(k, value)
        return _memo[k]


def input_version(spark: SparkSession, folder: str, tables: list[str]) -> str:
    """A text that changes whenever a file of the tables is added, removed or rewritten."""
    parts = sorted(key for name in tables for key in landing_files(spark, folder, name))
    if set(WEATHER_TABLES) & set(tables):
        parts += sorted(store.version() or "" for keep in WEATHER_KEEPS for store in late_deliveries(spark, folder, keep))
    return hashlib.sha1(repr((STAGE_VERSION, parts)).encode()).hexdigest()[:16]


def stored_stage(
    spark: SparkSession, folder: str, name: str, tables: list[str], build, partition_by: list[str] | None = None
) -> DataFrame:
    """The stage ``name`` as stored for the present files of ``tables``.

    The folder carries the version of the input, so new files lead to a new
    copy, and an unchanged input reuses the complete copy of any session.
    """
    base = output_path(spark, folder, "tables", name, input_version(spark, folder, tables))
    planned = build()
    if latest_complete(spark, base) is None:
        write_table(planned, base, partition_by=partition_by)
    return spark.read.schema(planned.schema).parquet(latest_complete(spark, base))


def yellow_raw(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    return {name: read_table(spark, folder, name) for name in YELLOW_TABLES}


def clean_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Clean taxi trips of all study years in one layout (lazy)."""
    return clean_yellow_trips(yellow_raw(spark, folder))


def weather_table(spark: SparkSession, folder: str, keep: str = "last") -> FileTable:
    """The deciding report of every hour, for each file of station reports."""
    path = output_path(spark, folder, "tables", f"deciding_reports_{keep}_v{STAGE_VERSION}")
    return FileTable(spark, path, WINNERS_SCHEMA)


def store_reports(table: FileTable, reports: DataFrame, keep: str, files: list[str] | None = None) -> None:
    """Add the deciding reports of newly landed files, each file by itself."""
    table.add(hourly_winners(reports, keep, by=("file",)), files)


def deciding_reports(spark: SparkSession, folder: str, keep: str) -> DataFrame:
    """The deciding report of every hour over all landed files and later deliveries."""
    table, files = weather_table(spark, folder, keep), landing_files(spark, folder, "weather_reports")
    if new := {key: path for key, path in files.items() if key not in table.held()}:
        store_reports(table, read_landed(spark, folder, "weather_reports", new), keep, list(new))
    late = [store.winners() for store in late_deliveries(spark, folder, keep)]
    return merge_winners(table.read(set(files)), *late)


def hourly_weather(spark: SparkSession, folder: str, keep: str = "last") -> DataFrame:
    """Hourly weather of the landed reports and those delivered later, stored until either changes.

    When its row count is within
    ``HOURLY_BROADCAST_LIMIT`` the returned table carries a broadcast hint,
    so every join with it ships it to the executors instead of shuffling
    the trips.
    """
    table = stored_stage(
        spark,
        folder,
        f"hourly_weather_{keep}",
        WEATHER_TABLES,
        lambda: hourly_from_winners(deciding_reports(spark, folder, keep)),
    )
    return F.broadcast(table) if table.count() <= HOURLY_BROADCAST_LIMIT else table


def trip_weather(spark: SparkSession, folder: str) -> DataFrame:
    """Clean trips joined to the weather of their pickup hour (lazy, straight from the raw tables)."""
    return join_weather(clean_trips(spark, folder), hourly_weather(spark, folder), broadcast_limit=None)


def trip_table(spark: SparkSession, folder: str) -> FileTable:
    """The landed trip table: clean trips by pickup year, month and landing file.

    Batches, streams and month reruns all write to it.
    """
    path = output_path(spark, folder, "tables", f"trips_by_month_v{STAGE_VERSION}")
    return FileTable(spark, path, LANDED_TRIPS, ("year", "month"))


def trip_files(spark: SparkSession, folder: str, tables: list[str] = list(YELLOW_TABLES)) -> dict[str, dict[str, str]]:
    """Landing files of each trip table, path by key."""
    return {name: landing_files(spark, folder, name) for name in tables}


def clean_files(spark: SparkSession, folder: str, files: dict[str, dict[str, str]]) -> DataFrame:
    """Clean trips of chosen landing files, with their origin and partition."""
    raw = {name: read_landed(spark, folder, name, own) for name, own in files.items() if own}
    return with_pickup_partition(clean_yellow_trips(raw, keep=ORIGIN))


def land_new_trips(spark: SparkSession, folder: str, tables: list[str] = list(YELLOW_TABLES)) -> set[str]:
    """Land the trips of files that the trip table does not hold yet; return the keys of all present files."""
    table, files = trip_table(spark, folder), trip_files(spark, folder, tables)
    held = table.held()
    new = {name: {k: p for k, p in own.items() if k not in held} for name, own in files.items()}
    if any(new.values()):
        table.add(clean_files(spark, folder, new), [key for own in new.values() for key in own])
    return {key for own in files.values() for key in own}


def stored_clean_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Clean trips of all present files, from the landed trip table.

    Many jobs start from the clean trips; reading the typed, partitioned
    table is far cheaper than parsing every raw text field again.
    """
    keys = land_new_trips(spark, folder)
    return trip_table(spark, folder).read(keys).select(*TRIP_COLUMNS)


def pickup_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Clean trips per clock hour of pickup and landing file, counted once for each file."""
    path = output_path(spark, folder, "tables", f"pickup_hours_v{STAGE_VERSION}")
    counts = FileTable(spark, path, "hour_start timestamp_ntz, num bigint, file string")
    keys = land_new_trips(spark, folder)
    if new := keys - counts.held():
        timed = trip_table(spark, folder).read(new).where(F.col("pickup_time").isNotNull())
        per_hour = timed.groupBy(hour_start("pickup_time").alias("hour_start"), "file").agg(F.count(F.lit(1)).alias("num"))
        counts.add(per_hour, list(new))
    return counts.read(keys)


def typed_trip_weather(spark: SparkSession, folder: str) -> DataFrame:
    """Trip-weather rows from the stored clean trips; the reports, zones and demand jobs start here.

    The weather is small enough to join whenever the rows are read, so the
    trips are not stored a second time.
    """
    return join_weather(stored_clean_trips(spark, folder), hourly_weather(spark, folder), broadcast_limit=None)
