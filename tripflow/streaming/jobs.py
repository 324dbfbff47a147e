"""Structured Streaming versions of the ingest, weather and report jobs.

Sources are the landing tables read as file streams, so new files dropped
into the landing folder are picked up by the next run.  Every job keeps its
progress (and, for aggregations, its running state) in a checkpoint under
the shared output folder; a stopped job restarted on the same checkpoint
continues where it stopped.  No watermark is set: late trips and late
weather reports still count in their own hour, so state grows with the
number of keys (hours, zone-hours, routes), never with the number of rows.

Each ``streaming_*`` job runs its stream over everything available
(``availableNow``), waits for it, and returns the result read from its
sink, so the same call also serves as a restart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.functions.geo import grid_cell
from tripflow.functions.parsing import hour_start
from tripflow.operators import services as SV
from tripflow.operators import zones as Z
from tripflow.operators import demand as D
from tripflow.operators.joins import attach_hour_weather
from tripflow.operators.reports import conditions_from_hours
from tripflow.operators.service_comparison import ROUTE_CELLS
from tripflow.operators.trips import clean_yellow_trips, with_pickup_partition
from tripflow.plans.common import (
    ORIGIN,
    WEATHER_KEEPS,
    hourly_weather,
    land_new_trips,
    store_reports,
    stored_clean_trips,
    trip_table,
    weather_table,
)
from tripflow.plans.ingest import land_trip_month_partitions
from tripflow.plans.zones import zone_centers, zones_key
from tripflow.sources.file_tables import FileTable, tagged
from tripflow.sources.layouts import YELLOW_TABLES
from tripflow.sources.sinks import filesystem, latest_complete, write_table
from tripflow.sources.tables import TEXT_CSV, landed_path, read_table
from tripflow.streaming.sinks import append_updates, latest_per_key, maybe_compact
from tripflow.workspace import output_path

# Bumped whenever a job's state layout changes, so an old checkpoint is
# never resumed by a job that cannot read it.
STATE_VERSION = "v5"

# Files per micro-batch: bounds the size of one batch on a landing folder
# with very many files, and sets how much work a restart can repeat.
MAX_FILES_PER_TRIGGER = 1000


def stream_table(
    spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = MAX_FILES_PER_TRIGGER
) -> DataFrame:
    """A landing table, Parquet or headed CSV, read as a file stream with its stored schema.

    A table stored as a folder of files is streamed directly; a table
    stored as a single file is streamed from its folder with a file-name
    filter.
    """
    path = landed_path(spark, folder, name)
    kind = path.rsplit(".", 1)[1]
    reader = spark.readStream.format(kind).schema(read_table(spark, folder, name).schema)
    if kind == "csv":
        reader = reader.options(**TEXT_CSV)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    fs, fs_path = filesystem(spark, path)
    if fs.getFileStatus(fs_path).isDirectory():
        return reader.load(path)
    return reader.option("pathGlobFilter", f"{name}.{kind}").load(folder.rstrip("/"))


def _paths(spark: SparkSession, folder: str, job: str) -> tuple[str, str]:
    base = output_path(spark, folder, "streams", job, STATE_VERSION)
    return f"{base}/sink", f"{base}/checkpoint"


def yellow_streams(
    spark: SparkSession, folder: str, max_files_per_trigger: int | None = MAX_FILES_PER_TRIGGER
) -> dict[str, DataFrame]:
    return {name: stream_table(spark, folder, name, max_files_per_trigger) for name in YELLOW_TABLES}


# -- trip ingest -------------------------------------------------------------


def land_trip_stream(trips: DataFrame, table: FileTable, checkpoint: str) -> None:
    """Land clean trips, tagged with their origin, in the trip table that batches write to as well.

    A batch that is replayed after a stop writes the same files' rows again,
    and readers take each file's rows from one run only.
    """

    def land(batch: DataFrame, _: int) -> None:
        table.add(batch)

    writer = with_pickup_partition(trips).writeStream.foreachBatch(land)
    writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination()


def land_trip_streams(spark: SparkSession, folder: str, names: list[str]) -> None:
    """Land the files of these trip tables that their stream has not seen yet."""
    _, checkpoint = _paths(spark, folder, f"trip_ingest/{'-'.join(names)}")
    streams = {name: tagged(stream_table(spark, folder, name), name) for name in names}
    land_trip_stream(clean_yellow_trips(streams, keep=ORIGIN), trip_table(spark, folder), checkpoint)


def streaming_trip_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Clean the yearly taxi tables as streams into the partitioned trip table; return its rows."""
    land_trip_streams(spark, folder, list(YELLOW_TABLES))
    return stored_clean_trips(spark, folder)


def shared_trip_table(spark: SparkSession, folder: str, rerun: tuple[int, int] = (2014, 12)) -> DataFrame:
    """Trips per month of the landed table after a batch, a stream and the rerun of a month have written to it.

    The older years are landed as a batch and the latest year as a stream; the
    rerun month can hold trips of both.  Returns the trips of either kind.
    """
    *batch, streamed = YELLOW_TABLES
    land_new_trips(spark, folder, batch)
    land_trip_streams(spark, folder, [streamed])
    land_trip_month_partitions(spark, folder, [rerun])
    trips = with_pickup_partition(trip_table(spark, folder).read(land_new_trips(spark, folder)))
    from_stream = F.col("source") == streamed
    return trips.groupBy("year", "month").agg(
        F.count_if(~from_stream).alias("batch_trips"), F.count_if(from_stream).alias("streamed_trips")
    )


# -- hourly pickup counts ----------------------------------------------------


def hourly_pickup_updates(trips: DataFrame) -> DataFrame:
    return (
        trips.filter(F.col("pickup_time").isNotNull())
        .groupBy(hour_start("pickup_time").alias("hour_start"))
        .agg(F.count(F.lit(1)).alias("num"))
    )


def streaming_hourly_pickup_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Clean taxi pickups per clock hour, maintained from the trip streams."""
    sink, checkpoint = _paths(spark, folder, "hourly_pickups")
    updates = hourly_pickup_updates(clean_yellow_trips(yellow_streams(spark, folder)))
    append_updates(updates, sink, checkpoint).awaitTermination()
    maybe_compact(spark, sink, ["hour_start"], ["num"])
    return latest_per_key(spark, sink, ["hour_start"], ["num"], "hour_start timestamp_ntz, num bigint")


# -- conditions report -------------------------------------------------------


def streaming_conditions_report(spark: SparkSession, folder: str) -> DataFrame:
    """The weather x hour x weekday report kept current from the raw trip streams.

    The stream keeps pickups per hour, and the weather is joined when the
    report is read.  A trip therefore counts even if its weather arrives later.
    """
    return conditions_from_hours(streaming_hourly_pickup_counts(spark, folder), hourly_weather(spark, folder))


# -- zone demand -------------------------------------------------------------


def zone_hour_updates(trips: DataFrame, centers: Z.Centers) -> DataFrame:
    """Pickups per clock hour and zone; weather plays no part yet."""
    zoned = Z.assign_zones(trips.filter(F.col("pickup_time").isNotNull()), centers)
    return zoned.groupBy(hour_start("pickup_time").alias("hour_start"), "zone").agg(F.count(F.lit(1)).alias("num"))


def streaming_zone_demand(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly zone demand kept current from the trip streams with the saved zone model.

    Weather is joined when the table is read, so trips may arrive before it.
    """
    sink, checkpoint = _paths(spark, folder, f"zone_demand/{zones_key(spark, folder)}")
    updates = zone_hour_updates(clean_yellow_trips(yellow_streams(spark, folder)), zone_centers(spark, folder))
    append_updates(updates, sink, checkpoint).awaitTermination()
    maybe_compact(spark, sink, ["hour_start", "zone"], ["num"])
    counts = latest_per_key(
        spark, sink, ["hour_start", "zone"], ["num"], "hour_start timestamp_ntz, zone int, num bigint"
    ).withColumnRenamed("hour_start", "pickup_time")
    joined = attach_hour_weather(
        counts, hourly_weather(spark, folder), ["weather", "temp", "dayofweek"], broadcast_limit=None
    )
    parts = {"year": F.year, "month": F.month, "day": F.dayofmonth, "hour": F.hour}
    timed = joined.select("*", *[part("pickup_time").alias(name) for name, part in parts.items()])
    return D.demand_from_counts(timed.select(*D.ZONE_HOUR_KEYS, "num"))


# -- bike routes -------------------------------------------------------------


def route_updates(bike_rows: DataFrame) -> DataFrame:
    return SV.route_counts(SV.bike_to_trips(bike_rows))


def streaming_bike_route_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bike rides per directed route, maintained from the ride stream."""
    sink, checkpoint = _paths(spark, folder, "bike_routes")
    append_updates(route_updates(stream_table(spark, folder, "bike_trips")), sink, checkpoint).awaitTermination()
    maybe_compact(spark, sink, SV.ROUTE, ["num"])
    return latest_per_key(
        spark,
        sink,
        SV.ROUTE,
        ["num"],
        "pickup_latitude double, pickup_longitude double, dropoff_latitude double, dropoff_longitude double, num bigint",
    )


# -- top taxi routes ---------------------------------------------------------

# Routes that the sketch counts at a time; its counts are off by less than 0.01 percent of all trips.
ROUTES_TRACKED = 100_000


def update_route_sketch(batch: DataFrame, batch_id: int, states: str, tracked: int = ROUTES_TRACKED) -> None:
    """Merge a batch of clean trips into the sketch of all earlier batches and store the result under its id.

    A replayed batch starts from the same earlier sketch again, so no trip counts twice.
    """
    spark = batch.sparkSession
    cells = F.array(*[grid_cell(c) for c in ROUTE_CELLS.values()])
    counted = batch.select(F.array_join(cells, "|").alias("route")).where("route IS NOT NULL")
    sketch = counted.agg(F.expr(f"approx_top_k_accumulate(route, {tracked})").alias("sketch"))
    earlier = latest_complete(spark, f"{states}/{batch_id - 1:09d}") if batch_id else None
    if earlier:
        both = write_table(sketch, f"{states}/batches").unionByName(spark.read.parquet(earlier))
        sketch = both.agg(F.expr(f"approx_top_k_combine(sketch, {tracked})").alias("sketch"))
    write_table(sketch, f"{states}/{batch_id:09d}")


def top_routes_of_sketch(spark: SparkSession, states: str, n: int = 10) -> DataFrame:
    """The ``n`` most frequent routes of the newest stored sketch."""
    schema = f"{', '.join(f'{c} bigint' for c in ROUTE_CELLS)}, est bigint, rank int"
    fs, path = filesystem(spark, states)
    names = sorted(s.getPath().getName() for s in fs.listStatus(path)) if fs.exists(path) else []
    stored = [found for name in names if name.isdigit() and (found := latest_complete(spark, f"{states}/{name}"))]
    if not stored:
        return spark.createDataFrame([], schema)
    top = spark.read.parquet(stored[-1]).select(F.posexplode(F.expr(f"approx_top_k_estimate(sketch, {n})")).alias("at", "top"))
    cells = F.split("top.item", "[|]")
    return top.select(
        *[cells[k].cast("bigint").alias(c) for k, c in enumerate(ROUTE_CELLS)],
        F.col("top.count").cast("bigint").alias("est"),
        (F.col("at") + 1).cast("int").alias("rank"),
    )


def streaming_top_taxi_routes(spark: SparkSession, folder: str) -> DataFrame:
    """The ten most frequent taxi routes, kept current from the trip streams in a sketch of bounded size."""
    states, checkpoint = _paths(spark, folder, "top_routes")
    writer = clean_yellow_trips(yellow_streams(spark, folder)).writeStream.option("checkpointLocation", checkpoint)
    writer = writer.foreachBatch(lambda batch, batch_id: update_route_sketch(batch, batch_id, states))
    writer.trigger(availableNow=True).start().awaitTermination()
    return top_routes_of_sketch(spark, states)


# -- hourly weather ----------------------------------------------------------


def land_report_stream(reports: DataFrame, tables: dict[str, FileTable], checkpoint: str) -> None:
    """Keep each file's deciding reports in the tables that the hourly weather is made from.

    ``tables`` has one table for each way to choose the deciding report.  Late
    reports need no state, because hours are decided over all files when read.
    """

    def land(batch: DataFrame, _: int) -> None:
        for keep, table in tables.items():
            store_reports(table, batch, keep)

    writer = reports.writeStream.foreachBatch(land)
    writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination()


def streaming_hourly_weather(spark: SparkSession, folder: str) -> DataFrame:
    """Update the stored hourly weather from the stream of station reports, and return it."""
    _, checkpoint = _paths(spark, folder, "hourly_weather")
    tables = {keep: weather_table(spark, folder, keep) for keep in WEATHER_KEEPS}
    land_report_stream(tagged(stream_table(spark, folder, "weather_reports"), "weather_reports"), tables, checkpoint)
    return hourly_weather(spark, folder)
