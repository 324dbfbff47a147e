"""Zone jobs: fit and save the pickup-zone models, assign zones, zone reports, elbow sweeps."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.operators import demand as D
from tripflow.operators import reports as R
from tripflow.operators import zones as Z
from tripflow.plans.common import TRIP_WEATHER_TABLES, hourly_weather, memoized, stored_stage, typed_trip_weather
from tripflow.plans.ingest import ingest_typed_2016_trips, legacy_sweep_points
from tripflow.sources.sinks import latest_complete, new_run_folder, write_csv_report
from tripflow.workspace import output_path

# The two zone models of the study: 150 zones with 3 iterations, and an
# earlier 80-zone fit with 10 iterations.
MAIN_ZONES = {"k": 150, "max_iter": 3}
K80_ZONES = {"k": 80, "max_iter": 10}
SEED = 42


def zone_model_base(spark: SparkSession, folder: str, k: int) -> str:
    """Folder holding the saved runs of the ``k``-zone model for ``folder``."""
    return output_path(spark, folder, "models", f"pickup_zones_k{k}")


def fit_and_save_zones(spark: SparkSession, folder: str, k: int, max_iter: int, seed: int = SEED) -> str | None:
    """Fit k-means on all trip-weather pickups and save the model in a new folder; no points, no model."""
    points = Z.point_features(typed_trip_weather(spark, folder))
    if points.isEmpty():
        return None
    model = Z.fit_zones(points, k=k, max_iter=max_iter, seed=seed)
    path = new_run_folder(zone_model_base(spark, folder, k))
    Z.save_zones(model, path)
    return path


def saved_zone_model(spark: SparkSession, folder: str, k: int = MAIN_ZONES["k"]) -> str | None:
    """Folder of the newest saved zone model; the main model is fitted first if none is saved."""
    path = latest_complete(spark, zone_model_base(spark, folder, k), marker="data/_SUCCESS")
    if path is None:
        settings = MAIN_ZONES if k == MAIN_ZONES["k"] else {"k": k, "max_iter": K80_ZONES["max_iter"]}
        path = fit_and_save_zones(spark, folder, settings["k"], settings["max_iter"])
    return path


def zone_centers(spark: SparkSession, folder: str, k: int = MAIN_ZONES["k"]) -> Z.Centers:
    """Centres of the saved zone model, loaded from storage (k pairs on the driver); none without pickups."""
    path = saved_zone_model(spark, folder, k)
    return memoized(spark, ("centers", path), lambda: Z.model_centers(Z.load_zones(path))) if path else []


def zones_key(spark: SparkSession, folder: str) -> str:
    """A short name of the present centres; fitting the same centres again keeps all that was made from them."""
    return hashlib.sha1(repr(zone_centers(spark, folder)).encode()).hexdigest()[:16]


def _train(spark: SparkSession, folder: str, k: int, max_iter: int) -> DataFrame:
    path = fit_and_save_zones(spark, folder, k, max_iter)
    frame = Z.centers_frame(spark, Z.model_centers(Z.load_zones(path)) if path else [])
    return write_csv_report(frame, output_path(spark, folder, "reports", f"zone_centers_k{k}"), ["zone"])


def train_pickup_zones(spark: SparkSession, folder: str) -> DataFrame:
    """Fit 150 pickup zones (3 iterations), save the model, list and write the centres."""
    return _train(spark, folder, MAIN_ZONES["k"], MAIN_ZONES["max_iter"])


def train_pickup_zones_k80(spark: SparkSession, folder: str) -> DataFrame:
    """The 80-zone fit (10 iterations), saved apart from the 150-zone model."""
    return _train(spark, folder, K80_ZONES["k"], K80_ZONES["max_iter"])


def zoned_trip_weather(spark: SparkSession, folder: str) -> DataFrame:
    """Trip-weather rows with the zone of the saved zone model (lazy)."""
    return Z.assign_zones(typed_trip_weather(spark, folder), zone_centers(spark, folder))


def assign_pickup_zones(spark: SparkSession, folder: str) -> DataFrame:
    """Every trip-weather row with the id of its nearest centre of the saved zone model."""
    return zoned_trip_weather(spark, folder)


def zone_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Pickups per clock hour and zone with the hour's weather, stored for the present input and zone model.

    Zone reports and the demand table are sums over this table, so every
    trip is assigned to its zone once.
    """
    return stored_stage(
        spark,
        folder,
        f"zone_hours/{zones_key(spark, folder)}",
        TRIP_WEATHER_TABLES,
        lambda: D.zone_hour_counts(zoned_trip_weather(spark, folder)),
    )


def zone_pickup_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Pickups per zone of the saved zone model."""
    return zone_hours(spark, folder).groupBy("zone").agg(F.sum("num").alias("num"))


def _zone_points(spark: SparkSession, folder: str) -> DataFrame:
    centers = Z.centers_frame(spark, zone_centers(spark, folder))
    return zone_pickup_counts(spark, folder).join(F.broadcast(centers), "zone", "inner")


def zone_heat_points(spark: SparkSession, folder: str) -> DataFrame:
    """Each zone's pickup count at its centre; written as headed CSV for the heat map."""
    points = _zone_points(spark, folder).select("zone", "num", "latitude", "longitude")
    return write_csv_report(points, output_path(spark, folder, "reports", "zone_heat_points"), ["zone"])


def weighted_zone_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Zone heat points merged into 0.01-degree cells, weighted by pickups."""
    return R.weighted_cells(_zone_points(spark, folder))


def zone_sse(spark: SparkSession, folder: str) -> DataFrame:
    """Sum of squared distances of trip-weather pickups to the nearest saved centre."""
    return Z.zone_sse(typed_trip_weather(spark, folder), zone_centers(spark, folder))


def zone_peak_hours(spark: SparkSession, folder: str) -> DataFrame:
    """The busiest hour of the day for each pickup zone."""
    counts = zone_hours(spark, folder).groupBy("zone", "hour").agg(F.sum("num").alias("num"))
    return R.peak_of_counts(counts, ("zone",), "hour", "num")


def _sweep_frame(spark: SparkSession, rows: list[tuple[str, int, float]]) -> DataFrame:
    return spark.createDataFrame(rows, "end string, k int, sse double")


def sse_k_sweep(
    spark: SparkSession, folder: str, ks: range = range(3, 301), max_iter: int = 10
) -> DataFrame:
    """k-means cost for every k of ``ks``, for 2016 pickups and drop-offs; each curve written as CSV.

    An end's fits share their passes over the trips.
    """
    trips = ingest_typed_2016_trips(spark, folder)
    ends = {
        "pickup": Z.point_features(trips, "pickup_latitude", "pickup_longitude"),
        "dropoff": Z.point_features(trips, "dropoff_latitude", "dropoff_longitude"),
    }
    rows = Z.sweep_k(ends, list(ks), max_iter=max_iter, seed=SEED)
    frame = _sweep_frame(spark, rows)
    for end in ends:
        write_csv_report(
            frame.filter(F.col("end") == end).select("k", "sse"),
            output_path(spark, folder, "reports", f"sse_k_{end}"),
            ["k"],
        )
    return frame


def legacy_pickup_k_sweep(
    spark: SparkSession, folder: str, ks: range = range(2, 101), max_iter: int = 30
) -> DataFrame:
    """The older elbow curve: 2016 pickups, k from 2 to 100, 30 iterations; written as CSV."""
    points = {"pickup": Z.point_features(legacy_sweep_points(spark, folder))}
    rows = Z.sweep_k(points, list(ks), max_iter=max_iter, seed=SEED)
    frame = _sweep_frame(spark, rows).select("k", "sse")
    return write_csv_report(frame, output_path(spark, folder, "reports", "legacy_sse_k"), ["k"])


def zone_weather_lift(spark: SparkSession, folder: str) -> DataFrame:
    """Per pickup zone and weather class: trips per hour of the class and its ratio to normal weather."""
    return R.weather_lift(zone_hours(spark, folder), hourly_weather(spark, folder), trips=F.sum("num"))
