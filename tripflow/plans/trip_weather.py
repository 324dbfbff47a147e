"""Jobs over trip-weather rows: the join itself, its losses and the demand reports.

Each job takes the Spark session and the folder of landing tables and
returns a DataFrame.  Reports the project publishes are also written as
headed CSV under the shared output folder.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripflow.functions.parsing import parse_decimal, seconds_between
from tripflow.operators import pooling
from tripflow.operators import reports as R
from tripflow.operators.joins import attach_hour_weather, monthly_weather_coverage, unmatched_hours
from tripflow.operators.medians import lower_medians
from tripflow.operators.trips import clean_typed_2016, clean_yellow_trips, union_trips
from tripflow.operators.weather import span_hours
from tripflow.operators.weather_spells import spell_impact
from tripflow.plans.common import (
    TRIP_WEATHER_TABLES,
    hourly_weather,
    pickup_hours,
    stored_clean_trips,
    stored_stage,
    trip_weather,
    typed_trip_weather,
    yellow_raw,
)
from tripflow.sources.sinks import register_views, write_csv_report, write_table
from tripflow.sources.tables import read_table, read_typed_trip_csv
from tripflow.workspace import output_path


def build_trip_weather(spark: SparkSession, folder: str) -> DataFrame:
    """Clean taxi trips with the weather of their pickup hour, also exposed as view ``trip_weather``."""
    tw = typed_trip_weather(spark, folder)
    register_views(spark, trip_weather=tw)
    return tw


def unmatched_trip_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Clean trips lost by the weather join, per pickup hour."""
    return unmatched_hours(stored_clean_trips(spark, folder), hourly_weather(spark, folder), broadcast_limit=None)


def _publish(spark: SparkSession, folder: str, name: str, df: DataFrame) -> DataFrame:
    keys = [c for c in df.columns if c != "num"]
    return write_csv_report(df, output_path(spark, folder, "reports", name), keys)


def conditions_trip_report(spark: SparkSession, folder: str) -> DataFrame:
    """Trips per weather class, hour of day and weekday, from the raw tables; written as CSV."""
    return _publish(spark, folder, "conditions", R.counts_by_conditions(trip_weather(spark, folder)))


def refresh_conditions_report(spark: SparkSession, folder: str) -> DataFrame:
    """The conditions report after a delivery of trips or weather; written as CSV.

    Equals ``conditions_trip_report``, but reads only files that are new: each
    file's trips are counted per clock hour once, and the weather of the hours
    is joined to these counts.  Trips may therefore arrive before their weather.
    """
    hours = pickup_hours(spark, folder).groupBy("hour_start").agg(F.sum("num").alias("num"))
    return _publish(spark, folder, "conditions", R.conditions_from_hours(hours, hourly_weather(spark, folder)))


def monthly_trip_report(spark: SparkSession, folder: str) -> DataFrame:
    """Trips per calendar month, all years pooled; written as CSV."""
    return _publish(spark, folder, "monthly", R.counts_by_month(typed_trip_weather(spark, folder)))


def temperature_trip_report(spark: SparkSession, folder: str) -> DataFrame:
    """Trips per exact hourly temperature; written as CSV."""
    return _publish(spark, folder, "temperature", R.counts_by_temp(typed_trip_weather(spark, folder)))


def published_reports(spark: SparkSession, folder: str) -> DataFrame:
    """The monthly, temperature and conditions reports as published, line by line in the order of their keys."""
    jobs = {"monthly": monthly_trip_report, "temperature": temperature_trip_report, "conditions": conditions_trip_report}
    types = {"month": "int", "temp": "double", "weather": "string", "hour": "int", "dayofweek": "int"}
    parts = []
    for name, job in jobs.items():
        report = job(spark, folder)
        keys = [c for c in report.columns if c != "num"]
        # A report has one row per key, few enough for one task.
        line = F.row_number().over(Window.orderBy(*keys))
        columns = [(F.col(c) if c in keys else F.lit(None)).cast(kind).alias(c) for c, kind in types.items()]
        parts.append(report.select(F.lit(name).alias("report"), line.alias("line"), *columns, "num"))
    return reduce(DataFrame.unionByName, parts)


def weather_class_trip_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Trip-weather rows per weather class."""
    return R.counts_by_weather(typed_trip_weather(spark, folder))


def hourly_trip_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Trip-weather rows per hour of day: the daily demand curve."""
    return R.counts_by_hour(typed_trip_weather(spark, folder))


def report_totals_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """Check that the month, temperature and conditions reports each cover every trip-weather row.

    The three reports and the row count read the same stored trips
    and weather.
    """
    tw = typed_trip_weather(spark, folder)
    n = tw.count()
    return R.report_totals(
        {
            "monthly": R.counts_by_month(tw),
            "temperature": R.counts_by_temp(tw),
            "conditions": R.counts_by_conditions(tw),
        },
        n,
    )


def peak_hour_overall(spark: SparkSession, folder: str) -> DataFrame:
    """The busiest hour of the day over all trip-weather rows; ties go to the earlier hour."""
    return R.peak_hours(typed_trip_weather(spark, folder))


def peak_hours_per_weekday(spark: SparkSession, folder: str) -> DataFrame:
    """The busiest hour of the day for each weekday."""
    return R.peak_hours(typed_trip_weather(spark, folder), by=("dayofweek",))


def peak_hours_per_weather(spark: SparkSession, folder: str) -> DataFrame:
    """The busiest hour of the day in each weather class."""
    return R.peak_hours(typed_trip_weather(spark, folder), by=("weather",))


def pickup_grid_density(spark: SparkSession, folder: str) -> DataFrame:
    """Trip-weather pickups merged into 0.01-degree cells."""
    return R.grid_density(typed_trip_weather(spark, folder), "pickup_latitude", "pickup_longitude")


def dropoff_grid_density(spark: SparkSession, folder: str) -> DataFrame:
    """Clean-trip drop-offs merged into 0.01-degree cells (no weather join)."""
    return R.grid_density(stored_clean_trips(spark, folder), "dropoff_latitude", "dropoff_longitude")


def approx_temperature_quantiles(spark: SparkSession, folder: str, accuracy: int = 10_000) -> DataFrame:
    """Trip-weighted temperature deciles 1, 5 and 9 from a mergeable quantile sketch.

    ``percentile_approx`` keeps a bounded summary per partition and merges
    them; its rank error is at most one ``accuracy``-th of the row count.
    """
    qs = [0.1, 0.5, 0.9]
    tw = typed_trip_weather(spark, folder)
    agg = tw.agg(F.percentile_approx("temp", qs, accuracy).alias("t"))
    return agg.select(F.posexplode("t").alias("i", "temp")).select(
        F.element_at(F.array(*[F.lit(q) for q in qs]), F.col("i") + 1).alias("q"), F.col("temp").cast("double")
    )


def weather_class_trip_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Trips per weather hour of each class: trip-weather rows over the hours of that class.

    Raw counts per class mostly measure how many hours each class had; the
    rate per hour compares classes fairly.  Both sides come from the same
    hourly weather table, so hours without trips still count as hours.
    """
    trips = R.counts_by_weather(typed_trip_weather(spark, folder)).withColumnRenamed("num", "trips")
    hours = hourly_weather(spark, folder).groupBy("weather").agg(F.count(F.lit(1)).alias("hours"))
    return hours.join(trips, "weather", "left").select(
        "weather",
        "hours",
        F.coalesce(F.col("trips"), F.lit(0)).cast("bigint").alias("trips"),
        (F.coalesce(F.col("trips"), F.lit(0)) / F.col("hours")).alias("trips_per_hour"),
    )


def hourly_weather_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Per month: report-span hours, hours with usable weather, and clean trips kept or lost by the join."""
    hours = span_hours(spark, read_table(spark, folder, "weather_reports"))
    if hours is None:
        hours = spark.createDataFrame([], "hour_start timestamp_ntz")
    hourly = hourly_weather(spark, folder)
    return monthly_weather_coverage(hours, hourly, stored_clean_trips(spark, folder), broadcast_limit=None)


def taxi_speed_by_conditions(spark: SparkSession, folder: str) -> DataFrame:
    """Typical taxi speed in miles per hour per weather class, hour and weekday.

    Counts clean trips with a drop-off after the pickup and a distance above 0.
    The median speed is the smallest that at least half of the trips do not
    exceed, and no speed is left out as implausible.
    """

    def build() -> DataFrame:
        trips = clean_yellow_trips(yellow_raw(spark, folder), keep=("trip_distance",))
        miles, hours = parse_decimal("trip_distance"), seconds_between("pickup_time", "dropoff_time") / 3600
        timed = trips.where((F.col("dropoff_time") > F.col("pickup_time")) & (miles > 0))
        timed = timed.select("pickup_time", (miles / hours).alias("mph"))
        joined = attach_hour_weather(timed, hourly_weather(spark, folder), ["weather", "dayofweek"], broadcast_limit=None)
        return joined.select("weather", F.hour("pickup_time").alias("hour"), "dayofweek", "mph")

    speeds = stored_stage(spark, folder, "taxi_speeds", TRIP_WEATHER_TABLES, build)
    states = output_path(spark, folder, "tables", "speed_ranges")
    medians = lower_medians(speeds, ["weather", "hour", "dayofweek"], "mph", lambda state: write_table(state, states))
    return medians.withColumnsRenamed({"n": "trips", "median": "median_mph"})


def weather_spell_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Every unbroken spell of rain, snow or fog, with its taxi trips and those usual at its hours in normal weather."""
    return spell_impact(hourly_weather(spark, folder, keep="last_valid"), pickup_hours(spark, folder))


def poolable_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Taxi trips per route, and the most pairs of them that could have shared a taxi."""
    return pooling.poolable_trips(stored_clean_trips(spark, folder))


def yearly_pickup_shift(spark: SparkSession, folder: str, positional: str) -> DataFrame:
    """Where taxi pickups grew or shrank from year to year.

    The trips of 2016 come from the CSV files at ``positional``, which have no
    header and are read by the position of their fields.
    """
    latest = clean_typed_2016(read_typed_trip_csv(spark, positional))
    return R.yearly_shift(union_trips(stored_clean_trips(spark, folder), latest))
