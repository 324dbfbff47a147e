"""Weather jobs: code classes, hourly preparation, gaps, and late reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.operators import weather as W
from tripflow.plans.common import WEATHER_KEEPS, hourly_weather, pickup_hours
from tripflow.plans.weather_store import late_delivery
from tripflow.sources.sinks import write_csv_report
from tripflow.sources.tables import read_table
from tripflow.workspace import output_path


def weather_code_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw present-weather code with its class and report count."""
    return W.weather_code_classes(read_table(spark, folder, "weather_reports"))


def prepare_hourly_weather(spark: SparkSession, folder: str) -> DataFrame:
    """One weather row per hour (the last report decides); stored as a table and as headed CSV."""
    hourly = hourly_weather(spark, folder, keep="last")
    write_csv_report(hourly, output_path(spark, folder, "reports", "hourly_weather"), ["time"])
    return hourly


def last_valid_hourly_weather(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly weather where the latest report with a numeric temperature decides."""
    return hourly_weather(spark, folder, keep="last_valid")


def missing_weather_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Hours of the report span without usable weather, with the reason."""
    raw = read_table(spark, folder, "weather_reports")
    return W.missing_weather_hours(spark, raw, hourly_weather(spark, folder))


def merge_weather_reports(spark: SparkSession, folder: str, reports: DataFrame, delivery: str | None = None) -> DataFrame:
    """Merge late station reports into the hourly weather that every trip report reads; return that table.

    A ``delivery`` with a name (usable as a folder name) can be corrected: when
    it comes again, its reports take the place of those that it brought before.
    """
    for keep in WEATHER_KEEPS:
        if delivery is None:
            late_delivery(spark, folder, keep).merge(reports)
        else:
            late_delivery(spark, folder, keep, f"delivery-{delivery}").replace(reports)
    return hourly_weather(spark, folder)


def correct_weather(spark: SparkSession, folder: str, reports: DataFrame) -> DataFrame:
    """Merge late station reports and list the hours that this changes, with the clean trips picked up in them.

    ``change`` is 'added', 'removed' or 'changed'.  Old and new values are NULL
    where the hour had or has no weather.  Reports that change nothing give no
    rows, so delivering them again lists nothing.
    """
    old = hourly_weather(spark, folder).select("time", F.col("weather").alias("old_weather"), F.col("temp").alias("old_temp"))
    new = merge_weather_reports(spark, folder, reports).select("time", "weather", "temp")
    change = F.when(F.col("old_temp").isNull(), "added").when(F.col("temp").isNull(), "removed").otherwise("changed")
    same = F.col("weather").eqNullSafe(F.col("old_weather")) & F.col("temp").eqNullSafe(F.col("old_temp"))
    trips = pickup_hours(spark, folder).groupBy(F.col("hour_start").alias("time")).agg(F.sum("num").alias("trips"))
    changed = old.join(new, "time", "full").where(~same).join(trips, "time", "left")
    return changed.select(
        "time", change.alias("change"), "old_weather", "old_temp", "weather", "temp", F.coalesce("trips", F.lit(0).cast("long")).alias("trips")
    )
