"""Hourly weather from raw station reports.

A report's hour is its time with the minutes cut off.  Each hour is decided
by its latest report (ties: greater report type, then greater temperature
text, then greater code, NULL lowest), and the hour is kept only if that
report carries a numeric temperature.  The winner is a ``max`` over a struct
of the ordering fields, an ordinary aggregate with a partial (map-side)
step, so it does not depend on file order and an hour with very many
reports costs no more than any other.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.functions.parsing import (
    add_hours,
    day_of_week,
    hour_start,
    hours_between,
    is_decimal_text,
    parse_decimal,
    parse_iso_minute,
)
from tripflow.functions.weather import weather_class

HOURLY_COLUMNS = ["time", "weather", "temp", "dayofweek"]
# What ``hourly_winners`` returns, for reading it back from storage.
WINNERS_SCHEMA = (
    "time timestamp_ntz, w struct<report_time: timestamp_ntz, report_type: string, temp_text: string, code: string>"
)


def parse_reports(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Raw reports to (time, report_time, report_type, temp_text, code); unreadable DATE ignored."""
    return (
        raw.select(
            parse_iso_minute("DATE").alias("report_time"),
            F.col("REPORTTYPE").alias("report_type"),
            F.col("HOURLYDRYBULBTEMPC").alias("temp_text"),
            F.col("HOURLYPRSENTWEATHERTYPE").alias("code"),
            *keep,
        )
        .filter(F.col("report_time").isNotNull())
        .withColumn("time", hour_start("report_time"))
    )


def _ordering() -> Column:
    return F.struct("report_time", "report_type", "temp_text", "code")


def hourly_winners(raw: DataFrame, keep: str = "last", by: tuple[str, ...] = ()) -> DataFrame:
    """The deciding report of every hour, as ``(time, w)`` with ``w`` a struct; with ``by``, in each group.

    ``keep="last"``: the latest report wins even without a temperature, so a
    summary report at 23:59 removes hour 23.  ``keep="last_valid"``: only
    reports with a numeric temperature compete.
    """
    reports = parse_reports(raw, by)
    if keep == "last_valid":
        reports = reports.filter(is_decimal_text("temp_text"))
    elif keep != "last":
        raise ValueError("keep must be 'last' or 'last_valid'")
    return reports.groupBy("time", *by).agg(F.max(_ordering()).alias("w"))


def merge_winners(*tables: DataFrame) -> DataFrame:
    """Combine winner tables hour by hour; idempotent, so a repeated batch changes nothing."""
    return reduce(DataFrame.unionByName, tables).groupBy("time").agg(F.max("w").alias("w"))


def hourly_from_winners(winners: DataFrame) -> DataFrame:
    """Class, temperature and weekday of each hour whose deciding report has a numeric temperature."""
    return (
        winners.select(
            "time",
            weather_class(F.col("w.code")).alias("weather"),
            parse_decimal(F.col("w.temp_text")).alias("temp"),
            day_of_week("time").alias("dayofweek"),
        )
        .filter(F.col("temp").isNotNull())
        .select(*HOURLY_COLUMNS)
    )


def prepare_hourly_weather(raw: DataFrame, keep: str = "last") -> DataFrame:
    """One row per kept hour: ``time`` (hour start), ``weather``, ``temp`` (deg C), ``dayofweek`` (Mon 0)."""
    return hourly_from_winners(hourly_winners(raw, keep))


def weather_code_classes(raw: DataFrame) -> DataFrame:
    """Every distinct present-weather code with its class and the reports carrying it."""
    return raw.groupBy(F.col("HOURLYPRSENTWEATHERTYPE").alias("code")).agg(
        F.count(F.lit(1)).alias("reports")
    ).select("code", weather_class(F.col("code")).alias("weather"), "reports")


def missing_weather_hours(spark: SparkSession, raw: DataFrame, hourly: DataFrame) -> DataFrame:
    """Hours of the report span with no hourly weather, with the reason and the reports seen."""
    reports = parse_reports(raw)
    per_hour = reports.groupBy(F.col("time").alias("hour_start")).agg(F.count(F.lit(1)).alias("reports"))
    hours = span_hours(spark, raw)
    if hours is None:
        return spark.createDataFrame([], "hour_start timestamp_ntz, reason string, reports bigint")
    kept = hourly.select(F.col("time").alias("hour_start"))
    missing = hours.join(kept, "hour_start", "left_anti")
    return missing.join(per_hour, "hour_start", "left").select(
        "hour_start",
        F.when(F.col("reports").isNull(), F.lit("no_report")).otherwise(F.lit("no_temperature")).alias("reason"),
        F.coalesce(F.col("reports"), F.lit(0)).cast("bigint").alias("reports"),
    )


def span_hours(spark: SparkSession, raw: DataFrame) -> DataFrame | None:
    """Every hour from the first to the last report hour, as ``hour_start`` (None without reports).

    The hours come from ``spark.range`` over the span length, so they are
    generated in parallel; only two scalars (start and length) pass through
    the driver.
    """
    reports = parse_reports(raw)
    span = reports.agg(
        F.min("time").cast("string").alias("start"),
        hours_between(F.min("time"), F.max("time")).alias("hours"),
    ).first()
    if span is None or span["start"] is None:
        return None
    start = F.lit(span["start"]).cast("timestamp_ntz")
    return spark.range(0, int(span["hours"]) + 1).select(add_hours(start, F.col("id")).alias("hour_start"))
