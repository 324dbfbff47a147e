"""Trip-weather join and size-checked broadcasts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.functions.parsing import hour_from_key, hour_key

# Hourly weather has one row per hour of its span (8,760 a year), whatever
# the number of trips.  Up to this many rows (about 570 years of hours) it is
# shipped to every executor; beyond it the join falls back to a shuffle.
HOURLY_BROADCAST_LIMIT = 5_000_000

TRIP_WEATHER_COLUMNS = [
    "year",
    "month",
    "day",
    "hour",
    "weather",
    "pickup_latitude",
    "pickup_longitude",
    "temp",
    "dayofweek",
]


def bounded_broadcast(df: DataFrame, max_rows: int | None) -> DataFrame:
    """Mark ``df`` for broadcast only if it has at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows, so it stays cheap even
    when the table turns out to be large.  ``max_rows=None`` means the
    caller has already checked (and marked) the table.
    """
    if max_rows is None:
        return df
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def join_weather(
    trips: DataFrame, hourly: DataFrame, broadcast_limit: int | None = HOURLY_BROADCAST_LIMIT
) -> DataFrame:
    """Inner equi-join of trips with the weather of their pickup hour.

    A trip matches the hour with the same calendar year, month, day and
    hour as its pickup time, so a 05:51 report applies to a 05:02 pickup.
    Trips with a NULL pickup time or an hour without weather drop out.
    Weather has one row per hour, so the join never adds rows; hot pickup
    points do not matter because the join key is the hour.
    """
    keyed = trips.withColumn("_hour", hour_key("pickup_time"))
    weather = bounded_broadcast(
        hourly.select(hour_key("time").alias("_hour"), "weather", "temp", "dayofweek"), broadcast_limit
    )
    return keyed.join(weather, "_hour", "inner").select(
        F.year("pickup_time").alias("year"),
        F.month("pickup_time").alias("month"),
        F.dayofmonth("pickup_time").alias("day"),
        F.hour("pickup_time").alias("hour"),
        "weather",
        "pickup_latitude",
        "pickup_longitude",
        "temp",
        "dayofweek",
    )


def unmatched_hours(
    trips: DataFrame, hourly: DataFrame, broadcast_limit: int | None = HOURLY_BROADCAST_LIMIT
) -> DataFrame:
    """Clean trips whose pickup hour has no weather, counted per hour."""
    keyed = trips.select(hour_key("pickup_time").alias("_hour")).filter(F.col("_hour").isNotNull())
    weather = bounded_broadcast(hourly.select(hour_key("time").alias("_hour")), broadcast_limit)
    missing = keyed.join(weather, "_hour", "left_anti").groupBy("_hour").agg(F.count(F.lit(1)).alias("trips"))
    return missing.select(hour_from_key("_hour").alias("hour_start"), "trips")


def attach_hour_weather(
    trips: DataFrame, hourly: DataFrame, columns: list[str], broadcast_limit: int | None = HOURLY_BROADCAST_LIMIT
) -> DataFrame:
    """Inner join of any trips with chosen weather columns of their pickup hour, keeping the trip columns."""
    keyed = trips.withColumn("_hour", hour_key("pickup_time"))
    weather = bounded_broadcast(hourly.select(hour_key("time").alias("_hour"), *columns), broadcast_limit)
    return keyed.join(weather, "_hour", "inner").drop("_hour")


def monthly_weather_coverage(
    spark_hours: DataFrame, hourly: DataFrame, trips: DataFrame, broadcast_limit: int | None = HOURLY_BROADCAST_LIMIT
) -> DataFrame:
    """Per calendar month: hours of the report span, hours with weather, and trips kept or lost by the join.

    ``spark_hours`` holds one ``hour_start`` per hour of the report span.
    Trips are scanned once: a left join with the (broadcast) hour keys
    marks each trip as matched or not, and one aggregation counts both.
    """
    month_keys = [F.year("t").alias("year"), F.month("t").alias("month")]
    span = spark_hours.select(F.col("hour_start").alias("t")).groupBy(*month_keys).agg(
        F.count(F.lit(1)).alias("hours")
    )
    covered = hourly.select(F.col("time").alias("t")).groupBy(*month_keys).agg(
        F.count(F.lit(1)).alias("weather_hours")
    )
    hour_keys = hourly.select(hour_key("time").alias("_hour"), F.lit(1).alias("_matched"))
    keys = bounded_broadcast(hour_keys, broadcast_limit)
    timed = trips.select(F.col("pickup_time").alias("t")).filter(F.col("t").isNotNull())
    marked = timed.withColumn("_hour", hour_key("t")).join(keys, "_hour", "left")
    counted = marked.groupBy(*month_keys).agg(
        F.count(F.lit(1)).alias("trips"), F.count("_matched").alias("matched_trips")
    )
    joined = span.join(covered, ["year", "month"], "full").join(counted, ["year", "month"], "full")
    zero = F.lit(0).cast("bigint")
    hours = F.coalesce(F.col("hours"), zero)
    trips_n = F.coalesce(F.col("trips"), zero)
    matched = F.coalesce(F.col("matched_trips"), zero)
    return joined.select(
        F.col("year").cast("int"),
        F.col("month").cast("int"),
        hours.alias("hours"),
        F.coalesce(F.col("weather_hours"), zero).alias("weather_hours"),
        F.when(hours > 0, F.coalesce(F.col("weather_hours"), zero) / hours).alias("coverage"),
        trips_n.alias("trips"),
        matched.alias("matched_trips"),
        (trips_n - matched).alias("lost_trips"),
    )
