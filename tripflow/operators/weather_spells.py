"""Spells of bad weather: unbroken runs of hours with the same class, and what they do to taxi demand.

Everything here works on one row per clock hour.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripflow.functions.parsing import day_of_week, hours_between

NORMAL = "normal"


def spell_impact(hourly: DataFrame, pickups: DataFrame) -> DataFrame:
    """One row per spell of weather other than normal: its trips beside those usual at the same hours.

    ``hourly`` has one ``weather`` per hour ``time``, ``pickups`` the trips
    ``num`` per ``hour_start``.  Usual is the mean of the normal hours of the
    same year, weekday and hour of day, hours without trips included; it is
    NULL if any hour of the spell has no such normal hour.
    """
    counted = pickups.groupBy(F.col("hour_start").alias("time")).agg(F.sum("num").alias("num"))
    hours = hourly.select("time", "weather").join(counted, "time", "left")
    hours = hours.withColumn("num", F.coalesce("num", F.lit(0).cast("bigint")))
    slot = Window.partitionBy(F.year("time"), day_of_week("time"), F.hour("time"))
    usual = F.avg(F.when(F.col("weather") == NORMAL, F.col("num"))).over(slot)
    # Hours of one class that follow each other keep the same distance from their place in the order.
    place = F.row_number().over(Window.partitionBy("weather").orderBy("time"))
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    marked = hours.withColumn("usual", usual).where(F.col("weather") != NORMAL)
    marked = marked.withColumn("run", hours_between(epoch, "time") - place)
    spells = marked.groupBy("weather", "run").agg(
        F.min("time").alias("first_hour"),
        F.count(F.lit(1)).alias("hours"),
        F.sum("num").alias("trips"),
        F.when(F.count("usual") == F.count(F.lit(1)), F.sum("usual")).alias("usual_trips"),
    )
    ratio = F.try_divide(F.col("trips").cast("double"), F.col("usual_trips"))
    return spells.select("first_hour", "weather", "hours", "trips", "usual_trips", ratio.alias("ratio"))
