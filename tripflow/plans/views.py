"""Every stage as a named view for ad-hoc SQL."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.functions.parsing import hour_start
from tripflow.plans.demand import hourly_zone_demand
from tripflow.plans.ingest import ingest_yellow_trips
from tripflow.plans.services import unify_service_trips
from tripflow.plans.trip_weather import build_trip_weather
from tripflow.plans.weather import prepare_hourly_weather
from tripflow.plans.zones import assign_pickup_zones
from tripflow.sources.sinks import register_views

STAGES = {
    "clean_trips": ingest_yellow_trips,
    "hourly_weather": prepare_hourly_weather,
    "trip_weather": build_trip_weather,
    "zoned_trips": assign_pickup_zones,
    "demand": hourly_zone_demand,
    "service_trips": unify_service_trips,
}


def stage_views_overview(spark: SparkSession, folder: str) -> DataFrame:
    """Run every stage, expose each as a view, and list its rows and the hours it spans.

    For ``demand`` the trips are counted, not the rows.
    """
    stages = {name: stage(spark, folder) for name, stage in STAGES.items()}
    register_views(spark, **stages)

    def overview(name: str, df: DataFrame) -> DataFrame:
        num = F.coalesce(F.sum("num"), F.lit(0)) if name == "demand" else F.count(F.lit(1))
        if "day" in df.columns:
            time = F.make_timestamp_ntz("year", "month", "day", "hour", F.lit(0), F.lit(0))
        else:
            time = F.col("time" if name == "hourly_weather" else "pickup_time")
        return df.agg(
            F.lit(name).alias("view_name"),
            num.cast("bigint").alias("num"),
            hour_start(F.min(time)).alias("first_hour"),
            hour_start(F.max(time)).alias("last_hour"),
        )

    return reduce(DataFrame.unionByName, [overview(name, df) for name, df in stages.items()])
