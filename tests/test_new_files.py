"""Jobs answer for the files that lie in the landing folder now, not for those of an earlier call."""

import os
import shutil

from tripflow.operators.joins import join_weather
from tripflow.operators.weather import prepare_hourly_weather
from tripflow.plans import common
from tripflow.plans.trip_weather import conditions_trip_report
from tripflow.plans.weather import merge_weather_reports
from tripflow.sources.tables import read_table
from tripflow.streaming import jobs

TABLES = ["yellow_2013", "yellow_2014", "yellow_2015", "weather_reports"]


def land(spark, source, folder, name, part, parts):
    """Add one part of a table to the landing folder as new files."""
    rows = read_table(spark, source, name)
    key = "DATE" if name == "weather_reports" else rows.columns[1]
    rows.where(f"pmod(xxhash64({key}), {parts}) = {part}").coalesce(1).write.mode("append").parquet(f"{folder}/{name}.parquet")


def test_stages_follow_new_files_and_reuse_old_copies(spark, sf001, tmp_path):
    folder = str(tmp_path)
    for part in range(2):
        for name in TABLES:
            land(spark, sf001, folder, name, part, 2)
        hourly = prepare_hourly_weather(read_table(spark, folder, "weather_reports"))
        assert common.hourly_weather(spark, folder).count() == hourly.count()
        trips = common.clean_trips(spark, folder)
        assert common.stored_clean_trips(spark, folder).count() == trips.count()
        assert common.typed_trip_weather(spark, folder).count() == join_weather(trips, hourly).count()
    first = common.stored_clean_trips(spark, folder).inputFiles()
    assert sorted(common.stored_clean_trips(spark.newSession(), folder).inputFiles()) == sorted(first)


def copy_trips(source, folder):
    for name in TABLES[:3]:
        shutil.copytree(f"{source}/{name}.parquet", f"{folder}/{name}.parquet") if os.path.isdir(
            f"{source}/{name}.parquet"
        ) else shutil.copy(f"{source}/{name}.parquet", folder)


def test_merged_reports_reach_the_trip_reports(spark, sf001, tmp_path):
    folder = str(tmp_path)
    copy_trips(sf001, folder)
    land(spark, sf001, folder, "weather_reports", 0, 2)
    early = conditions_trip_report(spark, folder).agg({"num": "sum"}).first()[0]
    late = read_table(spark, sf001, "weather_reports")
    merged = merge_weather_reports(spark, folder, late)
    assert sorted(merged.collect()) == sorted(prepare_hourly_weather(late).collect())
    updated = conditions_trip_report(spark, folder).agg({"num": "sum"}).first()[0]
    assert early < updated == common.trip_weather(spark, sf001).count()
    version = common.input_version(spark, folder, common.WEATHER_TABLES)
    merge_weather_reports(spark, folder, late)
    assert common.input_version(spark, folder, common.WEATHER_TABLES) == version


def test_streamed_report_counts_trips_that_came_before_their_weather(spark, sf001, tmp_path):
    folder = str(tmp_path)
    copy_trips(sf001, folder)
    land(spark, sf001, folder, "weather_reports", 0, 2)
    early = jobs.streaming_conditions_report(spark, folder).agg({"num": "sum"}).first()[0]
    land(spark, sf001, folder, "weather_reports", 1, 2)
    streamed = jobs.streaming_conditions_report(spark, folder).agg({"num": "sum"}).first()[0]
    assert early < streamed == common.trip_weather(spark, folder).count()
