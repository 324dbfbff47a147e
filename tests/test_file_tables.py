"""Stages kept up to date file by file: new files only, withdrawn files gone, batch and stream in one table."""

import os
import shutil

import pytest

from helpers import assert_same_rows
from tripflow.plans import common, ingest, weather
from tripflow.plans.trip_weather import conditions_trip_report, refresh_conditions_report
from tripflow.sources.layouts import YELLOW_TABLES
from tripflow.sources.sinks import write_table
from tripflow.sources.tables import read_table
from tripflow.streaming import jobs


def deliver(spark, source, folder, name, condition="true"):
    """Add rows of a table to the landing folder as one new file, and return that file."""
    table = f"{folder}/{name}.parquet"
    before = set(os.listdir(table)) if os.path.isdir(table) else set()
    read_table(spark, source, name).where(condition).coalesce(1).write.mode("append").parquet(table)
    (new,) = (f for f in set(os.listdir(table)) - before if f.startswith("part-"))
    return os.path.join(table, new)


@pytest.fixture
def landing(tmp_path):
    folder = tmp_path / "landing zone é"
    folder.mkdir()
    return str(folder)


@pytest.fixture
def files_read(monkeypatch):
    """Names of the landing files that stages read, in order."""
    seen = []
    real = common.read_landed

    def recorded(spark, folder, name, keys):
        seen.extend(os.path.basename(path) for path in keys.values())
        return real(spark, folder, name, keys)

    monkeypatch.setattr(common, "read_landed", recorded)
    return seen


def rows(report):
    return sorted((tuple(r) for r in report.collect()), key=repr)


def test_each_file_is_read_once(spark, sf001, landing, files_read):
    arrived = [deliver(spark, sf001, landing, "yellow_2013")]
    assert rows(refresh_conditions_report(spark, landing)) == []
    arrived.append(deliver(spark, sf001, landing, "weather_reports"))
    first = rows(refresh_conditions_report(spark, landing))
    arrived += [deliver(spark, sf001, landing, name) for name in ("yellow_2014", "yellow_2015")]
    second = rows(refresh_conditions_report(spark, landing))
    assert 0 < sum(r[-1] for r in first) < sum(r[-1] for r in second)
    assert rows(refresh_conditions_report(spark, landing)) == second == rows(conditions_trip_report(spark, landing))
    assert sorted(files_read) == sorted(map(os.path.basename, arrived))
    assert second == rows(conditions_trip_report(spark, sf001))


def test_withdrawn_and_rewritten_files_no_longer_count(spark, sf001, landing):
    late = "REPORTTYPE <> 'FM-15'"
    deliver(spark, sf001, landing, "weather_reports", f"NOT {late}")
    gone = deliver(spark, sf001, landing, "weather_reports", late)
    whole = weather.prepare_hourly_weather(spark, sf001).toPandas()
    assert_same_rows(weather.prepare_hourly_weather(spark, landing).toPandas(), whole)
    os.remove(gone)
    routine = weather.W.prepare_hourly_weather(read_table(spark, landing, "weather_reports")).toPandas()
    assert len(routine) != len(whole)
    assert_same_rows(weather.prepare_hourly_weather(spark, landing).toPandas(), routine)

    for name in YELLOW_TABLES:
        trips = deliver(spark, sf001, landing, name)
    before = ingest.landed_trips(spark, landing).count()
    fewer = write_table(read_table(spark, landing, "yellow_2015").limit(100).coalesce(1), f"{landing}/rewritten").inputFiles()
    shutil.copy(fewer[0].removeprefix("file://").replace("%20", " ").replace("%C3%A9", "é"), trips)
    crc = os.path.join(os.path.dirname(trips), f".{os.path.basename(trips)}.crc")
    if os.path.exists(crc):
        os.remove(crc)
    assert before > ingest.landed_trips(spark, landing).count() == common.clean_trips(spark, landing).count()


def test_a_corrected_delivery_replaces_what_it_brought(spark, sf001, landing):
    deliver(spark, sf001, landing, "weather_reports", "REPORTTYPE = 'FM-15'")
    routine = weather.prepare_hourly_weather(spark, landing).toPandas()
    others = read_table(spark, sf001, "weather_reports").where("REPORTTYPE <> 'FM-15'")
    changed = weather.correct_weather(spark, landing, others)
    assert changed.count() > 0
    weather.merge_weather_reports(spark, landing, others, delivery="special")
    assert weather.correct_weather(spark, landing, others).count() == 0
    again = str(landing) + "/again"
    os.mkdir(again)
    deliver(spark, sf001, again, "weather_reports", "REPORTTYPE = 'FM-15'")
    weather.merge_weather_reports(spark, again, others, delivery="special")
    assert weather.prepare_hourly_weather(spark, again).count() != len(routine)
    weather.merge_weather_reports(spark, again, others.limit(0), delivery="special")
    assert_same_rows(weather.prepare_hourly_weather(spark, again).toPandas(), routine)


def test_streamed_trips_count_once_after_restart_and_rerun(spark, sf001, landing):
    for name in YELLOW_TABLES:
        deliver(spark, sf001, landing, name, "vendor_id < 'D'" if name != "yellow_2015" else "VendorID = '1'")
    first = rows(jobs.shared_trip_table(spark, landing))
    assert rows(jobs.shared_trip_table(spark, landing)) == first
    deliver(spark, sf001, landing, "yellow_2015", "VendorID = '2'")
    # The rerun reads the new file before the stream brings it.
    ingest.land_trip_month_partitions(spark, landing, [(2015, 1), (2014, 12)])
    counts = rows(jobs.shared_trip_table(spark, landing))
    assert sum(r[3] for r in counts) > sum(r[3] for r in first)
    assert_same_rows(ingest.landed_trips(spark, landing).toPandas(), common.clean_trips(spark, landing).toPandas())


def test_streams_read_csv_folders(spark, sf001, landing):
    for name in YELLOW_TABLES:
        read_table(spark, sf001, name).limit(400).write.option("header", "true").option("escape", '"').csv(f"{landing}/{name}.csv")
    assert_same_rows(jobs.streaming_trip_ingest(spark, landing).toPandas(), common.clean_trips(spark, landing).toPandas())
    assert jobs.streaming_hourly_pickup_counts(spark, landing).count() > 0
