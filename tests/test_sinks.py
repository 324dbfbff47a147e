"""Sinks and stores: CSV round trips, month reruns of the landed table, the weather upsert store."""

import datetime as dt
import os

from pyspark.sql import functions as F

from helpers import assert_same_rows
from tripflow.operators import weather as W
from tripflow.plans.weather_store import HourlyWeatherStore
from pyspark.sql import types as T

from tripflow.sources.sinks import (
    land_partitions,
    latest_complete,
    latest_partitions,
    read_latest_partitions,
    write_csv_report,
)
from tripflow.sources.tables import read_hourly_weather_csv, read_raw_weather_csv, read_trip_csv, read_typed_trip_csv


def test_csv_report_round_trip_keeps_types_and_nulls(spark, tmp_path):
    rows = [("fog", 3, 0.1 + 0.2, dt.datetime(2015, 3, 8, 2)), (None, None, None, None), ("", 1, -16.7, None)]
    df = spark.createDataFrame(rows, "w string, n int, t double, h timestamp_ntz")
    back = {r.n: r for r in write_csv_report(df, str(tmp_path / "r")).collect()}
    assert back[3] == rows[0] and back[None] == (None, None, None, None)
    # Headed CSV writes NULL as an empty field, so empty text reads back as NULL.
    assert back[1] == (None, 1, -16.7, None)


def test_month_rerun_replaces_only_that_partition(spark, tmp_path):
    base = str(tmp_path / "trips")
    schema = "pickup_time timestamp_ntz, n int, year int, month int"
    stored = T.StructType([T.StructField("pickup_time", T.TimestampNTZType()), T.StructField("n", T.IntegerType())])
    first = spark.createDataFrame(
        [(dt.datetime(2015, m, 1), i, 2015, m) for i, m in enumerate((1, 2, 2))] + [(None, 9, None, None)], schema
    )
    land_partitions(first, base, ["year", "month"])
    rerun = spark.createDataFrame([(dt.datetime(2015, 2, 9), 5, 2015, 2)], schema)
    land_partitions(rerun, base, ["year", "month"])
    table = read_latest_partitions(spark, base, 2, stored)
    assert sorted(r.n for r in table.collect()) == [0, 5, 9]
    land_partitions(rerun, base, ["year", "month"])
    assert sorted(r.n for r in read_latest_partitions(spark, base, 2, stored).collect()) == [0, 5, 9]
    # A run stopped before its commit has no success marker and is never read.
    os.makedirs(os.path.join(base, "99999999T999999999999-stopped", "year=2015", "month=1"))
    assert sorted(r.n for r in read_latest_partitions(spark, base, 2, stored).collect()) == [0, 5, 9]
    assert len(latest_partitions(spark, base, 2)) == 3


def test_upsert_store_equals_full_preparation(spark, sf001, tmp_path):
    raw = spark.read.parquet(os.path.join(sf001, "weather_reports.parquet"))
    store = HourlyWeatherStore(spark, str(tmp_path / "store"))
    parts = raw.randomSplit([1.0, 1.0, 1.0], seed=3)
    for part in [parts[2], parts[0], parts[1], parts[0]]:
        table = store.merge(part)
    assert_same_rows(table.toPandas(), W.prepare_hourly_weather(raw).toPandas())
    assert latest_complete(spark, str(tmp_path / "store")) is not None


def test_late_summary_report_removes_its_hour(spark, tmp_path):
    schema = "STATION string, DATE string, REPORTTYPE string, HOURLYPRSENTWEATHERTYPE string, HOURLYDRYBULBTEMPC string"
    store = HourlyWeatherStore(spark, str(tmp_path / "store"))
    store.merge(spark.createDataFrame([("S", "2015-01-05 23:51", "FM-15", "BR", "3.0")], schema))
    assert store.table().count() == 1
    store.merge(spark.createDataFrame([("S", "2015-01-05 23:59", "SOD", None, None)], schema))
    assert store.table().count() == 0


def test_csv_readers(spark, tmp_path):
    trips = tmp_path / "trips.csv"
    # A header with a leading blank, a short line and a long line, as landed files have.
    trips.write_text(
        "vendor_id, pickup_datetime, pickup_latitude\nCMT,2013-01-01 00:00:01,40.7\nVTS,2013-01-01 00:00:02\n"
        "CMT,2013-01-01 00:00:03,40.8,extra\n"
    )
    assert read_trip_csv(spark, str(trips)).count() == 3
    typed = tmp_path / "typed.csv"
    typed.write_text(
        "VendorID,tpep_pickup_datetime,tpep_dropoff_datetime,Passenger_count,Trip_distance,Pickup_longitude,"
        "Pickup_latitude,RateCodeID,Store_and_fwd_flag,Dropoff_longitude,Dropoff_latitude,Payment_type,Fare_amount,"
        "Extra,MTA_tax,Improvement_surcharge,Tip_amount,Tolls_amount,Total_amount\n"
        "2,2016-01-01 00:00:00,2016-01-01 00:10:00,1,1.5,-73.98,40.75,1,N,-73.95,40.70,1,9,0.5,0.5,0.3,1,0,11.3\n"
    )
    rows = read_typed_trip_csv(spark, str(typed)).collect()
    assert rows[0].VendorID is None and rows[1].Pickup_latitude == 40.75
    weather = tmp_path / "w.csv"
    weather.write_text(",STATION,DATE,HOURLYDRYBULBTEMPC\n0,S,2015-01-01 00:51,1.0\n")
    assert read_raw_weather_csv(spark, str(weather)).columns == ["STATION", "DATE", "HOURLYDRYBULBTEMPC"]
    assert read_raw_weather_csv(spark, str(weather)).select(F.col("DATE")).first()[0] == "2015-01-01 00:51"


def test_prepared_weather_csv_reader(spark, tmp_path):
    older = tmp_path / "older.csv"
    # Prepared weather with two unnamed index columns, as pandas writes it.
    older.write_text(
        ",,DATE,WEATHER,TEMPC,dayofweek\n0,0,2015-01-05 23,fog,3.0,0\n1,1,2015-01-06 00,normal,M,1\n"
    )
    rows = read_hourly_weather_csv(spark, str(older)).collect()
    assert [(r.time, r.weather, r.temp, r.dayofweek) for r in rows] == [(dt.datetime(2015, 1, 5, 23), "fog", 3.0, 0)]
    ours = tmp_path / "ours"
    hourly = spark.createDataFrame(
        [(dt.datetime(2015, 1, 5, 23), "fog", 3.0, 0)], "time timestamp_ntz, weather string, temp double, dayofweek int"
    )
    write_csv_report(hourly, str(ours))
    back = read_hourly_weather_csv(spark, str(ours) + "/*").collect()
    assert back == hourly.collect()


def test_land_job_rerun_of_one_month_leaves_other_partitions(spark, sf001):
    import glob

    from tripflow.plans import ingest

    full = {(r.year, r.month): r.trips for r in ingest.land_trip_month_partitions(spark, sf001).collect()}
    path = ingest.trip_table(spark, sf001).base
    before = {p: os.path.getmtime(p) for p in glob.glob(f"{path}/*/year=2014/month=*/part=*/*.parquet")}
    month = min(k for k in full if k[0] == 2013)
    rerun = ingest.land_trip_month_partitions(spark, sf001, months=[month]).collect()
    assert [(r.year, r.month, r.trips) for r in rerun] == [(*month, full[month])]
    after = {p: os.path.getmtime(p) for p in glob.glob(f"{path}/*/year=2014/month=*/part=*/*.parquet")}
    assert before and before == after
    table = ingest.with_pickup_partition(ingest.landed_trips(spark, sf001))
    again = {(r.year, r.month): r["count"] for r in table.groupBy("year", "month").count().collect()}
    assert again == full
    assert_same_rows(ingest.landed_trips(spark, sf001).toPandas(), ingest.ingest_yellow_trips(spark, sf001).toPandas())


def test_vanished_months_vanish_from_the_landed_table(spark, tmp_path):
    base = str(tmp_path / "trips")
    stored = T.StructType([T.StructField("n", T.IntegerType())])
    months = spark.createDataFrame([(m, 2015, m) for m in (1, 2, 3)], "n int, year int, month int")

    def landed():
        return sorted(r.n for r in read_latest_partitions(spark, base, 2, stored).collect())

    land_partitions(months, base, ["year", "month"], whole=True)
    assert landed() == [1, 2, 3]
    # A rerun of month 3 alone that finds no trips.
    land_partitions(months.where("false"), base, ["year", "month"], emptied=["year=2015/month=3"])
    assert landed() == [1, 2]
    land_partitions(months.where("month <> 2"), base, ["year", "month"], whole=True)
    assert landed() == [1, 3]


def test_csv_report_lines_are_ordered(spark, tmp_path):
    df = spark.createDataFrame([(3, 1), (1, 5), (2, 9)], "month int, num int").repartition(3)
    write_csv_report(df, str(tmp_path / "r"), ["month"])
    lines = next((tmp_path / "r").glob("*/part-*.csv")).read_text().split()
    assert lines == ["month,num", "1,5", "2,9", "3,1"]
