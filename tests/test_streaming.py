"""Streaming jobs: results equal the batch jobs whatever the batch boundaries, across stops, restarts and replays.

Input folders are built by the tests from a real table, cut into several
files, so each file becomes its own micro-batch.
"""

import glob
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from helpers import assert_same_rows
from tripflow.operators import services as SV
from tripflow.operators import weather as W
from tripflow.operators.trips import clean_yellow_trips
from tripflow.plans.common import LANDED_TRIPS, ORIGIN
from tripflow.sources.file_tables import FileTable, tagged
from tripflow.sources.layouts import YELLOW_TABLES
from tripflow.streaming import jobs as J
from tripflow.streaming.sinks import append_updates, compact_updates, latest_per_key

ROUTE_SCHEMA = "pickup_latitude double, pickup_longitude double, dropoff_latitude double, dropoff_longitude double, num bigint"


def split_table(src: str, dest: str, parts: int, reverse: bool = False) -> list[str]:
    """Cut one parquet table into ``parts`` files in row order (or reverse order) inside ``dest``."""
    os.makedirs(dest, exist_ok=True)
    table = pq.read_table(src)
    size = -(-table.num_rows // parts)
    slices = [table.slice(i * size, size) for i in range(parts)]
    if reverse:
        slices = slices[::-1]
    paths = []
    for i, piece in enumerate(slices):
        path = os.path.join(dest, f"part-{i:03d}.parquet")
        pq.write_table(piece, path)
        paths.append(path)
    return paths


def stream_dir(spark, path: str, schema):
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(path)


def drop_last_commit(checkpoint: str) -> None:
    """Make the last micro-batch look unfinished, as after a stop during its commit."""
    commits = sorted(glob.glob(os.path.join(checkpoint, "commits", "[0-9]*")), key=lambda p: int(os.path.basename(p)))
    last = commits[-1]
    os.remove(last)
    crc = os.path.join(os.path.dirname(last), f".{os.path.basename(last)}.crc")
    if os.path.exists(crc):
        os.remove(crc)


def test_route_counts_survive_restart_and_replay(spark, sf001, tmp_path):
    src = os.path.join(sf001, "bike_trips.parquet")
    schema = spark.read.parquet(src).schema
    staged = split_table(src, str(tmp_path / "staged"), 4)
    live = tmp_path / "live"
    live.mkdir()
    sink, ck = str(tmp_path / "sink"), str(tmp_path / "ck")

    def run():
        append_updates(J.route_updates(stream_dir(spark, str(live), schema)), sink, ck).awaitTermination()

    for p in staged[:2]:
        os.link(p, live / os.path.basename(p))
    run()
    assert compact_updates(spark, sink, SV.ROUTE, ["num"]) is not None
    for p in staged[2:]:
        os.link(p, live / os.path.basename(p))
    run()
    drop_last_commit(ck)
    run()
    got = latest_per_key(spark, sink, SV.ROUTE, ["num"], ROUTE_SCHEMA).toPandas()
    want = SV.route_counts(SV.bike_to_trips(spark.read.parquet(src))).toPandas()
    assert_same_rows(got, want)


def test_hourly_weather_stream_handles_late_and_repeated_reports(spark, sf001, tmp_path):
    src = os.path.join(sf001, "weather_reports.parquet")
    schema = spark.read.parquet(src).schema
    live = str(tmp_path / "live")
    split_table(src, live, 5, reverse=True)
    sink, ck = str(tmp_path / "sink"), str(tmp_path / "ck")
    table = FileTable(spark, sink, W.WINNERS_SCHEMA)
    J.land_report_stream(tagged(stream_dir(spark, live, schema), "weather_reports"), {"last": table}, ck)
    drop_last_commit(ck)
    J.land_report_stream(tagged(stream_dir(spark, live, schema), "weather_reports"), {"last": table}, ck)
    assert len(table.held()) == 5
    got = W.hourly_from_winners(W.merge_winners(table.read(table.held()))).toPandas()
    want = W.prepare_hourly_weather(spark.read.parquet(src)).toPandas()
    assert_same_rows(got, want)


def test_trip_ingest_stream_lands_each_row_once(spark, sf001, tmp_path):
    streams, batch = {}, {}
    for name in YELLOW_TABLES:
        src = os.path.join(sf001, f"{name}.parquet")
        live = str(tmp_path / name)
        split_table(src, live, 3)
        streams[name] = tagged(stream_dir(spark, live, spark.read.parquet(src).schema), name)
        batch[name] = spark.read.parquet(src)
    sink, ck = str(tmp_path / "sink"), str(tmp_path / "ck")
    table = FileTable(spark, sink, LANDED_TRIPS, ("year", "month"))
    J.land_trip_stream(clean_yellow_trips(streams, keep=ORIGIN), table, ck)
    drop_last_commit(ck)
    J.land_trip_stream(clean_yellow_trips(streams, keep=ORIGIN), table, ck)
    got = table.read(table.held()).select(*clean_yellow_trips(batch).columns).toPandas()
    assert_same_rows(got, clean_yellow_trips(batch).toPandas())


@pytest.mark.parametrize(
    "job,batch",
    [
        ("streaming_conditions_report", "conditions_trip_report"),
        ("streaming_hourly_weather", "prepare_hourly_weather"),
        ("streaming_bike_route_counts", "bike_route_counts"),
        ("streaming_zone_demand", "hourly_zone_demand"),
    ],
)
def test_streaming_job_equals_batch_job(spark, sf001, job, batch):
    from tripflow.plans import demand, services, trip_weather, weather

    batch_jobs = {
        "conditions_trip_report": trip_weather.conditions_trip_report,
        "prepare_hourly_weather": weather.prepare_hourly_weather,
        "bike_route_counts": services.bike_route_counts,
        "hourly_zone_demand": demand.hourly_zone_demand,
    }
    got = getattr(J, job)(spark, sf001).toPandas()
    assert_same_rows(got, batch_jobs[batch](spark, sf001).toPandas())
    again = getattr(J, job)(spark, sf001).toPandas()
    assert_same_rows(again, got)


def test_compaction_keeps_the_latest_rows(spark, tmp_path):
    schema = "k string, num bigint"
    sink = str(tmp_path / "sink")
    batches = [[("a", 1), ("b", 1)], [("a", 3)], [("c", 2), ("b", 4)]]
    for i, rows in enumerate(batches):
        df = spark.createDataFrame(rows, schema).withColumn("batch_id", F.lit(i).cast("bigint"))
        df.write.mode("append").partitionBy("batch_id").parquet(sink)
        if i == 1:
            compact_updates(spark, sink, ["k"], ["num"])
    got = {r.k: r.num for r in latest_per_key(spark, sink, ["k"], ["num"], schema).collect()}
    assert got == {"a": 3, "b": 4, "c": 2}
    compact_updates(spark, sink, ["k"], ["num"])
    assert {r.k: r.num for r in latest_per_key(spark, sink, ["k"], ["num"], schema).collect()} == got


def test_maybe_compact_waits_for_enough_batches(spark, tmp_path):
    from tripflow.streaming.sinks import batches_since_snapshot, maybe_compact

    sink = str(tmp_path / "sink")
    for i in range(4):
        spark.createDataFrame([("a", i)], "k string, num bigint").withColumn(
            "batch_id", F.lit(i).cast("bigint")
        ).write.mode("append").partitionBy("batch_id").parquet(sink)
    assert batches_since_snapshot(spark, sink) == 4
    assert maybe_compact(spark, sink, ["k"], ["num"], every=10) is None
    assert maybe_compact(spark, sink, ["k"], ["num"], every=3) is not None
    assert batches_since_snapshot(spark, sink) == 0
    assert latest_per_key(spark, sink, ["k"], ["num"], "k string, num bigint").collect()[0].num == 3


def test_late_trips_still_count_in_their_own_hour(spark, sf001, tmp_path):
    """Later years arrive first; the earlier year's trips, arriving last, still count in their hours."""
    from tripflow.operators.trips import clean_yellow_trips as clean

    live = {name: tmp_path / name for name in YELLOW_TABLES}
    for d in live.values():
        d.mkdir()
    schemas = {n: spark.read.parquet(os.path.join(sf001, f"{n}.parquet")).schema for n in YELLOW_TABLES}
    streams = {n: stream_dir(spark, str(live[n]), schemas[n]) for n in YELLOW_TABLES}
    sink, ck = str(tmp_path / "sink"), str(tmp_path / "ck")
    for name in ["yellow_2015", "yellow_2014", "yellow_2013"]:
        split_table(os.path.join(sf001, f"{name}.parquet"), str(live[name]), 2)
        append_updates(J.hourly_pickup_updates(clean(streams)), sink, ck).awaitTermination()
    got = latest_per_key(spark, sink, ["hour_start"], ["num"], "hour_start timestamp_ntz, num bigint").toPandas()
    batch = clean({n: spark.read.parquet(os.path.join(sf001, f"{n}.parquet")) for n in YELLOW_TABLES})
    assert_same_rows(got, J.hourly_pickup_updates(batch).toPandas())
