"""Table operators on small rows built by the tests, odd rows included."""

import datetime as dt

from pyspark.sql import functions as F

from tripflow.operators import demand as D
from tripflow.operators import reports as R
from tripflow.operators import services as SV
from tripflow.operators import trips as T
from tripflow.operators import weather as W
from tripflow.operators import zones as Z
from tripflow.operators.joins import join_weather
from tripflow.sources.layouts import LAYOUT_2013, LAYOUT_2015, YELLOW_TABLES

COORDS = "pickup_latitude string, pickup_longitude string, dropoff_latitude string, dropoff_longitude string"
RAW_2013 = "vendor_id string, pickup_datetime string, dropoff_datetime string, " + COORDS
RAW_2015 = "VendorID string, tpep_pickup_datetime string, tpep_dropoff_datetime string, " + COORDS
GOOD = ("2015-01-01 05:06:07", "2015-01-01 05:20:00", "40.75", "-73.98", "40.70", "-73.95")


def test_vendor_rule_drops_headers_nulls_and_end(spark):
    vendors = ["CMT", "2", "VendorID", "vendor_id", "Friendly", "Legend Fleet", None]
    df = spark.createDataFrame([(v, *GOOD) for v in vendors], RAW_2013)
    kept = [r.vendor for r in T.drop_header_rows(df.withColumnRenamed("vendor_id", "vendor")).collect()]
    assert kept == ["CMT", "2"]


def test_same_trip_in_three_layouts_gives_equal_rows(spark):
    y13 = spark.createDataFrame([("CMT", *GOOD)], RAW_2013)
    # One year's headers carry a leading blank.
    y14 = y13.toDF(*[c if c == "vendor_id" else " " + c for c in y13.columns])
    y15 = spark.createDataFrame([("2", *GOOD)], RAW_2015)
    rows = T.clean_yellow_trips({"yellow_2013": y13, "yellow_2014": y14, "yellow_2015": y15}).collect()
    assert len(rows) == 3 and rows[0] == rows[1] == rows[2]
    assert rows[0].pickup_time == dt.datetime(2015, 1, 1, 5, 6, 7)


def test_bad_text_becomes_null_without_error(spark):
    bad = ("CMT", "junk", "", "abc", "-73.98", "40.70", "-73.95")
    ok_time_bad = ("CMT", "junk", "", "40.75", "-73.98", "40.70", "-73.95")
    df = spark.createDataFrame([bad, ok_time_bad], RAW_2013)
    out = T.clean_trip_layout(df, LAYOUT_2013).collect()
    assert len(out) == 1 and out[0].pickup_time is None and out[0].dropoff_time is None


def test_box_edges_and_zero_drop(spark):
    ends = ["40.915568", "40.495992", "0", None, " 40.8 "]
    df = spark.createDataFrame([("CMT", GOOD[0], GOOD[1], GOOD[2], GOOD[3], e, GOOD[5]) for e in ends], RAW_2013)
    out = T.clean_trip_layout(df, LAYOUT_2013).collect()
    assert [r.dropoff_latitude for r in out] == [40.8]


def test_each_coordinate_text_is_parsed_once(spark):
    raw = spark.createDataFrame([("2", *GOOD)], RAW_2015)
    plan = T.clean_trip_layout(raw, LAYOUT_2015)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("as double)") == len(T.COORDINATES)


def test_cleaning_audit_adds_up(spark):
    rows = [("2", *GOOD), ("VendorID", *GOOD), (None, *GOOD), ("1", GOOD[0], "junk", "0", *GOOD[3:])]
    rows.append(("1", "junk", *GOOD[1:]))
    df = spark.createDataFrame(rows, RAW_2015)
    a = T.cleaning_audit(df, LAYOUT_2015, "yellow_2015").first()
    assert (a.rows_read, a.vendor_dropped, a.box_dropped, a.kept, a.kept_null_time) == (5, 2, 1, 2, 1)


def test_repeated_rows_treat_null_as_equal(spark):
    df = spark.createDataFrame([("a", None), ("a", None), ("a", "x"), ("A", "x"), ("a ", "x")], "p string, q string")
    r = T.repeated_rows(df, "t").first()
    assert (r.rows, r.distinct_rows, r.repeated) == (5, 4, 1)


REPORTS = "STATION string, DATE string, REPORTTYPE string, HOURLYPRSENTWEATHERTYPE string, HOURLYDRYBULBTEMPC string"


def reports(spark, rows):
    return spark.createDataFrame([("S", *r) for r in rows], REPORTS)


def test_latest_report_of_the_hour_wins_in_any_order(spark):
    for rows in ([("2015-01-01 05:10", "FM-16", "RA", "1.0"), ("2015-01-01 05:51", "FM-15", None, "2.0")],
                 [("2015-01-01 05:51", "FM-15", None, "2.0"), ("2015-01-01 05:10", "FM-16", "RA", "1.0")]):
        out = W.prepare_hourly_weather(reports(spark, rows)).collect()
        assert [(r.time, r.weather, r.temp) for r in out] == [(dt.datetime(2015, 1, 1, 5), "normal", 2.0)]


def test_summary_report_removes_hour_unless_last_valid(spark):
    rows = [("2015-01-05 23:51", "FM-15", "BR", "3.0"), ("2015-01-05 23:59", "SOD", None, None)]
    assert W.prepare_hourly_weather(reports(spark, rows)).count() == 0
    kept = W.prepare_hourly_weather(reports(spark, rows), keep="last_valid").collect()
    assert [(r.weather, r.temp, r.dayofweek) for r in kept] == [("fog", 3.0, 0)]


def test_tie_order_type_then_temperature_then_code(spark):
    rows = [("2015-01-01 05:51", "FM-15", "RA", "1.0"), ("2015-01-01 05:51", "FM-16", None, "12.8s"),
            ("2015-01-01 06:51", "FM-15", "SN", "2.0"), ("2015-01-01 06:51", "FM-15", "BR", "3.0"),
            ("2015-01-01 07:51", "FM-15", None, "4.0"), ("2015-01-01 07:51", "FM-15", "FG", "4.0"),
            ("2015-01-01 08:5x", "FM-15", "RA", "5.0")]
    out = {r.time.hour: (r.weather, r.temp) for r in W.prepare_hourly_weather(reports(spark, rows)).collect()}
    assert out == {6: ("fog", 3.0), 7: ("fog", 4.0)}


def test_repeated_batch_changes_nothing(spark):
    a = W.hourly_winners(reports(spark, [("2015-01-01 05:10", "FM-16", "RA", "1.0")]))
    b = W.hourly_winners(reports(spark, [("2015-01-01 05:51", "FM-15", None, "2.0")]))
    once = W.hourly_from_winners(W.merge_winners(a, b)).collect()
    twice = W.hourly_from_winners(W.merge_winners(W.merge_winners(a, b), b)).collect()
    assert once == twice and once[0].temp == 2.0


def test_missing_hours_reasons(spark):
    rows = [("2015-01-01 00:51", "FM-15", None, "1.0"), ("2015-01-01 01:51", "FM-15", None, "M"),
            ("2015-01-01 03:51", "FM-15", None, "2.0")]
    raw = reports(spark, rows)
    out = W.missing_weather_hours(spark, raw, W.prepare_hourly_weather(raw)).orderBy("hour_start").collect()
    assert [(r.hour_start.hour, r.reason, r.reports) for r in out] == [(1, "no_temperature", 1), (2, "no_report", 0)]


def test_join_matches_pickup_hour_only(spark):
    times = [dt.datetime(2015, 1, 1, 5, 0, 0), dt.datetime(2015, 1, 1, 5, 59, 59), dt.datetime(2015, 1, 1, 6, 0, 0), None]
    trips = spark.createDataFrame(
        [(t, t, 40.7, -73.9, 40.7, -73.9) for t in times],
        "pickup_time timestamp_ntz, dropoff_time timestamp_ntz, pickup_latitude double, pickup_longitude double, dropoff_latitude double, dropoff_longitude double",
    )
    hourly = spark.createDataFrame([(dt.datetime(2015, 1, 1, 5), "rain", 3.0, 3)], "time timestamp_ntz, weather string, temp double, dayofweek int")
    out = join_weather(trips, hourly).collect()
    assert sorted((r.hour, r.weather) for r in out) == [(5, "rain"), (5, "rain")]


def test_demand_bands_edges_are_null(spark):
    df = spark.createDataFrame([(n,) for n in [99, 100, 101, 300, 301, 1000, 1001]], "num bigint")
    assert [r.band for r in D.demand_bands(df).collect()] == [0, None, 1, None, 2, None, 3]


def test_weather_index_by_count_then_name(spark):
    df = spark.createDataFrame([("rain",), ("rain",), ("fog",), ("snow",)], "weather string")
    out = {r.weather: r.weather_index for r in D.weather_index_mapping(df).collect()}
    assert out == {"rain": 0.0, "fog": 1.0, "snow": 2.0}


def test_top_routes_order(spark):
    a, b = (40.70, -74.00), (40.71, -73.99)
    rows = [(*a, *b), (*a, *b), (*b, *a), (*a, *a)]
    trips = spark.createDataFrame(rows, ", ".join(f"{c} double" for c in SV.ROUTE))
    out = SV.top_routes(SV.route_counts(trips), 10).orderBy("rank").collect()
    assert [(r.num, r.rank) for r in out] == [(2, 1), (1, 2), (1, 3)]
    assert (out[0].pickup_latitude, out[0].dropoff_latitude) == (a[0], b[0])
    assert (out[1].pickup_latitude, out[1].dropoff_latitude) == (a[0], a[0])


def test_approx_top_routes_on_small_input_is_exact(spark):
    rows = [(40.70 + i * 0.001, -74.0, 40.71, -73.99) for i in range(12) for _ in range(i + 1)]
    trips = spark.createDataFrame(rows, ", ".join(f"{c} double" for c in SV.ROUTE))
    got = [(round(r.pickup_latitude, 6), r.est, r.rank) for r in SV.approx_top_routes(trips, 10).orderBy("rank").collect()]
    want = [(round(40.70 + i * 0.001, 6), i + 1, 12 - i) for i in range(11, 1, -1)]
    assert got == want


def test_service_impact_constant_series_gives_null_correlation(spark):
    aligned = spark.createDataFrame(
        [(dt.date(2015, 1, d), 10 + d, 5, 0, d) for d in range(1, 5)], "day date, taxi bigint, uber bigint, lyft bigint, bike bigint"
    )
    out = {r.service: r for r in SV.service_impact(aligned).collect()}
    assert out["uber"].taxi_correlation is None and out["uber"].days == 4 and out["uber"].trips == 20
    assert out["lyft"].days == 0 and out["lyft"].share is None
    assert abs(out["bike"].taxi_correlation - 1.0) < 1e-12


def test_peak_hours_ties_go_to_earlier_hour(spark):
    df = spark.createDataFrame([(g, h) for g, h in [("a", 9), ("a", 7), ("a", 9), ("a", 7), ("b", 3)]], "g string, hour int")
    out = {r.g: (r.hour, r.num) for r in R.peak_hours(df, by=("g",)).collect()}
    assert out == {"a": (7, 2), "b": (3, 1)}


def test_nearest_zone_tie_goes_to_lower_id(spark):
    centers = [(40.0, -74.0), (40.2, -74.0), (40.1, -73.0)]
    df = spark.createDataFrame([(40.1, -74.0), (40.19, -74.0), (None, -74.0)], "pickup_latitude double, pickup_longitude double")
    assert [r.zone for r in Z.assign_zones(df, centers).collect()] == [0, 1, None]


def test_zone_sse_matches_brute_force(spark):
    centers = [(40.0, -74.0), (40.5, -73.5)]
    pts = [(40.1, -74.1), (40.4, -73.6), (40.3, -73.7)]
    df = spark.createDataFrame(pts, "pickup_latitude double, pickup_longitude double")
    want = sum(min((a - c) ** 2 + (b - d) ** 2 for c, d in centers) for a, b in pts)
    got = Z.zone_sse(df, centers).first()
    assert got.points == 3 and abs(got.sse - want) < 1e-12


def test_ride_hail_service_names_are_normalized(spark):
    raw = spark.createDataFrame(
        [("4/1/2014 0:11:00", 40.7, -73.9, "B1", c) for c in ["uber", "Uber", "UBER ", " lyft", "Lyft"]]
        + [("4/1/2014 0:11:00", None, -73.9, "B1", "uber")],
        "pickup_datetime string, lat double, lon double, base string, company string",
    )
    assert sorted(r.service for r in SV.ridehail_to_trips(raw).collect()) == ["lyft", "lyft", "uber", "uber", "uber"]


def test_yellow_layouts_cover_the_study_years():
    assert sorted(YELLOW_TABLES) == ["yellow_2013", "yellow_2014", "yellow_2015"]


def test_weather_lift_matches_brute_force(spark):
    hourly_rows = [(dt.datetime(2015, 1, 1, h), "normal" if h < 4 else "rain", 1.0, 3) for h in range(6)]
    hourly = spark.createDataFrame(hourly_rows, "time timestamp_ntz, weather string, temp double, dayofweek int")
    zoned_rows = [(0, "normal")] * 8 + [(0, "rain")] * 6 + [(1, "rain")] * 2
    zoned = spark.createDataFrame(zoned_rows, "zone int, weather string")
    got = {(r.zone, r.weather): (r.hours, r.trips, r.trips_per_hour, r.lift) for r in R.weather_lift(zoned, hourly).collect()}
    assert got == {(0, "normal"): (4, 8, 2.0, 1.0), (0, "rain"): (2, 6, 3.0, 1.5), (1, "rain"): (2, 2, 1.0, None)}


def test_join_keys_ignore_session_time_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        # 02:30 does not exist on the New York clock that night; the data's clock has no zone.
        times = [dt.datetime(2015, 3, 8, 2, 30), dt.datetime(2015, 3, 8, 3, 30), dt.datetime(2015, 11, 1, 1, 30)]
        trips = spark.createDataFrame(
            [(t, t, 40.7, -73.9, 40.7, -73.9) for t in times],
            "pickup_time timestamp_ntz, dropoff_time timestamp_ntz, pickup_latitude double, pickup_longitude double, dropoff_latitude double, dropoff_longitude double",
        )
        hours = [(dt.datetime(2015, 3, 8, 2), "rain"), (dt.datetime(2015, 3, 8, 3), "snow"), (dt.datetime(2015, 11, 1, 1), "fog")]
        hourly = spark.createDataFrame([(h, w, 1.0, 6) for h, w in hours], "time timestamp_ntz, weather string, temp double, dayofweek int")
        out = sorted((r.day, r.hour, r.weather) for r in join_weather(trips, hourly).collect())
        raw = spark.createDataFrame(
            [("S", "2015-03-08 01:51", "FM-15", None, "1.0"), ("S", "2015-03-08 03:51", "FM-15", None, "M")],
            "STATION string, DATE string, REPORTTYPE string, HOURLYPRSENTWEATHERTYPE string, HOURLYDRYBULBTEMPC string",
        )
        missing = W.missing_weather_hours(spark, raw, W.prepare_hourly_weather(raw)).orderBy("hour_start").collect()
    finally:
        spark.conf.unset("spark.sql.session.timeZone")
    assert out == [(1, 1, "fog"), (8, 2, "rain"), (8, 3, "snow")]
    assert [(r.hour_start.hour, r.reason) for r in missing] == [(2, "no_report"), (3, "no_temperature")]


def test_service_impact_lists_every_service_without_days(spark):
    empty = spark.createDataFrame([], "day date, taxi bigint, uber bigint, lyft bigint, bike bigint")
    out = sorted((r.service, r.days, r.trips, r.share, r.taxi_correlation) for r in SV.service_impact(empty).collect())
    assert out == [("bike", 0, 0, None, None), ("lyft", 0, 0, None, None), ("uber", 0, 0, None, None)]
