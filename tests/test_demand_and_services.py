"""Jobs whose results follow from laws or from rows made here: medians, scenarios, lags, moves, layers, sketches.

All trips, rides and counts are made up for these tests.
"""

import datetime as dt
import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tripflow.operators import demand as D
from tripflow.operators import services as SV
from tripflow.operators import zones as Z
from tripflow.operators.lagged_impact import lagged_impact
from tripflow.operators.map_layers import map_layers
from tripflow.operators.medians import lower_medians
from tripflow.operators.parts import bounded_parts
from tripflow.plans import common, demand, zones
from tripflow.sources.sinks import write_table
from tripflow.streaming import jobs


def test_medians_of_skewed_groups_equal_sorting(spark, tmp_path):
    rng = random.Random(1)
    groups = {
        "hot": [rng.lognormvariate(0, 3) for _ in range(4000)] + [1e300, 1e-300],
        "same": [2.5] * 900,
        "two": [1.0, 2.0],
        "steps": [float(rng.randint(0, 3)) for _ in range(900)],
        None: [1.0],
    }
    rows = spark.createDataFrame([(g, x) for g, xs in groups.items() for x in [*xs, None]], "g string, x double")
    rounds = []

    def keep(state):
        rounds.append(write_table(state, str(tmp_path / "states")))
        return rounds[-1]

    found = {r.g: (r.n, r.median) for r in lower_medians(rows, ["g"], "x", keep, sorted_rows=10).collect()}
    assert found == {g: (len(xs), sorted(xs)[math.ceil(len(xs) / 2) - 1]) for g, xs in groups.items() if g}
    assert len(rounds) > 2
    assert lower_medians(rows.limit(0), ["g"], "x", keep).count() == 0


def test_scenarios_cover_the_grid_and_reuse_the_saved_forest(spark, sf001, monkeypatch):
    monkeypatch.setattr(demand, "FOREST", {**demand.FOREST, "num_trees": 5})
    found = demand.forecast_demand_scenarios(spark, sf001).toPandas()
    table = demand.demand_table(spark, sf001)
    sizes = table.agg(*[F.countDistinct(c) for c in ("zone", "dayofweek", "hour", "weather_index")]).first()
    assert len(found) == math.prod(sizes) == len(found.drop_duplicates(["zone", "dayofweek", "hour", "weather"]))
    low, high = table.agg(F.min("num"), F.max("num")).first()
    assert found.prediction.between(low, high).all()
    typical = {r.weather: r for r in D.typical_weather(zones.zone_hours(spark, sf001)).collect()}
    temps = zones.typed_trip_weather(spark, sf001).select("weather", "temp").toPandas()
    for weather, own in temps.groupby("weather").temp:
        assert typical[weather].temp == sorted(own)[math.ceil(len(own) / 2) - 1]
    assert {r.weather: r.weather_index for r in demand.weather_index_mapping(spark, sf001).collect()} == {
        w: r.weather_index for w, r in typical.items()
    }
    # Another session trains nothing.
    monkeypatch.setattr(D, "fit_demand_forest", None)
    monkeypatch.setattr(common, "_memo", {})
    again = demand.forecast_demand_scenarios(spark.newSession(), sf001).toPandas()
    keys = ["zone", "dayofweek", "hour", "weather"]
    assert again.sort_values(keys).prediction.tolist() == found.sort_values(keys).prediction.tolist()


def hourly(spark, counts):
    start = dt.date(2015, 3, 2)
    rows = [(s, start + dt.timedelta(days=h // 24), h % 24, int(n)) for s, own in counts.items() for h, n in enumerate(own)]
    return spark.createDataFrame(rows, "service string, day date, hour int, num bigint")


def test_planted_lag_is_found_and_a_shared_pattern_gives_none(spark):
    rng = np.random.default_rng(2)
    hours = 24 * 56
    pattern = 200 + 100 * np.sin(np.arange(hours) * 2 * np.pi / 24)
    surprise = rng.poisson(30, hours)
    noise = rng.poisson(30, (2, hours))
    follows = pattern + np.roll(surprise, 3)
    table = hourly(spark, {"taxi": follows, "uber": pattern + surprise, "bike": pattern + noise[0]})
    found = {(r.service, r.lag): r for r in lagged_impact(table).collect()}
    assert len(found) == 3 * 49
    uber = {lag: found["uber", lag].correlation for lag in range(-24, 25)}
    assert max(uber, key=uber.get) == 3 and uber[3] > 0.95
    assert all(abs(found["bike", lag].correlation) < 0.15 for lag in range(-24, 25))
    assert found["uber", 3].pairs == hours - 3
    assert (found["lyft", 0].pairs, found["lyft", 0].correlation) == (0, None)


def test_moves_of_one_bike(spark):
    def ride(start, a, b, stop="1/2/2015 9:00:00", bike=1):
        return (bike, f"1/1/2015 {start}:00", stop, a, b)

    rides = [ride("8:00", 1, 2), ride("9:00", 3, 4), ride("9:00", 3, 4), ride("10:00", 4, None), ride("11:00", 9, 5), ride("12:00", 5, 5)]
    rides += [ride("12:30", 6, 7, stop=None), ride("7:00", 8, 8, bike=2), (1, "unknown", None, 1, 1)]
    schema = "bikeid long, starttime string, stoptime string, start_station_id long, end_station_id long"
    table = spark.createDataFrame(rides[::-1], schema)
    assert {tuple(r) for r in SV.rebalancing_moves(table).collect()} == {(2, 3, 1), (5, 6, 1)}


def test_each_map_layer_is_the_sum_of_the_next(spark):
    rng = random.Random(5)
    points = [("taxi", "pickup", rng.uniform(-1, 1), rng.uniform(-75, -73)) for _ in range(500)]
    table = spark.createDataFrame(points, "service string, end string, latitude double, longitude double")
    layers = {z: Counter() for z in range(10, 19)}
    for r in map_layers(table).collect():
        layers[r.zoom][r.cell_lat, r.cell_lon] += r.num
    for zoom in range(10, 18):
        merged = Counter()
        for (lat, lon), num in layers[zoom + 1].items():
            merged[lat // 2, lon // 2] += num
        assert merged == layers[zoom]
    assert sum(layers[18].values()) == 500 and len(layers[10]) > 2


def test_route_sketch_stays_within_its_error_across_restart_and_replay(spark, tmp_path):
    rng = random.Random(6)
    trips = [(40.0 + min(int(rng.expovariate(0.05)), 400) * 0.01 + 0.005, -74.0, 40.0, -74.0) for _ in range(6000)]
    table = spark.createDataFrame(trips, "pickup_latitude double, pickup_longitude double, dropoff_latitude double, dropoff_longitude double")
    batches = table.randomSplit([1.0, 1.0, 1.0], seed=1)
    states = str(tmp_path / "states")
    for number in (0, 1, 1, 2):
        jobs.update_route_sketch(batches[number], number, states, tracked=200)
    top = jobs.top_routes_of_sketch(spark, states).collect()
    true = Counter(round((lat - 0.005) * 100) for lat, *_ in trips)
    allowed = 3.5 / 200 * len(trips)
    assert [r["rank"] for r in top] == list(range(1, 11))
    assert all(abs(r.est - true[r.from_cell_lat]) <= allowed for r in top)
    tenth = sorted(true.values())[-10]
    assert {c for c, n in true.items() if n > tenth + 2 * allowed} <= {r.from_cell_lat for r in top}


def test_nearest_centres_equal_brute_force_anywhere(spark):
    rng = np.random.default_rng(7)
    centers = [tuple(map(float, c)) for c in rng.normal([40.7, -74], 0.05, (60, 2)).round(2)]
    points = np.concatenate([rng.normal([40.7, -74], 0.1, (3000, 2)).round(3), [[0, 0], [90, 180], centers[5]]])
    rows = [tuple(map(float, p)) for p in points]
    table = spark.createDataFrame([*rows, (None, 1.0), (float("nan"), 1.0)], "pickup_latitude double, pickup_longitude double")
    found = [r.zone for r in Z.assign_zones(table, centers).collect()]
    grid = np.array(centers)
    assert found == [*((points[:, None] - grid) ** 2).sum(axis=2).argmin(axis=1).tolist(), None, None]
    assert {r.zone for r in Z.assign_zones(table, []).collect()} == {None}


def test_sweeps_read_each_distinct_point_once(spark):
    points = spark.createDataFrame([(40.7, -74.0)] * 90 + [(40.8, -73.9)] * 5 + [(40.6, -73.8)] * 5, "pickup_latitude double, pickup_longitude double")
    features = Z.point_features(points)
    assert {r.weight for r in Z.weighted_points(features).collect()} == {90.0, 5.0}
    costs = Z.fitted_costs(Z.weighted_points(features), {1: np.array([[40.7, -73.9]])})
    assert costs == {1: pytest.approx(90 * 0.01 + 5 * 0.01 + 5 * 0.02)}
    assert Z.sweep_k({"pickup": features}, [3]) == [("pickup", 3, pytest.approx(0))]
    assert Z.sweep_k({"pickup": features.limit(0)}, [2, 3]) == [("pickup", 2, 0.0), ("pickup", 3, 0.0)]


def test_sweeps_fit_all_k_in_the_same_passes(spark):
    rng = np.random.default_rng(5)
    points = spark.createDataFrame(rng.normal([40.7, -74], 0.1, (400, 2)).tolist(), "pickup_latitude double, pickup_longitude double")
    tracker = spark.sparkContext.statusTracker()
    before = set(tracker.getJobIdsForGroup(None))
    costs = [sse for _, _, sse in Z.sweep_k({"pickup": Z.point_features(points)}, list(range(2, 62)), max_iter=3)]
    assert costs[0] > costs[20] > costs[-1] > 0
    assert len(set(tracker.getJobIdsForGroup(None)) - before) < 60


def test_every_point_counts_for_its_nearest_centre_of_each_model(spark):
    rng = np.random.default_rng(6)
    rows = np.column_stack([rng.normal(0, 1, (700, 2)).round(1), rng.integers(1, 5, 700)])
    points = spark.createDataFrame(rows.tolist(), "x double, y double, weight double").sort("y")
    centers = {k: rng.normal(0, 1, (k, 2)) for k in (1, 7, 40)}
    centers["twice"] = np.array([[0.5, 0.5], [0.5, 0.5], [-9.0, 0.0]])
    for k, found in Z.nearest_sums(points, centers).items():
        distance = ((rows[:, None, :2] - centers[k]) ** 2).sum(axis=2)
        assert found[:, 3].sum() == pytest.approx(distance.min(axis=1) @ rows[:, 2])
        assert found[:, 0].sum() == pytest.approx(rows[:, 2].sum())
        if k != "twice":
            assert found[:, 0] == pytest.approx(np.bincount(distance.argmin(axis=1), rows[:, 2], len(centers[k])))


def test_fits_keep_bounded_parts_in_memory(spark, monkeypatch):
    sizes = []
    fit = Z.KMeans.fit
    monkeypatch.setattr(Z.KMeans, "fit", lambda self, df: sizes.extend(df.rdd.glom().map(len).collect()) or fit(self, df))
    monkeypatch.setattr(Z, "POINTS_PER_TASK", 20)
    points = spark.range(2000).selectExpr("40 + id % 50 / 100 AS pickup_latitude", "-74 + id % 7 / 100 AS pickup_longitude")
    Z.fit_zones(Z.point_features(points.coalesce(1)), k=3)
    assert sum(sizes) == 2000
    assert max(sizes) <= 25


def test_bounded_parts_keep_every_core_busy(spark):
    cores = spark.sparkContext.defaultParallelism
    rows = spark.range(100 * cores + 1).coalesce(1)
    dealt = bounded_parts(rows, 50, ["id"])
    assert dealt.rdd.getNumPartitions() == 3 * cores
    assert dealt.count() == 100 * cores + 1


def test_refitting_equal_zones_keeps_later_stages(spark, sf001):
    zones.train_pickup_zones(spark, sf001)
    stored = zones.zone_hours(spark, sf001).inputFiles()
    zones.train_pickup_zones(spark, sf001)
    assert sorted(zones.zone_hours(spark, sf001).inputFiles()) == sorted(stored)
