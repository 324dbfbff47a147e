"""Model tests: planted zones are recovered, saved models reload, the forest learns a planted signal."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tripflow.operators import demand as D
from tripflow.operators import zones as Z

PLANTED = [(40.60, -74.10), (40.64, -73.98), (40.68, -73.86), (40.72, -74.04), (40.76, -73.92), (40.80, -73.80)]


@pytest.fixture(scope="module")
def planted_points(spark):
    rng = np.random.default_rng(7)
    rows = [(float(a + rng.normal(0, 0.002)), float(b + rng.normal(0, 0.002))) for a, b in PLANTED for _ in range(300)]
    return spark.createDataFrame(rows, "pickup_latitude double, pickup_longitude double")


def test_kmeans_recovers_planted_centres(planted_points):
    model = Z.fit_zones(Z.point_features(planted_points), k=6, max_iter=10, seed=42)
    got = sorted((round(a, 2), round(b, 2)) for a, b in Z.model_centers(model))
    assert got == sorted(PLANTED)


def test_zone_fit_reads_its_points_four_times_at_most(spark, planted_points):
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    points = planted_points.mapInArrow(counted, planted_points.schema)
    Z.fit_zones(Z.point_features(points), k=6, max_iter=10, seed=42)
    # To size its parts, twice to fit, and to sum up the fitted zones.
    assert read.value <= 4 * planted_points.count()


def test_zone_fit_works_its_points_out_only_to_count_and_to_keep_them(spark, planted_points):
    worked_out = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            worked_out.add(batch.num_rows)
            yield batch

    points = planted_points.mapInArrow(counted, planted_points.schema)
    Z.fit_zones(Z.point_features(points), k=6, max_iter=10, seed=42)
    assert worked_out.value <= 2 * planted_points.count()


def test_saved_model_reloads_with_same_centres_and_zones(spark, planted_points, tmp_path):
    model = Z.fit_zones(Z.point_features(planted_points), k=6, max_iter=10, seed=42)
    path = str(tmp_path / "zones")
    Z.save_zones(model, path)
    again = Z.load_zones(path)
    assert Z.model_centers(again) == Z.model_centers(model)
    a = Z.assign_zones(planted_points, Z.model_centers(model)).select("zone").collect()
    b = Z.assign_zones(planted_points, Z.model_centers(again)).select("zone").collect()
    assert a == b


def test_assignment_agrees_with_brute_force_and_mllib(spark, planted_points):
    model = Z.fit_zones(Z.point_features(planted_points), k=6, max_iter=10, seed=42)
    centers = Z.model_centers(model)
    ours = [r.zone for r in Z.assign_zones(planted_points, centers).collect()]
    pts = [(r.pickup_latitude, r.pickup_longitude) for r in planted_points.collect()]
    brute = [min(range(6), key=lambda i: ((p[0] - centers[i][0]) ** 2 + (p[1] - centers[i][1]) ** 2, i)) for p in pts]
    mllib = [int(r.prediction) for r in model.transform(Z.point_features(planted_points)).collect()]
    assert ours == brute == mllib


def test_sweep_laws(planted_points):
    pts = Z.point_features(planted_points)
    rows = Z.sweep_k({"pickup": pts}, [2, 3, 6], max_iter=10, seed=42, parallelism=3)
    mean = planted_points.agg(F.avg("pickup_latitude").alias("a"), F.avg("pickup_longitude").alias("b")).first()
    total = planted_points.select(
        F.sum((F.col("pickup_latitude") - mean.a) ** 2 + (F.col("pickup_longitude") - mean.b) ** 2)
    ).first()[0]
    assert [k for _, k, _ in rows] == [2, 3, 6]
    assert all(0 <= sse <= total for _, _, sse in rows)
    assert rows[-1][2] < rows[0][2]


@pytest.fixture(scope="module")
def planted_demand(spark):
    rng = np.random.default_rng(11)
    rows = []
    for day in range(1, 29):
        for hour in range(24):
            for zone in range(6):
                num = 20 + (80 if 17 <= hour <= 19 else 0) + int(rng.integers(0, 3))
                rows.append((2015, 2, day, hour, float(rng.integers(0, 4)), float(rng.normal(5, 3)), zone, day % 7, num))
    schema = "year int, month int, day int, hour int, weather_index double, temp double, zone int, dayofweek int, num bigint"
    return spark.createDataFrame(rows, schema)


def test_forest_beats_mean_and_finds_hour(planted_demand):
    forest = D.fit_demand_forest(planted_demand, num_trees=20, seed=42)
    rmse = D.rmse(D.predict_demand(forest.model, forest.test)).first().rmse
    mean = forest.train.agg(F.avg("num")).first()[0]
    base = forest.test.agg(F.sqrt(F.avg((F.col("num") - mean) ** 2))).first()[0]
    assert rmse < base / 3
    imp = dict(D.feature_importances(forest.model))
    assert abs(sum(imp.values()) - 1.0) < 1e-9 and max(imp, key=imp.get) == "hour"
    assert forest.train.count() + forest.test.count() == planted_demand.count()


def test_split_is_stable_and_near_seventy_thirty(planted_demand):
    train, test = D.keyed_split(planted_demand, ["year", "month", "day", "hour", "zone"], 0.7, 42)
    again, _ = D.keyed_split(planted_demand.repartition(5), ["year", "month", "day", "hour", "zone"], 0.7, 42)
    assert sorted(train.collect()) == sorted(again.collect())
    share = test.count() / planted_demand.count()
    assert 0.25 < share < 0.35


@pytest.mark.parametrize("zones", [6, 80, 150])
def test_forest_trains_with_many_zone_values(spark, zones):
    rows = [(2015, 1, 1 + i % 28, i % 24, 0.0, float(i % 41), i % zones, i % 7, 1 + i % 5) for i in range(3000)]
    schema = "year int, month int, day int, hour int, weather_index double, temp double, zone int, dayofweek int, num bigint"
    forest = D.fit_demand_forest(spark.createDataFrame(rows, schema), num_trees=3, seed=1)
    zone_slot = D.FEATURES.index("zone")
    assert (zone_slot in forest.categorical) == (zones <= 100)
    assert forest.max_bins >= max([32, *forest.categorical.values()])
