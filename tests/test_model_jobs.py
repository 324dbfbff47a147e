"""Jobs whose output depends on a fitted model or a sketch, checked by brute force and by their laws."""

import json
import math
import subprocess
import sys
import textwrap

import numpy as np
import pytest
from pyspark.sql import functions as F

from tripflow.functions.geo import NYC_BOX
from tripflow.operators import services as SV
from tripflow.plans import common, demand, services, trip_weather, zones


@pytest.fixture(scope="module")
def fitted(spark, sf001):
    centers = zones.train_pickup_zones(spark, sf001).orderBy("zone").collect()
    tw = common.trip_weather(spark, sf001).toPandas()
    return centers, tw


def brute_zone(points: np.ndarray, centers: np.ndarray) -> np.ndarray:
    d = ((points[:, None, :] - centers[None, :, :]) ** 2).sum(axis=2)
    return d.argmin(axis=1), d.min(axis=1)


def test_zone_model_laws(fitted):
    centers, tw = fitted
    pts = tw[["pickup_latitude", "pickup_longitude"]].to_numpy()
    distinct = len({tuple(p) for p in pts})
    assert len(centers) == min(150, distinct)
    assert [c.zone for c in centers] == list(range(len(centers)))
    for c in centers:
        assert NYC_BOX.lat_min < c.latitude < NYC_BOX.lat_max and NYC_BOX.lon_min < c.longitude < NYC_BOX.lon_max
    c = np.array([(r.latitude, r.longitude) for r in centers])
    _, d = brute_zone(pts, c)
    rng = np.random.default_rng(0)
    random_sse = np.mean([brute_zone(pts, pts[rng.choice(len(pts), len(c), replace=False)])[1].sum() for _ in range(5)])
    assert d.sum() < random_sse


def test_zone_jobs_agree_with_brute_force(spark, sf001, fitted):
    centers, tw = fitted
    c = np.array([(r.latitude, r.longitude) for r in centers])
    z, d = brute_zone(tw[["pickup_latitude", "pickup_longitude"]].to_numpy(), c)
    counts = {r.zone: r.num for r in zones.zone_pickup_counts(spark, sf001).collect()}
    assert counts == {int(k): int(v) for k, v in zip(*np.unique(z, return_counts=True))}
    sse = zones.zone_sse(spark, sf001).first()
    assert sse.points == len(tw) and math.isclose(sse.sse, float(d.sum()), rel_tol=1e-9)
    heat = zones.zone_heat_points(spark, sf001).collect()
    assert sum(r.num for r in heat) == len(tw) and len({r.zone for r in heat}) == len(heat)
    cells = zones.weighted_zone_cells(spark, sf001).collect()
    assert sum(r.num for r in cells) == len(tw) and sum(r.zones for r in cells) == len(heat)
    peaks = {r.zone: (r.hour, r.num) for r in zones.zone_peak_hours(spark, sf001).collect()}
    tw = tw.assign(zone=z)
    for zone, g in tw.groupby("zone"):
        per_hour = g.groupby("hour").size()
        best = per_hour.max()
        assert peaks[zone] == (int(per_hour[per_hour == best].index.min()), int(best))


def test_demand_jobs_laws(spark, sf001, fitted):
    _, tw = fitted
    table = demand.hourly_zone_demand(spark, sf001)
    assert table.agg(F.sum("num")).first()[0] == len(tw)
    assert table.groupBy("year", "month", "day", "hour", "zone").count().filter("count > 1").count() == 0
    bands = demand.demand_band_counts(spark, sf001).collect()
    assert sum(r.rows for r in bands) == table.count() and sum(r.trips for r in bands) == len(tw)
    fit = demand.train_demand_forest(spark, sf001).first()
    assert fit.train_rows + fit.test_rows == table.count() and fit.rmse >= 0
    imp = demand.demand_feature_importances(spark, sf001).collect()
    assert [r.feature for r in imp] == ["hour", "temp", "weather_index", "dayofweek", "zone"]
    assert all(0 <= r.importance <= 1 for r in imp) and abs(sum(r.importance for r in imp) - 1) < 1e-9
    by_band = demand.forest_error_by_band(spark, sf001).collect()
    assert sum(r.rows for r in by_band) == fit.test_rows
    overall = math.sqrt(sum(r.rows * r.rmse**2 for r in by_band) / fit.test_rows)
    assert math.isclose(overall, fit.rmse, rel_tol=1e-9)
    preds = demand.predict_hourly_demand(spark, sf001)
    lo, hi = table.agg(F.min("num"), F.max("num")).first()
    p = preds.agg(F.min("prediction"), F.max("prediction"), F.count(F.lit(1))).first()
    assert lo - 1e-9 <= p[0] and p[1] <= hi + 1e-9 and p[2] == table.count()


def test_service_zone_counts_cover_every_service_trip(spark, sf001):
    trips = services.service_trips(spark, sf001)
    per_service = {r.service: r["count"] for r in trips.groupBy("service").count().collect()}
    got = {}
    for r in services.service_zone_counts(spark, sf001).collect():
        got[r.service] = got.get(r.service, 0) + r.num
    assert got == per_service
    shares = {}
    for r in services.service_zone_share(spark, sf001).collect():
        shares[r.zone] = shares.get(r.zone, 0.0) + r.share
    assert all(abs(v - 1.0) < 1e-12 for v in shares.values())


def test_approx_top_routes_within_bounds(spark, sf01):
    trips = services.bike_trips(spark, sf01)
    n = trips.count()
    exact = {tuple(r[:4]): r.num for r in SV.route_counts(trips).collect()}
    tenth = sorted(exact.values(), reverse=True)[min(9, len(exact) - 1)]
    approx = services.approx_top_routes(spark, sf01).collect()
    assert len(approx) == min(10, len(exact)) and [r.rank for r in approx] == list(range(1, len(approx) + 1))
    for r in approx:
        assert abs(r.est - exact[tuple(r[:4])]) <= 0.001 * n
    listed = {tuple(r[:4]) for r in approx}
    assert all(route in listed for route, num in exact.items() if num > tenth + 0.002 * n)


def test_approx_temperature_quantiles_within_rank_error(spark, sf01):
    temps = np.sort(common.trip_weather(spark, sf01).select("temp").toPandas()["temp"].to_numpy())
    n = len(temps)
    got = trip_weather.approx_temperature_quantiles(spark, sf01).orderBy("q").collect()
    assert [r.q for r in got] == [0.1, 0.5, 0.9]
    assert [r.temp for r in got] == sorted(r.temp for r in got)
    for r in got:
        lo, hi = np.searchsorted(temps, r.temp, "left"), np.searchsorted(temps, r.temp, "right")
        assert lo - 0.01 * n <= r.q * n <= hi + 0.01 * n


def test_k80_model_is_saved_apart(spark, sf001):
    k80 = zones.train_pickup_zones_k80(spark, sf001).collect()
    assert 0 < len(k80) <= 80
    assert zones.saved_zone_model(spark, sf001, 80) != zones.saved_zone_model(spark, sf001, 150)


def test_saved_zone_model_reloads_in_a_new_session(spark, sf001, fitted):
    centers, _ = fitted
    path = zones.saved_zone_model(spark, sf001)
    script = textwrap.dedent(
        f"""
        import json
        from pyspark.sql import SparkSession
        from pyspark.ml.clustering import KMeansModel
        spark = SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").getOrCreate()
        model = KMeansModel.load({path!r})
        print(json.dumps([[float(v) for v in c] for c in model.clusterCenters()]))
        spark.stop()
        """
    )
    out = subprocess.run([sys.executable, "-c", script], capture_output=True, text=True, timeout=300, check=True)
    reloaded = json.loads(out.stdout.strip().splitlines()[-1])
    assert reloaded == [[c.latitude, c.longitude] for c in centers]


def _total_ss(points):
    return float(((points - points.mean(axis=0)) ** 2).sum())


def test_sse_sweeps_obey_their_laws(spark, sf001):
    from tripflow.plans import ingest

    trips = ingest.ingest_typed_2016_trips(spark, sf001).toPandas()
    bounds = {
        "pickup": _total_ss(trips[["pickup_latitude", "pickup_longitude"]].to_numpy()),
        "dropoff": _total_ss(trips[["dropoff_latitude", "dropoff_longitude"]].to_numpy()),
    }
    rows = zones.sse_k_sweep(spark, sf001).collect()
    assert sorted((r.end, r.k) for r in rows) == sorted((e, k) for e in bounds for k in range(3, 301))
    assert all(0 <= r.sse <= bounds[r.end] * (1 + 1e-9) for r in rows)
    legacy_pts = ingest.legacy_sweep_points(spark, sf001).toPandas().to_numpy()
    legacy = zones.legacy_pickup_k_sweep(spark, sf001).collect()
    assert sorted(r.k for r in legacy) == list(range(2, 101))
    assert all(0 <= r.sse <= _total_ss(legacy_pts) * (1 + 1e-9) for r in legacy)
