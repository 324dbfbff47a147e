"""Weather spells, shared taxis, yearly shifts and the backtest on rows made up for these tests."""

import datetime as dt
import random
from functools import cache

import pytest

from tripflow.operators.pooling import poolable_trips
from tripflow.operators.reports import yearly_shift
from tripflow.operators.trips import TRIP_SCHEMA
from tripflow.operators.weather_spells import spell_impact
from tripflow.plans import demand as plans

MIDNIGHT = dt.datetime(2015, 3, 2)


def trip(seconds, lat=40.755, dropoff=None):
    time = None if seconds is None else MIDNIGHT + dt.timedelta(seconds=seconds)
    return (time, dropoff, lat, -73.985, 40.705, -74.005)


def most_pairs(times):
    """The greatest matching by trying every partner of the first trip."""

    @cache
    def best(left):
        if len(left) < 2:
            return 0
        first, rest = left[0], left[1:]
        paired = [1 + best(rest[:i] + rest[i + 1 :]) for i, t in enumerate(rest) if t - first <= 300]
        return max([best(rest), *paired])

    return best(tuple(sorted(times)))


def test_pairs_equal_the_greatest_matching(spark):
    rng = random.Random(3)
    rows, want = [], {}
    for cell in range(25):
        times = rng.sample(range(-1500, 1500), rng.randint(1, 11))  # around midnight
        lat = 40.505 + cell / 100
        rows += [trip(t, lat) for t in times] * rng.randint(1, 3)
        want[int(lat * 100)] = (len(times), most_pairs(times))
    rows.append(trip(None))
    got = {r.from_cell_lat: (r.trips, r.pairs) for r in poolable_trips(spark.createDataFrame(rows, TRIP_SCHEMA)).collect()}
    assert got == want


def test_pairs_at_the_edge_of_the_gap_and_at_one_time(spark):
    def pairs(*trips):
        return [(r.trips, r.pairs) for r in poolable_trips(spark.createDataFrame(list(trips), TRIP_SCHEMA)).collect()]

    assert pairs(trip(0), trip(300)) == [(2, 1)]
    assert pairs(trip(0), trip(301)) == [(2, 0)]
    assert pairs(trip(0), trip(0)) == [(1, 0)]
    assert pairs(trip(0), trip(0, dropoff=MIDNIGHT)) == [(2, 1)]
    assert pairs(trip(None)) == []


def test_spells_break_at_gaps_and_other_classes(spark):
    week = dt.timedelta(days=7)
    classes = {0: "rain", 1: "rain", 2: "snow", 3: "rain", 5: "rain"}  # hour 4 has no weather
    hourly = [(MIDNIGHT + dt.timedelta(hours=h), w) for h, w in classes.items()]
    # Normal hours a week and two weeks later; hour 5 has none.
    hourly += [(MIDNIGHT + n * week + dt.timedelta(hours=h), "normal") for n in (1, 2) for h in range(4)]
    pickups = [(MIDNIGHT, 3), (MIDNIGHT, 1), (MIDNIGHT + week, 4), (MIDNIGHT + week + dt.timedelta(hours=1), 6)]
    got = spell_impact(
        spark.createDataFrame(hourly, "time timestamp_ntz, weather string"),
        spark.createDataFrame(pickups, "hour_start timestamp_ntz, num bigint"),
    )
    rows = [(r.first_hour.hour, *r[1:]) for r in got.orderBy("first_hour").collect()]
    assert rows == [
        (0, "rain", 2, 4, 5.0, 0.8),
        (2, "snow", 1, 0, 0.0, None),
        (3, "rain", 1, 0, 0.0, None),
        (5, "rain", 1, 0, None, None),
    ]


def test_shift_lists_cells_that_lost_all_trips_and_skips_empty_years(spark):
    points = [(2013, 40.755), (2013, 40.705), (2014, 40.755), (2016, 40.755), (None, 40.755)]
    rows = [(y and dt.datetime(y, 12, 31, 23, 59), lat, -73.985) for y, lat in points]
    trips = spark.createDataFrame(rows, "pickup_time timestamp_ntz, pickup_latitude double, pickup_longitude double")
    got = {(r.year, r.cell_lat): (r.trips, r.share, r.change) for r in yearly_shift(trips).collect()}
    assert got == {
        (2013, 4075): (1, 0.5, None),
        (2013, 4070): (1, 0.5, None),
        (2014, 4075): (1, 1.0, 0.5),
        (2014, 4070): (0, 0.0, -0.5),
        (2016, 4075): (1, 1.0, None),
    }


def test_backtest_learns_nothing_from_the_tested_year(spark, monkeypatch):
    monkeypatch.setitem(plans.FOREST, "num_trees", 5)
    columns = "year int, month int, day int, hour int, zone int, num bigint, temp double, weather_index double, dayofweek int"
    past = [(2014, 1, d, h, z, 10 * z + h, float(d), 0.0, d % 7) for d in range(1, 15) for h in (8, 9) for z in (1, 2)]
    # A zone, a temperature and a weather class that the earlier year lacks.
    tested = [(2015, 2, 1, 8, 1, 1000, 5.0, 0.0, 1), (2015, 2, 1, 8, 7, 3000, 50.0, 2.0, 1)]
    table = spark.createDataFrame(past + tested, columns)
    monkeypatch.setattr(plans, "demand_table", lambda *_: table)
    [row] = plans.backtest_next_year_demand(spark, "unused").collect()
    assert (row.month, row.demand_rows, row.trips) == (2, 2, 4000)
    assert 18 <= row.predicted / 2 <= 29
    overall = sum(r[5] for r in past) / len(past)
    assert row.usual_rmse == pytest.approx((((1000 - 18) ** 2 + (3000 - overall) ** 2) / 2) ** 0.5)
    assert row.rmse >= abs(row.predicted - row.trips) / 2
    assert plans.backtest_next_year_demand(spark, "unused", year=2014).collect() == []
