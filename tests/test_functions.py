"""Column expressions on small rows built by the tests, odd values included."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from tripflow.functions.geo import NYC_BOX, grid_cell, inside_box
from tripflow.functions.parsing import (
    day_of_week,
    hour_from_key,
    hour_key,
    hour_start,
    parse_decimal,
    parse_iso_minute,
    parse_iso_second,
    parse_us_second,
)
from tripflow.functions.weather import weather_class


def one_col(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {dtype}")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_parse_decimal_accepts_plain_numbers_only(spark):
    values = ["40.75", " -73.9857 ", "12", "+5", ".5", "-74", "4O.75", "12.8s", "12d", "1e3", "", "*", "M", None, "-0s"]
    got = one_col(spark, values, parse_decimal)
    assert got == [40.75, -73.9857, 12.0, 5.0, 0.5, -74.0] + [None] * 9


def test_parse_iso_second_is_exact(spark):
    values = ["2015-01-01 05:06:07", "2015-01-01 5:06:07", "2015-02-30 01:00:00", "junk", "", None, "2015-01-01 05:06"]
    got = one_col(spark, values, parse_iso_second)
    assert got == [dt.datetime(2015, 1, 1, 5, 6, 7)] + [None] * 6


def test_parse_iso_minute(spark):
    got = one_col(spark, ["2013-01-01 23:59", "2013-01-01 23:59:00", "2013-13-01 00:00"], parse_iso_minute)
    assert got == [dt.datetime(2013, 1, 1, 23, 59), None, None]


def test_parse_us_second_leading_zeros_optional(spark):
    values = ["1/2/2015 3:04:05", "01/02/2015 03:04:05", "12/31/2015 23:59:59", "2015-01-02 03:04:05", "2/30/2015 1:00:00"]
    got = one_col(spark, values, parse_us_second)
    assert got == [dt.datetime(2015, 1, 2, 3, 4, 5)] * 2 + [dt.datetime(2015, 12, 31, 23, 59, 59), None, None]


def test_hour_start_ignores_session_time_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = one_col(spark, ["2015-03-08 02:30:00"], lambda c: hour_start(parse_iso_second(c)))
    finally:
        spark.conf.unset("spark.sql.session.timeZone")
    assert got == [dt.datetime(2015, 3, 8, 2, 0)]


def test_hour_keys_are_numbers_that_count_clock_hours(spark):
    # In New York the second of these hours never was.
    values = ["2015-03-08 01:59:59", "2015-03-08 02:00:00", "2015-03-08 02:59:59", "1969-12-31 23:30:00", "1970-01-01 00:30:00", "0001-01-01 00:00:00", None]
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        keys = one_col(spark, values, lambda c: hour_key(parse_iso_second(c)))
        starts = one_col(spark, values, lambda c: hour_from_key(hour_key(parse_iso_second(c))))
    finally:
        spark.conf.unset("spark.sql.session.timeZone")
    assert [keys[1] - keys[0], keys[2] - keys[1], keys[4] - keys[3], keys[5], keys[6]] == [1, 0, 1, 366 * 24, None]
    assert starts == [v and dt.datetime.fromisoformat(v).replace(minute=0, second=0) for v in values]


def test_day_of_week_monday_is_zero(spark):
    got = one_col(spark, ["2024-01-01 00:00:00", "2024-01-07 12:00:00"], lambda c: day_of_week(parse_iso_second(c)))
    assert got == [0, 6]


@pytest.mark.parametrize(
    "code,expected",
    [
        ("-RA BR", "rain"), ("RA SN", "rain"), ("FZDZ", "rain"), ("UP", "rain"),
        ("SN FG", "snow"), ("SG", "snow"), ("IC", "snow"), ("PL", "snow"), ("GR", "snow"), ("GS", "snow"),
        ("BR", "fog"), ("FG", "fog"), ("FU", "fog"), ("SA", "fog"),
        (None, "normal"), ("", "normal"), ("HZ", "normal"), ("ra", "normal"),
        ("-RA:02 BR:1 |RA:61 |RA", "rain"), ("FU:05 |FU:04 |", "fog"),
    ],
)
def test_weather_class(spark, code, expected):
    assert one_col(spark, [code], weather_class) == [expected]


def test_box_is_open_and_null_fails(spark):
    rows = [(40.7, -73.9), (40.915568, -73.9), (40.495992, -73.9), (0.0, -73.9), (None, -73.9), (40.7, -73.699215)]
    df = spark.createDataFrame(rows, "lat double, lon double")
    got = [r[0] for r in df.select(F.coalesce(inside_box("lat", "lon", NYC_BOX), F.lit(False))).collect()]
    assert got == [True, False, False, False, False, False]


def test_grid_cell_is_floor_of_ratio(spark):
    df = spark.createDataFrame([(40.70,), (-73.99,), (0.0,)], "x double")
    got = [r[0] for r in df.select(grid_cell("x")).collect()]
    assert got == [math.floor(40.70 / 0.01), math.floor(-73.99 / 0.01), 0]


DECIMAL_GRAMMAR = r" *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+) *"
ISO_GRAMMAR = r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}"


def test_decimal_mask_accepts_exactly_the_grammar(spark):
    import random
    import re

    rng = random.Random(5)
    alphabet = " 0123456789.+-eEdDfFxN\t"
    values = ["".join(rng.choice(alphabet) for _ in range(rng.randint(0, 7))) for _ in range(3000)]
    values += ["40.75", " -73.9857 ", "5.", ".5", "+.5", "-", ".", "1e5", "12d", "NaN", "Infinity", "1 2", "--1"]
    got = one_col(spark, values, parse_decimal)
    for text, value in zip(values, got):
        want = float(text.strip(" ")) if re.fullmatch(DECIMAL_GRAMMAR, text) else None
        assert value == want, text


def test_iso_mask_accepts_exactly_the_grammar(spark):
    import random
    import re

    rng = random.Random(9)
    base = "2015-03-08 02:30:45"
    values = []
    for _ in range(2000):
        chars = list(base)
        for _ in range(rng.randint(0, 3)):
            i = rng.randrange(len(chars))
            chars[i] = rng.choice("0123456789 -:T.x")
        if rng.random() < 0.2:
            chars = chars[: rng.randint(0, len(chars))]
        values.append("".join(chars))
    got = one_col(spark, values, parse_iso_second)
    for text, value in zip(values, got):
        if not re.fullmatch(ISO_GRAMMAR, text):
            assert value is None, text
        else:
            try:
                want = dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S")
            except ValueError:
                want = None
            assert value == want, text
