"""Count reports, peak hours and map cells.

Every report is a ``groupBy(...).count()``: Spark aggregates each partition
first and shuffles only partial counts, so a hot key (one airport pickup
point, one weather class) never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripflow.functions.geo import grid_cell
from tripflow.operators.joins import attach_hour_weather


def counts_by(df: DataFrame, *keys: str, name: str = "num") -> DataFrame:
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def counts_by_month(trip_weather: DataFrame) -> DataFrame:
    return counts_by(trip_weather, "month")


def counts_by_temp(trip_weather: DataFrame) -> DataFrame:
    return counts_by(trip_weather, "temp")


def counts_by_conditions(trip_weather: DataFrame) -> DataFrame:
    return counts_by(trip_weather, "weather", "hour", "dayofweek")


def counts_by_weather(trip_weather: DataFrame) -> DataFrame:
    return counts_by(trip_weather, "weather")


def counts_by_hour(trip_weather: DataFrame) -> DataFrame:
    return counts_by(trip_weather, "hour")


def peak_hours(df: DataFrame, by: tuple[str, ...] = (), hour_col: str = "hour", count_name: str = "num") -> DataFrame:
    """The busiest hour per group of ``by``; ties go to the earlier hour.

    Counts per (group, hour) first, then keeps the largest
    ``(count, -hour)`` per group with a plain ``max`` aggregate, so no
    window sort is needed and at most 24 rows per group are compared.
    """
    per_hour = df.groupBy(*by, F.col(hour_col).alias("_hour")).agg(F.count(F.lit(1)).alias("_n"))
    return peak_of_counts(per_hour, by, "_hour", "_n", hour_col, count_name)


def peak_of_counts(
    counts: DataFrame,
    by: tuple[str, ...],
    hour_col: str,
    num_col: str,
    hour_name: str = "hour",
    count_name: str = "num",
) -> DataFrame:
    """Row of largest ``num_col`` per group of an existing count table, earlier hour on ties."""
    best = counts.filter(F.col(hour_col).isNotNull()).groupBy(*by).agg(
        F.max(F.struct(F.col(num_col).alias("n"), (-F.col(hour_col)).alias("neg_hour"))).alias("best")
    ).filter(F.col("best").isNotNull())
    return best.select(
        *by,
        (-F.col("best.neg_hour")).cast("int").alias(hour_name),
        F.col("best.n").cast("bigint").alias(count_name),
    )


def grid_density(
    df: DataFrame, lat: str, lon: str, by: tuple[str, ...] = (), cell_deg: float = 0.01
) -> DataFrame:
    """Points merged into square map cells: count and mean position per non-empty cell."""
    return df.groupBy(
        *by, grid_cell(lat, cell_deg).alias("cell_lat"), grid_cell(lon, cell_deg).alias("cell_lon")
    ).agg(
        F.count(F.lit(1)).alias("num"),
        F.avg(lat).alias("latitude"),
        F.avg(lon).alias("longitude"),
    )


def yearly_shift(trips: DataFrame, lat: str = "pickup_latitude", lon: str = "pickup_longitude") -> DataFrame:
    """Each map cell's share of a year's pickups, and how it changed since the calendar year before.

    One row per year with trips and cell with trips in that year or the one
    before.  ``change`` is NULL if the year before has no trips at all.  Every
    count is listed under its own year and the next, so no join is needed; the
    windows run over one row per cell.
    """
    timed = trips.where(F.col("pickup_time").isNotNull())
    cells = timed.groupBy(F.year("pickup_time").alias("year"), grid_cell(lat).alias("cell_lat"), grid_cell(lon).alias("cell_lon"))
    counts = cells.agg(F.count(F.lit(1)).alias("n"))
    none = F.lit(0).cast("bigint")
    own = F.struct(F.col("year"), F.col("n").alias("trips"), none.alias("before"))
    following = F.struct((F.col("year") + 1).alias("year"), none.alias("trips"), F.col("n").alias("before"))
    listed = counts.select("cell_lat", "cell_lon", F.inline(F.array(own, following)))
    both = listed.groupBy("year", "cell_lat", "cell_lon").agg(F.sum("trips").alias("trips"), F.sum("before").alias("before"))
    year = Window.partitionBy("year")
    totals = both.select("*", F.sum("trips").over(year).alias("total"), F.sum("before").over(year).alias("total_before"))
    share = F.col("trips") / F.col("total")
    change = share - F.try_divide(F.col("before").cast("double"), F.col("total_before").cast("double"))
    return totals.where("total > 0").select(
        "year", "cell_lat", "cell_lon", "trips", share.alias("share"), change.alias("change")
    )


def weighted_cells(points: DataFrame, weight: str = "num", cell_deg: float = 0.01) -> DataFrame:
    """Weighted points (zone centres with pickup counts) merged into map cells."""
    w = F.col(weight)
    return points.groupBy(
        grid_cell("latitude", cell_deg).alias("cell_lat"), grid_cell("longitude", cell_deg).alias("cell_lon")
    ).agg(
        F.count(F.lit(1)).alias("zones"),
        F.sum(w).cast("bigint").alias("num"),
        (F.sum(w * F.col("latitude")) / F.sum(w)).alias("latitude"),
        (F.sum(w * F.col("longitude")) / F.sum(w)).alias("longitude"),
    )


def conditions_from_hours(hours: DataFrame, hourly: DataFrame) -> DataFrame:
    """Counts per weather class, hour and weekday from pickups per clock hour (``hour_start``, ``num``) and the weather."""
    timed = hours.withColumnRenamed("hour_start", "pickup_time")
    joined = attach_hour_weather(timed, hourly, ["weather", "dayofweek"], broadcast_limit=None)
    by = joined.groupBy("weather", F.hour("pickup_time").alias("hour"), "dayofweek")
    return by.agg(F.sum("num").alias("num"))


def report_totals(reports: dict[str, DataFrame], trip_weather_rows: int) -> DataFrame:
    """Sum of ``num`` of each report next to the trip-weather row count."""
    parts = [
        df.agg(F.coalesce(F.sum("num"), F.lit(0)).cast("bigint").alias("total")).select(
            F.lit(name).alias("report"), "total"
        )
        for name, df in reports.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    n = F.lit(trip_weather_rows).cast("bigint")
    return out.select("report", "total", n.alias("trip_weather_rows"), (F.col("total") == n).alias("agree"))


def weather_lift(
    zoned: DataFrame, hourly: DataFrame, by: str = "zone", baseline: str = "normal", trips: Column | None = None
) -> DataFrame:
    """Per group and weather class: trips per hour of that class, and its ratio to the baseline class.

    Hours come from the hourly weather table (all hours of a class count,
    with or without trips); there are at most four classes, so the hour
    counts are broadcast.  The ratio compares each group with itself, and
    is NULL where the group has no trips in baseline hours.  ``trips`` is the
    aggregate that counts them, by default one per row.
    """
    hours = F.broadcast(hourly.groupBy("weather").agg(F.count(F.lit(1)).alias("hours")))
    counted = F.count(F.lit(1)) if trips is None else trips
    per_class = zoned.groupBy(by, "weather").agg(counted.alias("trips"))
    rated = per_class.join(hours, "weather", "inner").withColumn("trips_per_hour", F.col("trips") / F.col("hours"))
    base = F.max(F.when(F.col("weather") == baseline, F.col("trips_per_hour"))).over(Window.partitionBy(by))
    lift = F.try_divide(F.col("trips_per_hour"), base).alias("lift")
    return rated.select(by, "weather", "hours", "trips", "trips_per_hour", lift)
