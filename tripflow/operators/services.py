"""Bike-share and ride-hail trips next to taxis: common layout, profiles, routes.

All services share the trip layout ``service, pickup_time, dropoff_time`` and
four coordinates, so every comparison is a group-by over the union.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripflow.functions.geo import NYC_BOX, BoundingBox, inside_box
from tripflow.functions.parsing import day_of_week, parse_decimal, parse_iso_second, parse_us_second
from tripflow.operators.joins import bounded_broadcast
from tripflow.operators.trips import TRIP_COLUMNS, filter_bbox

# A docking-station table is a small dimension; up to this many stations it
# is shipped to every executor, beyond it the name lookup shuffles.
STATION_BROADCAST_LIMIT = 1_000_000

SERVICE_COLUMNS = ["service", *TRIP_COLUMNS]
ROUTE = ["pickup_latitude", "pickup_longitude", "dropoff_latitude", "dropoff_longitude"]


def bike_to_trips(raw: DataFrame, box: BoundingBox = NYC_BOX) -> DataFrame:
    """Bike rides with both stations strictly inside ``box``; rides without an end drop out."""
    trips = raw.select(
        F.lit("bike").alias("service"),
        parse_us_second("starttime").alias("pickup_time"),
        parse_us_second("stoptime").alias("dropoff_time"),
        F.col("start_station_latitude").cast("double").alias("pickup_latitude"),
        F.col("start_station_longitude").cast("double").alias("pickup_longitude"),
        F.col("end_station_latitude").cast("double").alias("dropoff_latitude"),
        F.col("end_station_longitude").cast("double").alias("dropoff_longitude"),
    )
    return trips.filter(
        inside_box("pickup_latitude", "pickup_longitude", box)
        & inside_box("dropoff_latitude", "dropoff_longitude", box)
    )


def ridehail_to_trips(raw: DataFrame, box: BoundingBox = NYC_BOX) -> DataFrame:
    """Ride-hail pickups, one service per company (trimmed, lower-cased); no drop-off fields."""
    trips = raw.select(
        F.lower(F.trim(F.col("company"))).alias("service"),
        parse_us_second("pickup_datetime").alias("pickup_time"),
        F.lit(None).cast("timestamp_ntz").alias("dropoff_time"),
        F.col("lat").cast("double").alias("pickup_latitude"),
        F.col("lon").cast("double").alias("pickup_longitude"),
        F.lit(None).cast("double").alias("dropoff_latitude"),
        F.lit(None).cast("double").alias("dropoff_longitude"),
    )
    return trips.filter(inside_box("pickup_latitude", "pickup_longitude", box))


@dataclass(frozen=True)
class ServiceMapping:
    """How one service's table fills the common trip layout.

    The four coordinates and the two times name columns.  ``service`` is a
    fixed name; where ``service_column`` is given, that column names the
    service instead (trimmed, lower-cased).  ``us_times`` says that times
    read 'M/d/yyyy H:mm:ss' and not 'yyyy-MM-dd HH:mm:ss'.
    """

    pickup_time: str
    dropoff_time: str
    pickup_latitude: str
    pickup_longitude: str
    dropoff_latitude: str
    dropoff_longitude: str
    service: str | None = None
    service_column: str | None = None
    us_times: bool = False


def mapped_to_trips(raw: DataFrame, mapping: ServiceMapping, box: BoundingBox = NYC_BOX) -> DataFrame:
    """Trips of any service by its ``mapping``, both ends strictly inside ``box``.

    Text that does not read as a time or a decimal number becomes NULL; a
    NULL coordinate drops the trip, a NULL time does not.  A mapping that
    names a missing column raises ``ValueError``.
    """
    if (mapping.service is None) == (mapping.service_column is None):
        raise ValueError("a mapping needs either service or service_column")
    named = [mapping.service_column, *[getattr(mapping, c) for c in TRIP_COLUMNS]]
    missing = [c for c in named if c is not None and c not in raw.columns]
    if missing:
        raise ValueError(f"the mapping names missing columns: {', '.join(missing)}")
    types = dict(raw.dtypes)
    read_time = parse_us_second if mapping.us_times else parse_iso_second

    def value(target: str) -> Column:
        source = getattr(mapping, target)
        if target.endswith("_time"):
            return read_time(source)
        return parse_decimal(source) if types[source] == "string" else F.col(source).cast("double")

    service = F.lit(mapping.service) if mapping.service else F.lower(F.trim(F.col(mapping.service_column)))
    trips = raw.select(service.alias("service"), *[value(c).alias(c) for c in TRIP_COLUMNS])
    return filter_bbox(trips, box)


def taxi_to_service(trips: DataFrame) -> DataFrame:
    return trips.select(F.lit("taxi").alias("service"), *TRIP_COLUMNS)


def unify_services(*parts: DataFrame) -> DataFrame:
    out = parts[0].select(*SERVICE_COLUMNS)
    for p in parts[1:]:
        out = out.unionByName(p.select(*SERVICE_COLUMNS))
    return out


def _timed(service_trips: DataFrame) -> DataFrame:
    return service_trips.filter(F.col("pickup_time").isNotNull())


def monthly_profile(service_trips: DataFrame) -> DataFrame:
    return _timed(service_trips).groupBy(
        "service", F.year("pickup_time").alias("year"), F.month("pickup_time").alias("month")
    ).agg(F.count(F.lit(1)).alias("num"))


def hourly_profile(service_trips: DataFrame) -> DataFrame:
    return _timed(service_trips).groupBy("service", F.hour("pickup_time").alias("hour")).agg(
        F.count(F.lit(1)).alias("num")
    )


def weekday_profile(service_trips: DataFrame) -> DataFrame:
    return _timed(service_trips).groupBy("service", day_of_week("pickup_time").alias("dayofweek")).agg(
        F.count(F.lit(1)).alias("num")
    )


def aligned_daily_counts(
    service_trips: DataFrame, services: tuple[str, ...] = ("taxi", "uber", "lyft", "bike")
) -> DataFrame:
    """Per pickup day, the trip count of each listed service side by side (0 where none).

    A conditional count per service is a fixed-width pivot: one aggregation,
    partial on the map side, and no join between services.
    """
    timed = _timed(service_trips).filter(F.col("service").isin(*services))
    return timed.groupBy(F.col("pickup_time").cast("date").alias("day")).agg(
        *[F.count(F.when(F.col("service") == s, 1)).alias(s) for s in services]
    )


def service_impact(
    aligned: DataFrame, baseline: str = "taxi", others: tuple[str, ...] = ("uber", "lyft", "bike")
) -> DataFrame:
    """Per other service, over days when it and the baseline both ran: days, trips, share, correlation."""
    stack = ", ".join(f"'{s}', `{s}`" for s in others)
    long = aligned.select(
        F.col(baseline).alias("base"), F.expr(f"stack({len(others)}, {stack}) AS (service, n)")
    )
    both = (F.col("n") > 0) & (F.col("base") > 0)
    n = F.when(both, F.col("n").cast("double"))
    b = F.when(both, F.col("base").cast("double"))
    agg = long.groupBy("service").agg(
        F.count(F.when(both, 1)).alias("days"),
        F.coalesce(F.sum(F.when(both, F.col("n"))), F.lit(0)).cast("bigint").alias("trips"),
        F.sum(F.when(both, F.col("base"))).alias("base_trips"),
        F.covar_samp(n, b).alias("cov"),
        F.stddev_samp(n).alias("sn"),
        F.stddev_samp(b).alias("sb"),
    )
    # Pearson correlation as covariance over the product of deviations; a
    # constant series has deviation 0, and try_divide turns that into NULL
    # where ``corr`` would fail under ANSI mode.
    r = F.try_divide(F.col("cov"), F.col("sn") * F.col("sb"))
    # Every listed service gets a row, even when no day has any trips at all.
    names = aligned.sparkSession.createDataFrame([(s,) for s in others], "service string")
    agg = names.join(agg, "service", "left")
    days = F.coalesce(F.col("days"), F.lit(0)).cast("bigint")
    return agg.select(
        "service",
        days.alias("days"),
        F.coalesce(F.col("trips"), F.lit(0)).cast("bigint").alias("trips"),
        F.when(days > 0, F.col("trips") / (F.col("trips") + F.col("base_trips"))).alias("share"),
        F.when((days >= 2) & (F.col("sn") > 0) & (F.col("sb") > 0), r).alias("taxi_correlation"),
    )


def route_counts(trips: DataFrame) -> DataFrame:
    """Trips per directed origin-destination pair, by exact coordinates."""
    return trips.groupBy(*ROUTE).agg(F.count(F.lit(1)).alias("num"))


def top_routes(counts: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` largest routes, ranked by count then coordinates.

    ``orderBy(...).limit(n)`` plans as a per-partition top-n and a merge of
    those, never a global sort.
    """
    order = [F.desc("num"), *[F.asc(c) for c in ROUTE]]
    top = counts.orderBy(*order).limit(n)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def approx_top_routes(trips: DataFrame, n: int = 10, max_items_tracked: int = 10_000) -> DataFrame:
    """Approximate top ``n`` routes from a mergeable frequent-items sketch.

    ``approx_top_k`` keeps a bounded frequent-items sketch per partition and
    merges them, so memory depends on ``max_items_tracked`` and not on the
    number of routes.  Its count error is about ``3.5 / max_items_tracked``
    of the row count (0.035% at the default).  The sketch takes scalar
    items, so a route travels as the text of its four coordinates, which
    casts back to the same doubles.
    """
    key = F.concat(*[x for c in ROUTE for x in (F.col(c).cast("string"), F.lit("|"))][:-1])
    sketch = trips.select(key.alias("route")).agg(
        F.expr(f"approx_top_k(route, {int(n)}, {int(max_items_tracked)})").alias("top")
    )
    items = sketch.select(F.posexplode("top").alias("pos", "item")).select(
        F.split(F.col("item.item"), "[|]").alias("parts"), F.col("item.count").alias("est"), "pos"
    )
    return items.select(
        *[F.col("parts")[i].cast("double").alias(c) for i, c in enumerate(ROUTE)],
        F.col("est").cast("bigint").alias("est"),
        (F.col("pos") + 1).cast("int").alias("rank"),
    )


def station_peak_hours(raw_bike: DataFrame, stations: DataFrame) -> DataFrame:
    """Busiest start hour per start station (earlier hour on ties), with the registered name."""
    from tripflow.operators.reports import peak_hours

    timed = raw_bike.select("start_station_id", parse_us_second("starttime").alias("t")).filter(
        F.col("t").isNotNull()
    )
    peaks = peak_hours(timed.withColumn("hour", F.hour("t")), by=("start_station_id",), count_name="rides")
    names = bounded_broadcast(
        stations.select(F.col("station_id").alias("start_station_id"), "station_name"), STATION_BROADCAST_LIMIT
    )
    return peaks.join(names, "start_station_id", "left").select("start_station_id", "station_name", "hour", "rides")


def rebalancing_moves(raw_bike: DataFrame) -> DataFrame:
    """Moves of bikes between rides, per pair of stations: the next ride starts elsewhere than the last one ended.

    Each bike's distinct rides stand in order of start, then end, then
    stations, NULL lowest.  A ride without a readable start is left out.  After
    a ride without an end station the bike's place is unknown, so the ride that
    follows shows no move.
    """
    order = [F.asc_nulls_first(c) for c in ("start", "stop", "start_station_id", "end_station_id")]
    times = [parse_us_second("starttime").alias("start"), parse_us_second("stoptime").alias("stop")]
    rides = raw_bike.select("bikeid", *times, "start_station_id", "end_station_id").where("start IS NOT NULL").distinct()
    left_at = F.lag("end_station_id").over(Window.partitionBy("bikeid").orderBy(*order))
    moves = rides.select(left_at.alias("from_station_id"), F.col("start_station_id").alias("to_station_id"))
    moved = moves.where(F.col("from_station_id") != F.col("to_station_id"))
    return moved.groupBy("from_station_id", "to_station_id").agg(F.count(F.lit(1)).alias("moves"))
