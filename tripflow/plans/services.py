"""Service jobs: bike-share and ride-hail trips beside taxis, routes and stations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripflow.operators import lagged_impact as LI
from tripflow.operators import map_layers as ML
from tripflow.operators import reports as R
from tripflow.operators import service_comparison as SC
from tripflow.operators import services as SV
from tripflow.operators import zones as Z
from tripflow.operators.joins import attach_hour_weather
from tripflow.plans.common import hourly_weather, stored_clean_trips, stored_stage
from tripflow.plans.zones import zone_centers
from tripflow.sources.layouts import YELLOW_TABLES
from tripflow.sources.sinks import write_csv_layers, write_csv_report, write_table
from tripflow.sources.tables import read_table
from tripflow.workspace import output_path

# Services beyond taxi, bike and ride-hail pickups, by landing table.
FURTHER_SERVICES = {
    "ridehail_trips": SV.ServiceMapping(
        service_column="company",
        pickup_time="pickup_datetime",
        dropoff_time="dropoff_datetime",
        pickup_latitude="pickup_lat",
        pickup_longitude="pickup_lon",
        dropoff_latitude="dropoff_lat",
        dropoff_longitude="dropoff_lon",
        us_times=True,
    ),
    "carshare_trips": SV.ServiceMapping(
        service="carshare",
        pickup_time="rental_start",
        dropoff_time="rental_end",
        pickup_latitude="start_lat",
        pickup_longitude="start_lon",
        dropoff_latitude="end_lat",
        dropoff_longitude="end_lon",
    ),
}


def bike_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Bike rides in the common trip layout (lazy)."""
    return SV.bike_to_trips(read_table(spark, folder, "bike_trips"))


def ridehail_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Ride-hail pickups in the common trip layout (lazy)."""
    return SV.ridehail_to_trips(read_table(spark, folder, "ridehail_pickups"))


def service_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Taxi, bike and ride-hail trips in one layout (lazy)."""
    return SV.unify_services(
        SV.taxi_to_service(stored_clean_trips(spark, folder)), bike_trips(spark, folder), ridehail_trips(spark, folder)
    )


def ingest_bike_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Bike rides in the common layout, service 'bike', both stations inside the city box."""
    return bike_trips(spark, folder)


def ingest_ridehail_pickups(spark: SparkSession, folder: str) -> DataFrame:
    """Ride-hail pickups in the common layout, one service per company."""
    return ridehail_trips(spark, folder)


def unify_service_trips(spark: SparkSession, folder: str) -> DataFrame:
    """All service trips, stored once for the present input and returned from the stored table."""
    tables = [*YELLOW_TABLES, "bike_trips", "ridehail_pickups"]
    return stored_stage(spark, folder, "service_trips", tables, lambda: service_trips(spark, folder))


def ingest_mapped_services(
    spark: SparkSession, folder: str, mappings: dict[str, SV.ServiceMapping] = FURTHER_SERVICES
) -> DataFrame:
    """Trips of further services in the common layout, each table by the mapping given for it."""
    return SV.unify_services(*[SV.mapped_to_trips(read_table(spark, folder, t), m) for t, m in mappings.items()])


def whole_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Trips of all services that record both ends (lazy)."""
    taxi = SV.taxi_to_service(stored_clean_trips(spark, folder))
    return SV.unify_services(taxi, bike_trips(spark, folder), ingest_mapped_services(spark, folder))


def service_trip_durations(spark: SparkSession, folder: str) -> DataFrame:
    """How long trips of each service take, by hour of pickup."""
    return SC.durations_by_hour(whole_trips(spark, folder))


def service_route_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Who carries the trips and who is fastest on routes that several services serve."""
    return SC.shared_routes(whole_trips(spark, folder))


def service_monthly_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Service trips per service, calendar year and month of pickup."""
    return SV.monthly_profile(service_trips(spark, folder))


def service_hourly_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Service trips per service and hour of day of pickup."""
    return SV.hourly_profile(service_trips(spark, folder))


def service_weekday_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Service trips per service and weekday of pickup (Monday 0)."""
    return SV.weekday_profile(service_trips(spark, folder))


def service_weather_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Service trips per weather class of the pickup hour."""
    joined = attach_hour_weather(
        service_trips(spark, folder), hourly_weather(spark, folder), ["weather"], broadcast_limit=None
    )
    return joined.groupBy("service", "weather").agg(F.count(F.lit(1)).alias("num"))


def aligned_service_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Daily trips of taxi, uber, lyft and bike side by side."""
    return SV.aligned_daily_counts(service_trips(spark, folder))


def service_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Each other service's size relative to taxis and the correlation of daily counts."""
    return SV.service_impact(SV.aligned_daily_counts(service_trips(spark, folder)))


def service_peak_hours(spark: SparkSession, folder: str) -> DataFrame:
    """The busiest hour of the day per service; ties go to the earlier hour."""
    profile = SV.hourly_profile(service_trips(spark, folder))
    return R.peak_of_counts(profile, ("service",), "hour", "num")


def bike_route_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bike rides per directed origin-destination route, by exact coordinates."""
    return SV.route_counts(bike_trips(spark, folder))


def bike_top_routes(spark: SparkSession, folder: str) -> DataFrame:
    """The ten most frequent bike routes, written as headed CSV for the route map."""
    top = SV.top_routes(SV.route_counts(bike_trips(spark, folder)), 10)
    return write_csv_report(top, output_path(spark, folder, "reports", "bike_top_routes"))


def approx_top_routes(spark: SparkSession, folder: str) -> DataFrame:
    """Ten most frequent bike routes from a bounded-memory sketch."""
    return SV.approx_top_routes(bike_trips(spark, folder), 10)


def bike_station_peak_hours(spark: SparkSession, folder: str) -> DataFrame:
    """The busiest start hour per bike station, with the station's registered name."""
    return SV.station_peak_hours(read_table(spark, folder, "bike_trips"), read_table(spark, folder, "bike_stations"))


def ridehail_pickup_grid_density(spark: SparkSession, folder: str) -> DataFrame:
    """Ride-hail pickups per company merged into 0.01-degree cells."""
    return R.grid_density(ridehail_trips(spark, folder), "pickup_latitude", "pickup_longitude", by=("service",))


def service_zone_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Pickups of every service per taxi pickup zone of the saved zone model."""
    zoned = Z.assign_zones(service_trips(spark, folder), zone_centers(spark, folder))
    return R.counts_by(zoned, "service", "zone")


def service_zone_share(spark: SparkSession, folder: str) -> DataFrame:
    """Each service's share of all pickups in every taxi pickup zone of the saved zone model."""
    counts = service_zone_counts(spark, folder)
    total = F.sum("num").over(Window.partitionBy("zone"))
    return counts.select("service", "zone", "num", (F.col("num") / total).alias("share"))


def bike_rebalancing_moves(spark: SparkSession, folder: str) -> DataFrame:
    """How often bikes were moved, not ridden, from one station to another."""
    return SV.rebalancing_moves(read_table(spark, folder, "bike_trips"))


def lagged_service_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Whether taxi demand follows or precedes unusual demand for other services, by hours of lag."""
    trips = service_trips(spark, folder)
    # A few rows per hour, which the comparison reads several times.
    counts = write_table(LI.hourly_service_counts(trips), output_path(spark, folder, "tables", "service_hours"))
    return LI.lagged_impact(counts)


def map_layers_every_zoom(spark: SparkSession, folder: str) -> DataFrame:
    """Pickups and drop-offs of every service in nested map cells; each layer is written as headed CSV."""
    layers = ML.map_layers(ML.trip_ends(service_trips(spark, folder)))
    return write_csv_layers(layers, output_path(spark, folder, "reports", "map_layers"), ["zoom", "service", "end"])
