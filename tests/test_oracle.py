"""Every deterministic job against its expected-result SQL, run in DuckDB on the same tables.

Runs on the smallest scale and on the table copy with NULLs, repeated rows
and repeated keys.
"""

import pytest

from helpers import assert_same_rows, duck_views
from tripflow.plans import demand, ingest, ingest_sql, services, services_sql, trip_weather, trip_weather_sql, weather, weather_sql
from tripflow.streaming import jobs

CASES = {
    "ingest_yellow_trips": (ingest.ingest_yellow_trips, ingest_sql.INGEST_YELLOW_TRIPS_SQL),
    "taxi_revenue_report": (ingest.taxi_revenue_report, ingest_sql.TAXI_REVENUE_REPORT_SQL),
    "trip_cleaning_audit": (ingest.trip_cleaning_audit, ingest_sql.TRIP_CLEANING_AUDIT_SQL),
    "repeated_trip_rows": (ingest.repeated_trip_rows, ingest_sql.REPEATED_TRIP_ROWS_SQL),
    "land_trip_month_partitions": (ingest.land_trip_month_partitions, ingest_sql.LAND_TRIP_MONTH_PARTITIONS_SQL),
    "shared_trip_table": (jobs.shared_trip_table, ingest_sql.SHARED_TRIP_TABLE_SQL),
    "ingest_typed_2016_trips": (ingest.ingest_typed_2016_trips, ingest_sql.INGEST_TYPED_2016_TRIPS_SQL),
    "weather_code_classes": (weather.weather_code_classes, weather_sql.WEATHER_CODE_CLASSES_SQL),
    "prepare_hourly_weather": (weather.prepare_hourly_weather, weather_sql.PREPARE_HOURLY_WEATHER_SQL),
    "last_valid_hourly_weather": (weather.last_valid_hourly_weather, weather_sql.LAST_VALID_HOURLY_WEATHER_SQL),
    "missing_weather_hours": (weather.missing_weather_hours, weather_sql.MISSING_WEATHER_HOURS_SQL),
    "build_trip_weather": (trip_weather.build_trip_weather, trip_weather_sql.BUILD_TRIP_WEATHER_SQL),
    "unmatched_trip_hours": (trip_weather.unmatched_trip_hours, trip_weather_sql.UNMATCHED_TRIP_HOURS_SQL),
    "monthly_trip_report": (trip_weather.monthly_trip_report, trip_weather_sql.MONTHLY_TRIP_REPORT_SQL),
    "temperature_trip_report": (trip_weather.temperature_trip_report, trip_weather_sql.TEMPERATURE_TRIP_REPORT_SQL),
    "conditions_trip_report": (trip_weather.conditions_trip_report, trip_weather_sql.CONDITIONS_TRIP_REPORT_SQL),
    "weather_class_trip_counts": (trip_weather.weather_class_trip_counts, trip_weather_sql.WEATHER_CLASS_TRIP_COUNTS_SQL),
    "hourly_trip_counts": (trip_weather.hourly_trip_counts, trip_weather_sql.HOURLY_TRIP_COUNTS_SQL),
    "hourly_weather_coverage": (trip_weather.hourly_weather_coverage, trip_weather_sql.HOURLY_WEATHER_COVERAGE_SQL),
    "weather_class_trip_rate": (trip_weather.weather_class_trip_rate, trip_weather_sql.WEATHER_CLASS_TRIP_RATE_SQL),
    "report_totals_agreement": (trip_weather.report_totals_agreement, trip_weather_sql.REPORT_TOTALS_AGREEMENT_SQL),
    "peak_hour_overall": (trip_weather.peak_hour_overall, trip_weather_sql.PEAK_HOUR_OVERALL_SQL),
    "peak_hours_per_weekday": (trip_weather.peak_hours_per_weekday, trip_weather_sql.PEAK_HOURS_PER_WEEKDAY_SQL),
    "peak_hours_per_weather": (trip_weather.peak_hours_per_weather, trip_weather_sql.PEAK_HOURS_PER_WEATHER_SQL),
    "pickup_grid_density": (trip_weather.pickup_grid_density, trip_weather_sql.PICKUP_GRID_DENSITY_SQL),
    "dropoff_grid_density": (trip_weather.dropoff_grid_density, trip_weather_sql.DROPOFF_GRID_DENSITY_SQL),
    "weather_index_mapping": (demand.weather_index_mapping, trip_weather_sql.WEATHER_INDEX_MAPPING_SQL),
    "ingest_bike_trips": (services.ingest_bike_trips, services_sql.INGEST_BIKE_TRIPS_SQL),
    "ingest_ridehail_pickups": (services.ingest_ridehail_pickups, services_sql.INGEST_RIDEHAIL_PICKUPS_SQL),
    "unify_service_trips": (services.unify_service_trips, services_sql.UNIFY_SERVICE_TRIPS_SQL),
    "ingest_mapped_services": (services.ingest_mapped_services, services_sql.INGEST_MAPPED_SERVICES_SQL),
    "service_trip_durations": (services.service_trip_durations, services_sql.SERVICE_TRIP_DURATIONS_SQL),
    "service_route_comparison": (services.service_route_comparison, services_sql.SERVICE_ROUTE_COMPARISON_SQL),
    "service_monthly_profile": (services.service_monthly_profile, services_sql.SERVICE_MONTHLY_PROFILE_SQL),
    "service_hourly_profile": (services.service_hourly_profile, services_sql.SERVICE_HOURLY_PROFILE_SQL),
    "service_weekday_profile": (services.service_weekday_profile, services_sql.SERVICE_WEEKDAY_PROFILE_SQL),
    "service_weather_profile": (services.service_weather_profile, services_sql.SERVICE_WEATHER_PROFILE_SQL),
    "aligned_service_counts": (services.aligned_service_counts, services_sql.ALIGNED_SERVICE_COUNTS_SQL),
    "service_impact": (services.service_impact, services_sql.SERVICE_IMPACT_SQL),
    "service_peak_hours": (services.service_peak_hours, services_sql.SERVICE_PEAK_HOURS_SQL),
    "bike_route_counts": (services.bike_route_counts, services_sql.BIKE_ROUTE_COUNTS_SQL),
    "bike_top_routes": (services.bike_top_routes, services_sql.BIKE_TOP_ROUTES_SQL),
    "bike_station_peak_hours": (services.bike_station_peak_hours, services_sql.BIKE_STATION_PEAK_HOURS_SQL),
    "taxi_speed_by_conditions": (trip_weather.taxi_speed_by_conditions, trip_weather_sql.TAXI_SPEED_BY_CONDITIONS_SQL),
    "weather_spell_impact": (trip_weather.weather_spell_impact, trip_weather_sql.WEATHER_SPELL_IMPACT_SQL),
    "poolable_trips": (trip_weather.poolable_trips, trip_weather_sql.POOLABLE_TRIPS_SQL),
    "bike_rebalancing_moves": (services.bike_rebalancing_moves, services_sql.BIKE_REBALANCING_MOVES_SQL),
    "lagged_service_impact": (services.lagged_service_impact, services_sql.LAGGED_SERVICE_IMPACT_SQL),
    "map_layers_every_zoom": (services.map_layers_every_zoom, services_sql.MAP_LAYERS_EVERY_ZOOM_SQL),
    "ridehail_pickup_grid_density": (
        services.ridehail_pickup_grid_density,
        services_sql.RIDEHAIL_PICKUP_GRID_DENSITY_SQL,
    ),
}


@pytest.fixture(scope="module", params=["sf001", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_expected_sql(spark, folder, name):
    job, sql = CASES[name]
    got = job(spark, folder).toPandas()
    want = duck_views(folder).execute(sql).df()
    assert_same_rows(got, want)


def test_weather_join_in_a_new_york_session_matches_sql(spark, odd):
    from tripflow.operators import reports as R
    from tripflow.operators.joins import unmatched_hours
    from tripflow.operators.weather import missing_weather_hours
    from tripflow.plans import common
    from tripflow.sources.tables import read_table

    con = duck_views(odd)
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        hourly = common.hourly_weather(spark, odd)
        report = R.counts_by_conditions(common.trip_weather(spark, odd)).toPandas()
        lost = unmatched_hours(common.clean_trips(spark, odd), hourly).toPandas()
        gaps = missing_weather_hours(spark, read_table(spark, odd, "weather_reports"), hourly).toPandas()
    finally:
        spark.conf.unset("spark.sql.session.timeZone")
    assert_same_rows(report, con.execute(trip_weather_sql.CONDITIONS_TRIP_REPORT_SQL).df())
    assert_same_rows(lost, con.execute(trip_weather_sql.UNMATCHED_TRIP_HOURS_SQL).df())
    assert_same_rows(gaps, con.execute(weather_sql.MISSING_WEATHER_HOURS_SQL).df())
