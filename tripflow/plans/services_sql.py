"""Expected-result SQL (DuckDB dialect) for the service jobs; see ``trip_weather_sql``."""

from __future__ import annotations

from tripflow.plans.trip_weather_sql import _BOX, _CLEAN_TRIPS_CTE, _dec, _hourly_weather_cte, _ts

# 'M/d/yyyy H:mm:ss', leading zeros optional.
_US = r"'^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{2}:[0-9]{2}$'"


def _us(x: str) -> str:
    return f"(CASE WHEN regexp_matches({x}, {_US}) THEN try_strptime({x}, '%m/%d/%Y %H:%M:%S') END)"


_PICKUP_BOX = """
    pickup_latitude > 40.495992 AND pickup_latitude < 40.915568
    AND pickup_longitude > -74.257159 AND pickup_longitude < -73.699215"""

_SERVICE_CTE = (
    _CLEAN_TRIPS_CTE
    + f""",
bike AS (
    SELECT * FROM (
        SELECT 'bike' AS service, {_us('starttime')} AS pickup_time, {_us('stoptime')} AS dropoff_time,
               start_station_latitude AS pickup_latitude, start_station_longitude AS pickup_longitude,
               end_station_latitude AS dropoff_latitude, end_station_longitude AS dropoff_longitude
        FROM bike_trips)
    WHERE {_BOX}
),
ridehail AS (
    SELECT * FROM (
        SELECT lower(trim(company)) AS service, {_us('pickup_datetime')} AS pickup_time,
               CAST(NULL AS TIMESTAMP) AS dropoff_time,
               lat AS pickup_latitude, lon AS pickup_longitude,
               CAST(NULL AS DOUBLE) AS dropoff_latitude, CAST(NULL AS DOUBLE) AS dropoff_longitude
        FROM ridehail_pickups)
    WHERE {_PICKUP_BOX}
),
service_trips AS (
    SELECT 'taxi' AS service, * FROM clean_trips
    UNION ALL SELECT * FROM bike
    UNION ALL SELECT * FROM ridehail
)"""
)

WITH_SERVICE_TRIPS = "WITH " + _SERVICE_CTE

INGEST_BIKE_TRIPS_SQL = WITH_SERVICE_TRIPS + "\nSELECT * FROM bike"

INGEST_RIDEHAIL_PICKUPS_SQL = WITH_SERVICE_TRIPS + "\nSELECT * FROM ridehail"

UNIFY_SERVICE_TRIPS_SQL = WITH_SERVICE_TRIPS + "\nSELECT * FROM service_trips"

SERVICE_MONTHLY_PROFILE_SQL = (
    WITH_SERVICE_TRIPS
    + """
SELECT service, CAST(year(pickup_time) AS INTEGER) AS year, CAST(month(pickup_time) AS INTEGER) AS month,
       count(*) AS num
FROM service_trips WHERE pickup_time IS NOT NULL GROUP BY ALL"""
)

SERVICE_HOURLY_PROFILE_SQL = (
    WITH_SERVICE_TRIPS
    + """
SELECT service, CAST(hour(pickup_time) AS INTEGER) AS hour, count(*) AS num
FROM service_trips WHERE pickup_time IS NOT NULL GROUP BY ALL"""
)

SERVICE_WEEKDAY_PROFILE_SQL = (
    WITH_SERVICE_TRIPS
    + """
SELECT service, CAST(isodow(pickup_time) - 1 AS INTEGER) AS dayofweek, count(*) AS num
FROM service_trips WHERE pickup_time IS NOT NULL GROUP BY ALL"""
)

SERVICE_WEATHER_PROFILE_SQL = (
    WITH_SERVICE_TRIPS
    + ","
    + _hourly_weather_cte(False)
    + """
SELECT s.service, w.weather, count(*) AS num
FROM service_trips s JOIN hourly_weather w ON date_trunc('hour', s.pickup_time) = w.time
WHERE s.pickup_time IS NOT NULL GROUP BY ALL"""
)

SERVICE_PEAK_HOURS_SQL = (
    WITH_SERVICE_TRIPS
    + """,
c AS (SELECT service, CAST(hour(pickup_time) AS INTEGER) AS hour, count(*) AS num
      FROM service_trips WHERE pickup_time IS NOT NULL GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY service ORDER BY num DESC, hour) AS rn FROM c)
SELECT service, hour, num FROM r WHERE rn = 1"""
)

_ALIGNED = """
aligned AS (
    SELECT CAST(pickup_time AS DATE) AS day,
           count(*) FILTER (WHERE service = 'taxi') AS taxi,
           count(*) FILTER (WHERE service = 'uber') AS uber,
           count(*) FILTER (WHERE service = 'lyft') AS lyft,
           count(*) FILTER (WHERE service = 'bike') AS bike
    FROM service_trips
    WHERE pickup_time IS NOT NULL AND service IN ('taxi', 'uber', 'lyft', 'bike')
    GROUP BY ALL
)"""

ALIGNED_SERVICE_COUNTS_SQL = WITH_SERVICE_TRIPS + "," + _ALIGNED + "\nSELECT * FROM aligned"


def _impact(service: str) -> str:
    return f"""
SELECT '{service}' AS service, count(*) FILTER (WHERE b) AS days,
       coalesce(sum({service}) FILTER (WHERE b), 0)::BIGINT AS trips,
       CASE WHEN count(*) FILTER (WHERE b) > 0 THEN
            sum({service}) FILTER (WHERE b) / (sum({service}) FILTER (WHERE b) + sum(taxi) FILTER (WHERE b)) END AS share,
       CASE WHEN count(*) FILTER (WHERE b) >= 2 AND var_samp({service}) FILTER (WHERE b) > 0
                 AND var_samp(taxi) FILTER (WHERE b) > 0
            THEN corr({service}, taxi) FILTER (WHERE b) END AS taxi_correlation
FROM (SELECT *, {service} > 0 AND taxi > 0 AS b FROM aligned)"""


SERVICE_IMPACT_SQL = (
    WITH_SERVICE_TRIPS + "," + _ALIGNED + "\n" + "\nUNION ALL".join(_impact(s) for s in ["uber", "lyft", "bike"])
)

_ROUTES = """
routes AS (
    SELECT pickup_latitude, pickup_longitude, dropoff_latitude, dropoff_longitude, count(*) AS num
    FROM bike GROUP BY ALL
)"""

BIKE_ROUTE_COUNTS_SQL = WITH_SERVICE_TRIPS + "," + _ROUTES + "\nSELECT * FROM routes"

BIKE_TOP_ROUTES_SQL = (
    WITH_SERVICE_TRIPS
    + ","
    + _ROUTES
    + """
SELECT *, CAST(row_number() OVER (ORDER BY num DESC, pickup_latitude, pickup_longitude,
                                  dropoff_latitude, dropoff_longitude) AS INTEGER) AS rank
FROM routes
ORDER BY num DESC, pickup_latitude, pickup_longitude, dropoff_latitude, dropoff_longitude
LIMIT 10"""
)

BIKE_STATION_PEAK_HOURS_SQL = f"""
WITH rides AS (
    SELECT start_station_id, CAST(hour({_us('starttime')}) AS INTEGER) AS hour
    FROM bike_trips WHERE {_us('starttime')} IS NOT NULL
),
c AS (SELECT start_station_id, hour, count(*) AS rides FROM rides GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY start_station_id ORDER BY rides DESC, hour) AS rn FROM c)
SELECT r.start_station_id, s.station_name, r.hour, r.rides
FROM r LEFT JOIN bike_stations s ON s.station_id = r.start_station_id
WHERE rn = 1"""

RIDEHAIL_PICKUP_GRID_DENSITY_SQL = (
    WITH_SERVICE_TRIPS
    + """
SELECT service, CAST(floor(pickup_latitude / 0.01) AS BIGINT) AS cell_lat,
       CAST(floor(pickup_longitude / 0.01) AS BIGINT) AS cell_lon,
       count(*) AS num, avg(pickup_latitude) AS latitude, avg(pickup_longitude) AS longitude
FROM ridehail GROUP BY ALL"""
)

_WHOLE_TRIPS_CTE = (
    _SERVICE_CTE
    + f""",
mapped AS (
    SELECT * FROM (
        SELECT lower(trim(company)) AS service, {_us('pickup_datetime')} AS pickup_time,
               {_us('dropoff_datetime')} AS dropoff_time,
               pickup_lat AS pickup_latitude, pickup_lon AS pickup_longitude,
               dropoff_lat AS dropoff_latitude, dropoff_lon AS dropoff_longitude
        FROM ridehail_trips
        UNION ALL
        SELECT 'carshare', {_ts('rental_start')}, {_ts('rental_end')},
               {_dec('start_lat')}, {_dec('start_lon')}, {_dec('end_lat')}, {_dec('end_lon')}
        FROM carshare_trips)
    WHERE {_BOX}
),
whole_trips AS (
    SELECT *, CASE WHEN dropoff_time > pickup_time THEN date_diff('second', pickup_time, dropoff_time) END AS seconds
    FROM (SELECT 'taxi' AS service, * FROM clean_trips
          UNION ALL SELECT * FROM bike
          UNION ALL SELECT * FROM mapped)
)"""
)

INGEST_MAPPED_SERVICES_SQL = "WITH " + _WHOLE_TRIPS_CTE + "\nSELECT * FROM mapped"

SERVICE_TRIP_DURATIONS_SQL = (
    "WITH "
    + _WHOLE_TRIPS_CTE
    + """
SELECT service, CAST(hour(pickup_time) AS INTEGER) AS hour, count(*) AS trips, count(seconds) AS timed_trips,
       quantile_disc(seconds, 0.5) AS median_seconds, quantile_disc(seconds, 0.9) AS p90_seconds
FROM whole_trips WHERE pickup_time IS NOT NULL GROUP BY ALL"""
)

SERVICE_ROUTE_COMPARISON_SQL = (
    "WITH "
    + _WHOLE_TRIPS_CTE
    + """,
per_service AS (
    SELECT CAST(floor(pickup_latitude / 0.01) AS BIGINT) AS from_cell_lat,
           CAST(floor(pickup_longitude / 0.01) AS BIGINT) AS from_cell_lon,
           CAST(floor(dropoff_latitude / 0.01) AS BIGINT) AS to_cell_lat,
           CAST(floor(dropoff_longitude / 0.01) AS BIGINT) AS to_cell_lon,
           service, count(*) AS trips, quantile_disc(seconds, 0.5) AS median_seconds
    FROM whole_trips GROUP BY ALL
)
SELECT from_cell_lat, from_cell_lon, to_cell_lat, to_cell_lon, service, trips,
       trips / sum(trips) OVER route AS share, median_seconds,
       coalesce(median_seconds = min(median_seconds) OVER route, false) AS fastest
FROM per_service
WINDOW route AS (PARTITION BY from_cell_lat, from_cell_lon, to_cell_lat, to_cell_lon)
QUALIFY count(*) OVER route > 1"""
)

BIKE_REBALANCING_MOVES_SQL = f"""
WITH rides AS (
    SELECT DISTINCT bikeid, {_us('starttime')} AS start, {_us('stoptime')} AS stop, start_station_id, end_station_id
    FROM bike_trips WHERE {_us('starttime')} IS NOT NULL
),
placed AS (
    SELECT start_station_id AS to_station_id, lag(end_station_id) OVER (
        PARTITION BY bikeid ORDER BY start, stop NULLS FIRST, start_station_id NULLS FIRST, end_station_id NULLS FIRST
    ) AS from_station_id
    FROM rides
)
SELECT from_station_id, to_station_id, count(*) AS moves FROM placed
WHERE from_station_id <> to_station_id GROUP BY ALL"""

MAP_LAYERS_EVERY_ZOOM_SQL = (
    WITH_SERVICE_TRIPS
    + """,
points AS (
    SELECT service, 'pickup' AS "end", pickup_latitude AS lat, pickup_longitude AS lon FROM service_trips
    UNION ALL SELECT service, 'dropoff', dropoff_latitude, dropoff_longitude FROM service_trips
),
zooms AS (SELECT CAST(unnest(range(10, 19)) AS INTEGER) AS zoom)
SELECT zoom, service, "end", CAST(floor(lat / (360 / pow(2, zoom + 2))) AS BIGINT) AS cell_lat,
       CAST(floor(lon / (360 / pow(2, zoom + 2))) AS BIGINT) AS cell_lon,
       count(*) AS num, avg(lat) AS latitude, avg(lon) AS longitude
FROM points, zooms WHERE lat IS NOT NULL AND lon IS NOT NULL GROUP BY ALL"""
)

LAGGED_SERVICE_IMPACT_SQL = (
    WITH_SERVICE_TRIPS
    + """,
counts AS (
    SELECT service, date_trunc('hour', pickup_time) AS t, count(*) AS num
    FROM service_trips WHERE pickup_time IS NOT NULL GROUP BY ALL
),
days AS (SELECT DISTINCT service, CAST(t AS DATE) AS day FROM counts),
shared AS (
    SELECT o.service AS other, o.day FROM days o JOIN days b ON o.day = b.day AND b.service = 'taxi'
    WHERE o.service IN ('uber', 'lyft', 'bike')
),
hours AS (
    SELECT other, day + to_hours(h) AS t, s.service
    FROM shared, (SELECT unnest(range(24)) AS h), (SELECT unnest(['uber', 'lyft', 'bike', 'taxi']) AS service) s
    WHERE s.service IN (other, 'taxi')
),
filled AS (
    SELECT hours.*, coalesce(num, 0) AS num FROM hours LEFT JOIN counts ON hours.t = counts.t AND hours.service = counts.service
),
rest AS (
    SELECT other, service, t,
           num - avg(num) OVER (PARTITION BY other, service, year(t), month(t), isodow(t), hour(t)) AS rest
    FROM filled
),
lags AS (SELECT service, CAST(lag AS INTEGER) AS lag
         FROM (SELECT unnest(['uber', 'lyft', 'bike']) AS service), (SELECT unnest(range(-24, 25)) AS lag)),
pairs AS (
    SELECT x.other, lag, x.rest AS x, y.rest AS y
    FROM rest x JOIN lags ON lags.service = x.other
    JOIN rest y ON y.other = x.other AND y.service = 'taxi' AND y.t = x.t + to_hours(lag)
    WHERE x.service = x.other
)
SELECT lags.service, lags.lag, count(x) AS pairs,
       CASE WHEN count(x) > 1 AND stddev_samp(x) > 0 AND stddev_samp(y) > 0
            THEN covar_samp(x, y) / (stddev_samp(x) * stddev_samp(y)) END AS correlation
FROM lags LEFT JOIN pairs ON pairs.other = lags.service AND pairs.lag = lags.lag GROUP BY ALL"""
)
