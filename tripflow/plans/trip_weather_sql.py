"""Expected-result SQL (DuckDB dialect) for the trip-weather jobs.

Each constant states, as one self-contained query over the landing tables
registered as views under their own names, what the job of the same name
returns.  The tests run them in DuckDB and compare with the Spark jobs.
The SQL is deliberately plain (window ranking, regular expressions) so it
shares no code with the Spark implementation.
"""

from __future__ import annotations

# A plain decimal number, optionally padded with blanks.
_DEC = r"'^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+) *$'"
# 'yyyy-MM-dd HH:mm:ss' exactly.
_TS = r"'^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$'"
# 'yyyy-MM-dd HH:mm' exactly.
_MIN = r"'^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}$'"


def _dec(x: str) -> str:
    return f"(CASE WHEN regexp_matches({x}, {_DEC}) THEN CAST(trim({x}) AS DOUBLE) END)"


def _ts(x: str) -> str:
    return f"(CASE WHEN regexp_matches({x}, {_TS}) THEN try_strptime({x}, '%Y-%m-%d %H:%M:%S') END)"


def _yellow(table: str, vendor: str, pickup: str, dropoff: str) -> str:
    return f"""
    SELECT {vendor} AS vendor,
           {_ts(pickup)} AS pickup_time,
           {_ts(dropoff)} AS dropoff_time,
           {_dec('pickup_latitude')} AS pickup_latitude,
           {_dec('pickup_longitude')} AS pickup_longitude,
           {_dec('dropoff_latitude')} AS dropoff_latitude,
           {_dec('dropoff_longitude')} AS dropoff_longitude
    FROM {table}"""


_BOX = """
    pickup_latitude > 40.495992 AND pickup_latitude < 40.915568
    AND pickup_longitude > -74.257159 AND pickup_longitude < -73.699215
    AND dropoff_latitude > 40.495992 AND dropoff_latitude < 40.915568
    AND dropoff_longitude > -74.257159 AND dropoff_longitude < -73.699215"""

_CLEAN_TRIPS_CTE = f"""
raw_trips AS (
    {_yellow('yellow_2013', 'vendor_id', 'pickup_datetime', 'dropoff_datetime')}
    UNION ALL
    {_yellow('yellow_2014', 'vendor_id', 'pickup_datetime', 'dropoff_datetime')}
    UNION ALL
    {_yellow('yellow_2015', 'VendorID', 'tpep_pickup_datetime', 'tpep_dropoff_datetime')}
),
clean_trips AS (
    SELECT pickup_time, dropoff_time, pickup_latitude, pickup_longitude, dropoff_latitude, dropoff_longitude
    FROM raw_trips
    WHERE vendor IS NOT NULL AND NOT contains(vendor, 'end') AND {_BOX}
)"""

_WEATHER_CLASS = """(CASE WHEN code IS NULL THEN 'normal'
      WHEN contains(code, 'RA') OR contains(code, 'DZ') OR contains(code, 'UP') THEN 'rain'
      WHEN contains(code, 'SN') OR contains(code, 'SG') OR contains(code, 'IC') OR contains(code, 'PL')
           OR contains(code, 'GR') OR contains(code, 'GS') THEN 'snow'
      WHEN contains(code, 'BR') OR contains(code, 'FG') OR contains(code, 'FU') OR contains(code, 'SA') THEN 'fog'
      ELSE 'normal' END)"""


def _hourly_weather_cte(valid_only: bool) -> str:
    extra = f"AND regexp_matches(HOURLYDRYBULBTEMPC, {_DEC})" if valid_only else ""
    return f"""
reports AS (
    SELECT try_strptime(DATE, '%Y-%m-%d %H:%M') AS report_time,
           date_trunc('hour', try_strptime(DATE, '%Y-%m-%d %H:%M')) AS time,
           REPORTTYPE AS report_type, HOURLYDRYBULBTEMPC AS temp_text, HOURLYPRSENTWEATHERTYPE AS code
    FROM weather_reports
    WHERE regexp_matches(DATE, {_MIN}) AND try_strptime(DATE, '%Y-%m-%d %H:%M') IS NOT NULL {extra}
),
ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY time
        ORDER BY report_time DESC, report_type DESC NULLS LAST, temp_text DESC NULLS LAST, code DESC NULLS LAST
    ) AS rn
    FROM reports
),
hourly_weather AS (
    SELECT time, {_WEATHER_CLASS} AS weather, {_dec('temp_text')} AS temp,
           CAST(isodow(time) - 1 AS INTEGER) AS dayofweek
    FROM ranked
    WHERE rn = 1 AND {_dec('temp_text')} IS NOT NULL
)"""


_TRIP_WEATHER_CTE = """
trip_weather AS (
    SELECT CAST(year(t.pickup_time) AS INTEGER) AS year, CAST(month(t.pickup_time) AS INTEGER) AS month,
           CAST(day(t.pickup_time) AS INTEGER) AS day, CAST(hour(t.pickup_time) AS INTEGER) AS hour,
           w.weather, t.pickup_latitude, t.pickup_longitude, w.temp, w.dayofweek
    FROM clean_trips t JOIN hourly_weather w ON date_trunc('hour', t.pickup_time) = w.time
    WHERE t.pickup_time IS NOT NULL
)"""

WITH_CLEAN_TRIPS = "WITH " + _CLEAN_TRIPS_CTE
WITH_HOURLY_WEATHER = "WITH " + _hourly_weather_cte(False)
WITH_LAST_VALID_WEATHER = "WITH " + _hourly_weather_cte(True)
WITH_TRIP_WEATHER = "WITH " + _CLEAN_TRIPS_CTE + "," + _hourly_weather_cte(False) + "," + _TRIP_WEATHER_CTE

BUILD_TRIP_WEATHER_SQL = WITH_TRIP_WEATHER + "\nSELECT * FROM trip_weather"

CONDITIONS_TRIP_REPORT_SQL = (
    WITH_TRIP_WEATHER + "\nSELECT weather, hour, dayofweek, count(*) AS num FROM trip_weather GROUP BY ALL"
)

MONTHLY_TRIP_REPORT_SQL = WITH_TRIP_WEATHER + "\nSELECT month, count(*) AS num FROM trip_weather GROUP BY ALL"

TEMPERATURE_TRIP_REPORT_SQL = WITH_TRIP_WEATHER + "\nSELECT temp, count(*) AS num FROM trip_weather GROUP BY ALL"

WEATHER_CLASS_TRIP_COUNTS_SQL = (
    WITH_TRIP_WEATHER + "\nSELECT weather, count(*) AS num FROM trip_weather GROUP BY ALL"
)

HOURLY_TRIP_COUNTS_SQL = WITH_TRIP_WEATHER + "\nSELECT hour, count(*) AS num FROM trip_weather GROUP BY ALL"

REPORT_TOTALS_AGREEMENT_SQL = (
    WITH_TRIP_WEATHER
    + """,
n AS (SELECT count(*) AS c FROM trip_weather)
SELECT report, total, n.c AS trip_weather_rows, total = n.c AS agree
FROM (
    SELECT 'monthly' AS report, (SELECT sum(num) FROM (SELECT month, count(*) AS num FROM trip_weather GROUP BY ALL))::BIGINT AS total
    UNION ALL
    SELECT 'temperature', (SELECT sum(num) FROM (SELECT temp, count(*) AS num FROM trip_weather GROUP BY ALL))::BIGINT
    UNION ALL
    SELECT 'conditions', (SELECT sum(num) FROM (SELECT weather, hour, dayofweek, count(*) AS num FROM trip_weather GROUP BY ALL))::BIGINT
) r, n"""
)


def _peak(by: str) -> str:
    keys = f"{by}, " if by else ""
    part = f"PARTITION BY {by}" if by else ""
    return (
        WITH_TRIP_WEATHER
        + f""",
c AS (SELECT {keys}hour, count(*) AS num FROM trip_weather GROUP BY ALL),
r AS (SELECT *, row_number() OVER ({part} ORDER BY num DESC, hour ASC) AS rn FROM c)
SELECT {keys}hour, num FROM r WHERE rn = 1"""
    )


PEAK_HOUR_OVERALL_SQL = _peak("")
PEAK_HOURS_PER_WEEKDAY_SQL = _peak("dayofweek")
PEAK_HOURS_PER_WEATHER_SQL = _peak("weather")

UNMATCHED_TRIP_HOURS_SQL = (
    WITH_CLEAN_TRIPS
    + ","
    + _hourly_weather_cte(False)
    + """
SELECT date_trunc('hour', pickup_time) AS hour_start, count(*) AS trips
FROM clean_trips
WHERE pickup_time IS NOT NULL
  AND date_trunc('hour', pickup_time) NOT IN (SELECT time FROM hourly_weather)
GROUP BY ALL"""
)

PICKUP_GRID_DENSITY_SQL = (
    WITH_TRIP_WEATHER
    + """
SELECT CAST(floor(pickup_latitude / 0.01) AS BIGINT) AS cell_lat,
       CAST(floor(pickup_longitude / 0.01) AS BIGINT) AS cell_lon,
       count(*) AS num, avg(pickup_latitude) AS latitude, avg(pickup_longitude) AS longitude
FROM trip_weather GROUP BY ALL"""
)

DROPOFF_GRID_DENSITY_SQL = (
    WITH_CLEAN_TRIPS
    + """
SELECT CAST(floor(dropoff_latitude / 0.01) AS BIGINT) AS cell_lat,
       CAST(floor(dropoff_longitude / 0.01) AS BIGINT) AS cell_lon,
       count(*) AS num, avg(dropoff_latitude) AS latitude, avg(dropoff_longitude) AS longitude
FROM clean_trips GROUP BY ALL"""
)

WEATHER_INDEX_MAPPING_SQL = (
    WITH_TRIP_WEATHER
    + """,
c AS (SELECT weather, count(*) AS trips FROM trip_weather GROUP BY ALL)
SELECT weather, CAST(row_number() OVER (ORDER BY trips DESC, weather) - 1 AS DOUBLE) AS weather_index, trips
FROM c"""
)

WEATHER_CLASS_TRIP_RATE_SQL = (
    WITH_TRIP_WEATHER
    + """,
h AS (SELECT weather, count(*) AS hours FROM hourly_weather GROUP BY ALL),
t AS (SELECT weather, count(*) AS trips FROM trip_weather GROUP BY ALL)
SELECT h.weather, h.hours, coalesce(t.trips, 0)::BIGINT AS trips, coalesce(t.trips, 0) / h.hours AS trips_per_hour
FROM h LEFT JOIN t USING (weather)"""
)

HOURLY_WEATHER_COVERAGE_SQL = (
    WITH_CLEAN_TRIPS
    + ","
    + _hourly_weather_cte(False)
    + """,
span AS (SELECT unnest(generate_series(min(time), max(time), INTERVAL 1 HOUR)) AS t FROM reports),
s AS (SELECT year(t) AS year, month(t) AS month, count(*) AS hours FROM span GROUP BY ALL),
c AS (SELECT year(time) AS year, month(time) AS month, count(*) AS weather_hours FROM hourly_weather GROUP BY ALL),
k AS (
    SELECT year(pickup_time) AS year, month(pickup_time) AS month, count(*) AS trips,
           count(*) FILTER (WHERE date_trunc('hour', pickup_time) IN (SELECT time FROM hourly_weather)) AS matched
    FROM clean_trips WHERE pickup_time IS NOT NULL GROUP BY ALL
),
m AS (SELECT year, month FROM s UNION SELECT year, month FROM c UNION SELECT year, month FROM k)
SELECT CAST(m.year AS INTEGER) AS year, CAST(m.month AS INTEGER) AS month,
       coalesce(s.hours, 0)::BIGINT AS hours, coalesce(c.weather_hours, 0)::BIGINT AS weather_hours,
       CASE WHEN coalesce(s.hours, 0) > 0 THEN coalesce(c.weather_hours, 0) / s.hours END AS coverage,
       coalesce(k.trips, 0)::BIGINT AS trips, coalesce(k.matched, 0)::BIGINT AS matched_trips,
       (coalesce(k.trips, 0) - coalesce(k.matched, 0))::BIGINT AS lost_trips
FROM m LEFT JOIN s USING (year, month) LEFT JOIN c USING (year, month) LEFT JOIN k USING (year, month)"""
)



def _timed(table: str, vendor: str, pickup: str, dropoff: str) -> str:
    distance = f"{_dec('trip_distance')} AS miles, {vendor} AS vendor"
    return _yellow(table, vendor, pickup, dropoff).replace(f"{vendor} AS vendor", distance, 1)


TAXI_SPEED_BY_CONDITIONS_SQL = f"""{WITH_HOURLY_WEATHER},
trips AS (
    {_timed('yellow_2013', 'vendor_id', 'pickup_datetime', 'dropoff_datetime')}
    UNION ALL {_timed('yellow_2014', 'vendor_id', 'pickup_datetime', 'dropoff_datetime')}
    UNION ALL {_timed('yellow_2015', 'VendorID', 'tpep_pickup_datetime', 'tpep_dropoff_datetime')}
),
speeds AS (
    SELECT w.weather, CAST(hour(pickup_time) AS INTEGER) AS hour, w.dayofweek,
           miles / (date_diff('second', pickup_time, dropoff_time) / 3600.0) AS mph
    FROM trips JOIN hourly_weather w ON date_trunc('hour', pickup_time) = w.time
    WHERE vendor IS NOT NULL AND NOT contains(vendor, 'end') AND {_BOX} AND dropoff_time > pickup_time AND miles > 0
),
placed AS (
    SELECT *, row_number() OVER (PARTITION BY weather, hour, dayofweek ORDER BY mph) AS place,
           count(*) OVER (PARTITION BY weather, hour, dayofweek) AS trips
    FROM speeds
)
SELECT weather, hour, dayofweek, trips, mph AS median_mph FROM placed WHERE place = (trips + 1) // 2"""

WEATHER_SPELL_IMPACT_SQL = (
    WITH_CLEAN_TRIPS
    + ","
    + _hourly_weather_cte(True)
    + """,
hours AS (
    SELECT h.time, h.weather, count(c.pickup_time) AS trips
    FROM hourly_weather h LEFT JOIN clean_trips c ON date_trunc('hour', c.pickup_time) = h.time GROUP BY ALL
),
usual AS (
    SELECT year(time) AS y, isodow(time) AS d, hour(time) AS h, avg(trips) AS usual
    FROM hours WHERE weather = 'normal' GROUP BY ALL
),
marked AS (
    SELECT *, time - to_hours(row_number() OVER (PARTITION BY weather ORDER BY time)) AS run
    FROM hours WHERE weather <> 'normal'
),
spells AS (
    SELECT min(time) AS first_hour, weather, run, count(*) AS hours, CAST(sum(trips) AS BIGINT) AS trips,
           CASE WHEN count(usual) = count(*) THEN sum(usual) END AS usual_trips
    FROM marked LEFT JOIN usual ON y = year(time) AND d = isodow(time) AND h = hour(time) GROUP BY weather, run
)
SELECT first_hour, weather, hours, trips, usual_trips,
       CASE WHEN usual_trips > 0 THEN trips / usual_trips END AS ratio
FROM spells"""
)

POOLABLE_TRIPS_SQL = (
    WITH_CLEAN_TRIPS
    + """,
routed AS (
    SELECT CAST(floor(pickup_latitude / 0.01) AS BIGINT) AS from_cell_lat,
           CAST(floor(pickup_longitude / 0.01) AS BIGINT) AS from_cell_lon,
           CAST(floor(dropoff_latitude / 0.01) AS BIGINT) AS to_cell_lat,
           CAST(floor(dropoff_longitude / 0.01) AS BIGINT) AS to_cell_lon, pickup_time
    FROM (SELECT DISTINCT * FROM clean_trips WHERE pickup_time IS NOT NULL)
),
numbered AS (
    SELECT *, row_number() OVER route AS place,
           coalesce(date_diff('second', lag(pickup_time) OVER route, pickup_time) > 300, true) AS apart
    FROM routed
    WINDOW route AS (PARTITION BY from_cell_lat, from_cell_lon, to_cell_lat, to_cell_lon ORDER BY pickup_time)
),
chained AS (
    SELECT *, max(CASE WHEN apart THEN place END) OVER (
        PARTITION BY from_cell_lat, from_cell_lon, to_cell_lat, to_cell_lon ORDER BY place
    ) AS chain
    FROM numbered
)
SELECT from_cell_lat, from_cell_lon, to_cell_lat, to_cell_lon, count(*) AS trips,
       count(*) FILTER (WHERE (place - chain) % 2 = 1) AS pairs
FROM chained GROUP BY ALL"""
)
