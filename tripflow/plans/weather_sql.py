"""Expected-result SQL (DuckDB dialect) for the weather jobs; see ``trip_weather_sql``."""

from __future__ import annotations

from tripflow.plans.trip_weather_sql import _WEATHER_CLASS, WITH_HOURLY_WEATHER, WITH_LAST_VALID_WEATHER

WEATHER_CODE_CLASSES_SQL = f"""
SELECT code, {_WEATHER_CLASS} AS weather, count(*) AS reports
FROM (SELECT HOURLYPRSENTWEATHERTYPE AS code FROM weather_reports) GROUP BY ALL"""

PREPARE_HOURLY_WEATHER_SQL = WITH_HOURLY_WEATHER + "\nSELECT * FROM hourly_weather"

LAST_VALID_HOURLY_WEATHER_SQL = WITH_LAST_VALID_WEATHER + "\nSELECT * FROM hourly_weather"

MISSING_WEATHER_HOURS_SQL = (
    WITH_HOURLY_WEATHER
    + """,
span AS (SELECT min(time) AS lo, max(time) AS hi FROM reports),
hours AS (SELECT unnest(generate_series(lo, hi, INTERVAL 1 HOUR)) AS hour_start FROM span),
per_hour AS (SELECT time AS hour_start, count(*) AS reports FROM reports GROUP BY ALL)
SELECT h.hour_start,
       CASE WHEN p.reports IS NULL THEN 'no_report' ELSE 'no_temperature' END AS reason,
       coalesce(p.reports, 0)::BIGINT AS reports
FROM hours h LEFT JOIN per_hour p USING (hour_start)
WHERE h.hour_start NOT IN (SELECT time FROM hourly_weather)"""
)
