"""Expected-result SQL (DuckDB dialect) for the ingest jobs; see ``trip_weather_sql``."""

from __future__ import annotations

from tripflow.plans.trip_weather_sql import _BOX, _dec, _ts, _yellow, WITH_CLEAN_TRIPS

INGEST_YELLOW_TRIPS_SQL = WITH_CLEAN_TRIPS + "\nSELECT * FROM clean_trips"

LAND_TRIP_MONTH_PARTITIONS_SQL = (
    WITH_CLEAN_TRIPS
    + """
SELECT CAST(year(pickup_time) AS INTEGER) AS year, CAST(month(pickup_time) AS INTEGER) AS month, count(*) AS trips
FROM clean_trips GROUP BY ALL"""
)


def _audit(table: str, vendor: str, pickup: str, dropoff: str) -> str:
    return f"""
SELECT '{table}' AS source, count(*) AS rows_read,
       count(*) FILTER (WHERE NOT vok) AS vendor_dropped,
       count(*) FILTER (WHERE vok AND NOT bok) AS box_dropped,
       count(*) FILTER (WHERE vok AND bok) AS kept,
       count(*) FILTER (WHERE vok AND bok AND (pickup_time IS NULL OR dropoff_time IS NULL)) AS kept_null_time
FROM (
    SELECT *, coalesce(vendor IS NOT NULL AND NOT contains(vendor, 'end'), false) AS vok,
              coalesce({_BOX}, false) AS bok
    FROM ({_yellow(table, vendor, pickup, dropoff)})
)"""


TRIP_CLEANING_AUDIT_SQL = "\nUNION ALL".join(
    [
        _audit("yellow_2013", "vendor_id", "pickup_datetime", "dropoff_datetime"),
        _audit("yellow_2014", "vendor_id", "pickup_datetime", "dropoff_datetime"),
        _audit("yellow_2015", "VendorID", "tpep_pickup_datetime", "tpep_dropoff_datetime"),
    ]
)


def _repeats(table: str) -> str:
    return f"""
SELECT '{table}' AS source, r AS rows, d AS distinct_rows, r - d AS repeated
FROM (SELECT (SELECT count(*) FROM {table}) AS r, (SELECT count(*) FROM (SELECT DISTINCT * FROM {table})) AS d)"""


REPEATED_TRIP_ROWS_SQL = "\nUNION ALL".join(
    _repeats(t) for t in ["yellow_2013", "yellow_2014", "yellow_2015", "yellow_2016"]
)

_BOX_2016 = (
    _BOX.replace("pickup_latitude", "Pickup_latitude")
    .replace("pickup_longitude", "Pickup_longitude")
    .replace("dropoff_latitude", "Dropoff_latitude")
    .replace("dropoff_longitude", "Dropoff_longitude")
)

INGEST_TYPED_2016_TRIPS_SQL = f"""
SELECT {_ts('tpep_pickup_datetime')} AS pickup_time, {_ts('tpep_dropoff_datetime')} AS dropoff_time,
       Pickup_latitude AS pickup_latitude, Pickup_longitude AS pickup_longitude,
       Dropoff_latitude AS dropoff_latitude, Dropoff_longitude AS dropoff_longitude
FROM yellow_2016
WHERE VendorID IS NOT NULL AND {_BOX_2016}"""

HOURLY_PICKUP_COUNTS_SQL = (
    WITH_CLEAN_TRIPS
    + """
SELECT date_trunc('hour', pickup_time) AS hour_start, count(*) AS num
FROM clean_trips WHERE pickup_time IS NOT NULL GROUP BY ALL"""
)


def _paid(table: str, vendor: str, pickup: str) -> str:
    point = [f"{_dec(c)} AS {c}" for c in ("pickup_latitude", "pickup_longitude", "dropoff_latitude", "dropoff_longitude")]
    return f"""
    SELECT {_ts(pickup)} AS pickup_time, {", ".join(point)}, payment_type AS code,
           {_dec('fare_amount')} AS fare, {_dec('tip_amount')} AS tip, {_dec('total_amount')} AS total
    FROM {table} WHERE {vendor} IS NOT NULL AND NOT contains({vendor}, 'end')"""


TAXI_REVENUE_REPORT_SQL = f"""
WITH paid AS (
    {_paid('yellow_2013', 'vendor_id', 'pickup_datetime')}
    UNION ALL {_paid('yellow_2014', 'vendor_id', 'pickup_datetime')}
    UNION ALL {_paid('yellow_2015', 'VendorID', 'tpep_pickup_datetime')}
    UNION ALL
    SELECT {_ts('tpep_pickup_datetime')}, Pickup_latitude, Pickup_longitude, Dropoff_latitude, Dropoff_longitude,
           CAST(Payment_type AS VARCHAR), Fare_amount, Tip_amount, Total_amount
    FROM yellow_2016 WHERE VendorID IS NOT NULL
)
SELECT CAST(year(pickup_time) AS INTEGER) AS year, CAST(month(pickup_time) AS INTEGER) AS month,
       CASE upper(trim(code)) WHEN 'CRD' THEN 'card' WHEN '1' THEN 'card' WHEN 'CSH' THEN 'cash' WHEN '2' THEN 'cash'
           WHEN 'NOC' THEN 'no charge' WHEN '3' THEN 'no charge' WHEN 'DIS' THEN 'dispute' WHEN '4' THEN 'dispute'
           ELSE 'other' END AS payment,
       count(*) AS trips, sum(coalesce(fare, 0)) AS fares, sum(coalesce(tip, 0)) AS tips,
       sum(coalesce(total, 0)) AS totals
FROM paid WHERE {_BOX} GROUP BY ALL"""


def _landed(table: str, vendor: str, pickup: str, dropoff: str) -> str:
    return f"""
SELECT pickup_time, {table == 'yellow_2015'} AS streamed FROM ({_yellow(table, vendor, pickup, dropoff)})
WHERE vendor IS NOT NULL AND NOT contains(vendor, 'end') AND {_BOX}"""


SHARED_TRIP_TABLE_SQL = f"""
SELECT CAST(year(pickup_time) AS INTEGER) AS year, CAST(month(pickup_time) AS INTEGER) AS month,
       count(*) FILTER (WHERE NOT streamed) AS batch_trips, count(*) FILTER (WHERE streamed) AS streamed_trips
FROM ({_landed('yellow_2013', 'vendor_id', 'pickup_datetime', 'dropoff_datetime')}
    UNION ALL {_landed('yellow_2014', 'vendor_id', 'pickup_datetime', 'dropoff_datetime')}
    UNION ALL {_landed('yellow_2015', 'VendorID', 'tpep_pickup_datetime', 'tpep_dropoff_datetime')})
GROUP BY ALL"""
