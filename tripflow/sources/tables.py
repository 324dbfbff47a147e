"""Readers for the landing-zone tables.

The landing zone keeps each raw table as Parquet (``<folder>/<name>.parquet``,
a file or a folder of part files) or as headed CSV files.  Readers never infer
types: trip CSVs are read as text and cast by the cleaning step, and the typed
2016 layout gets its declared schema.  Column pruning and filter pushdown are
left to Catalyst, so a job that needs six trip columns scans only those.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tripflow.sources.sinks import path_exists


# How headed CSV files of text are read.
TEXT_CSV = {"header": "true", "multiLine": "true", "escape": '"', "nullValue": "\\N"}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def landed_path(spark: SparkSession, folder: str, name: str) -> str:
    """Where the table lies: ``<name>.csv`` if there is one, else ``<name>.parquet``."""
    csv = f"{folder.rstrip('/')}/{name}.csv"
    return csv if path_exists(spark, csv) else table_path(folder, name)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one landing table by name from ``folder``, as Parquet or as headed CSV."""
    path = landed_path(spark, folder, name)
    return read_files(spark, path, [path])


def read_files(spark: SparkSession, table: str, paths: list[str]) -> DataFrame:
    """Chosen files of the landing table at ``table``."""
    return read_text_csv(spark, *paths) if table.endswith(".csv") else spark.read.parquet(*paths)


def read_text_csv(spark: SparkSession, *paths: str) -> DataFrame:
    """Headed CSV files, every field as text exactly as written.

    Quoted fields may hold commas, line breaks and doubled quotes.  An empty
    field is NULL and a quoted empty one is empty text; Spark tells them
    apart only if some other text than the empty one stands for NULL.  A file
    is read by one task, so large tables should come in many files.
    """
    return spark.read.options(**TEXT_CSV).csv(list(paths))


def read_trip_csv(spark: SparkSession, path: str, mode: str = "PERMISSIVE") -> DataFrame:
    """Headed trip CSV, every field as text; short and long lines are kept."""
    return spark.read.option("header", "true").option("mode", mode).csv(path)


# The typed positional 2016 trip layout, in file order (longitude before
# latitude); every field nullable.
TYPED_2016_SCHEMA = T.StructType(
    [
        T.StructField("VendorID", T.IntegerType()),
        T.StructField("tpep_pickup_datetime", T.StringType()),
        T.StructField("tpep_dropoff_datetime", T.StringType()),
        T.StructField("Passenger_count", T.IntegerType()),
        T.StructField("Trip_distance", T.DoubleType()),
        T.StructField("Pickup_longitude", T.DoubleType()),
        T.StructField("Pickup_latitude", T.DoubleType()),
        T.StructField("RateCodeID", T.IntegerType()),
        T.StructField("Store_and_fwd_flag", T.StringType()),
        T.StructField("Dropoff_longitude", T.DoubleType()),
        T.StructField("Dropoff_latitude", T.DoubleType()),
        T.StructField("Payment_type", T.IntegerType()),
        T.StructField("Fare_amount", T.DoubleType()),
        T.StructField("Extra", T.DoubleType()),
        T.StructField("MTA_tax", T.DoubleType()),
        T.StructField("Improvement_surcharge", T.DoubleType()),
        T.StructField("Tip_amount", T.DoubleType()),
        T.StructField("Tolls_amount", T.DoubleType()),
        T.StructField("Total_amount", T.DoubleType()),
    ]
)


def read_typed_trip_csv(spark: SparkSession, path: str, header: bool = False) -> DataFrame:
    """Positional 2016 trip CSV with the declared 19-field schema.

    Header lines that slip into the data read as rows of NULLs, which the
    vendor rule of the sweep input removes.
    """
    return (
        spark.read.schema(TYPED_2016_SCHEMA)
        .option("header", "true" if header else "false")
        .option("mode", "PERMISSIVE")
        .csv(path)
    )


# Raw hourly station reports as text.
RAW_WEATHER_SCHEMA = T.StructType(
    [
        T.StructField("STATION", T.StringType()),
        T.StructField("DATE", T.StringType()),
        T.StructField("REPORTTYPE", T.StringType()),
        T.StructField("HOURLYPRSENTWEATHERTYPE", T.StringType()),
        T.StructField("HOURLYDRYBULBTEMPC", T.StringType()),
        T.StructField("HOURLYWindSpeed", T.StringType()),
        T.StructField("REMARKS", T.StringType()),
    ]
)


def read_raw_weather_csv(spark: SparkSession, path: str) -> DataFrame:
    """Headed station-report CSV; columns are selected by name, so extra ones are ignored."""
    df = spark.read.option("header", "true").csv(path)
    present = [f.name for f in RAW_WEATHER_SCHEMA.fields if f.name in df.columns]
    return df.select(*present)


# Prepared hourly weather as headed CSV, in either naming: this library's
# report columns, or the older prepared layout (DATE, WEATHER, TEMPC).
HOURLY_WEATHER_NAMES = {
    "time": ("time", "DATE"),
    "weather": ("weather", "WEATHER"),
    "temp": ("temp", "TEMPC"),
    "dayofweek": ("dayofweek",),
}


def read_hourly_weather_csv(spark: SparkSession, path: str) -> DataFrame:
    """Prepared hourly weather CSV to ``(time, weather, temp, dayofweek)``.

    Columns are found by name, so unnamed index columns written by other
    tools are ignored.  ``time`` accepts 'yyyy-MM-dd HH', 'yyyy-MM-dd HH:mm'
    and 'yyyy-MM-dd HH:mm:ss' (zone-free); temperatures that are not
    numbers become NULL and those hours are dropped.
    """
    from pyspark.sql import functions as F

    from tripflow.functions.parsing import hour_start, parse_decimal

    df = spark.read.option("header", "true").csv(path)
    picked = {}
    for target, names in HOURLY_WEATHER_NAMES.items():
        found = next((n for n in names if n in df.columns), None)
        if found is None:
            raise ValueError(f"no column for {target} in {path}")
        picked[target] = F.col(found)
    time = F.when(picked["time"].rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}\z"), F.concat(picked["time"], F.lit(":00")))
    time = F.coalesce(time, picked["time"]).try_cast("timestamp_ntz")
    return (
        df.select(
            hour_start(time).alias("time"),
            picked["weather"].alias("weather"),
            parse_decimal(picked["temp"]).alias("temp"),
            picked["dayofweek"].try_cast("int").alias("dayofweek"),
        )
        .filter(F.col("time").isNotNull() & F.col("temp").isNotNull())
    )
