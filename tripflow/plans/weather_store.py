"""Station reports that arrive after the landed ones, merged hour by hour into a stored table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.operators import weather as W
from tripflow.sources.sinks import filesystem, latest_complete, write_table
from tripflow.workspace import output_path


class HourlyWeatherStore:
    """The stored hourly weather table, kept current by merging report batches.

    The store keeps each hour's deciding report (the ordering struct), not
    just the derived row, so a late report can still win its hour and a
    late summary report without temperature can remove it.  Each merge
    writes a new version next to the old ones and never edits files in
    place.  Merging is a ``max`` per hour, so a batch delivered twice
    changes nothing, and a batch that changes nothing writes no version.
    """

    def __init__(self, spark: SparkSession, path: str, keep: str = "last"):
        self.spark = spark
        self.path = path.rstrip("/")
        self.keep = keep

    def version(self) -> str | None:
        """Folder of the newest complete version."""
        return latest_complete(self.spark, self.path)

    def winners(self) -> DataFrame | None:
        latest = self.version()
        return self.spark.read.schema(W.WINNERS_SCHEMA).parquet(latest) if latest else None

    def merge(self, reports: DataFrame) -> DataFrame:
        """Merge one batch of raw reports by hour and return the updated hourly table."""
        batch = W.hourly_winners(reports, keep=self.keep)
        current = self.winners()
        if current is None:
            return W.hourly_from_winners(write_table(batch, self.path))
        known = current.withColumnRenamed("w", "known")
        news = batch.join(known, "time", "left").where(F.col("known").isNull() | (F.col("w") > F.col("known")))
        if news.isEmpty():
            return W.hourly_from_winners(current)
        return W.hourly_from_winners(write_table(W.merge_winners(current, batch), self.path))

    def replace(self, reports: DataFrame) -> None:
        """Store this batch instead of all earlier ones; reports that it no longer has are gone."""
        batch, current = W.hourly_winners(reports, keep=self.keep), self.winners()
        if current is None or not batch.exceptAll(current).isEmpty() or not current.exceptAll(batch).isEmpty():
            write_table(batch, self.path)

    def table(self) -> DataFrame:
        current = self.winners()
        if current is None:
            return self.spark.createDataFrame([], "time timestamp_ntz, weather string, temp double, dayofweek int")
        return W.hourly_from_winners(current)


def late_delivery(spark: SparkSession, folder: str, keep: str = "last", name: str = "late") -> HourlyWeatherStore:
    """The store of one delivery of later reports for ``folder``."""
    return HourlyWeatherStore(spark, output_path(spark, folder, "tables", f"late_reports_{keep}", name), keep)


def late_deliveries(spark: SparkSession, folder: str, keep: str = "last") -> list[HourlyWeatherStore]:
    """Stores of all deliveries of later reports; ``common.hourly_weather`` reads them beside the landed reports."""
    base = output_path(spark, folder, "tables", f"late_reports_{keep}")
    fs, path = filesystem(spark, base)
    names = sorted(s.getPath().getName() for s in fs.listStatus(path)) if fs.exists(path) else []
    stores = [HourlyWeatherStore(spark, f"{base}/{name}", keep) for name in names]
    return [store for store in stores if store.version()]
