"""Demand jobs: weather index, the hourly zone demand table, bands and the forest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.operators import demand as D
from tripflow.plans.common import TRIP_WEATHER_TABLES, input_version, memoized, stored_stage, typed_trip_weather
from tripflow.plans.zones import zone_hours, zones_key
from tripflow.sources.sinks import latest_complete, mark_complete, new_run_folder, write_table
from tripflow.workspace import output_path

# Forest settings of the study: 500 trees, 32 bins (raised when a
# categorical feature has more values), depth 5, 70/30 split.
FOREST = {"num_trees": 500, "max_bins": 32, "max_depth": 5, "train_fraction": 0.7, "seed": 42}


def weather_index_mapping(spark: SparkSession, folder: str) -> DataFrame:
    """Weather classes numbered by trip count, most frequent first."""
    return D.weather_index_mapping(typed_trip_weather(spark, folder))


def demand_table(spark: SparkSession, folder: str) -> DataFrame:
    """The hourly zone demand table for the saved zone model and the present input, stored."""
    def build() -> DataFrame:
        # The table is small (one row per zone-hour) but feeds many passes of
        # forest training and scoring, so it is stored spread over the cores
        # rather than in the one file an adaptive shuffle would coalesce it to.
        counts = zone_hours(spark, folder)
        return D.demand_from_counts(counts).repartition(max(1, spark.sparkContext.defaultParallelism))

    return stored_stage(spark, folder, f"hourly_zone_demand/{zones_key(spark, folder)}", TRIP_WEATHER_TABLES, build)


def hourly_zone_demand(spark: SparkSession, folder: str) -> DataFrame:
    """Pickups per clock hour and zone with weather index, temperature and weekday; stored as a table."""
    return demand_table(spark, folder)


def demand_band_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Demand rows and their pickups per band of hourly pickups (edges 100, 300, 1000; NULL on an edge)."""
    return D.band_counts(demand_table(spark, folder))


def demand_forest(spark: SparkSession, folder: str) -> D.DemandForest | None:
    """The forest of the current demand table: loaded if one was saved for it, else trained and saved.

    There is none without demand rows to train on.
    """
    tag, version = zones_key(spark, folder), input_version(spark, folder, TRIP_WEATHER_TABLES)
    settings = "-".join(str(v) for v in FOREST.values())
    base = output_path(spark, folder, "models", "demand_forest", tag, version, settings)

    def build() -> D.DemandForest:
        demand = demand_table(spark, folder)
        saved = latest_complete(spark, base)
        if saved:
            return D.load_demand_forest(saved, demand, FOREST["train_fraction"], FOREST["seed"])
        if D.keyed_split(demand, D.SPLIT_KEYS, FOREST["train_fraction"], FOREST["seed"])[0].isEmpty():
            return None
        forest = D.fit_demand_forest(demand, **FOREST)
        path = new_run_folder(base)
        forest.model.save(path)
        mark_complete(spark, path)
        return forest

    return memoized(spark, ("forest", base), build)


def train_demand_forest(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out RMSE of the demand forest with the train and test row counts."""
    forest = demand_forest(spark, folder)
    if forest is None:
        return spark.createDataFrame([(None, 0, demand_table(spark, folder).count())], "rmse double, train_rows bigint, test_rows bigint")
    err = D.rmse(D.predict_demand(forest.model, forest.test)).first()["rmse"]
    train_rows = forest.train.count()
    test_rows = forest.test.count()
    return spark.createDataFrame(
        [(float(err) if err is not None else None, train_rows, test_rows)],
        "rmse double, train_rows bigint, test_rows bigint",
    )


def demand_feature_importances(spark: SparkSession, folder: str) -> DataFrame:
    """Each demand feature's share of the forest's total impurity reduction."""
    forest = demand_forest(spark, folder)
    return spark.createDataFrame(D.feature_importances(forest.model) if forest else [], "feature string, importance double")


def forecast(forest: D.DemandForest | None, rows: DataFrame) -> DataFrame:
    """Rows with the forest's ``prediction``, NULL if there is no forest."""
    return D.predict_demand(forest.model, rows) if forest else rows.withColumn("prediction", F.lit(None).cast("double"))


def predict_hourly_demand(spark: SparkSession, folder: str) -> DataFrame:
    """Forest predictions for every demand row, next to the observed count."""
    preds = forecast(demand_forest(spark, folder), demand_table(spark, folder))
    return preds.select("year", "month", "day", "hour", "zone", "num", F.col("prediction").cast("double"))


def forest_error_by_band(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out forecast error of the demand forest per band of observed hourly pickups."""
    forest = demand_forest(spark, folder)
    return D.error_by_band(forecast(forest, forest.test if forest else demand_table(spark, folder)))


def forecast_demand_scenarios(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast pickups for every zone, weekday, hour and weather class, with the class's typical temperature; stored."""
    forest, demand = demand_forest(spark, folder), demand_table(spark, folder)
    scenarios = D.demand_scenarios(demand, D.typical_weather(zone_hours(spark, folder)))
    columns = ["zone", "dayofweek", "hour", "weather", "temp", "prediction"]
    return write_table(forecast(forest, scenarios).select(*columns), output_path(spark, folder, "tables", "demand_forecast"))


def backtest_next_year_demand(spark: SparkSession, folder: str, year: int = 2015) -> DataFrame:
    """How well the years before ``year`` forecast it, per month, beside simply expecting the usual.

    The forest has the settings of the saved one but sees no row of the tested
    year, not even for its categories.  Without earlier rows there is no result.
    """
    demand = demand_table(spark, folder)
    past, tested = demand.where(F.col("year") < year), demand.where(F.col("year") == year)
    if past.isEmpty():
        return spark.createDataFrame(
            [], "month int, demand_rows bigint, trips bigint, predicted double, rmse double, usual_rmse double"
        )
    settings = {k: v for k, v in FOREST.items() if k != "train_fraction"}
    model, _, _ = D.grow_forest(past, past, unseen="keep", **settings)
    return D.monthly_error(D.with_usual_demand(D.predict_demand(model, tested), past))
