"""Hourly zone demand and its random-forest forecast.

The demand table counts zoned trip-weather rows per clock hour and zone.
The forecast is MLlib's ``RandomForestRegressor`` on five features (hour,
temperature, weather index, weekday, zone) behind a ``VectorIndexer`` that
treats features with at most 100 values as categorical.  Trees are grown on
the executors; only split statistics and the trees reach the driver.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorAssembler, VectorIndexer
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripflow.operators.parts import bounded_parts

# Rows times trees that a task of forest training keeps in memory, about 12 bytes each.
ROW_TREES_PER_TASK = 50_000_000

DEMAND_KEYS = ["year", "month", "day", "hour", "weather_index", "temp", "zone", "dayofweek"]
FEATURES = ["hour", "temp", "weather_index", "dayofweek", "zone"]


def weather_index_mapping(trip_weather: DataFrame) -> DataFrame:
    """Weather classes numbered by trip count, most frequent first, ties alphabetical.

    The window runs over the per-class counts, at most one row per class.
    """
    counts = trip_weather.groupBy("weather").agg(F.count(F.lit(1)).alias("trips"))
    order = Window.orderBy(F.desc("trips"), F.asc("weather"))
    return counts.select(
        "weather", (F.row_number().over(order) - 1).cast("double").alias("weather_index"), "trips"
    )


ZONE_HOUR_KEYS = ["year", "month", "day", "hour", "weather", "temp", "zone", "dayofweek"]

# A demand row's key, which decides its side of the train and test split.
SPLIT_KEYS = ["year", "month", "day", "hour", "zone"]


def zone_hour_counts(zoned: DataFrame) -> DataFrame:
    """Pickups per clock hour and zone, keyed by weather class (partial aggregation on the map side)."""
    return zoned.groupBy(*ZONE_HOUR_KEYS).agg(F.count(F.lit(1)).alias("num"))


def demand_from_counts(counts: DataFrame) -> DataFrame:
    """Number the weather classes from the zone-hour counts themselves and key the demand rows.

    The class totals are sums over the counts, so the trips are scanned
    once; the per-class table has at most one row per class, so it is
    broadcast back onto the counts.
    """
    totals = counts.groupBy("weather").agg(F.sum("num").alias("trips"))
    order = Window.orderBy(F.desc("trips"), F.asc("weather"))
    mapping = totals.select("weather", (F.row_number().over(order) - 1).cast("double").alias("weather_index"))
    return counts.join(F.broadcast(mapping), "weather", "inner").select(*DEMAND_KEYS, "num")


def hourly_demand(zoned: DataFrame) -> DataFrame:
    """Pickups per clock hour and zone with the hour's weather index, temperature and weekday.

    Zone-hours without trips have no row.
    """
    return demand_from_counts(zone_hour_counts(zoned))


def typical_weather(counts: DataFrame) -> DataFrame:
    """Per weather class its index and typical temperature: the lowest that at least half of its trips do not exceed.

    ``counts`` are pickups per zone and hour.  The windows run over one row per
    class and temperature.
    """
    per_temp = counts.groupBy("weather", "temp").agg(F.sum("num").alias("num"))
    whole, ordered = Window.partitionBy("weather"), Window.partitionBy("weather").orderBy("temp")
    covered = per_temp.select("*", F.sum("num").over(ordered).alias("upto"), F.sum("num").over(whole).alias("trips"))
    typical = covered.where(F.col("upto") * 2 >= F.col("trips")).groupBy("weather", "trips").agg(F.min("temp").alias("temp"))
    index = F.row_number().over(Window.orderBy(F.desc("trips"), F.asc("weather"))) - 1
    return typical.select("weather", "temp", index.cast("double").alias("weather_index"))


def demand_scenarios(demand: DataFrame, classes: DataFrame) -> DataFrame:
    """Every combination of the zones, weekdays and hours of ``demand`` with every row of ``classes``.

    The values are few (zones of the model, 7 weekdays, 24 hours) and are listed
    into each class's row; combinations that never occurred are included.
    """
    names = ["zone", "dayofweek", "hour"]
    values = demand.agg(*[F.sort_array(F.collect_set(c)).alias(c) for c in names]).first()
    grid = classes
    for name in names:
        kind = demand.schema[name].dataType
        grid = grid.withColumn(name, F.explode(F.array(*[F.lit(v).cast(kind) for v in values[name]]).cast(f"array<{kind.simpleString()}>")))
    return grid


def demand_bands(demand: DataFrame, edges: tuple[float, float, float] = (100, 300, 1000)) -> DataFrame:
    """Band 0 below the first edge, 1 and 2 strictly between edges, 3 above the last; NULL on an edge."""
    a, b, c = edges
    n = F.col("num")
    band = (
        F.when(n < a, 0)
        .when((n > a) & (n < b), 1)
        .when((n > b) & (n < c), 2)
        .when(n > c, 3)
    )
    return demand.withColumn("band", band.cast("int"))


def band_counts(demand: DataFrame, edges: tuple[float, float, float] = (100, 300, 1000)) -> DataFrame:
    return demand_bands(demand, edges).groupBy("band").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("num").cast("bigint").alias("trips")
    )


def keyed_split(
    df: DataFrame, keys: list[str], train_fraction: float = 0.7, seed: int = 42
) -> tuple[DataFrame, DataFrame]:
    """Deterministic random split by a seeded hash of each row's key.

    Unlike ``randomSplit`` it gives the same rows whatever the partitioning
    or the order of recomputation, so a lost executor cannot move a row
    from test to train.
    """
    u = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *[F.col(k) for k in keys]), 11).cast("double") / float(2**53)
    flagged = df.withColumn("_u", u)
    train = flagged.filter(F.col("_u") < train_fraction).drop("_u")
    test = flagged.filter(F.col("_u") >= train_fraction).drop("_u")
    return train, test


@dataclass
class DemandForest:
    model: PipelineModel
    max_bins: int
    categorical: dict[int, int]
    train: DataFrame
    test: DataFrame


def grow_forest(
    train: DataFrame,
    indexed: DataFrame,
    num_trees: int,
    max_bins: int,
    max_depth: int,
    max_categories: int = 100,
    seed: int = 42,
    unseen: str = "error",
) -> tuple[PipelineModel, dict[int, int], int]:
    """A forest grown on ``train``, with categories from ``indexed``; also its categorical features and bins.

    With ``unseen="keep"`` values that ``indexed`` lacks share one further category.
    """
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="raw_features")
    indexer = VectorIndexer(
        inputCol="raw_features", outputCol="features", maxCategories=max_categories, handleInvalid=unseen
    )
    indexer_model = indexer.fit(assembler.transform(indexed))
    categorical = {int(k): len(v) for k, v in indexer_model.categoryMaps.items()}
    bins = max([max_bins, *[n + (unseen == "keep") for n in categorical.values()]])
    forest = RandomForestRegressor(
        featuresCol="features",
        labelCol="label",
        numTrees=num_trees,
        maxBins=bins,
        maxDepth=max_depth,
        minInstancesPerNode=1,
        subsamplingRate=1.0,
        bootstrap=True,
        featureSubsetStrategy="onethird",
        impurity="variance",
        seed=seed,
        cacheNodeIds=True,
        maxMemoryInMB=512,
    )
    prepared = indexer_model.transform(assembler.transform(train.withColumn("label", F.col("num").cast("double"))))
    dealt = bounded_parts(prepared, max(1, ROW_TREES_PER_TASK // num_trees), [*FEATURES, "label"])
    return PipelineModel(stages=[assembler, indexer_model, forest.fit(dealt)]), categorical, bins


def fit_demand_forest(
    demand: DataFrame,
    num_trees: int = 500,
    max_bins: int = 32,
    max_depth: int = 5,
    max_categories: int = 100,
    train_fraction: float = 0.7,
    seed: int = 42,
    split_keys: list[str] | None = None,
) -> DemandForest:
    """Index categorical features over all rows, hold out ``1 - train_fraction``, grow the forest.

    ``max_bins`` is raised to the largest categorical feature's number of
    values, which MLlib requires.  Node ids are cached between levels so
    each pass does not walk all trees from the root again, which halves
    training time for a 500-tree forest.
    """
    train, test = keyed_split(demand, split_keys or SPLIT_KEYS, train_fraction, seed)
    model, categorical, bins = grow_forest(train, demand, num_trees, max_bins, max_depth, max_categories, seed)
    return DemandForest(model=model, max_bins=bins, categorical=categorical, train=train, test=test)


def load_demand_forest(path: str, demand: DataFrame, train_fraction: float = 0.7, seed: int = 42) -> DemandForest:
    """A saved forest with the same split of ``demand`` that it was trained on."""
    model = PipelineModel.load(path)
    categorical = {int(k): len(v) for k, v in model.stages[1].categoryMaps.items()}
    train, test = keyed_split(demand, SPLIT_KEYS, train_fraction, seed)
    return DemandForest(model, model.stages[-1].getOrDefault("maxBins"), categorical, train, test)


def predict_demand(model: PipelineModel, demand: DataFrame) -> DataFrame:
    """Add ``prediction`` (predicted pickups) to demand rows."""
    return model.transform(demand).drop("raw_features", "features")


def rmse(predictions: DataFrame, label: str = "num") -> DataFrame:
    err = F.col("prediction") - F.col(label).cast("double")
    return predictions.agg(F.sqrt(F.avg(err * err)).alias("rmse"))


def error_by_band(predictions: DataFrame, edges: tuple[float, float, float] = (100, 300, 1000)) -> DataFrame:
    """Forecast error per demand band of the observed count: rows, RMSE, mean observed and mean predicted."""
    err = F.col("prediction") - F.col("num").cast("double")
    return demand_bands(predictions, edges).groupBy("band").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
        F.avg("num").alias("mean_num"),
        F.avg("prediction").alias("mean_prediction"),
    )


def with_usual_demand(rows: DataFrame, past: DataFrame) -> DataFrame:
    """Add ``usual``: the mean ``num`` of past rows of the same zone, weekday and hour, or of all past rows."""
    slot = ["zone", "dayofweek", "hour"]
    means = past.groupBy(*slot).agg(F.avg("num").alias("usual"))
    overall = past.agg(F.avg("num")).first()[0]
    return rows.join(means, slot, "left").withColumn("usual", F.coalesce("usual", F.lit(overall).cast("double")))


def monthly_error(predictions: DataFrame) -> DataFrame:
    """Per month: rows, observed and predicted pickups, and the error of the forecast and of the usual demand."""
    def error(column: str) -> Column:
        miss = F.col(column) - F.col("num")
        return F.sqrt(F.avg(miss * miss))

    return predictions.groupBy(F.col("month").cast("int").alias("month")).agg(
        F.count(F.lit(1)).alias("demand_rows"),
        F.sum("num").cast("bigint").alias("trips"),
        F.sum("prediction").alias("predicted"),
        error("prediction").alias("rmse"),
        error("usual").alias("usual_rmse"),
    )


def feature_importances(model: PipelineModel) -> list[tuple[str, float]]:
    """Each feature's share of the forest's total impurity reduction."""
    vec = model.stages[-1].featureImportances.toArray()
    return [(name, float(vec[i])) for i, name in enumerate(FEATURES)]
