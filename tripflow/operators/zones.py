"""Pickup zones: k-means fit, save and load, nearest-centre assignment, SSE, k sweeps.

Fitting is MLlib's distributed k-means (k-means|| start, Lloyd iterations)
on unscaled ``[latitude, longitude]`` in degrees.  Only the k centres reach
the driver.

Assignment is exact and stays in the JVM.  The map is cut into cells, and each
cell lists the few centres that can be nearest to a point in it.  This index is
broadcast, and each point is compared with its cell's centres only.  An exact tie
goes to the lower zone id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from pyspark import StorageLevel
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.operators.parts import bounded_parts

Centers = list[tuple[float, float]]

# Map cells per side of the index of centres, and how far a rounded cell number can be off, in degrees.
CELLS = 128
CELL_SLACK = 1e-9

# Points that a task of a zone fit keeps in memory, about 250 bytes each.
POINTS_PER_TASK = 1_000_000

# For fits of many k side by side: how far in degrees a centre may still move at the end, places to start from
# for each centre of the largest model, and neighbouring points compared at a time.
TOLERANCE = 1e-4
CANDIDATES = 4
BLOCK = 256


def point_features(df: DataFrame, lat: str = "pickup_latitude", lon: str = "pickup_longitude") -> DataFrame:
    """``features = [latitude, longitude]``, unscaled, and nothing else."""
    return VectorAssembler(inputCols=[lat, lon], outputCol="features").transform(df.select(lat, lon)).select(
        "features"
    )


def fit_zones(points: DataFrame, k: int = 150, max_iter: int = 3, seed: int = 42) -> KMeansModel:
    """Euclidean k-means on ``features``; the seed is always passed so refits agree.

    MLlib reads its input three times before it keeps the points itself, and once
    more at the end.  The dealt coordinates, 16 bytes a point, are therefore kept
    meanwhile.  The solver is named, because MLlib would read all points once more
    to choose it.
    """
    point = vector_to_array("features")
    places = points.select(point[0].alias("latitude"), point[1].alias("longitude"))
    dealt = bounded_parts(places, POINTS_PER_TASK, places.columns).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        features = point_features(dealt, *places.columns)
        return KMeans(k=k, maxIter=max_iter, seed=seed, featuresCol="features", solver="row").fit(features)
    finally:
        dealt.unpersist()


def save_zones(model: KMeansModel, path: str) -> None:
    model.save(path)


def load_zones(path: str) -> KMeansModel:
    return KMeansModel.load(path)


def model_centers(model: KMeansModel) -> Centers:
    return [(float(c[0]), float(c[1])) for c in model.clusterCenters()]


def centers_frame(spark: SparkSession, centers: Centers) -> DataFrame:
    """Centres in id order as ``(zone, latitude, longitude)``."""
    rows = [(i, lat, lon) for i, (lat, lon) in enumerate(centers)]
    return spark.createDataFrame(rows, "zone int, latitude double, longitude double")


def candidate_centers(centers: Centers) -> tuple[np.ndarray, np.ndarray, pa.Table]:
    """The map cells around the centres, with the centres that can be nearest to a point of each.

    Returns the lower corner and the size of a cell, and a table of ``cell``
    (number, by latitude, then longitude) and ``near``.  A centre is listed
    unless another one is nearer to the whole cell.  Cell -1 stands for the rest
    of the world and lists all centres.
    """
    table = np.asarray(centers, dtype="float64").reshape(-1, 2)
    margin = 0.02 + 0.2 * np.ptp(table, axis=0)
    corner = table.min(axis=0) - margin
    size = (np.ptp(table, axis=0) + 2 * margin) / CELLS
    cell = np.stack(np.divmod(np.arange(CELLS * CELLS), CELLS), axis=1)
    low = corner + cell * size - CELL_SLACK
    high = low + size + 2 * CELL_SLACK
    least, most = np.zeros((len(cell), len(table))), np.zeros((len(cell), len(table)))
    for d in range(2):
        below, above = low[:, d, None] - table[None, :, d], table[None, :, d] - high[:, d, None]
        least += np.maximum(0, np.maximum(below, above)) ** 2
        most += np.maximum(np.abs(below), np.abs(above)) ** 2
    row, zone = np.nonzero(np.vstack([least <= most.min(axis=1, keepdims=True), np.ones(len(table), bool)]))
    ends = np.append(0, np.cumsum(np.bincount(row, minlength=len(cell) + 1))).astype(np.int32)
    places = [pa.array(table[zone, 0]), pa.array(table[zone, 1]), pa.array(zone.astype(np.int32))]
    near = pa.ListArray.from_arrays(pa.array(ends), pa.StructArray.from_arrays(places, ["lat", "lon", "zone"]))
    return corner, size, pa.table({"_cell": np.append(np.arange(len(cell)), -1), "_near": near})


def with_nearest(df: DataFrame, centers: Centers, lat: str, lon: str) -> DataFrame:
    """Add ``_nearest``: the nearest centre's squared distance ``d2`` and ``zone``, NULL without a position."""
    if not centers:
        return df.withColumn("_nearest", F.lit(None).cast("struct<d2: double, zone: int>"))
    corner, size, cells = candidate_centers(centers)
    place = [F.floor((F.col(c) - F.lit(float(o))) / F.lit(float(s))) for c, o, s in zip((lat, lon), corner, size, strict=True)]
    inside = place[0].between(0, CELLS - 1) & place[1].between(0, CELLS - 1)
    index = df.sparkSession.createDataFrame(cells)
    found = df.withColumn("_cell", F.when(inside, place[0] * CELLS + place[1]).otherwise(-1)).join(F.broadcast(index), "_cell", "left")

    def measured(center: Column) -> Column:
        dlat, dlon = F.col(lat) - center["lat"], F.col(lon) - center["lon"]
        return F.struct((dlat * dlat + dlon * dlon).alias("d2"), center["zone"].alias("zone"))

    known = ~(F.col(lat).isNull() | F.col(lon).isNull() | F.isnan(lat) | F.isnan(lon))
    nearest = F.when(known, F.array_min(F.transform("_near", measured)))
    return found.withColumn("_nearest", nearest).drop("_cell", "_near")


def assign_zones(
    df: DataFrame, centers: Centers, lat: str = "pickup_latitude", lon: str = "pickup_longitude", name: str = "zone"
) -> DataFrame:
    """Add the nearest zone id to every row; one row out per row in, no shuffle."""
    return with_nearest(df, centers, lat, lon).withColumn(name, F.col("_nearest.zone")).drop("_nearest")


def zone_sse(df: DataFrame, centers: Centers, lat: str = "pickup_latitude", lon: str = "pickup_longitude") -> DataFrame:
    """Sum of squared distances to the nearest centre, and the number of points."""
    near = with_nearest(df.select(lat, lon), centers, lat, lon)
    return near.agg(F.sum("_nearest.d2").alias("sse"), F.count(F.lit(1)).alias("points"))


def sweep_k(
    points_by_end: dict[str, DataFrame],
    ks: list[int],
    max_iter: int = 10,
    seed: int = 42,
    parallelism: int | None = None,
) -> list[tuple[str, int, float]]:
    """One k-means fit per (end, k); returns ``(end, k, sse)``, the cost of the fitted centres.

    All fits of an end advance together: each iteration is one pass over the
    points, whatever the number of fits.  The points are dealt into
    ``parallelism`` parts (by default four per core), each a strip of the map,
    cached once and released after.

    Trips often share a point, above all at the airport.  Each distinct point
    is read once, with its number of trips as weight.  Without points every cost is 0.
    """
    costs = {}
    for end, df in points_by_end.items():
        parts = parallelism or 4 * df.sparkSession.sparkContext.defaultParallelism
        strips = coordinates(weighted_points(df)).repartitionByRange(parts, "x").sortWithinPartitions("y", "x")
        cached = strips.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            count = cached.count()
            costs[end] = fitted_costs(cached, fit_together(cached, count, ks, max_iter, seed)) if count else dict.fromkeys(ks, 0.0)
        finally:
            cached.unpersist()
    return [(end, k, costs[end][k]) for end in points_by_end for k in ks]


def weighted_points(points: DataFrame) -> DataFrame:
    """Each distinct point of ``features`` once, with its number of rows as ``weight``."""
    return points.groupBy("features").agg(F.count(F.lit(1)).cast("double").alias("weight"))


def coordinates(points: DataFrame) -> DataFrame:
    """Weighted points as ``x``, ``y`` and ``weight``."""
    point = vector_to_array("features")
    return points.select(point[0].alias("x"), point[1].alias("y"), "weight")


def fit_together(points: DataFrame, count: int, ks: list[int], max_iter: int, seed: int) -> dict[int, np.ndarray]:
    """Centres of one k-means model for each of ``ks``, fitted side by side.

    Like MLlib's fits they end after ``max_iter`` iterations or when no centre moves
    by more than ``TOLERANCE``; a centre without points stays where it is.
    """
    starts = spread_starts(*start_candidates(points, count, max(ks), seed), max(ks), seed)
    centers = {k: starts[:k] for k in ks}
    for _ in range(max_iter):
        sums = nearest_sums(points, centers)
        moved = 0.0
        for k, found in sums.items():
            held = found[:, 0] > 0
            means = centers[k].copy()
            means[held] = found[held, 1:3] / found[held, :1]
            moved = max(moved, float(((means - centers[k]) ** 2).sum(axis=1).max()))
            centers[k] = means
        if moved <= TOLERANCE**2:
            break
    return centers


def start_candidates(points: DataFrame, count: int, most: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Places to start up to ``most`` centres from, and their weights: the points, or if they are many, MLlib's centres of them."""
    if count <= CANDIDATES * most:
        rows = np.array(points.orderBy("x", "y").collect(), dtype="float64").reshape(-1, 3)
        return rows[:, :2], rows[:, 2]
    features = VectorAssembler(inputCols=["x", "y"], outputCol="features").transform(points)
    model = KMeans(k=CANDIDATES * most, maxIter=1, seed=seed, featuresCol="features", weightCol="weight").fit(features)
    places = np.array(model.clusterCenters())
    return places, nearest_sums(points, {0: places})[0][:, 0]


def spread_starts(places: np.ndarray, weight: np.ndarray, most: int, seed: int) -> np.ndarray:
    """Up to ``most`` different places in the order in which k-means++ draws them, so that any first k are its start for k.

    Of a few draws the one that lowers the cost most is taken.
    """
    rng = np.random.default_rng(seed)
    chosen = [int(rng.choice(len(places), p=weight / weight.sum()))]
    near = ((places - places[chosen[0]]) ** 2).sum(axis=1)
    while len(chosen) < most and (cost := near * weight).sum() > 0:
        drawn = rng.choice(len(places), size=2 + int(np.log(most)), p=cost / cost.sum())
        after = np.minimum(near, ((places[drawn, None, :] - places[None, :, :]) ** 2).sum(axis=2))
        best = int((after @ weight).argmin())
        chosen.append(int(drawn[best]))
        near = after[best]
    return places[chosen]


def fitted_costs(points: DataFrame, centers: dict[int, np.ndarray]) -> dict[int, float]:
    """Sum of squared distances of weighted points to the nearest centre, for every model in one pass.

    A fit's own summary gives the cost before its last update of the centres,
    which differs unless the fit has converged.
    """
    places = coordinates(points) if "features" in points.columns else points
    return {k: float(found[:, 3].sum()) for k, found in nearest_sums(places, centers).items()}


def nearest_sums(points: DataFrame, centers: dict[int, np.ndarray]) -> dict[int, np.ndarray]:
    """For every model, what its centres gather in one pass over weighted points.

    A row per centre: weight, weighted sums of x and y, and cost.  A model's cost is
    spread over its rows in no fixed way; only their sum has a meaning.
    """
    table = np.concatenate(list(centers.values()))
    begin = np.cumsum([0, *[len(c) for c in centers.values()]])

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(table), 4))
        for batch in batches:
            rows = np.stack([c.to_numpy(zero_copy_only=False) for c in batch.columns], axis=1)
            for at in range(0, len(rows), BLOCK):
                add_block(total, rows[at : at + BLOCK], table, begin[:-1])
        used = np.flatnonzero(total.any(axis=1))
        yield pa.RecordBatch.from_arrays([pa.array(used), *[pa.array(total[used, c]) for c in range(4)]], ["center", *names])

    names = ["weight", "x", "y", "cost"]
    sums = points.select("x", "y", "weight").mapInArrow(partial, "center long, weight double, x double, y double, cost double")
    found = sums.groupBy("center").agg(*[F.sum(c).alias(c) for c in names]).toArrow()
    total = np.zeros((len(table), 4))
    total[found["center"].to_numpy()] = np.stack([found[c].to_numpy() for c in names], axis=1)
    return {k: total[begin[i] : begin[i + 1]] for i, k in enumerate(centers)}


def add_block(total: np.ndarray, rows: np.ndarray, table: np.ndarray, begin: np.ndarray) -> None:
    """Add neighbouring points (x, y, weight) to the sums of their nearest centre in each model.

    ``begin`` holds each model's first row in ``table``.  Only centres that can be
    nearest to a point of the block's rectangle are compared with its points.
    """
    low, high = rows[:, :2].min(axis=0), rows[:, :2].max(axis=0)
    least = (np.maximum(0, np.maximum(low - table, table - high)) ** 2).sum(axis=1)
    most = (np.maximum(np.abs(table - low), np.abs(table - high)) ** 2).sum(axis=1)
    size = np.diff(np.append(begin, len(table)))
    near = np.flatnonzero(least <= np.repeat(np.minimum.reduceat(most, begin), size) * (1 + 1e-9))
    model = np.repeat(np.arange(len(begin)), size)[near]
    first = np.flatnonzero(np.diff(model, prepend=-1))
    count = np.diff(np.append(first, len(near)))
    # Small numbers around the block's middle keep the distances exact.
    middle = (low + high) / 2
    center = table[near] - middle
    norm = (center**2).sum(axis=1)
    step = max(1, 1_000_000 // len(near))
    for at in range(0, len(rows), step):
        part = rows[at : at + step]
        place, weight = part[:, :2] - middle, part[:, 2]
        distance = norm[:, None] - 2 * center @ place.T
        best = np.minimum.reduceat(distance, first, axis=0)
        mine = (distance == np.repeat(best, count, axis=0)).astype("float64")
        if mine.sum() > best.size:  # a point as near to several centres is shared among them
            mine /= np.repeat(np.add.reduceat(mine, first, axis=0), count, axis=0)
        total[near, :3] += mine @ np.column_stack([weight, part[:, :2] * weight[:, None]])
        total[near[first], 3] += np.maximum(best + (place**2).sum(axis=1), 0) @ weight
