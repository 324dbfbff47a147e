"""Whether one service's demand follows another's, apart from the patterns that both share.

Demand of every service rises and falls with the hour, the weekday and the
season.  The mean of the same hour, weekday and month is therefore taken from
each hourly count, and only the remainders are correlated, at several lags.
All tables here have at most one row per service and hour.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.functions.parsing import hour_start

PATTERN = [F.year, F.month, F.weekday]


def hourly_service_counts(service_trips: DataFrame) -> DataFrame:
    """Trips per service and clock hour, as day number and hour of day."""
    timed = service_trips.where(F.col("pickup_time").isNotNull())
    counts = timed.groupBy("service", hour_start("pickup_time").alias("at")).agg(F.count(F.lit(1)).alias("num"))
    return counts.select("service", F.col("at").cast("date").alias("day"), F.hour("at").alias("hour"), "num")


def lagged_impact(
    counts: DataFrame, baseline: str = "taxi", others: tuple[str, ...] = ("uber", "lyft", "bike"), lags: int = 24
) -> DataFrame:
    """Per other service and lag in hours: pairs of hours and the correlation of the remainders.

    ``counts`` has ``service``, ``day``, ``hour`` and ``num``.  Only days on
    which both services have trips are used, and their hours without trips
    count 0.  At positive lags the baseline follows.  The correlation is NULL
    with fewer than two pairs or where one side does not vary.
    """
    days = counts.groupBy("day").agg(F.collect_set("service").alias("services"))
    other = F.explode(F.array(*[F.lit(s) for s in others])).alias("other")
    shared = days.where(F.array_contains("services", baseline)).select("day", "services", other)
    shared = shared.where(F.expr("array_contains(services, other)"))
    hours = shared.select("day", "other", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour"))
    both = hours.select("*", F.explode(F.array(F.col("other"), F.lit(baseline))).alias("service"))
    filled = both.join(counts, ["service", "day", "hour"], "left").na.fill(0, ["num"])

    pattern = ["other", "service", "hour", *[part("day").alias(f"p{k}") for k, part in enumerate(PATTERN)]]
    usual = filled.groupBy(*pattern).agg(F.avg("num").alias("usual"))
    keyed = filled.withColumns({f"p{k}": part("day") for k, part in enumerate(PATTERN)})
    rest = keyed.join(usual, ["other", "service", "hour", *[f"p{k}" for k in range(len(PATTERN))]]).select(
        "other", "service", (F.unix_date("day") * 24 + F.col("hour")).alias("t"), (F.col("num") - F.col("usual")).alias("rest")
    )
    lag = F.explode(F.sequence(F.lit(-lags), F.lit(lags))).alias("lag")
    own = rest.where(F.col("service") == F.col("other")).select("other", "t", F.col("rest").alias("x"), lag)
    base = rest.where(F.col("service") == baseline).select("other", F.col("t").alias("then"), F.col("rest").alias("y"))
    pairs = own.withColumn("then", F.col("t") + F.col("lag")).join(base, ["other", "then"])
    found = pairs.groupBy("other", "lag").agg(
        F.count(F.lit(1)).alias("pairs"),
        F.covar_samp("x", "y").alias("cov"),
        F.stddev_samp("x").alias("sx"),
        F.stddev_samp("y").alias("sy"),
    )
    names = counts.sparkSession.createDataFrame([(s,) for s in others], "other string").select("other", lag)
    varies = (F.col("pairs") >= 2) & (F.col("sx") > 0) & (F.col("sy") > 0)
    return names.join(found, ["other", "lag"], "left").select(
        F.col("other").alias("service"),
        "lag",
        F.coalesce("pairs", F.lit(0)).cast("bigint").alias("pairs"),
        F.when(varies, F.try_divide(F.col("cov"), F.col("sx") * F.col("sy"))).alias("correlation"),
    )
