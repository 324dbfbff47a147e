"""What taxi passengers paid, over yearly layouts with different payment codes."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.functions.parsing import parse_decimal
from tripflow.operators.trips import cast_trips, drop_header_rows, filter_bbox
from tripflow.sources.layouts import TripLayout, trim_column_names

# Codes of the ways of payment: letters until 2014, numbers from 2015 on.
PAYMENT_CODES = {
    "card": ["CRD", "1"],
    "cash": ["CSH", "2"],
    "no charge": ["NOC", "3"],
    "dispute": ["DIS", "4"],
}
AMOUNTS = {"fares": "fare_amount", "tips": "tip_amount", "totals": "total_amount"}


def payment_name(code: str) -> Column:
    """Way of payment of a code, blanks and case ignored; ``other`` for unknown codes and NULL."""
    plain = F.upper(F.trim(F.col(code).cast("string")))
    names = [F.when(plain.isin(*codes), name) for name, codes in PAYMENT_CODES.items()]
    return F.coalesce(*names, F.lit("other"))


def payments(raw: DataFrame, layout: TripLayout) -> DataFrame:
    """Pickup time, way of payment and amounts of the trips that cleaning keeps.

    An amount that is NULL or does not read as a decimal number counts as 0.
    """
    raw = trim_column_names(raw)
    types = {name.lower(): kind for name, kind in raw.dtypes}

    def amount(c: str) -> Column:
        return F.coalesce(parse_decimal(c) if types[c] == "string" else F.col(c).cast("double"), F.lit(0.0))

    trips = raw.select(
        *[F.col(source).alias(name) for name, source in layout.fields().items()],
        payment_name("payment_type").alias("payment"),
        *[amount(source).alias(name) for name, source in AMOUNTS.items()],
    )
    kept = filter_bbox(cast_trips(drop_header_rows(trips.withColumn("vendor", F.col("vendor").cast("string")))))
    return kept.select("pickup_time", "payment", *AMOUNTS)


def revenue_by_month(parts: list[DataFrame]) -> DataFrame:
    """Trips and summed amounts per pickup year, month and way of payment."""
    paid = reduce(DataFrame.unionByName, parts)
    return paid.groupBy(F.year("pickup_time").alias("year"), F.month("pickup_time").alias("month"), "payment").agg(
        F.count(F.lit(1)).alias("trips"), *[F.sum(c).alias(c) for c in AMOUNTS]
    )
