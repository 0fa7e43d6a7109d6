"""Sums of doubles that don't depend on the order of the rows."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Doubles are added as whole multiples of a power of two. One power serves so many binary orders of magnitude.
ORDERS, DIGITS = 8, 53


@F.arrow_udf(T.DoubleType())
def _rounded(sums: pa.Array) -> pa.Array:
    """The total of whole numbers in units of 2^(ORDERS * order - DIGITS), rounded once."""
    def total(groups: list[dict] | None) -> float | None:
        if groups is None:
            return None
        lowest = min((g["order"] for g in groups), default=0)
        whole, power = sum(int(g["units"]) << ORDERS * (g["order"] - lowest) for g in groups), ORDERS * lowest - DIGITS
        try:
            # Python rounds the quotient of two whole numbers correctly, whatever their size.
            return whole / (1 << -power) if power < 0 else float(whole << power)
        except OverflowError:
            return float("inf") if whole > 0 else float("-inf")

    return pa.array([total(row.as_py()) for row in sums], pa.float64())


def _units(value: Column, order: Column) -> Column:
    """``value`` as a whole number of units. Two factors, as a single power of two could leave the doubles."""
    power = DIGITS - ORDERS * order
    half = F.floor(power / 2)
    return (value * F.pow(F.lit(2.0), half) * F.pow(F.lit(2.0), power - half)).cast("long").cast("decimal(20,0)")


def exact_totals(pairs: DataFrame, key: str = "key", value: str = "value") -> DataFrame:
    """``key``, total, gain (of values above 0) and loss (magnitude of those below), each rounded once from the exact sum.

    Null without such values. NaN, or both infinities, make a total NaN. Each key has
    at most 270 groups of values of similar size, which are added up before the shuffle.
    """
    v = F.col("value")
    finite = ~F.isnan(v) & (F.abs(v) != float("inf"))
    groups = (pairs.select(F.col(key).alias("key"), F.col(value).cast("double").alias("value"))
              .withColumn("order", F.when(finite & (v != 0), F.floor(F.floor(F.log2(F.abs(v))) / ORDERS)).otherwise(0).cast("int"))
              .withColumn("units", F.when(finite, _units(v, F.col("order"))))
              .groupBy("key", "order").agg(
                  F.sum(F.when(v > 0, F.col("units"))).alias("up"), F.sum(F.when(v < 0, -F.col("units"))).alias("down"),
                  F.count("units").alias("finite"), F.count_if(F.isnan(v)).alias("nan"),
                  F.count_if(v == float("inf")).alias("highest"), F.count_if(v == float("-inf")).alias("lowest")))

    def part(units: Column, wanted: Column) -> Column:
        return F.collect_list(F.when(wanted, F.struct("order", units.cast("decimal(38,0)").alias("units"))))

    up, down = F.col("up"), F.col("down")
    by_key = groups.groupBy("key").agg(
        part(F.coalesce(up, F.lit(0)) - F.coalesce(down, F.lit(0)), F.col("finite") > 0).alias("all"),
        part(up, up.isNotNull()).alias("ups"), part(down, down.isNotNull()).alias("downs"),
        *[F.sum(c).alias(c) for c in ("nan", "highest", "lowest")])
    infinite, nan = F.lit(float("inf")), F.lit(float("nan"))
    highest, lowest = F.col("highest") > 0, F.col("lowest") > 0

    def rounded(parts: str) -> Column:
        return _rounded(F.when(F.size(parts) > 0, F.col(parts)))

    totals = by_key.select("key", "nan", "highest", "lowest", rounded("all").alias("all"), rounded("ups").alias("ups"), rounded("downs").alias("downs"))
    return totals.select(F.col("key").alias(key), F.when((F.col("nan") > 0) | (highest & lowest), nan).when(highest, infinite).when(lowest, -infinite)
                         .otherwise(F.col("all")).alias("total"),
                         F.when(highest, infinite).otherwise(F.col("ups")).alias("gain"), F.when(lowest, infinite).otherwise(F.col("downs")).alias("loss"))
