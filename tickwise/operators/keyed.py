"""Aggregates over key-value pairs: sums, means, gain and loss totals, RSI.

Values are doubles, so IEEE rules apply: NaN propagates through sums, +inf
and -inf together give NaN. NaN, null, 0.0 and -0.0 are neither gains nor
losses. Every aggregate is algebraic, so a hot key is combined map-side
before the shuffle and never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwise.functions.indicators import DEFAULT_PERIODS, rsi_value, signed_single_loss
from tickwise.functions.numbers import java_double_text


def _is_gain(value: Column) -> Column:
    return (value > 0) & ~F.isnan(value)


def _is_loss(value: Column) -> Column:
    return value < 0


def key_sum_count(pairs: DataFrame, key: str = "key", value: str = "value") -> DataFrame:
    """``key, total, n``: sum and count of the non-null values of each key."""
    return pairs.groupBy(key).agg(F.sum(value).alias("total"), F.count(value).alias("n"))


def mean_by_key(pairs: DataFrame, key: str = "key", value: str = "value") -> DataFrame:
    """``key, mean`` over non-null values; keys with none have no row."""
    return (pairs.where(F.col(value).isNotNull()).groupBy(key)
            .agg((F.sum(value) / F.count(value)).alias("mean")))


def gain_totals(pairs: DataFrame, key: str = "key", value: str = "value") -> DataFrame:
    """``key, gain``: sum of strictly positive values, for keys with at least one."""
    v = F.col(value)
    return pairs.where(_is_gain(v)).groupBy(key).agg(F.sum(v).alias("gain"))


def loss_totals(pairs: DataFrame, key: str = "key", value: str = "value",
                compat: bool = False) -> DataFrame:
    """``key, loss``: sum of magnitudes of strictly negative values.

    With ``compat`` a key with exactly one loss reports that value unchanged,
    still negative, as a pairwise absolute-value reducer would.
    """
    v = F.col(value)
    out = (pairs.where(_is_loss(v)).groupBy(key)
           .agg(F.sum(F.abs(v)).alias("magnitude"), F.count(v).alias("losses")))
    loss = signed_single_loss(F.col("magnitude"), F.col("losses")) if compat else F.col("magnitude")
    return out.select(key, loss.alias("loss"))


def gain_loss_by_key(pairs: DataFrame, key: str = "key", value: str = "value",
                     compat: bool = False) -> DataFrame:
    """``key, gain, loss`` from one aggregate; a total is null when the key has no such value."""
    v = F.col(value)
    out = pairs.groupBy(key).agg(
        F.sum(F.when(_is_gain(v), v)).alias("gain"),
        F.sum(F.when(_is_loss(v), F.abs(v))).alias("magnitude"),
        F.count_if(_is_loss(v)).alias("losses"))
    loss = signed_single_loss(F.col("magnitude"), F.col("losses")) if compat else F.col("magnitude")
    return out.select(key, "gain", loss.alias("loss"))


def keyed_rsi(pairs: DataFrame, key: str = "key", value: str = "value", compat: bool = False,
              periods: int = DEFAULT_PERIODS) -> DataFrame:
    """``key, gain, loss, rsi`` for keys with at least one gain and one loss."""
    return (gain_loss_by_key(pairs, key, value, compat)
            .where(F.col("gain").isNotNull() & F.col("loss").isNotNull())
            .withColumn("rsi", rsi_value(F.col("gain"), F.col("loss"), periods)))


def mean_report(pairs: DataFrame, key: str = "key", value: str = "value") -> DataFrame:
    """``key, average, line`` with lines 'Key=<k> Average=<v>' (Java double text)."""
    means = mean_by_key(pairs, key, value).withColumnRenamed("mean", "average")
    line = F.concat(F.lit("Key="), F.col(key), F.lit(" Average="), java_double_text(F.col("average")))
    return means.select(key, "average", line.alias("line"))


def gain_loss_report(pairs: DataFrame, key: str = "key", value: str = "value") -> DataFrame:
    """``key, kind, total, line``: one row per key and kind ('gain', 'loss') present.

    Lines read '<k> - <total>'. Both totals come from one aggregate and are
    then unpivoted, so the input is scanned and shuffled once.
    """
    totals = gain_loss_by_key(pairs, key, value)
    unpivoted = totals.select(key, F.inline(F.array(
        F.struct(F.lit("gain").alias("kind"), F.col("gain").alias("total")),
        F.struct(F.lit("loss").alias("kind"), F.col("loss").alias("total")))))
    line = F.concat(F.col(key), F.lit(" - "), java_double_text(F.col("total")))
    return unpivoted.where(F.col("total").isNotNull()).select(key, "kind", "total", line.alias("line"))
