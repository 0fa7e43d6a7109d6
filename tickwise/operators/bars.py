"""Row-level operators on quote bars: symbol filter, profit, gain and loss bars.

They work on the landed ``quote_bars`` table (decimal prices, exact deltas)
and on decoded quotes (double prices) alike. None of them shuffles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickwise.functions.numbers import profit_text
from tickwise.functions.windows import duration_seconds, utc_day


def symbol_filter(df: DataFrame, symbol: str, symbol_col: str = "symbol") -> DataFrame:
    """Rows whose symbol equals ``symbol`` exactly: case-sensitive, untrimmed.

    The equality reaches the Parquet scan as a pushed filter.
    """
    return df.where(F.col(symbol_col) == F.lit(symbol))


def profit(close: str = "close", open_: str = "open") -> Column:
    """close - open; exact for decimal prices, null when either is null."""
    return F.col(close) - F.col(open_)


def with_profit(df: DataFrame, name: str = "delta") -> DataFrame:
    """Add the bar profit ``close - open`` as column ``name``."""
    return df.withColumn(name, profit())


def is_float_column(df: DataFrame, name: str) -> bool:
    return isinstance(df.schema[name].dataType, (T.DoubleType, T.FloatType))


def gain_condition(delta: Column, floating: bool) -> Column:
    """Strictly positive; NaN is no gain (Spark orders NaN above every number)."""
    return (delta > 0) & ~F.isnan(delta) if floating else delta > 0


def loss_condition(delta: Column) -> Column:
    """Strictly negative; NaN and both zeros are no loss."""
    return delta < 0


def bar_profit(bars: DataFrame) -> DataFrame:
    """``symbol, ts, delta`` for every bar, repeated bars kept, null when a price is missing."""
    return bars.select("symbol", "ts", profit().alias("delta"))


def gain_bars(bars: DataFrame) -> DataFrame:
    """Bars that closed above their open."""
    delta = profit()
    return bars.where(gain_condition(delta, is_float_column(bars, "close"))).select(
        "symbol", "ts", delta.alias("delta"))


def loss_bars(bars: DataFrame) -> DataFrame:
    """Bars that closed below their open; delta stays negative."""
    delta = profit()
    return bars.where(loss_condition(delta)).select("symbol", "ts", delta.alias("delta"))


def formatted_profit(bars: DataFrame) -> DataFrame:
    """Bar profit as a double and as display text with four decimals and no leading zero."""
    delta = profit()
    return (bars.where(F.col("open").isNotNull() & F.col("close").isNotNull())
            .select("symbol", "ts", delta.cast("double").alias("delta"),
                    profit_text(delta).alias("profit_text")))


def arrival_lag(bars: DataFrame, threshold: str = "5 minutes", time_col: str = "ts",
                arrival_col: str = "received_at") -> DataFrame:
    """How promptly each symbol's bars landed, per UTC day of bar time.

    Columns: ``symbol, day, bars, late_bars, max_lag_seconds``, where a bar
    is late when it landed more than ``threshold`` after its bar time and
    the lag is ``received_at - ts``. Every bar counts, repeats included.
    One partial-then-final aggregate, so a hot symbol is combined map-side.
    """
    lag_us = F.unix_micros(arrival_col) - F.unix_micros(time_col)
    limit_us = F.lit(duration_seconds(threshold) * 1_000_000)
    return (bars.select("symbol", utc_day(time_col).alias("day"), lag_us.alias("lag_us"))
            .groupBy("symbol", "day")
            .agg(F.count(F.lit(1)).alias("bars"),
                 F.count_if(F.col("lag_us") > limit_us).alias("late_bars"),
                 (F.max("lag_us") / F.lit(1_000_000.0)).alias("max_lag_seconds")))
