"""Windowed and whole-span aggregates over quote bars.

Every operator is one declarative aggregate: ``F.window`` expands each bar
into the windows that hold it, a partial aggregate runs before the shuffle,
and the final aggregate runs per (window, symbol). The same code runs on a
batch table or a stream. Means divide an exact sum (decimal for landed bars)
by a count, so results do not depend on summation order.

Hot symbols cost nothing extra: grouping keys include the window, and the
partial aggregate collapses each task's rows per key before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwise.functions.indicators import DEFAULT_PERIODS, rsi_value, signed_single_loss
from tickwise.functions.windows import flatten_window, sliding_window
from tickwise.operators.bars import gain_condition, is_float_column, loss_condition, profit

LENGTH = "10 minutes"
SLIDE = "5 minutes"


def exact_mean(value: Column) -> Column:
    """sum / count of the non-null values; null when there are none."""
    n = F.count(value)
    return F.when(n > 0, F.sum(value).cast("double") / n)


def _window(time_col: str, length: str, slide: str | None) -> Column:
    return sliding_window(time_col, length, slide).alias("window")


def moving_average(bars: DataFrame, length: str = LENGTH, slide: str | None = SLIDE,
                   time_col: str = "ts", keep_window: bool = False) -> DataFrame:
    """Mean close per symbol and window; bars without a close are ignored.

    Columns: window_start, window_end, symbol, avg_close.
    """
    out = (bars.where(F.col("close").isNotNull())
           .groupBy(_window(time_col, length, slide), "symbol")
           .agg(exact_mean(F.col("close")).alias("avg_close")))
    return out if keep_window else flatten_window(out)


def average_profit(bars: DataFrame, length: str = LENGTH, slide: str | None = SLIDE,
                   time_col: str = "ts", keep_window: bool = False) -> DataFrame:
    """Mean close - open per symbol and window over bars with both prices; flat bars count."""
    out = (bars.select(time_col, "symbol", profit().alias("delta"))
           .where(F.col("delta").isNotNull())
           .groupBy(_window(time_col, length, slide), "symbol")
           .agg(exact_mean(F.col("delta")).alias("avg_profit")))
    return out if keep_window else flatten_window(out)


def top_profit(bars: DataFrame, length: str = LENGTH, slide: str | None = SLIDE,
               time_col: str = "ts") -> DataFrame:
    """The symbol with the greatest mean profit per window, even when negative.

    Ties go to the greatest symbol in binary order; NaN ranks above numbers.
    The second aggregate is keyed by window only, but it is algebraic (a max
    over structs), so it also combines partially before its shuffle.
    """
    per_symbol = average_profit(bars, length, slide, time_col, keep_window=True)
    best = (per_symbol.groupBy("window")
            .agg(F.max(F.struct("avg_profit", "symbol")).alias("best")))
    return flatten_window(best.select(
        "window", F.col("best.symbol").alias("symbol"), F.col("best.avg_profit").alias("avg_profit")))


def _gain_loss_aggs(df: DataFrame, floating: bool) -> list[Column]:
    delta = F.col("delta")
    is_gain = gain_condition(delta, floating)
    is_loss = loss_condition(delta)
    return [
        F.sum(F.when(is_gain, delta)).cast("double").alias("gain"),
        F.sum(F.when(is_loss, -delta)).cast("double").alias("loss_magnitude"),
        F.count_if(is_loss).alias("loss_count"),
    ]


def _deltas(bars: DataFrame, time_col: str) -> DataFrame:
    return (bars.select(time_col, "symbol", profit().alias("delta"))
            .where(F.col("delta").isNotNull()))


def _loss(compat: bool) -> Column:
    if compat:
        return signed_single_loss(F.col("loss_magnitude"), F.col("loss_count"))
    return F.col("loss_magnitude")


def gain_loss_totals(bars: DataFrame, length: str = LENGTH, slide: str | None = SLIDE,
                     time_col: str = "ts", compat: bool = False) -> DataFrame:
    """Gain and loss totals per symbol and window in one aggregate (window kept as a struct).

    ``loss`` is the sum of magnitudes; with ``compat`` a lone losing bar keeps
    its negative delta. Either total is null when the window has no such bar.
    """
    floating = is_float_column(bars, "close")
    return (_deltas(bars, time_col)
            .groupBy(_window(time_col, length, slide), "symbol")
            .agg(*_gain_loss_aggs(bars, floating))
            .select("window", "symbol", "gain", _loss(compat).alias("loss")))


def window_gains(bars: DataFrame, length: str = LENGTH, slide: str | None = SLIDE,
                 time_col: str = "ts") -> DataFrame:
    """Total positive profit per symbol and window, for windows with a gaining bar."""
    floating = is_float_column(bars, "close")
    out = (_deltas(bars, time_col).where(gain_condition(F.col("delta"), floating))
           .groupBy(_window(time_col, length, slide), "symbol")
           .agg(F.sum("delta").cast("double").alias("gain")))
    return flatten_window(out)


def window_losses(bars: DataFrame, length: str = LENGTH, slide: str | None = SLIDE,
                  time_col: str = "ts", compat: bool = False) -> DataFrame:
    """Total magnitude of negative profit per symbol and window, for windows with a losing bar."""
    out = (_deltas(bars, time_col).where(loss_condition(F.col("delta")))
           .groupBy(_window(time_col, length, slide), "symbol")
           .agg(F.sum(-F.col("delta")).cast("double").alias("loss_magnitude"),
                F.count("delta").alias("loss_count"))
           .select("window", "symbol", _loss(compat).alias("loss")))
    return flatten_window(out)


def gain_loss_join(bars: DataFrame, length: str = LENGTH, slide: str | None = SLIDE,
                   time_col: str = "ts", compat: bool = False) -> DataFrame:
    """Gain and loss of each symbol and window that has both.

    Equivalent to joining the gain and loss totals on (window, symbol), but
    computed as one conditional aggregate: one shuffle, no join, and in a
    stream a quiet side never holds the other back.
    """
    out = (gain_loss_totals(bars, length, slide, time_col, compat)
           .where(F.col("gain").isNotNull() & F.col("loss").isNotNull()))
    return flatten_window(out)


def join_totals(gains: DataFrame, losses: DataFrame,
                keys: tuple[str, ...] = ("window_start", "window_end", "symbol")) -> DataFrame:
    """Inner join of separately computed gain and loss totals on window and symbol.

    For callers that already hold the two tables (for example outputs of
    ``window_gains`` and ``window_losses``). Both sides are keyed one row per
    (window, symbol), so the join is one-to-one; when one bar table is the
    source, ``gain_loss_join`` gets the same rows from a single aggregate.
    """
    return gains.join(losses, list(keys), "inner").select(*keys, "gain", "loss")


def rsi(bars: DataFrame, length: str = LENGTH, slide: str | None = SLIDE, time_col: str = "ts",
        compat: bool = False, periods: int = DEFAULT_PERIODS, keep_window: bool = False) -> DataFrame:
    """Relative strength index per symbol and window with both a gain and a loss.

    Columns: window_start, window_end, symbol, gain, loss, rsi.
    """
    out = (gain_loss_totals(bars, length, slide, time_col, compat)
           .where(F.col("gain").isNotNull() & F.col("loss").isNotNull())
           .withColumn("rsi", rsi_value(F.col("gain"), F.col("loss"), periods)))
    return out if keep_window else flatten_window(out)


def _indicator_aggs(floating: bool) -> list[Column]:
    delta = F.col("delta")
    return [
        F.count(F.lit(1)).alias("bars"),
        exact_mean(F.col("close")).alias("avg_close"),
        exact_mean(delta).alias("avg_profit"),
        F.sum(F.when(gain_condition(delta, floating), delta)).cast("double").alias("gain"),
        F.sum(F.when(loss_condition(delta), -delta)).cast("double").alias("loss"),
    ]


def window_indicators(bars: DataFrame, length: str = LENGTH, slide: str | None = SLIDE,
                      time_col: str = "ts", periods: int = DEFAULT_PERIODS,
                      keep_window: bool = False) -> DataFrame:
    """Every per-window measure of a symbol in one row, from one aggregate.

    Columns: window_start, window_end, symbol, bars, avg_close, avg_profit,
    gain, loss, rsi. Measures with no qualifying bar are null.
    """
    floating = is_float_column(bars, "close")
    out = (bars.select(time_col, "symbol", "close", profit().alias("delta"))
           .groupBy(_window(time_col, length, slide), "symbol")
           .agg(*_indicator_aggs(floating))
           .withColumn("rsi", F.when(F.col("gain").isNotNull() & F.col("loss").isNotNull(),
                                     rsi_value(F.col("gain"), F.col("loss"), periods))))
    return out if keep_window else flatten_window(out)


def top_profit_with_indicators(bars: DataFrame, length: str = LENGTH, slide: str | None = SLIDE,
                               time_col: str = "ts") -> DataFrame:
    """Each window's most profitable symbol with its mean profit, mean close and RSI."""
    per_symbol = (window_indicators(bars, length, slide, time_col, keep_window=True)
                  .where(F.col("avg_profit").isNotNull()))
    best = per_symbol.groupBy("window").agg(
        F.max(F.struct("avg_profit", "symbol", "avg_close", "rsi")).alias("best"))
    return flatten_window(best.select(
        "window", F.col("best.symbol").alias("symbol"), F.col("best.avg_profit").alias("avg_profit"),
        F.col("best.avg_close").alias("avg_close"), F.col("best.rsi").alias("rsi")))


def window_quote_count(bars: DataFrame, length: str = LENGTH, slide: str | None = SLIDE,
                       time_col: str = "ts") -> DataFrame:
    """Number of bars per window across all symbols; every row counts."""
    out = bars.groupBy(_window(time_col, length, slide)).agg(F.count(F.lit(1)).alias("bars"))
    return flatten_window(out)


def window_volume_total(bars: DataFrame, length: str = LENGTH, slide: str | None = SLIDE,
                        time_col: str = "ts") -> DataFrame:
    """Total non-null volume per window across all symbols (null if all are null)."""
    out = bars.groupBy(_window(time_col, length, slide)).agg(F.sum("volume").alias("volume"))
    return flatten_window(out)


def symbol_mean_close(bars: DataFrame) -> DataFrame:
    """Mean close per symbol over the whole span: ``symbol, bars, avg_close``."""
    return (bars.where(F.col("close").isNotNull()).groupBy("symbol")
            .agg(F.count("close").alias("bars"), exact_mean(F.col("close")).alias("avg_close")))


def symbol_gain_loss_totals(bars: DataFrame, periods: int = DEFAULT_PERIODS) -> DataFrame:
    """Whole-span gain, loss, flat-bar count and RSI per symbol."""
    floating = is_float_column(bars, "close")
    delta = F.col("delta")
    return (bars.select("symbol", profit().alias("delta")).where(delta.isNotNull())
            .groupBy("symbol")
            .agg(F.sum(F.when(gain_condition(delta, floating), delta)).cast("double").alias("gain"),
                 F.sum(F.when(loss_condition(delta), -delta)).cast("double").alias("loss"),
                 F.count_if(delta == 0).alias("flat"))
            .withColumn("rsi", F.when(F.col("gain").isNotNull() & F.col("loss").isNotNull(),
                                      rsi_value(F.col("gain"), F.col("loss"), periods))))
