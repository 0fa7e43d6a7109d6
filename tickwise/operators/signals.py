"""When a symbol's relative strength index turns overbought or oversold."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwise.functions.indicators import rsi_value
from tickwise.operators.bars import gain_condition, is_float_column, loss_condition, profit
from tickwise.operators.long_windows import window_runs


def rsi_signals(bars: DataFrame, length: str = "24 hours", slide: str = "1 minute", overbought: int = 70, oversold: int = 30) -> DataFrame:
    """window_start, window_end, symbol, signal and rsi of each window whose signal the window before it doesn't have.

    Gain and loss totals are compared, not the rounded index, so an index of
    exactly a limit is no signal. A window without gaining or losing bars has none either.
    """
    floating, delta = is_float_column(bars, "close"), F.col("delta")
    deltas = bars.select("symbol", "ts", profit().alias("delta")).where(gain_condition(delta, floating) | loss_condition(delta))
    runs = window_runs(deltas, ["symbol"], {"gain": F.sum(F.when(delta > 0, delta)), "loss": F.sum(F.when(delta < 0, -delta))},
                       {"gain": F.sum, "loss": F.sum}, length, slide)
    # The index is above a limit if gain / loss is above limit / (100 - limit).
    gain, loss = F.col("gain"), F.col("loss")
    signal = (F.when(gain * (100 - overbought) > loss * overbought, "overbought")
              .when(gain * (100 - oversold) < loss * oversold, "oversold"))

    # Within a block, only windows where the signal changes matter; then few rows of a symbol are left.
    in_block = Window.partitionBy("symbol", "block").orderBy("first")
    states = runs.withColumn("signal", signal).withColumn("is_new", ~F.coalesce(F.lag("signal").over(in_block).eqNullSafe(F.col("signal")), F.lit(False))
                                                          | (F.row_number().over(in_block) == 1))
    turns = (states.withColumn("block_after", F.max("after").over(Window.partitionBy("symbol", "block"))).where("is_new")
             .withColumn("after", F.coalesce(F.lead("first").over(in_block), F.col("block_after"))))
    in_time = Window.partitionBy("symbol").orderBy("first")
    before = F.when(F.lag("after").over(in_time) == F.col("first"), F.lag("signal").over(in_time))
    start = F.timestamp_seconds("first")
    return (turns.withColumn("before", before).where(F.col("signal").isNotNull() & ~F.col("signal").eqNullSafe(F.col("before")))
            .select(start.alias("window_start"), (start + F.expr(f"INTERVAL {length}")).alias("window_end"), "symbol", "signal",
                    rsi_value(gain.cast("double"), loss.cast("double")).alias("rsi")))
