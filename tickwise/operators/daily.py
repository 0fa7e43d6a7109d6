"""Daily price records and what can be told from them.

A symbol's days are few however many bars it has, so everything after the
first aggregate is small and windows over a symbol's days stay cheap.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwise.functions.windows import utc_day


def daily_candles(bars: DataFrame) -> DataFrame:
    """One price record per symbol and UTC day: ``symbol, day, open, high, low, close, volume``.

    ``open`` is the first price by bar time (ties: the bar that landed first,
    then the lowest), ``close`` the last (ties: landed last, then the highest).
    Nulls are ignored; repeated bars count again in ``volume``.
    """
    def timed(price: str) -> Column:
        return F.when(F.col(price).isNotNull(), F.struct("ts", "received_at", price))

    return (bars.groupBy("symbol", utc_day("ts").alias("day"))
            .agg(F.min(timed("open"))["open"].alias("open"), F.max("high").alias("high"), F.min("low").alias("low"),
                 F.max(timed("close"))["close"].alias("close"), F.sum("volume").alias("volume")))


def with_change(candles: DataFrame) -> DataFrame:
    """Add ``prev_close``, the latest earlier close of the symbol, and ``change_pct`` against it."""
    earlier = Window.partitionBy("symbol").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    change = 100 * (F.col("close") - F.col("prev_close")).cast("double") / F.col("prev_close").cast("double")
    return (candles.withColumn("prev_close", F.last("close", ignorenulls=True).over(earlier))
            .withColumn("change_pct", F.when(F.col("prev_close") != 0, change)))


def crossover_trades(candles: DataFrame, short: int = 5, long: int = 10) -> DataFrame:
    """Trades of holding a symbol while its short moving average is above its long one.

    Averages cover the last ``short`` and ``long`` days with a close, compared
    exactly, from the ``long``-th such day on. A trade buys on the first day
    of an unbroken run of such days, at that day's close, and sells on the
    first day after it. Columns: ``symbol, buy_day, buy_price, sell_day,
    sell_price, profit``; a trade still open has no sale, and its profit is
    counted to the last close.
    """
    days = Window.partitionBy("symbol").orderBy("day")

    def total(n: int) -> Column:
        return F.sum("close").over(days.rowsBetween(1 - n, 0))

    held = (F.row_number().over(days) >= long) & (total(short) * F.lit(long) > total(long) * F.lit(short))
    marked = (candles.where(F.col("close").isNotNull())
              .select("symbol", "day", "close", held.alias("held"), F.lead("day").over(days).alias("next_day"),
                      F.lead("close").over(days).alias("next_close")))
    # Held days with as many other days before them belong to one run.
    runs = marked.withColumn("run", F.count_if(~F.col("held")).over(days)).where("held")
    trades = runs.groupBy("symbol", "run").agg(
        F.min("day").alias("buy_day"), F.min_by("close", "day").alias("buy_price"),
        F.max_by("next_day", "day").alias("sell_day"), F.max_by("next_close", "day").alias("sell_price"),
        F.max_by("close", "day").alias("last_price"))
    profit = F.coalesce("sell_price", "last_price") - F.col("buy_price")
    return trades.select("symbol", "buy_day", "buy_price", "sell_day", "sell_price",
                         profit.cast("decimal(19,4)").alias("profit"))
