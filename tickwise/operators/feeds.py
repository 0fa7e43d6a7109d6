"""Comparing and merging feeds: late bars, snapshot quotes against bars, a quote history."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwise.functions.windows import flatten_window, sliding_window
from tickwise.operators.windowed import LENGTH, SLIDE, exact_mean


def restated_averages(bars: DataFrame, grace: str = "15 seconds", length: str = LENGTH, slide: str = SLIDE) -> DataFrame:
    """How late bars change moving averages that were published when their window was due.

    A bar is late for a window when it landed more than ``grace`` after the
    window's end. Columns: ``window_start, window_end, symbol, late_bars,
    published_avg`` (without the late bars, null if there were no others) and
    ``final_avg``, for windows with a late bar.
    """
    late = F.col("received_at") > F.col("window.end") + F.expr(f"INTERVAL {grace}")
    in_windows = (bars.where(F.col("close").isNotNull())
                  .select(sliding_window("ts", length, slide).alias("window"), "symbol", "close", "received_at")
                  .select("window", "symbol", "close", late.alias("late")))
    out = (in_windows.groupBy("window", "symbol")
           .agg(F.count_if("late").alias("late_bars"), exact_mean(F.when(~F.col("late"), F.col("close"))).alias("published_avg"),
                exact_mean(F.col("close")).alias("final_avg"))
           .where("late_bars > 0"))
    return flatten_window(out)


def with_latest_bar(quotes: DataFrame, bars: DataFrame) -> DataFrame:
    """Each quote with ``bar_ts`` and ``bar_close`` of its symbol's latest bar at or before its ``ts``.

    Of bars with one time, the one that landed last counts, then the highest.
    Quotes and bars meet per symbol and hour, so a hot symbol is spread over
    as many tasks as it has hours. The last bar before an hour comes from a
    table of one row per symbol and hour.
    """
    hour = F.floor(F.unix_seconds("ts") / 3600).alias("hour")
    bar = F.struct("ts", "received_at", "close").alias("bar")
    priced = bars.where(F.col("close").isNotNull()).select("symbol", hour, "ts", bar)
    asked = quotes.select("symbol", hour, "ts", F.struct(*quotes.columns).alias("quote"))

    by_hour = (priced.groupBy("symbol", "hour").agg(F.max("bar").alias("bar"))
               .unionByName(asked.select("symbol", "hour").distinct(), allowMissingColumns=True)
               .groupBy("symbol", "hour").agg(F.max("bar").alias("bar")))
    earlier = Window.partitionBy("symbol").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    before = by_hour.select("symbol", "hour", F.last("bar", ignorenulls=True).over(earlier).alias("before"))

    # The frame takes in all rows of the same time, so bars at a quote's own time count.
    so_far = F.max("bar").over(Window.partitionBy("symbol", "hour").orderBy("ts")).alias("bar")
    met = (priced.unionByName(asked, allowMissingColumns=True)
           .select("symbol", "hour", "quote", so_far).where(F.col("quote").isNotNull()))
    found = F.coalesce("bar", "before")
    return (met.join(before, ["symbol", "hour"], "left")
            .select("quote.*", found["ts"].alias("bar_ts"), found["close"].alias("bar_close")))


def price_differences(quotes: DataFrame, bars: DataFrame) -> DataFrame:
    """Each quote's close against the latest bar's, with ``diff_pct`` (null without a bar or at price 0)."""
    bar_close = F.col("bar_close").cast("double")
    return with_latest_bar(quotes, bars).withColumn(
        "diff_pct", F.when(bar_close != 0, 100 * (F.col("close") - bar_close) / bar_close))


def latest_quotes(quotes: DataFrame) -> DataFrame:
    """The quote that stands for each symbol and ``ts``: the one that arrived last, whole.

    Ties in ``arrived_at`` go to the greatest ``line_id``, then ``position``.
    """
    rest = [c for c in quotes.columns if c not in ("symbol", "ts")]
    newest = F.max_by(F.struct(*rest), F.struct("arrived_at", "line_id", "position")).alias("newest")
    return quotes.groupBy("symbol", "ts").agg(newest).select("symbol", "ts", "newest.*")
