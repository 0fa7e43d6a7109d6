"""The deepest fall of each symbol from an earlier peak."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwise.functions.windows import utc_day


def deepest_falls(bars: DataFrame) -> DataFrame:
    """symbol, peak_ts, peak_close, trough_ts, trough_close, drawdown_pct and recovered_ts.

    A symbol has one price per time: that of the bar that landed last, then of the highest. Ties go to the
    earliest trough, then the latest peak. Peaks are found per symbol and day, and carried over
    from a table of one row for each, so a busy symbol is spread over its days.
    """
    prices = (bars.where("close > 0").groupBy("symbol", "ts").agg(F.max(F.struct("received_at", "close")).alias("last"))
              .select("symbol", "ts", utc_day("ts").alias("day"), F.col("last.close").alias("close")))
    price = F.struct("close", "ts")
    earlier_days = Window.partitionBy("symbol").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    carried = (prices.groupBy("symbol", "day").agg(F.max(price).alias("highest"))
               .select("symbol", "day", F.max("highest").over(earlier_days).alias("carried")))
    earlier = Window.partitionBy("symbol", "day").orderBy("ts").rowsBetween(Window.unboundedPreceding, -1)
    falls = (prices.withColumn("peak", F.max(price).over(earlier)).join(carried, ["symbol", "day"])
             .withColumn("peak", F.greatest("peak", "carried")).where(F.col("close") < F.col("peak.close")))
    # What is left of the peak, with more decimals than a double has.
    left = (F.col("close").cast("decimal(18,4)") / F.col("peak.close").cast("decimal(18,4)")).alias("left")
    deepest = (falls.groupBy("symbol").agg(F.min(F.struct(left, "ts", "close", "peak")).alias("fall"))
               .select("symbol", F.col("fall.peak.ts").alias("peak_ts"), F.col("fall.peak.close").alias("peak_close"),
                       F.col("fall.ts").alias("trough_ts"), F.col("fall.close").alias("trough_close")))
    recovered = (prices.join(deepest, "symbol").where("ts > trough_ts and close >= peak_close")
                 .groupBy("symbol").agg(F.min("ts").alias("recovered_ts")))
    depth = 100 * (F.col("peak_close") - F.col("trough_close")).cast("double") / F.col("peak_close").cast("double")
    return (deepest.withColumn("drawdown_pct", depth).join(recovered, "symbol", "left")
            .select("symbol", "peak_ts", "peak_close", "trough_ts", "trough_close", "drawdown_pct", "recovered_ts"))
