"""Queries over the landed ``quote_bars`` table.

Bars carry decimal(18,4) prices, so deltas and sums are exact and means are
an exact sum divided by a count. Windows are 10 minutes sliding by 5 unless
named otherwise. Each query reads only the columns it uses; symbol filters
reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pyspark.sql import functions as F

from tickwise.operators import bars as bar_ops
from tickwise.operators import panes, windowed
from tickwise.sources.tables import read_table

HEAVY_SYMBOL = "QZX"


def _bars(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    df = read_table(spark, folder, "quote_bars")
    return df.select(*columns) if columns else df


def moving_average(spark: SparkSession, folder: str) -> DataFrame:
    """Mean close per symbol over 10-minute windows sliding by 5, by bar time."""
    return windowed.moving_average(_bars(spark, folder, "symbol", "ts", "close"))


def tumbling_moving_average(spark: SparkSession, folder: str) -> DataFrame:
    """Mean close per symbol over non-overlapping 5-minute windows."""
    return windowed.moving_average(_bars(spark, folder, "symbol", "ts", "close"),
                                   length="5 minutes", slide="5 minutes")


def symbol_moving_average(spark: SparkSession, folder: str, symbol: str = HEAVY_SYMBOL) -> DataFrame:
    """Sliding mean close of one symbol (by default the heaviest in the feed)."""
    bars = bar_ops.symbol_filter(_bars(spark, folder, "symbol", "ts", "close"), symbol)
    return windowed.moving_average(bars)


def average_profit(spark: SparkSession, folder: str) -> DataFrame:
    """Mean close - open per symbol and sliding window."""
    return windowed.average_profit(_bars(spark, folder, "symbol", "ts", "open", "close"))


def top_profit(spark: SparkSession, folder: str) -> DataFrame:
    """Most profitable symbol per sliding window."""
    return windowed.top_profit(_bars(spark, folder, "symbol", "ts", "open", "close"))


def window_gains(spark: SparkSession, folder: str) -> DataFrame:
    """Total positive profit per symbol and sliding window."""
    return windowed.window_gains(_bars(spark, folder, "symbol", "ts", "open", "close"))


def window_losses(spark: SparkSession, folder: str) -> DataFrame:
    """Total loss magnitude per symbol and sliding window."""
    return windowed.window_losses(_bars(spark, folder, "symbol", "ts", "open", "close"))


def window_losses_compat(spark: SparkSession, folder: str) -> DataFrame:
    """Windowed loss total where a lone losing bar keeps its negative sign."""
    return windowed.window_losses(_bars(spark, folder, "symbol", "ts", "open", "close"), compat=True)


def gain_loss_join(spark: SparkSession, folder: str) -> DataFrame:
    """Gain and loss per symbol and window having both."""
    return windowed.gain_loss_join(_bars(spark, folder, "symbol", "ts", "open", "close"))


def rsi(spark: SparkSession, folder: str) -> DataFrame:
    """Relative strength index per symbol over 10-minute windows sliding by 5."""
    return windowed.rsi(_bars(spark, folder, "symbol", "ts", "open", "close"))


def rsi_compat(spark: SparkSession, folder: str) -> DataFrame:
    """Windowed RSI where a lone losing bar keeps its negative sign."""
    return windowed.rsi(_bars(spark, folder, "symbol", "ts", "open", "close"), compat=True)


def rsi_long_windows(spark: SparkSession, folder: str) -> DataFrame:
    """RSI per symbol over 10-hour windows sliding by 5 hours."""
    return windowed.rsi(_bars(spark, folder, "symbol", "ts", "open", "close"),
                        length="10 hours", slide="5 hours")


def symbol_rsi(spark: SparkSession, folder: str, symbol: str = HEAVY_SYMBOL) -> DataFrame:
    """RSI of one symbol over 600-second windows sliding by 300 seconds."""
    bars = bar_ops.symbol_filter(_bars(spark, folder, "symbol", "ts", "open", "close"), symbol)
    out = windowed.rsi(bars, length="600 seconds", slide="300 seconds")
    return out.select("window_start", "window_end", "gain", "loss", "rsi")


def window_indicators(spark: SparkSession, folder: str) -> DataFrame:
    """Bars, mean close, mean profit, gain, loss and RSI per symbol and window."""
    return windowed.window_indicators(_bars(spark, folder, "symbol", "ts", "open", "close"))


def top_profit_with_indicators(spark: SparkSession, folder: str) -> DataFrame:
    """Each window's most profitable symbol with its mean close and RSI."""
    return windowed.top_profit_with_indicators(_bars(spark, folder, "symbol", "ts", "open", "close"))


def window_quote_count(spark: SparkSession, folder: str) -> DataFrame:
    """Number of bars per sliding window across all symbols."""
    return windowed.window_quote_count(_bars(spark, folder, "ts"))


def window_volume_total(spark: SparkSession, folder: str) -> DataFrame:
    """Traded volume per sliding window across all symbols."""
    return windowed.window_volume_total(_bars(spark, folder, "ts", "volume"))


def symbol_mean_close(spark: SparkSession, folder: str) -> DataFrame:
    """Mean close per symbol over the whole span."""
    return windowed.symbol_mean_close(_bars(spark, folder, "symbol", "close"))


def symbol_gain_loss_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Whole-span gain and loss totals, flat bars and RSI per symbol."""
    return windowed.symbol_gain_loss_totals(_bars(spark, folder, "symbol", "open", "close"))


def symbol_filter(spark: SparkSession, folder: str, symbol: str = HEAVY_SYMBOL) -> DataFrame:
    """All bars of one symbol, matched exactly, every column unchanged."""
    return bar_ops.symbol_filter(_bars(spark, folder), symbol)


def bar_profit(spark: SparkSession, folder: str) -> DataFrame:
    """close - open for every bar."""
    return bar_ops.bar_profit(_bars(spark, folder, "symbol", "ts", "open", "close"))


def gain_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Bars that closed above their open."""
    return bar_ops.gain_bars(_bars(spark, folder, "symbol", "ts", "open", "close"))


def loss_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Bars that closed below their open."""
    return bar_ops.loss_bars(_bars(spark, folder, "symbol", "ts", "open", "close"))


def formatted_profit(spark: SparkSession, folder: str) -> DataFrame:
    """Bar profit with its four-decimal display text."""
    return bar_ops.formatted_profit(_bars(spark, folder, "symbol", "ts", "open", "close"))


def window_reduce_max(spark: SparkSession, folder: str) -> DataFrame:
    """Highest close over all symbols per 10-second window sliding by 6 seconds.

    The keyless pane reduce with a merge that is not a sum: each bar is
    reduced once into its 2-second pane, and panes merge into the windows
    holding them. Bars without a close are ignored.
    """
    bars = _bars(spark, folder, "ts", "close").where(F.col("close").isNotNull())
    return panes.window_reduce(bars, {"max_close": F.max(F.col("close").cast("double"))},
                               {"max_close": F.max}, "10 seconds", "6 seconds")


def bar_arrival_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Per symbol and day: bars, bars that landed over 5 minutes late, and the longest lag."""
    return bar_ops.arrival_lag(_bars(spark, folder, "symbol", "ts", "received_at"))


# Reference SQL (DuckDB) over the same tables registered as views by name.
# Window starts are epoch microseconds: a bar at t lies in the windows starting
# at floor(t / slide) * slide - i * slide for i below length / slide.

MOVING_AVERAGE_SQL = """
WITH w AS (
  SELECT symbol, close, (epoch_us(ts) // 300000000 - i) * 300000000 AS ws
  FROM quote_bars, range(2) t(i) WHERE close IS NOT NULL)
SELECT make_timestamp(ws) AS window_start, make_timestamp(ws + 600000000) AS window_end, symbol,
       CAST(sum(close) AS DOUBLE) / count(close) AS avg_close
FROM w GROUP BY ws, symbol
"""

TUMBLING_MOVING_AVERAGE_SQL = """
WITH w AS (
  SELECT symbol, close, (epoch_us(ts) // 300000000) * 300000000 AS ws
  FROM quote_bars WHERE close IS NOT NULL)
SELECT make_timestamp(ws) AS window_start, make_timestamp(ws + 300000000) AS window_end, symbol,
       CAST(sum(close) AS DOUBLE) / count(close) AS avg_close
FROM w GROUP BY ws, symbol
"""

SYMBOL_MOVING_AVERAGE_SQL = """
WITH w AS (
  SELECT symbol, close, (epoch_us(ts) // 300000000 - i) * 300000000 AS ws
  FROM quote_bars, range(2) t(i) WHERE close IS NOT NULL AND symbol = 'QZX')
SELECT make_timestamp(ws) AS window_start, make_timestamp(ws + 600000000) AS window_end, symbol,
       CAST(sum(close) AS DOUBLE) / count(close) AS avg_close
FROM w GROUP BY ws, symbol
"""

AVERAGE_PROFIT_SQL = """
WITH w AS (
  SELECT symbol, close - open AS delta, (epoch_us(ts) // 300000000 - i) * 300000000 AS ws
  FROM quote_bars, range(2) t(i) WHERE close IS NOT NULL AND open IS NOT NULL)
SELECT make_timestamp(ws) AS window_start, make_timestamp(ws + 600000000) AS window_end, symbol,
       CAST(sum(delta) AS DOUBLE) / count(delta) AS avg_profit
FROM w GROUP BY ws, symbol
"""

TOP_PROFIT_SQL = """
WITH w AS (
  SELECT symbol, close - open AS delta, (epoch_us(ts) // 300000000 - i) * 300000000 AS ws
  FROM quote_bars, range(2) t(i) WHERE close IS NOT NULL AND open IS NOT NULL),
a AS (SELECT ws, symbol, CAST(sum(delta) AS DOUBLE) / count(delta) AS avg_profit FROM w GROUP BY ws, symbol),
r AS (SELECT *, row_number() OVER (PARTITION BY ws ORDER BY avg_profit DESC, symbol DESC) AS rn FROM a)
SELECT make_timestamp(ws) AS window_start, make_timestamp(ws + 600000000) AS window_end, symbol, avg_profit
FROM r WHERE rn = 1
"""

WINDOW_GAINS_SQL = """
WITH w AS (
  SELECT symbol, close - open AS delta, (epoch_us(ts) // 300000000 - i) * 300000000 AS ws
  FROM quote_bars, range(2) t(i) WHERE close - open > 0)
SELECT make_timestamp(ws) AS window_start, make_timestamp(ws + 600000000) AS window_end, symbol,
       CAST(sum(delta) AS DOUBLE) AS gain
FROM w GROUP BY ws, symbol
"""

WINDOW_LOSSES_SQL = """
WITH w AS (
  SELECT symbol, close - open AS delta, (epoch_us(ts) // 300000000 - i) * 300000000 AS ws
  FROM quote_bars, range(2) t(i) WHERE close - open < 0)
SELECT make_timestamp(ws) AS window_start, make_timestamp(ws + 600000000) AS window_end, symbol,
       CAST(sum(-delta) AS DOUBLE) AS loss
FROM w GROUP BY ws, symbol
"""

WINDOW_LOSSES_COMPAT_SQL = """
WITH w AS (
  SELECT symbol, close - open AS delta, (epoch_us(ts) // 300000000 - i) * 300000000 AS ws
  FROM quote_bars, range(2) t(i) WHERE close - open < 0)
SELECT make_timestamp(ws) AS window_start, make_timestamp(ws + 600000000) AS window_end, symbol,
       CASE WHEN count(*) = 1 THEN CAST(sum(delta) AS DOUBLE) ELSE CAST(sum(-delta) AS DOUBLE) END AS loss
FROM w GROUP BY ws, symbol
"""

GAIN_LOSS_JOIN_SQL = """
WITH w AS (
  SELECT symbol, close - open AS delta, (epoch_us(ts) // 300000000 - i) * 300000000 AS ws
  FROM quote_bars, range(2) t(i) WHERE close IS NOT NULL AND open IS NOT NULL),
a AS (SELECT ws, symbol, CAST(sum(delta) FILTER (WHERE delta > 0) AS DOUBLE) AS gain,
             CAST(sum(-delta) FILTER (WHERE delta < 0) AS DOUBLE) AS loss
      FROM w GROUP BY ws, symbol)
SELECT make_timestamp(ws) AS window_start, make_timestamp(ws + 600000000) AS window_end, symbol, gain, loss
FROM a WHERE gain IS NOT NULL AND loss IS NOT NULL
"""

RSI_SQL = """
WITH w AS (
  SELECT symbol, close - open AS delta, (epoch_us(ts) // 300000000 - i) * 300000000 AS ws
  FROM quote_bars, range(2) t(i) WHERE close IS NOT NULL AND open IS NOT NULL),
a AS (SELECT ws, symbol, CAST(sum(delta) FILTER (WHERE delta > 0) AS DOUBLE) AS gain,
             CAST(sum(-delta) FILTER (WHERE delta < 0) AS DOUBLE) AS loss
      FROM w GROUP BY ws, symbol)
SELECT make_timestamp(ws) AS window_start, make_timestamp(ws + 600000000) AS window_end, symbol, gain, loss,
       100.0 - 100.0 / (1.0 + (gain / 10.0) / (loss / 10.0)) AS rsi
FROM a WHERE gain IS NOT NULL AND loss IS NOT NULL
"""

RSI_COMPAT_SQL = """
WITH w AS (
  SELECT symbol, close - open AS delta, (epoch_us(ts) // 300000000 - i) * 300000000 AS ws
  FROM quote_bars, range(2) t(i) WHERE close IS NOT NULL AND open IS NOT NULL),
a AS (SELECT ws, symbol, CAST(sum(delta) FILTER (WHERE delta > 0) AS DOUBLE) AS gain,
             CASE WHEN count(*) FILTER (WHERE delta < 0) = 1
                  THEN CAST(sum(delta) FILTER (WHERE delta < 0) AS DOUBLE)
                  ELSE CAST(sum(-delta) FILTER (WHERE delta < 0) AS DOUBLE) END AS loss
      FROM w GROUP BY ws, symbol),
r AS (SELECT *, (gain / 10.0) / (loss / 10.0) AS rs FROM a WHERE gain IS NOT NULL AND loss IS NOT NULL)
SELECT make_timestamp(ws) AS window_start, make_timestamp(ws + 600000000) AS window_end, symbol, gain, loss,
       CASE WHEN 1.0 + rs = 0 THEN CAST('-inf' AS DOUBLE) ELSE 100.0 - 100.0 / (1.0 + rs) END AS rsi
FROM r
"""

RSI_LONG_WINDOWS_SQL = """
WITH w AS (
  SELECT symbol, close - open AS delta, (epoch_us(ts) // 18000000000 - i) * 18000000000 AS ws
  FROM quote_bars, range(2) t(i) WHERE close IS NOT NULL AND open IS NOT NULL),
a AS (SELECT ws, symbol, CAST(sum(delta) FILTER (WHERE delta > 0) AS DOUBLE) AS gain,
             CAST(sum(-delta) FILTER (WHERE delta < 0) AS DOUBLE) AS loss
      FROM w GROUP BY ws, symbol)
SELECT make_timestamp(ws) AS window_start, make_timestamp(ws + 36000000000) AS window_end, symbol, gain, loss,
       100.0 - 100.0 / (1.0 + (gain / 10.0) / (loss / 10.0)) AS rsi
FROM a WHERE gain IS NOT NULL AND loss IS NOT NULL
"""

SYMBOL_RSI_SQL = """
WITH w AS (
  SELECT close - open AS delta, (epoch_us(ts) // 300000000 - i) * 300000000 AS ws
  FROM quote_bars, range(2) t(i) WHERE close IS NOT NULL AND open IS NOT NULL AND symbol = 'QZX'),
a AS (SELECT ws, CAST(sum(delta) FILTER (WHERE delta > 0) AS DOUBLE) AS gain,
             CAST(sum(-delta) FILTER (WHERE delta < 0) AS DOUBLE) AS loss
      FROM w GROUP BY ws)
SELECT make_timestamp(ws) AS window_start, make_timestamp(ws + 600000000) AS window_end, gain, loss,
       100.0 - 100.0 / (1.0 + (gain / 10.0) / (loss / 10.0)) AS rsi
FROM a WHERE gain IS NOT NULL AND loss IS NOT NULL
"""

WINDOW_INDICATORS_SQL = """
WITH w AS (
  SELECT symbol, close, close - open AS delta, (epoch_us(ts) // 300000000 - i) * 300000000 AS ws
  FROM quote_bars, range(2) t(i)),
a AS (SELECT ws, symbol, count(*) AS bars,
             CAST(sum(close) AS DOUBLE) / nullif(count(close), 0) AS avg_close,
             CAST(sum(delta) AS DOUBLE) / nullif(count(delta), 0) AS avg_profit,
             CAST(sum(delta) FILTER (WHERE delta > 0) AS DOUBLE) AS gain,
             CAST(sum(-delta) FILTER (WHERE delta < 0) AS DOUBLE) AS loss
      FROM w GROUP BY ws, symbol)
SELECT make_timestamp(ws) AS window_start, make_timestamp(ws + 600000000) AS window_end, symbol, bars,
       avg_close, avg_profit, gain, loss,
       CASE WHEN gain IS NOT NULL AND loss IS NOT NULL
            THEN 100.0 - 100.0 / (1.0 + (gain / 10.0) / (loss / 10.0)) END AS rsi
FROM a
"""

TOP_PROFIT_WITH_INDICATORS_SQL = """
WITH w AS (
  SELECT symbol, close, close - open AS delta, (epoch_us(ts) // 300000000 - i) * 300000000 AS ws
  FROM quote_bars, range(2) t(i)),
a AS (SELECT ws, symbol,
             CAST(sum(close) AS DOUBLE) / nullif(count(close), 0) AS avg_close,
             CAST(sum(delta) AS DOUBLE) / nullif(count(delta), 0) AS avg_profit,
             CAST(sum(delta) FILTER (WHERE delta > 0) AS DOUBLE) AS gain,
             CAST(sum(-delta) FILTER (WHERE delta < 0) AS DOUBLE) AS loss
      FROM w GROUP BY ws, symbol),
r AS (SELECT *, row_number() OVER (PARTITION BY ws ORDER BY avg_profit DESC, symbol DESC) AS rn
      FROM a WHERE avg_profit IS NOT NULL)
SELECT make_timestamp(ws) AS window_start, make_timestamp(ws + 600000000) AS window_end, symbol,
       avg_profit, avg_close,
       CASE WHEN gain IS NOT NULL AND loss IS NOT NULL
            THEN 100.0 - 100.0 / (1.0 + (gain / 10.0) / (loss / 10.0)) END AS rsi
FROM r WHERE rn = 1
"""

WINDOW_QUOTE_COUNT_SQL = """
WITH w AS (SELECT (epoch_us(ts) // 300000000 - i) * 300000000 AS ws FROM quote_bars, range(2) t(i))
SELECT make_timestamp(ws) AS window_start, make_timestamp(ws + 600000000) AS window_end, count(*) AS bars
FROM w GROUP BY ws
"""

WINDOW_VOLUME_TOTAL_SQL = """
WITH w AS (SELECT volume, (epoch_us(ts) // 300000000 - i) * 300000000 AS ws FROM quote_bars, range(2) t(i))
SELECT make_timestamp(ws) AS window_start, make_timestamp(ws + 600000000) AS window_end,
       CAST(sum(volume) AS BIGINT) AS volume
FROM w GROUP BY ws
"""

SYMBOL_MEAN_CLOSE_SQL = """
SELECT symbol, count(close) AS bars, CAST(sum(close) AS DOUBLE) / count(close) AS avg_close
FROM quote_bars WHERE close IS NOT NULL GROUP BY symbol
"""

SYMBOL_GAIN_LOSS_TOTALS_SQL = """
WITH a AS (
  SELECT symbol, CAST(sum(close - open) FILTER (WHERE close - open > 0) AS DOUBLE) AS gain,
         CAST(sum(open - close) FILTER (WHERE close - open < 0) AS DOUBLE) AS loss,
         count(*) FILTER (WHERE close = open) AS flat
  FROM quote_bars WHERE open IS NOT NULL AND close IS NOT NULL GROUP BY symbol)
SELECT symbol, gain, loss, flat,
       CASE WHEN gain IS NOT NULL AND loss IS NOT NULL
            THEN 100.0 - 100.0 / (1.0 + (gain / 10.0) / (loss / 10.0)) END AS rsi
FROM a
"""

SYMBOL_FILTER_SQL = """
SELECT symbol, make_timestamp(epoch_us(ts)) AS ts, open, high, low, close, volume,
       make_timestamp(epoch_us(received_at)) AS received_at
FROM quote_bars WHERE symbol = 'QZX'
"""

BAR_PROFIT_SQL = """
SELECT symbol, make_timestamp(epoch_us(ts)) AS ts, CAST(close - open AS DECIMAL(19, 4)) AS delta FROM quote_bars
"""

GAIN_BARS_SQL = """
SELECT symbol, make_timestamp(epoch_us(ts)) AS ts, CAST(close - open AS DECIMAL(19, 4)) AS delta
FROM quote_bars WHERE close - open > 0
"""

LOSS_BARS_SQL = """
SELECT symbol, make_timestamp(epoch_us(ts)) AS ts, CAST(close - open AS DECIMAL(19, 4)) AS delta
FROM quote_bars WHERE close - open < 0
"""

FORMATTED_PROFIT_SQL = """
SELECT symbol, make_timestamp(epoch_us(ts)) AS ts, CAST(close - open AS DOUBLE) AS delta,
       regexp_replace(printf('%.4f', CAST(close - open AS DOUBLE)), '^(-?)0[.]', '\\1.') AS profit_text
FROM quote_bars WHERE open IS NOT NULL AND close IS NOT NULL
"""

WINDOW_REDUCE_MAX_SQL = """
WITH w AS (
  SELECT close, epoch_us(ts) AS us, (epoch_us(ts) // 6000000 - i) * 6000000 AS ws
  FROM quote_bars, range(2) t(i) WHERE close IS NOT NULL)
SELECT make_timestamp(ws) AS window_start, make_timestamp(ws + 10000000) AS window_end,
       CAST(max(close) AS DOUBLE) AS max_close
FROM w WHERE ws + 10000000 > us GROUP BY ws
"""

BAR_ARRIVAL_LAG_SQL = """
SELECT symbol, CAST(ts AS DATE) AS day, count(*) AS bars,
       count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(ts) > 300000000) AS late_bars,
       max(epoch_us(received_at) - epoch_us(ts)) / 1000000.0 AS max_lag_seconds
FROM quote_bars GROUP BY symbol, CAST(ts AS DATE)
"""
