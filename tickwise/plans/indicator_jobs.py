"""Batch jobs on indicators: signals, releases, percentiles and drawdowns, and a check of the feed's format."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.functions.windows import flatten_window, sliding_window
from tickwise.operators import drawdown, exact, signals, unknown_fields, windowed
from tickwise.plans import bar_queries
from tickwise.session import new_run_dir
from tickwise.sinks.releases import current_release, publish
from tickwise.sources.tables import read_table

#: The results of a release, with the column that holds each one's value.
MEASURES = {"moving_average": "avg_close", "rsi": "rsi", "top_profit": "avg_profit"}


def rsi_signal_job(spark: SparkSession, folder: str) -> DataFrame:
    """When each symbol's relative strength index over 24 hours turns overbought or oversold, to the minute."""
    return signals.rsi_signals(read_table(spark, folder, "quote_bars"))


def publish_indicators(bars: DataFrame, path: str) -> None:
    """Release moving averages, strength indexes and most profitable symbols of ``bars`` together under ``path``."""
    publish({"moving_average": windowed.moving_average(bars), "rsi": windowed.rsi(bars), "top_profit": windowed.top_profit(bars)}, path)


def read_indicators(spark: SparkSession, path: str) -> DataFrame:
    """measure, window_start, window_end, symbol and value of the current release."""
    tables = current_release(spark, path, list(MEASURES))
    return reduce(DataFrame.unionByName, [
        tables[name].select(F.lit(name).alias("measure"), "window_start", "window_end", "symbol", F.col(value).alias("value"))
        for name, value in MEASURES.items()])


def market_release_job(spark: SparkSession, folder: str) -> DataFrame:
    """The indicators of all bars, as released."""
    path = new_run_dir(spark, "market_release")
    publish_indicators(read_table(spark, folder, "quote_bars"), path)
    return read_indicators(spark, path)


def drawdown_report_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each symbol's deepest fall, and when its price recovered."""
    return drawdown.deepest_falls(read_table(spark, folder, "quote_bars"))


def window_close_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Median, 5th and 95th percentile of the close per symbol and sliding window, which single wrong prices hardly move.

    They are kept as mergeable summaries, so no task holds a window's prices.
    """
    found = (read_table(spark, folder, "quote_bars").where("close is not null")
             .groupBy(sliding_window("ts", windowed.LENGTH, windowed.SLIDE).alias("window"), "symbol")
             .agg(F.count("*").alias("bars"), F.percentile_approx("close", [0.05, 0.5, 0.95], 1000).alias("p")))
    return flatten_window(found.select("window", "symbol", "bars", *[F.col("p")[i].cast("double").alias(name) for i, name in enumerate(("p05", "median", "p95"))]))


def unknown_field_report_job(spark: SparkSession, folder: str) -> DataFrame:
    """Fields that quotes hold beyond the known format, to notice when the sender changes it."""
    return unknown_fields.unknown_fields(read_table(spark, folder, "quote_lines"))


def exact_key_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Totals per key that are the same to the last bit however the rows are split and ordered."""
    return exact.exact_totals(read_table(spark, folder, "keyed_values"))


# Reference SQL (DuckDB) ---------------------------------------------------------

RSI_SIGNAL_SQL = """
WITH d AS (SELECT symbol, epoch(ts)::BIGINT // 60 AS m, close - open AS delta FROM quote_bars WHERE close <> open),
p AS (SELECT symbol, m, coalesce(sum(delta) FILTER (delta > 0), 0) AS gain, coalesce(-sum(delta) FILTER (delta < 0), 0) AS loss FROM d GROUP BY ALL),
-- A window's totals only change when a minute with bars enters or leaves it.
e AS (SELECT symbol, m - 1439 AS s, gain AS g, loss AS l FROM p UNION ALL SELECT symbol, m + 1, -gain, -loss FROM p),
c AS (SELECT symbol, s, sum(sum(g)) OVER w AS gain, sum(sum(l)) OVER w AS loss FROM e GROUP BY symbol, s WINDOW w AS (PARTITION BY symbol ORDER BY s)),
t AS (SELECT *, CASE WHEN gain > 0 AND loss > 0 AND gain * 3 > loss * 7 THEN 'overbought'
                     WHEN gain > 0 AND loss > 0 AND gain * 7 < loss * 3 THEN 'oversold' END AS signal FROM c)
SELECT make_timestamp(s * 60000000) AS window_start, make_timestamp(s * 60000000 + 86400000000) AS window_end, symbol, signal,
       100 - 100 / (1 + (gain::DOUBLE / 10) / (loss::DOUBLE / 10)) AS rsi
FROM t QUALIFY signal IS NOT NULL AND signal IS DISTINCT FROM lag(signal) OVER (PARTITION BY symbol ORDER BY s)
"""

MARKET_RELEASE_SQL = f"""
SELECT 'moving_average' AS measure, window_start, window_end, symbol, avg_close AS value FROM ({bar_queries.MOVING_AVERAGE_SQL})
UNION ALL SELECT 'rsi', window_start, window_end, symbol, rsi FROM ({bar_queries.RSI_SQL})
UNION ALL SELECT 'top_profit', window_start, window_end, symbol, avg_profit FROM ({bar_queries.TOP_PROFIT_SQL})
"""

DRAWDOWN_REPORT_SQL = """
WITH p AS (SELECT symbol, ts, arg_max(close, (received_at, close)) AS close FROM quote_bars WHERE close > 0 GROUP BY ALL),
f AS (SELECT *, max({'close': close, 'ts': ts}) OVER (PARTITION BY symbol ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS peak FROM p),
d AS (SELECT symbol, peak.ts AS peak_ts, peak.close AS peak_close, ts AS trough_ts, close AS trough_close,
             100 * (peak.close - close)::DOUBLE / peak.close::DOUBLE AS drawdown_pct
      FROM f WHERE close < peak.close QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY drawdown_pct DESC, ts) = 1)
SELECT *, (SELECT min(ts) FROM p WHERE p.symbol = d.symbol AND p.ts > trough_ts AND p.close >= peak_close) AS recovered_ts FROM d
"""
