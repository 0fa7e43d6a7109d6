"""Batch jobs over the landed feeds: daily candles, a backtest, restatements, quote history, price checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickwise.functions.windows import utc_day
from tickwise.operators import daily, decode, feeds
from tickwise.plans.line_queries import PARSE_QUOTES_DROP_BAD_SQL
from tickwise.schemas import QUOTES
from tickwise.session import literal_path, new_run_dir, output_tasks
from tickwise.sources.tables import read_table

_PRICE = T.DecimalType(18, 4)
CANDLES = (T.StructType().add("symbol", T.StringType()).add("open", _PRICE).add("high", _PRICE).add("low", _PRICE)
           .add("close", _PRICE).add("volume", T.LongType()).add("day", T.DateType()))
HISTORY = (T.StructType([f for f in QUOTES.fields if f.name not in ("line_id", "position")])
           .add("line_id", T.LongType()).add("position", T.IntegerType()).add("arrived_at", T.TimestampType()).add("day", T.DateType()))


def _replace_days(rows: DataFrame, path: str) -> None:
    """Write rows into one folder per ``day``; only the days that they hold are replaced."""
    (rows.repartition(output_tasks(rows.sparkSession), "day", F.pmod(F.xxhash64("symbol"), F.lit(8)))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(path))


def write_daily_candles(spark: SparkSession, bars: DataFrame, output: str) -> DataFrame:
    """Store the daily price records of ``bars`` under ``output`` and return all that it holds.

    A rerun replaces the records of the days in ``bars``, which must hold all
    bars of those days. The change from the previous traded day is derived on
    reading, so a corrected day also corrects the next one's change.
    """
    _replace_days(daily.daily_candles(bars), output)
    return read_daily_candles(spark, output)


def read_daily_candles(spark: SparkSession, output: str) -> DataFrame:
    stored = spark.read.schema(CANDLES).parquet(literal_path(output))
    return daily.with_change(stored.select("symbol", "day", "open", "high", "low", "close", "volume"))


def merge_quotes(spark: SparkSession, lines: DataFrame, history: str) -> DataFrame:
    """Merge snapshot lines into the quote history under ``history`` and return it.

    It keeps one quote per symbol and quote time, the one that arrived last,
    so the order of merges doesn't matter and merging lines again changes
    nothing. Only the days that the new quotes touch are read and replaced;
    their dates are all that the driver sees.
    """
    quotes = decode.decode_quotes(lines, "drop", keep=("line_id", "arrived_at"), required=(*decode.DEFAULT_REQUIRED, "ts"))
    arrived = f"{new_run_dir(spark, 'arrived_quotes')}/quotes"
    (feeds.latest_quotes(quotes).withColumn("day", utc_day("ts"))
     .select(*HISTORY.fieldNames()).write.parquet(arrived))
    new = spark.read.schema(HISTORY).parquet(literal_path(arrived))
    days = [r.day for r in new.select("day").distinct().collect()]
    # An empty write makes the folder of a history that doesn't exist yet, and changes no other.
    _replace_days(new.limit(0), history)
    touched = read_history(spark, history).where(F.col("day").isin(days)) if days else new
    _replace_days(feeds.latest_quotes(new.unionByName(touched)), history)
    return read_history(spark, history).drop("day")


def read_history(spark: SparkSession, history: str) -> DataFrame:
    return spark.read.schema(HISTORY).parquet(literal_path(history))


# Named queries ----------------------------------------------------------------

def daily_candle_job(spark: SparkSession, folder: str) -> DataFrame:
    """Daily price record per symbol with the change from its previous traded day."""
    bars = read_table(spark, folder, "quote_bars")
    return write_daily_candles(spark, bars, f"{new_run_dir(spark, 'daily_candles')}/candles")


def crossover_backtest_job(spark: SparkSession, folder: str) -> DataFrame:
    """Trades of holding each symbol while its 5-day average is above its 10-day one."""
    return daily.crossover_trades(daily.daily_candles(read_table(spark, folder, "quote_bars")))


def moving_average_restatement_job(spark: SparkSession, folder: str) -> DataFrame:
    """Moving averages that late bars changed: as published and as final."""
    return feeds.restated_averages(read_table(spark, folder, "quote_bars"))


def quote_history_merge_job(spark: SparkSession, folder: str) -> DataFrame:
    """The quote history after all snapshot lines are merged."""
    lines = read_table(spark, folder, "quote_lines").select("line_id", "arrived_at", "value")
    return merge_quotes(spark, lines, f"{new_run_dir(spark, 'quote_history')}/history")


def snapshot_price_check_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every snapshot quote against its symbol's latest bar at that time."""
    lines = read_table(spark, folder, "quote_lines").select("line_id", "value")
    quotes = decode.decode_quotes(lines, "drop", required=(*decode.DEFAULT_REQUIRED, "ts"))
    bars = read_table(spark, folder, "quote_bars").select("symbol", "ts", "close", "received_at")
    return feeds.price_differences(quotes.select("line_id", "position", "symbol", "ts", "close"), bars)


# Reference SQL (DuckDB) ---------------------------------------------------------

_CANDLES_SQL = """
WITH c AS (
  SELECT symbol, CAST(ts AS DATE) AS day,
         first(open ORDER BY ts, received_at, open) FILTER (WHERE open IS NOT NULL) AS open,
         max(high) AS high, min(low) AS low,
         last(close ORDER BY ts, received_at, close) FILTER (WHERE close IS NOT NULL) AS close,
         CAST(sum(volume) AS BIGINT) AS volume
  FROM quote_bars GROUP BY ALL)
"""

DAILY_CANDLE_JOB_SQL = _CANDLES_SQL + """,
p AS (SELECT *, last_value(close IGNORE NULLS) OVER (PARTITION BY symbol ORDER BY day
                                                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_close FROM c)
SELECT *, CASE WHEN prev_close <> 0 THEN 100 * CAST(close - prev_close AS DOUBLE) / CAST(prev_close AS DOUBLE) END AS change_pct
FROM p
"""

CROSSOVER_BACKTEST_JOB_SQL = _CANDLES_SQL + """,
n AS (SELECT symbol, day, close, row_number() OVER (PARTITION BY symbol ORDER BY day) AS i FROM c WHERE close IS NOT NULL),
h AS (SELECT a.symbol, a.i FROM n a JOIN n b ON a.symbol = b.symbol AND b.i BETWEEN a.i - 9 AND a.i
      WHERE a.i >= 10 GROUP BY a.symbol, a.i HAVING 2 * sum(b.close) FILTER (WHERE b.i > a.i - 5) > sum(b.close)),
s AS (SELECT symbol, i, (SELECT min(n.i) FROM n WHERE n.symbol = h.symbol AND n.i > h.i
                         AND NOT EXISTS (SELECT 1 FROM h o WHERE o.symbol = n.symbol AND o.i = n.i)) AS sold
      FROM h WHERE NOT EXISTS (SELECT 1 FROM h o WHERE o.symbol = h.symbol AND o.i = h.i - 1))
SELECT s.symbol, b.day AS buy_day, b.close AS buy_price, e.day AS sell_day, e.close AS sell_price,
       coalesce(e.close, l.close) - b.close AS profit
FROM s JOIN n b ON b.symbol = s.symbol AND b.i = s.i
LEFT JOIN n e ON e.symbol = s.symbol AND e.i = s.sold
JOIN (SELECT symbol, arg_max(close, day) AS close FROM n GROUP BY symbol) l ON l.symbol = s.symbol
"""

MOVING_AVERAGE_RESTATEMENT_JOB_SQL = """
WITH w AS (
  SELECT symbol, close, (epoch_us(ts) // 300000000 - i) * 300000000 AS ws, epoch_us(received_at) > ws + 615000000 AS late
  FROM quote_bars, range(2) t(i) WHERE close IS NOT NULL)
SELECT make_timestamp(ws) AS window_start, make_timestamp(ws + 600000000) AS window_end, symbol,
       count(*) FILTER (WHERE late) AS late_bars,
       CAST(sum(close) FILTER (WHERE NOT late) AS DOUBLE) / nullif(count(*) FILTER (WHERE NOT late), 0) AS published_avg,
       CAST(sum(close) AS DOUBLE) / count(*) AS final_avg
FROM w GROUP BY ws, symbol HAVING count(*) FILTER (WHERE late) > 0
"""

QUOTE_HISTORY_MERGE_JOB_SQL = f"""
SELECT symbol, ts, open, high, low, close, volume, line_id, position, arrived_at
FROM ({PARSE_QUOTES_DROP_BAD_SQL}) JOIN (SELECT line_id, arrived_at FROM quote_lines) USING (line_id)
WHERE ts IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY symbol, ts ORDER BY arrived_at DESC, line_id DESC, position DESC) = 1
"""

SNAPSHOT_PRICE_CHECK_JOB_SQL = f"""
SELECT line_id, position, q.symbol, q.ts, q.close, b.ts AS bar_ts, b.close AS bar_close,
       CASE WHEN b.close <> 0 THEN 100 * (q.close - CAST(b.close AS DOUBLE)) / CAST(b.close AS DOUBLE) END AS diff_pct
FROM ({PARSE_QUOTES_DROP_BAD_SQL}) q
ASOF LEFT JOIN (SELECT symbol, CAST(ts AS TIMESTAMP) AS ts, arg_max(close, (received_at, close)) AS close
                FROM quote_bars WHERE close IS NOT NULL GROUP BY ALL) b
ON q.symbol = b.symbol AND q.ts >= b.ts
WHERE q.ts IS NOT NULL
"""
