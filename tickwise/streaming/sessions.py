"""Trading sessions: spells of a symbol's bars without a long pause."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tickwise.functions.windows import duration_seconds
from tickwise.session import literal_path, new_run_dir
from tickwise.sources.tables import stream_table
from tickwise.streaming.bar_streams import REPLAY_DELAY
from tickwise.streaming.closing import closable, run_to_end
from tickwise.streaming.rules import STORE, Rule, Step, follow
from tickwise.streaming.runner import replay_partitions, start

QUIET = "30 minutes"

#: A session in microseconds since the epoch, its profit in ten-thousandths.
_OPEN = T.StructType().add("first", T.LongType()).add("last", T.LongType()).add("bars", T.LongType()).add(
    "volume", T.LongType()).add("profit", T.DecimalType(38, 0))
STATE = T.StructType().add("sessions", T.ArrayType(_OPEN))
SESSIONS = T.StructType().add("symbol", T.StringType()).add("first", T.LongType()).add("last", T.LongType()).add(
    "bars", T.LongType()).add("volume", T.LongType()).add("profit", T.DecimalType(38, 0))


def _sum(a, b):
    return b if a is None else a if b is None else a + b


def session_rule(quiet: str = QUIET) -> Rule:
    """Joins bars less than ``quiet`` apart, in whatever order they come, and emits a session once no bar can join it."""
    pause = duration_seconds(quiet) * 1_000_000

    def rule(key: tuple, state: tuple | None, bars: Iterator[Row], watermark: int) -> Step:
        spells = [tuple(s) for s in state[0]] if state else []
        spells += [(b["at"], b["at"], 1, b["volume"], b["profit"]) for b in bars]
        joined: list[tuple] = []
        for spell in sorted(spells, key=lambda s: s[0]):
            if joined and spell[0] - joined[-1][1] < pause:
                first, last, count, volume, profit = joined[-1]
                joined[-1] = (first, max(last, spell[1]), count + spell[2], _sum(volume, spell[3]), _sum(profit, spell[4]))
            else:
                joined.append(spell)
        over = [s for s in joined if s[1] + pause <= watermark * 1000]
        still_open = joined[len(over):]
        wake = (still_open[0][1] + pause) // 1000 if still_open else None
        return Step((still_open,) if still_open else None, [Row(symbol=key[0], first=a, last=b, bars=n, volume=v, profit=p) for a, b, n, v, p in over], wake)

    return rule


def session_job(spark: SparkSession, bars: DataFrame, folder: str, quiet: str = QUIET, delay: str = "10 minutes",
                trigger: dict | None = None, state_partitions: int | None = None) -> StreamingQuery:
    """Add each symbol's trading sessions to ``folder``/sessions once their quiet spell has passed.

    ``close_windows(spark, folder + "/end")`` ends the last sessions when the input has ended.
    """
    closing = closable(bars.select("symbol", "ts", "open", "close", "volume"), f"{folder}/end").withWatermark("ts", delay)
    rows = closing.select("symbol", "ts", F.unix_micros("ts").alias("at"), "volume",
                          ((F.col("close") - F.col("open")) * 10_000).cast("decimal(38,0)").alias("profit"))
    found = follow(rows, ["symbol"], session_rule(quiet), STATE, SESSIONS)
    writer = (found.writeStream.format("parquet").option("path", f"{folder}/sessions")
              .option("checkpointLocation", f"{folder}/checkpoint").outputMode("append"))
    return start(writer, trigger, spark, state_partitions, emits_closed=True, settings=STORE)


def read_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """symbol, session_start, session_end, bars, volume and profit of the sessions stored so far."""
    return spark.read.schema(SESSIONS).parquet(literal_path(f"{folder}/sessions")).select(
        "symbol", F.timestamp_micros("first").alias("session_start"), F.timestamp_micros("last").alias("session_end"),
        "bars", "volume", (F.col("profit") / 10_000).cast("decimal(29,4)").alias("profit"))


def trading_session_stream_job(spark: SparkSession, folder: str) -> DataFrame:
    """All trading sessions of the bar stream."""
    run_folder = new_run_dir(spark, "trading_sessions")
    run_to_end(spark, lambda: session_job(spark, stream_table(spark, folder, "quote_bars"), run_folder, delay=REPLAY_DELAY,
                                          state_partitions=replay_partitions(spark)), f"{run_folder}/end")
    return read_sessions(spark, run_folder)


# Reference SQL (DuckDB) ---------------------------------------------------------

TRADING_SESSION_SQL = """
WITH s AS (SELECT *, coalesce(ts - lag(ts) OVER w >= INTERVAL 30 MINUTE, true) AS fresh
           FROM quote_bars WINDOW w AS (PARTITION BY symbol ORDER BY ts)),
n AS (SELECT *, sum(fresh::INT) OVER (PARTITION BY symbol ORDER BY ts ROWS UNBOUNDED PRECEDING) AS session FROM s)
SELECT symbol, min(ts) AS session_start, max(ts) AS session_end, count(*) AS bars, CAST(sum(volume) AS BIGINT) AS volume,
       sum(close - open) AS profit
FROM n GROUP BY symbol, session
"""
