"""Windowed indicators over quote bars arriving as a stream.

The aggregates are the batch operators of ``tickwise.operators.windowed``
applied to a streaming DataFrame with a watermark on bar time. Bars behind
the watermark are dropped by Spark, and state for windows the watermark has
passed is evicted, so state stays bounded by the watermark delay. Results
land in a ``VersionedTable``; a restart resumes from the checkpoint and
replays nothing twice.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickwise.operators import panes, windowed
from tickwise.session import literal_path, new_run_dir
from tickwise.sinks.files import show_batch
from tickwise.sources.tables import stream_table
from tickwise.streaming.closing import append_batches, closable, read_batches, run_to_end
from tickwise.streaming.runner import ALL_ROWS, VersionedTable, replay_partitions, run, start, update_to_table

# Long enough that no bar of a month-long replay is late.
REPLAY_DELAY = "3650 days"


@dataclass
class StreamOutput:
    """Where a stream keeps its state and results."""

    table: VersionedTable
    checkpoint: str

    def result(self) -> DataFrame:
        return self.table.latest()


def run_windowed(spark: SparkSession, stream: DataFrame, keys: list[str], folder: str,
                 trigger: dict | None = None, state_partitions: int | None = None,
                 on_batch=None) -> StreamOutput:
    """Run an update-mode aggregate into a versioned table under ``folder``."""
    table = VersionedTable(spark, f"{folder}/table", stream.schema, keys)
    checkpoint = f"{folder}/checkpoint"
    state_partitions = state_partitions or replay_partitions(spark)
    run(update_to_table(stream, table, checkpoint, on_batch), trigger, spark, state_partitions)
    return StreamOutput(table, checkpoint)


def bars_stream(spark: SparkSession, folder: str, delay: str = REPLAY_DELAY,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """The landed bars replayed as a stream in file order, watermarked on bar time."""
    return (stream_table(spark, folder, "quote_bars", max_files_per_trigger)
            .withWatermark("ts", delay))


def moving_average_stream(bars: DataFrame, length: str = windowed.LENGTH,
                          slide: str = windowed.SLIDE) -> DataFrame:
    return windowed.moving_average(bars.select("symbol", "ts", "close"), length, slide)


def rsi_stream(bars: DataFrame, length: str = windowed.LENGTH, slide: str = windowed.SLIDE,
               compat: bool = False) -> DataFrame:
    return windowed.rsi(bars.select("symbol", "ts", "open", "close"), length, slide, compat=compat)


def average_profit_stream(bars: DataFrame, length: str = windowed.LENGTH,
                          slide: str = windowed.SLIDE) -> DataFrame:
    return windowed.average_profit(bars.select("symbol", "ts", "open", "close"), length, slide)


def quote_count_stream(bars: DataFrame, length: str = windowed.LENGTH,
                       slide: str = windowed.SLIDE) -> DataFrame:
    return windowed.window_quote_count(bars.select("ts"), length, slide)


def winners(averages: DataFrame) -> DataFrame:
    """Top symbol per window from ``window_start, window_end, symbol, avg_profit`` rows."""
    best = (averages.groupBy("window_start", "window_end")
            .agg(F.max(F.struct("avg_profit", "symbol")).alias("best")))
    return best.select("window_start", "window_end", F.col("best.symbol").alias("symbol"),
                       F.col("best.avg_profit").alias("avg_profit"))


def window_reduce_job(spark: SparkSession, bars: DataFrame, folder: str, partials: dict[str, Column],
                      merges: dict[str, Callable[[Column], Column]], length: str = "10 seconds", slide: str = "6 seconds",
                      delay: str = "10 seconds", trigger: dict | None = None,
                      state_partitions: int | None = None) -> StreamingQuery:
    """Reduce all bars to one row per sliding window, printed and stored under ``folder``/windows once it closes.

    The reduction is the caller's (see ``panes.window_reduce``) and needs no inverse.
    ``close_windows(spark, folder + "/end")`` closes the last windows when the input has ended.
    """
    reduced = panes.window_reduce(closable(bars, f"{folder}/end").withWatermark("ts", delay), partials, merges, length, slide)
    writer = append_batches(reduced, f"{folder}/windows", f"{folder}/checkpoint",
                            lambda batch, _: show_batch(batch.orderBy("window_start"), "windows", ALL_ROWS))
    return start(writer, trigger or {"processingTime": "5 seconds"}, spark, state_partitions, emits_closed=True)


def moving_average_job(spark: SparkSession, bars: DataFrame, folder: str, delay: str = "10 minutes",
                       trigger: dict | None = None, state_partitions: int | None = None) -> StreamingQuery:
    """Sliding mean close per symbol, added to ``folder``/averages once its window closes."""
    closing = closable(bars.select("symbol", "ts", "close"), f"{folder}/end").withWatermark("ts", delay)
    writer = (moving_average_stream(closing).writeStream.format("parquet").option("path", f"{folder}/averages")
              .option("checkpointLocation", f"{folder}/checkpoint").outputMode("append"))
    return start(writer, trigger, spark, state_partitions, emits_closed=True)


# Named queries: replay the landed bars as a stream and return the final rows.

def stream_moving_average(spark: SparkSession, folder: str) -> DataFrame:
    """Sliding mean close per symbol from the bar stream."""
    run_folder = new_run_dir(spark, "stream_moving_average")
    run_to_end(spark, lambda: moving_average_job(spark, stream_table(spark, folder, "quote_bars"), run_folder, REPLAY_DELAY,
                                                 state_partitions=replay_partitions(spark)), f"{run_folder}/end")
    return spark.read.parquet(literal_path(f"{run_folder}/averages"))


def window_reduce_stream_job(spark: SparkSession, folder: str) -> DataFrame:
    """Highest close over all symbols per 10-second window every 6 seconds, from the bar stream."""
    run_folder = new_run_dir(spark, "window_reduce")
    run_to_end(spark, lambda: window_reduce_job(
        spark, stream_table(spark, folder, "quote_bars").select("ts", "close").where("close is not null"), run_folder,
        {"max_close": F.max("close")}, {"max_close": F.max}, delay=REPLAY_DELAY, trigger={"availableNow": True},
        state_partitions=replay_partitions(spark)), f"{run_folder}/end")
    return read_batches(spark, f"{run_folder}/windows")


def stream_rsi(spark: SparkSession, folder: str) -> DataFrame:
    """Windowed RSI per symbol from the bar stream."""
    out = run_windowed(spark, rsi_stream(bars_stream(spark, folder)),
                       ["window_start", "symbol"], new_run_dir(spark, "stream_rsi"))
    return out.result()


def stream_top_profit(spark: SparkSession, folder: str) -> DataFrame:
    """Most profitable symbol per window from the bar stream.

    The stream keeps mean profit per (window, symbol) in state; the winner of
    a window is taken over its latest per-symbol rows.
    """
    out = run_windowed(spark, average_profit_stream(bars_stream(spark, folder)),
                       ["window_start", "symbol"], new_run_dir(spark, "stream_top_profit"))
    return winners(out.result())


def stream_window_quote_count(spark: SparkSession, folder: str) -> DataFrame:
    """Bars per window, all symbols, from the bar stream."""
    out = run_windowed(spark, quote_count_stream(bars_stream(spark, folder)),
                       ["window_start"], new_run_dir(spark, "stream_window_quote_count"))
    return out.result()
