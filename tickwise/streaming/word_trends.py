"""Frequent words of any span of hours, from one small summary per hour.

A stream of lines leaves a summary of each UTC hour's tokens: a frequent-items
sketch, whose size has a limit however many different tokens occur, and the exact
number of tokens. Summaries merge, so the most frequent words of a day, or of any
other hours, are told later without reading a line again.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.window import Window

from tickwise.operators.text import tokens
from tickwise.session import new_run_dir
from tickwise.sources.tables import stream_table
from tickwise.streaming.bar_streams import REPLAY_DELAY
from tickwise.streaming.closing import append_batches, closable, read_batches, run_to_end
from tickwise.streaming.runner import replay_partitions, start

#: Largest error of an estimated count, as a share of all tokens of the span.
ERROR = 0.001


def _tracked(error: float) -> int:
    """Tokens that a summary keeps counters for."""
    return math.ceil(20 / error)


def word_trend_job(spark: SparkSession, lines: DataFrame, folder: str, delay: str = "1 hour", error: float = ERROR,
                   trigger: dict | None = None, state_partitions: int | None = None) -> StreamingQuery:
    """Add a summary to ``folder``/hours for each hour of ``lines`` (ts, value), ``delay`` after its end.

    ``close_windows(spark, folder + "/end")`` closes the last hours when the input has ended.
    """
    closing = closable(lines.select("ts", "value"), f"{folder}/end").withWatermark("ts", delay)
    summaries = (tokens(closing, keep=("ts",)).groupBy(F.window("ts", "1 hour").alias("window"))
                 .agg(F.expr(f"approx_top_k_accumulate(token, {_tracked(error)})").alias("words"), F.count(F.lit(1)).alias("tokens"))
                 .select(F.col("window.start").alias("hour"), "words", "tokens"))
    writer = append_batches(summaries, f"{folder}/hours", f"{folder}/checkpoint", lambda batch, batch_id: None)
    return start(writer, trigger, spark, state_partitions, emits_closed=True)


def read_hours(spark: SparkSession, folder: str) -> DataFrame:
    """hour, words (its summary) and tokens (their exact number), one row for each hour that has closed."""
    return read_batches(spark, f"{folder}/hours")


def top_words(hours: DataFrame, span: Column, k: int = 100, error: float = ERROR) -> DataFrame:
    """The ``k`` most frequent tokens of each ``span`` of hours: span, rank, token, est, tokens.

    With N tokens in a span, an estimate is off by ``error * N`` at most, and every token
    whose count beats the k-th largest by more than ``2 * error * N`` is listed. ``error`` is
    that of the job which stored the hours.
    """
    merged = hours.groupBy(span.alias("span")).agg(F.expr(f"approx_top_k_combine(words, {_tracked(error)})").alias("words"),
                                                  F.sum("tokens").alias("tokens"))
    top = (merged.select("span", "tokens", F.explode(F.expr(f"approx_top_k_estimate(words, {k})")).alias("t"))
           .select("span", F.col("t.item").alias("token"), F.col("t.count").alias("est"), "tokens"))
    # Each ranking sees k rows.
    rank = F.row_number().over(Window.partitionBy("span").orderBy(F.desc("est"), "token"))
    return top.select("span", rank.alias("rank"), "token", "est", "tokens")


def word_trend_stream_job(spark: SparkSession, folder: str) -> DataFrame:
    """Replay ``text_lines`` and tell each UTC day's 100 most frequent words from the stored hours."""
    run_folder = new_run_dir(spark, "word_trends")
    run_to_end(spark, lambda: word_trend_job(spark, stream_table(spark, folder, "text_lines"), run_folder, REPLAY_DELAY,
                                             state_partitions=replay_partitions(spark)), f"{run_folder}/end")
    days = top_words(read_hours(spark, run_folder), F.to_date("hour"))
    return days.withColumnsRenamed({"span": "day", "tokens": "day_tokens"})
