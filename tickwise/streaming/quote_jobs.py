"""Streaming jobs over raw quote snapshot lines.

Each job takes a streaming DataFrame of lines (a ``value`` column, plus
``line_id``/``file_name`` when the source has them), so the same code reads
arriving files, a socket, or a replayed table. Entry points wire the
production sources and triggers; the named queries replay ``quote_lines``
and return the final result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tickwise.functions.indicators import rsi_value
from tickwise.functions.numbers import profit_text
from tickwise.operators import decode, windowed
from tickwise.operators.bars import symbol_filter
from tickwise.plans.jobs import read_loaded
from tickwise.plans.line_queries import GOOD_LINES_SQL, DECIMAL_TEXT_SQL
from tickwise.session import literal_path, new_run_dir
from tickwise.sinks.files import read_window_files, show_batch, to_console, window_file_rows, write_window_files
from tickwise.sources.lines import socket_lines, stream_lines
from tickwise.sources.tables import stream_table
from tickwise.streaming.bar_streams import REPLAY_DELAY
from tickwise.streaming.closing import append_batches, closable, finish, read_batches, run_to_end
from tickwise.streaming.runner import ALL_ROWS, VersionedTable, replay_partitions, start, update_to_table

WINDOW_KEYS = ["window_start", "symbol"]
TOTALS = (T.StructType().add("window_start", T.TimestampType()).add("window_end", T.TimestampType())
          .add("symbol", T.StringType()).add("gain", T.DoubleType()).add("loss", T.DoubleType()))


def lines_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The landed ``quote_lines`` replayed as a stream of lines."""
    return stream_table(spark, folder, "quote_lines", max_files_per_trigger)


# Moving average to one file per window --------------------------------------

def timed_quotes(lines: DataFrame, on_error: str, prices: tuple[str, ...], time_col: str = "ts") -> DataFrame:
    """Decoded quotes as ``symbol, <time_col>, <prices>``, timed by quote or by arrival.

    With ``time_col="ts"`` a quote needs a valid timestamp of its own; any
    other ``time_col`` is a column of the lines (``arrived_at``: the file's
    modification time or the socket's receive time) carried onto each quote,
    and the quote's own timestamp is not needed.
    """
    if time_col == "ts":
        quotes = decode.decode_quotes(lines, on_error, keep=(), required=("symbol", *prices, "ts"))
    else:
        quotes = decode.decode_quotes(lines, on_error, keep=(time_col,), required=("symbol", *prices))
    return quotes.select("symbol", time_col, *prices)


def moving_average_job(spark: SparkSession, lines: DataFrame, output_prefix: str, on_error: str = "fail",
                       length: str = windowed.LENGTH, slide: str = windowed.SLIDE,
                       delay: str = "10 minutes", trigger: dict | None = None,
                       checkpoint: str | None = None, state_partitions: int | None = None,
                       time_col: str = "ts") -> StreamingQuery:
    """Mean close per symbol and sliding window, written as one text file per window.

    Files go to ``<output_prefix>_MovingAverage/window_end_ms=<ms>/`` with
    lines ``(symbol,avg_close)``. A window's file is written once, when the
    window closes; a batch repeated after a restart replaces its own files.
    ``close_windows(spark, output_prefix + "_state/end")`` closes the last ones
    when the input has ended. A quote needs a symbol, a numeric close and a
    valid timestamp; with ``on_error="fail"`` a bad line or quote stops the
    job. ``time_col="arrived_at"`` windows quotes by when their line arrived
    instead (see ``timed_quotes``).
    """
    quotes = closable(timed_quotes(lines, on_error, ("close",), time_col), f"{output_prefix}_state/end")
    averages = windowed.moving_average(quotes.withWatermark(time_col, delay), length, slide, time_col=time_col)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        windows = batch.select("window_end").distinct().count()
        if windows:
            write_window_files(window_file_rows(batch), f"{output_prefix}_MovingAverage", windows)
        batch.unpersist()

    checkpoint = checkpoint or f"{output_prefix}_state/checkpoint"
    writer = averages.writeStream.outputMode("append").option("checkpointLocation", checkpoint).foreachBatch(write)
    return start(writer, trigger or {"processingTime": "15 seconds"}, spark, state_partitions, emits_closed=True)


def run_moving_average_job(spark: SparkSession, input_folder: str, output_prefix: str,
                           on_error: str = "fail", trigger: dict | None = None,
                           time_col: str = "ts") -> StreamingQuery:
    """Entry point: watch ``input_folder`` for snapshot files, write window files under ``output_prefix``.

    ``time_col="arrived_at"`` windows quotes by their file's modification time.
    """
    lines = stream_lines(spark, input_folder, with_arrival=time_col != "ts")
    return moving_average_job(spark, lines, output_prefix, on_error, trigger=trigger, time_col=time_col)


def read_moving_average_files(spark: SparkSession, output_prefix: str, length: str = windowed.LENGTH) -> DataFrame:
    """The job's window files as ``window_start, window_end, symbol, avg_close``."""
    files = read_window_files(spark, f"{output_prefix}_MovingAverage")
    window_end = F.timestamp_millis("window_end_ms")
    value = F.regexp_extract("line", r",([^,]*)\)$", 1).try_cast("double")
    return files.select((window_end - F.expr(f"INTERVAL {length}")).alias("window_start"),
                        window_end.alias("window_end"), "symbol", value.alias("avg_close"))


# RSI of one symbol, printing every stage -----------------------------------

def rsi_job(spark: SparkSession, lines: DataFrame, symbol: str, folder: str, length: str = "600 seconds",
            slide: str = "300 seconds", delay: str = "10 minutes", trigger: dict | None = None,
            print_rows: int = 10, state_partitions: int | None = None,
            time_col: str = "ts") -> tuple[list[StreamingQuery], VersionedTable]:
    """Windowed gain, loss and RSI of one symbol, printing each stage every batch.

    One query reads ``lines`` and lands them under ``folder``/lines; the others
    read them there. So a socket that serves a single client is enough, and a
    restart goes on from lines that have already landed.

    One conditional aggregate yields gains, losses, their pairing and the
    RSI, so no stream-stream join is needed and a window with only gains so
    far is not held back. Prints the first ``print_rows`` raw lines, gains,
    losses, joined pairs and RSI rows of each batch. ``time_col="arrived_at"``
    windows quotes by when their line arrived (see ``timed_quotes``).
    """
    trigger = trigger or {"processingTime": "60 seconds"}
    queries = [start(lines.writeStream.format("parquet").option("path", f"{folder}/lines")
                     .option("checkpointLocation", f"{folder}/landing_checkpoint"), trigger)]
    if trigger.get("availableNow"):
        finish(queries[0])
    landed = spark.readStream.schema(lines.schema).parquet(literal_path(f"{folder}/lines"))
    quotes = timed_quotes(landed, "drop", ("open", "close"), time_col)
    bars = symbol_filter(quotes, symbol).withWatermark(time_col, delay)
    totals = windowed.flatten_window(windowed.gain_loss_totals(bars, length, slide, time_col=time_col))
    table = VersionedTable(spark, f"{folder}/table", totals.schema, WINDOW_KEYS)

    def report(batch: DataFrame, batch_id: int) -> None:
        if not print_rows:
            return
        show_batch(batch.where(F.col("gain").isNotNull()).select(*WINDOW_KEYS, "gain"), "gains", print_rows)
        show_batch(batch.where(F.col("loss").isNotNull()).select(*WINDOW_KEYS, "loss"), "losses", print_rows)
        paired = batch.where(F.col("gain").isNotNull() & F.col("loss").isNotNull())
        show_batch(paired.select(*WINDOW_KEYS, "gain", "loss"), "gain and loss", print_rows)
        show_batch(paired.select(*WINDOW_KEYS, rsi_value(F.col("gain"), F.col("loss")).alias("rsi")),
                   "rsi", print_rows)

    if print_rows:
        queries.append(start(to_console(landed.select("value"), "lines", print_rows, f"{folder}/lines_checkpoint"), trigger))
    queries.append(start(update_to_table(totals, table, f"{folder}/checkpoint", report), trigger, spark,
                         state_partitions))
    return queries, table


def rsi_from_totals(totals: DataFrame) -> DataFrame:
    return (totals.where(F.col("gain").isNotNull() & F.col("loss").isNotNull())
            .select(*totals.columns, rsi_value(F.col("gain"), F.col("loss")).alias("rsi")))


def run_rsi_job(spark: SparkSession, host: str, port: int, folder: str, symbol: str = "MSFT",
                length: str = "600 seconds", slide: str = "300 seconds", time_col: str = "ts") -> list[StreamingQuery]:
    """Entry point: quote lines from a socket, RSI of ``symbol`` every 60 seconds. Returns all queries it starts.

    ``time_col="arrived_at"`` windows quotes by when the socket received them.
    """
    return rsi_job(spark, socket_lines(spark, host, port), symbol, folder, length, slide, time_col=time_col)[0]


# Most profitable symbol per window ------------------------------------------

def top_profit_job(spark: SparkSession, lines: DataFrame, folder: str, length: str = windowed.LENGTH,
                   slide: str = windowed.SLIDE, delay: str = "10 minutes", trigger: dict | None = None,
                   print_rows: int = ALL_ROWS, state_partitions: int | None = None,
                   time_col: str = "ts") -> StreamingQuery:
    """The symbol with the greatest mean profit per window, printed and stored once the window closes.

    Winners go to ``folder``/winners. ``close_windows(spark, folder + "/end")``
    closes the last windows when the input has ended. ``time_col="arrived_at"``
    windows quotes by when their line arrived.
    """
    quotes = closable(timed_quotes(lines, "drop", ("open", "close"), time_col), f"{folder}/end")
    best = windowed.top_profit(quotes.withWatermark(time_col, delay), length, slide, time_col)

    def report(batch: DataFrame, batch_id: int) -> None:
        show_batch(batch.orderBy("window_start"), "most profitable", print_rows)

    writer = append_batches(best, f"{folder}/winners", f"{folder}/checkpoint", report)
    return start(writer, trigger or {"processingTime": "15 seconds"}, spark, state_partitions, emits_closed=True)


def run_top_profit_job(spark: SparkSession, input_folder: str, folder: str) -> StreamingQuery:
    """Entry point: watch ``input_folder`` for snapshot files, print and store each window's most profitable symbol."""
    return top_profit_job(spark, stream_lines(spark, input_folder, with_arrival=False), folder)


# Validation into good and quarantine tables ---------------------------------

def validation_job(spark: SparkSession, lines: DataFrame, folder: str, trigger: dict | None = None) -> StreamingQuery:
    """Route each arriving line to the good-quotes, bad-lines or bad-quotes table.

    Every line is parsed once (``decode.route_lines``) and its rows are
    appended through the file sink under ``folder``/routed, partitioned by
    kind; the sink's commit log makes each batch's files appear exactly
    once, so a restart from the checkpoint neither loses nor repeats lines.
    Read the tables with ``tickwise.plans.jobs.read_loaded``.
    """
    writer = (decode.route_lines(lines).writeStream.format("parquet").partitionBy("kind")
              .option("path", f"{folder}/routed").option("checkpointLocation", f"{folder}/checkpoint")
              .outputMode("append"))
    return start(writer, trigger)


# Formatted profit dumped as text --------------------------------------------

def profit_dump_job(spark: SparkSession, lines: DataFrame, output: str, checkpoint: str,
                    trigger: dict | None = None) -> StreamingQuery:
    """Append each batch's '(symbol,profit)' lines as new files under ``output``.

    The file sink's commit log makes each batch's files appear exactly once.
    """
    quotes = decode.decode_quotes(lines, "drop", keep=())
    text = F.concat(F.lit("("), F.col("symbol"), F.lit(","),
                    profit_text(F.col("close") - F.col("open")), F.lit(")"))
    writer = (quotes.select(text.alias("value")).writeStream.format("text").option("path", output)
              .option("checkpointLocation", checkpoint).outputMode("append"))
    return start(writer, trigger)


# Several outputs from one decoded stream -------------------------------------

def window_totals_job(spark: SparkSession, lines: DataFrame, folder: str, length: str = "600 seconds",
                      slide: str = "300 seconds", delay: str = "10 minutes", trigger: dict | None = None,
                      state_partitions: int | None = None) -> StreamingQuery:
    """Decode lines once and add each closed window's gain and loss totals to ``folder``/totals.

    It is the only stateful query behind the outputs of ``start_outputs``.
    ``close_windows(spark, folder + "/end")`` closes the last windows when the input has ended.
    """
    quotes = closable(timed_quotes(lines, "drop", ("open", "close")), f"{folder}/end").withWatermark("ts", delay)
    totals = windowed.flatten_window(windowed.gain_loss_totals(quotes, length, slide))
    writer = (totals.writeStream.format("parquet").option("path", f"{folder}/totals")
              .option("checkpointLocation", f"{folder}/totals_checkpoint").outputMode("append"))
    return start(writer, trigger, spark, state_partitions, emits_closed=True)


def start_outputs(spark: SparkSession, folder: str, trigger: dict | None = None) -> dict[str, StreamingQuery]:
    """Start the outputs ``gains``, ``losses``, ``pairs`` and ``rsi`` of the totals, each a table under ``folder``.

    Each has its own checkpoint, so one can be restarted or rebuilt alone.
    """
    totals = spark.readStream.schema(TOTALS).parquet(literal_path(f"{folder}/totals"))
    gain, loss = F.col("gain").isNotNull(), F.col("loss").isNotNull()
    outputs = {"gains": totals.where(gain).drop("loss"), "losses": totals.where(loss).drop("gain"),
               "pairs": totals.where(gain & loss), "rsi": rsi_from_totals(totals)}
    return {name: start(rows.writeStream.format("parquet").option("path", f"{folder}/{name}")
                        .option("checkpointLocation", f"{folder}/{name}_checkpoint").outputMode("append"), trigger)
            for name, rows in outputs.items()}


# Named queries ----------------------------------------------------------------

def moving_average_job_query(spark: SparkSession, folder: str) -> DataFrame:
    """Replay quote lines through the moving-average job (dropping bad input); read its files."""
    run_folder = new_run_dir(spark, "moving_average_job")
    prefix = f"{run_folder}/quotes"
    run_to_end(spark, lambda: moving_average_job(
        spark, lines_stream(spark, folder), prefix, on_error="drop", delay=REPLAY_DELAY, trigger={"availableNow": True},
        state_partitions=replay_partitions(spark)), f"{prefix}_state/end")
    return read_moving_average_files(spark, prefix)


def arrival_moving_average_job_query(spark: SparkSession, folder: str) -> DataFrame:
    """Replay quote lines through the moving-average job windowed by arrival time; read its files."""
    run_folder = new_run_dir(spark, "arrival_moving_average_job")
    prefix = f"{run_folder}/quotes"
    run_to_end(spark, lambda: moving_average_job(
        spark, lines_stream(spark, folder), prefix, on_error="drop", delay=REPLAY_DELAY, trigger={"availableNow": True},
        state_partitions=replay_partitions(spark), time_col="arrived_at"), f"{prefix}_state/end")
    return read_moving_average_files(spark, prefix)


def rsi_stream_job_query(spark: SparkSession, folder: str, symbol: str = "QZX") -> DataFrame:
    """Replay quote lines through the RSI job for one symbol; return its final RSI rows."""
    run_folder = new_run_dir(spark, "rsi_stream_job")
    queries, table = rsi_job(spark, lines_stream(spark, folder), symbol, run_folder, delay=REPLAY_DELAY,
                             trigger={"availableNow": True}, state_partitions=replay_partitions(spark))
    for query in queries:
        finish(query)
    return rsi_from_totals(table.latest())


def arrival_rsi_stream_job_query(spark: SparkSession, folder: str, symbol: str = "QZX") -> DataFrame:
    """Replay quote lines through the RSI job for one symbol, windowed by when each line arrived."""
    run_folder = new_run_dir(spark, "arrival_rsi_stream_job")
    queries, table = rsi_job(spark, lines_stream(spark, folder), symbol, run_folder, delay=REPLAY_DELAY,
                             trigger={"availableNow": True}, print_rows=0,
                             state_partitions=replay_partitions(spark), time_col="arrived_at")
    for query in queries:
        finish(query)
    return rsi_from_totals(table.latest())


def top_profit_stream_job_query(spark: SparkSession, folder: str) -> DataFrame:
    """Replay quote lines through the top-profit job; return the final winner per window."""
    run_folder = new_run_dir(spark, "top_profit_stream_job")
    run_to_end(spark, lambda: top_profit_job(
        spark, lines_stream(spark, folder), run_folder, delay=REPLAY_DELAY, trigger={"availableNow": True},
        state_partitions=replay_partitions(spark)), f"{run_folder}/end")
    return read_batches(spark, f"{run_folder}/winners")


def stream_quote_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Replay quote lines through validation; return the good-quotes table."""
    run_folder = new_run_dir(spark, "stream_quote_validation")
    finish(validation_job(spark, lines_stream(spark, folder), run_folder))
    return read_loaded(spark, f"{run_folder}/routed")["quotes"]


def profit_text_dump_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Replay quote lines through the profit dump; read the dumped lines back."""
    run_folder = new_run_dir(spark, "profit_text_dump")
    finish(profit_dump_job(spark, lines_stream(spark, folder), f"{run_folder}/out",
                            f"{run_folder}/checkpoint"))
    return spark.read.text(f"{run_folder}/out").select(F.col("value").alias("line"))


def rsi_multi_output_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Replay quote lines through the multi-output job; return its RSI output."""
    run_folder = new_run_dir(spark, "rsi_multi_output")
    run_to_end(spark, lambda: window_totals_job(spark, lines_stream(spark, folder), run_folder, delay=REPLAY_DELAY,
                                                state_partitions=replay_partitions(spark)), f"{run_folder}/end")
    for query in start_outputs(spark, run_folder).values():
        finish(query)
    return spark.read.parquet(literal_path(f"{run_folder}/rsi"))


# Reference SQL (DuckDB) for the replayed jobs, built on the good-line
# decoding of ``tickwise.plans.line_queries``. Quotes need a symbol, numeric
# prices and a parseable timestamp.

_TIMED_QUOTES = GOOD_LINES_SQL + f""",
d AS (
  SELECT symbol, CAST(open_text AS DOUBLE) AS open, CAST(close_text AS DOUBLE) AS close,
         try_strptime(replace(ts_text, 'T', ' '), '%Y-%m-%d %H:%M:%S') AS qts
  FROM t WHERE symbol IS NOT NULL AND regexp_matches(close_text, {DECIMAL_TEXT_SQL}))
"""

MOVING_AVERAGE_JOB_SQL = _TIMED_QUOTES + """,
w AS (SELECT symbol, close, (epoch_us(qts) // 300000000 - i) * 300000000 AS ws
      FROM d, range(2) r(i) WHERE qts IS NOT NULL)
SELECT make_timestamp(ws) AS window_start, make_timestamp(ws + 600000000) AS window_end, symbol,
       sum(close) / count(close) AS avg_close
FROM w GROUP BY ws, symbol
"""

ARRIVAL_MOVING_AVERAGE_JOB_SQL = GOOD_LINES_SQL + f""",
w AS (SELECT symbol, CAST(close_text AS DOUBLE) AS close, (epoch_us(arrived_at) // 300000000 - i) * 300000000 AS ws
      FROM t, range(2) r(i) WHERE symbol IS NOT NULL AND regexp_matches(close_text, {DECIMAL_TEXT_SQL}))
SELECT make_timestamp(ws) AS window_start, make_timestamp(ws + 600000000) AS window_end, symbol,
       sum(close) / count(close) AS avg_close
FROM w GROUP BY ws, symbol
"""

RSI_STREAM_JOB_SQL = GOOD_LINES_SQL + f""",
x AS (
  SELECT symbol, CAST(close_text AS DOUBLE) - CAST(open_text AS DOUBLE) AS delta,
         (epoch_us(try_strptime(replace(ts_text, 'T', ' '), '%Y-%m-%d %H:%M:%S')) // 300000000 - i) * 300000000 AS ws
  FROM t, range(2) r(i)
  WHERE symbol = 'QZX' AND regexp_matches(open_text, {DECIMAL_TEXT_SQL}) AND regexp_matches(close_text, {DECIMAL_TEXT_SQL})
    AND try_strptime(replace(ts_text, 'T', ' '), '%Y-%m-%d %H:%M:%S') IS NOT NULL),
a AS (SELECT ws, symbol, sum(delta) FILTER (WHERE delta > 0 AND NOT isnan(delta)) AS gain,
             sum(-delta) FILTER (WHERE delta < 0) AS loss FROM x GROUP BY ws, symbol)
SELECT make_timestamp(ws) AS window_start, make_timestamp(ws + 600000000) AS window_end, symbol, gain, loss,
       100.0 - 100.0 / (1.0 + (gain / 10.0) / (loss / 10.0)) AS rsi
FROM a WHERE gain IS NOT NULL AND loss IS NOT NULL
"""

ARRIVAL_RSI_STREAM_JOB_SQL = GOOD_LINES_SQL + f""",
x AS (
  SELECT symbol, CAST(close_text AS DOUBLE) - CAST(open_text AS DOUBLE) AS delta,
         (epoch_us(arrived_at) // 300000000 - i) * 300000000 AS ws
  FROM t, range(2) r(i)
  WHERE symbol = 'QZX' AND regexp_matches(open_text, {DECIMAL_TEXT_SQL}) AND regexp_matches(close_text, {DECIMAL_TEXT_SQL})),
a AS (SELECT ws, symbol, sum(delta) FILTER (WHERE delta > 0 AND NOT isnan(delta)) AS gain,
             sum(-delta) FILTER (WHERE delta < 0) AS loss FROM x GROUP BY ws, symbol)
SELECT make_timestamp(ws) AS window_start, make_timestamp(ws + 600000000) AS window_end, symbol, gain, loss,
       100.0 - 100.0 / (1.0 + (gain / 10.0) / (loss / 10.0)) AS rsi
FROM a WHERE gain IS NOT NULL AND loss IS NOT NULL
"""

RSI_MULTI_OUTPUT_STREAM_SQL = RSI_STREAM_JOB_SQL.replace("WHERE symbol = 'QZX' AND", "WHERE symbol IS NOT NULL AND")

TOP_PROFIT_STREAM_JOB_SQL = GOOD_LINES_SQL + f""",
x AS (
  SELECT symbol, CAST(close_text AS DOUBLE) - CAST(open_text AS DOUBLE) AS delta,
         (epoch_us(try_strptime(replace(ts_text, 'T', ' '), '%Y-%m-%d %H:%M:%S')) // 300000000 - i) * 300000000 AS ws
  FROM t, range(2) r(i)
  WHERE symbol IS NOT NULL AND regexp_matches(open_text, {DECIMAL_TEXT_SQL}) AND regexp_matches(close_text, {DECIMAL_TEXT_SQL})
    AND try_strptime(replace(ts_text, 'T', ' '), '%Y-%m-%d %H:%M:%S') IS NOT NULL),
a AS (SELECT ws, symbol, sum(delta) / count(delta) AS avg_profit FROM x GROUP BY ws, symbol),
r AS (SELECT *, row_number() OVER (PARTITION BY ws ORDER BY avg_profit DESC, symbol DESC) AS rn FROM a)
SELECT make_timestamp(ws) AS window_start, make_timestamp(ws + 600000000) AS window_end, symbol, avg_profit
FROM r WHERE rn = 1
"""
