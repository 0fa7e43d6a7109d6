"""Streaming jobs: stream equals batch, watermarks drop late rows, restarts resume."""

import glob
import json
import os
import time

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from tickwise.operators import decode, windowed
from tickwise.sources.lines import stream_lines
from tickwise.sources.tables import read_table
from tickwise.streaming import bar_streams, quote_jobs, text_jobs
from tickwise.streaming.closing import close_windows, finish, run_to_end
from tickwise.streaming.runner import VersionedTable

# Made-up quotes on 2024-01-01 UTC: (file, symbol, time, open, close). Files
# 2 and 3 only move the watermark past the real windows; file 4 is late.
FILES = [
    [("AAA", "10:00", 10, 13), ("BBB", "10:00", 20, 21), ("CCC", "10:02", 5, 5), ("AAA", "10:04", 13, 12)],
    [("AAA", "10:05", 12, 14), ("BBB", "10:05", 21, 18), ("AAA", "10:09", 14, 12)],
    [("ZZZ", "11:00", 1, 1)],
    [("ZZZ", "11:01", 1, 1)],
    [("AAA", "10:01", 1, 100)],
]

# Expected mean close per (window start, symbol) from files 0 and 1.
MEANS = {("09:55", "AAA"): 12.5, ("09:55", "BBB"): 21.0, ("09:55", "CCC"): 5.0,
         ("10:00", "AAA"): 12.75, ("10:00", "BBB"): 19.5, ("10:00", "CCC"): 5.0,
         ("10:05", "AAA"): 13.0, ("10:05", "BBB"): 18.0}


def _line(quotes):
    return json.dumps([{"symbol": s, "timestamp": f"2024-01-01 {t}:00",
                        "priceData": {"open": str(o), "high": str(max(o, c)), "low": str(min(o, c)),
                                      "close": str(c), "volume": "1"}} for s, t, o, c in quotes])


def _write_files(folder, indexes):
    os.makedirs(folder, exist_ok=True)
    base = time.time() - 1000
    for i in indexes:
        path = os.path.join(folder, f"file_{i}.json")
        with open(path, "w") as f:
            f.write(_line(FILES[i]) + "\n")
        os.utime(path, (base + i * 10, base + i * 10))


def _means(df):
    return {(r.window_start.strftime("%H:%M"), r.symbol): r.avg_close for r in df.collect()
            if r.symbol != "ZZZ"}


def _moving_average_job(spark, inbox, prefix):
    lines = stream_lines(spark, inbox, max_files_per_trigger=1, with_arrival=False)
    query = quote_jobs.moving_average_job(spark, lines, prefix, on_error="drop", delay="1 minute",
                                          trigger={"availableNow": True})
    query.awaitTermination()
    assert query.exception() is None


def test_window_files_with_late_row_and_restart(spark, scratch):
    inbox, prefix = os.path.join(scratch, "in"), os.path.join(scratch, "out")
    _write_files(inbox, [0])
    _moving_average_job(spark, inbox, prefix)
    _write_files(inbox, [1, 2, 3, 4])
    _moving_average_job(spark, inbox, prefix)
    assert _means(quote_jobs.read_moving_average_files(spark, prefix)) == MEANS
    folders = glob.glob(os.path.join(f"{prefix}_MovingAverage", "window_end_ms=*"))
    for folder in folders:
        assert len([f for f in os.listdir(folder) if f.startswith("part-")]) == 1
    first = os.path.join(f"{prefix}_MovingAverage", "window_end_ms=1704103500000")
    lines = sorted(spark.read.text(first).toPandas()["value"])
    assert lines == ["(AAA,12.5)", "(BBB,21.0)", "(CCC,5.0)"]


def test_batch_over_the_same_files_agrees(spark, scratch):
    inbox = os.path.join(scratch, "in")
    _write_files(inbox, [0, 1])
    quotes = decode.decode_quotes(spark.read.text(inbox), "drop", keep=())
    assert _means(windowed.moving_average(quotes)) == MEANS


def test_strict_job_stops_at_a_bad_line(spark, scratch):
    inbox, prefix = os.path.join(scratch, "in"), os.path.join(scratch, "out")
    _write_files(inbox, [0])
    with open(os.path.join(inbox, "file_9.json"), "w") as f:
        f.write("[{'symbol':'AAA'}]\n")
    lines = stream_lines(spark, inbox, with_arrival=False)
    query = quote_jobs.moving_average_job(spark, lines, prefix, on_error="fail", trigger={"availableNow": True})
    with pytest.raises(StreamingQueryException, match="bad quote line"):
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()


def _split_bars(spark, source, target, parts):
    bars = read_table(spark, source, "quote_bars")
    ordered = bars.withColumn("part", F.ntile(parts).over(Window.orderBy("ts", "symbol")))
    for i in range(1, parts + 1):
        (ordered.where(F.col("part") == i).drop("part").coalesce(1)
         .write.mode("overwrite").parquet(os.path.join(target, f"part{i}")))
    return [glob.glob(os.path.join(target, f"part{i}", "*.parquet"))[0] for i in range(1, parts + 1)]


def test_stream_restart_gives_batch_result(spark, sf001, scratch):
    staged = _split_bars(spark, sf001, os.path.join(scratch, "staged"), 3)
    landing = os.path.join(scratch, "tables", "quote_bars.parquet")
    os.makedirs(landing)
    folder = os.path.join(scratch, "run")

    def replay():
        stream = bar_streams.bars_stream(spark, os.path.join(scratch, "tables"), max_files_per_trigger=1)
        return bar_streams.run_windowed(spark, bar_streams.moving_average_stream(stream),
                                        ["window_start", "symbol"], folder)

    for i, path in enumerate(staged[:2]):
        os.link(path, os.path.join(landing, f"part-{i}.parquet"))
    replay()
    os.link(staged[2], os.path.join(landing, "part-2.parquet"))
    out = replay()
    got = {(r.window_start, r.symbol): r.avg_close for r in out.result().collect()}
    bars = read_table(spark, sf001, "quote_bars")
    want = {(r.window_start, r.symbol): r.avg_close for r in windowed.moving_average(bars).collect()}
    assert got == want


def test_late_bars_are_dropped_not_double_counted(spark, scratch):
    # Late rows are filtered against the watermark of the previous batch, so
    # the late bar comes one batch after the watermark has moved past it.
    files = [[("AAA", "2024-01-01 10:00:00", "10"), ("AAA", "2024-01-01 12:00:00", "20")],
             [("AAA", "2024-01-01 12:01:00", "30")],
             [("AAA", "2024-01-01 10:01:00", "1000"), ("AAA", "2024-01-01 12:02:00", "40")]]
    tables = os.path.join(scratch, "tables", "quote_bars.parquet")
    os.makedirs(tables)
    for i, rows in enumerate(files):
        df = spark.createDataFrame(rows, "symbol string, ts string, close string").select(
            "symbol", F.to_timestamp("ts").alias("ts"), F.lit(None).cast("decimal(18,4)").alias("open"),
            F.lit(None).cast("decimal(18,4)").alias("high"), F.lit(None).cast("decimal(18,4)").alias("low"),
            F.col("close").cast("decimal(18,4)").alias("close"), F.lit(1).cast("long").alias("volume"),
            F.to_timestamp("ts").alias("received_at"))
        df.coalesce(1).write.mode("overwrite").parquet(os.path.join(scratch, f"p{i}"))
        src = glob.glob(os.path.join(scratch, f"p{i}", "*.parquet"))[0]
        os.link(src, os.path.join(tables, f"part-{i}.parquet"))
        os.utime(os.path.join(tables, f"part-{i}.parquet"), (1000 + i, 1000 + i))
    # One file per batch, so each file's bars arrive after the previous watermark.
    stream = bar_streams.bars_stream(spark, os.path.join(scratch, "tables"), delay="30 minutes",
                                     max_files_per_trigger=1)
    out = bar_streams.run_windowed(spark, bar_streams.moving_average_stream(stream),
                                   ["window_start", "symbol"], os.path.join(scratch, "run"))
    got = {r.window_start.strftime("%H:%M"): r.avg_close for r in out.result().collect()}
    assert got == {"09:55": 10.0, "10:00": 10.0, "11:55": 30.0, "12:00": 30.0}


def test_running_word_count_restart_counts_once(spark, scratch):
    inbox, folder = os.path.join(scratch, "in"), os.path.join(scratch, "run")
    os.makedirs(inbox)
    for i, body in enumerate(["a b a\n", "b  c \n"]):
        with open(os.path.join(inbox, f"t{i}.txt"), "w") as f:
            f.write(body)
        lines = stream_lines(spark, inbox, with_arrival=False)
        query = text_jobs.running_word_count_job(spark, lines, folder, trigger={"availableNow": True},
                                                 print_rows=0)
        query.awaitTermination()
    counts = {r.token: r["count"] for r in text_jobs.read_word_counts(spark, folder).collect()}
    assert counts == {"a": 2, "b": 2, "c": 1, "": 1}


def test_versioned_table_keeps_latest_per_key(spark, scratch):
    schema = "k string, v long"
    struct = T.StructType([T.StructField("k", T.StringType()), T.StructField("v", T.LongType())])
    table = VersionedTable(spark, scratch, struct, ["k"])
    table.create()
    table.write_batch(spark.createDataFrame([("a", 1), ("b", 1)], schema), 0)
    table.write_batch(spark.createDataFrame([("a", 2)], schema), 1)
    table.write_batch(spark.createDataFrame([("a", 3)], schema), 1)
    assert sorted(table.latest().collect()) == [("a", 3), ("b", 1)]


def test_moving_average_job_by_arrival_time(spark, scratch):
    inbox, prefix = os.path.join(scratch, "in"), os.path.join(scratch, "out")
    _write_files(inbox, [0, 1, 4])
    lines = stream_lines(spark, inbox, max_files_per_trigger=1, with_arrival=True)
    run_to_end(spark, lambda: quote_jobs.moving_average_job(
        spark, lines, prefix, on_error="drop", delay="3650 days", trigger={"availableNow": True}, time_col="arrived_at"),
        f"{prefix}_state/end")
    got = {(r.window_start, r.symbol): r.avg_close
           for r in quote_jobs.read_moving_average_files(spark, prefix).collect()}

    batch = spark.read.text(inbox).select(F.col("_metadata.file_modification_time").alias("arrived_at"), "value")
    quotes = decode.decode_quotes(batch, "drop", keep=("arrived_at",))
    want = {(r.window_start, r.symbol): r.avg_close
            for r in windowed.moving_average(quotes, time_col="arrived_at").collect()}
    assert got == want
    # File 4 holds a quote stamped 10:01 that arrived last; by arrival it is not late.
    assert any(symbol == "AAA" and value > 20 for (_, symbol), value in got.items())


def test_each_window_is_emitted_once_across_a_restart(spark, scratch):
    inbox, folder = os.path.join(scratch, "in"), os.path.join(scratch, "run")

    def job():
        lines = stream_lines(spark, inbox, max_files_per_trigger=1, with_arrival=False)
        return quote_jobs.top_profit_job(spark, lines, folder, delay="1 minute", trigger={"availableNow": True})

    def emitted():
        rows = spark.read.parquet(f"{folder}/winners").collect()
        return sorted((r.window_start.strftime("%H:%M"), r.symbol, r.avg_profit) for r in rows)

    _write_files(inbox, [0, 1])
    finish(job())
    assert emitted() == [("09:55", "BBB", 1.0)]
    _write_files(inbox, [2, 3, 4])
    finish(job())
    closed = [("09:55", "BBB", 1.0), ("10:00", "AAA", 0.5), ("10:05", "AAA", 0.0)]
    assert emitted() == closed
    close_windows(spark, f"{folder}/end")
    finish(job())
    assert emitted() == closed + [("10:55", "ZZZ", 0.0), ("11:00", "ZZZ", 0.0)]


def test_rsi_job_reads_its_source_once_and_prints_every_stage(spark, scratch, capsys):
    inbox = os.path.join(scratch, "in")
    _write_files(inbox, [0, 1])
    queries, table = quote_jobs.rsi_job(spark, stream_lines(spark, inbox), "AAA", os.path.join(scratch, "run"),
                                        trigger={"availableNow": True})
    for query in queries:
        finish(query)
    readers = [q for q in queries if any(inbox in s.description for p in q.recentProgress for s in p.sources)]
    assert len(queries) == 3 and readers == queries[:1]
    printed = capsys.readouterr().out
    assert all(f"-------- {title} --------" in printed for title in ("lines", "gains", "losses", "gain and loss", "rsi"))
    got = {r.window_start.strftime("%H:%M"): (r.gain, r.loss) for r in quote_jobs.rsi_from_totals(table.latest()).collect()}
    assert got == {"09:55": (3.0, 1.0), "10:00": (5.0, 3.0), "10:05": (2.0, 2.0)}


def test_outputs_of_one_totals_stream(spark, scratch):
    inbox, folder = os.path.join(scratch, "in"), os.path.join(scratch, "run")
    _write_files(inbox, [0, 1])
    run_to_end(spark, lambda: quote_jobs.window_totals_job(spark, stream_lines(spark, inbox), folder), f"{folder}/end")
    for query in quote_jobs.start_outputs(spark, folder).values():
        finish(query)

    def rows(name, *columns):
        return sorted((r.window_start.strftime("%H:%M"), r.symbol, *(r[c] for c in columns))
                      for r in spark.read.parquet(f"{folder}/{name}").collect())

    gains = [("09:55", "AAA", 3.0), ("09:55", "BBB", 1.0), ("10:00", "AAA", 5.0), ("10:00", "BBB", 1.0), ("10:05", "AAA", 2.0)]
    losses = [("09:55", "AAA", 1.0), ("10:00", "AAA", 3.0), ("10:00", "BBB", 3.0), ("10:05", "AAA", 2.0), ("10:05", "BBB", 3.0)]
    both = [("09:55", "AAA", 3.0, 1.0), ("10:00", "AAA", 5.0, 3.0), ("10:00", "BBB", 1.0, 3.0), ("10:05", "AAA", 2.0, 2.0)]
    assert (rows("gains", "gain"), rows("losses", "loss"), rows("pairs", "gain", "loss")) == (gains, losses, both)
    assert [round(r[2], 6) for r in rows("rsi", "rsi")] == [75.0, 62.5, 25.0, 50.0]


def test_profit_dump_adds_lines_of_later_batches(spark, scratch):
    inbox, out = os.path.join(scratch, "in"), os.path.join(scratch, "out")
    for files in ([0], [1]):
        _write_files(inbox, files)
        finish(quote_jobs.profit_dump_job(spark, stream_lines(spark, inbox), out, os.path.join(scratch, "checkpoint")))
    assert sorted(r.value for r in spark.read.text(out).collect()) == sorted([
        "(AAA,3.0000)", "(BBB,1.0000)", "(CCC,.0000)", "(AAA,-1.0000)", "(AAA,2.0000)", "(BBB,-3.0000)", "(AAA,-2.0000)"])
