"""Moving averages that are published when their window closes, and corrections by bars that come later.

A published average never changes. A bar that arrives after one of its windows has
closed becomes a correction of that window, so nothing is lost: together, both
tables hold every bar once for each of its windows.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import StorageLevel
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tickwise.functions.windows import duration_seconds, sliding_window
from tickwise.operators.windowed import LENGTH, SLIDE
from tickwise.session import literal_path, new_run_dir
from tickwise.sources.tables import stream_table
from tickwise.streaming.closing import closable, run_to_end
from tickwise.streaming.rules import STORE, Rule, Step, follow
from tickwise.streaming.runner import replay_partitions, start

DELAY = "10 minutes"
TOTAL = T.DecimalType(28, 4)
_OPEN = T.StructType().add("start", T.LongType()).add("bars", T.LongType()).add("total", TOTAL)
STATE = T.StructType().add("windows", T.ArrayType(_OPEN))
RESULT = (T.StructType().add("symbol", T.StringType()).add("start", T.LongType()).add("bars", T.LongType())
          .add("total", TOTAL).add("late", T.BooleanType()).add("closes", T.StringType()))
ADDED = f"symbol string, day long, start long, bars long, total {TOTAL.simpleString()}, closes string"
#: Bars that are added up at a time.
ADDED_ROWS = 500_000


def _added_up(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number, total and comma-separated closes of the bars of a symbol and window, as far as they come together."""
    def totals(held: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(held)
        table = table.append_column("text", table["close"].cast(pa.string()))
        found = table.group_by(["symbol", "day", "start"]).aggregate([("close", "count"), ("close", "sum"), ("text", "list")])
        columns = [*(found[c] for c in ("symbol", "day", "start", "close_count")), found["close_sum"].cast(pa.decimal128(28, 4)), pc.binary_join(found["text_list"], ",")]
        yield from pa.Table.from_arrays(columns, ["symbol", "day", "start", "bars", "total", "closes"]).to_batches(max_chunksize=10_000)

    held, rows = [], 0
    for batch in batches:
        if batch.num_rows:
            held.append(batch)
            rows += batch.num_rows
        if rows >= ADDED_ROWS:
            yield from totals(held)
            held, rows = [], 0
    if held:
        yield from totals(held)


def average_rule(length: str = LENGTH) -> Rule:
    """Adds bars, which come added up, to their window while it is open, publishes it when it closes, and passes later bars on."""
    duration = duration_seconds(length)

    def rule(key: tuple, state: tuple | None, bars: Iterator[Row], watermark: int) -> Step:
        windows = {start: (n, total) for start, n, total in state[0]} if state else {}
        emitted = []
        for bar in bars:
            at, more, close = bar["start"], bar["bars"], bar["total"]
            if (at + duration) * 1000 <= watermark and at not in windows:
                emitted.append(Row(symbol=key[0], start=at, bars=more, total=close, late=True, closes=bar["closes"]))
            else:
                n, total = windows.get(at, (0, 0))
                windows[at] = n + more, total + close
        for at in sorted(a for a in windows if (a + duration) * 1000 <= watermark):
            n, total = windows.pop(at)
            emitted.append(Row(symbol=key[0], start=at, bars=n, total=total, late=False, closes=None))
        still_open = [(at, n, total) for at, (n, total) in sorted(windows.items())]
        return Step((still_open,) if still_open else None, emitted, (still_open[0][0] + duration) * 1000 if still_open else None)

    return rule


def average_correction_job(spark: SparkSession, bars: DataFrame, folder: str, length: str = LENGTH, slide: str = SLIDE,
                           delay: str = DELAY, trigger: dict | None = None, state_partitions: int | None = None) -> StreamingQuery:
    """Add averages to ``folder``/published as windows close, ``delay`` after their end, and later bars to ``folder``/corrections.

    ``close_windows(spark, folder + "/end")`` closes the last windows when the input has ended.
    """
    closing = closable(bars.select("symbol", "ts", "close").where("close is not null"), f"{folder}/end").withWatermark("ts", delay)
    # Without the watermarked column, Spark keeps late rows. Windows of a symbol are spread by the day.
    rows = (closing.select("symbol", "close", sliding_window("ts", length, slide).alias("window"))
            .select("symbol", "close", F.unix_seconds("window.start").alias("start"))
            .select("symbol", F.floor(F.col("start") / 86_400).alias("day"), "start", F.col("close").cast(TOTAL).alias("close")))
    # Each row that reaches a rule costs far more than adding up bars in blocks before.
    rows = rows.repartition("symbol", "day").mapInArrow(_added_up, ADDED)
    results = follow(rows, ["symbol", "day"], average_rule(length), STATE, RESULT)

    def store(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            # Every late bar is a correction of its own.
            late = (batch.where("late").select("symbol", "start", F.lit(1).cast("long").alias("bars"), F.explode(F.split("closes", ",")).alias("total"))
                    .withColumn("total", F.col("total").cast(TOTAL)))
            for name, found in (("published", batch.where("not late").drop("late", "closes")), ("corrections", late)):
                # A batch has a folder of its own in each table, which a retry replaces.
                found.write.mode("overwrite").parquet(f"{folder}/{name}/batch={batch_id}")
        finally:
            batch.unpersist()

    writer = results.writeStream.outputMode("append").option("checkpointLocation", f"{folder}/checkpoint").foreachBatch(store)
    return start(writer, trigger, spark, state_partitions, emits_closed=True, settings=STORE)


def corrected_averages(spark: SparkSession, folder: str, length: str = LENGTH) -> DataFrame:
    """Each window's average with all corrections so far, its bars, and how many of them came late."""
    tables = [spark.read.parquet(literal_path(f"{folder}/{name}")).withColumn("late_bars", F.lit(0) if name == "published" else F.col("bars"))
              for name in ("published", "corrections")]
    window_start = F.timestamp_seconds("start")
    return (tables[0].unionByName(tables[1]).groupBy("start", "symbol")
            .agg(F.sum("bars").alias("bars"), F.sum("late_bars").alias("late_bars"), F.sum("total").alias("total"))
            .select(window_start.alias("window_start"), (window_start + F.expr(f"INTERVAL {length}")).alias("window_end"), "symbol",
                    "bars", "late_bars", (F.col("total").cast("double") / F.col("bars")).alias("avg_close")))


def average_correction_stream_job(spark: SparkSession, folder: str) -> DataFrame:
    """Moving averages of the bar stream, late bars included."""
    run_folder = new_run_dir(spark, "average_corrections")
    run_to_end(spark, lambda: average_correction_job(spark, stream_table(spark, folder, "quote_bars"), run_folder,
                                                     state_partitions=replay_partitions(spark)), f"{run_folder}/end")
    return corrected_averages(spark, run_folder)
