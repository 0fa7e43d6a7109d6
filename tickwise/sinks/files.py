"""File sinks for batch results.

Per-window output is a folder per window named ``window_end_ms=<epoch ms>``
holding exactly one text file of ``(symbol,value)`` lines. Rows are
hash-partitioned by window before writing, so every window is written by one
task. A whole result replaces all windows written before; a stream's batch
replaces only its own, so retries and reruns leave no second file.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tickwise.functions.numbers import java_double_text
from tickwise.session import folder_listing, literal_path, output_tasks


def pair_line(key: Column, value: Column) -> Column:
    """'(' + key + ',' + value + ')', the value as Java prints a double."""
    return F.concat(F.lit("("), key, F.lit(","), java_double_text(value), F.lit(")"))


def write_lines(df: DataFrame, path: str, line_col: str = "line", mode: str = "overwrite") -> None:
    """Write one text line per row."""
    df.select(F.col(line_col).alias("value")).write.mode(mode).text(path)


def window_file_rows(windowed: DataFrame, key: str = "symbol", value: str = "avg_close") -> DataFrame:
    """``window_end_ms, <key>, line`` rows ready for ``write_window_files``."""
    return windowed.select(F.unix_millis("window_end").alias("window_end_ms"), key,
                           pair_line(F.col(key), F.col(value)).alias("line"))


def write_window_files(rows: DataFrame, path: str, windows: int | None = None) -> None:
    """One folder per window end, one text file per folder, rewritten windows replaced.

    ``rows`` has ``window_end_ms`` and ``line``. A window holds one line per
    symbol, so one task per window stays small however hot a symbol is. The
    task count is explicit (``output_tasks``) because writing a file per
    window is the cost here, not the rows; callers that know how many
    ``windows`` they write (a stream batch) pass it to use no more tasks, and
    keep the other windows; without it, windows not in ``rows`` go.
    """
    tasks = output_tasks(rows.sparkSession, windows)
    (rows.select("window_end_ms", F.col("line").alias("value"))
     .repartition(tasks, "window_end_ms")
     .write.mode("overwrite").option("partitionOverwriteMode", "static" if windows is None else "dynamic")
     .partitionBy("window_end_ms").text(path))


def read_window_files(spark: SparkSession, path: str) -> DataFrame:
    """Read per-window files back: ``window_end_ms, symbol, line``."""
    with folder_listing(spark):
        df = spark.read.option("recursiveFileLookup", "false").text(literal_path(path))
    symbol = F.regexp_extract("value", r"^\((.*),[^,]*\)$", 1)
    return df.select(F.col("window_end_ms").cast("long").alias("window_end_ms"),
                     symbol.alias("symbol"), F.col("value").alias("line"))


def show_batch(batch: DataFrame, title: str, rows: int = 10) -> None:
    """Print the first rows of a batch under a title."""
    print(f"-------- {title} --------")
    batch.show(rows, truncate=False)


#: Up to so many rows of a batch are printed where the job was started.
PRINTED_HERE = 10_000


def _print_rows(rows: Iterable[Row]) -> None:
    for row in rows:
        print(*row, sep="\t")
    sys.stdout.flush()


def print_all(batch: DataFrame, title: str, here: int = PRINTED_HERE) -> None:
    """Print every row under a title, tab-separated.

    More than ``here`` rows don't pass through the driver: the tasks that hold
    them print them, so they are in the executors' output. ``batch`` is read twice.
    """
    rows = batch.count()
    if rows <= here:
        print(f"-------- {title} --------")
        _print_rows(batch.toLocalIterator())
    else:
        print(f"-------- {title}: {rows} rows, in the executors' output --------")
        batch.foreachPartition(_print_rows)


def to_console(stream: DataFrame, title: str, num_rows: int = 10, checkpoint: str | None = None,
               output_mode: str = "append"):
    """A DataStreamWriter printing the first ``num_rows`` rows of every batch."""
    writer = stream.writeStream.outputMode(output_mode).foreachBatch(lambda batch, _: show_batch(batch, title, num_rows))
    return writer.option("checkpointLocation", checkpoint) if checkpoint else writer
