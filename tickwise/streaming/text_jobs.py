"""Streaming jobs over text lines: running word count, window reduce, windowed lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tickwise.operators import text
from tickwise.session import literal_path, new_run_dir
from tickwise.sinks.files import print_all, show_batch
from tickwise.sources.lines import socket_lines
from tickwise.sources.tables import stream_table
from tickwise.streaming.bar_streams import REPLAY_DELAY
from tickwise.streaming.closing import finish
from tickwise.streaming.runner import ALL_ROWS, VersionedTable, replay_partitions, start, update_to_table


def text_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The landed ``text_lines`` replayed as a stream."""
    return stream_table(spark, folder, "text_lines", max_files_per_trigger)


def running_word_count_job(spark: SparkSession, lines: DataFrame, folder: str, output_mode: str = "complete",
                           trigger: dict | None = None, print_rows: int = 10,
                           state_partitions: int | None = None) -> StreamingQuery:
    """Running count per token over every line so far; counts never expire.

    In ``complete`` mode every batch re-emits every token's count and the
    counts table under ``folder``/counts is replaced whole. For large
    vocabularies ``update`` mode emits only changed counts into a versioned
    table instead. State lives in the checkpoint, so a restart resumes the
    counts without counting a line twice.
    """
    counts = text.word_count(lines)
    checkpoint = f"{folder}/checkpoint"
    if output_mode == "update":
        table = VersionedTable(spark, f"{folder}/counts_versions", counts.schema, ["token"])

        def report(batch: DataFrame, batch_id: int) -> None:
            if print_rows:
                show_batch(batch, f"changed counts, batch {batch_id}", print_rows)

        return start(update_to_table(counts, table, checkpoint, report), trigger or {"processingTime": "5 seconds"},
                     spark, state_partitions)

    def replace(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{folder}/counts")
        if print_rows:
            show_batch(spark.read.parquet(f"{folder}/counts"), f"running counts, batch {batch_id}", print_rows)

    writer = (counts.writeStream.outputMode("complete").option("checkpointLocation", checkpoint)
              .foreachBatch(replace))
    return start(writer, trigger or {"processingTime": "5 seconds"}, spark, state_partitions)


def read_word_counts(spark: SparkSession, folder: str, output_mode: str = "complete") -> DataFrame:
    if output_mode == "update":
        schema = T.StructType([T.StructField("token", T.StringType()), T.StructField("count", T.LongType())])
        return VersionedTable(spark, f"{folder}/counts_versions", schema, ["token"]).latest()
    return spark.read.parquet(f"{folder}/counts")


def token_window_reduce_job(spark: SparkSession, lines: DataFrame, folder: str, length: str = "10 seconds",
                            slide: str = "6 seconds", delay: str = "10 seconds", trigger: dict | None = None,
                            print_rows: int = ALL_ROWS, state_partitions: int | None = None) -> tuple[StreamingQuery, VersionedTable]:
    """Token count per sliding window over all lines, without a key, printed each batch.

    Each line contributes its token count (lines are not exploded); windows
    close when the watermark passes them, which evicts their state.
    """
    counts = text.window_token_count(lines.withWatermark("ts", delay), length, slide)
    table = VersionedTable(spark, f"{folder}/table", counts.schema, ["window_start"])

    def report(batch: DataFrame, batch_id: int) -> None:
        if print_rows:
            show_batch(batch.orderBy("window_start"), f"window token counts, batch {batch_id}", print_rows)

    query = start(update_to_table(counts, table, f"{folder}/checkpoint", report),
                  trigger or {"processingTime": "5 seconds"}, spark, state_partitions)
    return query, table


def windowed_lines_job(spark: SparkSession, lines: DataFrame, folder: str, length: str = "20 seconds",
                       slide: str = "10 seconds", trigger: dict | None = None,
                       printed: bool = True) -> StreamingQuery:
    """Emit each line once per window holding it, printing every row of each batch, large batches by their tasks.

    Stateless: each batch's rows are appended to ``folder``/rows under their
    batch id, replaced if the batch is retried.
    """
    rows = text.window_rows(lines, length, slide)

    def emit(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("batch", F.lit(batch_id).cast("long"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch").parquet(f"{folder}/rows"))
        stored = f"{folder}/rows/batch={batch_id}"
        if printed and not batch.isEmpty():
            print_all(spark.read.schema(batch.schema).parquet(literal_path(stored)), f"windowed lines, batch {batch_id}")

    spark = lines.sparkSession
    writer = rows.writeStream.option("checkpointLocation", f"{folder}/checkpoint").foreachBatch(emit)
    return start(writer, trigger or {"processingTime": "10 seconds"})


def run_running_word_count(spark: SparkSession, host: str, port: int, folder: str) -> StreamingQuery:
    """Entry point: running word count of lines from a socket, every 5 seconds."""
    return running_word_count_job(spark, socket_lines(spark, host, port), folder)


def run_token_window_reduce(spark: SparkSession, host: str, port: int, folder: str) -> StreamingQuery:
    """Entry point: token counts per 10-second window every 6 seconds, lines from a socket."""
    lines = socket_lines(spark, host, port).withColumnRenamed("arrived_at", "ts")
    return token_window_reduce_job(spark, lines, folder)[0]


def run_windowed_lines(spark: SparkSession, host: str, port: int, folder: str) -> StreamingQuery:
    """Entry point: lines from a socket, printed every 10 seconds for each window that holds them."""
    return windowed_lines_job(spark, socket_lines(spark, host, port).withColumnRenamed("arrived_at", "ts"), folder)


# Named queries ----------------------------------------------------------------

def running_word_count_job_query(spark: SparkSession, folder: str) -> DataFrame:
    """Replay text lines through the running word count; return the final counts."""
    run_folder = new_run_dir(spark, "running_word_count")
    finish(running_word_count_job(spark, text_stream(spark, folder).select("value"), run_folder,
                                   trigger={"availableNow": True}, print_rows=0,
                                   state_partitions=replay_partitions(spark)))
    return read_word_counts(spark, run_folder)


def token_window_reduce_job_query(spark: SparkSession, folder: str) -> DataFrame:
    """Replay text lines through the keyless window reduce; return the final windows."""
    run_folder = new_run_dir(spark, "token_window_reduce")
    query, table = token_window_reduce_job(spark, text_stream(spark, folder).select("ts", "value"), run_folder,
                                           delay=REPLAY_DELAY, trigger={"availableNow": True},
                                           state_partitions=replay_partitions(spark))
    finish(query)
    return table.latest()


def windowed_lines_job_query(spark: SparkSession, folder: str) -> DataFrame:
    """Replay text lines through the windowed-lines job; return every emitted row."""
    run_folder = new_run_dir(spark, "windowed_lines")
    finish(windowed_lines_job(spark, text_stream(spark, folder).select("line_id", "ts", "value"), run_folder,
                               trigger={"availableNow": True}))
    return spark.read.parquet(f"{run_folder}/rows").drop("batch")
