"""Line sources: text files, arriving files, a socket, and literal pairs."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of the text files under ``path`` (column ``value``)."""
    return spark.read.text(path)


def stream_lines(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None,
                 with_arrival: bool = True) -> DataFrame:
    """Lines of files as they arrive in ``folder``.

    With ``with_arrival`` each line carries ``file_name`` and ``arrived_at``
    (the file's modification time), so windows can follow arrival time.
    """
    reader = spark.readStream.format("text")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    df = reader.load(folder)
    if with_arrival:
        df = df.select(
            F.col("_metadata.file_path").alias("file_name"),
            F.col("_metadata.file_modification_time").alias("arrived_at"),
            "value")
    return df


def socket_lines(spark: SparkSession, host: str, port: int, include_timestamp: bool = True) -> DataFrame:
    """Lines read from a TCP server, each stamped with its arrival time as ``arrived_at``.

    The socket source is meant for demos: it keeps no offsets, so a restart
    cannot replay what it missed.
    """
    df = (spark.readStream.format("socket").option("host", host).option("port", port)
          .option("includeTimestamp", include_timestamp).load())
    if include_timestamp:
        df = df.withColumnRenamed("timestamp", "arrived_at")
    return df


def from_pairs(spark: SparkSession, rows: Iterable[tuple[str, float]]) -> DataFrame:
    """A small keyed dataset ``key string, value double`` from literal pairs."""
    return spark.createDataFrame(list(rows), "key string, value double")
