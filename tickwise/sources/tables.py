"""Readers for the landed quote tables.

Each table is one Parquet dataset ``<folder>/<name>.parquet`` (a file or a
folder of part files). Batch reads let Catalyst prune columns and push filters
into the scan; stream reads replay the same files through the file source.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tickwise.schemas import TABLE_SCHEMAS


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Batch read of one landed table."""
    return spark.read.parquet(table_path(folder, name))


def replay_files_per_trigger(spark: SparkSession) -> int:
    """Files per micro-batch when replaying a landed table: four per core.

    A replay of many part files then moves in batches that keep every core
    busy, while each batch's state update stays a bounded slice of the table.
    """
    return 4 * spark.sparkContext.defaultParallelism


def stream_table(spark: SparkSession, folder: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Read one landed table as a stream of its files, oldest first.

    The fixed schema stands in for inference, as a stream requires. A table
    stored as a single file is matched inside its folder by name. Without
    ``max_files_per_trigger`` a batch takes ``replay_files_per_trigger``
    files.
    """
    path = table_path(folder, name)
    reader = (spark.readStream.schema(TABLE_SCHEMAS[name]).option("latestFirst", "false")
              .option("maxFilesPerTrigger", max_files_per_trigger or replay_files_per_trigger(spark)))
    local = path.removeprefix("file:")
    if "://" not in path and os.path.isfile(local):
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder)
    return reader.parquet(path)
