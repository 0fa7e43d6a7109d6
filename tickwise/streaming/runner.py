"""Running streaming queries and storing their results exactly once.

Aggregates whose results are wanted while they still change run in ``update`` mode: each micro-batch emits only the
rows whose aggregate changed. ``VersionedTable`` stores those rows under
``batch=<id>`` folders; a retried batch overwrites its own folder, so output
is exactly-once, and readers take each key's row from its latest batch.
Outputs that want each window once, when it closes, are in
``tickwise.streaming.closing``.
"""

from __future__ import annotations

import contextlib
from collections.abc import Callable, Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tickwise.session import folder_listing, literal_path, temporary_conf

BATCH_COL = "batch"


def stream_conf(spark: SparkSession, settings: dict[str, str] | None):
    """Apply session settings while a stream starts; the stream keeps its own copy.

    Used for ``spark.sql.shuffle.partitions``, which fixes the number of
    state partitions when a checkpoint is first created, and for settings a
    query reads when it starts.
    """
    return temporary_conf(spark, settings)


def replay_partitions(spark: SparkSession) -> int:
    """State partitions for a replay: one per core the cluster offers.

    The number is fixed in the checkpoint when a stream first starts, so it is
    chosen from the cluster rather than from a batch-tuned shuffle setting.
    """
    return spark.sparkContext.defaultParallelism


def start(writer, trigger: dict | None = None, spark: SparkSession | None = None,
          state_partitions: int | None = None, emits_closed: bool = False,
          settings: dict[str, str] | None = None) -> StreamingQuery:
    """Start a DataStreamWriter with a trigger (``{"availableNow": True}`` by default) and session ``settings``.

    A run that drains what has landed and stops (``availableNow``) skips the
    extra batches that only move the watermark: update-mode outputs do not
    change in them, and the next run evicts expired state instead. A query
    that ``emits_closed`` windows needs those batches.
    """
    trigger = trigger or {"availableNow": True}
    settings = dict(settings or {})
    if state_partitions:
        settings["spark.sql.shuffle.partitions"] = str(state_partitions)
    if trigger.get("availableNow") and not emits_closed:
        settings["spark.sql.streaming.noDataMicroBatches.enabled"] = "false"
    with stream_conf(spark, settings) if spark is not None else contextlib.nullcontext():
        return writer.trigger(**trigger).start()


def run(writer, trigger: dict | None = None, spark: SparkSession | None = None,
        state_partitions: int | None = None, timeout: float | None = None) -> StreamingQuery:
    """Start a query and, for an ``availableNow`` trigger, wait until it has drained its input."""
    query = start(writer, trigger, spark, state_partitions)
    if trigger is None or trigger.get("availableNow") or trigger.get("once"):
        query.awaitTermination(timeout)
        if query.exception() is not None:
            raise query.exception()
    return query


class VersionedTable:
    """Rows emitted by an update-mode stream, kept per batch, read as latest per key."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, keys: Sequence[str]):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.keys = list(keys)

    def create(self) -> None:
        """Write an empty version so the table is readable before the first batch."""
        self.write_batch(self.spark.createDataFrame([], self.schema), -1)

    def write_batch(self, rows: DataFrame, batch_id: int) -> None:
        """Store one batch's rows; a retry of the same batch replaces them."""
        (rows.withColumn(BATCH_COL, F.lit(batch_id).cast("long"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(BATCH_COL).parquet(self.path))

    def versions(self) -> DataFrame:
        schema = T.StructType([*self.schema.fields, T.StructField(BATCH_COL, T.LongType())])
        with folder_listing(self.spark):
            return self.spark.read.schema(schema).parquet(literal_path(self.path))

    def latest(self) -> DataFrame:
        """Each key's row from the latest batch that emitted it."""
        versions = self.versions()
        values = [c for c in self.schema.fieldNames() if c not in self.keys]
        if not values:
            return versions.select(*self.keys).distinct()
        latest = (versions.groupBy(*self.keys)
                  .agg(F.max_by(F.struct(*values), F.col(BATCH_COL)).alias("_row")))
        return latest.select(*self.keys, *[F.col(f"_row.{c}").alias(c) for c in values]).select(
            *self.schema.fieldNames())


def update_to_table(stream: DataFrame, table: VersionedTable, checkpoint: str,
                    on_batch: Callable[[DataFrame, int], None] | None = None):
    """A DataStreamWriter storing an update-mode stream into ``table``.

    ``on_batch`` runs after the batch is stored, for refreshes and printing.
    The batch is then persisted first, so the stateful plan behind it runs once
    rather than once per use.
    """
    table.create()

    def store(batch: DataFrame, batch_id: int) -> None:
        if on_batch is None:
            table.write_batch(batch, batch_id)
            return
        batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            table.write_batch(batch, batch_id)
            on_batch(batch, batch_id)
        finally:
            batch.unpersist()

    return (stream.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
            .foreachBatch(store))


#: As many rows as a batch can print: every window's result, of which a batch has few.
ALL_ROWS = 2**31 - 1
