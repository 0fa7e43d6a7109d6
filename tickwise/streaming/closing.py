"""Windows of a stream that are emitted once, when they close.

In ``append`` mode a window is emitted when the watermark passes its end. The
last windows of an input that ends would never close, so such a stream also
reads a folder of end markers: once ``close_windows`` has put one there, the
stream's next batches emit all windows that are still open. A marker is a row
at the end of time; its own window never closes, so it is never emitted.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from decimal import Decimal

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tickwise.session import literal_path

END_OF_TIME = dt.datetime(9000, 1, 1, tzinfo=dt.timezone.utc)
_VALUES = {T.StringType: "", T.TimestampType: END_OF_TIME, T.IntegerType: 0, T.DoubleType: 0.0, T.DecimalType: Decimal(0), T.LongType: 0}


def closable(rows: DataFrame, folder: str) -> DataFrame:
    """The streamed ``rows``, joined by the end markers under ``folder``; set the watermark after this."""
    spark = rows.sparkSession
    schema = T.StructType([T.StructField(f.name, f.dataType) for f in rows.schema])
    spark.createDataFrame([], schema).write.mode("append").parquet(folder)
    return rows.unionByName(spark.readStream.schema(schema).parquet(literal_path(folder)))


def close_windows(spark: SparkSession, folder: str) -> None:
    """Tell a stream that its input has ended. Rows that still arrive afterwards are late."""
    schema = spark.read.parquet(literal_path(folder)).schema
    marker = tuple(_VALUES[type(f.dataType)] for f in schema)
    spark.createDataFrame([marker], schema).write.mode("append").parquet(folder)


def finish(query: StreamingQuery) -> None:
    """Wait until a query ends, and raise what stopped it, if anything did."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def run_to_end(spark: SparkSession, job: Callable[[], StreamingQuery], markers: str) -> None:
    """Drain a job's input, close its last windows and emit them; ``job`` starts it with ``availableNow``."""
    finish(job())
    close_windows(spark, markers)
    finish(job())


def append_batches(stream: DataFrame, path: str, checkpoint: str, on_batch: Callable[[DataFrame, int], None]):
    """A DataStreamWriter that adds each batch to the table at ``path`` and hands its stored rows to ``on_batch``.

    A batch has a folder of its own, which a retry replaces. Batches without rows aren't stored.
    """
    def store(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            # The first batch makes the table, so that it can be read before a window closes.
            if batch_id == 0 or not batch.isEmpty():
                batch.write.mode("overwrite").parquet(f"{path}/batch={batch_id}")
                on_batch(batch, batch_id)
        finally:
            batch.unpersist()

    return stream.writeStream.outputMode("append").option("checkpointLocation", checkpoint).foreachBatch(store)


def read_batches(spark: SparkSession, path: str) -> DataFrame:
    """All rows that ``append_batches`` stored."""
    return spark.read.parquet(literal_path(path)).drop("batch")
