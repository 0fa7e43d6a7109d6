"""Reading the corpus tables and storing intermediate results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickwise.session import new_run_dir
from tickwise.sources.tables import read_table

__all__ = ["read_table", "stored", "unused_name"]


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to the cluster's shared scratch folder and read it back.

    Later steps then start from files that every executor can read, so a lost
    executor costs its running tasks and not the work before them.
    """
    spark: SparkSession = df.sparkSession
    path = f"{new_run_dir(spark, label)}/table"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``df`` is called so."""
    taken = {column.lower() for column in df.columns}
    while name.lower() in taken:
        name += "_"
    return name
