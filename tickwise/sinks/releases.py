"""Publishing several tables as one release.

A release is written to a folder of its own and only then listed in the table of
releases, by adding a single file. Readers use the latest one listed. So they
find either all new tables or all former ones, and a run that fails changes nothing.
Former releases stay, as readers may still be using them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.session import literal_path

_LISTED = "number long, folder string"


def _listed(spark: SparkSession, path: str) -> DataFrame:
    # An empty write makes the list of a path that has no release yet, and changes no other.
    spark.createDataFrame([], _LISTED).write.mode("append").parquet(f"{path}/releases")
    return spark.read.schema(_LISTED).parquet(literal_path(f"{path}/releases"))


def publish(tables: dict[str, DataFrame], path: str) -> None:
    """Make ``tables`` the current release under ``path``."""
    spark = next(iter(tables.values())).sparkSession
    folder = f"release-{uuid.uuid4().hex}"
    for name, table in tables.items():
        table.write.parquet(f"{path}/{folder}/{name}")
    number = _listed(spark, path).agg(F.coalesce(F.max("number"), F.lit(0))).first()[0] + 1
    spark.createDataFrame([(number, folder)], _LISTED).coalesce(1).write.mode("append").parquet(f"{path}/releases")


def current_release(spark: SparkSession, path: str, names: list[str]) -> dict[str, DataFrame]:
    """The named tables of the latest release under ``path``, all from the same one."""
    latest = _listed(spark, path).orderBy(F.desc("number"), F.desc("folder")).first()
    if latest is None:
        raise FileNotFoundError(f"nothing has been released under {path}")
    return {name: spark.read.parquet(literal_path(f"{path}/{latest.folder}/{name}")) for name in names}
