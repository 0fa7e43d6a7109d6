"""Session helpers: a tuned SparkSession and the shared scratch folder."""

from __future__ import annotations

import contextlib
import os
import tempfile
import uuid
from collections.abc import Iterator

from pyspark.sql import SparkSession

# Settings every job in this package relies on. Window bounds and parsed quote
# times are UTC; adaptive execution coalesces small shuffles and splits skewed
# partitions at run time. Stream state lives in RocksDB on local disk, not on
# the JVM heap, and each batch checkpoints only its changes.
DEFAULT_CONF = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def build_session(app_name: str = "tickwise", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Return a SparkSession with the package defaults applied.

    ``master`` is only set when given, so a cluster launcher's choice wins.
    Unless the caller or the launcher sets ``spark.sql.shuffle.partitions``,
    it starts at three per core: adaptive execution merges small shuffle
    partitions at run time but never splits them, so the starting number
    must be sized for the largest shuffle.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    partitions = "spark.sql.shuffle.partitions"
    if partitions not in (conf or {}) and not spark.sparkContext.getConf().contains(partitions):
        spark.conf.set(partitions, str(max(200, 3 * spark.sparkContext.defaultParallelism)))
    return spark


def literal_path(path: str) -> str:
    """``path`` with the characters of a Hadoop path glob escaped.

    Spark reads a path as a glob; folders this package wrote itself are read
    back through this so that a name holding ``[`` or ``{`` means itself.
    """
    return "".join("\\" + c if c in "\\{}[]*?" else c for c in path)


def output_tasks(spark: SparkSession, folders: int | None = None) -> int:
    """Tasks for writing a small result spread over many folders.

    The cost of such a write is one file per folder, not the rows, so it is
    spread over up to two tasks per core; adaptive execution would otherwise
    coalesce the small shuffle into one task writing every folder in turn.
    Given the number of ``folders`` to write, no more tasks than folders are
    used, so a stream batch that rewrites three windows runs three tasks on
    any cluster.
    """
    tasks = max(2 * spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    return max(1, min(tasks, folders)) if folders is not None else tasks


def _configured_checkpoint_dir(spark: SparkSession) -> str | None:
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    return None


def scratch_root(spark: SparkSession) -> str:
    """Shared folder for stream checkpoints and intermediate tables.

    It is the folder the cluster names in ``spark.checkpoint.dir``. Only a
    local-mode session without that setting gets a fresh temporary folder,
    since on a cluster every executor must see the same path.
    """
    found = _configured_checkpoint_dir(spark)
    if found:
        return found
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every "
            "executor can read and write, such as a distributed file system path")
    local = tempfile.mkdtemp(prefix="tickwise-")
    spark.sparkContext.setCheckpointDir(local)
    return spark.sparkContext.getCheckpointDir()


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, uniquely named folder under the scratch root for one run."""
    root = scratch_root(spark)
    path = f"{root.rstrip('/')}/{label}-{uuid.uuid4().hex[:12]}"
    if path.startswith("/") or path.startswith("file:"):
        os.makedirs(path.removeprefix("file:"), exist_ok=True)
    return path


@contextlib.contextmanager
def temporary_conf(spark: SparkSession, settings: dict[str, str] | None) -> Iterator[None]:
    """Apply session settings for the duration of a block, then restore them."""
    settings = settings or {}
    old = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in old.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def folder_listing(spark: SparkSession) -> contextlib.AbstractContextManager[None]:
    """Settings for reading a dataset laid out in thousands of partition folders.

    Spark lists many folders with a job of one task per folder by default;
    for small folders the task overhead dominates. Two listing tasks per
    core keep the listing spread over the cluster at any size. A read lists
    its files when the DataFrame is created, so wrap only that call.
    """
    tasks = max(2 * spark.sparkContext.defaultParallelism, 16)
    return temporary_conf(spark, {"spark.sql.sources.parallelPartitionDiscovery.parallelism": str(tasks)})
