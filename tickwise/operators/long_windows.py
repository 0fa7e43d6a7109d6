"""Long windows that slide by little, such as a day every minute.

Copying each row into every window that holds it would multiply a bar by 1,440
there. Instead, rows are first reduced to panes as short as the slide, and time is cut into
blocks as long as a window. A window that starts inside a block is the end of that block
from some pane on, together with the beginning of the next up to some pane. Running
totals give all ends and beginnings, so a window merges two parts, however long it
is. Any reduction that merges partial results will do; nothing is subtracted.

Rows are shuffled as panes, and panes once more by key and block, so a busy key is
spread over as many tasks as it has blocks.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwise.functions.windows import duration_seconds


def window_runs(df: DataFrame, keys: Sequence[str], partials: dict[str, Column], merges: dict[str, Callable[[Column], Column]],
                length: str, slide: str, time_col: str = "ts") -> DataFrame:
    """Runs of successive windows that hold the same rows, with their totals.

    Columns: ``keys``, ``block``, ``first`` and ``after`` (starts, in seconds, of a run's first window and of the first
    one after it), and one for each of ``partials``. ``merges`` combines partial results, as in
    ``panes.window_reduce``; it must ignore nulls. Runs of windows without rows, up to a block's end, have nulls.
    """
    duration, step = duration_seconds(length), duration_seconds(slide)
    pane = math.gcd(duration, step)
    names = list(partials)
    panes = (df.withColumn("_pane", F.floor(F.unix_seconds(time_col) / pane) * pane).groupBy(*keys, "_pane")
             .agg(*[expr.alias(name) for name, expr in partials.items()]))

    # Each pane ends windows of the block before its own, and begins windows of its own.
    own = F.floor(F.col("_pane") / duration) * duration
    parts = (panes.select(*keys, "_pane", *names, F.explode(F.array(
        F.struct(own.alias("block"), F.lit(True).alias("_ends_block"), (-F.col("_pane")).alias("_order")),
        F.struct((own - duration).alias("block"), F.lit(False).alias("_ends_block"), F.col("_pane").alias("_order")))).alias("_part"))
        .select(*keys, "_pane", *names, "_part.*"))
    # One shuffle serves all that follows. A task sorts its rows several times over and holds each result, so
    # its partition must be small; only a given number of partitions keeps Spark from merging them.
    parts = parts.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys, "block")
    running = Window.partitionBy(*keys, "block", "_ends_block").orderBy("_order")
    so_far = running.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    following = F.lead("_pane").over(running)
    block_end = F.col("block") + duration
    # The windows whose part is this running total: starts from ``first``, up to but not including ``after``.
    first = F.when(F.col("_ends_block"), F.coalesce(following + pane, F.col("block"))).otherwise(F.col("_pane") - duration + pane)
    after = F.when(F.col("_ends_block"), F.col("_pane") + pane).otherwise(F.coalesce(following - duration + pane, block_end))
    ranges = parts.select(*keys, "block", "_ends_block", F.struct(*[merges[n](F.col(n)).over(so_far).alias(n) for n in names]).alias("_total"),
                          first.alias("first"), after.alias("after"), (F.col("_ends_block") & F.lag("_pane").over(running).isNull()).alias("_last"))

    # Totals change where a range begins, and at the block's last pane, behind which its end is empty.
    nothing = F.struct(*[F.lit(None).cast(panes.schema[n].dataType).alias(n) for n in names])
    changes = ranges.where("first < after").select(*keys, "block", F.explode(F.when(F.col("_last"), F.array(
        F.struct("first", F.lit(True).alias("_ends_block"), "_total"), F.struct(F.col("after").alias("first"), F.lit(True).alias("_ends_block"), nothing.alias("_total")),
    )).otherwise(F.array(F.struct("first", "_ends_block", "_total")))).alias("_change")).select(*keys, "block", "_change.*")
    by_start = changes.where(F.col("first") < block_end).groupBy(*keys, "block", "first").agg(
        F.max(F.when(F.col("_ends_block"), F.struct(F.lit(1), "_total"))).alias("_end"),
        F.max(F.when(~F.col("_ends_block"), F.struct(F.lit(1), "_total"))).alias("_beginning"))
    in_order = Window.partitionBy(*keys, "block").orderBy("first")
    both = [F.last(c, ignorenulls=True).over(in_order)["_total"].alias(c) for c in ("_end", "_beginning")]
    runs = by_start.select(*keys, "block", "first", F.coalesce(F.lead("first").over(in_order), block_end).alias("after"), *both)
    return runs.withColumn("_total", F.explode(F.array("_end", "_beginning"))).groupBy(*keys, "block", "first", "after").agg(*[merges[n](F.col(f"_total.{n}")).alias(n) for n in names])


def long_windows(df: DataFrame, keys: Sequence[str], partials: dict[str, Column], merges: dict[str, Callable[[Column], Column]],
                 length: str, slide: str, time_col: str = "ts") -> DataFrame:
    """``partials`` for each of ``keys`` and each window that holds a row, as if grouped by ``F.window``.

    Columns: window_start, window_end, ``keys`` and ``partials``.
    """
    step = duration_seconds(slide)
    runs = window_runs(df, keys, {**partials, "_rows": F.count(F.lit(1))}, {**merges, "_rows": F.sum}, length, slide, time_col)
    first, last = F.ceil(F.col("first") / step) * step, F.floor((F.col("after") - 1) / step) * step
    start = F.timestamp_seconds("_start")
    return (runs.where("_rows > 0").where(first <= last).withColumn("_start", F.explode(F.sequence(first, last, F.lit(step).cast("long"))))
            .select(start.alias("window_start"), (start + F.expr(f"INTERVAL {length}")).alias("window_end"), *keys, *partials))
