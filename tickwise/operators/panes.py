"""Keyless sliding-window reduction over panes.

A window of ``length`` sliding by ``slide`` is the union of tumbling panes of
``gcd(length, slide)``. Rows are first reduced per pane with caller-supplied
partial aggregates; panes are then merged into every window that holds them.
Each row is touched once, however many windows overlap, and no inverse
function is needed to slide.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwise.functions.windows import duration_seconds, flatten_window


def window_reduce(df: DataFrame, partials: dict[str, Column], merges: dict[str, Callable[[Column], Column]],
                  length: str, slide: str, time_col: str = "ts") -> DataFrame:
    """Reduce all rows per sliding window without a key.

    ``partials`` maps output names to aggregate expressions over rows;
    ``merges`` maps the same names to aggregates that combine pane results
    (``F.sum`` merges counts and sums, ``F.max`` merges maxima).
    """
    pane = math.gcd(duration_seconds(length), duration_seconds(slide))
    panes = (df.groupBy(F.window(time_col, f"{pane} seconds").alias("pane"))
             .agg(*[expr.alias(name) for name, expr in partials.items()]))
    windows = (panes.groupBy(F.window("pane", length, slide).alias("window"))
               .agg(*[merges[name](F.col(name)).alias(name) for name in partials]))
    return flatten_window(windows)
