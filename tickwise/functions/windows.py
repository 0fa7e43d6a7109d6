"""Event-time windows: epoch-aligned [start, start + length) every slide."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_UNITS = {"second": 1, "seconds": 1, "minute": 60, "minutes": 60, "hour": 3600, "hours": 3600,
          "day": 86400, "days": 86400}


def duration_seconds(text: str) -> int:
    """Whole seconds in a duration such as '10 seconds' or '5 minutes'."""
    amount, unit = text.split()
    return int(amount) * _UNITS[unit.lower()]


def sliding_window(time_col: str | Column, length: str, slide: str | None = None,
                   start_offset: str | None = None) -> Column:
    """Window struct for each row: a row lies in ``ceil(length / slide)`` windows.

    Without ``slide`` the windows tumble. Starts are multiples of ``slide``
    since the epoch (UTC), shifted by ``start_offset`` when given.
    """
    slide = slide or length
    if start_offset:
        return F.window(time_col, length, slide, start_offset)
    return F.window(time_col, length, slide)


def flatten_window(df: DataFrame, window_col: str = "window") -> DataFrame:
    """Replace the window struct with ``window_start`` and ``window_end`` columns."""
    rest = [c for c in df.columns if c != window_col]
    return df.select(
        F.col(f"{window_col}.start").alias("window_start"),
        F.col(f"{window_col}.end").alias("window_end"),
        *rest)


def utc_day(time: str | Column) -> Column:
    """The UTC date of a timestamp, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(time) / 86_400).cast("int"))
